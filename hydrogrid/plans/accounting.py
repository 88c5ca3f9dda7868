"""Reconciliation of deliveries: what became of every row and of every raw file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrogrid import schemas, session
from hydrogrid.functions.coords import STUDY_BOX, Box, in_box
from hydrogrid.functions.validity import is_usable
from hydrogrid.operators.cells import CELL_MONTH, usable_land, usable_precip, with_cell_keys
from hydrogrid.operators.catalog import request_months
from hydrogrid.sources.tables import read_table


def _delivered(rows: DataFrame, side: str, value: str, box: Box) -> DataFrame:
    """Rows of each granule, split by whether the water balance can read them."""
    usable, inside = is_usable(value), F.coalesce(in_box("lon", "lat", box), F.lit(False))
    return rows.groupBy(F.lit(side).alias("side"), "granule_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~usable).alias("unusable"),
        F.count_if(usable & ~inside).alias("outside_box"),
    )


def account_rows(land: DataFrame, precip: DataFrame, catalog: DataFrame, box: Box = STUDY_BOX) -> DataFrame:
    """Per side and granule: rows delivered, and how many were unusable,
    outside the box, superseded, without a partner, or used in the water balance.

    The winning granule of each cell-month is found for both sides in one
    aggregation, combined before its shuffle; the rest are counts per granule.
    """

    def candidates(rows: DataFrame, side: str, value: str) -> DataFrame:
        other = "precip" if side == "land" else "land"
        place = F.struct((-F.col("granule_id")).alias("g"), F.col(value).cast("float").alias("v"))
        return rows.select(*CELL_MONTH, F.struct("granule_id").alias(side), place.alias(f"{side}_order"), F.lit(None).cast("struct<granule_id:bigint>").alias(other), F.lit(None).cast("struct<g:bigint,v:float>").alias(f"{other}_order"))

    both = candidates(with_cell_keys(usable_land(land, box)), "land", "Evap_tavg").unionByName(candidates(usable_precip(precip, box), "precip", "value"))
    kept = both.groupBy(*CELL_MONTH).agg(F.min_by("land", "land_order").alias("land"), F.min_by("precip", "precip_order").alias("precip"))

    def side(name: str, other: str) -> Column:
        return F.struct(F.lit(name).alias("side"), F.col(name).alias("winner"), F.col(other).isNotNull().alias("matched"))

    winners = kept.select(F.inline(F.array(side("land", "precip"), side("precip", "land")))).where(F.col("winner").isNotNull())
    counts = winners.groupBy("side", F.col("winner.granule_id").alias("granule_id")).agg(F.count_if("matched").alias("used"), F.count_if(~F.col("matched")).alias("unmatched"))
    delivered = _delivered(land, "land", "Evap_tavg", box).unionByName(_delivered(precip, "precip", "precipitation", box))
    titles = catalog.groupBy("granule_id").agg(F.max("title").alias("title"))
    none = F.lit(0).cast("long")
    used, unmatched = F.coalesce("used", none), F.coalesce("unmatched", none)
    counts = counts.withColumnsRenamed({"side": "_side", "granule_id": "_granule"})
    joined = delivered.join(counts, (F.col("side") == F.col("_side")) & F.col("granule_id").eqNullSafe(F.col("_granule")), "left").join(titles, "granule_id", "left")
    superseded = F.col("rows") - F.col("unusable") - F.col("outside_box") - used - unmatched
    return joined.select("side", "granule_id", "title", "rows", "unusable", "outside_box", superseded.alias("superseded"), unmatched.alias("unmatched"), used.alias("used"))


def delivered_row_accounting(spark: SparkSession, base_dir: str) -> DataFrame:
    """What became of every delivered row, granule by granule."""
    session.prepare(spark)
    return account_rows(*(read_table(spark, base_dir, n) for n in ("land_surface", "precip_monthly", "granule_catalog")))


DELIVERED_ROW_ACCOUNTING_SQL = """
WITH every AS (
  SELECT 'land' AS side, granule_id, lon, lat, lon AS x, lat AS y, year, month, Evap_tavg AS v FROM land_surface
  UNION ALL
  SELECT 'precip', granule_id, CAST(lon AS DOUBLE), CAST(lat AS DOUBLE), round(CAST(lon AS DOUBLE), 2),
         round(CAST(lat AS DOUBLE), 2), year, month, precipitation FROM precip_monthly
), judged AS (
  SELECT *, CASE WHEN v IS NULL OR CAST(v AS VARCHAR) = 'nan' THEN 'unusable'
                 WHEN lon BETWEEN -73.99 AND -34.79 AND lat BETWEEN -33.75 AND 5.27 THEN 'inside'
                 ELSE 'outside' END AS state
  FROM every
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY side, state, x, y, year, month ORDER BY granule_id DESC, v) AS rn FROM judged
), matched AS (
  SELECT *, count(*) FILTER (state = 'inside' AND rn = 1) OVER (PARTITION BY x, y, year, month) = 2 AS pair FROM ranked
)
SELECT m.side, m.granule_id, c.title, count(*) AS rows,
       count(*) FILTER (state = 'unusable') AS unusable, count(*) FILTER (state = 'outside') AS outside_box,
       count(*) FILTER (state = 'inside' AND rn > 1) AS superseded,
       count(*) FILTER (state = 'inside' AND rn = 1 AND NOT pair) AS unmatched,
       count(*) FILTER (state = 'inside' AND rn = 1 AND pair) AS used
FROM matched m LEFT JOIN granule_catalog c USING (granule_id)
GROUP BY m.side, m.granule_id, c.title
"""


def reconcile_files(catalog: DataFrame, extract: DataFrame, suffix: str = ".HDF5") -> DataFrame:
    """Per raw precipitation file of the catalog: the month its name states,
    the rows extracted from it and those outside that month.

    The extract is first counted per granule and month, so what is joined
    grows with the number of files, not of rows. Rows without a time are in no
    month and count as stray.
    """
    files = (
        catalog.where((F.col("short_name") == schemas.PRECIP_PRODUCT) & F.col("title").endswith(suffix))
        .select("granule_id", "title", F.nullif(F.regexp_extract("title", "([0-9]{8})-S", 1), F.lit("")).alias("stamp"))
        .select("granule_id", "title", F.trunc(F.expr("try_to_date(stamp, 'yyyyMMdd')"), "month").alias("file_month"))
    )
    months = extract.groupBy("granule_id", F.trunc("time_bnds", "month").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    found = months.groupBy("granule_id").agg(F.sum("n").alias("n"), F.collect_list(F.struct("month", "n")).alias("months"))
    stray = F.aggregate(F.filter(F.coalesce("months", F.array().cast("array<struct<month:date,n:bigint>>")), lambda m: ~m["month"].eqNullSafe(F.col("file_month"))), F.lit(0).cast("long"), lambda total, m: total + m["n"])
    counted = files.join(found, "granule_id", "left").select("granule_id", "title", "file_month", F.coalesce("n", F.lit(0).cast("long")).alias("rows"), F.when(F.col("file_month").isNotNull(), stray).alias("stray_rows"))
    status = F.when(F.col("file_month").isNull(), "bad_name").when(F.col("rows") == 0, "not_extracted").when(F.col("stray_rows") > 0, "wrong_month").otherwise("ok")
    return counted.withColumn("status", status)


def raw_file_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether every raw precipitation file was extracted, under the month its name states."""
    session.prepare(spark)
    return reconcile_files(read_table(spark, base_dir, "granule_catalog"), read_table(spark, base_dir, "precip_extract"))


RAW_FILE_RECONCILIATION_SQL = """
WITH f AS (
  SELECT granule_id, title,
         CAST(date_trunc('month', try_strptime(nullif(regexp_extract(title, '([0-9]{8})-S', 1), ''), '%Y%m%d')) AS DATE) AS file_month
  FROM granule_catalog WHERE short_name = 'PRECIP_M_V7' AND title LIKE '%.HDF5'
), c AS (
  SELECT f.granule_id, f.title, f.file_month, count(e.granule_id) AS rows,
         CASE WHEN f.file_month IS NOT NULL THEN count(e.granule_id) FILTER (
           CAST(date_trunc('month', e.time_bnds) AS DATE) IS DISTINCT FROM f.file_month) END AS stray_rows
  FROM f LEFT JOIN precip_extract e USING (granule_id)
  GROUP BY f.granule_id, f.title, f.file_month
)
SELECT *, CASE WHEN file_month IS NULL THEN 'bad_name' WHEN rows = 0 THEN 'not_extracted'
               WHEN stray_rows > 0 THEN 'wrong_month' ELSE 'ok' END AS status
FROM c
"""


def source_file_name(day: Column, tile: Column) -> Column:
    """Name of the raw precipitation file of a month (its first day) and tile."""
    return F.concat(F.lit("PRECIP.M."), F.date_format(day, "yyyyMMdd"), F.lit("-S000000-E235959."), tile, F.lit(".V07.HDF5"))


def expected_files(requests: DataFrame, catalog: DataFrame, extract: DataFrame) -> DataFrame:
    """The raw precipitation file of every requested month and tile, and whether it is listed and extracted.

    Tiles are those in the file names of the catalog. A month's requests are
    counted first, so the months, one row of an array, meet each tile once.
    """
    wanted = request_months(requests).where(F.col("short_name") == schemas.PRECIP_PRODUCT)
    months = wanted.groupBy("first_day").agg(F.count("*").alias("requests")).agg(F.collect_list(F.struct("first_day", "requests")).alias("months"))
    entries = catalog.where(F.col("short_name") == schemas.PRECIP_PRODUCT).select("granule_id", "title")
    tile = F.regexp_extract("title", r"^PRECIP\.M\.[0-9]{8}-S000000-E235959\.(.+)\.V07\.HDF5$", 1)
    tiles = entries.select(tile.alias("tile")).where("tile <> ''").distinct()
    extracted = extract.select("granule_id").distinct().withColumn("extracted", F.lit(True))
    listed = entries.join(extracted, "granule_id", "left").groupBy("title").agg(F.max(F.coalesce("extracted", F.lit(False))).alias("extracted"))
    expected = tiles.join(F.broadcast(months), how="cross").select("tile", F.inline("months"))
    expected = expected.select(F.col("first_day").alias("month"), "tile", source_file_name(F.col("first_day"), F.col("tile")).alias("file_name"), "requests")
    status = F.when(F.col("extracted").isNull(), "not_listed").when(~F.col("extracted"), "not_extracted").otherwise("ok")
    return expected.join(listed.withColumnRenamed("title", "file_name"), "file_name", "left").select("month", "tile", "file_name", "requests", status.alias("status"))


def expected_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw precipitation files that the requested months need, with those not listed or not extracted."""
    session.prepare(spark)
    return expected_files(*[read_table(spark, base_dir, t) for t in ("fetch_requests", "granule_catalog", "precip_extract")])


EXPECTED_FILE_REPORT_SQL = """
WITH r AS (
  SELECT CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) AS lo, CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) AS hi
  FROM fetch_requests WHERE upper(trim(short_name)) = 'PRECIP_M_V7'
    AND regexp_full_match(start_date, '\\d{4}-\\d{2}-\\d{2}') AND regexp_full_match(end_date, '\\d{4}-\\d{2}-\\d{2}')
), m AS (
  SELECT CAST(d AS DATE) AS month, count(*) AS requests
  FROM r, LATERAL (SELECT unnest(generate_series(date_trunc('month', lo), hi, INTERVAL 1 MONTH)) AS d)
  WHERE d >= lo GROUP BY 1
), c AS (
  SELECT granule_id, title, regexp_extract(title, '^PRECIP\\.M\\.[0-9]{8}-S000000-E235959\\.(.+)\\.V07\\.HDF5$', 1) AS tile
  FROM granule_catalog WHERE short_name = 'PRECIP_M_V7'
), e AS (
  SELECT month, tile, 'PRECIP.M.' || strftime(month, '%Y%m%d') || '-S000000-E235959.' || tile || '.V07.HDF5' AS file_name, requests
  FROM m, (SELECT DISTINCT tile FROM c WHERE tile <> '')
)
SELECT month, tile, file_name, requests,
       CASE WHEN file_name NOT IN (SELECT title FROM c) THEN 'not_listed'
            WHEN file_name NOT IN (SELECT title FROM c WHERE granule_id IN (SELECT granule_id FROM precip_extract)) THEN 'not_extracted'
            ELSE 'ok' END AS status
FROM e
"""
