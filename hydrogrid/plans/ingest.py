"""Ingest jobs: staged dense granules to long tables.

* ``ingest_land``: land granules listed in the catalog for a date range.
* ``ingest_precipitation``: one precipitation granule per requested month.
* ``extract_precipitation``: every staged precipitation granule, with its
  error layer and unrounded coordinates.

Each job has a query form (returns the rows) and a run form that writes them
partitioned by year and month with dynamic partition overwrite: only the
months written are replaced, so a rerun after a stop rewrites each month
exactly once and leaves earlier months alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrogrid import schemas, session
from hydrogrid.functions.coords import snap_even
from hydrogrid.functions.timefn import day_end, day_start
from hydrogrid.operators import catalog as cat
from hydrogrid.operators.grids import combine_granules, flatten_granules, granule_status, validate_granules
from hydrogrid.operators.joins import overlapping
from hydrogrid.sources import sinks
from hydrogrid.sources.tables import read_table
from hydrogrid.sources.updates import update_partitions

VARIABLES = ("precipitation", "randomError", "Evap_tavg", "Tair_f_tavg")
LAND = schemas.LAND_PRODUCT
PRECIP = schemas.PRECIP_PRODUCT


def _tables(spark: SparkSession, base_dir: str, *names: str):
    session.prepare(spark)
    return [read_table(spark, base_dir, n) for n in names]


def _long_rows(flat: DataFrame, variables) -> DataFrame:
    """Snap coordinates (ties to even), derive year and month from time."""
    return flat.select(
        "time",
        snap_even("lon").alias("lon"),
        snap_even("lat").alias("lat"),
        *variables,
        F.year("time").alias("year"),
        F.month("time").alias("month"),
        "granule_id",
    )


# --- Validation --------------------------------------------------------------


def dense_granule_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per staged granule: expected size, status and share of missing values."""
    (dense,) = _tables(spark, base_dir, "dense_granules")
    return validate_granules(dense, VARIABLES)


DENSE_GRANULE_VALIDATION_SQL = """
WITH g AS (
  SELECT *, CAST(len(time_start_sec) AS BIGINT) * len(lon) * len(lat) AS expected FROM dense_granules
), s AS (
  SELECT granule_id, short_name, expected,
         CASE WHEN axis_order IS NULL OR axis_order NOT IN ('time,lat,lon', 'time,lon,lat') THEN 'bad_axis_order'
              WHEN precipitation IS NULL AND randomError IS NULL AND Evap_tavg IS NULL AND Tair_f_tavg IS NULL
                THEN 'no_variables'
              WHEN (precipitation IS NOT NULL AND len(precipitation) <> expected)
                OR (randomError IS NOT NULL AND len(randomError) <> expected)
                OR (Evap_tavg IS NOT NULL AND len(Evap_tavg) <> expected)
                OR (Tair_f_tavg IS NOT NULL AND len(Tair_f_tavg) <> expected) THEN 'shape_mismatch'
              ELSE 'ok' END AS status,
         coalesce(len(list_filter(precipitation, lambda x: CAST(x AS VARCHAR) = 'nan' OR x = fill_value)), 0)
         + coalesce(len(list_filter(randomError, lambda x: CAST(x AS VARCHAR) = 'nan' OR x = fill_value)), 0)
         + coalesce(len(list_filter(Evap_tavg, lambda x: CAST(x AS VARCHAR) = 'nan' OR x = fill_value)), 0)
         + coalesce(len(list_filter(Tair_f_tavg, lambda x: CAST(x AS VARCHAR) = 'nan' OR x = fill_value)), 0)
           AS missing,
         coalesce(len(precipitation), 0) + coalesce(len(randomError), 0)
         + coalesce(len(Evap_tavg), 0) + coalesce(len(Tair_f_tavg), 0) AS total
  FROM g
)
SELECT granule_id, short_name, expected, status,
       CASE WHEN status = 'ok' THEN CAST(missing AS DOUBLE) / total END AS missing_share
FROM s
"""


def rejected_granules(dense: DataFrame) -> DataFrame:
    """Granules whose status is not ok, kept apart before flattening."""
    return validate_granules(dense, VARIABLES).where(F.col("status") != "ok")


# Flattening in DuckDB: positions, axis indices and masked values.
def _flatten_sql(where: str, variables: tuple[str, ...]) -> str:
    checks = " AND ".join(f"({v} IS NULL OR len({v}) = n)" for v in variables)
    values = ", ".join(
        f"CASE WHEN CAST({v}[p + 1] AS VARCHAR) = 'nan' OR {v}[p + 1] = fill_value THEN NULL "
        f"ELSE {v}[p + 1] END AS {v}"
        for v in variables
    )
    return f"""
WITH g AS (
  SELECT *, CAST(len(time_start_sec) AS BIGINT) * len(lon) * len(lat) AS n,
         len(lon) AS nx, len(lat) AS ny
  FROM dense_granules WHERE {where}
), ok AS (
  SELECT * FROM g WHERE axis_order IN ('time,lat,lon', 'time,lon,lat') AND n > 0 AND {checks}
), pos AS (
  SELECT ok.*, p,
         p // (nx * ny) AS t,
         CASE WHEN axis_order = 'time,lat,lon' THEN (p % (nx * ny)) % nx ELSE (p % (nx * ny)) // ny END AS ix,
         CASE WHEN axis_order = 'time,lat,lon' THEN (p % (nx * ny)) // nx ELSE (p % (nx * ny)) % ny END AS iy
  FROM ok, LATERAL range(0, n) AS r(p)
), flat AS (
  SELECT granule_id, to_timestamp(time_start_sec[t + 1] + 315964800) AS time,
         lon[ix + 1] AS lon, lat[iy + 1] AS lat, {values}
  FROM pos
)
"""


# --- Extraction --------------------------------------------------------------


def extract_precipitation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every staged precipitation granule as long rows: time bound, stored
    coordinates, precipitation and its error layer (fill values masked).
    Repeated granules are kept as they are."""
    (dense,) = _tables(spark, base_dir, "dense_granules")
    flat = flatten_granules(
        dense.where(F.col("short_name") == PRECIP), ["precipitation", "randomError"]
    )
    return flat.select(
        F.col("time").alias("time_bnds"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        "precipitation",
        "randomError",
        "granule_id",
    )


EXTRACT_PRECIPITATION_SQL = _flatten_sql(
    "short_name = 'PRECIP_M_V7'", ("precipitation", "randomError")
) + """
SELECT time AS time_bnds, lat AS latitude, lon AS longitude, precipitation, randomError, granule_id
FROM flat
"""


def run_extract_precipitation(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Write the extracted table as Parquet with millisecond timestamps,
    replacing the target."""
    sinks.write_parquet(extract_precipitation(spark, base_dir), out_path, millis=True)


# --- Mosaic ------------------------------------------------------------------


def mosaic(*sources: DataFrame) -> DataFrame:
    """One row per time and cell that any usable granule of the sources covers.

    Each variable comes from the largest granule_id that has a value there,
    then the smallest value. The best values are found by partial aggregation,
    so granules that overlap in a popular cell do not gather in one task.
    """
    dense = combine_granules(*sources)
    rows = _long_rows(flatten_granules(dense.where(granule_status(VARIABLES) == "ok"), VARIABLES), VARIABLES)

    def best(v: str) -> Column:
        return F.min_by(v, F.when(F.col(v).isNotNull(), F.struct(-F.col("granule_id"), F.col(v)))).alias(v)

    cells = rows.groupBy("time", "lon", "lat", "granule_id").agg(*(F.min(v).alias(v) for v in VARIABLES))
    merged = cells.groupBy("time", "lon", "lat").agg(*(best(v) for v in VARIABLES), F.count(F.lit(1)).alias("granules"))
    return merged.select("time", "lon", "lat", *VARIABLES, F.year("time").alias("year"), F.month("time").alias("month"), "granules")


def granule_mosaic(spark: SparkSession, base_dir: str) -> DataFrame:
    """All staged granules of both products as one grid dataset."""
    return mosaic(*_tables(spark, base_dir, "dense_granules"))


def run_granule_mosaic(spark: SparkSession, base_dirs: Sequence[str], out_path: str, rejected_path: str) -> None:
    """Combine the staged granules of several folders into one table by year
    and month, and write the granules that are not usable, with the reason."""
    sources = [table for base in base_dirs for table in _tables(spark, base, "dense_granules")]
    sinks.write_parquet(rejected_granules(combine_granules(*sources)), rejected_path)
    sinks.write_partitioned(mosaic(*sources), out_path, replace_all=True)


GRANULE_MOSAIC_SQL = _flatten_sql(
    "NOT (precipitation IS NULL AND randomError IS NULL AND Evap_tavg IS NULL AND Tair_f_tavg IS NULL)", VARIABLES
) + """
, s AS (SELECT *, round_even(lon, 2) AS x, round_even(lat, 2) AS y FROM flat)
SELECT time, x AS lon, y AS lat,
       first(precipitation ORDER BY granule_id DESC, precipitation) FILTER (precipitation IS NOT NULL) AS precipitation,
       first(randomError ORDER BY granule_id DESC, randomError) FILTER (randomError IS NOT NULL) AS randomError,
       first(Evap_tavg ORDER BY granule_id DESC, Evap_tavg) FILTER (Evap_tavg IS NOT NULL) AS Evap_tavg,
       first(Tair_f_tavg ORDER BY granule_id DESC, Tair_f_tavg) FILTER (Tair_f_tavg IS NOT NULL) AS Tair_f_tavg,
       CAST(year(time AT TIME ZONE 'UTC') AS INT) AS year, CAST(month(time AT TIME ZONE 'UTC') AS INT) AS month,
       count(DISTINCT granule_id) AS granules
FROM s GROUP BY time, x, y
"""


# --- Land ingest -------------------------------------------------------------


@dataclass(frozen=True)
class IngestReport:
    """Entries that were selected but could not be ingested, and months a
    request asked for that no usable granule covers."""

    unusable: DataFrame | None = None
    missing_months: DataFrame | None = None


def ingest_land_rows(
    catalog: DataFrame, dense: DataFrame, start: date, end: date
) -> tuple[DataFrame, IngestReport]:
    entries = cat.search(catalog, LAND, start, end)
    usable = entries.where(F.col("link").isNotNull()).select("granule_id")
    staged = dense.join(usable, "granule_id", "left_semi")
    flat = flatten_granules(staged, ["Evap_tavg", "Tair_f_tavg"])
    rows = _long_rows(flat, ["Evap_tavg", "Tair_f_tavg"])
    report = entries.join(dense.select("granule_id", F.lit(True).alias("_staged")), "granule_id", "left").where(
        F.col("link").isNull() | F.col("_staged").isNull()
    ).select(
        "granule_id",
        "title",
        F.when(F.col("link").isNull(), F.lit("no_usable_link")).otherwise(F.lit("not_staged")).alias("reason"),
    )
    return rows, IngestReport(unusable=report)


def merge_granules(rows: DataFrame, path: str) -> None:
    """Add the rows of granules to a table partitioned by year and month.

    A month can hold rows of several granules, and a granule can span months.
    Stored rows of granules outside this run stay; those of its own granules
    are replaced, so a rerun changes nothing, and a run that stops at any
    point loses nothing.
    """
    rows = sinks.stored(rows, "ingest")

    def merged(table: DataFrame) -> DataFrame:
        same_months = table.join(rows.select("year", "month").distinct(), ["year", "month"], "left_semi")
        others = same_months.join(rows.select("granule_id").distinct(), "granule_id", "left_anti")
        return rows.unionByName(others)

    update_partitions(rows.sparkSession, path, rows.schema, merged)


def ingest_land(
    spark: SparkSession, base_dir: str, start: date = date(2023, 1, 1), end: date = date(2023, 1, 31)
) -> DataFrame:
    """Long land rows of every catalogued land granule overlapping the range."""
    catalog, dense = _tables(spark, base_dir, "granule_catalog", "dense_granules")
    rows, _ = ingest_land_rows(catalog, dense, start, end)
    return rows


def run_ingest_land(
    spark: SparkSession, base_dir: str, out_path: str, start: date, end: date
) -> IngestReport:
    """Ingest into a table partitioned by year and month; rows that other
    granules left in the same months stay. Returns the report of entries left out."""
    catalog, dense = _tables(spark, base_dir, "granule_catalog", "dense_granules")
    rows, report = ingest_land_rows(catalog, dense, start, end)
    merge_granules(rows, out_path)
    return report


_LINKS_SQL = """
links AS (
  SELECT granule_id,
         CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END THEN
           list_filter(json_extract_string(body, '$.links[*].href'), lambda h: starts_with(h, 'https'))[1]
         END AS link
  FROM granule_catalog
)
"""

INGEST_LAND_SQL = _flatten_sql(
    """short_name = 'LANDSFC_M_V1' AND granule_id IN (
    SELECT c.granule_id FROM granule_catalog c
    WHERE c.short_name = 'LANDSFC_M_V1'
      AND c.time_start <= TIMESTAMPTZ '2023-01-31 23:59:59+00'
      AND c.time_end >= TIMESTAMPTZ '2023-01-01 00:00:00+00'
      AND CASE WHEN json_valid(c.body) THEN json_type(c.body) = 'OBJECT' ELSE false END
      AND len(list_filter(CASE WHEN json_valid(c.body) THEN json_extract_string(c.body, '$.links[*].href') END,
                          lambda h: starts_with(h, 'https'))) > 0)""",
    ("Evap_tavg", "Tair_f_tavg"),
) + """
SELECT time, round_even(lon, 2) AS lon, round_even(lat, 2) AS lat, Evap_tavg, Tair_f_tavg,
       CAST(year(time AT TIME ZONE 'UTC') AS INT) AS year, CAST(month(time AT TIME ZONE 'UTC') AS INT) AS month,
       granule_id
FROM flat
"""


# --- Precipitation ingest ----------------------------------------------------


def chosen_precip_granules(requests: DataFrame, catalog: DataFrame, dense: DataFrame) -> DataFrame:
    """Per distinct requested month, the earliest-in-feed precipitation entry
    overlapping it that has a usable link and staged content.

    Returns ``first_day, granule_id`` (null granule when none qualifies).
    """
    months = (
        cat.request_months(requests)
        .where(F.col("short_name") == PRECIP)
        .select("first_day", "last_day")
        .distinct()
        .withColumns({"_lo": day_start(F.col("first_day")), "_hi": day_end(F.col("last_day"))})
        .withColumn("short_name", F.lit(PRECIP))
    )
    staged_ids = dense.where(F.col("short_name") == PRECIP).select("granule_id")
    entries = (
        cat.with_link(catalog)
        .where((F.col("short_name") == PRECIP) & F.col("link").isNotNull())
        .join(staged_ids, "granule_id", "left_semi")
        .select("granule_id", "short_name", "pos", "time_start", "time_end")
    )
    matches = overlapping(months, entries, ["short_name"], ("_lo", "_hi"), ("time_start", "time_end"))
    best = matches.groupBy("first_day").agg(
        F.min_by("granule_id", F.struct("pos", "granule_id")).alias("granule_id")
    )
    return months.select("first_day").join(best, "first_day", "left")


def ingest_precipitation_rows(
    requests: DataFrame, catalog: DataFrame, dense: DataFrame
) -> tuple[DataFrame, IngestReport]:
    chosen = chosen_precip_granules(requests, catalog, dense)
    ids = chosen.where(F.col("granule_id").isNotNull()).select("granule_id").distinct()
    staged = dense.join(ids, "granule_id", "left_semi")
    rows = _long_rows(flatten_granules(staged, ["precipitation"]), ["precipitation"])
    missing = chosen.where(F.col("granule_id").isNull()).select("first_day")
    return rows, IngestReport(missing_months=missing)


def ingest_precipitation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long precipitation rows of one granule per requested month, with the
    epoch offset decoded."""
    requests, catalog, dense = _tables(spark, base_dir, "fetch_requests", "granule_catalog", "dense_granules")
    rows, _ = ingest_precipitation_rows(requests, catalog, dense)
    return rows


class MissingMonthsError(RuntimeError):
    """Requested months that no usable granule covers."""


def run_ingest_precipitation(
    spark: SparkSession, base_dir: str, out_path: str, fail_on_missing: bool = True
) -> IngestReport:
    """Ingest into a table partitioned by year and month; rows that other
    granules left in the same months stay. Fails when requested months have no
    usable granule, unless ``fail_on_missing`` is false: the error names
    them, and the folder where they are stored."""
    requests, catalog, dense = _tables(spark, base_dir, "fetch_requests", "granule_catalog", "dense_granules")
    rows, report = ingest_precipitation_rows(requests, catalog, dense)
    if fail_on_missing:
        listed = session.scratch_dir(spark, "missing_months")
        report.missing_months.write.parquet(listed)
        # Distinct calendar months: a few hundred at most, so the message names them all.
        named = [r.first_day.isoformat() for r in spark.read.parquet(listed).orderBy("first_day").collect()]
        if named:
            raise MissingMonthsError(f"no usable granule for {len(named)} months (also in {listed}): {', '.join(named)}")
    merge_granules(rows, out_path)
    return report


# Requested precipitation months and the granule chosen for each (DuckDB).
_CHOSEN_PRECIP_CTES = """
WITH RECURSIVE n AS (
  SELECT request_id, upper(trim(short_name)) AS short_name,
         CASE WHEN regexp_full_match(start_date, '\\d{4}-\\d{2}-\\d{2}')
              THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS start_date,
         CASE WHEN regexp_full_match(end_date, '\\d{4}-\\d{2}-\\d{2}')
              THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS end_date
  FROM fetch_requests
), v AS (
  SELECT * FROM n WHERE short_name = 'PRECIP_M_V7' AND start_date IS NOT NULL AND end_date IS NOT NULL
), rm AS (
  SELECT DISTINCT CAST(m AS DATE) AS first_day, CAST(last_day(CAST(m AS DATE)) AS DATE) AS last_day
  FROM v, LATERAL unnest(generate_series(
      CASE WHEN day(start_date) = 1 THEN CAST(start_date AS TIMESTAMP)
           ELSE CAST(date_trunc('month', start_date) AS TIMESTAMP) + INTERVAL 1 MONTH END,
      CAST(date_trunc('month', end_date) AS TIMESTAMP), INTERVAL 1 MONTH)) AS t(m)
  WHERE start_date <= end_date
), """ + _LINKS_SQL.strip() + """, cand AS (
  SELECT rm.first_day, c.granule_id, c.pos
  FROM rm JOIN granule_catalog c ON c.short_name = 'PRECIP_M_V7'
   AND c.time_start <= (CAST(rm.last_day AS TIMESTAMP) + INTERVAL 86399 SECOND) AT TIME ZONE 'UTC'
   AND c.time_end >= CAST(rm.first_day AS TIMESTAMP) AT TIME ZONE 'UTC'
  JOIN links l ON l.granule_id = c.granule_id AND l.link IS NOT NULL
  WHERE c.granule_id IN (SELECT granule_id FROM dense_granules WHERE short_name = 'PRECIP_M_V7')
), chosen AS (
  SELECT DISTINCT arg_min(granule_id, (pos, granule_id)) AS granule_id FROM cand GROUP BY first_day
)
"""


def _ingest_precip_sql() -> str:
    flat = _flatten_sql(
        "short_name = 'PRECIP_M_V7' AND granule_id IN (SELECT granule_id FROM chosen)", ("precipitation",)
    )
    body = flat.strip()[len("WITH "):]
    return _CHOSEN_PRECIP_CTES + ", " + body + """
SELECT time, round_even(lon, 2) AS lon, round_even(lat, 2) AS lat, precipitation,
       CAST(year(time AT TIME ZONE 'UTC') AS INT) AS year, CAST(month(time AT TIME ZONE 'UTC') AS INT) AS month,
       granule_id
FROM flat
"""


INGEST_PRECIPITATION_SQL = _ingest_precip_sql()
