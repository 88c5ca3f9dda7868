"""Jobs over the long land-surface table: versions, duplicates, profiles,
derived land quantities, long format, statistics and quality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrogrid import schemas, session
from hydrogrid.functions.timefn import month_index
from hydrogrid.functions.units import EVAPOTRANSPIRATION_FACTOR
from hydrogrid.functions.validity import is_usable
from hydrogrid.operators import quality
from hydrogrid.operators.cells import latest_land, one_per_key
from hydrogrid.operators.joins import bounded_broadcast
from hydrogrid.sources import sinks
from hydrogrid.sources.tables import read_table
from hydrogrid.sources.updates import update_partitions

KEY = ["lon", "lat", "year", "month"]
LAND = schemas.LAND_PRODUCT


def _tables(spark: SparkSession, base_dir: str, *names: str):
    session.prepare(spark)
    return [read_table(spark, base_dir, n) for n in names]


def _publication(catalog: DataFrame, *cols: str) -> DataFrame:
    """Catalog projection used to look up a granule's publication, broadcast
    when it is proven small (otherwise a shuffle join, where adaptive
    execution splits a granule that holds many rows)."""
    return bounded_broadcast(catalog.select("granule_id", *cols))


# --- Versions and duplicates -------------------------------------------------


def latest_versions(land: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per cell-month: the latest published delivery (unknown
    publication ranks lowest), ties by larger granule_id; adds ``updated``."""
    joined = land.join(_publication(catalog, "updated"), "granule_id", "left")
    best = one_per_key(
        joined, KEY, [F.col("updated").desc_nulls_last(), F.col("granule_id").desc()]
    )
    return best.select(*land.columns, "updated")


def land_latest_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current land table: the most recently published row per cell-month."""
    land, catalog = _tables(spark, base_dir, "land_surface", "granule_catalog")
    return latest_versions(land, catalog)


def upsert_latest_land(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge newly delivered land rows (with ``updated``) into the current
    table by cell-month, replacing older versions."""
    both = current.unionByName(incoming.select(*current.columns))
    return one_per_key(
        both, KEY, [F.col("updated").desc_nulls_last(), F.col("granule_id").desc()]
    )


def update_latest_land(spark: SparkSession, base_dir: str, path: str) -> None:
    """Merge the deliveries in ``base_dir`` into the current land table stored
    at ``path`` by year and month.

    Only months that were delivered are read and replaced. A delivery older
    than the stored row changes nothing, and neither does a rerun.
    """
    incoming = sinks.stored(land_latest_version(spark, base_dir), "deliveries")
    months = incoming.select(F.col("year").alias("_year"), F.col("month").alias("_month")).distinct()
    same_month = F.col("year").eqNullSafe(F.col("_year")) & F.col("month").eqNullSafe(F.col("_month"))
    update_partitions(spark, path, incoming.schema, lambda current: upsert_latest_land(current.join(months, same_month, "left_semi"), incoming))


LAND_LATEST_VERSION_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT l.*, c.updated,
         row_number() OVER (PARTITION BY l.lon, l.lat, l.year, l.month
                            ORDER BY c.updated DESC NULLS LAST, l.granule_id DESC) AS rn
  FROM land_surface l LEFT JOIN granule_catalog c USING (granule_id)
) WHERE rn = 1
"""


def duplicate_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cell-months delivered more than once, and whether the copies agree.

    Rows travel as two 64-bit hashes of all their columns (null equals null
    and NaN equals NaN), so wide rows aren't shuffled, and copies collapse
    before the shuffle.
    """
    (land,) = _tables(spark, base_dir, "land_surface")
    # Hashing skips nulls, so where they are is hashed too.
    content = [*land.columns, *[F.col(c).isNull() for c in land.columns]]
    narrow = land.select(*KEY, "granule_id", "Evap_tavg", F.xxhash64(*content).alias("_a"), F.xxhash64(F.lit(1), *content).alias("_b"))
    distinct_rows = narrow.groupBy(*narrow.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        distinct_rows.groupBy(*KEY)
        .agg(
            F.sum("_n").alias("rows"),
            F.count_distinct("granule_id").alias("granules"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("Evap_tavg").alias("evap_values"),
        )
        .where(F.col("rows") > 1)
    )


DUPLICATE_KEY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM land_surface),
r AS (SELECT lon, lat, year, month, count(*) AS rows FROM land_surface GROUP BY ALL)
SELECT r.lon, r.lat, r.year, r.month, r.rows, count(DISTINCT d.granule_id) AS granules,
       count(*) AS distinct_rows, count(DISTINCT d.Evap_tavg) AS evap_values
FROM r JOIN d ON r.lon = d.lon AND r.lat = d.lat AND r.year = d.year AND r.month = d.month
WHERE r.rows > 1
GROUP BY r.lon, r.lat, r.year, r.month, r.rows
"""


def granule_row_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source granule: rows, distinct cells and months, missing
    evapotranspiration and the time span."""
    (land,) = _tables(spark, base_dir, "land_surface")
    return land.groupBy("granule_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("lon", "lat").alias("cells"),
        F.count_distinct("year", "month").alias("months"),
        F.count_if(F.col("Evap_tavg").isNull()).alias("evap_null"),
        F.count_if(F.isnan("Evap_tavg")).alias("evap_nan"),
        F.min("time").cast("timestamp").alias("first_time"),
        F.max("time").cast("timestamp").alias("last_time"),
    )


GRANULE_ROW_PROFILE_SQL = """
SELECT granule_id, count(*) AS rows, count(DISTINCT (lon, lat)) AS cells,
       count(DISTINCT (year, month)) AS months, count_if(coalesce(Evap_tavg IS NULL, false)) AS evap_null,
       count_if(coalesce(CAST(Evap_tavg AS VARCHAR) = 'nan', false)) AS evap_nan,
       min(time) AS first_time, max(time) AS last_time
FROM land_surface GROUP BY granule_id
"""


def late_granule_rows(spark: SparkSession, base_dir: str, late_days: float = 90.0) -> DataFrame:
    """Per month: how late land rows were published after the month ended.

    Rows are counted per (granule, month) before the catalog lookup, so a
    granule holding a large share of the table becomes a single row.
    """
    land, catalog = _tables(spark, base_dir, "land_surface", "granule_catalog")
    per_granule = land.groupBy("granule_id", "year", "month").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_granule.join(_publication(catalog, "updated"), "granule_id", "left")
    month_end = F.add_months(F.make_date("year", "month", F.lit(1)), 1).cast("timestamp")
    late = (F.unix_micros("updated") - F.unix_micros(month_end)) / 1e6 / 86400.0
    staged = joined.withColumn("_late", late)
    return staged.groupBy("year", "month").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col("updated").isNull(), F.col("_n")).otherwise(0)).alias("unknown"),
        F.sum(F.when(F.col("_late") > late_days, F.col("_n")).otherwise(0)).alias("late_rows"),
        F.max("_late").alias("max_late_days"),
    )


LATE_GRANULE_ROWS_SQL = """
WITH j AS (
  SELECT l.year, l.month, c.updated,
         (epoch_us(c.updated) - epoch_us(CAST(make_date(l.year, l.month, 1) + INTERVAL 1 MONTH AS TIMESTAMP)))
           / 1e6 / 86400.0 AS late
  FROM land_surface l LEFT JOIN granule_catalog c USING (granule_id)
)
SELECT year, month, count(*) AS rows, count_if(coalesce(updated IS NULL, false)) AS unknown,
       count_if(coalesce(late > 90, false)) AS late_rows, max(late) AS max_late_days
FROM j GROUP BY year, month
"""


def republish_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Original versus republished evapotranspiration for cell-months
    delivered by two or more granules of one catalog title."""
    land, catalog = _tables(spark, base_dir, "land_surface", "granule_catalog")
    per_granule = land.groupBy(*KEY, "granule_id").agg(
        F.min(F.when(~F.isnan("Evap_tavg"), F.col("Evap_tavg"))).alias("_evap")
    )
    joined = per_granule.join(_publication(catalog, "title", "updated"), "granule_id")
    order = F.struct("updated", "granule_id")
    pair = joined.groupBy(*KEY, "title").agg(
        F.count(F.lit(1)).alias("_granules"),
        F.min_by(F.struct("granule_id", "_evap"), order).alias("_old"),
        F.max_by(F.struct("granule_id", "_evap"), order).alias("_new"),
    )
    return pair.where(F.col("_granules") >= 2).select(
        *KEY,
        "title",
        F.col("_old.granule_id").alias("old_granule_id"),
        F.col("_new.granule_id").alias("new_granule_id"),
        F.col("_old._evap").alias("evap_old"),
        F.col("_new._evap").alias("evap_new"),
        (F.col("_new._evap").cast("double") - F.col("_old._evap").cast("double")).alias("evap_diff"),
    )


REPUBLISH_DIFF_SQL = """
WITH g AS (
  SELECT lon, lat, year, month, granule_id,
         min(Evap_tavg) FILTER (WHERE CAST(Evap_tavg AS VARCHAR) <> 'nan') AS evap
  FROM land_surface GROUP BY ALL
),
j AS (SELECT g.*, c.title, c.updated FROM g JOIN granule_catalog c USING (granule_id)),
k AS (
  SELECT lon, lat, year, month, title,
         arg_min(granule_id, (updated, granule_id)) AS old_granule_id,
         arg_max(granule_id, (updated, granule_id)) AS new_granule_id
  FROM j GROUP BY ALL HAVING count(*) >= 2
)
SELECT k.lon, k.lat, k.year, k.month, k.title, k.old_granule_id, k.new_granule_id,
       o.evap AS evap_old, n.evap AS evap_new,
       CAST(n.evap AS DOUBLE) - CAST(o.evap AS DOUBLE) AS evap_diff
FROM k
JOIN g o ON o.lon = k.lon AND o.lat = k.lat AND o.year = k.year AND o.month = k.month
        AND o.granule_id = k.old_granule_id
JOIN g n ON n.lon = k.lon AND n.lat = k.lat AND n.year = k.year AND n.month = k.month
        AND n.granule_id = k.new_granule_id
"""


# --- Derived land quantities (one delivery per cell-month, no clip) ----------

# Land rows as the derived-quantity queries read them (DuckDB).
_LATEST_LAND_SQL = """
WITH ll AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY lon, lat, year, month
                                 ORDER BY granule_id DESC, Evap_tavg ASC) AS rn
    FROM land_surface
    WHERE Evap_tavg IS NOT NULL AND CAST(Evap_tavg AS VARCHAR) <> 'nan'
  ) WHERE rn = 1
)
"""


def soil_temperature_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Soil temperature profile in Celsius, its top-to-bottom gradient and
    whether the top layer is colder than the bottom one."""
    (land,) = _tables(spark, base_dir, "land_surface")
    rows = latest_land(land, box=None)
    t = {
        name: (F.col(k).cast("double") - 273.15)
        for k, name in zip(
            [k for k, _ in schemas.SOIL_TEMPERATURES], ["t_00_10", "t_10_40", "t_40_100", "t_100_200"]
        )
    }
    staged = rows.select(*KEY, *(c.alias(n) for n, c in t.items()))
    gradient = F.col("t_00_10") - F.col("t_100_200")
    return staged.withColumn("gradient", gradient).withColumn(
        "inversion", F.when(F.col("gradient").isNotNull(), F.col("t_00_10") < F.col("t_100_200"))
    )


SOIL_TEMPERATURE_PROFILE_SQL = _LATEST_LAND_SQL + """
, t AS (
  SELECT lon, lat, year, month,
         CAST(SoilTemp00_10cm_tavg AS DOUBLE) - 273.15 AS t_00_10,
         CAST(SoilTemp10_40cm_tavg AS DOUBLE) - 273.15 AS t_10_40,
         CAST(SoilTemp40_100cm_tavg AS DOUBLE) - 273.15 AS t_40_100,
         CAST(SoilTemp100_200cm_tavg AS DOUBLE) - 273.15 AS t_100_200
  FROM ll
)
SELECT *, t_00_10 - t_100_200 AS gradient,
       CASE WHEN t_00_10 - t_100_200 IS NOT NULL THEN t_00_10 < t_100_200 END AS inversion
FROM t
"""


def snow_months_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cell and year: months kept, months with snow cover and the peak
    snow water equivalent."""
    (land,) = _tables(spark, base_dir, "land_surface")
    rows = latest_land(land, box=None)
    return rows.groupBy("lon", "lat", "year").agg(
        F.count(F.lit(1)).alias("months"),
        F.count_if((F.col("SnowCover_inst") > 0) & ~F.isnan("SnowCover_inst")).alias("snow_months"),
        F.max(F.when(is_usable("SWE_inst"), F.col("SWE_inst"))).alias("max_swe"),
    )


SNOW_MONTHS_PER_YEAR_SQL = _LATEST_LAND_SQL + """
SELECT lon, lat, year, count(*) AS months,
       count_if(coalesce(SnowCover_inst > 0 AND CAST(SnowCover_inst AS VARCHAR) <> 'nan', false)) AS snow_months,
       max(SWE_inst) FILTER (WHERE CAST(SWE_inst AS VARCHAR) <> 'nan') AS max_swe
FROM ll GROUP BY lon, lat, year
"""


def energy_balance_residual(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net radiation and the surface energy balance residual per cell-month."""
    (land,) = _tables(spark, base_dir, "land_surface")
    rows = latest_land(land, box=None)
    def d(c):
        return F.col(c).cast("double")

    rnet = d("Swnet_tavg") + d("Lwnet_tavg")
    return rows.select(
        *KEY,
        rnet.alias("rnet"),
        (rnet - d("Qle_tavg") - d("Qh_tavg") - d("Qg_tavg")).alias("residual"),
    )


ENERGY_BALANCE_RESIDUAL_SQL = _LATEST_LAND_SQL + """
SELECT lon, lat, year, month,
       CAST(Swnet_tavg AS DOUBLE) + CAST(Lwnet_tavg AS DOUBLE) AS rnet,
       CAST(Swnet_tavg AS DOUBLE) + CAST(Lwnet_tavg AS DOUBLE) - CAST(Qle_tavg AS DOUBLE)
         - CAST(Qh_tavg AS DOUBLE) - CAST(Qg_tavg AS DOUBLE) AS residual
FROM ll
"""


#: Thickness of the soil layers in mm, from top to bottom.
SOIL_LAYERS = {"SoilMoi00_10cm_tavg": 100, "SoilMoi10_40cm_tavg": 300, "SoilMoi40_100cm_tavg": 600, "SoilMoi100_200cm_tavg": 1000}


def water_budget_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the land water budget leaves unexplained: precipitation minus
    evapotranspiration, runoff and the change in stored water since the
    calendar month before, in mm, for every cell-month that follows another."""
    (land,) = _tables(spark, base_dir, "land_surface")

    def mm(*rates: str) -> Column:
        return sum((F.col(c).cast("double") for c in rates[1:]), F.col(rates[0]).cast("double")) * EVAPOTRANSPIRATION_FACTOR

    stored = sum((F.col(c).cast("double") * depth for c, depth in SOIL_LAYERS.items()), F.col("SWE_inst").cast("double"))
    rows = latest_land(land, box=None).select(
        *KEY,
        mm("Rainf_f_tavg").alias("precipitation"),
        mm("Evap_tavg").alias("evapotranspiration"),
        mm("Qs_tavg", "Qsb_tavg").alias("runoff"),
        F.struct(month_index("year", "month").alias("at"), stored.alias("stored")).alias("now"),
    )
    before = F.lag("now").over(Window.partitionBy("lon", "lat").orderBy("year", "month"))
    pairs = rows.withColumn("before", before).where(F.col("before.at") + 1 == F.col("now.at"))
    change = F.col("now.stored") - F.col("before.stored")
    return pairs.select(*KEY, "precipitation", "evapotranspiration", "runoff", change.alias("storage_change")).withColumn(
        "residual", F.col("precipitation") - F.col("evapotranspiration") - F.col("runoff") - F.col("storage_change")
    )


WATER_BUDGET_CLOSURE_SQL = _LATEST_LAND_SQL + """
, w AS (
  SELECT lon, lat, year, month, CAST(Rainf_f_tavg AS DOUBLE) * 2592000 AS precipitation,
         CAST(Evap_tavg AS DOUBLE) * 2592000 AS evapotranspiration,
         (CAST(Qs_tavg AS DOUBLE) + CAST(Qsb_tavg AS DOUBLE)) * 2592000 AS runoff,
         CAST(SWE_inst AS DOUBLE) + 100 * CAST(SoilMoi00_10cm_tavg AS DOUBLE) + 300 * CAST(SoilMoi10_40cm_tavg AS DOUBLE)
         + 600 * CAST(SoilMoi40_100cm_tavg AS DOUBLE) + 1000 * CAST(SoilMoi100_200cm_tavg AS DOUBLE) AS stored
  FROM ll
)
SELECT n.lon, n.lat, n.year, n.month, n.precipitation, n.evapotranspiration, n.runoff, n.stored - b.stored AS storage_change,
       n.precipitation - n.evapotranspiration - n.runoff - (n.stored - b.stored) AS residual
FROM w n JOIN w b ON n.lon = b.lon AND n.lat = b.lat AND n.year * 12 + n.month = b.year * 12 + b.month + 1
"""


# --- Long format, statistics, quality ----------------------------------------


def land_long_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per cell, month and non-null land variable, with units."""
    land, units = _tables(spark, base_dir, "land_surface", "variable_units")
    long = land.unpivot(
        ["time", "lon", "lat", "granule_id"], list(schemas.LAND_VARIABLES), "variable", "value"
    ).where(F.col("value").isNotNull())
    unit_of = bounded_broadcast(
        units.where(F.col("short_name") == LAND).select("variable", "units").dropDuplicates(["variable"])
    )
    return long.join(unit_of, "variable", "left").select(
        "time", "lon", "lat", "granule_id", "variable", "value", "units"
    )


LAND_LONG_FORMAT_SQL = """
WITH u AS (
  UNPIVOT (SELECT time, lon, lat, granule_id, COLUMNS(* EXCLUDE (time, lon, lat, granule_id, year, month))
           FROM land_surface)
  ON COLUMNS(* EXCLUDE (time, lon, lat, granule_id)) INTO NAME variable VALUE value
)
SELECT u.time, u.lon, u.lat, u.granule_id, u.variable, u.value, v.units
FROM u LEFT JOIN (SELECT * FROM variable_units WHERE short_name = 'LANDSFC_M_V1') v USING (variable)
"""


def land_variable_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per land variable and month: count, minimum, maximum and mean of usable values.

    Rows are unpivoted into (variable, value) pairs inside the scan stage
    and aggregated partially before the shuffle, so each task sends one row
    per variable and month; this also keeps the generated code small,
    unlike one aggregate with four functions for each of the 28 variables.
    """
    (land,) = _tables(spark, base_dir, "land_surface")
    long = land.unpivot(["year", "month"], list(schemas.LAND_VARIABLES), "variable", "value")
    ok = F.when(is_usable("value"), F.col("value").cast("double"))
    return long.groupBy("variable", "year", "month").agg(
        F.count(ok).alias("n"), F.min(ok).alias("min"), F.max(ok).alias("max"), F.avg(ok).alias("mean")
    )


LAND_VARIABLE_STATS_SQL = f"""
WITH u AS (
  SELECT year, month, variable, value
  FROM (SELECT year, month, {", ".join(schemas.LAND_VARIABLES)} FROM land_surface)
  UNPIVOT INCLUDE NULLS (value FOR variable IN ({", ".join(schemas.LAND_VARIABLES)}))
), ok AS (
  SELECT variable, year, month,
         CASE WHEN CAST(value AS VARCHAR) <> 'nan' THEN CAST(value AS DOUBLE) END AS v
  FROM u
)
SELECT variable, year, month, count(v) AS n, min(v) AS min, max(v) AS max, avg(v) AS mean
FROM ok GROUP BY variable, year, month
"""


def quarantine_invalid_land(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land values that are NaN or outside their valid range, with a reason."""
    land, units = _tables(spark, base_dir, "land_surface", "variable_units")
    return quality.failures(
        land,
        units,
        LAND,
        schemas.LAND_VARIABLES,
        ["time", "lon", "lat", "granule_id"],
        check_fill=False,
        require_entry=True,
        with_value=True,
    )


def split_valid_land(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(validated rows without any failure, quarantined failures)."""
    land, units = _tables(spark, base_dir, "land_surface", "variable_units")
    checked = quality.with_ranges(land, units, LAND, schemas.LAND_VARIABLES)
    bad = quality.any_failure(schemas.LAND_VARIABLES, check_fill=False, require_entry=True)
    validated = checked.where(~bad).select(*land.columns)
    return validated, quarantine_invalid_land(spark, base_dir)


QUARANTINE_INVALID_LAND_SQL = """
WITH u AS (
  UNPIVOT (SELECT time, lon, lat, granule_id, COLUMNS(* EXCLUDE (time, lon, lat, granule_id, year, month))
           FROM land_surface)
  ON COLUMNS(* EXCLUDE (time, lon, lat, granule_id)) INTO NAME variable VALUE value
)
SELECT u.time, u.lon, u.lat, u.granule_id, u.variable, u.value,
       CASE WHEN CAST(u.value AS VARCHAR) = 'nan' THEN 'nan' ELSE 'out_of_range' END AS reason
FROM u JOIN variable_units v ON v.variable = u.variable AND v.short_name = 'LANDSFC_M_V1'
WHERE CAST(u.value AS VARCHAR) = 'nan'
   OR (v.valid_min IS NOT NULL AND CAST(u.value AS DOUBLE) < v.valid_min)
   OR (v.valid_max IS NOT NULL AND CAST(u.value AS DOUBLE) > v.valid_max)
"""


def approx_distinct_cells(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cells delivered per month (HyperLogLog++ with
    relative standard deviation ``rsd``, mergeable before the shuffle)."""
    (land,) = _tables(spark, base_dir, "land_surface")
    return land.groupBy("year", "month").agg(
        F.approx_count_distinct(F.struct("lon", "lat"), rsd).alias("cells")
    )
