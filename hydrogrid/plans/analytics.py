"""Analyses over the water-balance table.

Every query here reads the water-balance rows (float columns widened to
double) as produced by :func:`hydrogrid.plans.water_balance.analysis_input`.
Those rows arrive hash-partitioned by integer cell key, so per-cell windows
and per-cell aggregations below run without another shuffle; per-month
statistics aggregate partially before their shuffle.

Each query with a fixed answer has reference SQL (DuckDB dialect) next to it,
built on the ``wb`` view of the water-balance reference SQL.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrogrid.functions.coords import from_hundredths
from hydrogrid.operators.cells import CELL
from hydrogrid.operators.joins import within_boxes
from hydrogrid.operators.ranking import interpolated_percentile, percent_rank_column, value_positions
from hydrogrid.operators.series import apply_per_cell, capped_running_sum, consecutive_runs, with_month_index
from hydrogrid.operators.spatial import grid_components, neighbourhood_stats
from hydrogrid.plans.water_balance import analysis_input, over_water_balance
from hydrogrid.sources.tables import read_table

P = "precipitation"
E = "evapotranspiracao"
B = "balanco_hidrico"
A = "disponibilidade_hidrica"


def _rows(spark: SparkSession, base_dir: str, wb: DataFrame | None, *columns: str) -> DataFrame:
    """The water-balance rows to analyse: ``wb`` when given (for example a
    stored table read with :func:`hydrogrid.plans.water_balance.processed_input`),
    else computed from the tables in ``base_dir``. ``columns`` names what an
    analysis needs beside precipitation, evapotranspiration and balance: land
    variables, or the availability, which takes a further shuffle."""
    return wb if wb is not None else analysis_input(spark, base_dir, columns, A in columns)


def _coords(df: DataFrame) -> DataFrame:
    return df.withColumns({"lon": from_hundredths("cx"), "lat": from_hundredths("cy")})


def _first_day_of_index(mi) -> F.Column:
    """First day of the month with index year * 12 + month."""
    return F.make_date(
        F.floor((mi - 1) / 12).cast("int"), (F.pmod(mi - 1, F.lit(12)) + 1).cast("int"), F.lit(1)
    )


# --- Box-wide monthly series -------------------------------------------------


def monthly_box_summary(
    spark: SparkSession,
    base_dir: str,
    wb: DataFrame | None = None,
) -> DataFrame:
    """Per month: cells, box-wide means and counts at the cap and below zero."""
    wb = _rows(spark, base_dir, wb, A)
    return wb.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("cells"),
        F.avg(P).alias("precip_mean"),
        F.avg(E).alias("evap_mean"),
        F.avg(B).alias("balance_mean"),
        F.avg(A).alias("availability_mean"),
        F.count_if(F.col(A) == 100.0).alias("at_cap"),
        F.count_if(F.col(A) < 0).alias("below_zero"),
    )


MONTHLY_BOX_SUMMARY_SQL = over_water_balance("""
SELECT year, month, count(*) AS cells, avg(precipitation) AS precip_mean,
       avg(evapotranspiracao) AS evap_mean, avg(balanco_hidrico) AS balance_mean,
       avg(disponibilidade_hidrica) AS availability_mean,
       count_if(coalesce(disponibilidade_hidrica = 100, false)) AS at_cap,
       count_if(coalesce(disponibilidade_hidrica < 0, false)) AS below_zero
FROM wb GROUP BY year, month
""")


def area_weighted_box_mean(
    spark: SparkSession,
    base_dir: str,
    wb: DataFrame | None = None,
) -> DataFrame:
    """Monthly means weighted by the cosine of latitude (cell area)."""
    wb = _rows(spark, base_dir, wb).withColumn("_w", F.cos(F.radians("lat")))
    return wb.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("cells"),
        (F.sum(F.col("_w") * F.col(P)) / F.sum("_w")).alias("precip_wmean"),
        (F.sum(F.col("_w") * F.col(B)) / F.sum("_w")).alias("balance_wmean"),
    )


AREA_WEIGHTED_BOX_MEAN_SQL = over_water_balance("""
SELECT year, month, count(*) AS cells,
       sum(cos(radians(lat)) * precipitation) / sum(cos(radians(lat))) AS precip_wmean,
       sum(cos(radians(lat)) * balanco_hidrico) / sum(cos(radians(lat))) AS balance_wmean
FROM wb GROUP BY year, month
""")


def balance_histogram(
    spark: SparkSession,
    base_dir: str,
    width: float = 25.0,
    wb: DataFrame | None = None,
) -> DataFrame:
    """Monthly histogram of the balance in fixed-width buckets (lower edges)."""
    wb = _rows(spark, base_dir, wb)
    bucket = (F.floor(F.col(B) / width) * width).cast("double")
    return wb.groupBy("year", "month", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))


BALANCE_HISTOGRAM_SQL = over_water_balance("""
SELECT year, month, CAST(floor(balanco_hidrico / 25) * 25 AS DOUBLE) AS bucket, count(*) AS rows
FROM wb GROUP BY 1, 2, 3
""")


def coarse_grid_aggregate(
    spark: SparkSession,
    base_dir: str,
    wb: DataFrame | None = None,
) -> DataFrame:
    """The 0.1-degree balance aggregated to 1-degree blocks per month."""
    wb = _rows(spark, base_dir, wb, A)
    return wb.groupBy(
        F.floor("lon").cast("int").alias("block_lon"),
        F.floor("lat").cast("int").alias("block_lat"),
        "year",
        "month",
    ).agg(
        F.count(F.lit(1)).alias("cells"),
        F.avg(B).alias("balance_mean"),
        F.avg(A).alias("availability_mean"),
    )


COARSE_GRID_AGGREGATE_SQL = over_water_balance("""
SELECT CAST(floor(lon) AS INT) AS block_lon, CAST(floor(lat) AS INT) AS block_lat, year, month,
       count(*) AS cells, avg(balanco_hidrico) AS balance_mean,
       avg(disponibilidade_hidrica) AS availability_mean
FROM wb GROUP BY 1, 2, 3, 4
""")


# --- Named region boxes ------------------------------------------------------


def multi_box_summary(
    spark: SparkSession,
    base_dir: str,
    wb: DataFrame | None = None,
) -> DataFrame:
    """Per region box and month: cells, mean precipitation and balance."""
    wb = _rows(spark, base_dir, wb).select("lon", "lat", "year", "month", P, B)
    boxes = read_table(spark, base_dir, "clip_boxes")
    return (
        within_boxes(wb, boxes)
        .groupBy("box_id", "name", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("cells"),
            F.avg(P).alias("precip_mean"),
            F.avg(B).alias("balance_mean"),
        )
    )


MULTI_BOX_SUMMARY_SQL = over_water_balance("""
SELECT b.box_id, b.name, w.year, w.month, count(*) AS cells,
       avg(w.precipitation) AS precip_mean, avg(w.balanco_hidrico) AS balance_mean
FROM wb w JOIN clip_boxes b
  ON w.lon BETWEEN b.lon_min AND b.lon_max AND w.lat BETWEEN b.lat_min AND b.lat_max
GROUP BY 1, 2, 3, 4
""")


def seasonal_cycle_by_box(
    spark: SparkSession,
    base_dir: str,
    wb: DataFrame | None = None,
) -> DataFrame:
    """Per region box and calendar month: rows and mean precipitation and
    evapotranspiration over all years."""
    wb = _rows(spark, base_dir, wb).select("lon", "lat", "month", P, E)
    boxes = read_table(spark, base_dir, "clip_boxes")
    return (
        within_boxes(wb, boxes)
        .groupBy("box_id", "month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(P).alias("precip_mean"),
            F.avg(E).alias("evap_mean"),
        )
    )


SEASONAL_CYCLE_BY_BOX_SQL = over_water_balance("""
SELECT b.box_id, w.month, count(*) AS rows,
       avg(w.precipitation) AS precip_mean, avg(w.evapotranspiracao) AS evap_mean
FROM wb w JOIN clip_boxes b
  ON w.lon BETWEEN b.lon_min AND b.lon_max AND w.lat BETWEEN b.lat_min AND b.lat_max
GROUP BY 1, 2
""")


# --- Per cell ----------------------------------------------------------------


def cell_climatology(spark: SparkSession, base_dir: str, wb: DataFrame | None = None) -> DataFrame:
    """Per cell and calendar month: long-term means across years."""
    wb = _rows(spark, base_dir, wb)
    out = wb.groupBy("cx", "cy", "month").agg(
        F.count(F.lit(1)).alias("years"),
        F.avg(P).alias("precip_mean"),
        F.avg(E).alias("evap_mean"),
        F.avg(B).alias("balance_mean"),
    )
    return _coords(out).select("lon", "lat", "month", "years", "precip_mean", "evap_mean", "balance_mean")


CELL_CLIMATOLOGY_SQL = over_water_balance("""
SELECT lon, lat, month, count(*) AS years, avg(precipitation) AS precip_mean,
       avg(evapotranspiracao) AS evap_mean, avg(balanco_hidrico) AS balance_mean
FROM wb GROUP BY lon, lat, month
""")


def monthly_anomaly(spark: SparkSession, base_dir: str, wb: DataFrame | None = None) -> DataFrame:
    """Precipitation anomaly and standardised anomaly against the cell's
    calendar-month climatology (sample standard deviation)."""
    wb = _rows(spark, base_dir, wb)
    w = Window.partitionBy("cx", "cy", "month")
    staged = wb.select(
        "lon",
        "lat",
        "year",
        "month",
        P,
        (F.col(P) - F.avg(P).over(w)).alias("anomaly"),
        F.stddev_samp(P).over(w).alias("_sd"),
        F.count(F.lit(1)).over(w).alias("_n"),
    )
    z = F.when((F.col("_n") >= 2) & (F.col("_sd") != 0), F.col("anomaly") / F.col("_sd"))
    return staged.select("lon", "lat", "year", "month", P, "anomaly", z.alias("z"))


MONTHLY_ANOMALY_SQL = over_water_balance("""
, s AS (
  SELECT lon, lat, year, month, precipitation,
         precipitation - avg(precipitation) OVER w AS anomaly,
         stddev_samp(precipitation) OVER w AS sd, count(*) OVER w AS n
  FROM wb WINDOW w AS (PARTITION BY lon, lat, month)
)
SELECT lon, lat, year, month, precipitation, anomaly,
       CASE WHEN n >= 2 AND sd <> 0 THEN anomaly / sd END AS z
FROM s
""")


def annual_cell_balance(
    spark: SparkSession,
    base_dir: str,
    wb: DataFrame | None = None,
) -> DataFrame:
    """Yearly totals per cell and the availability at the year's last month."""
    wb = _rows(spark, base_dir, wb, A)
    out = wb.groupBy("cx", "cy", "year").agg(
        F.count(F.lit(1)).alias("months"),
        F.sum(P).alias("precip_total"),
        F.sum(E).alias("evap_total"),
        F.sum(B).alias("balance_total"),
        F.max_by(A, "month").alias("end_availability"),
    )
    return _coords(out).select(
        "lon", "lat", "year", "months", "precip_total", "evap_total", "balance_total", "end_availability"
    )


ANNUAL_CELL_BALANCE_SQL = over_water_balance("""
SELECT lon, lat, year, count(*) AS months, sum(precipitation) AS precip_total,
       sum(evapotranspiracao) AS evap_total, sum(balanco_hidrico) AS balance_total,
       arg_max(disponibilidade_hidrica, month) AS end_availability
FROM wb GROUP BY lon, lat, year
""")


def wettest_month_per_cell(
    spark: SparkSession,
    base_dir: str,
    wb: DataFrame | None = None,
) -> DataFrame:
    """Per cell and year, the month of largest precipitation (earliest on ties)."""
    wb = _rows(spark, base_dir, wb)
    best = wb.groupBy("cx", "cy", "year").agg(
        F.max_by(F.struct("month", P), F.struct(F.col(P), -F.col("month"))).alias("_b")
    )
    return _coords(best).select("lon", "lat", "year", "_b.month", f"_b.{P}")


WETTEST_MONTH_PER_CELL_SQL = over_water_balance("""
SELECT lon, lat, year, month, precipitation FROM (
  SELECT *, row_number() OVER (PARTITION BY lon, lat, year ORDER BY precipitation DESC, month) AS rn
  FROM wb
) WHERE rn = 1
""")


def latest_availability(
    spark: SparkSession,
    base_dir: str,
    as_of_year: int = 2024,
    as_of_month: int = 12,
    wb: DataFrame | None = None,
) -> DataFrame:
    """Each cell's most recent availability at or before the chosen month."""
    wb = with_month_index(_rows(spark, base_dir, wb, A))
    limit = as_of_year * 12 + as_of_month
    best = (
        wb.where(F.col("_mi") <= limit)
        .groupBy("cx", "cy")
        .agg(F.max_by(F.struct("year", "month", A), "_mi").alias("_b"))
    )
    return _coords(best).select("lon", "lat", "_b.year", "_b.month", f"_b.{A}")


LATEST_AVAILABILITY_SQL = over_water_balance("""
SELECT lon, lat, year, month, disponibilidade_hidrica FROM (
  SELECT *, row_number() OVER (PARTITION BY lon, lat ORDER BY year DESC, month DESC) AS rn
  FROM wb WHERE year * 12 + month <= 2024 * 12 + 12
) WHERE rn = 1
""")


def month_over_month_change(
    spark: SparkSession,
    base_dir: str,
    wb: DataFrame | None = None,
) -> DataFrame:
    """Change in availability since the cell's previous available month."""
    wb = with_month_index(_rows(spark, base_dir, wb, A))
    w = Window.partitionBy(*CELL).orderBy("_mi")
    return wb.select(
        "lon",
        "lat",
        "year",
        "month",
        (F.col(A) - F.lag(A).over(w)).alias("delta"),
        (F.col("_mi") - F.lag("_mi").over(w)).cast("int").alias("gap_months"),
    )


MONTH_OVER_MONTH_CHANGE_SQL = over_water_balance("""
SELECT lon, lat, year, month,
       disponibilidade_hidrica - lag(disponibilidade_hidrica) OVER w AS delta,
       CAST(year * 12 + month - lag(year * 12 + month) OVER w AS INT) AS gap_months
FROM wb WINDOW w AS (PARTITION BY lon, lat ORDER BY year, month)
""")


def rolling_12m_precipitation(
    spark: SparkSession,
    base_dir: str,
    wb: DataFrame | None = None,
) -> DataFrame:
    """Trailing twelve-calendar-month precipitation per cell-month; missing
    months contribute nothing."""
    wb = with_month_index(_rows(spark, base_dir, wb))
    w = Window.partitionBy(*CELL).orderBy("_mi").rangeBetween(-11, 0)
    return wb.select(
        "lon",
        "lat",
        "year",
        "month",
        F.sum(P).over(w).alias("precip_12m"),
        F.count(F.lit(1)).over(w).cast("int").alias("months_present"),
    )


ROLLING_12M_PRECIPITATION_SQL = over_water_balance("""
SELECT lon, lat, year, month, sum(precipitation) OVER w AS precip_12m,
       CAST(count(*) OVER w AS INT) AS months_present
FROM wb WINDOW w AS (PARTITION BY lon, lat ORDER BY year * 12 + month
                     RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
""")


def deficit_episodes(spark: SparkSession, base_dir: str, wb: DataFrame | None = None) -> DataFrame:
    """Maximal runs of negative availability in consecutive months per cell."""
    wb = _rows(spark, base_dir, wb, A)
    runs = consecutive_runs(wb, CELL, F.col(A) < 0)
    episodes = runs.groupBy("cx", "cy", "_run").agg(
        F.min("_mi").alias("_s"),
        F.max("_mi").alias("_e"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.min(A).alias("min_availability"),
    )
    return _coords(episodes).select(
        "lon",
        "lat",
        _first_day_of_index(F.col("_s")).alias("start_month"),
        _first_day_of_index(F.col("_e")).alias("end_month"),
        "months",
        "min_availability",
    )


def _runs_sql(condition: str) -> str:
    return f"""
, f AS (SELECT lon, lat, year * 12 + month AS mi, disponibilidade_hidrica AS d
        FROM wb WHERE {condition}),
g AS (SELECT *, mi - row_number() OVER (PARTITION BY lon, lat ORDER BY mi) AS grp FROM f),
runs AS (SELECT lon, lat, min(mi) AS s, max(mi) AS e, count(*) AS len, min(d) AS min_d
         FROM g GROUP BY lon, lat, grp)
"""


def _first_day_sql(mi: str) -> str:
    return f"make_date(CAST(({mi} - 1) // 12 AS INT), CAST(({mi} - 1) % 12 + 1 AS INT), 1)"


DEFICIT_EPISODES_SQL = over_water_balance(
    _runs_sql("disponibilidade_hidrica < 0")
    + f"""
SELECT lon, lat, {_first_day_sql('s')} AS start_month, {_first_day_sql('e')} AS end_month,
       CAST(len AS INT) AS months, min_d AS min_availability
FROM runs
"""
)


def dry_spell_longest(
    spark: SparkSession,
    base_dir: str,
    wb: DataFrame | None = None,
) -> DataFrame:
    """Per cell, the longest run of consecutive months with a negative
    balance and the first month of the earliest such longest run.

    A dry month's run id is its month index minus the number of dry months
    so far in the cell (constant along consecutive dry months), computed by
    a window partitioned by cell alone; the aggregations after it group by
    keys that start with the cell and reuse that partitioning. Rows outside
    any run keep their cell present with a null run, so cells without a dry
    month need no join.
    """
    wb = with_month_index(_rows(spark, base_dir, wb))
    dry = F.col(B) < 0
    so_far = Window.partitionBy(*CELL).orderBy("_mi").rowsBetween(Window.unboundedPreceding, 0)
    dry_so_far = F.sum(dry.cast("int")).over(so_far)
    runs = wb.select("cx", "cy", "_mi", F.when(dry, F.col("_mi") - dry_so_far).alias("_run"))
    spells = runs.groupBy("cx", "cy", "_run").agg(
        F.count(F.lit(1)).alias("_len"), F.min("_mi").alias("_s")
    )
    best = spells.groupBy("cx", "cy").agg(
        F.max(F.when(F.col("_run").isNotNull(), F.struct(F.col("_len"), (-F.col("_s")).alias("_ns")))).alias("_b")
    )
    return _coords(best).select(
        "lon",
        "lat",
        F.coalesce(F.col("_b._len"), F.lit(0)).cast("int").alias("longest"),
        F.when(F.col("_b").isNotNull(), _first_day_of_index(-F.col("_b._ns"))).alias("start_month"),
    )


DRY_SPELL_LONGEST_SQL = over_water_balance(
    _runs_sql("balanco_hidrico < 0")
    + f"""
, best AS (
  SELECT lon, lat, len, s FROM (
    SELECT *, row_number() OVER (PARTITION BY lon, lat ORDER BY len DESC, s) AS rn FROM runs
  ) WHERE rn = 1
), cells AS (SELECT DISTINCT lon, lat FROM wb)
SELECT c.lon, c.lat, CAST(coalesce(b.len, 0) AS INT) AS longest,
       CASE WHEN b.s IS NOT NULL THEN {_first_day_sql('b.s')} END AS start_month
FROM cells c LEFT JOIN best b ON c.lon = b.lon AND c.lat = b.lat
"""
)


def precip_trend_per_cell(
    spark: SparkSession,
    base_dir: str,
    wb: DataFrame | None = None,
) -> DataFrame:
    """Least-squares slope of annual mean precipitation on year, per cell
    with at least three years."""
    wb = _rows(spark, base_dir, wb)
    annual = wb.groupBy("cx", "cy", "year").agg(F.avg(P).alias("_annual"))
    trend = (
        annual.groupBy("cx", "cy")
        .agg(
            F.count(F.lit(1)).cast("int").alias("years"),
            F.regr_slope(F.col("_annual"), F.col("year").cast("double")).alias("slope"),
        )
        .where(F.col("years") >= 3)
    )
    return _coords(trend).select("lon", "lat", "years", "slope")


PRECIP_TREND_PER_CELL_SQL = over_water_balance("""
, annual AS (SELECT lon, lat, year, avg(precipitation) AS a FROM wb GROUP BY lon, lat, year)
SELECT lon, lat, CAST(count(*) AS INT) AS years, regr_slope(a, CAST(year AS DOUBLE)) AS slope
FROM annual GROUP BY lon, lat HAVING count(*) >= 3
""")


def forcing_vs_satellite_correlation(
    spark: SparkSession,
    base_dir: str,
    wb: DataFrame | None = None,
) -> DataFrame:
    """Per cell, Pearson correlation of the land model's rainfall forcing and
    the satellite precipitation across months."""
    wb = _rows(spark, base_dir, wb, "Rainf_f_tavg")
    ok = F.col("Rainf_f_tavg").isNotNull() & ~F.isnan("Rainf_f_tavg")
    x = F.when(ok, F.col("Rainf_f_tavg"))
    y = F.when(ok, F.col(P))
    stats = wb.groupBy("cx", "cy").agg(
        F.count_if(ok).alias("n"),
        F.corr(x, y).alias("_r"),
        F.var_samp(x).alias("_vx"),
        F.var_samp(y).alias("_vy"),
    )
    r = F.when((F.col("n") >= 3) & (F.col("_vx") > 0) & (F.col("_vy") > 0), F.col("_r"))
    return _coords(stats).select("lon", "lat", "n", r.alias("r"))


FORCING_VS_SATELLITE_CORRELATION_SQL = over_water_balance("""
, s AS (
  SELECT lon, lat,
         count(*) FILTER (WHERE Rainf_f_tavg IS NOT NULL AND CAST(Rainf_f_tavg AS VARCHAR) <> 'nan') AS n,
         corr(precipitation, Rainf_f_tavg) FILTER (WHERE Rainf_f_tavg IS NOT NULL AND CAST(Rainf_f_tavg AS VARCHAR) <> 'nan') AS r,
         var_samp(Rainf_f_tavg) FILTER (WHERE Rainf_f_tavg IS NOT NULL AND CAST(Rainf_f_tavg AS VARCHAR) <> 'nan') AS vx,
         var_samp(precipitation) FILTER (WHERE Rainf_f_tavg IS NOT NULL AND CAST(Rainf_f_tavg AS VARCHAR) <> 'nan') AS vy
  FROM wb GROUP BY lon, lat
)
SELECT lon, lat, n, CASE WHEN n >= 3 AND vx > 0 AND vy > 0 THEN r END AS r FROM s
""")


# --- Ranks, percentiles and samples within a month ---------------------------


def precip_rank_percentile(
    spark: SparkSession,
    base_dir: str,
    wb: DataFrame | None = None,
) -> DataFrame:
    """Percentile rank of each cell's precipitation within its month.

    Ranks are computed once per distinct (month, value) by
    :func:`hydrogrid.operators.ranking.value_positions` and joined back to
    the rows, so neither a large month nor a repeated value gathers in one task.
    """
    wb = _rows(spark, base_dir, wb).select("lon", "lat", "year", "month", P)
    positions = value_positions(wb, ["year", "month"], P)
    ranked = wb.join(positions, ["year", "month", P])
    pct = percent_rank_column(F.col("_start"), F.col("_group_rows"))
    return ranked.select("lon", "lat", "year", "month", P, pct.alias("pct"))


PRECIP_RANK_PERCENTILE_SQL = over_water_balance("""
SELECT lon, lat, year, month, precipitation,
       percent_rank() OVER (PARTITION BY year, month ORDER BY precipitation) AS pct
FROM wb
""")


def availability_percentiles(
    spark: SparkSession,
    base_dir: str,
    wb: DataFrame | None = None,
) -> DataFrame:
    """Exact interpolated median and 90th percentile of availability per month.

    Only the distinct values holding the needed positions are read; rows are
    never gathered per month."""
    wb = _rows(spark, base_dir, wb, A).select("year", "month", A)
    positions = value_positions(wb, ["year", "month"], A)
    return positions.groupBy("year", "month").agg(
        interpolated_percentile(A, 0.5).alias("p50"), interpolated_percentile(A, 0.9).alias("p90")
    )


AVAILABILITY_PERCENTILES_SQL = over_water_balance("""
SELECT year, month, quantile_cont(disponibilidade_hidrica, 0.5) AS p50,
       quantile_cont(disponibilidade_hidrica, 0.9) AS p90
FROM wb GROUP BY year, month
""")


def approx_availability_quantiles(
    spark: SparkSession,
    base_dir: str,
    accuracy: int = 10_000,
    wb: DataFrame | None = None,
) -> DataFrame:
    """Approximate median and 90th percentile of availability per month.

    A mergeable quantile sketch per month with relative rank error
    1 / ``accuracy`` (well inside 1%); it aggregates partially before the
    shuffle, so a huge month costs no more than a small one.
    """
    wb = _rows(spark, base_dir, wb, A)
    q = F.percentile_approx(A, [0.5, 0.9], accuracy)
    return wb.groupBy("year", "month").agg(q.alias("_q")).select(
        "year", "month", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90")
    )


def top_driest_cells(
    spark: SparkSession,
    base_dir: str,
    k: int = 10,
    wb: DataFrame | None = None,
) -> DataFrame:
    """Per year, the k cells with the lowest total balance (ties by lon, lat).

    The ranked filter plans as a group limit, so each task forwards at most k
    rows per year to the final ranking.
    """
    wb = _rows(spark, base_dir, wb)
    totals = wb.groupBy("cx", "cy", "year").agg(F.sum(B).alias("balance_total"))
    w = Window.partitionBy("year").orderBy("balance_total", "cx", "cy")
    top = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return _coords(top).select("year", F.col("rank").cast("int"), "lon", "lat", "balance_total")


TOP_DRIEST_CELLS_SQL = over_water_balance("""
, t AS (SELECT lon, lat, year, sum(balanco_hidrico) AS balance_total FROM wb GROUP BY lon, lat, year)
SELECT year, CAST(rank AS INT) AS rank, lon, lat, balance_total FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY balance_total, lon, lat) AS rank FROM t
) WHERE rank <= 10
""")


def stratified_cell_sample(
    spark: SparkSession,
    base_dir: str,
    k: int = 5,
    seed: int = 42,
    wb: DataFrame | None = None,
) -> DataFrame:
    """A uniform random sample of min(k, n) cells per month, fixed by ``seed``.

    Each row gets a seeded pseudo-random key (a hash of the seed and the row
    key); the k smallest keys of a month form a uniform sample without
    replacement. Planned as a group limit, so no month is gathered whole.
    """
    wb = _rows(spark, base_dir, wb)
    r = F.xxhash64(F.lit(seed), "cx", "cy", "year", "month")
    w = Window.partitionBy("year", "month").orderBy(r, "cx", "cy")
    return (
        wb.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= k)
        .select("lon", "lat", "year", "month", B)
    )


# --- Spatial -----------------------------------------------------------------


def neighbour_smoothing(
    spark: SparkSession,
    base_dir: str,
    wb: DataFrame | None = None,
) -> DataFrame:
    """Mean balance over each cell's 3 x 3 neighbourhood in the same month."""
    wb = _rows(spark, base_dir, wb)
    stats = neighbourhood_stats(wb, B, radius=10)
    return _coords(stats).select(
        "lon", "lat", "year", "month", "neighbours", F.col("mean").alias("balance_smooth")
    )


NEIGHBOUR_SMOOTHING_SQL = over_water_balance("""
, k AS (SELECT *, CAST(round(lon * 100) AS INT) AS x, CAST(round(lat * 100) AS INT) AS y FROM wb)
SELECT a.lon, a.lat, a.year, a.month, CAST(count(*) AS INT) AS neighbours,
       avg(b.balanco_hidrico) AS balance_smooth
FROM k a JOIN k b ON a.year = b.year AND a.month = b.month
  AND abs(a.x - b.x) <= 10 AND abs(a.y - b.y) <= 10
GROUP BY a.lon, a.lat, a.year, a.month
""")


def dry_region_components(
    spark: SparkSession,
    base_dir: str,
    wb: DataFrame | None = None,
) -> DataFrame:
    """Per month, connected regions of adjacent cells with a negative balance."""
    wb = _rows(spark, base_dir, wb)
    dry = wb.where(F.col(B) < 0).select("cx", "cy", "year", "month")
    comps = grid_components(dry, step=10)
    return _coords(comps).select(
        "lon",
        "lat",
        "year",
        "month",
        from_hundredths("comp_cx").alias("region_lon"),
        from_hundredths("comp_cy").alias("region_lat"),
        F.col("comp_size").alias("region_cells"),
    )


DRY_REGION_COMPONENTS_SQL = over_water_balance("""
, d AS (
  SELECT lon, lat, year, month, CAST(round(lon * 100) AS INT) AS x, CAST(round(lat * 100) AS INT) AS y
  FROM wb WHERE balanco_hidrico < 0
),
e AS (
  SELECT a.x AS ax, a.y AS ay, b.x AS bx, b.y AS yb, a.year, a.month
  FROM d a JOIN d b ON a.year = b.year AND a.month = b.month
   AND ((a.x = b.x AND abs(a.y - b.y) = 10) OR (a.y = b.y AND abs(a.x - b.x) = 10))
),
reach(year, month, ax, ay, bx, yb) AS (
  SELECT year, month, x, y, x, y FROM d
  UNION
  SELECT r.year, r.month, r.ax, r.ay, e.bx, e.yb
  FROM reach r JOIN e ON r.year = e.year AND r.month = e.month AND r.bx = e.ax AND r.yb = e.ay
)
SELECT d.lon, d.lat, d.year, d.month,
       arg_min(CAST(r.bx AS DOUBLE) / 100, r.bx * 100000 + r.yb) AS region_lon,
       arg_min(CAST(r.yb AS DOUBLE) / 100, r.bx * 100000 + r.yb) AS region_lat,
       count(*) AS region_cells
FROM d JOIN (SELECT DISTINCT year, month, ax, ay, bx, yb FROM reach) r
  ON d.year = r.year AND d.month = r.month AND d.x = r.ax AND d.y = r.ay
GROUP BY d.lon, d.lat, d.year, d.month
""")


# --- User recurrence ---------------------------------------------------------

# Output of the per-cell bucket recurrence.
BUCKET_SCHEMA = "lon double, lat double, year int, month int, balanco_hidrico double, storage double"


def soil_bucket(pdf: pd.DataFrame, capacity: float = 100.0) -> pd.DataFrame:
    """A user recurrence: a soil-water bucket that fills with the monthly
    balance, spills above ``capacity`` and cannot go below empty. Unlike the
    capped availability it has a floor, so it has no window closed form."""
    storage = []
    level = 0.0
    for b in pdf["balanco_hidrico"].to_numpy():
        level = min(max(level + float(b), 0.0), capacity)
        storage.append(level)
    out = pdf[["lon", "lat", "year", "month", "balanco_hidrico"]].copy()
    out["storage"] = storage
    return out


def per_cell_custom_recurrence(
    spark: SparkSession,
    base_dir: str,
    wb: DataFrame | None = None,
) -> DataFrame:
    """Run a user-supplied pandas recurrence over each cell's ordered series."""
    wb = _rows(spark, base_dir, wb).select("cx", "cy", "lon", "lat", "year", "month", B)
    return apply_per_cell(wb, soil_bucket, BUCKET_SCHEMA, by=CELL).select(
        "lon", "lat", "year", "month", B, "storage"
    )


PER_CELL_CUSTOM_RECURRENCE_SQL = over_water_balance("""
, j AS (
  SELECT lon, lat, year, month, balanco_hidrico,
         row_number() OVER (PARTITION BY lon, lat ORDER BY year, month) AS n
  FROM wb
),
bucket AS (
  SELECT lon, lat, n, greatest(least(balanco_hidrico, 100.0), 0.0) AS s FROM j WHERE n = 1
  UNION ALL
  SELECT j.lon, j.lat, j.n, greatest(least(b.s + j.balanco_hidrico, 100.0), 0.0)
  FROM bucket b JOIN j ON j.lon = b.lon AND j.lat = b.lat AND j.n = b.n + 1
)
SELECT j.lon, j.lat, j.year, j.month, j.balanco_hidrico, b.s AS storage
FROM j JOIN bucket b ON j.lon = b.lon AND j.lat = b.lat AND j.n = b.n
""")


# --- Surplus and aridity -----------------------------------------------------


def annual_cap_spill(
    spark: SparkSession,
    base_dir: str,
    cap: float = 100.0,
    wb: DataFrame | None = None,
) -> DataFrame:
    """Per cell and year, the water lost above the availability cap (the
    surplus that leaves the store) and the months in which it spilled.

    The store is folded exactly over each cell's months from the stored
    balance; a month's level before capping is the previous level plus its
    balance, and it spills max(0, that level - cap).
    """
    rows = _rows(spark, base_dir, wb).select("cx", "cy", "year", "month", B)
    store = capped_running_sum(rows, B, CELL, ["year", "month"], cap=cap, out="_s")
    w = Window.partitionBy(*CELL).orderBy("year", "month")
    level = F.coalesce(F.lag("_s").over(w), F.lit(0.0)) + F.col(B)
    per_month = store.withColumn("_spill", F.greatest(level - F.lit(cap), F.lit(0.0)))
    out = per_month.groupBy("cx", "cy", "year").agg(
        F.sum("_spill").alias("spill_total"),
        F.count_if(F.col("_spill") > 0).alias("spill_months"),
        F.count(F.lit(1)).alias("months"),
    )
    return _coords(out).select("lon", "lat", "year", "months", "spill_months", "spill_total")


ANNUAL_CAP_SPILL_SQL = over_water_balance("""
, j AS (
  SELECT lon, lat, year, month, balanco_hidrico AS b,
         row_number() OVER (PARTITION BY lon, lat ORDER BY year, month) AS n
  FROM wb
),
f AS (
  SELECT lon, lat, n, greatest(b - 100.0, 0.0) AS spill, least(b, 100.0) AS s FROM j WHERE n = 1
  UNION ALL
  SELECT j.lon, j.lat, j.n, greatest(f.s + j.b - 100.0, 0.0), least(f.s + j.b, 100.0)
  FROM f JOIN j ON j.lon = f.lon AND j.lat = f.lat AND j.n = f.n + 1
)
SELECT j.lon, j.lat, j.year, count(*) AS months, count_if(coalesce(f.spill > 0, false)) AS spill_months,
       sum(f.spill) AS spill_total
FROM j JOIN f ON j.lon = f.lon AND j.lat = f.lat AND j.n = f.n
GROUP BY j.lon, j.lat, j.year
""")


def aridity_index(spark: SparkSession, base_dir: str, wb: DataFrame | None = None) -> DataFrame:
    """Per cell and year, evapotranspiration over precipitation (the ratio of
    water used to water received); null when the year had no precipitation."""
    wb = _rows(spark, base_dir, wb)
    out = wb.groupBy("cx", "cy", "year").agg(
        F.count(F.lit(1)).alias("months"),
        F.sum(P).alias("precip_total"),
        F.sum(E).alias("evap_total"),
    )
    ratio = F.when(F.col("precip_total") > 0, F.col("evap_total") / F.col("precip_total"))
    return _coords(out).select("lon", "lat", "year", "months", "precip_total", "evap_total", ratio.alias("aridity"))


ARIDITY_INDEX_SQL = over_water_balance("""
SELECT lon, lat, year, count(*) AS months, sum(precipitation) AS precip_total,
       sum(evapotranspiracao) AS evap_total,
       CASE WHEN sum(precipitation) > 0 THEN sum(evapotranspiracao) / sum(precipitation) END AS aridity
FROM wb GROUP BY lon, lat, year
""")
