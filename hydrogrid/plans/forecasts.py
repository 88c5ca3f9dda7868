"""Learned from earlier years, applied to later ones: balance forecasts and rainfall correction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrogrid.functions.validity import is_usable
from hydrogrid.plans.water_balance import analysis_input, over_water_balance
from hydrogrid.sources.sinks import stored

CELL = ["lon", "lat"]


def _shrinkage(groups: DataFrame) -> float:
    """Rows whose evidence equals that of the prior: the variance within groups
    over the variance between their true means, from (n, mean, var) per group.
    Infinite when the means differ no more than chance explains."""
    r = groups.agg(
        (F.sum(F.when(F.col("n") > 1, F.col("var") * (F.col("n") - 1))) / F.sum(F.when(F.col("n") > 1, F.col("n") - 1))).alias("within"),
        F.avg(F.col("mean") ** 2).alias("spread"),
        F.avg(1 / F.col("n")).alias("share"),
    ).first()
    if r["within"] is None:
        return 1.0
    between = r["spread"] - r["within"] * r["share"]
    return r["within"] / between if between > 0 else float("inf")


def forecast_balance(rows: DataFrame, year: int) -> DataFrame:
    """Balance of each cell and month of ``year``, from (lon, lat, year, month, balanco_hidrico) of earlier years.

    The forecast is the mean of all cells in that calendar month, plus the
    cell's own departure from it, plus the departure of the cell in that month.
    Each departure is shrunk towards zero by how few rows support it and by how
    much such departures vary beyond chance (empirical Bayes), so a cell with a
    short history leans on the others.
    """
    history = rows.where(F.col("year") < year).select(*CELL, "month", F.col("balanco_hidrico").alias("y")).where(is_usable("y"))
    per_month = history.groupBy(*CELL, "month").agg(F.count("y").alias("n"), F.avg("y").alias("mean"), F.coalesce(F.var_samp("y"), F.lit(0.0)).alias("var"))
    # Read several times below.
    per_month = stored(per_month, "monthly_means")
    # At most twelve rows.
    season = F.broadcast(per_month.groupBy("month").agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("season")))
    departures = per_month.join(season, "month").withColumn("mean", F.col("mean") - F.col("season"))
    total = F.sum("n")
    cells = departures.groupBy(*CELL).agg(total.alias("n"), (F.sum(F.col("n") * F.col("mean")) / total).alias("mean"), F.sum(F.col("var") * (F.col("n") - 1) + F.col("n") * F.col("mean") ** 2).alias("squares"))
    cells = cells.withColumn("var", F.when(F.col("n") > 1, (F.col("squares") - F.col("n") * F.col("mean") ** 2) / (F.col("n") - 1)).otherwise(0.0))
    offset = cells.select(*CELL, (F.col("mean") * F.col("n") / (F.col("n") + F.lit(_shrinkage(cells)))).alias("offset"))
    own = departures.join(offset, CELL).withColumn("mean", F.col("mean") - F.col("offset"))
    own = own.select(*CELL, "month", (F.col("mean") * F.col("n") / (F.col("n") + F.lit(_shrinkage(own)))).alias("own"))
    wanted = offset.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    known = wanted.join(season, "month", "left").join(own, [*CELL, "month"], "left")
    predicted = F.coalesce("season", F.lit(0.0)) + F.col("offset") + F.coalesce("own", F.lit(0.0))
    return known.select(*CELL, F.lit(year).alias("year"), "month", predicted.alias("predicted"))


def balance_forecast(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """The water balance of every cell and month of the coming year."""
    return forecast_balance(analysis_input(spark, base_dir), year)


def correct_rainfall(rows: DataFrame, last_year: int) -> DataFrame:
    """Map modelled rainfall to the satellite's distribution, cell by cell.

    ``rows``: lon, lat, year, month, model, satellite. Up to ``last_year``, the
    sorted values of both are paired by rank; later model values are read off
    the line through these pairs. A cell's pairs are at most its months.
    """
    cell = Window.partitionBy(*CELL)
    early = rows.where(F.col("year") <= last_year).groupBy(*CELL).agg(F.sort_array(F.collect_list("model")).alias("x"), F.sort_array(F.collect_list("satellite")).alias("y"))
    pairs = early.select(*CELL, F.inline(F.arrays_zip("x", "y"))).groupBy(*CELL, "x").agg(F.avg("y").alias("y"))
    knots = pairs.select(*CELL, F.col("x").alias("model"), F.struct("x", "y").alias("knot"), F.lit(0).alias("asked"))
    later = rows.where(F.col("year") > last_year).withColumn("asked", F.lit(1))
    line = cell.orderBy("model", "asked")
    placed = knots.unionByName(later, allowMissingColumns=True).withColumns(
        {
            "low": F.last("knot", ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, 0)),
            "high": F.first("knot", ignorenulls=True).over(line.rowsBetween(0, Window.unboundedFollowing)),
        }
    ).where((F.col("asked") == 1) & (F.col("low").isNotNull() | F.col("high").isNotNull()))
    step = (F.col("model") - F.col("low.x")) / (F.col("high.x") - F.col("low.x"))
    between = F.col("low.y") + step * (F.col("high.y") - F.col("low.y"))
    corrected = F.when(F.col("low").isNull(), F.col("high.y")).when(F.col("high").isNull() | (F.col("model") == F.col("low.x")), F.col("low.y")).otherwise(F.least("high.y", between))
    return placed.select(*CELL, "year", "month", "model", "satellite", corrected.alias("corrected"))


def rainfall_bias_correction(spark: SparkSession, base_dir: str, last_year: int = 2021) -> DataFrame:
    """The land model's rainfall after ``last_year`` in the satellite's distribution."""
    wb = analysis_input(spark, base_dir, variables=["Rainf_f_tavg"]).where(is_usable("Rainf_f_tavg"))
    return correct_rainfall(wb.select(*CELL, "year", "month", F.col("Rainf_f_tavg").alias("model"), F.col("precipitation").alias("satellite")), last_year)


RAINFALL_BIAS_CORRECTION_SQL = over_water_balance("""
, r AS (SELECT lon, lat, year, month, Rainf_f_tavg AS model, precipitation AS satellite FROM wb
        WHERE Rainf_f_tavg IS NOT NULL AND CAST(Rainf_f_tavg AS VARCHAR) <> 'nan'),
a AS (SELECT lon, lat, model, row_number() OVER (PARTITION BY lon, lat ORDER BY model) AS k FROM r WHERE year <= 2021),
b AS (SELECT lon, lat, satellite, row_number() OVER (PARTITION BY lon, lat ORDER BY satellite) AS k FROM r WHERE year <= 2021),
p AS (SELECT lon, lat, model AS x, avg(satellite) AS y FROM a JOIN b USING (lon, lat, k) GROUP BY ALL),
n AS (SELECT r.*, max(p.x) FILTER (p.x <= r.model) AS x0, min(p.x) FILTER (p.x >= r.model) AS x1,
             max_by(p.y, p.x) FILTER (p.x <= r.model) AS y0, min_by(p.y, p.x) FILTER (p.x >= r.model) AS y1
      FROM r JOIN p USING (lon, lat) WHERE r.year > 2021 GROUP BY ALL)
SELECT lon, lat, year, month, model, satellite,
       CASE WHEN x0 IS NULL THEN y1 WHEN x1 IS NULL OR x0 = x1 THEN y0
            ELSE y0 + (model - x0) / (x1 - x0) * (y1 - y0) END AS corrected
FROM n
""")
