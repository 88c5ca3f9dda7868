"""Jobs over the precipitation tables: time repair, source agreement and
coverage against the land table, gap filling, the standardised
precipitation index, and checks and summaries of the extracted granules."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrogrid import schemas, session
from hydrogrid.functions.coords import STUDY_BOX, hundredths
from hydrogrid.functions.timefn import repair_misread_offset
from hydrogrid.functions.validity import FILL_VALUE, is_fill, is_usable
from hydrogrid.operators import quality
from hydrogrid.operators.cells import (
    CELL,
    CELL_MONTH,
    precip_cell_months,
    usable_land,
    usable_precip,
    with_coordinates,
)
from hydrogrid.operators.series import with_month_index
from hydrogrid.plans.water_balance import EXTRACT_BEST_CTE, PRECIP_BEST_CTE, extract_precip_rows
from hydrogrid.sources.tables import read_table

PRECIP = schemas.PRECIP_PRODUCT


def _tables(spark: SparkSession, base_dir: str, *names: str):
    session.prepare(spark)
    return [read_table(spark, base_dir, n) for n in names]


def _month_of_index(mi):
    return (
        F.floor((mi - 1) / 12).cast("int").alias("year"),
        (F.pmod(mi - 1, F.lit(12)) + 1).cast("int").alias("month"),
    )


# --- Downloaded precipitation ------------------------------------------------


def precip_time_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode times that hold seconds since 1980-01-06 misread as
    milliseconds since 1970, and flag rows whose decoded month agrees with
    their year and month columns."""
    (precip,) = _tables(spark, base_dir, "precip_monthly")
    fixed = precip.withColumn("time", repair_misread_offset("time"))
    consistent = (F.year("time") == F.col("year")) & (F.month("time") == F.col("month"))
    return fixed.select(*precip.columns, consistent.alias("consistent"))


PRECIP_TIME_REPAIR_SQL = """
WITH r AS (SELECT * REPLACE (to_timestamp(epoch_ms(time) + 315964800) AS time) FROM precip_monthly)
SELECT *, year(time AT TIME ZONE 'UTC') = year AND month(time AT TIME ZONE 'UTC') = month AS consistent
FROM r
"""


def coverage_sides(land: DataFrame, precip: DataFrame) -> DataFrame:
    """Distinct cell-months inside the study box with ``side``: 1 land only,
    2 precipitation only, 3 both. One shuffle of the key columns only."""
    land_keys = usable_land(land, STUDY_BOX).select(
        hundredths("lon").alias("cx"), hundredths("lat").alias("cy"), "year", "month", F.lit(1).alias("_s")
    )
    precip_keys = usable_precip(precip, STUDY_BOX).select(*CELL_MONTH, F.lit(2).alias("_s"))
    return land_keys.unionByName(precip_keys).groupBy(*CELL_MONTH).agg(F.bit_or("_s").alias("side"))


def coverage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: cells on the land side, the precipitation side, both, and one only."""
    land, precip = _tables(spark, base_dir, "land_surface", "precip_monthly")
    sides = coverage_sides(land, precip)
    s = F.col("side")
    return sides.groupBy("year", "month").agg(
        F.count_if(s.isin(1, 3)).alias("land_cells"),
        F.count_if(s.isin(2, 3)).alias("precip_cells"),
        F.count_if(s == 3).alias("joined"),
        F.count_if(s == 1).alias("land_only"),
        F.count_if(s == 2).alias("precip_only"),
    )


_SIDES_SQL = """
WITH l AS (
  SELECT DISTINCT lon, lat, year, month FROM land_surface
  WHERE Evap_tavg IS NOT NULL AND CAST(Evap_tavg AS VARCHAR) <> 'nan'
    AND lon BETWEEN -73.99 AND -34.79 AND lat BETWEEN -33.75 AND 5.27
), p AS (
  SELECT DISTINCT round(CAST(lon AS DOUBLE), 2) AS lon, round(CAST(lat AS DOUBLE), 2) AS lat, year, month
  FROM precip_monthly
  WHERE precipitation IS NOT NULL AND CAST(precipitation AS VARCHAR) <> 'nan'
    AND CAST(lon AS DOUBLE) BETWEEN -73.99 AND -34.79 AND CAST(lat AS DOUBLE) BETWEEN -33.75 AND 5.27
), f AS (
  SELECT coalesce(l.lon, p.lon) AS lon, coalesce(l.lat, p.lat) AS lat,
         coalesce(l.year, p.year) AS year, coalesce(l.month, p.month) AS month,
         l.lon IS NOT NULL AS in_l, p.lon IS NOT NULL AS in_p
  FROM l FULL OUTER JOIN p ON l.lon = p.lon AND l.lat = p.lat AND l.year = p.year AND l.month = p.month
)
"""

COVERAGE_REPORT_SQL = _SIDES_SQL + """
SELECT year, month, count_if(coalesce(in_l, false)) AS land_cells, count_if(coalesce(in_p, false)) AS precip_cells,
       count_if(coalesce(in_l AND in_p, false)) AS joined, count_if(coalesce(in_l AND NOT in_p, false)) AS land_only,
       count_if(coalesce(in_p AND NOT in_l, false)) AS precip_only
FROM f GROUP BY year, month
"""


def unmatched_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cell-months inside the study box that only one source provides."""
    land, precip = _tables(spark, base_dir, "land_surface", "precip_monthly")
    sides = coverage_sides(land, precip).where(F.col("side") != 3)
    side = F.when(F.col("side") == 1, F.lit("land")).otherwise(F.lit("precip"))
    return with_coordinates(sides).select("lon", "lat", "year", "month", side.alias("side"))


UNMATCHED_CELLS_SQL = _SIDES_SQL + """
SELECT lon, lat, year, month, CASE WHEN in_l THEN 'land' ELSE 'precip' END AS side
FROM f WHERE NOT (in_l AND in_p)
"""


def precip_source_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Downloaded versus locally extracted precipitation per cell-month."""
    precip, extract = _tables(spark, base_dir, "precip_monthly", "precip_extract")
    down = usable_precip(precip, STUDY_BOX).withColumn("_src", F.lit(0))
    ext = extract_precip_rows(extract, STUDY_BOX).withColumn("_src", F.lit(1))
    order = F.struct(-F.col("granule_id"), F.col("value"))
    both = (
        down.unionByName(ext)
        .groupBy(*CELL_MONTH)
        .agg(
            F.min_by(F.when(F.col("_src") == 0, F.col("value")), F.when(F.col("_src") == 0, order)).alias("_d"),
            F.min_by(F.when(F.col("_src") == 1, F.col("value")), F.when(F.col("_src") == 1, order)).alias("_e"),
        )
        .where(F.col("_d").isNotNull() & F.col("_e").isNotNull())
    )
    d, e = F.col("_d").cast("double"), F.col("_e").cast("double")
    return with_coordinates(both).select(
        "lon", "lat", "year", "month", d.alias("downloaded"), e.alias("extracted"), (e - d).alias("diff")
    )


PRECIP_SOURCE_AGREEMENT_SQL = f"""
WITH {PRECIP_BEST_CTE.replace("precip_best AS", "dl AS", 1)},
{EXTRACT_BEST_CTE.replace("precip_best AS", "ex AS", 1)}
SELECT d.lon, d.lat, d.year, d.month, CAST(d.precipitation AS DOUBLE) AS downloaded,
       CAST(e.precipitation AS DOUBLE) AS extracted,
       CAST(e.precipitation AS DOUBLE) - CAST(d.precipitation AS DOUBLE) AS diff
FROM dl d JOIN ex e ON d.lon = e.lon AND d.lat = e.lat AND d.year = e.year AND d.month = e.month
"""


def gap_filled_precipitation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cell's precipitation series with missing months between its first
    and last present month filled by linear interpolation."""
    (precip,) = _tables(spark, base_dir, "precip_monthly")
    series = with_month_index(precip_cell_months(precip, STUDY_BOX)).withColumn(
        "value", F.col("value").cast("double")
    )
    w = Window.partitionBy(*CELL).orderBy("_mi")
    staged = series.withColumns({"_nmi": F.lead("_mi").over(w), "_nv": F.lead("value").over(w)})
    v, mi, nmi, nv = F.col("value"), F.col("_mi"), F.col("_nmi"), F.col("_nv")
    present = F.array(F.struct(mi.alias("m"), v.alias("p"), F.lit(False).alias("filled")))
    gap = F.transform(
        F.sequence(mi + 1, nmi - 1),
        lambda m: F.struct(
            m.alias("m"), (v + (nv - v) * (m - mi) / (nmi - mi)).alias("p"), F.lit(True).alias("filled")
        ),
    )
    rows = F.when(nmi - mi > 1, F.concat(present, gap)).otherwise(present)
    out = staged.select(*CELL, F.inline(rows))
    return with_coordinates(out).select(
        "lon", "lat", *_month_of_index(F.col("m")), F.col("p").alias("precipitation"), "filled"
    )


GAP_FILLED_PRECIPITATION_SQL = f"""
WITH {PRECIP_BEST_CTE},
s AS (
  SELECT lon, lat, year * 12 + month AS mi, CAST(precipitation AS DOUBLE) AS v,
         lead(year * 12 + month) OVER w AS nmi, lead(CAST(precipitation AS DOUBLE)) OVER w AS nv
  FROM precip_best WINDOW w AS (PARTITION BY lon, lat ORDER BY year * 12 + month)
)
SELECT lon, lat, year, month, CAST(precipitation AS DOUBLE) AS precipitation, false AS filled FROM precip_best
UNION ALL
SELECT lon, lat, CAST((m - 1) // 12 AS INT) AS year, CAST((m - 1) % 12 + 1 AS INT) AS month,
       v + (nv - v) * (m - mi) / (nmi - mi) AS precipitation, true AS filled
FROM s, LATERAL unnest(range(mi + 1, nmi)) AS t(m)
WHERE nmi - mi > 1
"""


# --- Standardised precipitation index ----------------------------------------


def _gamma_p(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Regularised lower incomplete gamma P(a, x), vectorised: a power series
    below a + 1 and a continued fraction (modified Lentz) above."""
    a = np.asarray(a, dtype=float)
    x = np.asarray(x, dtype=float)
    out = np.full(np.broadcast(a, x).shape, np.nan)
    ok = np.isfinite(a) & np.isfinite(x) & (a > 0) & (x >= 0)
    log_front = np.where(ok & (x > 0), a * np.log(np.where(x > 0, x, 1.0)) - x, 0.0)
    lgam = _lgamma(a)
    series = ok & (x < a + 1)
    if series.any():
        ap = a.copy()
        term = np.where(series, 1.0 / np.where(a > 0, a, 1.0), 0.0)
        total = term.copy()
        for _ in range(500):
            ap = ap + 1.0
            term = term * np.where(series, x / ap, 0.0)
            total = total + term
        val = total * np.exp(log_front - lgam)
        out = np.where(series, np.where(x == 0, 0.0, val), out)
    frac = ok & ~series
    if frac.any():
        tiny = 1e-300
        b = x + 1.0 - a
        c = np.full_like(b, 1.0 / tiny)
        d = 1.0 / np.where(np.abs(b) < tiny, tiny, b)
        h = d.copy()
        for i in range(1, 500):
            an = -i * (i - a)
            b = b + 2.0
            d = an * d + b
            d = np.where(np.abs(d) < tiny, tiny, d)
            c = b + an / c
            c = np.where(np.abs(c) < tiny, tiny, c)
            d = 1.0 / d
            h = h * d * c
        q = np.exp(log_front - lgam) * h
        out = np.where(frac, 1.0 - q, out)
    return np.clip(out, 0.0, 1.0)


def _lgamma(a: np.ndarray) -> np.ndarray:
    import math

    flat = [math.lgamma(v) if np.isfinite(v) and v > 0 else np.nan for v in np.ravel(a)]
    return np.array(flat, dtype=float).reshape(np.shape(a))


# Coefficients of Acklam's rational approximation to the inverse standard
# normal CDF (relative error below 1.2e-9): numerator and denominator of the
# central region, then of the tails, and the tail breakpoint.
_NORM_A = (-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
           1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00)
_NORM_B = (-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
           6.680131188771972e01, -1.328068155288572e01)
_NORM_C = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
           -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00)
_NORM_D = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00,
           3.754408661907416e00)
_NORM_P_LOW = 0.02425


def _poly(coeffs, x):
    out = np.zeros_like(x)
    for c in coeffs:
        out = out * x + c
    return out


def _norm_ppf(p: np.ndarray) -> np.ndarray:
    """Inverse standard normal CDF, vectorised; NaN outside (0, 1)."""
    p = np.asarray(p, dtype=float)
    out = np.full(p.shape, np.nan)
    inside = np.isfinite(p) & (p > 0) & (p < 1)
    low = inside & (p < _NORM_P_LOW)
    high = inside & (p > 1 - _NORM_P_LOW)
    mid = inside & ~low & ~high
    q = p - 0.5
    r = q * q
    out = np.where(mid, _poly(_NORM_A, r) * q / (_poly(_NORM_B, r) * r + 1.0), out)
    ql = np.sqrt(-2.0 * np.log(np.where(low, p, 0.5)))
    out = np.where(low, _poly(_NORM_C, ql) / (_poly(_NORM_D, ql) * ql + 1.0), out)
    qh = np.sqrt(-2.0 * np.log(np.where(high, 1.0 - p, 0.5)))
    out = np.where(high, -_poly(_NORM_C, qh) / (_poly(_NORM_D, qh) * qh + 1.0), out)
    return out


@F.pandas_udf(T.DoubleType())
def _spi_udf(x: pd.Series, alpha: pd.Series, beta: pd.Series, q: pd.Series) -> pd.Series:
    xv = x.to_numpy(dtype=float)
    g = _gamma_p(alpha.to_numpy(dtype=float), np.where(xv > 0, xv, 0.0) / beta.to_numpy(dtype=float))
    qv = q.to_numpy(dtype=float)
    h = np.where(xv > 0, qv + (1.0 - qv) * g, qv)
    return pd.Series(_norm_ppf(h))


def spi_gamma_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardised precipitation index per cell-month.

    For each cell and calendar month, a gamma distribution is fitted to the
    positive precipitation values across years (Thom's maximum-likelihood
    approximation, from built-in aggregates), mixed with the share of zero
    months; the index is the standard normal quantile of each month's
    cumulative probability. Fits with fewer than two positive years or no
    spread are left null.
    """
    (precip,) = _tables(spark, base_dir, "precip_monthly")
    rows = precip_cell_months(precip, STUDY_BOX).withColumn(
        "value", F.col("value").cast("double")
    )
    w = Window.partitionBy("cx", "cy", "month")
    pos = F.when(F.col("value") > 0, F.col("value"))
    staged = rows.select(
        *CELL_MONTH,
        "value",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.count(pos).over(w).alias("_np"),
        F.avg(pos).over(w).alias("_mean"),
        F.avg(F.log(pos)).over(w).alias("_mlog"),
    )
    a_stat = F.log("_mean") - F.col("_mlog")
    alpha = (1 + F.sqrt(1 + 4 * a_stat / 3)) / (4 * a_stat)
    fitted = staged.withColumns(
        {
            "alpha": F.when((F.col("_np") >= 2) & (a_stat > 0), alpha),
            "q": (F.col("_n") - F.col("_np")) / F.col("_n"),
        }
    ).withColumn("beta", F.col("_mean") / F.col("alpha"))
    spi = F.when(F.col("alpha").isNotNull(), _spi_udf("value", "alpha", "beta", "q"))
    return with_coordinates(fitted).select(
        "lon", "lat", "year", "month", F.col("value").alias("precipitation"), "alpha", "beta", spi.alias("spi")
    )


# --- Extracted granules ------------------------------------------------------


def liquid_precipitation_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Liquid and solid parts of extracted precipitation, from the
    probability of liquid precipitation."""
    (extract,) = _tables(spark, base_dir, "precip_extract")
    prob = F.col("probabilityLiquidPrecipitation")
    ok = (
        is_usable("precipitation", FILL_VALUE)
        & is_usable(prob, FILL_VALUE)
        & (prob >= 0)
        & (prob <= 100)
    )
    liquid = F.col("precipitation").cast("double") * prob.cast("double") / 100.0
    return extract.where(ok).select(
        "time_bnds",
        "latitude",
        "longitude",
        "granule_id",
        liquid.alias("liquid"),
        (F.col("precipitation").cast("double") - liquid).alias("solid"),
    )


def _valid_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND CAST({c} AS VARCHAR) <> 'nan' AND {c} <> CAST(-9999.9 AS FLOAT))"


LIQUID_PRECIPITATION_SPLIT_SQL = f"""
SELECT time_bnds, latitude, longitude, granule_id,
       CAST(precipitation AS DOUBLE) * CAST(probabilityLiquidPrecipitation AS DOUBLE) / 100.0 AS liquid,
       CAST(precipitation AS DOUBLE)
         - CAST(precipitation AS DOUBLE) * CAST(probabilityLiquidPrecipitation AS DOUBLE) / 100.0 AS solid
FROM precip_extract
WHERE {_valid_sql('precipitation')} AND {_valid_sql('probabilityLiquidPrecipitation')}
  AND probabilityLiquidPrecipitation BETWEEN 0 AND 100
"""


def quarantine_invalid_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extracted layer values that are fill values, NaN or out of range."""
    extract, units = _tables(spark, base_dir, "precip_extract", "variable_units")
    return quality.failures(
        extract,
        units,
        PRECIP,
        schemas.PRECIP_LAYERS,
        ["time_bnds", "latitude", "longitude", "granule_id"],
        check_fill=True,
        require_entry=False,
        with_value=False,
    )


def split_valid_extract(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(validated rows without any failure, quarantined failures)."""
    extract, units = _tables(spark, base_dir, "precip_extract", "variable_units")
    checked = quality.with_ranges(extract, units, PRECIP, schemas.PRECIP_LAYERS)
    bad = quality.any_failure(schemas.PRECIP_LAYERS, check_fill=True, require_entry=False)
    return checked.where(~bad).select(*extract.columns), quarantine_invalid_extract(spark, base_dir)


QUARANTINE_INVALID_EXTRACT_SQL = f"""
WITH u AS (
  SELECT time_bnds, latitude, longitude, granule_id, variable, value
  FROM precip_extract
  UNPIVOT (value FOR variable IN ({", ".join(schemas.PRECIP_LAYERS)}))
), r AS (
  SELECT u.*, CASE
      WHEN u.value = CAST(-9999.9 AS FLOAT) THEN 'fill'
      WHEN CAST(u.value AS VARCHAR) = 'nan' THEN 'nan'
      WHEN (v.valid_min IS NOT NULL AND CAST(u.value AS DOUBLE) < v.valid_min)
        OR (v.valid_max IS NOT NULL AND CAST(u.value AS DOUBLE) > v.valid_max) THEN 'out_of_range'
    END AS reason
  FROM u LEFT JOIN variable_units v ON v.variable = u.variable AND v.short_name = 'PRECIP_M_V7'
)
SELECT time_bnds, latitude, longitude, granule_id, variable, reason FROM r WHERE reason IS NOT NULL
"""


def extract_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per extracted granule: valid, fill, NaN and null precipitation counts,
    mean rate, mean quality index and whether the error layer is missing."""
    (extract,) = _tables(spark, base_dir, "precip_extract")
    p = F.col("precipitation")
    valid = is_usable(p, FILL_VALUE)
    qi = F.col("precipitationQualityIndex")
    return extract.groupBy("granule_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(valid).alias("precip_valid"),
        F.count_if(is_fill(p, FILL_VALUE)).alias("precip_fill"),
        F.count_if(F.isnan(p)).alias("precip_nan"),
        F.count_if(p.isNull()).alias("precip_null"),
        F.avg(F.when(valid, p.cast("double"))).alias("precip_mean"),
        F.avg(F.when(is_usable(qi, FILL_VALUE), qi.cast("double"))).alias("qi_mean"),
        (F.count("randomError") == 0).alias("lacks_error"),
    )


EXTRACT_QUALITY_SUMMARY_SQL = f"""
SELECT granule_id, count(*) AS rows,
       count_if(coalesce({_valid_sql('precipitation')}, false)) AS precip_valid,
       count_if(coalesce(precipitation = CAST(-9999.9 AS FLOAT), false)) AS precip_fill,
       count_if(coalesce(CAST(precipitation AS VARCHAR) = 'nan', false)) AS precip_nan,
       count_if(coalesce(precipitation IS NULL, false)) AS precip_null,
       avg(CAST(precipitation AS DOUBLE)) FILTER (WHERE {_valid_sql('precipitation')}) AS precip_mean,
       avg(CAST(precipitationQualityIndex AS DOUBLE)) FILTER (WHERE {_valid_sql('precipitationQualityIndex')}) AS qi_mean,
       count(randomError) = 0 AS lacks_error
FROM precip_extract GROUP BY granule_id
"""
