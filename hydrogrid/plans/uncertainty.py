"""Error bands of the water availability.

Satellite precipitation comes with a random error. It carries over into the
balance of a month and into the availability of all later months, up to the
cap, behind which earlier errors are lost with the overflow.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrogrid import session
from hydrogrid.functions import units
from hydrogrid.operators.cells import CELL, best_of_both, usable_land, with_cell_keys, with_coordinates
from hydrogrid.plans.water_balance import extract_precip_rows
from hydrogrid.sources.tables import read_table

QUANTILES = (0.05, 0.5, 0.95)
#: Paths followed per cell, a power of two. Probabilities are then right within about 0.003.
PATHS = 4096


def _spread(paths: int) -> np.ndarray:
    """Normal deviates at the van der Corput points: any run of neighbours covers the distribution evenly."""
    points = np.zeros(paths)
    index, step = np.arange(paths), 0.5
    while index.any():
        points += (index & 1) * step
        index, step = index >> 1, step / 2
    draw = NormalDist()
    return np.array([draw.inv_cdf(p + 0.5 / paths) for p in points])


def availability_quantiles(
    balance: np.ndarray, error: np.ndarray, spread: np.ndarray, cap: float = units.AVAILABILITY_CAP, quantiles: tuple[float, ...] = QUANTILES
) -> np.ndarray:
    """Quantiles of ``S[t] = min(S[t-1] + b[t] + e[t], cap)`` with normal errors ``e``, one row per month.

    The paths are kept in order of their sum, and each month deals evenly
    spread deviates to neighbouring paths. That converges much faster than
    independent draws, and the same series always gives the same band.
    """
    at = [min(int(q * len(spread)), len(spread) - 1) for q in quantiles]
    order = np.arange(len(spread))
    masks = np.random.default_rng(len(spread)).integers(0, len(spread), len(balance))
    sums = np.zeros(len(spread))
    out = np.empty((len(balance), len(at)))
    for t, (b, e) in enumerate(zip(balance, error)):
        sums = np.minimum(sums + b, cap) if e == 0 else np.sort(np.minimum(sums + (b + e * spread[order ^ masks[t]]), cap))
        out[t] = sums[at]
    return out


def availability_bands(land: DataFrame, extract: DataFrame, paths: int = PATHS) -> DataFrame:
    """5, 50 and 95 % quantiles of the availability per cell and month.

    The error of a month is the ``randomError`` of the extracted row that its
    precipitation comes from, in the same unit; of equally good rows, the
    smallest valid one. A null, NaN, negative, infinite or fill value counts
    as no error. One shuffle aligns the products, one gathers a cell's months
    (one row each); the paths of a cell live only while it is computed.
    """
    session.prepare(land.sparkSession)
    given = F.col("randomError")
    known = F.when((given >= 0) & (given < float("inf")), given.cast("double")).otherwise(F.lit(float("inf")))
    aligned = best_of_both(
        with_cell_keys(usable_land(land)),
        extract_precip_rows(extract, extra=["randomError"]),
        {"evap": F.struct((-F.col("granule_id")).alias("g"), F.col("Evap_tavg").alias("v"))},
        {"rain": F.struct((-F.col("granule_id")).alias("g"), F.col("value").alias("v"), known.alias("e"))},
    ).where("evap IS NOT NULL AND rain IS NOT NULL")
    months = aligned.select(
        *CELL, "year", "month",
        (units.scale("rain.v", units.PRECIPITATION_FACTOR) - units.scale("evap.v", units.EVAPOTRANSPIRATION_FACTOR)).alias("b"),
        F.when(F.col("rain.e") < float("inf"), units.scale("rain.e", units.PRECIPITATION_FACTOR)).otherwise(0.0).alias("e"),
    )
    series = months.groupBy(*CELL).agg(F.sort_array(F.collect_list(F.struct("year", "month", "b", "e"))).alias("m"))

    @F.pandas_udf("array<struct<p05:double,p50:double,p95:double>>")
    def bands(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        spread = _spread(paths)
        for balances, errors in batches:
            found = (availability_quantiles(b, e, spread) for b, e in zip(balances, errors))
            yield pd.Series([[dict(zip(("p05", "p50", "p95"), row)) for row in rows.tolist()] for rows in found])

    banded = series.withColumn("q", bands(F.col("m.b"), F.col("m.e")))
    rows = banded.select(*CELL, F.explode(F.arrays_zip("m", "q")).alias("r"))
    return with_coordinates(rows).select("lon", "lat", "r.m.year", "r.m.month", "r.q.p05", "r.q.p50", "r.q.p95")


def availability_uncertainty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error band of the availability that follows from the random error of satellite precipitation."""
    return availability_bands(read_table(spark, base_dir, "land_surface"), read_table(spark, base_dir, "precip_extract"))
