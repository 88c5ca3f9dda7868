"""Leading spatial patterns of monthly precipitation anomalies."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrogrid import session
from hydrogrid.plans.analytics import monthly_anomaly
from hydrogrid.sources.sinks import stored

#: Patterns with less than this share of the strongest one's variance are rounding noise.
NOISE = 1e-9


def _dense(months: pd.Series, values: pd.Series, n_months: int) -> np.ndarray:
    """One row per cell and one column per month, 0 where a cell has no anomaly."""
    out = np.zeros((len(months), n_months))
    for row, (at, v) in enumerate(zip(months, values)):
        out[row, at] = v
    return out


def leading_patterns(anomalies: DataFrame, k: int = 3, scores_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The ``k`` patterns that explain most of all squared anomalies, and their monthly scores.

    ``anomalies`` has ``lon, lat, year, month, anomaly``, at most one row per
    cell and month; a missing, null or NaN anomaly is 0. Returns the patterns
    (``lon, lat, pattern, weight, share``) and the stored scores (``pattern,
    year, month, score``). There are fewer patterns when the anomalies have a
    lower rank, and none without anomalies. Scores go to ``scores_path``, by
    default a new folder in the shared checkpoint location.

    Cells are many and months few. So each task sums the products of months
    over its cells, and only that table of months by months, whose size
    doesn't depend on the number of cells, is decomposed on the driver. Cells
    get their weights in a second pass over their stored series.
    """
    spark = anomalies.sparkSession
    session.prepare(spark)
    anomalies = anomalies.select("lon", "lat", "year", "month", F.coalesce(F.nanvl("anomaly", F.lit(0.0)), F.lit(0.0)).alias("anomaly"))
    anomalies = stored(anomalies, "anomalies")
    months = [tuple(r) for r in anomalies.select("year", "month").distinct().sort("year", "month").collect()]
    n = len(months)
    number = spark.createDataFrame([(*m, i) for i, m in enumerate(months)], "year int, month int, i int")
    cells = (
        anomalies.join(F.broadcast(number), ["year", "month"])
        .groupBy("lon", "lat")
        .agg(F.collect_list(F.struct("i", "anomaly")).alias("s"))
        .select("lon", "lat", F.col("s.i").alias("at"), F.col("s.anomaly").alias("values"))
    )
    cells = stored(cells, "anomaly-series")

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((n, n))
        for batch in batches:
            dense = _dense(batch["at"], batch["values"], n)
            total += dense.T @ dense
        i, j = np.nonzero(total)
        yield pd.DataFrame({"i": i, "j": j, "v": total[i, j]})

    gram = np.zeros((n, n))
    for i, j, v in cells.select("at", "values").mapInPandas(products, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v")).collect():
        gram[i, j] = v
    variances, vectors = np.linalg.eigh((gram + gram.T) / 2) if n else (np.zeros(0), gram)
    best = [c for c in np.argsort(-variances)[:k] if variances[c] > NOISE * variances.max()]
    scales, vectors = np.sqrt(variances[best]), vectors[:, best]
    shares = variances[best] / max(np.trace(gram), np.finfo(float).tiny)

    scores = spark.createDataFrame(
        [(p + 1, *m, float(scales[p] * vectors[i, p])) for p in range(len(best)) for i, m in enumerate(months)],
        "pattern int, year int, month int, score double",
    )
    scores = stored(scores, "pattern-scores", scores_path)

    def weights(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = _dense(batch["at"], batch["values"], n) @ vectors / scales
            for p, share in enumerate(shares):
                yield pd.DataFrame({"lon": batch["lon"], "lat": batch["lat"], "pattern": p + 1, "weight": found[:, p], "share": share})

    return cells.mapInPandas(weights, "lon double, lat double, pattern int, weight double, share double"), scores


def precipitation_patterns(spark: SparkSession, base_dir: str, k: int = 3, scores_path: str | None = None) -> DataFrame:
    """Weight of each cell in the leading patterns of monthly precipitation anomalies."""
    return leading_patterns(monthly_anomaly(spark, base_dir), k, scores_path)[0]
