"""Connected components, within a task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrogrid.llm.storage import stored


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of linked items; ``labels`` holds the smallest item of each item's group."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while True:
            further = labels[labels]
            if (further == labels).all():
                break
            labels = further


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id that occurs in links (a, b): the smallest id it can reach.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest one it knows, then every node joins its smaller
    neighbours to their smallest. The number of rounds grows with the
    logarithm of a component's size, whatever its shape. Each round is written
    to the shared checkpoint folder; minima are combined before they are
    shuffled, and adaptive execution splits the joins of nodes with very many
    neighbours.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.where("m < u")).where("u <> v").distinct()
        small = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = stored(large.join(small, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(small).where("u <> v").distinct(), "links")
