"""Spatial operators on the 0.1-degree grid: neighbourhoods and connected
regions. Cells are addressed by whole hundredths of a degree (``cx``, ``cy``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrogrid import session
from hydrogrid.sources.sinks import stored


#: Rows whose neighbourhoods one task computes, on average.
TASK_ROWS = 50_000


def neighbourhood_stats(
    df: DataFrame, value: str, keys: Sequence[str] = ("year", "month"), radius: int = 10
) -> DataFrame:
    """For each row, count and mean of ``value`` over rows with the same
    ``keys`` whose cx and cy both differ from its own by at most ``radius``
    (itself included).

    A self-join on square tiles, each four times ``radius`` wide. A row is
    looked up in its own tile only; as a neighbour it is sent to every tile
    that its surroundings touch, on a full grid 2.25 on average. The number of
    partitions follows from the number of rows, so a task needs as much memory
    for a large table as for a small one. The aggregation groups by keys that
    include the join keys, so it needs no second shuffle. Both sides read the
    same stored rows, so ``df`` is computed once.
    """
    keys, width = list(keys), 4 * radius
    df = stored(df.select(*keys, "cx", "cy", value), "neighbourhoods")
    parts = max(1, -(-df.count() // TASK_ROWS))

    def touched(c: str) -> Column:
        return F.explode(F.sequence(F.floor((F.col(c) - radius) / width), F.floor((F.col(c) + radius) / width)))

    src = df.select(*keys, F.col("cx").alias("_sx"), F.col("cy").alias("_sy"), F.col(value).alias("_v"))
    src = src.withColumn("_tx", touched("_sx")).withColumn("_ty", touched("_sy"))
    dst = df.select(*keys, "cx", "cy").withColumns(
        {"_tx": F.floor(F.col("cx") / width), "_ty": F.floor(F.col("cy") / width)}
    )
    tile = [*keys, "_tx", "_ty"]
    near = (F.abs(F.col("_sx") - F.col("cx")) <= radius) & (F.abs(F.col("_sy") - F.col("cy")) <= radius)
    # These rows take far more room in memory than in files, so neither side is broadcast.
    return (
        dst.repartition(parts, *tile)
        .join(src.repartition(parts, *tile).hint("merge"), tile)
        .where(near)
        .groupBy(*tile, "cx", "cy")
        .agg(F.count(F.lit(1)).cast("int").alias("neighbours"), F.avg("_v").alias("mean"))
        .drop("_tx", "_ty")
    )


def _node_id(year, month, cx, cy):
    mi = F.col(year).cast("long") * 12 + F.col(month)
    return (
        F.shiftleft(mi, 32)
        + F.shiftleft(F.col(cx).cast("long") + 32768, 16)
        + (F.col(cy).cast("long") + 32768)
    )


def _decode_cx(node):
    return (F.shiftright(node, 16).bitwiseAND(0xFFFF) - 32768).cast("int")


def _decode_cy(node):
    return (node.bitwiseAND(0xFFFF) - 32768).cast("int")


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the node's smallest
    neighbourhood member (itself included)."""
    m = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = edges.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _both_ways(out)


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smaller = edges.where(F.col("v") < F.col("u"))
    m = smaller.groupBy("u").agg(F.min("v").alias("m"))
    spokes = smaller.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select(F.col("u"), F.col("m").alias("v"))
    out = spokes.unionByName(own).where(F.col("u") != F.col("v"))
    return _both_ways(out)


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of edges and a hash of the whole set, equal for equal sets."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def component_labels(one_way: DataFrame) -> DataFrame:
    """The smallest node that each node of a graph is connected with.

    ``one_way`` has one row ``u, v`` (numbers) per link, in either direction.
    Components are found by alternating large-star and small-star rounds
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014),
    which turn every component into a star around its smallest node in a
    number of rounds logarithmic in its size, whatever its shape. Each round
    is checkpointed to the shared checkpoint folder to cut lineage; the loop
    ends when a round changes no edge, which one small aggregate per round
    shows. Returns ``u, label``; nodes without links are not in it.
    """
    session.checkpoint_root(one_way.sparkSession)
    edges = _both_ways(one_way).checkpoint()
    before, now = None, _fingerprint(edges)
    while now != before:
        edges = _small_star(_large_star(edges)).checkpoint()
        before, now = now, _fingerprint(edges)
    return edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("label"))


def grid_components(df: DataFrame, step: int = 10) -> DataFrame:
    """Connected components of grid cells per (year, month) under 4-adjacency
    (same cx and cy differing by ``step``, or the reverse).

    Node ids order cells of a month by (cx, cy), so each component's label is
    its smallest (lon, then lat) cell; :func:`component_labels` finds them.

    Returns ``cx, cy, year, month, comp_cx, comp_cy, comp_size``.
    """
    nodes = df.select("cx", "cy", "year", "month").distinct().withColumn(
        "id", _node_id("year", "month", "cx", "cy")
    )
    a = nodes.alias("a")
    right = nodes.select(
        "year", "month", (F.col("cx") - step).alias("cx"), "cy", F.col("id").alias("nid")
    )
    up = nodes.select(
        "year", "month", "cx", (F.col("cy") - step).alias("cy"), F.col("id").alias("nid")
    )
    one_way = a.join(right, ["year", "month", "cx", "cy"]).select(F.col("id").alias("u"), F.col("nid").alias("v"))
    one_way = one_way.unionByName(
        a.join(up, ["year", "month", "cx", "cy"]).select(F.col("id").alias("u"), F.col("nid").alias("v"))
    )
    centre = component_labels(one_way)
    labels = nodes.select("id").join(centre.withColumnRenamed("u", "id"), "id", "left").select(
        "id", F.coalesce("label", "id").alias("label")
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("comp_size"))
    return (
        nodes.join(labels, "id")
        .join(sizes, "label")
        .select(
            "cx",
            "cy",
            "year",
            "month",
            _decode_cx(F.col("label")).alias("comp_cx"),
            _decode_cy(F.col("label")).alias("comp_cy"),
            "comp_size",
        )
    )
