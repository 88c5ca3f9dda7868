"""Join helpers: size-checked broadcasts, box membership, and interval joins on
a binary tree over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count a dimension table may have to be broadcast.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it is proven small.

    The row count is checked with a count over the (small) dimension table;
    above the bound the table is returned unchanged, so Spark plans a shuffle
    join (and adaptive execution can still broadcast it if it turns out small).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def within_boxes(rows: DataFrame, boxes: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Pair each row with every box containing it (edges inclusive).

    Boxes are split into the 1-degree blocks they touch and joined on the
    block of the row, so the join is an equi-join whatever the number of
    boxes; the exact edge test runs after it.
    """
    blocks = boxes.select(
        "*",
        F.explode(F.sequence(F.floor("lon_min"), F.floor("lon_max"))).alias("_bx"),
    ).select("*", F.explode(F.sequence(F.floor("lat_min"), F.floor("lat_max"))).alias("_by"))
    blocks = bounded_broadcast(blocks)
    keyed = rows.withColumns({"_bx": F.floor(lon), "_by": F.floor(lat)})
    return (
        keyed.join(blocks, ["_bx", "_by"])
        .where(
            (F.col(lon) >= F.col("lon_min"))
            & (F.col(lon) <= F.col("lon_max"))
            & (F.col(lat) >= F.col("lat_min"))
            & (F.col(lat) <= F.col("lat_max"))
        )
        .drop("_bx", "_by")
    )


def month_buckets(start_ts: Column, end_ts: Column) -> Column:
    """Array of the first days of every calendar month the interval touches
    (empty when the interval is reversed or unknown)."""
    first = F.trunc(start_ts.cast("date"), "MM")
    last = F.trunc(end_ts.cast("date"), "MM")
    return F.when(
        first.isNotNull() & last.isNotNull() & (first <= last),
        F.sequence(first, last, F.expr("INTERVAL 1 MONTH")),
    ).otherwise(F.array().cast("array<date>"))


#: Levels of the tree over days; a node at the top covers 4096 days, some eleven years.
TREE_LEVELS = 12
#: Days from the year 0 to 1970, so that days count from zero.
EPOCH_DAY = 719528


def _node(level: int, index: Column) -> Column:
    return index.cast("long") * 32 + level


def day_number(time: Column) -> Column:
    return F.unix_date(time.cast("date")) + EPOCH_DAY


def nodes_of_span(first: Column, last: Column) -> Column:
    """The fewest nodes of a binary tree over days that cover first to last exactly (none if reversed or unknown).

    At most two of each level; only spans beyond eleven years have more, at the top.
    """
    nodes, end = [], last + 1
    bounds = lambda level: (F.shiftright(first + ((1 << level) - 1), level), F.shiftright(end, level))
    for level in range(TREE_LEVELS):
        low, high = bounds(level)
        nodes += [F.when((low < high) & (low % 2 == 1), _node(level, low)), F.when((low < high) & (high % 2 == 1), _node(level, high - 1))]
    low, high = bounds(TREE_LEVELS)
    top = F.when(low < high, F.transform(F.sequence(low, F.greatest(low, high - 1)), lambda i: _node(TREE_LEVELS, i))).otherwise(F.array().cast("array<bigint>"))
    return F.concat(F.array_compact(F.array(*nodes)), top)


def nodes_above(day: Column) -> Column:
    """All nodes that a day lies under."""
    return F.when(day.isNotNull(), F.array(*[_node(level, F.shiftright(day, level)) for level in range(TREE_LEVELS + 1)])).otherwise(F.array().cast("array<bigint>"))


def day_span_keys(start: Column, end: Column) -> Column:
    """Keys of a span of whole days, from 00:00:00 to 23:59:59; see :func:`interval_keys`."""
    first = day_number(start)
    return F.concat(nodes_of_span(first, day_number(end)), F.transform(nodes_above(first), lambda n: -n - 1))


def interval_keys(start: Column, end: Column) -> Column:
    """Keys of any interval: it shares one with a span of whole days exactly when they overlap, and never two.

    Either the interval begins within the span, and then its first day lies
    under one of the span's nodes; or it began before, and then one of its own
    nodes covers the span's first day. The second kind of key is negative.
    """
    first = day_number(start + F.expr("INTERVAL '0.999999' SECOND"))  # spans end at a full second
    return F.concat(F.when(start <= end, nodes_above(first)).otherwise(F.array().cast("array<bigint>")), F.transform(nodes_of_span(first + 1, day_number(end)), lambda n: -n - 1))


def overlapping(spans: DataFrame, intervals: DataFrame, keys: list[str], span: tuple[str, str], interval: tuple[str, str]) -> DataFrame:
    """Pairs of rows with equal ``keys`` whose times overlap, each pair once.

    ``spans`` cover whole days, from 00:00:00 to 23:59:59. Both sides become a
    few nodes of a binary tree over time, however long they are, and are
    joined on these: an equi-join with many keys. A reversed span overlaps
    what covers it whole.
    """
    left = spans.withColumn("_key", F.explode(day_span_keys(F.col(span[0]), F.col(span[1]))))
    right = intervals.withColumn("_key", F.explode(interval_keys(F.col(interval[0]), F.col(interval[1]))))
    return left.join(right, [*keys, "_key"]).where(F.col(interval[0]) <= F.col(span[1])).drop("_key")
