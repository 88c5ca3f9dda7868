"""Intervals as nodes of a tree over time: overlaps, sizes, and the bound on page candidates."""

import datetime as dt
import random

from pyspark.sql import functions as F

from hydrogrid.operators.joins import day_span_keys, overlapping

SECOND = dt.timedelta(seconds=1)


def test_overlaps_match_all_pairs(spark):
    draw = random.Random(2)
    day = lambda: dt.datetime(1965, 1, 1) + dt.timedelta(days=int(10 ** draw.uniform(0, 4.3)))
    spans = [(i, *sorted((day(), day()))) for i in range(60)]
    spans = [(i, a, b + dt.timedelta(days=1) - SECOND) for i, a, b in spans] + [(90, dt.datetime(1970, 5, 9), dt.datetime(1970, 5, 2, 23, 59, 59)), (91, None, day())]
    edges = [0, 1, 86399, 86399.5, 43200]
    moment = lambda: day() + dt.timedelta(seconds=draw.choice(edges))
    intervals = [(i, *sorted((moment(), moment()))) for i in range(80)] + [(200, spans[0][1], spans[0][1]), (201, spans[0][2], spans[0][2]), (202, spans[0][2] + SECOND / 2, day() + dt.timedelta(days=20000)), (203, moment(), None)]
    left = spark.createDataFrame([(1, *s) for s in spans], "k int, a int, lo timestamp, hi timestamp")
    right = spark.createDataFrame([(1, *s) for s in intervals], "k int, b int, start timestamp, end timestamp")
    got = [tuple(r) for r in overlapping(left, right, ["k"], ("lo", "hi"), ("start", "end")).select("a", "b").collect()]
    want = {(a, b) for a, lo, hi in spans for b, start, end in intervals if None not in (lo, end) and start <= hi and end >= lo}
    assert len(got) == len(set(got)) and set(got) == want


def test_ten_years_are_a_few_nodes(spark):
    spans = spark.range(0, 4000, 37).select(F.timestamp_seconds(F.col("id") * 86400).alias("lo"), F.timestamp_seconds((F.col("id") + 3653) * 86400 - 1).alias("hi"))
    # Besides the 13 nodes above its first day.
    sizes = [r[0] - 13 for r in spans.select(F.size(day_span_keys(F.col("lo"), F.col("hi")))).collect()]
    assert max(sizes) <= 22
