"""The capped running availability and the run detection on small series."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hydrogrid.operators.series import capped_running_sum, capped_running_sum_in_parts, capped_running_sum_window, consecutive_runs


def _run(spark, values, cap=100.0, fn=capped_running_sum):
    rows = [(1, i + 1, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "cell int, step int, b double")
    out = fn(df, "b", ["cell"], ["step"], cap=cap, out="s")
    return [r.s for r in out.orderBy("step").collect()]


def _fold(values, cap=100.0):
    out, prev = [], None
    for v in values:
        prev = min(v, cap) if prev is None else min(prev + v, cap)
        out.append(prev)
    return out


@pytest.mark.parametrize(
    "values, expected",
    [
        ([150, -30, 50, -120, -10, 200], [100, 70, 100, -20, -30, 100]),
        ([-40, -40, 30], [-40, -80, -50]),
        ([60, 40, 0, 1], [60, 100, 100, 100]),
        ([150, -30, 50, -120], [100, 70, 100, -20]),
    ],
)
def test_overflow_is_lost_and_there_is_no_floor(spark, values, expected):
    assert _run(spark, [float(v) for v in values]) == pytest.approx(expected)


def test_missing_value_makes_the_rest_missing(spark):
    assert _run(spark, [10.0, None, 5.0]) == [10.0, None, None]
    got = _run(spark, [10.0, float("nan"), 5.0])
    assert got[0] == 10.0 and got[1] is None and got[2] is None


def test_exactly_at_cap_is_the_cap(spark):
    assert _run(spark, [250.0, 0.0, 1e-9]) == [100.0, 100.0, 100.0]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(min_value=-300, max_value=300, allow_nan=False), min_size=1, max_size=40))
def test_fold_equals_sequential_definition_exactly(spark, values):
    assert _run(spark, values) == _fold(values)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(min_value=-300, max_value=300, allow_nan=False), min_size=1, max_size=40))
def test_window_form_is_close_to_the_fold(spark, values):
    got = _run(spark, values, fn=capped_running_sum_window)
    for g, w in zip(got, _fold(values)):
        assert g <= 100.0
        assert math.isclose(g, w, rel_tol=1e-9, abs_tol=1e-9)


def _in_parts(df, *args, **kwargs):
    return capped_running_sum_in_parts(df, *args, part=F.floor(F.col("step") / 7), **kwargs)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(min_value=-300, max_value=300, allow_nan=False), min_size=1, max_size=60))
def test_parts_of_a_series_agree_with_the_fold(spark, values):
    assert _run(spark, values, fn=_in_parts) == pytest.approx(_fold(values), rel=1e-9, abs=1e-9)


def test_parts_stay_missing_after_a_missing_value(spark):
    values = [5.0] * 10 + [None] + [5.0] * 20
    assert _run(spark, values, fn=_in_parts) == [min(5.0 * (i + 1), 100.0) for i in range(10)] + [None] * 21


def test_no_task_gathers_a_long_series(spark):
    """One series of 20,000 steps: each part's fold sees at most 500 of them."""
    values = [((i * 7919) % 401) - 200.0 for i in range(20000)]
    df = spark.createDataFrame([(None, i, v) for i, v in enumerate(values)], "cell int, step int, b double")
    out = capped_running_sum_in_parts(df, "b", ["cell"], ["step"], part=F.floor(F.col("step") / 500), out="s")
    assert [r.s for r in out.orderBy("step").collect()] == pytest.approx(_fold(values), rel=1e-9, abs=1e-9)
    plan = out._jdf.queryExecution().executedPlan().toString()
    series = [line for line in plan.splitlines() if "collect_list" in line and "ObjectHashAggregate" in line and "_part" not in line.split("functions=")[0]]
    assert series and all("_map" in line and "b#" not in line.split("functions=")[1] for line in series)


def test_a_sum_continues_from_its_opening(spark):
    df = spark.createDataFrame([(1, 1, 5.0, 90.0), (1, 2, 30.0, 90.0), (2, 1, 5.0, None)], "cell int, step int, b double, x double")
    out = capped_running_sum(df, "b", ["cell"], ["step"], out="s", opening="x")
    assert sorted(map(tuple, out.collect())) == [(1, 1, 5.0, 95.0), (1, 2, 30.0, 100.0), (2, 1, 5.0, None)]


def test_window_form_hand_cases(spark):
    assert _run(spark, [150.0, -30.0, 50.0, -120.0], fn=capped_running_sum_window) == pytest.approx([100, 70, 100, -20])
    assert _run(spark, [10.0, None, 5.0], fn=capped_running_sum_window) == [10.0, None, None]


def test_gap_across_year_end_is_skipped(spark):
    df = spark.createDataFrame([(1, 2023, 11, 30.0), (1, 2024, 2, 20.0)], "cell int, year int, month int, b double")
    out = capped_running_sum(df, "b", ["cell"], ["year", "month"], out="s")
    assert [r.s for r in out.orderBy("year", "month").collect()] == [30.0, 50.0]


def test_consecutive_runs_break_on_missing_months(spark):
    rows = [(1, 2020, m, v) for m, v in [(1, -1.0), (2, -1.0), (4, -1.0), (5, 2.0), (6, -3.0), (7, -1.0)]]
    df = spark.createDataFrame(rows, "cell int, year int, month int, b double")
    runs = consecutive_runs(df, ["cell"], F.col("b") < 0)
    lengths = sorted(r["count"] for r in runs.groupBy("_run").count().collect())
    assert lengths == [1, 2, 2]
