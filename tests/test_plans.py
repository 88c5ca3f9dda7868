"""Physical plan shape of the water-balance job."""

import re

from hydrogrid.plans import water_balance


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_two_shuffles_partial_aggregation_no_python_and_pushed_box(spark, sf001):
    df = water_balance.water_balance_table(spark, sf001)
    plan = _plan(df)
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    assert "partial_min_by" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    scan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters" in scan and "-73.99" in scan and "5.27" in scan


def test_results_ignore_row_order_and_partitioning(spark, sf001):
    from pyspark.sql import functions as F

    from hydrogrid.sources.tables import read_table
    from tests.oracle import assert_same_rows

    land = read_table(spark, sf001, "land_surface")
    precip = read_table(spark, sf001, "precip_monthly")
    base = water_balance.water_balance(land, precip).toPandas()
    shuffled = water_balance.water_balance(
        land.repartition(7).orderBy(F.rand(3)), precip.repartition(3).orderBy(F.rand(4))
    ).toPandas()
    assert_same_rows(shuffled, base, rtol=1e-12, atol=1e-12, key=["lon", "lat", "year", "month"])


def test_keeping_one_delivery_is_idempotent(spark, sf001):
    from hydrogrid.operators.cells import latest_land
    from hydrogrid.sources.tables import read_table
    from tests.oracle import assert_same_rows

    once = latest_land(read_table(spark, sf001, "land_surface"), box=None)
    twice = latest_land(once, box=None)
    assert_same_rows(twice.toPandas(), once.toPandas(), rtol=0, atol=0, key=["lon", "lat", "year", "month"])


def test_analyses_read_only_what_they_use(spark, sf001):
    from hydrogrid.plans import analytics

    plan = _plan(analytics.cell_climatology(spark, sf001))
    land = next(x for x in re.findall(r"ReadSchema: (\S+)", plan) if "Evap_tavg" in x)
    assert not re.search("Tair|SoilMoi|Rainf", land) and "collect_list" not in plan
    assert "collect_list" in _plan(analytics.deficit_episodes(spark, sf001))
