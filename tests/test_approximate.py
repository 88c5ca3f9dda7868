"""Queries without one fixed answer, checked by their stated properties."""

import numpy as np

from hydrogrid.plans import analytics, land_jobs
from hydrogrid.plans.water_balance import analysis_input


def test_approx_quantiles_rank_error(spark, sf001):
    got = {(r.year, r.month): r for r in analytics.approx_availability_quantiles(spark, sf001).collect()}
    values = analysis_input(spark, sf001, availability=True).select("year", "month", "disponibilidade_hidrica").toPandas()
    for (y, m), g in values.groupby(["year", "month"]):
        v = g.disponibilidade_hidrica.to_numpy()
        n = len(v)
        for q, est in ((0.5, got[(y, m)].q50), (0.9, got[(y, m)].q90)):
            assert est in set(v)
            assert (v < est).sum() <= (q + 0.01) * n
            assert (v <= est).sum() >= (q - 0.01) * n


def test_approx_distinct_cells_within_five_percent(spark, sf001):
    got = {(r.year, r.month): r.cells for r in land_jobs.approx_distinct_cells(spark, sf001).collect()}
    land = spark.read.parquet(f"{sf001}/land_surface.parquet").select("year", "month", "lon", "lat").distinct()
    counts = {(r.year, r.month): r["count"] for r in land.groupBy("year", "month").count().collect()}
    assert set(got) == set(counts)
    for k, n in counts.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_stratified_sample(spark, sf001):
    a = analytics.stratified_cell_sample(spark, sf001, k=5, seed=3).toPandas()
    b = analytics.stratified_cell_sample(spark, sf001, k=5, seed=3).toPandas()
    c = analytics.stratified_cell_sample(spark, sf001, k=5, seed=4).toPandas()
    key = ["year", "month", "lon", "lat"]
    assert a.sort_values(key).reset_index(drop=True).equals(b.sort_values(key).reset_index(drop=True))
    assert not a.sort_values(key).reset_index(drop=True).equals(c.sort_values(key).reset_index(drop=True))
    wb = analysis_input(spark, sf001).select("lon", "lat", "year", "month", "balanco_hidrico").toPandas()
    sizes = wb.groupby(["year", "month"]).size()
    got = a.groupby(["year", "month"]).size()
    for ym, n in sizes.items():
        assert got.get(ym, 0) == min(5, n)
    merged = a.merge(wb, on=key, suffixes=("", "_wb"))
    assert len(merged) == len(a) and np.allclose(merged.balanco_hidrico, merged.balanco_hidrico_wb)
    assert not a.duplicated(key).any()
