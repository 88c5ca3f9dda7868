"""Learned models: held-out accuracy and complete outputs."""

from hydrogrid.plans import models
from hydrogrid.plans.water_balance import analysis_input


def test_evap_regression_beats_the_mean(spark, sf001):
    scores = models.evap_regression_scores(spark, sf001)
    assert scores["model_rmse"] <= 0.8 * scores["baseline_rmse"]


def test_every_cell_gets_a_zone(spark, sf001):
    zones = models.kmeans_climate_zones(spark, sf001, k=4).toPandas()
    cells = analysis_input(spark, sf001).select("lon", "lat").distinct().count()
    assert len(zones) == cells
    assert zones.zone.between(0, 3).all() and zones.zone.nunique() > 1


def test_spi_is_monotone_within_cell_and_calendar_month(spark, sf001):
    from hydrogrid.plans import precip_jobs

    spi = precip_jobs.spi_gamma_fit(spark, sf001).toPandas()
    assert spi["spi"].notna().any()
    for _, g in spi.dropna(subset=["spi"]).groupby(["lon", "lat", "month"]):
        g = g.sort_values("precipitation")
        assert (g["spi"].diff().dropna() >= -1e-9).all()


def test_gamma_and_normal_helpers():
    import math

    import numpy as np

    from hydrogrid.plans.precip_jobs import _gamma_p, _norm_ppf

    a = np.array([1.0, 1.0, 2.5, 0.5, 10.0])
    x = np.array([0.5, 3.0, 3.0, 0.2, 12.0])
    expected = [1 - math.exp(-0.5), 1 - math.exp(-3.0), 0.6937810815, math.erf(math.sqrt(0.2)), 0.7576078383]
    assert np.allclose(_gamma_p(a, x), expected, atol=1e-8)
    assert np.allclose(_norm_ppf(np.array([0.025, 0.5, 0.975])), [-1.959963985, 0.0, 1.959963985], atol=1e-6)
