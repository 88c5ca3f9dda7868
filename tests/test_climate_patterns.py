"""Error bands, anomaly patterns, droughts and revisions on small rows made up for the tests."""

from datetime import date, datetime

import numpy as np
import pytest

from hydrogrid.plans.analytics import monthly_anomaly
from hydrogrid.plans.droughts import track_droughts
from hydrogrid.plans.patterns import leading_patterns
from hydrogrid.plans.revisions import republished_granules
from hydrogrid.plans.uncertainty import PATHS, _spread, availability_quantiles, availability_uncertainty
from hydrogrid.plans.water_balance import water_balance_from_extract


@pytest.mark.parametrize("seed", range(4))
def test_band_agrees_with_independent_draws(seed):
    """Each quantile lies where plain simulation has its probability."""
    rng = np.random.default_rng(seed)
    balance, error = rng.normal(5 * seed - 5, 60, 48), rng.uniform(0, 50, 48) * (rng.random(48) > 0.2)
    found = availability_quantiles(balance, error, _spread(PATHS))
    sums = np.zeros(200_000)
    for t in range(48):
        sums = np.minimum(sums + balance[t] + error[t] * rng.standard_normal(len(sums)), 100)
        for q, v in zip((0.05, 0.5, 0.95), found[t]):
            assert (sums < v - 1e-6).mean() <= q + 0.01 and (sums <= v + 1e-6).mean() >= q - 0.01


def test_band_surrounds_the_availability(spark, sf0001):
    bands = availability_uncertainty(spark, sf0001).toPandas()
    rows = water_balance_from_extract(spark, sf0001).toPandas()
    both = bands.merge(rows, on=["lon", "lat", "year", "month"])
    assert len(both) == len(bands) == len(rows) > 0
    assert (both.p05 <= both.p50).all() and (both.p50 <= both.p95).all() and (both.p95 <= 100).all()
    assert (both.p05 <= both.disponibilidade_hidrica + 1e-6).mean() > 0.95


def test_patterns_match_a_full_decomposition(spark, sf0001, tmp_path):
    rows = monthly_anomaly(spark, sf0001)
    patterns, scores = leading_patterns(rows, 3, str(tmp_path / "scores"))
    found = patterns.toPandas().pivot(index=["lon", "lat"], columns="pattern", values="weight")
    matrix = rows.toPandas().assign(t=lambda d: d.year * 12 + d.month).pivot(index=["lon", "lat"], columns="t", values="anomaly").fillna(0.0)
    matrix = matrix.loc[found.index]
    assert np.allclose(found.T @ found, np.eye(3), atol=1e-9)
    sizes = np.linalg.svd(matrix.to_numpy(), compute_uv=False)
    shares = patterns.select("pattern", "share").distinct().toPandas().sort_values("pattern")["share"]
    assert np.allclose(shares, sizes[:3] ** 2 / (sizes**2).sum())
    stored = scores.toPandas().sort_values(["year", "month"]).pivot(index=["year", "month"], columns="pattern", values="score")
    assert np.allclose(stored.to_numpy(), matrix.T.to_numpy() @ found.to_numpy())


def test_patterns_of_low_rank_and_of_nothing(spark):
    kind = "lon double, lat double, year int, month int, anomaly double"
    one = spark.createDataFrame([(0.05, 0.05, 2020, 1, 3.0), (0.15, 0.05, 2020, 1, 4.0), (0.15, 0.05, 2020, 2, None)], kind)
    rows = leading_patterns(one)[0].collect()
    assert sorted(abs(round(r.weight, 9)) for r in rows) == [0.6, 0.8] and {r.share for r in rows} == {1.0}
    assert leading_patterns(one.where("false"))[0].count() == 0


def test_a_drought_moves_splits_and_ends(spark):
    dry = [(2020, 12, -60, -10, -5.0), (2021, 1, -60, -10, -9.0), (2021, 1, -59, -10, -1.0), (2021, 2, -59, -10, -2.0),
           (2021, 2, -57, -10, -3.0), (2021, 4, -59, -10, -4.0), (2021, 3, -59, -10, 2.0), (2021, 3, -60, -9, None), (2021, 3, -50, -9, float("nan"))]
    blocks = spark.createDataFrame(dry, "year int, month int, block_lon int, block_lat int, availability_mean double")
    found = sorted(tuple(r) for r in track_droughts(blocks).collect())
    assert found == [
        (date(2020, 12, 1), -60, -10, date(2021, 2, 1), 4, 2, -9.0),
        (date(2021, 2, 1), -57, -10, date(2021, 2, 1), 1, 1, -3.0),
        (date(2021, 4, 1), -59, -10, date(2021, 4, 1), 1, 1, -4.0),
    ]


def test_first_published_granule_is_the_original(spark):
    day = datetime(2020, 1, 1)
    catalog = spark.createDataFrame([("a", 3, day), ("a", 2, day), ("a", 1, datetime(2020, 1, 2)), ("b", 4, day)], "title string, granule_id long, updated timestamp")
    assert sorted(r[0] for r in republished_granules(catalog).collect()) == [1, 3]
