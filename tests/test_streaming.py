"""Streams and incremental refreshes end equal to the batch queries, whatever
the batches, the arrival order, and stops and restarts in between."""

import os

import pyarrow.parquet as pq
import pytest

from hydrogrid.operators.grids import validate_granules
from hydrogrid.plans import precip_jobs, water_balance
from hydrogrid.sources.tables import read_table
from hydrogrid.streaming.checks import ExtractChecksStream
from hydrogrid.streaming.granules import GranuleIngestStream, long_values
from hydrogrid.streaming.precip_totals import PrecipTotalsStream, totals_from_batch
from hydrogrid.streaming.water_balance import WaterBalanceStream
from tests.oracle import assert_same_rows


def _split(src: str, dst_dir: str, parts: int, reverse: bool = False) -> list[str]:
    """Write a table as several Parquet files (optionally last rows first)."""
    table = pq.read_table(src)
    n = table.num_rows
    os.makedirs(dst_dir, exist_ok=True)
    bounds = [(i * n // parts, (i + 1) * n // parts) for i in range(parts)]
    if reverse:
        bounds = bounds[::-1]
    paths = []
    for i, (a, b) in enumerate(bounds):
        path = os.path.join(dst_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(a, b - a), path)
        paths.append(path)
    return paths


def _stage(paths, target_dir, files):
    os.makedirs(target_dir, exist_ok=True)
    for p in files:
        os.link(p, os.path.join(target_dir, os.path.basename(p)))


def test_water_balance_stream_with_late_months_and_restart(spark, sf001, tmp_path):
    land_parts = _split(f"{sf001}/land_surface.parquet", str(tmp_path / "land_all"), 4, reverse=True)
    precip_parts = _split(f"{sf001}/precip_monthly.parquet", str(tmp_path / "precip_all"), 3)
    land_in, precip_in = str(tmp_path / "land_in"), str(tmp_path / "precip_in")
    job = WaterBalanceStream(str(tmp_path / "wb"))

    _stage(land_parts, land_in, land_parts[:2])
    _stage(precip_parts, precip_in, precip_parts[:1])
    job.run_available(spark, land_in, precip_in, max_files_per_trigger=1)

    _stage(land_parts, land_in, land_parts[2:])
    _stage(precip_parts, precip_in, precip_parts[1:])
    restarted = WaterBalanceStream(str(tmp_path / "wb"))
    restarted.run_available(spark, land_in, precip_in, max_files_per_trigger=1)

    expected = water_balance.water_balance_table(spark, sf001).toPandas()
    first = restarted.table(spark).toPandas()
    assert_same_rows(first, expected, rtol=1e-7, atol=1e-7, key=["lon", "lat", "year", "month"])

    restarted.run_available(spark, land_in, precip_in)
    again = restarted.table(spark).toPandas()
    assert_same_rows(again, first, rtol=0, atol=0, key=["lon", "lat", "year", "month"])


def test_a_new_month_leaves_earlier_months_untouched(spark, sf001, tmp_path):
    land, precip = read_table(spark, sf001, "land_surface"), read_table(spark, sf001, "precip_monthly")
    year, month = max(tuple(r) for r in water_balance.water_balance_table(spark, sf001).select("year", "month").distinct().collect())
    before = f"year * 12 + month < {year * 12 + month}"
    land_in, precip_in = str(tmp_path / "land"), str(tmp_path / "precip")
    job = WaterBalanceStream(str(tmp_path / "wb"))

    def files():
        return {os.path.join(d, f) for top in (job.output, job.land_state, job.precip_state) for d, _, names in os.walk(top) for f in names if f.endswith(".parquet")}

    land.where(before).write.parquet(land_in)
    precip.where(before).write.parquet(precip_in)
    job.run_available(spark, land_in, precip_in)
    earlier = files()
    land.where(f"not ({before})").write.mode("append").parquet(land_in)
    precip.where(f"not ({before})").write.mode("append").parquet(precip_in)
    job.run_available(spark, land_in, precip_in)
    assert earlier and earlier < files()
    expected = water_balance.water_balance_table(spark, sf001).toPandas()
    assert_same_rows(job.table(spark).toPandas(), expected, rtol=1e-7, atol=1e-7, key=["lon", "lat", "year", "month"])


def test_precip_totals_stream(spark, sf001, tmp_path):
    parts = _split(f"{sf001}/precip_monthly.parquet", str(tmp_path / "all"), 5, reverse=True)
    src = str(tmp_path / "in")
    job = PrecipTotalsStream(str(tmp_path / "totals"))
    _stage(parts, src, parts[:2])
    job.run_available(spark, src, max_files_per_trigger=1)
    _stage(parts, src, parts[2:])
    PrecipTotalsStream(str(tmp_path / "totals")).run_available(spark, src, max_files_per_trigger=2)
    expected = totals_from_batch(read_table(spark, sf001, "precip_monthly")).toPandas()
    got = job.table(spark).toPandas()
    assert_same_rows(got, expected[list(got.columns)], key=["year", "month"])


def test_extract_checks_stream(spark, sf001, tmp_path):
    parts_dir = str(tmp_path / "all")
    _split(f"{sf001}/precip_extract.parquet", parts_dir, 3)
    job = ExtractChecksStream(str(tmp_path / "checks"))
    job.run_available(spark, parts_dir, read_table(spark, sf001, "variable_units"), max_files_per_trigger=1)
    expected = precip_jobs.quarantine_invalid_extract(spark, sf001).toPandas()
    assert_same_rows(job.quarantine_table(spark).toPandas(), expected)
    validated, _ = precip_jobs.split_valid_extract(spark, sf001)
    assert job.validated_table(spark).count() == validated.count()


def test_granule_ingest_stream(spark, sf001, tmp_path):
    parts_dir = str(tmp_path / "all")
    _split(f"{sf001}/dense_granules.parquet", parts_dir, 3)
    job = GranuleIngestStream(str(tmp_path / "granules"))
    job.run_available(spark, parts_dir, max_files_per_trigger=1)
    expected = long_values(read_table(spark, sf001, "dense_granules")).toPandas()
    got = job.table(spark).toPandas()
    assert_same_rows(got, expected)
    dense = read_table(spark, sf001, "dense_granules")
    bad = validate_granules(dense, ["precipitation", "Evap_tavg"]).where("status <> 'ok'").count()
    assert spark.read.parquet(job.quarantine).count() == bad


@pytest.mark.parametrize("name", ["land_surface", "precip_monthly"])
def test_split_helper_keeps_rows(spark, sf001, tmp_path, name):
    parts = _split(f"{sf001}/{name}.parquet", str(tmp_path / name), 3)
    assert sum(pq.read_metadata(p).num_rows for p in parts) == pq.read_metadata(f"{sf001}/{name}.parquet").num_rows


class _FailsOnce(WaterBalanceStream):
    """Made-up failure for the test: the first attempt of batch 1 stops after
    the state merge, before the output is rebuilt, as a lost driver would."""

    failed = False

    def _rebuild(self, spark, cells, since, batch_id):
        if not _FailsOnce.failed and batch_id == 1:
            _FailsOnce.failed = True
            raise RuntimeError("simulated failure")
        super()._rebuild(spark, cells, since, batch_id)


def test_water_balance_stream_survives_failure_mid_batch(spark, sf001, tmp_path):
    land_dir = str(tmp_path / "land")
    precip_dir = str(tmp_path / "precip")
    _split(f"{sf001}/land_surface.parquet", land_dir, 3)
    _split(f"{sf001}/precip_monthly.parquet", precip_dir, 3)
    root = str(tmp_path / "wb")
    with pytest.raises(Exception, match="simulated failure"):
        _FailsOnce(root).run_available(spark, land_dir, precip_dir, max_files_per_trigger=1)
    resumed = WaterBalanceStream(root)
    resumed.run_available(spark, land_dir, precip_dir, max_files_per_trigger=1)
    expected = water_balance.water_balance_table(spark, sf001).toPandas()
    assert_same_rows(resumed.table(spark).toPandas(), expected, rtol=1e-7, atol=1e-7, key=["lon", "lat", "year", "month"])
