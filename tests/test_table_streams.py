"""Streams over whole tables: folders of part files, rewritten files, and stops during a write."""

import os
import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from hydrogrid.plans import ingest, streaming_jobs, water_balance
from hydrogrid.sources import sinks
from hydrogrid.sources.updates import update_partitions
from hydrogrid.streaming import common
from hydrogrid.streaming.granules import GranuleIngestStream
from hydrogrid.streaming.water_balance import WaterBalanceStream

from .oracle import assert_same_rows

CELL = ["lon", "lat", "year", "month"]


@pytest.fixture(scope="module")
def folders(spark, sf0001, tmp_path_factory):
    """The smallest tables, each as a folder of three part files."""
    base = tmp_path_factory.mktemp("folders")
    for name in ("land_surface", "precip_monthly", "precip_extract", "granule_catalog", "dense_granules", "variable_units"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{base}/{name}.parquet")
    return str(base)


@pytest.mark.parametrize("job", ["water_balance_incremental", "stream_precip_monthly_totals", "stream_catalog_upsert", "stream_extract_quarantine", "stream_granule_ingest"])
def test_a_folder_gives_the_rows_of_a_file(spark, sf0001, folders, job):
    run = getattr(streaming_jobs, job)
    whole, parts = run(spark, sf0001), run(spark, folders)
    assert whole.count() == parts.count() > 0
    keys = [c for c, kind in whole.dtypes if kind != "double" and kind != "float"]
    assert whole.select(*keys).exceptAll(parts.select(*keys)).count() == 0


def test_refresh_follows_new_and_rewritten_files(spark, sf0001, tmp_path):
    land, precip = str(tmp_path / "land_surface.parquet"), f"{sf0001}/precip_monthly.parquet"
    rows = spark.read.parquet(f"{sf0001}/land_surface.parquet")
    root = str(tmp_path / "state")

    def check():
        got = streaming_jobs.refresh_water_balance(spark, land, precip, root)
        want = water_balance.water_balance(spark.read.parquet(land), spark.read.parquet(precip))
        assert_same_rows(got.toPandas(), want.toPandas(), rtol=1e-6, atol=1e-4, key=CELL)

    rows.where("month <= 6").coalesce(1).write.parquet(land)
    check()
    rows.where("month > 6").coalesce(1).write.mode("append").parquet(land)
    check()
    rows.where("month <> 3").coalesce(1).write.mode("overwrite").parquet(land)
    check()


def test_refresh_after_a_stop_forgets_rows_that_are_gone(spark, sf0001, tmp_path, monkeypatch):
    """A run stops once its rows are merged; then March leaves a file that it had read."""
    land, precip = str(tmp_path / "land_surface.parquet"), f"{sf0001}/precip_monthly.parquet"
    rows = spark.read.parquet(f"{sf0001}/land_surface.parquet")
    rows.coalesce(1).write.parquet(land)
    root = str(tmp_path / "state")

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(WaterBalanceStream, "table", stop)
        with pytest.raises(KeyboardInterrupt):
            streaming_jobs.refresh_water_balance(spark, land, precip, root)
    rows.where("month <> 3").coalesce(1).write.mode("overwrite").parquet(land)
    for _ in range(2):
        got = streaming_jobs.refresh_water_balance(spark, land, precip, root)
        assert got.where("month = 3").count() == 0
        want = water_balance.water_balance(spark.read.parquet(land), spark.read.parquet(precip))
        assert_same_rows(got.toPandas(), want.toPandas(), rtol=1e-6, atol=1e-4, key=CELL)


def test_an_update_that_stops_is_completed_by_the_next(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    rows = lambda *r: spark.createDataFrame(r, "v int, year int, month int")
    schema = rows().schema
    stored = lambda: sorted(tuple(r) for r in spark.read.schema(schema).parquet(path).collect())
    add = lambda new: lambda table: table.join(new.select("year", "month").distinct(), ["year", "month"], "left_semi").select("v", "year", "month").union(new)
    update_partitions(spark, path, schema, add(rows((1, 2019, 2), (2, 2019, 3))))

    def stop(*args, **kwargs):
        shutil.rmtree(os.path.join(path, "year=2019", "month=2"))
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(sinks, "write_partitioned", stop)
        with pytest.raises(KeyboardInterrupt):
            update_partitions(spark, path, schema, add(rows((3, 2019, 2))))
    assert stored() == [(2, 2019, 3)]
    update_partitions(spark, path, schema, add(rows((4, 2019, 3))))
    assert stored() == [(1, 2019, 2), (2, 2019, 3), (3, 2019, 2), (4, 2019, 3)]


def test_a_land_ingest_that_stops_keeps_stored_months(spark, sf001, tmp_path, monkeypatch):
    base, out = sf001.replace("sf0.01", "sf0.1"), str(tmp_path / "land")
    february, march = (date(2019, 2, 1), date(2019, 2, 28)), (date(2019, 3, 1), date(2019, 3, 31))
    ingest.run_ingest_land(spark, base, out, *february)
    count = lambda: spark.read.parquet(out).where("year = 2019 and month = 2").count()
    before = count()

    def stop(*args, **kwargs):
        shutil.rmtree(os.path.join(out, "year=2019", "month=2"))
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(sinks, "write_partitioned", stop)
        with pytest.raises(KeyboardInterrupt):
            ingest.run_ingest_land(spark, base, out, *march)
    ingest.run_ingest_land(spark, base, out, *march)
    assert count() == before > 0


def test_a_stop_between_removing_and_writing_partitions_loses_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "state")
    stored = lambda: sorted(tuple(r) for r in spark.read.parquet(path).select("v", "k").collect())
    common.replace_partitions(spark.createDataFrame([(1, 0), (2, 1)], "v int, k int"), path, ["k"], 0)

    def update():
        """One batch: add a row to what the touched partition holds."""
        old = common.read_or_empty(spark, path, spark.read.parquet(path).schema).where("k = 0").select("v", "k")
        common.replace_partitions(old.union(spark.createDataFrame([(3, 0)], "v int, k int")), path, ["k"], 1)

    def stop(*args, **kwargs):
        shutil.rmtree(os.path.join(path, "k=0"))
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(sinks, "write_partitioned", stop)
        with pytest.raises(KeyboardInterrupt):
            update()
    assert stored() == [(2, 1)]
    update()
    assert stored() == [(1, 0), (2, 1), (3, 0)]


def test_granule_stream_quarantines_what_validation_rejects(spark, sf001, tmp_path):
    """One land granule is cut short on purpose, in a layer whose rows the stream doesn't write."""
    dense = spark.read.parquet(sf001.replace("sf0.01", "odd") + "/dense_granules.parquet")
    cut = dense.where("Tair_f_tavg is not null and Evap_tavg is not null").agg(F.min("granule_id")).first()[0]
    short = F.when(F.col("granule_id") == cut, F.slice("Tair_f_tavg", 1, 3)).otherwise(F.col("Tair_f_tavg"))
    dense.withColumn("Tair_f_tavg", short).write.parquet(str(tmp_path / "dense_granules.parquet"))
    rejected = {r.granule_id for r in ingest.dense_granule_validation(spark, str(tmp_path)).where("status <> 'ok'").collect()}
    job = GranuleIngestStream(str(tmp_path / "job"))
    job.run_available(spark, common.table_location(str(tmp_path), "dense_granules"))
    ids = lambda df: {r.granule_id for r in df.select("granule_id").distinct().collect()}
    assert cut in rejected and ids(spark.read.parquet(job.quarantine)) == rejected
    assert ids(job.table(spark)) and not ids(job.table(spark)) & rejected
