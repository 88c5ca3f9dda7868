"""Jobs that write: reruns leave each month written once, missing months are
named, quarantines and validated tables split the rows, and the upsert of
land deliveries keeps the latest version."""

import argparse
import datetime as dt

import pytest
from pyspark.sql import functions as F

from hydrogrid import cli, schemas
from hydrogrid.plans import export, ingest, land_jobs, water_balance
from hydrogrid.sources.tables import read_table
from tests.oracle import assert_same_rows


def test_precipitation_ingest_rerun_and_missing_months(spark, sf001, tmp_path):
    out = str(tmp_path / "precip")
    report = ingest.run_ingest_precipitation(spark, sf001, out, fail_on_missing=False)
    missing = [r.first_day for r in report.missing_months.collect()]
    first = spark.read.parquet(out).toPandas()
    ingest.run_ingest_precipitation(spark, sf001, out, fail_on_missing=False)
    second = spark.read.parquet(out).toPandas()
    assert_same_rows(second, first, rtol=0, atol=0)
    expected = ingest.ingest_precipitation(spark, sf001).toPandas()
    assert len(first) == len(expected)
    if missing:
        with pytest.raises(ingest.MissingMonthsError) as err:
            ingest.run_ingest_precipitation(spark, sf001, str(tmp_path / "strict"))
        assert missing[0].isoformat() in str(err.value)


def test_land_ingest_reports_unusable_entries(spark, tmp_path, sf001):
    base = sf001.replace("sf0.01", "sf0.1")
    out = str(tmp_path / "land")
    report = ingest.run_ingest_land(spark, base, out, dt.date(2023, 1, 1), dt.date(2023, 1, 31))
    rows = spark.read.parquet(out)
    assert rows.count() == ingest.ingest_land(spark, base).count() > 0
    reasons = {r.reason for r in report.unusable.collect()}
    assert reasons and reasons <= {"no_usable_link", "not_staged"}


def test_ingesting_the_next_month_keeps_the_one_before(spark, sf001, tmp_path):
    base, out = sf001.replace("sf0.01", "sf0.1"), str(tmp_path / "land")
    february, march = (dt.date(2019, 2, 1), dt.date(2019, 2, 28)), (dt.date(2019, 3, 1), dt.date(2019, 3, 31))
    ingest.run_ingest_land(spark, base, out, *february)
    count = lambda: spark.read.parquet(out).where("year = 2019 and month = 2").count()
    before = count()
    assert before > 0
    for months in (march, march, february):
        ingest.run_ingest_land(spark, base, out, *months)
        assert count() == before


def test_water_balance_write_replaces_everything(spark, sf0001, tmp_path):
    out = str(tmp_path / "wb")
    df = water_balance.water_balance_table(spark, sf0001)
    water_balance.write_water_balance(df, out)
    water_balance.write_water_balance(df.where(F.col("year") == 2023), out)
    assert spark.read.parquet(out).select("year").distinct().collect() == [(2023,)]


def test_land_checks_split_rows(spark, sf001):
    valid, bad = land_jobs.split_valid_land(spark, sf001)
    land = read_table(spark, sf001, "land_surface")
    failing_rows = bad.select("time", "lon", "lat", "granule_id").distinct().count()
    assert failing_rows > 0 and valid.count() > 0.5 * land.count()
    assert valid.count() + failing_rows <= land.count()
    assert valid.join(bad, ["time", "lon", "lat", "granule_id"], "left_semi").count() == 0


def test_upsert_keeps_latest_delivery(spark, sf001):
    land = read_table(spark, sf001, "land_surface")
    catalog = read_table(spark, sf001, "granule_catalog")
    full = land_jobs.latest_versions(land, catalog)
    early = land_jobs.latest_versions(land.where("granule_id % 2 = 0"), catalog)
    late = land_jobs.latest_versions(land.where("granule_id % 2 = 1"), catalog)
    merged = land_jobs.upsert_latest_land(early, late).toPandas()
    assert_same_rows(merged, full.toPandas(), rtol=0, atol=0, key=["lon", "lat", "year", "month"])


def test_new_deliveries_update_the_stored_land_table(spark, sf0001, tmp_path):
    land = read_table(spark, sf0001, "land_surface")
    out = str(tmp_path / "current")
    for part in ("granule_id % 2 = 1", "granule_id % 2 = 0", "granule_id % 2 = 1"):
        base = str(tmp_path / f"delivery-{len(list(tmp_path.iterdir()))}")
        land.where(part).write.parquet(f"{base}/land_surface.parquet")
        read_table(spark, sf0001, "granule_catalog").write.parquet(f"{base}/granule_catalog.parquet")
        cli.run(argparse.Namespace(job="update-latest-land", tables=base, out=out), spark)
    expected = land_jobs.land_latest_version(spark, sf0001)
    got = spark.read.schema(expected.schema).parquet(out).select(*expected.columns)
    assert_same_rows(got.toPandas(), expected.toPandas(), rtol=0, atol=0, key=["lon", "lat", "year", "month"])


def test_duplicate_report_tells_rows_apart_by_where_nulls_are(spark, tmp_path):
    """Made-up copies of one cell-month: two are equal, one has its value in another column."""
    copy = {"lon": 1.5, "lat": 2.5, "year": 2020, "month": 1, "granule_id": 7, "Evap_tavg": 3.0}
    rows = [copy | {"Rainf_f_tavg": 1.0}, copy | {"Rainf_f_tavg": 1.0}, copy | {"Snowf_tavg": 1.0}, copy | {"lon": 9.5}]
    spark.createDataFrame(rows, schemas.LAND_SURFACE).write.parquet(str(tmp_path / "land_surface.parquet"))
    got = land_jobs.duplicate_key_report(spark, str(tmp_path)).collect()
    assert [(r.lon, r.rows, r.granules, r.distinct_rows, r.evap_values) for r in got] == [(1.5, 3, 1, 2, 1)]


def test_cli_runs_a_job(spark, sf0001, tmp_path):
    out = str(tmp_path / "requests")
    args = argparse.Namespace(job="validate-requests", tables=sf0001, out=out)
    cli.run(args, spark)
    total = spark.read.parquet(f"{out}/valid").count() + spark.read.parquet(f"{out}/quarantine").count()
    assert total == read_table(spark, sf0001, "fetch_requests").count()


def test_analyses_on_a_stored_table(spark, sf001, tmp_path):
    from hydrogrid.plans import analytics

    out = str(tmp_path / "wb")
    water_balance.write_water_balance(water_balance.water_balance_table(spark, sf001), out)
    stored = water_balance.processed_input(spark, out)
    series = export.sql_views(spark, sf001, balance_path=out)
    assert "land_surface" not in series._jdf.queryExecution().toString()
    assert_same_rows(series.toPandas(), export.sql_views(spark, sf001).toPandas(), rtol=1e-6, atol=1e-6, key=["year", "month"])
    for fn, key in (
        (analytics.monthly_box_summary, ["year", "month"]),
        (analytics.deficit_episodes, ["lon", "lat", "start_month"]),
        (analytics.precip_rank_percentile, ["lon", "lat", "year", "month"]),
    ):
        direct = fn(spark, sf001).toPandas()
        from_table = fn(spark, sf001, wb=stored).toPandas()
        assert_same_rows(from_table, direct, rtol=1e-12, atol=1e-12, key=key)


def test_water_balance_partitioned_round_trip_is_lossless(spark, sf001, tmp_path):
    from hydrogrid import schemas

    out = str(tmp_path / "wb")
    df = water_balance.water_balance_table(spark, sf001)
    water_balance.write_water_balance(df, out)
    back = spark.read.schema(schemas.WATER_BALANCE).parquet(out).select(*schemas.WATER_BALANCE.names)
    assert back.schema == df.schema or [f.dataType for f in back.schema] == [f.dataType for f in df.schema]
    assert_same_rows(back.toPandas(), df.toPandas(), rtol=0, atol=0, key=["lon", "lat", "year", "month"])
