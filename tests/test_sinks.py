"""Writers: slim exports survive Parquet and CSV round trips; partitioned
writes replace only the months written; millisecond timestamps."""

import datetime as dt

import pandas as pd

from hydrogrid.plans import export
from hydrogrid.sources import sinks
from tests.oracle import assert_same_rows


def _roundtrip(spark, df, tmp_path):
    pq_path, csv_path = str(tmp_path / "slim.parquet"), str(tmp_path / "slim.csv")
    export.write_slim(df, pq_path, csv_path)
    back_pq = spark.read.parquet(pq_path).toPandas()
    back_csv = sinks.read_csv(spark, csv_path, df.schema).toPandas()
    return df.toPandas(), back_pq, back_csv


def test_slim_land_export_roundtrip(spark, sf001, tmp_path):
    original, back_pq, back_csv = _roundtrip(spark, export.slim_export_land(spark, sf001), tmp_path)
    assert list(original.columns) == list(export.LAND_SLIM)
    assert_same_rows(back_pq, original, rtol=0, atol=0)
    assert_same_rows(back_csv, original, rtol=1e-7, atol=0)


def test_slim_precip_export_keeps_fill_and_nan(spark, sf001, tmp_path):
    original, back_pq, back_csv = _roundtrip(spark, export.slim_export_precip(spark, sf001), tmp_path)
    assert (original.precipitation == -9999.900390625).any()
    assert original.precipitation.isna().any()
    assert_same_rows(back_pq, original, rtol=0, atol=0)
    assert_same_rows(back_csv, original, rtol=1e-7, atol=0)


def test_missing_column_is_an_error(spark):
    df = spark.createDataFrame([(1.0,)], "lon double")
    try:
        export.narrow(df, ["time", "lon"])
    except ValueError as e:
        assert "time" in str(e)
    else:
        raise AssertionError("expected an error")


def test_partitioned_write_replaces_only_written_months(spark, tmp_path):
    path = str(tmp_path / "table")
    first = spark.createDataFrame([(2023, 1, 1.0), (2023, 2, 2.0)], "year int, month int, v double")
    sinks.write_partitioned(first, path)
    second = spark.createDataFrame([(2023, 2, 5.0), (2023, 2, 6.0)], "year int, month int, v double")
    sinks.write_partitioned(second, path)
    sinks.write_partitioned(second, path)
    got = sorted((r.year, r.month, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(2023, 1, 1.0), (2023, 2, 5.0), (2023, 2, 6.0)]


def test_millisecond_timestamps(spark, tmp_path):
    path = str(tmp_path / "ms")
    df = spark.createDataFrame([(dt.datetime(2023, 1, 1, 0, 0, 0, 123456),)], "t timestamp")
    sinks.write_parquet(df, path, millis=True)
    back = pd.read_parquet(path)
    assert back.t.iloc[0].microsecond == 123000


def test_sql_views_dashboard_matches_pandas(spark, sf001):
    from hydrogrid.plans.water_balance import water_balance_table

    got = export.sql_views(spark, sf001).toPandas()
    rows = water_balance_table(spark, sf001).toPandas()
    for c in ("precipitation", "evapotranspiracao", "balanco_hidrico"):
        rows[c] = rows[c].astype("float64")
    g = rows.groupby(["year", "month"])
    expected = pd.DataFrame(
        {
            "cells": g.size(),
            "precip_mean": g["precipitation"].mean(),
            "evap_mean": g["evapotranspiracao"].mean(),
            "balance_mean": g["balanco_hidrico"].mean(),
            "availability_mean": g["disponibilidade_hidrica"].mean(),
            "cells_in_deficit": g["disponibilidade_hidrica"].apply(lambda s: int((s < 0).sum())),
        }
    ).reset_index()
    assert_same_rows(got, expected[list(got.columns)], rtol=1e-9, atol=1e-9, key=["year", "month"])
    assert "water_balance" in {t.name for t in spark.catalog.listTables()}
