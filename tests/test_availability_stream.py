"""Availability continued from stored state: what it reads, late months, and stops."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hydrogrid.plans import water_balance
from hydrogrid.streaming.availability import AvailabilityStream, CellAvailability

from .oracle import assert_same_rows

CELL = ["lon", "lat", "year", "month"]


class _State(dict):
    """A cell's state as a dictionary that notes which months are read."""

    def __init__(self):
        super().__init__()
        self.reads = []

    def getValue(self, key):
        self.reads.append(key[0])
        return self.get(key)

    def iterator(self):
        self.reads.append("all")
        return iter(list(self.items()))

    def updateValue(self, key, value):
        self[key] = value


def _cell():
    cell, months, last = CellAvailability(), _State(), {}
    cell.months = months
    cell.last = type("Last", (), {"exists": lambda _: bool(last), "get": lambda _: last["v"], "update": lambda _, v: last.update(v=v)})()

    def add(*values):
        """Months as (at, balance), each with both products; returns (at, availability)."""
        rows = [(at, is_land, 1, 0.0 if is_land else b / 1000) for at, b in values for is_land in (True, False)]
        out = cell.handleInputRows((1, 2), iter([pd.DataFrame(rows, columns=["at", "is_land", "granule_id", "value"])]), None)
        return [(r.year * 12 + r.month - 1, pytest.approx(r.disponibilidade_hidrica)) for d in out for r in d.itertuples()]

    return add, months


def test_a_new_last_month_reads_no_earlier_one():
    add, months = _cell()
    assert add((100, 150.0), (101, -30.0)) == [(100, 100.0), (101, 70.0)]
    months.reads.clear()
    assert add((103, 20.0)) == [(103, 90.0)] and months.reads == [103]


def test_a_late_month_corrects_all_later_ones():
    add, months = _cell()
    add((100, 50.0), (103, 20.0), (105, -5.0))
    assert add((102, 40.0)) == [(102, 90.0), (103, 100.0), (105, 95.0)]
    assert add((99, -10.0)) == [(99, -10.0), (100, 40.0), (102, 80.0), (103, 100.0), (105, 95.0)]
    assert add((106, 1.0)) == [(106, 96.0)]


def test_an_older_delivery_changes_nothing():
    add, _ = _cell()
    add((100, 50.0))
    assert add((100, 60.0)) == []


def test_months_in_any_order_and_a_stop_give_the_batch_result(spark, sf0001, tmp_path, monkeypatch):
    land, precip = spark.read.parquet(f"{sf0001}/land_surface.parquet"), spark.read.parquet(f"{sf0001}/precip_monthly.parquet")
    land_dir, precip_dir = str(tmp_path / "land"), str(tmp_path / "precip")
    job = AvailabilityStream(str(tmp_path / "job"))
    precip.coalesce(1).write.parquet(precip_dir)
    late, last = "year = 2020 and month < 4", "year = 2024 and month > 9"

    def arrive(rows):
        rows.coalesce(1).write.mode("append").parquet(land_dir)

    arrive(land.where(f"not ({late}) and not ({last})"))
    job.run_available(spark, land_dir, precip_dir)
    arrive(land.where(last))
    job.run_available(spark, land_dir, precip_dir)
    arrive(land.where(late))

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr("hydrogrid.streaming.availability.replace_partitions", stop)
        with pytest.raises(Exception, match="stopped"):
            job.run_available(spark, land_dir, precip_dir)
    job.run_available(spark, land_dir, precip_dir)
    got = job.table(spark)
    want = water_balance.water_balance(land, precip).select(*[F.col(c).cast("double") if c not in CELL else F.col(c) for c in got.columns])
    assert_same_rows(got.toPandas(), want.toPandas(), rtol=1e-6, atol=1e-4, key=CELL)
