"""Column functions and catalog/request operators on small hand-made rows."""

import datetime as dt

import pytest

from hydrogrid.functions.coords import in_box, snap
from hydrogrid.functions.timefn import from_epoch_offset, repair_misread_offset, unix_seconds_utc
from hydrogrid.functions.units import kelvin_to_celsius, scale
from hydrogrid.functions.validity import mask_fill


def test_box_edges_are_inclusive(spark):
    df = spark.createDataFrame([(-40.0, v) for v in (-33.85, -33.75, 5.27, 5.274)], "lon double, lat double")
    got = [r.inside for r in df.select(in_box("lon", "lat").alias("inside")).collect()]
    assert got == [False, True, True, False]


def test_snapping_widens_float_before_rounding(spark):
    df = spark.createDataFrame([(-73.95,)], "lon float")
    assert df.select(snap("lon").alias("x")).first().x == -73.95


def test_unit_factors(spark):
    df = spark.createDataFrame([(0.125, 2.0**-15, 300.0)], "p float, e float, t float")
    r = df.select(
        scale("p", 1000).alias("p"), scale("e", 2592000).alias("e"), kelvin_to_celsius("t").alias("t")
    ).first()
    assert r.p == 125.0
    assert r.e == 79.1015625
    assert r.p - r.e == 45.8984375
    assert r.t == pytest.approx(26.85)


def test_time_functions(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 1), 1356566400)], "t timestamp_ntz, off long")
    r = df.select(unix_seconds_utc("t").alias("u"), from_epoch_offset("off").alias("d")).first()
    assert r.u == 1672531200
    assert r.d == dt.datetime(2023, 1, 1)


def test_misread_time_repair(spark):
    # 1356566400 ms after 1970 is the misread form of 2023-01-01 in granule seconds.
    df = spark.createDataFrame([(dt.datetime(1970, 1, 16, 16, 49, 26, 400000),)], "t timestamp_ntz")
    assert df.select(repair_misread_offset("t").alias("r")).first().r == dt.datetime(2023, 1, 1)


def test_mask_fill(spark):
    df = spark.createDataFrame([(-9999.9,), (float("nan"),), (0.0,)], "v float")
    assert [r.m for r in df.select(mask_fill("v").alias("m")).collect()] == [None, None, 0.0]


def _body(*hrefs):
    links = ",".join('{"href":"%s"}' % h for h in hrefs)
    return '{"links":[%s]}' % links
