"""Flattening dense grids: axis orders, tiles, truncation, fill values, and
decoding staged granule files."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hydrogrid import schemas
from hydrogrid.operators.grids import flatten_granules, validate_granules
from hydrogrid.sources.granules import encode_npz, read_granules

JAN, FEB = 1356566400, 1359244800  # 2023-01-01 and 2023-02-01 in granule seconds


def _granule(order, values, gid=1, randoms=None, fill=-9999.9):
    """A small granule made up for the test (2 times x 3 lons x 2 lats)."""
    return {
        "granule_id": gid,
        "short_name": schemas.PRECIP_PRODUCT,
        "axis_order": order,
        "time_start_sec": [JAN, FEB],
        "lon": [10.05, 10.15, 10.25],
        "lat": [-5.05, -4.95],
        "fill_value": fill,
        "precipitation": values,
        "randomError": randoms,
        "Evap_tavg": None,
        "Tair_f_tavg": None,
    }


def _frame(spark, rows):
    return spark.createDataFrame(rows, schemas.DENSE_GRANULES)


@pytest.mark.parametrize("order, expected", [("time,lon,lat", 8.0), ("time,lat,lon", 7.0)])
@pytest.mark.parametrize("tile", [4, 65536])
def test_value_placement_follows_axis_order(spark, order, expected, tile):
    flat = flatten_granules(_frame(spark, [_granule(order, [float(v) for v in range(12)])]), ["precipitation"], tile_size=tile)
    rows = flat.collect()
    assert len(rows) == 12
    assert len({(r.time, r.lon, r.lat) for r in rows}) == 12
    hit = [r for r in rows if r.time == dt.datetime(2023, 2, 1) and r.lon == 10.15 and r.lat == -5.05]
    assert [r.precipitation for r in hit] == [expected]


def test_truncated_or_unknown_order_gives_no_rows(spark):
    rows = [
        _granule("time,lat,lon", [1.0] * 11, gid=1),
        _granule("lat,lon,time", [1.0] * 12, gid=2),
        _granule("time,lat,lon", [1.0] * 12, gid=3, randoms=[1.0] * 5),
    ]
    flat = flatten_granules(_frame(spark, rows), ["precipitation", "randomError"])
    assert flat.count() == 0
    status = {r.granule_id: r.status for r in validate_granules(_frame(spark, rows), ["precipitation", "randomError"]).collect()}
    assert status == {1: "shape_mismatch", 2: "bad_axis_order", 3: "shape_mismatch"}


def test_fill_and_nan_become_null(spark):
    values = [-9999.9, float("nan")] + [1.0] * 10
    flat = flatten_granules(_frame(spark, [_granule("time,lat,lon", values)]), ["precipitation"])
    assert flat.where("precipitation IS NULL").count() == 2
    v = validate_granules(_frame(spark, [_granule("time,lat,lon", values)]), ["precipitation"]).first()
    assert v.status == "ok" and v.missing_share == pytest.approx(2 / 12)


def test_staged_npz_files_decode_to_the_same_grid(spark, tmp_path):
    rows = [_granule("time,lon,lat", [float(v) for v in range(12)], gid=g) for g in (1, 2)]
    for r in rows:
        (tmp_path / f"granule_{r['granule_id']}.npz").write_bytes(encode_npz(r))
    decoded = read_granules(spark, str(tmp_path), glob="*.npz", variables=["precipitation", "randomError"])
    got = sorted(decoded.collect(), key=lambda r: r.granule_id)
    assert [r.granule_id for r in got] == [1, 2]
    assert got[0].precipitation == [float(v) for v in range(12)]
    assert got[0].randomError is None
    assert got[0].lat == pytest.approx([-5.05, -4.95])
    flat = flatten_granules(decoded, ["precipitation"])
    assert flat.count() == 24


@settings(max_examples=8, deadline=None)
@given(
    nt=st.integers(1, 2),
    nx=st.integers(1, 5),
    ny=st.integers(1, 4),
    order=st.sampled_from(["time,lat,lon", "time,lon,lat"]),
    tile=st.sampled_from([3, 7, 65536]),
)
def test_flattening_places_every_value(spark, nt, nx, ny, order, tile):
    import numpy as np

    values = np.arange(nt * nx * ny, dtype=np.float32)
    lon = [10.05 + 0.1 * i for i in range(nx)]
    lat = [-5.05 + 0.1 * j for j in range(ny)]
    row = _granule(order, values.tolist())
    row.update({"time_start_sec": [JAN, FEB][:nt], "lon": lon, "lat": lat})
    got = flatten_granules(_frame(spark, [row]), ["precipitation"], tile_size=tile).collect()
    assert len(got) == nt * nx * ny
    assert len({(r.time, r.lon, r.lat) for r in got}) == nt * nx * ny
    shape = (nt, ny, nx) if order == "time,lat,lon" else (nt, nx, ny)
    cube = values.reshape(shape)
    times = [dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1)]
    for r in got:
        t, i, j = times.index(r.time), lon.index(r.lon), lat.index(r.lat)
        expected = cube[t, j, i] if order == "time,lat,lon" else cube[t, i, j]
        assert r.precipitation == expected
