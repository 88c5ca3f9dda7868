"""Smaller operators: column clean-up, catalog search text and feeds, staged
paths, timestamp precision, combining grids, series numbering."""

import datetime as dt
import json

from pyspark.sql import functions as F

from hydrogrid import schemas
from hydrogrid.functions.timefn import from_unix_millis, to_millis
from hydrogrid.operators.cells import rename_axes
from hydrogrid.operators.grids import combine_granules
from hydrogrid.operators.series import series_order
from hydrogrid.sources.catalog_feed import load_responses
from hydrogrid.sources.tables import read_table


def test_rename_axes(spark):
    df = spark.createDataFrame([(1.0, 2.0, 4.0)], "X double, Y double, precipitationCal double")
    out = rename_axes(df)
    assert out.columns == ["lon", "lat", "precipitation"]


def test_timestamp_precision(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 1, 0, 0, 0, 123456), 1356566400123)], "t timestamp, n long")
    r = df.select(to_millis("t").alias("a"), from_unix_millis("n").alias("b")).first()
    assert r.a.microsecond == 123000 and r.b.microsecond == 123000


def test_combine_granules_fills_missing_layers(spark, sf001):
    dense = read_table(spark, sf001, "dense_granules")
    a = dense.where(F.col("short_name") == schemas.PRECIP_PRODUCT).drop("Evap_tavg", "Tair_f_tavg")
    b = dense.where(F.col("short_name") == schemas.LAND_PRODUCT).drop("precipitation", "randomError")
    assert combine_granules(a, b).count() == dense.count()


def test_series_order(spark):
    df = spark.createDataFrame([(1, 2023, 3), (1, 2022, 1), (2, 2020, 5)], "cell int, year int, month int")
    got = {(r.cell, r.year): r.step for r in series_order(df, ["cell"], ["year", "month"]).collect()}
    assert got == {(1, 2022): 0, (1, 2023): 1, (2, 2020): 0}


def test_search_responses_become_entries(spark, tmp_path):
    # Made-up responses: two pages of one search, one entry without fields, one error page and one empty result.
    link = {"rel": "data", "href": "https://files.example/b"}
    first = [{"id": "a", "title": "A", "time_start": "2020-01-01T00:00:00.000Z", "size": 1.50, "links": [{"href": "s3://x"}, link]}, {}]
    rows = [
        ("P", "2020-01", 0, json.dumps({"feed": {"entry": first}})),
        ("P", "2020-01", 1, json.dumps({"feed": {"entry": [{"id": "c"}]}})),
        ("P", "2020-02", 0, "<html>busy</html>"),
        ("P", "2020-03", 0, json.dumps({"feed": {"entry": []}})),
    ]
    load_responses(spark.createDataFrame(rows, "short_name string, month string, page long, response string"), f"{tmp_path}/entries", f"{tmp_path}/failed")
    got = spark.read.parquet(f"{tmp_path}/entries").orderBy("month", "position").collect()
    assert [(r.month, r.position, r.entry_id, r.link) for r in got] == [("2020-01", 1, "a", link["href"]), ("2020-01", 2, None, None), ("2020-01", 3, "c", None)]
    assert [json.loads(r.body) for r in got] == [*first, {"id": "c"}]
    assert got[0].time_start.isoformat() == "2020-01-01T00:00:00" and got[1].time_start is None
    assert [r.month for r in spark.read.parquet(f"{tmp_path}/failed").collect()] == ["2020-02"]


def test_grid_components_on_a_long_path(spark):
    from hydrogrid.operators.spatial import grid_components

    # A made-up serpentine region: ten rows of 20 cells, 20 hundredths
    # apart, joined by one connector cell at alternating ends (209 cells in
    # one component with a long diameter), plus a separate pair and two cells
    # touching only diagonally.
    path = []
    for row in range(10):
        xs = range(0, 200, 10) if row % 2 == 0 else range(190, -10, -10)
        path += [(x, row * 20) for x in xs]
        if row < 9:
            path.append((190 if row % 2 == 0 else 0, row * 20 + 10))
    rows = [(cx, cy, 2020, 1) for cx, cy in path]
    rows += [(5000, 5000, 2020, 1), (5010, 5000, 2020, 1), (7000, 7000, 2020, 1), (7010, 7010, 2020, 1)]
    df = spark.createDataFrame(rows, "cx int, cy int, year int, month int")
    got = {(r.cx, r.cy): (r.comp_cx, r.comp_cy, r.comp_size) for r in grid_components(df).collect()}
    first = min(path)
    assert all(got[c] == (first[0], first[1], len(path)) for c in path)
    assert got[(5010, 5000)] == (5000, 5000, 2)
    assert got[(7000, 7000)] == (7000, 7000, 1) and got[(7010, 7010)] == (7010, 7010, 1)
