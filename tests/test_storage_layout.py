"""Stored layouts do what they are for: joins without a shuffle, and boxes that touch few files."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hydrogrid.operators.layout import cell_curve, write_clustered
from hydrogrid.plans import stored_products
from hydrogrid.sources import sinks


def test_the_balance_of_bucketed_products_has_no_exchange(spark, sf0001, tmp_path):
    stored_products.store_products(spark, sf0001, "land_for_plan", "precip_for_plan", str(tmp_path), buckets=4)
    try:
        with sinks.setting(spark, stored_products.DEALT_BY_CELL, "false"):
            plan = stored_products.balance_of_products(spark, "land_for_plan", "precip_for_plan")._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        for table in ("land_for_plan", "precip_for_plan"):
            spark.sql(f"DROP TABLE {table}")


@pytest.mark.parametrize("corner", [(-60.0, -20.0), (-48.3, -7.7), (-71.0, -2.0)])
def test_a_small_box_touches_under_a_tenth_of_the_row_groups(spark, sf001, tmp_path, corner):
    """Ranges of coordinates in the files' own statistics decide what a scan skips."""
    path = str(tmp_path / "land")
    land = spark.read.parquet(sf001.replace("sf0.01", "sf0.1") + "/land_surface.parquet").select("lon", "lat", "year", "month", "Evap_tavg")
    write_clustered(land, path, file_rows=500)
    west, south = corner
    touched = total = 0
    for file in glob.glob(f"{path}/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        for g in range(meta.num_row_groups):
            lon, lat = (meta.row_group(g).column(c).statistics for c in (0, 1))
            total += 1
            touched += lon.min <= west + 1 and lon.max >= west and lat.min <= south + 1 and lat.max >= south
    assert total >= 100 and touched < total / 10
    box = F.col("lon").between(west, west + 1) & F.col("lat").between(south, south + 1)
    stored = spark.read.parquet(path)
    assert stored.count() == land.count() and stored.where(box).exceptAll(land.where(box)).count() == 0


def test_the_curve_keeps_squares_together(spark):
    cells = spark.range(64).select((F.col("id") % 8 / 10 - 179.95).alias("lon"), (F.floor(F.col("id") / 8) / 10 - 89.95).alias("lat"), "id")
    places = {r.id: r.at for r in cells.select("id", cell_curve().alias("at")).collect()}
    assert sorted(places.values()) == list(range(64))
    assert {places[y * 8 + x] for y in range(4) for x in range(4)} == set(range(16))
