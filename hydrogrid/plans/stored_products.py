"""Both products stored once, in a layout that the water balance and box reads can use."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrogrid import session
from hydrogrid.functions.coords import STUDY_BOX, Box
from hydrogrid.operators.cells import CELL, CELL_MONTH, best_value_per_cell_month, one_per_key, usable_land, usable_precip, with_cell_keys
from hydrogrid.operators.layout import FILE_ROWS, write_bucketed, write_clustered
from hydrogrid.plans.water_balance import LAND_FIELDS, WATER_BALANCE_SQL, balance_of_aligned, read_inputs
from hydrogrid.sources import sinks
from hydrogrid.sources.tables import read_table

#: Buckets of cells; at this number a bucket of a global 0.1-degree grid holds some 6,000 cells.
BUCKETS = 1024
#: Joins on cell and month may use tables that are dealt by cell alone.
DEALT_BY_CELL = "spark.sql.requireAllClusterKeysForCoPartition"


def store_products(spark: SparkSession, base_dir: str, land_table: str, precip_table: str, path: str, box: Box = STUDY_BOX, buckets: int = BUCKETS) -> None:
    """Store one delivery per cell and month of each product, both in the same buckets of cells."""
    land, precip = read_inputs(spark, base_dir)
    best = one_per_key(with_cell_keys(usable_land(land, box)), CELL_MONTH, [F.col("granule_id").desc(), F.col("Evap_tavg").asc()])
    write_bucketed(best.select(*CELL_MONTH, *LAND_FIELDS), land_table, f"{path}/land", CELL, buckets)
    write_bucketed(best_value_per_cell_month(usable_precip(precip, box)), precip_table, f"{path}/precip", CELL, buckets)


def balance_of_products(spark: SparkSession, land_table: str, precip_table: str) -> DataFrame:
    """The water balance of two stored products.

    Under ``spark.sql.requireAllClusterKeysForCoPartition=false`` neither the
    join nor the running availability shuffles a row.
    """
    land, precip = spark.table(land_table), spark.table(precip_table)
    aligned = land.select(*CELL_MONTH, F.struct(*LAND_FIELDS).alias("land")).join(precip.hint("merge"), list(CELL_MONTH))
    return balance_of_aligned(aligned)


def water_balance_bucketed(spark: SparkSession, base_dir: str, buckets: int | None = None) -> DataFrame:
    """The water balance, computed from both products stored in buckets of cells."""
    session.prepare(spark)
    path, run = session.scratch_dir(spark, "products"), uuid.uuid4().hex[:12]
    tables = f"land_by_cell_{run}", f"precip_by_cell_{run}"
    store_products(spark, base_dir, *tables, path, buckets=buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    with sinks.setting(spark, DEALT_BY_CELL, "false"):
        out = sinks.stored(balance_of_products(spark, *tables), "balance_of_products")
    for table in tables:
        spark.sql(f"DROP TABLE {table}")
    return out


WATER_BALANCE_BUCKETED_SQL = WATER_BALANCE_SQL


def rows_in_boxes(clustered: DataFrame, boxes: list[tuple[int, Box]]) -> DataFrame:
    """The rows inside each of a few boxes, with its ``box_id``; every box reads only the files that reach into it."""
    inside = [clustered.where(F.col("lon").between(b.lon_min, b.lon_max) & F.col("lat").between(b.lat_min, b.lat_max)).withColumn("box_id", F.lit(i)) for i, b in boxes]
    return reduce(DataFrame.unionByName, inside)


def land_in_named_boxes(spark: SparkSession, base_dir: str, file_rows: int = FILE_ROWS) -> DataFrame:
    """Delivered evapotranspiration and air temperature in each named box, read from files clustered by area."""
    session.prepare(spark)
    path = f"{session.scratch_dir(spark, 'clustered_land')}/land"
    land = read_table(spark, base_dir, "land_surface").select("lon", "lat", "year", "month", "granule_id", "Evap_tavg", "Tair_f_tavg")
    write_clustered(land, path, file_rows=file_rows)
    boxes = [(r.box_id, Box(r.lon_min, r.lon_max, r.lat_min, r.lat_max)) for r in read_table(spark, base_dir, "clip_boxes").collect()]
    return rows_in_boxes(spark.read.schema(land.schema).parquet(path), boxes).select("box_id", *land.columns)


LAND_IN_NAMED_BOXES_SQL = """
SELECT box_id, lon, lat, year, month, granule_id, Evap_tavg, Tair_f_tavg
FROM land_surface JOIN clip_boxes ON lon BETWEEN lon_min AND lon_max AND lat BETWEEN lat_min AND lat_max
"""
