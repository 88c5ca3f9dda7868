"""Neighbourhoods on the grid: values, and how many rows a task holds."""

from pyspark.sql import functions as F

from hydrogrid.operators.spatial import neighbourhood_stats


def test_a_large_table_is_dealt_to_tasks_of_bounded_size(spark):
    """A full grid of 900 x 900 cells in one month, worth its column number."""
    column, row = (F.col("id") % 900).cast("int"), F.floor(F.col("id") / 900).cast("int")
    cells = spark.range(810_000).select(
        F.lit(2023).alias("year"), F.lit(1).alias("month"), (column * 10 - 4500).alias("cx"), (row * 10 - 4500).alias("cy"), column.cast("double").alias("v")
    )
    stats = neighbourhood_stats(cells, "v").withColumn("task", F.spark_partition_id()).persist()
    try:
        assert stats.groupBy("task").count().agg(F.max("count")).first()[0] <= 80_000
        inner = (F.abs("cx") < 4490) & (F.abs("cy") < 4490)
        wrong = (F.col("neighbours") != 9) | (F.abs(F.col("mean") - (F.col("cx") + 4500) / 10) > 1e-9)
        assert stats.count() == 810_000
        assert stats.where(inner & wrong).count() == 0
        assert stats.where("cx = -4500 and cy = -4500").first()["neighbours"] == 4
    finally:
        stats.unpersist()
