"""Monthly precipitation totals over the study box, kept current as
precipitation rows arrive (late months included).

State: the best value per cell-month seen so far (largest granule, then
smallest value), partitioned by year and month. Per micro-batch the months
present in the batch are merged into the state and their totals recomputed
from it, so a row arriving twice or a replayed batch changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrogrid import schemas
from hydrogrid.functions.coords import STUDY_BOX
from hydrogrid.operators.cells import best_value_per_cell_month, usable_precip
from hydrogrid.streaming.common import (
    launch,
    distinct_values,
    partition_filter,
    read_or_empty,
    replace_partitions,
    table_stream,
)


STATE = T.StructType(
    [
        T.StructField("cx", T.IntegerType()),
        T.StructField("cy", T.IntegerType()),
        T.StructField("value", T.FloatType()),
        T.StructField("granule_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)

TOTALS = T.StructType(
    [
        T.StructField("cells", T.LongType()),
        T.StructField("precip_mean", T.DoubleType()),
        T.StructField("precip_max", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)


@dataclass
class PrecipTotalsStream:
    root: str

    @property
    def state(self) -> str:
        return f"{self.root}/state"

    @property
    def output(self) -> str:
        return f"{self.root}/totals"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = usable_precip(batch, STUDY_BOX).persist()
        try:
            months = distinct_values(rows, ["year", "month"])
            if not months:
                return
            in_months = partition_filter(["year", "month"], months)
            old = read_or_empty(spark, self.state, STATE).where(in_months)
            merged = old.select("cx", "cy", "year", "month", "value", "granule_id").unionByName(
                rows.select("cx", "cy", "year", "month", F.col("value").cast("float"), "granule_id")
            )
            best = merged.groupBy("cx", "cy", "year", "month").agg(
                F.min_by(F.struct("value", "granule_id"), F.struct(-F.col("granule_id"), F.col("value"))).alias("_b")
            ).select("cx", "cy", "_b.value", "_b.granule_id", "year", "month")
            replace_partitions(best, self.state, ["year", "month"], batch_id)
            state = read_or_empty(spark, self.state, STATE).where(in_months)
            totals = state.groupBy("year", "month").agg(
                F.count(F.lit(1)).alias("cells"),
                F.avg(F.col("value").cast("double")).alias("precip_mean"),
                F.max(F.col("value").cast("double")).alias("precip_max"),
            )
            replace_partitions(totals, self.output, ["year", "month"], batch_id)
        finally:
            rows.unpersist()

    def run_available(self, spark: SparkSession, location: str, glob: str | None = None,
                      max_files_per_trigger: int | None = None, trigger: dict | None = None):
        stream = table_stream(spark, location, schemas.PRECIP_MONTHLY, glob, max_files_per_trigger)
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
        return launch([writer], trigger)

    def table(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, self.output, TOTALS).select(
            "year", "month", "cells", "precip_mean", "precip_max"
        )


def totals_from_batch(precip: DataFrame) -> DataFrame:
    """The same totals computed in one batch over a whole table."""
    best = best_value_per_cell_month(usable_precip(precip, STUDY_BOX))
    return best.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("cells"),
        F.avg(F.col("value").cast("double")).alias("precip_mean"),
        F.max(F.col("value").cast("double")).alias("precip_max"),
    )
