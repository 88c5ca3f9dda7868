"""A manifest of the latest version of each granule title, maintained as
catalog entries stream in.

A streaming aggregation per title keeps, in Spark's checkpointed state
store, the latest entry (by updated, then granule_id), the first publication
and the number of versions. Each micro-batch emits only the titles it
changed; they are upserted into the manifest table, which is partitioned by
a hash bucket of the title so only touched buckets are rewritten. An entry
arriving after a newer one of its title does not replace it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrogrid import schemas
from hydrogrid.streaming.common import (
    launch,
    distinct_values,
    partition_filter,
    read_or_empty,
    replace_partitions,
    table_stream,
)

BUCKETS = 64

MANIFEST = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("granule_id", T.LongType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("updated", T.TimestampType()),
        T.StructField("first_updated", T.TimestampType()),
        T.StructField("versions", T.LongType()),
        T.StructField("_bucket", T.IntegerType()),
    ]
)


@dataclass
class CatalogManifestStream:
    root: str
    buckets: int = BUCKETS

    @property
    def output(self) -> str:
        return f"{self.root}/manifest"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def latest_by_title(self, entries: DataFrame) -> DataFrame:
        return entries.groupBy("title").agg(
            F.max(F.struct("updated", "granule_id", "short_name")).alias("_b"),
            F.min("updated").alias("first_updated"),
            F.count(F.lit(1)).alias("versions"),
        )

    def process(self, changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        rows = changed.select(
            "title",
            F.col("_b.granule_id").alias("granule_id"),
            F.col("_b.short_name").alias("short_name"),
            F.col("_b.updated").alias("updated"),
            "first_updated",
            "versions",
            F.pmod(F.xxhash64("title"), F.lit(self.buckets)).cast("int").alias("_bucket"),
        ).persist()
        try:
            touched = distinct_values(rows, ["_bucket"])
            if not touched:
                return
            old = read_or_empty(spark, self.output, MANIFEST).where(partition_filter(["_bucket"], touched))
            kept = old.join(rows.select("title"), "title", "left_anti")
            replace_partitions(kept.unionByName(rows.select(*kept.columns)), self.output, ["_bucket"], batch_id)
        finally:
            rows.unpersist()

    def run_available(self, spark: SparkSession, location: str, glob: str | None = None,
                      max_files_per_trigger: int | None = None, trigger: dict | None = None):
        stream = table_stream(spark, location, schemas.GRANULE_CATALOG, glob, max_files_per_trigger)
        writer = (
            self.latest_by_title(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
            .option("checkpointLocation", self.checkpoint)
        )
        return launch([writer], trigger)

    def table(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, self.output, MANIFEST).select(
            "title", "granule_id", "short_name", "updated", "first_updated", "versions"
        )
