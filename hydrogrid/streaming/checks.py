"""Validation of extracted precipitation rows as they arrive.

Two streaming queries over the same source, each with Spark's exactly-once
file sink: failures (one row per failing layer value, with its reason) go to
the quarantine table, rows without any failure to the validated table. The
valid ranges come from the variable dictionary, joined to the stream as a
static broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hydrogrid import schemas
from hydrogrid.operators import quality
from hydrogrid.streaming.common import launch, read_or_empty, table_stream

KEEP = ["time_bnds", "latitude", "longitude", "granule_id"]


@dataclass
class ExtractChecksStream:
    root: str

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def validated(self) -> str:
        return f"{self.root}/validated"

    def run_available(self, spark: SparkSession, location: str, units: DataFrame,
                      glob: str | None = None, max_files_per_trigger: int | None = None,
                      trigger: dict | None = None):
        stream = table_stream(spark, location, schemas.PRECIP_EXTRACT, glob, max_files_per_trigger)
        checked = quality.with_ranges(stream, units, schemas.PRECIP_PRODUCT, schemas.PRECIP_LAYERS)
        failures = quality.failures(
            stream, units, schemas.PRECIP_PRODUCT, schemas.PRECIP_LAYERS, KEEP,
            check_fill=True, require_entry=False, with_value=False,
        )
        bad = quality.any_failure(schemas.PRECIP_LAYERS, check_fill=True, require_entry=False)
        clean = checked.where(~bad).select(*schemas.PRECIP_EXTRACT.names)
        writers = [
            failures.writeStream.format("parquet").option("path", self.quarantine)
            .option("checkpointLocation", f"{self.root}/checkpoint/quarantine"),
            clean.writeStream.format("parquet").option("path", self.validated)
            .option("checkpointLocation", f"{self.root}/checkpoint/validated"),
        ]
        return launch(writers, trigger)

    def quarantine_table(self, spark: SparkSession) -> DataFrame:
        from pyspark.sql import types as T

        schema = T.StructType(
            [schemas.PRECIP_EXTRACT[c] for c in KEEP]
            + [T.StructField("variable", T.StringType()), T.StructField("reason", T.StringType())]
        )
        return read_or_empty(spark, self.quarantine, schema).select(*KEEP[:3], "granule_id", "variable", "reason")

    def validated_table(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, self.validated, schemas.PRECIP_EXTRACT)
