"""Flattening staged granules into long rows as new granules land.

A streaming query over the dense-granule table: malformed granules (unknown
axis order, no layer, or array lengths that disagree with the axes) go to a
quarantine sink; every other granule is flattened in bounded tiles and
appended through Spark's exactly-once file sink, partitioned by product,
year and month.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrogrid import schemas
from hydrogrid.functions.coords import snap_even
from hydrogrid.operators.grids import flatten_granules, granule_status, validate_granules
from hydrogrid.streaming.common import launch, read_or_empty, table_stream

LAYERS = ("precipitation", "Evap_tavg")
#: Layers whose shapes decide whether a granule is sound.
CHECKED = ("precipitation", "randomError", "Evap_tavg", "Tair_f_tavg")

OUTPUT = T.StructType(
    [
        T.StructField("granule_id", T.LongType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("value", T.FloatType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)


def long_values(dense: DataFrame) -> DataFrame:
    """One row per time step and grid position; ``value`` is precipitation
    for precipitation granules and evapotranspiration for land granules."""
    flat = flatten_granules(dense, list(LAYERS))
    value = F.when(F.col("short_name") == schemas.PRECIP_PRODUCT, F.col("precipitation")).otherwise(
        F.col("Evap_tavg")
    )
    return flat.select(
        "granule_id",
        "short_name",
        "time",
        snap_even("lon").alias("lon"),
        snap_even("lat").alias("lat"),
        value.alias("value"),
        F.year("time").alias("year"),
        F.month("time").alias("month"),
    )


@dataclass
class GranuleIngestStream:
    root: str

    @property
    def output(self) -> str:
        return f"{self.root}/rows"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def run_available(self, spark: SparkSession, location: str, glob: str | None = None,
                      max_files_per_trigger: int | None = None, trigger: dict | None = None):
        stream = table_stream(spark, location, schemas.DENSE_GRANULES, glob, max_files_per_trigger)
        # Stateless, so each stream judges the granules itself and both agree.
        status = granule_status(list(CHECKED))
        rows = long_values(stream.where(status == "ok"))
        bad = validate_granules(stream, list(CHECKED)).where(F.col("status") != "ok")
        writers = [
            rows.writeStream.format("parquet").option("path", self.output)
            .option("checkpointLocation", f"{self.root}/checkpoint/rows")
            .partitionBy("short_name", "year", "month"),
            bad.writeStream.format("parquet").option("path", self.quarantine)
            .option("checkpointLocation", f"{self.root}/checkpoint/quarantine"),
        ]
        return launch(writers, trigger)

    def table(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, self.output, OUTPUT).select(
            "granule_id", "short_name", "time", "lon", "lat", "value", "year", "month"
        )
