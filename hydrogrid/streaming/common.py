"""Building blocks for the streaming and incremental jobs.

Streams read Parquet tables as files arrive. Each job keeps its state as
Parquet tables under a folder it is given (on shared storage) and updates
them per micro-batch by replacing only the partitions the batch touches.
Every update is a pure function of (stored state, batch), so a batch replayed
after a failure rewrites the same partitions with the same rows: nothing is
lost and nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrogrid.sources import sinks
from hydrogrid.sources.tables import complete, read_or_empty


MONTH = ["year", "month"]
#: Column that names the batch in copies of rows about to be stored.
BATCH = "_batch"


def table_stream(
    spark: SparkSession,
    location: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of a folder (optionally only names matching
    ``file_glob``), with a declared schema."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(location)


def launch(writers, trigger: dict | None = None):
    """Start stream writers. With no ``trigger`` every file available now is
    processed and the call returns when done; with a trigger such as
    ``{"processingTime": "5 minutes"}`` the queries keep running and are
    returned for the caller to manage."""
    queries = [w.trigger(**(trigger or {"availableNow": True})).start() for w in writers]
    if trigger is None:
        for q in queries:
            q.awaitTermination()
    return queries


def table_location(base_dir: str, name: str) -> str:
    """Where to stream the table ``name`` from, be it one file or a folder of part files.

    A file source takes folders and patterns, but not the path of a single
    file; this pattern matches nothing but the table's own path.
    """
    return f"{base_dir}/{name}.parque[t]"


def distinct_values(df: DataFrame, cols: Sequence[str]) -> list[tuple]:
    """The distinct values of a few partition columns, such as months or buckets."""
    return [tuple(r) for r in df.select(*cols).distinct().collect()]


def partition_filter(cols: Sequence[str], values: list[tuple]):
    """A filter selecting the listed partitions (prunes the Parquet scan).

    Several partition columns are compared as one joined text key, so the
    filter stays a single set lookup however many partitions are listed."""
    if not values:
        return F.lit(False)
    if len(cols) == 1:
        return F.col(cols[0]).isin([v[0] for v in values])
    key = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
    return key.isin(["|".join(str(x) for x in v) for v in values])


def replace_partitions(df: DataFrame, path: str, by: Sequence[str], batch_id: int) -> None:
    """Replace the partitions of ``path`` present in ``df``, for one batch.

    The rows are first written beside the table, then over its partitions. A
    stop during the second write can leave partitions missing; when the batch
    is replayed, the finished first copy is used again instead of ``df``, which
    would read the damaged table. Copies take turns in two folders, so at most
    two are kept.
    """
    spark = df.sparkSession
    copy = f"{path}-pending/{batch_id % 2}"
    schema = T.StructType([*df.schema.fields, T.StructField(BATCH, T.LongType())])
    if not (complete(spark, copy) and spark.read.schema(schema).parquet(copy).where(F.col(BATCH) == batch_id).limit(1).count()):
        df.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(copy)
    sinks.write_partitioned(spark.read.schema(schema).parquet(copy).drop(BATCH), path, by=by)
