"""Change stored tables in place so that a stop at any point loses no row."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrogrid.sources import sinks
from hydrogrid.sources.tables import complete, read_or_empty

#: Column that names the update in the copy of its rows.
UPDATE = "_update"


def finish_update(spark: SparkSession, path: str, schema: T.StructType, by: Sequence[str] = ("year", "month")) -> None:
    """Complete an update of the table at ``path`` that stopped while its partitions were being replaced."""
    copy, done = f"{path}-pending/rows", f"{path}-pending/done"
    if not complete(spark, copy):
        return
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(UPDATE, T.StringType())])).parquet(copy)
    first = rows.select(UPDATE).first()
    if first is None or (complete(spark, done) and spark.read.text(done).first()[0] == first[0]):
        return
    sinks.write_partitioned(rows.drop(UPDATE), path, by)
    spark.createDataFrame([(first[0],)], "value string").write.mode("overwrite").text(done)


def update_partitions(spark: SparkSession, path: str, schema: T.StructType, change: Callable[[DataFrame], DataFrame], by: Sequence[str] = ("year", "month")) -> None:
    """Replace the partitions of the table at ``path`` that ``change`` returns rows for.

    ``change`` gets the stored table (empty before the first write) and
    returns all rows of the partitions it touches. They are first written
    beside the table, in ``<path>-pending``, and only then over its
    partitions. An update that stopped in between is completed from that copy
    before the next one reads the table. One update may run at a time.
    """
    finish_update(spark, path, schema, by)
    rows = change(read_or_empty(spark, path, schema)).select(*schema.names)
    rows.withColumn(UPDATE, F.lit(uuid.uuid4().hex)).write.mode("overwrite").parquet(f"{path}-pending/rows")
    finish_update(spark, path, schema, by)
