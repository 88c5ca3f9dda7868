"""Writers: Parquet (plain, millisecond timestamps, partitioned) and CSV."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hydrogrid import session


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Set a session option for the duration of one write, then restore it."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def stored(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write rows that are read more than once, and read them back; by default
    to a new folder in the shared checkpoint location."""
    path = path or session.scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_parquet(df: DataFrame, path: str, millis: bool = False) -> None:
    """Replace ``path`` with ``df`` as Parquet; ``millis`` stores timestamps
    with millisecond precision (zone-aware timestamp columns)."""
    writer = df.write.mode("overwrite")
    if not millis:
        writer.parquet(path)
        return
    with setting(df.sparkSession, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MILLIS"):
        writer.parquet(path)


def write_partitioned(
    df: DataFrame, path: str, by: Sequence[str] = ("year", "month"), replace_all: bool = False
) -> None:
    """Write ``df`` laid out by ``by``.

    ``replace_all`` replaces the whole output; otherwise only the partitions
    present in ``df`` are replaced (dynamic overwrite), so re-running a job
    for some months leaves the others untouched and writes each month once.
    Rows are rebalanced by the partition columns first, so each partition is
    written by a few tasks (few files) and the adaptive planner splits large ones.
    """
    by = list(by)
    mode = "static" if replace_all else "dynamic"
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(*by)
        .parquet(path)
    )


CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with CSV parts: a header line, null as an empty field,
    timestamps at microsecond precision."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with a declared schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
