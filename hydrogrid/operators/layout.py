"""How tables of grid cells are laid out in files, so that later reads skip or need not shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrogrid.functions.coords import hundredths

#: Rows per file of a clustered table.
FILE_ROWS = 2_000_000


def _spread(number: Column) -> Column:
    """The lower 16 bits of a number, each followed by a zero bit."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        number = number.bitwiseOR(F.shiftleft(number, shift)).bitwiseAND(F.lit(mask))
    return number


def cell_curve(lon: str = "lon", lat: str = "lat") -> Column:
    """Place of a cell on a curve that fills the grid square by square, so that near cells are near on it."""
    x, y = ((F.floor((hundredths(c) + corner) / 10)).cast("int") for c, corner in ((lon, 18000), (lat, 9000)))
    return _spread(x).bitwiseOR(F.shiftleft(_spread(y), 1))


def write_clustered(df: DataFrame, path: str, lon: str = "lon", lat: str = "lat", file_rows: int = FILE_ROWS) -> None:
    """Write a table whose files each cover a small area, under a new folder.

    A filter on a box then reads few of them: the coordinates' range is in
    every file's statistics. Rows without a coordinate come first.
    """
    clustered = df.withColumn("_curve", cell_curve(lon, lat))
    ordered = clustered.repartitionByRange("_curve", lon, lat).sortWithinPartitions("_curve", lon, lat)
    ordered.drop("_curve").write.option("maxRecordsPerFile", file_rows).parquet(path)


def write_bucketed(df: DataFrame, table: str, path: str, by: Sequence[str], buckets: int) -> None:
    """Register ``table``, stored in files by the hash of ``by``; one file per bucket.

    Tables with the same buckets are joined and grouped by these columns without a shuffle.
    """
    df.repartition(buckets, *by).write.bucketBy(buckets, *by).sortBy(*by).option("path", path).format("parquet").saveAsTable(table)
