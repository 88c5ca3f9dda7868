"""Cell-month operators: clipping, one delivery per key, aligning products.

A *cell* is one (lon, lat) point of the 0.1-degree grid; the logical key of
every gridded table is (lon, lat, year, month). Internally cells are keyed by
whole hundredths of a degree (``cx``, ``cy``) so that joins and partitioning
use exact integers instead of floating-point coordinates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrogrid.functions.coords import STUDY_BOX, Box, from_hundredths, hundredths, in_box, snap
from hydrogrid.functions.validity import is_usable

CELL = ("cx", "cy")
CELL_MONTH = ("cx", "cy", "year", "month")


def clip(df: DataFrame, box: Box = STUDY_BOX, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Keep rows inside the box, edges inclusive. Pushed into the Parquet scan."""
    return df.where(in_box(lon, lat, box))


def one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order`` (whole rows are kept).

    Planned as a ranked window with a group limit, so Spark trims each key to
    its best row before the shuffle as well as after it.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def with_cell_keys(df: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Add the integer cell keys of already snapped coordinates."""
    return df.withColumns({"cx": hundredths(lon), "cy": hundredths(lat)})


def with_coordinates(df: DataFrame) -> DataFrame:
    """Add double ``lon``/``lat`` back from the integer cell keys."""
    return df.withColumns({"lon": from_hundredths("cx"), "lat": from_hundredths("cy")})


def usable_land(land: DataFrame, box: Box | None = STUDY_BOX) -> DataFrame:
    """Land rows with a usable evapotranspiration, optionally clipped."""
    out = land.where(is_usable("Evap_tavg"))
    return clip(out, box) if box is not None else out


def latest_land(land: DataFrame, box: Box | None = STUDY_BOX) -> DataFrame:
    """One land row per cell-month: the largest granule_id, then the smallest
    evapotranspiration. Rows without a usable evapotranspiration never win."""
    return one_per_key(
        usable_land(land, box),
        ["lon", "lat", "year", "month"],
        [F.col("granule_id").desc(), F.col("Evap_tavg").asc()],
    )


def usable_precip(
    precip: DataFrame,
    box: Box | None = STUDY_BOX,
    value: str = "precipitation",
    lon: str = "lon",
    lat: str = "lat",
    fill: float | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Precipitation rows with a usable value, clipped on the raw coordinates
    and then snapped to the grid (box before rounding, as delivered).

    Returns ``cx, cy, year, month, value, granule_id`` plus the ``extra``
    columns (``year``/``month`` must already exist).
    """
    out = precip.where(is_usable(value, fill))
    if box is not None:
        out = clip(out, box, lon, lat)
    return out.select(
        hundredths(snap(lon)).alias("cx"),
        hundredths(snap(lat)).alias("cy"),
        "year",
        "month",
        F.col(value).alias("value"),
        "granule_id",
        *extra,
    )


def best_value_per_cell_month(rows: DataFrame) -> DataFrame:
    """One value per cell-month: the largest granule_id, then the smallest value.

    ``rows`` has ``cx, cy, year, month, value, granule_id``. Aggregated with a
    partial step before the shuffle, so repeated deliveries collapse on the
    map side.
    """
    return rows.groupBy(*CELL_MONTH).agg(
        F.min_by("value", F.struct(-F.col("granule_id"), F.col("value"))).alias("value")
    )


def precip_cell_months(precip: DataFrame, box: Box | None = STUDY_BOX, **kwargs) -> DataFrame:
    """The precipitation side of the water balance: ``cx, cy, year, month, value``."""
    return best_value_per_cell_month(usable_precip(precip, box, **kwargs))


# Alternative names of the axes and of the precipitation layer, and the
# names used throughout the library.
AXIS_ALIASES = {
    "Y": "lat",
    "X": "lon",
    "latitude": "lat",
    "longitude": "lon",
    "precipitationCal": "precipitation",
}


def rename_axes(df: DataFrame, aliases: dict[str, str] = AXIS_ALIASES) -> DataFrame:
    """Rename alternative axis and layer names to the library's names."""
    return df.withColumnsRenamed({k: v for k, v in aliases.items() if k in df.columns})


def best_of_both(land: DataFrame, precip: DataFrame, land_best: dict[str, Column], precip_best: dict[str, Column]) -> DataFrame:
    """Smallest structs of land and precipitation rows per cell-month, in one aggregation.

    Each entry names a column of the result and gives a struct over the rows
    of its side; a null struct doesn't take part. Rows are combined before the
    shuffle, so repeated deliveries of a cell-month never gather in one task.
    """
    sides = land.select(*CELL_MONTH, *(v.alias(k) for k, v in land_best.items())).unionByName(
        precip.select(*CELL_MONTH, *(v.alias(k) for k, v in precip_best.items())), allowMissingColumns=True
    )
    return sides.groupBy(*CELL_MONTH).agg(*(F.min(k).alias(k) for k in [*land_best, *precip_best]))
