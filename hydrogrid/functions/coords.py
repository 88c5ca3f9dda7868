"""Coordinate functions: snapping to the 0.1-degree grid and clip boxes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Box:
    """A lon/lat box with inclusive edges."""

    lon_min: float
    lon_max: float
    lat_min: float
    lat_max: float


# The default study box around Brazil, edges inclusive (degrees).
STUDY_BOX = Box(lon_min=-73.99, lon_max=-34.79, lat_min=-33.75, lat_max=5.27)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snap(c, digits: int = 2) -> Column:
    """Widen to double, then round halves away from zero.

    Widening first matters: float32 -73.95 is -73.94999694824219 as a double,
    and rounding the float would not give the double -73.95 the other table
    holds, so an equi-join would silently lose the row.
    """
    return F.round(_col(c).cast("double"), digits)


def snap_even(c, digits: int = 2) -> Column:
    """Widen to double, then round halves to even (ingest-time rounding)."""
    return F.bround(_col(c).cast("double"), digits)


def hundredths(c) -> Column:
    """Whole hundredths of a degree of an already snapped coordinate, as int.

    Used as an exact integer cell key: two snapped doubles are equal exactly
    when their hundredths are equal.
    """
    return F.round(_col(c).cast("double") * 100).cast("int")


def from_hundredths(c) -> Column:
    """The double coordinate of a whole number of hundredths of a degree."""
    return _col(c).cast("double") / F.lit(100.0)


def in_box(lon, lat, box: Box = STUDY_BOX) -> Column:
    """Inclusive box test on the coordinates as given (floats are widened)."""
    lon_d = _col(lon).cast("double")
    lat_d = _col(lat).cast("double")
    return (
        (lon_d >= F.lit(box.lon_min))
        & (lon_d <= F.lit(box.lon_max))
        & (lat_d >= F.lit(box.lat_min))
        & (lat_d <= F.lit(box.lat_max))
    )
