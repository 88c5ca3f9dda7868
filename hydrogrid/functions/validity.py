"""Tests for usable measurement values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fill value the granules use for missing cells.
FILL_VALUE = -9999.9


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_fill(c, fill: float = FILL_VALUE) -> Column:
    """True when the float value equals the fill value stored as a float."""
    return _col(c) == F.lit(fill).cast("float")


def is_usable(c, fill: float | None = None) -> Column:
    """Not null, not NaN and, when a fill value is given, not the fill value."""
    col = _col(c)
    cond = col.isNotNull() & ~F.isnan(col)
    if fill is not None:
        cond = cond & ~is_fill(col, fill)
    return cond


def mask_fill(c, fill=FILL_VALUE) -> Column:
    """Turn fill values and NaN into null; keep everything else."""
    col = _col(c)
    fill_col = fill if isinstance(fill, Column) else F.lit(fill).cast("float")
    return F.when(~F.isnan(col) & (col != fill_col), col)
