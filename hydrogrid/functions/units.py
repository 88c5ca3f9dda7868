"""Unit conversions of the water balance.

The default factors are the ones the processed table has always used:
precipitation is multiplied by 1000 and evapotranspiration (mm/s) by the
seconds of a 30-day month. Neither is calendar exact (a precipitation rate in
mm/h over a month needs 672 to 744 hours); ``hours_in_month`` and
``seconds_in_month`` give the calendar-exact factors for callers that want them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRECIPITATION_FACTOR = 1000.0
EVAPOTRANSPIRATION_FACTOR = 2592000.0  # seconds in 30 days
KELVIN = 273.15
AVAILABILITY_CAP = 100.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _factor(f) -> Column:
    return f if isinstance(f, Column) else F.lit(float(f))


def scale(c, factor) -> Column:
    """Widen to double and multiply by a number or a Column."""
    return _col(c).cast("double") * _factor(factor)


def kelvin_to_celsius(c) -> Column:
    return _col(c).cast("double") - F.lit(KELVIN)


def days_in_month(year, month) -> Column:
    return F.dayofmonth(F.last_day(F.make_date(_col(year), _col(month), F.lit(1))))


def hours_in_month(year, month) -> Column:
    return days_in_month(year, month).cast("double") * 24.0


def seconds_in_month(year, month) -> Column:
    return days_in_month(year, month).cast("double") * 86400.0
