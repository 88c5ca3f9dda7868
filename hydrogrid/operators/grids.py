"""Dense grids: granules stored as flat arrays over declared axes, and their
flattening into long rows.

A granule row carries the axis arrays (``time_start_sec``, ``lon``, ``lat``),
the ``axis_order`` of its flat arrays (first axis slowest) and one flat array
per variable. Flattening happens in two steps so that no task holds more than
a bounded tile of one granule and no output row carries a whole array:

1. each granule is cut into tiles of at most ``tile_size`` positions by
   slicing its variable arrays, and the tiles are spread over tasks;
2. each tile is turned into rows by one array transform whose elements
   already hold the coordinates and values, then inlined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrogrid.functions.timefn import from_epoch_offset
from hydrogrid.functions.validity import mask_fill

AXIS_ORDERS = ("time,lat,lon", "time,lon,lat")
TILE_SIZE = 65536


def expected_size() -> Column:
    """Number of positions: time steps x lon length x lat length."""
    return (
        F.size("time_start_sec").cast("long") * F.size("lon").cast("long") * F.size("lat").cast("long")
    )


def shape_ok(variables: Sequence[str]) -> Column:
    """Every present variable array has exactly the expected length."""
    n = expected_size()
    ok = F.lit(True)
    for v in variables:
        ok = ok & (F.col(v).isNull() | (F.size(v).cast("long") == n))
    return ok


def flattenable(variables: Sequence[str]) -> Column:
    """A known axis order, a non-empty grid and consistent array lengths."""
    return F.col("axis_order").isin(*AXIS_ORDERS) & (expected_size() > 0) & shape_ok(variables)


def missing_count(v: str) -> Column:
    """Elements equal to the granule's fill value or NaN (0 for a null array)."""
    fill = F.col("fill_value")
    return F.when(
        F.col(v).isNotNull(), F.size(F.filter(v, lambda x: F.isnan(x) | (x == fill)))
    ).otherwise(F.lit(0))


def granule_status(variables: Sequence[str]) -> F.Column:
    """The first fault of a granule: bad_axis_order, no_variables, shape_mismatch; or ok."""
    present = [F.col(v).isNotNull() for v in variables]
    any_present = present[0]
    for p in present[1:]:
        any_present = any_present | p
    mismatch = ~shape_ok(variables)
    return (
        F.when(~F.coalesce(F.col("axis_order").isin(*AXIS_ORDERS), F.lit(False)), F.lit("bad_axis_order"))
        .when(~any_present, F.lit("no_variables"))
        .when(mismatch, F.lit("shape_mismatch"))
        .otherwise(F.lit("ok"))
    )


def validate_granules(dense: DataFrame, variables: Sequence[str]) -> DataFrame:
    """One row per granule: expected size, status and share of missing values.

    status is the first that applies: bad_axis_order, no_variables,
    shape_mismatch, ok. missing_share is over all present arrays, null unless
    the status is ok.
    """
    n = expected_size()
    status = granule_status(variables)
    missing = sum((missing_count(v) for v in variables), F.lit(0)).cast("double")
    total = sum(
        (F.when(F.col(v).isNotNull(), F.size(v)).otherwise(F.lit(0)) for v in variables), F.lit(0)
    ).cast("double")
    return dense.select(
        "granule_id",
        "short_name",
        n.alias("expected"),
        status.alias("status"),
        F.when(status == "ok", F.try_divide(missing, total)).alias("missing_share"),
    )


def _tiles(dense: DataFrame, variables: Sequence[str], tile_size: int) -> DataFrame:
    n = expected_size()
    ntiles = F.ceil(n / F.lit(tile_size)).cast("int")

    def tile(k):
        start = k.cast("long") * tile_size
        fields = [start.alias("start"), F.least(F.lit(tile_size).cast("long"), n - start).alias("len")]
        fields += [F.slice(v, (start + 1).cast("int"), tile_size).alias(v) for v in variables]
        return F.struct(*fields)

    keep = ["granule_id", "short_name", "axis_order", "fill_value", "time_start_sec", "lon", "lat"]
    return dense.select(*keep, F.inline(F.transform(F.sequence(F.lit(0), ntiles - 1), tile)))


def flatten_granules(
    dense: DataFrame,
    variables: Sequence[str],
    tile_size: int = TILE_SIZE,
    mask: bool = True,
) -> DataFrame:
    """One row per time step and grid position of every flattenable granule.

    The value at flat position p follows ``axis_order``, row-major with the
    first axis slowest. Returns ``granule_id, short_name, time (UTC
    timestamp), lon, lat`` (axis values as stored) and one column per
    variable, with fill values and NaN masked to null when ``mask``.
    Granules with an unknown axis order or inconsistent array lengths give no
    rows (see :func:`validate_granules` to report them).
    """
    usable = dense.where(flattenable(variables))
    tiles = _tiles(usable, variables, tile_size).repartition("granule_id", "start")
    nlon = F.size("lon").cast("long")
    nlat = F.size("lat").cast("long")
    per_step = nlon * nlat
    lat_major = F.col("axis_order") == F.lit("time,lat,lon")

    def element(i):
        p = F.col("start") + i
        r = p % per_step
        ilon = F.when(lat_major, r % nlon).otherwise(F.floor(r / nlat))
        ilat = F.when(lat_major, F.floor(r / nlon)).otherwise(r % nlat)
        fields = [
            F.element_at("time_start_sec", (F.floor(p / per_step) + 1).cast("int")).alias("_t"),
            F.element_at("lon", (ilon + 1).cast("int")).alias("lon"),
            F.element_at("lat", (ilat + 1).cast("int")).alias("lat"),
        ]
        for v in variables:
            raw = F.element_at(v, (i + 1).cast("int"))
            fields.append((mask_fill(raw, F.col("fill_value")) if mask else raw).alias(v))
        return F.struct(*fields)

    rows = tiles.select(
        "granule_id",
        "short_name",
        F.inline(F.transform(F.sequence(F.lit(0).cast("long"), F.col("len") - 1), element)),
    )
    return rows.select(
        "granule_id", "short_name", from_epoch_offset("_t").alias("time"), "lon", "lat", *variables
    )


def combine_granules(*grids: DataFrame) -> DataFrame:
    """One dense-grid table from several sources; a layer missing from one
    source is null for its granules."""
    out = grids[0]
    for g in grids[1:]:
        out = out.unionByName(g, allowMissingColumns=True)
    return out
