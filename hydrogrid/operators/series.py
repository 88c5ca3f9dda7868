"""Per-cell time-series operators.

The recurrences here are expressed with window functions, so they run inside
the JVM with one sort per cell partition; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrogrid import session
from hydrogrid.functions.timefn import month_index


def capped_running_sum(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    order: Sequence[str],
    cap: float = 100.0,
    out: str = "capped",
    opening: str | None = None,
) -> DataFrame:
    """Per group in order: ``S[t] = min(S[t-1] + b[t], cap)``, from ``S = 0``.

    Overflow above the cap is lost for good and there is no floor. The
    recurrence is folded exactly, in order, by Spark's ``aggregate`` over the
    group's rows sorted by ``order``, so results equal a sequential
    computation to the last bit. Groups are series with one row per month,
    so each group is small however large the table; the fold is one shuffle
    by group and runs in the JVM. Longer series are folded in parts by
    :func:`capped_running_sum_in_parts`.

    ``opening`` names a column with the sum that a group continues from, the
    same on all its rows; it is not returned. A null or NaN value, or a null
    opening, makes its row and every later row of the group null, as a
    sequential fold would.
    """
    by, order = list(by), list(order)
    rest = [c for c in df.columns if c not in by and c not in order and c != opening]
    items = F.sort_array(F.collect_list(F.struct(*order, *rest)))
    begin = F.max(_zero()) if opening is None else F.max(opening).cast("double")
    grouped = df.groupBy(*by).agg(items.alias("_items"), begin.alias("_begin"))

    def step(acc, x):
        s = F.least(acc["s"] + _known(x[value]), F.lit(float(cap)))
        s = F.when(acc["s"].isNotNull() & _known(x[value]).isNotNull(), s)
        return F.struct(s.alias("s"), F.concat(acc["out"], F.array(s)).alias("out"))

    init = F.struct(F.col("_begin").alias("s"), F.array().cast("array<double>").alias("out"))
    folded = grouped.select(*by, "_items", F.aggregate("_items", init, step)["out"].alias("_s"))
    zipped = folded.select(*by, F.explode(F.arrays_zip("_items", "_s")).alias("_z"))
    return zipped.select(*by, "_z._items.*", F.col("_z._s").alias(out))


def _zero() -> Column:
    """0.0 of a type that may become null while it is folded."""
    return F.lit("0").try_cast("double")


def _known(value: Column) -> Column:
    """The value as double, null if it is NaN."""
    number = value.cast("double")
    return F.when(~F.isnan(number), number)


def capped_running_sum_in_parts(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    order: Sequence[str],
    part: Column,
    cap: float = 100.0,
    out: str = "capped",
) -> DataFrame:
    """:func:`capped_running_sum` for series too long for one task.

    One step of the recurrence maps a sum ``x`` to ``min(x + a, c)``, and two
    such maps in a row are again one of that form. So each part of a series
    is folded into its map on its own, the maps (one row per part) give the
    sum that every part continues from, and the parts are then summed
    independently. ``part`` must not decrease in ``order``; it decides how
    many rows meet in one task, such as a year of daily rows. Equal to the
    sequential fold up to floating-point rounding where parts meet.
    """
    by, order = list(by), list(order)
    rows = df.withColumn("_part", part)
    values = F.transform(F.sort_array(F.collect_list(F.struct(*order, F.struct(_known(F.col(value)).alias("b")).alias("_v")))), lambda x: x["_v"]["b"])
    same = F.struct(_zero().alias("a"), F.lit(float("inf")).alias("c"))
    # A missing value makes the map's shift null, which stays null.
    whole = F.aggregate(values, same, lambda m, b: F.struct((m["a"] + b).alias("a"), F.least(m["c"] + b, F.lit(float(cap))).alias("c")))
    maps = rows.groupBy(*by, "_part").agg(whole.alias("_map"))

    def follow(acc, m):
        after = F.when((acc["s"] + m["_map"]["a"]).isNotNull(), F.least(acc["s"] + m["_map"]["a"], m["_map"]["c"]))
        return F.struct(after.alias("s"), F.concat(acc["out"], F.array(F.struct(m["_part"].alias("_part"), acc["s"].alias("_opening")))).alias("out"))

    kind = f"array<struct<_part:{rows.schema['_part'].dataType.simpleString()},_opening:double>>"
    none = F.struct(_zero().alias("s"), F.array().cast(kind).alias("out"))
    openings = maps.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("_part", "_map"))).alias("_maps"))
    openings = openings.select(*by, F.explode(F.aggregate("_maps", none, follow)["out"]).alias("_o")).select(*by, "_o.*")
    keys = [*by, "_part"]
    match = [F.col(f"r.{k}").eqNullSafe(F.col(f"o.{k}")) for k in keys]
    opened = rows.alias("r").join(openings.alias("o"), match).select("r.*", "o._opening")
    return capped_running_sum(opened, value, keys, order, cap, out, opening="_opening").drop("_part")


def capped_running_sum_window(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    order: Sequence[str],
    cap: float = 100.0,
    out: str = "capped",
) -> DataFrame:
    """The same recurrence as :func:`capped_running_sum` in closed form over
    two window passes, for groups too long to fold as one array.

    With the running sum ``P`` and its running maximum ``M``,
    ``S[t] = P[t] - max(0, M[t] - cap)``: the amount lost to the cap so far
    is the largest excess of any prefix sum. Equal to the fold up to
    floating-point rounding of the running sum (about 1e-13 relative).
    """
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    b = F.col(value).cast("double")
    missing = (b.isNull() | F.isnan(b)).cast("int")
    prefix = "_crs_"
    staged = df.withColumns(
        {
            f"{prefix}p": F.sum(F.when(missing == 0, b)).over(w),
            f"{prefix}bad": F.max(missing).over(w),
        }
    ).withColumn(f"{prefix}m", F.max(f"{prefix}p").over(w))
    p, m = F.col(f"{prefix}p"), F.col(f"{prefix}m")
    capped = (
        F.when(F.col(f"{prefix}bad") > 0, F.lit(None).cast("double"))
        .when((p >= m) & (p >= F.lit(cap)), F.lit(float(cap)))
        .otherwise(F.least(p - F.greatest(F.lit(0.0), m - F.lit(cap)), F.lit(float(cap))))
    )
    return staged.withColumn(out, capped).drop(f"{prefix}p", f"{prefix}m", f"{prefix}bad")


def series_order(df: DataFrame, by: Sequence[str], order: Sequence[str], out: str = "step") -> DataFrame:
    """Number each series' rows from 0 in ``order`` (no global sort)."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w) - 1)


def with_month_index(df: DataFrame, year: str = "year", month: str = "month") -> DataFrame:
    return df.withColumn("_mi", month_index(F.col(year), F.col(month)))


def consecutive_runs(
    df: DataFrame,
    by: Sequence[str],
    flag: Column,
    year: str = "year",
    month: str = "month",
) -> DataFrame:
    """Label maximal runs of flagged rows in consecutive calendar months.

    Gaps-and-islands: among flagged rows, ``month_index - row_number`` is
    constant within a run of consecutive months, so it identifies the run. A
    missing month or an unflagged month ends a run. Returns the flagged rows
    with a ``_run`` column and the ``_mi`` month index.
    """
    flagged = with_month_index(df, year, month).where(flag)
    w = Window.partitionBy(*by).orderBy("_mi")
    return flagged.withColumn("_run", F.col("_mi") - F.row_number().over(w))


def apply_per_cell(
    df: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema,
    by: Sequence[str] = ("lon", "lat"),
    order: Sequence[str] = ("year", "month"),
) -> DataFrame:
    """Run a user pandas function on each cell's series, sorted by ``order``.

    For recurrences the window operators cannot express. Each cell's series
    is small (one row per month), so a group always fits one Python worker.
    """
    order = list(order)
    session.ship_package(df.sparkSession)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return fn(pdf.sort_values(order, kind="stable").reset_index(drop=True))

    return df.groupBy(*by).applyInPandas(run, schema=schema)
