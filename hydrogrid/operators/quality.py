"""Value checks against the variable dictionary.

Valid ranges come from the ``variable_units`` table. Failures are found by
unpivoting each row into one row per non-null value (a pipelined expand) and
joining the product's dictionary entries (a small, size-checked broadcast);
only failing values leave the stage. To keep or drop whole rows, the
dictionary is instead pivoted into a single row of ``<variable>__min``,
``<variable>__max`` and ``<variable>__has`` columns, broadcast to every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrogrid.functions.validity import FILL_VALUE, is_fill
from hydrogrid.operators.joins import bounded_broadcast


def range_row(units: DataFrame, product: str, variables: Sequence[str]) -> DataFrame:
    """One row holding each variable's valid range and whether it has an entry."""
    entries = units.where(F.col("short_name") == product)
    wide = entries.groupBy().pivot("variable", list(variables)).agg(
        F.first("valid_min").alias("min"), F.first("valid_max").alias("max"), F.count(F.lit(1)).alias("n")
    )
    return wide.select(
        *[
            c
            for v in variables
            for c in (
                F.col(f"{v}_min").alias(f"{v}__min"),
                F.col(f"{v}_max").alias(f"{v}__max"),
                (F.coalesce(F.col(f"{v}_n"), F.lit(0)) > 0).alias(f"{v}__has"),
            )
        ]
    )


def with_ranges(df: DataFrame, units: DataFrame, product: str, variables: Sequence[str]) -> DataFrame:
    """Attach the product's ranges to every row (a broadcast of one row)."""
    return df.crossJoin(F.broadcast(range_row(units, product, variables)))


def failure_reason(name: str, check_fill: bool, require_entry: bool) -> Column:
    """Reason a value fails ('fill', 'nan', 'out_of_range') or null when fine.
    Expects the range columns from :func:`with_ranges`."""
    v = F.col(name)
    lo, hi = F.col(f"{name}__min"), F.col(f"{name}__max")
    out_of_range = (lo.isNotNull() & (v.cast("double") < lo)) | (hi.isNotNull() & (v.cast("double") > hi))
    has_entry = F.col(f"{name}__has")
    reason = F.when(v.isNull(), F.lit(None).cast("string"))
    if check_fill:
        reason = reason.when(is_fill(v, FILL_VALUE), F.lit("fill"))
    if require_entry:
        reason = reason.when(~has_entry, F.lit(None).cast("string"))
    return reason.when(F.isnan(v), F.lit("nan")).when(has_entry & out_of_range, F.lit("out_of_range"))


def failures(
    df: DataFrame,
    units: DataFrame,
    product: str,
    variables: Sequence[str],
    keep: Sequence[str],
    check_fill: bool,
    require_entry: bool,
    with_value: bool,
) -> DataFrame:
    """One row per failing value: ``keep`` columns, variable, [value,] reason.

    null is fine; with ``check_fill`` the fill value fails with 'fill'; NaN
    fails with 'nan'; a value outside the variable's [valid_min, valid_max]
    (a null bound does not apply) fails with 'out_of_range'. With
    ``require_entry`` only variables with a dictionary entry are checked.
    """
    long = df.unpivot(list(keep), list(variables), "variable", "value").where(F.col("value").isNotNull())
    entries = bounded_broadcast(
        units.where(F.col("short_name") == product).select("variable", "valid_min", "valid_max")
    )
    joined = long.join(entries, "variable", "inner" if require_entry else "left")
    v = F.col("value")
    lo, hi = F.col("valid_min"), F.col("valid_max")
    reason = F.when(F.lit(False), F.lit(None).cast("string"))
    if check_fill:
        reason = reason.when(is_fill(v, FILL_VALUE), F.lit("fill"))
    reason = reason.when(F.isnan(v), F.lit("nan")).when(
        (lo.isNotNull() & (v.cast("double") < lo)) | (hi.isNotNull() & (v.cast("double") > hi)),
        F.lit("out_of_range"),
    )
    cols = [*keep, "variable", *(["value"] if with_value else []), reason.alias("reason")]
    return joined.select(*cols).where(F.col("reason").isNotNull())


def any_failure(variables: Sequence[str], check_fill: bool, require_entry: bool) -> Column:
    """True when any of the variables fails its check."""
    reasons = [failure_reason(v, check_fill, require_entry).isNotNull() for v in variables]
    out = reasons[0]
    for r in reasons[1:]:
        out = out | r
    return out
