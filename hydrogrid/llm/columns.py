"""Column functions for texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters that separate words.
SPACE = " \t\n\x0b\f\r"


def let(value: Column, default: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.aggregate(F.array(value), default, lambda _, v: body(v))


def words(text: Column) -> Column:
    """The words of a text, in order: runs of characters other than ASCII white space (null: none)."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+"))


def without(text: Column, characters: str) -> Column:
    """The text without the given characters."""
    return F.translate(text, characters, "")
