"""Catalog search responses as a table of entries.

A search for one product and month returns one or more response documents
``{"feed": {"entry": [...]}}``, page after page. Each entry becomes one row,
numbered over all pages of its search, with its own JSON kept as ``body``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrogrid.operators.catalog import first_https_link

_FEED = "feed struct<entry:array<string>>"
_ENTRY = "id string, title string, time_start string, time_end string, updated string"


def _entries() -> Column:
    return F.from_json("response", _FEED)["feed"]["entry"]


def failed_responses(responses: DataFrame) -> DataFrame:
    """Responses without a readable list of entries, such as error pages or cut-off documents."""
    return responses.where(_entries().isNull())


def response_entries(responses: DataFrame) -> DataFrame:
    """One row per entry of search responses (short_name, month, page, response).

    ``position`` counts the entries of a search from 1 in feed order, on across
    its pages. Missing fields give null. Responses that cannot be read give no
    rows; :func:`failed_responses` reports them.
    """
    pages = responses.withColumn("entries", _entries()).where(F.col("entries").isNotNull())
    sizes = pages.select("short_name", "month", "page", F.size("entries").alias("n"))
    before = F.sum("n").over(Window.partitionBy("short_name", "month").orderBy("page")) - F.col("n")
    starts = sizes.select("short_name", "month", "page", before.alias("before"))
    rows = pages.join(starts, ["short_name", "month", "page"]).select("short_name", "month", "before", F.posexplode("entries").alias("at", "body"))
    rows = rows.withColumn("entry", F.from_json("body", _ENTRY))
    return rows.select(
        "short_name",
        "month",
        (F.col("before") + F.col("at") + 1).cast("int").alias("position"),
        F.col("entry.id").alias("entry_id"),
        F.col("entry.title").alias("title"),
        *(F.try_to_timestamp(f"entry.{c}").alias(c) for c in ("time_start", "time_end", "updated")),
        first_https_link("body").alias("link"),
        "body",
    )


def load_responses(responses: DataFrame, out_path: str, failed_path: str) -> None:
    """Write the entries of search responses, and the responses that could not be read."""
    failed_responses(responses).write.parquet(failed_path)
    response_entries(responses).write.parquet(out_path)
