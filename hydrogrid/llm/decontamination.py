"""Find and remove passages of benchmark items in training documents.

Benchmark texts are cut into windows of ten words, lower-cased and without
punctuation. The distinct windows form a hash table that every executor
holds; documents stream past it once, word by word, and only words that start
a known window leave their task. Each hit is verified by comparing the words
themselves. Everything runs on Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrogrid.llm import storage

WINDOW_WORDS = 10
#: Windows that executors hold at once; a larger benchmark is looked up in several passes.
BROADCAST_WINDOWS = 500_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters, digits and all characters beyond ASCII form words; other characters separate them.
WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def normal_words(text: Column) -> Column:
    """Words of a text with A-Z lower-cased: runs of digits, letters and characters beyond ASCII (null: none)."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), f"{SEPARATOR}+"), lambda w: w != "")


def window_hash(hashes: Column, at: Column, size: int) -> Column:
    """Hash of ``size`` words from their own hashes."""
    return F.xxhash64(F.lit(size), *[F.get(hashes, at + k) for k in range(size)])


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """(hash, size, passage, items): each distinct window of the items (item, text), with those that hold it.

    An item with fewer words than a window, but not none, is one window.
    """
    items = benchmark.select("item", normal_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    size = F.least(F.lit(window), F.size("words"))
    cut = items.select("item", "words", size.alias("size"), F.explode(F.sequence(F.lit(1), F.size("words") - size + 1)).alias("at"))
    passages = cut.select("item", "size", F.array_join(F.slice("words", F.col("at"), F.col("size")), " ").alias("passage"))
    found = passages.groupBy("size", "passage").agg(F.collect_set("item").alias("items"))
    hashes = _hashes(F.split("passage", " "))
    by_size = F.coalesce(*[F.when(F.col("size") == n, window_hash(F.col("hashes"), F.lit(0), n)) for n in range(1, window + 1)])
    return found.withColumn("hashes", hashes).select(by_size.alias("hash"), "size", "passage", "items")


def _leaks(docs: DataFrame, benchmark: DataFrame, window: int, broadcast_windows: int) -> DataFrame:
    """(id, version, n_words, hits, items) of documents (id, text) against items (item, text)."""
    known = storage.stored(benchmark_windows(benchmark, window), "benchmark-windows")
    sizes = {r["size"]: r["count"] for r in known.groupBy("size").count().collect()}
    parts = storage.parts(sum(sizes.values()), broadcast_windows)
    words = docs.select("id", F.xxhash64("text").alias("version"), normal_words(F.col("text")).alias("words"))
    words = words.withColumn("hashes", _hashes(F.col("words")))
    placed = words.select("id", "version", "words", "hashes", F.posexplode_outer("hashes").alias("at", "word"))
    windows = F.array(*[F.struct(F.lit(n).alias("size"), window_hash(F.col("hashes"), F.col("at"), n).alias("hash")) for n in sorted(sizes) or [window]])
    placed = placed.select("id", "version", "words", "at", F.explode(windows).alias("window"))
    passage = F.array_join(F.slice("words", F.col("at") + 1, F.col("size")), " ")
    verified = F.col("passage").isNotNull() & (F.col("window.size") == F.col("size")) & (passage == F.col("passage"))
    found = []
    for part in range(parts):
        # The windows are counted above, so this broadcast has a proven bound.
        table = F.broadcast(known.where(F.pmod("hash", F.lit(parts)) == part))
        hit = placed.join(table, F.col("window.hash") == F.col("hash"), "left")
        # The first word of a document stays without a hit too, so that every document is listed.
        hit = hit.where((F.coalesce("at", F.lit(0)) == 0) | verified)
        found.append(hit.select("id", "version", F.size("words").alias("n_words"), F.when(verified, F.struct("at", "size")).alias("hit"), F.when(verified, F.col("items")).alias("items")))
    leaks = reduce(DataFrame.union, found).groupBy("id", "version").agg(F.max("n_words").cast("long").alias("n_words"), F.collect_set("hit").alias("hits"), F.collect_set("items").alias("items"))
    return leaks.select("id", "version", "n_words", F.array_sort("hits").alias("hits"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW_WORDS,
    broadcast_windows: int = BROADCAST_WINDOWS,
) -> DataFrame:
    """Where documents hold passages of benchmark items.

    Returns (id, ``n_words``, ``spans``, ``items``) per document: ``spans``
    are the runs of words inside any window found, as (start, end) with words
    counted from 0 and the end left out, and ``items`` the benchmark items
    whose windows occur. Null texts have no words. Rows that repeat an id and
    its text give one row; a null id is an id like any other. Items with a
    null id mark words too, but are not listed. An empty benchmark hits
    nothing.
    """
    found = _leaks(
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")),
        benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text")), window, broadcast_windows,
    )
    return found.select(F.col("id").alias(id_column), "n_words", joined(F.col("hits")).alias("spans"), "items")


def remove_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW_WORDS,
    whole_documents: bool = False,
    broadcast_windows: int = BROADCAST_WINDOWS,
) -> DataFrame:
    """``docs`` without passages of benchmark items, or without the documents that hold any.

    The columns stay as they are; a removed word goes with the separators
    before it. Texts without a hit, null ones included, stay unchanged, and so
    do repeated rows.
    """
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text"))
    found = _leaks(rows.select("id", "text"), items, window, broadcast_windows).where(F.size("hits") > 0)
    found = found.select(F.col("id").alias("_id"), "version", joined(F.col("hits")).alias("spans"))
    match = F.col("id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("version"))
    if whole_documents:
        return rows.join(found, match, "left_anti").select("row.*")
    cut = rows.join(found, match, "left").select("row", F.when(F.col("spans").isNull(), F.col("text")).otherwise(without_spans(F.col("text"), F.col("spans"))).alias("text"))
    return cut.select(*[F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns])


def joined(hits: Column) -> Column:
    """Ordered hits (at, size) joined into runs (start, end) that do not touch."""

    def add(runs: Column, hit: Column) -> Column:
        last, end = F.get(runs, F.size(runs) - 1), hit["at"] + hit["size"]
        apart = F.coalesce(hit["at"] > last["end"], F.lit(True))
        run = F.struct(F.when(apart, hit["at"]).otherwise(last["start"]).alias("start"), F.when(apart, end).otherwise(F.greatest(last["end"], end)).alias("end"))
        return F.concat(F.when(apart, runs).otherwise(F.slice(runs, 1, F.greatest(F.size(runs) - 1, F.lit(0)))), F.array(run))

    return F.aggregate(hits, F.array().cast("array<struct<start:int,end:int>>"), add)


def without_spans(text: Column, runs: Column) -> Column:
    """The text without the words in the given runs."""
    words = F.regexp_extract_all(text, F.lit(f"{SEPARATOR}*{WORD_CHARACTER}+"), F.lit(0))
    kept = F.filter(words, lambda _, i: ~F.exists(runs, lambda r: (i >= r["start"]) & (i < r["end"])))
    return F.concat(F.array_join(kept, ""), F.regexp_extract(text, f"{SEPARATOR}*$", 0))
