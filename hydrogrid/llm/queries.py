"""Queries that apply the text, page and vector operators to whole tables.

Each function takes the session and the folder of the tables and returns one
row per document, page or vector with digests of what the operator made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrogrid.llm import bpe, decontamination, embedding_dedup, html_text, jaccard_join, line_dedup, mixing, quality_rules, substring_dedup, suffix_dedup, token_counts
from hydrogrid.llm.storage import table
from hydrogrid.llm.vocabulary import tokenizer_path


def substring_dedup_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that each document loses because an earlier document holds the same 13-word passage."""
    out = substring_dedup.remove_repeated_passages(table(spark, base_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"), (F.size("removed") / 2).cast("long").alias("n_runs"))


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of each document and the text decoded from them, as digests."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    out = bpe.encode(docs, tokenizer_path(bpe.BYTE_LEVEL_FILE), decoded_column="decoded")
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return out.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    out = mixing.copies(table(spark, base_dir, "documents"))
    return out.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def host_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdict of each document, with its host's failure rate."""
    out = quality_rules.judge(table(spark, base_dir, "documents"), keep=["doc_id", "source"])
    return out.select("doc_id", *quality_rules.MEASURES, "base_failed", "kept", "source", "host_rate")


def token_budget(spark: SparkSession, base_dir: str, limit: int = 2048) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds a context of ``limit`` tokens."""
    docs = table(spark, base_dir, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    out = token_counts.count_tokens(docs, tokenizer_path(token_counts.WORD_END_FILE))
    return out.withColumn("over_limit", F.col("n_tokens") > limit)


def page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    out = html_text.extract_text(table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return out.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of near-duplicates of each document, named by its smallest id."""
    return jaccard_join.near_duplicates(table(spark, base_dir, "documents"))


def suffix_dedup_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes that each document loses because an earlier document holds the same 50-byte string."""
    out = suffix_dedup.remove_repeated_strings(table(spark, base_dir, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", (F.size("removed") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def vector_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and group of each embedding, and whether it stays when one vector of a group is kept."""
    out = embedding_dedup.link_vectors(table(spark, base_dir, "embeddings"))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def line_dedup_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document without the runs of lines that an earlier one already has."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs).select("doc_id", "n_removed_lines", "text")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that passages of benchmark items cover, and the items they come from."""
    found = decontamination.find_leaks(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    items = F.concat_ws(",", F.array_sort(F.col("items").cast("array<string>")))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(items.cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
