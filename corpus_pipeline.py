"""Prepare a table of documents for training a language model.

Documents of poor quality or from poor hosts go, repeated lines are cut, one
document of each group of near-duplicates stays, sources are mixed to target
weights, and the result is encoded. ``run`` passes the table through STAGES;
each stage gets all that its predecessor kept, written as Parquet and read
again. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrogrid.llm import bpe, jaccard_join, line_dedup, mixing, quality_rules
from hydrogrid.llm.storage import stored, table
from hydrogrid.llm.vocabulary import tokenizer_path


def _rows(docs: DataFrame, *names: str) -> DataFrame:
    """The named columns beside each whole row, so that no column of the table can clash."""
    return docs.select(*names, F.struct(*[F.col(c) for c in docs.columns]).alias("row"))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules themselves and come from hosts that do."""
    return quality_rules.judge(_rows(docs, "text", "source"), keep=["row"]).where("kept and not failed").select("row.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those with nothing left go."""
    cut = line_dedup.remove_repeated_lines(docs, removed_column="_removed")
    left = cut.where((F.col("_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    groups = jaccard_join.near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(groups, "doc_id", "left_semi")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of all sources in the proportions of their weights, repeated where needed."""
    return mixing.mix_sources(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids, and whether these decode to the text again."""
    out = bpe.encode(docs, tokenizer_path(bpe.BYTE_LEVEL_FILE), decoded_column="decoded")
    return out.withColumn("round_trip", F.col("decoded") == F.coalesce("text", F.lit(""))).drop("decoded")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", good_quality),
    ("line dedup", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("source mix", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pass all documents through the stages."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
