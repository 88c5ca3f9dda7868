"""Mix sources to target weights by systematic sampling.

Each source gets a target amount of words. Every document of a source expects
the same number of copies, target / size of the source. The expected copies
are summed along the source's documents, one random offset is added, and a
document is emitted once for every whole number that its step crosses.

Documents are laid out by size, so that the copies that rounding adds or
leaves out balance: what a source yields differs from its target by no more
than about one longest document. The place of a document comes from counts per
(source, size, salt), not from sorting a source, so a source that holds most
rows, or one size that fills a source, is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hydrogrid.llm import storage
from hydrogrid.llm.columns import words

#: Weights of the sources in order of their names, repeated as often as needed.
WEIGHTS = (3.0, 1.0, 2.0)
#: Size of the mix as a share of all documents, and how often a source may be used at most.
SHARE = 1.5
MAX_COPIES = 2.0
#: Documents of one source and size are placed in this many independent runs.
SALTS = 256


def targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_copies: float = MAX_COPIES) -> DataFrame:
    """Append the target of each source to a table of (source, source_size).

    The mix is divided by weight. A source that would be used more than
    ``max_copies`` times stops there, and what it leaves goes to the others by
    weight, until none is above. Sources are few (one row each), so one task
    orders them: taking them by the ratio of cap to weight, those up to some
    place are capped and the rest divide the remainder evenly.
    """
    names = W.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(names) - 1, F.lit(len(weights))) + 1))
    by_ratio = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    upto = by_ratio.rowsBetween(W.unboundedPreceding, -1)
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    level = (
        ranked.withColumn("cap", F.col("source_size") * F.lit(float(max_copies)))
        .withColumn("rest", F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(upto), F.lit(0.0)))
        .withColumn("rate", F.col("rest") / F.sum("weight").over(by_ratio.rowsBetween(0, W.unboundedFollowing)))
        # The first source that stays below its cap sets the amount per unit of weight.
        .withColumn("level", F.min(F.when(F.col("rate") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), F.col("rate")))).over(everything))
    )
    return level.select("source", "source_size", F.least("cap", F.coalesce(F.col("level.rate") * F.col("weight"), F.col("cap"))).alias("target"))


def copies(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", size: Column | None = None, seed: int = 0, **mix: object) -> DataFrame:
    """How often the mix takes each document.

    Returns (id, source, size, source_size, target, copies), one row per
    document, also for documents not taken. ``size`` defaults to the words of
    the column ``text``. A null source is a source of its own; documents
    without words are placed like others and add nothing. Reruns agree, since
    offsets and places depend on ids, sources and ``seed`` only.
    """
    size = F.size(words(F.col("text"))).cast("long") if size is None else size
    sized = storage.stored(docs.select(F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"), size.alias("size")), "mix").withColumn("salt", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(SALTS)))
    counts = sized.groupBy("source", "size", "salt").agg(F.count("*").alias("n"))
    of_size = counts.groupBy("source", "size").agg(F.sum("n").alias("n"))
    before_size = of_size.select("source", "size", (F.sum("n").over(W.partitionBy("source").orderBy("size")) - F.col("n")).alias("shorter"))
    before_salt = counts.select("source", "size", "salt", (F.sum("n").over(W.partitionBy("source", "size").orderBy("salt")) - F.col("n")).alias("before"))
    goals = targets(of_size.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size")), **mix)

    def on(right: DataFrame, *names: str) -> tuple[DataFrame, list[Column]]:
        renamed = right.withColumnsRenamed({n: f"_{n}" for n in names})
        return renamed, [F.col(n).eqNullSafe(F.col(f"_{n}")) for n in names]

    placed = sized.withColumn("place", F.row_number().over(W.partitionBy("source", "size", "salt").orderBy(F.xxhash64("id", F.lit(seed + 1)), "id")) - 1)
    for right, names in ((before_salt, ("source", "size", "salt")), (before_size, ("source", "size")), (goals, ("source",))):
        renamed, same = on(right, *names)
        placed = placed.join(renamed, same, "left").drop(*(f"_{n}" for n in names))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    at = F.col("place") + F.col("before") + F.col("shorter")
    taken = F.floor((at + 1) * expected + offset) - F.floor(at * expected + offset)
    return placed.select(F.col("id").alias(id_column), F.col("source").alias(source_column), "size", "source_size", F.col("target").cast("double").alias("target"), taken.cast("long").alias("copies"))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", **options: object) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their own columns."""
    taken = copies(docs, id_column, source_column, **options).where("copies > 0").select(F.col(id_column).alias("id"), "copies")
    rows = docs.select(F.col(id_column).alias("id"), F.struct(*[F.col(c) for c in docs.columns]).alias("row"))
    each = rows.join(taken, "id").select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    return each.select("row.*")
