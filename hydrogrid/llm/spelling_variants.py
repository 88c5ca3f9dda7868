"""Group spellings that differ by one letter, without comparing all pairs of words.

The vocabulary is stored as a trie: a table of edges, each a run of letters
between two nodes where words part or end. Every word walks down that trie
with at most one edit. The walk is a table of states (word, spelling being
matched, letters matched, node) that is joined with the edges level by level;
a state that reaches the end of a word is a neighbour.

Of two words one edit apart, either the first or the last half of the letters
is the same. So the words are stored twice, forwards and backwards, and edits
begin only after the first half of a word, where few words share a node.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrogrid.llm import storage
from hydrogrid.llm import text_arrays as ta
from hydrogrid.session import prepare

MIN_LETTERS = 7
MIN_COUNT = 2
#: A variant's accepted form is at least this many times as frequent.
FORM_RATIO = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTER = "[a-zÀ-ÿ]"


def words(text: Column, letters: int = MIN_LETTERS) -> Column:
    """Runs of at least so many Latin letters, with A-Z lower-cased (null: none)."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(f"{LETTER}{{{letters},}}"), F.lit(0))


def vocabulary(docs: DataFrame, text_column: str = "text", letters: int = MIN_LETTERS, count: int = MIN_COUNT) -> DataFrame:
    """(word, n): words with at least so many letters and occurrences."""
    return docs.select(F.explode(words(F.col(text_column), letters)).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= count)


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes in the second half of each word: a hash of the letters so far, and the next letter (0 at the end)."""
    for batch in batches:
        # Every letter is one byte in Latin-1, so bytes are letters.
        found = [w.encode("latin-1") for w in batch.column("walk").to_pylist()]
        for s in ta.slices(found):
            data = np.frombuffer(b"".join(w + b"\0" for w in found[s]), np.uint8)
            sizes = np.array([len(w) for w in found[s]])
            starts = np.cumsum(sizes + 1) - sizes - 1
            counts = sizes - sizes // 2 + 1
            owner = np.repeat(np.arange(len(sizes)), counts)
            at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + (sizes // 2)[owner]
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(ta.BYTE_CODE[data] * ta.powers(ta.BASE, len(data)), dtype=np.uint64)])
            begin = starts[owner]
            node = ta.mix((sums[begin + at] - sums[begin]) * ta.powers(ta.BASE_INVERSE, len(data) + 1)[begin] + at.astype(np.uint64))
            ids = batch.column("id").slice(s.start, s.stop - s.start).take(pa.array(owner))
            yield pa.record_batch({"id": ids, "node": node.view(np.int64), "at": at.astype(np.int32), "letter": data[begin + at].astype(np.int16)})


def _bit(letter: Column) -> Column:
    """One of 64 bits for a letter's code; a node's bits tell most letters that don't follow it."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(letter.cast("int"), F.lit(64)))


def trie(words_: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(edges, places) of the trie of ``words_`` (word).

    Each word is in it twice, behind a mark for its direction. Edges are
    (node, letter, label, child, ends, following): the letters from a node to
    the next one where words part or end, whether a word ends there, and the
    letters that may follow. An edge without letters stands for the end of a
    word. Places are (walk, at, node): where each word passes a node.
    """
    walks = words_.select(F.explode(F.array(F.concat(F.lit(">"), "word"), F.concat(F.lit("<"), F.reverse("word")))).alias("walk")).withColumn("id", F.xxhash64("walk"))
    prefixes = storage.stored(walks.select("walk", "id").mapInArrow(_prefixes, "id long, node long, at int, letter short"), "prefixes")
    letters = prefixes.groupBy("node").agg(F.min("letter").alias("least"), F.max("letter").alias("most"), F.bit_or(_bit(F.col("letter"))).alias("following"))
    nodes = letters.where("least <> most or most = 0").select("node", (F.col("least") == 0).alias("ends"), "following")
    passed = prefixes.select("id", "node", "at").join(nodes, "node")
    ahead = Window.partitionBy("id").orderBy("at")
    passed = passed.withColumn("next", F.lead(F.struct("at", "node", "ends", "following")).over(ahead))
    places = storage.stored(passed.join(walks, "id").drop("id"), "places")
    onward = places.where("next is not null").select(
        "node", F.substring("walk", F.col("at") + 1, F.col("next.at") - F.col("at")).alias("label"), F.col("next.node").alias("child"), "next.ends", "next.following"
    )
    final = places.where("ends and at = length(walk)").select("node", F.lit("").alias("label"), F.col("node").alias("child"), "ends", "following")
    edges = onward.union(final).withColumn("letter", F.substring("label", 1, 1)).groupBy("node", "letter").agg(*[F.max(c).alias(c) for c in ("label", "child", "ends", "following")])
    return storage.stored(edges, "edges"), places.select("walk", "at", "node", "ends")


def _alive(states: DataFrame) -> DataFrame:
    """States (walk, left, node, ends) that have reached a word's end or may go on."""
    onward = F.col("following").bitwiseAND(_bit(F.ascii("left"))) != 0
    return states.where(F.when(F.col("left") == "", F.col("ends")).otherwise(onward)).select("walk", "left", F.col("child").alias("node"))


def neighbours(words_: DataFrame) -> DataFrame:
    """(word, near): all pairs of distinct words (word) that differ by one inserted, deleted or replaced letter."""
    edges, places = trie(words_)
    begin = places.where(F.col("at") >= F.floor((F.length("walk") + 1) / 2)).select("walk", "node", F.substring("walk", F.col("at") + 1, F.length("walk")).alias("here"), F.substring("walk", F.col("at") + 2, F.length("walk")).alias("after"))
    met = begin.join(edges.withColumn("rest", F.substring("label", F.lit(2), F.length("label"))), "node").where("letter <> substring(here, 1, 1)")
    # The letters still to be matched once an edit has led over an edge.
    past = lambda letters, label: F.when(letters.startswith(label), F.substring(letters, F.length(label) + 1, F.length(letters)))
    here, after, label, rest = (F.col(c) for c in ("here", "after", "label", "rest"))
    replaced = F.when((label != "") & (here != ""), past(after, rest))
    inserted = F.when(label != "", past(here, rest))
    deleted = F.when((here != "") & ((label != "") | (after == "")), past(after, label))
    states = _alive(met.withColumn("left", F.explode(F.array(replaced, inserted, deleted))).where("left is not null"))
    found = []
    while True:
        states = storage.stored(states, "states")
        found.append(states.where("left = ''").select("walk", "node"))
        open_ = states.where("left <> ''").withColumn("letter", F.substring("left", 1, 1))
        if open_.isEmpty():
            break
        states = _alive(open_.drop("ends").join(edges, ["node", "letter"]).where(F.col("left").startswith(F.col("label"))).withColumn("left", past(F.col("left"), label)))
    ends = places.where("ends and at = length(walk)").select("node", F.col("walk").alias("near"))
    plain = lambda c: F.when(F.col("walk").startswith(">"), F.substring(c, 2, 1 << 30)).otherwise(F.reverse(F.substring(c, 2, 1 << 30)))
    return reduce(DataFrame.union, found).join(ends, "node").select(plain("walk").alias("word"), plain("near").alias("near")).distinct()


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for words with a form (word, form): where forms lead to in the end.

    Each round doubles the distance covered. A form is always more frequent
    than its word, so there are no circles.
    """
    reached = storage.stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = storage.stored(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        reached = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return reached


def group_variants(docs: DataFrame, text_column: str = "text", letters: int = MIN_LETTERS, count: int = MIN_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """Spelling variants among the words of all texts.

    Words are runs of at least ``letters`` Latin letters, A-Z lower-cased, that
    occur at least ``count`` times. Returns, for each: ``n`` occurrences,
    ``n_near`` words that differ from it by one letter, ``form`` (the most
    frequent of those, the first in code-point order among equals, if it is at
    least ``ratio`` times as frequent; else null) with its ``form_n``, and
    ``root`` (where forms lead to in the end; the word itself without a form).
    Null and empty texts have no words; an empty table gives no rows.
    """
    prepare(docs.sparkSession)
    known = storage.stored(vocabulary(docs, text_column, letters, count), "vocabulary")
    near = neighbours(known).join(known.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    counted = known.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), (-F.col("best.n")).alias("form_n"), F.col("best.near").alias("form"))
    accepted = F.col("form_n") >= ratio * F.col("n")
    counted = storage.stored(counted.withColumns({"form": F.when(accepted, F.col("form")), "form_n": F.when(accepted, F.col("form_n"))}), "variants")
    out = counted.join(roots(counted.where("form is not null")), "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
