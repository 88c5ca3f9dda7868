"""Delete runs of lines that an earlier document, or an earlier part of the same one, already has.

Lines are hashed by their words. Every shortest run of lines that holds
``MIN_WORDS`` words is a window, and the line with the smallest hash in a
window is a fingerprint (winnowing). Two texts that share a run of that many
words share its windows, and so at least one fingerprint. Positions of shared
fingerprints are joined, the shortest runs around them are compared, and every
run that also starts at an earlier place is deleted; a longer match goes as the
overlapping runs that make it up.

A fingerprint carries the hashes of the runs it stands for, so comparing needs
no second look at the texts, and a run is compared with all earlier places, not
only with the first place of its fingerprint. Counts and first places are found
by partial aggregation before the shuffle; the join of a line that very many
documents have is split by adaptive execution.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrogrid.llm import text_arrays as ta
from hydrogrid.llm.storage import stored
from hydrogrid.session import prepare

#: Words of the shortest run that is deleted.
MIN_WORDS = 13

_RUNS = "array<struct<code:bigint,first:bigint,last:bigint>>"
_RUN = pa.struct([("code", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])


def lines(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, words and number (from 0, counting all lines) of each line with words, and where each text's begin."""
    t = ta.read_texts(texts)
    ends = np.flatnonzero(t.data == 10)
    first = np.searchsorted(t.starts, np.concatenate([[0], ends[:-1] + 1]))
    last = np.searchsorted(t.starts, ends)
    codes = ta.word_codes(t)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * ta.powers(ta.BASE, len(codes)), dtype=np.uint64, out=sums[1:])
    use = np.flatnonzero(last > first)
    first, last = first[use], last[use]
    code = ta.mix((sums[last] - sums[first]) * ta.powers(ta.BASE_INVERSE, len(codes) + 1)[first] + (last - first).astype(np.uint64))
    text_of = np.searchsorted(t.offsets, ends[use], side="right") - 1
    before = np.searchsorted(ends, t.offsets[:-1])
    return code, last - first, use - before[text_of], np.searchsorted(text_of, np.arange(len(texts) + 1))


def fingerprints(codes: np.ndarray, words: np.ndarray, texts: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shortest runs of ``min_words`` words or more from each line on and up to each line, with their fingerprints.

    Returns the first line of each run, the line after it, and the line with
    the smallest hash in the window that the run begins with.
    """
    total = np.concatenate([[0], np.cumsum(words)])
    after = np.searchsorted(total, total[:-1] + min_words)  # line after the window that starts at each line
    starts = np.flatnonzero(after <= np.repeat(texts[1:], np.diff(texts)))
    best, step, alive = np.arange(len(codes)), 1, starts
    while len(alive := alive[alive + step < after[alive]]):
        best[alive] = np.where(codes[alive + step] < codes[best[alive]], alive + step, best[alive])
        step += 1
    # Shortest runs by their last line cover the short lines at the end of a longer match.
    back = np.searchsorted(total, total[1:] - min_words, side="right") - 1
    ends = np.flatnonzero(back >= np.repeat(texts[:-1], np.diff(texts))) + 1
    ends = ends[after[back[ends - 1]] != ends]
    first, end = np.concatenate([starts, back[ends - 1]]), np.concatenate([after[starts], ends])
    return first, end, best[first]


def _marks(min_words: int):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = ta.binary_rows(batch.column(1)), batch.column(0).to_numpy()
            for s in ta.slices(texts):
                code, count, _, begins = lines(texts[s])
                first, end, best = fingerprints(code, count, begins, min_words)
                order = np.argsort(best, kind="stable")
                first, end, best = first[order], end[order], best[order]
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(code * ta.powers(ta.BASE, len(code)), dtype=np.uint64)])
                run = ta.mix((sums[end] - sums[first]) * ta.powers(ta.BASE_INVERSE, len(code) + 1)[first] + (end - first).astype(np.uint64))
                found, at = np.unique(best, return_index=True)
                of = np.searchsorted(begins, found, side="right") - 1
                begin = np.repeat(begins[of], np.diff(np.append(at, len(best))))
                runs = pa.StructArray.from_arrays([pa.array(run.view(np.int64)), pa.array(first - begin), pa.array(end - 1 - begin)], fields=list(_RUN))
                yield pa.record_batch({"mark": code.view(np.int64)[found], "id": ids[s][of], "runs": pa.ListArray.from_arrays(pa.array(np.append(at, len(best)), pa.int32()), runs)})

    return mark


def repeated_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """(id, first, last): runs of lines that occur earlier, as positions among the lines with words."""
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    marks = stored(texts.mapInArrow(_marks(min_words), f"mark long, id long, runs {_RUNS}"), "fingerprints")
    # Read back, so that both sides of each join are shuffled for it alone and a common line can be split.
    shared = stored(marks.groupBy("mark").count().where("count > 1").select("mark"), "shared-fingerprints")
    runs = stored(marks.join(shared, "mark").select("id", F.inline("runs")), "runs")
    place = F.struct("id", "first")
    origins = stored(runs.groupBy("code").agg(F.min(place).alias("origin"), F.count("*").alias("n")).where("n > 1").drop("n"), "first-runs")
    return runs.join(origins, "code").where(place > F.col("origin")).select("id", "first", "last")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = [], []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
            gone = {i for r in runs or () for i in range(r["first"], r["last"] + 1)}
            if gone:
                kept, at = [], -1
                for line in text.split("\n"):
                    with_words = bool(line.strip(" \t\x0b\x0c\r"))
                    at += with_words
                    if not (with_words and at in gone):
                        kept.append(line)
                text = "\n".join(kept)
            texts.append(text)
            removed.append(len(gone))
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string()), pa.array(removed, pa.int64())], names=["row", "text", "n_removed"])


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", removed_column: str = "n_removed_lines", min_words: int = MIN_WORDS) -> DataFrame:
    """Cut repeated runs of lines out of the texts and append how many lines each lost.

    The first document (by id, then by line) that has a run keeps it. Lines
    are equal when their words are. Runs with fewer than ``min_words`` words
    stay, as do blank lines and everything else in a text. Where a run overlaps
    its own copy (one line many times over), the first line stays. Null texts stay
    null. Other columns are unchanged; one named like ``removed_column`` is
    replaced. Ids must be unique and not null.
    """
    prepare(docs.sparkSession)
    runs = repeated_runs(docs, id_column, text_column, min_words).groupBy("id").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), F.struct(*[F.col(c) for c in docs.columns if c != text_column]).alias("row"))
    joined = rows.join(runs, "id", "left").select("row", "text", "runs")
    cut = joined.mapInArrow(_cut, f"row {joined.schema['row'].dataType.simpleString()}, text string, n_removed long")
    columns = [F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns if c != removed_column]
    return cut.select(*columns, F.col("n_removed").alias(removed_column))
