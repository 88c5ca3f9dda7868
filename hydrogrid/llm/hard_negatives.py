"""Mine hard negatives: rows of other labels that score nearly as high as an anchor's positives.

Anchors meet all rows in blocks, one pair of blocks per task. A first pass
finds each anchor's positives. A second one keeps, per block, the rows that
can be among the first negatives of a positive, so what is shuffled grows with
the number of blocks and not with the number of rows. The kept scores are then
dealt by anchor and sorted by (anchor, descending score, id) within each
partition. One pass over that order opens a window at each positive and hands
out negatives as they come by; no anchor's rows are ever gathered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrogrid.llm import storage
from hydrogrid.session import prepare

POSITIVES = 5
NEGATIVES = 10
#: A negative scores between these percentages of its positive.
LOWEST, HIGHEST = 30, 90
#: Vector components become whole steps of 1/SCALE, so that scores are exact.
SCALE = 256
#: Rows and anchors that meet in one task, and scores held at once.
ROW_BLOCK = 16384
ANCHOR_BLOCK = 8192
SCORES = 4 << 20
FOUND = "anchor long, score long, id long, positive boolean"


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))), F.lit(False))


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores, ties by smaller id."""
    rows = np.arange(len(scores))
    if len(scores) > count:
        rows = np.flatnonzero(scores >= np.partition(scores, len(scores) - count)[len(scores) - count])
    return rows[np.lexsort((ids[rows], -scores[rows]))[:count]]


#: Chooses positions from an anchor's scores, the ids of the rows, and the scores of its positives.
Pick = Callable[[np.ndarray, np.ndarray, list[int] | None], np.ndarray]


def _meet(pick: Pick, positive: bool) -> Callable[[pa.Table], pa.Table]:
    """Score the anchors of a cell against its rows and keep what ``pick`` chooses for each anchor."""

    def compare(cell: pa.Table) -> pa.Table:
        asks = cell.column("anchor").to_numpy(zero_copy_only=False)
        sizes = cell.column("vector").combine_chunks().value_lengths().to_numpy()
        anchors, scores, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size in np.unique(sizes[asks]).tolist():
            asked, rows = (cell.filter(pa.array((sizes == size) & mask)) for mask in (asks, ~asks))
            if not len(rows):
                continue
            table, names, labels = _matrix(rows), rows.column("id").to_numpy(), rows.column("label").to_numpy()
            aims = asked.column("aims").to_pylist()
            for at in range(0, len(asked), max(1, SCORES // len(rows))):
                part = asked.slice(at, max(1, SCORES // len(rows)))
                found = (_matrix(part) @ table.T).astype(np.int64)
                for i, (anchor, label) in enumerate(zip(part.column("id").to_pylist(), part.column("label").to_pylist())):
                    use = np.flatnonzero((labels == label) & (names != anchor) if positive else labels != label)
                    chosen = use[pick(found[i, use], names[use], aims[at + i])]
                    anchors.append(np.full(len(chosen), anchor))
                    scores.append(found[i, chosen])
                    ids.append(names[chosen])
        ids = np.concatenate(ids)
        return pa.table({"anchor": np.concatenate(anchors), "score": np.concatenate(scores), "id": ids, "positive": np.full(len(ids), positive)})

    return compare


def _matrix(rows: pa.Table) -> np.ndarray:
    return rows.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)


def _windows(negatives: int, lowest: int, highest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pass over scores in order of (anchor, descending score, id) and emit each positive's negatives."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, windows = None, []
        for batch in batches:
            out = []
            for anchor, score, row, positive in zip(*(batch.column(c).to_pylist() for c in range(4))):
                if anchor != current:
                    current, windows = anchor, []
                if positive:
                    windows.append([row, score, 0])
                    continue
                for window in windows:
                    if window[2] < negatives and lowest * window[1] <= 100 * score <= highest * window[1]:
                        window[2] += 1
                        out.append((anchor, window[0], window[2], row, window[1], score))
            columns = list(zip(*out)) or [()] * 6
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    return stream


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest: int = LOWEST,
    highest: int = HIGHEST,
    row_block: int = ROW_BLOCK,
    anchor_block: int = ANCHOR_BLOCK,
) -> DataFrame:
    """Hard negatives of every anchor, for each of its best positives.

    A score is the inner product of two vectors whose components are rounded
    down to steps of 1/SCALE, in units of those steps; higher scores come
    first, ties by smaller id. An anchor's positives are its first
    ``positives`` other rows of the same label. For each of them come the
    first ``negatives`` rows of other labels that score between ``lowest`` and
    ``highest`` percent of it, ranked from 1. Returns (anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score).

    Rows without id, label or vector, or with null or non-finite components,
    take no part; vectors of different lengths never meet. Scores are exact up
    to 2**53. Ids must be unique. Anchors without a positive or a negative give no rows.
    """
    prepare(vectors.sparkSession)
    whole = F.transform(F.col(vector_column), lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    rows = vectors.where(usable(F.col(vector_column)) & F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
    rows = rows.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(label_column).alias("label"), whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = storage.stored(rows, "scored-vectors")
    counts = rows.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors")).first()
    row_blocks, anchor_blocks = storage.parts(counts["rows"], row_block), storage.parts(counts["anchors"], anchor_block)
    asked = rows.where("anchor").select("id", "label", "vector", "anchor")

    def met(asked: DataFrame, pick: Pick, positive: bool) -> DataFrame:
        """What ``pick`` keeps of every anchor's scores, from each block of rows."""
        mine_, other = F.pmod(F.xxhash64("id"), F.lit(row_blocks)), F.pmod(F.xxhash64("id"), F.lit(anchor_blocks))
        every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
        cells = rows.select("id", "label", "vector", F.lit(False).alias("anchor"), F.lit(None).cast("array<long>").alias("aims"), mine_.alias("row_block"), every(anchor_blocks).alias("anchor_block"))
        cells = cells.union(asked.select("id", "label", "vector", "anchor", "aims", every(row_blocks).alias("row_block"), other.alias("anchor_block")))
        return cells.groupBy("row_block", "anchor_block").applyInArrow(_meet(pick, positive), FOUND)

    def first_positives(scores: np.ndarray, ids: np.ndarray, _: list[int] | None) -> np.ndarray:
        return best(scores, ids, positives)

    def near_negatives(scores: np.ndarray, ids: np.ndarray, aims: list[int]) -> np.ndarray:
        found = []
        for aim in aims:
            within = np.flatnonzero((100 * scores <= highest * aim) & (100 * scores >= lowest * aim))
            found.append(within[best(scores[within], ids[within], negatives)])
        return np.unique(np.concatenate(found))

    place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
    chosen = met(asked.withColumn("aims", F.lit(None).cast("array<long>")), first_positives, True)
    chosen = storage.stored(chosen.withColumn("place", place).where(F.col("place") <= positives).drop("place"), "positives")
    aims = chosen.groupBy(F.col("anchor").alias("id")).agg(F.collect_set("score").alias("aims"))
    near = met(asked.join(aims, "id"), near_negatives, False)
    # Positives come before negatives of the same score, so that their windows are open.
    ordered = chosen.union(near).repartition(F.col("anchor")).sortWithinPartitions("anchor", F.desc("score"), F.desc("positive"), "id")
    return ordered.mapInArrow(_windows(negatives, lowest, highest), "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
