"""Link vectors that point the same way, without comparing all pairs.

Vectors are scaled to length one and hashed with p-stable projections: each
table quantises several random projections to steps of a fixed width, and the
quantised values together are the vector's bucket. Close vectors share a
bucket in at least one table with high probability. Within buckets the cosine
itself is computed in double precision, so no pair below the threshold links.

The number of projections and tables follows from the number of vectors, so a
bucket holds about the same number of unrelated vectors at any size. Equal
vectors are one item with a count. Large buckets are cut into blocks, and each
pair of blocks is a task of its own. Tasks return counts and a spanning forest
of the links, never all pairs.

Vectors are shuffled for a few tables at a time, and these files are released
before the next tables: the disk needed is a fixed number of copies of the
vectors, however many tables there are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrogrid.llm import storage
from hydrogrid.llm.graph import components, join_labels
from hydrogrid.session import prepare

THRESHOLD = 0.9
#: Step of the quantised projections.
WIDTH = 2.0
#: Chance that a pair exactly at the threshold is missed.
MISS = 0.005
#: Unrelated vectors that a bucket may hold on average: comparing them costs less than sending vectors for more tables.
CROWD = 2048
#: Vectors compared in one block.
BLOCK = 8192
#: Copies of the vectors that are shuffled at once.
COPIES = 2
#: Pairs compared, and linked pairs held, at once.
PAIRS = 1 << 18
#: Rows of several cells that one call compares, on average.
TASK_ROWS = 4096
#: Vectors and projections are hashed as whole numbers of this part of one.
GRAIN = 1 << 20


def collision(distance: float, width: float = WIDTH) -> float:
    """Chance that one quantised projection agrees for two vectors at a distance."""
    r = width / distance
    return math.erf(r / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def plan(vectors: int, threshold: float = THRESHOLD) -> tuple[int, int]:
    """Projections per table, and tables, for a number of vectors."""
    near, far = collision(math.sqrt(2 - 2 * threshold)), collision(math.sqrt(2))
    projections = max(1, math.ceil(math.log(max(vectors / CROWD, 1)) / -math.log(far)))
    return projections, math.ceil(math.log(MISS) / math.log1p(-(near**projections)))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors in double precision, scaled to length one."""
    table = np.asarray(vectors, dtype=np.float64)
    table = table / np.abs(table).max(axis=1, keepdims=True)
    return table / np.linalg.norm(table, axis=1, keepdims=True)


def bucket_keys(vectors: np.ndarray, table: int, projections: int) -> np.ndarray:
    """The bucket of each vector of length one in a table.

    Sums of whole numbers below 2**53 are exact in any order, so a vector has
    the same bucket wherever and with whatever others it is hashed.
    """
    size = vectors.shape[1]
    draw = np.random.default_rng([size, table])
    directions, offset = np.rint(draw.standard_normal((size, projections)) * GRAIN), draw.uniform(0, WIDTH, projections)
    steps = np.floor((np.rint(vectors * GRAIN) @ directions / GRAIN**2 + offset) / WIDTH).astype(np.int64)
    weights = np.random.default_rng(11).integers(1, 2**62, projections) * 2 + 1
    return (steps * weights).sum(axis=1) * np.int64(0x9E3779B97F4A7C1) + size


def _by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows whose vectors have equal lengths, with these vectors scaled to length one."""
    for batch in batches:
        sizes = batch.column("vector").value_lengths().to_numpy()
        for size in np.unique(sizes).tolist():
            rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
            yield rows, unit(matrix(pa.chunked_array([rows.column("vector")])))


def _crowds(projections: int, tables: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Vectors of a batch in each bucket."""
        for _, vectors in _by_size(batches):
            for table in range(tables):
                keys, n = np.unique(bucket_keys(vectors, table, projections), return_counts=True)
                yield pa.record_batch({"table": np.full(len(keys), table, dtype=np.int32), "key": keys, "n": n})

    return count


def _place(projections: int, tables: range) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the buckets of each vector in some tables."""
        for rows, vectors in _by_size(batches):
            keys = np.stack([bucket_keys(vectors, table, projections) for table in tables], axis=1)
            yield rows.append_column("keys", pa.ListArray.from_arrays(np.arange(0, keys.size + 1, len(tables), dtype=np.int32), keys.ravel()))

    return place


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A list column whose lists have equal lengths, as a table."""
    rows = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _links(threshold: float, projections: int) -> Callable[[pa.Table], pa.Table]:
    def compare(bucket: pa.Table) -> pa.Table:
        """Link counts of the vectors in each cell, and the smallest vector each is linked with."""
        bucket = bucket.sort_by([("size", "ascending"), ("cell", "ascending"), ("id", "ascending")])
        ids, copies, cell, sizes = (bucket.column(c).to_numpy() for c in ("id", "copies", "cell", "size"))
        block, lower, other, table = (bucket.column(c).to_numpy() for c in ("block", "low", "other", "table"))
        counts, labels, found = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids)), []

        def add(labels: np.ndarray) -> np.ndarray:
            """Turn the pairs found so far into counts and labels."""
            a, b = np.concatenate([np.zeros((2, 0), dtype=np.int64), *found], axis=1)
            found.clear()
            np.add.at(counts, a, copies[b])
            np.add.at(counts, b, copies[a])
            return join_labels(labels, a, b)

        held = 0
        for size in np.unique(sizes).tolist():
            low, high = np.searchsorted(sizes, [size, size + 1]).tolist()
            vectors = unit(matrix(bucket.column("vector").slice(low, high - low)))
            edges = np.flatnonzero(np.concatenate([[True], cell[low + 1 : high] != cell[low : high - 1], [True]])).tolist()
            for x, y in zip(edges[:-1], edges[1:]):
                mine, at_cell, earlier = vectors[x:y], low + x, []
                left, right = (np.flatnonzero(block[at_cell : low + y] == b[at_cell]) for b in (lower, other))
                facing, rows = mine[right].T, max(1, PAIRS // max(1, len(right)))
                same = lower[at_cell] == other[at_cell]
                for at in range(0, len(left), rows):
                    # Inside one block each vector meets only those after it.
                    start = at if same else 0
                    a, b = np.nonzero(mine[left[at : at + rows]] @ facing[:, start:] >= threshold)
                    a, b = left[at + a], right[start + b]
                    if same:
                        a, b = a[a < b], b[a < b]
                    # A pair counts once, in its first common table.
                    for before in range(table[at_cell] if len(a) else 0):
                        if before == len(earlier):
                            earlier.append(bucket_keys(mine, before, projections))
                        new = earlier[before][a] != earlier[before][b]
                        a, b = a[new], b[new]
                    found.append(np.stack([a, b]) + at_cell)
                    # Near copies make very many pairs, so these are never kept for a whole task.
                    held += len(a)
                    if held > PAIRS:
                        labels, held = add(labels), 0
        labels = add(labels)
        linked = np.flatnonzero(counts)
        return pa.table({"id": ids[linked], "n": counts[linked], "root": ids[labels[linked]]})

    return compare


def link_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", threshold: float = THRESHOLD, block: int = BLOCK) -> DataFrame:
    """Link vectors with a cosine of ``threshold`` or more.

    Returns one row per vector: id, ``n_links`` (other vectors linked with it)
    and ``component_id`` (the smallest id that links lead to, its own
    included). Vectors that are null, empty, zero, or hold null or non-finite
    components link with nothing, and vectors of different lengths never link.
    Every pair found is at or above the threshold; a pair exactly at it is
    missed with a chance of MISS, closer pairs far less. Ids must be unique
    and not null. Buckets of more than ``block`` vectors are cut into blocks;
    this doesn't change the result.
    """
    prepare(vectors.sparkSession)
    value = F.col(vector_column)
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.when(usable, value).alias("vector"))
    #: Two independent hashes stand for a vector; equal vectors have the same.
    rows = rows.withColumns({"h1": F.xxhash64("vector"), "h2": F.xxhash64(F.lit(1), "vector")})
    items = storage.stored(rows.where(F.col("vector").isNotNull()).groupBy("h1", "h2").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "vectors")
    count = items.count()
    projections, tables = plan(count, threshold)
    crowds = items.select("vector").mapInArrow(_crowds(projections, tables), "table int, key long, n long").groupBy("table", "key").agg(F.sum("n").alias("n"))
    # Few buckets are cut: in each table, less than one for every ``block`` vectors.
    crowds = storage.stored(crowds.where(F.col("n") > block).withColumn("blocks", F.ceil(F.col("n") / block)), "crowds")
    more = {r["table"]: r["rows"] for r in crowds.groupBy("table").agg(F.sum(F.col("n") * (F.col("blocks") - 1)).alias("rows")).collect()}
    sent = items.select("id", "copies", "vector")
    found = []
    for first in range(0, tables, COPIES):
        some = range(first, min(first + COPIES, tables))
        placed = sent.mapInArrow(_place(projections, some), T.StructType([*sent.schema.fields, T.StructField("keys", T.ArrayType(T.LongType()))]))
        placed = placed.select(*sent.columns, F.posexplode("keys").alias("table", "key")).withColumn("table", F.col("table") + first)
        placed = placed.join(F.broadcast(crowds.drop("n")), ["table", "key"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        placed = placed.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks"))).withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        cells = placed.withColumns({"low": F.least("block", "partner"), "other": F.greatest("block", "partner"), "size": F.size("vector")}).withColumn("cell", F.xxhash64("table", "key", "low", "other"))
        sends = count * len(some) + sum(more.get(t, 0) for t in some)
        # Blocks of large buckets are sent once per partner, so their cells may take several turns.
        turns = storage.parts(sends, max(1, count * COPIES * 3 // 2))
        for turn in range(turns):
            now = cells.where(F.pmod(F.xxhash64("cell"), F.lit(turns)) == turn).withColumn("bucket", F.pmod("cell", F.lit(storage.parts(sends, TASK_ROWS))))
            dealt = now.select(*sent.columns, "table", "block", "low", "other", "size", "cell", "bucket").groupBy("bucket")
            found.append(storage.stored(dealt.applyInArrow(_links(threshold, projections), "id long, n long, root long"), "vector-links"))
    found = reduce(DataFrame.union, found)
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    of_item = items.join(found.groupBy("id").agg(F.sum("n").alias("n")), "id", "left").join(groups, "id", "left")
    of_item = of_item.select("h1", "h2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    alone = rows.where(F.col("vector").isNull()).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    out = rows.where(F.col("vector").isNotNull()).join(of_item, ["h1", "h2"]).select("id", "n_links", "component_id").union(alone)
    return out.withColumnRenamed("id", id_column)
