"""Remove passages that an earlier document already holds.

Every window of ``size`` consecutive words is hashed with a rolling
(Rabin-Karp) hash. Spark counts the hashes: documents are dealt into chunks,
each chunk sends every distinct hash once, with the smallest document that
holds it, to the hash's bucket, and the bucket tells the chunks which of their
hashes an earlier document of another chunk holds too. Repeated windows of a
document are then merged into maximal intervals and cut out.

A passage that a third of all documents share is therefore one entry per
chunk, not one per document. Hashes travel packed in binary columns, about
eight bytes a window. Chunk and bucket counts follow from the size of the
texts, so memory per task stays the same at any size of the table.

Hashes have 64 bits; texts are not compared again after a match. Among n
windows the chance that a given one matches by accident is n / 2**64.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrogrid.llm import storage
from hydrogrid.llm import text_arrays as ta
from hydrogrid.session import prepare

#: Words in a window.
WINDOW_WORDS = 13
#: Bytes of text in a chunk of documents, and behind the hashes of one bucket, on average.
CHUNK_BYTES = 2 << 20
BUCKET_BYTES = 16 << 20

SEEN_SCHEMA = "chunk long, hashes binary"
SENT_SCHEMA = "bucket long, chunk long, hashes binary, docs binary, counts binary"
_SENT = pa.schema([("bucket", pa.int64()), ("chunk", pa.int64()), ("hashes", pa.binary()), ("docs", pa.binary()), ("counts", pa.binary())])


def in_chunks(docs: DataFrame, id_column: str, text_column: str, chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, int]:
    """(chunk, id, text) of all documents, and the total size of the texts."""
    total = storage.text_bytes(docs, text_column)
    chunk = F.pmod(F.xxhash64(id_column), F.lit(storage.parts(total, chunk_bytes)))
    return docs.select(chunk.alias("chunk"), F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")), total


def sorted_rows(chunk: pa.Table) -> tuple[np.ndarray, list[bytes | None]]:
    """Ids and texts of a chunk, in ascending order of the id."""
    chunk = chunk.sort_by("id")
    return chunk.column("id").to_numpy(), ta.binary_rows(chunk.column("text"))


def packed(chunk: int, hashes: np.ndarray, ids: np.ndarray, buckets: int) -> pa.Table:
    """One row per bucket with hashes and their ids, where equal ids follow each other.

    An id is written once with a count, so a hash takes about eight bytes.
    """
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    hashes, ids, bucket = hashes[order], ids[order], bucket[order]
    edges = np.concatenate([np.flatnonzero(np.diff(bucket, prepend=-1)), [len(bucket)]])
    rows = []
    for a, b in zip(edges[:-1], edges[1:]):
        new = np.flatnonzero(np.concatenate([[True], ids[a + 1 : b] != ids[a : b - 1]]))
        counts = np.diff(np.append(new, b - a)).astype(np.int32)
        rows.append((int(bucket[a]), chunk, hashes[a:b].tobytes(), ids[a:b][new].tobytes(), counts.tobytes()))
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, _SENT.types)], schema=_SENT)


def unpacked(bucket: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of each row of a bucket, and the ids of all of them."""
    sent = [np.frombuffer(x, np.uint64) for x in bucket.column("hashes").to_pylist()]
    ids = [np.repeat(np.frombuffer(d, np.int64), np.frombuffer(n, np.int32)) for d, n in zip(bucket.column("docs").to_pylist(), bucket.column("counts").to_pylist())]
    return sent, np.concatenate(ids)


def sent_hashes(chunk: int, hashes: np.ndarray, ids: np.ndarray, buckets: int) -> pa.Table:
    """A chunk's distinct hashes with the smallest id of each, packed by bucket.

    ``hashes`` and ``ids`` must be in ascending order of the id.
    """
    _, first = ta.first_of_each(hashes)
    first.sort()
    return packed(chunk, hashes[first], ids[first], buckets)


def seen_earlier(bucket: pa.Table) -> pa.Table:
    """Per chunk, the hashes of a bucket for which another chunk has a smaller id."""
    chunks = bucket.column("chunk").to_numpy()
    sent, ids = unpacked(bucket)
    hashes = np.concatenate(sent)
    order = np.argsort(hashes)
    ordered = hashes[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    least = np.repeat(np.minimum.reduceat(ids[order], starts), np.diff(np.append(starts, len(order))))
    later = np.zeros(len(order), dtype=bool)
    later[order] = ids[order] > least
    edges = np.concatenate([[0], np.cumsum([len(x) for x in sent])])
    out = [(int(c), hashes[a:b][later[a:b]].tobytes()) for c, a, b in zip(chunks, edges[:-1], edges[1:]) if later[a:b].any()]
    return pa.table({"chunk": pa.array([x[0] for x in out], pa.int64()), "hashes": pa.array([x[1] for x in out], pa.binary())})


def flagged(seen: pa.Table) -> np.ndarray:
    """All hashes sent back to a chunk, sorted."""
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x, np.uint64) for x in seen.column("hashes").to_pylist())]))


def among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def repeated(hashes: np.ndarray, ids: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Which hashes also belong to a smaller id, in this chunk or (``seen``) in another."""
    order = np.argsort(hashes, kind="stable")
    ordered, by = hashes[order], ids[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(order) else np.zeros(0, np.int64)
    out = np.zeros(len(hashes), dtype=bool)
    if len(order):
        out[order] = by > np.repeat(by[starts], np.diff(np.append(starts, len(order))))
    return out | among(hashes, seen)


def word_windows(texts: list[bytes | None], size: int) -> tuple[ta.Texts, np.ndarray, np.ndarray, np.ndarray]:
    """Words of texts, and hash, first word and text of each window."""
    t = ta.read_texts(texts)
    at, owner = ta.windows(t.words, size)
    return t, ta.rolling_codes(ta.word_codes(t), size)[at], at, owner


def _chunk_hashes(size: int, buckets: int) -> Callable[[pa.Table], pa.Table]:
    def send(chunk: pa.Table) -> pa.Table:
        ids, texts = sorted_rows(chunk)
        hashes, owners = [], []
        for s in ta.slices(texts):
            _, codes, _, owner = word_windows(texts[s], size)
            hashes.append(codes)
            owners.append(ids[s][owner])
        return sent_hashes(chunk.column("chunk")[0].as_py(), np.concatenate(hashes), np.concatenate(owners), buckets)

    return send


def _cut(size: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def cut(chunk: pa.Table, seen: pa.Table) -> pa.Table:
        ids, texts = sorted_rows(chunk)
        parts = [(s, *word_windows(texts[s], size)) for s in ta.slices(texts)]
        if not parts:
            return pa.table({"id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64()), "removed": pa.array([], pa.list_(pa.int32())), "kept": pa.array([], pa.string())})
        owners = np.concatenate([ids[s][owner] for s, _, _, _, owner in parts])
        again = repeated(np.concatenate([codes for _, _, codes, _, _ in parts]), owners, flagged(seen))
        n_words, n_removed, removed, kept, done = [], [], [], [], 0
        for _, t, codes, at, _ in parts:
            gone = ta.covered(at[again[done : done + len(codes)]], size, len(t.starts))
            done += len(codes)
            data = t.data.tobytes()
            for a, b in zip(t.words[:-1], t.words[1:]):
                mask = gone[a:b]
                left = np.flatnonzero(~mask) + a
                edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
                n_words.append(b - a)
                n_removed.append(b - a - len(left))
                removed.append(edges.astype(np.int32))
                kept.append(b" ".join([data[x:y] for x, y in zip(t.starts[left].tolist(), t.ends[left].tolist())]).decode("utf-8", "replace"))
        return pa.table({"id": ids, "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "removed": pa.array(removed, pa.list_(pa.int32())), "kept": pa.array(kept, pa.string())})

    return cut


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """Cut every word covered by a window of ``size`` words that also starts in a document with a smaller id.

    Windows are judged on the input, not on what is left. Returns one row per
    document: id, ``n_words``, ``n_removed``, ``removed`` (start and end of
    each maximal removed run, in words, alternating) and ``kept`` (the words
    left, joined by one space). Null and empty texts have no words; texts
    shorter than a window lose nothing; of equal texts the one with the
    smallest id stays whole. Ids must be unique and not null. Other columns
    of ``docs`` are ignored.
    """
    prepare(docs.sparkSession)
    chunks, total = in_chunks(docs, id_column, text_column)
    sent = chunks.groupBy("chunk").applyInArrow(_chunk_hashes(size, storage.parts(total, BUCKET_BYTES)), SENT_SCHEMA)
    seen = sent.groupBy("bucket").applyInArrow(seen_earlier, SEEN_SCHEMA)
    out = chunks.groupBy("chunk").cogroup(seen.groupBy("chunk")).applyInArrow(_cut(size), "id long, n_words long, n_removed long, removed array<int>, kept string")
    return out.withColumnRenamed("id", id_column)
