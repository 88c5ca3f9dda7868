"""Byte-pair encoding and decoding with a public vocabulary file.

Texts are split into pre-tokens, and each pre-token is merged with a priority
queue of merge ranks over a doubly linked list of symbols: the queue may hold
pairs that an earlier merge has changed; they are recognised and skipped when
they come up. Decoding concatenates the vocabulary's strings.

Merged pre-tokens are kept in a bounded cache per Python worker, since words
repeat. Nothing is shuffled; a task holds one batch of texts at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hydrogrid.llm import text_arrays as ta
from hydrogrid.llm import vocabulary
from hydrogrid.session import prepare

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
#: The published split pattern of byte-level vocabularies.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pre-tokens kept per worker; the cache starts anew when it is full.
CACHE_SIZE = 1 << 18


def merge(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Apply merges to a list of symbols, lowest rank first and leftmost among equals."""
    n = len(symbols)
    after = [*range(1, n + 1)]
    before = [*range(-1, n - 1)]
    queue = [(found[0], i, found[1], *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (found := merges.get(pair))]
    heapify(queue)
    while queue:
        _, i, merged, left, right = heappop(queue)
        j = after[i]
        if symbols[i] != left or j >= n or symbols[j] != right:
            continue  # a merge has changed this pair since it was queued
        symbols[i], symbols[j] = merged, -1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            pair = merged, symbols[k]
            if found := merges.get(pair):
                heappush(queue, (found[0], i, found[1], *pair))
        h = before[i]
        if h >= 0:
            pair = symbols[h], merged
            if found := merges.get(pair):
                heappush(queue, (found[0], h, found[1], *pair))
    return [s for s in symbols if s >= 0]


class Codec:
    """Encodes texts into ids and decodes ids into texts."""

    def __init__(self, vocab: vocabulary.Vocabulary):
        self.vocab = vocab
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocab.special)) + ")") if vocab.special else None
        self.cache: dict[str, bytes] = {}

    def piece(self, token: str) -> bytes:
        """Ids of a pre-token, packed as 32-bit integers."""
        ids = merge([self.vocab.byte_ids[b] for b in token.encode("utf-8", "replace")], self.vocab.merges)
        if len(self.cache) >= CACHE_SIZE:
            self.cache.clear()
        packed = self.cache[token] = np.array(ids, dtype=np.int32).tobytes()
        return packed

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; strings of special tokens inside it become those tokens."""
        known, piece, out = self.cache.get, self.piece, []
        for part in self.special.split(text) if self.special else [text]:
            if part in self.vocab.special:
                out.append(np.int32(self.vocab.special[part]).tobytes())
            else:
                out += [known(t) or piece(t) for t in PATTERN.findall(part)]
        return np.frombuffer(b"".join(out), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.vocab.strings.__getitem__, ids.tolist())).decode("utf-8", "replace")


_CODECS: dict[int, Codec] = {}


def codec(content: bytes) -> Codec:
    """One codec, with its cache, per vocabulary and Python worker."""
    vocab = vocabulary.load(content)
    if id(vocab) not in _CODECS:
        _CODECS[id(vocab)] = Codec(vocab)
    return _CODECS[id(vocab)]


def _added(batches: Iterator[pa.RecordBatch], column: int, make: Callable[[list], list[pa.Array]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Append columns made from one column, a slice of rows at a time."""
    for batch in batches:
        rows = batch.column(column)
        size = max(1, int(batch.num_rows * ta.SLICE_BYTES / max(rows.nbytes, 1)))
        for at in range(0, batch.num_rows, size):
            part = batch.slice(at, size)
            yield pa.RecordBatch.from_arrays([*part.columns, *make(part.column(column))], names=[*part.schema.names, *names])


def _ids(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int32), *arrays]), pa.int32()))


def encode(df: DataFrame, path: str, text_column: str = "text", ids_column: str = "token_ids", decoded_column: str | None = None) -> DataFrame:
    """Append each text's token ids; with ``decoded_column`` also the text decoded from those ids.

    ``path`` names a byte-level vocabulary file on the machine that plans the
    query. Null and empty texts have no ids and decode to the empty string.
    Other columns stay; those named like a new one are replaced.
    """
    df = df.drop(*filter(None, (ids_column, decoded_column)))
    prepare(df.sparkSession)
    shared, at = vocabulary.share(df.sparkSession, path), df.columns.index(text_column)
    names = [ids_column, *([decoded_column] if decoded_column else [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(shared.value)

        def make(texts: pa.Array) -> list[pa.Array]:
            ids = [c.encode(t) if t else np.zeros(0, np.int32) for t in texts.to_pylist()]
            return [_ids(ids), *([pa.array([c.decode(i) for i in ids], pa.string())] if decoded_column else [])]

        return _added(batches, at, make, names)

    added = [T.StructField(ids_column, T.ArrayType(T.IntegerType())), *([T.StructField(decoded_column, T.StringType())] if decoded_column else [])]
    return df.mapInArrow(run, T.StructType([*df.schema.fields, *added]))


def decode(df: DataFrame, path: str, ids_column: str = "token_ids", text_column: str = "decoded") -> DataFrame:
    """Append the text that an array of token ids stands for (null: the empty string)."""
    df = df.drop(text_column)
    prepare(df.sparkSession)
    shared, at = vocabulary.share(df.sparkSession, path), df.columns.index(ids_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(shared.value)
        return _added(batches, at, lambda rows: [pa.array([c.decode(np.array(r or [], np.int32)) for r in rows.to_pylist()], pa.string())], [text_column])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(text_column, T.StringType())]))
