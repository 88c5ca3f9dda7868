"""Count the tokens of texts for a vocabulary with word ends.

All new pre-tokens of a batch are merged together: their symbols lie in one
ragged array, and in each step every sequence applies its lowest-ranked pair,
wherever that occurs, at the same time. What is left when no sequence has a
pair to merge are its tokens. Only counts are kept, in a bounded cache per
Python worker. Nothing is shuffled.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hydrogrid.llm import text_arrays as ta
from hydrogrid.llm import vocabulary
from hydrogrid.session import prepare

WORD_END_FILE = "word_bpe_49k.json"
#: The published split pattern of this kind of vocabulary; white space is dropped.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
CACHE_SIZE = 1 << 19
_NONE = np.int64(1 << 40)


def normalize(text: str) -> str:
    """Compose characters, then lower each one on its own (a final sigma is no special case)."""
    if not text.isascii():
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    return text.lower()


class Counter:
    """Token counts of texts under one vocabulary."""

    def __init__(self, vocab: vocabulary.Vocabulary):
        self.width = np.int64(len(vocab.strings))
        keys = np.array([a * int(self.width) + b for a, b in vocab.merges], dtype=np.int64)
        found = np.array(list(vocab.merges.values()), dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks, self.merged = keys[order], found[order, 0], found[order, 1]
        self.byte_ids, self.last_byte_ids = np.array(vocab.byte_ids), np.array(vocab.last_byte_ids)
        self.special = regex.compile("|".join(map(regex.escape, vocab.special))) if vocab.special else None
        self.cache: dict[str, int] = {}

    def pair_at(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of each pair among the merges, and its rank (or a large number)."""
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return at, np.where(self.keys[at] == key, self.ranks[at], _NONE)

    def sizes(self, tokens: list[str]) -> np.ndarray:
        """Number of symbols left of each pre-token after all merges."""
        raw = [t.encode("utf-8", "replace") for t in tokens]
        lengths = np.array([len(r) for r in raw])
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        symbols, owner = self.byte_ids[data], np.repeat(np.arange(len(raw)), lengths)
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last_byte_ids[data[ends]]
        done = np.zeros(len(raw), dtype=np.int64)
        while len(symbols) > 1:
            at, rank = self.pair_at(symbols[:-1], symbols[1:])
            rank[owner[:-1] != owner[1:]] = _NONE
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            least = np.minimum.reduceat(np.append(rank, _NONE), starts)
            counts = np.diff(np.append(starts, len(owner)))
            finished = least == _NONE
            done[owner[starts[finished]]] = counts[finished]
            take = np.flatnonzero((rank == np.repeat(least, counts)[:-1]) & (rank != _NONE))
            # Of overlapping pairs (a run of one symbol) every other one is merged, from the left.
            begins = np.flatnonzero(np.diff(take, prepend=-2) != 1)
            place = np.arange(len(take)) - np.repeat(begins, np.diff(np.append(begins, len(take))))
            take = take[place % 2 == 0]
            symbols[take] = self.merged[at[take]]
            keep = ~np.repeat(finished, counts)
            keep[take + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        if len(symbols):
            done[owner] = 1
        return done

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; a special token's string inside a text is one token."""
        pieces, extra = [], []
        for text in texts:
            parts = self.special.split(text) if text and self.special else [text or ""]
            extra.append(len(parts) - 1)
            found = PATTERN.findall(normalize(parts[0]))
            for part in parts[1:]:
                found += PATTERN.findall(normalize(part))
            pieces.append(found)
        new = list(set().union(*pieces).difference(self.cache))
        if len(self.cache) + len(new) > CACHE_SIZE:
            self.cache.clear()
            new = list(set().union(*pieces))
        if new:
            self.cache.update(zip(new, self.sizes(new).tolist()))
        return [n + sum(map(self.cache.__getitem__, found)) for n, found in zip(extra, pieces)]


_COUNTERS: dict[int, Counter] = {}


def counter(content: bytes) -> Counter:
    """One counter, with its cache, per vocabulary and Python worker."""
    vocab = vocabulary.load(content)
    if id(vocab) not in _COUNTERS:
        _COUNTERS[id(vocab)] = Counter(vocab)
    return _COUNTERS[id(vocab)]


def count_tokens(df: DataFrame, path: str, text_column: str = "text", count_column: str = "n_tokens") -> DataFrame:
    """Replace the text column by the number of its tokens.

    ``path`` names a vocabulary file with word ends on the machine that plans
    the query. Null and empty texts have no tokens. Other columns
    stay; one named like ``count_column`` is replaced.
    """
    df = df if text_column == count_column else df.drop(count_column)
    prepare(df.sparkSession)
    shared, at = vocabulary.share(df.sparkSession, path), df.columns.index(text_column)
    names = [count_column if c == text_column else c for c in df.columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = counter(shared.value)
        for batch in batches:
            texts = batch.column(at).to_pylist()
            counts = [n for s in ta.slices(texts) for n in c.count(texts[s])]
            columns = batch.columns
            columns[at] = pa.array(counts, pa.int64())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return df.mapInArrow(run, T.StructType([T.StructField(count_column, T.LongType()) if i == at else f for i, f in enumerate(df.schema)]))
