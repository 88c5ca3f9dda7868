"""Words, windows and hashes of many texts at once, as NumPy arrays.

A batch of texts is laid out as one byte buffer, each text followed by a
newline, so that whole columns are tokenized and hashed with a few vector
operations instead of a Python loop over words. A word is a maximal run of
characters other than space, tab, newline, vertical tab, form feed and
carriage return; all of these are single bytes in UTF-8, so words can be cut
on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: Odd multipliers of the polynomial hashes, and the inverse of the first modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
#: Texts are hashed in slices of about this many bytes; one longer text is a slice of its own.
SLICE_BYTES = 2 << 20

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: A fixed random code for each byte value, so that texts differing in few bits hash far apart.
BYTE_CODE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = x ^ (x >> U64(33))
    x = x * U64(0xFF51AFD7ED558CCD)
    x ^= x >> U64(33)
    x *= U64(0xC4CEB9FE1A85EC53)
    x ^= x >> U64(33)
    return x


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call up to one slice."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        size = max(n, SLICE_BYTES + (1 << 16))
        steps = np.full(size, base & (2**64 - 1), dtype=U64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=U64)
        if size <= 4 * SLICE_BYTES:
            _POWERS[base] = have
    return have[:n]


@dataclass
class Texts:
    """A batch of texts with the byte ranges of their words."""

    data: np.ndarray  # bytes of all texts, each followed by a newline
    offsets: np.ndarray  # where each text begins in data; one more entry than texts
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    words: np.ndarray  # index of each text's first word; one more entry than texts

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def word_counts(self) -> np.ndarray:
        return np.diff(self.words)

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self)), self.word_counts())


def read_texts(texts: list[bytes | None], lower: bool = False) -> Texts:
    """Lay out texts (None counts as empty) and find their words.

    With ``lower``, A-Z become a-z; other characters stay as they are.
    """
    texts = [t or b"" for t in texts]
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    if lower:
        data = _LOWER[data]
    offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)]) if texts else np.zeros(1, np.int64)
    inside = ~_SEPARATOR[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(data) and inside[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[::2], edges[1::2]
    return Texts(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def word_codes(t: Texts) -> np.ndarray:
    """A 64-bit code for each word that depends on its bytes alone."""
    sums = np.empty(len(t.data) + 1, dtype=U64)
    sums[0] = 0
    np.cumsum(BYTE_CODE[t.data] * powers(BASE, len(t.data)), dtype=U64, out=sums[1:])
    codes = (sums[t.ends] - sums[t.starts]) * powers(BASE_INVERSE, len(t.data) + 1)[t.starts]
    return mix(codes ^ (t.ends - t.starts).astype(U64))


def rolling_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hashes of every run of ``size`` consecutive codes.

    The sums of codes times powers of the base roll along the sequence: one
    window is the difference of two sums, scaled back to its start.
    """
    n = len(codes)
    if n < size:
        return np.zeros(0, dtype=U64)
    sums = np.zeros(n + 1, dtype=U64)
    np.cumsum(codes * powers(BASE, n), dtype=U64, out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * powers(BASE_INVERSE, n)[: n - size + 1])


def windows(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the windows of ``size`` items that stay inside one text start, and the text of each."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    return offsets[:-1][owner] + np.arange(len(owner)) - first[owner], owner


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Mask of the n items covered by windows of ``size`` items at the given starts."""
    steps = np.zeros(n + 1, dtype=np.int32)
    np.add.at(steps, starts, 1)
    np.subtract.at(steps, starts + size, 1)
    return np.cumsum(steps[:-1]) > 0


def first_of_each(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in ascending order, and the position of the first row of each."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return ordered[new], order[new]


def binary_rows(column: pa.Array | pa.ChunkedArray) -> list[bytes | None]:
    """The values of a string or binary column as UTF-8 bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    return column.cast(pa.large_binary()).to_pylist()


def slices(texts: list[bytes | None], limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive slices of texts of at most ``limit`` bytes, or of one longer text."""
    begin = size = 0
    for i, t in enumerate(texts):
        n = len(t or b"")
        if i > begin and size + n > limit:
            yield slice(begin, i)
            begin, size = i, 0
        size += n
    if begin < len(texts):
        yield slice(begin, len(texts))
