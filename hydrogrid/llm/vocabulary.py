"""Byte-pair vocabularies in the JSON format of the public ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from functools import lru_cache

from pyspark import Broadcast
from pyspark.sql import SparkSession


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A file in the folder of tokenizers, which the variable TOKENIZER_DIR names by default."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share(spark: SparkSession, path: str) -> Broadcast:
    """Send a vocabulary file, a few megabytes whatever the data, to every executor."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the others follow, in
    order, from code point 256 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Vocabulary:
    """Token ids, merge ranks and special tokens of one file."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        self.special: dict[str, int] = {t["content"]: t["id"] for t in spec["added_tokens"]}
        #: (left id, right id) -> (rank, id of the merged token)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[self.ids[left], self.ids[right]] = rank, self.ids[left + right]
        symbols = byte_symbols()
        self.byte_ids: list[int] = [self.ids[s] for s in symbols]
        self.last_byte_ids: list[int] = [self.ids[s + self.suffix] for s in symbols]
        value = {s: b for b, s in enumerate(symbols)}
        #: The bytes that each id stands for.
        self.strings: list[bytes] = [b""] * (max([*self.ids.values(), *self.special.values()]) + 1)
        for token, i in self.ids.items():
            if token not in self.special:
                self.strings[i] = bytes(value[c] for c in token.removesuffix(self.suffix))
        for token, i in self.special.items():
            self.strings[i] = token.encode()


@lru_cache(maxsize=4)
def load(content: bytes) -> Vocabulary:
    """Parse a vocabulary once per Python worker."""
    return Vocabulary(content)
