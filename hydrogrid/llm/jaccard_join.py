"""Link texts whose word shingles overlap, without comparing all pairs.

Candidates come from PartEnum signatures. Sets are grouped in bands of similar
size. A band allows two similar sets at most k differing shingles; the domain
of shingles is cut into more than k / 2 partitions, so in at least one of them
two similar sets differ by one shingle or none. Each partition is cut again,
into three parts. That one shingle lies in a single part, so the sets agree on
the other two: every pair of parts is a signature. No similar pair is missed.

Equal sets are one item from the start. Sets that share a signature are
compared by size and by a parity sketch of at least two bits a shingle, which
can only rule out pairs that are too different; what remains linked forms
candidate groups. Within
these the shingles themselves are compared. Groups above a fixed size are cut
into blocks. Each block is first compared with one of them, which links most of
a group; after that only texts that are not yet connected are compared, so a
large group of copies costs little more than its own size. Tasks report a
spanning forest of the links, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrogrid.llm import storage
from hydrogrid.llm import substring_dedup as passages
from hydrogrid.llm import text_arrays as ta
from hydrogrid.llm.graph import components, join_labels
from hydrogrid.session import prepare

SHINGLE_WORDS = 5
#: Similar: 100 * intersection >= 80 * union. The bands and distances below follow from it.
PERCENT = 80
#: Sets that share a signature, and sets of one candidate group, compared in one task.
SIGNATURE_BLOCK = 4096
GROUP_BLOCK = 512
#: Bits of sketches compared at once.
SLICE_BITS = 1 << 28
#: Fewest bits of a sketch.
SKETCH_BITS = 256
#: Parts of a partition; a signature covers all but one.
PARTS = 3
#: Ratio of sizes within a band; above 5/4, so that similar sets are in the same band or in neighbouring ones.
SIZE_BAND = 1.26


def bands(largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First size of each band, most differences allowed, and number of partitions.

    Of two similar sets the larger has at most 5/4 the size of the smaller, so
    it lies in the same band or the next. Two sets of sizes a <= b differ in at
    most (a + b) / 9 shingles, which is at most a quarter of the smaller.
    """
    first = [1]
    while first[-1] <= largest:
        first.append(first[-1] * 5 // 4 + 1)
    first.append(first[-1] * 5 // 4 + 1)
    sizes = np.array(first, dtype=np.int64)
    allowed = (sizes[1:] - 1) // 4
    # A few more than needed, so that those with hardly any shingles can be left out.
    return sizes, allowed, (allowed // 2 + 1) * 11 // 10 + (allowed > 0) * 2


def shingles(texts: list[bytes | None], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, ordered by text, and how many each text has.

    A text with fewer than ``size`` words has one shingle, all its words; one
    without words has none. A-Z are lowered.
    """
    t = ta.read_texts(texts, lower=True)
    codes, counts = ta.word_codes(t), t.word_counts()
    at, owner = ta.windows(t.words, size)
    found, owners = [ta.rolling_codes(codes, size)[at]], [owner]
    for short in range(1, size):
        whole = np.flatnonzero(counts == short)
        if len(whole):
            found.append(ta.mix(ta.rolling_codes(codes, short)[t.words[whole]] + np.uint64(short)))
            owners.append(whole)
    codes, owner = np.concatenate(found), np.concatenate(owners)
    order = np.lexsort((codes, owner))
    codes, owner = codes[order], owner[order]
    new = np.ones(len(codes), dtype=bool)
    new[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
    return codes[new], np.bincount(owner[new], minlength=len(texts))


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each run of values, modulo 2**64 (0 for empty runs)."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def set_ids(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A 64-bit id of each set that depends on its shingles alone."""
    return ta.mix(sums(ta.mix(codes), counts) + counts.astype(np.uint64)).view(np.int64)


def sketch_bits(counts: np.ndarray) -> np.ndarray:
    """Bits in the sketches of sets of these sizes: a power of two, at least two for each shingle."""
    return np.maximum(SKETCH_BITS, 2 << np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64))


def sketches(codes: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """Parity of the number of shingles at each bit; differing bits bound differing shingles from below."""
    bits = sketch_bits(counts)
    ends = np.cumsum(bits)
    owner = np.repeat(np.arange(len(counts)), counts)
    at = (ends - bits)[owner] + (codes & (bits[owner] - 1).astype(np.uint64)).astype(np.int64)
    packed = np.packbits((np.bincount(at, minlength=int(bits.sum())) & 1).astype(np.uint8)).tobytes()
    return [packed[(e - n) // 8 : e // 8] for e, n in zip(ends.tolist(), bits.tolist())]


def signatures(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of non-empty sets, and the index of the set of each.

    A set takes part in its own band and in the one below. Signatures without
    a shingle are left out where enough partitions have shingles in two parts
    or more: at most allowed // 2 partitions differ in two shingles, so one of
    those partitions agrees with any similar set.
    """
    first, allowed, partitions = bands(int(counts.max(initial=1)))
    band = np.searchsorted(first, counts, side="right") - 1
    owner, mixed = np.repeat(np.arange(len(counts)), counts), ta.mix(codes)
    out, owners = [], []
    for below in (0, 1):
        level = band - below
        use = (level >= 0) & (counts > 0)
        level = np.maximum(level, 0)
        n = np.where(use, partitions[level], 0)
        base = np.cumsum(n) - n
        mine = use[owner]
        place = base[owner[mine]] + ((codes[mine] >> np.uint64(16)) % partitions[level][owner[mine]].astype(np.uint64)).astype(np.int64)
        part = place * PARTS + ((codes[mine] >> np.uint64(40)) % np.uint64(PARTS)).astype(np.int64)
        content = np.zeros(int(n.sum()) * PARTS, dtype=np.uint64)
        np.add.at(content, part, mixed[mine])
        filled = (np.bincount(part, minlength=len(content)) > 0).reshape(-1, PARTS)
        content = content.reshape(-1, PARTS)
        of = np.repeat(np.arange(len(counts)), n)
        strong = np.bincount(of[filled.sum(axis=1) > 1], minlength=len(counts))
        # All parts but one: what remains of the partition's content, and whether anything does.
        rest, some = content.sum(axis=1, keepdims=True, dtype=np.uint64) - content, filled.sum(axis=1, keepdims=True) > filled
        emit = some | (strong <= allowed[level] // 2)[of][:, None]
        where = ((level[of] << 32) + np.arange(len(of)) - base[of])[:, None] * PARTS + np.arange(PARTS)
        out.append(ta.mix(rest + ta.mix(where.astype(np.uint64)))[emit])
        owners.append(np.repeat(of, PARTS).reshape(-1, PARTS)[emit])
    return np.concatenate(out), np.concatenate(owners)


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = ta.binary_rows(batch.column(1))
        for s in ta.slices(texts):
            codes, counts = shingles(texts[s])
            sketch = sketches(codes, counts)
            yield pa.record_batch({"id": batch.column(0)[s.start : s.stop], "n_shingles": pa.array(counts, pa.int64()), "set_id": pa.array(set_ids(codes, counts)), "sketch": pa.array(sketch, pa.binary())})


def _signed(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(dict.fromkeys(ta.binary_rows(batch.column(1))))
            for s in ta.slices(texts):
                codes, counts = shingles(texts[s])
                found, owner = signatures(codes, counts)
                order = np.argsort(owner, kind="stable")
                yield from passages.packed(0, found[order], set_ids(codes, counts)[owner[order]], buckets).to_batches()

    return sign


def cells(group: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut groups (equal neighbours in ``group``) into cells of at most two blocks.

    Returns row numbers and the cell of each. A group of up to ``block`` rows
    is one cell; a larger one has a cell for every pair of its blocks.
    """
    starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if len(group) else np.zeros(0, np.int64)
    counts = np.diff(np.append(starts, len(group)))
    small = np.repeat(counts <= block, counts)
    rows, names = [np.flatnonzero(small)], [ta.mix(group[small].astype(np.uint64))]
    for start, count in zip(starts[counts > block], counts[counts > block]):
        n = -(-count // block)
        mine = np.arange(start, start + count)
        for i in range(n):
            for j in range(i, n):
                pair = np.concatenate([mine[i::n], mine[j::n]]) if i != j else mine[i::n]
                if i != j or n == 1:
                    rows.append(pair)
                    names.append(np.full(len(pair), ta.mix(ta.mix(group[start : start + 1].astype(np.uint64)) + np.uint64(i * n + j + 1))[0]))
    return np.concatenate(rows), np.concatenate(names).view(np.int64)


def _shared(bucket: pa.Table) -> pa.Table:
    """(home, cell, set_id) of signatures that two or more sets have.

    Near copies share many signatures. Cells with the same smallest set have
    the same home, where they are compared together, so that a link between
    near copies is found in few places. Signatures cut into several cells
    have a home for each.
    """
    sent, ids = passages.unpacked(bucket)
    found = np.concatenate(sent)
    order = np.lexsort((ids, found))
    found, ids = found[order], ids[order]
    new = np.ones(len(ids), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (ids[1:] != ids[:-1])
    found, ids = found[new], ids[new]
    same = found[1:] == found[:-1]
    many = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    found, ids = found[many], ids[many]
    rows, cell = cells(found, SIGNATURE_BLOCK)
    new = np.concatenate([np.ones(min(len(found), 1), dtype=bool), found[1:] != found[:-1]])
    run = np.cumsum(new) - 1
    home = np.where((np.bincount(run) <= SIGNATURE_BLOCK)[run[rows]], ids[new][run[rows]], cell) if len(rows) else cell
    return pa.table({"home": home, "cell": cell, "set_id": ids[rows]})


class Sketches:
    """Sketches of sets of any size, compared pair by pair at the width of the smaller set."""

    def __init__(self, sizes: np.ndarray, sketch: list[bytes]) -> None:
        self.sizes, self.bits = sizes, sketch_bits(sizes)
        self.rows, self.tables = np.zeros(len(sizes), np.int64), {}
        for bits in np.unique(self.bits).tolist():
            mine = np.flatnonzero(self.bits == bits)
            self.rows[mine] = np.arange(len(mine))
            self.tables[bits] = np.frombuffer(b"".join(sketch[i] for i in mine.tolist()), np.uint64).reshape(len(mine), -1)

    def _at(self, sets: np.ndarray, bits: int) -> np.ndarray:
        """Sketches at ``bits``: wider ones, at most twice as wide, have their halves laid over each other."""
        out, same = np.empty((len(sets), bits // 64), np.uint64), self.bits[sets] == bits
        out[same] = self.tables[bits][self.rows[sets[same]]]
        if not same.all():
            wide = self.tables[2 * bits][self.rows[sets[~same]]]
            out[~same] = wide[:, : bits // 64] ^ wide[:, bits // 64 :]
        return out

    def may_link(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """False where sizes or sketches prove that two sets are not similar."""
        na, nb = self.sizes[a], self.sizes[b]
        maybe = 5 * np.minimum(na, nb) >= 4 * np.maximum(na, nb)
        width = np.minimum(self.bits[a], self.bits[b])
        for bits in np.unique(width[maybe]).tolist():
            at = np.flatnonzero(maybe & (width == bits))
            for part in np.split(at, range(SLICE_BITS // bits, len(at), SLICE_BITS // bits)):
                apart = np.bitwise_count(self._at(a[part], bits) ^ self._at(b[part], bits)).sum(axis=1, dtype=np.int64)
                maybe[part] = 9 * apart <= na[part] + nb[part]
        return maybe


def _candidates(bucket: pa.Table) -> pa.Table:
    """A spanning forest of the pairs that share a cell and may be similar."""
    cell, ids = bucket.column("cell").to_numpy(), bucket.column("id").to_numpy()
    names, item = np.unique(ids, return_inverse=True)
    n = bucket.column("n_shingles").to_numpy()
    order = np.lexsort((n, cell))
    cell, item, n = cell[order], item[order], n[order]
    once = np.unique(ids, return_index=True)[1]
    sketch = Sketches(bucket.column("n_shingles").to_numpy()[once], bucket.column("sketch").take(pa.array(once)).to_pylist())
    labels = np.arange(len(names))
    left = np.arange(len(cell) - 1)
    step = 1
    while len(left):
        # Rows are ordered by size: once the next size is out of reach, so are all after it.
        left = left[left + step < len(cell)]
        left = left[(cell[left] == cell[left + step]) & (5 * n[left] >= 4 * n[left + step])]
        a, b = left, left + step
        apart = labels[item[a]] != labels[item[b]]
        a, b = a[apart], b[apart]
        close = sketch.may_link(item[a], item[b])
        labels = join_labels(labels, item[a[close]], item[b[close]])
        step += 1
    linked = np.flatnonzero(labels != np.arange(len(names)))
    return pa.table({"a": names[linked], "b": names[labels[linked]]})


def similar(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All similar pairs among a few sets, by counting common shingles exactly."""
    owner = np.repeat(np.arange(len(counts)), counts)
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[order]
    new = np.concatenate([[True], codes[1:] != codes[:-1]])
    column = np.cumsum(new) - 1
    shared = np.bincount(column) > 1
    use = shared[column]
    column = (np.cumsum(shared) - 1)[column[use]]
    owner = owner[use]
    common = np.zeros((len(counts), len(counts)), dtype=np.float32)
    edges = np.searchsorted(column, np.arange(0, column[-1] + 4097 if len(column) else 1, 4096))
    for k, (x, y) in enumerate(zip(edges[:-1], edges[1:])):
        table = np.zeros((len(counts), min(4096, column[-1] + 1 - 4096 * k)), dtype=np.float32)
        table[owner[x:y], column[x:y] - 4096 * k] = 1
        common += table @ table.T
    common = np.rint(common).astype(np.int64)
    a, b = np.nonzero(np.triu((100 + PERCENT) * common >= PERCENT * (counts[:, None] + counts[None, :]), 1))
    return a, b


def _verified(bucket: pa.Table) -> pa.Table:
    """A spanning forest of the similar pairs within each cell of texts."""
    bucket = bucket.sort_by("cell")
    cell, ids = bucket.column("cell").to_numpy(), bucket.column("id").to_numpy()
    texts = bucket.column("text")
    edges = np.concatenate([np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]])), [len(cell)]])
    out_a, out_b = [], []
    for x, y in zip(edges[:-1].tolist(), edges[1:].tolist()):
        rows = ta.binary_rows(texts.slice(x, y - x))
        parts = [shingles(rows[s]) for s in ta.slices(rows)]
        a, b = similar(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
        labels = join_labels(np.arange(y - x), a, b)
        linked = np.flatnonzero(labels != np.arange(y - x))
        out_a.append(ids[x:y][linked])
        out_b.append(ids[x:y][labels[linked]])
    return pa.table({"a": np.concatenate(out_a), "b": np.concatenate(out_b)})


def in_blocks(groups: DataFrame, block: int) -> DataFrame:
    """Members (component, id) of each group, dealt into ``blocks`` numbered blocks."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / block).alias("blocks"))
    return groups.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))


def first_cells(members: DataFrame) -> DataFrame:
    """(cell, id): a small group is one cell; in others each block shares one with the first block."""
    partners = F.when(F.expr("blocks > 1 and block = 0"), F.sequence(F.lit(1).cast("long"), F.col("blocks") - 1)).otherwise(F.array("block"))
    return members.select("component", "id", F.explode(partners).alias("partner")).select(F.xxhash64("component", "partner").alias("cell"), "id")


def other_cells(members: DataFrame, found: DataFrame, sets: DataFrame, block: int) -> DataFrame:
    """(cell, id): every pair of texts of a large group that is not yet connected meets in a cell.

    Similar sets differ in size by a quarter at most, so a group is first split
    into overlapping ranges of size; any similar pair shares one of them. The
    largest connected part of a range needs no comparison within itself.
    The rest is cut into blocks, which meet each other and all blocks of that part.
    """
    parts = members.where("blocks > 1").select("component", "id").join(found.select("id", F.col("component").alias("part")), "id", "left").withColumn("part", F.coalesce("part", "id"))
    band = F.floor(F.log("n_shingles") / math.log(SIZE_BAND))
    ranges = parts.join(sets.select("id", "n_shingles"), "id").withColumn("range", F.explode(F.array(band, band - 1)))
    parts = ranges.select(F.xxhash64("component", "range").alias("component"), "id", "part")
    sizes = parts.groupBy("component", "part").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("component").agg(F.max(F.struct("n", "part")).alias("top"), F.sum("n").alias("all")).where("top.n < all")
    counts = largest.select("component", F.col("top.part").alias("main"), F.ceil(F.col("top.n") / block).alias("inside"), F.ceil((F.col("all") - F.col("top.n")) / block).alias("outside"))
    rest, hashed = F.col("part") != F.col("main"), F.xxhash64("id")
    dealt = parts.join(counts, "component").withColumn("block", F.when(rest, F.pmod(hashed, "outside")).otherwise(F.col("outside") + F.pmod(hashed, "inside")))
    last = F.when(rest, F.col("outside") + F.col("inside")).otherwise(F.col("outside")) - 1
    met = dealt.withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), last))).where("partner <> block")
    return met.select(F.xxhash64("component", F.least("block", "partner"), F.greatest("block", "partner")).alias("cell"), "id")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", block: int = GROUP_BLOCK) -> DataFrame:
    """Group texts linked by 5-word shingles with a Jaccard similarity of 0.8 or more.

    Returns (id, n_shingles, component_id) for every document; component_id is
    the smallest id that links lead to. Null texts and texts without words
    have no shingles and stay alone; shorter texts than a shingle equal only
    texts with the same words. Ids must be unique and not null. At most about
    twice ``block`` texts are compared in one task, whatever the size of a group.
    """
    prepare(docs.sparkSession)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    total = storage.text_bytes(docs)
    buckets = storage.parts(total, passages.BUCKET_BYTES)
    profile = storage.stored(docs.mapInArrow(_profile, "id long, n_shingles long, set_id long, sketch binary"), "shingles")
    sets = storage.stored(profile.where("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "sets")
    shared = docs.select("id", "text").mapInArrow(_signed(buckets), passages.SENT_SCHEMA).groupBy("bucket").applyInArrow(_shared, "home long, cell long, set_id long")

    def dealt(cells_: DataFrame, by: str = "cell") -> DataFrame:
        return cells_.withColumn("bucket", F.pmod(F.xxhash64(by), F.lit(4 * buckets))).groupBy("bucket")

    maybe = dealt(storage.stored(shared, "signatures").join(sets, "set_id").select("home", "cell", "id", "n_shingles", "sketch"), "home").applyInArrow(_candidates, "a long, b long")

    def links(cells_: DataFrame) -> DataFrame:
        return dealt(cells_.join(docs, "id").select("cell", "id", "text")).applyInArrow(_verified, "a long, b long")

    members = storage.stored(in_blocks(components(maybe), block), "groups")
    found = components(links(first_cells(members)))
    left = storage.stored(other_cells(members, found, sets, block), "cells")
    if left.limit(1).count():
        found = components(found.toDF("a", "b").union(links(left)))
    of_set = sets.join(found, "id", "left").select("set_id", F.coalesce("component", "id").alias("component_id"))
    return profile.drop("sketch").join(of_set, "set_id", "left").select(F.col("id").alias(id_column), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
