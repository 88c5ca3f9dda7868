"""Remove byte strings that an earlier document already holds.

A string counts when it has ``LENGTH`` bytes. To find equal strings without
sending every position of every text through the cluster, texts are cut into
pieces at positions that depend on content alone: each string is assigned the
smallest hash among the short grams inside it (its anchor), and neighbouring
strings with the same anchor form one piece. Equal strings have equal anchors,
so they meet in the task that gets the anchor. Pieces travel only when their
anchor occurs in more than one place, and equal pieces of one chunk of
documents travel once.

Where pieces meet, their strings are put in suffix order by a deep-shallow
sort: a multikey quicksort by eight bytes at a time down to a shallow depth,
then a blind trie for each group that still shares its prefix. Equal strings
end up together and show which of them an earlier document holds.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrogrid.llm import storage
from hydrogrid.llm import substring_dedup as passages
from hydrogrid.llm import text_arrays as ta
from hydrogrid.session import prepare

#: Bytes of a string that counts as repeated, and of the grams that anchors are chosen from.
LENGTH = 50
GRAM = 20
#: Depth in bytes of the quicksort; strings that agree so far go to blind tries.
SHALLOW = 32

#: Bytes of text behind the pieces of one bucket; sorting takes about a hundred bytes of memory for each byte of a piece.
BUCKET_BYTES = 4 << 20

#: Lower bits of an anchor that are not sent when chunks ask which anchors they share.
DROPPED_BITS = np.uint64(24)

PIECES_SCHEMA = "bucket long, chunk long, ids binary, starts binary, lengths binary, data binary"
SPANS_SCHEMA = "chunk long, spans binary"


def anchors(codes: np.ndarray, length: int, gram: int) -> np.ndarray:
    """For each string of ``length`` bytes, the smallest hash of its grams."""
    least = ta.rolling_codes(codes, gram)
    width, span = length - gram + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return np.minimum(least[: len(least) - (width - span)], least[width - span :]) if width > span else least


class Pieces:
    """The pieces of a few texts: strings start at ``starts`` and the next ``counts - 1`` bytes."""

    def __init__(self, texts: list[bytes | None]):
        texts = [t or b"" for t in texts]
        self.data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
        codes = ta.BYTE_CODE[self.data]
        at, owner = ta.windows(self.offsets, LENGTH)
        anchor = anchors(codes, LENGTH, GRAM)[at] if len(at) else np.zeros(0, np.uint64)
        new = np.ones(len(at), dtype=bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(new)
        self.starts, self.owner, self.anchor = at[first], owner[first], anchor[first]
        self.counts = np.diff(np.append(first, len(at)))
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * ta.powers(ta.BASE, len(codes)), dtype=np.uint64, out=sums[1:])
        size = self.counts + LENGTH - 1
        #: A hash of each piece's bytes.
        self.content = ta.mix((sums[self.starts + size] - sums[self.starts]) * ta.powers(ta.BASE_INVERSE, len(codes) + 1)[self.starts] + size.astype(np.uint64))


def shortened(anchors: np.ndarray) -> bytes:
    """The upper five bytes of each anchor. Two anchors that agree in these by
    accident only let a piece travel that need not; texts are compared later."""
    return np.ascontiguousarray(anchors, "<u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes()


def restored(sent: bytes) -> np.ndarray:
    """Shortened anchors as numbers, the dropped bytes zero."""
    out = np.zeros((len(sent) // 5, 8), dtype=np.uint8)
    out[:, 3:] = np.frombuffer(sent, np.uint8).reshape(-1, 5)
    return out.view("<u8").ravel()


def _anchors_sent(buckets: int) -> Callable[[pa.Table], pa.Table]:
    def send(chunk: pa.Table) -> pa.Table:
        texts = ta.binary_rows(chunk.column("text"))
        found = np.unique(np.concatenate([Pieces(texts[s]).anchor for s in ta.slices(texts)]))
        bucket = (found % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        at = np.searchsorted(bucket[order], np.arange(buckets + 1))
        some = np.flatnonzero(np.diff(at))
        sent = [shortened(found[order[at[b] : at[b + 1]]]) for b in some]
        return pa.table({"bucket": pa.array(some, pa.int64()), "chunk": pa.array([chunk.column("chunk")[0].as_py()] * len(some), pa.int64()), "anchors": pa.array(sent, pa.binary())})

    return send


def _shared_anchors(bucket: pa.Table) -> pa.Table:
    """Per chunk, the anchors that other chunks have too."""
    sent = [restored(x) for x in bucket.column("anchors").to_pylist()]
    found = np.sort(np.concatenate(sent))
    again = found[1:][found[1:] == found[:-1]]
    out = [(c, shortened(x[passages.among(x, again)])) for c, x in zip(bucket.column("chunk").to_pylist(), sent)]
    return pa.table({"chunk": pa.array([c for c, x in out if x], pa.int64()), "anchors": pa.array([x for _, x in out if x], pa.binary())})


def _pieces_sent(buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def send(chunk: pa.Table, shared: pa.Table) -> pa.Table:
        ids, texts = passages.sorted_rows(chunk)
        parts = [(s, Pieces(texts[s])) for s in ta.slices(texts)]
        rows: dict[str, list] = {n: [] for n in ("bucket", "chunk", "ids", "starts", "lengths", "data")}
        if parts:
            anchor, content = np.concatenate([p.anchor for _, p in parts]), np.concatenate([p.content for _, p in parts])
            id_ = np.concatenate([ids[s][p.owner] for s, p in parts])
            start = np.concatenate([p.starts - p.offsets[p.owner] for _, p in parts])
            size = np.concatenate([p.counts for _, p in parts]) + LENGTH - 1
            base = np.cumsum([0, *(len(p.data) for _, p in parts)])
            at = np.concatenate([p.starts + b for b, (_, p) in zip(base, parts)])
            data = np.concatenate([p.data for _, p in parts])
            _, first, inverse = np.unique(content, return_index=True, return_inverse=True)
            # An anchor matters if this chunk has it in different pieces, or other chunks have it too.
            _, same, times = np.unique(anchor[first], return_inverse=True, return_counts=True)
            matters = (times[same] > 1) | np.isin(anchor[first] >> DROPPED_BITS, restored(b"".join(shared.column("anchors").to_pylist())) >> DROPPED_BITS)
            # Of equal pieces those of the smallest id go.
            first = np.flatnonzero(matters[inverse] & (id_ == id_[first][inverse]))
            bucket = (anchor[first] % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            first, bucket = first[order], bucket[order]
            edges = np.concatenate([np.flatnonzero(np.diff(bucket, prepend=-1)), [len(bucket)]])
            for x, y in zip(edges[:-1], edges[1:]):
                some = first[x:y]
                within = np.arange(size[some].sum()) - np.repeat(np.cumsum(size[some]) - size[some], size[some])
                values = int(bucket[x]), chunk.column("chunk")[0].as_py(), id_[some].tobytes(), start[some].tobytes(), size[some].tobytes(), data[np.repeat(at[some], size[some]) + within].tobytes()
                for name, value in zip(rows, values):
                    rows[name].append(value)
        return pa.table({n: pa.array(v, pa.int64() if n in ("bucket", "chunk") else pa.binary()) for n, v in rows.items()})

    return send


class BlindTrie:
    """A trie that stores only where strings branch; a string is compared once, with one leaf."""

    def __init__(self, text: bytes, item: int):
        self.root: list = [len(text), {}, text, [item]]  # depth of the branch, children by byte, a string below, items

    def add(self, text: bytes, item: int) -> None:
        node = self.root
        while node[1]:
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        other = node[2]
        if other == text:
            node[3].append(item)
            return
        depth = next(i for i, (a, b) in enumerate(zip(text, other)) if a != b)
        node = self.root
        while node[0] < depth:
            node = node[1][text[node[0]]]
        leaf = [len(text), {}, text, [item]]
        if node[0] == depth:
            node[1][text[depth]] = leaf
        else:
            node[:] = [depth, {other[depth]: list(node), text[depth]: leaf}, other, []]

    def ordered(self) -> list[list[int]]:
        """Items of equal strings, in the order of the strings."""
        out, stack = [], [self.root]
        while stack:
            node = stack.pop()
            if node[1]:
                stack += [node[1][b] for b in sorted(node[1], reverse=True)]
            else:
                out.append(node[3])
        return out


def suffix_order(data: np.ndarray, starts: np.ndarray, length: int = LENGTH, shallow: int = SHALLOW) -> tuple[np.ndarray, np.ndarray]:
    """Order the strings of ``length`` bytes at ``starts``; also says where a string differs from the one before.

    ``shallow`` must be a multiple of eight below ``length``.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    words = np.zeros(len(data), dtype=np.uint64)
    for i in range(8):
        words = (words << np.uint64(8)) | padded[i : i + len(data)]
    order = np.argsort(words[starts], kind="stable")
    key = words[starts[order]]
    new = np.ones(len(order), dtype=bool)
    new[1:] = key[1:] != key[:-1]
    for depth in range(8, shallow, 8):
        # Only groups that still agree are sorted by their next eight bytes.
        tied = np.flatnonzero(~new | np.append(~new[1:], False))
        if not len(tied):
            return order, new
        group, key = np.cumsum(new)[tied], words[starts[order[tied]] + depth]
        by = np.lexsort((key, group))
        order[tied] = order[tied[by]]
        key = key[by]
        new[tied[1:]] |= (key[1:] != key[:-1]) & (group[1:] == group[:-1])
    tied = np.flatnonzero(~new | np.append(~new[1:], False))
    if len(tied):
        text, heads = data.tobytes(), np.flatnonzero(new[tied]).tolist()
        at, items = starts[order[tied]].tolist(), order[tied].tolist()
        for a, b in zip(heads, [*heads[1:], len(tied)]):
            trie = BlindTrie(text[at[a] + shallow : at[a] + length], items[a])
            for i in range(a + 1, b):
                trie.add(text[at[i] + shallow : at[i] + length], items[i])
            place = int(tied[a])
            for same in trie.ordered():
                order[place : place + len(same)] = same
                new[place] = True
                place += len(same)
    return order, new


def _earlier_strings(bucket: pa.Table) -> pa.Table:
    """Per chunk, the strings of its pieces that a smaller id holds: (id, first start, last start + 1)."""
    column = lambda name, kind: [np.frombuffer(x, kind) for x in bucket.column(name).to_pylist()]
    rows = column("ids", np.int64)
    ids, start, size = np.concatenate(rows), np.concatenate(column("starts", np.int64)), np.concatenate(column("lengths", np.int64))
    data = np.concatenate(column("data", np.uint8))
    chunk = np.repeat(bucket.column("chunk").to_numpy(), [len(r) for r in rows])
    counts, begins = size - LENGTH + 1, np.cumsum(size) - size
    owner = np.repeat(np.arange(len(ids)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    # Equal pieces are sorted once; the others look up what was found for it.
    code = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(ta.BYTE_CODE[data] * ta.powers(ta.BASE, len(data)), dtype=np.uint64, out=code[1:])
    content = ta.mix((code[begins + size] - code[begins]) * ta.powers(ta.BASE_INVERSE, len(data) + 1)[begins] + size.astype(np.uint64))
    _, first, inverse = np.unique(content, return_index=True, return_inverse=True)
    smallest = np.full(len(first), np.iinfo(np.int64).max)
    np.minimum.at(smallest, inverse, ids)
    chosen = np.zeros(len(ids), dtype=bool)
    chosen[first] = True
    use = np.flatnonzero(chosen[owner])
    order, new = suffix_order(data, begins[owner[use]] + offset[use])
    heads = np.flatnonzero(new)
    held = np.empty(len(use), dtype=np.int64)
    held[order] = np.repeat(np.minimum.reduceat(smallest[inverse[owner[use[order]]]], heads), np.diff(np.append(heads, len(order)))) if len(heads) else 0
    where = np.zeros(len(ids), dtype=np.int64)
    where[first[np.argsort(first)]] = np.concatenate([[0], np.cumsum(counts[np.sort(first)])])[:-1]
    gone = held[where[first[inverse]][owner] + offset] < ids[owner]
    edge = np.ones(len(owner), dtype=bool)
    edge[1:] = (owner[1:] != owner[:-1]) | (gone[1:] != gone[:-1])
    heads = np.flatnonzero(edge)
    ends = np.append(heads[1:], len(owner))
    heads, ends = heads[gone[heads]], ends[gone[heads]]
    of = owner[heads]
    spans = np.stack([ids[of], start[of] + offset[heads], start[of] + offset[heads] + ends - heads], axis=1)
    out = [(c, spans[chunk[of] == c].tobytes()) for c in np.unique(chunk[of]).tolist()]
    return pa.table({"chunk": pa.array([c for c, _ in out], pa.int64()), "spans": pa.array([s for _, s in out], pa.binary())})


def _cut(chunk: pa.Table, spans: pa.Table) -> pa.Table:
    ids, texts = passages.sorted_rows(chunk)
    found = np.concatenate([np.zeros((0, 3), np.int64), *(np.frombuffer(x, np.int64).reshape(-1, 3) for x in spans.column("spans").to_pylist())])
    parts = [(s, Pieces(texts[s])) for s in ta.slices(texts)]
    out: dict[str, list] = {n: [] for n in ("n_bytes", "n_removed", "removed", "kept")}
    if parts:
        content = np.concatenate([p.content for _, p in parts])
        again = passages.repeated(content, np.concatenate([ids[s][p.owner] for s, p in parts]), np.zeros(0, np.uint64))
    row = np.searchsorted(ids, found[:, 0])
    done = 0
    for s, p in parts:
        mine = again[done : done + len(p.content)]
        done += len(mine)
        here = (row >= s.start) & (row < s.stop)
        shift = p.offsets[row[here] - s.start]
        starts = np.concatenate([p.starts[mine], found[here, 1] + shift])
        ends = np.concatenate([p.starts[mine] + p.counts[mine], found[here, 2] + shift]) + LENGTH - 1
        steps = np.zeros(len(p.data) + 1, dtype=np.int32)
        np.add.at(steps, starts, 1)
        np.subtract.at(steps, ends, 1)
        gone = np.cumsum(steps[:-1]) > 0
        for a, b in zip(p.offsets[:-1], p.offsets[1:]):
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]]).astype(np.int8)))
            out["n_bytes"].append(b - a)
            out["n_removed"].append(int(gone[a:b].sum()))
            out["removed"].append(edges)
            out["kept"].append(p.data[a:b][~gone[a:b]].tobytes())
    return pa.table({"id": ids, "n_bytes": pa.array(out["n_bytes"], pa.int64()), "n_removed": pa.array(out["n_removed"], pa.int64()), "removed": pa.array(out["removed"], pa.list_(pa.int64())), "kept": pa.array(out["kept"], pa.binary())})


def remove_repeated_strings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut every byte covered by a 50-byte string that also starts in a document with a smaller id.

    Texts are taken as UTF-8 bytes; strings never cross documents and are
    judged on the input, not on what is left. Returns one row per document:
    id, ``n_bytes``, ``n_removed``, ``removed`` (start and end of each maximal
    removed run, alternating) and ``kept`` (binary, since a cut may split a
    character). Null texts count as empty; shorter texts than 50 bytes lose
    nothing. Ids must be unique and not null. Other columns are ignored.
    """
    prepare(docs.sparkSession)
    chunks, total = passages.in_chunks(docs, id_column, text_column)
    buckets = storage.parts(total, BUCKET_BYTES)
    dealt = chunks.groupBy("chunk")
    shared = dealt.applyInArrow(_anchors_sent(buckets), "bucket long, chunk long, anchors binary").groupBy("bucket").applyInArrow(_shared_anchors, "chunk long, anchors binary")
    pieces = dealt.cogroup(shared.groupBy("chunk")).applyInArrow(_pieces_sent(buckets), PIECES_SCHEMA)
    spans = pieces.groupBy("bucket").applyInArrow(_earlier_strings, SPANS_SCHEMA)
    return dealt.cogroup(spans.groupBy("chunk")).applyInArrow(_cut, "id long, n_bytes long, n_removed long, removed array<long>, kept binary").withColumnRenamed("id", id_column)
