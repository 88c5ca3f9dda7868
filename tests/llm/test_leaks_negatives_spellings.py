"""Benchmark passages, hard negatives and spelling variants against plain versions, on small rows made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydrogrid.llm import decontamination, hard_negatives, spelling_variants


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# --- benchmark passages ---------------------------------------------------

ITEMS = {
    1: "One two three four five six seven eight nine ten eleven twelve",
    2: "two, THREE four; five six seven eight nine ten eleven",
    3: "short item",
    4: None,
    5: " .,; ",
    6: "Ünï çödé 42",
    None: "nobody knows which item this is",
}
TEXTS = {
    10: "Intro. one two three four five six seven eight nine ten eleven twelve, thirteen!",
    11: "a Short\nitem, and another short-item at the end: short item",
    12: None,
    13: "",
    14: "ünï çödé 42 ÜNÏ ÇÖDÉ 42 Ünï çödé 42.",
    15: "nothing of the kind",
    16: "nobody knows which item this is",
    17: "two three four five six seven eight nine ten " * 50,
}


@pytest.fixture(scope="module")
def leaked(spark):
    rows = [(i, t, 1, "x") for i, t in TEXTS.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hits int, item string")
    return docs, spark.createDataFrame(list(ITEMS.items()), "item_id long, text string")


def _plain_hits(text):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words, hit, items = word.findall(_lower(text)), set(), set()
    for item, t in ITEMS.items():
        w = word.findall(_lower(t))
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            for at in range(len(words) - n + 1):
                if words[at : at + n] == w[k : k + n]:
                    hit |= set(range(at, at + n))
                    items |= {item} - {None}
    return len(words), hit, sorted(items)


@pytest.mark.parametrize("held", [500_000, 2])
def test_leaks_match_a_plain_search(leaked, held):
    got = {r.doc_id: r for r in decontamination.find_leaks(*leaked, broadcast_windows=held).collect()}
    assert set(got) == set(TEXTS)
    for i, text in TEXTS.items():
        words, hit, items = _plain_hits(text)
        found = [k for s in got[i].spans for k in range(s.start, s.end)]
        assert (got[i].n_words, found, got[i]["items"]) == (words, sorted(hit), items)


def test_removed_passages_leave_the_rest(leaked):
    docs, items = leaked
    cut = decontamination.remove_leaks(docs.union(docs.where("doc_id = 15")), items)
    assert cut.columns == docs.columns
    texts = {r.doc_id: r.text for r in cut.collect()}
    assert cut.count() == len(TEXTS) + 1 and texts[12] is None
    assert texts[10] == "Intro, thirteen!" and texts[11] == "a, and another at the end" and texts[14] == "ünï çödé 42 ÜNÏ ÇÖDÉ 42." and texts[15] == TEXTS[15]
    kept = decontamination.remove_leaks(docs, items, whole_documents=True)
    assert {r.doc_id for r in kept.collect()} == {i for i, t in TEXTS.items() if not _plain_hits(t)[1]}


def test_leaks_of_empty_tables(leaked):
    docs, items = leaked
    assert all(not r.spans and not r["items"] for r in decontamination.find_leaks(docs, items.limit(0)).collect())
    assert decontamination.find_leaks(docs.limit(0), items).collect() == []


# --- hard negatives --------------------------------------------------------


def _plain_negatives(rows):
    rows = [(i, l, np.floor(256 * np.array(v, float))) for i, v, l in rows if l is not None and v and None not in v and np.isfinite(v).all()]
    out = set()
    for i, label, v in rows:
        if i % 10:
            continue
        scored = sorted((-int(v @ w), j, l) for j, l, w in rows if j != i and len(w) == len(v))
        for p, j, _ in [s for s in scored if s[2] == label][:5]:
            near = [(n, k) for n, k, l in scored if l != label and 30 * -p <= 100 * -n <= 90 * -p][:10]
            out |= {(i, j, at + 1, k, -p, -n) for at, (n, k) in enumerate(near)}
    return out


@pytest.mark.parametrize("blocks", [(16384, 8192), (7, 2)])
def test_hard_negatives_match_a_full_sort(spark, blocks):
    draw = np.random.default_rng(5)
    rows = [(i, (np.round(draw.normal(size=6), 1) + 0.5).tolist(), int(draw.integers(0, 3))) for i in range(120)]
    # Ties, copies, zero vectors, one vector of another length, and unusable rows.
    rows += [(130 + i, rows[i][1], 1) for i in range(8)] + [(140, [0.0] * 6, 0), (141, [0.0] * 6, 1), (142, [0.0] * 6, 0), (150, [1.0], 0)]
    rows += [(160, None, 1), (170, [], 1), (180, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (190, [float("nan")] * 6, 1), (200, [float("inf")] * 6, 1), (210, [1.0] * 6, None)]
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, label int, score int")
    found = hard_negatives.mine(vectors, F.col("vec_id") % 10 == 0, row_block=blocks[0], anchor_block=blocks[1]).collect()
    expected = _plain_negatives([(i, None if v is None else [x if x is None else float(np.float32(x)) for x in v], l) for i, v, l in rows])
    assert len(found) == len(expected) > 100 and {tuple(r) for r in found} == expected


def test_hard_negatives_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine(empty, F.col("vec_id") % 10 == 0).collect() == []


# --- spelling variants -------------------------------------------------------


def _one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_spelling_variants_match_all_pairs(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("abé", k=draw.randint(5, 9))) for _ in range(400)]
    words += ["z" * k for k in range(6, 40)] + ["government", "govermnent", "goverment", "gouvernement", "Government"] + ["q" * 3000, "q" * 3001, "q" * 2999 + "x"]
    counts = {w: draw.choice([1, 2, 3, 40, 500]) for w in words}
    texts = [" ".join([w] * min(n, 50)) + ("." if n % 2 else "") for w, n in counts.items() for _ in range(max(1, n // 50))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*texts, None, "", " 12 ... "])], "doc_id long, text string, n int")
    n = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", _lower(t)))
    n = {w: c for w, c in n.items() if len(w) >= 7 and c >= 2}
    near = {w: [v for v in n if abs(len(v) - len(w)) < 2 and _one_letter_apart(w, v)] for w in n}
    form = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: f for w, f in form.items() if n[f] >= 10 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    got = {tuple(r) for r in spelling_variants.group_variants(docs).collect()}
    assert len(form) > 20
    assert got == {(w, form.get(w), root(w), c, len(near[w]), n.get(form.get(w))) for w, c in n.items()}


def test_spelling_variants_of_no_words(spark):
    assert spelling_variants.group_variants(spark.createDataFrame([(1, None)], "doc_id long, text string")).collect() == []
