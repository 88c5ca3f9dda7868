"""Text, page and vector operators against plain versions, on small rows made up for the tests."""

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hydrogrid.llm import bpe, embedding_dedup, html_text, jaccard_join, line_dedup, mixing, quality_rules, storage, substring_dedup, suffix_dedup, token_counts
from hydrogrid.llm.graph import components
from hydrogrid.llm.vocabulary import tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _words(n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(draw.randint(0, 99)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Copies, near copies, shared passages, repeated lines, and odd texts."""
    base, passage = _words(120, 1), _words(60, 2)
    return {
        3: base,
        5: base,
        7: base.replace("alpha", "Alpha", 1) + " one more",
        8: _words(30, 3) + "\n" + passage + "\n" + _words(30, 4),
        9: _words(20, 5) + "\n" + passage,
        10: None,
        11: "",
        12: " \t\n\x0b\f\r ",
        13: "short text",
        14: "Short  TEXT",
        15: "Ünï   çödé\x1cß Σ " * 40,
        16: "same line here\n" * 30,
        17: "x" * 5000 + " " + _words(3000, 6),
        18: _words(3000, 6),
        -4: passage,
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "kept", f"s{i % 3}" if i != 13 else None) for i, t in texts.items()]
    # Columns named like intermediate ones must not get in the way.
    return spark.createDataFrame(rows, "doc_id long, text string, id string, source string").withColumns({"chunk": F.lit(1), "row": F.lit(2), "copies": F.lit(3)})


def test_repeated_passages_match_a_plain_search(docs, texts):
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(docs).collect()}
    first: dict[tuple[str, ...], int] = {}
    words = {i: WORD.findall(texts[i] or "") for i in sorted(texts)}
    for i, w in words.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    assert len(got) == len(texts)
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].kept == " ".join(x for k, x in enumerate(w) if k not in gone)


def test_repeated_strings_match_a_plain_search(docs, texts):
    got = {r.doc_id: r for r in suffix_dedup.remove_repeated_strings(docs).collect()}
    first: dict[bytes, int] = {}
    data = {i: (texts[i] or "").encode() for i in sorted(texts)}
    for i, b in data.items():
        for k in range(len(b) - 49):
            first.setdefault(b[k : k + 50], i)
    for i, b in data.items():
        gone = bytearray(len(b))
        for k in range(len(b) - 49):
            if first[b[k : k + 50]] < i:
                gone[k : k + 50] = b"\1" * 50
        assert (got[i].n_bytes, got[i].n_removed) == (len(b), sum(gone))
        assert got[i].kept == bytes(x for x, g in zip(b, gone) if not g)
        assert len(got[i].removed) == 2 * len(re.findall(b"\1+", bytes(gone)))


def test_suffix_order_equals_sorting():
    data = np.frombuffer(bytes(random.Random(3).choices(b"ab", k=400)) * 3, np.uint8)
    starts = np.arange(len(data) - 49)
    order, new = suffix_dedup.suffix_order(data, starts)
    strings = [data[s : s + 50].tobytes() for s in starts[order]]
    assert strings == sorted(strings)
    assert new.tolist() == [i == 0 or strings[i] != strings[i - 1] for i in range(len(strings))]


def test_near_duplicates_match_all_pairs(docs, texts):
    got = {r.doc_id: r for r in jaccard_join.near_duplicates(docs).collect()}
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    assert got[5].component_id == got[7].component_id == 3 and got[14].component_id == 13


def test_near_duplicates_in_blocks_of_any_size(spark):
    """Made-up texts: a chain in which only neighbours are similar, near copies of one text, and a few that only look close."""
    words = lambda tag, n: [f"{tag}{i}" for i in range(n)]
    chain = [words("c", 240)[4 * i : 4 * i + 60] for i in range(40)]
    copies = [[*words("k", 80), f"end{i}"] for i in range(25)]
    apart = [[*words("k", 80)[:40], f"x{i}", *words("k", 80)[40:], f"y{i}", f"z{i}"] for i in range(10)]
    rows = [(i * 37 % 75, " ".join(t)) for i, t in enumerate(chain + copies + apart)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = lambda block: sorted(tuple(r) for r in jaccard_join.near_duplicates(docs, block=block).collect())
    whole = groups(512)
    assert len({c for _, _, c in whole}) < 75
    assert groups(3) == whole and groups(16) == whole


def test_signatures_never_miss_a_similar_pair():
    draw = np.random.default_rng(5)
    for size in (1, 4, 5, 9, 30, 150, 700):
        for _ in range(30):
            common = draw.integers(1, 2**62, size, dtype=np.uint64)
            extra = draw.integers(1, 2**62, size // 4, dtype=np.uint64)
            cut = draw.integers(0, len(extra) + 1)
            sets = [np.unique(np.concatenate([common, extra[:cut]])), np.unique(np.concatenate([common, extra[cut:]]))]
            found, owner = jaccard_join.signatures(np.concatenate(sets), np.array([len(s) for s in sets]))
            assert set(found[owner == 0]) & set(found[owner == 1])


def test_components_of_a_long_chain(spark):
    chain = list(range(40))
    random.Random(1).shuffle(chain)
    links = [*zip(chain, chain[1:]), (100, 101), (7, 7)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(40), 0), 100: 100, 101: 100}


def test_repeated_lines_go_and_others_stay(docs, texts):
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got[3].text == texts[3] and got[5].text == "" and got[10].text is None
    assert got[8].text == texts[8].split("\n")[0] + "\n" + texts[8].split("\n")[2]
    assert got[9].text == texts[9].split("\n")[0]
    assert got[13].text == texts[13] and got[18].text == texts[18] and got[-4].text == texts[-4]
    assert got[16].n_removed_lines > 20 and got[16].text.startswith("same line here")
    assert got[3].row == 2 and got[3].id == "kept"


def test_runs_of_short_lines_are_matched_together(spark):
    poem = [f"line {i} of it" for i in range(8)]
    rows = [(1, "\n".join(["other start", *poem, "other end"])), (2, "\n".join(["new start", *poem[2:7], "new end"])), (3, "\n".join(["line 1 of it", "nothing else"]))]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "new start\nnew end", 3: rows[2][1]}


def test_repeated_lines_match_a_plain_search(spark):
    # Few different lines, so that every fingerprint has many unlike neighbours.
    draw = random.Random(9)
    kinds = [" ".join(f"{c}{k}" for k in range(n)) for c, n in zip("abcdefghijkl", [1, 2, 3, 4, 5, 6, 7, 3, 4, 13, 14, 2])]
    texts = {i: [draw.choice(kinds) for _ in range(draw.randint(0, 14))] for i in range(60)}
    runs: dict[tuple[str, ...], tuple[int, int]] = {}
    gone = {i: set() for i in texts}
    for i, own in texts.items():
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                if sum(len(x.split()) for x in own[a:b]) >= line_dedup.MIN_WORDS and runs.setdefault(tuple(own[a:b]), (i, a)) < (i, a):
                    gone[i].update(range(a, b))
    docs = spark.createDataFrame([(i, "\n".join(own)) for i, own in texts.items()], "doc_id long, text string")
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    for i, own in texts.items():
        assert (got[i].text, got[i].n_removed_lines) == ("\n".join(x for k, x in enumerate(own) if k not in gone[i]), len(gone[i]))


def test_token_ids_and_counts_match_the_tokenizers_library(docs, texts):
    path = tokenizer_path(bpe.BYTE_LEVEL_FILE)
    reference = Tokenizer.from_file(path)
    extra = docs.union(docs.limit(1).withColumns({"doc_id": F.lit(99).cast("long"), "text": F.lit("a<|endoftext|>b  \n c's")}))
    for r in bpe.encode(extra, path, decoded_column="decoded").collect():
        want = reference.encode(r.text or "", add_special_tokens=False).ids
        assert r.token_ids == want and r.decoded == reference.decode(want, skip_special_tokens=False)
    path = tokenizer_path(token_counts.WORD_END_FILE)
    reference = Tokenizer.from_file(path)
    counted = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()}
    assert counted == {i: len(reference.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 90), None if i % 11 == 0 else "big" if i % 3 else f"small{i % 5}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = (sorted(mixing.copies(docs.repartition(n)).collect()) for n in (3, 5))
    assert first == again and len(first) == 3000
    targets, taken = {r.source: (r.target, r.source_size) for r in first}, dict.fromkeys({r.source for r in first}, 0)
    for r in first:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * sum(s for _, s in targets.values()))
    for source, (target, size) in targets.items():
        assert target <= 2 * size + 1e-6 and abs(taken[source] - target) <= 2 * 90
    assert mixing.mix_sources(docs).count() == sum(r.copies for r in first)


def test_quality_measures(docs, texts):
    got = {r.doc_id: r for r in quality_rules.judge(docs, keep=["doc_id", "source"]).collect()}
    for i, t in texts.items():
        t = t or ""
        w, at = WORD.findall(t), {}
        for k in range(len(w) - 4):
            at.setdefault(tuple(w[k : k + 5]), []).append(k)
        again = {k + j for v in at.values() if len(v) > 1 for k in v for j in range(5)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        assert tuple(got[i][m] for m in quality_rules.MEASURES) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(again))
        assert got[i].base_failed == (len(w) < 10 or 100 * len(again) > 20 * len(w))


def test_hosts_that_fail_too_often_are_rejected(spark):
    rows = [(i, "bad", f"bad{i % 2}") for i in range(90)] + [(i, _words(40, i), f"{'bad' if i % 9 == 0 else 'good'}{i % 2}") for i in range(90, 400)]
    kept = {(r.source, r.kept) for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("not base_failed").collect()}
    assert kept == {("bad0", False), ("bad1", False), ("good0", True), ("good1", True)}


def test_host_rates_match_a_plain_calculation(spark):
    """Hosts of very different sizes and failure rates; some documents have no host."""
    hosts = {"a": (40, 30), "b": (200, 10), "c": (3, 3), "d": (90, 0), None: (5, 5)}
    rows = [("short" if i < bad else _words(40, i), h, 1) for h, (n, bad) in hosts.items() for i in range(n)]
    got = {r.source: r for r in quality_rules.judge(spark.createDataFrame(rows, "text string, source string, n_words int")).where("not base_failed or source is null or source = 'c'").collect()}
    known = [v for h, v in hosts.items() if h]
    n, k = sum(v[0] for v in known), sum(v[1] for v in known)
    mean = k / n
    spread = sum(b * b / c for c, b in known) / n - mean**2 - mean * (1 - mean) * len(known) / n
    strength = max(1.0, mean * (1 - mean) / max(spread, 1e-6) - 1)
    for host, (n, bad) in hosts.items():
        rate = (bad + mean * strength) / (n + strength) if host else None
        assert got[host].host_rate == (rate and pytest.approx(rate))
    assert {h: r.kept for h, r in got.items()} == {"a": False, "b": True, "c": False, "d": True, None: False}


def test_noise_and_repeated_lines_fail(spark):
    """Made-up noise: symbols behind every word, and short lines that return between others. A table with bars stays."""
    noise = [re.sub(" ", "### ", _words(40, i)) for i in range(30)]
    lines = ["\n".join(f"{w}\nshare\nreply" for w in re.findall(r"\S+ \S+ \S+", _words(60, i))) for i in range(30)]
    tables = [_words(40, i).replace(" ", " | ") for i in range(30)]
    rows = [(t, source) for source, texts in (("noise", noise), ("lines", lines), ("tables", tables)) for t in texts]
    rows += [(_words(40, i), source) for i, source in enumerate(["noise", "lines", "tables"])]
    got = quality_rules.judge(spark.createDataFrame(rows, "text string, source string")).collect()
    assert not any(r.base_failed for r in got)
    assert {(r.source, r.kept, r.host_rate > 0.6) for r in got} == {("noise", False, True), ("lines", False, True), ("tables", True, False)}


def test_linked_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((40, 16))
    vectors = [(centres[i % 40] + draw.standard_normal(16) * 0.08 * (i % 4)).tolist() for i in range(300)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate([*vectors, vectors[0], *odd])]
    got = {r.vec_id: r for r in embedding_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    table = np.array([*vectors, vectors[0]])
    table /= np.linalg.norm(table, axis=1, keepdims=True)
    links = (table @ table.T >= 0.9).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(301)])
    assert (found <= links).all() and found.sum() >= 0.98 * links.sum()
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in range(301, 308))


def test_links_are_counted_once_in_blocks_of_any_size(spark):
    draw = np.random.default_rng(4)
    rows = [(i, (np.ones(16) + draw.standard_normal(16) * 0.01).tolist()) for i in range(60)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for block in (7, 100):
        assert {(r.n_links, r.component_id) for r in embedding_dedup.link_vectors(vectors, block=block).collect()} == {(59, 0)}


@pytest.mark.parametrize("block", [300, 8192])
def test_few_copies_of_the_vectors_are_sent_at_once(spark, monkeypatch, block):
    draw = np.random.default_rng(5)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.standard_normal((3000, 8)))]
    sent, after, links, stored = spark.sparkContext.accumulator(0), [0], embedding_dedup._links, storage.stored

    def counted(*settings):
        compare = links(*settings)

        def count(bucket):
            sent.add(bucket.num_rows)
            return compare(bucket)

        return count

    def noted(df, name):
        out = stored(df, name)
        after.append(sent.value)
        return out

    monkeypatch.setattr(embedding_dedup, "_links", counted)
    monkeypatch.setattr(storage, "stored", noted)
    embedding_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), block=block)
    assert 3000 < after[-1]
    assert max(np.diff(after)) <= 4 * len(rows)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("<nav>menu</nav>", ""),
        ("<html><head><title>t</title><style>p{}</style><script>var a='</p>';</script></head><body><nav><a>x</a></nav><header>site</header>"
         "<article><header><h1>Head&amp;line</h1></header><p>First <b>bold</b>ly\n put.<p>Second<br>line&nbsp;here.<ul><li>one<li>two</ul></article>"
         "<aside>side</aside><div class='comments'><p>a very long comment by a reader of this page</p></div><footer>foot</footer></body></html>",
         "Head&line\n\nFirst boldly put.\n\nSecond line here.\n\none\n\ntwo"),
        ("<div id=content><h2>A</h2><p>Some longer text of a page without an article element.</p></div><div class='cookie-notice'>We use cookies</div>",
         "A\n\nSome longer text of a page without an article element."),
        ("<div class='content-sidebar-wrap no-sidebar'><article><h2 id='related-work'>Related work</h2><p>What others wrote about it.</p><h2 id=comments>Comments</h2>"
         "<p>What they said.</p></article><div class='sidebar'><p>side</p></div></div>",
         "Related work\n\nWhat others wrote about it.\n\nComments\n\nWhat they said."),
        ("<div class='widget'><article><p>An article in a part with a misleading name.</p></article></div>", "An article in a part with a misleading name."),
        ("<div id=overlay><main><p>Main text in a layer.</p></main></div>", "Main text in a layer."),
        ("<main><p>The text that readers comment on.</p><div id='comments'><article><p>First!</p></article><article><p>Second.</p></article></div></main>",
         "The text that readers comment on."),
        (f"<div><h1>Title</h1><p>Intro</p><div><p>{'long body ' * 30}</p></div></div>", f"Title\n\nIntro\n\n{'long body ' * 29}long body"),
        (f"<h1>News</h1><p>By us</p><div><p>Short one.</p><p>{'long body ' * 90}</p><p>End.</p></div>", f"News\n\nBy us\n\nShort one.\n\n{'long body ' * 89}long body\n\nEnd."),
        ("<article><p>The first part of the text.</p></article><article><p>The second part of it, which is longer.</p></article>",
         "The first part of the text.\n\nThe second part of it, which is longer."),
    ],
)
def test_main_text(page, text):
    assert html_text.main_text(page) == text


LINKED_PAGE = (
    "<article><h1>Title</h1><p>" + "Long text. " * 20 + "</p><p><a>The whole report</a></p><p>" + "More text. " * 20
    + "</p><ul><li><a>Share</a><li><a>Print</a><li><a>Mail</a><li><a>Save</a></ul></article>"
)


def test_text_ratio_decides_on_blocks_of_links(monkeypatch):
    """A link between paragraphs stays and a list of links goes, by their surroundings alone."""
    text = html_text.main_text(LINKED_PAGE)
    assert "The whole report" in text and "Share" not in text
    for all_alike in (True, False):
        monkeypatch.setattr(html_text, "dense", lambda lengths, tags: np.full(len(lengths), all_alike))
        assert html_text.main_text(LINKED_PAGE) != text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<body><form><div id=menu>x</div><table><tr><td>All of an older page.</td></tr></table></form></body>", "All of an older page."),
        ("<article><p>Short.</p></article><form><p>Sign up for the letter of this site, which comes every week.</p><input></form>", "Short."),
        ("<main><header><h1>Title</h1></header><p>With <math><mi>x</mi></math> and <label>a label</label> inside.</p></main>", "Title\n\nWith x and a label inside."),
        ("<article><p>Text.</p><section class=related><h2>Related</h2><p>What others found.</p></section></article>", "Text.\n\nRelated\n\nWhat others found."),
        ("<article><p>Text.</p><section class=related><h2>More</h2><p><a>Other page</a></p></section><section id=comments><p>Nice text!</p></section></article>", "Text."),
        ("<article><p>Be.</p></article><div class=comments><article><p>A comment much longer than the text.</p></article></div>", "Be."),
    ],
)
def test_forms_headers_and_sections_of_the_article_stay(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("piece", ["<div>x", "<b>x", "</i><p><b>"])
def test_deep_nesting_takes_linear_time(piece):
    start = time.process_time()
    html_text.main_text(piece * 16_000)
    assert time.process_time() - start < 5


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert substring_dedup.remove_repeated_passages(docs).count() == 0
    assert suffix_dedup.remove_repeated_strings(docs).count() == 0
    assert jaccard_join.near_duplicates(docs).count() == 0
    assert line_dedup.remove_repeated_lines(docs).count() == 0
    assert quality_rules.judge(docs).count() == 0 and mixing.mix_sources(docs).count() == 0
    assert embedding_dedup.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, html string")).count() == 0
    assert bpe.encode(docs, tokenizer_path(bpe.BYTE_LEVEL_FILE)).count() == 0


def test_digest_of_whole_texts(spark, sf0001):
    from hydrogrid.llm import queries

    docs = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()}
    for r in queries.token_round_trip(spark, sf0001).collect():
        assert r.decoded_sha256 == hashlib.sha256(docs[r.doc_id].encode()).hexdigest()
