"""The whole pipeline on small tables made up for the tests: odd rows, extra columns, no rows."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed: int, n: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(f"{draw.choice('river stone cloud forest market garden'.split())}{draw.randint(0, 999)}" for _ in range(n))


def _run(spark, tmp_path, rows, columns=COLUMNS):
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "documents.parquet"))
    return corpus_pipeline.run(spark, str(tmp_path))


def test_clean_documents_stay_and_copies_go(spark, tmp_path):
    texts = {i: _text(i) for i in range(40)}
    texts |= {100: texts[3], 101: texts[4] + " more", 102: None, 103: "", 104: "too short", 105: "spam " * 200, 106: _text(7).replace(" ", "### ")}
    rows = [(i, t, None if i % 5 else "en", ["a", "b", None][i % 3], len(t or ""), "n", 1) for i, t in texts.items()]
    out = _run(spark, tmp_path, rows, COLUMNS + ", row string, copies int")
    assert {"doc_id", "text", "source", "token_ids", "round_trip", "row", "copies"} <= set(out.columns)
    got = out.collect()
    # Mixing repeats some documents and takes fewer of others, but adds none.
    assert {r.doc_id for r in got} <= set(range(40)) and len({r.doc_id for r in got}) > 20
    assert all(r.round_trip and r.text == texts[r.doc_id] for r in got)


def test_every_filter_leaves_clean_documents(spark):
    rows = [(i, _text(i), "en", "a", 0) for i in range(20)]
    docs = spark.createDataFrame(rows, COLUMNS)
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and kept.count() == 20, name


def test_no_documents(spark, tmp_path):
    assert _run(spark, tmp_path, []).collect() == []
