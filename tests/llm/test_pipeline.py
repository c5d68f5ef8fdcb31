"""The stages of the corpus pipeline on made-up documents: nulls, repeated rows and clashing columns."""

import random

import pytest

import corpus_pipeline

CLASHING = ["_doc", "_copies", "_copy", "_text", "quality_score", "_row", "others", "copies", "kept", "bitmap"]


@pytest.fixture(scope="module")
def docs(spark):
    """Made up: 60 documents with a line in common, one of them twice, and rows with nulls."""
    rng = random.Random(2)
    words = lambda: " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 7))) for _ in range(40))
    rows = [(i, f"the shared line of all\n{words()}.", "en", "ab"[i % 2]) for i in range(60)]
    rows += [rows[0], (100, rows[1][1], None, "a"), (101, None, None, None), (102, "", "en", "b"), (None, "no id " + rows[2][1], "en", None)]
    rows = [(*r, len(r[1] or ""), *[f"{c} {r[0]}" for c in CLASHING]) for r in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                 + ", ".join(f"{c} string" for c in CLASHING)).repartition(3).persist()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_the_columns(spark, docs, name, stage):
    got = stage(spark, docs, "")
    assert got.columns == docs.columns
    rows = got.collect()
    assert rows and all(r[c] == f"{c} {r.doc_id}" for r in rows for c in CLASHING)
    ids = [r.doc_id for r in rows]
    if name == "quality classifier":
        assert not {101, 102} & set(ids)
    if name == "line dedup":
        assert len(rows) == docs.count() and not any("shared line" in r.text for r in rows if r.doc_id in range(60))
        assert all(r.n_chars == len(r.text) for r in rows)
    if name == "near-copy dedup":
        assert sorted(i for i in ids if i is not None and i < 100) == list(range(60)) and 100 not in ids


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_take_an_empty_table(spark, docs, name, stage):
    assert stage(spark, docs.where("false"), "").collect() == []
