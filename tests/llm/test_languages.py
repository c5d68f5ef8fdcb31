"""Language labels: mixed texts, scripts, held-out accuracy and the best path."""

import random
from itertools import product

import numpy as np
import pytest

from carepath.llm import languages

#: Made up: syllables of four invented languages, two of them in another script.
SYLLABLES = {"aa": "tha ing ere and ion her ent".split(), "bb": "sch ung ich ein der keit ver".split(),
             "cc": "при вет мир нов ста".split(), "dd": "ћир љуб џак њег ђур".split()}


def text(language, n, rng):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    rows = [(language, text(language, rng.randint(3, 200), rng)) for language in SYLLABLES for _ in range(60)]
    rows += [(None, "not labelled"), ("aa", None), ("bb", "")]
    return languages.fit(spark.createDataFrame(rows, "lang string, text string").repartition(3))


def test_spans_of_mixed_text(spark, model):
    rng = random.Random(5)
    parts = [text("aa", 30, rng), text("bb", 20, rng), text("cc", 10, rng)]
    mixed = "12 " + " - ".join(parts) + " ..."
    rows = [(1, mixed), (2, None), (3, ""), (4, " 12 +"), (5, text("bb", 30_000, rng)), (6, "😀 " + parts[0]), (6, "😀 " + parts[0]),
            (7, "ελληνικά"), (None, parts[1])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, Language string")
    found = languages.labelled(docs, model, keep=["doc_id", "Language"])
    assert found.columns == ["doc_id", *languages.NEW]
    found = found.collect()
    assert len(found) == len(rows)
    by = {r.doc_id: r for r in found}
    assert [(mixed[s.start:s.end], s.language) for s in by[1].language_spans] == list(zip(parts, ["aa", "bb", "cc"]))
    assert all((by[i].language, by[i].language_score, by[i].language_spans) == ("und", 0, []) for i in (2, 3, 4))
    assert by[5].language == by[None].language == "bb" and by[5].language_score > 0.99
    assert by[6].language_spans[0].start == 2
    assert by[7].language in SYLLABLES  # a script that no language uses leaves all of them


def test_held_out_texts(spark, model):
    rng = random.Random(8)
    rows = [(language, text(language, rng.randint(4, 40), rng)) for language in SYLLABLES for _ in range(50)]
    found = languages.labelled(spark.createDataFrame(rows, "lang string, text string"), model, keep=["lang"]).collect()
    assert sum(r.lang == r.language for r in found) >= 198


def test_nothing_learned(spark):
    empty = languages.fit(spark.createDataFrame([], "lang string, text string"))
    docs = spark.createDataFrame([("some text",)], "text string")
    assert [r.language for r in languages.labelled(docs, empty, keep=[]).collect()] == ["und"]
    assert languages.labelled(docs.where("false"), empty, keep=["text"]).collect() == []


def test_best_path_equals_all_paths_tried():
    rng = np.random.default_rng(1)
    sizes = [0, 1, 5, 7, 0, 6, 7]
    of_text = np.cumsum([0, *sizes])
    scores = rng.normal(0, 3, (sum(sizes), 3))
    scores[4, 0] = -np.inf
    prior, switch = np.log([0.5, 0.3, 0.2]), 2.5
    path = languages._best_path(scores, of_text, prior, switch)

    def value(own, p):
        return prior[p[0]] + sum(own[i, k] for i, k in enumerate(p)) - switch * sum(a != b for a, b in zip(p, p[1:]))

    for a, b in zip(of_text, of_text[1:]):
        if b > a:
            own = scores[a:b]
            best = max(value(own, p) for p in product(range(3), repeat=b - a))
            assert value(own, path[a:b]) == pytest.approx(best)
