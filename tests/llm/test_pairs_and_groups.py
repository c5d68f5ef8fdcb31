"""Near copies, shared lines, components and neighbours against brute force on made-up rows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carepath.llm import lines, near_copies, neighbours
from carepath.llm.components import components

WORDS = [f"w{i}" for i in range(400)]


def _groups(edges, nodes):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_a_chain_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    real = [(a, b) for a, b in edges if a is not None and a != b]
    assert got == _groups(real, {x for e in real for x in e})
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def _copies():
    """Texts with copies that differ in a few words, exact copies and odd rows."""
    rng = random.Random(3)
    docs = []
    for _ in range(12):
        base = rng.choices(WORDS, k=60)
        for _ in range(8):
            text = list(base)
            for _ in range(rng.randrange(5)):
                text[rng.randrange(60)] = rng.choice(WORDS)
            docs.append(" ".join(text))
    docs += [docs[0]] * 5 + [None, "", " \t\n", "", "Two words", "two\nWORDS", "É x y", "é x y"]
    rng.shuffle(docs)
    return list(enumerate(docs))


@pytest.mark.parametrize("width,percent,at_once", [(3, 85, 1000), (5, 80, 1000), (3, 85, 4)])
def test_near_copies_are_those_of_all_pairs(spark, monkeypatch, width, percent, at_once):
    monkeypatch.setattr(near_copies, "AT_ONCE", at_once)
    docs = _copies()
    sets = {}
    for i, text in docs:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    groups = _groups(linked, sets)
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, digest string")
    got = near_copies.near_copies(table, width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), groups[i], groups[i] == i) for i in sets}
    assert len(got) == len(docs)


@pytest.mark.parametrize("other", ["", " more"])
def test_rows_delivered_twice_keep_their_near_copies(spark, other):
    rng = random.Random(4)
    docs = []
    for i in range(0, 24, 2):
        text = " ".join(rng.choices(WORDS, k=80))
        docs += [(i, text), (i + 1, f"{text} end")]
    table = spark.createDataFrame(docs + [(i, text + other) for i, text in docs], "doc_id long, text string")
    got = near_copies.near_copies(table).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == sorted((i, i - i % 2) for i, _ in docs * 2)


def test_near_copies_of_no_rows_and_of_a_null_id(spark):
    schema = "doc_id long, text string"
    assert near_copies.near_copies(spark.createDataFrame([], schema)).count() == 0
    rows = near_copies.near_copies(spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [(0, 0, True), (1, 1, True), (1, 1, True)]


def test_one_row_of_each_group_stays(spark):
    a, b, c = (" ".join(WORDS[i:i + 60]) for i in (0, 100, 200))
    docs = [(5, a), (5, a), (2, f"{a} end"), (3, b), (3, b), (None, b), (None, c), (None, c), (7, ""), (7, ""), (8, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = corpus_pipeline.one_of_each_group(spark, table, "")
    assert Counter(map(tuple, got.collect())) == Counter([(2, f"{a} end"), (3, b), (None, c), (7, ""), (8, "")])


def test_lines_found_in_enough_documents_go_everywhere(spark):
    rng = random.Random(5)
    pool = ["Common", " common\t", "ÉCOLE", "école", "", "  ", "rare\r"] + [f"line {i}" for i in range(40)]
    docs = [(i, "\n".join(rng.choices(pool, k=rng.randrange(1, 12)))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "Common\n" * 50), (62, "Common\n" * 50)]
    key = lambda line: line.strip(lines.BLANKS).encode().lower()
    found = Counter(k for _, t in dict(docs).items() for k in {key(x) for x in (t or "").split("\n")} if k)
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, line int")
    got = lines.without_common_lines(table, min_docs=10).collect()
    assert len(got) == len(docs)
    for r in got:
        before = (dict(docs)[r.doc_id] or "").split("\n")
        kept = [x for x in before if found[key(x)] < 10]
        assert (r.text, r._n_lines, r._n_dropped, r.line) == ("\n".join(kept), len(before), len(before) - len(kept), 1)
    assert lines.without_common_lines(table.limit(0)).count() == 0


@pytest.mark.parametrize("at_once", [20_000, 7])
def test_neighbours_are_those_of_all_pairs(spark, monkeypatch, at_once):
    monkeypatch.setattr(neighbours, "VECTORS_AT_ONCE", at_once)
    rng = random.Random(2)
    vectors = {i: [float(rng.randrange(-9, 10)) for _ in range(6)] for i in range(80)}
    vectors |= {i: vectors[3] for i in range(80, 110)}  # many equal vectors: ties
    table = spark.createDataFrame(list(vectors.items()), "id long, vector array<double>")
    got = [tuple(r) for r in neighbours.nearest(table, table.where("id % 10 = 0"), k=5).collect()]
    want = []
    for q in range(0, 110, 10):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        want += [(q, n, i, int(-s)) for n, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(got) == want


def test_neighbours_of_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [2.0, 1.0]), (3, None), (4, [float("nan")]), (5, [None])],
                                  "id long, vector array<double>")
    good = table.where(neighbours.usable(F.col("vector")))
    assert sorted(map(tuple, neighbours.nearest(good, good).collect())) == [(1, 1, 2, 2), (2, 1, 1, 2)]
    assert neighbours.nearest(good.limit(0), good.limit(0)).count() == 0
