"""The Merkle manifest against a plain Python version."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from carepath.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grown(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def path(levels, i):
    out = []
    for nodes in levels[:-1]:
        run = i // 8 * 8
        out.append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 8])))
        i //= 8
    return out


def expected(rows):
    groups = defaultdict(list)
    for tree, key, text in rows:
        groups[tree].append(((key is not None, key), row_digest(key, text)))
    names = sorted(groups, key=lambda t: (t is not None, (t or "").encode()))
    trees = [grown([digest for _, digest in sorted(groups[name])]) for name in names]
    upper = grown([levels[-1][0] for levels in trees])
    return sorted((leaf, levels[-1][0], upper[-1][0], path(levels, i) + path(upper, k))
                  for k, levels in enumerate(trees) for i, leaf in enumerate(levels[0]))


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 1}, {"en": 600, "": 8, None: 65, "é": 64, "fr": 2}])
def test_proofs_equal_plain_python(spark, sizes):
    rows = [(tree, i // 2 if i < 6 else i, f"text {i}") for tree, n in sizes.items() for i in range(n)]
    rows = [(t, None if k == 20 else k, None if k == 21 else text) for t, k, text in rows] + rows[:1]  # one comes twice
    table = spark.createDataFrame(rows, "tree string, root long, text string").repartition(5)
    got = manifest.proofs(table, F.col("tree"), [F.col("root")], manifest.row_digest("root", "text"), keep=["text", "root"])
    assert got.columns == ["text", "leaf", "subroot", "root", "path"]
    checked = got.withColumns({"proof": manifest.proof_digest(F.col("path")), "up": manifest.folded(F.col("leaf"), F.col("path")),
                               "other": manifest.folded(F.sha2("leaf", 256), F.col("path"))}).collect()
    assert sorted((r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in checked) == expected(rows)
    assert all(r.up == r.root != r.other for r in checked)
    assert all(r.proof == sha(*(left + right for left, right in r.path)) for r in checked)


def test_no_rows(spark):
    table = spark.createDataFrame([], "tree string, id long")
    assert manifest.proofs(table, F.col("tree"), [F.col("id")], manifest.row_digest("id"), keep=["id"]).collect() == []
