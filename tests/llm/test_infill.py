"""Fill-in-the-middle examples against a plain Python version."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from carepath.llm import infill


def expected(key, text, seed=1):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in infill.MARKERS) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


#: Made up: each is hard for one of the three kinds of containers, or for the markers.
TEXTS = [None, "", " ", "a", "Été 2019, naïve café 😀😀 x", "cut <S> here", "almost <S a marker> <P", "a" * 30_000,
         "1" * 20_000, "ab " * 9_000, ("x" * 500 + " ") * 60, "line\nline\r\n\ttab\x00end", "0101 10 1 0", "a1b2" * 5000,
         "word " * 3 + "😀" * 9000 + "z" * 9000]


def test_examples_equal_plain_python(spark):
    rows = [(key, text, "kept", "clash") for key, text in enumerate(TEXTS * 12)] + [(None, "no key here", None, None), (3, "a", "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bounds string, Output string")
    got = infill.examples(docs.repartition(7), keep=["doc_id", "bounds", "Output"])
    assert got.columns == ["doc_id", "bounds", *infill.COLUMNS]
    got = got.withColumn("restored", infill.restored(F.col("output"), F.col("form"))).collect()
    want = [(key, kept, *expected(key, text), text or "") for key, text, kept, _ in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert {r.form for r in got} == {"plain", "spm", "psm"}


def test_no_documents(spark):
    assert infill.examples(spark.createDataFrame([], "doc_id long, text string"), keep=["doc_id"]).collect() == []


@pytest.mark.parametrize("text, kind", [("a" * 9000, "array"), ("1" * 9000, "run"), ("ab " * 3000, "bitmap")])
def test_every_boundary_is_found_in_the_smallest_container(spark, text, kind):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    step = max(1, len(units) // 97)
    row = spark.createDataFrame([(text,)], "text string").select(infill.boundaries(F.col("text")).alias("b"))
    got = row.select("b.containers.kind", F.transform(
        F.sequence(F.lit(0), F.lit(len(units)), F.lit(step)), lambda k: infill.offset(F.col("b"), k)).alias("offsets")).first()
    assert got.kind[0] == kind
    assert got.offsets == [len("".join(units[:k])) for k in range(0, len(units) + 1, step)]
