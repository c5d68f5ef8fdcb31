"""Document quality from heuristics that label each other.

Several rough heuristics vote good, bad or nothing on every document.
Expectation-maximisation over the counts of all vote patterns estimates how
often each of them is right, and with that how likely each pattern is good.
These soft labels train a linear scorer on hashed patterns of characters and
repeats, which also judges documents that the heuristics leave open.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.llm.storage import saved

FEATURES = 1024
FIT_DOCUMENTS = 10_000
BLANK, BREAK, LOWER, UPPER, DIGIT, MARK, SYMBOL = range(7)
_KIND = np.full(256, SYMBOL, np.int64)
_KIND[128:] = LOWER  # letters outside ASCII, for the most part
for _kind, _chars in ((BLANK, b" \t\x0b\x0c\r"), (BREAK, b"\n"), (LOWER, b"abcdefghijklmnopqrstuvwxyz"),
                      (UPPER, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), (DIGIT, b"0123456789"), (MARK, b".,;:?'\"()-")):
    _KIND[list(_chars)] = _kind

#: Heuristics by name: a share of the text, up to which it looks good, and from which it looks bad.
HEURISTICS = {
    "symbols per word": (0.1, 0.4),
    "words that are only symbols": (0.02, 0.2),
    "capitals among letters": (0.2, 0.6),
    "words that repeat the one before": (0.03, 0.2),
    "characters that are not letters": (0.15, 0.4),
    "words seen before in the text": (0.8, 0.9),
}


class Profile:
    """What the heuristics and the scorer look at in one text."""

    def __init__(self, text: str | None):
        raw = (text or "").encode("utf-8", "surrogatepass")
        self.words = raw.split()
        self.kinds = _KIND[np.frombuffer(raw, np.uint8)]
        self.repeats = sum(map(eq, self.words, self.words[1:]))

    def votes(self) -> str:
        """One character per heuristic: g(ood), b(ad) or - for neither. A text without words is bad by all."""
        if not self.words:
            return "b" * len(HEURISTICS)
        n, count = len(self.words), np.bincount(self.kinds, minlength=7)
        letters = max(1, count[LOWER] + count[UPPER])
        solid = count.sum() - count[BLANK] - count[BREAK]
        shares = (count[SYMBOL] / n, sum(len(w) == 1 and _KIND[w[0]] == SYMBOL for w in self.words) / n,
                  count[UPPER] / letters, self.repeats / n, 1 - letters / solid, 1 - len(set(self.words)) / n)
        return "".join("g" if s <= good else "b" if s >= bad else "-"
                       for s, (good, bad) in zip(shares, HEURISTICS.values()))

    def features(self) -> np.ndarray:
        """Shares of hashed sequences of four kinds of characters, runs counted once, and of repeated words."""
        out = np.zeros(FEATURES, np.float32)
        if self.words:
            kinds = self.kinds
            runs = kinds[np.flatnonzero(np.diff(kinds, prepend=-1))]
            runs = np.concatenate([[BREAK] * 3, runs])
            grams = ((runs[:-3] * 7 + runs[1:-2]) * 7 + runs[2:-1]) * 7 + runs[3:]
            out[:-1] = np.bincount(grams * 2654435761 % (FEATURES - 1), minlength=FEATURES - 1) / len(grams)
            out[-1] = self.repeats / len(self.words)
        return out


def posteriors(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """How likely each vote pattern is good, by expectation-maximisation.

    Each heuristic knows one kind of bad text, so it starts from taking those
    without a bad vote as good. For both classes it then estimates how often
    each heuristic votes good, bad or nothing.
    """
    names = list(patterns)
    counts = np.array([patterns[p] for p in names], float)
    votes = np.array([[[v == x for x in "gb-"] for v in p] for p in names], float)
    good = np.where(votes[:, :, 1].any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        weights = np.stack([good, 1 - good]) * counts
        rates = np.einsum("cp,phv->chv", weights, votes) + 0.1
        rates /= rates.sum(axis=2, keepdims=True)
        prior = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
        likely = np.log(prior)[:, None] + np.einsum("phv,chv->cp", votes, np.log(rates))
        good = 1 / (1 + np.exp(np.clip(likely[1] - likely[0], -500, 500)))
    return dict(zip(names, good.tolist()))


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = pd.Series([Profile(t.as_py()).votes() for t in batch["text"]], dtype=object).value_counts()
        yield pa.RecordBatch.from_arrays([pa.array(counts.index, pa.string()), pa.array(counts.values, pa.int64())],
                                         ["votes", "n"])


def _profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        seen = [Profile(t) for t in rows["text"]]
        yield pd.DataFrame({"votes": [p.votes() for p in seen], "features": [p.features() for p in seen]})


def fit(docs: DataFrame, fit_documents: int = FIT_DOCUMENTS, seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights and intercept of the scorer. Vote patterns are counted over all
    of ``docs``; the scorer is fitted on about ``fit_documents`` of them."""
    docs = docs.select("doc_id", "text")
    patterns = docs.select("text").mapInArrow(_votes, "votes string, n long").groupBy("votes").agg(F.sum("n").alias("n"))
    patterns = {r["votes"]: r["n"] for r in patterns.collect()}  # at most three to the number of heuristics
    total = sum(patterns.values())
    if not total:
        return np.zeros(FEATURES), 0.0
    good = posteriors(patterns)
    share = min(1.0, fit_documents / total)
    sample = docs.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    sample = saved(sample.select("text").mapInPandas(_profiles, "votes string, features array<float>"), "quality")
    labels = docs.sparkSession.createDataFrame(list(good.items()), "votes string, good double")
    rows = sample.join(F.broadcast(labels), "votes").select(
        array_to_vector("features").alias("features"), (F.col("good") >= 0.5).cast("double").alias("label"),
        F.abs(2 * F.col("good") - 1).alias("weight")).where("weight > 0")
    if rows.select("label").distinct().count() < 2:
        return np.zeros(FEATURES), 4.0 if max(good.values()) >= 0.5 else -4.0
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=100).fit(rows)
    return model.coefficients.toArray(), model.intercept


def scores(docs: DataFrame, keep: list[str], **options) -> DataFrame:
    """The columns ``keep`` and ``quality_score``, from 0 to 1, for every document.

    A text without words (null, empty or blank) has score 0. If all
    heuristics agree on one class for the whole table, every text with words
    gets the same score.
    """
    weights, intercept = fit(docs, **options)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["_text"]:
                profile = Profile(text.as_py())
                linear = float(profile.features() @ weights) + intercept
                found.append(float(1 / (1 + np.exp(-np.clip(linear, -500, 500)))) if profile.words else 0.0)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(found, pa.float64())],
                                             [*keep, "quality_score"])

    schema = docs.select(*keep, F.lit(0.0).alias("quality_score")).schema
    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(run, schema)
