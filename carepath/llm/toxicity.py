"""Toxicity scores that see through disguised spelling.

A disguised word is a noisy observation of a plain one: letters become digits
or signs (``1d10t``), are repeated (``looooser``) or spaced out (``s c u m``).
Each such string spans a lattice of the letters it may stand for, and a
Viterbi search under a character language model of the whole corpus picks the
plain word. The restored words are then scored with the others, by a lexicon
of word beginnings learned from labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.llm.storage import saved

#: Letters that digits and signs stand for.
DISGUISES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
             "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c"}
_SIGN = "".join(map(re.escape, DISGUISES))
#: A sign, or a letter three times in a row.
_DISGUISED = re.compile(rf"[{_SIGN}]|([a-z])\1\1")
_STRETCH = re.compile(rf"[a-z{_SIGN}]*")
_GAP = r"[\s._*-]++"
_SPACED = re.compile(rf"(?<![^\s(\"'])[a-z{_SIGN}](?:{_GAP}[a-z{_SIGN}](?![^\s._*,;:?!)\"'-])){{2,}}")
_LETTER = re.compile("[a-z]")
_MARKS = "@$!|+("  # signs that may also stand beside a word

STEMS = (4, 5, 6, 7)
FIT_DOCUMENTS = 20_000
PRIOR_DOCUMENTS = 8  # documents of average toxicity that each stem starts with
SHARED, LEAST_SHARED = 0.05, 8  # share and number of toxic documents that make a stem telling by itself
LEAST_EXPLAINED = 3  # toxic documents that a stem must add to those already explained
LETTERS = 28  # a to z, any other letter, and everything else as a word's border
_CODE = np.zeros(256, np.int64)
_CODE[128:] = 27
_CODE[97:123] = np.arange(1, 27)
_CODE[65:91] = np.arange(1, 27)


class LanguageModel:
    """Log-probabilities of a letter after the two before it."""

    def __init__(self, counts: np.ndarray):
        counts = counts.reshape(LETTERS, LETTERS, LETTERS) + 0.0
        pairs = counts.sum(axis=0) + 0.5
        backed = pairs / pairs.sum(axis=1, keepdims=True)
        self.log = np.log((counts + 5 * backed) / (counts.sum(axis=2, keepdims=True) + 5)).tolist()

    def restore(self, observed: str) -> set[str]:
        """The likeliest plain words behind a disguised one: with what is
        observed several times in a row standing for one letter, once or twice,
        and with each sign and each of two equal letters standing for its own."""
        return {self._likeliest(re.finditer(runs, observed)) for runs in (r"(.)\1*", r"([a-z])\1{2,}|.")}

    def _likeliest(self, runs: Iterator[re.Match]) -> str:
        best = {(0, 0): (0.0, "")}
        for match in runs:
            options = DISGUISES.get(match[0][0], match[0][0])
            times = (1,) if len(match[0]) == 1 else (1, 2)
            step: dict = {}
            for (a, b), (score, word) in best.items():
                for letter in options:
                    c, s, x, y = ord(letter) - 96 if "a" <= letter <= "z" else 27, score, a, b
                    for n in range(1, times[-1] + 1):
                        s += self.log[x][y][c]
                        x, y = y, c
                        if (x, y) not in step or step[x, y][0] < s:
                            step[x, y] = (s, word + letter * n)
            best = step
        return max((s + self.log[a][b][0], word) for (a, b), (s, word) in best.items())[1]


def _trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(LETTERS**3, np.int64)
    for batch in batches:
        for text in batch["text"]:
            codes = _CODE[np.frombuffer((text.as_py() or "").encode("utf-8", "surrogatepass"), np.uint8)]
            codes = np.concatenate([[0, 0], codes[(codes > 0) | (np.diff(codes, prepend=0) != 0)], [0]])
            grams = (codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:]
            total += np.bincount(grams, minlength=LETTERS**3)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])


def language_model(docs: DataFrame) -> LanguageModel:
    """Counted over all texts; the table has a fixed size."""
    grams = docs.select("text").mapInArrow(_trigrams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = np.zeros(LETTERS**3)
    for row in grams.collect():
        counts[row["gram"]] = row["n"]
    return LanguageModel(counts)


def lexicon(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS, seed: int = 7) -> dict[str, float]:
    """Word beginnings, and whole words marked by a trailing blank, whose
    documents are mostly toxic, with the share that is.

    ``labels`` has rows (doc_id, toxic). About ``fit_documents`` labelled
    documents are used; rows with a null label are left out.
    """
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, fit_documents / max(1, labels.count()))
    sample = labels.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    stems = F.flatten(F.transform(F.array_distinct(words), lambda w: F.array(
        F.concat(w, F.lit(" ")), *[F.when(F.length(w) >= n, F.substr(w, F.lit(1), F.lit(n))) for n in STEMS])))
    # The sample is bounded by fit_documents, so it may be broadcast.
    told = saved(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "toxicity")
    average = told.agg(F.avg("toxic")).first()[0] or 0.0
    found = told.select("doc_id", "toxic", F.explode(F.array_distinct(stems)).alias("stem")).where("stem is not null")
    counted = found.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    rate = (F.col("toxic") + PRIOR_DOCUMENTS * average) / (F.col("n") + PRIOR_DOCUMENTS)
    telling = saved(counted.select("stem", rate.alias("rate")).where("rate > 0.5"), "toxicity")
    held = found.where("toxic = 1").join(telling, "stem").select("doc_id", "stem", "rate").toPandas()
    return explaining(held)


def explaining(held: pd.DataFrame) -> dict[str, float]:
    """The stems that tell toxic documents: those that many of them share, and
    those that explain the most of what is left, one after the other. Rare
    words that merely stand in toxic documents, or in copies of one, explain
    nothing more and drop out.

    ``held`` has rows (doc_id, stem, rate). Ties go to the shorter stem.
    """
    docs = held["doc_id"].nunique()
    shared = held.groupby("stem").agg(n=("doc_id", "nunique"), rate=("rate", "first"))
    shared = shared[shared["n"] >= max(LEAST_SHARED, SHARED * docs)]
    chosen = shared["rate"].to_dict()
    held = held[~held["doc_id"].isin(held.loc[held["stem"].isin(shared.index), "doc_id"])]
    while len(held):
        stems = held.groupby("stem").agg(n=("doc_id", "nunique"), rate=("rate", "first")).reset_index()
        stems["gain"], stems["length"] = stems["n"] * (stems["rate"] - 0.5), stems["stem"].str.len()
        best = stems[stems["n"] >= LEAST_EXPLAINED].sort_values(
            ["gain", "length", "stem"], ascending=[False, True, True]).head(1)
        if best.empty:
            break
        stem = best["stem"].iloc[0]
        chosen[stem] = best["rate"].iloc[0]
        held = held[~held["doc_id"].isin(held.loc[held["stem"] == stem, "doc_id"])]
    # A longer stem says nothing new beside its own beginning.
    return {stem: float(rate) for stem, rate in chosen.items()
            if not any(chosen.get(stem[:n], 0) >= rate for n in range(min(STEMS), len(stem)))}


def _joined(spaced: str) -> Iterator[str]:
    """Words that spaced letters may spell. Wider gaps may part words or not,
    so for each width, letters that are no further apart make a word."""
    gaps = [len(gap) for gap in re.findall(_GAP, spaced)]
    letters = re.sub(_GAP, "", spaced)
    for width in set(gaps):
        cuts = [0, *(i for i, gap in enumerate(gaps, 1) if gap > width), len(letters)]
        for start, end in zip(cuts, cuts[1:]):
            # A stray letter may stand before.
            yield from (letters[i:end] for i in range(start, start + max(1, min(3, end - start - 3))))


class Scorer:
    def __init__(self, model: LanguageModel, rates: dict[str, float]):
        self.rates = rates
        self.restore = lru_cache(maxsize=100_000)(model.restore)

    def restored(self, text: str) -> list[str]:
        """Plain forms of the disguised words of a lower-cased text."""
        found, end = set(), 0
        for m in _DISGUISED.finditer(text):
            if m.start() < end:
                continue
            start = m.start()
            while start > end and "a" <= text[start - 1] <= "z":
                start -= 1
            end = _STRETCH.match(text, start).end()
            found.add(text[start:end])
        for m in _SPACED.finditer(text):
            found.update(_joined(m[0]))
        found |= {x.lstrip(_MARKS) for x in found}
        found |= {x.rstrip(_MARKS) for x in found}
        return [word for x in found if _LETTER.search(x) for word in self.restore(x)]

    def _says(self, text: str, stem: str) -> bool:
        """Whether a word of the text starts with the stem, or is it if the stem ends in a blank."""
        word = stem.rstrip()
        at = text.find(word)
        while at >= 0:
            end = at + len(word)
            if not text[at - 1:at].isalpha() and (word == stem or not text[end:end + 1].isalpha()):
                return True
            at = text.find(word, end)
        return False

    def score(self, text: str | None) -> float:
        """1 minus the chance that none of the telling words is meant."""
        text = (text or "").lower()
        text = "\n".join([text, *self.restored(text)])
        innocent = 0.99
        for stem, rate in self.rates.items():
            if self._says(text, stem):
                innocent *= 1 - rate
        return 1 - innocent


def scores(docs: DataFrame, labels: DataFrame, keep: list[str], **options) -> DataFrame:
    """The columns ``keep`` and ``toxicity``, from 0 to 1, for every document.

    Only the text counts. Null, empty and blank texts score 0.01, as does any
    text without a telling word.
    """
    model, rates = language_model(docs), lexicon(docs, labels, **options)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model, rates)
        for batch in batches:
            found = [scorer.score(t.as_py()) for t in batch["_text"]]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(found, pa.float64())],
                                             [*keep, "toxicity"])

    schema = docs.select(*keep, F.lit(0.0).alias("toxicity")).schema
    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(run, schema)
