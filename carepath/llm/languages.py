"""The language of texts, and of the parts of texts that mix languages.

For each language, the corpus gives the share of every three letters in a row.
A word scores by how much likelier its letters are in a language than in the
others; its script leaves only the languages that use this script. The best
path through the words then labels them, where each change of language costs
``SWITCH``: a foreign word alone does not start a new span, a foreign sentence
does.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 16
SWITCH = 15.0
CHARS_AT_ONCE = 1 << 21

#: Code point ranges of scripts; letters outside them make up one more.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
}
_SCRIPTS_AT, _DOCUMENTS_AT = BUCKETS, BUCKETS + len(SCRIPTS) + 1
_CELLS = _DOCUMENTS_AT + 1

NEW = {"language": "string", "language_score": "double",
       "language_spans": "array<struct<start: int, end: int, language: string>>"}


class Model(NamedTuple):
    """What is known of each language: ``letters[l, bucket]`` for three letters
    in a row, the scripts it uses, and how common it is."""
    names: list[str]
    letters: np.ndarray
    scripts: np.ndarray
    prior: np.ndarray


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point its small letter, or 0 if it is no letter, and its script."""
    small, script = np.zeros(0x110000, np.uint32), np.full(0x110000, len(SCRIPTS), np.uint8)
    for c in map(chr, range(0x110000)):
        if c.isalpha():
            small[ord(c)] = ord(c.lower()[0])
    for i, ranges in enumerate(SCRIPTS.values()):
        for first, last in ranges:
            script[first:last + 1] = i
    return small, script


class Words:
    """The words (runs of letters) of several texts, with the buckets of their letters."""

    def __init__(self, texts: list[str]):
        small, script = _letters()
        raw = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
        code = small[raw]
        is_letter = code > 0
        at = np.flatnonzero(is_letter)
        self.buckets = ((code[at - 1] * np.uint32(0x9E3779B1) + code[at]) * np.uint32(0x85EBCA77) + code[at + 1]) \
            * np.uint32(0xC2B2AE3D) >> np.uint32(16)
        edges = np.flatnonzero(np.diff(is_letter)) + 1
        start, self.end = edges[::2], edges[1::2]
        self.length = self.end - start
        self.first = np.concatenate([[0], np.cumsum(self.length)[:-1]]).astype(np.int64)  # among the letters
        self.script = script[raw[start]]
        text_at = 1 + np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.text = np.searchsorted(text_at, start, "right") - 1
        self.start = start - text_at[self.text]
        self.end = self.end - text_at[self.text]
        self.of_text = np.searchsorted(self.text, np.arange(len(texts) + 1))  # each text's first word


def _groups(texts: list[str]) -> Iterator[np.ndarray]:
    """Indices of ``texts`` by length, in groups of about ``CHARS_AT_ONCE`` characters."""
    order = np.argsort([len(t) for t in texts], kind="stable")
    sizes = np.cumsum([len(texts[i]) for i in order])
    return iter(np.split(order, np.flatnonzero(np.diff(sizes // CHARS_AT_ONCE)) + 1)) if len(order) else iter(())


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        rows = pd.DataFrame({"language": batch["language"].to_pylist(), "text": batch["text"].to_pylist()})
        for language, own in rows.groupby("language"):
            total = counts.setdefault(language, np.zeros(_CELLS, np.int64))
            texts = own["text"].tolist()
            total[_DOCUMENTS_AT] += len(texts)
            for group in _groups(texts):
                words = Words([texts[i] for i in group])
                total[:BUCKETS] += np.bincount(words.buckets, minlength=BUCKETS)
                total[_SCRIPTS_AT:_DOCUMENTS_AT] += np.bincount(words.script, words.length, len(SCRIPTS) + 1).astype(np.int64)
    for language, total in counts.items():
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(cells), pa.string()), pa.array(cells, pa.int32()),
                                          pa.array(total[cells], pa.int64())], ["language", "cell", "n"])


def fit(docs: DataFrame, language: str = "lang") -> Model:
    """Learn from all rows of ``docs`` that have a text and a ``language``.

    What comes to the driver is a table of at most ``BUCKETS`` counts for each
    language, whatever the size of the corpus.
    """
    rows = docs.select(F.col(language).cast("string").alias("language"), "text").dropna()
    counts = rows.mapInArrow(_counts, "language string, cell int, n long").groupBy("language", "cell").agg(F.sum("n").alias("n"))
    counts = counts.toArrow().to_pandas()
    names = sorted(set(counts["language"]))
    table = np.zeros((len(names), _CELLS))
    table[np.searchsorted(names, counts["language"]) if names else [], counts["cell"]] = counts["n"]
    letters, used = table[:, :BUCKETS], table[:, _SCRIPTS_AT:_DOCUMENTS_AT]
    total = np.maximum(letters.sum(axis=1, keepdims=True), 1)
    usual = (letters / total).mean(axis=0) + 1e-9 if names else np.ones(BUCKETS)
    likelier = np.log((letters + 1000 * usual) / (total + 1000) / usual)
    likelier[:, letters.sum(axis=0) == 0] = 0
    return Model(names, np.clip(likelier, -6, 6).astype(np.float32), used >= 0.01 * np.maximum(used.sum(axis=1, keepdims=True), 1),
                 np.log(table[:, _DOCUMENTS_AT] / max(1, table[:, _DOCUMENTS_AT].sum())))


def _word_scores(words: Words, model: Model) -> np.ndarray:
    """A score for each word and language; -inf for languages that don't use the word's script, unless none does."""
    scores = np.stack([np.add.reduceat(own[words.buckets], words.first) for own in model.letters], axis=1)
    candidates = model.scripts.T[words.script]
    return np.where(candidates | ~candidates.any(axis=1, keepdims=True), scores, -np.inf)


def _best_path(scores: np.ndarray, of_text: np.ndarray, prior: np.ndarray, switch: float) -> np.ndarray:
    """The language of each word on the best path through each text, all texts side by side."""
    n_words = np.diff(of_text)
    order = np.argsort(-n_words, kind="stable")
    first, n_words = of_text[:-1][order], n_words[order]
    active = np.searchsorted(-n_words, -np.arange(n_words[0]), "left")  # texts with more than i words
    best_before, stays = np.zeros(len(scores), np.int32), np.ones(scores.shape, bool)
    total = scores[first[:active[0]]] + prior
    for i, n in enumerate(active[1:], 1):
        at, total_before = first[:n] + i, total[:n]
        best_before[at] = best = total_before.argmax(axis=1)
        changed = total_before[np.arange(n), best] - switch
        stays[at] = total_before >= changed[:, None]
        total[:n] = np.maximum(total_before, changed[:, None]) + scores[at]
    path = np.zeros(len(scores), np.int32)
    now = total.argmax(axis=1)  # total has each text's last word by now
    for i in range(len(active) - 1, -1, -1):
        n = active[i]
        at = first[:n] + i
        path[at] = now[:n]
        now[:n] = np.where(stays[at, now[:n]], now[:n], best_before[at])
    return path


def _label(texts: list[str], model: Model, switch: float) -> pd.DataFrame:
    """Language, score and spans of each text."""
    out = pd.DataFrame({"language": UNKNOWN, "language_score": 0.0, "language_spans": [[]] * len(texts)})
    words = Words(texts)
    if not len(words.text) or not model.names:
        return out
    scores = _word_scores(words, model)
    path = _best_path(scores, words.of_text, model.prior, switch)
    share = np.zeros((len(texts), len(model.names)))
    np.add.at(share, (words.text, path), words.length)
    some = share.any(axis=1)
    share[some] /= share[some].sum(axis=1, keepdims=True)
    winner = share.argmax(axis=1)
    own = path == winner[words.text]
    evidence = np.tile(model.prior, (len(texts), 1))
    np.add.at(evidence, words.text[own], scores[own])
    with np.errstate(over="ignore"):
        sure = 1 / np.exp(evidence - evidence[np.arange(len(texts)), winner][:, None]).sum(axis=1)
    names = np.array(model.names, dtype=object)
    out.loc[some, "language"] = names[winner[some]]
    out.loc[some, "language_score"] = (sure * share.max(axis=1))[some]
    starts = np.flatnonzero(np.diff(words.text, prepend=-1) | np.diff(path, prepend=-1))
    ends = np.append(starts[1:], len(path)) - 1
    spans: list[list[dict]] = [[] for _ in texts]
    for text, start, end, language in zip(words.text[starts].tolist(), words.start[starts].tolist(), words.end[ends].tolist(),
                                          path[starts].tolist()):
        spans[text].append({"start": start, "end": end, "language": model.names[language]})
    out["language_spans"] = spans
    return out


def labelled(docs: DataFrame, model: Model, keep: list[str], switch: float = SWITCH) -> DataFrame:
    """The columns ``keep`` and, for every document, its ``language``,
    ``language_score`` and ``language_spans``.

    A span runs from its first to its last word, in code points. The language
    of a document is the one with most letters; its score, from 0 to 1, is the
    share of these letters times the certainty that they are not in another
    language. A null text, and one without letters, has the language ``und``,
    score 0 and no span. So has every text if the model has learned nothing.
    A kept column named like a new one gives way to it.
    """
    keep = [c for c in keep if c.lower() not in NEW]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch["text of document"].to_pylist()]
            groups = list(_groups(texts))
            found = pd.concat([_label([texts[i] for i in g], model, switch) for g in groups]) if groups else _label([], model, switch)
            found = found.iloc[np.argsort(np.concatenate(groups))] if groups else found
            new = [pa.array(found[c], t) for c, t in zip(NEW, types)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), *new], [*keep, *NEW])

    types = [pa.string(), pa.float64(), pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "language": pa.string()}))]
    schema = docs.select(*keep, *[F.lit(None).cast(t).alias(c) for c, t in NEW.items()]).schema
    return docs.select(*keep, F.col("text").alias("text of document")).mapInArrow(run, schema)
