"""Removal of lines that many documents share.

Lines travel as hashes, never as text. They are range-partitioned by hash and
document, so that even a line found in a third of all documents is spread over
many tasks, and sorted by document and position. Each task streams through its
range and counts the documents of a line at their first occurrences; for the
lines at the borders of ranges the counts of all ranges are put together. What
comes back is one compressed bitmap of kept lines for each document that loses
any.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from carepath.llm.storage import packed, saved, unpacked
from carepath.session import checkpointed

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What makes two lines equal: stripped of blanks at both ends, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def _document(docs: DataFrame) -> list[Column]:
    """Two hashes that stand for a document: rows equal in doc_id and text are one document."""
    return [F.xxhash64("doc_id", "text").alias("doc"), F.hash("doc_id", "text").alias("doc_check")]


class _Runs:
    """Stretches of equal lines in a sorted batch and the documents in each."""

    def __init__(self, rows: pd.DataFrame):
        line = rows[["line", "line_check"]].to_numpy()
        doc = rows[["doc", "doc_check"]].to_numpy()
        new_line = np.ones(len(rows), bool)
        new_line[1:] = (line[1:] != line[:-1]).any(axis=1)
        new_doc = new_line.copy()
        new_doc[1:] |= (doc[1:] != doc[:-1]).any(axis=1)
        self.starts = np.flatnonzero(new_line)
        self.lengths = np.diff(np.append(self.starts, len(rows)))
        self.docs = np.add.reduceat(new_doc.astype(np.int64), self.starts)
        self.keys = [tuple(k) for k in line[self.starts[[0, -1]]].tolist()]  # of the first and last run


def _border_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of the first and the last line of a range."""
    first = last = None  # [key, documents, last document]
    for rows in batches:
        if rows.empty:
            continue
        runs = _Runs(rows)
        ends = rows[["doc", "doc_check"]].to_numpy()
        carried = last if last and last[0] == runs.keys[0] else None
        seen = int(runs.docs[0]) + (carried[1] - (tuple(ends[0]) == carried[2]) if carried else 0)
        if first is None or first[0] == runs.keys[0]:
            first = [runs.keys[0], seen]
        last = [runs.keys[1], seen if len(runs.docs) == 1 else int(runs.docs[-1]), tuple(ends[-1])]
    if first:
        found = {first[0]: first[1], last[0]: last[1]}
        yield pd.DataFrame([(*k, n) for k, n in found.items()], columns=["line", "line_check", "docs"])


def _common_lines(min_docs: int, across: dict[tuple[int, int], int]):
    """Streams a sorted range and returns the places of lines found in ``min_docs`` documents."""
    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, common = None, None  # rows of a line that is not common so far; a line known to be common
        for rows in batches:
            rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
            held = None
            if rows.empty:
                continue
            runs = _Runs(rows)
            docs = runs.docs.copy()
            for at, key in ((0, runs.keys[0]), (-1, runs.keys[1])):
                docs[at] = max(docs[at], across.get(key, 0), min_docs if key == common else 0)
            if docs[-1] >= min_docs:
                common = runs.keys[1]
            else:
                held = rows.iloc[runs.starts[-1]:]
            drop = np.repeat(docs >= min_docs, runs.lengths)
            yield rows.loc[drop, ["doc", "doc_check", "position"]]
    return stream


@F.pandas_udf(BinaryType())
def _bitmap(dropped: pd.Series) -> pd.Series:
    def pack(places) -> bytes:
        keep = np.ones(-(-(max(places) + 1) // 8) * 8, bool)
        keep[places] = False
        return zlib.compress(np.packbits(keep).tobytes())
    return dropped.map(pack)


def keep_bitmaps(docs: DataFrame, min_docs: int = 10, min_length: int = 1) -> DataFrame:
    """Which lines to keep: rows (doc, doc_check, n_dropped, bitmap), a bit per
    line, packed and compressed. Lines past the end of a bitmap are kept, and
    so are all lines of a document without a row.

    A line goes if its key has at least ``min_length`` characters and at least
    ``min_docs`` documents hold it; it then goes everywhere, repeats within a
    document included.
    """
    lines = docs.select(*_document(docs), F.posexplode(F.split("text", "\n", -1)).alias("position", "text"))
    lines = lines.withColumn("key", line_key(F.col("text"))).where(F.length("key") >= max(1, min_length))
    order = ["line", "line_check", "doc", "doc_check"]
    # Written first: cutting the ranges reads the hashes twice, and the texts only once.
    hashed = saved(lines.select(F.xxhash64("key").alias("line"), F.hash("key").alias("line_check"),
                                "doc", "doc_check", "position"), "lines")
    ranges = checkpointed(hashed.repartitionByRange(*order).sortWithinPartitions(*order, "position"))
    borders = ranges.mapInPandas(_border_counts, "line long, line_check int, docs long")
    across = {(r["line"], r["line_check"]): r["n"]
              for r in borders.groupBy("line", "line_check").agg(F.sum("docs").alias("n")).collect()}
    common = ranges.mapInPandas(_common_lines(min_docs, across), "doc long, doc_check int, position int")
    dropped = common.groupBy("doc", "doc_check").agg(F.collect_set("position").alias("dropped"))
    return dropped.select("doc", "doc_check", F.size("dropped").alias("n_dropped"), _bitmap("dropped").alias("bitmap"))


@F.pandas_udf(StringType())
def _kept_lines(text: pd.Series, bitmap: pd.Series) -> pd.Series:
    def cut(t: str | None, b: bytes | None) -> str | None:
        if b is None or t is None:
            return None
        lines = t.split("\n")
        keep = np.unpackbits(np.frombuffer(zlib.decompress(b), np.uint8))
        return "\n".join([x for x, k in zip(lines, keep) if k] + lines[len(keep):])
    return pd.Series([cut(t, b) for t, b in zip(text, bitmap)], dtype=object)


def without_common_lines(docs: DataFrame, min_docs: int = 10, min_length: int = 1) -> DataFrame:
    """The documents with the lines that ``min_docs`` of them share taken out.

    Keeps the columns of ``docs`` with the shortened ``text`` and adds (or
    replaces) ``_n_lines``, counted before, and ``_n_dropped``. A null or empty text is
    one empty line, which is never dropped; null becomes empty. Rows that are
    equal in doc_id and text count as one document.
    """
    own = ["doc_id", "text"]
    given = packed(docs, own).withColumn("text", F.coalesce("text", F.lit("")))
    bitmaps = keep_bitmaps(given.select(own), min_docs, min_length)
    doc, check = _document(given)
    cut = given.join(bitmaps, (doc == F.col("doc")) & (check == F.col("doc_check")), "left")
    # Only the texts that lose lines go through Python.
    cut = cut.withColumn("kept", _kept_lines(F.when(F.col("bitmap").isNotNull(), F.col("text")), "bitmap"))
    counts = {"_n_lines": F.regexp_count("text", F.lit("\n")) + 1, "_n_dropped": F.coalesce("n_dropped", F.lit(0))}
    cut = cut.select("doc_id", F.coalesce("kept", "text").alias("text"), "others",
                     *[c.cast("long").alias(n) for n, c in counts.items()])
    return cut.select(*unpacked(own, [c for c in docs.columns if c not in counts]), *counts)
