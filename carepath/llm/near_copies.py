"""Near copies by MinHash with sequential Bayesian verification.

1. Texts with equal shingle sets are one; only the first goes on.
2. Signatures are cut into bands; documents that agree on a band share a bucket.
3. Within a bucket signatures are compared batch by batch. A pair is dropped
   once the posterior probability that its similarity reaches the threshold
   falls below ``MISS``. What remains connects the documents to clusters.
4. Within a cluster the full shingle sets decide.

Steps 3 and 4 never list all pairs of a group: two documents that are already
connected need no comparison, and a group returns no more links than connect
its members. Groups too large for one task are dealt out in blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.llm.components import components
from carepath.llm.shingles import MinHash, shingle_set
from carepath.llm.storage import saved

BANDS, ROWS = 25, 5
BATCH = 25  # hashes compared between two looks at the posterior
MISS = 1e-6
AT_ONCE = 1000  # documents of a group that one task compares
SHINGLES_AT_ONCE = 4_000_000
HUBS = 16  # documents of a large group that every block gets

PRINT = "doc_id long, n_shingles long, digest binary, signature binary, bands array<long>"


def _prints(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = MinHash(BANDS * ROWS)
        for batch in batches:
            sizes, digests, signatures, bands = [], [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), width)
                signature = minhash.signature(shingles)
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                signatures.append(signature.tobytes())
                bands.append([int.from_bytes(hashlib.blake2b(bytes([i]) + row.tobytes(), digest_size=8).digest(),
                                             "little", signed=True)
                              for i, row in enumerate(signature.reshape(BANDS, ROWS))] if len(shingles) else [])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "signature", "bands"])
    return run


def least_matches(n: int, threshold: float, miss: float = MISS) -> int:
    """Fewest equal hashes out of ``n`` with which a pair stays in: with a
    uniform prior, the posterior probability of a similarity of at least
    ``threshold`` after m matches is that of at most m successes in n + 1 draws."""
    total = 0.0
    for m in range(n + 1):
        total += comb(n + 1, m) * threshold**m * (1 - threshold)**(n + 1 - m)
        if total >= miss:
            return m
    return n


def _promising(signatures: np.ndarray, i: int, others: np.ndarray, least: list[tuple[int, int]]) -> np.ndarray:
    """Those of ``others`` that no batch of hashes rules out as links of ``i``."""
    matches = np.zeros(len(others), np.int64)
    for at, fewest in least:
        part = slice(at - BATCH, at)
        matches += (signatures[others, part] == signatures[i, part]).sum(axis=1)
        others, matches = others[matches >= fewest], matches[matches >= fewest]
    return others


def _forest(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect what ``linked`` connects. It gets a row and all later
    rows that are not connected to it yet."""
    label = np.arange(n)
    for i in range(n - 1):
        others = np.flatnonzero(label[i + 1:] != label[i]) + i + 1
        for j in linked(i, others) if len(others) else ():
            if label[j] != label[i]:
                label[label == label[j]] = label[i]
                yield i, int(j)


def _similar_signatures(threshold: float):
    least = [(n, least_matches(n, threshold)) for n in range(BATCH, BANDS * ROWS + 1, BATCH)]

    def links(rows: pd.DataFrame) -> Iterator[tuple[int, int]]:
        signatures = np.frombuffer(b"".join(rows["payload"]), np.uint32).reshape(len(rows), -1)
        return _forest(len(rows), lambda i, others: _promising(signatures, i, others, least))
    return links


def _similar_texts(width: int, percent: int):
    least = [(n, least_matches(n, percent / 100)) for n in range(BATCH, BANDS * ROWS + 1, BATCH)]

    def links(rows: pd.DataFrame) -> Iterator[tuple[int, int]]:
        sets = [shingle_set(t, width) for t in rows["payload"]]
        minhash = MinHash(BANDS * ROWS)
        signatures = np.stack([minhash.signature(s) for s in sets])
        sizes = np.array([len(s) for s in sets])
        names, codes = np.unique(np.concatenate(sets), return_inverse=True)
        codes = np.split(codes, np.cumsum(sizes)[:-1])
        marked = np.zeros(len(names), bool)

        def linked(i: int, others: np.ndarray) -> Iterator[int]:
            fits = 100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])
            others = _promising(signatures, i, others[fits], least)
            marked[codes[i]] = True
            found = []
            for j in others:
                both = int(marked[codes[j]].sum())
                if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                    found.append(j)
            marked[codes[i]] = False
            return found
        return _forest(len(rows), linked)
    return links


def _groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of one task after the other from batches sorted by task."""
    held = None
    for rows in batches:
        rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
        if rows.empty:
            continue
        task = rows["task"].to_numpy()
        bounds = [0, *(np.flatnonzero(task[1:] != task[:-1]) + 1), len(rows)]
        for start, end in zip(bounds[:-2], bounds[1:-1]):
            yield rows.iloc[start:end]
        held = rows.iloc[bounds[-2]:]
    if held is not None:
        yield held


def _solved(dealt: DataFrame, links) -> DataFrame:
    """Links (a, b) that ``links`` finds among the rows (task, id, payload) of each task."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _groups(batches):
            ids = rows["id"].to_numpy()
            found = [(ids[i], ids[j]) for i, j in links(rows)]
            if found:
                yield pd.DataFrame(found, columns=["a", "b"])
    return dealt.repartition("task").sortWithinPartitions("task").mapInPandas(run, "a long, b long")


def links_within(members: DataFrame, links) -> DataFrame:
    """Links that connect the members of each group as ``links`` would if it saw the whole group.

    ``members`` has rows (group, n, blocks, id, payload) with n members to a
    group. A group of several blocks is first solved block by block, with a
    few hubs in all of them. That usually connects most of it; each member
    left out of the largest part then meets every block.
    """
    members = saved(members, "near_copies")
    is_hub = F.pmod(F.xxhash64("id"), F.col("n")) < HUBS
    every_block = F.sequence(F.lit(0), F.col("blocks") - 1)
    own_block = F.pmod(F.xxhash64("id", F.lit(1)), F.col("blocks")).cast("int")
    block = F.when((F.col("blocks") > 1) & is_hub, every_block).otherwise(F.array(own_block))
    dealt = members.withColumn("block", F.explode(block))
    first = saved(_solved(dealt.select(F.xxhash64("group", "block").alias("task"), "id", "payload"), links),
                  "near_copies")
    large = members.where("blocks > 1")
    if large.isEmpty():
        return first

    parts = components(first).select(F.col("node").alias("id"), "component")
    large = large.join(parts, "id", "left").withColumn("part", F.coalesce("component", "id"))
    sizes = large.groupBy("group", "part").agg(F.count("*").alias("size"))
    main = sizes.groupBy("group").agg(F.max_by("part", F.struct("size", "part")).alias("main"),
                                      (F.sum("size") - F.max("size")).alias("left_out"))
    large = large.join(main, "group").where("left_out > 0").withColumn(
        "chunks", F.ceil(F.col("left_out") / AT_ONCE).cast("int"))
    chunk = F.pmod(F.xxhash64("id", F.lit(2)), F.col("chunks")).cast("int")
    everyone = large.select("group", own_block.alias("block"), "id", "payload",
                            F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
    left_out = large.where("part <> main").select("group", F.explode(every_block).alias("block"), "id", "payload",
                                                  chunk.alias("chunk"))
    again = everyone.unionByName(left_out).select(F.xxhash64("group", "block", "chunk").alias("task"), "id", "payload")
    return first.union(saved(_solved(again, links), "near_copies"))


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets overlap by ``percent`` of their union.

    Returns for each row of (doc_id, text): doc_id, n_shingles, component_id,
    the smallest doc_id reachable over links, and kept, whether it is the
    document's own. A shingle is ``width`` words; a shorter text is one
    shingle. A document without words is linked with nothing, and so is one
    with a null doc_id, whose component is null. Rows that share a doc_id
    share their links. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = saved(docs.mapInArrow(_prints(width), PRINT), "near_copies")
    firsts = saved(prints.where("n_shingles > 0 and doc_id is not null").groupBy("digest")
                   .agg(F.min("doc_id").alias("id")), "near_copies")
    distinct = prints.join(firsts.withColumnRenamed("id", "doc_id"), ["digest", "doc_id"]).dropDuplicates(["digest"])
    distinct = saved(distinct.withColumn("key", F.xxhash64("digest")), "near_copies")

    # Buckets hold texts, not ids: an id may come with several texts, and equal members would cancel out in "who".
    banded = distinct.select("key", F.explode("bands").alias("group"))
    buckets = banded.groupBy("group").agg(F.count("*").alias("n"), F.bit_xor("key").alias("who")).where("n > 1")
    # Close copies meet in many buckets with the same members; one of them is enough.
    buckets = buckets.groupBy("n", "who").agg(F.min("group").alias("group")).select(
        "group", "n", F.ceil(F.col("n") / AT_ONCE).cast("int").alias("blocks"))
    signatures = distinct.select("key", F.col("doc_id").alias("id"), F.col("signature").alias("payload"))
    candidates = links_within(saved(banded.join(buckets, "group"), "near_copies").join(signatures, "key").select(
        "group", "n", "blocks", "id", "payload"), _similar_signatures(percent / 100))

    clusters = saved(components(candidates).select(F.col("node").alias("id"), F.col("component").alias("group")),
                     "near_copies")
    sized = clusters.join(distinct.select(F.col("doc_id").alias("id"), "n_shingles"), "id")
    sizes = sized.groupBy("group").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles")).select(
        "group", "n", F.ceil(F.greatest(F.col("n") / AT_ONCE, F.col("shingles") / SHINGLES_AT_ONCE))
        .cast("int").alias("blocks"))
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").alias("payload"))
    links = links_within(clusters.join(sizes, "group").join(texts, "id").select(
        "group", "n", "blocks", "id", "payload").distinct(), _similar_texts(width, percent))

    found = components(links).select(F.col("node").alias("id"), "component")
    names = firsts.join(found, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    placed = prints.select("doc_id", "n_shingles", "digest").join(names, "digest", "left")
    linked = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    component = F.when(linked, F.least("component", "doc_id")).otherwise(F.col("doc_id"))
    return placed.select("doc_id", "n_shingles", component.alias("component_id"),
                         component.eqNullSafe(F.col("doc_id")).alias("kept"))
