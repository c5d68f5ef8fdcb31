"""From raw documents to token ids: drop junk, take out shared lines, keep one
of each group of near copies, mix the sources to their weights, and encode.

``run(spark, folder)`` writes the result of each stage to the shared working
folder and hands it to the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm import byte_bpe, lines, mixing, near_copies, quality
from carepath.llm.queries import VOCABULARY
from carepath.llm.storage import packed, saved, unpacked


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    own = ["doc_id", "text"]
    scored = quality.scores(packed(docs, own), keep=[*own, "others"])
    return scored.where("quality_score >= 0.5").select(unpacked(own, docs.columns))


def without_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document without the lines that ten or more of them share."""
    kept = lines.without_common_lines(docs, min_docs=10).select(docs.columns)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near copies.

    Each row counts by itself, so rows delivered twice and rows without a
    doc_id are copies like any other. Of texts without words, one stays for
    each doc_id.
    """
    own = ["doc_id", "text"]
    rows = saved(packed(docs, own).withColumn("row", F.monotonically_increasing_id()), "corpus_pipeline")
    groups = near_copies.near_copies(rows.select(F.col("row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row")
    has_words = F.col("n_shingles") > 0
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    kept = groups.join(rows.select("row", "doc_id"), "row").groupBy(
        F.when(has_words, F.col("component_id")).alias("group"), F.when(~has_words, F.col("doc_id")).alias("empty")).agg(
        first.alias("row"))
    return rows.join(kept, "row", "left_semi").select(unpacked(own, docs.columns))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document: doc_id, source, n_tokens, ids."""
    tokens = byte_bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    ids = byte_bpe.encode(docs, tokens, keep=["doc_id", "source"])
    return ids.select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_shared_lines),
    ("near-copy dedup", one_of_each_group),
    ("source mixing", mixed_sources),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, root), "corpus_pipeline")
    return docs
