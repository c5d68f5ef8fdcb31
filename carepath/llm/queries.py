"""Jobs over a folder of tables: each takes (spark, root) and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm import archive, byte_bpe, infill, languages, lines, mixing, near_copies, neighbours, quality, toxicity
from carepath.session import new_output_dir

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth
    vector, over all others: the truth that approximate indexes are held
    against. Components are cut to 1/256, so scores are whole and exact."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").where(neighbours.usable(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    vectors = vectors.select(F.col("vec_id").alias("id"), whole.alias("vector"))
    found = neighbours.nearest(vectors, vectors.where("id % 50 = 0"), k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document and whether it is good enough to train on."""
    scored = quality.scores(_documents(spark, root), keep=["doc_id"])
    return scored.withColumn("kept", F.col("quality_score") >= 0.5)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels;
    the held-out fifth shows how well it does on documents it has not seen."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out)
    scored = toxicity.scores(_documents(spark, root), labels, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped with their near copies: 85% of the shingles of three words in common."""
    return near_copies.near_copies(_documents(spark, root), width=3, percent=85)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from each document by a mix one and a half times as large
    as the corpus, with no source repeated more than twice."""
    return mixing.mix(_documents(spark, root))


def common_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Lines that each document loses because ten or more documents share them."""
    kept = lines.without_common_lines(_documents(spark, root).select("doc_id", "text"), min_docs=10)
    return kept.select("doc_id", F.col("_n_lines").alias("n_lines"), F.col("_n_dropped").alias("n_dropped"),
                       F.sha2("text", 256).alias("kept_sha256"))


def archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """All pages written as WARC archives and read back."""
    path = new_output_dir(spark, "archives")
    archive.write_archives(spark.read.parquet(f"{root}/pages.parquet"), path, date="2020-01-01T00:00:00Z")
    return archive.archived_pages(spark, path)


def token_round_trip(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Token ids of every document by the multilingual vocabulary, and the text they decode to."""
    tokens = byte_bpe.read_ranks(spark, ranks or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    ids = byte_bpe.encode(_documents(spark, root), tokens, keep=["doc_id"])
    decoded = ids.withColumn("decoded", byte_bpe.decoder(tokens)("ids"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut for infilling, and the text rebuilt from the result."""
    cut = infill.examples(_documents(spark, root), keep=["doc_id"])
    rebuilt = infill.restored(F.col("output"), F.col("form"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(rebuilt, 256).alias("restored_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of those that name
    theirs; the other third shows how well it does on documents it has not seen."""
    docs = _documents(spark, root)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    found = languages.labelled(docs, languages.fit(docs.where(~held_out)), keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"),
                        F.col("language_score").alias("score"))
