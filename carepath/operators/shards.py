"""Training examples in files that a trainer reads batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.operators.ranking import global_rank, seeded_hash


def write_shards(rows: DataFrame, key: str, path: str, batch_size: int = 200, batches_per_shard: int = 50,
                 seed: int = 42) -> DataFrame:
    """Write all ``rows`` in random batches of ``batch_size``, the last one
    shorter, and return where each batch lies.

    A shard is one Parquet file that holds ``batches_per_shard`` whole batches
    in order, so any batch is a run of rows of one file, and files have equal
    numbers of rows. The order depends on the key and the seed only.

    Returns ``batch, shard, file`` (its path), ``first_row`` (from 0 within
    the file) and ``rows``. ``rows`` is read three times: pass a written table.
    """
    spark = rows.sparkSession
    ranked = global_rank(rows, seeded_hash(seed, F.col(key)), [key], "_rank").drop("_total")
    batch = F.floor(F.col("_rank") / batch_size)
    placed = ranked.withColumns({"batch": batch, "shard": F.floor(batch / batches_per_shard).cast("int")})
    n_shards = max(1, -(-rows.count() // (batch_size * batches_per_shard)))
    ordered = placed.repartitionById(n_shards, F.col("shard")).sortWithinPartitions("shard", "_rank").drop("_rank")
    ordered.write.partitionBy("shard").option("maxRecordsPerFile", 0).parquet(path)
    written = spark.read.schema(ordered.schema).parquet(path)
    return written.groupBy("batch", "shard", F.col("_metadata.file_path").alias("file")).agg(
        F.min("_metadata.row_index").alias("first_row"), F.count("*").alias("rows"))
