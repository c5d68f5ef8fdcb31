"""Any batch of a sharded export is one run of rows in one file."""

import tempfile
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from carepath.operators.shards import write_shards
from carepath.plans.modelling import sequence_tensors, training_shards


def read_batch(entry):
    rows = pq.ParquetFile(unquote(urlparse(entry.file).path)).read().slice(entry.first_row, entry.rows)
    assert set(rows["batch"].to_pylist()) == {entry.batch}
    return rows


def test_batches_are_whole_and_complete(spark):
    rows = spark.range(1050).select(F.col("id").alias("stay_id"), (F.col("id") * 0.5).alias("x"))
    runs = []
    for parts in (3, 7):
        manifest = write_shards(rows.repartition(parts), "stay_id", f"{tempfile.mkdtemp()}/s", 100, 3).orderBy("batch").collect()
        assert [e.batch for e in manifest] == list(range(11))
        assert [e.rows for e in manifest] == [100] * 10 + [50]
        assert [e.shard for e in manifest] == [b // 3 for b in range(11)]
        assert [e.first_row for e in manifest] == [b % 3 * 100 for b in range(11)]
        assert len({e.file for e in manifest}) == 4
        runs.append([read_batch(e)["stay_id"].to_pylist() for e in manifest])
    assert runs[0] == runs[1]
    assert sorted(i for batch in runs[0] for i in batch) == list(range(1050))


def test_no_rows_give_no_batches(spark):
    assert write_shards(spark.range(0), "id", f"{tempfile.mkdtemp()}/s").collect() == []


def test_shards_hold_the_tensors_of_every_stay(spark, sf01):
    want = {r.stay_id: (r.label, r.chart) for r in sequence_tensors(spark, sf01).select("stay_id", "label", "chart").collect()}
    manifest = training_shards(spark, sf01, batch_size=4, batches_per_shard=2).collect()
    got = [r for e in manifest for r in read_batch(e).select(["stay_id", "label", "chart"]).to_pylist()]
    assert len(got) == len(want) > 8
    assert {r["stay_id"]: (r["label"], r["chart"]) for r in got} == want
