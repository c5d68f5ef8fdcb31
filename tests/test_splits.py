"""Split and ranking invariants: exact sizes, disjointness, and the same
result under any partitioning."""

from pyspark.sql import functions as F

from carepath.operators.ranking import global_rank, running_sums, seeded_hash


def _ids(spark, n, parts):
    return spark.range(n).repartition(parts).withColumnRenamed("id", "stay_id")


def test_global_rank_is_a_permutation(spark):
    df = _ids(spark, 5000, 7)
    r = global_rank(df, seeded_hash(1, F.col("stay_id")), ["stay_id"], "rank").collect()
    assert sorted(x["rank"] for x in r) == list(range(5000))
    by_hash = sorted(r, key=lambda x: x["rank"])
    hashes = spark.createDataFrame([(x["stay_id"],) for x in by_hash], "stay_id long").select(
        seeded_hash(1, F.col("stay_id")).alias("h")).collect()
    assert [h.h for h in hashes] == sorted(h.h for h in hashes)


def test_running_sums_match_prefix_sums(spark):
    rows = [(i / 1000.0, i % 3) for i in range(1000)]
    df = spark.createDataFrame(rows, "score double, x int").repartition(5)
    r = running_sums(df, (F.col("score") * 64).cast("long"), [F.col("score")], ["x"]).collect()
    r = sorted(r, key=lambda x: x.score)
    acc = 0
    for row, (_, x) in zip(r, rows):
        acc += x
        assert row.cum_x == acc and row.total_x == sum(v for _, v in rows)
