"""Streaming jobs resume from their checkpoints without loss or duplicates."""

import datetime as dt
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from carepath.sources.tables import SCHEMAS
from carepath.streaming import aggregates
from carepath.streaming.aggregates import chart_bucket_means, lab_unit_shares
from carepath.streaming.ingest import ingest_events

CHART_ARROW = pa.schema([("subject_id", pa.int64()), ("hadm_id", pa.int64()), ("stay_id", pa.int64()),
                         ("charttime", pa.timestamp("us")), ("storetime", pa.timestamp("us")),
                         ("itemid", pa.int64()), ("value", pa.string()), ("valuenum", pa.float64()),
                         ("valueuom", pa.string()), ("warning", pa.int32())])
T0 = dt.datetime(2150, 1, 1)


def chart_rows(stay, hour, values, item=220045):
    return [(1, 10, stay, T0 + dt.timedelta(hours=hour, minutes=5 * i), None, item, str(v), v, "bpm", 0)
            for i, v in enumerate(values)]


def write_file(folder, name, rows):
    cols = list(zip(*rows)) if rows else [[] for _ in CHART_ARROW]
    table = pa.table({f.name: pa.array(c, f.type) for f, c in zip(CHART_ARROW, cols)})
    pq.write_table(table, f"{folder}/{name}.parquet")


def test_ingest_resumes_exactly_once(spark):
    land, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    batch1 = chart_rows(1, 0, [80.0, 81.0]) + chart_rows(1, 0, [80.0])  # a repeated source row
    batch2 = chart_rows(2, 1, [90.0]) + [(1, 10, None, T0, None, 1, "x", 1.0, "u", 0)]
    write_file(land, "chartevents-0001", batch1)
    ingest_events(spark, f"{land}/chartevents*.parquet", f"{work}/t", f"{work}/ck",
                  max_files_per_trigger=1)
    # Second run with nothing new must not replay anything.
    ingest_events(spark, f"{land}/chartevents*.parquet", f"{work}/t", f"{work}/ck")
    write_file(land, "chartevents-0002", batch2)
    ingest_events(spark, f"{land}/chartevents*.parquet", f"{work}/t", f"{work}/ck")
    got = spark.read.parquet(f"{work}/t")
    assert got.columns == [f.name for f in SCHEMAS["chartevents"].fields]
    assert got.count() == 4  # 3 rows of batch 1 (repeat kept) + 1 valid row of batch 2
    assert got.filter("stay_id = 1 AND valuenum = 80.0").count() == 2


def test_bucket_means_absorb_late_rows(spark):
    land, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    stays = spark.createDataFrame([(1, T0), (2, T0)], "stay_id long, intime timestamp_ntz")
    write_file(land, "chartevents-0001", chart_rows(1, 0, [80.0, 82.0]) + chart_rows(2, 3, [70.0]))
    src = f"{land}/chartevents*.parquet"
    first = {(r.stay_id, r.hour): (r.n, r.mean_value) for r in
             chart_bucket_means(spark, src, stays, f"{work}/log", f"{work}/ck").collect()}
    assert first == {(1, 0): (2, 81.0), (2, 3): (1, 70.0)}
    # A late row for an hour already reported, and one before admission (ignored).
    write_file(land, "chartevents-0002", chart_rows(1, 0, [90.0]) + chart_rows(1, -2, [10.0]))
    second = {(r.stay_id, r.hour): (r.n, r.mean_value) for r in
              chart_bucket_means(spark, src, stays, f"{work}/log", f"{work}/ck").collect()}
    assert second == {(1, 0): (3, (80.0 + 82.0 + 90.0) / 3), (2, 3): (1, 70.0)}


def test_lab_unit_shares_stream(spark):
    land, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    lab = pa.schema([("labevent_id", pa.int64()), ("subject_id", pa.int64()), ("hadm_id", pa.int64()),
                     ("specimen_id", pa.int64()), ("itemid", pa.int64()), ("charttime", pa.timestamp("us")),
                     ("storetime", pa.timestamp("us")), ("value", pa.string()), ("valuenum", pa.float64()),
                     ("valueuom", pa.string()), ("flag", pa.string())])
    rows = [(i, 1, 1, i, 5, T0, None, "1", 1.0, "mg" if i < 97 else None, None) for i in range(100)]
    cols = list(zip(*rows))
    pq.write_table(pa.table({f.name: pa.array(c, f.type) for f, c in zip(lab, cols)}),
                   f"{land}/labevents-1.parquet")
    got = {r.valueuom: (r.n, r.dominant) for r in
           lab_unit_shares(spark, f"{land}/labevents*.parquet", f"{work}/log", f"{work}/ck").collect()}
    assert got == {"mg": (97, True), None: (3, False)}


def test_means_are_exact_after_a_batch_dies_half_way(spark, monkeypatch):
    land, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    stays = spark.createDataFrame([(1, T0)], "stay_id long, intime timestamp_ntz")
    src = f"{land}/chartevents*.parquet"
    write_file(land, "chartevents-0001", chart_rows(1, 0, [80.0]))
    chart_bucket_means(spark, src, stays, f"{work}/log", f"{work}/ck")

    def dies_after_writing(path):
        write = changelog_writer(path)

        def run(batch, batch_id):
            write(batch, batch_id)
            raise RuntimeError("stopped before the batch was committed")
        return run

    changelog_writer = aggregates._changelog_writer
    write_file(land, "chartevents-0002", chart_rows(1, 0, [90.0]) + chart_rows(1, 2, [70.0]))
    with monkeypatch.context() as patch:
        patch.setattr(aggregates, "_changelog_writer", dies_after_writing)
        with pytest.raises(StreamingQueryException):
            chart_bucket_means(spark, src, stays, f"{work}/log", f"{work}/ck")
    got = {(r.stay_id, r.hour): (r.n, r.mean_value) for r in
           chart_bucket_means(spark, src, stays, f"{work}/log", f"{work}/ck").collect()}
    assert got == {(1, 0): (2, 85.0), (1, 2): (1, 70.0)}


def test_running_table_is_exact_when_compaction_dies(spark):
    land, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    stays = spark.createDataFrame([(1, T0), (2, T0)], "stay_id long, intime timestamp_ntz")

    def table():
        updates = aggregates.chart_hour_updates(spark, f"{land}/chartevents*.parquet", stays)
        return aggregates.RunningTable(updates, ["stay_id", "itemid", "hour"], f"{work}/log", least_rows=1)

    def rows():
        return {(r.stay_id, r.hour): (r.n, r.total) for r in table().current().collect()}

    table().run(f"{work}/ck")  # nothing has arrived yet
    assert rows() == {}
    write_file(land, "chartevents-0001", chart_rows(1, 0, [80.0]) + chart_rows(2, 1, [60.0]))
    table().run(f"{work}/ck")
    first = table()._epoch()
    assert first[0] == 1 and rows() == {(1, 0): (1, 80.0), (2, 1): (1, 60.0)}

    write_file(land, "chartevents-0002", chart_rows(1, 0, [90.0]))
    table().run(f"{work}/ck")
    assert table()._epoch() == first  # one new row beside a snapshot of two
    want = {(1, 0): (2, 170.0), (2, 1): (1, 60.0)}
    assert rows() == want

    # A compaction that is stopped leaves a snapshot that no list names.
    table().current().limit(1).write.parquet(f"{work}/log/half_written/snapshot")
    assert rows() == want and table()._epoch() == first
    table().compact()
    assert rows() == want and table()._epoch()[0] == 2
    write_file(land, "chartevents-0003", chart_rows(2, 1, [70.0]))
    table().run(f"{work}/ck")
    assert rows() == {(1, 0): (2, 170.0), (2, 1): (2, 130.0)}
