"""Counts of broken references equal a plain reading of the tables, row by row."""

import json

import pytest

from carepath.plans.output import JobOutput
from carepath.plans.summaries import PATIENT_TABLES, SPANS, STAY_TABLES, record_consistency
from carepath.session import new_output_dir
from carepath.sources.tables import Tables


def expected(t):
    keys = {rule: (cols, {tuple(r) for r in table.select(*cols).collect()}) for rule, cols, table in (
        ("patient", ["subject_id"], t.patients), ("admission", ["hadm_id", "subject_id"], t.admissions),
        ("stay", ["stay_id", "hadm_id"], t.icustays))}
    out = {}
    for name in PATIENT_TABLES:
        columns = {"patient": ["subject_id"]}
        if name != "admissions":
            columns["admission"] = keys["admission"][0]
        if name in STAY_TABLES:
            columns["stay"] = keys["stay"][0]
        if name in SPANS:
            columns["order"] = list(SPANS[name])
        for rule, cols in columns.items():
            rows = [tuple(r) for r in t.read(name).select(*cols).collect()]
            rows = [r for r in rows if None not in r]
            out[name, rule] = (len(rows), sum(r[1] < r[0] if rule == "order" else r not in keys[rule][1] for r in rows))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_counts_match_a_plain_reading(spark, data_root, scale):
    root, folder = f"{data_root}/{scale}", new_output_dir(spark, "test_record_consistency")
    got = {(r.table_name, r.rule): (r.checked, r.broken) for r in record_consistency(spark, root, folder).collect()}
    assert len(got) == 29 and got == expected(Tables(spark, root))
    for r in spark.read.parquet(JobOutput(spark, "", folder).path("broken")).filter("rule = 'order'").limit(20).collect():
        row, (start, end) = json.loads(r.row), SPANS[r.table_name]
        assert row[end] < row[start]
