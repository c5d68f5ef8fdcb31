"""Packed model inputs agree with the grid they are built from."""

import pytest
from pyspark.ml.functions import vector_to_array

from carepath.plans.grids import infusion_grid
from carepath.plans.modelling import BUCKET, GAP, HOURS
from carepath.plans import modelling
from carepath.plans.modelling import mortality_grid
from carepath.sources.tables import Tables


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.01"


def test_sequence_tensors_match_grid(spark, root):
    grid = mortality_grid(Tables(spark, root)).collect()
    items = sorted({r.itemid for r in grid})
    value = {(r.stay_id, r.itemid, r.t): r.value for r in grid}
    for r in modelling.sequence_tensors(spark, root).collect():
        assert len(r.chart) == 72 and all(len(row) == len(items) for row in r.chart)
        for t in (0, 35, 71):
            for i, item in enumerate(items):
                assert r.chart[t][i] == value.get((r.stay_id, item, t), 0.0)


def test_concatenated_vectors_are_named_positions(spark, root):
    out = modelling.concatenated_feature_vectors(spark, root)
    grid = {(r.stay_id, r.itemid, r.t): r.value for r in mortality_grid(Tables(spark, root)).collect()}
    rows = out.select("stay_id", vector_to_array("features").alias("f")).collect()
    assert rows and len({len(r.f) for r in rows}) == 1
    drugs = {(r.stay_id, r.itemid, r.t): r.amount
             for r in infusion_grid(Tables(spark, root), HOURS, BUCKET, GAP).collect()}
    items = [(grid, i) for i in sorted({i for _, i, _ in grid})] + [(drugs, i) for i in sorted({i for _, i, _ in drugs})]
    for r in rows:
        want = [values.get((r.stay_id, i, t), 0.0) for t in range(72) for values, i in items]
        assert r.f[:len(want)] == want


def test_padded_code_matrices_widths(spark, root):
    out = modelling.padded_code_matrices(spark, root).collect()
    by_mod = {}
    for r in out:
        by_mod.setdefault(r.modality, set()).add(len(r.codes))
        assert len(r.code_signal) == 72 and all(len(x) == len(r.codes) for x in r.code_signal)
        assert all(c > 0 for c in r.codes if c) and r.codes == sorted(r.codes, key=lambda c: (c == 0, c))
    assert all(len(w) == 1 for w in by_mod.values())
    stays = {r.stay_id for r in out}
    assert sorted((r.stay_id, r.modality) for r in out) == sorted((s, m) for s in stays for m in ("CHART", "COND", "MEDS"))
    roots = {r.stay_id: r.n_roots for r in modelling.static_diagnosis_multihot(spark, root).collect()}
    for r in out:
        if r.modality == "COND":
            assert sum(c > 0 for c in r.codes) == roots[r.stay_id]


def test_nested_record_series_have_window_length(spark, root):
    for r in modelling.nested_visit_record(spark, root).collect():
        for series in (r.CHART or {}).values():
            assert len(series.signal) == 72 and len(series.val) == 72
        for series in (r.MEDS or {}).values():
            assert len(series.signal) == len(series.rate) == len(series.amount) == 72
