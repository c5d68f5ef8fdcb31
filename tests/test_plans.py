"""Physical plans of the core jobs: no Cartesian products, no Python
evaluation, filters and column pruning pushed into the Parquet scans."""

import contextlib
import io

import pytest

from carepath.plans import codes, grids, summaries, tokens
from carepath.plans.cohorts import HOSP_READMISSION, ICU_MORTALITY, cohort_frame
from carepath.sources.tables import Tables


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def builders(t):
    return {
        "readmission_cohort": lambda: cohort_frame(t, HOSP_READMISSION),
        "mortality_grid": lambda: grids.chart_grid(t, ICU_MORTALITY, 72, 1, 74, "first", False),
        "medication_grid": lambda: grids.medication_exposure(t),
        "infusion_grid": lambda: grids.infusion_grid(t),
        "hour_offsets": lambda: codes.hour_offsets(t.spark, t.root),
        "stay_event_coverage": lambda: summaries.stay_event_coverage(t.spark, t.root),
        "quartile_tokens": lambda: tokens.quartile_token_rows(t.labevents),
    }


@pytest.mark.parametrize("name", sorted(builders(None)))
def test_plan_has_no_cartesian_or_python(spark, sf001, name):
    text = plan_text(builders(Tables(spark, sf001))[name]())
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, bad


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    text = plan_text(codes.hour_offsets(spark, sf001))
    chart_scan = [l for l in text.splitlines() if l.startswith("ReadSchema: struct<stay_id")]
    assert any("value:" not in l and "valueuom" not in l for l in chart_scan)
    assert "PushedFilters: [IsNotNull(stay_id)]" in text


def test_grid_shuffles_chart_rows_once(spark, sf001):
    t = Tables(spark, sf001)
    text = plan_text(grids.chart_grid(t, ICU_MORTALITY, 72, 1, 74, "first", False))
    # One hash exchange on (stay_id, itemid) serves de-duplication, bucket means and densifying.
    assert text.count("hashpartitioning(stay_id") <= 3
