"""Results do not depend on the number of shuffle partitions."""

import pytest

from carepath.plans import cohorts, grids, modelling, tokens
from carepath.plans.cohorts import HOSP_READMISSION, ICU_MORTALITY, cohort_frame
from carepath.sources.tables import Tables

JOBS = {
    "readmission": lambda t: cohort_frame(t, HOSP_READMISSION),
    "mortality_grid": lambda t: grids.chart_grid(t, ICU_MORTALITY, 72, 1, 74, "first", False),
    "medication_grid": lambda t: grids.medication_exposure(t),
    "folds": lambda t: modelling.folds(t),
    "token_sequences": lambda t: tokens.token_sequence_rows(t),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_result_under_any_partitioning(spark, data_root, name):
    t = Tables(spark, f"{data_root}/sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            df = JOBS[name](t)
            results.append(sorted(map(repr, df.collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
