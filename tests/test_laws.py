"""Queries without an exact SQL statement, checked by their laws on the
tables: sketch error bounds, exact split sizes, and brute-force encodings."""

import numpy as np
import pandas as pd

from carepath.plans import modelling, summaries
from carepath.plans.cohorts import ICU_MORTALITY, cohort_frame
from carepath.sources.tables import Tables


def test_approx_bounds_within_rank_error(spark, data_root):
    root = f"{data_root}/sf0.01"
    got = summaries.approx_outlier_bounds(spark, root).toPandas().set_index("itemid")
    chart = Tables(spark, root).chartevents.select("itemid", "valuenum").toPandas().dropna()
    for item, vals in chart.groupby("itemid")["valuenum"]:
        v = np.sort(vals.to_numpy())
        n = len(v)
        assert got.loc[item, "n"] == n
        for col, p in (("lower", 0.02), ("upper", 0.98)):
            target = p * (n - 1)
            lo_rank = np.searchsorted(v, got.loc[item, col], side="left")
            hi_rank = np.searchsorted(v, got.loc[item, col], side="right") - 1
            assert got.loc[item, col] in v
            assert min(abs(lo_rank - target), abs(hi_rank - target)) <= 0.01 * n + 1 or \
                lo_rank <= target <= hi_rank


def test_approx_distinct_patients_error(spark, data_root):
    root = f"{data_root}/sf0.1"
    got = summaries.approx_distinct_patients_per_code(spark, root).toPandas()
    dx = Tables(spark, root).diagnoses_icd.select("subject_id", "icd_code", "icd_version").toPandas()
    dx["root"] = dx["icd_code"].str[:3]
    exact = dx.groupby(["icd_version", "root"])["subject_id"].nunique().rename("exact").reset_index()
    m = got.merge(exact, on=["icd_version", "root"], how="outer")
    assert m["patients"].notna().all() and m["exact"].notna().all()
    tol = np.where(m["exact"] >= 100, 0.05 * m["exact"], np.maximum(5, 0.05 * m["exact"]))
    assert (np.abs(m["patients"] - m["exact"]) <= tol).all()


def test_split_queries_have_exact_sizes(spark, data_root):
    root = f"{data_root}/sf0.01"
    n = cohort_frame(Tables(spark, root), ICU_MORTALITY).count()
    folds = modelling.kfold_assignment(spark, root).toPandas()
    assert len(folds) == n and folds["stay_id"].is_unique
    sizes = folds["fold"].value_counts(dropna=False)
    assert all(sizes[f] == n // 5 for f in range(5))
    batches = modelling.batch_assignment(spark, root).toPandas()
    assert len(batches) == (n // 200) * 200
    pts = Tables(spark, root).diagnoses_icd.select("subject_id").distinct().count()
    split = modelling.holdout_split(spark, root).toPandas()["split"].value_counts()
    assert split["test"] == int(0.2 * pts) and split["validation"] == int(0.1 * pts)
    over = modelling.minority_oversampling(spark, root).toPandas()
    assert over.groupby("label").size().nunique() == 1
    test_fold = set(folds.loc[folds["fold"] == 0, "stay_id"])
    assert not (set(over["stay_id"]) & test_fold)


def test_category_encoding_brute_force(spark, data_root):
    root = f"{data_root}/odd"
    t = Tables(spark, root)
    cohort = cohort_frame(t, ICU_MORTALITY).toPandas()
    folds = modelling.kfold_assignment(spark, root).toPandas()
    df = cohort.merge(folds, on="stay_id")
    got = modelling.category_encoding(spark, root).toPandas()
    want = []
    for f in range(5):
        train = df[df["fold"].notna() & (df["fold"] != f)]
        for col in ("gender", "ethnicity", "insurance"):
            levels = sorted(set(train[col].dropna()))
            idx = {v: i for i, v in enumerate(levels)}
            for _, r in df.iterrows():
                v = r[col]
                want.append((f, r["stay_id"], col, None if pd.isna(v) else v,
                             idx.get(v, len(levels)) if not pd.isna(v) else len(levels)))
    g = sorted((int(a), int(b), c, None if pd.isna(d) else d, int(e)) for a, b, c, d, e in
               got[["fold", "stay_id", "column_name", "value", "idx"]].itertuples(index=False))
    assert g == sorted(want)
