"""Model inputs (vocabularies, aggregated and packed features), splits and
cross-validated classifiers for the ICU mortality setting (first 72 hours,
hourly buckets, 2-hour gap)."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.operators import events as ev
from carepath.operators import timeseries as ts
from carepath.operators.joins import broadcast_if_bounded
from carepath.operators.metrics import calibration_by_group
from carepath.operators.matrices import aligned, by_bucket, code_positions
from carepath.operators.models import (ModelSpec, cross_validate, feature_dictionary, fold_metrics, importances,
                                        to_vectors)
from carepath.operators.shards import write_shards
from carepath.operators.splits import batches, holdout, kfold, oversample_minority
from carepath.plans.cohorts import ICU_MORTALITY, cohort_frame
from carepath.plans.grids import chart_series, chart_window_events, grid_stays, infusion_grid, infusion_series
from carepath.plans.output import JobOutput
from carepath.session import checkpointed
from carepath.sources.tables import Tables

HOURS, BUCKET, GAP = 72, 1, 2
NB = ts.n_buckets(HOURS, BUCKET)
PAD = "<PAD>"
GENDER_IDS = [(PAD, 0), ("M", 1), ("F", 2)]


def mortality_series(t: Tables) -> DataFrame:
    return chart_series(t, ICU_MORTALITY, HOURS, BUCKET, HOURS + GAP, "first", impute=False)


def mortality_grid(t: Tables) -> DataFrame:
    return ts.in_rows(mortality_series(t))


def aggregated_long(t: Tables) -> DataFrame:
    """Per stay, modality and code: mean of the grid over all buckets."""
    events = chart_window_events(t, grid_stays(t, ICU_MORTALITY, HOURS + GAP), HOURS, BUCKET, "first")
    chart = (ts.window_means(events, ["stay_id", "itemid", "label"], "valuenum", NB)
             .select("stay_id", F.lit("CHART").alias("modality"), F.col("itemid").alias("code"),
                     "value", "label"))
    meds = (infusion_grid(t, HOURS, BUCKET, GAP).groupBy("stay_id", "itemid", "label")
            .agg(F.avg("amount").alias("value"))
            .select("stay_id", F.lit("MEDS").alias("modality"), F.col("itemid").alias("code"),
                    "value", "label"))
    return chart.unionByName(meds)


def aggregated_features(spark: SparkSession, root: str) -> DataFrame:
    """Per stay: one mean value per chart and infusion feature over the window."""
    return aggregated_long(Tables(spark, root))


def folds(t: Tables, k: int = 5, seed: int = 42) -> DataFrame:
    return kfold(cohort_frame(t, ICU_MORTALITY).select("stay_id"), "stay_id", k, seed)


def kfold_assignment(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Each ICU-cohort stay in one of k equal random folds (remainder null)."""
    return folds(Tables(spark, root), k, seed)


def minority_oversampling(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Training stays (outside test fold 0) balanced by minority copies."""
    t = Tables(spark, root)
    rows = (cohort_frame(t, ICU_MORTALITY).select("stay_id", "label")
            .join(folds(t), "stay_id", "inner").filter(~F.col("fold").eqNullSafe(0)))
    return oversample_minority(rows.drop("fold"), "stay_id", seed=seed)


def holdout_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Patients with diagnoses split 20% test, 10% validation, rest train."""
    pts = Tables(spark, root).diagnoses_icd.select("subject_id").distinct()
    return holdout(pts, "subject_id", seed=seed)


def batch_assignment(spark: SparkSession, root: str, size: int = 200, seed: int = 42) -> DataFrame:
    """Random full batches of ICU-cohort stays; the remainder is left out."""
    stays = cohort_frame(Tables(spark, root), ICU_MORTALITY).select("stay_id")
    return batches(stays, "stay_id", size, seed)


def category_encoding(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Per test fold, integer codes of gender, ethnicity and insurance fitted
    on the other folds (sorted levels; unseen or null -> number of levels)."""
    t = Tables(spark, root)
    rows = cohort_frame(t, ICU_MORTALITY).join(folds(t, k, seed), "stay_id", "inner")
    long = rows.select("stay_id", "fold", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for c in ("gender", "ethnicity", "insurance")])).alias("c")).select(
        "stay_id", "fold", "c.column_name", "c.value")
    seen = (long.filter(F.col("fold").isNotNull() & F.col("value").isNotNull())
            .select("column_name", "fold", "value").distinct()
            .withColumn("test_fold", F.explode(F.filter(F.sequence(F.lit(0), F.lit(k - 1)),
                                                        lambda f: f != F.col("fold"))))
            .select("column_name", "test_fold", "value").distinct())
    w = Window.partitionBy("column_name", "test_fold").orderBy("value")
    levels = seen.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))
    n_levels = levels.groupBy("column_name", "test_fold").agg(F.count(F.lit(1)).alias("_n"))
    applied = long.withColumn("test_fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    out = (applied.join(broadcast_if_bounded(levels), ["column_name", "test_fold", "value"], "left")
           .join(F.broadcast(n_levels), ["column_name", "test_fold"], "left"))  # three columns, k folds
    return out.select(F.col("test_fold").cast("int").alias("fold"), "stay_id", "column_name",
                      "value", F.coalesce(F.col("idx"), F.col("_n"), F.lit(0)).cast("int")
                      .alias("idx"))


def model_table(spark: SparkSession, t: Tables, k: int = 5, seed: int = 42
                ) -> tuple[DataFrame, DataFrame, int]:
    """Written once per run: one row per grid stay with fold, label, the
    aggregated-feature vector and demographics; the dictionary of features; its size."""
    long = aggregated_long(t).select(
        "stay_id", F.concat_ws("_", "modality", F.col("code").cast("string")).alias("name"),
        "value")
    out = JobOutput(spark, "model_features")
    long = out.write(long, "long")
    dictionary = out.write(feature_dictionary(long), "dictionary")
    size = dictionary.count()
    demo = cohort_frame(t, ICU_MORTALITY).select("stay_id", "label", "gender", "ethnicity",
                                                 "insurance", "age")
    stays = long.filter(F.col("name").startswith("CHART_")).select("stay_id").distinct()
    data = (stays.join(demo, "stay_id", "inner").join(folds(t, k, seed), "stay_id", "left")
            .join(to_vectors(stays, long, dictionary, size), "stay_id", "inner"))
    return out.write(data, "model_table"), dictionary, size


PRED_COLUMNS = ["stay_id", "fold", "label", "prob", "logit", "ethnicity", "gender", "age",
                "insurance"]


def _cv(spark: SparkSession, root: str, spec: ModelSpec, job: str) -> DataFrame:
    t = Tables(spark, root)
    data, _, size = model_table(spark, t)
    out = JobOutput(spark, job)
    preds = cross_validate(spark, data, spec, "stay_id", size)
    written = out.write(preds.select(*PRED_COLUMNS), "predictions")
    out.write(fold_metrics(written), "fold_metrics")
    return written


def cv_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold boosted-tree mortality model; one out-of-fold prediction per stay."""
    return _cv(spark, root, ModelSpec("gbt"), "cv_gbt")


def cv_logistic_regression(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold L2 logistic regression (C = 1) with one-hot categories."""
    return _cv(spark, root, ModelSpec("lr", one_hot=True), "cv_lr")


def cv_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold random forest of 100 trees with one-hot categories."""
    return _cv(spark, root, ModelSpec("rf", one_hot=True), "cv_rf")


def model_calibration_by_fold(spark: SparkSession, root: str) -> DataFrame:
    """Calibration error of the out-of-fold predictions of each classifier,
    fold by fold, from one table of features."""
    data, _, size = model_table(spark, Tables(spark, root))
    specs = {"boosted_trees": ModelSpec("gbt"), "logistic_regression": ModelSpec("lr", one_hot=True),
             "random_forest": ModelSpec("rf", one_hot=True)}
    out = JobOutput(spark, "calibration")
    parts = [out.write(cross_validate(spark, data, spec, "stay_id", size), model)
             .select(F.lit(model).alias("model"), "fold", "label", "prob") for model, spec in specs.items()]
    return calibration_by_group(parts[0].unionByName(parts[1]).unionByName(parts[2]), ["model", "fold"])


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Named importances of the boosted-tree model fitted on all scored stays."""
    data, dictionary, size = model_table(spark, Tables(spark, root))
    return importances(data, ModelSpec("gbt"), dictionary, size, "stay_id")


def visit_roots(t: Tables, visits: DataFrame, key: str) -> DataFrame:
    """Sorted distinct diagnosis roots of each visit, or [<PAD>], and their number."""
    d = ev.diagnosis_features(t.diagnoses_icd, visits, t.icd_map, key)
    roots = (d.filter(F.col("root").isNotNull()).groupBy(key)
             .agg(F.array_sort(F.collect_set("root")).alias("_r")))
    out = visits.select(key).join(roots, key, "left")
    has = F.col("_r").isNotNull()
    return out.select(key, F.when(has, F.col("_r")).otherwise(F.array(F.lit(PAD)))
                      .alias("roots"), F.when(has, F.size("_r")).otherwise(0).alias("n_roots"))


def static_roots(t: Tables) -> DataFrame:
    return visit_roots(t, cohort_frame(t, ICU_MORTALITY), "stay_id")


def static_diagnosis_multihot(spark: SparkSession, root: str) -> DataFrame:
    """Per ICU-cohort stay: sorted distinct diagnosis roots, or [<PAD>]."""
    return static_roots(Tables(spark, root))


def _domain_ids(tokens: DataFrame, domain: str) -> DataFrame:
    d = tokens.filter(F.col("token").isNotNull()).distinct()
    w = Window.orderBy("token")
    ids = d.select(F.lit(domain).alias("domain"), "token",
                   F.row_number().over(w).cast("int").alias("id"))
    pad = tokens.sparkSession.createDataFrame([(domain, PAD, 0)], "domain string, token string, id int")
    return ids.unionByName(pad)


def vocabulary_of(t: Tables, chart_series: DataFrame, infusion_series: DataFrame) -> DataFrame:
    """Integer ids per domain (0 = padding), plus fixed gender ids.

    Vocabularies are distinct code lists (bounded by the coding systems), so
    each is ranked in one small sorted pass.
    """
    spark = chart_series.sparkSession
    cohort = cohort_frame(t, ICU_MORTALITY)
    chart = chart_series.select(F.col("itemid").cast("string").alias("token"))
    meds = infusion_series.select(F.col("itemid").cast("string").alias("token"))
    cond = static_roots(t).select(F.explode("roots").alias("token")).filter(F.col("token") != PAD)
    parts = [_domain_ids(chart, "CHART"), _domain_ids(meds, "MEDS"), _domain_ids(cond, "COND"),
             _domain_ids(cohort.select(F.col("ethnicity").alias("token")), "ETH"),
             _domain_ids(cohort.select(F.col("insurance").alias("token")), "INS"),
             spark.createDataFrame([("GENDER", tok, i) for tok, i in GENDER_IDS],
                                   "domain string, token string, id int")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def code_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the codes and categories that the model inputs of the mortality cohort hold."""
    t = Tables(spark, root)
    return vocabulary_of(t, mortality_series(t), infusion_series(t, HOURS, BUCKET, GAP))


def shape_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Per modality: most kept rows of any stay, distinct codes, bucket count."""
    t = Tables(spark, root)
    stays = grid_stays(t, ICU_MORTALITY, HOURS + GAP)
    chart = chart_window_events(t, stays, HOURS, BUCKET, "first").select(
        "stay_id", F.col("itemid").cast("string").alias("code"))
    inf = ev.infusion_events(t.inputevents, cohort_frame(t, ICU_MORTALITY))
    inf = (inf.join(stays.select("stay_id", "L"), "stay_id", "inner")
           .withColumnRenamed("start_hours_from_admit", "start")
           .withColumnRenamed("stop_hours_from_admit", "stop"))
    meds = ts.start_bucket(ts.interval_window(inf, HOURS), BUCKET, NB).select(
        "stay_id", F.col("itemid").cast("string").alias("code"))
    cond = (ev.diagnosis_features(t.diagnoses_icd, cohort_frame(t, ICU_MORTALITY), t.icd_map,
                                  key="stay_id")
            .join(stays.select("stay_id"), "stay_id", "left_semi")
            .filter(F.col("root").isNotNull()).select("stay_id", F.col("root").alias("code")))

    def shape(df: DataFrame, name: str) -> DataFrame:
        per_stay = df.groupBy("stay_id").agg(F.count(F.lit(1)).alias("_n"))
        mx = per_stay.agg(F.max("_n").alias("max_rows"), F.lit(None).cast("long").alias("codes"))
        codes = df.agg(F.lit(None).cast("long").alias("max_rows"),
                       F.countDistinct("code").alias("codes"))
        both = mx.unionByName(codes).agg(F.max("max_rows").alias("max_rows"),
                                         F.max("codes").alias("codes"))
        return both.select(F.lit(name).alias("modality"), "max_rows", "codes",
                           F.lit(NB).alias("buckets"))

    return shape(chart, "CHART").unionByName(shape(meds, "MEDS")).unionByName(shape(cond, "COND"))


def wide_dynamic_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per stay and bucket, dense value and signal vectors over the sorted
    cohort-wide chart item list."""
    series = checkpointed(mortality_series(Tables(spark, root)))
    items = checkpointed(code_positions(series, "itemid"))
    wide = aligned(series.select("stay_id").distinct(), series, "itemid", items, items.count(), NB, ["value", "signal"])
    buckets = F.arrays_zip(F.sequence(F.lit(0), F.lit(NB - 1)).alias("t"), by_bucket(F.col("value"), NB).alias("values"),
                           by_bucket(F.col("signal"), NB).alias("signals"))
    return wide.select("stay_id", F.inline(buckets).alias("t", "values", "signals"))


def nested_visit_record(spark: SparkSession, root: str) -> DataFrame:
    """Per stay: demographics, label, diagnosis roots and, per modality, a map
    from code to its series of signal and value (rate and amount for drugs)."""
    t = Tables(spark, root)
    chart = (mortality_grid(t).groupBy("stay_id", "itemid")
             .agg(F.array_sort(F.collect_list(F.struct("t", "signal", "value"))).alias("_s"))
             .select("stay_id", "itemid", F.struct(F.col("_s.signal").alias("signal"),
                                                   F.col("_s.value").alias("val")).alias("series")))
    meds = (infusion_grid(t, HOURS, BUCKET, GAP).groupBy("stay_id", "itemid")
            .agg(F.array_sort(F.collect_list(F.struct("t", "signal", "rate", "amount"))).alias("_s"))
            .select("stay_id", "itemid", F.struct(F.col("_s.signal").alias("signal"),
                                                  F.col("_s.rate").alias("rate"),
                                                  F.col("_s.amount").alias("amount")).alias("series")))
    chart_m = chart.groupBy("stay_id").agg(F.map_from_entries(F.collect_list(
        F.struct(F.col("itemid").cast("string"), "series"))).alias("CHART"))
    meds_m = meds.groupBy("stay_id").agg(F.map_from_entries(F.collect_list(
        F.struct(F.col("itemid").cast("string"), "series"))).alias("MEDS"))
    stays = grid_stays(t, ICU_MORTALITY, HOURS + GAP).select(
        "stay_id", "label", "gender", "ethnicity", "insurance", "age")
    return (stays.join(static_roots(t).select("stay_id", F.col("roots").alias("COND")), "stay_id", "left")
            .join(chart_m, "stay_id", "left").join(meds_m, "stay_id", "left"))


def concatenated_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Per stay: time-major flattened chart and infusion series, diagnosis flags
    and demographics in one vector; positions are named ``<modality>_<code>_<t>``,
    ``COND_<root>``, ``age``, and ``<column>_<value>`` for categories.

    All items of bucket 0 come first, then those of bucket 1, and so on, so
    item i of n in bucket t is at ``t * n + i``; the static features follow."""
    t = Tables(spark, root)
    out = JobOutput(spark, "concatenated_features")
    stays = out.write(grid_stays(t, ICU_MORTALITY, HOURS + GAP), "stays")
    features, names, width = stays.select("stay_id", "label"), [], 0
    for kind, series, value in (("CHART", mortality_series(t), "value"),
                                ("MEDS", infusion_series(t, HOURS, BUCKET, GAP), "amount")):
        series = out.write(series, kind)
        items = out.write(code_positions(series, "itemid"), f"{kind}_items")
        size = items.count()
        features = features.join(aligned(stays.select("stay_id"), series, "itemid", items, size, NB, [value]),
                                 "stay_id").withColumnRenamed(value, kind)
        names.append(items.select((F.col("position") + width).alias("item"), F.concat_ws("_", F.lit(kind), "itemid").alias("name")))
        width += size

    flags = [F.concat(F.lit(f"{c}_"), F.coalesce(c, F.lit("null"))) for c in ("gender", "ethnicity", "insurance")]
    roots = F.transform(F.filter("roots", lambda r: r != PAD), lambda r: F.concat(F.lit("COND_"), r))
    static = out.write(stays.join(static_roots(t), "stay_id").select(
        "stay_id", "age", F.array_distinct(F.concat(roots, F.array(*flags))).alias("flags")), "static")
    listed = static.select(F.explode("flags").alias("name")).union(spark.createDataFrame([("age",)], "name string"))
    listed = out.write(code_positions(listed, "name"), "static_names")
    n_static, age_at = listed.agg(F.count("*"), F.max(F.when(F.col("name") == "age", F.col("position")))).first()
    placed = static.select("stay_id", "age", F.explode("flags").alias("name")).join(listed, "name").groupBy("stay_id").agg(
        F.map_from_entries(F.collect_list(F.struct("position", F.lit(1.0)))).alias("set"), F.first("age").cast("double").alias("age"))
    static = placed.select("stay_id", F.transform(F.sequence(F.lit(0), F.lit(n_static - 1)), lambda i: F.when(
        i == age_at, F.coalesce("age", F.lit(0.0))).otherwise(F.coalesce(F.try_element_at("set", i), F.lit(0.0)))).alias("static"))

    buckets = F.explode(F.sequence(F.lit(0), F.lit(NB - 1))).alias("t")
    dynamic = names[0].union(names[1]).select("item", "name", buckets).select(
        (F.col("t") * width + F.col("item")).alias("position"), F.concat_ws("_", "name", "t").alias("name"))
    out.write(dynamic.union(listed.select(F.col("position") + NB * width, "name")), "feature_names")
    series = F.flatten(by_bucket(F.concat("CHART", "MEDS"), NB))
    return features.join(static, "stay_id").select(
        "stay_id", array_to_vector(F.concat(series, "static")).alias("features"), "label")


def sequence_tensors(spark: SparkSession, root: str) -> DataFrame:
    """Per stay: bucket-by-feature matrices for chart values and drug amounts,
    a static diagnosis multi-hot vector and demographic ids."""
    t = Tables(spark, root)
    stays = checkpointed(grid_stays(t, ICU_MORTALITY, HOURS + GAP))

    def matrix(series: DataFrame, value: str, name: str) -> DataFrame:
        items = checkpointed(code_positions(series, "itemid"))
        wide = aligned(stays.select("stay_id"), series, "itemid", items, items.count(), NB, [value])
        return wide.select("stay_id", by_bucket(F.col(value), NB).alias(name))

    grid, inf = checkpointed(mortality_series(t)), checkpointed(infusion_series(t, HOURS, BUCKET, GAP))
    chart, meds = matrix(grid, "value", "chart"), matrix(inf, "amount", "meds")
    vocab = checkpointed(vocabulary_of(t, grid, inf))
    roots_vocab = [r["token"] for r in vocab.filter((F.col("domain") == "COND") & (F.col("id") > 0))
                   .orderBy("id").collect()]
    static = static_roots(t).select("stay_id", F.transform(
        F.array(*[F.lit(r) for r in roots_vocab]) if roots_vocab else F.array().cast("array<string>"),
        lambda r: F.array_contains(F.col("roots"), r).cast("double")).alias("static"))

    def ids(domain: str, col: str) -> DataFrame:
        return vocab.filter(F.col("domain") == domain).select(F.col("token").alias(col),
                                                              F.col("id").alias(f"{col}_id"))

    demo = (stays.select("stay_id", "label", "gender", "ethnicity", "insurance", "age")
            .join(F.broadcast(ids("GENDER", "gender")), "gender", "left")
            .join(F.broadcast(ids("ETH", "ethnicity")), "ethnicity", "left")
            .join(F.broadcast(ids("INS", "insurance")), "insurance", "left"))
    out = demo.join(chart, "stay_id").join(meds, "stay_id").join(static, "stay_id", "left")
    return out.select("stay_id", "label", "chart", "meds", "static", "gender_id", "ethnicity_id", "insurance_id", "age")


def training_shards(spark: SparkSession, root: str, batch_size: int = 200, batches_per_shard: int = 50,
                    seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Where each random batch of :func:`sequence_tensors` lies in files of
    equal size, so that a trainer reads one run of rows per step."""
    out = JobOutput(spark, "training_shards", out_dir)
    rows = out.write(sequence_tensors(spark, root), "tensors")
    return out.write(write_shards(rows, "stay_id", out.path("shards"), batch_size, batches_per_shard, seed), "manifest")


def padded_code_matrices(spark: SparkSession, root: str) -> DataFrame:
    """Per stay and modality: the stay's code ids, and per bucket the code id
    times its signal and the values, zero-padded to the largest number of
    codes of any stay in that modality.

    Every stay has a row for charts (CHART), infusions (MEDS) and diagnoses
    (COND), all zeros where it has no codes. A diagnosis holds for the whole
    stay: its signal and value are 1 in every bucket.
    """
    t = Tables(spark, root)
    stays = grid_stays(t, ICU_MORTALITY, HOURS + GAP).select("stay_id")
    chart = checkpointed(mortality_grid(t))
    meds = checkpointed(infusion_grid(t, HOURS, BUCKET, GAP))
    vocab = checkpointed(vocabulary_of(t, chart, meds).where("id > 0"))

    def with_ids(rows: DataFrame, domain: str) -> DataFrame:
        ids = vocab.filter(F.col("domain") == domain).select("token", F.col("id").alias("code_id"))
        return rows.join(ids, "token")

    def widest(rows: DataFrame, entries: str) -> int:
        return rows.agg(F.max(F.size(entries))).first()[0] or 0

    parts = []
    for modality, grid, value in (("CHART", chart, "value"), ("MEDS", meds, "amount")):
        rows = with_ids(grid.withColumn("token", F.col("itemid").cast("string")), modality)
        per = rows.groupBy("stay_id", "t").agg(F.array_sort(F.collect_list(
            F.struct("code_id", "signal", F.col(value).alias("value")))).alias("_e"))
        width = widest(per, "_e")
        pad = F.lit(width) - F.size("_e")
        per = per.select(
            "stay_id", "t",
            F.concat(F.col("_e.code_id"), F.array_repeat(F.lit(0), pad)).alias("codes"),
            F.concat(F.transform("_e", lambda e: e["code_id"] * e["signal"]),
                     F.array_repeat(F.lit(0), pad)).alias("code_signal"),
            F.concat(F.col("_e.value"), F.array_repeat(F.lit(0.0), pad)).alias("values"))
        series = per.groupBy("stay_id").agg(F.array_sort(F.collect_list(
            F.struct("t", "codes", "code_signal", "values"))).alias("_b"))
        no_codes = F.array_repeat(F.lit(0), width)
        parts.append(stays.join(series, "stay_id", "left").select(
            "stay_id", F.lit(modality).alias("modality"),
            F.coalesce(F.col("_b")[0]["codes"], no_codes).alias("codes"),
            F.coalesce("_b.code_signal", F.array_repeat(no_codes, NB)).alias("code_signal"),
            F.coalesce("_b.values", F.array_repeat(F.array_repeat(F.lit(0.0), width), NB)).alias("values")))

    roots = static_roots(t).join(stays, "stay_id", "left_semi").select("stay_id", F.explode("roots").alias("token"))
    held = with_ids(roots, "COND").groupBy("stay_id").agg(F.array_sort(F.collect_set("code_id")).alias("_c"))
    width = widest(held, "_c")
    codes = F.coalesce(F.concat("_c", F.array_repeat(F.lit(0), F.lit(width) - F.size("_c"))),
                       F.array_repeat(F.lit(0), width))
    diagnoses = stays.join(held, "stay_id", "left").select(
        "stay_id", F.lit("COND").alias("modality"), codes.alias("codes"))
    present = F.transform("codes", lambda c: (c > 0).cast("double"))
    parts.append(diagnoses.withColumns({"code_signal": F.array_repeat("codes", NB),
                                        "values": F.array_repeat(present, NB)}))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
