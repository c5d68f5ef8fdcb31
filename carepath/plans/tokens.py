"""Token inputs for transformer models and per-patient code histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.functions.time import hours_between, micros_between, MICROS_PER_DAY
from carepath.operators import events as ev
from carepath.operators.clean import exact_percentiles
from carepath.operators.codes import to_icd10
from carepath.operators.joins import broadcast_if_bounded
from carepath.plans.cohorts import HOSP_MORTALITY, cohort_frame
from carepath.plans.output import JobOutput
from carepath.sources.tables import Tables

PAD, CLS, SEP, UNK = 0, 1, 2, "UNK"
MAX_LEN = 512
BUCKET_HOURS, WINDOW_HOURS = 24, 72


def quartile_edges(labevents: DataFrame) -> DataFrame:
    """Per item, the exact 0/25/50/75/100th percentiles of its non-zero
    values, duplicates merged."""
    v = labevents.filter(F.col("valuenum").isNotNull() & (F.col("valuenum") != 0)).select("itemid", "valuenum")
    q = exact_percentiles(v, "itemid", "valuenum",
                          {"p0": 0, "p25": 25, "p50": 50, "p75": 75, "p100": 100})
    return broadcast_if_bounded(q.select("itemid", F.array_distinct(
        F.array("p0", "p25", "p50", "p75", "p100")).alias("_edges")))


def with_quartile_tokens(labs: DataFrame, edges: DataFrame) -> DataFrame:
    """Rows with a non-zero value and the ``token`` of its quartile bin.

    The bin counts inner edges strictly below the value (right-closed bins).
    One distinct value gives ``dyn_<itemid>``.
    """
    j = labs.filter(F.col("valuenum").isNotNull() & (F.col("valuenum") != 0)).join(edges, "itemid", "inner")
    inner = F.slice("_edges", 2, F.greatest(F.size("_edges") - 2, F.lit(0)))
    bin_ = F.size(F.filter(inner, lambda e: e < F.col("valuenum")))
    item = F.col("itemid").cast("string")
    token = F.when(F.size("_edges") == 1, F.concat(F.lit("dyn_"), item)).otherwise(
        F.concat(item, F.lit("_"), bin_.cast("string")))
    return j.withColumn("token", token).drop("_edges")


def quartile_token_rows(labevents: DataFrame) -> DataFrame:
    """Per non-zero lab value, the token of its quartile bin within its item."""
    rows = with_quartile_tokens(labevents, quartile_edges(labevents))
    return rows.select("labevent_id", "itemid", "valuenum", "token")


def quartile_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Quartile-bin tokens of non-zero lab values."""
    return quartile_token_rows(Tables(spark, root).labevents)


def token_vocab(t: Tables, quartiles: DataFrame | None = None) -> DataFrame:
    """PAD, CLS, SEP, sorted diagnosis roots, sorted value tokens, UNK.

    Both vocabularies are distinct code lists bounded by the coding systems,
    so the consecutive ids come from one small sorted pass.
    """
    spark = t.spark
    roots = (to_icd10(t.diagnoses_icd.select("icd_code", "icd_version"), t.icd_map)
             .select(F.col("root").alias("token")).filter(F.col("token").isNotNull()).distinct()
             .withColumn("_g", F.lit(1)).withColumn("token_group", F.lit("diag")))
    q = quartiles if quartiles is not None else quartile_token_rows(t.labevents)
    values = (q.select("token").distinct()
              .withColumn("_g", F.lit(2)).withColumn("token_group", F.lit("value")))
    special = spark.createDataFrame(
        [("PAD", 0, "special"), ("CLS", 0, "special"), ("SEP", 0, "special"),
         (UNK, 3, "special")], "token string, _g int, token_group string")
    order = {"PAD": 0, "CLS": 1, "SEP": 2}
    allt = special.unionByName(roots).unionByName(values)
    sub = F.coalesce(F.create_map(*[x for k, i in order.items() for x in (F.lit(k), F.lit(i))])
                     [F.col("token")], F.lit(0))
    w = Window.orderBy("_g", sub, "token")
    return allt.select("token", (F.row_number().over(w) - 1).cast("int").alias("id"),
                       "token_group")


def token_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Transformer vocabulary with consecutive ids from 0."""
    return token_vocab(Tables(spark, root))


def token_sequence_rows(t: Tables, max_len: int = MAX_LEN) -> DataFrame:
    """Per admission of at least 72 hours: CLS, diagnosis roots, SEP, then each
    24-hour bucket's lab tokens and SEP; padded, with position, segment, mask.
    Sequences of ``max_len`` or more real tokens are dropped."""
    edges = quartile_edges(t.labevents)
    vocab = broadcast_if_bounded(token_vocab(t, with_quartile_tokens(t.labevents, edges)).select("token", "id"))
    cohort = cohort_frame(t, HOSP_MORTALITY)
    visits = cohort.withColumn("L", hours_between("admittime", "dischtime")).filter(
        F.col("L") >= WINDOW_HOURS)
    diag = ev.diagnosis_features(t.diagnoses_icd, visits, t.icd_map).filter(
        F.col("root").isNotNull())
    roots = (diag.select("hadm_id", F.col("root").alias("token")).distinct()
             .join(vocab, "token", "inner").groupBy("hadm_id")
             .agg(F.array_sort(F.collect_list("id")).alias("_roots")))
    labs = ev.lab_events(t.labevents, cohort, t.admissions)
    labs = labs.join(visits.select("hadm_id"), "hadm_id", "left_semi").withColumn(
        "h", hours_between("admittime", "charttime")).filter(
        (F.col("h") >= 0) & (F.col("h") < WINDOW_HOURS))
    labs = with_quartile_tokens(labs, edges).join(vocab, "token", "inner")
    per_bucket = (labs.select("hadm_id", (F.col("h") / BUCKET_HOURS).cast("int").alias("b"), "id")
                  .distinct().groupBy("hadm_id", "b")
                  .agg(F.array_sort(F.collect_list("id")).alias("_ids")))
    per_visit = per_bucket.groupBy("hadm_id").agg(
        F.map_from_entries(F.collect_list(F.struct("b", "_ids"))).alias("_m"))
    nb = WINDOW_HOURS // BUCKET_HOURS
    seq = visits.select("hadm_id", "label").join(roots, "hadm_id", "left").join(
        per_visit, "hadm_id", "left")
    empty = F.array().cast("array<int>")
    body = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(nb - 1)), lambda b: F.concat(
        F.coalesce(F.when(F.col("_m").isNotNull(), F.try_element_at(F.col("_m"), b)), empty),
        F.array(F.lit(SEP)))))
    real = F.concat(F.array(F.lit(CLS)), F.coalesce(F.col("_roots"), empty), F.array(F.lit(SEP)),
                    body)
    seq = seq.withColumn("_real", real).filter(F.size("_real") < max_len)
    n = F.size("_real")
    pad_n = F.lit(max_len) - n
    padded = F.slice(F.concat(F.col("_real"), F.array_repeat(F.lit(PAD), pad_n)), 1, max_len)
    # Position = SEP tokens before the slot: 0 up to and including the first SEP,
    # k + 1 through bucket k's SEP, and the total SEP count on padding.
    head = F.array_repeat(F.lit(0), F.size(F.coalesce(F.col("_roots"), empty)) + 2)
    buckets = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(nb - 1)), lambda b: F.array_repeat(
        b + 1, F.size(F.coalesce(F.when(F.col("_m").isNotNull(), F.try_element_at(F.col("_m"), b)),
                                 empty)) + 1)))
    position = F.slice(F.concat(head, buckets, F.array_repeat(F.lit(nb + 1), pad_n)), 1, max_len)
    seq = seq.withColumn("tokens", padded).withColumn("position", position)
    mask = F.transform(F.col("tokens"), lambda x, i: F.when(i < n, 1).otherwise(0))
    return seq.select("hadm_id", "tokens", "position",
                      F.transform("position", lambda p: p % 2).alias("segment"),
                      mask.alias("mask"), "label")


def token_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Padded token sequences per hospital admission."""
    t = Tables(spark, root)
    return JobOutput(spark, "token_sequences").write(token_sequence_rows(t), "sequences")


def token_cohort_profile(spark: SparkSession, root: str) -> DataFrame:
    """Samples kept by the token sequences per label, gender, ethnicity, insurance."""
    t = Tables(spark, root)
    kept = token_sequence_rows(t).select("hadm_id")
    c = cohort_frame(t, HOSP_MORTALITY).join(kept, "hadm_id", "left_semi")
    dims = F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
        for d in ("label", "gender", "ethnicity", "insurance")])).alias("d")
    return (c.select(dims).select("d.dimension", "d.value").groupBy("dimension", "value")
            .agg(F.count(F.lit(1)).alias("samples")))


def grow_dictionary(saved: DataFrame, codes: DataFrame, code: str = "code") -> DataFrame:
    """Keep saved ``(code, id)`` entries; give each new code the next id in
    ascending code order. Re-applying the same codes changes nothing.

    New codes are a distinct code list (bounded by the coding system), ranked
    in one sorted pass.
    """
    new = codes.select(F.col(code).alias("code")).filter(F.col("code").isNotNull()).distinct()
    new = new.join(saved.select("code"), "code", "left_anti")
    top = saved.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max"))
    w = Window.orderBy("code")
    ranked = new.withColumn("_r", F.row_number().over(w))
    max_id = top.collect()[0]["_max"]
    added = ranked.select("code", (F.lit(max_id) + F.col("_r")).cast("int").alias("id"))
    return saved.select("code", F.col("id").cast("int")).unionByName(added)


def patient_history_rows(diagnoses: DataFrame, admissions: DataFrame,
                         dictionary: DataFrame) -> DataFrame:
    """Per patient: code ids grouped by admission date (newest first) with day
    gaps between entries, in-hospital death flag and mean stay in days."""
    events = (diagnoses.select("hadm_id", F.col("icd_code").alias("code"))
              .join(admissions.select("subject_id", "hadm_id", "admittime"), "hadm_id", "inner")
              .join(broadcast_if_bounded(dictionary.select("code", "id")), "code", "inner"))
    per_date = (events.groupBy("subject_id", F.to_date("admittime").alias("d"))
                .agg(F.array_sort(F.collect_set("id")).alias("codes")))
    hist = per_date.groupBy("subject_id").agg(
        F.sort_array(F.collect_list(F.struct("d", "codes")), asc=False).alias("_h"))
    entries = F.transform("_h", lambda x, i: F.struct(
        F.when(i == 0, F.lit(0)).otherwise(
            F.abs(F.datediff(x["d"], F.col("_h")[i - 1]["d"]))).cast("int").alias("gap_days"),
        x["codes"].cast("array<int>").alias("codes")))
    outcome = admissions.groupBy("subject_id").agg(
        F.max(F.when(F.col("hospital_expire_flag") == 1, 1).otherwise(0)).alias("mort_label"),
        F.avg(micros_between("admittime", "dischtime") / F.lit(float(MICROS_PER_DAY)))
        .alias("los"))
    return hist.join(outcome, "subject_id", "left").select(
        "subject_id", F.coalesce("mort_label", F.lit(0)).cast("int").alias("mort_label"), "los",
        entries.alias("entries"))
