"""Clinical note processing: sections, target mentions and their context.

Notes are cut into sentences, sentences into scopes at ``;``, scopes into
words (runs of letters, digits and hyphens). Phrases are matched
case-insensitively on whole words within the word array of a scope: a word
that opens a phrase is looked up in the rules, then the following words are
confirmed. Only scopes with such a word leave the row of their note, and no
step shuffles.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Sentence ends: after '.', '!' or '?' followed by white space or the end of
# the text, and at every blank line.
SENTENCE_SPLIT = r"(?<=[.!?])(?=\s|$)|\n\n"
OUTER_WS = r"(?U)^\s+|\s+$"
WORD = r"[\p{L}\p{N}-]+"

# Target terms: (label, phrase, ICD-10 code or None).
TARGET_RULES = [
    ("DRUG-USE", "cocaine", None),
    ("DRUG-USE", "heroin", None),
    ("DRUG-USE", "heroine", None),
    ("DRUG-USE", "morphine", None),
    ("DRUG-USE", "fentanyl", None),
    ("DIAGNOSIS", "heart failure", "I50"),
    ("DIAGNOSIS", "systolic chf", "I50.2"),
    ("DIAGNOSIS", "diastolic chf", "I50.3"),
    ("DIAGNOSIS", "chronic kidney disease", "N18"),
    ("DIAGNOSIS", "ckd", "N18"),
    ("DIAGNOSIS", "chronic obstructive pulmonary disease", "J44"),
    ("DIAGNOSIS", "copd", "J44"),
    ("DIAGNOSIS", "coronary artery disease", "I25"),
    ("DIAGNOSIS", "cad", "I25"),
    ("MEDICATION", "insulin", None),
    ("MEDICATION", "heparin", None),
    ("MEDICATION", "furosemide", None),
    ("MEDICATION", "lasix", None),
    ("MEDICATION", "norepinephrine", None),
    ("MEDICATION", "warfarin", None),
    ("MEDICATION", "metoprolol", None),
    ("SYMPTOM", "shortness of breath", None),
    ("SYMPTOM", "sob", None),
    ("SYMPTOM", "chest pain", None),
    ("SYMPTOM", "fever", None),
    ("SYMPTOM", "abdominal pain", None),
    ("SYMPTOM", "headache", None),
    ("SYMPTOM", "fatigue", None),
    ("SYMPTOM", "diarrhea", None),
    ("SYMPTOM", "edema", None),
    ("SYMPTOM", "palpitations", None),
]

# Context cues: (category, phrase, direction). Forward cues govern later words
# of their scope, backward cues earlier ones.
CONTEXT_RULES = [
    ("NEGATED", "no", "forward"),
    ("NEGATED", "denies", "forward"),
    ("NEGATED", "lack", "forward"),
    ("NEGATED", "self-discontinuing", "forward"),
    ("HISTORICAL", "past", "forward"),
    ("HISTORICAL", "history of", "forward"),
    ("FAMILY", "family history", "forward"),
    ("FAMILY", "mother had", "forward"),
    ("FAMILY", "father had", "forward"),
    ("FAMILY", "sister had", "forward"),
    ("FAMILY", "brother had", "forward"),
    ("FAMILY", "maternal", "forward"),
    ("FAMILY", "paternal", "forward"),
    ("FAMILY", "hereditary", "forward"),
    ("FAMILY", "genetic", "forward"),
    ("FAMILY", "runs in the family", "backward"),
    ("SEVERITY", "mild", "forward"),
    ("SEVERITY", "severe", "forward"),
]


def sentences(notes: DataFrame) -> DataFrame:
    """One row per non-empty trimmed sentence: ``note_id, sentence_no, sentence``."""
    pieces = F.filter(F.transform(F.split("text", SENTENCE_SPLIT),
                                  lambda s: F.regexp_replace(s, OUTER_WS, "")),
                      lambda s: s != "")
    return notes.select("note_id", F.posexplode(pieces).alias("sentence_no", "sentence"))


def sections(notes: DataFrame) -> DataFrame:
    """Heading and body of sentences whose first space-delimited word has ':'."""
    s = sentences(notes)
    first = F.substring_index("sentence", " ", 1)
    s = s.filter(F.instr(first, ":") > 0)
    head = F.substring_index("sentence", ":", 1)
    body = F.substring("sentence", F.length(head) + 2, 1_000_000_000)
    return s.select("note_id", F.col("sentence_no").cast("int"),
                    F.regexp_replace(head, OUTER_WS, "").alias("section"),
                    F.regexp_replace(body, OUTER_WS, "").alias("body"))


def scopes_with(notes: DataFrame, openers: list[str]) -> DataFrame:
    """Scopes that hold one of the lower-case words ``openers``: ``note_id``,
    the scope's words ``w`` and the number ``before`` of words that the note has before it."""
    pieces = F.flatten(F.transform(F.split("text", SENTENCE_SPLIT), lambda s: F.split(s, ";")))
    worded = notes.select("note_id", F.transform(pieces, lambda s: F.regexp_extract_all(s, F.lit(WORD), F.lit(0))).alias("_scopes"))
    numbered = F.transform("_scopes", lambda w, i: F.struct(w.alias("w"), i.alias("i")))
    held = F.filter(numbered, lambda s: F.exists(s["w"], lambda x: F.lower(x).isin(openers)))
    found = worded.select("note_id", F.transform("_scopes", F.size).alias("_sizes"), held.alias("_held")).filter(
        F.size("_held") > 0).select("note_id", "_sizes", F.inline("_held"))
    before = F.aggregate(F.slice("_sizes", F.lit(1), F.col("i")), F.lit(0), lambda n, size: n + size)
    return found.select("note_id", "w", before.alias("before"))


def _phrase_words(rule: tuple) -> list[str]:
    """Words of the phrase, the second field of a rule, as in :data:`WORD`."""
    return re.findall(r"(?:[^\W_]|-)+", rule[1].lower())


def phrase_matches(words: str, rules: list[tuple], fields: list[str]) -> Column:
    """Occurrences of the rules' phrases in an array of lower-case words, as
    structs of the first and last position (``start``, ``end``) and the rule's ``fields``.

    The rules are part of the expression, which suits lists of up to a few thousand phrases."""
    if not rules:
        return F.array().cast(f"array<struct<start int, end int, {', '.join(f'{f} string' for f in fields)}>>")
    by_opener: dict[str, list[Column]] = {}
    for rule in rules:
        parts = _phrase_words(rule)
        values = [F.lit(v).cast("string").alias(f) for f, v in zip(fields, rule)]
        by_opener.setdefault(parts[0], []).append(F.struct(F.array(*[F.lit(w) for w in parts]).alias("parts"), *values))
    book = F.create_map(*[x for opener, found in by_opener.items() for x in (F.lit(opener), F.array(*found))])
    openings = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("w"), i.alias("i"))),
                        lambda o: o["w"].isin(list(by_opener)))

    def confirmed(o: Column) -> Column:
        told = F.filter(F.try_element_at(book, o["w"]),
                        lambda r: F.slice(words, o["i"] + 1, F.size(r["parts"])) == r["parts"])
        return F.transform(told, lambda r: F.struct(
            o["i"].alias("start"), (o["i"] + F.size(r["parts"]) - 1).alias("end"), *[r[f].alias(f) for f in fields]))
    return F.flatten(F.transform(openings, confirmed))


def mention_table(spark: SparkSession, notes: DataFrame,
                  targets: list[tuple] = TARGET_RULES,
                  context: list[tuple] = CONTEXT_RULES) -> DataFrame:
    """One row per mention of ``targets`` in ``notes`` with negation, history
    and family flags and the nearest governing severity cue of ``context``
    (both replaceable rule lists). Overlapping matches within a scope resolve
    to the longest, then the earliest."""
    scopes = scopes_with(notes, sorted({_phrase_words(t)[0] for t in targets})).select(
        "*", F.transform("w", F.lower).alias("lw"))
    found = scopes.select("note_id", "before", "w", "lw", phrase_matches("lw", targets, ["label", "phrase", "icd_code"]).alias("found"))
    found = found.filter(F.size("found") > 0).select(
        "note_id", "before", phrase_matches("lw", context, ["category", "phrase", "direction"]).alias("cues"),
        F.array_sort(F.transform("found", lambda m: F.struct(
            (m["start"] - m["end"]).alias("rank"), m["start"].alias("start"), m["end"].alias("end"), m["label"].alias("label"),
            F.array_join(F.slice("w", m["start"] + 1, m["end"] - m["start"] + 1), " ").alias("text"),
            m["icd_code"].alias("icd_code")))).alias("found"))
    kept = F.aggregate("found", F.slice("found", 1, 0), lambda acc, m: F.when(
        F.exists(acc, lambda a: (a["start"] <= m["end"]) & (m["start"] <= a["end"])), acc).otherwise(F.concat(acc, F.array(m))))

    def cues(category: str, direction: str = "forward") -> Column:
        return F.filter("cues", lambda c: (c["category"] == category) & (c["direction"] == direction))

    def first_end(category: str) -> Column:
        return F.array_min(F.transform(cues(category), lambda c: c["end"]))

    severity = F.array_sort(F.transform(cues("SEVERITY"), lambda c: F.struct(c["end"].alias("end"), F.lower(c["phrase"]).alias("cue"))))
    placed = found.select("note_id", "before", first_end("NEGATED").alias("neg"), first_end("HISTORICAL").alias("hist"),
                          first_end("FAMILY").alias("fam"), severity.alias("sev"),
                          F.array_max(F.transform(cues("FAMILY", "backward"), lambda c: c["start"])).alias("fam_after"),
                          F.inline(kept))

    def governed(end: str) -> Column:
        return F.coalesce(F.col(end) < F.col("start"), F.lit(False))

    nearest = F.try_element_at(F.filter("sev", lambda c: c["end"] < F.col("start")), F.lit(-1))["cue"]
    return placed.select(
        "note_id", (F.col("before") + F.col("start")).cast("int").alias("start_word"), "label", "text", "icd_code",
        governed("neg").alias("is_negated"), governed("hist").alias("is_historical"),
        (governed("fam") | F.coalesce(F.col("fam_after") > F.col("end"), F.lit(False))).alias("is_family"),
        nearest.alias("severity"))
