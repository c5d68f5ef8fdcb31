"""Note sections and mentions equal a plain-Python reading of the same rules
over every note of the tables."""

import re

import pytest
import regex

from carepath.operators.notes import CONTEXT_RULES, TARGET_RULES
from carepath.plans import notes as jobs
from carepath.sources.tables import Tables

SENT = re.compile(r"(?<=[.!?])(?=\s|$)|\n\n")
WORD = regex.compile(r"[\p{L}\p{N}-]+")


def py_sentences(text):
    return [p.strip() for p in SENT.split(text) if p.strip()]


def py_sections(note_id, text):
    out = []
    for i, s in enumerate(py_sentences(text)):
        if ":" in s.split(" ")[0]:
            head, body = s.split(":", 1)
            out.append((note_id, i, head.strip(), body.strip()))
    return out


def find(words, phrase):
    toks = WORD.findall(phrase.lower())
    lw = [w.lower() for w in words]
    return [(i, i + len(toks) - 1) for i in range(len(words) - len(toks) + 1)
            if lw[i:i + len(toks)] == toks]


def py_mentions(note_id, text):
    out, offset = [], 0
    for s in py_sentences(text):
        for scope in s.split(";"):
            words = WORD.findall(scope)
            cand = []
            for label, phrase, icd in TARGET_RULES:
                for a, b in find(words, phrase):
                    cand.append((-(b - a + 1), a, b, label, " ".join(words[a:b + 1]), icd))
            kept = []
            for m in sorted(cand, key=lambda m: (m[0], m[1], m[2], m[3], m[4], m[5] or "")):
                if not any(k[1] <= m[2] and m[1] <= k[2] for k in kept):
                    kept.append(m)
            cues = [(cat, a, b, d, phrase) for cat, phrase, d in CONTEXT_RULES for a, b in find(words, phrase)]
            for _, a, b, label, txt, icd in kept:
                def fwd(cat):
                    return any(c == cat and d == "forward" and cb < a for c, ca, cb, d, _ in cues)
                fam = fwd("FAMILY") or any(c == "FAMILY" and d == "backward" and ca > b
                                           for c, ca, cb, d, _ in cues)
                sev = [(cb, p) for c, ca, cb, d, p in cues if c == "SEVERITY" and cb < a]
                out.append((note_id, offset + a, label, txt, icd, fwd("NEGATED"), fwd("HISTORICAL"), fam,
                            max(sev)[1] if sev else None))
            offset += len(words)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sections_and_mentions_match_python(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    notes = Tables(spark, root).notes.select("note_id", "text").collect()
    want_sec = sorted(x for n in notes for x in py_sections(n.note_id, n.text))
    got_sec = sorted(tuple(r) for r in jobs.note_sections(spark, root).collect())
    assert got_sec == want_sec
    want = sorted((x for n in notes for x in py_mentions(n.note_id, n.text)),
                  key=lambda r: (r[0], r[1]))
    m = jobs.note_entity_mentions(spark, root)
    sev = {(r.note_id, r.start_word): r.severity for r in jobs.note_severity(spark, root).collect()}
    got = sorted(((r.note_id, r.start_word, r.label, r.text, r.icd_code, r.is_negated,
                   r.is_historical, r.is_family, sev[(r.note_id, r.start_word)])
                  for r in m.collect()), key=lambda r: (r[0], r[1]))
    assert len(got) == len(want)
    assert got == want
