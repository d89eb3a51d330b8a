"""Differences between sources against plain counts with whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from boxlog.llm import source_audit

SCHEMA = "doc_id bigint, text string, lang string, source string, term string, n int"
TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows, min_docs=30, top=50):
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    known = {lang: sorted(t for t, n in c.items() if n >= min_docs) for lang, c in in_docs.items()}
    whole = defaultdict(Counter)
    for (lang, _), c in counts.items():
        whole[lang].update(c)

    def shares(c, terms):
        total = sum(c[t] for t in terms)
        return {t: 1 + 10 ** 9 * (c[t] + 5) // (total + 5 * len(terms)) for t in terms}

    out = []
    for (lang, source), c in counts.items():
        terms = known[lang]
        p, q = shares(c, terms), shares(whole[lang], terms)
        pairs = []
        for other_lang, other in counts:
            if other_lang == lang and other != source:
                r = shares(counts[lang, other], terms)
                pairs.append((-sum(abs(p[t] - r[t]) for t in terms), other.encode(), other))
        own = sorted((q[t] - p[t], t.encode(), t) for t in terms if c[t] and p[t] > q[t])[:top]
        for part, items in (("pair", sorted(pairs)), ("term", own)):
            out += [(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)]
    return sorted(out)


def rows():
    rng = random.Random(3)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)] + ["Über", "über", "ﬀ", "𝒳", "İ", "THE", "the"]
    made = []
    for i in range(500):
        lang, source = rng.choice(["de", "en", None, ""]), rng.choice(["a", "b", "B", "é", None, ""])
        few = words[source == "b"::2] if rng.random() < 0.5 else words
        made.append((i, rng.choice([" ", "-", "\n", "1"]).join(rng.choices(few, k=rng.randint(0, 60))), lang, source, "x", 1))
    made += [(1, None, "fr", "a", None, None), (2, "", "fr", "b", None, None), (3, "few words", "fr", "b", None, None), (4, "alone", "it", "x", None, None)]
    return made + [(5, "same row " * 9, "en", "many", None, None)] * 40


@pytest.mark.parametrize("sources,terms", [(256, 4096), (2, 16)])
def test_equals_plain_counts_in_blocks_of_any_size(spark, monkeypatch, sources, terms):
    monkeypatch.setattr(source_audit, "SOURCES", sources)
    monkeypatch.setattr(source_audit, "TERMS", terms)
    got = source_audit.audit(spark.createDataFrame(rows(), SCHEMA).repartition(3))
    assert got.dtypes == [("lang", "string"), ("source", "string"), ("part", "string"), ("item", "string"), ("value", "bigint"), ("rank", "int")]
    assert sorted(tuple(r) for r in got.collect()) == expected(rows())


def test_long_texts_are_read_in_parts(monkeypatch):
    monkeypatch.setattr(source_audit, "_BYTES_AT_ONCE", 10)
    text = "One two,three 4 five éé " * 5
    assert [t for part in source_audit._terms(text.encode()) for t in part] == [t.lower().encode() for t in TERM.findall(text)]


def test_empty_table(spark):
    assert source_audit.audit(spark.createDataFrame([], SCHEMA)).collect() == []
