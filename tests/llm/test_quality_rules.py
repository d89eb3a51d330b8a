"""Measures against plain Python, and the verdicts on hosts."""

from __future__ import annotations

import random
import re

from boxlog.llm import quality_rules as qr

SCHEMA = "doc_id bigint, source string, text string, kept string"


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_plain_python(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "one", "a b c d e f g h", "a b c d e f g h " * 2, "a " * 30, "x\nx\n x\nx \n\n\n", "    é", "# $ <b>|\r\n#"]
    texts += [" ".join(rng.choice("ab") for _ in range(rng.randrange(80))) for _ in range(60)]
    texts += ["\n".join(rng.choice(["a b", "c", ""]) for _ in range(20)), "long " * 3000]
    docs = spark.createDataFrame([(i, None, t, "x") for i, t in enumerate(texts)], SCHEMA)
    for row in qr.text_measures(docs).collect():
        assert tuple(row[m] for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == measures(texts[row.doc_id]), texts[row.doc_id]


def test_hosts_with_many_failures_are_rejected_and_small_ones_are_not(spark):
    good = " ".join(f"word{i}" for i in range(40))
    rows = [(i, "good", good, None) for i in range(60)] + [(100 + i, "bad", good if i % 10 == 0 else "short", None) for i in range(60)]
    rows += [(200, "small", "short", None), (201, "small", good, None), (202, None, good, None), (None, None, None, None)]
    rows += [(300 + i, f"host{i % 9}", good, None) for i in range(90)]
    out = {r.doc_id: r for r in qr.apply_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(out) == len(rows)
    assert out[0].kept and not out[100].kept and out[100].host_rejected and not out[100].base_failed
    assert out[201].kept and not out[200].kept and out[202].kept and not out[None].kept


def test_empty_table(spark):
    assert qr.apply_rules(spark.createDataFrame([], SCHEMA)).collect() == []
