"""Results over a small table of documents and pages, column by column against plain Python."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from boxlog.llm import byte_pairs, exact_dedup, mixing, near_dedup, quality_rules, secret_scan, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _documents() -> list[tuple]:
    """Invented texts with copies, near copies, repeated lines and made-up secrets."""
    rng = random.Random(4)
    names = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(300)]
    texts = [" ".join(rng.choice(names) for _ in range(rng.randint(1, 120))) for _ in range(50)]
    texts += [t + "  " for t in texts[:8]] + [t + " end" for t in texts[8:20]] + [t.upper() for t in texts[20:24]]
    texts += [None, "", " \n\t", "a # b\n\na # b\n" * 4, "Grüße 😀 " * 30, "token = 'abcdef123456789'\n" + "0123456789abcdef" * 2, texts[3]]
    return [(i, t, ("en", "de", None)[i % 3], ("web", "books", "line\nfeed", None)[i % 4], len(t or "")) for i, t in enumerate(texts)]


DOCS = _documents()
PAGES = [(i, f"http://host/{i}", html) for i, html in enumerate([None, "", "<p>é</p>", "<p>é</p>", "<p>other</p>", "", "<p>é</p>"])]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(DOCS, "doc_id bigint, text string, lang string, source string, n_chars bigint").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(PAGES, "page_id bigint, url string, html string").write.parquet(f"{folder}/pages.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 50)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _rows(df, columns: str, types: str) -> list[tuple]:
    names = columns.split()
    assert [df.schema[n].dataType.simpleString() for n in names] == types.split()
    return sorted(tuple(r[n] for n in names) for r in df.collect())


def test_exact_copies(spark, tables):
    groups: dict[str, list] = {}
    for i, text, *_ in DOCS:
        groups.setdefault("".join(WORD.findall(text or "")), []).append((-len(text or ""), i))
    want = sorted((i, min(rows)[1], len(rows), i == min(rows)[1], _sha(text)) for text, rows in groups.items() for _, i in rows)
    assert _rows(exact_dedup.document_duplicates(spark, tables), "doc_id keep_id group_size kept text_sha256", "bigint bigint bigint boolean string") == want


def test_web_archive_records(spark, tables):
    want, first = [], {}
    for i, _, html in PAGES:
        payload = (html or "").encode()
        earlier = first.setdefault(payload, i)
        want.append((i, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "response" if earlier == i else "revisit", None if earlier == i else earlier))
    assert _rows(warc.page_records(spark, tables), "page_id payload_bytes payload_digest record_type refers_to", "bigint bigint string string bigint") == want


def test_tokens(spark, tables):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = []
    for i, text, *_ in DOCS:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((i, len(ids), _sha(",".join(map(str, ids))), _sha(library.decode(ids, skip_special_tokens=False))))
    assert _rows(byte_pairs.document_tokens(spark, tables), "doc_id n_tokens ids_sha256 decoded_sha256", "bigint bigint string string") == want


def test_secrets(spark, tables):
    rules = [("assign", r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 12), ("access", r"AKIA[A-Z0-9]+", 18), ("hex", r"[0-9a-f]+", 16)]
    want = []
    for i, text, *_ in DOCS:
        found = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, pattern, least) in enumerate(rules)
                 for m in re.finditer(pattern, text or "") if len(m[2] if kind == "assign" else m[0]) >= least]
        want.append((i, *(sum(o == order for _, o, _ in found) for order in range(3)), _sha(",".join(s for *_, s in sorted(found)))))
    assert _rows(secret_scan.document_secrets(spark, tables), "doc_id n_assign n_access n_hex base_sha256", "bigint bigint bigint bigint string") == want
    assert any(row[1] for row in want) and any(row[3] for row in want)


def test_near_copies(spark, tables):
    sets = {}
    for i, text, *_ in DOCS:
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:  # the smallest number spreads over all links
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
        if all(component[component[i]] == component[i] for i in sets):
            break
    want = sorted((i, len(s), component[i], component[i] == i) for i, s in sets.items())
    assert _rows(near_dedup.linked_documents(spark, tables), "doc_id n_shingles component_id kept", "bigint bigint bigint boolean") == want
    assert any(not row[3] for row in want)


def test_form_of_texts(spark, tables):
    want = []
    for i, text, *_ in DOCS:
        words = WORD.findall(text or "")
        windows: dict[tuple, list[int]] = {}
        for k in range(len(words) - 7):
            windows.setdefault(tuple(words[k:k + 8]), []).append(k)
        repeated = len({k + j for places in windows.values() if len(places) > 1 for k in places for j in range(8)})
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        want.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated,
                     len(words) < 20 or 100 * repeated > 30 * len(words)))
    got = quality_rules.document_rules(spark, tables)
    assert _rows(got, "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed", "bigint bigint bigint bigint bigint bigint boolean") == want
    assert not got.where("base_failed and kept").count()


def test_mix(spark, tables):
    size = {i: len(WORD.findall(text or "")) for i, text, *_ in DOCS}
    source = {row[0]: row[3] for row in DOCS}
    names = sorted({s for s in source.values() if s is not None}) + [None]
    sizes = {s: sum(size[i] for i in size if source[i] == s) for s in names}
    weights = {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)}
    target, left, budget = {}, set(names), 1.5 * sum(sizes.values())
    while left:
        share = budget / sum(weights[s] for s in left)
        full = {s for s in left if share * weights[s] > 2 * sizes[s]}
        for s in full or left:
            target[s] = 2 * sizes[s] if full else share * weights[s]
            budget -= target[s] if full else 0
        left = left - full if full else set()
    rows = mixing.document_mix(spark, tables).select("doc_id", "size", "source_size", "target", "taken").collect()
    assert sorted(r.doc_id for r in rows) == sorted(size)
    taken = dict.fromkeys(names, 0)
    for r in rows:
        assert (r["size"], r.source_size) == (size[r.doc_id], sizes[source[r.doc_id]]) and 0 <= r.taken <= 2 * r["size"]
        assert r.target == pytest.approx(target[source[r.doc_id]])
        taken[source[r.doc_id]] += r.taken
    for s in names:
        assert abs(taken[s] - target[s]) <= max(size.values())


def test_all_stages(spark, tables):
    rows = corpus_pipeline.run(spark, tables).collect()
    texts = {i: text for i, text, *_ in DOCS}
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert rows and all(list(r.ids) == library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids for r in rows)
    bare = {r.doc_id: "".join(WORD.findall(texts[r.doc_id] or "")) for r in rows}
    assert len(set(bare.values())) == len(bare)
