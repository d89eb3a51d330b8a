"""Token ids against the tokenizer's own library, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from boxlog.llm import byte_pairs as bp

TEXTS = ["", "a", "  a  b ", "don't we'll 'tis it's's ''s '' 'S x're'", "a" * 50, "\n\n x\n  \n", "tab\t\tx  ", "é ñ 漢字 😀 x²³ ½",
         "<|endoftext|>a<|endoftext|><|endoftext|> b", "'", " 's", "\x1c\x1d a", "  'd", "'l", "՘ՙ 　x", "\x00 \x00"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_the_library_and_decode_to_the_text(spark, tokenizer, monkeypatch):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choice("ab' \n\tsSrevl1!.é漢") for _ in range(rng.randrange(60))) for _ in range(300)]
    texts += [" ".join(rng.choice(["the", "tokens", "über", "'s", "\n"]) for _ in range(3000))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(-1, None, None)], "doc_id int, text string, other string")
    content = bp.read_tokenizer()
    rows = bp.decode(bp.encode(docs, content), content).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = texts[row.doc_id] if row.doc_id >= 0 else ""
        assert row.ids == tokenizer.encode(text, add_special_tokens=False).ids, text
        assert row.text == text == tokenizer.decode(row.ids, skip_special_tokens=False)


def test_long_text_in_parts_has_the_same_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(bp, "BLOCK", 100)
    vocabulary = bp.Vocabulary(bp.read_tokenizer())
    rng = random.Random(4)
    text = "".join(rng.choice("ab' \nsé.1") for _ in range(5000))
    parts = bp._cut(text)
    assert len(parts) > 10 and "".join(parts) == text
    assert [i for p in parts for i in bp.encode_texts(vocabulary, [p])[0].tolist()] == tokenizer.encode(text, add_special_tokens=False).ids


def test_bytes_that_are_no_text_and_unknown_ids(spark, tokenizer):
    content = bp.read_tokenizer()
    part = tokenizer.encode("漢", add_special_tokens=False).ids[:1]
    rows = bp.decode(spark.createDataFrame([(part,), (None,)], "ids array<int>"), content).collect()
    assert [r.text for r in rows] == [tokenizer.decode(part, skip_special_tokens=False), ""]
    with pytest.raises(Exception, match="outside the vocabulary"):
        bp.decode(spark.createDataFrame([([10**6],)], "ids array<int>"), content).collect()


def test_empty_table(spark):
    content = bp.read_tokenizer()
    assert bp.decode(bp.encode(spark.createDataFrame([], "doc_id int, text string"), content), content).collect() == []
