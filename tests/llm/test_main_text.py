"""Main-text extraction on pages made up for the test."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from boxlog.llm import main_text as mt
from boxlog.llm.labelled_pages import labelled_pages

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><!-- note --><div class="ad">Buy this now.</div>
<article><h1>A &amp; B</h1><p>First   line,
with <b>bold</b> and <a href="/c">a link</a> in it &#169; &eacute;.<p>Second paragraph is longer than the first one.</article>
<div class="comments"><p>Nice article, thank you for it.</p></div><footer>&copy; somebody</footer>"""
TEXT = "A & B\nFirst line, with bold and a link in it © é.\nSecond paragraph is longer than the first one."


@pytest.fixture(scope="module")
def model():
    return mt.train(labelled_pages())


def test_article_without_its_surroundings(spark, model):
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, None), (3, "", "x"), (4, "<p", "x"), (5, PAGE.replace("</article>", "<p>word" * 20_000 + "</article>"), "x")],
                                  "page_id int, html string, other string")
    out = {r.page_id: r.text for r in mt.extract(pages, model).collect()}
    assert out[1] == TEXT and out[2] == out[3] == "" and len(out) == 5
    assert out[5].count("\n") > 20_000
    assert mt.extract(pages, model).columns == ["page_id", "other", "text"]


@pytest.mark.parametrize("start", ["<head><title>T</title><meta charset=x>", "<html><head><style>p{}</style>", ""])
def test_a_head_without_an_end_stops_where_the_page_starts(start):
    assert [b.text for b in mt.text_blocks(start + "<article><p>One.<p>Two.</article>")] == ["One.", "Two."]
    assert [b.text for b in mt.text_blocks(start + "Some text<p>More")] == ["Some text", "More"]


def test_end_tags_without_a_start_on_a_deep_page():
    assert [b.text for b in mt.text_blocks("<div>" * 20_000 + "x</p>" * 20_000)] == ["x"] * 20_000


def test_held_out_accuracy(model):
    right = total = 0
    for page in labelled_pages(200, seed=77):
        blocks = mt.text_blocks(page)
        right += sum(b.main == c for b, c in zip(blocks, model.choose(blocks)))
        total += len(blocks)
    assert right / total > 0.98


def test_decoding_finds_the_best_sequence():
    blocks = [mt.Block("x", 0, frozenset({f"tag {c}"}), False) for c in "abcab"]
    rng = np.random.default_rng(1)
    for _ in range(50):
        model = mt.Model({f"tag {c}": float(rng.normal()) for c in "abc"}, rng.normal(size=(2, 2)))
        value = lambda labels: sum(model.weights[next(iter(b.above))] * y for b, y in zip(blocks, labels)) + sum(model.follow[a, b] for a, b in zip(labels, labels[1:]))
        assert [int(c) for c in model.choose(blocks)] == list(max(itertools.product((0, 1), repeat=5), key=value))


def test_empty_table(spark, model):
    assert mt.extract(spark.createDataFrame([], "page_id int, html string"), model).collect() == []
