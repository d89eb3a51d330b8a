"""The main text of web pages, found by a linear-chain conditional random field over their text blocks.

A page is the sequence of its leaf blocks: runs of text between the tags that start a new block.  A block's
features are the tags, classes and ids above it and the look of its text.  The model weighs these, and how
likely article and other blocks follow each other; the best labelling of the whole sequence is found by Viterbi's
algorithm.  It is trained on labelled pages by gradient steps on the conditional likelihood.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlog.llm.blocks import text_or_empty
from boxlog.llm.labelled_pages import labelled_pages

#: Tags that don't end a block of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q",
          "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Tags without content and an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Tags whose text is never shown as part of the page.
HIDDEN = {"script", "style", "head", "title", "template", "noscript", "iframe", "object", "svg", "textarea"}
#: Tags that can stand in the head of a page.  Any other tag, and text, ends a head that has no end tag.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
#: Tags that end an open one of the same kind, and how far up it may be.
CLOSED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_NAME = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


@dataclass
class Block:
    """A block's text, the characters of it in links, the features of the tags above it, and its label if marked."""

    text: str
    linked: int
    above: frozenset[str]
    main: bool


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str], bool]] = []
        self.names: Counter[str] = Counter()  # how many of each tag are open
        self.found: list[Block] = []
        self.text: list[str] = []
        self.linked = self.hidden = self.links = 0

    def end_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self.text)).strip()
        if text:
            above, main = self.open[-1][1:] if self.open else (frozenset(), False)
            self.found.append(Block(text, self.linked, above, main))
        self.text, self.linked = [], 0

    def pop(self) -> None:
        tag = self.open.pop()[0]
        self.names[tag] -= 1
        self.hidden -= tag in HIDDEN

    def leave_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.leave_head()
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.text.append(" ")
            return
        self.end_block()
        if tag in VOID:
            return
        if tag == "body":  # a head without an end
            while self.open and self.open[-1][0] in HIDDEN:
                self.pop()
        if self.open and self.open[-1][0] in CLOSED_BY.get(tag, ()) or tag not in CLOSED_BY and self.open and self.open[-1][0] == "p":
            self.pop()
        self.links = 0
        above, main = self.open[-1][1:] if self.open else (frozenset(), False)
        own, named = {f"tag {tag}"}, dict(attrs)
        for name in ("class", "id", "role"):
            own.update(f"name {word}" for word in _NAME.findall((named.get(name) or "").lower()))
        self.open.append((tag, above | own, (main or "data-main" in named) and "data-rest" not in named))
        self.names[tag] += 1
        self.hidden += tag in HIDDEN

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self.end_block()
        if self.names[tag]:
            while self.open[-1][0] != tag:
                self.pop()
            self.pop()

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.leave_head()
        if not self.hidden:
            self.text.append(data)
            self.linked += len(data.strip()) if self.links else 0


def text_blocks(html: str) -> list[Block]:
    """The blocks of a page in order, with white space as single spaces; an unfinished page ends where it ends."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.found


def features(block: Block) -> list[str]:
    """What the model sees of a block."""
    text, size = block.text, len(block.text)
    look = ["any", f"length {min(size.bit_length(), 10)}", f"linked {min(4, 4 * block.linked // size)}"]
    if text[-1] in ".!?\"”»…":
        look.append("sentence")
    if "©" in text[:20]:
        look.append("copyright")
    return [*block.above, *look]


@dataclass(frozen=True)
class Model:
    """Weights by feature for blocks of the article, and for each label after each (0 other, 1 article)."""

    weights: dict[str, float]
    follow: np.ndarray

    def choose(self, blocks: list[Block]) -> list[bool]:
        """The most likely labels of all blocks together."""
        (a, b), (c, d) = self.follow.tolist()
        other = article = 0.0
        back: list[tuple[bool, bool]] = []
        for i, block in enumerate(blocks):
            gain = sum(self.weights.get(f, 0.0) for f in features(block))
            if i:
                back.append((other + a < article + c, other + b < article + d))
                other, article = max(other + a, article + c), max(other + b, article + d)
            article += gain
        if not blocks:
            return []
        labels = [article > other]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def train(pages: list[str], rounds: int = 300, rate: float = 0.1, penalty: float = 0.0005) -> Model:
    """Fit the model to labelled pages; see :mod:`boxlog.llm.labelled_pages` for how the article is marked."""
    parsed = [b for b in (text_blocks(p) for p in pages) if b]
    names = {f: i for i, f in enumerate(sorted({f for page in parsed for b in page for f in features(b)}))}
    longest = max(map(len, parsed))
    x = np.zeros((len(parsed), longest, len(names)), np.float32)
    y = np.zeros((len(parsed), longest), np.int64)
    real = np.zeros((len(parsed), longest), bool)
    for i, page in enumerate(parsed):
        for t, block in enumerate(page):
            x[i, t, [names[f] for f in features(block)]] = 1
            y[i, t], real[i, t] = block.main, True
    w, follow = np.zeros(len(names)), np.zeros((2, 2))
    moments = [np.zeros_like(w), np.zeros_like(w), np.zeros_like(follow), np.zeros_like(follow)]
    pairs = np.stack([np.bincount((2 * y[:, :-1] + y[:, 1:])[real[:, 1:]], minlength=4)]).reshape(2, 2)
    for step in range(1, rounds + 1):
        score = np.stack([np.zeros(y.shape), x @ w.astype(np.float32)], 2)
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, longest):
            into = np.logaddexp(ahead[:, t - 1, :1] + follow[0], ahead[:, t - 1, 1:] + follow[1]) + score[:, t]
            ahead[:, t] = np.where(real[:, t, None], into, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            out = score[:, t + 1] + behind[:, t + 1]
            behind[:, t] = np.where(real[:, t + 1, None], np.logaddexp(out[:, :1] + follow[:, 0], out[:, 1:] + follow[:, 1]), 0)
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])[:, None]
        p = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total)
        both = np.exp(ahead[:, :-1, :, None] + follow + (score + behind)[:, 1:, None, :] - total[:, :, None, None])
        slopes = (np.einsum("pt,ptf->f", (np.where(real, y - p, 0)).astype(np.float32), x, optimize=True) / len(parsed) - penalty * w,
                  (pairs - both[real[:, 1:]].sum(0)) / len(parsed) - penalty * follow)
        for k, (value, slope) in enumerate(zip((w, follow), slopes)):
            moments[2 * k] = 0.9 * moments[2 * k] + 0.1 * slope
            moments[2 * k + 1] = 0.99 * moments[2 * k + 1] + 0.01 * slope * slope
            value += rate * (moments[2 * k] / (1 - 0.9 ** step)) / (np.sqrt(moments[2 * k + 1] / (1 - 0.99 ** step)) + 1e-8)
    return Model({f: float(w[i]) for f, i in names.items()}, follow)


def main_text(model: Model, html: str) -> str:
    """The article's blocks, one on each line."""
    blocks = text_blocks(html)
    return "\n".join(b.text for b, main in zip(blocks, model.choose(blocks)) if main)


def extract(pages: DataFrame, model: Model | None = None, html_col: str = "html", name: str = "text") -> DataFrame:
    """Replace the html by the main text, from the whole page; all other columns stay, but one called ``name`` is replaced.

    Null and empty pages, and pages without an article, have the empty text.  The model is trained on the
    library's labelled pages unless one is given.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or train(labelled_pages()))
    others = [c for c in pages.columns if c not in (html_col, name)]
    rows = pages.select(*(F.col(f"`{c}`") for c in others), text_or_empty(html_col).alias(html_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = [main_text(model, html.as_py()) for html in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=[*others, name])

    return rows.mapInArrow(run, rows.drop(html_col).withColumn(name, F.lit("")).schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages and its length."""
    texts = extract(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
