"""Labelled web pages to learn main-text extraction from.

The pages are made up: layouts as they are common on the web, filled with invented words.  Everything inside
an element marked ``data-main`` is the article, but for what is inside one marked ``data-rest``.
"""

from __future__ import annotations

import random

#: Parts around an article.  {c} is replaced by one of the class names beside it, {s} by a short text,
#: {p} by a paragraph, {l} by a link and {L} by several list items with links.
AROUND = (
    ("<nav>{L}</nav>", ()),
    ("<nav><ul>{L}</ul></nav>", ()),
    ('<ul class="{c}">{L}</ul>', ("menu", "nav-links", "breadcrumb", "tabs")),
    ('<header><div class="{c}">{s}</div><ul>{L}</ul></header>', ("logo", "brand", "site-title")),
    ("<footer>&copy; {s} &middot; {p}</footer>", ()),
    ("<footer><p>{s}</p><ul>{L}</ul></footer>", ()),
    ('<div class="{c}">&copy; {s}</div>', ("footer", "site-footer", "copyright", "legal")),
    ('<div class="{c}">{s}</div>', ("ad", "ads", "advert", "banner", "promo", "sponsored")),
    ('<div class="{c}"><p>{p}</p><a href="#">{s}</a></div>', ("ad", "advertisement", "promo", "sponsored")),
    ("<aside><h3>{s}</h3><p>{p}</p></aside>", ()),
    ('<div class="{c}"><h3>{s}</h3><ul>{L}</ul><p>{p}</p></div>', ("sidebar", "related", "widget", "most-read")),
    ('<div class="{c}"><p>{p}</p><button>{s}</button></div>', ("cookie-notice", "cookie-banner", "notice", "consent", "popup", "alert")),
    ('<form action="/x"><label>{s}</label><input name="q"><select><option>{s}</option></select><button>{s}</button></form>', ()),
    ('<form class="{c}"><p>{p}</p><input><button>{s}</button></form>', ("newsletter", "search", "subscribe")),
    ('<div class="{c}">{l} {l} {l}</div>', ("share", "social", "tags", "pager")),
)
COMMENTS = (
    ('<section class="{c}"><h2>{s}</h2><div class="comment"><b>{s}</b><p>{p}</p></div><div class="comment"><b>{s}</b><p>{p}</p></div></section>', ("comments", "discussion", "responses")),
    ('<div id="{c}"><ol><li><p>{p}</p></li><li><p>{p}</p></li></ol></div>', ("comments", "reader-comments", "disqus")),
    ('<section id="{c}"><article class="comment"><p>{p}</p></article><article class="comment"><p>{p}</p></article></section>', ("comments", "replies")),
)
ARTICLES = (
    ("<article data-main>{body}</article>", ()),
    ("<main><article data-main>{body}</article></main>", ()),
    ("<main data-main>{body}</main>", ()),
    ('<div class="{c}" data-main>{body}</div>', ("content", "article", "post", "entry-content", "story", "article-body", "main-text")),
    ('<div id="{c}"><div data-main>{body}</div></div>', ("content", "main", "page", "wrapper")),
)
BODIES = (
    "<h1>{s}</h1>", "<h2>{s}</h2>", "<p>{p}</p>", "<p>{p}</p>", "<p>{p}</p>", "<p>{s}</p>", "<p><b>{p}<br>{s}</p>", "<p>{p} {l} {p}</p>", "<div>{p}</div>",
    "<ul><li>{s}</li><li>{p}</li></ul>", "<blockquote><p>{p}</p></blockquote>", "<pre>{s}</pre>", "<table><tr><td>{s}</td><td>{s}</td></tr></table>", "{p}",
    "<figure><img src=x><figcaption>{s}</figcaption></figure>", "<header><h1>{s}</h1></header>", "<section><h2>{s}</h2><p>{p}</p></section>",
)


def _words(rng: random.Random, low: int, high: int) -> str:
    made = ["".join(rng.choice(("ta", "ri", "mon", "el", "su", "ka", "ver", "in")) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(low, high))]
    return " ".join(made).capitalize()


def _fill(rng: random.Random, part: tuple[str, tuple[str, ...]]) -> str:
    text, classes = part
    makers = {
        "{c}": lambda: rng.choice(classes), "{s}": lambda: _words(rng, 1, 12) + rng.choice(("", ".")), "{p}": lambda: ". ".join(_words(rng, 4, 25) for _ in range(rng.randint(1, 5))) + ".",
        "{l}": lambda: f'<a href="/x">{_words(rng, 1, 4)}</a>', "{L}": lambda: "".join(f'<li><a href="/x">{_words(rng, 1, 3)}</a></li>' for _ in range(rng.randint(2, 7))),
    }
    for mark, make in makers.items():
        while mark in text:
            text = text.replace(mark, make(), 1)
    return text


def labelled_pages(n: int = 400, seed: int = 1) -> list[str]:
    """``n`` pages in varied layouts; the same seed gives the same ones."""
    rng, pages = random.Random(seed), []
    for _ in range(n):
        body = [_fill(rng, (rng.choice(BODIES), ())) for _ in range(rng.randint(1, 12))]
        for part in rng.sample(AROUND, rng.choice((0, 0, 1, 2))) + rng.sample(COMMENTS, rng.choice((0, 0, 0, 1))):
            body.insert(rng.randint(1, len(body)), f"<div data-rest>{_fill(rng, part)}</div>" if rng.random() < 0.5 else _fill(rng, part).replace(">", " data-rest>", 1))
        frame, classes = rng.choice(ARTICLES)
        article = frame.replace("{c}", rng.choice(classes or ("",))).replace("{body}", "".join(body))
        around = [_fill(rng, p) for p in rng.sample(AROUND, rng.randint(1, 7))]
        cut = rng.randint(0, len(around))
        after = [_fill(rng, p) for p in rng.sample(COMMENTS, rng.choice((0, 0, 1)))]
        pages.append("<html><head><title>" + _words(rng, 2, 8) + "</title></head><body>" + "".join([*around[:cut], article, *after, *around[cut:]]) + "</body></html>")
    return pages
