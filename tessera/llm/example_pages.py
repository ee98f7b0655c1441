"""Labelled web pages to train the main-text model on, put together from invented fragments."""

from __future__ import annotations

import random

#: Fragments before the article. ``{w}`` is a word, ``{s}`` a short phrase, ``{p}`` a paragraph.
BEFORE = (
    '<nav><ul><li><a href="/">{w}</a></li><li><a href="/a">{w}</a></li><li><a href="/b">{s}</a></li></ul></nav>',
    '<div class="menu"><a href="/">{w}</a> <a href="/x">{w}</a> <a href="/y">{w}</a></div>',
    '<header><h1><a href="/">{s}</a></h1><p>{s}</p></header>',
    '<div id="header"><div class="logo">{s}</div><form action="/search"><label>{w}</label><input><button>{w}</button></form></div>',
    '<div class="ad">{s}.</div>',
    '<div class="ad">{p}</div>',
    '<div class="advert banner"><p>{p}</p><a href="/buy">{w}</a></div>',
    '<div class="cookie notice"><p>{p}</p><button>{w}</button></div>',
    '<aside class="sidebar"><h3>{s}</h3><ul><li><a href="/q">{s}</a></li><li><a href="/r">{s}</a></li></ul></aside>',
    '<div class="breadcrumb"><a href="/">{w}</a> &gt; <a href="/n">{w}</a></div>',
    '<noscript>{s}</noscript>',
)
#: What holds the article.
HOLDERS = (
    "<article>{}</article>",
    "<article>{}</article>",
    "<main>{}</main>",
    "<main><article>{}</article></main>",
    '<div class="content">{}</div>',
    '<div id="main"><div class="post body">{}</div></div>',
    '<div class="article text">{}</div>',
    "<table><tr><td>{}</td></tr></table>",
    "<div>{}</div>",
    '<section class="story">{}</section>',
)
#: Parts of an article.
PARTS = (
    "<h1>{s}</h1>", "<h1>{s}.</h1>", "<h2>{s}</h2>", "<p>{p}</p>", "<p>{p}</p>", "<p>{p}</p>", "<p>{p}</p>", "<p>{s}.</p>", "<p>{w}.</p>",
    "<p><b>{p}<br><p>{p}</p>", "<p><b>{w}.<br><p>{p}</p>", "<blockquote>{p}</blockquote>", "<ul><li>{s}</li><li>{p}</li><li>{s}</li></ul>",
    "<pre>{s}</pre>", '<p>{s} <a href="/l">{s}</a> {p}</p>', "<figure><figcaption>{s}</figcaption></figure>", "<table><tr><td>{w}</td><td>{s}</td></tr></table>",
    "<header><h1>{s}</h1></header>", "{p}<br>{p}<br>",
)
#: Fragments inside the holder that are not part of the article.
BETWEEN = (
    '<div class="ad">{p}</div>', '<div class="share"><a href="/f">{w}</a> <a href="/t">{w}</a></div>',
    '<aside class="related"><h4>{w}</h4><a href="/k">{s}</a></aside>', '<form class="newsletter"><p>{s}</p><input><button>{w}</button></form>',
)
#: Fragments after the article.
AFTER = (
    "<footer>&copy; {w} &middot; {p}</footer>", "<footer><p>{p}</p></footer>", '<div class="footer">&copy; {s}. <a href="/i">{w}</a></div>',
    '<div class="comments"><h3>{w}</h3><div class="comment"><b>{w}</b><p>{p}</p></div><div class="comment"><b>{w}</b><p>{p}</p></div></div>',
    '<section id="comments"><article class="comment"><p>{p}</p></article><article class="comment"><p>{p}</p></article></section>',
    '<ol class="commentlist"><li>{p}</li><li>{s}</li></ol>',
    '<aside class="sidebar widget"><h3>{s}</h3><p>{p}</p></aside>', '<div class="related"><ul><li><a href="/1">{s}</a></li><li><a href="/2">{s}</a></li></ul></div>',
    '<form action="/c"><label>{s}</label><textarea>{w}</textarea><button>{w}</button></form>', '<div class="notice legal">{p}</div>',
)
SOUNDS = ("an", "er", "tion", "le", "mo", "ri", "sta", "be", "lu", "no", "ke", "sch", "ou", "de", "ña", "ü")


def example_pages(count: int = 320, seed: int = 3) -> list[list[tuple[bool, str]]]:
    """Pages as lists of (belongs to the article, fragment). Joined, the fragments are the page."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices(SOUNDS, k=rng.randint(1, 4)))
    phrase = lambda low, high: " ".join(word() for _ in range(rng.randint(low, high))).capitalize()
    fill = lambda x: x.replace("{w}", "\0").replace("{s}", "\1").replace("{p}", "\2")

    def made(fragment: str) -> str:
        texts = {"\0": lambda: word().capitalize(), "\1": lambda: phrase(2, 9),
                 "\2": lambda: " ".join(phrase(3, 18) + "." for _ in range(rng.randint(1, 7)))}
        return "".join(texts[c]() if c in texts else c for c in fill(fragment))

    pages = []
    for _ in range(count):
        head, tail = rng.choice(HOLDERS).split("{}")
        page = [(False, f"<!DOCTYPE html><html><head><title>{phrase(2, 8)}</title></head><body>")]
        page += [(False, made(x)) for x in rng.sample(BEFORE, rng.randint(1, 5))] + [(False, head)]
        for _ in range(rng.choice((1, 2, 4, 8, 16))):
            page.append((True, made(rng.choice(PARTS))))
            if rng.random() < 0.06:
                page.append((False, made(rng.choice(BETWEEN))))
        page += [(False, tail)] + [(False, made(x)) for x in rng.sample(AFTER, rng.randint(0, 4))] + [(False, "</body></html>")]
        pages.append(page)
    return pages
