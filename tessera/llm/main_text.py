"""The main text of web pages, found by a conditional random field over text blocks.

A page is cut into the text blocks at the leaves of its element tree. Each block
is described by the elements around it and by its own text, and the blocks of a
page are labelled together, so an article holds together and a menu does too.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import crf
from tessera.llm.example_pages import example_pages
from tessera.llm.tables import read_table

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements without a closing tag, with text that is no markup, and within a line of text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: An opening tag of these closes an open one of the same group.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
#: How many pages are decoded together.
BATCH = 64


def text_features(text: str, linked: int, tag: str) -> list[str]:
    """Length, punctuation and the share of linked text of a block."""
    words = text.count(" ") + 1
    size = "1" if words == 1 else "few" if words < 6 else "some" if words < 15 else "many"
    links = 2 * linked > len(text)
    return [f"words={size}", f"tag={tag}", f"ends={text[-1] if text[-1] in '.!?:' else '-'}", f"linked={links}", f"©={'©' in text}", f"tag,words={tag},{size},{links}"]


def blocks(page: str) -> Iterator[tuple[int, str, list[str]]]:
    """Position, text and features of each text block. Whatever a browser would not show as text is left out."""
    open_tags: list[tuple[str, tuple[str, ...]]] = [("", ())]
    pieces: list[str] = []
    at = began = linked = 0

    def flush() -> Iterator[tuple[int, str, list[str]]]:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            around = next((tag for tag, _ in reversed(open_tags) if tag not in INLINE), "")
            yield began, text, [*open_tags[-1][1], *text_features(text, linked, around)]

    while at < len(page):
        found = MARKUP.search(page, at)
        if (text := page[at:found.start() if found else len(page)]):
            if not pieces:
                began, linked = at, 0
            pieces.append(text := html.unescape(text))
            if any(tag == "a" for tag, _ in open_tags[-3:]):
                linked += len(text)
        if not found:
            break
        at, name = found.end(), (found[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            yield from flush()
        if found[1]:
            depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == name), 0)
            if depth:
                del open_tags[depth:]
        elif name in RAW and not (name == "svg" and found[3].endswith("/")):  # of these only svg can close itself
            end = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and not found[3].endswith("/"):
            if name in SIBLINGS:
                inner = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] not in INLINE), 0)
                if open_tags[inner][0] in SIBLINGS[name]:
                    del open_tags[inner:]
            marks = {f"in={name}"} | {f"named={w}" for m in NAMES.finditer(found[3]) for w in re.findall("[a-z]+", "".join(filter(None, m.groups())).lower())}
            around = open_tags[-1][1]
            open_tags.append((name, around if marks.issubset(around) else tuple({*around, *marks})))
    yield from flush()


@lru_cache(maxsize=1)
def main_text_model() -> crf.ChainModel:
    """Trained on the example pages; takes a few seconds, once per process."""
    features, labels = [], []
    for page in example_pages():
        ends, inside = np.cumsum([len(x) for _, x in page]), [main for main, _ in page]
        found = list(blocks("".join(x for _, x in page)))
        features.append([f for _, _, f in found])
        labels.append(["main" if inside[np.searchsorted(ends, at, "right")] else "other" for at, _, _ in found])
    return crf.train(features, labels)


def main_texts(pages: list[str], model: crf.ChainModel) -> list[str]:
    """The main text of each page: its blocks in page order, joined by spaces."""
    found = [list(blocks(page)) for page in pages]
    lengths = np.array([len(x) for x in found])
    main = model.decode(model.scores([f for _, _, f in chain.from_iterable(found)]), lengths) == model.labels.index("main")
    ends = np.cumsum(lengths)
    return [" ".join(text for (_, text, _), keep in zip(x, main[end - len(x):end]) if keep) for x, end in zip(found, ends)]


def with_main_text(pages: DataFrame, markup: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` of each page. No html, or none with main text, gives an empty text."""
    model = main_text_model()

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for some in range(0, len(frame), BATCH):
                part = frame.iloc[some:some + BATCH]
                yield pd.DataFrame({"page_id": part["page_id"], "url": part["url"], "text": main_texts([x if isinstance(x, str) else "" for x in part["markup"]], model)})

    return pages.select(F.col("page_id").cast("string"), "url", F.col(markup).alias("markup")).mapInPandas(extract, "page_id string, url string, text string").select(
        F.col("page_id").cast("long").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return with_main_text(read_table(spark, folder, "pages", "page_id", "url", "html"))
