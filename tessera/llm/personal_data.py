"""Personal data in text: addresses, numbers and cards by pattern, and odd spellings of them by model.

Strict patterns find what is written by the book. People also write "ann (at)
mail dot example dot com" or leave out a country code. A conditional random
field over word shapes, trained on a small labelled table, finds such spans. It
reads the words around anything that could belong to one, wherever in the text
that is, and what it finds has to pass a check of its form.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import crf
from tessera.llm.example_contacts import EXAMPLES
from tessera.llm.tables import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

#: The runs of characters that the patterns below start from are read once each, so long ones cost no more than their length.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

WORD = re.compile(r"[^\s]+")
#: A word that may belong to a span: it holds a digit, an at sign, or stands for one.
TRIGGER = re.compile(r"(?<!\S)(?:[^\s0-9@]*+[0-9@]\S*|[(\[{<]?(?:at|AT)[)\]}>](?!\S)|[(\[{<](?:at|AT)\b|(?:at|AT)(?=\s+\S+\s+(?:dot|DOT)\s))")
#: So many words on each side of a trigger are read with it.
CONTEXT = 5


def digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def luhn(number: str) -> bool:
    doubled = (int(d) * 2 for d in number[-2::-2])
    return (sum(map(int, number[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def is_card(text: str) -> bool:
    return 14 <= len(number := digits(text)) <= 19 and luhn(number)


def plain_spans(text: str) -> list[Span]:
    """What the patterns find, as (start, end, kind)."""
    found: list[Span] = []
    if "@" in text:
        found += [(*m.span(), "email") for m in EMAIL.finditer(text) if m[1]]
    found += [(*m.span(), "ip") for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups())]
    found += [(*m.span(), "card") for m in CARD.finditer(text) if is_card(m[0])]
    if "+" in text:
        found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= len(digits(m[0])) <= 15]
    return found


def word_features(word: str) -> tuple[str, ...]:
    """A word's shape, how many digits it has, and the word itself if it is short and has none. Punctuation after it is left out."""
    word = word.rstrip(".,;:!?")
    shape = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]+", lambda m: str(min(len(m[0]), 5)), word))
    count = sum(c.isdigit() for c in word)
    return (f"shape={shape}", f"digits={min(count, 12)}", f"at={'@' in word}", f"word={word.lower() if not count and len(word) < 6 else ''}")


known_features = lru_cache(maxsize=100_000)(word_features)


def features(words: list[str]) -> list[list[str]]:
    own = [known_features(w) if len(w) <= 40 else word_features(w) for w in words]
    edge = ("shape=", "digits=0", "at=", "word=")
    return [[*f, *(f"{side}{x}" for side, other in (("<", own[i - 1] if i else edge), (">", own[i + 1] if i + 1 < len(own) else edge)) for x in other)]
            for i, f in enumerate(own)]


def labelled(line: str) -> tuple[list[str], list[str]]:
    """Words and labels of an example; a span is written ``{kind words of it}``."""
    words, labels = [], []
    for part in re.split(r"(\{[^}]*\})", line):
        kind, _, inside = part[1:-1].partition(" ") if part[:1] == "{" else ("", "", part)
        new = inside.split()
        words += new
        labels += [f"{'in' if i else 'begin'} {kind}" if kind else "other" for i in range(len(new))]
    return words, labels


@lru_cache(maxsize=1)
def contact_model() -> crf.ChainModel:
    """Trained on the labelled examples; takes a few seconds, once per process."""
    table = [labelled(line) for line in EXAMPLES]
    return crf.train([features(words) for words, _ in table], [labels for _, labels in table], rate=0.05)


def well_formed(kind: str, text: str) -> bool:
    if kind == "email":
        return bool(re.fullmatch(r"(?i)[\w.%+-]+\s*(?:@|[(\[{<]\s*at\s*[)\]}>])\s*[\w-]+(?:(?:\s*[(\[{<]?\s*dot\s*[)\]}>]?\s*|\s*\.\s*)[\w-]+)+", text)
                    or re.fullmatch(r"(?i)[\w.%+-]+\s+at(?:\s+[\w-]+\s+dot)+\s+[a-z]{2,4}", text))
    if kind == "phone":
        return bool(re.fullmatch(r"[0-9 ().+/-]+", text)) and 10 <= len(digits(text)) <= 15 and len(re.findall("[0-9]+", text)) >= 3
    return kind == "card" and bool(re.fullmatch(r"[0-9 ./_-]+", text)) and is_card(text)


def windows(text: str) -> Iterator[list[tuple[int, int]]]:
    """The positions of the words around each trigger; windows that touch are one."""
    triggers = [m.start() for m in TRIGGER.finditer(text)]
    if not triggers:
        return
    words = [m.span() for m in WORD.finditer(text)]
    at = np.searchsorted(np.array([begin for begin, _ in words]), triggers)
    for near in np.split(at, np.flatnonzero(np.diff(at) > 2 * CONTEXT) + 1):
        yield words[max(int(near[0]) - CONTEXT, 0):int(near[-1]) + CONTEXT + 1]


def model_spans(texts: list[str], model: crf.ChainModel) -> list[list[Span]]:
    """What the model finds in each text and passes the check of its form."""
    read = [(i, words) for i, text in enumerate(texts) for words in windows(text)]
    if not read:
        return [[] for _ in texts]
    rows = chain.from_iterable(features([texts[i][a:b] for a, b in words]) for i, words in read)
    path = model.decode(model.scores(list(rows)), np.array([len(words) for _, words in read]))
    found: list[list[Span]] = [[] for _ in texts]
    at = 0
    for i, words in read:
        names, at = [model.labels[k] for k in path[at:at + len(words)]], at + len(words)
        k = 0
        while k < len(words):
            begin, kind = k, names[k].partition(" ")[2]
            k += 1
            while k < len(words) and kind and names[k] == f"in {kind}":
                k += 1
            if kind:
                low, high = words[begin][0], words[k - 1][1]
                body = texts[i][low:high].rstrip(".,;:!?")
                if well_formed(kind, body):
                    found[i].append((low, low + len(body), kind))
    return found


def all_spans(texts: list[str], model: crf.ChainModel) -> Iterator[tuple[list[Span], list[Span]]]:
    """Per text the pattern spans, and with them those of the model that overlap none."""
    for text, more in zip(texts, model_spans(texts, model)):
        plain = sorted(plain_spans(text), key=lambda s: (s[0], KINDS.index(s[2])))
        starts, ends = np.array([s[0] for s in plain]), np.maximum.accumulate([s[1] for s in plain] or [0])
        new = [s for s in more if not plain or (k := int(np.searchsorted(starts, s[1]))) == 0 or ends[k - 1] <= s[0]]
        yield plain, sorted(plain + new, key=lambda s: (s[0], KINDS.index(s[2])))


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def with_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of personal data per document, by code points. A null text has none.

    The counts and ``base_sha256`` cover the pattern spans, ``spans`` and
    ``n_found`` also those of the model.
    """
    model = contact_model()

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for some in range(0, len(frame), 256):
                part, rows = frame.iloc[some:some + 256], []
                for plain, spans in all_spans([x if isinstance(x, str) else "" for x in part["body"]], model):
                    kinds = [kind for _, _, kind in plain]
                    rows.append((*map(kinds.count, KINDS), hashlib.sha256(listed(plain).encode()).hexdigest(), listed(spans), len(spans)))
                out = pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_found"])
                out.insert(0, "doc_id", part["doc_id"].to_numpy())
                yield out

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select(F.col(key).cast("string").alias("doc_id"), F.col(text).alias("body")).mapInPandas(
        scan, f"doc_id string, {counts}, base_sha256 string, spans string, n_found long").withColumn("doc_id", F.col("doc_id").cast("long"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document."""
    return with_personal_data(read_table(spark, folder, "documents", "doc_id", "text"))
