"""Which languages a text is written in, and in what shares.

Letter n-gram frequencies are learned per language from labelled documents. A
text is taken as a mixture: expectation-maximisation estimates each language's
share from how likely the text's n-grams are in it. Languages are added while the
likelihood gains more than a penalty for each, so a stray word adds none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_table

#: Cells that letter n-grams are hashed into, and the lengths of the n-grams.
CELLS, LENGTHS = 1 << 15, (1, 2, 3)
#: The model is fitted on about so many labelled documents of each language at most.
SAMPLE_PER_LANGUAGE = 3000
#: Likelihood that each further language has to gain, in units of log(n-grams).
PENALTY = 4.0
ROUNDS = 12
UNKNOWN = "und"


def gram_cells(text: str) -> np.ndarray:
    """The cells of a text's n-grams. Case, digits, signs and the width of gaps do not count."""
    letters = np.frombuffer("".join(c if c.isalpha() else " " for c in text.lower()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    if not len(letters):
        return np.empty(0, np.int64)
    gap = letters == 32
    letters = np.concatenate([[32], letters[~gap | ~np.concatenate([[True], gap[:-1]])], [32]]).astype(np.uint64)
    cells, value = [], np.zeros(len(letters), np.uint64)
    for length in range(1, max(LENGTHS) + 1):
        size = len(letters) - length + 1
        if size < 1:
            break
        value = value[:size] * np.uint64(0x100000001B3) + letters[length - 1:] + np.uint64(length)
        if length in LENGTHS:
            cells.append(((value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)).astype(np.int64))
    return np.concatenate(cells)


@dataclass
class LanguageModel:
    """Likelihood of each cell in each language."""

    languages: tuple[str, ...]
    chances: np.ndarray

    def shares(self, text: str) -> dict[str, float]:
        """The languages of a text with their shares, largest first; none if it has no letter."""
        if not self.languages or not any(map(str.isalpha, text)):
            return {}
        counts = np.bincount(gram_cells(text), minlength=CELLS)
        used = np.flatnonzero(counts)
        counts, chances = counts[used].astype(float), self.chances[used]
        alone = counts @ np.log(chances)
        chosen, best = [int(alone.argmax())], float(alone.max())
        share, rest = np.ones(1), set(range(len(self.languages))) - {int(alone.argmax())}
        while rest:
            # The language most worth adding is the one that explains best what the chosen ones explain badly.
            mixed = chances[:, chosen] @ share
            options = sorted(rest)
            gain = counts @ np.log(0.9 * mixed[:, None] + 0.1 * chances[:, options])
            trial = [*chosen, options[int(gain.argmax())]]
            new, value = self.fit(counts, chances[:, trial])
            if value - best < PENALTY * np.log(counts.sum() + 1):
                break
            chosen, share, best = trial, new, value
            rest.discard(trial[-1])
        return {self.languages[chosen[i]]: float(share[i]) for i in np.argsort(-share, kind="stable")}

    @staticmethod
    def fit(counts: np.ndarray, chances: np.ndarray) -> tuple[np.ndarray, float]:
        """Shares by expectation-maximisation, and the log-likelihood that they reach."""
        share = np.full(chances.shape[1], 1 / chances.shape[1])
        for _ in range(ROUNDS):
            mixed = chances @ share
            share = share * (chances.T @ (counts / mixed)) / counts.sum()
        return share, float(counts @ np.log(chances @ share))


def train(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Learn the languages of labelled documents. Larger ones are thinned by a hash of the key."""
    labelled = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(F.col(text).alias("text"), F.col(language).alias("language"), F.col(key).alias("key"))
    sizes = {r["language"]: r["count"] for r in labelled.groupBy("language").count().collect()}
    if not sizes:
        return LanguageModel((), np.zeros((CELLS, 0)))
    languages = tuple(sorted(sizes))
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, SAMPLE_PER_LANGUAGE / sizes[k]))]), F.col("language"))
    sample = labelled.where(F.pmod(F.xxhash64(F.lit("language sample"), "key"), F.lit(1_000_000)) < share * 1_000_000)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for frame in frames:
            for body, name in zip(frame["text"], frame["language"]):
                sums[name] = sums.get(name, 0) + np.bincount(gram_cells(body), minlength=CELLS)
        for name, counts in sums.items():
            cells = np.flatnonzero(counts)
            yield pd.DataFrame({"language": name, "cell": cells, "n": counts[cells]})

    counted = sample.select("text", "language").mapInPandas(count, "language string, cell long, n long").groupBy("language", "cell").agg(F.sum("n").alias("n"))
    totals = np.full((CELLS, len(languages)), 0.2)
    for name, cell, n in counted.collect():
        totals[cell, languages.index(name)] += n
    return LanguageModel(languages, totals / totals.sum(axis=0))


def with_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, its share as ``score``, and all ``languages`` found with their shares.

    Only the text is read. A null text or one without a letter is of unknown language, with score 0.
    Columns of ``docs`` with one of these three names are replaced. Repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<struct<language:string,share:double>>")
    def shares(texts: pd.Series) -> pd.Series:
        found = (shared.value.shares(t) if isinstance(t, str) else {} for t in texts)
        return pd.Series([[{"language": k, "share": min(v, 1.0)} for k, v in x.items()] for x in found])

    first = F.get("languages", F.lit(0))
    return docs.withColumn("languages", shares(F.col(text))).withColumns({
        "lang_pred": F.coalesce(first["language"], F.lit(UNKNOWN)), "score": F.coalesce(first["share"], F.lit(0.0))})


def held_out(key: str = "doc_id") -> Column:
    """A third of all documents by a checksum of the key. A null key is not held out, and not learned from."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "lang")
    model = train(docs.where(~held_out()))
    return with_languages(docs.select("doc_id", "text", F.coalesce(held_out(), F.lit(False)).alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score", "languages")
