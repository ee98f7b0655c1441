"""Stretches of text that repeat the same words over and over.

A run is a stretch of words that repeats with some period at least four times
and can't be made longer. All runs of a text are found, whatever their period:

* Short periods are found by comparing the words directly.
* For longer ones, hashes pick positions at doubling scales. Whether a position
  is picked depends only on the words right after and around it, so within a run
  the picks repeat with its period. Two picks in a row with equal words after them
  propose their distance as a period.
* Stretches already known to repeat with a far shorter period are left out of the
  picking, where they would propose nothing but that period's multiples.

Every proposal is checked and extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shingles import mix

#: A run repeats its period so many times and has so many words at least.
TIMES, LEAST = 4, 6
#: Periods up to this one are found by direct comparison.
SHORT = 8
#: Bytes of text that are searched together; a longer text is searched alone.
TOGETHER = 1 << 20
RUN = "struct<start:long,length:long,period:long>"


def stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of true values start and end."""
    edges = np.flatnonzero(np.diff(same.view(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` values in a row."""
    blocks = np.resize(values, (-(-len(values) // width), width))
    ahead, behind = pick.accumulate(blocks, axis=1).ravel(), pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return pick(behind[:count], ahead[width - 1:width - 1 + count])


def picked(hashes: np.ndarray, width: int, known: np.ndarray) -> np.ndarray:
    """Positions with the smallest hash among some ``width`` neighbours in a row, known stretches left out."""
    top = np.uint64(2**64 - 1)
    hashes = np.where(known, top, hashes)
    least = sliding(hashes, width, np.minimum)
    reached = sliding(np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)]), width, np.maximum)
    return np.flatnonzero((hashes == reached) & ~known)


def proposals(hashes: np.ndarray, places: np.ndarray, scale: int) -> Iterator[tuple[int, int, int]]:
    """``(low, high, period)``: each word from low to high equals the one a period later."""
    order = np.argsort(hashes[places], kind="stable")
    first, second = places[order[:-1]], places[order[1:]]
    apart = second - first
    pairs = (hashes[first] == hashes[second]) & (apart > scale // 2) & (apart <= scale)
    if not pairs.any():
        return
    first, apart = first[pairs], apart[pairs]
    order = np.lexsort((first, apart))
    first, apart = first[order], apart[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(apart) != 0) | (np.diff(first) > scale)]))
    last = np.append(new[1:], len(first)) - 1
    yield from zip(first[new].tolist(), (first[last] + scale).tolist(), apart[new].tolist())


def extended(words: np.ndarray, low: int, high: int, period: int) -> tuple[int, int]:
    """The whole stretch around low to high in which words equal those a period later."""
    unlike = np.flatnonzero(words[low:high] != words[low + period:high + period])
    if len(unlike):  # equal hashes of unequal words
        high = low + int(unlike[0])
    step = 16
    while high + period < len(words):
        there = words[high + period:high + period + step]
        unlike = np.flatnonzero(words[high:high + len(there)] != there)
        if len(unlike):
            high += int(unlike[0])
            break
        high, step = high + len(there), step * 2
    step = 16
    while low > 0:
        there = words[max(low - step, 0):low]
        unlike = np.flatnonzero(there != words[low - len(there) + period:low + period])
        if len(unlike):
            low += int(unlike[-1]) + 1 - len(there)
            break
        low, step = low - len(there), step * 2
    return low, high


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """``(start, end, period)`` of all runs, by start and period. ``words`` are numbers, equal for equal words.

    Several texts can stand in a row with a number of its own between them;
    ``longest`` is the length of the longest.
    """
    found: dict[tuple[int, int], int] = {}
    for period in range(1, min(SHORT, longest // TIMES) + 1):
        low, high = stretches(words[:-period] == words[period:])
        enough = high - low + period >= max(LEAST, TIMES * period)
        for run in zip(low[enough].tolist(), (high[enough] + period).tolist()):
            found.setdefault(run, period)
    hashes, scale = mix(words.astype(np.uint64) + np.uint64(1)), 1
    while scale < longest // TIMES:
        hashes = mix(hashes[:-scale] * np.uint64(0x5851F42D4C957F2D) + hashes[scale:])
        scale *= 2
        if scale <= SHORT:
            continue
        known = np.zeros(len(hashes) + 1, np.int32)
        for (start, end), period in found.items():
            if period * 4 <= scale <= end - start:
                known[start] += 1
                known[end - scale + 1] -= 1
        places = picked(hashes, scale // 2, np.cumsum(known[:-1]) > 0)
        done: dict[int, int] = {}
        for low, high, period in proposals(hashes, places, scale):
            if low < done.get(period, 0):
                continue
            low, high = extended(words, low, high, period)
            done[period] = high
            if high - low + period >= TIMES * period:
                found.setdefault((low, high + period), period)
    return sorted((start, end, period) for (start, end), period in found.items())


def described(texts: list[list[bytes]]) -> Iterator[tuple[list[dict], dict | None, bytes]]:
    """Per text its runs, the strongest of them, and the text without repetitions."""
    sizes = np.array([len(t) for t in texts])
    numbers = pa.array([w for t in texts for w in (*t, b"")], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    begins = np.cumsum(sizes + 1) - sizes - 1
    numbers[begins + sizes] = -np.arange(2, len(texts) + 2)
    runs = find_runs(numbers, int(sizes.max(initial=0)))
    owners = np.searchsorted(begins, [r[0] for r in runs], side="right") - 1
    of: dict[int, list[tuple[int, int, int]]] = {}
    for owner, (start, end, period) in zip(owners.tolist(), runs):
        of.setdefault(owner, []).append((start - int(begins[owner]), end - start, period))
    for i, words in enumerate(texts):
        if i not in of:
            yield [], None, b" ".join(words)
            continue
        kept = np.zeros(len(words) + 1, np.int64)
        for start, length, period in of[i]:
            kept[start + period] += 1
            kept[start + length] -= 1
        left = b" ".join([words[k] for k in np.flatnonzero(np.cumsum(kept[:-1]) == 0)])
        rows = [dict(zip(("start", "length", "period"), r)) for r in of[i]]
        yield rows, max(rows, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"])), left


def with_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document ``runs`` (by start and period), the ``strongest`` (most repetitions) and the text ``collapsed``.

    Positions count words, split at white space. ``collapsed`` keeps the first
    period of each run and joins words by one space. A null or empty text has no
    runs and an empty ``collapsed``. Repeated rows stay repeated.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))]
        for batch in batches:
            bodies, texts = batch.column("body").to_pylist(), []
            size = np.array([len(b or b"") for b in bodies])
            # Texts of like length are searched together, so that few are searched at scales beyond their own.
            order = np.argsort(size, kind="stable")
            for some in np.split(order, np.flatnonzero(np.diff(np.cumsum(size[order]) // TOGETHER)) + 1):
                texts = [(bodies[i] or b"").split() for i in some]
                runs, strongest, collapsed = zip(*described(texts))
                yield pa.record_batch([batch.column("key").take(pa.array(some)), pa.array(runs, kinds[0]), pa.array(strongest, kinds[0].value_type),
                                       pa.array(collapsed, pa.binary()).cast(pa.string())], ["key", "runs", "strongest", "collapsed"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("body"))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(search, f"key {kind}, runs array<{RUN}>, strongest {RUN}, collapsed string").withColumnRenamed("key", key)


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs and the strongest run per document, with checksums of all runs and of the collapsed text."""
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return with_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.floor(F.lit(1000) * F.col("strongest.length") / F.col("strongest.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
