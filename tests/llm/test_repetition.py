import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm import repetition


def brute_force(words):
    """All (start, length, period) by trying every period, smallest first."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted((i, j - i, q) for (i, j), q in found.items())


def library(words):
    numbers = np.unique(np.array(words), return_inverse=True)[1].astype(np.int64) if words else np.zeros(0, np.int64)
    return [(a, b - a, q) for a, b, q in repetition.find_runs(numbers, len(words))]


def block(rng, size, depth):
    """Words that may themselves repeat, so that runs lie in runs."""
    if depth == 0 or size < 8:
        return [rng.choice("abcd") for _ in range(size)]
    part = block(rng, rng.randint(1, size), depth - 1)
    return (part * size)[:size - rng.randint(0, 2)] + [rng.choice("abx") for _ in range(2)]


def test_runs_equal_brute_force():
    rng = random.Random(4)
    for n in range(600):
        period = rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 32, 33, 40])
        unit = block(rng, period, rng.randint(0, 3))
        words = block(rng, 20, 1) + (unit * 12)[:int(period * rng.uniform(3.7, 9))] + block(rng, rng.randint(0, 60), 2)
        assert library(words) == brute_force(words), words


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.text("ab", min_size=1, max_size=40), st.integers(1, 8)), max_size=6))
def test_runs_of_repeated_pieces(pieces):
    words = [c for piece, times in pieces for c in piece * times]
    assert library(words) == brute_force(words)


def test_report(spark):
    long = ["x"] + [f"w{i % 3001}" for i in range(40_000)]
    texts = ["a b a b a b a b c", None, "", " \t\n", "é é é é é é", "é é é é é", "a b " * 6, "\n".join(long), "a b c d " * 5 + "d " * 9, "a b a b a b a b c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 runs", "2 key").repartition(3)
    got = {r["doc_id"]: r for r in repetition.run_report(docs).collect()}
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = brute_force(words) if len(words) < 100 else [(1, 40_000, 3001)]
        dropped = {k for a, n, q in runs for k in range(a + q, a + n)}
        left = " ".join(w for k, w in enumerate(words) if k not in dropped)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        assert tuple(got[i]) == (i, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                                 hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest(), hashlib.sha256(left.encode()).hexdigest())


def test_no_documents(spark):
    assert repetition.run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
