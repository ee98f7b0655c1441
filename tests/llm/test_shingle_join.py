import random

import numpy as np
import pyarrow as pa

from tessera.llm import shingle_join
from tessera.llm.components import components
from tessera.llm.shingles import shingle_sets
from tests.llm.rows import corpus, documents, sentence

SPACE = " \t\n\x0b\x0c\r"


def plain_set(text):
    for c in SPACE[1:]:
        text = text.replace(c, " ")
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in text.split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def brute_force(rows):
    """Each row's set size and the smallest doc_id of its component, by comparing all pairs."""
    sets, owner = [plain_set(t or "") for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and owner[i] != owner[j]:
                owner = [owner[j] if o == owner[i] else o for o in owner]
    return sorted((d, len(sets[i]), min(rows[j][0] for j in range(len(rows)) if owner[j] == owner[i])) for i, (d, _) in enumerate(rows))


def near_copies():
    """Copies with more and more words changed, chains, shared passages, short and odd texts."""
    rng, rows = random.Random(2), []
    for base in range(6):
        words = sentence(base, 80).split()
        for _ in range(25):
            copy = words[:]
            for _ in range(rng.choice((0, 0, 1, 2, 3, 4))):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
            rows.append(" ".join(copy))
            words = copy if base % 2 else words
    passage = sentence(77, 40)
    rows += [f"{sentence(200 + i, 15)} {passage} {sentence(300 + i, 15)}" for i in range(40)]
    rows += [None, "", " \n", "one", "ONE", "one two", "two one", "one two three four five", "One\ttwo three\nfour  five", "é É", "é é", "a " * 500, "a " * 7]
    rng.shuffle(rows)
    return [(1000 - i, t) for i, t in enumerate(rows)]


def test_sets_equal_plain_python():
    texts = [t or "" for _, t in near_copies()]
    for text, found in zip(texts, shingle_sets([t.encode() for t in texts])):
        assert len(found) == len(plain_set(text)), text


def test_first_shingles_of_linked_sets_meet():
    rng, classes = np.random.default_rng(1), np.random.default_rng(2).integers(0, 9, 1 << 20).astype(np.uint8)
    for size in (1, 2, 3, 4, 7, 8, 100, 101):
        a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        for drop in range(size // 4 + 1):
            b = np.sort(rng.permutation(a)[drop:])
            assert set(shingle_join.first_shingles(a, classes)) & set(shingle_join.first_shingles(b, classes))


def test_groups_equal_brute_force(spark, tmp_path):
    rows = near_copies()
    got = shingle_join.document_groups(spark, corpus(spark, tmp_path, rows)).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_one_document_of_each_group_stays(spark):
    rows = near_copies()
    docs = documents(spark, [*rows, rows[0], (5, None), (5, "alone here")]).selectExpr("*", "1 as text_hash", "2 as set_id")
    kept = shingle_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    groups = brute_force([*rows, (5, None), (5, "alone here")])
    assert sorted(r.doc_id for r in kept.collect()) == sorted(d for d, size, first in groups if d == first or not size)
    assert shingle_join.one_of_each_group(documents(spark, [])).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(3, 3), (161, 162)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in (7, *range(20, 60))}, 3: 3, 161: 161, 162: 161}


def test_sets_of_one_group_and_common_shingles(spark, tmp_path, monkeypatch):
    """Sets that differ only in frequent words share their first shingles; of these groups some sets are linked and some are not."""
    monkeypatch.setattr(shingle_join, "COMMON", 4)
    tails = [sentence(500 + i, 9) for i in range(8)]
    fillers = [(i, f"{tails[i % 8]} . {tails[i * 3 % 8]}") for i in range(60)]
    heads = [sentence(900 + i, 16) for i in range(3)]
    rows = [(100 + 50 * h + 7 * a + b, f"{head} | {tails[a]} | {tails[b]}") for h, head in enumerate(heads) for a in range(6) for b in range(a % 3, 7, 2)]
    rows = fillers + rows
    got = shingle_join.document_groups(spark, corpus(spark, tmp_path, rows)).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_texts_are_hashed_about_a_megabyte_at_a_time():
    texts = [b"some words " * 2000] * 300
    parts = [part for _, part in shingle_join.steps(pa.array(texts))]
    assert [t for part in parts for t in part] == texts
    assert max(sum(map(len, part)) for part in parts) < 1.1 * 2**20
