import hashlib
import random

import pytest

from tessera.llm import conversation_tree

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(rows):
    """Every node from the list of all beginnings."""
    talks = {}
    for conv_id, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        talks.setdefault(conv_id, []).append((role or "", text or ""))
    members = {}
    for conv_id, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        ends = sorted(c for c in convs if len(talks[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
                    sum(not any(len(m) > len(n) and m[:len(n)] == n for m in below) for n in below),
                    sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=str)


def made_up(rng, talks):
    """Conversations made up for the test; a third is the same one, and many begin alike."""
    rows = []
    for c in range(talks):
        same = c % 3 == 0
        for t in range(5 if same else rng.randint(1, 7)):
            rows.append((c * 7 - 50, t, "user" if t % 2 == 0 else "assistant", f"same {t}" if same else rng.choice(["yes", "no", "é" * t])))
    return rows


@pytest.mark.parametrize("looks", [1, 3, 1000])
def test_tree_equals_brute_force(spark, monkeypatch, looks):
    monkeypatch.setattr(conversation_tree, "LOOKS", looks)
    monkeypatch.setattr(conversation_tree, "PIECE", 40)
    rows = made_up(random.Random(looks), 130)
    rows += [(900, None, None, None), (900, 3, "user", None), (900, 3, "user", "b"), (900, 3, "user", "a"), (901, 0, "", ""), (None, 1, "user", "lost")]
    rows += [(902, 1, "user", "twice")] * 2 + [(903, t, "user", "on and on") for t in range(150)] + [(904, t, "user", "on and on") for t in range(90)]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' path", "1 shard").repartition(5)
    assert sorted(map(tuple, conversation_tree.conversation_tree(table).collect()), key=str) == brute_force(rows)


def test_no_conversations(spark):
    assert conversation_tree.conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_conversations_without_turns(spark):
    lists = spark.createDataFrame([(4, []), (2, [])], "conv_id long, turns array<struct<key:string,length:int>>")
    assert [tuple(r) for r in conversation_tree.tree_nodes(lists).collect()] == [(2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,4").hexdigest())]
