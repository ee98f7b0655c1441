import hashlib
import random
import re

from tessera.llm import credentials
from tests.llm.rows import corpus, documents

BASE = {
    "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A), lambda m: len(m[2]) >= 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32),
}
#: An invented random string, like a key without a name.
OPAQUE = "Zk3" + "aB9" * 12


def plain(text):
    found = sorted((m.start(), n, kind, m.end()) for n, (kind, (pattern, ok)) in enumerate(BASE.items()) for m in pattern.finditer(text or "") if ok(m))
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in found)


def test_plain_secrets_match_a_scan_in_python(spark, tmp_path):
    rng = random.Random(4)
    parts = ["token", "Password", "api_key", "apikey", "=", ":", " ", '"', "'", "abcdef12", "x", "é", "😀", "AKIA", "ABCD1234EFGH", "0123456789abcdef", "\n", "-"]
    texts = [None, "", "token = secret: abcdefghij", *("".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(400))]
    got = credentials.document_secrets(spark, corpus(spark, tmp_path, list(enumerate(texts)))).collect()
    for r in got:
        want = plain(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(want.encode()).hexdigest(), texts[r.doc_id]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(want.count(k + ":") for k in BASE)
        assert set(want.split(",")) <= set(r.spans.split(","))


def test_weak_parts_count_only_together(spark, tmp_path):
    far = "the " * 100
    texts = [f"user=alice {OPAQUE}", f"user=alice {far}{OPAQUE}", OPAQUE, "user=alice", "https://db.example.com/x",
             f"https://db.example.com/x login: bob {OPAQUE}", f"https://db.example.com/x {OPAQUE}", f"user=alice\n{'the ' * 50}{OPAQUE}"]
    got = {r.doc_id: r.spans for r in credentials.document_secrets(spark, corpus(spark, tmp_path, list(enumerate(texts)))).collect()}
    kinds = {i: [s.split(":")[0] for s in spans.split(",")] if spans else [] for i, spans in got.items()}
    assert kinds == {0: ["login", "opaque"], 1: [], 2: [], 3: [], 4: [], 5: ["endpoint", "login", "opaque"], 6: [], 7: ["login", "opaque"]}


def test_no_part_completes_itself(spark):
    texts = [f"client_id={OPAQUE}", "user: bob wrote /articles/2020/Some-Long-Title-About-Cats-And-Dogs today", "login: ann read Some-Very-Long-Title-Of-A-Page-2020 twice",
             f"user=alice https://example.com/files/{OPAQUE}", f"user=alice /var/lib/{OPAQUE}", "the " * 200_000 + f"client_id={OPAQUE}"]
    docs = documents(spark, list(enumerate(texts)))
    assert [r.text for r in credentials.redacted(docs).orderBy("doc_id").collect()] == texts


def test_redaction_replaces_spans_and_keeps_every_document(spark):
    rows = [(1, f"é user=alice {OPAQUE}!"), (2, None), (3, "clean"), (4, "token=" + "0123456789abcdef" * 3 + " end"), (4, "another text"), (3, "clean")]
    got = sorted((r.doc_id, r.text or "", r.n_chars or 0) for r in credentials.redacted(documents(spark, rows)).collect())
    texts = [(1, "é [secret] [secret]!"), (2, ""), (3, "clean"), (3, "clean"), (4, "[secret] end"), (4, "another text")]
    assert got == sorted((i, t, len(t)) for i, t in texts)
    assert credentials.redacted(documents(spark, [])).count() == 0
