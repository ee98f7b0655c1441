import hashlib
import random
import re
import time

from tessera.llm import personal_data
from tests.llm.rows import corpus, sentence

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number):
    total = 0
    for i, digit in enumerate(map(int, reversed(number))):
        total += digit if i % 2 == 0 else (2 * digit - 9 if digit > 4 else 2 * digit)
    return total % 10 == 0


def passes(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in text.split(".")),
            "card": lambda: 14 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 10 <= len(digits) <= 15}[kind]()


def plain(text):
    found = [(m.start(), n, kind, m.end()) for n, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if passes(kind, m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def test_pattern_spans_match_a_plain_scan():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choices("0124 .-+()@a_é", k=rng.randint(1, 60)))
        found = sorted(personal_data.plain_spans(text), key=lambda s: (s[0], personal_data.KINDS.index(s[2])))
        assert personal_data.listed(found) == plain(text), text


#: Invented contacts written in ways that the patterns miss.
ODD_SPELLINGS = {
    "please call (327) 555-0196 now": (12, 26, "phone"),
    "my phone is 212-555-0188.": (12, 24, "phone"),
    "write to joe.x (at) mail.example.com today": (9, 36, "email"),
    "mail me: kim [at] example [dot] org": (9, 35, "email"),
    "you can write to rosa at works dot example dot net today": (17, 50, "email"),
    f"{'x' * 200} joe.x (at) mail.example.com {'y' * 200}": (201, 228, "email"),
}


def test_the_model_finds_odd_spellings_and_leaves_plain_text_alone():
    model = personal_data.contact_model()
    for (_, spans), want in zip(personal_data.all_spans(list(ODD_SPELLINGS), model), ODD_SPELLINGS.values()):
        assert spans == [want]
    clean = [sentence(3), "In 1999 and 2003 we had 12 of 144.", "Pages 415 to 555, line 22, version 2.14.3", "12 12 12 12 12", "met at noon (at home) on 3 May", "Look at this dot and at that dot too"]
    assert all(not spans for _, spans in personal_data.all_spans(clean, model))


def test_long_runs_without_spaces_take_no_longer():
    begin = time.perf_counter()
    assert not list(personal_data.windows("漢" * 300_000)) and not personal_data.plain_spans("漢" * 300_000)
    assert time.perf_counter() - begin < 1


def test_documents(spark, tmp_path):
    texts = [None, "", "é😀 ann.lee@mail.example.com and 192.0.2.44", "+1 (327) 555-0143, 4111 1111 1111 1111", "x" * 300_000 + "@", "1" * 300_000, sentence(1, 9000)]
    got = {r.doc_id: r for r in personal_data.document_personal_data(spark, corpus(spark, tmp_path, list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts[:4]):
        assert got[i].base_sha256 == hashlib.sha256(plain(text or "").encode()).hexdigest()
        assert got[i].spans == plain(text or "")
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for _, r in sorted(got.items())] == [
        (0, 0, 0, 0), (0, 0, 0, 0), (1, 1, 0, 0), (0, 0, 1, 1), (0, 0, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0)]
