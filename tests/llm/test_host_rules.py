import re
from collections import Counter

from tessera.llm import host_rules
from tests.llm.rows import corpus, documents, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts, repeated = Counter(windows), set()
    for i, window in enumerate(windows):
        if counts[window] > 1:
            repeated.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_measures_match_plain_python(spark, tmp_path):
    passage = "one two three four five six seven eight nine "
    texts = [None, "", " \n\t", "é 😀 ü", passage * 3, passage + "x " + passage, "a\nb\n\na\n b\n", "a " * 30, "## $$ %% " + passage,
             sentence(1, 400), "one\x0btwo\x0cthree\xa0four", "x" * 5000]
    got = host_rules.document_quality(spark, corpus(spark, tmp_path, list(enumerate(texts)))).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got} == {
        i: measures(t) for i, t in enumerate(texts)}
    for r in got:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_a_doubted_host_is_held_to_stricter_limits_but_keeps_clean_documents(spark):
    some_symbols = sentence(5, 40) + " " + "#" * 18
    bad = [(100 + i, "too short", "bad") for i in range(60)]
    good = [(200 + i, sentence(i, 40), "good") for i in range(60)]
    docs = documents(spark, [*bad, *good, (1, some_symbols, "bad"), (2, some_symbols, "good"), (3, sentence(3, 40), "bad"), (4, sentence(4, 40), None)])
    kept = {r.doc_id for r in host_rules.keep_good(docs).collect()}
    assert kept == {2, 3, 4, *range(200, 260)}


def test_no_documents_and_columns_with_names_of_its_own(spark):
    assert host_rules.keep_good(documents(spark, [])).count() == 0
    docs = documents(spark, [(1, sentence(1, 40))]).selectExpr("*", "1 as words", "2 as host", "3 as kept", "4 as n_words", "5 as failure_rate")
    assert host_rules.keep_good(docs).collect() == docs.collect()
