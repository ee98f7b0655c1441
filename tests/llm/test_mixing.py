from tessera.llm import mixing
from tests.llm.rows import corpus, documents, sentence


def water_filling(sizes):
    """Targets by the rule: share by weight, cap, and share the excess again until none is above."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        level = rest / (sum(weight[s] for s in names if s not in full) or 1)
        new = {s for s in names if s not in full and level * weight[s] > 3 * sizes[s]}
        if not new:
            return {s: 3 * sizes[s] if s in full else level * weight[s] for s in names}
        full |= new


def test_targets_and_takes(spark, tmp_path):
    rows = [(i, sentence(i, 10 + i % 37), "abcdefg"[i % 7] if i % 50 else "tiny") for i in range(600)]
    rows += [(1000 + i, sentence(i, 30), None) for i in range(20)] + [(2000, None, "a"), (2001, "", "empty"), (2002, " \n", "b"), (2003, "b c", "a"), (2003, "b c", "a")]
    folder = corpus(spark, tmp_path, rows)
    got = mixing.document_mix(spark, folder).collect()
    source, sizes, taken = {r[0]: r[2] for r in rows}, {}, {}
    for doc_id, text, name in rows:
        sizes[name] = sizes.get(name, 0) + len((text or "").split())
    targets = water_filling(sizes)
    for r in got:
        name = source[r.doc_id]
        assert (r.source_size, round(r.target, 6)) == (sizes[name], round(targets[name], 6))
        assert 0 <= r.taken <= 3 * r.size
        taken[name] = taken.get(name, 0) + r.taken
    assert all(abs(taken[s] - targets[s]) <= 1.5 for s in sizes)
    assert sorted(map(str, got)) == sorted(map(str, mixing.document_mix(spark, folder).collect()))


def test_plain_documents_are_drawn_before_documents_full_of_symbols(spark, tmp_path):
    rows = [(i, sentence(i, 20) + (" ####" * 20 if i % 2 else " w" * 20), "a") for i in range(800)] + [(9000 + i, sentence(i, 40), "b") for i in range(800)]
    got = mixing.document_mix(spark, corpus(spark, tmp_path, rows)).where("doc_id >= 9000 or doc_id < 800").collect()
    once = [r for r in got if r.doc_id < 800 and r.taken > r.size]
    assert sum(r.doc_id % 2 == 0 for r in once) > 2 * sum(r.doc_id % 2 for r in once)


def test_mixed_documents_have_as_many_words_as_the_mix_takes(spark):
    rows = [(i, f" {sentence(i, 5 + i % 9)}\n", "abc"[i % 3]) for i in range(90)]
    docs = documents(spark, rows)
    mixed = mixing.mixed_documents(docs).collect()
    texts = dict(r[:2] for r in rows)
    assert mixed[0].asDict().keys() == set(docs.columns)
    assert all(texts[r.doc_id].startswith(r.text) and r.n_chars == len(r.text) for r in mixed)
    assert abs(sum(len(r.text.split()) for r in mixed) - sum(len(t.split()) for t in texts.values())) <= 3
    assert mixing.mixed_documents(documents(spark, [])).count() == 0
