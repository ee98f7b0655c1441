import corpus_pipeline
from tests.llm.rows import corpus, sentence


def test_stages_pass_on_documents_and_the_last_packs_them(spark, tmp_path):
    rows = [(i, sentence(i, 50) + (" token=0123456789abcdef" if i == 3 else ""), "abc"[i % 3]) for i in range(60)]
    rows += [(100 + i, sentence(i, 50), "a") for i in range(0, 60, 6)] + [(200, "too short", "b"), (201, None, None)]
    folder = corpus(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        path = f"{tmp_path}/{name}"
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = docs
    assert all(kept[name].columns == columns for name, _ in corpus_pipeline.STAGES[:-1])
    ids = {name: sorted(r.doc_id for r in kept[name].collect()) for name in kept}
    assert ids["quality_rules"] == sorted(r[0] for r in rows if r[0] < 200)
    assert ids["near_duplicates"] == ids["secrets"] == list(range(60))
    assert kept["secrets"].where("doc_id = 3").first().text.endswith(" [secret]")
    assert set(ids["packing"]) == set(ids["source_mix"]) <= set(range(60))
    assert corpus_pipeline.run(spark, folder).count() == len(ids["packing"])
