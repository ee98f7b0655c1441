import os

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import languages
from tests.conftest import data_root

#: Two invented languages by the sounds that their words are made of.
SOUNDS = {"xa": ("ka", "lo", "mi", "tu"), "yb": ("sch", "en", "ver", "ung")}


def text(language, seed, words=60):
    sounds = SOUNDS[language]
    return " ".join("".join(sounds[(seed * 31 + i * k) % 4] for k in range(1, 2 + i % 3)) for i in range(words))


def test_mixtures_and_odd_texts(spark):
    rows = [(i, text(lang, i), lang) for i in range(60) for lang in SOUNDS] + [(900, None, "xa"), (901, "", "yb"), (902, "ka lo", None)]
    model = languages.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ("xa", "yb")
    assert list(model.shares(text("xa", 77))) == ["xa"]
    mixed = model.shares(text("xa", 5, 300) + " " + text("yb", 5, 100))
    assert list(mixed) == ["xa", "yb"] and 0.35 < mixed["xa"] < 0.75 and abs(sum(mixed.values()) - 1) < 1e-6
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 !? \n"), (4, text("yb", 3)), (5, "日本語")], "doc_id long, text string")
    got = {r.doc_id: r for r in languages.with_languages(docs, model).collect()}
    assert [got[i].lang_pred for i in range(1, 5)] == ["und", "und", "und", "yb"]
    assert got[1].score == 0 and got[4].score == 1 and got[5].lang_pred in SOUNDS


def test_counts_equal_a_plain_sum_when_some_files_have_no_labels(spark, tmp_path):
    rows = [(i, text(lang, i), lang) for i in range(20) for lang in SOUNDS]
    for n, part in enumerate([rows[:7], [(i, t, None) for i, t, _ in rows], rows[7:] + [(99, text("xa", 1), "xa")] * 2, []]):
        spark.createDataFrame(part, "doc_id long, text string, lang string").coalesce(1).write.parquet(f"{tmp_path}/{n}")
    model = languages.train(spark.read.parquet(*(f"{tmp_path}/{n}" for n in range(4))))
    for n, lang in enumerate(model.languages):
        counts = sum(np.bincount(languages.gram_cells(t), minlength=languages.CELLS) for _, t, x in rows + [(99, text("xa", 1), "xa")] * 2 if x == lang) + 0.2
        assert np.allclose(model.chances[:, n], counts / counts.sum())


def test_without_labels_every_language_is_unknown(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert languages.with_languages(docs, languages.train(docs)).first().lang_pred == "und"


def test_held_out_accuracy(spark, sf001):
    got = languages.document_languages(spark, sf001)
    labels = spark.read.parquet(os.path.join(data_root(), "sf0.01", "documents.parquet")).select("doc_id", "lang").where("lang is not null")
    right = got.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98
