"""Models whose held-out predictions have to beat simple ones."""

import math

import numpy as np
from pyspark.sql import functions as F

from tessera.operators import softmax
from tessera.plans import modelling
from tests.conftest import data_root


def test_training_stops_at_the_least_validation_loss(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 12))
    y = np.argmax(x[:, :3] + rng.gumbel(size=(400, 3)), axis=1)
    part = np.where(np.arange(400) < 60, "train", np.where(np.arange(400) < 200, "validation", "test"))
    rows = spark.createDataFrame([(x[i].tolist(), int(y[i]) * 10, str(part[i])) for i in range(400)], "x array<double>, y int, part string")
    head = softmax.train(rows, "x", "y", "part", penalty=0.01)
    best = int(np.argmin(head.losses))
    assert head.classes == [0, 10, 20] and best < len(head.losses) - 1 == best + softmax.PATIENCE
    p = softmax.shares(x[part == "validation"], head.weights)
    assert math.isclose(-np.log(p[np.arange(len(p)), y[part == "validation"]]).mean(), head.losses[best], rel_tol=1e-9)
    got = head.predict(rows.where("part = 'test'"), "x").agg(F.avg((F.col("y") == F.col("predicted")).cast("int"))).first()[0]
    assert got > 0.45


def test_embedding_head_beats_the_most_frequent_label(spark, tmp_path):
    rng = np.random.default_rng(8)
    centres, label = rng.normal(size=(5, 16)), rng.integers(0, 5, 900)
    vectors = centres[label] + 1.5 * rng.normal(size=(900, 16))
    rows = [(i, vectors[i].tolist(), int(label[i])) for i in range(900)] + [(900, None, 9)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = modelling.embedding_head_classifier(spark, str(tmp_path)).toPandas()
    assert got["vec_id"].is_unique and len(got) == np.ceil(np.bincount(label) / 5).sum()
    assert (got["label"] == got["predicted"]).mean() >= 2.5 * got["label"].value_counts(normalize=True).max()


def test_loan_grades(spark):
    folder = f"{data_root()}/sf0.1"
    got = modelling.loan_grade_model(spark, folder).toPandas()
    sizes = {r["grade"]: r["count"] for r in modelling.accepted_loan_cleaning(spark, folder).where("grade is not null").groupBy("grade").count().collect()}
    held = got["grade"].value_counts()
    assert got["loan_id"].is_unique and all(abs(held[g] - n / 5) <= 1 for g, n in sizes.items())
    p = np.stack(got["probabilities"])
    assert p.shape[1] == len(sizes) and np.allclose(p.sum(axis=1), 1) and (got["predicted"] == np.array(sorted(sizes))[p.argmax(axis=1)]).all()
    assert (got["grade"] == got["predicted"]).mean() >= held.max() / held.sum() + 0.05
