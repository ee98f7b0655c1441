import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import metrics, preprocess, sampling
from tessera.plans import evaluation as ev
from tests.compare import assert_same

CASES = [
    ("class_balance_weights", ev.CLASS_BALANCE_WEIGHTS_SQL, ["SK_ID_CURR"]),
    ("train_statistic_impute", ev.TRAIN_STATISTIC_IMPUTE_SQL, ["SK_ID_CURR"]),
    ("population_standardize", ev.POPULATION_STANDARDIZE_SQL, ["SK_ID_CURR"]),
    ("ordinal_encode", ev.ORDINAL_ENCODE_SQL, ["SK_ID_CURR"]),
    ("label_and_onehot_encode", ev.LABEL_AND_ONEHOT_ENCODE_SQL, ["SK_ID_CURR"]),
    ("top_k_by_score", ev.TOP_K_BY_SCORE_SQL, ["SK_ID_CURR"]),
    ("confusion_table", ev.CONFUSION_TABLE_SQL, ["actual", "predicted"]),
    ("roc_pr_curves", ev.ROC_PR_CURVES_SQL, ["threshold"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_evaluation_job_matches_sql(spark, sf001, duck_sf001, name, sql, key):
    got = getattr(ev, name)(spark, sf001)
    assert_same(got, duck_sf001.sql(sql), key=key)


def test_split_counts_are_exact_and_partitioning_free(spark, sf001):
    parts = ev.stratified_split(spark, sf001)
    counts = {(r.TARGET, r.part): r["count"] for r in parts.groupBy("TARGET", "part").count().collect()}
    for cls in (0, 1):
        m = sum(v for (c, _), v in counts.items() if c == cls)
        test = math.ceil(0.2 * m)
        assert counts[(cls, "test")] == test
        assert counts[(cls, "validation")] == math.ceil(0.2 * (m - test))
    apps = spark.read.parquet(sf001 + "/applications.parquet").select("SK_ID_CURR", "TARGET").repartition(7)
    again = sampling.stratified_split(apps, "TARGET", ["SK_ID_CURR"], ev.SPLIT_SEED)
    a = {r.SK_ID_CURR: r.part for r in parts.collect()}
    b = {r.SK_ID_CURR: r.part for r in again.collect()}
    assert a == b


def test_folds_balanced_per_class_and_repeat(spark, sf001):
    folds = ev.fold_assignment(spark, sf001, k=5, repeats=3)
    apps = spark.read.parquet(sf001 + "/applications.parquet").select("SK_ID_CURR", "TARGET")
    sizes = folds.join(apps, "SK_ID_CURR").groupBy("repeat", "TARGET", "fold").count().collect()
    by = {}
    for r in sizes:
        by.setdefault((r.repeat, r.TARGET), []).append(r["count"])
    for v in by.values():
        assert len(v) == 5 and max(v) - min(v) <= 1
    r1 = {r.SK_ID_CURR: r.fold for r in folds.where("repeat = 1").collect()}
    r2 = {r.SK_ID_CURR: r.fold for r in folds.where("repeat = 2").collect()}
    assert r1 != r2


def test_unshuffled_folds_follow_key_order(spark):
    df = spark.createDataFrame([(i, 0) for i in range(10)], "k long, y int")
    got = {r.k: r.fold for r in sampling.fold_assignment(df, "y", "k", k=5, repeats=1, shuffle=False).collect()}
    assert got == {i: i * 5 // 10 for i in range(10)}


def test_key_hash_sample_bounds(spark, sf001):
    apps = spark.read.parquet(sf001 + "/applications.parquet")
    N = apps.count()
    n = N // 3
    kept = sampling.key_hash_sample(apps, n, 5, key=["SK_ID_CURR"]).count()
    assert abs(kept - n) <= 4 * math.sqrt(n * (1 - n / N))
    assert sampling.key_hash_sample(apps, N + 1, 5).count() == N


def test_ordinal_encode_fails_on_undeclared_level(spark):
    df = spark.createDataFrame([(1, "A"), (2, "Z")], "k int, g string")
    with pytest.raises(preprocess.UndeclaredLevel, match="Z"):
        preprocess.ordinal_encode(df, "g", ["A", "B"], "code")


def test_feature_matrix_fitted_on_train_only(spark, sf001):
    fm = ev.feature_matrix(spark, sf001)
    rows = fm.where(F.col("TARGET").isNotNull()).select("features").collect()
    x = np.array([r.features for r in rows])
    names = fm.first().feature_names
    for i, n in enumerate(names):
        if n.startswith("num__"):
            assert abs(x[:, i].mean()) < 1e-9 and abs(x[:, i].std() - 1) < 1e-9
    assert fm.count() == spark.read.parquet(sf001 + "/applications.parquet").count()
    model = ev.feature_matrix_model(spark, sf001)
    assert preprocess.FeatureMatrixModel.from_json(model.to_json()) == model


def _brute(pairs, t):
    tp = sum(1 for y, p in pairs if y == 1 and p > t)
    pp = sum(1 for _, p in pairs if p > t)
    pos = sum(1 for y, _ in pairs if y == 1)
    prec = tp / pp if pp else 1.0
    rec = tp / pos if pos else 0.0
    return prec, rec


def test_threshold_sweep_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    pairs = [(int(rng.random() < 0.3), float(round(rng.random(), 2))) for _ in range(300)] + [(1, 0.5), (0, 1.0)]
    df = spark.createDataFrame(pairs, "label int, probability double")
    got = metrics.threshold_sweep(df).collect()
    assert len(got) == 101
    for r in got:
        prec, rec = _brute(pairs, r.threshold)
        assert math.isclose(r.precision, prec) and math.isclose(r.recall, rec)
    best = max(got, key=lambda r: (r.f1, -r.threshold))
    assert all(r.best_threshold == best.threshold for r in got)


def test_label_metrics_against_counts(spark):
    pairs = [(1, 0.9), (1, 0.2), (0, 0.7), (0, 0.1), (0, 0.5)]
    df = spark.createDataFrame(pairs, "label int, probability double")
    got = {r.metric: r.value for r in metrics.label_metrics(df).collect()}
    assert math.isclose(got["accuracy"], 3 / 5)
    assert math.isclose(got["precision"], 0.5) and math.isclose(got["recall"], 0.5)
    assert math.isclose(got["balanced_accuracy"], (0.5 + 2 / 3) / 2)
    assert math.isclose(got["roc_auc"], 4 / 6)


def test_regression_metrics_against_numpy(spark, sf001):
    preds = ev.rate_predictions(spark, sf001).toPandas()
    e = preds.actual - preds.prediction
    got = {r.metric: r.value for r in ev.regression_metrics(spark, sf001).collect()}
    assert math.isclose(got["mse"], float((e ** 2).mean()))
    assert math.isclose(got["median_ae"], float(np.median(np.abs(e))))
    assert math.isclose(got["r2"], 1 - float((e ** 2).sum() / ((preds.actual - preds.actual.mean()) ** 2).sum()))


def test_residual_bins_cover_all_rows(spark, sf001):
    bins = ev.residual_diagnostics(spark, sf001).collect()
    assert sum(b.rows for b in bins) == ev.rate_predictions(spark, sf001).count()
    assert all(0 <= b.bin <= 9 for b in bins)


def test_majority_baseline_predicts_train_majority(spark, sf001):
    out = ev.majority_baseline(spark, sf001)
    assert {r.predicted for r in out.collect()} == {0}


def test_resample_draws_classes_alike(spark):
    df = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(3000)] + [(9999, None)], "id long, y int")
    got = sampling.class_balanced_resample(df, "y", "id", seed=5)
    rows = {r.id: r.draws for r in got.collect()}
    assert len(rows) == 3000 and sum(rows.values()) == 3000
    assert abs(sum(n for i, n in rows.items() if i % 10 == 0) - 1500) <= 4 * (3000 / 4) ** 0.5
    assert {r.id: r.draws for r in sampling.class_balanced_resample(df.repartition(7), "y", "id", seed=5).collect()} == rows
    assert {r.id: r.draws for r in sampling.class_balanced_resample(df, "y", "id", seed=6).collect()} != rows


def test_multiclass_metrics_by_hand():
    counts = np.array([[3.0, 1.0, 0.0], [1.0, 2.0, 1.0], [0.0, 1.0, 4.0]])
    shares = counts / counts.sum(axis=1, keepdims=True)
    got = metrics.multiclass_metrics(counts, shares)
    rows = [(c, shares[i]) for i in range(3) for c in range(3) for _ in range(int(counts[i, c]))]

    def auc(a, b, g):
        pairs = [(x[g], y[g]) for c, x in rows if c in a for d, y in rows if d in b]
        return sum((x > y) + (x == y) / 2 for x, y in pairs) / len(pairs)

    assert math.isclose(got["accuracy"], 9 / 13) and math.isclose(got["recall_macro"], (3 / 4 + 2 / 4 + 4 / 5) / 3)
    assert math.isclose(got["roc_auc_ovr"], np.mean([auc({g}, {0, 1, 2} - {g}, g) for g in range(3)]))
    two = {(g, h): (auc({g}, {h}, g) + auc({h}, {g}, h)) / 2 for g, h in ((0, 1), (0, 2), (1, 2))}
    size = counts.sum(axis=0)
    assert math.isclose(got["roc_auc_ovo_weighted"], np.average(list(two.values()), weights=[size[g] + size[h] for g, h in two]))


def test_metrics_of_groups_equal_those_of_each_alone(spark):
    rows = [(g, (i * 7 + g) % 3 % 2, (i * 37 % 11) / 10) for g in (1, 2) for i in range(40)] + [(3, 1, 0.4), (3, 1, 0.9)]
    preds = spark.createDataFrame(rows, "g int, label int, probability double")
    got = metrics.grouped_label_metrics(preds, ["g"])
    for g in (1, 2, 3):
        own = preds.where(f"g = {g}")
        want = metrics.label_metric_values(metrics.confusion_counts(own)) | {"roc_auc": metrics.roc_auc(own)}
        if g < 3:
            want["average_precision"] = metrics.roc_pr_curves(own).first()["average_precision"]
        assert {k: got[(g,)][k] for k in want} == pytest.approx(want)


def test_area_of_groups_computes_each_prediction_once(spark):
    rows = spark.range(400).selectExpr("id % 3 AS g", "CASE WHEN id % 3 = 2 THEN 1 ELSE CAST(id * 7 % 5 < 2 AS INT) END AS label", "id * 37 % 101 / 100 AS x")
    done = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def predict(x):
        done.add(1)
        return float(x)

    got = {r["g"]: r["roc_auc"] for r in metrics.grouped_roc_auc(rows.select("g", "label", predict("x").alias("probability")), ["g"]).collect()}
    assert done.value == 400
    preds = rows.withColumn("probability", F.col("x").cast("double"))
    assert got == {g: pytest.approx(metrics.roc_auc(preds.where(F.col("g") == g))) for g in (0, 1)} | {2: None}
