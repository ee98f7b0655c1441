"""Model jobs: training and comparing the credit, loan and image models.

Splits and folds come from seeded key hashes; every fit uses training rows
only; fitted models are saved to the shared output folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import metrics, sampling, softmax
from tessera.operators.models import ScoringModel, fit_estimator, fits_at_once, persist_for_fits, train_scoring_model, with_vector
from tessera.operators.preprocess import fit_feature_matrix, fit_levels, level_code
from tessera.plans.credit import concurrently
from tessera.plans.evaluation import MATRIX_CATEGORICAL, MATRIX_NUMERIC
from tessera.plans.loans import accepted_loan_cleaning, acceptance_training_set, loan_status_training_set
from tessera.plans.store import kept, materialize, side_output, table_location
from tessera.sources.tables import Tables

SEED = 42
LOAN_STATUS_NUMERIC = ["issue_year", "term_months", "emp_years", "loan_amnt", "int_rate", "annual_inc", "dti",
                       "fico_range_low"]
LOAN_STATUS_TEXT = ["grade", "purpose", "addr_state", "home_ownership"]
RATE_NUMERIC = ["issue_year", "issue_month", "term_months", "emp_years", "loan_amnt", "annual_inc", "dti",
                "fico_range_low"]
RATE_TEXT = ["purpose", "addr_state", "home_ownership"]


def _split(df: DataFrame, label: str, key: list[str], seed: int = SEED, validation: float = 0.2,
           stratify: bool = True) -> DataFrame:
    return sampling.stratified_split(df, label, key, seed, 0.2, validation, stratify)


def _with_weights(df: DataFrame, label: str) -> DataFrame:
    """Adds the class-balancing weight n / (k n_c), counted on the rows given (the training part)."""
    return sampling.class_balance_weights(df, label).drop("sampler_weight")


def applicant_model_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled applicants with their split part (64/16/20, stratified) and raw model columns."""
    apps = Tables(spark, base_dir).applications.where(F.col("TARGET").isNotNull()) \
        .select("SK_ID_CURR", "TARGET", *MATRIX_NUMERIC, *MATRIX_CATEGORICAL)
    return materialize(spark, "model_inputs/applicant_parts", base_dir,
                       lambda: _split(apps, "TARGET", ["SK_ID_CURR"]))


def _fit_applicant(kind: str, train: DataFrame, **params) -> ScoringModel:
    return train_scoring_model(kind, _with_weights(train, "TARGET"), MATRIX_NUMERIC, MATRIX_CATEGORICAL, "TARGET",
                               weight="balanced_weight", **params)


def _test_scores(model: ScoringModel, rows: DataFrame, name: str, key: str = "SK_ID_CURR",
                 label: str = "TARGET") -> DataFrame:
    return model.score(rows, [key, label]).select(F.lit(name).alias("model"), key, label, "score")


def linear_classifiers(spark: SparkSession, base_dir: str, kinds: Sequence[str] = ("logistic", "linear_svm")) -> DataFrame:
    """Class-balanced logistic regression and linear SVM, scored on the test part."""
    rows = applicant_model_rows(spark, base_dir)
    train, test = rows.where(F.col("part") == "train"), rows.where(F.col("part") == "test")
    out = None
    for kind in kinds:
        s = _test_scores(_fit_applicant(kind, train), test, kind)
        cut = 0.0 if kind == "linear_svm" else 0.5
        s = s.withColumn("predicted", (F.col("score") > F.lit(cut)).cast("int"))
        out = s if out is None else out.unionByName(s)
    return out


def _loan_split(spark: SparkSession, base_dir: str) -> DataFrame:
    loans = accepted_loan_cleaning(spark, base_dir).where(F.col("int_rate").isNotNull())
    return _split(loans, "int_rate", ["loan_id"], validation=0.0, stratify=False)


def tree_classifiers(spark: SparkSession, base_dir: str, kinds: Sequence[str] = ("tree", "forest")) -> DataFrame:
    """Decision tree and random forest classifiers of payment issues, scored on the test part."""
    rows = applicant_model_rows(spark, base_dir)
    train, test = rows.where(F.col("part") == "train"), rows.where(F.col("part") == "test")
    return reduce(DataFrame.unionByName, [
        _test_scores(_fit_applicant(kind, train), test, kind).select(
            "model", F.col("SK_ID_CURR").alias("row_key"), F.col("TARGET").cast("double").alias("actual"), F.col("score").alias("prediction"))
        for kind in kinds])


def tree_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decision tree and random forest: classifiers of payment issues, regressors of the interest rate."""
    out = tree_classifiers(spark, base_dir)
    loans = _loan_split(spark, base_dir)
    ltrain, ltest = loans.where(F.col("part") == "train"), loans.where(F.col("part") == "test")
    for kind, name in (("tree_regressor", "tree_regressor"), ("forest_regressor", "forest_regressor")):
        m = train_scoring_model(kind, ltrain, RATE_NUMERIC, RATE_TEXT, "int_rate")
        s = m.score(ltest, ["loan_id", "int_rate"]).select(
            F.lit(name).alias("model"), F.col("loan_id").alias("row_key"), F.col("int_rate").alias("actual"),
            F.col("score").alias("prediction"))
        out = out.unionByName(s)
    return out


def _fold_vectors(train: DataFrame, numeric, categorical, label: str, key: str, weight: str | None,
                  folds: int, stratified: bool):
    """Training rows vectorised once (preprocessing fitted on the training part) with a fold column, persisted."""
    assigned = sampling.fold_assignment(train, label, key, k=folds, repeats=1, stratified=stratified,
                                        seed=SEED).drop("repeat")
    prep = fit_feature_matrix(train, numeric, categorical)
    keep = [key, label, "fold"] + ([weight] if weight else [])
    return persist_for_fits(with_vector(train.join(assigned, on=key), prep, keep), len(prep.feature_names))


def _fold_score(kind: str, vec: DataFrame, fold: int, label: str, key: str, weight: str | None, **params) -> DataFrame:
    from tessera.operators.models import score_column

    model = fit_estimator(kind, vec.where(F.col("fold") != fold), label, weight, seed=SEED, kept=True, **params)
    return model.transform(vec.where(F.col("fold") == fold)).select(key, label, score_column(kind).alias("score"))


def _metric(s: DataFrame, label: str, metric: str) -> float | None:
    if metric == "r2":
        return metrics.r_squared(s, label, "score")
    if metric == "balanced_accuracy":
        return metrics.label_metric_values(metrics.confusion_counts(s, label, "score"))["balanced_accuracy"]
    return metrics.roc_auc(s, label, "score")


def _cv_scores(kinds: tuple[str, ...], train: DataFrame, numeric, categorical, label, key, weight=None, metric="roc_auc",
               folds: int = 5) -> list[tuple[str, float, float]]:
    """Mean and population std of the fold scores per kind of model (folds from seeded key hashes, vectors made once)."""
    vec = _fold_vectors(train, numeric, categorical, label, key, weight, folds, metric != "r2")
    try:
        scores = concurrently([lambda k=k, f=f: _metric(_fold_score(k, vec, f, label, key, weight), label, metric)
                               for k in kinds for f in range(folds)], fits_at_once(vec))
    finally:
        vec.unpersist()
    parts = [np.array(scores[i:i + folds], float) for i in range(0, len(scores), folds)]
    return [(k, float(p.mean()), float(p.std())) for k, p in zip(kinds, parts)]


def _record(spark, job, base_dir, rows, schema):
    side_output(spark, job, base_dir, spark.createDataFrame(rows, schema))


def loan_status_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class-balanced logistic model of default for finished loans; held-out probabilities; model saved."""
    rows = _split(loan_status_training_set(spark, base_dir), "defaulted", ["loan_id"], validation=0.0)
    train, test = rows.where(F.col("part") == "train"), rows.where(F.col("part") == "test")
    model = train_scoring_model("logistic", _with_weights(train, "defaulted"), LOAN_STATUS_NUMERIC, LOAN_STATUS_TEXT,
                                "defaulted", weight="balanced_weight")
    model.save(spark, table_location(spark, "models/loan_status", base_dir))
    return model.score(test, ["loan_id", "defaulted"]).select(
        "loan_id", "defaulted", F.col("score").alias("probability"),
        (F.col("score") > 0.5).cast("int").alias("predicted"))


def interest_rate_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regression of the interest rate on decision-time fields; CV R² per candidate recorded; model saved."""
    loans = _loan_split(spark, base_dir)
    train, test = loans.where(F.col("part") == "train"), loans.where(F.col("part") == "test")
    log = _cv_scores(("linear_regression", "forest_regressor"), train, RATE_NUMERIC, RATE_TEXT, "int_rate", "loan_id", metric="r2")
    best = max(log, key=lambda r: r[1])[0]
    _record(spark, "interest_rate_model/cv", base_dir, log, "model string, cv_r2_mean double, cv_r2_std double")
    model = train_scoring_model(best, train, RATE_NUMERIC, RATE_TEXT, "int_rate")
    model.save(spark, table_location(spark, "models/interest_rate", base_dir))
    return model.score(test, ["loan_id", "int_rate"]).select("loan_id", "int_rate",
                                                             F.col("score").alias("predicted_rate"))


ACCEPTANCE_NUMERIC = ["amount_requested", "risk_score", "dti"]
ACCEPTANCE_TEXT = ["emp_length"]


def acceptance_model_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = acceptance_training_set(spark, base_dir).na.drop(subset=[*ACCEPTANCE_NUMERIC, *ACCEPTANCE_TEXT])
    rows = rows.withColumn("row_id", F.xxhash64(*[F.col(c) for c in rows.columns]))
    return materialize(spark, "model_inputs/acceptance_parts", base_dir,
                       lambda: _split(rows, "rejected", ["row_id"], validation=0.0))


def acceptance_model(spark: SparkSession, base_dir: str) -> ScoringModel:
    """The saved acceptance model (trained on the 80 % part once per session and state of the folder)."""
    def train(path: str) -> None:
        rows = _with_weights(acceptance_model_rows(spark, base_dir).where(F.col("part") == "train"), "rejected")
        log = _cv_scores(("logistic", "forest"), rows, ACCEPTANCE_NUMERIC, ACCEPTANCE_TEXT, "rejected", "row_id", weight="balanced_weight",
                         metric="balanced_accuracy")
        _record(spark, "loan_acceptance_model/cv", base_dir, log,
                "model string, cv_balanced_accuracy_mean double, cv_balanced_accuracy_std double")
        best = max(log, key=lambda r: r[1])[0]
        train_scoring_model(best, rows, ACCEPTANCE_NUMERIC, ACCEPTANCE_TEXT, "rejected", weight="balanced_weight").save(spark, path)

    return ScoringModel.load(spark, kept(spark, "models/acceptance", base_dir, train))


def loan_acceptance_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether an application is declined, from amount, risk score, employment length and dti."""
    model = acceptance_model(spark, base_dir)
    test = acceptance_model_rows(spark, base_dir).where(F.col("part") == "test")
    cols = [*ACCEPTANCE_NUMERIC[:2], "emp_length", "dti", "rejected"]
    return model.score(test, ["row_id", *cols]).select(
        "amount_requested", "risk_score", "emp_length", "dti", "rejected",
        (F.col("score") > 0.5).cast("int").alias("predicted"))


GRADE_NUMERIC = ["issue_year", "issue_month", "term_months", "emp_years", "loan_amnt", "annual_inc", "dti", "fico_range_low"]
GRADE_MODELS = {"multinomial": {"regParam": 0.01}, "tree": {"maxDepth": 6}, "forest": {"numTrees": 60, "maxDepth": 8}}


def class_predictions(model, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, the probabilities of all classes, and the ``class`` with the largest (the first of equal ones)."""
    scored = model.transform(rows).select(*keep, vector_to_array("probability").alias("probabilities"))
    return scored.withColumn("class", (F.array_position("probabilities", F.array_max("probabilities")) - 1).cast("int"))


def class_metrics(kind: str, rows: DataFrame, fold: int, classes: int) -> dict[str, float | None]:
    """Metrics over one fold of a model fitted on the others, from counts of predicted and actual classes."""
    model = fit_estimator(kind, rows.where(F.col("fold") != fold), "actual", seed=SEED, kept=True, **GRADE_MODELS[kind])
    table = np.zeros((classes, classes))
    for r in class_predictions(model, rows.where(F.col("fold") == fold), ["actual"]).groupBy("class", "actual").count().collect():
        table[r["class"], int(r["actual"])] = r["count"]
    return {k: v for k, v in metrics.multiclass_metrics(table, np.eye(classes)).items() if not k.startswith("roc")} if table.any() else {}


def loan_grade_model(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """The grade of each held-out loan, predicted from what is known at decision time.

    Several kinds of model are cross-validated on the training loans; the one with
    the best mean accuracy is fitted on all of them and saved. A missing feature is
    filled with the training median, or counts as a level of its own.
    """
    loans = accepted_loan_cleaning(spark, base_dir).where("grade is not null").select("loan_id", "grade", *GRADE_NUMERIC, *RATE_TEXT)
    parts = materialize(spark, "model_inputs/grade_parts", base_dir, lambda: _split(loans, "grade", ["loan_id"], validation=0.0))
    levels = fit_levels(parts.where("part = 'train'"), "grade")
    parts = parts.withColumn("class", level_code("grade", levels).cast("double"))

    def train(path: str) -> None:
        rows = parts.where("part = 'train'").drop("part")
        assigned = sampling.fold_assignment(rows, "grade", "loan_id", k=folds, repeats=1, seed=SEED).select("loan_id", "fold")
        prep = fit_feature_matrix(rows, GRADE_NUMERIC, RATE_TEXT)
        vectors = persist_for_fits(with_vector(rows.withColumnRenamed("class", "actual").join(assigned, on="loan_id"), prep, ["actual", "fold"]), len(prep.feature_names))
        trials = [(kind, fold) for kind in GRADE_MODELS for fold in range(folds)]
        values = concurrently([lambda k=k, f=f: class_metrics(k, vectors, f, len(levels)) for k, f in trials], fits_at_once(vectors))
        log = []
        for kind in GRADE_MODELS:
            own = [v for (k, _), v in zip(trials, values) if k == kind and v]
            log += [(kind, m, float(np.mean([v[m] for v in own])), float(np.std([v[m] for v in own])), len(own)) for m in (own[0] if own else ())]
        _record(spark, "loan_grade_model/leaderboard", base_dir, log, "model string, metric string, mean double, std double, folds int")
        best = max((r for r in log if r[1] == "accuracy"), key=lambda r: r[2], default=("tree",))[0]
        ScoringModel(best, prep, fit_estimator(best, vectors, "actual", seed=SEED, kept=True, **GRADE_MODELS[best]), meta={"levels": levels}).save(spark, path)
        vectors.unpersist()

    model = ScoringModel.load(spark, kept(spark, "models/loan_grade", base_dir, train))
    names, test = F.array(*map(F.lit, model.meta["levels"])), parts.where("part = 'test'").drop("class")
    scored = class_predictions(model.model, with_vector(test, model.prep, ["loan_id", "grade"]), ["loan_id", "grade"])
    return scored.select("loan_id", "grade", F.element_at(names, F.col("class") + 1).alias("predicted"), "probabilities")


def embedding_head_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multinomial logistic head on frozen image embeddings, trained in rounds until the validation loss stops falling."""
    emb = Tables(spark, base_dir).embeddings.where("embedding is not null").select("vec_id", "label", F.col("embedding").cast("array<double>").alias("features"))
    parts = materialize(spark, "model_inputs/embedding_parts", base_dir, lambda: _split(emb, "label", ["vec_id"]))
    head = softmax.train(parts, "features", "label", "part")
    _record(spark, "embedding_head_classifier/rounds", base_dir, list(enumerate(head.losses, 1)), "round int, validation_loss double")
    _record(spark, "models/embedding_head", base_dir, [(c, w.tolist()) for c, w in zip(head.classes, head.weights)], "label int, weights array<double>")
    return head.predict(parts.where("part = 'test'"), "features").select("vec_id", "label", F.col("predicted").cast("int").alias("predicted"), "probability")


def soft_vote(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean probability of the logistic and forest classifiers on the test applicants."""
    lin = linear_classifiers(spark, base_dir, ["logistic"]) \
        .select("SK_ID_CURR", "TARGET", F.col("score").alias("p1"))
    forest = tree_classifiers(spark, base_dir, ["forest"]) \
        .select(F.col("row_key").alias("SK_ID_CURR"), F.col("prediction").alias("p2"))
    joined = lin.join(forest, on="SK_ID_CURR")
    prob = (F.col("p1") + F.col("p2")) / 2.0
    return joined.select("SK_ID_CURR", "TARGET", prob.alias("probability"), (prob > 0.5).cast("int").alias("predicted"))


LEADERBOARD_MODELS = ("logistic", "tree", "forest", "gbt")


def cv_leaderboard(spark: SparkSession, base_dir: str, models=LEADERBOARD_MODELS, folds: int = 5) -> DataFrame:
    """Per model and metric: mean and population std over folds of the training part; fold predictions written."""
    rows = _with_weights(applicant_model_rows(spark, base_dir).where(F.col("part") == "train").drop("part"), "TARGET")
    vec = _fold_vectors(rows, MATRIX_NUMERIC, MATRIX_CATEGORICAL, "TARGET", "SK_ID_CURR", "balanced_weight", folds, True)

    def fold_predictions(kind: str, fold: int) -> DataFrame:
        score = F.col("score") if kind != "linear_svm" else 1 / (1 + F.exp(-F.col("score")))
        scored = _fold_score(kind, vec, fold, "TARGET", "SK_ID_CURR", "balanced_weight")
        return scored.select("SK_ID_CURR", "TARGET", score.alias("score"), F.lit(kind).alias("model"), F.lit(fold).alias("fold"))

    preds = reduce(DataFrame.unionByName, concurrently([lambda k=k, f=f: fold_predictions(k, f) for k in models for f in range(folds)]))
    preds = spark.read.parquet(side_output(spark, "cv_leaderboard/fold_predictions", base_dir, preds))
    vec.unpersist()
    values = metrics.grouped_label_metrics(preds, ["model", "fold"], "TARGET", "score")
    out = []
    for kind in models:
        per_fold = [values.get((kind, f)) or metrics.label_metric_values(dict.fromkeys(((0, 0), (0, 1), (1, 0), (1, 1)), 0)) for f in range(folds)]
        for metric in [*per_fold[0], *(m for m in ("roc_auc", "average_precision") if m not in per_fold[0])]:
            vals = [v[metric] for v in per_fold if v.get(metric) is not None]
            mean = sum(vals) / len(vals) if vals else None
            std = (sum((x - mean) ** 2 for x in vals) / len(vals)) ** 0.5 if vals else None
            out.append((kind, metric, abs(mean) if mean is not None else None, std, len(vals)))
    return spark.createDataFrame(out, "model string, metric string, mean double, std double, folds int")


KNN_FEATURES = ["amount_requested", "risk_score", "dti"]


def nearest_neighbour_predict(spark: SparkSession, base_dir: str, k: int = 5, weights: str = "uniform",
                              metric: str = "euclidean", seed: int = SEED) -> DataFrame:
    """Declined-or-accepted vote of the k nearest training applications in standardised feature space."""
    from tessera.operators import neighbours as NB

    rows = acceptance_training_set(spark, base_dir).na.drop(subset=KNN_FEATURES)
    rows = rows.withColumn("row_id", F.xxhash64(F.lit(seed), *[F.col(c) for c in rows.columns]))
    parts = _split(rows, "rejected", ["row_id"], validation=0.0)
    train, test = parts.where(F.col("part") == "train"), parts.where(F.col("part") == "test")
    train_z, test_z = NB.standardise_on(train, test, KNN_FEATURES)
    t = train_z.select(F.col("row_id").alias("tid"), F.col("rejected").cast("double").alias("y"),
                       F.col("row_id").alias("tie"), *KNN_FEATURES)
    q = test_z.select(F.col("row_id").alias("qid"), *KNN_FEATURES)
    pred = NB.knn_predict(NB.knn_neighbours(q, t, KNN_FEATURES, k, metric), weights)
    return test.select(F.col("row_id"), F.col("rejected").cast("double").alias("actual")).join(
        pred.withColumnRenamed("qid", "row_id"), on="row_id", how="left").select(
        "row_id", "actual", F.col("predicted").cast("double"))
