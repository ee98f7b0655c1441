"""Feature selection and linear model reports built on per-fold sufficient statistics.

One pass gathers, per fold, the weighted sums n, Σx, Σy, Σy², XᵀX and Xᵀy of
a feature vector. A fold's training statistics are the total minus the
fold's own, so every refit (each penalty, each elimination step, each fold)
is a p x p solve on the driver, and held-out R² follows from the held-out
fold's statistics without another pass. Classification scores that need row
predictions (accuracy, balanced accuracy) take one more pass that scores all
candidate models at once.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import logistic, preprocess, sampling
from tessera.operators.models import grouped_gram, ols_report, ridge_solve, sum_stats
from tessera.operators.profile import quote
from tessera.plans.evaluation import feature_matrix
from tessera.plans.football import match_feature_table
from tessera.plans.store import side_output

SEED = 42
RIDGE_ALPHAS = [1e-6, 1e-3, 1.0, 1e3, 1e6]
MATCH_BLOCKS = {
    "events": ["home_goal_events", "away_goal_events", "home_shoton", "away_shoton", "home_cards", "away_cards",
               "home_corners", "away_corners"],
    "possession": ["home_possession", "away_possession"],
    "line-up": ["home_mean_age", "home_mean_rating", "home_mean_ball_control", "home_max_gk_handling",
                "away_mean_age", "away_mean_rating", "away_mean_ball_control", "away_max_gk_handling"],
    "look-back": ["home_lb_win_rate", "home_lb_goals_for", "home_lb_home_advantage", "away_lb_win_rate",
                  "away_lb_goals_for", "away_lb_home_advantage"],
    "head-to-head": ["h2h_home_goals", "h2h_away_goals"],
}
MATCH_FEATURES = [f for block in MATCH_BLOCKS.values() for f in block]


def _fold_stats(rows: DataFrame, label: str, key: str, folds: int, stratified: bool, weight: str | None = None):
    assigned = sampling.fold_assignment(rows, label, key, k=folds, repeats=1, stratified=stratified,
                                        seed=SEED).drop("repeat")
    data = rows.join(assigned, on=key)
    per = grouped_gram(data, "features", label, group="fold", weight=weight)
    return data, per


def _heldout_r2(train: dict, held: dict, beta: np.ndarray, b: float, idx) -> float:
    idx = np.asarray(idx, dtype=int)
    w = beta
    sx, sxy, xtx = held["sx"][idx], held["xty"][idx], held["xtx"][np.ix_(idx, idx)]
    n, sy, syy = held["n"], held["sy"], held["syy"]
    sse = syy - 2 * b * sy - 2 * w @ sxy + n * b * b + 2 * b * (w @ sx) + w @ xtx @ w
    sst = syy - sy * sy / n
    return float(1 - sse / sst) if sst > 0 else float("nan")


def _score_linear_models(data: DataFrame, label: str, models: dict, positive: float = 1.0) -> dict:
    """For classification: per (fold, model id) counts (tp, tn, p, n) of sign predictions in one pass."""
    table = {(f, m): (np.asarray(beta), float(b), np.asarray(idx, dtype=int)) for (f, m), (beta, b, idx) in models.items()}

    def count(batches):
        acc: dict = {}
        for pdf in batches:
            x_all = np.stack(pdf["features"].to_numpy()) if len(pdf) else None
            if x_all is None:
                continue
            y = pdf[label].to_numpy(float) == positive
            folds = pdf["fold"].to_numpy()
            for (f, m), (beta, b, idx) in table.items():
                sel = folds == f
                if not sel.any():
                    continue
                pred = (x_all[sel][:, idx] @ beta + b) > 0
                yy = y[sel]
                cur = np.array([np.sum(pred & yy), np.sum(~pred & ~yy), np.sum(yy), np.sum(~yy)], dtype=float)
                acc[(f, m)] = acc.get((f, m), 0) + cur
        if acc:
            yield pd.DataFrame([{"fold": f, "m": str(m), "tp": v[0], "tn": v[1], "p": v[2], "n": v[3]}
                                for (f, m), v in acc.items()])

    got = data.select("features", label, "fold").mapInPandas(
        count, "fold int, m string, tp double, tn double, p double, n double") \
        .groupBy("fold", "m").agg(*[F.sum(c).alias(c) for c in ("tp", "tn", "p", "n")]).collect()
    return {(r.fold, r.m): (r.tp, r.tn, r.p, r.n) for r in got}


def _labelled_matrix(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[str]]:
    fm = feature_matrix(spark, base_dir).where(F.col("TARGET").isNotNull())
    names = fm.select("feature_names").first()[0]
    return fm.select("SK_ID_CURR", "TARGET", "features"), names


def ridge_importance(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """Ridge on -1/+1 labels with the penalty chosen by 5-fold accuracy; features ranked by |coefficient|."""
    fm, names = _labelled_matrix(spark, base_dir)
    rows = fm.withColumn("y", F.when(F.col("TARGET") == 1, F.lit(1.0)).otherwise(F.lit(-1.0)))
    data, per = _fold_stats(rows.select("SK_ID_CURR", "y", "features", "TARGET"), "y", "SK_ID_CURR", folds, True)
    total = sum_stats(list(per.values()))
    p = len(names)
    models = {}
    for f, s in per.items():
        train = {k: total[k] - s[k] for k in total}
        for a in RIDGE_ALPHAS:
            beta, b = ridge_solve(train, a)
            models[(f, repr(a))] = (beta, b, list(range(p)))
    counts = _score_linear_models(data, "y", models)
    scores = {}
    for a in RIDGE_ALPHAS:
        acc = [(c[0] + c[1]) / (c[2] + c[3]) for (f, m), c in counts.items() if m == repr(a)]
        scores[a] = sum(acc) / len(acc)
    best = max(RIDGE_ALPHAS, key=lambda a: (scores[a], a))
    beta, _ = ridge_solve(total, best)
    order = sorted(range(p), key=lambda i: (-abs(beta[i]), names[i]))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return spark.createDataFrame([(names[i], float(beta[i]), rank[i], float(best)) for i in range(p)],
                                 "feature string, coef double, rank int, alpha double")


def _eliminate(stats: dict, p: int, names: list[str], alpha: float = 0.0) -> list[list[int]]:
    """Subsets from all p features down to 1, dropping the smallest |coefficient| each step (ties: last name)."""
    kept = list(range(p))
    steps = [list(kept)]
    while len(kept) > 1:
        beta, _ = ridge_solve(stats, alpha, kept)
        drop = max(range(len(kept)), key=lambda j: (-abs(beta[j]), names[kept[j]]))
        kept = kept[:drop] + kept[drop + 1:]
        steps.append(list(kept))
    return steps


def balanced_accuracy(counts: np.ndarray) -> float:
    """Mean recall of the classes that occur, from rows by class and side of the threshold."""
    sizes = counts.sum(axis=1)
    right = np.array([counts[0, 0], counts[1, 1]])
    return float((right[sizes > 0] / sizes[sizes > 0]).mean()) if sizes.any() else 0.0


def rfecv_classifier(rows: DataFrame, names: list[str], label: str, key: str, folds: int = 5) -> tuple[list[tuple], dict[str, int]]:
    """Recursive elimination for a class-balanced logistic model.

    Returns (size, mean, std) of the balanced accuracy over the folds, and each
    feature's rank: 1 for those of the best size, higher ones for those that went earlier.
    """
    assigned = sampling.fold_assignment(rows, label, key, k=folds, repeats=1, seed=SEED)
    data = logistic.Rows(rows.join(assigned.select(key, F.array("fold").alias("held")), on=key), "features", label, "held")
    paths = logistic.eliminate(data, names, [*range(folds), logistic.ALL])
    fits = [fit for f in range(folds) for fit in paths[f]]
    scores = np.array([balanced_accuracy(c) for c in data.held_out_scores(fits, np.array([0.5]))]).reshape(folds, -1)
    data.close()
    table = [(len(fit.columns), float(m), float(s)) for fit, m, s in zip(paths[0], scores.mean(axis=0), scores.std(axis=0))]
    best = max(table, key=lambda r: (r[1], -r[0]))[0]
    whole = [set(fit.columns.tolist()) for fit in paths[logistic.ALL]]
    rank = {names[i]: 1 + sum(i not in kept for kept in whole if len(kept) >= best) for i in range(len(names))}
    return table, rank


def recursive_feature_elimination_cv(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """Per subset size: mean and std of 5-fold balanced accuracy; best size; feature ranking written."""
    fm, names = _labelled_matrix(spark, base_dir)
    table, rank = rfecv_classifier(fm, names, "TARGET", "SK_ID_CURR", folds)
    best = max(table, key=lambda r: (r[1], -r[0]))[0]
    side_output(spark, "recursive_feature_elimination_cv/ranking", base_dir, spark.createDataFrame(list(rank.items()), "feature string, rank int"))
    side_output(spark, "recursive_feature_elimination_cv/selected", base_dir,
                spark.createDataFrame([(f,) for f, r in rank.items() if r == 1], "feature string"))
    return spark.createDataFrame([(*row, best) for row in table], "n_features int, mean_score double, std_score double, best_size int")


def rfecv_regression(rows: DataFrame, names: list[str], label: str, key: str, folds: int = 5):
    """Recursive elimination for OLS with held-out R² per size, all from fold statistics."""
    data, per = _fold_stats(rows.select(key, label, "features"), label, key, folds, False)
    total = sum_stats(list(per.values()))
    p = len(names)
    table = []
    per = {f: s for f, s in per.items() if s["n"] < total["n"]}  # a fold with all rows leaves none to fit on
    paths = {f: _eliminate({k: total[k] - s[k] for k in total}, p, names) for f, s in per.items()}
    for size in range(p, 0, -1):
        vals = []
        for f, s in per.items():
            train = {k: total[k] - s[k] for k in total}
            subset = next(sub for sub in paths[f] if len(sub) == size)
            beta, b = ridge_solve(train, 0.0, subset)
            vals.append(_heldout_r2(train, s, beta, b, subset))
        vals = [v for v in vals if v == v]
        mean = sum(vals) / len(vals) if vals else float("nan")
        table.append((size, mean, (sum((v - mean) ** 2 for v in vals) / len(vals)) ** 0.5 if vals else float("nan")))
    return table, total


def _standardised(rows: DataFrame, features: list[str]) -> tuple[DataFrame, list[str]]:
    """Population z-scores of the features; constant features are dropped."""
    moments = preprocess.fit_moments(rows, features)
    kept = [f for f in features if moments[f][1]]
    arr = F.array(*[preprocess.z_score(f, *moments[f]) for f in kept])
    return rows.withColumn("features", arr), kept


def block_rfecv(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """Cross-validated elimination per match feature block on goal difference, nulls dropped per block."""
    table = match_feature_table(spark, base_dir)
    out = []
    for block, feats in MATCH_BLOCKS.items():
        rows = table.na.drop(subset=[*feats, "goal_diff"]).select("match_api_id", "goal_diff", *feats)
        used = rows.count()
        rows_z, kept = _standardised(rows, feats)
        if not kept:  # no rows, or nothing that varies
            out.append((block, used, None, None, []))
            continue
        t, total = rfecv_regression(rows_z.withColumn("goal_diff", F.col("goal_diff").cast("double")), kept,
                                    "goal_diff", "match_api_id", folds)
        best = max(t, key=lambda r: ((r[1] if r[1] == r[1] else -1e300), -r[0]))
        path = _eliminate(total, len(kept), kept)
        subset = next(sub for sub in path if len(sub) == best[0])
        out.append((block, used, best[0], best[1] if best[1] == best[1] else None, sorted(kept[i] for i in subset)))
    return spark.createDataFrame(out, "block string, rows_used bigint, best_size int, best_score double, "
                                      "selected array<string>")


def _match_ols_rows(spark, base_dir, features=None):
    table = match_feature_table(spark, base_dir)
    feats = list(features or MATCH_FEATURES)
    rows = table.na.drop(subset=[*feats, "goal_diff"]).withColumn("goal_diff", F.col("goal_diff").cast("double"))
    rows_z, kept = _standardised(rows, feats)
    return rows_z, kept


def _ols_frame(spark, rep: dict) -> DataFrame:
    rows = [(t, float(c), se, tv, p, rep["n"], rep["r2"], rep["adj_r2"], rep["f"], rep["aic"],
             rep["cond"], rep["n_significant"])
            for t, c, se, tv, p in zip(rep["terms"], rep["coef"], rep["se"], rep["t"], rep["p"])]
    return spark.createDataFrame(rows, "term string, coef double, std_err double, t double, p_value double, n bigint, "
                                       "r2 double, adj_r2 double, f_stat double, aic double, cond_number double, "
                                       "n_significant int")


_OLS_SCHEMA = ("term string, coef double, std_err double, t double, p_value double, n bigint, r2 double, "
               "adj_r2 double, f_stat double, aic double, cond_number double, n_significant int")


def goal_difference_ols(spark: SparkSession, base_dir: str) -> DataFrame:
    """OLS of goal difference on standardised match features: coefficients, p-values and fit statistics."""
    rows, kept = _match_ols_rows(spark, base_dir)
    stats = grouped_gram(rows, "features", "goal_diff").get(0)
    if stats is None:
        return spark.createDataFrame([], _OLS_SCHEMA)
    return _ols_frame(spark, ols_report(stats, kept))


def match_rfe_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """OLS fit statistics at every feature count while dropping the smallest standardised coefficient."""
    rows, kept = _match_ols_rows(spark, base_dir)
    stats = grouped_gram(rows, "features", "goal_diff").get(0)
    schema = "n_features int, dropped string, features array<string>, r2 double, adj_r2 double, aic double, " \
             "n_significant int"
    if stats is None:
        return spark.createDataFrame([], schema)
    subset = list(range(len(kept)))
    out, dropped = [], None
    while subset:
        rep = ols_report(stats, kept, subset)
        out.append((len(subset), dropped, sorted(kept[i] for i in subset), rep["r2"], rep["adj_r2"], rep["aic"],
                    rep["n_significant"]))
        if len(subset) == 1:
            break
        coef = rep["coef"][1:]
        j = max(range(len(subset)), key=lambda q: (-abs(coef[q]), kept[subset[q]]))
        dropped = kept[subset[j]]
        subset = subset[:j] + subset[j + 1:]
    return spark.createDataFrame(out, schema)


def selector_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features chosen by at least two of the ANOVA, ridge, boosted-tree and elimination selectors."""
    from tessera.plans.statistics import select_k_best

    sets = {
        "anova": {r.feature for r in select_k_best(spark, base_dir).where("selected").collect()},
        "ridge": {r.feature for r in ridge_importance(spark, base_dir).where("rank <= 20").collect()},
        "boosted": {r.feature for r in boosted_tree_importance(spark, base_dir).where("rank <= 20").collect()},
    }
    recursive_feature_elimination_cv(spark, base_dir)
    from tessera.plans.store import table_location

    sets["rfecv"] = {r.feature for r in spark.read.parquet(
        table_location(spark, "recursive_feature_elimination_cv/selected", base_dir)).collect()}
    every = sorted(set().union(*sets.values()))
    rows = []
    for f in every:
        who = sorted(k for k, v in sets.items() if f in v)
        if len(who) >= 2:
            rows.append((f, len(who), who))
    return spark.createDataFrame(rows, "feature string, selectors int, selector_names array<string>")


def boosted_tree_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gain-share importance of each feature entry in a boosted-tree classifier (fixed seed)."""
    from pyspark.ml.functions import array_to_vector

    from tessera.operators.models import fit_estimator

    fm, names = _labelled_matrix(spark, base_dir)
    model = fit_estimator("gbt", fm.withColumn("fv", array_to_vector("features")), "TARGET", seed=SEED)
    imp = model.featureImportances.toArray()
    total = imp.sum()
    share = imp / total if total > 0 else imp
    order = sorted(range(len(names)), key=lambda i: (-share[i], names[i]))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return spark.createDataFrame([(names[i], float(share[i]), rank[i]) for i in range(len(names))],
                                 "feature string, importance double, rank int")


def stopping_round(losses: Sequence[float], patience: int) -> tuple[int, bool]:
    """The best round before the first ``patience`` rounds in a row without a better one, and whether there are such."""
    best = 0
    for i, loss in enumerate(losses):
        if loss < losses[best]:
            best = i
        elif i - best >= patience:
            return best, True
    return best, False


def boosted_early_stop(spark: SparkSession, base_dir: str, patience: int = 5, max_rounds: int = 500) -> DataFrame:
    """Boosted trees with a 10 % early-stopping part: rounds are added until the held-out log-loss has not
    improved for ``patience`` rounds; the loss of every round is reported with the best round.

    Boosting is deterministic for a seed, so a longer fit repeats the shorter
    fit's trees: the job fits with a growing round budget (doubling) until the
    stopping rule triggers inside the budget, then evaluates every round.
    """
    from pyspark.ml.functions import array_to_vector

    from tessera.operators.models import fit_estimator, persist_for_fits
    from tessera.plans.evaluation import stratified_split

    fm, names = _labelled_matrix(spark, base_dir)
    parts = stratified_split(spark, base_dir).select("SK_ID_CURR", "part")
    train = fm.join(parts.where(F.col("part") == "train"), on="SK_ID_CURR")
    split = sampling.stratified_split(train.drop("part"), "TARGET", ["SK_ID_CURR"], SEED + 1, 0.1, 0.0)
    # every level of every tree sends results of all partitions to the driver: there are only as many as pay
    split = persist_for_fits(split.select("TARGET", "part", array_to_vector("features").alias("fv")), len(names))
    fit_rows = split.where(F.col("part") == "train")
    hold = split.where(F.col("part") == "test")
    budget = 16
    while True:
        model = fit_estimator("gbt", fit_rows, "TARGET", seed=SEED, kept=True, maxIter=budget)
        hold_loss = model.evaluateEachIteration(hold.withColumn("TARGET", F.col("TARGET").cast("double")))
        best, stopped = stopping_round(hold_loss, patience)
        if stopped or budget >= max_rounds:
            break
        budget = min(max_rounds, budget * 2)
    train_loss = model.evaluateEachIteration(fit_rows.withColumn("TARGET", F.col("TARGET").cast("double")))
    last = min(len(hold_loss), best + patience + 1) if stopped else len(hold_loss)
    split.unpersist()
    return spark.createDataFrame([(r + 1, float(train_loss[r]), float(hold_loss[r]), best + 1) for r in range(last)],
                                 "round int, train_loss double, holdout_loss double, best_round int")


def interest_rate_components_model(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """CV R² of the rate regression on chosen features, plus principal components of the rest or of them."""
    from tessera.plans.loans import accepted_loan_cleaning
    from tessera.plans.statistics import LOAN_NUMERIC

    feats = [c for c in LOAN_NUMERIC if c != "int_rate"]
    loans = accepted_loan_cleaning(spark, base_dir).na.drop(subset=[*feats, "int_rate"])
    rows = loans.withColumn("features", F.array(*[F.col(quote(c)).cast("double") for c in feats]))
    table, total = rfecv_regression(rows, feats, "int_rate", "loan_id", folds)
    best = max(table, key=lambda r: ((r[1] if r[1] == r[1] else -1e300), -r[0]))[0]
    path = _eliminate(total, len(feats), feats)
    chosen = next(sub for sub in path if len(sub) == best)
    others = [i for i in range(len(feats)) if i not in chosen]
    data, per = _fold_stats(rows.select("loan_id", "int_rate", "features"), "int_rate", "loan_id", folds, False)
    total = sum_stats(list(per.values()))

    def components(stats: dict, idx: list[int], count: int | None) -> np.ndarray:
        """Loadings (in raw feature units) of the PCs of standardised columns idx; count=None means 95 %."""
        if not idx:
            return np.zeros((len(feats), 0))
        n = stats["n"]
        mean = stats["sx"][idx] / n
        cov = stats["xtx"][np.ix_(idx, idx)] / n - np.outer(mean, mean)
        std = np.sqrt(np.clip(np.diag(cov), 1e-300, None))
        vals, vecs = np.linalg.eigh(cov / np.outer(std, std))
        order = np.argsort(vals)[::-1]
        vals, vecs = vals[order], vecs[:, order]
        if count is None:
            ratio = np.cumsum(vals) / vals.sum()
            count = int(np.argmax(ratio >= 0.95 - 1e-12) + 1)
        count = min(count, len(idx))
        load = np.zeros((len(feats), count))
        load[idx, :] = vecs[:, :count] / std[:, None]
        return load

    def transformed(stats: dict, t: np.ndarray) -> dict:
        return {"n": stats["n"], "sx": stats["sx"] @ t, "sy": stats["sy"], "syy": stats["syy"],
                "xtx": t.T @ stats["xtx"] @ t, "xty": t.T @ stats["xty"]}

    base = np.zeros((len(feats), len(chosen)))
    for j, i in enumerate(chosen):
        base[i, j] = 1.0
    out = []
    for variant in ("chosen", "chosen_plus_pca", "chosen_plus_5"):
        scores = []
        for f, s in per.items():
            train = {k: total[k] - s[k] for k in total}
            if variant == "chosen":
                t = base
            elif variant == "chosen_plus_pca":
                t = np.hstack([base, components(train, others, None)])
            else:
                t = np.hstack([base, components(train, list(chosen), 5)])
            tr, he = transformed(train, t), transformed(s, t)
            beta, b = ridge_solve(tr, 0.0)
            scores.append(_heldout_r2(tr, he, beta, b, list(range(t.shape[1]))))
        if variant == "chosen":
            width = len(chosen)
        elif variant == "chosen_plus_pca":
            width = len(chosen) + components(total, others, None).shape[1]
        else:
            width = len(chosen) + min(5, len(chosen))
        mean = sum(scores) / len(scores)
        out.append((variant, float(mean), float((sum((x - mean) ** 2 for x in scores) / len(scores)) ** 0.5), width))
    return spark.createDataFrame(out, "variant string, cv_r2_mean double, cv_r2_std double, n_features int")


def match_outcome_mnlogit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multinomial logit of the home result ('Draw' base) on standardised match features: likelihood
    statistics and Wald p-values of the first equation ('Loss').

    The maximum-likelihood fit is MLlib's (unpenalised, on already standardised
    features); the information matrix is summed per partition with NumPy and
    reduced by entry, so only a 2(k+1)-square matrix reaches the driver.
    """
    from pyspark.ml.functions import array_to_vector

    from tessera.functions import dist
    from tessera.operators.models import fit_estimator

    schema = ("term string, p_value double, n bigint, llf double, llnull double, llr double, llr_p_value double, "
              "pseudo_r2 double, aic double, n_significant int")
    table = match_feature_table(spark, base_dir)
    rows = table.na.drop(subset=[*MATCH_FEATURES, "home_result"])
    rows_z, kept = _standardised(rows, MATCH_FEATURES)
    classes = ["Draw", "Loss", "Win"]
    rows_z = rows_z.withColumn("y", F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("home_result")) - 1)
    counts = {r.y: r["count"] for r in rows_z.groupBy("y").count().collect()}
    n = sum(counts.values())
    k = len(kept)
    if n <= 2 * (k + 1) or len(counts) < 3:
        return spark.createDataFrame([], schema)
    model = fit_estimator("multinomial", rows_z.withColumn("fv", array_to_vector("features")), "y", maxIter=200)
    coef = model.coefficientMatrix.toArray()
    icpt = model.interceptVector.toArray()
    full = np.hstack([icpt[:, None], coef])
    theta = full[1:] - full[0]

    def info(batches):
        acc, ll = np.zeros((2 * (k + 1), 2 * (k + 1))), 0.0
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.hstack([np.ones((len(pdf), 1)), np.stack(pdf["features"].to_numpy())])
            eta = np.hstack([np.zeros((len(pdf), 1)), x @ theta.T])
            eta -= eta.max(1, keepdims=True)
            prob = np.exp(eta) / np.exp(eta).sum(1, keepdims=True)
            y = pdf["y"].to_numpy(int)
            ll += float(np.log(prob[np.arange(len(y)), y]).sum())
            q = prob[:, 1:]
            m = k + 1
            for a in range(2):
                for b in range(2):
                    w = q[:, a] * ((1.0 if a == b else 0.0) - q[:, b])
                    acc[a * m:(a + 1) * m, b * m:(b + 1) * m] += (x * w[:, None]).T @ x
        ii, jj = np.meshgrid(np.arange(acc.shape[0]), np.arange(acc.shape[1]), indexing="ij")
        yield pd.DataFrame({"i": ii.ravel(), "j": jj.ravel(), "v": acc.ravel(), "ll": ll})

    got = rows_z.select("features", "y").mapInPandas(info, "i long, j long, v double, ll double").groupBy("i", "j") \
        .agg(F.sum("v").alias("v"), F.sum("ll").alias("ll")).collect()
    size = 2 * (k + 1)
    mat = np.zeros((size, size))
    llf = 0.0
    for r in got:
        mat[r.i, r.j] = r.v
        if r.i == 0 and r.j == 0:
            llf = r.ll
    cov = np.linalg.pinv(mat)
    se = np.sqrt(np.clip(np.diag(cov)[: k + 1], 0, None))
    z = theta[0] / np.where(se > 0, se, np.nan)
    pvals = [dist.normal_two_sided_p(float(v)) if np.isfinite(v) else None for v in z]
    llnull = float(sum(c * math.log(c / n) for c in counts.values()))
    llr = 2 * (llf - llnull)
    llr_p = dist.chi2_sf(llr, 2 * k)
    aic = -2 * llf + 2 * 2 * (k + 1)
    terms = ["const", *kept]
    n_sig = sum(1 for pv in pvals if pv is not None and pv < 0.05)
    return spark.createDataFrame([(t, pv, n, llf, llnull, llr, llr_p, 1 - llf / llnull, aic, n_sig)
                                  for t, pv in zip(terms, pvals)], schema)
