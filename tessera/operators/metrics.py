"""Evaluation of predictions: confusion tables, label metrics, ROC/PR curves, thresholds, regression errors.

Inputs are prediction tables with a label and a probability (or an actual and
a prediction). Everything is an aggregate over the prediction rows. Curves need
cumulative counts in score order; instead of one window over all rows (a
single task), distinct scores are counted per score bucket, bucket totals give
offsets, and cumulative sums run only within a bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CURVE_BUCKETS = 256


def _ratio(a: float, b: float) -> float:
    return a / b if b else 0.0


def confusion_counts(preds: DataFrame, label: str = "label", prob: str = "probability",
                     threshold: float = 0.5) -> dict[tuple[int, int], int]:
    pred = (F.col(prob) > F.lit(threshold)).cast("int")
    rows = preds.groupBy(F.col(label).cast("int").alias("a"), pred.alias("p")).count().collect()
    out = {(a, p): 0 for a in (0, 1) for p in (0, 1)}
    for r in rows:
        out[(r.a, r.p)] = r["count"]
    return out


def confusion_table(preds: DataFrame, label: str = "label", prob: str = "probability",
                    threshold: float = 0.5) -> DataFrame:
    """All four (actual, predicted) cells with counts and shares by true class, predicted class and all."""
    c = confusion_counts(preds, label, prob, threshold)
    n = sum(c.values())
    rows = []
    for a in (0, 1):
        for p in (0, 1):
            k = c[(a, p)]
            rows.append((a, p, k, _ratio(k, c[(a, 0)] + c[(a, 1)]), _ratio(k, c[(0, p)] + c[(1, p)]), _ratio(k, n)))
    return preds.sparkSession.createDataFrame(
        rows, "actual int, predicted int, count bigint, share_true double, share_pred double, share_all double")


def label_metric_values(c: dict[tuple[int, int], int]) -> dict[str, float]:
    n = sum(c.values())
    per = {}
    for cls in (0, 1):
        tp = c[(cls, cls)]
        fp = c[(1 - cls, cls)]
        fn = c[(cls, 1 - cls)]
        prec, rec = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
        per[cls] = (prec, rec, _ratio(2 * prec * rec, prec + rec), tp + fn)
    correct = c[(0, 0)] + c[(1, 1)]
    out = {"accuracy": _ratio(correct, n), "balanced_accuracy": (per[0][1] + per[1][1]) / 2,
           "precision": per[1][0], "recall": per[1][1], "f1": per[1][2]}
    micro = _ratio(correct, n)
    out.update({"precision_micro": micro, "recall_micro": micro, "f1_micro": micro})
    for i, name in enumerate(("precision", "recall", "f1")):
        out[f"{name}_macro"] = (per[0][i] + per[1][i]) / 2
        out[f"{name}_weighted"] = _ratio(per[0][i] * per[0][3] + per[1][i] * per[1][3], n)
    return out


def label_metrics(preds: DataFrame, label: str = "label", prob: str = "probability",
                  threshold: float = 0.5) -> DataFrame:
    values = label_metric_values(confusion_counts(preds, label, prob, threshold))
    values["roc_auc"] = roc_auc(preds, label, prob)
    return preds.sparkSession.createDataFrame(list(values.items()), "metric string, value double")


def _score_counts(preds: DataFrame, label: str, prob: str) -> DataFrame:
    """(score, pos, neg, bucket) per distinct score; buckets are score ranges, highest first."""
    s = preds.groupBy(F.col(prob).cast("double").alias("score")).agg(
        F.count(F.when(F.col(label) == 1, F.lit(1))).alias("pos"),
        F.count(F.when(F.col(label) != 1, F.lit(1))).alias("neg"))
    lo, hi = preds.agg(F.min(prob), F.max(prob)).first()
    span = (hi - lo) if hi is not None and hi > lo else 1.0
    lo = lo if lo is not None else 0.0
    b = F.least(F.floor((F.lit(hi if hi is not None else 0.0) - F.col("score")) / F.lit(span) * CURVE_BUCKETS),
                F.lit(CURVE_BUCKETS - 1)).cast("int")
    return s.withColumn("bucket", b)


def cumulative_by_score(preds: DataFrame, label: str = "label", prob: str = "probability") -> DataFrame:
    """Per distinct score, descending: tp and fp counts of rows with probability >= score."""
    s = _score_counts(preds, label, prob)
    totals = s.groupBy("bucket").agg(F.sum("pos").alias("bp"), F.sum("neg").alias("bn"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # one row per bucket (a fixed bound), so this ordered window is small
    offsets = totals.select("bucket", F.coalesce(F.sum("bp").over(before), F.lit(0)).alias("op"),
                            F.coalesce(F.sum("bn").over(before), F.lit(0)).alias("on"))
    within = Window.partitionBy("bucket").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    return (s.join(F.broadcast(offsets), on="bucket")
            .select("score", "pos", "neg", (F.col("op") + F.sum("pos").over(within)).alias("tp"),
                    (F.col("on") + F.sum("neg").over(within)).alias("fp")))


def roc_pr_curves(preds: DataFrame, label: str = "label", prob: str = "probability") -> DataFrame:
    """Curve points per threshold (plus a first all-negative point), with ROC AUC and average precision."""
    spark = preds.sparkSession
    P, N = preds.agg(F.count(F.when(F.col(label) == 1, F.lit(1))), F.count(F.when(F.col(label) != 1, F.lit(1)))).first()
    cum = cumulative_by_score(preds, label, prob)
    tpr = F.col("tp") / F.lit(float(P) if P else None)
    fpr = F.col("fp") / F.lit(float(N) if N else None)
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    # Trapezoid and average-precision terms only need the row's own counts: the previous
    # point is (tp - pos, fp - neg), so both areas are plain sums.
    area = cum.agg(
        F.sum(F.col("neg") / F.lit(float(N) if N else None) * (2 * F.col("tp") - F.col("pos")) / 2.0
              / F.lit(float(P) if P else None)),
        F.sum(F.col("pos") / F.lit(float(P) if P else None) * precision)).first()
    auc, ap = area[0], area[1]
    points = cum.select(F.col("score").alias("threshold"), F.col("tp").cast("bigint"), F.col("fp").cast("bigint"),
                        tpr.alias("tpr"), fpr.alias("fpr"), precision.alias("precision"), tpr.alias("recall"))
    first = spark.createDataFrame([(None, 0, 0, 0.0, 0.0, 1.0, 0.0)],
                                  "threshold double, tp bigint, fp bigint, tpr double, fpr double, "
                                  "precision double, recall double")
    return points.unionByName(first).withColumns({"roc_auc": F.lit(auc).cast("double"),
                                                  "average_precision": F.lit(ap).cast("double")})


def roc_auc(preds: DataFrame, label: str = "label", prob: str = "probability") -> float | None:
    """Area under the ROC curve with tied scores moving together (the trapezoid rule)."""
    P, N = preds.agg(F.count(F.when(F.col(label) == 1, F.lit(1))), F.count(F.when(F.col(label) != 1, F.lit(1)))).first()
    if not P or not N:
        return None
    cum = cumulative_by_score(preds, label, prob)
    return cum.agg(F.sum(F.col("neg") * (2 * F.col("tp") - F.col("pos")) / 2.0)).first()[0] / (P * N)


def threshold_sweep(preds: DataFrame, label: str = "label", prob: str = "probability", steps: int = 100) -> DataFrame:
    """Precision, recall, F1 and queue rate at t = 0, 1/steps, ..., 1 (positive when p > t); best F1 marked."""
    spark = preds.sparkSession
    p = F.col(prob).cast("double")
    j = (F.ceil(p * steps) - 1).cast("int")
    j = F.when((j + 1) / F.lit(float(steps)) < p, j + 1).when(j / F.lit(float(steps)) >= p, j - 1).otherwise(j)
    j = F.least(F.greatest(j, F.lit(-1)), F.lit(steps))
    per = preds.where(p.isNotNull()).groupBy(j.alias("j")).agg(
        F.count(F.when(F.col(label) == 1, F.lit(1))).alias("pos"), F.count(F.lit(1)).alias("n")).collect()
    top = {r.j: (r.pos, r.n) for r in per}
    total = sum(v[1] for v in top.values())
    total_pos = sum(v[0] for v in top.values())
    rows = []
    for t in range(steps + 1):
        # rows with p > t/steps are those whose largest threshold index below p is >= t
        pos = sum(v[0] for jj, v in top.items() if jj >= t)
        n = sum(v[1] for jj, v in top.items() if jj >= t)
        prec = pos / n if n else 1.0
        rec = pos / total_pos if total_pos else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        rows.append((t / steps, prec, rec, f1, n / total if total else 0.0))
    best = max(rows, key=lambda r: (r[3], -r[0]))[0]
    return spark.createDataFrame([(*r, best) for r in rows],
                                 "threshold double, precision double, recall double, f1 double, queue_rate double, "
                                 "best_threshold double")


def r_squared(preds: DataFrame, actual: str = "actual", pred: str = "prediction") -> float | None:
    """R² alone, in one pass over the predictions."""
    e = F.col(actual) - F.col(pred)
    row = preds.agg(F.count(F.lit(1)).alias("n"), F.sum(e * e).alias("sse"), F.var_pop(F.col(actual)).alias("va")).first()
    return 1 - row["sse"] / (row["va"] * row["n"]) if row["va"] else None


def regression_metrics(preds: DataFrame, actual: str = "actual", pred: str = "prediction") -> DataFrame:
    e = F.col(actual) - F.col(pred)
    row = preds.agg(F.count(F.lit(1)).alias("n"), F.sum(e * e).alias("sse"), F.var_pop(F.col(actual)).alias("va"),
                    F.var_pop(e).alias("ve"), F.avg(F.abs(e)).alias("mae"),
                    F.avg(e * e).alias("mse")).first()
    from tessera.operators.quantiles import exact_quantiles

    medae = exact_quantiles(preds.select(F.abs(e).alias("_ae")), ["_ae"], [0.5])[(None, "_ae")][0]
    n = row["n"]
    sst = row["va"] * n if row["va"] is not None else None
    values = {
        "r2": 1 - row["sse"] / sst if sst else None,
        "explained_variance": 1 - row["ve"] / row["va"] if row["va"] else None,
        "mae": row["mae"], "median_ae": medae, "mse": row["mse"],
        "rmse": row["mse"] ** 0.5 if row["mse"] is not None else None,
    }
    return preds.sparkSession.createDataFrame([(k, v, n) for k, v in values.items()],
                                              "metric string, value double, n bigint")


def residual_bins(preds: DataFrame, actual: str = "actual", pred: str = "prediction", bins: int = 10) -> DataFrame:
    """Residual mean and sample std per equal-width prediction bin (last bin closed), with the overall mean."""
    e = (F.col(actual) - F.col(pred)).alias("e")
    lo, hi, overall = preds.agg(F.min(pred), F.max(pred), F.avg(F.col(actual) - F.col(pred))).first()
    if lo is None:
        return preds.sparkSession.createDataFrame(
            [], "bin int, bin_lo double, bin_hi double, rows bigint, mean_residual double, std_residual double, "
                "overall_mean double")
    w = (hi - lo) / bins if hi > lo else 1.0
    b = F.least(F.floor((F.col(pred) - F.lit(lo)) / F.lit(w)), F.lit(bins - 1)).cast("int")
    per = preds.select(b.alias("bin"), e).groupBy("bin").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("e").alias("mean_residual"), F.stddev_samp("e").alias("std_residual"))
    return per.select("bin", (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_lo"),
                      (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("bin_hi"), F.col("rows").cast("bigint"),
                      "mean_residual", "std_residual", F.lit(overall).alias("overall_mean"))


def score_steps(preds: DataFrame, groups: list[str], label: str, prob: str) -> DataFrame:
    """Positive and negative rows ``_p, _n`` per group and distinct score ``_s``, with the step ``_b`` of the range it lies in."""
    pos, neg = (F.count(F.when(c, F.lit(1))) for c in (F.col(label) == 1, F.col(label) != 1))
    step = F.floor(F.least(F.greatest(F.col(prob), F.lit(0.0)), F.lit(1.0)) * 1000)
    return preds.groupBy(*groups, step.alias("_b"), F.col(prob).alias("_s")).agg(pos.alias("_p"), neg.alias("_n"))


def counts_below(preds: DataFrame, groups: list[str], label: str, prob: str) -> DataFrame:
    """Per group and distinct score ``_s``: its positive and negative rows ``_p, _n``, and those with a lower score ``_pb, _nb``.

    Scores are counted in steps of their range first, so that only scores of one
    step are sorted together.
    """
    s = score_steps(preds, groups, label, prob)
    lower = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c, window: F.coalesce(F.sum(c).over(window), F.lit(0))
    steps = s.groupBy(*groups, "_b").agg(F.sum("_p").alias("_p"), F.sum("_n").alias("_n")).select(
        *groups, "_b", before("_p", lower).alias("_pl"), before("_n", lower).alias("_nl"))
    below = Window.partitionBy(*groups, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumn("_pb", before("_p", below)).withColumn("_nb", before("_n", below)).join(steps, on=[*groups, "_b"])
    return s.select(*groups, "_s", "_p", "_n", (F.col("_pb") + F.col("_pl")).alias("_pb"), (F.col("_nb") + F.col("_nl")).alias("_nb"))


def grouped_roc_auc(preds: DataFrame, groups: list[str], label: str = "label", prob: str = "probability") -> DataFrame:
    """ROC AUC per group by the rank-sum rule (ties count one half); null for a group without both classes.

    The area within each step of the scores is summed first, then what lower steps
    add to it. Nothing is joined, so the predictions are computed only once.
    """
    s = score_steps(preds, groups, label, prob)
    below = Window.partitionBy(*groups, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    steps = s.withColumn("_nb", F.coalesce(F.sum("_n").over(below), F.lit(0))).groupBy(*groups, "_b").agg(
        F.sum(F.col("_p") * (F.col("_nb") + F.col("_n") / 2.0)).alias("_area"), F.sum("_p").alias("_p"), F.sum("_n").alias("_n"))
    lower = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumn("_nb", F.coalesce(F.sum("_n").over(lower), F.lit(0)))
    return steps.groupBy(*groups).agg((F.sum(F.col("_area") + F.col("_p") * F.col("_nb"))
                                       / F.nullif(F.sum("_p") * F.sum("_n"), F.lit(0))).alias("roc_auc"))


def area_under_roc() -> F.Column:
    return F.sum(F.col("_p") * (F.col("_nb") + F.col("_n") / 2.0)) / F.nullif(F.sum("_p") * F.sum("_n"), F.lit(0))


def grouped_label_metrics(preds: DataFrame, groups: list[str], label: str = "label", prob: str = "probability", threshold: float = 0.5) -> dict[tuple, dict]:
    """The label metrics, ROC AUC and average precision of every group, from one pass over the predictions."""
    total = Window.partitionBy(*groups)
    s = counts_below(preds, groups, label, prob).withColumn("_pt", F.sum("_p").over(total)).withColumn("_nt", F.sum("_n").over(total))
    # rows with this score or a higher one
    hits, others = F.col("_pt") - F.col("_pb"), F.col("_nt") - F.col("_nb")
    above = lambda c: F.coalesce(F.sum(F.when(F.col("_s") > threshold, F.col(c))), F.lit(0))
    rows = s.groupBy(*groups).agg(
        F.sum("_p").alias("p"), F.sum("_n").alias("n"), above("_p").alias("tp"), above("_n").alias("fp"), area_under_roc().alias("roc_auc"),
        (F.sum(F.col("_p") * hits / (hits + others)) / F.nullif(F.sum("_p"), F.lit(0))).alias("average_precision")).collect()
    return {tuple(r[g] for g in groups): label_metric_values({(1, 1): r["tp"], (1, 0): r["p"] - r["tp"], (0, 1): r["fp"], (0, 0): r["n"] - r["fp"]})
            | {"roc_auc": r["roc_auc"], "average_precision": r["average_precision"]} for r in rows}


def pair_auc(a: np.ndarray, b: np.ndarray, score: np.ndarray) -> float:
    """Share of pairs of an ``a`` row and a ``b`` row in which the first has the higher score; equal scores count half.

    ``a`` and ``b`` count the rows at each entry of ``score``.
    """
    place = np.unique(score, return_inverse=True)[1]
    a, b = np.bincount(place, a), np.bincount(place, b)
    return float((a * (np.cumsum(b) - b / 2)).sum() / (a.sum() * b.sum()))


def multiclass_metrics(counts: np.ndarray, shares: np.ndarray) -> dict[str, float | None]:
    """Accuracy, averaged precision, recall and F1, and the four forms of ROC AUC over several classes.

    Both have a row per distinct prediction and a column per class: how many rows
    of the class got the prediction, and the probabilities that it gives.
    """
    predicted, classes = shares.argmax(axis=1), range(counts.shape[1])
    table = np.array([counts[predicted == p].sum(axis=0) for p in classes]).T  # actual x predicted
    hits, actual, chosen = table.diagonal(), table.sum(axis=1), table.sum(axis=0)
    n = counts.sum()
    divided = lambda x, y: np.divide(x, y, out=np.zeros(len(x)), where=y > 0)
    precision, recall = divided(hits, chosen), divided(hits, actual)
    out: dict[str, float | None] = {"accuracy": float(hits.sum() / n), "balanced_accuracy": float(recall.mean())}
    for name, values in (("precision", precision), ("recall", recall), ("f1", divided(2 * precision * recall, precision + recall))):
        out |= {f"{name}_micro": out["accuracy"], f"{name}_macro": float(values.mean()), f"{name}_weighted": float(values @ actual / n)}
    one = [pair_auc(counts[:, g], np.delete(counts, g, axis=1).sum(axis=1), shares[:, g]) for g in classes] if len(classes) > 1 else []
    pairs = [(g, h) for g in classes for h in classes if g < h]
    two = [(pair_auc(counts[:, g], counts[:, h], shares[:, g]) + pair_auc(counts[:, h], counts[:, g], shares[:, h])) / 2 for g, h in pairs]
    for name, values, weights in (("ovr", one, list(actual)), ("ovo", two, [actual[g] + actual[h] for g, h in pairs])):
        out |= {f"roc_auc_{name}": float(np.mean(values)) if values else None,
                f"roc_auc_{name}_weighted": float(np.average(values, weights=weights)) if values else None}
    return out
