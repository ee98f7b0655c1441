"""Model training and scoring on MLlib, with the library's own fitted preprocessing in front.

A ``ScoringModel`` is the preprocessing (``FeatureMatrixModel``), one MLlib
model and a decision threshold; it saves to one folder and scores batch or
streaming DataFrames with the same expressions. Ensembles average members.
Linear least-squares fits (ridge importance, OLS reports, elimination for
linear models) use sufficient statistics: per-fold Gram matrices gathered in
one pass, so each refit is a p x p solve instead of a pass over the rows.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import classification as C
from pyspark.ml import regression as R
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.preprocess import FeatureMatrixModel
from tessera.session import checkpoint_dir

# forests remember the node that each row has reached in each tree, instead of walking down all trees again for every level
CLASSIFIERS = {
    "logistic": lambda seed, **kw: C.LogisticRegression(maxIter=kw.get("maxIter", 100), regParam=kw.get("regParam", 0.0),
                                                        elasticNetParam=kw.get("elasticNetParam", 0.0),
                                                        standardization=kw.get("standardization", True)),
    "linear_svm": lambda seed, **kw: C.LinearSVC(maxIter=kw.get("maxIter", 100), regParam=kw.get("regParam", 0.0)),
    "tree": lambda seed, **kw: C.DecisionTreeClassifier(maxDepth=kw.get("maxDepth", 5), seed=seed,
                                                        minInstancesPerNode=kw.get("minInstancesPerNode", 1)),
    "forest": lambda seed, **kw: C.RandomForestClassifier(numTrees=kw.get("numTrees", 100), maxDepth=kw.get("maxDepth", 6),
                                                          seed=seed, cacheNodeIds=True),
    "gbt": lambda seed, **kw: C.GBTClassifier(maxIter=kw.get("maxIter", 20), maxDepth=kw.get("maxDepth", 3),
                                              stepSize=kw.get("stepSize", 0.1), seed=seed),
    "multinomial": lambda seed, **kw: C.LogisticRegression(family="multinomial", maxIter=kw.get("maxIter", 100),
                                                           regParam=kw.get("regParam", 0.0)),
}
REGRESSORS = {
    "linear_regression": lambda seed, **kw: R.LinearRegression(regParam=kw.get("regParam", 0.0), solver="normal"),
    "poisson": lambda seed, **kw: R.GeneralizedLinearRegression(family="poisson", link="log", regParam=kw.get("regParam", 0.1)),
    "tree_regressor": lambda seed, **kw: R.DecisionTreeRegressor(maxDepth=kw.get("maxDepth", 6), seed=seed),
    "forest_regressor": lambda seed, **kw: R.RandomForestRegressor(numTrees=kw.get("numTrees", 100),
                                                                   maxDepth=kw.get("maxDepth", 8), seed=seed,
                                                                   cacheNodeIds=True),
    "gbt_regressor": lambda seed, **kw: R.GBTRegressor(maxIter=kw.get("maxIter", 50), maxDepth=kw.get("maxDepth", 3),
                                                       seed=seed),
}
MODEL_CLASSES = {
    "logistic": C.LogisticRegressionModel, "multinomial": C.LogisticRegressionModel, "linear_svm": C.LinearSVCModel,
    "tree": C.DecisionTreeClassificationModel, "forest": C.RandomForestClassificationModel,
    "gbt": C.GBTClassificationModel, "linear_regression": R.LinearRegressionModel,
    "poisson": R.GeneralizedLinearRegressionModel,
    "tree_regressor": R.DecisionTreeRegressionModel, "forest_regressor": R.RandomForestRegressionModel,
    "gbt_regressor": R.GBTRegressionModel,
}


def with_vector(df: DataFrame, prep: FeatureMatrixModel, keep: Sequence[str]) -> DataFrame:
    return prep.transform(df, keep=keep).withColumn("fv", array_to_vector("features")).drop("feature_names")


#: Rows times columns of vectors in a partition: at least so many if that leaves one for each core, and at most ``MOST_ENTRIES``.
LEAST_ENTRIES, MOST_ENTRIES = 500_000, 10_000_000


def persist_for_fits(rows: DataFrame, width: int) -> DataFrame:
    """Rows with vectors of ``width``, persisted in as many partitions as pay for the many passes of a fit.

    They are written to shared storage first: each fit then plans a plain read, not
    again all that the rows were made from.
    """
    spark = rows.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/fit-rows-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    written = spark.read.schema(rows.schema).parquet(path)
    entries = written.count() * width
    parts = max(1, min(2 * spark.sparkContext.defaultParallelism, entries // LEAST_ENTRIES), entries // MOST_ENTRIES)
    # vectors take far less room in files than in memory, so a file may hold rows for many tasks
    spread = written.coalesce(parts) if written.rdd.getNumPartitions() >= parts else written.repartition(parts)
    return spread.persist(StorageLevel.MEMORY_AND_DISK)


def fits_at_once(rows: DataFrame) -> int:
    """How many models to fit side by side on persisted rows: many if one fit leaves cores idle, else two.

    Each tree model keeps a copy of its rows in memory while it is fitted.
    """
    return 2 if rows.rdd.getNumPartitions() >= rows.sparkSession.sparkContext.defaultParallelism else 8


def fit_estimator(kind: str, rows: DataFrame, label: str, weight: str | None = None, seed: int = 7, kept: bool = False, **params):
    """Fit one MLlib estimator on rows carrying a ``fv`` vector column. ``kept``: they come from a persisted table."""
    make = CLASSIFIERS.get(kind) or REGRESSORS.get(kind)
    if make is None:
        raise ValueError(f"unknown model {kind!r}")
    est = make(seed, **params).setFeaturesCol("fv").setLabelCol(label)
    cols = ["fv", F.col(label).cast("double").alias(label)]
    if weight and est.hasParam("weightCol"):
        est = est.setWeightCol(weight)
        cols.append(F.col(weight).cast("double").alias(weight))
    data = rows.select(*cols)
    if kept:
        return est.fit(data)
    # iterative solvers make one pass per iteration: keep the training rows in memory for the fit
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return est.fit(data)
    finally:
        data.unpersist()


def score_column(kind: str) -> F.Column:
    """The model's score: probability of class 1, the SVM margin, or the regression prediction."""
    if kind == "linear_svm":
        return F.coalesce(F.get(vector_to_array("rawPrediction"), 1), F.lit(0.0))
    if kind in REGRESSORS:
        return F.col("prediction")
    # a model that saw only class 0 has a one-entry probability vector: class 1 then has probability 0
    return F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0))


@dataclass
class ScoringModel:
    kind: str
    prep: FeatureMatrixModel
    model: object
    threshold: float = 0.5
    meta: dict = field(default_factory=dict)

    def score(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        scored = self.model.transform(with_vector(df, self.prep, keep))
        return scored.select(*keep, score_column(self.kind).alias("score"))

    def save(self, spark: SparkSession, path: str) -> None:
        info = {"kind": self.kind, "threshold": self.threshold, "prep": self.prep.to_json(), "meta": self.meta}
        spark.createDataFrame([(json.dumps(info),)], "info string").coalesce(1).write.mode("overwrite").text(path + "/info")
        self.model.write().overwrite().save(path + "/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ScoringModel:
        info = json.loads(spark.read.text(path + "/info").first()[0])
        model = MODEL_CLASSES[info["kind"]].load(path + "/model")
        return cls(info["kind"], FeatureMatrixModel.from_json(info["prep"]), model, info["threshold"], info["meta"])


def train_scoring_model(kind: str, train: DataFrame, numeric: Sequence[str], categorical: Sequence[str], label: str,
                        weight: str | None = None, seed: int = 7, **params) -> ScoringModel:
    from tessera.operators.preprocess import fit_feature_matrix

    prep = fit_feature_matrix(train, numeric, categorical)
    keep = [label] + ([weight] if weight else [])
    rows = with_vector(train, prep, keep)
    return ScoringModel(kind, prep, fit_estimator(kind, rows, label, weight, seed, **params))


@dataclass
class Logit:
    """Coefficients of a logistic model, then its intercept."""

    beta: list[float]


def mean_probability(models: Sequence[Logit], features: str) -> F.Column:
    """Mean probability of class 1 over many logistic models, by one product of rows and coefficients."""
    betas = np.array([m.beta for m in models]).T

    @F.pandas_udf("double")
    def mean(rows: pd.Series) -> pd.Series:
        if rows.empty:
            return pd.Series([], dtype=float)
        z = np.stack(rows.to_numpy()) @ betas[:-1] + betas[-1]
        return pd.Series((1 / (1 + np.exp(-np.clip(z, -500, 500)))).mean(axis=1))

    return mean(F.col(features))


@dataclass
class Ensemble:
    """Members whose scores are averaged row by row (soft vote; bagging when members are resample fits)."""

    members: list[ScoringModel]
    threshold: float = 0.5

    def score(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Each member adds its score to the same rows, so none are joined; members with equal preprocessing share it."""
        by_prep: dict[str, list[ScoringModel]] = {}
        for m in self.members:
            by_prep.setdefault(m.prep.to_json(), []).append(m)
        out, names = df, []
        for members in by_prep.values():
            out = with_vector(out, members[0].prep, out.columns)
            if logits := [m.model for m in members if isinstance(m.model, Logit)]:
                names.append((f"_s{len(names)}", len(logits)))
                out = out.withColumn(names[-1][0], mean_probability(logits, "features"))
            for m in members:
                if not isinstance(m.model, Logit):
                    names.append((f"_s{len(names)}", 1))
                    out = m.model.transform(out).select(*out.columns, score_column(m.kind).alias(names[-1][0]))
            out = out.drop("fv", "features")
        return out.select(*keep, (sum((F.col(name) * n for name, n in names), F.lit(0.0)) / len(self.members)).alias("score"))

    def save(self, spark: SparkSession, path: str) -> None:
        """``info`` lists the members. MLlib models have a folder each; coefficients stand in the list."""
        preps = list(dict.fromkeys(m.prep.to_json() for m in self.members))
        listed = [{"kind": m.kind, "prep": preps.index(m.prep.to_json()), "beta": m.model.beta if isinstance(m.model, Logit) else None} for m in self.members]
        info = {"threshold": self.threshold, "preps": preps, "members": listed}
        spark.createDataFrame([(json.dumps(info),)], "info string").coalesce(1).write.mode("overwrite").text(path + "/info")
        with ThreadPoolExecutor(8) as pool:
            list(pool.map(lambda at: at[1].model.write().overwrite().save(f"{path}/member_{at[0]}"),
                          [(i, m) for i, m in enumerate(self.members) if not isinstance(m.model, Logit)]))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Ensemble:
        info = json.loads(spark.read.text(path + "/info").first()[0])
        preps = [FeatureMatrixModel.from_json(p) for p in info["preps"]]

        def member(i: int) -> ScoringModel:
            m = info["members"][i]
            model = Logit(m["beta"]) if m["beta"] else MODEL_CLASSES[m["kind"]].load(f"{path}/member_{i}")
            return ScoringModel(m["kind"], preps[m["prep"]], model)

        with ThreadPoolExecutor(8) as pool:
            return cls(list(pool.map(member, range(len(info["members"])))), info["threshold"])


def poisson_weight(cols: Sequence[str], seed: int, lam: float = 1.0) -> F.Column:
    """A seeded Poisson(lam) draw per row from its key hash (the distributed bootstrap)."""
    from tessera.functions.columns import unit_hash

    u, expr = unit_hash(list(cols), seed, "bootstrap"), None
    for k, step in enumerate(poisson_steps(lam)):
        expr = F.when(u < F.lit(step), F.lit(k)) if expr is None else expr.when(u < F.lit(step), F.lit(k))
    return expr.otherwise(F.lit(30)).cast("double")


def poisson_steps(lam: float = 1.0) -> list[float]:
    """The chance that a Poisson(lam) draw is at most 0, 1, ..., 29. A uniform number has passed as many of them as its draw."""
    out, total, p = [], 0.0, math.exp(-lam)
    for k in range(30):
        total += p
        out.append(total)
        p *= lam / (k + 1)
    return out


_GRAM_SCHEMA = "g int, i int, j int, v double"


def grouped_gram(df: DataFrame, features: str, label: str, group: str | None = None,
                 weight: str | None = None) -> dict:
    """Per group: weighted sums n, Σx, Σy, Σy², XᵀX and Xᵀy of an array feature column, in one pass.

    Partitions accumulate with NumPy and emit one row per matrix entry; a
    ``groupBy`` on the entry sums them, so the driver receives p² numbers per
    group whatever the row count.
    """
    cols = [F.col(features).alias("x"), F.col(label).cast("double").alias("y"),
            (F.col(group).cast("int") if group else F.lit(0)).alias("g"),
            (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("w")]
    rows = df.select(*cols)

    def partial(batches):
        acc: dict[int, list] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            x_all = np.stack(pdf["x"].to_numpy())
            for g, idx in pdf.groupby("g").indices.items():
                x = x_all[idx].astype(float)
                y = pdf["y"].to_numpy(float)[idx]
                w = pdf["w"].to_numpy(float)[idx]
                xw = x * w[:, None]
                parts = [np.array([[w.sum()]]), xw.sum(0)[None, :], np.array([[w @ y]]), np.array([[w @ (y * y)]]),
                         x.T @ xw, (xw.T @ y)[None, :]]
                acc[g] = parts if g not in acc else [a + b for a, b in zip(acc[g], parts)]
        out = []
        for g, parts in acc.items():
            for code, m in enumerate(parts):
                ii, jj = np.meshgrid(np.arange(m.shape[0]), np.arange(m.shape[1]), indexing="ij")
                out.append(pd.DataFrame({"g": g, "i": code * 100000 + ii.ravel(), "j": jj.ravel(), "v": m.ravel()}))
        if out:
            yield pd.concat(out)

    got = rows.mapInPandas(partial, _GRAM_SCHEMA).groupBy("g", "i", "j").agg(F.sum("v").alias("v")).collect()
    p = None
    for r in got:
        if r.i // 100000 == 1:
            p = max(p or 0, r.j + 1)
    p = p or 0
    stats: dict[int, dict] = {}
    for r in got:
        s = stats.setdefault(r.g, {"n": 0.0, "sx": np.zeros(p), "sy": 0.0, "syy": 0.0, "xtx": np.zeros((p, p)),
                                   "xty": np.zeros(p)})
        code, i = divmod(r.i, 100000)
        if code == 0:
            s["n"] = r.v
        elif code == 1:
            s["sx"][r.j] = r.v
        elif code == 2:
            s["sy"] = r.v
        elif code == 3:
            s["syy"] = r.v
        elif code == 4:
            s["xtx"][i, r.j] = r.v
        else:
            s["xty"][r.j] = r.v
    return stats


def sum_stats(parts: Sequence[dict]) -> dict:
    out = {k: 0.0 if np.isscalar(v) else np.zeros_like(v) for k, v in parts[0].items()}
    for s in parts:
        for k in out:
            out[k] = out[k] + s[k]
    return out


#: Directions in which the columns, brought to one scale, vary less than this share of the greatest variance count as dependent.
DEPENDENT = 1e-10


def pseudo_inverse(a: np.ndarray) -> tuple[np.ndarray, int]:
    """Inverse of a matrix of products over its independent directions, and their number."""
    scale = np.sqrt(np.diag(a))
    scale = np.where(scale > 0, scale, 1.0)
    values, vectors = np.linalg.eigh(a / np.outer(scale, scale))
    used = values > DEPENDENT * max(float(values.max(initial=0.0)), 1e-300)
    vectors = vectors[:, used]
    return (vectors / values[used]) @ vectors.T / np.outer(scale, scale), int(used.sum())


def ridge_solve(s: dict, alpha: float, subset: Sequence[int] | None = None) -> tuple[np.ndarray, float]:
    """Ridge with an unpenalised intercept from sufficient statistics: (coefficients, intercept).

    Without a penalty, dependent columns get the solution of smallest norm.
    """
    idx = np.arange(len(s["sx"])) if subset is None else np.asarray(subset, dtype=int)
    n = s["n"]
    mx = s["sx"][idx] / n
    my = s["sy"] / n
    sxx = s["xtx"][np.ix_(idx, idx)] - n * np.outer(mx, mx)
    sxy = s["xty"][idx] - n * mx * my
    if not len(idx):
        return np.zeros(0), my
    beta = np.linalg.solve(sxx + alpha * np.eye(len(idx)), sxy) if alpha else pseudo_inverse(sxx)[0] @ sxy
    return beta, my - mx @ beta


def ols_report(s: dict, names: Sequence[str], subset: Sequence[int] | None = None) -> dict:
    """OLS with intercept from sufficient statistics: coefficients, errors, fit statistics.

    Columns may depend on each other or outnumber the rows: the coefficients are then
    those of smallest norm, and the degrees of freedom follow the rank. What is not
    defined is None: the condition number of dependent columns, R² of a constant
    response, and errors when the rank uses up all rows.
    """
    from tessera.functions import dist

    idx = np.arange(len(s["sx"])) if subset is None else np.asarray(subset, dtype=int)
    n = s["n"]
    a = np.block([[np.array([[n]]), s["sx"][None, idx]], [s["sx"][idx, None], s["xtx"][np.ix_(idx, idx)]]])
    b = np.concatenate([[s["sy"]], s["xty"][idx]])
    inverse, rank = pseudo_inverse(a)
    coef, values = inverse @ b, np.linalg.eigvalsh(a)
    free = round(n) - rank
    sse, sst = max(s["syy"] - coef @ b, 0.0), s["syy"] - s["sy"] ** 2 / n
    r2 = float(1 - sse / sst) if sst > 1e-12 * max(s["syy"], 1e-300) else None
    out = {"terms": ["const"] + [names[i] for i in idx], "coef": coef, "n": round(n), "r2": r2,
           "cond": float(np.sqrt(values.max() / values.min())) if rank == len(a) else None,
           **dict.fromkeys(("se", "t", "p"), [None] * len(a)), **dict.fromkeys(("adj_r2", "f", "aic")), "n_significant": 0}
    if free < 1:
        return out
    se = np.sqrt(np.clip(np.diag(inverse), 0, None) * sse / free)
    t = np.divide(coef, se, out=np.full(len(a), np.nan), where=se > 0)
    p = [dist.t_two_sided_p(float(v), free) if np.isfinite(v) else None for v in t]
    out |= {"se": se.tolist(), "t": [float(v) if np.isfinite(v) else None for v in t], "p": p, "n_significant": sum(v is not None and v < 0.05 for v in p)}
    if sse > 0:
        out["aic"] = float(n * (np.log(2 * np.pi) + np.log(sse / n) + 1) + 2 * rank)
    if r2 is not None:
        out["adj_r2"] = 1 - (1 - r2) * (n - 1) / free
        if rank > 1 and r2 < 1:
            out["f"] = (r2 / (rank - 1)) / ((1 - r2) / free)
    return out
