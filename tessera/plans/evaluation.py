"""Sampling, preprocessing and evaluation jobs over the applicants and the loan book.

Evaluation jobs default to a stand-in prediction table built from the data
itself (an external score as the probability of payment issues, or a
sub-grade mean as the predicted rate); any predictions table with the same
columns can be passed to the operators in ``tessera.operators.metrics``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import metrics, preprocess, profile, sampling
from tessera.plans.loans import accepted_loan_cleaning
from tessera.plans.store import side_output, table_location
from tessera.sources.tables import Tables

EDUCATION_ORDER = ["Lower secondary", "Secondary / secondary special", "Incomplete higher", "Higher education",
                   "Academic degree"]
GRADE_ORDER = ["A", "B", "C", "D", "E", "F", "G"]
IMPUTE_NUMERIC = ["EXT_SOURCE_1", "EXT_SOURCE_3", "AMT_ANNUITY", "AMT_GOODS_PRICE"]
IMPUTE_TEXT = ["OCCUPATION_TYPE", "NAME_TYPE_SUITE"]
STANDARDIZE = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "AMT_INCOME_TOTAL", "AMT_CREDIT", "DAYS_BIRTH"]
MATRIX_NUMERIC = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "AMT_CREDIT", "AMT_ANNUITY", "AMT_INCOME_TOTAL",
                  "DAYS_BIRTH"]
MATRIX_CATEGORICAL = ["CODE_GENDER", "NAME_CONTRACT_TYPE", "NAME_EDUCATION_TYPE"]
SPLIT_SEED = 42


def key_hash_sample(spark: SparkSession, base_dir: str, n: int = 10000, seed: int = 42) -> DataFrame:
    """About n applicants, reproducibly by a seeded hash of the key (all applicants when n exceeds them)."""
    apps = Tables(spark, base_dir).applications
    return sampling.key_hash_sample(apps, n, seed, key=["SK_ID_CURR"]).select("SK_ID_CURR", "TARGET")


def stratified_split(spark: SparkSession, base_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Labelled applicants split 64/16/20 into train, validation and test, keeping class proportions."""
    apps = Tables(spark, base_dir).applications.select("SK_ID_CURR", "TARGET")
    return sampling.stratified_split(apps, "TARGET", ["SK_ID_CURR"], seed).select("SK_ID_CURR", "TARGET", "part")


def fold_assignment(spark: SparkSession, base_dir: str, k: int = 5, repeats: int = 10, seed: int = 42) -> DataFrame:
    """Stratified k-fold assignment of labelled applicants for each of r repeats."""
    apps = Tables(spark, base_dir).applications.select("SK_ID_CURR", "TARGET")
    return sampling.fold_assignment(apps, "TARGET", "SK_ID_CURR", k, repeats, seed=seed)


def class_balance_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class-balancing loss weight and sampler weight per labelled applicant."""
    apps = Tables(spark, base_dir).applications.select("SK_ID_CURR", "TARGET")
    return sampling.class_balance_weights(apps, "TARGET").select("SK_ID_CURR", "TARGET", "balanced_weight",
                                                                 "sampler_weight")


def class_balanced_resample(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """How often each labelled applicant is drawn when every class is equally likely; the drawn rows are written."""
    apps = Tables(spark, base_dir).applications.select("SK_ID_CURR", "TARGET")
    drawn = sampling.class_balanced_resample(apps, "TARGET", "SK_ID_CURR", seed)
    side_output(spark, "class_balanced_resample/drawn", base_dir,
                drawn.where("draws > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("draws").cast("int")))).drop("draws", "copy"))
    return drawn


def multiclass_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics over loan grades, each predicted from the grades' shares among loans of equal credit score."""
    # One row per credit score, whose scale is fixed, so the counts are few whatever the number of loans.
    counts = (accepted_loan_cleaning(spark, base_dir).where("grade is not null and fico_range_low is not null")
              .groupBy("fico_range_low").pivot("grade").count().drop("fico_range_low").na.fill(0))
    table = counts.select(*sorted(counts.columns)).toPandas().to_numpy(float)
    values = metrics.multiclass_metrics(table, table / table.sum(axis=1, keepdims=True)) if table.size else {}
    return spark.createDataFrame(list(values.items()), "metric string, value double")


def train_statistic_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls filled with labelled-applicant medians (numbers) and most frequent values (text)."""
    apps = Tables(spark, base_dir).applications
    fit = apps.where(F.col("TARGET").isNotNull())
    fills = {**preprocess.fit_medians(fit, IMPUTE_NUMERIC), **preprocess.fit_modes(fit, IMPUTE_TEXT)}
    return preprocess.impute(apps, fills).select("SK_ID_CURR", *IMPUTE_NUMERIC, *IMPUTE_TEXT)


def population_standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population z-scores of the external scores, income, credit and age."""
    apps = Tables(spark, base_dir).applications.select("SK_ID_CURR", *STANDARDIZE)
    return preprocess.standardize(apps, STANDARDIZE)


def ordinal_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Education level as its position in the declared order; an undeclared level fails the job."""
    apps = Tables(spark, base_dir).applications
    return preprocess.ordinal_encode(apps, "NAME_EDUCATION_TYPE", EDUCATION_ORDER, "education_code") \
        .select("SK_ID_CURR", "education_code")


def label_and_onehot_encode(spark: SparkSession, base_dir: str, column: str = "NAME_INCOME_TYPE") -> DataFrame:
    """Sorted-level code and one-hot array fitted on labelled applicants; unknown levels give zeros."""
    apps = Tables(spark, base_dir).applications
    levels = preprocess.fit_levels(apps.where(F.col("TARGET").isNotNull()), column)
    return apps.select("SK_ID_CURR", preprocess.level_code(column, levels).alias("code"),
                       preprocess.onehot_array(column, levels).alias("onehot"))


def feature_matrix_model(spark: SparkSession, base_dir: str) -> preprocess.FeatureMatrixModel:
    """Preprocessing fitted on the labelled applicants, saved beside the other outputs."""
    apps = Tables(spark, base_dir).applications
    model = preprocess.fit_feature_matrix(apps.where(F.col("TARGET").isNotNull()), MATRIX_NUMERIC, MATRIX_CATEGORICAL)
    model.save(spark, table_location(spark, "feature_matrix/preprocessing", base_dir))
    return model


def feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """One named, imputed and scaled feature vector per applicant."""
    apps = Tables(spark, base_dir).applications
    return feature_matrix_model(spark, base_dir).transform(apps, keep=["SK_ID_CURR", "TARGET"])


def top_k(df: DataFrame, score: str, k: int, key: list[str], group: str | None = None, ascending: bool = False,
          salts: int = 64) -> DataFrame:
    """The k best rows overall or per group, ranked 1..k; nulls last; ties by key, then all columns.

    Two-stage: the top k of each (group, salt) sub-group, then the top k of
    those candidates, so a group holding most rows is still sorted in
    ``salts`` tasks and the final window sees at most ``salts`` x k rows.
    """
    order = [F.col(score).asc_nulls_last() if ascending else F.col(score).desc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in key]
    order += [F.col(profile.quote(c)).asc_nulls_last() for c in df.columns if c not in key and c != score]
    g = [group] if group else []
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in key]), F.lit(salts)))
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy(*g, "_salt").orderBy(*order))) \
        .where(F.col("_r") <= k)
    final = first.withColumn("rank", F.row_number().over(Window.partitionBy(*g).orderBy(*order)).cast("int"))
    return final.where(F.col("rank") <= k).drop("_salt", "_r")


def top_k_by_score(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten largest credits per contract type."""
    apps = Tables(spark, base_dir).applications.select("SK_ID_CURR", "NAME_CONTRACT_TYPE", "AMT_CREDIT")
    return top_k(apps, "AMT_CREDIT", k, ["SK_ID_CURR"], group="NAME_CONTRACT_TYPE")


def majority_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most frequent training class predicted for every test applicant."""
    parts = stratified_split(spark, base_dir)
    train = parts.where(F.col("part") == "train")
    counts = train.groupBy("TARGET").count().collect()
    total = sum(r["count"] for r in counts)
    best = min(counts, key=lambda r: (-r["count"], r.TARGET))
    return parts.where(F.col("part") == "test").select(
        "SK_ID_CURR", "TARGET", F.lit(best.TARGET).cast("int").alias("predicted"),
        F.lit(best["count"] / total).alias("probability"))


def stand_in_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """(SK_ID_CURR, label, probability): labelled applicants scored by 1 - EXT_SOURCE_2."""
    apps = Tables(spark, base_dir).applications
    return apps.where(F.col("TARGET").isNotNull() & F.col("EXT_SOURCE_2").isNotNull()).select(
        "SK_ID_CURR", F.col("TARGET").alias("label"), (1 - F.col("EXT_SOURCE_2")).alias("probability"))


def confusion_table(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """True against predicted class at a threshold, with the three normalisations."""
    return metrics.confusion_table(stand_in_predictions(spark, base_dir), threshold=threshold)


def label_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy, balanced accuracy, precision, recall and F1 in all averaging forms, plus ROC AUC."""
    return metrics.label_metrics(stand_in_predictions(spark, base_dir))


def roc_pr_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC and precision-recall points with the areas under them."""
    return metrics.roc_pr_curves(stand_in_predictions(spark, base_dir))


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall, F1 and queue rate per threshold; predictions at the best one are written."""
    preds = stand_in_predictions(spark, base_dir)
    sweep = metrics.threshold_sweep(preds)
    best = sweep.select("best_threshold").first()[0]
    side_output(spark, "threshold_sweep/labelled", base_dir,
                preds.withColumn("predicted", (F.col("probability") > F.lit(best)).cast("int")))
    return sweep


def rate_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """(loan_id, actual, prediction): interest rates predicted by the mean rate of the loan's sub-grade."""
    raw = Tables(spark, base_dir).loans_accepted
    grades = raw.where(F.col("id").rlike(r"^[0-9]+$")).select(F.col("id").cast("bigint").alias("loan_id"),
                                                              "sub_grade").distinct()
    loans = accepted_loan_cleaning(spark, base_dir).where(F.col("int_rate").isNotNull()) \
        .select("loan_id", "int_rate").join(grades, on="loan_id", how="left")
    means = loans.groupBy("sub_grade").agg(F.avg("int_rate").alias("prediction"))
    return loans.join(means, on=loans["sub_grade"].eqNullSafe(means["sub_grade"])).select(
        "loan_id", F.col("int_rate").alias("actual"), "prediction")


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """R², explained variance, absolute and squared errors of the stand-in rate predictions."""
    return metrics.regression_metrics(rate_predictions(spark, base_dir))


def residual_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Residuals by prediction bin; their normal Q-Q table is written beside."""
    preds = rate_predictions(spark, base_dir)
    residuals = preds.select((F.col("actual") - F.col("prediction")).alias("residual"))
    side_output(spark, "residual_diagnostics/qq", base_dir, profile.normal_qq_table(residuals, "residual"))
    return metrics.residual_bins(preds)


# Reference SQL (DuckDB dialect).

CLASS_BALANCE_WEIGHTS_SQL = """
WITH r AS (SELECT SK_ID_CURR, TARGET FROM applications WHERE TARGET IS NOT NULL),
c AS (SELECT TARGET, count(*) AS nc FROM r GROUP BY 1)
SELECT SK_ID_CURR, TARGET, (SELECT count(*) FROM r) / ((SELECT count(*) FROM c) * nc) AS balanced_weight,
  1.0 / nc AS sampler_weight FROM r JOIN c USING (TARGET)
"""

TRAIN_STATISTIC_IMPUTE_SQL = "WITH f AS (SELECT * FROM applications WHERE TARGET IS NOT NULL)\nSELECT SK_ID_CURR, " + ", ".join(
    [f"coalesce({c}, (SELECT quantile_cont({c}, 0.5) FROM f)) AS {c}" for c in IMPUTE_NUMERIC]
    + [f"coalesce({c}, (SELECT v FROM (SELECT {c} AS v, count(*) AS n FROM f WHERE {c} IS NOT NULL GROUP BY 1) "
       f"ORDER BY n DESC, v LIMIT 1)) AS {c}" for c in IMPUTE_TEXT]) + " FROM applications"

POPULATION_STANDARDIZE_SQL = "SELECT SK_ID_CURR, " + ", ".join(
    f"CASE WHEN (SELECT stddev_pop({c}) FROM applications) = 0 THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END "
    f"ELSE ({c} - (SELECT avg({c}) FROM applications)) / (SELECT stddev_pop({c}) FROM applications) END AS {c}"
    for c in STANDARDIZE) + " FROM applications"

ORDINAL_ENCODE_SQL = ("SELECT SK_ID_CURR, CAST(list_position([" + ", ".join(f"'{v}'" for v in EDUCATION_ORDER)
                      + "], NAME_EDUCATION_TYPE) - 1 AS INTEGER) AS education_code FROM applications")

LABEL_AND_ONEHOT_ENCODE_SQL = """
WITH l AS (SELECT list(v ORDER BY v) AS levels FROM (SELECT DISTINCT NAME_INCOME_TYPE AS v FROM applications
  WHERE TARGET IS NOT NULL AND NAME_INCOME_TYPE IS NOT NULL))
SELECT SK_ID_CURR, CAST(list_position(levels, NAME_INCOME_TYPE) - 1 AS INTEGER) AS code,
  list_transform(levels, lambda x: CAST(coalesce(x = NAME_INCOME_TYPE, false) AS INTEGER)) AS onehot
FROM applications, l
"""

TOP_K_BY_SCORE_SQL = """
SELECT SK_ID_CURR, NAME_CONTRACT_TYPE, AMT_CREDIT, CAST(r AS INTEGER) AS rank FROM (
  SELECT SK_ID_CURR, NAME_CONTRACT_TYPE, AMT_CREDIT, row_number() OVER (PARTITION BY NAME_CONTRACT_TYPE
    ORDER BY AMT_CREDIT DESC NULLS LAST, SK_ID_CURR) AS r FROM applications) WHERE r <= 10
"""

_STAND_IN = ("SELECT SK_ID_CURR, TARGET AS label, 1 - EXT_SOURCE_2 AS probability FROM applications "
             "WHERE TARGET IS NOT NULL AND EXT_SOURCE_2 IS NOT NULL")

CONFUSION_TABLE_SQL = f"""
WITH p AS ({_STAND_IN}),
g AS (SELECT a, b FROM (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(b)),
c AS (SELECT g.a AS actual, g.b AS predicted, count(p.label) AS count FROM g LEFT JOIN p
  ON p.label = g.a AND CAST(p.probability > 0.5 AS INTEGER) = g.b GROUP BY 1, 2)
SELECT CAST(actual AS INTEGER) AS actual, CAST(predicted AS INTEGER) AS predicted, count,
  coalesce(count / nullif(sum(count) OVER (PARTITION BY actual), 0), 0) AS share_true,
  coalesce(count / nullif(sum(count) OVER (PARTITION BY predicted), 0), 0) AS share_pred,
  coalesce(count / nullif(sum(count) OVER (), 0), 0) AS share_all FROM c
"""

ROC_PR_CURVES_SQL = f"""
WITH p AS ({_STAND_IN}),
s AS (SELECT probability AS threshold, count(*) FILTER (WHERE label = 1) AS pos,
  count(*) FILTER (WHERE label <> 1) AS neg FROM p GROUP BY 1),
c AS (SELECT threshold, pos, neg, sum(pos) OVER (ORDER BY threshold DESC) AS tp,
  sum(neg) OVER (ORDER BY threshold DESC) AS fp FROM s),
t AS (SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label <> 1) AS N FROM p),
a AS (SELECT sum(neg / N * (2 * tp - pos) / 2.0 / P) AS auc, sum(pos / P * tp / (tp + fp)) AS ap FROM c, t)
SELECT threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, tp / P AS tpr, fp / N AS fpr,
  tp / (tp + fp) AS precision, tp / P AS recall, auc AS roc_auc, ap AS average_precision FROM c, t, a
UNION ALL SELECT NULL, 0, 0, 0.0, 0.0, 1.0, 0.0, auc, ap FROM a
"""


KNN_IMPUTE = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "AMT_CREDIT", "AMT_ANNUITY", "DAYS_BIRTH"]


def nearest_neighbour_impute(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Missing external scores and annuities filled with the mean of the 3 nearest applicants that have them."""
    from tessera.operators.neighbours import impute_nearest

    apps = Tables(spark, base_dir).applications.select("SK_ID_CURR", *[F.col(c).cast("double") for c in KNN_IMPUTE])
    return impute_nearest(apps, "SK_ID_CURR", KNN_IMPUTE, block="AMT_CREDIT", k=k)
