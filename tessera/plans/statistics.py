"""Statistics jobs: correlations, collinearity, univariate dependency tests, PCA and feature groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import stats
from tessera.operators.profile import numeric_columns
from tessera.plans.credit import applicant_feature_table
from tessera.plans.loans import accepted_loan_cleaning
from tessera.plans.store import side_output
from tessera.sources.tables import Tables

BUILDING_GROUPS = {b: [f"{b}_{s}" for s in ("AVG", "MODE", "MEDI")]
                   for b in ("APARTMENTS", "BASEMENTAREA", "YEARS_BUILD", "FLOORSMAX")}
LOAN_NUMERIC = ["issue_year", "issue_month", "term_months", "emp_years", "loan_amnt", "int_rate", "annual_inc", "dti",
                "fico_range_low"]


def vif_features(apps: DataFrame) -> list[str]:
    return [c for c in numeric_columns(apps) if c.startswith(("EXT_SOURCE", "AMT_", "DAYS_"))]


def applicant_features(apps: DataFrame) -> list[str]:
    return [c for c in numeric_columns(apps) if c not in ("SK_ID_CURR", "TARGET")]


def pairwise_correlation(spark: SparkSession, base_dir: str, method: str = "pearson",
                         abs_cut_off: float = 0.0) -> DataFrame:
    """Every pair of numeric applicant columns: n, r, t, p-value, stars and the display cut."""
    apps = Tables(spark, base_dir).applications
    return stats.correlation_table(apps, None, method, abs_cut_off)


def target_correlation_cut(spark: SparkSession, base_dir: str, target: str = "TARGET", cutoff: float = 0.05,
                           greater: bool = True) -> DataFrame:
    """Numeric columns whose rounded correlation with the target lies beyond a signed cut-off."""
    apps = Tables(spark, base_dir).applications
    r = stats.correlations_with(apps, target, applicant_features(apps))
    rows = []
    for c, v in r.items():
        if v is None:
            continue
        rv = round(v, 2)
        if (rv > cutoff) if greater else (rv < cutoff):
            rows.append((c, rv))
    rows.sort(key=lambda t: ((-t[1]) if greater else t[1], t[0]))
    return spark.createDataFrame([(c, v, i + 1) for i, (c, v) in enumerate(rows)], "feature string, r double, rank int")


def group_best_correlate(spark: SparkSession, base_dir: str, target: str = "TARGET", limit: float = 0.8,
                         positive: bool = True) -> DataFrame:
    """Per building-measure group: the member best correlated with the target and its strong correlates."""
    apps = Tables(spark, base_dir).applications
    feats = applicant_features(apps)
    cols = [target, *feats]
    r, n = stats.pearson_matrix(apps, cols)
    idx = {c: i for i, c in enumerate(cols)}
    rows = []
    for g, members in BUILDING_GROUPS.items():
        scored = [(m, r[0, idx[m]]) for m in members if not (r[0, idx[m]] != r[0, idx[m]])]
        if not scored:
            continue
        best, best_r = max(scored, key=lambda t: (abs(t[1]), -members.index(t[0])))
        for f in feats:
            if f == best:
                continue
            rr = r[idx[best], idx[f]]
            if rr != rr:
                continue
            if (rr > limit) if positive else (rr < -limit):
                rows.append((g, best, float(best_r), f, float(rr)))
    return spark.createDataFrame(rows, "group string, best string, best_r_target double, feature string, r double")


def variance_inflation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variance inflation of the external-score, amount and day columns on complete rows, no intercept."""
    apps = Tables(spark, base_dir).applications
    return stats.variance_inflation(apps, vif_features(apps))


def high_vif_elimination(spark: SparkSession, base_dir: str, cut_offs: tuple = (10.0,),
                         protected: tuple = ("EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3")) -> DataFrame:
    """Rounds of dropping every unprotected feature whose VIF exceeds the round's cut-off."""
    apps = Tables(spark, base_dir).applications
    return stats.high_vif_elimination(apps, vif_features(apps), protected, cut_offs)


def _encoded_features(apps: DataFrame) -> list[str]:
    return [c for c in apps.columns if c not in ("SK_ID_CURR", "TARGET")]


def anova_f_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-way ANOVA F of each label-encoded applicant feature against the target."""
    apps = Tables(spark, base_dir).applications
    return stats.anova_f_scores(apps, _encoded_features(apps), "TARGET")


def f_regression_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Univariate regression F of each label-encoded loan field against the interest rate."""
    loans = accepted_loan_cleaning(spark, base_dir)
    feats = [c for c in loans.columns if c not in ("loan_id", "int_rate", "defaulted", "loan_status_simple")]
    return stats.f_regression_scores(loans, feats, "int_rate")


def chi2_code_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chi-square of per-class sums of feature codes against the target."""
    apps = Tables(spark, base_dir).applications
    return stats.chi2_code_sums(apps, _encoded_features(apps), "TARGET")


def mutual_information(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    """Mutual information of each coded, binned applicant feature with the target."""
    apps = Tables(spark, base_dir).applications
    return stats.mutual_information(apps, _encoded_features(apps), "TARGET", bins)


def principal_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Principal components of the standardised numeric loan fields; loadings and scores written."""
    loans = accepted_loan_cleaning(spark, base_dir)
    comps, loadings, scores = stats.pca_tables(loans, LOAN_NUMERIC, key="loan_id")
    side_output(spark, "principal_components/loadings", base_dir, loadings)
    side_output(spark, "principal_components/scores", base_dir, scores)
    return comps


def feature_clusters(spark: SparkSession, base_dir: str, cut: float = 0.5) -> DataFrame:
    """Groups of redundant numeric applicant features by correlation distance."""
    apps = Tables(spark, base_dir).applications
    return stats.feature_clusters(apps, applicant_features(apps), cut)


def select_k_best(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k applicant-table features with the largest ANOVA F against the target (raw values)."""
    table = applicant_feature_table(spark, base_dir).where(F.col("TARGET").isNotNull())
    feats = [c for c in numeric_columns(table) if c not in ("SK_ID_CURR", "TARGET")]
    rows = stats.complete_rows(table, feats)
    scores = stats.anova_f(stats.class_moments(rows, feats, "TARGET"), feats)
    ranked = sorted(scores, key=lambda t: (t[1] is None, -(t[1] or 0.0), t[0]))
    return spark.createDataFrame([(f, fs, i + 1, i + 1 <= k) for i, (f, fs, _, _) in enumerate(ranked)],
                                 "feature string, f_stat double, rank int, selected boolean")
