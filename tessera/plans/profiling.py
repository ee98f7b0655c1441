"""Profiling jobs: audits of nulls, types, repeats and distributions of the lender and loan tables.

Default runs profile the applicants (or the table each report is meant for);
the operators in ``tessera.operators.profile`` take any DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import profile
from tessera.plans.store import side_output
from tessera.sources.tables import Tables, declared_columns


def column_null_profile(spark: SparkSession, base_dir: str, table: str = "applications") -> DataFrame:
    """Type, null count and percentage of every column, with columns per type and the row count."""
    return profile.column_null_profile(Tables(spark, base_dir)[table])


def repeated_row_audit(spark: SparkSession, base_dir: str, table: str = "installments_payments") -> DataFrame:
    """Row contents occurring more than once, with copies and table-wide totals; contents written."""
    audit = profile.repeated_row_audit(Tables(spark, base_dir)[table])
    side_output(spark, f"repeated_row_audit/{table}", base_dir, audit)
    return audit.select("copies", "extra", "table_rows", "repeated_rows", "repeated_pct")


def numeric_describe(spark: SparkSession, base_dir: str, table: str = "applications") -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of every numeric column."""
    return profile.numeric_describe(Tables(spark, base_dir)[table])


def approx_numeric_describe(spark: SparkSession, base_dir: str, table: str = "installments_payments") -> DataFrame:
    """As ``numeric_describe`` in one bounded-memory pass, with sketched quartiles."""
    return profile.approx_numeric_describe(Tables(spark, base_dir)[table])


def categorical_describe(spark: SparkSession, base_dir: str, table: str = "applications") -> DataFrame:
    """count, distinct values, most frequent value, its count and share for every text column."""
    return profile.categorical_describe(Tables(spark, base_dir)[table])


def labelled_unlabelled_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null and level profiles of labelled against unlabelled applicants, column by column."""
    return profile.labelled_unlabelled_profile(Tables(spark, base_dir).applications)


def level_shares(spark: SparkSession, base_dir: str, table: str = "applications",
                 column: str = "ORGANIZATION_TYPE", min_count: int = 0) -> DataFrame:
    """Rows and share per level of a categorical column, small levels merged into 'Other'."""
    return profile.level_shares(Tables(spark, base_dir)[table], column, min_count)


def two_way_shares(spark: SparkSession, base_dir: str, table: str = "applications",
                   a: str = "NAME_CONTRACT_TYPE", b: str = "CODE_GENDER", weight: str | None = None) -> DataFrame:
    """Counts (or weights) per pair of two categorical columns, with shares within the first."""
    return profile.two_way_shares(Tables(spark, base_dir)[table], a, b, weight)


def percent_histogram(spark: SparkSession, base_dir: str, table: str = "applications", x: str = "EXT_SOURCE_2",
                      bins: int = 20, hue: str | None = "NAME_CONTRACT_TYPE") -> DataFrame:
    """Percentage of rows per equal-width bin of a numeric column, within each hue level."""
    return profile.percent_histogram(Tables(spark, base_dir)[table], x, bins=bins, hue=hue)


def box_stats(spark: SparkSession, base_dir: str, table: str = "applications", x: str = "AMT_INCOME_TOTAL",
              hue: str | None = "NAME_CONTRACT_TYPE") -> DataFrame:
    """Quartiles, whiskers and outlier counts of a numeric column per hue level."""
    return profile.box_stats(Tables(spark, base_dir)[table], x, hue)


def normal_density_curve(spark: SparkSession, base_dir: str, table: str = "applications",
                         x: str = "EXT_SOURCE_2", grid: int = 100) -> DataFrame:
    """The fitted normal density of a numeric column on an even grid from its min to its max."""
    return profile.normal_density_curve(Tables(spark, base_dir)[table], x, grid)


def normal_qq_table(spark: SparkSession, base_dir: str, table: str = "applications",
                    x: str = "EXT_SOURCE_2", points: int = 100) -> DataFrame:
    """Sample against standard normal quantiles with the least-squares reference line."""
    return profile.normal_qq_table(Tables(spark, base_dir)[table], x, points)


def approx_distinct_levels(spark: SparkSession, base_dir: str, table: str = "installments_payments") -> DataFrame:
    """Estimated distinct values of every column from one pass of mergeable sketches."""
    return profile.approx_distinct_levels(Tables(spark, base_dir)[table])


def loan_book_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, nulls and repeated rows of the two raw loan exports, per column."""
    t = Tables(spark, base_dir)
    return profile.table_profile(t.loans_accepted, "loans_accepted").unionByName(
        profile.table_profile(t.loans_rejected, "loans_rejected"))


# Reference SQL (DuckDB dialect), generated from the declared schemas.

def _q(c: str) -> str:
    return '"' + c + '"'


def _types(table: str) -> dict[str, int]:
    out: dict[str, int] = {}
    for _, t in declared_columns(table):
        out[t] = out.get(t, 0) + 1
    return out


COLUMN_NULL_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) > count({_q(c)}) AS has_null, "
    f"count(*) - count({_q(c)}) AS null_count, 100.0 * (count(*) - count({_q(c)})) / count(*) AS null_pct, "
    f"count(*) AS rows, {_types('applications')[t]} AS type_columns FROM applications"
    for c, t in declared_columns("applications"))

_NUMERIC = ("int", "bigint", "double")

NUMERIC_DESCRIBE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({_q(c)}) AS count, avg({_q(c)}) AS mean, "
    f"stddev_samp({_q(c)}) AS std, CAST(min({_q(c)}) AS DOUBLE) AS min, quantile_cont({_q(c)}, 0.25) AS p25, "
    f"quantile_cont({_q(c)}, 0.5) AS p50, quantile_cont({_q(c)}, 0.75) AS p75, CAST(max({_q(c)}) AS DOUBLE) AS max "
    f"FROM applications"
    for c, t in declared_columns("applications") if t in _NUMERIC)

CATEGORICAL_DESCRIBE_SQL = "\nUNION ALL ".join(
    f"(SELECT '{c}' AS column_name, coalesce(sum(n), 0) AS count, count(v) AS unique, "
    f"arg_min(v, (-n, v)) AS top, max(n) AS freq, 100.0 * max(n) / sum(n) AS freq_pct "
    f"FROM (SELECT {_q(c)} AS v, count(*) AS n FROM applications WHERE {_q(c)} IS NOT NULL GROUP BY 1))"
    for c, t in declared_columns("applications") if t == "string")

REPEATED_ROW_AUDIT_SQL = """
WITH g AS (SELECT *, count(*) AS copies FROM installments_payments GROUP BY ALL),
t AS (SELECT sum(copies) AS table_rows, sum(copies - 1) AS repeated_rows FROM g)
SELECT copies, copies - 1 AS extra, table_rows, repeated_rows, 100.0 * repeated_rows / table_rows AS repeated_pct
FROM g, t WHERE copies > 1
"""

LEVEL_SHARES_SQL = """
SELECT ORGANIZATION_TYPE AS level, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM applications WHERE ORGANIZATION_TYPE IS NOT NULL GROUP BY 1
"""

TWO_WAY_SHARES_SQL = """
WITH p AS (SELECT NAME_CONTRACT_TYPE AS a, CODE_GENDER AS b, CAST(count(*) AS DOUBLE) AS weight FROM applications
  WHERE NAME_CONTRACT_TYPE IS NOT NULL AND CODE_GENDER IS NOT NULL GROUP BY 1, 2)
SELECT a, b, weight, weight / sum(weight) OVER (PARTITION BY a) AS share_in_a,
  weight / sum(weight) OVER () AS share_all FROM p
"""

PERCENT_HISTOGRAM_SQL = """
WITH r AS (SELECT EXT_SOURCE_2 AS x, NAME_CONTRACT_TYPE AS hue FROM applications
  WHERE EXT_SOURCE_2 IS NOT NULL AND NAME_CONTRACT_TYPE IS NOT NULL),
lim AS (SELECT min(x) - 0.1 * (max(x) - min(x)) AS lo, max(x) + 0.1 * (max(x) - min(x)) AS hi FROM r),
b AS (SELECT hue, CAST(CASE WHEN x = hi THEN 19 ELSE floor((x - lo) / ((hi - lo) / 20)) END AS INTEGER) AS bin,
  lo, (hi - lo) / 20 AS w FROM r, lim),
c AS (SELECT hue, bin, any_value(lo) AS lo, any_value(w) AS w, count(*) AS rows FROM b GROUP BY hue, bin)
SELECT hue, bin, lo + bin * w AS bin_lo, lo + (bin + 1) * w AS bin_hi, rows,
  100.0 * rows / sum(rows) OVER (PARTITION BY hue) AS pct FROM c
"""

BOX_STATS_SQL = """
WITH r AS (SELECT NAME_CONTRACT_TYPE AS hue, AMT_INCOME_TOTAL AS x FROM applications WHERE AMT_INCOME_TOTAL IS NOT NULL),
q AS (SELECT hue, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
  quantile_cont(x, 0.75) AS q3 FROM r GROUP BY hue)
SELECT q.hue, any_value(n) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
  any_value(q3 - q1) AS iqr,
  min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
  max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
  count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM r JOIN q ON r.hue IS NOT DISTINCT FROM q.hue GROUP BY q.hue
"""

NORMAL_DENSITY_CURVE_SQL = """
WITH s AS (SELECT avg(EXT_SOURCE_2) AS mu, stddev_samp(EXT_SOURCE_2) AS sd, min(EXT_SOURCE_2) AS lo,
  max(EXT_SOURCE_2) AS hi FROM applications),
g AS (SELECT CAST(i AS INTEGER) AS i, lo + i * (hi - lo) / 99 AS x_value, mu, sd FROM s, range(100) t(i)
  WHERE sd > 0)
SELECT i, x_value, exp(-pow(x_value - mu, 2) / (2 * sd * sd)) / (sd * sqrt(2 * pi())) AS density FROM g
"""

LOAN_BOOK_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{tbl}' AS table_name, '{c}' AS column_name, '{t}' AS data_type, "
    f"count(*) - count({_q(c)}) AS null_count, round(100.0 * (count(*) - count({_q(c)})) / count(*), 1) AS null_pct, "
    f"count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {tbl})) AS repeated_rows FROM {tbl}"
    for tbl in ("loans_accepted", "loans_rejected") for c, t in declared_columns(tbl))

