"""Loan-book jobs: cleaning the raw exports, training sets and column checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import loanbook, profile
from tessera.plans.store import kept, materialize, side_output, write_table
from tessera.sources.tables import Tables


def accepted_loan_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed, de-duplicated accepted-loan table, written as Parquet partitioned by issue year.

    The raw and cleaned profiles (null share and repeated rows) are written
    beside it for the before/after audit.
    """
    raw = Tables(spark, base_dir).loans_accepted

    def build() -> DataFrame:
        clean = loanbook.clean_accepted(raw)
        side_output(spark, "accepted_loan_cleaning/profile_before", base_dir, profile.table_profile(raw, "loans_accepted"))
        return clean

    written = materialize(spark, "accepted_loan_cleaning/table", base_dir, build, partition_by=["issue_year"])
    out = written.select(*[F.col(c).cast("int").alias(c) if c == "issue_year" else F.col(c)
                           for c in loanbook.ACCEPTED_COLUMNS])
    kept(spark, "accepted_loan_cleaning/profile_after", base_dir, lambda path: write_table(profile.table_profile(out, "loans_clean"), path))
    return out


def rejected_loan_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed, de-duplicated declined-application table, written as Parquet."""
    raw = Tables(spark, base_dir).loans_rejected
    return materialize(spark, "rejected_loan_cleaning/table", base_dir, lambda: loanbook.clean_rejected(raw))


def acceptance_training_set(spark: SparkSession, base_dir: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Accepted and declined applications stacked with an origin label, both sampled at one fraction."""
    t = Tables(spark, base_dir)
    union = loanbook.acceptance_union(t.loans_accepted, rejected_loan_cleaning(spark, base_dir))
    return loanbook.hash_fraction(union, fraction, seed).select(*loanbook.TRAINING_COLUMNS)


def loan_status_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finished loans with a known outcome and decision-time fields only."""
    return loanbook.loan_status_rows(accepted_loan_cleaning(spark, base_dir))


def loan_column_redundancy(spark: SparkSession, base_dir: str, a: str = "loan_amnt", b: str = "funded_amnt") -> DataFrame:
    """Where two loan columns differ, and how their difference is distributed."""
    raw = Tables(spark, base_dir).loans_accepted
    return loanbook.column_redundancy(raw.where(F.col("id").rlike(r"^[0-9]+$")), a, b)


# Reference SQL (DuckDB dialect).

_STATUS = """CASE WHEN s = 'Default' THEN 'Charged Off'
    WHEN s IN ('In Grace Period', 'Late (16-30 days)', 'Late (31-120 days)') THEN 'Delayed' ELSE s END"""

ACCEPTED_LOAN_CLEANING_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM loans_accepted WHERE regexp_full_match(id, '[0-9]+')),
t AS (SELECT *, strptime('01-' || trim(issue_d), '%d-%b-%Y') AS issued,
  CASE WHEN starts_with(loan_status, 'Does not meet the credit policy. Status:')
    THEN split_part(loan_status, 'Status:', 2) ELSE loan_status END AS s FROM r),
u AS (SELECT *, {_STATUS} AS simple FROM t)
SELECT CAST(id AS BIGINT) AS loan_id, CAST(year(issued) AS INTEGER) AS issue_year,
  CAST(month(issued) AS INTEGER) AS issue_month,
  TRY_CAST(regexp_extract(trim(term), '^([0-9]+)', 1) AS INTEGER) AS term_months,
  CAST(CASE WHEN trim(emp_length) = '< 1 year' THEN 0
    ELSE TRY_CAST(regexp_extract(trim(emp_length), '^([0-9]+)\\+? years?$', 1) AS INTEGER) END AS INTEGER) AS emp_years,
  loan_amnt, int_rate, annual_inc, dti, fico_range_low, grade, purpose, addr_state, home_ownership,
  simple AS loan_status_simple,
  CAST(CASE simple WHEN 'Charged Off' THEN 1 WHEN 'Fully Paid' THEN 0 END AS INTEGER) AS defaulted
FROM u
"""

REJECTED_LOAN_CLEANING_SQL = """
SELECT amount_requested, TRY_CAST(application_date AS DATE) AS application_date, risk_score,
  TRY_CAST(regexp_replace(trim(debt_to_income_ratio), '%$', '') AS DOUBLE) AS dti, substr(zip_code, 1, 3) AS zip3,
  state, trim(employment_length) AS emp_length, policy_code
FROM (SELECT DISTINCT * FROM loans_rejected)
"""

LOAN_STATUS_TRAINING_SET_SQL = f"""
SELECT * EXCLUDE (issue_month, loan_status_simple) FROM ({ACCEPTED_LOAN_CLEANING_SQL})
WHERE defaulted IS NOT NULL AND (home_ownership IS NULL OR home_ownership NOT IN ('ANY', 'OTHER', 'NONE'))
  AND (purpose IS NULL OR purpose NOT IN ('educational', 'renewable_energy', 'wedding'))
"""

LOAN_COLUMN_REDUNDANCY_SQL = """
WITH r AS (SELECT * FROM loans_accepted WHERE regexp_full_match(id, '[0-9]+'))
SELECT CAST(loan_amnt - funded_amnt AS DOUBLE) AS diff, count(*) AS rows, count(*) / (SELECT count(*) FROM r) AS share,
  (SELECT count(*) FROM r WHERE loan_amnt IS NULL OR funded_amnt IS NULL OR loan_amnt <> funded_amnt)
    AS differing_rows
FROM r GROUP BY 1
"""
