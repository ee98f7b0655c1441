"""Loan-book cleaning: typing the raw accepted and declined exports and building training sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import not_in_keep_null, unit_hash

# Statuses merged for modelling: late forms become 'Delayed', a default is charged off.
DELAYED_STATUSES = ["In Grace Period", "Late (16-30 days)", "Late (31-120 days)"]
POLICY_PREFIX = "Does not meet the credit policy. Status:"

ACCEPTED_COLUMNS = ["loan_id", "issue_year", "issue_month", "term_months", "emp_years", "loan_amnt", "int_rate",
                    "annual_inc", "dti", "fico_range_low", "grade", "purpose", "addr_state", "home_ownership",
                    "loan_status_simple", "defaulted"]


def emp_years(c: str) -> F.Column:
    """'< 1 year' -> 0, 'N year(s)' -> N, '10+ years' -> 10; anything else null."""
    text = F.trim(F.col(c))
    digits = F.regexp_extract(text, r"^(\d+)\+? years?$", 1)
    return (F.when(text == "< 1 year", F.lit(0))
            .otherwise(F.when(digits != "", digits.try_cast("int")))).cast("int")


def simple_status(c: str) -> F.Column:
    s = F.col(c)
    trailing = F.when(s.startswith(POLICY_PREFIX), F.substring_index(s, "Status:", -1)).otherwise(s)
    return (F.when(trailing == "Default", F.lit("Charged Off"))
            .when(trailing.isin(DELAYED_STATUSES), F.lit("Delayed"))
            .otherwise(trailing))


def clean_accepted(raw: DataFrame) -> DataFrame:
    """Footer rows and exact repeats out; typed decision-time columns and a simple status in."""
    rows = raw.where(F.col("id").rlike(r"^[0-9]+$")).distinct()
    issued = F.try_to_timestamp(F.concat(F.lit("01-"), F.trim(F.col("issue_d"))), F.lit("dd-MMM-yyyy"))
    status = simple_status("loan_status")
    return rows.select(
        F.col("id").cast("bigint").alias("loan_id"),
        F.year(issued).alias("issue_year"), F.month(issued).alias("issue_month"),
        F.regexp_extract(F.trim(F.col("term")), r"^(\d+)", 1).try_cast("int").alias("term_months"),
        emp_years("emp_length").alias("emp_years"),
        "loan_amnt", "int_rate", "annual_inc", "dti", "fico_range_low", "grade", "purpose", "addr_state",
        "home_ownership", status.alias("loan_status_simple"),
        F.when(status == "Charged Off", F.lit(1)).when(status == "Fully Paid", F.lit(0)).cast("int").alias("defaulted"))


def clean_rejected(raw: DataFrame) -> DataFrame:
    """Exact repeats out; dates and percent text parsed; zip reduced to three characters."""
    rows = raw.distinct()
    pct = F.regexp_replace(F.trim(F.col("debt_to_income_ratio")), "%$", "")
    return rows.select(
        "amount_requested",
        F.to_date(F.try_to_timestamp(F.col("application_date"), F.lit("yyyy-MM-dd"))).alias("application_date"),
        "risk_score", pct.try_cast("double").alias("dti"), F.substring("zip_code", 1, 3).alias("zip3"), "state",
        F.trim(F.col("employment_length")).alias("emp_length"), "policy_code")


TRAINING_COLUMNS = ["amount_requested", "risk_score", "dti", "emp_length", "state", "application_year", "rejected"]


def acceptance_union(accepted_raw: DataFrame, rejected_clean: DataFrame) -> DataFrame:
    """Accepted and declined applications on one schema, labelled by origin (before sampling)."""
    acc_rows = accepted_raw.where(F.col("id").rlike(r"^[0-9]+$")).distinct()
    issued = F.try_to_timestamp(F.concat(F.lit("01-"), F.trim(F.col("issue_d"))), F.lit("dd-MMM-yyyy"))
    acc = acc_rows.select(
        F.col("loan_amnt").alias("amount_requested"), F.col("fico_range_low").alias("risk_score"), "dti",
        "emp_length", F.col("addr_state").alias("state"), F.year(issued).alias("application_year"),
        F.lit(0).alias("rejected"))
    rej = rejected_clean.select("amount_requested", "risk_score", "dti", "emp_length", "state",
                                F.year("application_date").alias("application_year"), F.lit(1).alias("rejected"))
    return acc.unionByName(rej)


def hash_fraction(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction`` by a seeded hash of its values."""
    return df.where(unit_hash(df.columns, seed, "fraction") < F.lit(float(fraction)))


def loan_status_rows(clean: DataFrame) -> DataFrame:
    """Finished loans with a known outcome; rare ownership and purpose levels excluded, nulls kept."""
    kept = clean.where(F.col("defaulted").isNotNull()) \
        .where(not_in_keep_null("home_ownership", ["ANY", "OTHER", "NONE"])) \
        .where(not_in_keep_null("purpose", ["educational", "renewable_energy", "wedding"]))
    return kept.drop("issue_month", "loan_status_simple")


def column_redundancy(rows: DataFrame, a: str, b: str) -> DataFrame:
    """Distribution of ``a - b`` and the number of rows where the two differ (null counts as differing)."""
    diff = F.col(a) - F.col(b)
    differs = F.col(a).isNull() | F.col(b).isNull() | (F.col(a) != F.col(b))
    totals = rows.agg(F.count(F.lit(1)), F.count(F.when(differs, F.lit(1)))).first()
    total, differing = totals[0], totals[1]
    return rows.groupBy(diff.cast("double").alias("diff")).agg(F.count(F.lit(1)).alias("rows")).select(
        "diff", F.col("rows").cast("bigint"), (F.col("rows") / F.lit(float(total) if total else None)).alias("share"),
        F.lit(differing).cast("bigint").alias("differing_rows"))
