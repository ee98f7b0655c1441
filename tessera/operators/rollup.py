"""Roll-ups of entity histories: monthly rows -> credit -> applicant.

Every level is one ``groupBy`` on its key, written so that Spark can combine
partial aggregates before the shuffle. The largest applicant holds a tenth of
all instalment rows but spreads them over thousands of credits, so credit-level
summaries group by (credit, applicant) and never by the applicant alone; the
applicant level then sees at most one row per credit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import (
    NO_DATE, count_true, repair_end_date, safe_div, share,
)

# Status codes of the outside-credit monthly history: on time, five bands of
# days past due, closed, unknown.
BUREAU_STATUS_CODES = ["0", "1", "2", "3", "4", "5", "C", "X"]

CREDIT_KEYS = ["SK_ID_PREV", "SK_ID_CURR"]


def latest_value(value: str, order: str) -> F.Column:
    """Aggregate: ``value`` at the greatest ``order`` among rows where ``value`` is not null."""
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


def bureau_balance_summary(bureau_balance: DataFrame) -> DataFrame:
    """One row per outside credit: months observed, share of months in each status, latest status(es).

    Exact repeated rows count once. Shares compare the trimmed, upper-cased
    status; ``latest_statuses`` holds every distinct status at the latest month.
    """
    rows = bureau_balance.select("SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS").distinct()
    code = F.upper(F.trim(F.col("STATUS")))
    latest = F.max("MONTHS_BALANCE").over(Window.partitionBy("SK_ID_BUREAU"))
    rows = rows.withColumn("_latest", latest)
    aggs = [F.count(F.lit(1)).alias("months_count")]
    aggs += [share(code == F.lit(s)).alias(f"share_{s}") for s in BUREAU_STATUS_CODES]
    aggs += [
        F.max("MONTHS_BALANCE").alias("latest_month"),
        F.sort_array(F.collect_set(F.when(F.col("MONTHS_BALANCE") == F.col("_latest"), F.col("STATUS"))))
        .alias("latest_statuses"),
    ]
    return rows.groupBy("SK_ID_BUREAU").agg(*aggs)


def latest_month_rows(monthly: DataFrame, key: str = "SK_ID_BUREAU", order: str = "MONTHS_BALANCE") -> DataFrame:
    """Every row at its key's greatest ``order``; ties (and exact copies) all stay.

    A per-key maximum joined back keeps the heavy side as a plain scan: the
    maximum is a partially aggregated ``groupBy`` and the join is on the key.
    """
    latest = monthly.groupBy(key).agg(F.max(order).alias("_latest"))
    return (monthly.join(latest, on=key, how="inner")
            .where(F.col(order) == F.col("_latest"))
            .drop("_latest"))


def _latest_status(order: str = "MONTHS_BALANCE", status: str = "NAME_CONTRACT_STATUS") -> F.Column:
    """Status at the latest month; the alphabetically first when rows of that month disagree.

    ``min_by`` over the key (-month, status) ranks rows by month descending,
    then status ascending, in one partially aggregated pass.
    """
    return F.min_by(F.col(status), F.struct(F.negative(F.col(order)), F.col(status)))


def pos_cash_summary(pos: DataFrame) -> DataFrame:
    """One row per earlier point-of-sale/cash credit: months, delays, status shares, latest values."""
    s = pos.groupBy(*CREDIT_KEYS).agg(
        F.count(F.lit(1)).alias("months_count"),
        F.avg("SK_DPD").alias("mean_sk_dpd"),
        F.avg("SK_DPD_DEF").alias("mean_sk_dpd_def"),
        share(F.col("NAME_CONTRACT_STATUS") == "Active").alias("share_active"),
        share(F.col("NAME_CONTRACT_STATUS") == "Completed").alias("share_completed"),
        F.max("MONTHS_BALANCE").alias("latest_month"),
        _latest_status().alias("latest_status"),
        latest_value("CNT_INSTALMENT_FUTURE", "MONTHS_BALANCE").alias("latest_instalment_future"),
        F.max("CNT_INSTALMENT").alias("max_instalment"),
    )
    return s.withColumn("instalments_paid", F.col("max_instalment") - F.col("latest_instalment_future"))


def credit_card_summary(cc: DataFrame) -> DataFrame:
    """One row per earlier card credit: months, balances, limit use, drawings, status, latest values."""
    return cc.groupBy(*CREDIT_KEYS).agg(
        F.count(F.lit(1)).alias("months_count"),
        F.avg("AMT_BALANCE").alias("mean_balance"),
        F.avg(safe_div("AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL")).alias("mean_limit_use"),
        F.avg("AMT_DRAWINGS_CURRENT").alias("mean_drawings"),
        F.avg("SK_DPD").alias("mean_sk_dpd"),
        share(F.col("NAME_CONTRACT_STATUS") == "Active").alias("share_active"),
        F.max("MONTHS_BALANCE").alias("latest_month"),
        latest_value("AMT_BALANCE", "MONTHS_BALANCE").alias("latest_balance"),
        latest_value("AMT_CREDIT_LIMIT_ACTUAL", "MONTHS_BALANCE").alias("latest_limit"),
        _latest_status().alias("latest_status"),
        F.max("CNT_INSTALMENT_MATURE_CUM").alias("max_instalments_mature"),
    )


def installment_behaviour(inst: DataFrame) -> DataFrame:
    """One row per earlier credit: payment rows, delays, amount gaps, late and over-payments, versions.

    Exact repeated rows count once. ``distinct`` and the credit ``groupBy``
    both aggregate partially before their shuffles, so neither a group of
    copies nor the largest applicant lands whole in one task.
    """
    rows = inst.distinct()
    late = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    gap = F.col("AMT_PAYMENT") - F.col("AMT_INSTALMENT")
    return rows.groupBy(*CREDIT_KEYS).agg(
        F.count(F.lit(1)).alias("payment_rows"),
        count_true(F.col("DAYS_ENTRY_PAYMENT").isNotNull() & F.col("AMT_PAYMENT").isNotNull()).alias("paid_rows"),
        F.avg(late).alias("mean_days_late"),
        F.avg(gap).alias("mean_amount_gap"),
        count_true(late > 0).alias("late_count"),
        count_true(gap > 0).alias("overpaid_count"),
        F.min("NUM_INSTALMENT_VERSION").alias("min_version"),
        F.max("NUM_INSTALMENT_VERSION").alias("max_version"),
    )


def repair_bureau_dates(bureau: DataFrame) -> DataFrame:
    """Both end dates repaired from the same input row (one output row per input row)."""
    return bureau.withColumns({
        "DAYS_CREDIT_ENDDATE": repair_end_date("DAYS_CREDIT_ENDDATE", "DAYS_ENDDATE_FACT"),
        "DAYS_ENDDATE_FACT": repair_end_date("DAYS_ENDDATE_FACT", "DAYS_CREDIT_ENDDATE"),
    })


def _active_totals(pred: F.Column, count_name: str, sums: dict[str, str]) -> list[F.Column]:
    """Count and null-as-0 sums over rows where ``pred`` holds; all null when no row does."""
    n = count_true(pred)
    out = [F.nullif(n, F.lit(0)).alias(count_name)]
    for name, c in sums.items():
        out.append(F.when(n > 0, F.sum(F.when(pred, F.coalesce(F.col(c), F.lit(0.0))))).alias(name))
    return out


def bureau_applicant_features(bureau: DataFrame, bb_summary: DataFrame, applications: DataFrame) -> DataFrame:
    """Outside credits rolled up to one row per applicant known to ``applications``."""
    credits = repair_bureau_dates(bureau).join(
        bb_summary.select("SK_ID_BUREAU", "months_count"), on="SK_ID_BUREAU", how="left")
    term = F.bround((F.col("DAYS_CREDIT_ENDDATE") - F.col("DAYS_CREDIT")) / 365.0 * 12.0, 1)
    active = F.col("CREDIT_ACTIVE") == "Active"
    per_applicant = credits.groupBy("SK_ID_CURR").agg(
        F.count(F.lit(1)).alias("bureau_count"),
        F.avg("DAYS_CREDIT").alias("mean_days_credit"),
        F.avg("AMT_CREDIT_SUM").alias("mean_credit_sum"),
        F.avg(term).alias("mean_planned_term_months"),
        F.avg(safe_div("AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM")).alias("mean_debt_ratio"),
        share(F.col("CREDIT_DAY_OVERDUE") > 0).alias("share_overdue"),
        *_active_totals(active, "active_count",
                        {"active_debt_sum": "AMT_CREDIT_SUM_DEBT", "active_annuity_sum": "AMT_ANNUITY"}),
        share(F.col("months_count").isNotNull()).alias("share_with_history"),
        F.avg("months_count").alias("mean_months_count"),
    )
    return per_applicant.join(applications.select("SK_ID_CURR"), on="SK_ID_CURR", how="left_semi")


def outside_credit_features(bureau: DataFrame) -> DataFrame:
    """Per outside credit its planned and actual term, implied interest rate and debt ratios, from repaired end dates."""
    months = lambda end: F.bround((F.col(end) - F.col("DAYS_CREDIT")) / 365.0 * 12.0, 1)
    debt, limit, planned = F.col("AMT_CREDIT_SUM_DEBT"), F.col("AMT_CREDIT_SUM_LIMIT"), F.col("planned_term_months")
    terms = repair_bureau_dates(bureau).withColumns({
        "planned_term_months": months("DAYS_CREDIT_ENDDATE"), "actual_term_months": months("DAYS_ENDDATE_FACT")})
    plain = safe_div(debt, planned)
    return terms.select(
        "SK_ID_BUREAU", "SK_ID_CURR", "planned_term_months", "actual_term_months",
        F.coalesce(planned - F.col("actual_term_months"), F.lit(0.0)).alias("term_change_months"),
        plain.alias("plain_annuity"), safe_div(F.col("AMT_ANNUITY") - plain, plain).alias("int_rate"),
        safe_div("AMT_ANNUITY", debt).alias("annuity_debt_ratio"), safe_div(limit - debt, planned).alias("free_limit_per_month"),
        safe_div(debt, limit).alias("debt_limit_ratio"), safe_div(debt, "AMT_CREDIT_SUM").alias("debt_sum_ratio"))


def request_fields(applications: DataFrame, prev: DataFrame, bureau: DataFrame) -> DataFrame:
    """Every applicant with the fields that scoring requests carry: own values, and means over earlier and outside credits."""
    plain = safe_div("AMT_CREDIT", "CNT_PAYMENT")
    rate = safe_div(F.col("AMT_ANNUITY") - plain, plain)
    earlier = prev.groupBy("SK_ID_CURR").agg(
        F.avg(safe_div("AMT_ANNUITY", "AMT_CREDIT")).alias("AMT_ANNUITY_CREDIT_ratio_prev"),
        F.avg(safe_div("AMT_GOODS_PRICE", "AMT_CREDIT")).alias("AMT_GOODS_PRICE_CREDIT_ratio_prev"),
        F.avg("HOUR_APPR_PROCESS_START").alias("HOUR_APPR_PROCESS_START_prev"),
        *[F.avg(c).alias(c) for c in ("SELLERPLACE_AREA", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION")],
        F.avg(rate).alias("int_rate_plain"), F.avg(rate - F.col("RATE_INTEREST_PRIMARY")).alias("int_rate_plain_diff"))
    outside = outside_credit_features(bureau).groupBy("SK_ID_CURR").agg(
        F.avg("actual_term_months").alias("TERM_ACTUAL_months"), F.avg("int_rate").alias("int_rate"),
        F.avg("debt_limit_ratio").alias("AMT_CREDIT_DEBT_LIMIT_RATIO"))
    own = applications.select("SK_ID_CURR", safe_div("AMT_ANNUITY", "AMT_CREDIT").alias("AMT_ANNUITY_CREDIT_ratio"),
                              "AMT_GOODS_PRICE", "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3")
    return own.join(earlier, "SK_ID_CURR", "left").join(outside, "SK_ID_CURR", "left").select(
        "SK_ID_CURR", "AMT_ANNUITY_CREDIT_ratio", "AMT_ANNUITY_CREDIT_ratio_prev", "AMT_CREDIT_DEBT_LIMIT_RATIO", "AMT_GOODS_PRICE",
        "AMT_GOODS_PRICE_CREDIT_ratio_prev", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION", "EXT_SOURCE_1", "EXT_SOURCE_2",
        "EXT_SOURCE_3", "HOUR_APPR_PROCESS_START_prev", "SELLERPLACE_AREA", "TERM_ACTUAL_months", "int_rate", "int_rate_plain",
        "int_rate_plain_diff")


def unknown_applicants(child: DataFrame, applications: DataFrame, key: str = "SK_ID_CURR") -> DataFrame:
    """Rows of ``child`` whose applicant is absent from ``applications``."""
    return child.join(applications.select(key), on=key, how="left_anti")


def previous_applicant_features(prev: DataFrame, pos_summary: DataFrame, cc_summary: DataFrame,
                                inst_summary: DataFrame) -> DataFrame:
    """Earlier credits that have monthly history, rolled up to one row per applicant."""
    days = [c for c in prev.columns if c.startswith("DAYS_")]
    prev = prev.withColumns({c: F.when(F.col(c) == NO_DATE, F.lit(None)).otherwise(F.col(c)) for c in days})
    status = (pos_summary.select("SK_ID_PREV", "latest_status")
              .unionByName(cc_summary.select("SK_ID_PREV", "latest_status"))
              .groupBy("SK_ID_PREV")
              .agg(F.max(F.col("latest_status") == "Active").alias("is_active")))
    kept = prev.join(status, on="SK_ID_PREV", how="inner")
    kept = kept.join(inst_summary.select(*CREDIT_KEYS, "mean_days_late", "late_count"),
                     on=CREDIT_KEYS, how="left")
    plain = safe_div("AMT_CREDIT", "CNT_PAYMENT")
    active = F.col("is_active")
    return kept.groupBy("SK_ID_CURR").agg(
        F.count(F.lit(1)).alias("prev_count"),
        F.avg(safe_div("AMT_ANNUITY", "AMT_CREDIT")).alias("mean_annuity_credit_ratio"),
        F.avg(safe_div(F.col("AMT_ANNUITY") - plain, plain)).alias("mean_implied_rate"),
        F.avg("DAYS_DECISION").alias("mean_days_decision"),
        F.avg("mean_days_late").alias("mean_days_late"),
        F.sum("late_count").alias("late_count_sum"),
        *_active_totals(active, "active_prev_count",
                        {"active_annuity_sum": "AMT_ANNUITY", "active_credit_sum": "AMT_CREDIT"}),
    )


BUREAU_FEATURES = ["bureau_count", "mean_days_credit", "mean_credit_sum", "mean_planned_term_months",
                   "mean_debt_ratio", "share_overdue", "active_count", "active_debt_sum", "active_annuity_sum",
                   "share_with_history", "mean_months_count"]
PREV_FEATURES = ["prev_count", "mean_annuity_credit_ratio", "mean_implied_rate", "mean_days_decision",
                 "mean_days_late", "late_count_sum", "active_prev_count", "active_annuity_sum_prev",
                 "active_credit_sum"]


def applicant_table(applications: DataFrame, bureau_features: DataFrame, prev_features: DataFrame) -> DataFrame:
    """Every applicant with own ratios, both roll-ups (``_prev`` on clashes) and presence flags."""
    clash = set(bureau_features.columns) & set(prev_features.columns) - {"SK_ID_CURR"}
    prev_features = prev_features.withColumnsRenamed({c: f"{c}_prev" for c in clash})
    joined = (applications
              .join(bureau_features.withColumn("_b", F.lit(1)), on="SK_ID_CURR", how="left")
              .join(prev_features.withColumn("_p", F.lit(1)), on="SK_ID_CURR", how="left"))
    income = "AMT_INCOME_TOTAL"
    all_annuity = F.col("AMT_ANNUITY") + F.col("active_annuity_sum_prev") + F.col("active_annuity_sum")
    derived = [
        F.coalesce(F.col("_b"), F.lit(0)).cast("int").alias("has_bureau"),
        F.coalesce(F.col("_p"), F.lit(0)).cast("int").alias("has_prev"),
        F.when(F.col("DAYS_EMPLOYED") == NO_DATE, F.lit(None))
        .otherwise(-F.col("DAYS_EMPLOYED") / 365.0).alias("years_employed"),
        safe_div("AMT_ANNUITY", "AMT_CREDIT").alias("annuity_credit_ratio"),
        safe_div("AMT_ANNUITY", income).alias("dti_own"),
        safe_div(all_annuity, income).alias("dti_all"),
        F.when(F.col("CODE_GENDER") == "M", F.lit(1)).when(F.col("CODE_GENDER") == "F", F.lit(0))
        .cast("int").alias("gender_m"),
    ]
    return joined.select("SK_ID_CURR", "TARGET", *derived, *BUREAU_FEATURES, *PREV_FEATURES)
