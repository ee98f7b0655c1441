"""Credit-history jobs: monthly rows -> credit -> applicant, and the model-ready applicant table.

Each job takes the Spark session and the folder holding the tables. Per-credit
and per-applicant levels are written to the shared output folder once per
session and folder (see ``tessera.plans.store``), so jobs that build on them
read the written tables instead of recomputing the histories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import profile, rollup
from tessera.plans.store import materialize, side_output
from tessera.sources.tables import Tables

HISTORY_TABLES = ["applications", "bureau", "bureau_balance", "previous_application", "pos_cash_balance",
                  "credit_card_balance", "installments_payments"]


def bureau_balance_credit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly statuses of outside credits rolled up to one row per credit (written as a table)."""
    t = Tables(spark, base_dir)
    return materialize(spark, "bureau_balance_credit_summary", base_dir,
                       lambda: rollup.bureau_balance_summary(t.bureau_balance))


def pos_cash_credit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point-of-sale and cash history per earlier credit (written as a table)."""
    t = Tables(spark, base_dir)
    return materialize(spark, "pos_cash_credit_summary", base_dir, lambda: rollup.pos_cash_summary(t.pos_cash_balance))


def credit_card_credit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card history per earlier credit (written as a table)."""
    t = Tables(spark, base_dir)
    return materialize(spark, "credit_card_credit_summary", base_dir,
                       lambda: rollup.credit_card_summary(t.credit_card_balance))


def installment_payment_behaviour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repayment behaviour per earlier credit (written as a table)."""
    t = Tables(spark, base_dir)
    return materialize(spark, "installment_payment_behaviour", base_dir,
                       lambda: rollup.installment_behaviour(t.installments_payments))


def bureau_applicant_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outside credits, cleaned and rolled up per known applicant; unknown applicants as a side output."""
    t = Tables(spark, base_dir)
    summary = bureau_balance_credit_summary(spark, base_dir)

    def build() -> DataFrame:
        side_output(spark, "bureau_unknown_applicants", base_dir,
                    rollup.unknown_applicants(t.bureau.select("SK_ID_CURR", "SK_ID_BUREAU"), t.applications))
        return rollup.bureau_applicant_features(t.bureau, summary, t.applications)

    return materialize(spark, "bureau_applicant_features", base_dir, build)


def previous_applicant_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earlier credits with monthly history, with repayment summaries, rolled up per applicant."""
    t = Tables(spark, base_dir)
    pos = pos_cash_credit_summary(spark, base_dir)
    cc = credit_card_credit_summary(spark, base_dir)
    inst = installment_payment_behaviour(spark, base_dir)
    return materialize(spark, "previous_applicant_features", base_dir,
                       lambda: rollup.previous_applicant_features(t.previous_application, pos, cc, inst))


def outside_credit_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terms, implied rate and debt ratios of every outside credit."""
    return rollup.outside_credit_features(Tables(spark, base_dir).bureau)


def request_feature_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fields of scoring requests, computed for every applicant."""
    t = Tables(spark, base_dir)
    return rollup.request_fields(t.applications, t.previous_application, t.bureau)


def concurrently(tasks, at_once: int = 8):
    """Run independent Spark actions from a few driver threads, so small jobs share the executors."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=min(at_once, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def input_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null and repeated-row profile of the seven lender tables, one row per (table, column)."""
    t = Tables(spark, base_dir)
    frames = concurrently([lambda name=name: profile.table_profile(t[name], name) for name in HISTORY_TABLES])
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def applicant_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model-ready applicant table: own fields, both history roll-ups, presence flags, debt ratios.

    Steps: profile every input (written), write the per-credit summaries and
    the two per-applicant roll-ups, then write and return the combined table.
    Every write overwrites, so a rerun after a stop never duplicates rows.
    """
    t = Tables(spark, base_dir)

    def build() -> DataFrame:
        side_output(spark, "input_profiles", base_dir, input_profiles(spark, base_dir))
        concurrently([lambda f=f: f(spark, base_dir) for f in (
            bureau_balance_credit_summary, pos_cash_credit_summary, credit_card_credit_summary,
            installment_payment_behaviour)])
        return rollup.applicant_table(t.applications, bureau_applicant_features(spark, base_dir),
                                      previous_applicant_features(spark, base_dir))

    return materialize(spark, "applicant_feature_table", base_dir, build)


OUTSIDE_CREDIT_FEATURES_SQL = """
WITH r AS (SELECT *,
  CASE WHEN DAYS_CREDIT_ENDDATE < -10950 AND DAYS_ENDDATE_FACT IS NOT NULL
    THEN greatest(DAYS_CREDIT_ENDDATE, DAYS_ENDDATE_FACT) ELSE DAYS_CREDIT_ENDDATE END AS planned_end,
  CASE WHEN DAYS_ENDDATE_FACT < -10950 AND DAYS_CREDIT_ENDDATE IS NOT NULL
    THEN greatest(DAYS_CREDIT_ENDDATE, DAYS_ENDDATE_FACT) ELSE DAYS_ENDDATE_FACT END AS actual_end FROM bureau),
t AS (SELECT *, round_even((planned_end - DAYS_CREDIT) / 365.0 * 12.0, 1) AS planned,
  round_even((actual_end - DAYS_CREDIT) / 365.0 * 12.0, 1) AS actual FROM r),
p AS (SELECT *, AMT_CREDIT_SUM_DEBT / nullif(planned, 0) AS plain FROM t)
SELECT SK_ID_BUREAU, SK_ID_CURR, planned AS planned_term_months, actual AS actual_term_months,
  coalesce(planned - actual, 0) AS term_change_months, plain AS plain_annuity,
  (AMT_ANNUITY - plain) / nullif(plain, 0) AS int_rate, AMT_ANNUITY / nullif(AMT_CREDIT_SUM_DEBT, 0) AS annuity_debt_ratio,
  (AMT_CREDIT_SUM_LIMIT - AMT_CREDIT_SUM_DEBT) / nullif(planned, 0) AS free_limit_per_month,
  AMT_CREDIT_SUM_DEBT / nullif(AMT_CREDIT_SUM_LIMIT, 0) AS debt_limit_ratio,
  AMT_CREDIT_SUM_DEBT / nullif(AMT_CREDIT_SUM, 0) AS debt_sum_ratio FROM p
"""

REQUEST_FEATURE_MAPPING_SQL = f"""
WITH o AS (SELECT SK_ID_CURR, avg(actual_term_months) AS term, avg(int_rate) AS int_rate, avg(debt_limit_ratio) AS debt
  FROM ({OUTSIDE_CREDIT_FEATURES_SQL}) GROUP BY 1),
v AS (SELECT *, (AMT_ANNUITY - AMT_CREDIT / nullif(CNT_PAYMENT, 0)) / nullif(AMT_CREDIT / nullif(CNT_PAYMENT, 0), 0) AS rate
  FROM previous_application),
e AS (SELECT SK_ID_CURR, avg(AMT_ANNUITY / nullif(AMT_CREDIT, 0)) AS annuity, avg(AMT_GOODS_PRICE / nullif(AMT_CREDIT, 0)) AS goods,
  avg(DAYS_FIRST_DUE) AS first_due, avg(DAYS_LAST_DUE_1ST_VERSION) AS last_due, avg(HOUR_APPR_PROCESS_START) AS hour,
  avg(SELLERPLACE_AREA) AS area, avg(rate) AS rate, avg(rate - RATE_INTEREST_PRIMARY) AS diff FROM v GROUP BY 1)
SELECT a.SK_ID_CURR, AMT_ANNUITY / nullif(AMT_CREDIT, 0) AS AMT_ANNUITY_CREDIT_ratio, annuity AS AMT_ANNUITY_CREDIT_ratio_prev,
  debt AS AMT_CREDIT_DEBT_LIMIT_RATIO, AMT_GOODS_PRICE, goods AS AMT_GOODS_PRICE_CREDIT_ratio_prev, first_due AS DAYS_FIRST_DUE,
  last_due AS DAYS_LAST_DUE_1ST_VERSION, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, hour AS HOUR_APPR_PROCESS_START_prev,
  area AS SELLERPLACE_AREA, term AS TERM_ACTUAL_months, int_rate, rate AS int_rate_plain, diff AS int_rate_plain_diff
FROM applications a LEFT JOIN e USING (SK_ID_CURR) LEFT JOIN o USING (SK_ID_CURR)
"""

# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what each credit query returns; tests compare the jobs with it.

_SHARES = ",\n  ".join(
    f"avg(CASE WHEN upper(trim(STATUS)) = '{s}' THEN 1.0 ELSE 0.0 END) AS share_{s}"
    for s in rollup.BUREAU_STATUS_CODES)

BUREAU_BALANCE_CREDIT_SUMMARY_SQL = f"""
WITH bb AS (SELECT DISTINCT SK_ID_BUREAU, MONTHS_BALANCE, STATUS FROM bureau_balance),
l AS (SELECT *, max(MONTHS_BALANCE) OVER (PARTITION BY SK_ID_BUREAU) AS lm FROM bb)
SELECT SK_ID_BUREAU, count(*) AS months_count,
  {_SHARES},
  max(MONTHS_BALANCE) AS latest_month,
  list_sort(list(DISTINCT STATUS) FILTER (WHERE MONTHS_BALANCE = lm)) AS latest_statuses
FROM l GROUP BY SK_ID_BUREAU
"""

POS_CASH_CREDIT_SUMMARY_SQL = """
WITH l AS (SELECT *, max(MONTHS_BALANCE) OVER (PARTITION BY SK_ID_PREV, SK_ID_CURR) AS lm FROM pos_cash_balance)
SELECT SK_ID_PREV, SK_ID_CURR, count(*) AS months_count, avg(SK_DPD) AS mean_sk_dpd,
  avg(SK_DPD_DEF) AS mean_sk_dpd_def,
  avg(CASE WHEN NAME_CONTRACT_STATUS = 'Active' THEN 1.0 ELSE 0.0 END) AS share_active,
  avg(CASE WHEN NAME_CONTRACT_STATUS = 'Completed' THEN 1.0 ELSE 0.0 END) AS share_completed,
  max(MONTHS_BALANCE) AS latest_month,
  min(NAME_CONTRACT_STATUS) FILTER (WHERE MONTHS_BALANCE = lm) AS latest_status,
  arg_max(CNT_INSTALMENT_FUTURE, MONTHS_BALANCE) FILTER (WHERE CNT_INSTALMENT_FUTURE IS NOT NULL)
    AS latest_instalment_future,
  max(CNT_INSTALMENT) AS max_instalment,
  max(CNT_INSTALMENT) - arg_max(CNT_INSTALMENT_FUTURE, MONTHS_BALANCE)
    FILTER (WHERE CNT_INSTALMENT_FUTURE IS NOT NULL) AS instalments_paid
FROM l GROUP BY SK_ID_PREV, SK_ID_CURR
"""

CREDIT_CARD_CREDIT_SUMMARY_SQL = """
WITH l AS (SELECT *, max(MONTHS_BALANCE) OVER (PARTITION BY SK_ID_PREV, SK_ID_CURR) AS lm FROM credit_card_balance)
SELECT SK_ID_PREV, SK_ID_CURR, count(*) AS months_count, avg(AMT_BALANCE) AS mean_balance,
  avg(AMT_BALANCE / nullif(AMT_CREDIT_LIMIT_ACTUAL, 0)) AS mean_limit_use,
  avg(AMT_DRAWINGS_CURRENT) AS mean_drawings, avg(SK_DPD) AS mean_sk_dpd,
  avg(CASE WHEN NAME_CONTRACT_STATUS = 'Active' THEN 1.0 ELSE 0.0 END) AS share_active,
  max(MONTHS_BALANCE) AS latest_month,
  arg_max(AMT_BALANCE, MONTHS_BALANCE) FILTER (WHERE AMT_BALANCE IS NOT NULL) AS latest_balance,
  arg_max(AMT_CREDIT_LIMIT_ACTUAL, MONTHS_BALANCE) FILTER (WHERE AMT_CREDIT_LIMIT_ACTUAL IS NOT NULL)
    AS latest_limit,
  min(NAME_CONTRACT_STATUS) FILTER (WHERE MONTHS_BALANCE = lm) AS latest_status,
  max(CNT_INSTALMENT_MATURE_CUM) AS max_instalments_mature
FROM l GROUP BY SK_ID_PREV, SK_ID_CURR
"""

INSTALLMENT_PAYMENT_BEHAVIOUR_SQL = """
WITH r AS (SELECT DISTINCT * FROM installments_payments)
SELECT SK_ID_PREV, SK_ID_CURR, count(*) AS payment_rows,
  count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT IS NOT NULL AND AMT_PAYMENT IS NOT NULL) AS paid_rows,
  avg(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS mean_days_late,
  avg(AMT_PAYMENT - AMT_INSTALMENT) AS mean_amount_gap,
  count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT) AS late_count,
  count(*) FILTER (WHERE AMT_PAYMENT > AMT_INSTALMENT) AS overpaid_count,
  min(NUM_INSTALMENT_VERSION) AS min_version, max(NUM_INSTALMENT_VERSION) AS max_version
FROM r GROUP BY SK_ID_PREV, SK_ID_CURR
"""

BUREAU_APPLICANT_FEATURES_SQL = f"""
WITH bbs AS ({BUREAU_BALANCE_CREDIT_SUMMARY_SQL}),
b AS (
  SELECT SK_ID_CURR, SK_ID_BUREAU, CREDIT_ACTIVE, DAYS_CREDIT, CREDIT_DAY_OVERDUE, AMT_CREDIT_SUM,
    AMT_CREDIT_SUM_DEBT, AMT_ANNUITY,
    CASE WHEN DAYS_CREDIT_ENDDATE < -10950 THEN greatest(DAYS_CREDIT_ENDDATE, coalesce(DAYS_ENDDATE_FACT,
      DAYS_CREDIT_ENDDATE)) ELSE DAYS_CREDIT_ENDDATE END AS end_planned
  FROM bureau),
c AS (SELECT b.*, bbs.months_count FROM b LEFT JOIN bbs USING (SK_ID_BUREAU))
SELECT SK_ID_CURR, count(*) AS bureau_count, avg(DAYS_CREDIT) AS mean_days_credit,
  avg(AMT_CREDIT_SUM) AS mean_credit_sum,
  avg(round_even((end_planned - DAYS_CREDIT) / 365.0 * 12.0, 1)) AS mean_planned_term_months,
  avg(AMT_CREDIT_SUM_DEBT / nullif(AMT_CREDIT_SUM, 0)) AS mean_debt_ratio,
  avg(CASE WHEN CREDIT_DAY_OVERDUE > 0 THEN 1.0 ELSE 0.0 END) AS share_overdue,
  nullif(count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active'), 0) AS active_count,
  sum(coalesce(AMT_CREDIT_SUM_DEBT, 0)) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS active_debt_sum,
  sum(coalesce(AMT_ANNUITY, 0)) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS active_annuity_sum,
  avg(CASE WHEN months_count IS NOT NULL THEN 1.0 ELSE 0.0 END) AS share_with_history,
  avg(months_count) AS mean_months_count
FROM c WHERE SK_ID_CURR IN (SELECT SK_ID_CURR FROM applications)
GROUP BY SK_ID_CURR
"""

PREVIOUS_APPLICANT_FEATURES_SQL = f"""
WITH pos AS ({POS_CASH_CREDIT_SUMMARY_SQL}),
cc AS ({CREDIT_CARD_CREDIT_SUMMARY_SQL}),
inst AS ({INSTALLMENT_PAYMENT_BEHAVIOUR_SQL}),
st AS (
  SELECT SK_ID_PREV, bool_or(latest_status = 'Active') AS is_active
  FROM (SELECT SK_ID_PREV, latest_status FROM pos UNION ALL SELECT SK_ID_PREV, latest_status FROM cc)
  GROUP BY SK_ID_PREV),
k AS (
  SELECT p.SK_ID_CURR, p.AMT_ANNUITY, p.AMT_CREDIT, p.CNT_PAYMENT,
    CASE WHEN p.DAYS_DECISION = 365243 THEN NULL ELSE p.DAYS_DECISION END AS DAYS_DECISION,
    st.is_active, i.mean_days_late, i.late_count,
    p.AMT_CREDIT / nullif(p.CNT_PAYMENT, 0) AS plain
  FROM previous_application p JOIN st USING (SK_ID_PREV)
  LEFT JOIN inst i ON i.SK_ID_PREV = p.SK_ID_PREV AND i.SK_ID_CURR = p.SK_ID_CURR)
SELECT SK_ID_CURR, count(*) AS prev_count,
  avg(AMT_ANNUITY / nullif(AMT_CREDIT, 0)) AS mean_annuity_credit_ratio,
  avg((AMT_ANNUITY - plain) / nullif(plain, 0)) AS mean_implied_rate,
  avg(DAYS_DECISION) AS mean_days_decision,
  avg(mean_days_late) AS mean_days_late, sum(late_count) AS late_count_sum,
  nullif(count(*) FILTER (WHERE is_active), 0) AS active_prev_count,
  sum(coalesce(AMT_ANNUITY, 0)) FILTER (WHERE is_active) AS active_annuity_sum,
  sum(coalesce(AMT_CREDIT, 0)) FILTER (WHERE is_active) AS active_credit_sum
FROM k GROUP BY SK_ID_CURR
"""

APPLICANT_FEATURE_TABLE_SQL = f"""
WITH bf AS ({BUREAU_APPLICANT_FEATURES_SQL}),
pf AS ({PREVIOUS_APPLICANT_FEATURES_SQL})
SELECT a.SK_ID_CURR, a.TARGET,
  CASE WHEN bf.SK_ID_CURR IS NULL THEN 0 ELSE 1 END AS has_bureau,
  CASE WHEN pf.SK_ID_CURR IS NULL THEN 0 ELSE 1 END AS has_prev,
  CASE WHEN a.DAYS_EMPLOYED = 365243 THEN NULL ELSE -a.DAYS_EMPLOYED / 365.0 END AS years_employed,
  a.AMT_ANNUITY / nullif(a.AMT_CREDIT, 0) AS annuity_credit_ratio,
  a.AMT_ANNUITY / nullif(a.AMT_INCOME_TOTAL, 0) AS dti_own,
  (a.AMT_ANNUITY + pf.active_annuity_sum + bf.active_annuity_sum) / nullif(a.AMT_INCOME_TOTAL, 0) AS dti_all,
  CASE a.CODE_GENDER WHEN 'M' THEN 1 WHEN 'F' THEN 0 END AS gender_m,
  bf.bureau_count, bf.mean_days_credit, bf.mean_credit_sum, bf.mean_planned_term_months, bf.mean_debt_ratio,
  bf.share_overdue, bf.active_count, bf.active_debt_sum, bf.active_annuity_sum, bf.share_with_history,
  bf.mean_months_count, pf.prev_count, pf.mean_annuity_credit_ratio, pf.mean_implied_rate,
  pf.mean_days_decision, pf.mean_days_late, pf.late_count_sum, pf.active_prev_count,
  pf.active_annuity_sum AS active_annuity_sum_prev, pf.active_credit_sum
FROM applications a LEFT JOIN bf USING (SK_ID_CURR) LEFT JOIN pf USING (SK_ID_CURR)
"""


def feature_table_csv_export(spark: SparkSession, base_dir: str, single_file: bool = False) -> DataFrame:
    """The applicant feature table as CSV (header, no index, null as empty), read back with its schema."""
    from tessera.plans.store import table_location

    table = applicant_feature_table(spark, base_dir)
    path = table_location(spark, "feature_table_csv", base_dir)
    out = table.coalesce(1) if single_file else table
    out.write.mode("overwrite").option("header", True).option("nullValue", "").option("emptyValue", "").csv(path)
    return spark.read.schema(table.schema).option("header", True).csv(path)
