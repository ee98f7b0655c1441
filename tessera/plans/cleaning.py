"""Cleaning jobs over the lender tables: column screening, outliers, dates, levels, flags, orphans.

Each job takes the session and the folder holding the tables, applies one
cleaning step with its default parameters, writes any cleaned table the step
produces to the shared output folder, and returns the step's report or rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import columns as C
from tessera.operators import clean
from tessera.operators.rollup import latest_month_rows as _latest_rows
from tessera.operators.rollup import repair_bureau_dates
from tessera.plans.store import side_output
from tessera.sources.tables import Tables

# Organisation types merged into broad groups by prefix.
ORGANIZATION_RULES = [
    ("prefix", "Business Entity", "Business"),
    ("prefix", "Industry", "Industry"),
    ("prefix", "Trade", "Trade"),
    ("prefix", "Transport", "Transport"),
]
# Coded text mapped to numbers.
YES_NO = {"Y": 1, "N": 0}
FEMALE_MALE = {"F": 1, "M": 0}
WEEKDAYS = {"MONDAY": 1, "TUESDAY": 2, "WEDNESDAY": 3, "THURSDAY": 4, "FRIDAY": 5, "SATURDAY": 6, "SUNDAY": 7}

OUTLIER_COLUMNS = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE"]
DOCUMENT_FLAGS = [f"FLAG_DOCUMENT_{i}" for i in range(2, 22)]
HISTORY_FOR_COHORTS = ["bureau", "previous_application", "pos_cash_balance", "credit_card_balance",
                       "installments_payments"]


def sparse_column_drop(spark: SparkSession, base_dir: str, table: str = "applications",
                       pct: float = 70.0) -> DataFrame:
    """Null percentage per column and the drop decision; the table without dropped columns is written."""
    df = Tables(spark, base_dir)[table]
    decisions = clean.null_share_decisions(df, pct)
    side_output(spark, f"sparse_column_drop/{table}", base_dir, clean.drop_columns(df, decisions))
    return decisions


def uninformative_column_drop(spark: SparkSession, base_dir: str, table: str = "loans_accepted",
                              top_share: float = 95.0, max_levels: int | None = None,
                              min_fill: float = 0.05) -> DataFrame:
    """Text columns that are empty, dominated by one level or have too many levels; the rest is written."""
    if max_levels is None:
        max_levels = 1010 if table == "loans_rejected" else 1000
    df = Tables(spark, base_dir)[table]
    decisions = clean.text_column_decisions(df, top_share, max_levels, min_fill)
    side_output(spark, f"uninformative_column_drop/{table}", base_dir, clean.drop_columns(df, decisions))
    return decisions


def quantile_outlier_trim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applicants strictly inside the 5 % and 95 % quantiles of income, credit, annuity and goods price."""
    apps = Tables(spark, base_dir).applications.select("SK_ID_CURR", *OUTLIER_COLUMNS)
    return clean.quantile_outlier_trim(apps, OUTLIER_COLUMNS)


def sentinel_date_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repaired end dates of outside credits; repaired bureau, earlier applications and applicants written."""
    t = Tables(spark, base_dir)
    bureau = repair_bureau_dates(t.bureau)
    prev = t.previous_application
    prev = prev.withColumns({c: C.sentinel_to_null(c) for c in prev.columns if c.startswith("DAYS_")})
    apps = t.applications.withColumns({
        "employed_sentinel": F.when(F.col("DAYS_EMPLOYED") == C.NO_DATE, F.lit(1)).otherwise(F.lit(0)),
        "DAYS_EMPLOYED": C.sentinel_to_null("DAYS_EMPLOYED"),
    })
    side_output(spark, "sentinel_date_repair/bureau", base_dir, bureau)
    side_output(spark, "sentinel_date_repair/previous_application", base_dir, prev)
    side_output(spark, "sentinel_date_repair/applications", base_dir, apps)
    return bureau.select("SK_ID_BUREAU", "DAYS_CREDIT_ENDDATE", "DAYS_ENDDATE_FACT")


def rare_level_grouping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Organisation types rarer than one applicant in 200 become 'Other'."""
    apps = Tables(spark, base_dir).applications.select("SK_ID_CURR", "ORGANIZATION_TYPE")
    return clean.group_rare_levels(apps, "ORGANIZATION_TYPE", share_form=True)


def level_recode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Organisation types merged into broad groups by ordered prefix rules."""
    apps = Tables(spark, base_dir).applications
    return apps.select("SK_ID_CURR", C.recode("ORGANIZATION_TYPE", ORGANIZATION_RULES).alias("ORGANIZATION_TYPE"))


def value_map_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Y/N, F/M and weekday codes as numbers (unmatched and null give null); earlier applications written."""
    t = Tables(spark, base_dir)
    prev = t.previous_application.withColumns({
        "FLAG_LAST_APPL_PER_CONTRACT": C.value_map("FLAG_LAST_APPL_PER_CONTRACT", YES_NO),
        "WEEKDAY_APPR_PROCESS_START": C.value_map("WEEKDAY_APPR_PROCESS_START", WEEKDAYS),
    })
    side_output(spark, "value_map_flags/previous_application", base_dir, prev)
    return t.applications.select(
        "SK_ID_CURR",
        C.value_map("FLAG_OWN_CAR", YES_NO).alias("FLAG_OWN_CAR"),
        C.value_map("FLAG_OWN_REALTY", YES_NO).alias("FLAG_OWN_REALTY"),
        C.value_map("CODE_GENDER", FEMALE_MALE).alias("CODE_GENDER"),
        C.value_map("WEEKDAY_APPR_PROCESS_START", WEEKDAYS).alias("WEEKDAY_APPR_PROCESS_START"))


def overdue_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days-overdue bands and overdue, active and debt flags per outside credit."""
    b = clean.overdue_flags(Tables(spark, base_dir).bureau)
    return b.select("SK_ID_BUREAU", "overdue_band", "is_overdue", "is_active", "has_debt")


def one_hot_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status of earlier applications expanded into one 0/1 column per level found."""
    prev = Tables(spark, base_dir).previous_application.select("SK_ID_PREV", "NAME_CONTRACT_STATUS")
    return clean.one_hot(prev, "NAME_CONTRACT_STATUS")


def row_wise_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Across the document flags: plain total, null-skipping total, mean and filled count per applicant."""
    apps = Tables(spark, base_dir).applications
    return apps.select("SK_ID_CURR", C.plus_total(DOCUMENT_FLAGS).alias("plus_total"),
                       C.skip_total(DOCUMENT_FLAGS).alias("skip_total"), C.row_mean(DOCUMENT_FLAGS).alias("row_mean"),
                       C.filled_count(DOCUMENT_FLAGS).alias("filled"))


def whole_row_dedup(spark: SparkSession, base_dir: str, table: str = "loans_rejected") -> DataFrame:
    """Each distinct row of the table once (null equals null)."""
    return Tables(spark, base_dir)[table].distinct()


def latest_month_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every monthly row of an outside credit at its latest month, ties and copies kept."""
    return _latest_rows(Tables(spark, base_dir).bureau_balance)


def history_orphan_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child keys pointing at no parent, with their row counts, for every history link."""
    t = Tables(spark, base_dir)
    links = [
        ("bureau", "SK_ID_CURR", "applications", "SK_ID_CURR"),
        ("bureau_balance", "SK_ID_BUREAU", "bureau", "SK_ID_BUREAU"),
        ("previous_application", "SK_ID_CURR", "applications", "SK_ID_CURR"),
        ("pos_cash_balance", "SK_ID_PREV", "previous_application", "SK_ID_PREV"),
        ("credit_card_balance", "SK_ID_PREV", "previous_application", "SK_ID_PREV"),
        ("installments_payments", "SK_ID_PREV", "previous_application", "SK_ID_PREV"),
    ]
    out = None
    for child, ck, parent, pk in links:
        part = clean.child_orphans(t[child].select(ck), t[parent].select(pk), ck, pk, child, parent)
        out = part if out is None else out.unionByName(part)
    return out


def history_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applicants by presence in the five history tables: 'all', 'none' or 'some'."""
    t = Tables(spark, base_dir)
    return clean.presence_cohorts(t.applications, {n: t[n].select("SK_ID_CURR") for n in HISTORY_FOR_COHORTS})


def external_score_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum, sum of squares, product and a ratio of the three external scores."""
    a, b, c = F.col("EXT_SOURCE_1"), F.col("EXT_SOURCE_2"), F.col("EXT_SOURCE_3")
    return Tables(spark, base_dir).applications.select(
        "SK_ID_CURR", (a + b + c).alias("ext_sum"), (a * a + b * b + c * c).alias("ext_sum_sq"),
        (a * b * c).alias("ext_prod"), C.safe_div(a * b, c).alias("ext_ratio"))


# Reference SQL (DuckDB dialect).

QUANTILE_OUTLIER_TRIM_SQL = """
WITH q AS (SELECT """ + ", ".join(
    f"quantile_cont({c}, 0.05) AS lo_{c}, quantile_cont({c}, 0.95) AS hi_{c}" for c in OUTLIER_COLUMNS) + """
  FROM applications)
SELECT SK_ID_CURR, """ + ", ".join(OUTLIER_COLUMNS) + """ FROM applications, q
WHERE """ + " AND ".join(f"{c} > lo_{c} AND {c} < hi_{c}" for c in OUTLIER_COLUMNS) + "\n"

SENTINEL_DATE_REPAIR_SQL = """
SELECT SK_ID_BUREAU,
  CASE WHEN DAYS_CREDIT_ENDDATE < -10950 THEN greatest(DAYS_CREDIT_ENDDATE, coalesce(DAYS_ENDDATE_FACT,
    DAYS_CREDIT_ENDDATE)) ELSE DAYS_CREDIT_ENDDATE END AS DAYS_CREDIT_ENDDATE,
  CASE WHEN DAYS_ENDDATE_FACT < -10950 THEN greatest(DAYS_ENDDATE_FACT, coalesce(DAYS_CREDIT_ENDDATE,
    DAYS_ENDDATE_FACT)) ELSE DAYS_ENDDATE_FACT END AS DAYS_ENDDATE_FACT
FROM bureau
"""

RARE_LEVEL_GROUPING_SQL = """
WITH n AS (SELECT count(*) / 200.0 AS lim FROM applications),
c AS (SELECT ORGANIZATION_TYPE AS lvl, count(*) AS k FROM applications WHERE ORGANIZATION_TYPE IS NOT NULL GROUP BY 1)
SELECT a.SK_ID_CURR, CASE WHEN c.k < n.lim THEN 'Other' ELSE a.ORGANIZATION_TYPE END AS ORGANIZATION_TYPE
FROM applications a LEFT JOIN c ON a.ORGANIZATION_TYPE = c.lvl, n
"""

LEVEL_RECODE_SQL = """
SELECT SK_ID_CURR, CASE
  WHEN starts_with(ORGANIZATION_TYPE, 'Business Entity') THEN 'Business'
  WHEN starts_with(ORGANIZATION_TYPE, 'Industry') THEN 'Industry'
  WHEN starts_with(ORGANIZATION_TYPE, 'Trade') THEN 'Trade'
  WHEN starts_with(ORGANIZATION_TYPE, 'Transport') THEN 'Transport'
  ELSE ORGANIZATION_TYPE END AS ORGANIZATION_TYPE
FROM applications
"""

VALUE_MAP_FLAGS_SQL = """
SELECT SK_ID_CURR,
  CAST(CASE FLAG_OWN_CAR WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS INTEGER) AS FLAG_OWN_CAR,
  CAST(CASE FLAG_OWN_REALTY WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS INTEGER) AS FLAG_OWN_REALTY,
  CAST(CASE CODE_GENDER WHEN 'F' THEN 1 WHEN 'M' THEN 0 END AS INTEGER) AS CODE_GENDER,
  CAST(CASE WEEKDAY_APPR_PROCESS_START WHEN 'MONDAY' THEN 1 WHEN 'TUESDAY' THEN 2 WHEN 'WEDNESDAY' THEN 3
    WHEN 'THURSDAY' THEN 4 WHEN 'FRIDAY' THEN 5 WHEN 'SATURDAY' THEN 6 WHEN 'SUNDAY' THEN 7 END AS INTEGER)
    AS WEEKDAY_APPR_PROCESS_START
FROM applications
"""

OVERDUE_BUCKET_SQL = """
SELECT SK_ID_BUREAU,
  CAST(CASE WHEN CREDIT_DAY_OVERDUE <= 0 THEN 0 WHEN CREDIT_DAY_OVERDUE <= 30 THEN 1
    WHEN CREDIT_DAY_OVERDUE <= 60 THEN 2 WHEN CREDIT_DAY_OVERDUE <= 90 THEN 3
    WHEN CREDIT_DAY_OVERDUE <= 120 THEN 4 WHEN CREDIT_DAY_OVERDUE IS NOT NULL THEN 5 END AS INTEGER) AS overdue_band,
  CAST(CASE WHEN AMT_CREDIT_SUM_OVERDUE IS NULL OR AMT_CREDIT_SUM_OVERDUE <> 0 THEN 1 ELSE 0 END AS INTEGER)
    AS is_overdue,
  CAST(CASE WHEN CREDIT_ACTIVE = 'Active' THEN 1 ELSE 0 END AS INTEGER) AS is_active,
  CAST(CASE WHEN AMT_CREDIT_SUM_DEBT > 0 THEN 1 WHEN AMT_CREDIT_SUM_DEBT <= 0 THEN 0 END AS INTEGER) AS has_debt
FROM bureau
"""

ROW_WISE_SUMS_SQL = (
    "SELECT SK_ID_CURR, CAST(" + " + ".join(DOCUMENT_FLAGS) + " AS DOUBLE) AS plus_total,\n"
    "  CAST(" + " + ".join(f"coalesce({c}, 0)" for c in DOCUMENT_FLAGS) + " AS DOUBLE) AS skip_total,\n"
    "  (" + " + ".join(f"coalesce({c}, 0)" for c in DOCUMENT_FLAGS) + ") / nullif("
    + " + ".join(f"CASE WHEN {c} IS NULL THEN 0 ELSE 1 END" for c in DOCUMENT_FLAGS) + ", 0) AS row_mean,\n"
    "  CAST(" + " + ".join(f"CASE WHEN {c} IS NULL THEN 0 ELSE 1 END" for c in DOCUMENT_FLAGS)
    + " AS INTEGER) AS filled\nFROM applications\n")

WHOLE_ROW_DEDUP_SQL = "SELECT DISTINCT * FROM loans_rejected"

LATEST_MONTH_ROWS_SQL = """
SELECT SK_ID_BUREAU, MONTHS_BALANCE, STATUS FROM bureau_balance
QUALIFY MONTHS_BALANCE = max(MONTHS_BALANCE) OVER (PARTITION BY SK_ID_BUREAU)
"""

HISTORY_ORPHAN_REPORT_SQL = " UNION ALL ".join(
    f"(SELECT '{child}' AS child_table, '{parent}' AS parent_table, CAST({ck} AS BIGINT) AS orphan_key, "
    f"count(*) AS rows FROM {child} WHERE {ck} IS NOT NULL AND {ck} NOT IN "
    f"(SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL) GROUP BY {ck})"
    for child, ck, parent, pk in [
        ("bureau", "SK_ID_CURR", "applications", "SK_ID_CURR"),
        ("bureau_balance", "SK_ID_BUREAU", "bureau", "SK_ID_BUREAU"),
        ("previous_application", "SK_ID_CURR", "applications", "SK_ID_CURR"),
        ("pos_cash_balance", "SK_ID_PREV", "previous_application", "SK_ID_PREV"),
        ("credit_card_balance", "SK_ID_PREV", "previous_application", "SK_ID_PREV"),
        ("installments_payments", "SK_ID_PREV", "previous_application", "SK_ID_PREV"),
    ])

HISTORY_COHORTS_SQL = """
WITH p AS (SELECT SK_ID_CURR, count(DISTINCT t) AS k FROM (
  SELECT SK_ID_CURR, 1 AS t FROM bureau UNION ALL SELECT SK_ID_CURR, 2 FROM previous_application
  UNION ALL SELECT SK_ID_CURR, 3 FROM pos_cash_balance UNION ALL SELECT SK_ID_CURR, 4 FROM credit_card_balance
  UNION ALL SELECT SK_ID_CURR, 5 FROM installments_payments) GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR, a.TARGET, CAST(coalesce(p.k, 0) AS INTEGER) AS tables_present,
  CASE WHEN coalesce(p.k, 0) = 5 THEN 'all' WHEN coalesce(p.k, 0) = 0 THEN 'none' ELSE 'some' END AS cohort
FROM applications a LEFT JOIN p USING (SK_ID_CURR)
"""

EXTERNAL_SCORE_INTERACTIONS_SQL = """
SELECT SK_ID_CURR, EXT_SOURCE_1 + EXT_SOURCE_2 + EXT_SOURCE_3 AS ext_sum,
  EXT_SOURCE_1 * EXT_SOURCE_1 + EXT_SOURCE_2 * EXT_SOURCE_2 + EXT_SOURCE_3 * EXT_SOURCE_3 AS ext_sum_sq,
  EXT_SOURCE_1 * EXT_SOURCE_2 * EXT_SOURCE_3 AS ext_prod,
  EXT_SOURCE_1 * EXT_SOURCE_2 / nullif(EXT_SOURCE_3, 0) AS ext_ratio
FROM applications
"""



def _declared_columns(table: str, kind: str | None = None) -> list[str]:
    from tessera.sources.tables import declared_columns

    return [c for c, t in declared_columns(table) if kind is None or t == kind]


def _ident(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


SPARSE_COLUMN_DROP_SQL = (
    "SELECT column_name, round_even(100.0 * nulls / rows, 1) AS null_pct,\n"
    "  round_even(100.0 * nulls / rows, 1) > 70 AS dropped FROM (\n"
    + "\n  UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) - count({_ident(c)}) AS nulls, count(*) AS rows "
                          f"FROM applications" for c in _declared_columns("applications"))
    + ")\n")

UNINFORMATIVE_COLUMN_DROP_SQL = (
    "WITH s AS (\n"
    + "\n  UNION ALL ".join(
        f"SELECT '{c}' AS column_name, (SELECT count(*) FROM loans_accepted) AS rows, count(*) AS nonnull, "
        f"count(DISTINCT {_ident(c)}) AS levels, max(k) AS top FROM (SELECT {_ident(c)}, count(*) "
        f"OVER (PARTITION BY {_ident(c)}) AS k FROM loans_accepted WHERE {_ident(c)} IS NOT NULL)"
        for c in _declared_columns("loans_accepted", "string"))
    + "),\nm AS (SELECT column_name, nonnull / rows AS filled, CAST(levels AS BIGINT) AS levels,\n"
    "  100.0 * top / nullif(nonnull, 0) AS top_pct FROM s)\n"
    "SELECT *, CASE WHEN filled < 0.05 THEN 'empty' WHEN top_pct > 95 THEN 'dominant'\n"
    "  WHEN levels > 1000 THEN 'many_levels' END AS reason,\n"
    "  (filled < 0.05 OR coalesce(top_pct > 95, false) OR levels > 1000) AS dropped FROM m\n")
