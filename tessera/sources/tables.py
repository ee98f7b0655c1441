"""Declared schemas of the lender, loan-book and football tables, and their readers.

Reading with a declared schema (instead of inferring it) keeps every job's
column types fixed whatever the files hold, and lets the Parquet reader prune
columns and push filters down without a schema-inference pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_BUILDING = ["APARTMENTS", "BASEMENTAREA", "YEARS_BUILD", "FLOORSMAX"]
_ENQUIRIES = ["HOUR", "DAY", "WEEK", "MON", "QRT", "YEAR"]


def _applications_ddl() -> str:
    cols = [
        "SK_ID_CURR BIGINT", "TARGET INT", "NAME_CONTRACT_TYPE STRING", "CODE_GENDER STRING",
        "FLAG_OWN_CAR STRING", "FLAG_OWN_REALTY STRING", "CNT_CHILDREN INT", "AMT_INCOME_TOTAL DOUBLE",
        "AMT_CREDIT DOUBLE", "AMT_ANNUITY DOUBLE", "AMT_GOODS_PRICE DOUBLE", "NAME_TYPE_SUITE STRING",
        "NAME_INCOME_TYPE STRING", "NAME_EDUCATION_TYPE STRING", "NAME_FAMILY_STATUS STRING",
        "NAME_HOUSING_TYPE STRING", "DAYS_BIRTH INT", "DAYS_EMPLOYED INT", "DAYS_REGISTRATION DOUBLE",
        "DAYS_ID_PUBLISH INT", "OCCUPATION_TYPE STRING", "WEEKDAY_APPR_PROCESS_START STRING",
        "HOUR_APPR_PROCESS_START INT", "ORGANIZATION_TYPE STRING",
        "EXT_SOURCE_1 DOUBLE", "EXT_SOURCE_2 DOUBLE", "EXT_SOURCE_3 DOUBLE",
    ]
    cols += [f"{b}_{s} DOUBLE" for b in _BUILDING for s in ("AVG", "MODE", "MEDI")]
    cols += [f"FLAG_DOCUMENT_{i} INT" for i in range(2, 22)]
    cols += [f"AMT_REQ_CREDIT_BUREAU_{p} DOUBLE" for p in _ENQUIRIES]
    return ", ".join(cols)


SCHEMAS: dict[str, str] = {
    "applications": _applications_ddl(),
    "bureau": (
        "SK_ID_CURR BIGINT, SK_ID_BUREAU BIGINT, CREDIT_ACTIVE STRING, CREDIT_CURRENCY STRING, "
        "DAYS_CREDIT INT, CREDIT_DAY_OVERDUE INT, DAYS_CREDIT_ENDDATE DOUBLE, DAYS_ENDDATE_FACT DOUBLE, "
        "AMT_CREDIT_MAX_OVERDUE DOUBLE, CNT_CREDIT_PROLONG INT, AMT_CREDIT_SUM DOUBLE, "
        "AMT_CREDIT_SUM_DEBT DOUBLE, AMT_CREDIT_SUM_LIMIT DOUBLE, AMT_CREDIT_SUM_OVERDUE DOUBLE, "
        "CREDIT_TYPE STRING, DAYS_CREDIT_UPDATE INT, AMT_ANNUITY DOUBLE"
    ),
    "bureau_balance": "SK_ID_BUREAU BIGINT, MONTHS_BALANCE INT, STATUS STRING",
    "previous_application": (
        "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, NAME_CONTRACT_TYPE STRING, AMT_ANNUITY DOUBLE, "
        "AMT_APPLICATION DOUBLE, AMT_CREDIT DOUBLE, AMT_DOWN_PAYMENT DOUBLE, AMT_GOODS_PRICE DOUBLE, "
        "WEEKDAY_APPR_PROCESS_START STRING, HOUR_APPR_PROCESS_START INT, FLAG_LAST_APPL_PER_CONTRACT STRING, "
        "NFLAG_LAST_APPL_IN_DAY INT, RATE_INTEREST_PRIMARY DOUBLE, NAME_CASH_LOAN_PURPOSE STRING, "
        "NAME_CONTRACT_STATUS STRING, DAYS_DECISION INT, NAME_PAYMENT_TYPE STRING, CODE_REJECT_REASON STRING, "
        "NAME_CLIENT_TYPE STRING, NAME_GOODS_CATEGORY STRING, NAME_PORTFOLIO STRING, CHANNEL_TYPE STRING, "
        "SELLERPLACE_AREA INT, CNT_PAYMENT DOUBLE, NAME_YIELD_GROUP STRING, DAYS_FIRST_DRAWING DOUBLE, "
        "DAYS_FIRST_DUE DOUBLE, DAYS_LAST_DUE_1ST_VERSION DOUBLE, DAYS_LAST_DUE DOUBLE, "
        "DAYS_TERMINATION DOUBLE, NFLAG_INSURED_ON_APPROVAL DOUBLE"
    ),
    "pos_cash_balance": (
        "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, MONTHS_BALANCE INT, CNT_INSTALMENT DOUBLE, "
        "CNT_INSTALMENT_FUTURE DOUBLE, NAME_CONTRACT_STATUS STRING, SK_DPD INT, SK_DPD_DEF INT"
    ),
    "credit_card_balance": (
        "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, MONTHS_BALANCE INT, AMT_BALANCE DOUBLE, "
        "AMT_CREDIT_LIMIT_ACTUAL INT, AMT_DRAWINGS_ATM_CURRENT DOUBLE, AMT_DRAWINGS_CURRENT DOUBLE, "
        "AMT_INST_MIN_REGULARITY DOUBLE, AMT_PAYMENT_CURRENT DOUBLE, AMT_PAYMENT_TOTAL_CURRENT DOUBLE, "
        "AMT_TOTAL_RECEIVABLE DOUBLE, CNT_DRAWINGS_CURRENT INT, CNT_INSTALMENT_MATURE_CUM DOUBLE, "
        "NAME_CONTRACT_STATUS STRING, SK_DPD INT, SK_DPD_DEF INT"
    ),
    "installments_payments": (
        "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, NUM_INSTALMENT_VERSION DOUBLE, NUM_INSTALMENT_NUMBER DOUBLE, "
        "DAYS_INSTALMENT DOUBLE, DAYS_ENTRY_PAYMENT DOUBLE, AMT_INSTALMENT DOUBLE, AMT_PAYMENT DOUBLE"
    ),
    "loans_accepted": (
        "id STRING, member_id DOUBLE, loan_amnt DOUBLE, funded_amnt DOUBLE, funded_amnt_inv DOUBLE, "
        "term STRING, int_rate DOUBLE, installment DOUBLE, grade STRING, sub_grade STRING, emp_title STRING, "
        "emp_length STRING, home_ownership STRING, annual_inc DOUBLE, verification_status STRING, "
        "issue_d STRING, loan_status STRING, pymnt_plan STRING, desc STRING, purpose STRING, title STRING, "
        "zip_code STRING, addr_state STRING, dti DOUBLE, delinq_2yrs DOUBLE, earliest_cr_line STRING, "
        "fico_range_low DOUBLE, fico_range_high DOUBLE, inq_last_6mths DOUBLE, mths_since_last_delinq DOUBLE, "
        "open_acc DOUBLE, pub_rec DOUBLE, revol_bal DOUBLE, revol_util DOUBLE, total_acc DOUBLE, "
        "initial_list_status STRING, total_pymnt DOUBLE, recoveries DOUBLE, application_type STRING, "
        "annual_inc_joint DOUBLE, dti_joint DOUBLE, hardship_flag STRING, policy_code DOUBLE"
    ),
    "loans_rejected": (
        "amount_requested DOUBLE, application_date STRING, loan_title STRING, risk_score DOUBLE, "
        "debt_to_income_ratio STRING, zip_code STRING, state STRING, employment_length STRING, "
        "policy_code DOUBLE"
    ),
    "football_matches": ", ".join(
        ["match_api_id BIGINT", "country STRING", "league STRING", "season STRING", "stage INT",
         "date STRING", "home_team_api_id BIGINT", "away_team_api_id BIGINT", "home_team_goal INT",
         "away_team_goal INT"]
        + [f"{side}_player_{i} BIGINT" for side in ("home", "away") for i in range(1, 12)]
        + ["goal STRING", "shoton STRING", "card STRING", "corner STRING", "possession STRING"]
    ),
    "player_seasons": (
        "player_api_id BIGINT, season STRING, age_season DOUBLE, overall_rating DOUBLE, "
        "ball_control DOUBLE, gk_handling DOUBLE"
    ),
    "score_requests": (
        "request_id STRING, received_at TIMESTAMP, sent_at TIMESTAMP, endpoint STRING, body STRING"
    ),
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}

# The keys of each table, used where a job needs a stable row identity.
KEYS: dict[str, list[str]] = {
    "applications": ["SK_ID_CURR"],
    "bureau": ["SK_ID_BUREAU"],
    "previous_application": ["SK_ID_PREV"],
    "football_matches": ["match_api_id"],
    "embeddings": ["vec_id"],
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` with its declared schema (any other table is read as stored)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, base).bureau``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)


def declared_columns(name: str) -> list[tuple[str, str]]:
    """(column, type) pairs of a declared schema, without a session; types as Spark's simple names."""
    out = []
    for item in SCHEMAS[name].split(", "):
        col, typ = item.rsplit(" ", 1)
        out.append((col, {"BIGINT": "bigint", "INT": "int", "DOUBLE": "double", "STRING": "string",
                          "TIMESTAMP": "timestamp"}.get(typ, typ.lower())))
    return out
