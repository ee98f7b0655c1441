import math

import pytest
from pyspark.sql import functions as F

from tessera.operators import loanbook
from tessera.plans import loans
from tests.compare import assert_same

CASES = [
    ("accepted_loan_cleaning", loans.ACCEPTED_LOAN_CLEANING_SQL, ["loan_id"]),
    ("rejected_loan_cleaning", loans.REJECTED_LOAN_CLEANING_SQL, None),
    ("loan_status_training_set", loans.LOAN_STATUS_TRAINING_SET_SQL, ["loan_id"]),
    ("loan_column_redundancy", loans.LOAN_COLUMN_REDUNDANCY_SQL, ["diff"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_loan_job_matches_sql(spark, sf001, duck_sf001, name, sql, key):
    got = getattr(loans, name)(spark, sf001)
    assert_same(got, duck_sf001.sql(sql), key=key)


def test_emp_years_rules(spark):
    df = spark.createDataFrame([("< 1 year",), ("1 year",), ("7 years",), ("10+ years",), (None,), ("n/a",)], "e string")
    assert [r[0] for r in df.select(loanbook.emp_years("e")).collect()] == [0, 1, 7, 10, None, None]


def test_policy_statuses_map_to_trailing_status(spark):
    df = spark.createDataFrame([("Does not meet the credit policy. Status:Fully Paid",), ("Default",),
                                ("Late (16-30 days)",), ("Current",)], "s string")
    assert [r[0] for r in df.select(loanbook.simple_status("s")).collect()] == [
        "Fully Paid", "Charged Off", "Delayed", "Current"]


def test_acceptance_sample_is_reproducible_and_within_bounds(spark, sf001):
    a = loans.acceptance_training_set(spark, sf001, fraction=0.3, seed=11)
    b = loans.acceptance_training_set(spark, sf001.rstrip("/") + "/", fraction=0.3, seed=11)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    t = spark.read.parquet(sf001 + "/loans_rejected.parquet").distinct().count()
    kept = a.where(F.col("rejected") == 1).count()
    assert abs(kept - 0.3 * t) <= 4 * math.sqrt(t * 0.3 * 0.7)
