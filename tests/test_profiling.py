import math

import pytest
from pyspark.sql import functions as F

from tessera.operators import profile
from tessera.plans import profiling
from tests.compare import assert_same

CASES = [
    ("column_null_profile", profiling.COLUMN_NULL_PROFILE_SQL, ["column_name"]),
    ("numeric_describe", profiling.NUMERIC_DESCRIBE_SQL, ["column_name"]),
    ("categorical_describe", profiling.CATEGORICAL_DESCRIBE_SQL, ["column_name"]),
    ("repeated_row_audit", profiling.REPEATED_ROW_AUDIT_SQL, None),
    ("level_shares", profiling.LEVEL_SHARES_SQL, ["level"]),
    ("two_way_shares", profiling.TWO_WAY_SHARES_SQL, ["a", "b"]),
    ("percent_histogram", profiling.PERCENT_HISTOGRAM_SQL, ["hue", "bin"]),
    ("box_stats", profiling.BOX_STATS_SQL, ["hue"]),
    ("normal_density_curve", profiling.NORMAL_DENSITY_CURVE_SQL, ["i"]),
    ("loan_book_profile", profiling.LOAN_BOOK_PROFILE_SQL, ["table_name", "column_name"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_profile_job_matches_sql(spark, sf001, duck_sf001, name, sql, key):
    got = getattr(profiling, name)(spark, sf001)
    assert_same(got, duck_sf001.sql(sql), key=key)


def test_approx_describe_quartiles_within_rank_error(spark, sf001, duck_sf001):
    got = {r.column_name: r for r in profiling.approx_numeric_describe(spark, sf001).collect()}
    exact = {r.column_name: r for r in profiling.numeric_describe(spark, sf001, "installments_payments").collect()}
    df = spark.read.parquet(sf001 + "/installments_payments.parquet")
    for c, r in got.items():
        assert r["count"] == exact[c]["count"]
        assert math.isclose(r["mean"], exact[c]["mean"], rel_tol=1e-9)
        vals = sorted(v[0] for v in df.select(c).where(F.col(c).isNotNull()).collect())
        n = len(vals)
        for q, p in ((r.p25, 0.25), (r.p50, 0.5), (r.p75, 0.75)):
            assert q in set(vals)
            lo = sum(1 for v in vals if v < q)
            hi = sum(1 for v in vals if v <= q)
            target = p * (n - 1)
            assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n


def test_approx_distinct_within_five_percent(spark, sf001):
    got = profiling.approx_distinct_levels(spark, sf001).collect()
    df = spark.read.parquet(sf001 + "/installments_payments.parquet")
    for r in got:
        exact = df.select(r.column_name).where(F.col(r.column_name).isNotNull()).distinct().count()
        assert abs(r.approx_distinct - exact) <= 0.05 * exact


def test_repeated_rows_counted_globally(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, None), (2, None), (3, "b")], "k int, v string")
    df = df.repartition(3)
    rows = profile.repeated_row_audit(df).collect()
    assert sorted((r.k, r.copies, r.extra) for r in rows) == [(1, 3, 2), (2, 2, 1)]
    assert rows[0].table_rows == 6 and rows[0].repeated_rows == 3
    assert math.isclose(rows[0].repeated_pct, 50.0)


def test_qq_table_line_fits_normal_sample(spark, sf001):
    rows = profiling.normal_qq_table(spark, sf001).collect()
    assert len(rows) == 100 and rows[0].p == 0.005
    assert rows[0].normal_q < 0 < rows[-1].normal_q
    assert rows[0].slope > 0


def test_level_shares_sum_to_one(spark, sf001):
    total = profiling.level_shares(spark, sf001).agg(F.sum("share")).first()[0]
    assert math.isclose(total, 1.0)


def test_labelled_profile_counts_levels_only_in_score(spark):
    apps = spark.createDataFrame([(1, 0, "a", 1.0), (2, 1, "b", None), (3, None, "c", 2.0), (4, None, None, 2.0)],
                                 "SK_ID_CURR long, TARGET int, s string, x double")
    got = {r.column_name: r for r in profile.labelled_unlabelled_profile(apps).collect()}
    assert got["s"].levels_only_in_score == 1 and got["s"].top_train == "a"
    assert got["x"].top_train is None and got["x"].levels_only_in_score == 0
    assert got["x"].null_pct_train == 50.0 and got["s"].null_pct_score == 50.0


def test_the_top_level_is_never_null(spark):
    rows = [(0, None, 1)] * 5 + [(1, "b", 1), (0, "b", 2), (1, "a", 3), (None, None, 1), (None, "c", 1), (None, "c", 9)]
    got = {r.column_name: r for r in profile.labelled_unlabelled_profile(spark.createDataFrame(rows, "TARGET int, s string, x int")).collect()}
    s = got["s"]
    assert (s.top_train, s.top_score, s.unique_train, s.unique_score, s.levels_only_in_score) == ("b", "c", 2, 1, 1)
    assert got["x"].top_train is None
