import pytest
from pyspark.sql import functions as F

from tessera.functions import columns as C
from tessera.plans import cleaning
from tests.compare import assert_same

CASES = [
    ("quantile_outlier_trim", cleaning.QUANTILE_OUTLIER_TRIM_SQL, ["SK_ID_CURR"]),
    ("sentinel_date_repair", cleaning.SENTINEL_DATE_REPAIR_SQL, ["SK_ID_BUREAU"]),
    ("rare_level_grouping", cleaning.RARE_LEVEL_GROUPING_SQL, ["SK_ID_CURR"]),
    ("level_recode", cleaning.LEVEL_RECODE_SQL, ["SK_ID_CURR"]),
    ("value_map_flags", cleaning.VALUE_MAP_FLAGS_SQL, ["SK_ID_CURR"]),
    ("overdue_bucket", cleaning.OVERDUE_BUCKET_SQL, ["SK_ID_BUREAU"]),
    ("row_wise_sums", cleaning.ROW_WISE_SUMS_SQL, ["SK_ID_CURR"]),
    ("whole_row_dedup", cleaning.WHOLE_ROW_DEDUP_SQL, None),
    ("latest_month_rows", cleaning.LATEST_MONTH_ROWS_SQL, None),
    ("history_orphan_report", cleaning.HISTORY_ORPHAN_REPORT_SQL, ["child_table", "parent_table", "orphan_key"]),
    ("history_cohorts", cleaning.HISTORY_COHORTS_SQL, ["SK_ID_CURR"]),
    ("external_score_interactions", cleaning.EXTERNAL_SCORE_INTERACTIONS_SQL, ["SK_ID_CURR"]),
    ("sparse_column_drop", cleaning.SPARSE_COLUMN_DROP_SQL, ["column_name"]),
    ("uninformative_column_drop", cleaning.UNINFORMATIVE_COLUMN_DROP_SQL, ["column_name"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_cleaning_job_matches_sql(spark, sf001, duck_sf001, name, sql, key):
    got = getattr(cleaning, name)(spark, sf001)
    assert_same(got, duck_sf001.sql(sql), key=key)


def test_end_date_repair_takes_greater_date(spark):
    df = spark.createDataFrame([(-40000.0, -500.0), (-40000.0, None), (-100.0, -50000.0)], "a double, b double")
    got = df.select(C.repair_end_date("a", "b").alias("a"), C.repair_end_date("b", "a").alias("b")).collect()
    assert [tuple(r) for r in got] == [(-500.0, -500.0), (-40000.0, None), (-100.0, -100.0)]


def test_overdue_bands(spark):
    df = spark.createDataFrame([(v,) for v in [0, 1, 30, 31, 120, 121, None]], "d int")
    got = [r[0] for r in df.select(C.band("d", [0, 30, 60, 90, 120])).collect()]
    assert got == [0, 1, 1, 2, 4, 5, None]


def test_row_wise_null_rules(spark):
    df = spark.createDataFrame([(1.0, None, 3.0), (None, None, None)], "a double, b double, c double")
    got = df.select(C.plus_total("abc"), C.skip_total("abc"), C.row_mean("abc"), C.filled_count("abc")).collect()
    assert tuple(got[0]) == (None, 4.0, 2.0, 2)
    assert tuple(got[1]) == (None, 0.0, None, 0)


def test_dedup_is_idempotent(spark, sf001):
    once = cleaning.whole_row_dedup(spark, sf001)
    assert once.count() == once.distinct().count()


def test_sparse_drop_writes_kept_columns(spark, sf001):
    decisions = cleaning.sparse_column_drop(spark, sf001)
    dropped = {r.column_name for r in decisions.where(F.col("dropped")).collect()}
    assert "SK_ID_CURR" not in dropped
