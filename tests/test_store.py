from pyspark.sql import functions as F

from tessera.plans import credit
from tessera.plans.store import materialize


def test_a_written_table_follows_its_inputs(spark, tmp_path):
    source = f"{tmp_path}/numbers.parquet"
    calls = []

    def build():
        calls.append(1)
        return spark.read.parquet(source).agg(F.count("*").alias("n"))

    spark.range(3).write.parquet(source)
    assert [materialize(spark, "count", str(tmp_path), build).first().n for _ in range(2)] == [3, 3]
    assert len(calls) == 1
    spark.range(2).write.mode("append").parquet(source)
    assert materialize(spark, "count", str(tmp_path), build).first().n == 5


def test_added_history_shows_in_the_credit_summary(spark, sf001, tmp_path):
    rows = spark.read.parquet(f"{sf001}/bureau_balance.parquet")
    first, second = (r[0] for r in rows.select("SK_ID_BUREAU").distinct().orderBy("SK_ID_BUREAU").limit(2).collect())
    path = f"{tmp_path}/bureau_balance.parquet"
    rows.where(F.col("SK_ID_BUREAU") == first).write.parquet(path)
    assert credit.bureau_balance_credit_summary(spark, str(tmp_path)).count() == 1
    rows.where(F.col("SK_ID_BUREAU") == second).write.mode("append").parquet(path)
    assert credit.bureau_balance_credit_summary(spark, str(tmp_path)).count() == 2
