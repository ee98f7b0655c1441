import pytest

from tessera.sources.exports import DIALECT, read_export

ROWS = [(1.5, " a b "), (None, 'say "hi", \\ now\\'), (-2.0, "two\nlines\r\nand é"), (3.0, "n/a"), (4.0, ""), (5.0, None), (5.0, None), (0.0, "NULL")]


@pytest.mark.parametrize("encoding", ["UTF-8", "ISO-8859-1"])
def test_text_and_numbers_come_back_as_written(spark, tmp_path, encoding):
    df = spark.createDataFrame(ROWS, "x double, `some text` string")
    df.write.options(**DIALECT).option("encoding", encoding).csv(f"{tmp_path}/out")
    got = read_export(spark, f"{tmp_path}/out", df.schema, encoding).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((x, t or None)) for x, t in ROWS)


def test_a_value_of_another_type_fails_with_the_column_name(spark, tmp_path):
    spark.createDataFrame([("1",), ("1.5x",)], "amount string").write.options(**DIALECT).csv(f"{tmp_path}/out")
    with pytest.raises(Exception, match="column amount is declared int but holds: 1.5x"):
        read_export(spark, f"{tmp_path}/out", "amount int").collect()
