"""Typed tables from raw CSV exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.operators.profile import quote

#: Quotes inside quoted text are doubled; backslashes are ordinary characters; spaces belong to the text.
DIALECT = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "nullValue": "", "emptyValue": "",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_export(spark: SparkSession, path: str, schema: str | StructType, encoding: str = "UTF-8") -> DataFrame:
    """The records of a CSV export with one declared type per column; nothing is guessed from the data.

    Empty fields are null. A value that does not fit its column's type fails the
    job with an error that names the column.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    texts = StructType()
    for field in schema:
        texts = texts.add(field.name, StringType())
    raw = spark.read.options(**DIALECT).option("encoding", encoding).option("mode", "FAILFAST").option("enforceSchema", "false").schema(texts).csv(path)

    def typed(field: StructField) -> Column:
        text = F.nullif(F.col(quote(field.name)), F.lit(""))
        if isinstance(field.dataType, StringType):
            return text.alias(field.name)
        value = text.try_cast(field.dataType)
        misfit = F.raise_error(F.concat(F.lit(f"column {field.name} is declared {field.dataType.simpleString()} but holds: "), text))
        return F.when(text.isNotNull() & value.isNull(), misfit.cast(field.dataType)).otherwise(value).alias(field.name)

    return raw.select(*map(typed, schema))
