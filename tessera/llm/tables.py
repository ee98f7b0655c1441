"""Reading the corpus tables and settling intermediate results in shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir

#: What separates words everywhere in this package: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"
#: A word is a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """The named columns of ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)


def shared_path(spark: SparkSession, name: str) -> str:
    """A new folder name for ``name`` under the cluster's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to shared storage and return it read back.

    For a costly result that is read more than once. A lost executor then
    costs a reread, not a recomputation. Spark also knows a written table's size
    when it plans a join: it broadcasts one below its threshold and shuffles a
    larger one.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_from(df: DataFrame, values: Column, name: str) -> DataFrame:
    """One row per element of ``values``, as column ``name``; rows without any are left out.

    Unlike a filter, this is never moved below the columns that it depends on,
    where it would compute them a second time for each mention.
    """
    return df.withColumn(name, F.explode_outer(values)).where(F.col(name).isNotNull())


def words_of(text: Column) -> Column:
    """The words of a text in order; no text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), lambda w: w != "")


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
