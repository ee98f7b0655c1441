"""Materialised intermediate tables and saved models.

A job that feeds several others (the applicant feature table, the cleaned
loan book, the match table, a fitted model) is written once per session and state
of its input folder to the shared output folder, then read back. When files of the
folder are added, replaced or removed, or when what was written is no longer
there in full, the next call writes it again. Writing cuts the lineage,
so a lost executor recomputes from the written table rather than the raw
inputs, and ``overwrite`` makes a rerun after a stop replace, never duplicate,
what an earlier attempt wrote.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import output_dir

#: The state of the input folder that each table or model was written from, and the number of files written.
_WRITTEN: dict[tuple[str, str, str], tuple[str, int]] = {}


def folder_state(spark: SparkSession, base_dir: str) -> str:
    """A fingerprint of the names, sizes and times of the Parquet files in a folder, read through Spark without their content."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(base_dir)
             .select("path", "length", F.unix_micros("modificationTime").alias("changed")))
    row = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "changed").cast("decimal(38,0)"))).first()
    return f"{row[0]}:{row[1]}"


def folder_tag(base_dir: str) -> str:
    return hashlib.sha1(os.path.abspath(base_dir).encode()).hexdigest()[:12]


def table_location(spark: SparkSession, job: str, base_dir: str) -> str:
    return output_dir(spark, folder_tag(base_dir), job)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def files_in(spark: SparkSession, path: str) -> int:
    """Number of files in a folder and below it, 0 if it does not exist."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    storage = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return storage.getContentSummary(place).getFileCount() if storage.exists(place) else 0


def kept(spark: SparkSession, job: str, base_dir: str, write: Callable[[str], None]) -> str:
    """The folder that ``write`` has filled in this session, for this state of the inputs. It is called again if files are missing."""
    key = (spark.sparkContext.applicationId, job, os.path.abspath(base_dir))
    path = table_location(spark, job, base_dir)
    state = folder_state(spark, base_dir)
    if key not in _WRITTEN or _WRITTEN[key] != (state, files_in(spark, path)):
        write(path)
        spark.catalog.refreshByPath(path)
        _WRITTEN[key] = (state, files_in(spark, path))
    return path


def materialize(spark: SparkSession, job: str, base_dir: str, build: Callable[[], DataFrame],
                partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``build()`` once for this session and state of the folder, then return it read back."""
    return spark.read.parquet(kept(spark, job, base_dir, lambda path: write_table(build(), path, partition_by)))


def side_output(spark: SparkSession, job: str, base_dir: str, df: DataFrame,
                partition_by: Sequence[str] = ()) -> str:
    """Write a side output of a job (overwriting an earlier attempt) and return its path."""
    path = table_location(spark, job, base_dir)
    write_table(df, path, partition_by)
    return path
