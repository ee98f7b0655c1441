"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before has kept, read back from the
Parquet table that it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.credentials import redacted
from tessera.llm.host_rules import keep_good
from tessera.llm.mixing import mixed_documents
from tessera.llm.packing import default_tokenizer, packed
from tessera.llm.shingle_join import one_of_each_group
from tessera.llm.tables import settle


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that fail the quality rules of their host."""
    return keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return one_of_each_group(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return redacted(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample and repeat documents until each source has its share."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay out the documents' tokens in training sequences."""
    return packed(docs, default_tokenizer())


STAGES = [
    ("quality_rules", drop_poor),
    ("near_duplicates", drop_near_copies),
    ("secrets", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
