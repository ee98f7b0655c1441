"""Reproducible sampling, splits and folds decided by seeded key hashes.

A row's fate depends only on its key and the seed, never on partitioning or
row order. Exact per-class counts (a split of exactly ceil(0.2 m) rows, folds
whose sizes differ by at most one) need each row's rank within its class.
A window over a whole class would put the largest class in one task, so ranks
are built in two levels: rows are bucketed by their (uniform) hash, bucket
counts give each bucket's offset (a table of classes x buckets), and only
rows of the same bucket are sorted together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import unit_hash

ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 16


def key_hash_sample(df: DataFrame, n: int, seed: int, key: Sequence[str] | None = None) -> DataFrame:
    """Each row kept with probability min(1, n/N) by a seeded hash of its key (all columns if none)."""
    total = df.count()
    if total == 0 or n >= total:
        return df
    cols = list(key) if key else df.columns
    return df.where(unit_hash(cols, seed, "sample") < F.lit(n / total))


def _bucket_count(rows: int) -> int:
    return max(MIN_BUCKETS, int(math.ceil(rows / ROWS_PER_BUCKET)))


def hash_ranks(df: DataFrame, groups: Sequence[str], key: Sequence[str], seed: int,
               rank_col: str = "_rank", size_col: str = "_size", purpose: str = "rank") -> DataFrame:
    """Adds the 1-based rank of each row within its group in (hash, key) order, and the group size."""
    rows = df.count()
    buckets = _bucket_count(rows)
    u = unit_hash(list(key), seed, purpose)
    staged = df.withColumn("_u", u).withColumn("_b", F.least(F.floor(F.col("_u") * buckets), F.lit(buckets - 1))
                                              .cast("int"))
    counts = staged.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    w = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_bn").over(w), F.lit(0))) \
        .withColumn(size_col, F.sum("_bn").over(Window.partitionBy(*groups)))
    # classes x buckets rows: a bound set by the row count and the group count, not by group sizes
    joined = staged.join(F.broadcast(offsets.drop("_bn")), on=[*groups, "_b"], how="inner")
    within = Window.partitionBy(*groups, "_b").orderBy("_u", *key)
    return joined.withColumn(rank_col, F.col("_off") + F.row_number().over(within)).drop("_u", "_b", "_off")


def key_ranks(df: DataFrame, groups: Sequence[str], key: str, rank_col: str = "_rank",
              size_col: str = "_size") -> DataFrame:
    """As ``hash_ranks`` in ascending key order (buckets are equal-width key ranges per group)."""
    rows = df.count()
    buckets = _bucket_count(rows)
    limits = df.groupBy(*groups).agg(F.min(key).alias("_lo"), F.max(key).alias("_hi"))
    span = F.col("_hi").cast("double") - F.col("_lo").cast("double")
    staged = df.join(limits, on=list(groups)).withColumn(
        "_b", F.when(span > 0, F.least(F.floor((F.col(key) - F.col("_lo")) / span * buckets), F.lit(buckets - 1)))
        .otherwise(F.lit(0)).cast("int")).drop("_lo", "_hi")
    counts = staged.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    w = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_bn").over(w), F.lit(0))) \
        .withColumn(size_col, F.sum("_bn").over(Window.partitionBy(*groups)))
    joined = staged.join(F.broadcast(offsets.drop("_bn")), on=[*groups, "_b"], how="inner")
    within = Window.partitionBy(*groups, "_b").orderBy(key)
    return joined.withColumn(rank_col, F.col("_off") + F.row_number().over(within)).drop("_b", "_off")


def stratified_split(df: DataFrame, label: str, key: Sequence[str], seed: int = 42, test_share: float = 0.2,
                     validation_share: float = 0.2, stratify: bool = True) -> DataFrame:
    """Adds ``part``: exactly ceil(test m) 'test' rows per class, ceil(validation (m - test)) 'validation'."""
    rows = df.where(F.col(label).isNotNull())
    groups = [label] if stratify else []
    if not groups:
        rows = rows.withColumn("_all", F.lit(1))
        groups = ["_all"]
    ranked = hash_ranks(rows, groups, key, seed, purpose="split")
    m = F.col("_size")
    n_test = F.ceil(m * F.lit(test_share))
    n_val = F.ceil((m - n_test) * F.lit(validation_share))
    part = F.when(F.col("_rank") <= n_test, F.lit("test")) \
        .when(F.col("_rank") <= n_test + n_val, F.lit("validation")).otherwise(F.lit("train"))
    return ranked.withColumn("part", part).drop("_rank", "_size", "_all")


def fold_assignment(df: DataFrame, label: str, key: str, k: int = 5, repeats: int = 10, stratified: bool = True,
                    shuffle: bool = True, seed: int = 42) -> DataFrame:
    """One row per (row, repeat): fold 0..k-1 with per-class fold sizes differing by at most one."""
    rows = df.where(F.col(label).isNotNull()).select(key, label)
    rows = rows.withColumn("repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
    groups = ["repeat", label] if stratified else ["repeat"]
    if shuffle:
        rows = rows.withColumn("_seed", F.col("repeat") * F.lit(7919) + F.lit(seed))
        ranked = hash_ranks(rows, groups, [key, "_seed"], seed, purpose="fold")
        fold = F.pmod(F.col("_rank") - 1, F.lit(k))
    else:
        ranked = key_ranks(rows, groups, key)
        fold = F.floor((F.col("_rank") - 1) * F.lit(k) / F.col("_size"))
    return ranked.select(key, F.col("repeat").cast("int"), fold.cast("int").alias("fold"))


def class_balance_weights(df: DataFrame, label: str) -> DataFrame:
    """Adds balanced_weight = n / (k n_c) and sampler_weight = 1 / n_c for labelled rows.

    The few classes' weights enter as constants, so no row is moved.
    """
    rows = df.where(F.col(label).isNotNull())
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    n, k = sum(counts.values()), len(counts)
    size = F.element_at(F.create_map(*[F.lit(x) for c in counts.items() for x in c]), F.col(label)) if counts else F.lit(None).cast("bigint")
    return rows.withColumns({"balanced_weight": F.lit(float(n)) / (F.lit(float(k)) * size), "sampler_weight": F.lit(1.0) / size})


def class_balanced_resample(df: DataFrame, label: str, key: str, seed: int = 42) -> DataFrame:
    """Labelled rows with ``draws``: how often each is drawn, with replacement, when every class is equally likely.

    There are as many draws as rows. Draw i hashes to a class and to a place among
    the class's rows, which are in hash order, so only keys and seed decide.
    """
    rows = hash_ranks(df.where(F.col(label).isNotNull()).select(key, label), [label], [key], seed, "place", "size", purpose="resample")
    sizes = sorted((r[label], r["count"]) for r in rows.groupBy(label).count().collect())
    if not sizes:
        return rows.select(key, label, F.lit(0).cast("bigint").alias("draws"))
    total = sum(n for _, n in sizes)
    classes = F.array(*[F.struct(F.lit(c).alias("of"), F.lit(n).alias("n")) for c, n in sizes])
    u = [unit_hash(["id"], seed, purpose) for purpose in ("resample class", "resample row")]
    drawn = df.sparkSession.range(total).select(F.get(classes, F.floor(u[0] * len(sizes)).cast("int")).alias("c"), u[1].alias("u"))
    drawn = drawn.groupBy(F.col("c.of").alias("of"), (F.floor(F.col("u") * F.col("c.n")) + 1).alias("at")).agg(F.count("*").alias("draws"))
    return rows.join(drawn, (F.col(label) == F.col("of")) & (F.col("place") == F.col("at")), "left").select(
        key, label, F.coalesce("draws", F.lit(0)).cast("bigint").alias("draws"))
