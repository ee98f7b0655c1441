"""Exact nearest neighbours by inner product, pruned with segment statistics.

Each vector is cut into segments. The means of two vectors' segments and the
lengths of what deviates from them bound their inner product from above, so a
coarse look rules out most candidates, a finer one more, and only the survivors
are compared in full. The neighbours are the same as without any bound.

Vectors travel in blocks of a bounded size, like ones together. Each block of
queries first meets the block of candidates that promises most. That gives a score
which its neighbours have to reach, and it is then compared with those blocks only
whose segments allow such a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import read_table, settle

NEIGHBOURS = 20
#: Vectors of a block, queries of a block, and queries that are looked at together.
CANDIDATES, QUERIES, TOGETHER = 16_384, 2_048, 128
#: Segments per vector, from coarse to fine.
LEVELS = (4, 16)
BLOCK = "block long, width long, ids binary, rows binary, vectors binary, amount long, low array<double>, high array<double>, apart array<double>"


def usable(vector: Column) -> Column:
    """Not null, and neither null nor infinite nor NaN anywhere."""
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def alike(vector: Column) -> Column:
    """Where the coarse segments of a vector are positive: an order that brings like vectors together."""
    edge = lambda i: F.floor(i * F.size(vector) / (2 * LEVELS[0])).cast("int")
    total = lambda i: F.aggregate(F.slice(vector, edge(i) + 1, edge(i + 1) - edge(i)), F.lit(0.0), lambda a, x: a + x)
    return F.array(*[total(F.lit(i)) > 0 for i in range(2 * LEVELS[0])])


def blocks(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``id, row, vector`` rows as blocks of whole numbers floor(scale * x), apart by length of vector.

    ``low``, ``high`` and ``apart`` bound the fine segments of a block's vectors:
    their means from below and above, and their deviations from above.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}

        def block(width: int) -> pa.RecordBatch:
            ids, rows, values = (np.concatenate(x) for x in zip(*held.pop(width)))
            means, apart = segments(values, LEVELS[-1])
            bounds = (means.min(axis=0), means.max(axis=0), apart.max(axis=0))
            return pa.record_batch([pa.array([int(rows[0])]), pa.array([width]), *(pa.array([x.tobytes()]) for x in (ids, rows, values)),
                                    pa.array([len(ids)]), *(pa.array([x.tolist()], pa.list_(pa.float64())) for x in bounds)],
                                   ["block", "width", "ids", "rows", "vectors", "amount", "low", "high", "apart"])

        for batch in batches:
            widths = batch["vector"].value_lengths().to_numpy()
            for low in range(0, len(batch), size):
                part, some = batch.slice(low, size), widths[low:low + size]
                for width in np.unique(some).tolist():
                    these = part.filter(pa.array(some == width))
                    values = np.floor(scale * these["vector"].flatten().to_numpy().astype(np.float64)).reshape(-1, width)
                    held.setdefault(width, []).append((these["id"].to_numpy(), these["row"].to_numpy(), values))
                    if sum(len(x[0]) for x in held[width]) >= size:
                        yield block(width)
        for width in list(held):
            yield block(width)

    ordered = vectors.select("id", "row", "vector", alike(F.col("vector")).alias("alike"))
    ordered = ordered.repartitionByRange("alike", "row").sortWithinPartitions("alike", "row")
    return ordered.select("id", "row", "vector").mapInArrow(pack, BLOCK)


def segments(vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Per segment the mean times the root of its length, and the length of the deviation from the mean."""
    edges = np.linspace(0, vectors.shape[1], min(count, vectors.shape[1]) + 1).astype(int)
    sizes = np.diff(edges)
    means = np.add.reduceat(vectors, edges[:-1], axis=1) / sizes
    apart = vectors - np.repeat(means, sizes, axis=1)
    return means * np.sqrt(sizes), np.sqrt(np.add.reduceat(apart * apart, edges[:-1], axis=1))


def bound(queries: tuple[np.ndarray, np.ndarray], others: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Highest possible inner products, a little above to allow for rounding."""
    top = queries[0] @ others[0].T
    top += queries[1] @ others[1].T
    top += 1e-6 + 1e-9 * max(-top.min(initial=0), top.max(initial=0))
    return top


def best(queries: np.ndarray, others: np.ndarray, statistics: list, same: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the places and scores of all vectors that score at least as high as its k-th best.

    ``statistics`` has the segments of the vectors by level. ``same`` gives the
    place of the query itself among the vectors, or -1.
    """
    levels = [(segments(queries, n), theirs) for n, theirs in zip(LEVELS, statistics)]
    coarse = bound(*levels[0])
    own = np.flatnonzero(same >= 0)
    coarse[own, same[own]] = -np.inf
    first = np.argpartition(-coarse, min(k, len(others)) - 1, axis=1)[:, :k]
    for q, query in enumerate(queries):
        some = first[q][np.isfinite(coarse[q, first[q]])]
        if not len(some):
            continue
        floor = (others[some] @ query).min() if len(some) == k else -np.inf
        left = np.flatnonzero((coarse[q] >= floor) & np.isfinite(coarse[q]))
        for mine, theirs in levels[1:]:
            left = left[bound((mine[0][q:q + 1], mine[1][q:q + 1]), (theirs[0][left], theirs[1][left]))[0] >= floor]
        scores = others[left] @ query
        if len(left) > k:
            keep = scores >= -np.partition(-scores, k - 1)[k - 1]
            left, scores = left[keep], scores[keep]
        yield q, left, scores


def reach() -> Column:
    """The highest inner product that a vector of block ``q`` can have with one of block ``c``, a little above to allow for rounding.

    Null if their vectors differ in length.
    """
    def segment(i: Column) -> Column:
        q, c = ([F.get(F.col(side)[x], i) for x in ("low", "high", "apart")] for side in ("q", "c"))
        return F.greatest(*[x * y for x in q[:2] for y in c[:2]]) + q[2] * c[2]
    top = F.aggregate(F.sequence(F.lit(0), F.size("q.low") - 1), F.lit(0.0), lambda a, i: a + segment(i))
    return top + 1e-6 + 1e-9 * F.abs(top)


def meetings(asked: DataFrame, held: DataFrame, condition: Column) -> DataFrame:
    """Pairs ``q, c`` of a block of queries and one of candidates.

    Blocks are paired here, not rows: each pair is thousands of queries against
    thousands of vectors. The hint spreads the pairs over tasks; by their width
    nearly all would go to one.
    """
    q, c = asked.select(F.struct("*").alias("q")), held.select(F.struct("*").alias("c"))
    return q.hint("shuffle_replicate_nl").join(c, (F.col("q.width") == F.col("c.width")) & condition)


def with_partner(asked: DataFrame, held: DataFrame) -> DataFrame:
    """``asked`` with the ``partner`` among ``held`` that promises the highest scores."""
    outline = lambda blocks: blocks.select("block", "width", "low", "high", "apart")
    best = meetings(outline(asked), outline(held), F.lit(True)).groupBy(F.col("q.block").alias("block")).agg(F.max_by("c.block", reach()).alias("partner"))
    return asked.join(best, "block")


def with_floor(asked: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """``asked`` with the score that every query of the block has already reached ``k`` times; minus infinity if one has not."""
    reached = found.groupBy("block", "query_row").agg(F.min("score").alias("score"), F.count("*").alias("times")).where(F.col("times") >= k)
    floors = reached.groupBy("block").agg(F.min("score").cast("double").alias("floor"), F.count("*").alias("settled"))
    floor = F.when(F.col("settled") == F.col("amount"), F.col("floor")).otherwise(F.lit(float("-inf")))
    return asked.join(floors, "block", "left").withColumn("floor", floor).drop("settled")


def remaining_meetings(asked: DataFrame, held: DataFrame) -> DataFrame:
    """The pairs of blocks that have not met and can add a neighbour."""
    return meetings(asked, held, (F.col("c.block") != F.col("q.partner")) & (reach() >= F.col("q.floor")))


def compared(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` best candidates of each pair of blocks for each of its queries."""
    names = ["block", "query_row", "query_id", "row", "vec_id", "score"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                q_ids, q_rows, ids, rows = (np.frombuffer(pair[c], np.int64) for c in ("q_ids", "q_rows", "ids", "rows"))
                asked, others = (np.frombuffer(pair[c], np.float64).reshape(-1, pair["width"]) for c in ("q_vectors", "vectors"))
                order = np.lexsort((rows, ids))
                ids, rows, others = ids[order], rows[order], others[order]
                by_row = np.argsort(rows)
                at = by_row[np.searchsorted(rows, q_rows, sorter=by_row).clip(max=len(rows) - 1)]
                same, statistics = np.where(rows[at] == q_rows, at, -1), [segments(others, n) for n in LEVELS]
                for low in range(0, len(asked), TOGETHER):
                    some, parts = slice(low, low + TOGETHER), []
                    for q, found, scores in best(asked[some], others, statistics, same[some], k):
                        found = found[top := np.lexsort((found, -scores))[:k]]
                        parts.append((np.full(len(found), pair["block"]), np.full(len(found), q_rows[low + q]), np.full(len(found), q_ids[low + q]), rows[found], ids[found], scores[top].astype(np.int64)))
                    if parts:
                        yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*parts)], names)

    sides = [F.col(f"q.{c}").alias(f"q_{c}") for c in ("ids", "rows", "vectors")] + [F.col(f"c.{c}") for c in ("ids", "rows", "vectors")]
    return pairs.select("q.block", "q.width", *sides).mapInArrow(compare, ", ".join(f"{n} long" for n in names))


def search(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS, scale: int = 64) -> DataFrame:
    """The ``k`` best ``vectors`` for each of ``queries`` by inner product of whole-number vectors.

    Both have ``id``, ``row`` and ``vector``; equal ``row`` means the same row,
    which is no neighbour of itself. Equal scores go to the smaller id. Vectors of
    different lengths do not meet.
    """
    held = settle(blocks(vectors, CANDIDATES, scale), "vector-blocks")
    asked = settle(with_partner(settle(blocks(queries, QUERIES, scale), "query-blocks"), held), "query-partners")
    first = settle(compared(meetings(asked, held, F.col("c.block") == F.col("q.partner")), k), "first-neighbours")
    asked = settle(with_floor(asked, first, k), "query-floors")
    found = first.union(compared(remaining_meetings(asked, held), k))
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of every twentieth vector among all others."""
    rows = read_table(spark, folder, "embeddings", "vec_id", "embedding").where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    rows = settle(rows.select(F.col("vec_id").alias("id"), F.monotonically_increasing_id().alias("row"), F.col("embedding").alias("vector")), "vectors")
    return search(rows.where(F.col("id") % 20 == 0), rows)
