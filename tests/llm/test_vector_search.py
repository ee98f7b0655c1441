import numpy as np
from pyspark.sql import functions as F

from tessera.llm import vector_search


def brute_force(rows, k=20):
    """Rows of (query, rank, neighbour, score) by comparing everything with everything."""
    usable = [(i, np.floor(64 * np.array(v, float))) for i, v in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for a, (i, v) in enumerate(usable):
        if i % 20 == 0:
            near = sorted((-int(v @ w), j) for b, (j, w) in enumerate(usable) if b != a and len(w) == len(v))
            out += [(i, n + 1, j, -s) for n, (s, j) in enumerate(near[:k])]
    return sorted(out)


def test_neighbours_equal_brute_force(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 10)).round(2).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000 + i, [0.5] * 10) for i in range(60)]  # many equal scores
    rows += [(2000, None), (2001, []), (2020, [float("nan")] * 10), (2040, [float("inf")] + [0.0] * 9), (2060, [None] + [0.0] * 9), (None, [1.0] * 10)]
    rows += [(2080, [1.0, 2.0]), (2081, [1.0, -2.0]), (40, [0.1] * 10), (2100, [0.0] * 10)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = vector_search.nearest_vectors(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == brute_force([(i, np.float32(v).tolist() if v and None not in v else v) for i, v in rows])


def test_bounds_are_never_below_the_inner_product():
    rng = np.random.default_rng(5)
    a, b = rng.normal(size=(40, 23)), rng.normal(size=(70, 23))
    coarse, fine = (vector_search.bound(vector_search.segments(a, n), vector_search.segments(b, n)) for n in (4, 16))
    assert (fine >= a @ b.T).all() and (coarse >= a @ b.T).all() and fine.mean() < coarse.mean()


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_search.nearest_vectors(spark, str(tmp_path)).count() == 0


def test_most_blocks_of_clustered_vectors_never_meet(spark):
    rng = np.random.default_rng(4)
    centres = rng.choice((-1.0, 1.0), (8, 32)).repeat(4, axis=1)[:, :32]
    rows = [(i, i, (centres[i % 8] + rng.normal(0, 0.05, 32)).tolist()) for i in range(1600)]
    vectors = spark.createDataFrame(rows, "id long, row long, vector array<double>")
    held = vector_search.settle(vector_search.blocks(vectors, 50, 64), "held")
    asked = vector_search.settle(vector_search.with_partner(vector_search.blocks(vectors.where("id % 5 = 0"), 10, 64), held), "asked")
    first = vector_search.compared(vector_search.meetings(asked, held, F.col("c.block") == F.col("q.partner")), 5)
    left = vector_search.remaining_meetings(vector_search.with_floor(asked, first, 5), held).count()
    assert left < asked.count() * held.count() / 3
    found = vector_search.search(vectors.where("id % 5 = 0"), vectors, k=5).collect()
    whole = np.floor(64 * np.array([v for _, _, v in rows]))
    for q in range(0, 1600, 5):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(1600), -scores)).tolist() if i != q][:5]
        assert sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q) == [(n + 1, i, scores[i]) for n, i in enumerate(order)]
