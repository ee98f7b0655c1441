import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import metrics
from tessera.operators import models as M
from tessera.operators import neighbours as NB
from tessera.plans import credit, modelling, selection


def test_grouped_gram_and_ols_match_numpy(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 3))
    y = 1.5 + x @ np.array([2.0, -1.0, 0.5]) + rng.normal(scale=0.3, size=200)
    g = rng.integers(0, 3, size=200)
    df = spark.createDataFrame([(x[i].tolist(), float(y[i]), int(g[i])) for i in range(200)],
                               "features array<double>, y double, g int")
    per = M.grouped_gram(df, "features", "y", group="g")
    tot = M.sum_stats(list(per.values()))
    assert np.allclose(tot["xtx"], x.T @ x) and np.allclose(tot["xty"], x.T @ y)
    rep = M.ols_report(tot, ["a", "b", "c"])
    design = np.hstack([np.ones((200, 1)), x])
    coef = np.linalg.lstsq(design, y, rcond=None)[0]
    assert np.allclose(rep["coef"], coef)
    beta, b = M.ridge_solve(tot, 10.0)
    xc, yc = x - x.mean(0), y - y.mean()
    assert np.allclose(beta, np.linalg.solve(xc.T @ xc + 10 * np.eye(3), xc.T @ yc))


@pytest.mark.parametrize("n", [40, 9, 6])
def test_least_squares_with_dependent_columns_matches_numpy(spark, n):
    rng = np.random.default_rng(n)
    z = rng.normal(size=(n, 7))
    z[:, 3], z[:, 5] = -z[:, 0], 2 * z[:, 1] + z[:, 2]
    z = (z - z.mean(0)) / z.std(0)
    y = z @ rng.normal(size=7) + rng.normal(size=n) + 1
    df = spark.createDataFrame([(z[i].tolist(), float(y[i])) for i in range(n)], "x array<double>, y double")
    rep = M.ols_report(M.grouped_gram(df, "x", "y")[0], list("abcdefg"))
    x = np.column_stack([np.ones(n), z])
    rank, coef = np.linalg.matrix_rank(x), np.linalg.pinv(x) @ y
    assert rank == 6 and np.allclose(rep["coef"], coef, atol=1e-6) and rep["cond"] is None
    if n == rank:
        assert rep["se"] == [None] * 8 and rep["aic"] is None and rep["adj_r2"] is None and rep["n_significant"] == 0
        return
    sse = ((y - x @ coef) ** 2).sum()
    r2 = 1 - sse / ((y - y.mean()) ** 2).sum()
    assert np.allclose(rep["se"], np.sqrt(sse / (n - rank) * np.diag(np.linalg.pinv(x.T @ x))), rtol=1e-5)
    assert np.allclose([rep["r2"], rep["adj_r2"], rep["f"]], [r2, 1 - (1 - r2) * (n - 1) / (n - rank), (r2 / (rank - 1)) / ((1 - r2) / (n - rank))], rtol=1e-5)
    assert math.isclose(rep["aic"], n * (math.log(2 * math.pi) + math.log(sse / n) + 1) + 2 * rank, rel_tol=1e-6)
    assert rep["n_significant"] == sum(p < 0.05 for p in rep["p"])


def test_match_reports_agree_with_numpy(spark, tmp_path):
    from tests.conftest import data_root

    folder = f"{data_root()}/sf0.1"
    rows, kept = selection._match_ols_rows(spark, folder)
    got = rows.select("features", "goal_diff").collect()
    x, y = np.column_stack([np.ones(len(got)), np.array([r[0] for r in got])]), np.array([r[1] for r in got])
    rep = {r.term: r for r in selection.goal_difference_ols(spark, folder).collect()}
    assert np.allclose([rep[t].coef for t in ["const", *kept]], np.linalg.pinv(x) @ y, atol=1e-6)
    steps = selection.match_rfe_report(spark, folder).collect()
    assert [r.n_features for r in steps] == list(range(len(kept), 0, -1))
    for r in (steps[0], steps[len(steps) // 2], steps[-1]):
        part = x[:, [0, *(1 + kept.index(f) for f in r.features)]]
        left = y - part @ np.linalg.pinv(part) @ y
        assert math.isclose(r.r2, 1 - left @ left / ((y - y.mean()) ** 2).sum(), abs_tol=1e-8)


def test_logistic_elimination_ranks_and_scores_every_size(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(400, 5))
    y = (2 * x[:, 1] - 2 * x[:, 3] + rng.logistic(size=400) > 0.5).astype(int)
    df = spark.createDataFrame([(i, int(y[i]), x[i].tolist()) for i in range(400)], "id long, y int, features array<double>")
    table, rank = selection.rfecv_classifier(df, list("abcde"), "y", "id")
    assert [size for size, *_ in table] == [5, 4, 3, 2, 1]
    best = max(table, key=lambda r: (r[1], -r[0]))[0]
    assert sorted(rank.values()) == [1] * best + list(range(2, 7 - best)) and rank["b"] == rank["d"] == 1
    scores = {size: mean for size, mean, _ in table}
    assert scores[2] > scores[1] + 0.05 and scores[2] > 0.75


def test_knn_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    train = [(i, float(i % 2), i, *map(float, rng.normal(size=2))) for i in range(300)]
    queries = [(i, *map(float, rng.normal(size=2) * 2)) for i in range(40)]
    t = spark.createDataFrame(train, "tid long, y double, tie long, a double, b double")
    q = spark.createDataFrame(queries, "qid long, a double, b double")
    got = {}
    for r in NB.knn_neighbours(q, t, ["a", "b"], 3, metric="manhattan").collect():
        got.setdefault(r.qid, set()).add(r.tid)
    pts = np.array([r[3:] for r in train])
    for qq in queries:
        d = np.abs(pts - np.array(qq[1:])).sum(1)
        best = sorted(range(len(train)), key=lambda j: (d[j], train[j][2]))[:3]
        assert got[qq[0]] == {train[j][0] for j in best}


def test_knn_finds_neighbours_of_far_queries(spark):
    rng = np.random.default_rng(6)
    pts = np.vstack([rng.normal(size=(300, 2)), [[90.0, 0.0], [400.0, 5.0], [-3000.0, 2.0]]])
    far = np.array([[100.0, 0.0], [700.0, -700.0], [-2000.0, 0.0], [0.0, 0.0]])
    t = spark.createDataFrame([(i, float(i % 2), i, *map(float, x)) for i, x in enumerate(pts)],
                              "tid long, y double, tie long, a double, b double")
    q = spark.createDataFrame([(i, *map(float, x)) for i, x in enumerate(far)], "qid long, a double, b double")
    got = {}
    for r in NB.knn_neighbours(q, t, ["a", "b"], 3).collect():
        got.setdefault(r.qid, set()).add(r.tid)
    assert got == {i: set(np.argsort(np.hypot(*(pts - x).T))[:3].tolist()) for i, x in enumerate(far)}
    few = NB.knn_neighbours(q, t.where("tid >= 301"), ["a", "b"], 3)
    assert {(r.qid, r["count"]) for r in few.groupBy("qid").count().collect()} == {(i, 2) for i in range(4)}


def test_nearest_impute_reaches_donors_of_far_rows(spark):
    rows = [(i, float(i), float(i % 7)) for i in range(2000)]
    rows += [(2000, 1e6, None), (2001, 4e5, None), (2002, 3.9e5, 50.0), (2003, 1000.2, None)]
    df = spark.createDataFrame(rows, "id long, size double, v double")
    got = {r.id: r.v for r in NB.impute_nearest(df, "id", ["size", "v"], block="size").where("id >= 2000").collect()}
    far = (50.0 + 1999 % 7 + 1998 % 7) / 3
    assert np.allclose([got[i] for i in range(2000, 2004)], [far, far, 50.0, (999 % 7 + 1000 % 7 + 1001 % 7) / 3])
    few = NB.impute_nearest(df.where("id >= 2000"), "id", ["size", "v"], block="size")
    assert {r.v for r in few.collect()} == {50.0}


def test_knn_compares_with_few_of_many_equal_rows(spark, monkeypatch):
    dealt, deal = [], NB.in_cells
    monkeypatch.setattr(NB, "in_cells", lambda train, cols: dealt.append(train.count()) or deal(train, cols))
    t = spark.range(6000).selectExpr("id AS tid", "double(id % 2) AS y", "-id AS tie", "double(id % 3) AS a", "0.5 AS b")
    got = NB.knn_neighbours(spark.range(2).selectExpr("id AS qid", "double(id) AS a", "1 AS b"), t, ["a", "b"], 4).collect()
    assert dealt == [12] and {(r.qid, r.tid) for r in got} == {(q, 5997 + q - 3 * i) for q in range(2) for i in range(4)}


def test_dense_rows_fall_into_small_cells(spark):
    """One far row must not widen the cells of all others, and rows of a cell have the same columns."""
    rows = spark.range(8000).selectExpr("IF(id = 0, 1e9, id % 97) AS a", "IF(id % 4 = 0, NULL, double(id % 89)) AS b")
    cells = NB.in_cells(rows, ["a", "b"]).groupBy("cell").agg(F.count("*"), F.count("b")).collect()
    assert sum(c[1] for c in cells) == 8000 and all(c[2] in (0, c[1]) for c in cells)
    assert max(c[1] for c in cells) <= 1.2 * NB.CELL_ROWS


def test_linear_classifiers_score_each_test_row_once(spark, sf001):
    out = modelling.linear_classifiers(spark, sf001)
    parts = modelling.applicant_model_rows(spark, sf001)
    n_test = parts.where(F.col("part") == "test").count()
    for m in ("logistic", "linear_svm"):
        rows = out.where(F.col("model") == m)
        assert rows.count() == n_test == rows.select("SK_ID_CURR").distinct().count()
    lo, hi = out.where("model = 'logistic'").agg(F.min("score"), F.max("score")).first()
    assert 0 <= lo <= hi <= 1


def test_ridge_importance_is_the_closed_form_solution(spark, sf001):
    out = selection.ridge_importance(spark, sf001).collect()
    alpha = out[0].alpha
    assert alpha in selection.RIDGE_ALPHAS
    fm, names = selection._labelled_matrix(spark, sf001)
    rows = fm.collect()
    x = np.array([r.features for r in rows])
    y = np.array([1.0 if r.TARGET == 1 else -1.0 for r in rows])
    xc, yc = x - x.mean(0), y - y.mean()
    beta = np.linalg.lstsq(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc, rcond=None)[0]
    got = {r.feature: r.coef for r in out}
    for i, n in enumerate(names):
        assert math.isclose(got[n], beta[i], rel_tol=1e-6, abs_tol=1e-12)


def test_csv_export_round_trips(spark, sf001):
    table = credit.applicant_feature_table(spark, sf001)
    back = credit.feature_table_csv_export(spark, sf001, single_file=True)
    a = sorted(map(tuple, table.collect()), key=lambda r: r[0])
    b = sorted(map(tuple, back.collect()), key=lambda r: r[0])
    assert a == b


def test_boosted_importance_sums_to_one(spark, sf001):
    rows = selection.boosted_tree_importance(spark, sf001).collect()
    assert math.isclose(sum(r.importance for r in rows), 1.0, abs_tol=1e-9)
    assert all(r.importance >= 0 for r in rows)


def test_early_stop_rounds_follow_the_rule(spark, sf001):
    rows = selection.boosted_early_stop(spark, sf001).collect()
    best = rows[0].best_round
    assert min(rows, key=lambda r: r.holdout_loss).round == best
    assert max(r.round for r in rows) <= best + 5


def test_nearest_impute_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(150):
        v = [float(x) for x in rng.normal(size=3)]
        v[0] = float(rng.normal() * 10)
        for j in (1, 2):
            if rng.random() < 0.3:
                v[j] = None
        rows.append((i, *v))
    df = spark.createDataFrame(rows, "k long, a double, b double, c double")
    got = {r.k: r for r in NB.impute_nearest(df, "k", ["a", "b", "c"], block="a").collect()}

    def dist(u, v):
        both = [(x, y) for x, y in zip(u, v) if x is not None and y is not None]
        if not both:
            return math.inf
        return math.sqrt(3 / len(both) * sum((x - y) ** 2 for x, y in both))

    exact = total = 0
    for r in rows:
        for j, name in ((2, "b"), (3, "c")):
            if r[j] is not None:
                assert got[r[0]][name] == r[j]
                continue
            donors = sorted((dist(r[1:], d[1:]), d[0], d[j]) for d in rows if d[j] is not None)[:3]
            want = sum(x[2] for x in donors) / len(donors)
            total += 1
            exact += math.isclose(got[r[0]][name], want, rel_tol=1e-9)
    assert exact >= 0.95 * total


def test_small_tables_are_fitted_in_few_partitions(spark):
    rows = spark.range(500).repartition(40).selectExpr("id", "array(double(id)) AS features")
    kept = M.persist_for_fits(rows, 100)
    assert kept.rdd.getNumPartitions() == 1 and kept.agg({"id": "sum"}).first()[0] == 499 * 250
    kept.unpersist()
    spread = M.persist_for_fits(rows.coalesce(1), 4000)  # one small file, but much work
    assert spread.rdd.getNumPartitions() == 4 and spread.count() == 500
    spread.unpersist()


def test_forests_remember_the_nodes_of_rows(spark):
    for make in (M.CLASSIFIERS["forest"], M.REGRESSORS["forest_regressor"]):
        assert make(1).getCacheNodeIds()


def test_few_fits_at_once_on_many_partitions(spark):
    assert M.fits_at_once(spark.range(8).coalesce(1)) == 8
    assert M.fits_at_once(spark.range(0, 8, 1, spark.sparkContext.defaultParallelism)) == 2


def test_r_squared_equals_the_full_report(spark):
    preds = spark.createDataFrame([(1.0, 1.5), (2.0, 1.5), (4.0, 3.0), (7.0, 8.0)], "actual double, prediction double")
    report = {r["metric"]: r["value"] for r in metrics.regression_metrics(preds).collect()}
    assert metrics.r_squared(preds) == pytest.approx(report["r2"])
    assert metrics.r_squared(preds.where("actual = 1")) is None
