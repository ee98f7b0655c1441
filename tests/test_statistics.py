import math

import numpy as np
import pandas as pd
import pytest
from tessera.plans import statistics as st


def test_pearson_pairwise_complete_matches_duckdb(spark, sf001, duck_sf001):
    got = {(r.col_a, r.col_b): r for r in st.pairwise_correlation(spark, sf001).collect()}
    for a, b in [("AMT_CREDIT", "AMT_GOODS_PRICE"), ("EXT_SOURCE_1", "EXT_SOURCE_3"), ("DAYS_BIRTH", "TARGET")]:
        a, b = sorted((a, b))
        n, r = duck_sf001.sql(f"SELECT count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL), corr({a}, {b}) "
                              f"FROM applications").fetchall()[0]
        assert got[(a, b)].n == n
        assert math.isclose(got[(a, b)].r, r, rel_tol=1e-9, abs_tol=1e-12)


def test_dependency_tests_cover_all_columns(spark, sf001):
    columns = set(spark.read.parquet(sf001 + "/applications.parquet").columns) - {"SK_ID_CURR", "TARGET"}
    for job in (st.anova_f_scores, st.chi2_code_sums, st.mutual_information):
        assert {r.feature for r in job(spark, sf001).collect()} == columns


def test_the_k_largest_f_values_are_selected(spark, sf001):
    got = sorted(st.select_k_best(spark, sf001, k=7).collect(), key=lambda r: r["rank"])
    assert [r.selected for r in got] == [i < 7 for i in range(len(got))]
    known = [r.f_stat for r in got if r.f_stat is not None]
    assert known == sorted(known, reverse=True) and all(r.f_stat is None for r in got[len(known):])


def test_pca_matches_numpy(spark, sf001):
    comps = st.principal_components(spark, sf001).collect()
    loans = st.accepted_loan_cleaning(spark, sf001).select(*st.LOAN_NUMERIC).toPandas().dropna().to_numpy(float)
    z = (loans - loans.mean(0)) / loans.std(0)
    vals = np.sort(np.linalg.eigvalsh(np.cov(z, rowvar=False)))[::-1]
    for c in comps:
        assert math.isclose(c.eigenvalue, vals[c.component - 1], rel_tol=1e-6, abs_tol=1e-9)
    assert math.isclose(comps[-1].cumulative_ratio, 1.0)


def test_high_vif_rounds_and_final_set(spark, sf001):
    out = st.high_vif_elimination(spark, sf001).collect()
    final = [r for r in out if r.round == 2]
    assert final and all(r.cut_off is None for r in final)
    dropped = {r.feature for r in out if r.dropped}
    assert not dropped & {"EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"}


def test_correlation_cuts_follow_the_correlations(spark, sf001):
    apps = spark.read.parquet(sf001 + "/applications.parquet").toPandas().select_dtypes("number")
    r = apps.corr()["TARGET"].drop(["TARGET", "SK_ID_CURR"]).dropna().round(2)
    got = st.target_correlation_cut(spark, sf001, cutoff=0.02).collect()
    assert {x.feature: x.r for x in got if x.feature != "TARGET"} == pytest.approx(r[r > 0.02].to_dict())
    assert [x.r for x in got] == sorted((x.r for x in got), reverse=True)
    for x in st.group_best_correlate(spark, sf001).collect():
        members = st.BUILDING_GROUPS[x.group]
        assert x.best == apps[members].corrwith(apps.TARGET).abs().idxmax() and x.r > 0.8
        assert math.isclose(x.r, apps[x.best].corr(apps[x.feature]), rel_tol=1e-9)
