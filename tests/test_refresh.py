import math
import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import refresh
from tessera.plans.credit import HISTORY_TABLES
from tessera.sources.tables import Tables


def rows(df):
    return {r.SK_ID_CURR: tuple(r) for r in df.collect()}


def alike(a, b):
    close = lambda x, y: x == y or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9))
    return a.keys() == b.keys() and all(close(x, y) for k in a for x, y in zip(a[k], b[k]))


@pytest.mark.parametrize("every", [20, 1])
def test_refreshed_table_equals_a_rebuilt_one(spark, sf001, tmp_path, monkeypatch, every):
    monkeypatch.setattr(refresh, "FULL_EVERY", every)
    stored, path = Tables(spark, sf001), f"{tmp_path}/features"
    tables = {name: stored[name] for name in HISTORY_TABLES}
    new = F.col("SK_ID_PREV") % 9 == 0
    before = tables | {"pos_cash_balance": tables["pos_cash_balance"].where(~new)}
    arrived = {"pos_cash_balance": tables["pos_cash_balance"].where(new)}
    refresh.rebuild(spark, path, before)
    old = rows(refresh.stored_table(spark, path))
    touched = rows(refresh.refresh(spark, path, tables, arrived))
    after = rows(refresh.stored_table(spark, path))
    assert alike(after, rows(refresh.feature_rows(tables))) and 0 < len(touched) < len(after) == refresh.stored_table(spark, path).count()
    assert all(after[k] == old[k] for k in after.keys() - touched.keys()) and any(after[k] != old[k] for k in touched)

    # A stopped update leaves files without the mark of a finished one.
    number = max(n for n, _ in refresh.versions(spark, path)) + 1
    half = f"{path}/{number:08d}-part"
    refresh.stored_table(spark, path).limit(3).withColumn("TARGET", F.lit(7)).write.parquet(half)
    os.remove(f"{half}/_SUCCESS")
    assert rows(refresh.stored_table(spark, path)) == after
    refresh.refresh(spark, path, tables, arrived)
    assert alike(rows(refresh.stored_table(spark, path)), after)
