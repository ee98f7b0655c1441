"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import datetime
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        v = datetime.datetime(v.year, v.month, v.day)
    return v


def rows_of(pdf: pd.DataFrame, columns):
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else f"{v:+.6e}")
                 for v in row)


def close(a, b, rel=1e-6, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and all(
            close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, duck_rel, key=None, rel=1e-6, abs_=1e-9):
    """Both sides hold the same multiset of rows (floats within tolerance), matched by ``key`` if given."""
    left = spark_df.toPandas()
    right = duck_rel.df() if hasattr(duck_rel, "df") else duck_rel
    columns = list(left.columns)
    assert list(right.columns) == columns, f"columns differ: {columns} vs {list(right.columns)}"
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    lrows, rrows = rows_of(left, columns), rows_of(right, columns)
    if key:
        idx = [columns.index(k) for k in key]
        rmap = {tuple(r[i] for i in idx): r for r in rrows}
        assert len(rmap) == len(rrows), "key not unique in expected rows"
        for r in lrows:
            k = tuple(r[i] for i in idx)
            assert k in rmap, f"unexpected key {k}"
            exp = rmap[k]
            for c, x, y in zip(columns, r, exp):
                assert close(x, y, rel, abs_), f"key {k} column {c}: {x} != {y}"
    else:
        lrows.sort(key=_sort_key)
        rrows.sort(key=_sort_key)
        for r, e in zip(lrows, rrows):
            for c, x, y in zip(columns, r, e):
                assert close(x, y, rel, abs_), f"column {c}: {x} != {y} in {r} vs {e}"
