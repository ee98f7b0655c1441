"""Column expressions with explicit null rules.

Spark SQL and the feature code these functions serve disagree on nulls in
three places: a negated test, an all-null sum and division by zero. Each
helper states its rule so that callers never rely on a default.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# "No date" marker used by the lender's day columns.
NO_DATE = 365243
# End dates before this many days (30 years back) are entry errors.
OLDEST_END_DATE = -30 * 365


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double; null when the divisor is 0 or null (never inf, never an error)."""
    return col(num).cast("double") / F.nullif(col(den).cast("double"), F.lit(0.0))


def share(pred: Column) -> Column:
    """Aggregate: fraction of rows where ``pred`` is true (null counts as false)."""
    return F.avg(F.when(pred, F.lit(1.0)).otherwise(F.lit(0.0)))


def count_true(pred: Column) -> Column:
    """Aggregate: number of rows where ``pred`` is true, as bigint."""
    return F.count(F.when(pred, F.lit(1)))


def sentinel_to_null(c: str | Column, sentinel: float = NO_DATE) -> Column:
    return F.when(col(c) == F.lit(sentinel), F.lit(None)).otherwise(col(c))


def repair_end_date(value: str | Column, other: str | Column, limit: int = OLDEST_END_DATE) -> Column:
    """A date below ``limit`` becomes the greater of the two dates; a null ``other`` leaves it as is."""
    v, o = col(value), col(other)
    return F.when(v < F.lit(limit), F.greatest(v, o)).otherwise(v)


def recode(c: str | Column, rules: Sequence[tuple[str, object, str]]) -> Column:
    """Ordered many-to-one rules; the first match wins, anything unmatched (and null) passes through.

    Each rule is ``(kind, match, target)`` with kind ``'eq'`` (equals a value),
    ``'in'`` (in a list) or ``'prefix'`` (starts with). Matching is exact.
    """
    c = col(c)
    expr = None
    for kind, match, target in rules:
        if kind == "eq":
            cond = c == F.lit(match)
        elif kind == "in":
            cond = c.isin(list(match))
        elif kind == "prefix":
            cond = c.startswith(str(match))
        else:
            raise ValueError(f"unknown rule kind {kind!r}")
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return c if expr is None else expr.otherwise(c)


def value_map(c: str | Column, mapping: dict, dtype: str = "int") -> Column:
    """Exact lookup in ``mapping``; unmatched values and null give null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col(c)).cast(dtype)


def band(c: str | Column, upper_edges: Sequence[float]) -> Column:
    """Ordered bands: 0 for values <= edges[0], i for values <= edges[i], len(edges) above; null stays null."""
    c = col(c)
    expr = None
    for i, edge in enumerate(upper_edges):
        cond = c <= F.lit(edge)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    expr = expr.when(c.isNotNull(), F.lit(len(upper_edges)))
    return expr.cast("int")


def plus_total(cols: Iterable[str | Column]) -> Column:
    """Plain addition: null as soon as one input is null."""
    cols = [col(c).cast("double") for c in cols]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def skip_total(cols: Iterable[str | Column]) -> Column:
    """Sum of the non-null inputs; 0 when all are null."""
    cols = [F.coalesce(col(c).cast("double"), F.lit(0.0)) for c in cols]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def filled_count(cols: Iterable[str | Column]) -> Column:
    cols = [F.when(col(c).isNotNull(), F.lit(1)).otherwise(F.lit(0)) for c in cols]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total.cast("int")


def row_mean(cols: Sequence[str | Column]) -> Column:
    """Mean of the non-null inputs; null when all are null."""
    return skip_total(cols) / F.nullif(filled_count(cols).cast("double"), F.lit(0.0))


def not_in_keep_null(c: str | Column, values: Sequence) -> Column:
    """Predicate for an exclusion that never drops nulls: keep rows whose value is null or not listed."""
    c = col(c)
    return c.isNull() | ~c.isin(list(values))


def clean_level_name(level: str) -> str:
    return str(level).replace(" ", "_")


def unit_hash(cols: Sequence[str | Column], seed: int, purpose: str = "") -> Column:
    """A seeded hash of the given columns mapped to [0, 1).

    Deterministic per row content, so the same seed selects the same rows on
    any partitioning, and exact copies are selected together. ``purpose``
    separates uses of one seed (a split and a sample drawn with the same seed
    must not select correlated rows).
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
