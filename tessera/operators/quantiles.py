"""Exact quantiles without gathering a column in one task.

A quantile sketch gives bounds within which each wanted order statistic must
lie, as close together as the sketch is accurate. The values between the bounds
are then counted exactly. If they are still too many to fetch, the sketch is
taken again of those values only, so each pass leaves a small fraction of the
rows, however the values are spread. Quantiles interpolate linearly between
order statistics at q (n - 1). NaN counts as larger than any number.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.profile import long_values

#: A sketch's ranks are wrong by one in so many rows at most.
ACCURACY = 10_000
#: Bounds with at most so many distinct values between them are fetched.
SMALL = 20_000

Key = tuple[str | None, str]


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], group: str | None = None,
                    accuracy: int = ACCURACY, small: int = SMALL) -> dict[Key, list[float | None]]:
    """{(group value, column): [quantile per prob]} over non-null values (None when a column has none)."""
    long = long_values(df, list(columns), cast="double", extra=[group] if group else [])
    long = long.select(F.col(group).cast("string").alias("_g") if group else F.lit(None).cast("string").alias("_g"),
                       "column_name", "value").where(F.col("value").isNotNull())
    numbers = long.where(~F.isnan("value"))
    counted = {(r["_g"], r["column_name"]): r for r in long.groupBy("_g", "column_name").agg(
        F.count("*").alias("n"), F.count_if(~F.isnan("value")).alias("numbers"),
        F.min("value").alias("low"), F.percentile_approx(F.when(~F.isnan("value"), F.col("value")), _around(probs, accuracy), accuracy).alias("bounds"),
        F.max(F.when(~F.isnan("value"), F.col("value"))).alias("high")).collect()}
    statistics: dict[tuple[Key, int], float] = {}
    ranges: dict[tuple[Key, int], tuple[float, float, float]] = {}
    for key, r in counted.items():
        for i, p in enumerate(probs):
            for rank in {math.floor(p * (r["n"] - 1)), math.ceil(p * (r["n"] - 1))}:
                if rank >= r["numbers"]:
                    statistics[key, rank] = math.nan
                else:
                    inside = 4 * r["n"] / accuracy if r["n"] == r["numbers"] else r["n"]
                    low, high = r["bounds"][2 * i:2 * i + 2] if r["n"] == r["numbers"] else (r["low"], r["high"])
                    ranges[key, rank] = (low, high, inside)
    while ranges:
        few = {t: bounds for t, bounds in ranges.items() if bounds[2] <= small}
        many = {t: bounds for t, bounds in ranges.items() if bounds[2] > small}
        ranges, known = _narrowed(numbers, many, accuracy)
        statistics.update(known)
        for target, found in _fetched(numbers, few).items():
            if found is None:  # the sketch was further off than it promises
                row = counted[target[0]]
                ranges[target] = (row["low"], row["high"], math.inf)
            else:
                statistics[target] = found
    out: dict[Key, list[float | None]] = {(None, c): [None] * len(probs) for c in columns} if group is None else {}
    for key, r in counted.items():
        out[key] = [_between(statistics, key, p * (r["n"] - 1)) for p in probs]
    return out


def _around(probs: Sequence[float], accuracy: int) -> list[float]:
    return [min(max(p + side * 2 / accuracy, 0.0), 1.0) for p in probs for side in (-1, 1)]


def _between(statistics: dict[tuple[Key, int], float], key: Key, place: float) -> float:
    low, high = statistics[key, math.floor(place)], statistics[key, math.ceil(place)]
    return low if low == high else low + (high - low) * (place - math.floor(place))


def _in_ranges(numbers: DataFrame, ranges: dict) -> DataFrame:
    """Each value with every range (``target``) of its column: one row per wanted order statistic, group and column."""
    rows = [(i, key[0], key[1], rank, low, high) for i, ((key, rank), (low, high, _)) in enumerate(ranges.items())]
    table = numbers.sparkSession.createDataFrame(rows, "target int, of string, name string, rank long, low double, high double")
    return numbers.join(table, F.col("_g").eqNullSafe(F.col("of")) & (F.col("column_name") == F.col("name")))


def _fetched(numbers: DataFrame, ranges: dict) -> dict:
    """The order statistic of each range, from its counted values and the count of all below."""
    if not ranges:
        return {}
    value = F.when(F.col("value") >= F.col("low"), F.col("value"))
    rows = _in_ranges(numbers, ranges).where(F.col("value") <= F.col("high")).groupBy("target", value.alias("value")).count().collect()
    counts: dict[int, list] = {}
    for r in rows:
        counts.setdefault(r["target"], []).append((-math.inf if r["value"] is None else r["value"], r["value"] is not None, r["count"]))
    found = {}
    for i, target in enumerate(ranges):
        left, found[target] = target[1], None
        for value, inside, count in sorted(counts.get(i, [])):
            if left < count:
                found[target] = value if inside else None
                break
            left -= count
    return found


def _narrowed(numbers: DataFrame, ranges: dict, accuracy: int) -> tuple[dict, dict]:
    """Closer bounds for each range, and the order statistics that turn out to equal a bound.

    The sketch is only taken of values strictly between the bounds, so values that fill much of a column cannot blur it.
    """
    closer: dict = {}
    known: dict = {}
    if not ranges:
        return closer, known
    inside = (F.col("value") > F.col("low")) & (F.col("value") < F.col("high"))
    joined, places = _in_ranges(numbers, ranges), {}
    counts = {r["target"]: r for r in joined.groupBy("target").agg(
        F.count_if(F.col("value") < F.col("low")).alias("below"), F.count_if(F.col("value") == F.col("low")).alias("at_low"),
        F.count_if(inside).alias("inside")).collect()}
    for i, target in enumerate(ranges):
        place = target[1] - counts[i]["below"] - counts[i]["at_low"]
        if place < 0 or place >= counts[i]["inside"]:
            known[target] = ranges[target][0] if place < 0 else ranges[target][1]
        else:
            places[i] = place / max(counts[i]["inside"] - 1, 1)
    if places:
        wanted = sorted(set(places.values()))
        bounds = {r["target"]: r["bounds"] for r in joined.where(inside & F.col("target").isin(list(places))).groupBy("target").agg(
            F.percentile_approx("value", _around(wanted, accuracy), accuracy).alias("bounds")).collect()}
        for i, target in enumerate(ranges):
            if i in places:
                at = 2 * wanted.index(places[i])
                closer[target] = (*bounds[i][at:at + 2], 4 * counts[i]["inside"] / accuracy)
    return closer, known
