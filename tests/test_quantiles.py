import numpy as np
import pytest

from tessera.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]
RNG = np.random.default_rng(11)


def interpolated(values):
    """Quantiles of the sorted values, NaN last."""
    ordered, out = np.sort(values), []
    for p in PROBS:
        at = p * (len(ordered) - 1)
        low, high = ordered[int(np.floor(at))], ordered[int(np.ceil(at))]
        out.append(low if low == high else low + (high - low) * (at - np.floor(at)))
    return out


COLUMNS = {
    "one infinity": np.append(RNG.normal(size=60_000), np.inf),
    "both infinities": np.concatenate([RNG.normal(size=60_000), [np.inf] * 20_000, [-np.inf] * 20_000]),
    "many magnitudes": 10.0 ** RNG.uniform(-300, 300, 120_000) * RNG.choice([-1, 1], 120_000),
    "some NaN": np.concatenate([RNG.normal(size=70_000), [np.nan] * 400]),
    "few values": RNG.integers(0, 3, 80_000).astype(float),
    "one value": np.full(60_000, 7.0),
    "a heavy value beside a spread": np.concatenate([np.zeros(40_001), RNG.uniform(0, 1, 40_000)]),
    "two rows": np.array([1.0, 2.0]),
}


@pytest.mark.parametrize("name", COLUMNS)
@pytest.mark.parametrize("small", [20_000, 40])
def test_quantiles_equal_those_of_the_sorted_column(spark, name, small):
    df = spark.createDataFrame([(float(x),) for x in COLUMNS[name]], "x double")  # from pandas, NaN would become null
    got = exact_quantiles(df, ["x"], PROBS, small=small, accuracy=10_000 if small > 40 else 300)[None, "x"]
    np.testing.assert_array_equal(got, interpolated(COLUMNS[name]))


def test_groups_and_empty_columns(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0), (None, 7.0), ("c", None)], "g string, x double")
    assert exact_quantiles(df, ["x"], [0.5], group="g") == {("a", "x"): [2.0], ("b", "x"): [5.0], (None, "x"): [7.0]}
    assert exact_quantiles(df.where("x is null"), ["x"], [0.5]) == {(None, "x"): [None]}
