"""Preprocessing fitted on training rows: imputation, scaling, encodings and the feature matrix.

Each ``fit_*`` runs one aggregate over the training rows and returns plain
Python statistics (one number or level list per column); ``transform`` applies
them to any rows as column expressions, so scoring uses exactly the training
statistics. Fitted statistics save to and load from JSON.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.profile import quote


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact medians (mean of the two middle values for even counts) over non-null values."""
    from tessera.operators.quantiles import exact_quantiles

    if not columns:
        return {}
    q = exact_quantiles(df, columns, [0.5])
    return {c: q[(None, c)][0] for c in columns}


def fit_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-null value per column; a tie goes to the smallest value."""
    from tessera.operators.profile import level_counts, top_level

    if not columns:
        return {}
    rows = level_counts(df, columns).groupBy("column_name").agg(top_level().alias("top")).collect()
    found = {r.column_name: r.top for r in rows}
    return {c: found.get(c) for c in columns}


def impute(df: DataFrame, fills: dict[str, object]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(quote(c)), F.lit(v)) for c, v in fills.items() if v is not None})


def fit_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """(mean, population std) per column over non-null values."""
    if not columns:
        return {}
    row = df.agg(*[a for i, c in enumerate(columns) for a in (
        F.avg(F.col(quote(c)).cast("double")).alias(f"m{i}"),
        F.stddev_pop(F.col(quote(c)).cast("double")).alias(f"s{i}"))]).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(columns)}


def z_score(c: str | F.Column, mean: float | None, std: float | None) -> F.Column:
    x = (F.col(quote(c)) if isinstance(c, str) else c).cast("double")
    if mean is None:
        return F.lit(None).cast("double")
    if not std:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(mean)) / F.lit(std)


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """z-scores with the population std of the whole table; constant columns become 0; null stays null."""
    moments = fit_moments(df, columns)
    return df.withColumns({c: z_score(c, *moments[c]) for c in columns})


class UndeclaredLevel(ValueError):
    pass


def ordinal_encode(df: DataFrame, column: str, order: Sequence[str], out: str) -> DataFrame:
    """Declared order -> 0..k-1; null stays null; any other value fails the job naming it.

    A check query runs first so that a bad level fails before anything is
    written; the expression itself also raises, as a guard for later reuse.
    """
    c = F.col(quote(column))
    bad = df.where(c.isNotNull() & ~c.isin(list(order))).select(c).limit(1).collect()
    if bad:
        raise UndeclaredLevel(f"undeclared level {bad[0][0]!r} in column {column}")
    pos = F.array_position(F.array(*[F.lit(v) for v in order]), c)
    code = F.when(c.isNull(), F.lit(None)).when(pos == 0, F.raise_error(
        F.concat(F.lit(f"undeclared level in {column}: "), c))).otherwise(pos - 1)
    return df.withColumn(out, code.cast("int"))


def fit_levels(df: DataFrame, column: str) -> list[str]:
    """Distinct non-null values in ascending binary string order."""
    c = F.col(quote(column)).cast("string")
    return [r[0] for r in df.where(c.isNotNull()).select(c.alias("v")).distinct().orderBy("v").collect()]


def level_code(column: str, levels: Sequence[str]) -> F.Column:
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), F.col(quote(column)).cast("string"))
    return F.when(pos > 0, pos - 1).cast("int")


def onehot_array(column: str, levels: Sequence[str]) -> F.Column:
    c = F.col(quote(column)).cast("string")
    return F.array(*[F.coalesce((c == F.lit(v)).cast("int"), F.lit(0)) for v in levels])


@dataclass
class FeatureMatrixModel:
    """Fitted preprocessing: median fill + z-score for numbers, 'Missing' fill + one-hot for categories."""

    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float | None] = field(default_factory=dict)
    moments: dict[str, list] = field(default_factory=dict)
    levels: dict[str, list[str]] = field(default_factory=dict)
    fill_text: str = "Missing"

    @property
    def feature_names(self) -> list[str]:
        names = [f"num__{c}" for c in self.numeric]
        for c in self.categorical:
            names += [f"cat__{c}_{lv}" for lv in self.levels[c]]
        return names

    def entries(self) -> list[F.Column]:
        out = []
        for c in self.numeric:
            filled = F.coalesce(F.col(quote(c)).cast("double"), F.lit(self.medians[c]))
            mean, std = self.moments[c]
            out.append(z_score(filled, mean, std))
        for c in self.categorical:
            v = F.coalesce(F.col(quote(c)).cast("string"), F.lit(self.fill_text))
            out += [F.coalesce((v == F.lit(lv)).cast("double"), F.lit(0.0)) for lv in self.levels[c]]
        return out

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        names = self.feature_names
        return df.select(*[F.col(quote(k)) for k in keep], F.array(*self.entries()).alias("features"),
                         F.array(*[F.lit(n) for n in names]).alias("feature_names"))

    def transform_wide(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """One double column per entry, named as in ``feature_names``."""
        return df.select(*[F.col(quote(k)) for k in keep],
                         *[e.alias(n) for e, n in zip(self.entries(), self.feature_names)])

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> FeatureMatrixModel:
        return cls(**json.loads(text))

    def save(self, spark, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "model string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark, path: str) -> FeatureMatrixModel:
        return cls.from_json(spark.read.text(path).first()[0])


def fit_feature_matrix(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                       fill_text: str = "Missing") -> FeatureMatrixModel:
    """Fit on training rows: medians, then moments of the median-filled values, then sorted levels."""
    # a column with no value in the training rows is filled with 0 and so becomes a constant (z = 0)
    medians = {c: (0.0 if m is None else m) for c, m in fit_medians(train, numeric).items()}
    filled = train.select(*[F.coalesce(F.col(quote(c)).cast("double"), F.lit(medians[c])).alias(c) for c in numeric],
                          *[F.coalesce(F.col(quote(c)).cast("string"), F.lit(fill_text)).alias(c)
                            for c in categorical])
    moments = fit_moments(filled, numeric)
    levels = {c: fit_levels(filled, c) for c in categorical}
    return FeatureMatrixModel(list(numeric), list(categorical), medians, {c: list(v) for c, v in moments.items()},
                              levels, fill_text)
