"""A linear classifier over several classes, trained in rounds and stopped by its loss on validation rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.models import grouped_gram

#: Rounds at most, and rounds without a lower validation loss after which training stops.
ROUNDS, PATIENCE = 60, 4


def shares(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probabilities of the classes (columns) for each row of ``x``. The last weight is the intercept."""
    z = x @ weights[:, :-1].T + weights[:, -1]
    z = np.exp(z - z.max(axis=1, keepdims=True))
    return z / z.sum(axis=1, keepdims=True)


@dataclass
class Head:
    """Classes with their weights, and the validation loss after each round."""

    classes: list
    weights: np.ndarray
    losses: list[float] = field(default_factory=list)

    def predict(self, rows: DataFrame, features: str) -> DataFrame:
        """``rows`` with the most probable class as ``predicted`` and its ``probability``."""
        weights, classes = self.weights, F.array(*map(F.lit, self.classes))

        @F.pandas_udf("place int, probability double")
        def best(x: pd.Series) -> pd.DataFrame:
            p = shares(np.stack(x.to_numpy()), weights) if len(x) else np.zeros((0, 1))
            return pd.DataFrame({"place": p.argmax(axis=1).astype("int32"), "probability": p.max(axis=1)})

        return rows.withColumn("_best", best(features)).select(*rows.columns, F.get(classes, F.col("_best.place")).alias("predicted"), "_best.probability")


def train(rows: DataFrame, features: str, label: str, part: str, penalty: float = 1.0) -> Head:
    """Fit on the rows whose ``part`` is 'train', keeping the round with the least mean loss on those of 'validation'.

    Each round is one pass, which gives the gradient over the training rows and the
    loss over the validation rows. Classes without training rows are never predicted.
    Without validation rows the last round is kept.
    """
    fitted = rows.where(F.col(part) == "train")
    classes = sorted(r[0] for r in fitted.select(label).distinct().collect())
    gram = grouped_gram(fitted.withColumn("_one", F.lit(0.0)), features, "_one").get(0)
    if not classes or gram is None:
        return Head(classes, np.zeros((len(classes), 1)))
    size = len(gram["sx"]) + 1
    a = np.block([[gram["xtx"], gram["sx"][:, None]], [gram["sx"][None, :], np.array([[gram["n"]]])]])
    # Half of this bounds the curvature, so no round makes the training loss larger.
    step = np.linalg.inv(a / 2 + penalty * np.eye(size))
    data = rows.where(F.col(part).isin("train", "validation")).select(
        F.col(features).alias("x"), (F.array_position(F.array(*map(F.lit, classes)), F.col(label)) - 1).alias("class"), (F.col(part) == "train").alias("train")).persist()

    def pass_over(weights: np.ndarray) -> tuple[np.ndarray, float | None]:
        def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            slope, loss = np.zeros(weights.shape), np.zeros(2)
            for frame in frames:
                if len(frame):
                    x, y, use = np.stack(frame["x"].to_numpy()), frame["class"].to_numpy(), frame["train"].to_numpy(bool)
                    p, known = shares(x, weights), y >= 0
                    loss += [-np.log(np.maximum(p[~use & known, y[~use & known]], 1e-300)).sum(), (~use & known).sum()]
                    p[np.flatnonzero(known), y[known]] -= 1
                    slope += p[use].T @ np.column_stack([x[use], np.ones(use.sum())])
            values = np.concatenate([slope.ravel(), loss])
            yield pd.DataFrame({"entry": np.arange(len(values)), "v": values})

        sums = np.zeros(weights.size + 2)
        for r in data.mapInPandas(partial, "entry long, v double").groupBy("entry").agg(F.sum("v")).collect():
            sums[r[0]] = r[1]
        return sums[:-2].reshape(weights.shape), sums[-2] / sums[-1] if sums[-1] else None

    ridge = penalty * np.append(np.ones(size - 1), 0.0)
    now = best = np.zeros((len(classes), size))
    losses: list[float] = []
    slope, _ = pass_over(now)
    for _ in range(ROUNDS):
        now = now - (slope + ridge * now) @ step
        slope, loss = pass_over(now)
        if loss is None:
            best = now
            continue
        if loss < min(losses, default=np.inf):
            best = now
        losses.append(float(loss))
        if len(losses) - int(np.argmin(losses)) > PATIENCE:
            break
    data.unpersist()
    return Head(classes, best, losses)
