"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import settle


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` for each end of ``links`` (``a``, ``b``): the smallest node that it is connected with.

    Each round every node takes the smallest label among its neighbours and then
    that label's own label, so labels travel twice as far each time. Every round
    is written to shared storage.
    """
    both = settle(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = settle(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("at")).agg(F.min("label").alias("near"))
        stepped = labels.join(near, F.col("node") == F.col("at")).select("node", F.col("label").alias("old"), F.least("label", "near").alias("new"))
        further = labels.select(F.col("node").alias("at"), F.col("label").alias("far"))
        moved = settle(stepped.join(further, F.col("new") == F.col("at")).select("node", "old", F.least("new", "far").alias("label")), "labels")
        labels = moved.select("node", "label")
        if not moved.where("label < old").limit(1).count():
            return labels
