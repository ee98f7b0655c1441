"""Sorting out rows that a join cannot concern, before the join moves them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the table that is sent to all tasks: 2 MB, whatever the data.
BITS = 1 << 24


def maybe_among(hashes: DataFrame) -> Callable[[Column], Column]:
    """A test whether a 64-bit hash may be one of ``hashes`` (one column).

    True for all that are, and for few others as long as there are far fewer
    hashes than bits. With more, more rows pass the test and go through the join.
    """
    place = F.pmod(F.col(hashes.columns[0]), F.lit(BITS))
    rows = hashes.select(place.alias("bit")).groupBy((F.col("bit") / 32).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 32).cast("int"))).alias("bits")).collect()
    table = np.zeros(BITS // 32, np.uint32)
    table[[r["word"] for r in rows]] = [r["bits"] for r in rows]
    shared = hashes.sparkSession.sparkContext.broadcast(table.tobytes())

    @F.pandas_udf("boolean")
    def among(values: pd.Series) -> pd.Series:
        bits = values.to_numpy(np.int64) & (BITS - 1)
        return pd.Series((np.frombuffer(shared.value, np.uint32)[bits >> 5] >> (bits & 31).astype(np.uint32)) & 1 == 1)

    return among
