"""Exact k-nearest-neighbour search that compares each row with few others.

Training rows are dealt into cells of about equal numbers of rows, by which columns
they have and then by value, so that dense regions get small cells. Each query is
first compared with the rows of one cell near it. Its k-th distance there bounds the
search: only cells whose box lies no farther away can hold a nearer row, and only
those are searched as well. What is moved are the queries, once for each cell that
they have to look at, and never pairs of rows.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import checkpoint_dir

#: Training rows that a cell holds at least, about. In large tables cells and their number grow alike.
CELL_ROWS = 1000
#: Training rows at most, about, from which the borders of cells are taken. All rows are dealt into cells.
SAMPLE_ROWS = 200_000
#: Queries that are compared with a cell in one task, about.
QUERY_ROWS = 50_000
#: Distances that are held at once.
SLICE = 1 << 20


def _written(df: DataFrame) -> DataFrame:
    """``df`` written to shared storage and read back, so that later steps do not compute it again."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/neighbours-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _points(table: pa.Table, cols: Sequence[str]) -> np.ndarray:
    """Rows by columns, NaN for null."""
    return np.column_stack([table.column(c).to_numpy() for c in cols]).astype(float)


def _present(points: np.ndarray) -> np.ndarray:
    """Per row a number whose bits tell which columns it has."""
    return ~np.isnan(points) @ (1 << np.arange(points.shape[1]))


def _halve(points: np.ndarray, size: float) -> tuple | None:
    """Borders (column, value, lower part, upper part) that leave about ``size`` points in each cell."""
    spread = points.std(axis=0)
    if len(points) <= size or not spread.max(initial=0) > 0:
        return None
    column = int(spread.argmax())
    values = np.sort(points[:, column])
    cut = values[(len(values) - 1) // 2]
    if cut == values[-1]:
        cut = values[np.searchsorted(values, cut) - 1]
    lower = points[:, column] <= cut
    return column, float(cut), _halve(points[lower], size), _halve(points[~lower], size)


def _deal(borders: tuple | None, points: np.ndarray, rows: np.ndarray, name: str, out: np.ndarray) -> None:
    """Sets ``out`` to the name of the cell for each of ``rows``."""
    if borders is None:
        out[rows] = name
    elif len(rows):
        lower = points[rows, borders[0]] <= borders[1]
        _deal(borders[2], points, rows[lower], name + "0", out)
        _deal(borders[3], points, rows[~lower], name + "1", out)


def in_cells(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``train`` with ``cell``. Rows of a cell have values in the same columns."""
    total = train.count()
    size = max(CELL_ROWS, 2 * math.sqrt(total))
    share = min(1.0, SAMPLE_ROWS / max(total, 1))
    sample = _points(train.select(*cols).sample(share, seed=1).toArrow(), cols)
    present = _present(sample)
    borders = {}
    for code in np.unique(present):
        there = [i for i in range(len(cols)) if code >> i & 1]
        borders[int(code)] = there, _halve(sample[present == code][:, there], size * share) if there else None

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _points(pa.Table.from_batches([batch]), cols)
            present, cell = _present(points), np.empty(len(points), object)
            for code in np.unique(present):
                rows = np.flatnonzero(present == code)
                there, tree = borders.get(int(code), ([], None))
                part = np.empty(len(rows), object)
                _deal(tree, points[rows][:, there], np.arange(len(rows)), f"{code}:", part)
                cell[rows] = part
            yield batch.append_column("cell", pa.array(cell, pa.string()))

    return train.mapInArrow(deal, train.withColumn("cell", F.lit("")).schema)


def _distances(x: np.ndarray, near: Callable, columns: int, metric: str) -> np.ndarray:
    """Distances over the columns of ``x``, scaled up for those that are missing. ``near``: distances along one column."""
    total = np.zeros(1)
    for j in range(x.shape[1]):
        along = near(x[:, j, None], j)
        total = total + (along if metric == "manhattan" else along * along)
    total = columns / x.shape[1] * total
    return total if metric == "manhattan" else np.sqrt(total)


def _comparable(x: np.ndarray, needs: np.ndarray, present: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, list[int]]]:
    """Queries, and rows or cells with a column in common and all that the queries need, with the common columns."""
    have = _present(x)
    for code, need in {*zip(have.tolist(), needs.tolist())}:
        rows = np.flatnonzero((have == code) & (needs == need))
        for other in np.unique(present).tolist():
            if code & other and other & need == need:
                at = np.flatnonzero(present == other)
                step = max(1, SLICE // len(at))
                for low in range(0, len(rows), step):
                    yield rows[low:low + step], at, [j for j in range(x.shape[1]) if code & other & 1 << j]


def nearest(queries: DataFrame, train: DataFrame, cols: Sequence[str], k: int, metric: str = "euclidean") -> DataFrame:
    """(qid, tid, distance, y, tie) for the k nearest training rows per query, ties to the smaller ``tie``.

    Columns may be null: the distance is then taken over those that both rows have and
    scaled up, and rows without a common column are not compared. The bits of
    ``needs`` in ``queries`` tell which columns a training row must have.
    """
    if metric not in ("euclidean", "manhattan"):
        raise ValueError(f"unknown metric {metric!r}")
    # of equal rows only the first k can be among the nearest
    copy = F.row_number().over(Window.partitionBy(*cols).orderBy("tie"))
    train = _written(in_cells(_written(train.withColumn("_copy", copy).where(F.col("_copy") <= k).drop("_copy")), cols))
    boxes = train.groupBy("cell").agg(F.count("*").alias("n"), *[f(c).alias(f"{name}_{c}") for name, f in (("low", F.min), ("high", F.max)) for c in cols]).toArrow()
    names, sizes = np.array(boxes.column("cell").to_pylist(), object), boxes.column("n").to_numpy()
    low, high = (_points(boxes, [f"{name}_{c}" for c in cols]) for name in ("low", "high"))
    present = _present(low)
    asked = ["qid", "needs", *cols]

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds the cell whose farthest corner is nearest, of those with k rows if there are any."""
        for batch in batches:
            table = pa.Table.from_batches([batch])
            x = _points(table, cols)
            best, cell = np.full(len(x), np.inf), np.full(len(x), -1)
            for rows, at, both in _comparable(x, table.column("needs").to_numpy(), present):
                lo, hi = low[at][:, both], high[at][:, both]
                far = _distances(x[rows][:, both], lambda v, j: np.maximum(np.abs(v - lo[:, j]), np.abs(v - hi[:, j])), len(cols), metric)
                far = np.where(sizes[at] < k, 1e300, far)
                first = far.argmin(axis=1)
                far = far[np.arange(len(rows)), first]
                better = far < best[rows]
                best[rows[better]], cell[rows[better]] = far[better], at[first[better]]
            rows = np.flatnonzero(cell >= 0)
            yield from table.take(rows).append_column("cell", pa.array(names[cell[rows]], pa.string())).to_batches()

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each further cell that may hold a row as near as the k-th so far."""
        for batch in batches:
            table = pa.Table.from_batches([batch])
            x, reach, seen = _points(table, cols), table.column("reach").to_numpy(), np.array(table.column("cell").to_pylist(), object)
            for rows, at, both in _comparable(x, table.column("needs").to_numpy(), present):
                lo, hi = low[at][:, both], high[at][:, both]
                gap = _distances(x[rows][:, both], lambda v, j: np.maximum(np.maximum(lo[:, j] - v, v - hi[:, j]), 0), len(cols), metric)
                row, cell = np.nonzero(gap <= reach[rows, None])
                row, cell = rows[row], names[at[cell]]
                new = cell != seen[row]
                yield from table.select(asked).take(row[new]).append_column("cell", pa.array(cell[new], pa.string())).to_batches()

    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        """The k nearest rows of one cell for each query, and how far the last is."""
        rows = rows.sort_by("tie")
        x, points = _points(queries, cols), _points(rows, cols)
        take = min(k, len(points))
        near, far = np.zeros((len(x), take), int), np.full((len(x), take), np.inf)
        for some, at, both in _comparable(x, queries.column("needs").to_numpy(), _present(points)) if take else ():
            other = points[at][:, both]
            d = _distances(x[some][:, both], lambda v, j: v - other[:, j] if metric == "euclidean" else np.abs(v - other[:, j]), len(cols), metric)
            line = np.arange(len(some))
            for place in range(take):
                first = d.argmin(axis=1)  # of equal distances the first, so the smallest tie
                near[some, place], far[some, place] = at[first], d[line, first]
                d[line, first] = np.inf
        hits = rows.take(near.ravel()).combine_chunks()
        values = {"tid": hits.column("tid"), "distance": pa.chunked_array([far.ravel()]), "y": hits.column("y"), "tie": hits.column("tie")}
        flat = pa.table(values).to_struct_array().combine_chunks() if len(x) * take else pa.array([], pa.struct([(n, c.type) for n, c in values.items()]))
        found = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * take, pa.int32()), flat)
        reach = far[:, -1] if take == k else np.full(len(x), np.inf)
        return queries.select([*asked, "cell"]).append_column("reach", pa.array(reach)).append_column("found", found)

    def search(asked_in: DataFrame) -> DataFrame:
        asked_in = _written(asked_in)
        parts = F.broadcast(asked_in.groupBy("cell").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("parts")))
        q = asked_in.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("qid"), "parts").cast("int")).drop("parts")
        t = train.join(parts, "cell").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
        hit = T.StructType([T.StructField(c, T.DoubleType() if c == "distance" else train.schema[c].dataType) for c in ("tid", "distance", "y", "tie")])
        schema = T.StructType([*asked_in.schema, T.StructField("reach", T.DoubleType()), T.StructField("found", T.ArrayType(hit))])
        return q.groupBy("cell", "part").cogroup(t.groupBy("cell", "part")).applyInArrow(compare, schema)

    queries = queries.select(*asked)
    to_ask = queries.withColumn("cell", F.lit("")).schema
    first = _written(search(queries.mapInArrow(begin, to_ask)))
    found = first.unionByName(search(first.drop("found").mapInArrow(go_on, to_ask))).select("qid", F.explode("found").alias("f")).select("qid", "f.*")
    place = F.row_number().over(Window.partitionBy("qid").orderBy("distance", "tie"))
    return found.withColumn("_place", place).where(F.col("_place") <= k).drop("_place")


def knn_neighbours(queries: DataFrame, train: DataFrame, cols: Sequence[str], k: int = 5, metric: str = "euclidean") -> DataFrame:
    """The k nearest training rows per query (ties by the training row's hash), all of them if there are fewer."""
    complete = [df.select(*rest, *[F.col(c).cast("double").alias(c) for c in cols]).na.drop(subset=list(cols))
                for df, rest in ((queries, [F.col("qid")]), (train, [F.col("tid"), F.col("y"), F.col("tie")]))]
    return nearest(complete[0].withColumn("needs", F.lit(0).cast("long")), complete[1], cols, k, metric)


def knn_predict(neighbours: DataFrame, weights: str = "uniform", task: str = "classification") -> DataFrame:
    """Weighted class vote (ties to the smaller class) or weighted mean; a zero distance takes all weight."""
    zero = F.max(F.when(F.col("distance") == 0, F.lit(1)).otherwise(F.lit(0))).over(Window.partitionBy("qid"))
    if weights == "distance":
        w = F.when(F.col("_zero") == 1, F.when(F.col("distance") == 0, F.lit(1.0)).otherwise(F.lit(0.0))) \
            .otherwise(1.0 / F.col("distance"))
    else:
        w = F.lit(1.0)
    nb = neighbours.withColumn("_zero", zero).withColumn("_w", w)
    if task == "regression":
        return nb.groupBy("qid").agg((F.sum(F.col("_w") * F.col("y")) / F.sum("_w")).alias("predicted"))
    votes = nb.groupBy("qid", "y").agg(F.sum("_w").alias("_v"))
    best = votes.groupBy("qid").agg(F.min_by("y", F.struct(F.negative(F.col("_v")), F.col("y"))).alias("predicted"))
    return best


def standardise_on(train: DataFrame, rows: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    from tessera.operators.preprocess import fit_moments, z_score

    m = fit_moments(train, cols)
    return (train.withColumns({c: z_score(c, *m[c]) for c in cols}),
            rows.withColumns({c: z_score(c, *m[c]) for c in cols}))


def impute_nearest(df: DataFrame, key: str, cols: Sequence[str], block: str, k: int = 3) -> DataFrame:
    """Fill each null of ``cols`` with the mean over the k nearest donors that have the column.

    Distance between rows u and v: sqrt(p/q x sum of squared differences over the
    q columns present in both), p columns in all; no common column gives no
    distance. ``block`` is a never-null column among ``cols``. Fewer than k donors
    are all used. Ties go to the smaller key.
    """
    rows = df.where(F.col(block).isNotNull()).select(F.col(key).alias("tid"), F.col(key).alias("tie"), *[F.col(c).cast("double").alias(c) for c in cols])
    rows = rows.withColumn("y", F.array(*cols))
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(i)) for i, c in enumerate(cols)]), lambda i: i.isNotNull())
    queries = rows.withColumn("_c", F.explode(missing)).select(
        F.struct("tid", "_c").alias("qid"), F.expr("shiftleft(1L, _c)").alias("needs"), *cols)
    fills = nearest(queries, rows, cols, k).groupBy("qid.tid", "qid._c").agg(F.avg(F.get("y", F.col("qid._c"))).alias("_fill"))
    wide = fills.groupBy(F.col("tid").alias(key)).agg(*[F.max(F.when(F.col("_c") == i, F.col("_fill"))).alias(f"_f_{c}") for i, c in enumerate(cols)])
    out = df.join(wide, on=key, how="left")
    return out.select(key, *[F.coalesce(F.col(c).cast("double"), F.col(f"_f_{c}")).alias(c) for c in cols])
