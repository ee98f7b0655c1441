"""Profiling: null and type audits, repeated rows, descriptive statistics, level shares, histograms.

Every profile is one or two passes over the table. Per-column work is laid
out long (``column_name, value``) with ``stack`` so that one ``groupBy``
covers all columns, and partial aggregation shrinks each partition to its
distinct values before the shuffle. Totals that every output row carries come
from one-row aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tessera.functions.columns import count_true


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]


def type_names(df: DataFrame) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in df.schema.fields}


def long_values(df: DataFrame, columns: Sequence[str], cast: str | None = None,
                extra: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into (``column_name``, ``value``) rows, keeping ``extra`` columns."""
    vals = [F.col(quote(c)).cast(cast) if cast else F.col(quote(c)) for c in columns]
    entries = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), v.alias("value"))
                                  for c, v in zip(columns, vals)]))
    return df.select(*[F.col(quote(e)) for e in extra], entries.alias("_e")).select(
        *[F.col(quote(e)) for e in extra], "_e.column_name", "_e.value")


def _null_counts(df: DataFrame) -> tuple[int, dict[str, int]]:
    row = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count(F.col(quote(c))).alias(f"n{i}") for i, c in enumerate(df.columns)]).first()
    rows = row["__rows"]
    return rows, {c: rows - row[f"n{i}"] for i, c in enumerate(df.columns)}


def column_null_profile(df: DataFrame) -> DataFrame:
    """Per column: type, any null, null count and percentage, row count, columns sharing the type."""
    spark = df.sparkSession
    rows, nulls = _null_counts(df)
    types = type_names(df)
    per_type: dict[str, int] = {}
    for t in types.values():
        per_type[t] = per_type.get(t, 0) + 1
    data = [(c, types[c], nulls[c] > 0, nulls[c], (100.0 * nulls[c] / rows) if rows else None, rows,
             per_type[types[c]]) for c in df.columns]
    return spark.createDataFrame(
        data, "column_name string, data_type string, has_null boolean, null_count bigint, null_pct double, "
              "rows bigint, type_columns int")


def repeated_row_counts(df: DataFrame) -> DataFrame:
    """Each distinct row content with its number of copies (null equals null)."""
    return df.groupBy(*[F.col(quote(c)) for c in df.columns]).agg(F.count(F.lit(1)).alias("copies"))


def repeated_row_totals(df: DataFrame) -> tuple[int, int]:
    """(rows, rows repeating an earlier identical row), counted over the whole table."""
    row = repeated_row_counts(df).agg(F.sum("copies"), F.count(F.lit(1))).first()
    rows = row[0] or 0
    return rows, rows - row[1]


def repeated_row_audit(df: DataFrame) -> DataFrame:
    """One row per row content occurring more than once, with copies, extras and table-wide totals."""
    rows, repeated = repeated_row_totals(df)
    pct = (100.0 * repeated / rows) if rows else None
    return (repeated_row_counts(df).where(F.col("copies") > 1)
            .withColumn("extra", F.col("copies") - 1)
            .withColumn("table_rows", F.lit(rows).cast("bigint"))
            .withColumn("repeated_rows", F.lit(repeated).cast("bigint"))
            .withColumn("repeated_pct", F.lit(pct).cast("double")))


def _describe(df: DataFrame, columns: Sequence[str], quartiles=None) -> DataFrame:
    spark = df.sparkSession
    schema = ("column_name string, count bigint, mean double, std double, min double, p25 double, "
              "p50 double, p75 double, max double")
    if not columns:
        return spark.createDataFrame([], schema)
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(quote(c)).cast("double")
        aggs += [F.count(x).alias(f"c{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
        if quartiles is not None:
            aggs.append(quartiles(x).alias(f"q{i}"))
    row = df.agg(*aggs).first()
    exact = None
    if quartiles is None:
        from tessera.operators.quantiles import exact_quantiles

        exact = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    data = []
    for i, c in enumerate(columns):
        q = (exact[(None, c)] if exact is not None else row[f"q{i}"]) or [None, None, None]
        n = row[f"c{i}"]
        data.append((c, n, row[f"m{i}"], row[f"s{i}"] if n >= 2 else None, row[f"lo{i}"],
                     q[0], q[1], q[2], row[f"hi{i}"]))
    return spark.createDataFrame(data, schema)


def numeric_describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact quartiles (linear interpolation), max per numeric column."""
    columns = list(columns) if columns is not None else numeric_columns(df)
    return _describe(df, columns)


def approx_numeric_describe(df: DataFrame, columns: Sequence[str] | None = None,
                            accuracy: int = 10000) -> DataFrame:
    """As ``numeric_describe`` in one pass with bounded memory: quartiles from a mergeable sketch.

    ``percentile_approx`` returns a value of the column whose rank error is at
    most count / ``accuracy``.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    return _describe(df, columns, lambda x: F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy))


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, n) for every non-null value of the given columns, as text."""
    return (long_values(df, columns, cast="string").where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def top_level(value: str = "value", n: str = "n") -> F.Column:
    """Aggregate: most frequent value; a tie goes to the smallest value in binary string order."""
    return F.min_by(F.col(value), F.struct(F.negative(F.col(n)), F.col(value)))


def categorical_describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per text column: non-null count, distinct values, most frequent value, its count and share."""
    spark = df.sparkSession
    columns = list(columns) if columns is not None else string_columns(df)
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    stats = level_counts(df, columns).groupBy("column_name").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"), top_level().alias("top"),
        F.max("n").alias("freq"))
    out = names.join(stats, on="column_name", how="left")
    return out.select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"),
        "top", F.col("freq").cast("bigint").alias("freq"),
        (100.0 * F.col("freq") / F.col("count")).alias("freq_pct"))


def level_shares(df: DataFrame, column: str, min_count: int = 0) -> DataFrame:
    """Count and share of non-null rows per level; levels with count <= ``min_count`` merge into 'Other'."""
    counts = df.where(F.col(quote(column)).isNotNull()).groupBy(F.col(quote(column)).alias("level")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    merged = counts.withColumn(
        "level", F.when(F.col("rows") <= min_count, F.lit("Other")).otherwise(F.col("level")))
    merged = merged.groupBy("level").agg(F.sum("rows").alias("rows"))
    total = df.where(F.col(quote(column)).isNotNull()).count()
    return merged.select("level", F.col("rows").cast("bigint"),
                         (F.col("rows") / F.lit(float(total) if total else None)).alias("share"))


def two_way_shares(df: DataFrame, a: str, b: str, weight: str | None = None) -> DataFrame:
    """Weight per (a, b) pair, its share within the a level and of the total."""
    w = F.coalesce(F.col(quote(weight)).cast("double"), F.lit(0.0)) if weight else F.lit(1.0)
    rows = df.where(F.col(quote(a)).isNotNull() & F.col(quote(b)).isNotNull())
    pairs = rows.groupBy(F.col(quote(a)).cast("string").alias("a"), F.col(quote(b)).cast("string").alias("b")) \
        .agg(F.sum(w).alias("weight"))
    per_a = pairs.groupBy("a").agg(F.sum("weight").alias("_wa"))
    total = rows.agg(F.sum(w)).first()[0] or 0.0
    return (pairs.join(per_a, on="a")
            .select("a", "b", "weight",
                    (F.col("weight") / F.nullif(F.col("_wa"), F.lit(0.0))).alias("share_in_a"),
                    (F.col("weight") / F.lit(total if total else None)).alias("share_all")))


def percent_histogram(df: DataFrame, x: str, bins: int = 20, width: float | None = None,
                      lo: float | None = None, hi: float | None = None, hue: str | None = None) -> DataFrame:
    """Equal-width bins; percentage of each hue level's in-range rows per bin."""
    rows = df.where(F.col(quote(x)).isNotNull())
    if hue:
        rows = rows.where(F.col(quote(hue)).isNotNull())
    if lo is None or hi is None:
        mn, mx = rows.agg(F.min(quote(x)), F.max(quote(x))).first()
        if mn is None:
            return df.sparkSession.createDataFrame(
                [], "hue string, bin int, bin_lo double, bin_hi double, rows bigint, pct double")
        pad = 0.1 * (mx - mn)
        lo = mn - pad if lo is None else lo
        hi = mx + pad if hi is None else hi
    if width is not None:
        bins = max(1, int(-(-(hi - lo) // width)))
        hi = lo + bins * width
    w = (hi - lo) / bins if hi > lo else 1.0
    v = F.col(quote(x)).cast("double")
    b = F.when(v == F.lit(hi), F.lit(bins - 1)).otherwise(F.floor((v - F.lit(lo)) / F.lit(w))).cast("int")
    hue_col = F.col(quote(hue)).cast("string") if hue else F.lit(None).cast("string")
    inrange = rows.where((v >= F.lit(lo)) & (v <= F.lit(hi))).select(hue_col.alias("hue"), b.alias("bin"))
    counts = inrange.groupBy("hue", "bin").agg(F.count(F.lit(1)).alias("rows"))
    per_hue = counts.groupBy(F.col("hue").alias("_hk")).agg(F.sum("rows").alias("_h"))
    return (counts.join(per_hue, on=F.col("hue").eqNullSafe(F.col("_hk")))
            .select("hue", "bin",
                    (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_lo"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("bin_hi"),
                    F.col("rows").cast("bigint"), (100.0 * F.col("rows") / F.col("_h")).alias("pct")))


def box_stats(df: DataFrame, x: str, hue: str | None = None) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count per hue level (null hue is its own group)."""
    hue_col = F.col(quote(hue)).cast("string") if hue else F.lit(None).cast("string")
    from tessera.operators.quantiles import exact_quantiles

    rows = df.where(F.col(quote(x)).isNotNull()).select(hue_col.alias("hue"), F.col(quote(x)).cast("double").alias("x"))
    counts = {r.hue: r["count"] for r in rows.groupBy("hue").count().collect()}
    quart = exact_quantiles(rows, ["x"], [0.25, 0.5, 0.75], group="hue")
    # one row per hue level
    q = df.sparkSession.createDataFrame([(h, n, *quart[(h, "x")]) for h, n in counts.items()],
                                        "hue string, n bigint, q1 double, median double, q3 double")
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    qk = q.withColumnRenamed("hue", "_hk")
    joined = rows.join(qk, on=F.col("hue").eqNullSafe(F.col("_hk")))
    whisk = joined.groupBy(F.col("hue").alias("_hw")).agg(
        F.min(F.when(F.col("x") >= lo, F.col("x"))).alias("whisker_lo"),
        F.max(F.when(F.col("x") <= hi, F.col("x"))).alias("whisker_hi"),
        count_true((F.col("x") < lo) | (F.col("x") > hi)).alias("outliers"))
    return (q.join(whisk, on=F.col("hue").eqNullSafe(F.col("_hw")))
            .select("hue", F.col("n").cast("bigint"), "q1", "median", "q3", "iqr", "whisker_lo", "whisker_hi",
                    F.col("outliers").cast("bigint")))


def normal_density_curve(df: DataFrame, x: str, grid: int = 100) -> DataFrame:
    """The normal density (mean, sample std of ``x``) on ``grid`` points from min to max."""
    spark = df.sparkSession
    v = F.col(quote(x)).cast("double")
    mu, sigma, mn, mx = df.agg(F.avg(v), F.stddev_samp(v), F.min(v), F.max(v)).first()
    if sigma is None or sigma == 0 or grid < 1:
        return spark.createDataFrame([], "i int, x_value double, density double")
    step = (mx - mn) / (grid - 1) if grid > 1 else 0.0
    pts = spark.range(grid).select(F.col("id").cast("int").alias("i"))
    xv = F.lit(mn) + F.col("i") * F.lit(step)
    return pts.select("i", xv.alias("x_value"),
                      (F.exp(-F.pow(xv - F.lit(mu), 2) / F.lit(2 * sigma * sigma))
                       / F.lit(sigma * (2 * 3.141592653589793) ** 0.5)).alias("density"))


def normal_qq_table(df: DataFrame, x: str, points: int = 100) -> DataFrame:
    """Sample quantiles at p = (i - 0.5)/m against standard normal quantiles, with the fitted line."""
    from tessera.functions.dist import normal_quantile

    spark = df.sparkSession
    from tessera.operators.quantiles import exact_quantiles

    ps = [(i - 0.5) / points for i in range(1, points + 1)]
    sample = exact_quantiles(df, [x], ps)[(None, x)]
    sample = None if sample[0] is None else sample
    schema = "i int, p double, normal_q double, sample_q double, slope double, intercept double"
    if sample is None:
        return spark.createDataFrame([], schema)
    nq = [normal_quantile(p) for p in ps]
    mx, my = sum(nq) / points, sum(sample) / points
    sxx = sum((a - mx) ** 2 for a in nq)
    slope = sum((a - mx) * (b - my) for a, b in zip(nq, sample)) / sxx if sxx else None
    intercept = my - slope * mx if slope is not None else None
    return spark.createDataFrame(
        [(i + 1, ps[i], nq[i], float(sample[i]), slope, intercept) for i in range(points)], schema)


def approx_distinct_levels(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values of every column, from one pass of HyperLogLog++ sketches."""
    spark = df.sparkSession
    row = df.agg(*[F.approx_count_distinct(F.col(quote(c)), rsd).alias(f"d{i}")
                   for i, c in enumerate(df.columns)]).first()
    return spark.createDataFrame([(c, row[f"d{i}"]) for i, c in enumerate(df.columns)],
                                 "column_name string, approx_distinct bigint")


def labelled_unlabelled_profile(applications: DataFrame, target: str = "TARGET") -> DataFrame:
    """Null and level profiles of labelled (train) against unlabelled (score) rows, per column."""
    spark = applications.sparkSession
    columns = [c for c in applications.columns if c != target]
    strings = set(string_columns(applications))
    part = F.when(F.col(target).isNotNull(), F.lit("train")).otherwise(F.lit("score"))
    long = long_values(applications.withColumn("_part", part), columns, cast="string", extra=["_part"])
    counts = long.groupBy("column_name", "value").agg(
        count_true(F.col("_part") == "train").alias("nt"), count_true(F.col("_part") == "score").alias("ns"))
    row = applications.agg(count_true(F.col(target).isNotNull()), count_true(F.col(target).isNull())).first()
    rows_t, rows_s = float(row[0]), float(row[1])
    v = F.col("value")

    def most_frequent(count: str) -> Column:
        # min_by passes over rows whose order is null, so neither nulls nor absent values take part
        return F.min_by(v, F.when(v.isNotNull() & (F.col(count) > 0), F.struct(F.negative(F.col(count)), v)))

    per = counts.groupBy("column_name").agg(
        F.sum(F.when(v.isNull(), F.col("nt"))).alias("_null_t"),
        F.sum(F.when(v.isNull(), F.col("ns"))).alias("_null_s"),
        count_true(v.isNotNull() & (F.col("nt") > 0)).alias("unique_train"),
        count_true(v.isNotNull() & (F.col("ns") > 0)).alias("unique_score"),
        most_frequent("nt").alias("_tt"), most_frequent("ns").alias("_ts"),
        count_true(v.isNotNull() & (F.col("ns") > 0) & (F.col("nt") == 0)).alias("_only"),
    )
    is_str = F.col("column_name").isin(list(strings)) if strings else F.lit(False)
    return per.select(
        "column_name",
        (100.0 * F.coalesce(F.col("_null_t"), F.lit(0)) / F.lit(rows_t if rows_t else None)).alias("null_pct_train"),
        (100.0 * F.coalesce(F.col("_null_s"), F.lit(0)) / F.lit(rows_s if rows_s else None)).alias("null_pct_score"),
        F.col("unique_train").cast("bigint"), F.col("unique_score").cast("bigint"),
        F.when(is_str, F.col("_tt")).alias("top_train"), F.when(is_str, F.col("_ts")).alias("top_score"),
        F.when(is_str, F.col("_only")).otherwise(F.lit(0)).cast("bigint").alias("levels_only_in_score"))


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column of one raw table: type, nulls (count and percent to 1 place), rows, repeated rows.

    One job: row contents are counted once (partially aggregated before the
    shuffle), and nulls, rows and repeats are all read off those counts.
    """
    counts = repeated_row_counts(df)
    row = counts.agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                     *[F.sum(F.when(F.col(quote(c)).isNull(), F.col("copies"))).alias(f"n{i}")
                       for i, c in enumerate(df.columns)]).first()
    rows = row["rows"] or 0
    repeated = rows - row["distinct_rows"]
    types = type_names(df)
    data = []
    for i, c in enumerate(df.columns):
        nulls = row[f"n{i}"] or 0
        data.append((table_name, c, types[c], nulls, round(100.0 * nulls / rows, 1) if rows else None,
                     rows, repeated))
    return df.sparkSession.createDataFrame(
        data, "table_name string, column_name string, data_type string, null_count bigint, null_pct double, "
              "rows bigint, repeated_rows bigint")
