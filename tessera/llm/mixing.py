"""Mixing sources to target weights with quality-weighted sampling.

Every source gets a word budget from its weight. A budget above the source's
size is first spent on complete passes over the source; what is left of it is
filled with documents in the order of Efraimidis-Spirakis keys, an exponential
draw divided by the document's quality weight, until their sizes add up to it.

The order is never sorted as a whole. Keys are dealt into cells, the sums of the
cells tell in which one the budget ends, and only that cell is looked at more
closely. So a source that holds most of the corpus costs no long task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import count_words, read_table, rows_from, settle

WEIGHTS = (5.0, 2.0, 1.0)
#: No source gives more than this many times its size.
MOST_EPOCHS = 3
#: Quality weights lie between this and 1.
LEAST_QUALITY = 0.25
#: Cells per level in the search for the end of a budget.
CELLS = 1024


def plain_text_quality(text: Column) -> Column:
    """1 for text without symbols, falling with their share to ``LEAST_QUALITY``."""
    symbols = F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", ""))
    return F.coalesce(F.greatest(1 - 4 * symbols / F.greatest(F.length(text), F.lit(1)), F.lit(LEAST_QUALITY)), F.lit(LEAST_QUALITY))


def weigh(docs: DataFrame, quality: Column | None = None, source: str = "source", text: str = "text",
          key: str = "doc_id", seed: int = 7) -> DataFrame:
    """``docs`` nested as ``doc``, with ``source``, ``size`` in words and the sampling order.

    ``draw`` grows with the sampling key and lies in [0, 1); ``tie`` orders equal
    draws. Both depend only on the row and the seed, so reruns agree.
    """
    quality = plain_text_quality(F.col(text)) if quality is None else quality
    tie = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    uniform = (F.shiftrightunsigned(tie, 11) + 0.5) / float(1 << 53)
    exponential = -F.log(uniform) / F.greatest(quality, F.lit(LEAST_QUALITY))
    return docs.select(
        F.struct("*").alias("doc"), F.col(source).alias("source"), count_words(F.col(text)).alias("size"),
        (1 - F.exp(-LEAST_QUALITY * exponential)).alias("draw"), tie.alias("tie"))


def source_targets(weighed: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """One row per source: ``source_size`` and ``target``, both in words.

    Weights go round the sources in code point order, null last. Targets share
    out the size of the whole corpus; what a source cannot give within
    ``MOST_EPOCHS`` passes goes to the others by weight.
    """
    sources = weighed.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    sources = sources.withColumn("most", (MOST_EPOCHS * F.col("source_size")).cast("double"))
    # Sources fill up in the order of what they can give per weight. One is full if the level that
    # the rest would reach without it being full is above its own.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before, onwards = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything)
    level = (total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    sources = sources.withColumn("total", total).withColumn("full", level * F.col("weight") >= F.col("most"))
    taken = F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)).over(everything)
    return sources.select("source", "source_size", F.when(F.col("full"), F.col("most")).otherwise(
        (F.col("total") - taken) * F.col("weight") / open_weight).alias("target"))


def end_of_budget(rows: DataFrame, *order: str) -> DataFrame:
    """Per source, the first value of ``order`` at which the summed sizes pass ``left``, and what is left before it."""
    groups = rows.groupBy("source", "left", *order).agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    up_to = F.sum("size").over(Window.partitionBy("source").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    first = Window.partitionBy("source").orderBy(*order)
    return (groups.withColumn("before", up_to - F.col("size")).where(F.col("before") + F.col("size") > F.col("left"))
            .withColumn("place", F.row_number().over(first)).where("place = 1")
            .select("source", *order, (F.col("left") - F.col("before")).alias("left"), "rows"))


def plan_mix(weighed: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Per source its size, target, complete passes, and where in the order its last partial pass ends.

    ``weighed`` is read several times, so pass a settled table.
    """
    targets = source_targets(weighed, weights)
    epochs = F.floor(F.round("target") / F.greatest("source_size", F.lit(1)))
    targets = settle(targets.withColumn("epochs", epochs).withColumn(
        "left", (F.round("target") - epochs * F.col("source_size")).cast("long")), "source-targets")

    rows = weighed.select("source", "size", "draw", "tie")
    coarse, fine = F.floor(F.col("draw") * CELLS), F.floor(F.col("draw") * CELLS * CELLS)
    search = rows.join(targets.select(F.col("source").alias("of"), "left"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    for name, cell in (("coarse", coarse), ("fine", fine)):
        ends = settle(end_of_budget(search.withColumn(name, cell), name), "budget-cells")
        search = rows.withColumn("cell", cell).join(
            ends.select(F.col("source").alias("of"), F.col(name).alias("end"), "left"),
            F.col("source").eqNullSafe(F.col("of")) & (F.col("cell") == F.col("end"))).select("source", "size", "draw", "tie", "left")
    ends = end_of_budget(search, "draw", "tie").select(
        F.col("source").alias("of"), F.struct("draw", "tie").alias("end"), F.floor(F.col("left") / F.col("rows")).alias("part"))
    return settle(targets.join(ends, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("of"), "source_size", "target", "epochs", "end", "part"), "mix-plan")


def mix(weighed: DataFrame, plan: DataFrame) -> DataFrame:
    """``weighed`` with ``source_size``, ``target`` and ``taken``, the words the mix takes of each document.

    At the end of a source's budget one document is taken in part. Rows that are
    equal in key and text share their place in the order and what is left for it.
    """
    here = F.struct("draw", "tie")
    extra = F.when(here < F.col("end"), F.col("size")).when(here == F.col("end"), F.col("part")).otherwise(0)
    return weighed.join(plan, F.col("source").eqNullSafe(F.col("of")), "left").withColumn(
        "taken", (F.col("epochs") * F.col("size") + extra).cast("long")).drop("of", "epochs", "end", "part")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into the mix."""
    docs = read_table(spark, folder, "documents", "doc_id", "source", "text")
    weighed = settle(weigh(docs).withColumn("doc", F.col("doc").dropFields("text")), "weighed-documents")
    return mix(weighed, plan_mix(weighed)).select(
        F.col("doc")["doc_id"].alias("doc_id"), "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix: one row for each time a document is taken, the last one possibly cut short.

    They are weighed twice, which costs less than writing and moving their texts.
    """
    plan = plan_mix(settle(weigh(docs).drop("doc"), "weighed-documents"))
    taken, size = mix(weigh(docs), plan), F.greatest("size", F.lit(1))
    whole, rest = F.floor(F.col("taken") / size), F.col("taken") % size
    words = F.regexp_extract_all(F.col("doc")["text"], F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), 0)
    start = F.array_join(F.slice(words, 1, F.col("rest").cast("int")), "")
    copies = F.concat(F.array_repeat(F.lit(False), F.col("whole").cast("int")), F.when(F.col("rest") > 0, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>")))
    text = F.when(F.col("cut"), start).otherwise(F.col("doc")["text"])
    rows = rows_from(taken.withColumns({"whole": whole, "rest": rest}), copies, "cut").withColumn("doc", F.col("doc").withField("text", text))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("doc", F.col("doc").withField("n_chars", F.length(F.col("doc")["text"]).cast(docs.schema["n_chars"].dataType)))
    return rows.select("doc.*")
