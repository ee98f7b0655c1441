"""Quality rules judged per document and per host.

Each document is measured against simple text rules. Failures are counted by
host, each host's failure rate is shrunk towards the corpus rate with a beta
prior fitted to the spread between hosts, and the verdict on a host decides how
strictly its documents are held to the rules that need judgement. A document
without any suspicious trait is kept whatever its host.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_table, rows_from, settle, words_of

#: Words in a window when looking for passages that a text repeats.
WINDOW = 8

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_echoes")


@dataclass(frozen=True)
class Limits:
    """Highest share of symbols among a text's characters, and of words equal to the word before."""

    symbols: float
    echoes: float


#: For hosts whose documents mostly pass, and for hosts whose documents often fail.
TRUSTED, DOUBTED = Limits(symbols=0.08, echoes=0.3), Limits(symbols=0.04, echoes=0.15)
#: Shrunk failure rate from which a host is doubted.
DOUBT_FROM = 0.3


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` nested as ``doc``, with the columns of ``MEASURES``.

    ``n_repeat_words`` counts the words inside any window of eight words that
    occurs at least twice in the text. Windows are compared by 64-bit hash.
    A null text measures like an empty one: all zeros.
    """
    body = F.coalesce(F.col("doc")[text], F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    found = (
        docs.select(F.struct("*").alias("doc"))
        .withColumn("words", words_of(F.col("doc")[text]))
        .withColumn("lines", lines)
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("windows", F.when(F.col("n_words") > WINDOW, F.transform(
            F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))))
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    found = found.withColumn("ordered", F.when(repeats, ordered))

    def twin(x: Column, i: Column) -> Column:
        same = lambda j: F.coalesce(F.get("ordered", j)["hash"] == x["hash"], F.lit(False))
        return same(i - 1) | same(i + 1)

    at = F.array_sort(F.transform(F.filter("ordered", twin), lambda x: x["at"]))
    covered = F.aggregate(
        at, F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda a, p: F.struct((p + WINDOW).alias("end"), (a["total"] + p + WINDOW - F.greatest(p, a["end"])).alias("total")),
        lambda a: a["total"])
    return found.select(
        "doc", "n_words",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size(F.filter("words", lambda w, i: (i > 0) & (w == F.get("words", i - 1)))).cast("long").alias("n_echoes"),
    )


def plainly_bad() -> Column:
    """Too short, or largely made of repeated passages."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def suspicious(limits: Limits) -> Column:
    return ((F.col("n_symbols") > limits.symbols * F.greatest(F.col("word_chars"), F.lit(1)))
            | (F.col("n_echoes") > limits.echoes * F.greatest(F.col("n_words"), F.lit(1))))


def host_rates(measured: DataFrame, host: str = "source") -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk towards the corpus rate.

    The beta prior is fitted by moments: its mean is the corpus rate, and its
    weight (in documents) is larger the less hosts differ beyond what chance
    explains. Documents without a host form a host of their own.
    """
    failed = (plainly_bad() | suspicious(TRUSTED)).cast("long")
    hosts = settle(measured.groupBy(F.col("doc")[host].alias("host")).agg(
        F.count("*").alias("n_docs"), F.sum(failed).alias("n_failed")), "host-failures")
    rate = F.col("n_failed") / F.col("n_docs")
    total = hosts.agg(
        F.sum("n_docs").alias("n"), F.sum("n_failed").alias("bad"), F.count("*").alias("hosts"),
        F.sum(F.col("n_docs") * rate * rate).alias("squares")).first()
    n = total["n"] or 0
    mean = total["bad"] / n if n else 0.0
    chance = mean * (1 - mean)
    spread = max((total["squares"] / n - mean * mean) - chance * total["hosts"] / n, 0.0) if n else 0.0
    weight = min(max(chance / spread - 1, 1.0), 1e6) if spread > 0 else 1e6
    return hosts.withColumn("failure_rate", (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight))


def judge(measured: DataFrame, rates: DataFrame, host: str = "source") -> DataFrame:
    """``measured`` with ``base_failed``, the host's ``failure_rate`` and ``kept``. Pass settled ``rates``."""
    doubted = F.col("failure_rate") >= DOUBT_FROM
    judged = measured.join(rates, F.col("doc")[host].eqNullSafe(F.col("host")), "left")
    return judged.withColumn("base_failed", plainly_bad()).withColumn(
        "kept", ~F.col("base_failed") & ~F.when(doubted, suspicious(DOUBTED)).otherwise(suspicious(TRUSTED)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = read_table(spark, folder, "documents", "doc_id", "source", "text")
    measured = settle(measure(docs).withColumn("doc", F.col("doc").dropFields("text")), "measured-documents")
    return judge(measured, settle(host_rates(measured), "host-rates")).select(
        F.col("doc")["doc_id"].alias("doc_id"), *MEASURES, "base_failed", "kept", "failure_rate")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns.

    They are measured twice, which costs less than writing and moving their texts.
    """
    rates = settle(host_rates(measure(docs.select("source", "text"))), "host-rates")
    judged = judge(measure(docs), rates)
    return rows_from(judged, F.when(F.col("kept"), F.array("doc")), "good").select("good.*")
