"""Finding secrets, alone and as parts of credentials.

Some strings are secrets by their form alone: an assigned password, an access
identifier, a long hexadecimal string. Others mean nothing alone: a login name,
an unlabelled random string, a service address. These weak candidates are
reported only where the parts that complete a credential stand nearby. Parts are
joined by the intervals around them, within one document.

Everything runs as DataFrame expressions: a regular expression cuts each text
into matches and the gaps between them, whose lengths give the positions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import read_table, settle


@dataclass(frozen=True)
class Kind:
    """A kind of match: its pattern, its part in a credential, and which group has to be how long."""

    name: str
    role: str
    strong: bool
    pattern: str
    group: int = 0
    least: int = 1


ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""

#: In the order in which spans of equal start are listed.
KINDS = (
    Kind("assign", "secret", True, r"((?i:password|passwd|secret|token|api_?key))" + ASSIGNED + r"([A-Za-z0-9+/_.=-]+)", 2, 8),
    Kind("access", "identifier", True, r"AKIA[A-Z0-9]{12,}"),
    Kind("hex", "secret", True, r"[0-9a-f]{32,}"),
    Kind("login", "identifier", False, r"\b((?i:client_?id|user_?name|user|login))" + ASSIGNED + r"([A-Za-z0-9._@-]+)", 2, 3),
    Kind("opaque", "secret", False, r"[A-Za-z0-9+/_-]{32,}"),
    Kind("endpoint", "endpoint", False, r"\b[a-z][a-z0-9+.-]{1,20}://[A-Za-z0-9._~:@/?&=%-]+"),
)
#: Parts belong together when they start within so many characters of each other.
REACH = 240
PLACEHOLDER = "[secret]"
MATCHES = "array<struct<kind:int,place:int,gap:int,match:string>>"
#: Words and numbers in a string. They are short in random strings, and long in names of files and pages.
PIECE = "[A-Z]?[a-z]+|[A-Z]+|[0-9]+"
#: How the path of a file or page begins.
PATH = "^(/|[a-z]+/)"
#: Every match has one of these, and most texts have none.
HINT = r"[:=]|AKIA|[0-9a-f]{32}|[A-Za-z0-9+/_-]{32}"


def cut_out(text: Column, number: int, kind: Kind) -> Column:
    """The matches of ``kind`` in order, each with the length of the gap before it."""
    gaps, matches = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), 0)
    found = F.transform(F.arrays_zip(gaps.alias("gap"), matches.alias("match")), lambda x, i: F.struct(
        F.lit(number).alias("kind"), i.alias("place"), F.length(x["gap"]).alias("gap"), x["match"].alias("match")))
    return F.when(text.rlike(kind.pattern), found).otherwise(F.array().cast(MATCHES))


def row_id(key: str, text: Column) -> Column:
    return F.struct(F.col(key).alias("key"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("hash"))


def candidates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its ``id`` (key and text hash) and all ``matches``."""
    body = F.coalesce(F.col(text), F.lit(""))
    found = F.concat(*[cut_out(body, n, k) for n, k in enumerate(KINDS)])
    return docs.select(row_id(key, F.col(text)).alias("id"), F.when(body.rlike(HINT), found).otherwise(F.array().cast(MATCHES)).alias("matches"))


def parts(found: DataFrame) -> DataFrame:
    """One row per match that meets its kind's length: ``id``, ``kind``, ``start``, ``end``, ``role``, ``strong``.

    Positions count code points, ``end`` exclusive. Rows of equal key and text count once. A random string inside another
    part, such as an address or a login, is no part of its own.
    """
    rows = found.where(F.size("matches") > 0).select("id", F.explode("matches").alias("m")).select("id", "m.*").distinct()
    so_far = Window.partitionBy("id", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    width = F.coalesce(F.length("match"), F.lit(0))
    rows = rows.withColumn("end", F.sum(F.col("gap") + width).over(so_far)).withColumn("start", F.col("end") - width)
    valid, role, strong = F.lit(False), F.lit(None).cast("string"), F.lit(False)
    for n, k in enumerate(KINDS):
        this = F.col("kind") == n
        valid = valid | (this & (F.length(F.regexp_extract("match", k.pattern, k.group)) >= k.least))
        role, strong = F.when(this, F.lit(k.role)).otherwise(role), F.when(this, F.lit(k.strong)).otherwise(strong)
    opaque = [n for n, k in enumerate(KINDS) if k.name == "opaque"][0]
    random_looking = (F.col("match").rlike("[0-9]") & F.col("match").rlike("[A-Z]") & F.col("match").rlike("[a-z]") & ~F.col("match").rlike(PATH)
                      & (F.regexp_count("match", F.lit(PIECE)) * 3.5 > width))
    rows = rows.where(F.col("match").isNotNull() & valid & ((F.col("kind") != opaque) | random_looking))
    order, other = Window.partitionBy("id").orderBy("start", "kind"), F.col("kind") != opaque
    before = F.max(F.when(other, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(other, F.col("start"))).over(order.rowsBetween(0, Window.unboundedFollowing))
    inside = F.coalesce(before > F.col("start"), F.lit(False)) | F.coalesce(after < F.col("end"), F.lit(False))
    return rows.withColumn("inside", inside).where(other | ~F.col("inside")).select("id", "kind", "start", "end", role.alias("role"), strong.alias("strong"))


def linked(found: DataFrame, reach: int = REACH) -> DataFrame:
    """The weak parts that complete a credential.

    A weak identifier counts when a secret starts within ``reach``, a weak secret
    when an identifier does, and an endpoint when both do. The text is laid out
    in cells of that width; each cell only passes on where its first and last
    part of a role start, so a text full of candidates does not pair them all.
    """
    cells = found.where("role != 'endpoint'").groupBy(
        "id", F.floor(F.col("start") / reach).alias("cell"), F.col("role").alias("other")).agg(
        F.min("start").alias("first"), F.max("start").alias("last"))
    weak = found.where("not strong").withColumn("cell", F.explode(F.transform(
        F.array(*map(F.lit, (-1, 0, 1))), lambda d: F.floor(F.col("start") / reach) + d)))
    near = (F.col("other") != F.col("role")) & (F.col("first") <= F.col("start") + reach) & (F.col("last") >= F.col("start") - reach)
    return (weak.join(cells, ["id", "cell"]).where(near).groupBy("id", "kind", "role", "start", "end")
            .agg(F.count_distinct("other").alias("others"))
            .where("others = 2 or role != 'endpoint'").select("id", "kind", "start", "end"))


def secret_spans(found: DataFrame) -> DataFrame:
    """All spans to report: ``id``, ``kind``, ``start``, ``end``. A linked part inside a strong one is left out.

    ``found`` is read several times, so pass settled parts.
    """
    strong = found.where("strong").select("id", "kind", "start", "end")
    weak = linked(found)
    spans = strong.withColumn("strong", F.lit(True)).unionByName(weak.withColumn("strong", F.lit(False)))
    order = Window.partitionBy("id").orderBy("start", "kind")
    ends = F.max(F.when(F.col("strong"), F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    begins = F.min(F.when(F.col("strong"), F.col("start"))).over(order.rowsBetween(0, Window.unboundedFollowing))
    spans = spans.withColumn("covered", (F.coalesce(ends > F.col("start"), F.lit(False))) | F.coalesce(begins < F.col("end"), F.lit(False)))
    return spans.where(F.col("strong") | ~F.col("covered")).select("id", "kind", "start", "end")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document, as counts and as spans."""
    found = settle(candidates(read_table(spark, folder, "documents", "doc_id", "text")), "secret-candidates")
    spans = secret_spans(settle(parts(found), "secret-parts"))
    names = F.array(*[F.lit(k.name) for k in KINDS])
    strong = [n for n, k in enumerate(KINDS) if k.strong]
    listed = lambda these: F.array_join(F.transform(these, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")
    count = lambda n: F.size(F.filter("all", lambda x: x["kind"] == n)).cast("long").alias(f"n_{KINDS[n].name}")
    by_doc = spans.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("all"))
    by_doc = by_doc.select(
        F.col("id").alias("of"), *map(count, range(len(KINDS))),
        listed(F.filter("all", lambda x: x["kind"].isin(strong))).alias("base"), listed(F.col("all")).alias("spans"))
    zero = [F.coalesce(f"n_{k.name}", F.lit(0)).alias(f"n_{k.name}") for k in KINDS]
    return found.select("id").join(settle(by_doc, "secret-spans"), F.col("id").eqNullSafe(F.col("of")), "left").select(
        F.col("id")["key"].alias("doc_id"), *zero[:3],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"), *zero[3:])


def cuts(spans: DataFrame) -> DataFrame:
    """Per document (``of``) the spans as ``cuts``, those that overlap as one."""
    order = Window.partitionBy("id").orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") > before, F.lit(True)).cast("int")
    runs = spans.withColumn("apart", apart).withColumn("run", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.groupBy("id", "run").agg(F.min("start").cast("int").alias("start"), F.max("end").cast("int").alias("end"))
            .groupBy(F.col("id").alias("of")).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("cuts")))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret replaced by ``PLACEHOLDER``; ``n_chars`` follows the text. No document is dropped."""
    found = settle(candidates(docs).where(F.size("matches") > 0), "secret-candidates")
    spans = settle(cuts(secret_spans(settle(parts(found), "secret-parts"))), "secret-cuts")
    text = F.col("doc")["text"]

    def ahead(x: Column, i: Column) -> Column:
        low = F.coalesce(F.get("cuts", i - 1)["end"], F.lit(0))
        return F.concat(F.substring(text, low + 1, x["start"] - low), F.lit(PLACEHOLDER))

    clean = F.concat(F.array_join(F.transform("cuts", ahead), ""), F.substring(text, F.element_at("cuts", -1)["end"] + 1, F.length(text)))
    doc = F.col("doc").withField("text", clean)
    if "n_chars" in docs.columns:
        doc = doc.withField("n_chars", F.length(clean).cast(docs.schema["n_chars"].dataType))
    rows = docs.select(F.struct("*").alias("doc"), row_id("doc_id", F.col("text")).alias("id"))
    hinted = F.coalesce(text.rlike(HINT), F.lit(False))
    cleaned = rows.where(hinted).join(spans, F.col("id") == F.col("of"), "left").select(
        F.when(F.col("of").isNotNull(), doc).otherwise(F.col("doc")).alias("doc"))
    return rows.where(~hinted).select("doc").union(cleaned).select("doc.*")
