"""Groups of near-duplicate documents by an exact join on word shingles.

Two documents are linked when their shingle sets have a Jaccard similarity of at
least 0.75. Then they share a shingle among the first quarter of each set, in any
order that is the same for all; here rare shingles come first. Sets of equal
size and equal first shingles are one group. Pairs are drawn and filtered between
groups; only those that are left are taken apart into sets, and these compared.

Copies by the thousand would make millions of pairs. So each group is first
compared with one other per shared shingle, the one with the fewest rare words of
its own, and all remaining pairs are only drawn between sets that are not yet
connected. That leaves out no link that could change a component.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.membership import maybe_among
from tessera.llm.shingles import shingle_sets
from tessera.llm.tables import read_table, settle

#: Counters for how often shingles occur. Shingles that share one are taken to be as frequent as both
#: together, which can make the join slower but never changes its result.
COUNTERS = 1 << 20
SLICES = 16
#: Texts of about so many bytes are hashed together, which takes some fifty times as much memory.
STEP_BYTES = 1 << 20
SEEN_SETS = 200_000
#: A shingle that occurs so often, and far more often than the average counter says, is not checked for being shared.
COMMON = 4096


def steps(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in runs of about ``STEP_BYTES``, each with the place of its first."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    part = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // STEP_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for low, high in zip(edges, edges[1:]):
        if high > low:
            yield low, texts.slice(low, high - low).to_numpy(zero_copy_only=False).tolist()


def frequency_classes(docs: DataFrame) -> bytes:
    """For each counter, the logarithm of how many shingles of all documents fell on it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, texts in steps(batch[0]):
                counts += np.bincount((np.concatenate(shingle_sets(texts)) >> np.uint64(44)).astype(np.int64), minlength=COUNTERS)
        if counts.any():
            yield pa.record_batch([pa.array(range(SLICES)), pa.array([c.tobytes() for c in counts.reshape(SLICES, -1)])], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, counts in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                sums[place] = sums.get(place, 0) + np.frombuffer(counts, np.int64)
        if sums:
            yield pa.record_batch([pa.array(list(sums)), pa.array([c.tobytes() for c in sums.values()])], ["slice", "counts"])

    schema = "slice long, counts binary"
    total = np.zeros((SLICES, COUNTERS // SLICES), np.int64)
    for place, counts in docs.select("text").mapInArrow(count, schema).repartition(SLICES, "slice").mapInArrow(add, schema).collect():
        total[place] += np.frombuffer(counts, np.int64)
    return np.minimum(8 * np.log2(1 + total.ravel()), 255).astype(np.uint8).tobytes()


def common_class(classes: bytes) -> int:
    """The frequency class from which shingles are common."""
    return math.ceil(8 * math.log2(max(COMMON, 4 * np.exp2(np.frombuffer(classes, np.uint8) / 8).mean())))


def first_shingles(shingles: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Those of a set of which a linked set must have one: more than the quarter that it can be without."""
    ranked = (classes[(shingles >> np.uint64(44)).astype(np.int64)].astype(np.uint64) << np.uint64(56)) | (shingles >> np.uint64(8))
    least = -(-3 * len(shingles) // 4)
    return np.sort(np.partition(ranked, len(shingles) - least)[:len(shingles) - least + 1])


SIGNATURE = "doc_id long, text_hash long, n_shingles long, set_id binary, group_id long, first array<long>"


def signatures(docs: DataFrame, frequencies: bytes) -> DataFrame:
    """Per document the id of its shingle set and of its group.

    ``group_id`` and ``first`` are only given where a task meets a set for the first time.
    """
    classes = docs.sparkSession.sparkContext.broadcast(frequencies)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, seen = np.frombuffer(classes.value, np.uint8), set()
        for batch in batches:
            for at, texts in steps(batch[2]):
                rows = []
                for shingles in shingle_sets(texts):
                    name = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                    group = first = None
                    if len(shingles) and name not in seen:
                        seen = seen if len(seen) < SEEN_SETS else set()
                        seen.add(name)
                        first = first_shingles(shingles, rank).view(np.int64)
                        group = int.from_bytes(hashlib.blake2b(first.tobytes() + len(shingles).to_bytes(8), digest_size=8).digest(), signed=True)
                    rows.append((len(shingles), name, group, first))
                sizes, names, groups, firsts = zip(*rows)
                yield pa.record_batch(
                    [batch[0].slice(at, len(rows)), batch[1].slice(at, len(rows)), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
                     pa.array(groups, pa.int64()), pa.array(firsts, pa.list_(pa.int64()))],
                    ["doc_id", "text_hash", "n_shingles", "set_id", "group_id", "first"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(sign, SIGNATURE)


def rest(size: Column) -> Column:
    """How many shingles of a set are not among its first."""
    return F.ceil(3 * size / 4) - 1


def needed(a: Column, b: Column) -> Column:
    """How many of their first shingles linked sets of these sizes have in common at least."""
    return F.ceil(3 * (a + b) / 7) - F.greatest(rest(a), rest(b))


def may_be_linked(a: Callable[[str], Column], b: Callable[[str], Column]) -> Column:
    """Whether two sets can be linked, judging by their sizes and by where a shared shingle stands in them.

    What comes before it in one set can only be shared with what comes before it in the other; so for what follows.
    """
    most = F.least(a("rank"), b("rank")) + F.least(a("reach") - a("rank"), b("reach") - b("rank"))
    return (4 * F.least(a("size"), b("size")) >= 3 * F.greatest(a("size"), b("size"))) & (7 * most >= 3 * (a("size") + b("size")))


def shared_shingles(signed: DataFrame, groups: DataFrame, common: int) -> DataFrame:
    """One row for each of a group's first shingles that another group has too.

    Of these, ``rank`` come before it. ``reach`` is how many shingles a set of the
    group can have in common with one of another. Shingles of class ``common`` and
    above count as shared, so that no task has to gather all groups that have one.
    """
    entries = signed.where("first is not null").select("group_id", F.posexplode("first").alias("place", "shingle"))
    often = F.shiftrightunsigned("shingle", 56) >= common
    here = Window.partitionBy("shingle", F.when(often, F.col("group_id")))
    shared = (entries.withColumn("low", F.min("group_id").over(here)).withColumn("high", F.max("group_id").over(here))
              .where(often | (F.col("low") < F.col("high"))).select("shingle", "group_id", "place").distinct())
    own = Window.partitionBy("group_id")
    return shared.join(groups, "group_id").select(
        "shingle", "group_id", "size", (F.row_number().over(own.orderBy("place")) - 1).alias("rank"),
        (rest(F.col("size")) + F.count("*").over(own)).alias("reach"))


def linked(pairs: DataFrame, signed: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs ``a, b`` of sets whose similarity is at least 0.75, by comparing a text of each."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                names = [part[c].to_pylist() for c in ("a", "b")]
                texts = {name: text for c, side in zip(("text_a", "text_b"), names) for name, text in zip(side, part[c].cast(pa.binary()).to_pylist())}
                sets = dict(zip(texts, shingle_sets(list(texts.values()))))
                keep = []
                for a, b in zip(*names):
                    both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                    keep.append(100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = settle(pairs, "likely-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = settle(signed.where("group_id is not null").join(wanted, "set_id", "left_semi").groupBy("set_id").agg(
        F.first("text_hash").alias("text_hash")), "wanted-texts")
    texts = docs.select("text", F.xxhash64("text").alias("text_hash")).where(maybe_among(wanted.select("text_hash"))(F.col("text_hash")))
    texts = settle(texts.groupBy("text_hash").agg(F.first("text").alias("text")).join(wanted, "text_hash").select("set_id", "text"), "compared-texts")
    side = lambda name: texts.select(F.col("set_id").alias(name), F.col("text").alias(f"text_{name}"))
    return settle(pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a binary, b binary"), "set-links")


def pairs_with_one(members: DataFrame) -> DataFrame:
    """Each group with one of those that share a shingle: the one with the fewest shingles of its own."""
    own = (F.col("size") - F.col("reach")).alias("own")
    hubs = members.groupBy("shingle").agg(F.min(F.struct(own, "group_id", "size", "rank", "reach")).alias("hub"), F.count("*").alias("groups")).where("groups > 1")
    hub = F.col("hub").getField
    return members.join(hubs, "shingle").where((hub("group_id") != F.col("group_id")) & may_be_linked(hub, F.col)).select(
        F.struct(hub("group_id").alias("group_id"), hub("size").alias("size")).alias("a"), F.struct("group_id", "size").alias("b"))


def remaining_pairs(members: DataFrame, parts: DataFrame) -> DataFrame:
    """All pairs of parts that are not connected and may be linked.

    A part is what one component has of a group; ``parts`` lists them as ``group_id,
    size, label``. In each shingle's list the parts of its largest component are only
    paired with the others. A set that needs k of its shared shingles to be in the
    other one can be without all but k - 1 of them, so only those before the last
    k - 1 are looked up. Parts of one group share all first shingles and have one
    list, under the group's id.
    """
    split = parts.groupBy("group_id").agg(F.count("*").alias("parts")).where("parts > 1").select("group_id")
    lists = members.join(parts.select("group_id", "label"), "group_id").select("shingle", "group_id", "label", "size", "rank", "reach").union(
        parts.join(split, "group_id").select("group_id", "group_id", "label", "size", F.lit(0), "size"))
    sizes = lists.groupBy("shingle", "label").count()
    lead = sizes.groupBy("shingle").agg(F.max(F.struct("count", "label"))["label"].alias("lead"), F.count("*").alias("labels")).where("labels > 1")
    lists = settle(lists.join(lead, "shingle").drop("labels"), "split-shingles")
    a, b = lists.where("label != lead").alias("a"), lists.alias("b")
    of_a, of_b = (lambda c: F.col(f"a.{c}")), (lambda c: F.col(f"b.{c}"))
    apart = (of_a("label") != of_b("label")) & ((of_b("label") == of_b("lead")) | (of_a("label") < of_b("label")))
    early = lambda of: of("rank") <= of("reach") - rest(of("size")) - needed(of_a("size"), of_b("size"))
    both = a.join(b, (of_a("shingle") == of_b("shingle")) & apart & may_be_linked(of_a, of_b) & early(of_a) & early(of_b))
    part = lambda of: F.struct(*[of(c).alias(c) for c in ("group_id", "size", "label")])
    return both.select(part(of_a).alias("a"), part(of_b).alias("b"))


def likely(pairs: DataFrame, shared: DataFrame) -> DataFrame:
    """The distinct pairs ``a, b`` whose groups have enough first shingles in common. ``shared`` lists those of each group."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    side = lambda name: shared.select(F.col("group_id").alias(f"group_{name}"), F.col("shingles").alias(f"of_{name}"))
    both = pairs.join(side("a"), F.col("a.group_id") == F.col("group_a"), "left").join(side("b"), F.col("b.group_id") == F.col("group_b"), "left")
    enough = F.size(F.array_intersect("of_a", "of_b")) >= needed(F.col("a.size"), F.col("b.size"))
    return both.where((F.col("a.group_id") == F.col("b.group_id")) | enough).select("a", "b")


def expanded(pairs: DataFrame, sets: DataFrame, *key: str) -> DataFrame:
    """Pairs of groups or parts as pairs of the ``sets`` that have their ``key``."""
    for name in ("a", "b"):
        side = sets.select(F.col("set_id").alias(f"set_{name}"), *[F.col(c).alias(f"{c}_{name}") for c in key])
        pairs = pairs.select("*", *[F.col(name)[c].alias(f"{c}_{name}") for c in key]).join(side, [f"{c}_{name}" for c in key])
    return pairs.select(F.col("set_a").alias("a"), F.col("set_b").alias("b"))


def set_links(docs: DataFrame, signed: DataFrame, common: int) -> DataFrame:
    """Pairs ``a, b`` of linked sets, enough to connect all that links connect."""
    sets = settle(signed.where("group_id is not null").groupBy("set_id").agg(
        F.first("group_id").alias("group_id"), F.first("n_shingles").alias("size")), "shingle-sets")
    groups = settle(sets.groupBy("group_id").agg(F.first("size").alias("size"), F.min("set_id").alias("lead")), "groups")
    members = settle(shared_shingles(signed, groups.select("group_id", "size"), common), "shared-shingles")
    shared = settle(members.groupBy("group_id").agg(F.collect_list("shingle").alias("shingles")), "shingles-by-group")

    between = expanded(likely(pairs_with_one(members), shared), groups.select("group_id", F.col("lead").alias("set_id")), "group_id")
    within = sets.join(groups.select("group_id", "lead"), "group_id").where("set_id != lead").select(F.col("lead").alias("a"), F.col("set_id").alias("b"))
    links = linked(between.union(within), signed, docs)

    labelled = sets.join(components(links), F.col("set_id") == F.col("node"), "left")
    labelled = settle(labelled.select("group_id", "size", F.coalesce("label", "set_id").alias("label"), "set_id"), "labelled-sets")
    pairs = likely(remaining_pairs(members, labelled.select("group_id", "size", "label").distinct()), shared)
    return links.union(linked(expanded(pairs, labelled, "group_id", "label"), signed, docs))


def grouped(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id`` of each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest doc_id that links lead to. A null text or one
    without words has an empty set and is linked with nothing.
    """
    frequencies = frequency_classes(docs)
    signed = settle(signatures(docs, frequencies), "signatures")
    labels = settle(components(set_links(docs, signed, common_class(frequencies))), "set-components")
    rows = signed.select("doc_id", "text_hash", "n_shingles", "set_id")
    rows = rows.join(labels, F.col("set_id") == F.col("node"), "left").withColumn("label", F.coalesce("label", "set_id"))
    firsts = settle(rows.where("n_shingles > 0").groupBy(F.col("label").alias("of")).agg(F.min("doc_id").alias("component_id"), F.count("*").alias("docs"))
                    .where("docs > 1"), "component-ids")
    return rows.join(firsts, (F.col("label") == F.col("of")) & (F.col("n_shingles") > 0), "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return grouped(read_table(spark, folder, "documents", "doc_id", "text")).drop("text_hash")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near-duplicates: of each group the document with the smallest doc_id stays.

    Of rows that are equal in doc_id and text one stays. Documents without words
    are in no group, and all stay.
    """
    rows = settle(grouped(docs.select("doc_id", "text")), "document-groups").where("n_shingles > 0 and component_id is not null")
    row = F.struct("doc_id", "text_hash")
    kept = rows.groupBy("component_id").agg(F.min(row).alias("kept"), F.count("*").alias("docs")).where("docs > 1")
    spare = settle(rows.join(kept, "component_id").groupBy(row.alias("row")).agg(
        F.first(row == F.col("kept")).alias("kept"), F.count("*").alias("times")).where("not kept or times > 1"), "spare-documents")
    named = docs.select(F.struct("*").alias("doc"), F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash")).alias("row"))
    named = named.withColumn("suspect", maybe_among(spare.select(F.xxhash64("row")))(F.xxhash64("row")))
    suspects = named.where("suspect")
    alone = suspects.join(spare, "row", "left_anti").select("doc")
    repeated = suspects.join(spare.where("kept"), "row", "left_semi").dropDuplicates(["row"]).select("doc")
    return named.where("not suspect").select("doc").union(alone).union(repeated).select("doc.*")
