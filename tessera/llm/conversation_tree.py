"""The tree of all conversations that begin alike, with what could be saved by computing shared turns once.

Each node stands for a sequence of first turns. In order of their turns, the
conversations of a node lie next to each other. So they are dealt in that order
into shards, and each shard is read once from start to end, which finishes every
node whose conversations all lie in it. Only nodes on the way to a boundary
between two shards can have conversations in several. They form a small tree of
their own, which all tasks know; each shard adds its part of their figures, and
the parts are summed. A beginning or a whole conversation shared by most of the
table is thereby spread over many shards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import settle

#: Letters that stand for one turn in a path.
WIDTH = 32
#: Shards for each shuffle partition, and conversations looked at to find each boundary.
SHARDS, LOOKS = 4, 16
#: Members of a node are passed on in texts of about so many letters.
PIECE = 1 << 20
NODE = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
#: Finished nodes; ``above`` is the number of a shared parent, whose smallest member is not known yet.
FINISHED = ", ".join(f"{c} long" for c in NODE) + ", ends_sha256 string, above long"
#: Parts of shared nodes: figures, or a piece of the list of members that end there.
PART = "number long, last long, shard long, piece long, ends string"
NOTHING = hashlib.sha256(b"").hexdigest()


def turn_lists(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` in order, each as a ``key`` (role and text) and the text's ``length``.

    A null turn number comes first, and turns of equal number go by role, then by
    text. A null role or text is empty. Repeated rows are turns of their own. Rows
    without ``conv_id`` belong to no conversation and are left out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    # The beginning of the text orders turns of equal number without moving whole texts.
    turn = F.struct("turn", role.alias("role"), F.substring(text, 1, 64).alias("begin"),
                    F.md5(F.concat_ws(":", F.length(role), role, text)).alias("key"), F.length(text).alias("length"))
    return (conversations.where("conv_id is not null").select("conv_id", turn.alias("turn")).groupBy("conv_id")
            .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["key"].alias("key"), t["length"].alias("length"))).alias("turns")))


def alike(one: str, other: str) -> int:
    """Number of first turns that two paths share."""
    if one == other:
        return len(one) // WIDTH
    most = min(len(one), len(other))
    low, step = 0, WIDTH
    while low < most and one[low:low + step] == other[low:low + step]:
        low, step = low + step, step * 2
    while step > WIDTH:
        step //= 2
        if one[low:low + step] == other[low:low + step]:
            low += step
    return min(low, most) // WIDTH


@dataclass
class Skeleton:
    """The tree of the paths to the boundaries between shards. Node 0 is the root."""

    bounds: list[tuple[str, int]]
    numbers: list[list[int]] = field(default_factory=lambda: [[0]])
    above: list[int] = field(default_factory=lambda: [0])
    depths: list[int] = field(default_factory=lambda: [0])

    def __post_init__(self) -> None:
        before = ""
        for path, _ in self.bounds:
            own = self.numbers[-1][:alike(before, path) + 1]
            for depth in range(len(own), len(path) // WIDTH + 1):
                self.above.append(own[-1])
                self.depths.append(depth)
                own.append(len(self.above) - 1)
            self.numbers.append(own)
            before = path

    def near(self, shard: int) -> list[tuple[str, list[int]]]:
        """Paths to the boundaries of a shard, with the numbers of their nodes."""
        paths = ["", *(path for path, _ in self.bounds)]
        return [(paths[i], self.numbers[i]) for i in (shard, shard + 1) if i < len(paths)]


def skeleton(paths: DataFrame, shards: int) -> Skeleton:
    """Boundaries that deal the conversations evenly, found from a sample. The result does not depend on them."""
    total = paths.count()
    share = int(min(1.0, shards * LOOKS / max(total, 1)) * (1 << 30))
    seen = sorted(map(tuple, paths.where(F.pmod(F.xxhash64("conv_id"), F.lit(1 << 30)) < share).select("path", "conv_id").collect()))
    bounds = []
    for i in range(LOOKS, len(seen), LOOKS):
        (before, _), (path, conv_id) = seen[i - 1], seen[i]
        # As much of the path as tells it from the one before.
        bounds.append((path, conv_id) if path == before else (path[:(alike(before, path) + 1) * WIDTH], -(1 << 63)))
    return Skeleton(bounds)


@dataclass(slots=True)
class Node:
    """A node with conversations still to come."""

    depth: int
    last: int
    number: int | None
    first: int = 1 << 63
    members: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: object = None
    pieces: int = 0
    below: list[tuple] = field(default_factory=list)


class Shard:
    """Reads the conversations of a shard in order and gathers finished nodes and parts of shared ones."""

    def __init__(self, number: int, tree: Skeleton) -> None:
        self.number, self.bounds = number, tree.near(number)
        self.path, self.open = "", [Node(0, 0, 0)]
        self.finished: list[tuple] = []
        self.parts: list[tuple] = []

    def add(self, conv_id: int, path: str, lengths: list[int]) -> None:
        common = alike(self.path, path)
        self.close(common)
        shared: list[int] = []
        if len(lengths) > common:
            shared = max((numbers[:alike(bound, path) + 1] for bound, numbers in self.bounds), key=len)
        for depth in range(common + 1, len(lengths) + 1):
            self.open.append(Node(depth, lengths[depth - 1], shared[depth] if depth < len(shared) else None))
        self.path, node = path, self.open[-1]
        node.members += 1
        node.first = min(node.first, conv_id)
        if node.number is None:
            if node.ends is None:
                node.ends = hashlib.sha256(b"%d" % conv_id)
            else:
                node.ends.update(b",%d" % conv_id)
        else:
            node.ends = node.ends or []
            node.ends.append(conv_id)
            if len(node.ends) * 8 > PIECE:
                self.pass_on(node)

    def pass_on(self, node: Node) -> None:
        if node.ends:
            self.parts.append((None,) * 9 + (node.number, None, self.number, node.pieces, ",".join(map(str, node.ends))))
            node.ends, node.pieces = None, node.pieces + 1

    def close(self, depth: int) -> None:
        """Finish all open nodes below a depth."""
        while len(self.open) > depth + 1:
            node, parent = self.open.pop(), self.open[-1]
            if node.number is not None:
                self.share(node)
                continue
            leaves, saved = node.leaves or 1, node.saved + (node.members - 1) * node.last
            self.finished += [(*row[:2], node.first, *row[3:]) for row in node.below]
            row = (node.first, node.depth, None, node.members, node.children, leaves, saved, node.ends.hexdigest() if node.ends else NOTHING, parent.number)
            (parent.below if parent.number is None else self.finished).append(row)
            parent.first, parent.members, parent.children = min(parent.first, node.first), parent.members + node.members, parent.children + 1
            parent.leaves, parent.saved = parent.leaves + leaves, parent.saved + saved

    def share(self, node: Node) -> None:
        """Pass on the part of a shared node that lies in this shard, without what lies below other shared nodes."""
        self.pass_on(node)
        first = node.first if node.members else None
        self.parts.append((first, None, None, node.members, node.children, node.leaves, node.saved, None, None, node.number, node.last, None, None, None))

    def rows(self) -> list[tuple]:
        rows = [row + (None,) * 5 for row in self.finished] + self.parts
        self.finished, self.parts = [], []
        return rows

    def end(self) -> list[tuple]:
        self.close(0)
        self.share(self.open.pop())
        return self.rows()


def dealt(paths: DataFrame, tree: Skeleton) -> DataFrame:
    """All conversations, each shard in order within one partition."""
    shared = paths.sparkSession.sparkContext.broadcast(tree.bounds)

    @F.pandas_udf("long")
    def shard(path: pd.Series, conv_id: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(shared.value, key) for key in zip(path, conv_id)], dtype="int64")

    return paths.withColumn("shard", shard("path", "conv_id")).repartition("shard").sortWithinPartitions("shard", "path", "conv_id")


def read_shards(paths: DataFrame, tree: Skeleton) -> DataFrame:
    """Finished nodes and parts of shared ones."""
    shared = paths.sparkSession.sparkContext.broadcast(tree)
    kinds = {"string": pa.string(), "long": pa.int64()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split(" ") for c in f"{FINISHED}, {PART}".split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

        now = None
        for rows in batches:
            for number, conv_id, path, lengths in zip(*(rows.column(c).to_pylist() for c in ("shard", "conv_id", "path", "lengths"))):
                if now is None or now.number != number:
                    if now:
                        yield batch(now.end())
                    now = Shard(number, shared.value)
                now.add(conv_id, path, lengths)
                if len(now.finished) + len(now.parts) > 20_000:
                    yield batch(now.rows())
        if now:
            yield batch(now.end())

    return dealt(paths, tree).mapInArrow(read, f"{FINISHED}, {PART}")


def ends_of_shared(parts: DataFrame) -> dict[int, str]:
    """Checksums of the members that end at shared nodes. The pieces of a list are read one after another, not gathered."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sums = None, {}
        for batch in batches:
            for number, ends in zip(batch.column("number").to_pylist(), batch.column("ends").to_pylist()):
                if number == now:
                    sums[number].update(b",")
                else:
                    now, sums[number] = number, hashlib.sha256()
                sums[number].update(ends.encode())
        yield pa.record_batch([pa.array(list(sums), pa.int64()), pa.array([s.hexdigest() for s in sums.values()], pa.string())], ["number", "digest"])

    pieces = parts.where("ends is not null").select("number", "shard", "piece", "ends")
    rows = pieces.repartition("number").sortWithinPartitions("number", "shard", "piece").mapInArrow(digest, "number long, digest string")
    return dict(map(tuple, rows.collect()))


def shared_nodes(parts: DataFrame, tree: Skeleton) -> list[tuple]:
    """The nodes of the skeleton in full. There are only as many as turns on the paths to the boundaries."""
    sums = [F.sum(c).alias(c) for c in NODE[3:]]
    rows = {r["number"]: r for r in parts.where("last is not null").groupBy("number").agg(F.min("conv_id").alias("conv_id"), *sums, F.max("last").alias("last")).collect()}
    if not rows or rows[0]["conv_id"] is None and len(rows) == 1:
        return []
    ends = ends_of_shared(parts)
    nodes = [[r["conv_id"] if r["conv_id"] is not None else 1 << 63, *(r[c] for c in NODE[3:]), r["last"]] for _, r in sorted(rows.items())]
    for number in range(len(nodes) - 1, -1, -1):
        first, members, children, leaves, saved, last = nodes[number]
        nodes[number][3:5] = leaves, saved = leaves if children else 1, saved + (members - 1) * last
        if number:
            above = nodes[tree.above[number]]
            above[0] = min(above[0], first)
            for i, more in enumerate((members, 1, leaves, saved), 1):
                above[i] += more
    return [(n[0], tree.depths[i], nodes[tree.above[i]][0] if i else None, *n[1:5], ends.get(i, NOTHING), i) for i, n in enumerate(nodes)]


def tree_nodes(lists: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``lists`` has one row per conversation, as ``turn_lists`` returns them; it may
    have no turns. A node's members are the conversations that begin with it, and
    it goes by the smallest of them and its depth. ``saved_tokens`` counts the
    letters of its last turn for each member but one, summed over it and all nodes
    below; ``ends_sha256`` is a checksum of the members that end there. No
    conversations give no nodes.
    """
    spark = lists.sparkSession
    paths = settle(lists.select("conv_id", F.array_join("turns.key", "").alias("path"), F.col("turns.length").alias("lengths")), "conversation-paths")
    tree = skeleton(paths, SHARDS * int(spark.conf.get("spark.sql.shuffle.partitions")))
    read = settle(read_shards(paths, tree), "conversation-nodes")
    parts, columns = read.where("number is not null"), [*NODE, "ends_sha256"]
    shared = spark.createDataFrame(shared_nodes(parts, tree), FINISHED)
    parents = F.broadcast(shared.select(F.col("above").alias("number_above"), F.col("conv_id").alias("parent")))
    finished = read.where("number is null").join(parents, F.col("above") == F.col("number_above"), "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "parent"))
    return finished.select(columns).union(shared.select(columns))


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """The tree of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``), as ``tree_nodes`` describes it."""
    return tree_nodes(turn_lists(conversations))
