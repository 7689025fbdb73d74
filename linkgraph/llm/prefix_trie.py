"""The prefix trie of a corpus of conversations, built in sorted shards around a skeleton.

Conversations that begin with the same turns share a path of the trie, so a model needs
to read those turns only once.  A path is the sequence of its nodes' digests, each made
from the digest before it and one turn.  In the order of paths every subtree is one run.

The paths are cut into ranges, and the first path of each range is a splitter.  Only the
splitters and what leads to them, the skeleton, can have a subtree that crosses ranges.
Every task knows the skeleton.  It finishes all other nodes of its range by itself, and
for the skeleton's nodes it hands on what hangs from them directly, to be added up over
all ranges.  The skeleton then passes its sums from the bottom to the root.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from linkgraph.llm.common import arrow_rows, stage

#: Bytes of a node in a path: its digest, and the length of its turn's text.
DIGEST, STEP = 16, 24
#: Paths that are looked at to place one splitter.
SAMPLED = 100
#: A splitter has this many turns at most, which bounds the skeleton: so many nodes for each range.
SPLITTER_TURNS = 32
ROOT = b""

TURNS = "array<struct<role:string,text:string>>"


# --- paths -----------------------------------------------------------------------------------


def path_of(roles: list[str | None], texts: list[str | None]) -> bytes:
    """Digest and text length of every node that a conversation leads through, from its first turn on."""
    steps, before = [], ROOT
    for role, text in zip(roles, texts, strict=True):
        own, said = (role or "").encode(), (text or "").encode()
        before = xxhash.xxh3_128_digest(b"%b%d:%b%b" % (before, len(own), own, said))
        steps.append(before + len(said).to_bytes(STEP - DIGEST))
    return b"".join(steps)


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """``(conv_id, path)`` of each row of ``conversations`` (``conv_id``, ``turns``)."""

    @F.arrow_udf("binary")
    def paths(turns: pa.Array) -> pa.Array:
        found = []
        for k in range(0, len(turns), 256):
            part = turns[k : k + 256].fill_null([])
            ends = np.cumsum([0, *map(len, part)]).tolist()
            roles, texts = (part.flatten().field(c).to_pylist() for c in (0, 1))
            found += [path_of(roles[i:j], texts[i:j]) for i, j in zip(ends, ends[1:], strict=False)]
        return pa.array(found, pa.binary())

    named = conversations.where("conv_id is not null")
    return named.select(F.col("conv_id").cast("long").alias("conv_id"), paths(F.col("turns").cast(TURNS)).alias("path"))


def splitters(paths: DataFrame, ranges: int) -> list[bytes]:
    """The first paths of about ``ranges`` equal ranges of distinct ``paths``, by a sample; one row for each reaches the driver."""
    one_in = max(1, paths.count() // (SAMPLED * ranges))
    sample = paths.where(F.pmod(F.xxhash64("path"), F.lit(one_in)) == 0)
    short = sample.select(F.expr(f"substring(path, 1, {SPLITTER_TURNS * STEP})").alias("path"))
    firsts = short.repartitionByRange(ranges, "path").groupBy(F.spark_partition_id()).agg(F.min("path").alias("path"))
    return sorted(bytes(r["path"]) for r in firsts.collect())[1:]


# --- nodes ---------------------------------------------------------------------------------------


@dataclass
class Node:
    """A node and the sums over its subtree, or over the part of it that has been seen."""

    digest: bytes
    parent: bytes
    depth: int
    size: int
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    children: list[Node] = field(default_factory=list)

    def add(self, conv_id: int | None, n_convs: int) -> None:
        """Add conversations, the smallest of which is ``conv_id``."""
        self.n_convs += n_convs
        if self.conv_id is None or (conv_id is not None and conv_id < self.conv_id):
            self.conv_id = conv_id

    def take(self, child: Node) -> None:
        """Add a finished child."""
        self.add(child.conv_id, child.n_convs)
        self.n_children += 1
        self.n_leaves += child.n_leaves
        self.saved_tokens += child.saved_tokens

    def finish(self) -> None:
        """Count the node itself, once it has all its children."""
        self.n_leaves += not self.n_children
        self.saved_tokens += (self.n_convs - 1) * self.size

    def row(self, parent_conv_id: int | None) -> tuple:
        sums = (self.n_convs, self.n_children, self.n_leaves, self.saved_tokens)
        return (self.digest, self.parent, self.conv_id, self.depth, parent_conv_id, *sums)


NODE = (
    "node binary, parent binary, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long"
)


def steps_of(path: bytes) -> list[tuple[bytes, int]]:
    """Digest and text length of each node on a path."""
    return [(path[k : k + DIGEST], int.from_bytes(path[k + DIGEST : k + STEP])) for k in range(0, len(path), STEP)]


def skeleton_of(firsts: list[bytes]) -> dict[bytes, Node]:
    """The root and all nodes that lead to the splitters, by digest."""
    found = {ROOT: Node(ROOT, ROOT, 0, 0)}
    for path in firsts:
        parent = ROOT
        for depth, (digest, size) in enumerate(steps_of(path), 1):
            found.setdefault(digest, Node(digest, parent, depth, size))
            parent = digest
    return found


def range_nodes(rows: Iterable[tuple[bytes, int, int]], skeleton: set[bytes]) -> Iterator[tuple]:
    """Rows of ``NODE`` for the nodes of sorted ``(path, conv_id, n)``, each distinct path once.

    Nodes of the skeleton come last, with the sums of what hangs from them directly.  The parent's
    ``conv_id`` is left open where the parent is one of them.
    """
    bones = {ROOT: Node(ROOT, ROOT, 0, 0)}
    line: list[Node] = []  # from below the skeleton to the latest path's end

    def finish(keep: int) -> Iterator[tuple]:
        while len(line) > keep:
            node = line.pop()
            node.finish()
            yield from (child.row(node.conv_id) for child in node.children)
            node.children = []
            if line:
                line[-1].take(node)
                line[-1].children.append(node)
            else:
                bones[node.parent].take(node)
                yield node.row(None)

    for path, conv_id, n in rows:
        steps, bone, known = steps_of(path), bones[ROOT], 0
        while known < len(steps) and steps[known][0] in skeleton:
            digest, size = steps[known]
            known += 1
            bone = bones.setdefault(digest, Node(digest, bone.digest, known, size))
        own = steps[known:]
        shared = 0
        while shared < min(len(own), len(line)) and line[shared].digest == own[shared][0]:
            shared += 1
        yield from finish(shared)
        for digest, size in own[shared:]:
            line.append(Node(digest, line[-1].digest if line else bone.digest, known + len(line) + 1, size))
        (line[-1] if line else bone).add(conv_id, n)
    yield from finish(0)
    yield from (bone.row(None) for bone in bones.values())


def join_skeleton(skeleton: dict[bytes, Node], sums: Iterable) -> list[tuple]:
    """Rows of ``NODE`` for the skeleton, from what hangs directly from its nodes in all ranges together."""
    for r in sums:
        node = skeleton[bytes(r["node"])]
        node.add(r["conv_id"], r["n_convs"])
        node.n_children, node.n_leaves, node.saved_tokens = r["n_children"], r["n_leaves"], r["saved_tokens"]
    for node in sorted(skeleton.values(), key=lambda x: -x.depth):
        node.finish()
        if node.depth:
            skeleton[node.parent].take(node)
    return [x.row(skeleton[x.parent].conv_id if x.depth else None) for x in skeleton.values() if x.n_convs]


def ending_digests(paths: DataFrame) -> DataFrame:
    """``(end, ends_sha256)``: SHA-256 of the ascending, comma-joined IDs of the conversations that end at a node.

    The IDs of a node are read one after the other by one task, which keeps none of them.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, end, running = ["end", "ends_sha256"], None, hashlib.sha256()
        for batch in batches:
            done: list[tuple[bytes, str]] = []
            for now, conv_id in zip(batch.column("end").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
                if now == end:
                    running.update(b",%d" % conv_id)
                    continue
                if end is not None:
                    done.append((end, running.hexdigest()))
                end, running = now, hashlib.sha256(b"%d" % conv_id)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done, strict=True)], names)
        if end is not None:
            yield pa.RecordBatch.from_arrays([pa.array([end]), pa.array([running.hexdigest()])], names)

    last = F.expr(f"substring(path, -{STEP}, {DIGEST})").alias("end")
    dealt = paths.select(last, "conv_id").repartition("end").sortWithinPartitions("end", "conv_id")
    return dealt.mapInArrow(digest, "end binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each different beginning of the ``conversations`` (``conv_id``, ``turns``).

    ``turns`` is an array of ``(role, text)``; a NULL role or text counts as empty, a NULL array
    as one without turns.  Rows without a ``conv_id`` are left out, and rows that repeat one
    count each.  Other columns are ignored; an empty table has no nodes.  Columns:

    * ``conv_id``, the smallest conversation that begins so; ``depth``, the number of turns
    * ``parent_conv_id``, the ``conv_id`` of the beginning with one turn less, NULL at the root
    * ``n_convs``, conversations that begin so; ``n_children``, different next turns;
      ``n_leaves``, beginnings from here on that nothing continues
    * ``saved_tokens``, UTF-8 bytes that need not be read again if every turn from here on
      is read once for all conversations that share it
    * ``ends_sha256``, SHA-256 of the IDs, ascending and comma-joined, of conversations that end here

    There are as many ranges as shuffle partitions.
    """
    spark = conversations.sparkSession
    paths = stage(conversation_paths(conversations), "conversation_paths")
    # Copies of a conversation are one path, however many there are.
    distinct = stage(paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n")), "trie_paths")
    firsts = splitters(distinct, int(spark.conf.get("spark.sql.shuffle.partitions")))
    skeleton = skeleton_of(firsts)
    known, schema = set(skeleton), to_arrow_schema(T.StructType.fromDDL(NODE))

    @F.arrow_udf("int")
    def range_of(path: pa.Array) -> pa.Array:
        return pa.array([bisect_right(firsts, x) for x in path.to_pylist()], pa.int32())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("path", "conv_id", "n")), strict=True))
        nodes = range_nodes(rows, known)
        while held := [row for row, _ in zip(nodes, range(10_000), strict=False)]:
            yield arrow_rows(schema, list(zip(*held, strict=True)))

    in_ranges = distinct.withColumn("range", range_of("path")).repartitionById(len(firsts) + 1, "range").sortWithinPartitions("path")
    found = stage(in_ranges.select("path", "conv_id", "n").mapInArrow(build, NODE), "trie_nodes")
    # The skeleton has at most SPLITTER_TURNS nodes for each range, and the root.
    bones = F.broadcast(spark.createDataFrame([(x,) for x in known], "node binary"))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    hanging = found.join(bones, "node", "left_semi").groupBy("node").agg(F.min("conv_id").alias("conv_id"), *sums)
    top = spark.createDataFrame(join_skeleton(skeleton, hanging.collect()), NODE)
    parents = F.broadcast(top.select(F.col("node").alias("parent"), F.col("conv_id").alias("_conv_id")))
    below = found.join(bones, "node", "left_anti").join(parents, "parent", "left")
    nodes = below.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_conv_id")).drop("_conv_id").unionByName(top)
    ends = ending_digests(paths)
    return nodes.join(ends, nodes.node == ends.end, "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
