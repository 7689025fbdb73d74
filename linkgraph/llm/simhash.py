"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

The search is an index in Gray order, split over tasks.  The 64 bits are cut into one
block more than fingerprints may differ in bits, so two near ones agree in a whole
block.  Every distinct fingerprint goes to one group for each block, by the block's first
few bits, as many as make about one group for each task.  Within a group fingerprints
are sorted by Gray rank, which puts those with shared bits side by side.  Runs of
them form nodes that keep their common bits, and two nodes are compared as a
whole: where their common bits already differ too often, nothing below them is
looked at.  A group passes on a spanning tree of its links, not the links, and
the components of these trees over all groups are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from linkgraph.llm.common import arrow_rows, row_schema, stage, text_batches
from linkgraph.operators.stars import star_components
from linkgraph.sources.io import new_run_dir

#: Children of a node of the index, and pairs of nodes that are compared at a time.
FANOUT, PAIRS_AT_ONCE = 8, 20_000


# --- fingerprints ----------------------------------------------------------------


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text: a bit is set where over half of its shingles' hashes have it.

    Shingles are ``shingle`` words in a row, letters A-Z lowered, repeats
    included; a text with fewer words is one shingle, one without words has 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[: len(words) - size] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], 42) for i, j in zip(starts, ends[size - 1 :].tolist(), strict=True)], "<u8")
    votes = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 100_000):
        votes += np.unpackbits(hashes[k : k + 100_000].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of whole texts, the fingerprint as a signed 64-bit integer; NULL texts are empty."""
    schema = row_schema("fingerprint long", docs.schema["doc_id"])
    arrow_schema = to_arrow_schema(schema)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches):
            own = np.array([fingerprint(x, shingle) for x in texts], np.uint64).view(np.int64)
            yield arrow_rows(arrow_schema, [batch.column("doc_id"), own])

    return docs.select("doc_id", "text").mapInArrow(mark, schema)


# --- the index --------------------------------------------------------------------


def gray_rank(code: F.Column) -> F.Column:
    """Position of a 64-bit value in the Gray code's order."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


class Forest:
    """Trees over positions, each rooted at its smallest; links join them."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            low, high = np.minimum(self.root[a], self.root[b]), np.maximum(self.root[a], self.root[b])
            apart = low != high
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, high[apart], low[apart])
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up


def link_group(codes: np.ndarray, distance: int, forest: Forest, first: int) -> None:
    """Link all codes of one group, sorted by Gray rank, that differ in at most ``distance`` bits."""
    shared, common = [np.full(len(codes), ~np.uint64(0))], [codes]
    while len(common[-1]) > FANOUT:
        starts = np.arange(0, len(common[-1]), FANOUT)
        every, some = (f.reduceat(common[-1], starts) for f in (np.bitwise_and, np.bitwise_or))
        shared.append(np.bitwise_and.reduceat(shared[-1], starts) & ~(every ^ some))
        common.append(every)
    top = np.arange(len(common[-1]))
    a, b = (x.ravel() for x in np.meshgrid(top, top, indexing="ij"))
    waiting = [(len(common) - 1, a[a <= b], b[a <= b])]
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > PAIRS_AT_ONCE:
            waiting += [(level, a[k : k + PAIRS_AT_ONCE], b[k : k + PAIRS_AT_ONCE]) for k in range(0, len(a), PAIRS_AT_ONCE)]
            continue
        apart = np.bitwise_count((common[level][a] ^ common[level][b]) & shared[level][a] & shared[level][b])
        a, b = a[apart <= distance], b[apart <= distance]
        if level == 0:
            forest.link(first + a, first + b)
            continue
        step = np.arange(FANOUT)
        a = np.repeat(a * FANOUT, FANOUT * FANOUT) + np.tile(np.repeat(step, FANOUT), len(a))
        b = np.repeat(b * FANOUT, FANOUT * FANOUT) + np.tile(np.tile(step, FANOUT), len(b))
        there = (a <= b) & (b < len(common[level - 1]))
        if there.any():
            waiting.append((level - 1, a[there], b[there]))


def link_groups(groups: np.ndarray, codes: np.ndarray, distance: int) -> np.ndarray:
    """Root position of every code, where ``groups`` numbers the groups in order."""
    forest = Forest(len(codes))
    for step in range(1, FANOUT):  # groups that would be a single node
        a = np.flatnonzero(groups[step:] == groups[:-step])
        near = np.bitwise_count(codes[a] ^ codes[a + step]) <= distance
        forest.link(a[near], a[near] + step)
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    sizes = np.diff(starts, append=len(groups))
    for i, n in zip(starts[sizes > FANOUT].tolist(), sizes[sizes > FANOUT].tolist(), strict=True):
        link_group(codes[i : i + n], distance, forest, i)
    return forest.root


def group_masks(distance: int, groups: int) -> np.ndarray:
    """For each of ``distance + 1`` blocks of a fingerprint, the bits that tell about ``groups`` groups apart."""
    edges = [64 * k // (distance + 1) for k in range(distance + 2)]
    bits = max(groups - 1, 0).bit_length()
    return np.array([((1 << min(bits, end - start)) - 1) << start for start, end in zip(edges, edges[1:], strict=False)], np.uint64)


def near_links(marked: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``(page_a, page_b)`` that connect all ``(code, node)`` with codes within ``distance`` bits."""
    if not 0 <= distance <= 7:
        raise ValueError("distance must be 0 to 7 bits")
    masks = group_masks(distance, int(marked.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    mask = F.get(F.lit(masks.view(np.int64).tolist()), F.col("part"))
    group = F.col("code").bitwiseAND(mask)
    dealt = (
        marked.select("code", "node", F.explode(F.lit(list(range(len(masks))))).alias("part"))
        .repartition("part", group)
        .sortWithinPartitions("part", group, gray_rank(F.col("code")))
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(part: np.ndarray, code: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
            new = np.diff(part, prepend=-1).astype(bool) | (np.diff(code & masks[part], prepend=np.uint64(0)) != 0)
            root = link_groups(np.cumsum(new), code, distance)
            own = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_arrays([pa.array(node[root[own]]), pa.array(node[own])], ["page_a", "page_b"])

        held = [np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)]
        for batch in batches:
            new = [batch.column(c).to_numpy() for c in ("part", "code", "node")]
            part, code, node = (np.concatenate([x, y.view(x.dtype) if x.dtype == np.uint64 else y]) for x, y in zip(held, new, strict=True))
            # The last group may go on in the next batch.
            last = (part == part[-1]) & (code & masks[part] == code[-1] & masks[part[-1]])
            yield linked(part[~last], code[~last], node[~last])
            held = [part[last], code[last], node[last]]
        if len(held[0]):
            yield linked(*held)

    return dealt.select("part", "code", "node").mapInArrow(link, "page_a long, page_b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``docs`` (``doc_id``, ``text``).

    Documents are linked where their fingerprints differ in at most
    ``distance`` bits; ``component_id`` is the smallest ``doc_id`` that links
    lead to.  Texts without words have fingerprint 0 and are linked like others.
    Rows that repeat a ``doc_id`` count as texts of that document; a row without
    one gets its fingerprint's component, or NULL if no other row has any.
    """
    marked = stage(fingerprints(docs, shingle), "fingerprints")
    # A document with several texts is one node, as all of them carry its ID.
    nodes = marked.groupBy(F.col("fingerprint").alias("code")).agg(F.min("doc_id").alias("node"))
    several = marked.join(nodes, marked.fingerprint == nodes.code).where("doc_id != node")
    repeated = marked.groupBy("doc_id").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")).where("a != b")
    own_texts = (
        several.join(repeated.select("doc_id"), "doc_id", "left_semi")
        .select(F.col("doc_id").alias("page_a"), F.col("node").alias("page_b"))
    )
    links = near_links(nodes.where("node is not null"), distance).unionByName(own_texts)
    found, _ = star_components(links, new_run_dir(docs.sparkSession, "near_duplicates"))
    classes = nodes.join(found, nodes.node == found.vertex, "left").select(
        "code", F.coalesce("component_id", "node").alias("component_id")
    )
    return marked.join(classes, marked.fingerprint == classes.code).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate component, the one with the smallest ``doc_id``.

    All columns stay.  Rows that repeat a ``doc_id`` are one document and stay or
    go together; rows without a ``doc_id`` stay.
    """
    found = near_duplicates(docs, shingle, distance)
    gone = found.where("doc_id != component_id").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
