"""Pack documents into sequences of a fixed number of tokens, wasting as little as possible.

Lengths are whole numbers up to the capacity, so documents of one length are
interchangeable and the whole corpus is described by one count for each length.
:func:`plan_sequences` packs those counts: pieces above a third of the capacity
fit at most twice in a sequence and are paired greedily, the longest with the
longest that still fits; shorter pieces then go, longest first, into the
smallest gap that holds them.  The plan has as many entries whatever the size of
the corpus.  Every piece finds its place in it by its rank among the pieces of
its length, which Spark computes from counts for each input partition.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from linkgraph.llm.common import arrow_rows, row_schema, stage, text_batches
from linkgraph.llm.tokens import encoder, ids_as_bytes

PLAN = "length int, first_rank long, last_rank long, first_sequence long, offset int"


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, as rows of ``PLAN``.

    A row puts the pieces of a length with ranks ``first_rank`` to ``last_rank``
    into consecutive sequences from ``first_sequence``, all at the same offset.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    if left and not 1 <= min(left) <= max(left) <= capacity:
        raise ValueError("lengths must lie between 1 and the capacity")
    ranks: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first sequence, sequences)
    plan: list[tuple[int, int, int, int, int]] = []
    opened = 0

    def place(length: int, first: int, n: int, offset: int) -> None:
        plan.append((length, ranks[length], ranks[length] + n - 1, first, offset))
        ranks[length] += n
        left[length] -= n

    def fill(length: int, first: int, n: int, gap: int) -> None:
        """As many pieces of ``length`` as there are, into ``n`` sequences with ``gap`` free tokens each."""
        each = gap // length
        full = min(n, left[length] // each)
        for layer in range(each if full else 0):
            place(length, first, full, capacity - gap + layer * length)
        if full:
            gaps[gap - each * length].append((first, full))
        rest = left[length] if full < n else 0
        for layer in range(rest):
            place(length, first + full, 1, capacity - gap + layer * length)
        if rest:
            gaps[gap - rest * length].append((first + full, 1))
        if n > full + bool(rest):
            gaps[gap].append((first + full + bool(rest), n - full - bool(rest)))

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for a in large:
        while left[a]:
            b = next((b for b in large if b <= min(a, capacity - a) and left[b] > (a == b)), None)
            n = left[a] if b is None else left[a] // 2 if a == b else min(left[a], left[b])
            place(a, opened, n, 0)
            if b is not None:
                place(b, opened, n, a)
            gaps[capacity - a - (b or 0)].append((opened, n))
            opened += n
    for s in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[s]:
            gap = min((g for g, runs in gaps.items() if g >= s and runs), default=None)
            if gap is None:
                n = -(-left[s] // (capacity // s))
                fill(s, opened, n, capacity)
                opened += n
            else:
                fill(s, *gaps[gap].pop(), gap)
    return plan


def cut_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, keep_ids: bool) -> DataFrame:
    """The token pieces of every document, with ``shard`` (the task) and ``rank`` (among its pieces of that length)."""
    fields = "piece int, start long, length int, ids_crc32 long, shard int, rank long" + ", ids binary" * keep_ids
    schema = row_schema(fields, docs.schema["doc_id"])
    end = ids_as_bytes([end_id])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = encoder(tokenizer_path).encode, TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch, texts in text_batches(batches):
            rows: list[list] = [[] for _ in schema.fields]
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                ids = encode(text.decode()) + end
                n = len(ids) // 4
                bounds = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for k, (i, j) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    own = ids[4 * i : 4 * j]
                    row = (doc, k, i, j - i, zlib.crc32(own), shard, int(seen[j - i]), own)
                    seen[j - i] += 1
                    for values, value in zip(rows, row, strict=False):
                        values.append(value)
            yield arrow_rows(arrow_schema, rows)

    arrow_schema = to_arrow_schema(schema)
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2, keep_ids: bool = False
) -> DataFrame:
    """Token pieces of ``docs`` (``doc_id``, ``text``) with their places in packed sequences.

    A document's tokens are its text's, then ``end_id``; an empty or NULL text
    has that one.  Only documents longer than ``capacity`` are cut, into pieces
    of that length after a first one that takes the remainder.  Repeated rows
    and NULL IDs are packed like any others; other columns are ignored.  Returns
    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, and with
    ``keep_ids`` the tokens as little-endian 32-bit integers; each sequence is
    filled from offset 0 without gaps.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    spark = docs.sparkSession
    pieces = stage(cut_pieces(docs, tokenizer_path, capacity, end_id, keep_ids), "pieces", "zstd")
    per_shard = pieces.groupBy("length", "shard").agg(F.count(F.lit(1)).alias("_n"))
    # At most one row for each possible length reaches the driver.
    counts = {r["length"]: r["n"] for r in per_shard.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = F.broadcast(spark.createDataFrame(plan_sequences(counts, capacity), PLAN))
    before = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_shard.select("length", "shard", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    ranked = pieces.join(earlier, ["length", "shard"]).withColumn("_rank", F.col("rank") + F.col("_before"))
    placed = ranked.join(plan, "length").where("_rank between first_rank and last_rank")
    return placed.select(
        "doc_id",
        "piece",
        "start",
        F.col("length").cast("long").alias("length"),
        "ids_crc32",
        (F.col("first_sequence") + F.col("_rank") - F.col("first_rank")).alias("sequence_id"),
        F.col("offset").cast("long").alias("offset"),
        *(["ids"] if keep_ids else []),
    )
