"""Token IDs of a corpus as compact binary files, in document order.

Writing counts every ID over the whole corpus, gives each a canonical Huffman
code of limited length, and stores each document as one row: its codes packed
into big-endian 32-bit words, and the bit offset of every 1,024th token.  These
offsets make blocks of a document independent, so a reader decodes many blocks
side by side with one table lookup for each token.

A folder holds ``tokens.parquet`` (``shard, position, doc_id, n_tokens,
checkpoints, payload``; shards and positions follow ascending ``doc_id``) and
``code_lengths.parquet`` (``id, bits``), which is all that a canonical code needs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from linkgraph.llm.common import arrow_rows, order_shards, row_schema, stage, text_batches
from linkgraph.llm.tokens import encoder, ids_as_bytes
from linkgraph.sources.io import read_parquet

BLOCK = 1024
#: Longest code, unless there are so many IDs that they need longer ones.
CODE_BITS = 16
#: Tokens that a task packs or unpacks at a time.
AT_ONCE = 1_000_000


# --- codes ---------------------------------------------------------------------


def code_lengths(counts: np.ndarray, most: int = CODE_BITS) -> np.ndarray:
    """Bits of each symbol's code: the cheapest prefix code with none over ``most`` bits.

    Package-merge: ``most`` times, adjacent packages are joined in pairs and
    merged with the symbols by weight; a symbol's length is the number of its
    occurrences in the cheapest ``2 n - 2`` packages of the last list.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    most = max(most, int(n - 1).bit_length())
    order = np.argsort(counts, kind="stable")
    weights = np.asarray(counts, np.int64)[order]
    merged, kept = weights, []  # kept: for each list, which entries are symbols
    kept.append(np.ones(n, bool))
    for _ in range(most - 1):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        by_weight = np.argsort(both, kind="stable")
        merged = both[by_weight]
        kept.append(by_weight < n)
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for symbols in reversed(kept):
        own = int(symbols[:taken].sum())
        lengths[:own] += 1
        taken = 2 * (taken - own)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


def canonical_codes(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of symbols with these lengths, and the symbols in order of their codes."""
    order = np.lexsort((np.arange(len(bits)), bits))
    sizes = np.left_shift(np.int64(1), int(bits.max(initial=1)) - bits[order])
    starts = np.cumsum(sizes) - sizes
    codes = np.empty(len(bits), np.int64)
    codes[order] = starts >> (int(bits.max(initial=1)) - bits[order])
    return codes, order


class Codec:
    """Packs and unpacks IDs with the canonical code of ``(ids, bits)``."""

    def __init__(self, ids: np.ndarray, bits: np.ndarray) -> None:
        by_id = np.argsort(ids)
        self.ids, bits = np.asarray(ids, np.int64)[by_id], np.asarray(bits, np.int64)[by_id]
        self.width = int(bits.max(initial=1))
        codes, order = canonical_codes(bits)
        self.code, self.bits = np.zeros((2, int(self.ids.max(initial=0)) + 1), np.int64)
        self.code[self.ids], self.bits[self.ids] = codes, bits
        # Table of all strings of the longest code's length: which ID it starts with, and its bits.
        repeats = np.left_shift(np.int64(1), self.width - bits[order])
        size = 1 << self.width
        self.first_id, self.first_bits = np.zeros(size, np.uint32), np.ones(size, np.int64)
        filled = int(repeats.sum())
        self.first_id[:filled] = np.repeat(self.ids[order], repeats)
        self.first_bits[:filled] = np.repeat(bits[order], repeats)

    def pack(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """Payload and checkpoints of documents with ``sizes`` tokens each, whose IDs follow one another."""
        bits = self.bits[ids]
        ends = np.cumsum(bits)
        doc_end = np.cumsum(sizes)
        doc_start = doc_end - sizes
        total = np.concatenate([[0], ends])
        doc_bits = total[doc_end] - total[doc_start]
        words = (doc_bits + 31) // 32
        word_start = np.cumsum(words) - words
        at = ends - bits + np.repeat(word_start * 32 - total[doc_start], sizes)
        # A code lies within two 32-bit words; no two codes share a bit, so sums join them.
        wide = self.code[ids].astype(np.uint64) << (64 - bits - (at & 31)).astype(np.uint64)
        n = int(words.sum()) + 1
        packed = np.bincount(at >> 5, (wide >> np.uint64(32)).astype(np.float64), n)
        packed += np.bincount((at >> 5) + 1, (wide & np.uint64(0xFFFFFFFF)).astype(np.float64), n + 1)[:n]
        data = packed.astype(">u4").tobytes()
        payloads, checkpoints = [], []
        for k, (w, m) in enumerate(zip(word_start.tolist(), words.tolist(), strict=True)):
            payloads.append(data[4 * w : 4 * (w + m)])
            checkpoints.append((at[doc_start[k] : doc_end[k] : BLOCK] - 32 * w).astype("<u8").tobytes())
        return payloads, checkpoints

    def unpack(self, payloads: list[bytes], checkpoints: list[bytes], sizes: np.ndarray) -> np.ndarray:
        """All IDs of the documents, one document after another."""
        word_start = np.cumsum([0, *(len(p) // 4 for p in payloads)])[:-1]
        words = np.frombuffer(b"".join([*payloads, b"\0" * 8]), ">u4").astype(np.uint64)
        pairs = words[:-1] << np.uint64(32) | words[1:]
        blocks = -(-sizes // BLOCK)
        first = np.repeat(np.cumsum(blocks) - blocks, blocks)
        inside = np.arange(int(blocks.sum())) - first
        out_at = np.repeat(np.cumsum(sizes) - sizes, blocks) + inside * BLOCK
        left = np.minimum(np.repeat(sizes, blocks) - inside * BLOCK, BLOCK)
        bit = np.frombuffer(b"".join(checkpoints), "<u8").astype(np.int64) + np.repeat(word_start * 32, blocks)
        longest_first = np.argsort(-left, kind="stable")
        out_at, bit, left = out_at[longest_first], bit[longest_first], left[longest_first]
        active = len(left) - np.searchsorted(left[::-1], np.arange(BLOCK), side="right")
        ids, down = np.empty(int(sizes.sum()), np.uint32), np.uint64(64 - self.width)
        for step in range(int(left.max(initial=0))):
            n = active[step]
            bit, out_at = bit[:n], out_at[:n]
            seen = (pairs[bit >> 5] << (bit & 31).astype(np.uint64)) >> down
            ids[out_at + step] = self.first_id[seen]
            bit = bit + self.first_bits[seen]
        return ids


# --- files ----------------------------------------------------------------------


def token_ids(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``(doc_id, ids)``: each text's token IDs and ``end_id``, as little-endian 32-bit integers."""
    schema = row_schema("ids binary", docs.schema["doc_id"])
    arrow_schema, end = to_arrow_schema(schema), ids_as_bytes([end_id])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = encoder(tokenizer_path).encode
        for batch, texts in text_batches(batches):
            ids = [of(x.decode()) + end for x in texts]
            yield arrow_rows(arrow_schema, [batch.column("doc_id"), ids])

    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def count_ids(encoded: DataFrame) -> DataFrame:
    """``(id, n)`` over all documents; each task sends one count for each ID that it has."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for ids in batch.column("ids").to_pylist():
                own = np.bincount(np.frombuffer(ids, "<u4"), minlength=len(total))
                own[: len(total)] += total
                total = own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    return encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _slices(batch: pa.RecordBatch, sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of runs of rows with about ``AT_ONCE`` tokens each."""
    group = np.cumsum(sizes) // AT_ONCE
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    return ((i, j) for i, j in zip(edges, edges[1:], strict=False) if i < j)


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Write the token IDs of ``docs`` (``doc_id``, ``text``) to the new folder ``path``.

    A NULL text counts as empty and has only ``end_id``.  Rows are stored by
    ascending ``doc_id``, NULLs first, repeats in any order; other columns are ignored.
    """
    spark = docs.sparkSession
    encoded = stage(token_ids(docs, tokenizer_path, end_id), "token_ids", "zstd")
    # One row for each ID of the vocabulary, however large the corpus.
    counts = count_ids(encoded).orderBy("id").toPandas()
    ids, bits = counts["id"].to_numpy(), code_lengths(counts["n"].to_numpy())
    lengths = spark.createDataFrame(list(zip(ids.tolist(), bits.tolist(), strict=True)), "id long, bits int")
    lengths.coalesce(1).write.parquet(f"{path}/code_lengths.parquet")
    schema = row_schema("_shard int, n_tokens long, checkpoints binary, payload binary", encoded.schema["doc_id"])
    arrow_schema = to_arrow_schema(schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ids, bits)
        for batch in batches:
            rows = batch.column("ids").to_pylist()
            sizes = np.array([len(x) // 4 for x in rows], np.int64)
            for i, j in _slices(batch, sizes):
                payloads, checkpoints = codec.pack(np.frombuffer(b"".join(rows[i:j]), "<u4"), sizes[i:j])
                part = batch.slice(i, j - i)
                own = [part.column("doc_id"), part.column("_shard"), sizes[i:j], checkpoints, payloads]
                yield arrow_rows(arrow_schema, own)

    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order, _ = order_shards(encoded.select("doc_id", "ids"), "doc_id", shards)
    (
        in_order.mapInArrow(pack, schema)
        .repartitionById(shards, "_shard")
        .sortWithinPartitions("doc_id")
        .select(
            F.spark_partition_id().alias("shard"),
            F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("position"),
            "doc_id",
            "n_tokens",
            "checkpoints",
            "payload",
        )
        .write.option("compression", "uncompressed")
        .parquet(f"{path}/tokens.parquet")
    )


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of a token folder: ``doc_id, start, n_tokens, ids_crc32`` and ``ids``.

    ``start`` counts the tokens of all documents stored before this one;
    ``ids_crc32`` is the checksum of the decoded ``ids``, little-endian 32-bit integers.
    """
    codes = read_parquet(spark, f"{path}/code_lengths.parquet").toPandas()
    ids, bits = codes["id"].to_numpy(), codes["bits"].to_numpy()
    stored = read_parquet(spark, f"{path}/tokens.parquet")
    kept = ("shard", "position", "doc_id", "n_tokens")
    schema = row_schema("ids_crc32 long" + ", ids binary" * with_ids, *(stored.schema[c] for c in kept))
    arrow_schema = to_arrow_schema(schema)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ids, bits)
        for batch in batches:
            sizes = batch.column("n_tokens").to_numpy()
            for i, j in _slices(batch, sizes):
                part = batch.slice(i, j - i)
                data = codec.unpack(part.column("payload").to_pylist(), part.column("checkpoints").to_pylist(), sizes[i:j])
                data, ends = data.astype("<u4").tobytes(), np.cumsum(sizes[i:j]) * 4
                docs = [data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
                columns = [*(part.column(c) for c in kept), [zlib.crc32(x) for x in docs]]
                yield arrow_rows(arrow_schema, columns + [docs] * with_ids)

    decoded = stored.mapInArrow(unpack, schema)
    shards = stored.groupBy("shard").agg(F.sum("n_tokens").alias("_n"))
    # One row for each file: the tokens of all files before it.
    before = shards.select(
        F.col("shard").alias("_shard"),
        F.coalesce(F.sum("_n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )
    inside = Window.partitionBy("shard").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    numbered = decoded.withColumn("_inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
    return numbered.join(F.broadcast(before), F.col("shard") == F.col("_shard")).select(
        "doc_id", (F.col("_before") + F.col("_inside")).alias("start"), "n_tokens", "ids_crc32", *(["ids"] if with_ids else [])
    )
