"""Helpers that several of the text operators share."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgraph.sources.io import new_run_dir, read_parquet

#: A word is a run of characters other than space and the five ASCII line and tab characters.
WORD = r"[^\x20\x09-\x0D]+"
WORD_GAP = r"[\x20\x09-\x0D]+"
words_of = re.compile(WORD.encode()).findall


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def stage(df: DataFrame, label: str, compression: str = "lz4") -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint directory and read it back.

    Work before this point runs once, and a lost executor costs later steps a
    reread of files, not a recomputation.
    """
    path = f"{new_run_dir(df.sparkSession, label)}/{label}.parquet"
    df.write.option("compression", compression).parquet(path)
    return read_parquet(df.sparkSession, path, df.schema)


def row_schema(ddl: str, *fields: T.StructField) -> T.StructType:
    """``fields``, usually taken over from an input table, and then those of ``ddl``."""
    return T.StructType([*fields, *T.StructType.fromDDL(ddl).fields])


def arrow_rows(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    """A batch with ``schema`` from one list or array for each of its columns."""
    return pa.RecordBatch.from_arrays(
        [x if isinstance(x, pa.Array) else pa.array(x, f.type) for x, f in zip(columns, schema, strict=True)],
        schema=schema,
    )


def text_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 4_000_000
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of Arrow batches with about ``most`` bytes of text each, and their texts in UTF-8.

    NULL texts come as empty ones.  A longer text has a slice of its own.
    """
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary())
        sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1])
        start, held = 0, 0
        for i, size in enumerate(sizes.tolist()):
            if held and held + size > most:
                part = batch.slice(start, i - start)
                yield part, [x or b"" for x in texts.slice(start, i - start).to_pylist()]
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start), [x or b"" for x in texts.slice(start).to_pylist()]


def order_shards(df: DataFrame, column: str, shards: int) -> tuple[DataFrame, list[int]]:
    """``df`` with ``_shard``, numbering about equal ranges of the whole numbers in ``column``, and the ranges' starts.

    Each start is a value that occurs.  Shard k holds the values from start k-1
    up to before start k; NULLs are in shard 0.  Only the column itself is read
    to find the starts, and they number ``shards - 1`` at most.
    """
    shares = [k / shards for k in range(1, shards)] or [1.0]
    found = df.agg(F.percentile_approx(column, shares, 100 * max(shards, 100)).alias("s")).first()["s"]
    starts = sorted(set(found or []))
    df = df.withColumn("_shard", F.lit(0))
    if starts:
        known = F.lit(starts)
        # Binary search, one bit of the answer at a time.
        for step in (1 << k for k in reversed(range(len(starts).bit_length()))):
            here = F.get(known, F.col("_shard") + (step - 1)) <= F.col(column)
            df = df.withColumn("_shard", F.when(here, F.col("_shard") + step).otherwise(F.col("_shard")))
    return df, starts


def texts_of(docs: DataFrame, chosen: DataFrame, most: int) -> list[str]:
    """Texts of at most ``most`` of the ``chosen`` documents, by the smallest hashes of their IDs."""
    ids = chosen.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi")
    return [r["text"] or "" for r in rows.orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(most).collect()]
