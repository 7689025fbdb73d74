"""Prepare a corpus for training: from raw documents to packed token sequences.

``run(spark, root)`` reads ``documents`` under ``root`` and applies ``STAGES`` in
order.  The table needs ``doc_id``, ``text``, ``source``, ``lang`` and ``n_chars``; other columns
are carried along.  Each stage's result is written as Parquet under the checkpoint directory
and read again by the next, so a lost executor costs at most the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm.common import documents, stage
from linkgraph.llm.decontamination import drop_leaks
from linkgraph.llm.packing import pack_documents
from linkgraph.llm.quality import quality_score, train_quality
from linkgraph.llm.queries import not_held_out, tokenizer_path
from linkgraph.llm.secrets import redact_secrets
from linkgraph.llm.simhash import drop_near_duplicates


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the labelled ones among ``docs``."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    network = train_quality(docs, not_held_out(labels, 3, 1))
    return docs.where(quality_score(network) >= 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle=3, distance=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace live-looking secrets in texts; all documents stay."""
    # A name that no column of the table has.
    repository = "_" * (1 + max(map(len, docs.columns))) + "repository"
    owned = docs.withColumn(repository, F.concat_ws("/", "source", "lang"))
    clean = redact_secrets(owned, "source", repository).drop(repository)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces of all documents, packed into sequences of 1,024 tokens."""
    return pack_documents(docs, tokenizer_path(), capacity=1024, end_id=2, keep_ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", hide_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed sequences of the ``documents`` under ``root``."""
    docs = documents(spark, root)
    for name, function in STAGES:
        docs = stage(function(spark, docs, root), name.lower().replace(" ", "_"))
    return docs
