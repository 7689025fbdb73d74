"""The text operators as queries of ``(spark, root)`` over the tables under ``root``.

Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm.chat import format_chats
from linkgraph.llm.common import documents
from linkgraph.llm.decontamination import find_leaks
from linkgraph.llm.fingerprints import as_text, fingerprint, resemblance, with_next_text
from linkgraph.llm.mixing import mix_sources
from linkgraph.llm.packing import pack_documents
from linkgraph.llm.passages import shared_passages
from linkgraph.llm.quality import quality_score, train_quality
from linkgraph.llm.secrets import scan_secrets, spans_text
from linkgraph.llm.simhash import near_duplicates
from linkgraph.llm.token_files import read_tokens, write_tokens
from linkgraph.llm.toxicity import toxicity_score, train_toxicity
from linkgraph.sources.io import new_run_dir


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 1,024 tokens."""
    return pack_documents(documents(spark, root), tokenizer_path(), capacity=1024, end_id=2)


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as compressed token files and report each document as read back from them."""
    path = new_run_dir(spark, "tokens")
    write_tokens(documents(spark, root), path, tokenizer_path(), end_id=0)
    return read_tokens(spark, path, with_ids=False)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the component of near-duplicates it is in."""
    found = near_duplicates(documents(spark, root), shingle=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def not_held_out(labels: DataFrame, folds: int, held_out: int) -> DataFrame:
    return labels.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds != held_out)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out third."""
    docs, labels = documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")
    network = train_quality(docs, not_held_out(labels, 3, 1))
    return _scored(docs, quality_score(network), 3, 1)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from toxic examples and unlabelled text outside the held-out fifth."""
    docs, labels = documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")
    classifier = train_toxicity(not_held_out(docs, 5, 0), not_held_out(labels, 5, 0))
    return _scored(docs, toxicity_score(classifier), 5, 0)


def _scored(docs: DataFrame, score: Column, folds: int, held_out: int) -> DataFrame:
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_out
    scored = docs.select("doc_id", held.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the patterns' matches, and all spans."""
    docs = documents(spark, root).withColumn("repository", F.concat_ws("/", "source", "lang"))
    found = scan_secrets(docs, "source", "repository")
    base = F.filter("spans", lambda s: s["kind"] < 3)
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(spans_text(base), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy and to the next document.

    The edited copy has the text's last quarter replaced by the beginning of the next text.
    """
    texts, order = with_next_text(documents(spark, root))
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.left("text", F.length("text") - quarter), F.left("next_text", quarter))
    marked = (
        texts.withColumn("_marks", fingerprint(F.col("text")))
        .withColumn("_next_marks", F.lead("_marks").over(order))
        .where("_own")
        .withColumn("_edited", edited)
        .withColumn("_edited_marks", fingerprint(F.col("_edited")))
    )
    return marked.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("_edited", 256).alias("edited_sha256"),
        as_text(F.col("_marks")).alias("fingerprint"),
        as_text(F.col("_edited_marks")).alias("edited_fingerprint"),
        resemblance(F.col("_marks"), F.col("_edited_marks")).alias("near_edited"),
        resemblance(F.col("_marks"), F.col("_next_marks")).alias("near_next"),
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, with the item, the place and the similarity."""
    return find_leaks(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share a passage of 50 words or more with others, and where it stands."""
    found = shared_passages(documents(spark, root))
    spans = F.transform("passages", lambda p: F.concat_ws(":", p["first_word"].cast("string"), p["last_word"].cast("string")))
    return found.withColumn("passages", F.array_join(spans, ","))


def repaired_chats(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation turn with its repaired role and its part of the training text."""
    return format_chats(spark.read.parquet(f"{root}/conversations.parquet"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mixture of the sources takes.

    Sources in code-point order, NULL last, weigh 3, 1 and 2 in turn.  The mixture has half
    as many words again as the corpus, and takes none more than twice.
    """
    docs = documents(spark, root)
    names = sorted((r["source"] for r in docs.select("source").distinct().collect()), key=lambda s: (s is None, s))
    mixed = mix_sources(docs, dict(zip(names, cycle((3, 1, 2)), strict=False)), share=1.5, most=2)
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda n, piece: n + piece["n_words"])
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))
