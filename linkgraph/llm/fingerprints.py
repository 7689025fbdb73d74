"""Document fingerprints: the smallest hashes of a text's word shingles.

The ``SIZE`` smallest hashes of a set of shingles are a sample of it that
depends on nothing else, so fingerprints of parts merge into that of the whole,
and two fingerprints tell how much their texts resemble or contain each other.
All functions are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.llm.common import WORD_GAP, order_shards

SIZE, SHINGLE = 128, 5
_SPACE = " \t\n\x0b\f\r"


def let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), body), 0)


def _smallest(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def shingles(text: Column, shingle: int = SHINGLE) -> Column:
    """Hashes of all runs of ``shingle`` words, in order; fewer words are one run, none have none."""

    def of(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (shingle - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, shingle)))

    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACE))
    return F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(let(F.split(trimmed, WORD_GAP), of))


def fingerprint(text: Column, size: int = SIZE, shingle: int = SHINGLE) -> Column:
    """The ``size`` smallest distinct hashes among a text's shingles."""
    return _smallest(shingles(text, shingle), size)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """Fingerprint of two parts taken together."""
    return _smallest(F.concat(a, b), size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles in either text that both have; 1 for two texts without words."""
    return let(
        merge(a, b, size),
        lambda both: F.when(F.size(both) == 0, F.lit(1.0)).otherwise(
            F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both)
        ),
    )


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    span = (F.element_at(a, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / span)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 if the first has none."""
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """Hashes as 16 hex digits each."""
    return F.array_join(F.transform(a, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def with_next_text(docs: DataFrame) -> tuple[DataFrame, Window]:
    """``doc_id``, ``text`` and ``next_text``, the text of the next document by ``doc_id``; the last is followed by the first.

    NULL texts are empty.  NULL IDs come first, and repeated ones are ordered by
    text.  Rows are dealt by ranges of ``doc_id``, each to a task of its own.  The first document of each range
    goes to the range before it as well, so a document always meets its successor.
    Rows with ``_own`` false are such copies, to be dropped at the end; the window
    returned follows the order without another shuffle.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    dealt, starts = order_shards(texts, "doc_id", int(spark.conf.get("spark.sql.shuffle.partitions")))
    first = docs.agg(F.min(F.struct("doc_id")).alias("m")).select("m.doc_id").first()
    first_id = F.lit(first["doc_id"] if first else None)
    place = lambda shard, turn, own: F.struct(shard.alias("_in"), F.lit(turn).alias("_turn"), F.lit(own).alias("_own"))
    places = F.array(
        place(F.col("_shard"), 0, True),
        F.when(F.col("doc_id").isin(starts), place(F.col("_shard") - 1, 0, False)),
        F.when(F.col("doc_id").eqNullSafe(first_id), place(F.lit(len(starts)), 1, False)),
    )
    order = Window.partitionBy("_in").orderBy("_turn", "doc_id", "text")
    placed = dealt.select("doc_id", "text", F.inline(F.filter(places, F.isnotnull))).repartitionById(len(starts) + 1, "_in")
    return placed.withColumn("next_text", F.lead("text").over(order)), order
