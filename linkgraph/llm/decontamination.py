"""Documents that contain benchmark items, found by SimHash over windows of an item's size.

A window is as many word shingles of a document as the item has.  Only windows
that line up with an item are looked at: where a document shares shingles with
an item at one displacement, often enough that the two could be similar.  Each
gets a SimHash fingerprint.  Two fingerprints within ``RADIUS`` bits have a byte in
which they differ by two bits at most, so items are indexed by every byte of
theirs and its neighbours at one and two bits, and no item within the radius is
missed.  At a similarity of 0.8 fingerprints differ in about 10 bits, with a standard
deviation of 3, so the radius leaves out practically none.
Candidates are then compared exactly, by the shingles both have, with repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.common import stage
from linkgraph.llm.fingerprints import SHINGLE, shingles

#: Bits; three for each of eight bytes, less one.
RADIUS = 23
#: Rows of the items' shingle index that are sent to every task; a larger index is joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def _simhash(hashes: str, weight: str) -> Column:
    """SimHash over a group's rows; each sum counts one bit of either half of the hash."""
    two = (1 << 32) | 1
    sums = [F.sum(F.shiftrightunsigned(hashes, k).bitwiseAND(F.lit(two)) * F.col(weight)) for k in range(32)]
    total = F.sum(weight)
    code = F.lit(0).cast("long")
    for k, both in enumerate(sums):
        for half, count in ((k, both.bitwiseAND((1 << 32) - 1)), (k + 32, F.shiftrightunsigned(both, 32))):
            bit = (1 << half) - (1 << 64 if half == 63 else 0)
            code = code.bitwiseOR(F.when(2 * count > total, F.lit(bit)).otherwise(F.lit(0).cast("long")))
    return code


def _bytes(code: str) -> Column:
    """``(place, byte)`` for each of a fingerprint's eight bytes."""
    return F.array(
        *(
            F.struct(F.lit(k).alias("place"), F.shiftrightunsigned(code, 8 * k).bitwiseAND(255).cast("int").alias("byte"))
            for k in range(8)
        )
    )


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.8, shingle: int = SHINGLE) -> DataFrame:
    """``(doc_id, item_id, start_word, similarity)`` for every item that a document contains.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored.  Letter case does not matter.  ``similarity`` is the
    share of shingles that window and item have in common, repeats counted, and
    ``start_word`` is where the most similar of the windows looked at begins.  An item of fewer than
    ``shingle`` words is found only as a whole text.  NULL or empty texts match
    nothing; rows without an ID are reported with a NULL.
    """
    lowered = lambda df: shingles(F.lower(F.coalesce(df["text"], F.lit(""))), shingle)
    listed = items.select("item_id", lowered(items).alias("marks")).where(F.size("marks") > 0).distinct()
    listed = stage(listed.withColumn("item", F.monotonically_increasing_id()).withColumn("size", F.size("marks")), "items")
    placed = listed.select("size", F.posexplode("marks").alias("offset", "mark")).distinct()
    if placed.count() <= BROADCAST_ROWS:
        placed = F.broadcast(placed)

    text_key = F.xxhash64("text")
    spread = docs.select("doc_id", text_key.alias("text_key"), lowered(docs).alias("marks")).select(
        "doc_id", "text_key", F.size("marks").alias("there"), F.posexplode("marks").alias("at", "mark")
    )
    # Similar texts of n shingles share 2 n s / (1 + s).  A word put in or left out
    # shifts the rest and costs shingle - 1 shared ones, which bounds the displacements.
    shared = 2 * similarity / (1 + similarity)
    size = F.least("size", "there")
    needed = F.col("size") * shared / (1 + F.col("size") * (1 - shared) / max(shingle - 1, 1))
    windows = (
        spread.join(placed, "mark")
        .groupBy("doc_id", "text_key", "size", "there", (F.col("at") - F.col("offset")).alias("start"))
        .agg(F.count(F.lit(1)).alias("hits"))
        .where(F.col("hits") >= F.floor(F.least(needed, size * shared)))
        .select("doc_id", "text_key", "size", F.greatest(F.lit(0), F.least("start", F.col("there") - size)).alias("start"))
        .distinct()
        .groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"))
        .agg(F.collect_list(F.struct("size", "start")).alias("windows"))
    )
    same = docs["doc_id"].eqNullSafe(windows["_doc"]) & (text_key == windows["_key"])
    cut = (
        docs.select("doc_id", "text")
        .join(windows, same)
        .dropDuplicates(["doc_id", "_key"])
        .select("doc_id", "_key", lowered(docs).alias("marks"), "windows")
        .select("doc_id", "_key", "marks", F.inline("windows"))
        .select("doc_id", "_key", "size", "start", F.explode(F.slice("marks", F.col("start") + 1, F.col("size"))).alias("mark"))
    )
    window = ["doc_id", "_key", "size", "start"]
    counted = stage(cut.groupBy(*window, "mark").agg(F.count(F.lit(1)).alias("n")), "windows")
    marked = counted.groupBy(*window).agg(_simhash("mark", "n").alias("code"), F.sum("n").alias("total"))

    item_counts = listed.select("item", F.explode("marks").alias("mark")).groupBy("item", "mark").agg(F.count(F.lit(1)).alias("m"))
    codes = item_counts.groupBy("item").agg(_simhash("mark", "m").alias("item_code"))
    neighbours = F.lit([byte for byte in range(256) if byte.bit_count() <= 2])
    index = (
        codes.join(listed.select("item", "size"), "item")
        .select("item", "item_code", "size", F.inline(_bytes("item_code")))
        .select("item", "item_code", "size", "place", F.explode(neighbours).alias("flip"), "byte")
        .select("item", "item_code", "size", "place", F.col("byte").bitwiseXOR(F.col("flip")).alias("byte"))
    )
    candidates = (
        marked.select(*window, "code", "total", F.inline(_bytes("code")))
        .join(index, ["size", "place", "byte"])
        .where(F.bit_count(F.col("code").bitwiseXOR(F.col("item_code"))) <= RADIUS)
        .select(*window, "total", "item")
        .distinct()
    )
    both = F.sum(F.least("n", "m"))
    compared = (
        candidates.join(counted.select(F.struct(*window).alias("_w"), "mark", "n"), F.struct(*window).eqNullSafe(F.col("_w")))
        .join(item_counts, ["item", "mark"])
        .groupBy(*window, "total", "item")
        .agg(both.alias("both"))
        .withColumn("similarity", F.col("both") / (F.col("total") + F.col("size") - F.col("both")))
        .where(F.col("similarity") >= similarity)
    )
    return (
        compared.join(listed.select("item", "item_id"), "item")
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.before")).alias("start_word"), "best.similarity")
    )


def drop_leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` without documents that contain a benchmark item; all columns stay, and so do rows without an ID."""
    leaked = find_leaks(docs, items, similarity).where("doc_id is not null").select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, docs["doc_id"] == leaked["_leaked"], "left_anti")
