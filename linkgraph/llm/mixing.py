"""Mix sources of documents in chosen proportions and deal the mixture to output shards.

The documents of a source lie end to end in a random order and are cut into blocks
of ``BLOCK_WORDS`` words.  How many blocks a source gives follows from its target.  A
tree splits these quotas among the shards: a node draws how many blocks of each
source go to the left half of its shards from the multivariate hypergeometric
distribution, as if all blocks were shuffled and dealt, so the shards add up to the
quotas exactly.  A shard's quota is then a run of positions in a random permutation of
the source's blocks, and runs of different shards never share a block.  Only the
order within a shard is left to shuffle, where the shard is written.

The tree and the permutations depend on the seed and on one number for each source,
so every task grows the same ones and nothing else is sent to it.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgraph.llm.common import stage

BLOCK_WORDS = 16_384
#: Groups of documents by hash for which words are added up first, so no task orders a whole source.
CELLS = 4096
_IS_GAP = np.zeros(256, bool)
_IS_GAP[[0x20, *range(0x09, 0x0E)]] = True
PIECES = "array<struct<shard:int,copy:int,first_word:bigint,n_words:bigint>>"


# --- words -------------------------------------------------------------------------------


def _word_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Which bytes begin a word, where texts lie end to end in ``data``."""
    gap = _IS_GAP[data]
    starts = ~gap
    starts[1:] &= gap[:-1]
    first = text_starts[text_starts < len(data)]
    starts[first] = ~gap[first]
    return starts


@F.arrow_udf(T.LongType())
def count_words(texts: pa.Array) -> pa.Array:
    """Words of each text: runs of characters other than a space and ASCII line or tab characters; NULL has none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or ends[0] == ends[-1]:
        return pa.array(np.zeros(len(texts), np.int64))
    bounds = ends - ends[0]
    starts = _word_starts(np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]], bounds[:-1])
    before = np.searchsorted(np.flatnonzero(starts), bounds)
    return pa.array(np.diff(before))


def cut_words(text: str, first_word: int, n_words: int) -> str:
    """``n_words`` words of ``text`` from ``first_word`` on, with the white space after them; the first has that before it too."""
    data = text.encode()
    starts = np.flatnonzero(_word_starts(np.frombuffer(data, np.uint8), np.zeros(1, np.int64)))
    bounds = [0, *starts[1:].tolist(), len(data)]
    return data[bounds[first_word] : bounds[first_word + n_words]].decode()


# --- targets, quotas and the splitting tree --------------------------------------------------


def target_words(sizes: Mapping, weights: Mapping, share: float, most: float) -> dict:
    """Words that each source should give: ``share`` of all words, by weight, but at most ``most`` times its own.

    What a source cannot give is shared among the others by weight, until none is above its limit.
    """
    left = share * sum(sizes.values())
    if left > most * sum(n for s, n in sizes.items() if weights[s] > 0) * (1 + 1e-12):
        raise ValueError("the sources cannot give that many words: lower share or raise most")
    targets = dict.fromkeys(sizes, 0.0)
    free = [s for s in sizes if weights[s] > 0]
    while free:
        total = sum(weights[s] for s in free)
        full = [s for s in free if left * weights[s] / total > most * sizes[s]]
        for s in full or free:
            targets[s] = float(most * sizes[s]) if full else left * weights[s] / total
        left -= sum(targets[s] for s in full)
        free = [s for s in free if s not in full] if full else []
    return targets


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """How many blocks of each kind every shard gets: one row a shard; rows have equal sums, give or take one."""
    ends = [int(quotas.sum()) * k // shards for k in range(shards + 1)]
    split = np.zeros((shards, len(quotas)), np.int64)
    waiting = [(0, shards, quotas)]
    while waiting:
        first, last, own = waiting.pop()
        if last - first == 1:
            split[first] = own
            continue
        middle = (first + last) // 2
        rng = np.random.default_rng([seed, first, last])
        left = rng.multivariate_hypergeometric(own, ends[middle] - ends[first], method="marginals")
        waiting += [(first, middle, left), (middle, last, own - left)]
    return split


class Deal:
    """Says which words of which blocks go to which shard.  Sources are numbered; a copy is one pass over a source."""

    def __init__(self, sizes: list[int], wanted: list[int], shards: int, block: int, seed: int) -> None:
        self.sizes, self.block = np.array(sizes, np.int64), block
        self.copies = max((math.ceil(w / n) for w, n in zip(wanted, sizes, strict=True) if n), default=0)
        passes = np.arange(self.copies)[:, None]
        #: Words that each copy of each source gives.
        self.words = np.clip(np.array(wanted, np.int64) - passes * self.sizes, 0, self.sizes)
        quotas = -(-self.words // block)
        if quotas.sum() >= 1_000_000_000:
            raise ValueError("a mixture has fewer than a billion blocks: use longer ones")
        self.dealt = split_quotas(quotas.ravel(), shards, seed).cumsum(0)
        rng = np.random.default_rng(seed)
        self.steps = [[self._step(rng, int(n) // block) for n in self.sizes] for _ in range(self.copies)]

    @staticmethod
    def _step(rng: np.random.Generator, n: int) -> tuple[int, int]:
        """``(factor, shift)`` of a permutation of ``n`` numbers; the factor has no divisor in common with ``n``."""
        factor = int(rng.integers(n // 3, n)) if n > 3 else 1
        while n > 3 and math.gcd(factor, n) > 1:
            factor += 1
        return factor, int(rng.integers(max(n, 1)))

    def pieces(self, source: int, start: int, size: int) -> list[dict]:
        """Pieces of a document that begins at word ``start`` of its source.

        A source's last block may be short; it comes last in every permutation, so
        that all positions before the last hold whole blocks.
        """
        found, whole, kinds = [], int(self.sizes[source]) // self.block, len(self.sizes)
        for copy in range(self.copies):
            wanted, (factor, shift) = int(self.words[copy, source]), self.steps[copy][source]
            for block in range(start // self.block, -(-(start + size) // self.block)) if wanted else ():
                place = (block * factor + shift) % whole if block < whole else whole
                first = max(start, block * self.block)
                last = min(start + size, block * self.block + min(self.block, wanted - place * self.block))
                if first < last:
                    shard = np.searchsorted(self.dealt[:, copy * kinds + source], place, side="right")
                    found.append({"shard": int(shard), "copy": copy, "first_word": first - start, "n_words": last - first})
        return found


# --- the mixture -----------------------------------------------------------------------------------


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    share: float = 1.0,
    most: float = 2.0,
    shards: int = 256,
    block: int = BLOCK_WORDS,
    seed: int = 0,
) -> DataFrame:
    """``(doc_id, source, text, size, source_size, target, pieces)`` for each row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.
    ``weights`` gives every source its weight; NULL is a source like any other, and one
    without a weight gives nothing.  The mixture has ``share`` times the words of all
    documents, of each source its ``target``, rounded to whole words, and no word more
    than ``most`` times, rounded up.  ``pieces`` lists the parts of the document that
    the mixture takes, with their shard.  Texts without words have no pieces.  Rows that
    repeat a ``doc_id`` count as documents of their own.  The same rows, weights and seed
    give the same mixture, however the rows are stored.

    One row for each source reaches the driver.
    """
    spark = docs.sparkSession
    mark = F.xxhash64("doc_id", F.lit(seed))
    sized = docs.select(
        "doc_id", "text", "source", count_words("text").alias("size"), mark.alias("_mark"), F.pmod(mark, F.lit(CELLS)).alias("_cell")
    )
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("_source")
    cells = sized.groupBy(key, "source", "_cell").agg(F.sum("size").alias("_words"))
    before = Window.partitionBy("_source").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
    cells = stage(cells, "source_cells")
    sizes = {r["source"]: r["n"] for r in cells.groupBy("source").agg(F.sum("_words").alias("n")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s))
    targets = target_words({s: sizes[s] for s in names}, {s: weights.get(s, 0) for s in names}, share, most)
    limits = [math.floor(most * sizes[s]) for s in names]
    wanted = [min(round(targets[s]), n) for s, n in zip(names, limits, strict=True)]
    numbers = [("" if s is None else f"={s}", k, sizes[s], targets[s]) for k, s in enumerate(names)]
    known = spark.createDataFrame(numbers, "_source string, _number int, source_size long, target double")
    source_sizes, deals = [sizes[s] for s in names], []

    @F.arrow_udf(PIECES)
    def pieces(source: pa.Array, start: pa.Array, size: pa.Array) -> pa.Array:
        if not deals:  # once for each worker
            deals.append(Deal(source_sizes, wanted, shards, block, seed))
        rows = zip(source.to_pylist(), start.to_pylist(), size.to_pylist(), strict=True)
        return pa.array([deals[0].pieces(*row) for row in rows], PIECES_ARROW)

    places = cells.select("_source", "_cell", "_before").join(known, "_source")
    inside = Window.partitionBy("_source", "_cell").orderBy("_mark", "doc_id", "size", "_text")
    inside = inside.rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.withColumn("_text", F.xxhash64("text"))
        .select("*", key)
        .withColumn("_start", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(places, ["_source", "_cell"])
    )
    return placed.select(
        "doc_id", "source", "text", "size", "source_size", "target", pieces("_number", F.col("_start") + F.col("_before"), "size").alias("pieces")
    )


PIECES_ARROW = pa.list_(pa.struct([("shard", pa.int32()), ("copy", pa.int32()), ("first_word", pa.int64()), ("n_words", pa.int64())]))


def write_mixture(mixed: DataFrame, path: str, seed: int = 0) -> None:
    """Write the texts of a mixture as Parquet under ``path``, one folder a shard, each in random order.

    Rows have ``doc_id``, ``copy``, ``first_word`` and ``text``.  A piece keeps its white
    space, so the pieces of a document that is taken whole add up to its text.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, first: pa.Array, n: pa.Array, size: pa.Array) -> pa.Array:
        rows = zip(texts, first.to_pylist(), n.to_pylist(), size.to_pylist(), strict=True)
        return pa.array([t.as_py() if k == whole else cut_words(t.as_py(), i, k) for t, i, k, whole in rows], pa.string())

    taken = mixed.select("doc_id", "text", "size", F.inline("pieces"))
    order = F.xxhash64("doc_id", "copy", "first_word", F.lit(seed + 1))
    (
        taken.select("shard", "doc_id", "copy", "first_word", cut("text", "first_word", "n_words", "size").alias("text"))
        .repartition("shard")
        .sortWithinPartitions("shard", order, "doc_id")
        .write.partitionBy("shard")
        .parquet(path)
    )
