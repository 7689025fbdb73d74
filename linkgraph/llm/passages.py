"""Passages that several documents share, exact or nearly so, found by compact windows.

Two stretches of ``LEAST`` words are similar if enough of their word shingles are the
same.  Every place where they part costs ``SHINGLE - 1`` shingles or more, so such
stretches have one long run of equal words, or two runs that a word or so lies between.
The longer of the two has half of the equal words at least.  (Only a stretch that repeats
phrases of its own can have its shingles in common in more runs; such runs are not added up.)

A compact window is all the runs in which one shingle is the smallest by its hash.  Equal
runs have the same smallest shingle, so they meet where that is the key, whatever else
the documents hold, and every run is looked at in one window only.

At a key, places with the same surroundings are tied to one of them.  The different
surroundings are not compared in pairs: for each run around the key and the run beside it,
those that have both are found by one sort of their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.common import arrow_rows, stage, text_batches
from linkgraph.operators.stars import star_components
from linkgraph.sources.io import new_run_dir

#: Words of the shortest passage and words of a shingle.
LEAST, SHINGLE = 50, 5
#: Shingles of the shortest passage, and the words before or after a shingle that can lie in one passage with it.
SPAN = LEAST - SHINGLE + 1
SIDE = SPAN - 1
#: Words of the surroundings of a shingle.
AROUND = 2 * SIDE + SHINGLE
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Low bits of a value that make room for its position.
_POSITION = np.uint64((1 << 28) - 1)


def _mixed(values: np.ndarray) -> np.ndarray:
    """A permutation of 64-bit values."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of all words, A-Z lowered."""
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``SHINGLE`` words; none for a shorter text."""
    n = max(len(words) - SHINGLE + 1, 0)
    total = words[:n].copy()
    for k in range(1, SHINGLE):
        total = total * _MIX + words[k : k + n]
    return _mixed(total)


def _smallest(values: np.ndarray, span: int) -> np.ndarray:
    """Smallest value of every ``span`` neighbours."""
    width = 1
    while 2 * width <= span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = span - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def compact_windows(values: np.ndarray, span: int = SPAN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(left, center, right)`` of all compact windows at least ``span`` wide, bounds inclusive, by center.

    Of equal values the first counts as smaller.  A value that has such a window
    is the smallest of some ``span`` neighbours, and so are the nearest smaller
    values beside it.  So the tree is only built over those.
    """
    if len(values) < span:
        return (np.empty(0, np.int64),) * 3
    # With its position in the low bits, a minimum tells where it is, and of equal ones the first is smaller.
    values = values & ~_POSITION | np.arange(len(values), dtype=np.uint64)
    center = np.unique(_smallest(values, span) & _POSITION).astype(np.int64)
    heights = values[center].tolist()
    left, right = np.zeros(len(center), np.int64), np.full(len(center), len(values) - 1)
    open_nodes: list[int] = []
    for k, height in enumerate(heights):
        while open_nodes and heights[open_nodes[-1]] > height:
            right[open_nodes.pop()] = center[k] - 1
        if open_nodes:
            left[k] = center[open_nodes[-1]] + 1
        open_nodes.append(k)
    wide = right - left + 1 >= span
    return left[wide], center[wide], right[wide]


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, as far as needed."""

    def __init__(self) -> None:
        self.known = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
        self.base = [int(_MIX), pow(int(_MIX), -1, 1 << 64)]

    def _upto(self, which: int, n: int) -> np.ndarray:
        while len(self.known[which]) < n:
            more = self.known[which] * np.uint64(pow(self.base[which], len(self.known[which]), 1 << 64))
            self.known[which] = np.concatenate([self.known[which], more])
        return self.known[which][:n]

    def up_to(self, n: int) -> np.ndarray:
        return self._upto(0, n)

    def down_to(self, n: int) -> np.ndarray:
        return self._upto(1, n)


_POWERS = _Powers()


def _run_hashes(words: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the words from each ``first`` to before ``end``."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _POWERS.up_to(len(words)))])
    return _mixed((sums[end] - sums[first]) * _POWERS.down_to(len(words) + 1)[first])


class Likeness:
    """What two stretches of ``LEAST`` words must have in common to be similar.

    ``similarity`` is the share of common shingles among all of both stretches, in any order.
    """

    def __init__(self, similarity: float) -> None:
        shingles = int(np.ceil(2 * SPAN * similarity / (1 + similarity) - 1e-9))
        #: Words of one run that is enough by itself, and words of two runs that are enough together.
        self.one, self.two = shingles + SHINGLE - 1, shingles + 2 * (SHINGLE - 1)
        if not similarity <= 1 or shingles + 3 * (SHINGLE - 1) <= LEAST:
            raise ValueError("similarity must lie between 0.74 and 1, so that similar stretches have two equal runs at most")
        #: Most words between two runs; below 0 if one run is always needed.
        self.gap = LEAST - self.two
        #: Words of the shortest run that can be the longer one.
        self.half = -(-self.two // 2) if self.gap >= 0 else self.one
        #: A run of that length has so many words on one side of each of its shingles.
        self.beside = -(-(self.half - SHINGLE) // 2)


#: The smallest shingle of a compact window, hashes of its surroundings and of the words next to it, and how many words lie on its sides.
PLACE = pa.schema(
    [("key", pa.int64()), ("around", pa.int64()), ("left", pa.int32()), ("right", pa.int32())]
    + [("doc_id", pa.int64()), ("at", pa.int32()), ("before", pa.int8()), ("after", pa.int8())]
)
PLACE_DDL = "key long, around long, left int, right int, doc_id long, at int, before byte, after byte"


def text_places(words: np.ndarray, like: Likeness) -> list[np.ndarray]:
    """Columns of ``PLACE`` for a text, without its ``doc_id``."""
    hashes, n = shingle_hashes(words), len(words)
    at = compact_windows(hashes, like.half - SHINGLE + 1)[1]
    low, high = np.maximum(at - SIDE, 0), np.minimum(at + SHINGLE + SIDE, n)
    around = _run_hashes(words, low, high) + (at - low).astype(np.uint64)
    left = _run_hashes(words, np.maximum(at - like.beside, 0), at)
    right = _run_hashes(words, at + SHINGLE, np.minimum(at + SHINGLE + like.beside, n))
    beside = [x.astype(np.uint32).view(np.int32) for x in (left, right)]
    return [hashes[at].view(np.int64), around.view(np.int64), *beside, at, at - low, high - at - SHINGLE]


def find_places(docs: DataFrame, like: Likeness) -> DataFrame:
    """Places of all texts of ``LEAST`` words or more as rows of ``PLACE``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches):
            found = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                words = word_hashes(text)
                if len(words) >= LEAST:
                    columns = text_places(words, like)
                    found.append([*columns[:4], np.full(len(columns[0]), doc), *columns[4:]])
            if found:
                columns = map(np.concatenate, zip(*found, strict=True))
                yield arrow_rows(PLACE, [x.astype(f.type.to_pandas_dtype()) for x, f in zip(columns, PLACE, strict=True)])

    return docs.mapInArrow(find, PLACE_DDL)


def whole_keys(batches: Iterator[pa.RecordBatch], most: int = 30_000) -> Iterator[pa.Table]:
    """Batches sorted by ``key``, put together to about ``most`` rows and cut between different keys only."""
    held, size, last = [], 0, None
    for batch in batches:
        if not len(batch):
            continue
        key = batch.column("key").to_numpy()
        cut = int(np.searchsorted(key, key[-1]))
        if size + cut >= most and (cut or key[-1] != last):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, size, batch = [], 0, batch.slice(cut)
        held.append(batch)
        size, last = size + len(batch), key[-1]
    if held:
        yield pa.Table.from_batches(held)


def _begins(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([x[1:] != x[:-1] for x in columns])
    return new


def _repeated(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.argsort(values)
    equal = values[order[1:]] == values[order[:-1]]
    found = np.zeros(len(values), bool)
    found[order[1:][equal]] = found[order[:-1][equal]] = True
    return found


#: ``other`` is a document with the same surroundings, or ``doc_id`` itself.  ``open`` places are to be compared with different surroundings.
KIN = pa.schema([("doc_id", pa.int64()), ("other", pa.int64()), ("at", pa.int32()), ("before", pa.int8()), ("after", pa.int8()), ("open", pa.bool_())])


def tie_places(places: DataFrame) -> DataFrame:
    """Places whose key several documents have, as rows of ``KIN``, but for those that can have no similar surroundings."""

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches):
            rows = {name: table.column(name).to_numpy() for name in PLACE.names}
            once = _begins(rows["key"], rows["around"], rows["doc_id"], rows["at"])
            key, around, left, right, doc, at, before, after = (x[once] for x in rows.values())
            new = _begins(key, around)
            first, group = np.flatnonzero(new), np.cumsum(new) - 1
            one, two = doc[first], doc[np.append(first[1:], len(doc)) - 1]
            keys = np.flatnonzero(_begins(key[first]))
            sizes = np.diff(np.append(keys, len(first)))
            several = np.repeat(np.minimum.reduceat(one, keys) != np.maximum.reduceat(two, keys), sizes)
            beside = [_repeated(_mixed(key[first].view(np.uint64) + x[first].view(np.uint32) * _MIX)) for x in (left, right)]
            compared = (several & (beside[0] | beside[1]))[group]
            tied = (one != two)[group]
            compared &= new | ~tied
            other = np.where(doc == one[group], two[group], one[group])
            kept = tied | compared
            yield arrow_rows(KIN, [x[kept] for x in (doc, other, at, before, after, compared)])

    dealt = places.repartition("key").sortWithinPartitions("key", "around", "doc_id", "at")
    return dealt.mapInArrow(tie, "doc_id long, other long, at int, before byte, after byte, open boolean")


#: Surroundings of a place as short hashes of words; ``low`` and ``high`` tell how far its compact window reaches.
SCENE = pa.schema(
    [("key", pa.int64()), ("doc_id", pa.int64()), ("other", pa.int64()), ("at", pa.int32()), ("low", pa.int8()), ("high", pa.int8())]
    + [("before", pa.int8()), ("after", pa.int8()), ("words", pa.binary())]
)
SCENE_DDL = "key long, doc_id long, other long, at int, low byte, high byte, before byte, after byte, words binary"


def surroundings(docs: DataFrame, kin: DataFrame, like: Likeness) -> DataFrame:
    """Rows of ``SCENE`` for the open places."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches):
            found = []
            for doc, text, places in zip(batch.column("doc_id").to_pylist(), texts, batch.column("places"), strict=True):
                words = word_hashes(text)
                hashes = shingle_hashes(words)
                left, center, right = compact_windows(hashes, like.half - SHINGLE + 1)
                at, other = (places.values.field(k).to_numpy() for k in (0, 1))
                known = np.isin(at, center)
                at, other = at[known].astype(np.int64), other[known]
                if len(at):
                    window = np.searchsorted(center, at)
                    short = np.pad((words >> np.uint64(32)).astype(np.uint32), SIDE)
                    around = np.lib.stride_tricks.sliding_window_view(short, AROUND)[at]
                    reach = at - left[window], right[window] - at, at, len(words) - at - SHINGLE
                    found.append([hashes[at].view(np.int64), np.full(len(at), doc), other, at, *(np.minimum(x, SIDE) for x in reach), around])
            if found:
                *columns, around = map(np.concatenate, zip(*found, strict=True))
                sizes = np.arange(len(around) + 1, dtype=np.int32) * (4 * AROUND)
                packed = pa.Array.from_buffers(pa.binary(), len(around), [None, pa.py_buffer(sizes), pa.py_buffer(np.ascontiguousarray(around))])
                yield arrow_rows(SCENE, [*(x.astype(f.type.to_pandas_dtype()) for x, f in zip(columns, SCENE, strict=False)), packed])

    wanted = kin.where("open").groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(F.struct("at", "other")).alias("places"))
    found = docs.join(wanted, F.col("doc_id") == F.col("_doc")).select("doc_id", "text", "places")
    return found.mapInArrow(cut, SCENE_DDL)


def similar_parts(rows: dict[str, np.ndarray], words: np.ndarray, like: Likeness) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(first, end, links)`` for surroundings in the rows of ``words``.

    ``first`` and ``end`` bound the words that lie in a similar stretch of another document
    with the same key; ``first`` is not before ``end`` if there are none.  ``links`` has pairs
    of rows that tie all similar ones together.
    """
    n = len(words)
    # One line for each word, as all rows are looked at together.
    sums = np.zeros((AROUND + 1, n), np.uint64)
    np.cumsum(words.T * _POWERS.up_to(AROUND)[:, None], axis=0, out=sums[1:])
    powers, salt = _POWERS.down_to(AROUND + 1), _mixed(rows["key"].view(np.uint64))
    least, most = np.minimum(rows["doc_id"], rows["other"]), np.maximum(rows["doc_id"], rows["other"])
    text_first, text_end = SIDE - rows["before"].astype(int), SIDE + SHINGLE + rows["after"].astype(int)
    first, end, label, links = np.full(n, AROUND), np.zeros(n, int), np.arange(n), []

    def run(chosen: np.ndarray, i: int, j: int) -> np.ndarray:
        return _mixed((sums[j][chosen] - sums[i][chosen]) * powers[i])

    def mark(values: np.ndarray, parts: list[tuple[np.ndarray, int, int]]) -> None:
        """Note the parts, each of some rows, whose values several documents have."""
        order = np.argsort(values)
        ordered = values[order]
        new = np.flatnonzero(_begins(ordered))
        sizes = np.diff(np.append(new, len(order)))
        who = np.concatenate([p[0] for p in parts])[order]
        shared = np.repeat((sizes > 1) & (np.minimum.reduceat(least[who], new) != np.maximum.reduceat(most[who], new)), sizes)
        if not shared.any():
            return
        lowest = np.repeat(np.minimum.reduceat(label[who], new), sizes)
        moved = shared & (label[who] > lowest)
        links.append(np.stack([label[who[moved]], lowest[moved]], axis=1))
        label[who[moved]] = lowest[moved]
        found, begin = np.zeros(len(order), bool), 0
        found[order] = shared
        for chosen, i, j in parts:
            hit = chosen[found[begin : begin + len(chosen)]]
            first[hit], end[hit] = np.minimum(first[hit], i), np.maximum(end[hit], j)
            begin += len(chosen)

    for i in range(SIDE + SHINGLE - like.one, SIDE + 1):
        alive = np.flatnonzero(rows["low"] >= SIDE - i)
        for j in range(max(SIDE + SHINGLE, i + like.half), i + like.one + 1):
            alive = alive[rows["high"][alive] >= j - SIDE - SHINGLE]
            own = run(alive, i, j) + salt[alive]
            again = _repeated(own)
            alive, own = alive[again], own[again]
            if not len(alive):
                break
            if j - i == like.one:
                mark(own, [(alive, i, j)])
                continue
            rest, values, parts = like.two - (j - i), [], []
            for gap in range(like.gap + 1):
                for a, b in ((j + gap, j + gap + rest), (i - gap - rest, i - gap)):
                    inside = (text_first[alive] <= a) & (text_end[alive] >= b)
                    chosen = alive[inside]
                    values.append(_mixed(own[inside]) + run(chosen, a, b))
                    parts.append((chosen, min(i, a), max(j, b)))
            if sum(map(len, values)):
                mark(np.concatenate(values), parts)
    return first, end, np.unique(np.concatenate(links), axis=0) if links else np.empty((0, 2), int)


PART = pa.schema([("doc_id", pa.int64()), ("other", pa.int64()), ("first_word", pa.int32()), ("last_word", pa.int32())])


def similar_passages(scenes: DataFrame, like: Likeness) -> DataFrame:
    """Rows of ``PART``: similar stretches, without ``other``, and linked documents, without words."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches):
            rows = {name: table.column(name).to_numpy() for name in SCENE.names[:-1]}
            words = np.frombuffer(b"".join(table.column("words").to_pylist()), np.uint32).reshape(-1, AROUND)
            first, end, links = similar_parts(rows, words, like)
            found = np.flatnonzero(first < end)
            begin = rows["at"][found] - SIDE
            none = pa.nulls(len(found), pa.int64())
            yield arrow_rows(PART, [rows["doc_id"][found], none, begin + first[found], begin + end[found] - 1])
            pairs = np.unique(rows["doc_id"][links], axis=0)
            pairs = pairs[pairs[:, 0] != pairs[:, 1]]
            none = pa.nulls(len(pairs), pa.int32())
            yield arrow_rows(PART, [pairs[:, 0], pairs[:, 1], none, none])

    dealt = scenes.repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(compare, "doc_id long, other long, first_word int, last_word int")


def shared_passages(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``(doc_id, class_id, n_words, passages)`` of every document that shares a passage with another.

    ``docs`` has ``doc_id`` (whole numbers) and ``text``; other columns are ignored.
    A passage has ``LEAST`` words at least; it may differ in some, as long as
    ``similarity`` of the two stretches' shingles are common (0.74 or more).
    ``passages`` lists the shared parts as ``(first_word, last_word)``, without the
    differing words at their ends.  ``n_words`` is their total length, and
    ``class_id`` is the smallest ``doc_id`` that shared passages lead to.  Documents
    without one, rows without a ``doc_id`` and repeats within a document are left out.
    """
    like = Likeness(similarity)
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    kin = stage(tie_places(find_places(docs, like)), "passage_places")
    same = kin.where("doc_id != other").select(
        "doc_id",
        "other",
        (F.col("at") - F.col("before")).alias("first_word"),
        (F.col("at") + F.col("after") + (SHINGLE - 1)).alias("last_word"),
    )
    found = same.unionByName(stage(similar_passages(surroundings(docs, kin, like), like), "similar_passages"))
    links = found.where("other is not null").select("doc_id", "other").distinct()
    classes, _ = star_components(links, new_run_dir(docs.sparkSession, "passages"), "doc_id", "other")
    begun = F.array().cast("array<struct<first_word:int,last_word:int>>")

    def extend(parts, part):
        """Add a part; it goes on from the last one if it overlaps or touches it."""
        last = F.try_element_at(parts, F.lit(-1))
        joined = F.array_append(
            F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))),
            F.struct(last["first_word"].alias("first_word"), F.greatest(last["last_word"], part["last_word"]).alias("last_word")),
        )
        return F.when((F.size(parts) > 0) & (last["last_word"] + 1 >= part["first_word"]), joined).otherwise(F.array_append(parts, part))

    # Of the parts that begin at one word, the longest holds the others.
    parts = found.where("first_word is not null").groupBy("doc_id", "first_word").agg(F.max("last_word").alias("last_word"))
    parts = parts.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first_word", "last_word"))).alias("parts")).select(
        "doc_id", F.aggregate("parts", begun, extend).alias("passages")
    )
    length = F.aggregate("passages", F.lit(0), lambda n, p: n + p["last_word"] - p["first_word"] + 1)
    return parts.join(classes, parts.doc_id == classes.vertex).select(
        "doc_id", F.col("component_id").alias("class_id"), length.alias("n_words"), "passages"
    )
