"""Group the spelling variants of words by permuterm rotations.

A word gets an end mark and is rotated by each of its characters in turn.  Two words
that differ in one replaced character have rotations that agree in all but the last
character: the rotations that begin just after the difference.  If one word lacks a
character that the other has, a whole rotation of the shorter one is the beginning of
one of the longer.  So in sorted order all neighbours of a word stand in the groups of
rotations with one beginning.  A group holds one word for each character that fits the
open place, and perhaps the word without it, so its size is bounded by the alphabet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.common import stage, text_batches

#: Basic Latin and Latin-1 letters, and the two signs that stand among the latter.
LETTERS = "A-Za-zÀ-ÿ"
words_in = re.compile(f"[{LETTERS}]+").findall
#: Different words that a task counts before it passes their counts on.
WORDS_HELD = 500_000
#: Sorts before every letter and is in no word.
END = "$"


def count_spellings(docs: DataFrame) -> DataFrame:
    """``(word, n)``: how often each run of ``LETTERS`` occurs in the column ``text``, A-Z lowered; NULL has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            columns = [pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for _, texts in text_batches(batches):
            for text in texts:
                held.update(words_in(text.lower().decode()))  # bytes.lower changes A-Z only
            if len(held) > WORDS_HELD:
                yield counted()
                held.clear()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, n_near, best)`` for the words that have one differing in just one character.

    ``words`` has distinct ``word`` and ``n``.  ``n_near`` counts the words that differ by one
    inserted, deleted or replaced character; ``best`` is the most frequent of them, of equals
    the first in code-point order, as a struct of ``minus_n`` and ``word``.
    """
    at = F.col("at")
    after, until = F.expr("substring(word, at + 1)"), F.expr("substring(word, 1, at - 1)")
    # The character left open is at ``at``; at 0 the rotation is whole.  Of equal characters in
    # a row any can be left out to the same effect, so only the first counts as left out.
    opened = words.select("word", "n", F.explode(F.expr("sequence(1, length(word))")).alias("at")).select(
        F.concat(after, F.lit(END), until).alias("beginning"),
        F.struct(
            (-F.col("n")).alias("minus_n"),
            "word",
            F.lit(False).alias("whole"),
            F.expr("at = 1 or substring(word, at, 1) != substring(word, at - 1, 1)").alias("shortens"),
        ).alias("member"),
    )
    whole = words.select("word", "n", F.explode(F.expr("sequence(1, length(word) + 1)")).alias("at")).select(
        F.concat(F.expr("substring(word, at)"), F.lit(END), until).alias("beginning"),
        F.struct((-F.col("n")).alias("minus_n"), "word", F.lit(True).alias("whole"), F.lit(False).alias("shortens")).alias("member"),
    )
    groups = (
        opened.unionByName(whole)
        .groupBy("beginning")
        .agg(F.sort_array(F.collect_list("member")).alias("members"))
        .where(F.size("members") > 1)
    )

    def neighbours(one):
        """The other members that ``one`` is near to, most frequent first."""
        replaced = lambda other: ~one["whole"] & ~other["whole"] & (one["word"] != other["word"])
        longer = lambda other: (one["whole"] & other["shortens"]) | (other["whole"] & one["shortens"])
        return F.filter("members", lambda other: replaced(other) | longer(other))

    def summary(one):
        near = neighbours(one)
        return F.struct(one["word"].alias("word"), (-one["minus_n"]).alias("n"), F.size(near).alias("near"), F.get(near, F.lit(0)).alias("best"))

    found = groups.select(F.inline(F.transform("members", summary))).where("near > 0")
    best = F.min(F.struct(F.col("best.minus_n").alias("minus_n"), F.col("best.word").alias("word")))
    return found.groupBy("word", "n").agg(F.sum("near").alias("n_near"), best.alias("best"))


def spelling_variants(docs: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of ``docs`` (``text``).

    Words have ``shortest`` characters and ``least`` occurrences or more.  A word is a variant
    of ``form``, the most frequent word that differs from it in one character, if that occurs
    at least ``ratio`` times as often; else ``form`` is NULL.  ``root`` is where forms lead in the
    end, the word itself if it has none.  ``n``, ``form_n`` and ``n_near`` count the occurrences of
    both and the words that differ in one character.  Other columns of ``docs`` are ignored.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2")
    words = stage(count_spellings(docs).where((F.length("word") >= shortest) & (F.col("n") >= least)), "spellings")
    near = near_words(words).select(F.col("word").alias("_word"), "n_near", "best")
    often = -F.col("best.minus_n") >= ratio * F.col("n")
    found = stage(
        words.join(near, words.word == near["_word"], "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(often, F.col("best.word")).alias("form"),
            F.when(often, -F.col("best.minus_n")).alias("form_n"),
        ),
        "spelling_forms",
    )
    # A form occurs ``ratio`` times as often, which bounds the length of a chain; each turn doubles the steps taken.
    longest, most = 0, found.agg(F.max("form_n")).first()[0] or 0
    while least * ratio ** (longest + 1) <= most:
        longest += 1
    steps = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(max(longest - 1, 0).bit_length()):
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        steps = stage(steps.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root")), "spelling_roots")
    return found.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
