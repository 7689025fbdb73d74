"""Benchmark leaks and document fingerprints against plain versions."""

import random
from collections import Counter

from pyspark.sql import functions as F

from linkgraph.llm.decontamination import find_leaks
from linkgraph.llm.fingerprints import containment, distinct_shingles, fingerprint, merge, resemblance, with_next_text

RNG = random.Random(11)
WORDS = ["".join(RNG.choices("abcdefgilmnorstu", k=RNG.randint(2, 8))) for _ in range(900)]


def runs(words):
    return [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))]


def edited(words):
    """A copy with one to three words replaced, left out or put in."""
    words = list(words)
    for _ in range(RNG.randint(1, 3)):
        at = RNG.randrange(len(words))
        words[at : at + RNG.randint(0, 1)] = RNG.choices(WORDS, k=RNG.randint(0, 1))
    return words


def best_similarity(text, item):
    """Highest similarity of the item and any stretch of the text with as many shingles."""
    marks, wanted = runs(text), Counter(runs(item))
    size, best = wanted.total(), 0.0
    for start in range(max(len(marks) - size, 0) + 1):
        window = Counter(marks[start : start + size])
        both = (window & wanted).total()
        best = max(best, both / (window.total() + size - both))
    return best


def test_every_edited_item_is_found(spark):
    items = [RNG.choices(WORDS, k=RNG.randint(20, 70)) for _ in range(600)]
    texts = [RNG.choices(WORDS, k=RNG.randint(0, 40)) + edited(item) + RNG.choices(WORDS, k=RNG.randint(0, 40)) for item in items]
    expected = {k: best_similarity(text, item) for k, (text, item) in enumerate(zip(texts, items, strict=True))}
    expected = {k: s for k, s in expected.items() if s >= 0.8}
    table = lambda name, rows: spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(rows)], f"{name} long, text string")
    found = find_leaks(table("doc_id", texts), table("item_id", items)).collect()
    assert all(r.doc_id == r.item_id for r in found) and len(expected) > 200
    assert {r.doc_id for r in found} == set(expected)
    # Only windows that line up with the item are compared, so a slightly better one beside them may be passed over.
    assert all(0 <= expected[r.doc_id] - r.similarity < 0.05 for r in found)


def test_estimates_are_near_exact_figures(spark):
    whole, other = RNG.choices(WORDS, k=3000), RNG.choices(WORDS, k=1500)
    pairs = [(whole, whole[:1500] + other), (whole[:900], whole), (whole[:40], whole[20:60]), (other, whole), ([], whole)]
    rows = [(k, " ".join(a), " ".join(b)) for k, (a, b) in enumerate(pairs)]
    marks = spark.createDataFrame(rows, "k long, a string, b string").select("k", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    a, b = F.col("a"), F.col("b")
    both = distinct_shingles(merge(a, b)).alias("both")
    got = marks.select("k", resemblance(a, b).alias("alike"), containment(a, b).alias("inside"), both).orderBy("k").collect()
    for row, (one, two) in zip(got, pairs, strict=True):
        one, two = (set(runs(x)) if x else set() for x in (one, two))
        assert abs(row.alike - len(one & two) / len(one | two)) < 0.15
        assert abs(row.inside - (len(one & two) / len(one) if one else 1)) < 0.3
        assert abs(row.both / len(one | two) - 1) < 0.3


def test_fingerprints_of_parts_merge_into_that_of_the_whole(spark):
    """Parts overlap by four words, so that no run of five is lost between them."""
    words = RNG.choices(WORDS, k=2000)
    row = spark.createDataFrame([(" ".join(words[:1004]), " ".join(words[1000:]), " ".join(words))], "a string, b string, whole string")
    a, b, whole = (fingerprint(F.col(c)) for c in row.columns)
    assert row.select((merge(a, b) == whole).alias("same")).first().same


def test_each_range_of_documents_has_a_task_of_its_own(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    placed, _ = with_next_text(docs)
    tasks = placed.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("_in").alias("ranges"), F.count("*").alias("n")).collect()
    assert len(tasks) == 8 and all(t.ranges == 1 and t.n < 400 for t in tasks)
    assert {r.doc_id: r.next_text for r in placed.where("_own").collect()} == {k: str((k + 1) % 2000) for k in range(2000)}
    assert with_next_text(docs.limit(0))[0].count() == 0
