"""Shared passages against a comparison of all stretches, and their links among many near copies."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from linkgraph.llm.passages import AROUND, LEAST, SHINGLE, SIDE, SPAN, Likeness, find_places, shared_passages, similar_parts


def compared(texts: dict[int, list[str]], similarity: float) -> dict[int, set[int]]:
    """Words of each document that lie in a stretch similar to one of another document."""
    shingles = {d: [tuple(w[i : i + SHINGLE]) for i in range(len(w) - SHINGLE + 1)] for d, w in texts.items()}
    covered = {d: set() for d in texts}
    for a, b in combinations(texts, 2):
        if len(set(shingles[a]) & set(shingles[b])) < SPAN // 2:
            continue
        for i in range(len(texts[a]) - LEAST + 1):
            one = Counter(shingles[a][i : i + SPAN])
            for j in range(len(texts[b]) - LEAST + 1):
                common = one & Counter(shingles[b][j : j + SPAN])
                n = common.total()
                if n / (2 * SPAN - n) >= similarity - 1e-9:
                    for d, start in ((a, i), (b, j)):
                        places = [k for k in range(start, start + SPAN) if shingles[d][k] in common]
                        covered[d].update(range(places[0], places[-1] + SHINGLE))
    return {d: c for d, c in covered.items() if c}


@pytest.mark.parametrize("similarity", [0.74, 0.8, 1.0])
def test_passages_are_those_that_a_comparison_of_all_stretches_finds(spark, similarity):
    """The words are made up for the test."""
    rng, texts = random.Random(5), {}
    new = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    for family in range(14):
        base = new(rng.randint(48, 62))
        for _ in range(3):
            words, cut = list(base), rng.randint(5, 45)
            kind = rng.randrange(6)
            if kind < 3:  # some words replaced, left out or added
                words[cut : cut + rng.randint(0, 3)] = new(rng.randint(0, 3))
            elif kind == 3:  # two parts in the other order
                words = words[cut:] + words[:cut]
            elif kind == 4:
                words[cut], words[cut // 2] = new(2)
            texts[len(texts)] = new(rng.randint(0, 12)) + words + new(rng.randint(0, 12))
    expected = compared(texts, similarity)
    rows = spark.createDataFrame([(d, " ".join(w)) for d, w in texts.items()], "doc_id long, text string")
    found = {r.doc_id: {k for first, last in r.passages for k in range(first, last + 1)} for r in shared_passages(rows, similarity).collect()}
    assert found == expected and len(found) > 5


def test_near_copies_are_linked_without_comparing_all_pairs():
    """Each of 3,000 copies of a passage has one word of its own."""
    rng, n = np.random.default_rng(3), 3000
    words = np.tile(rng.integers(1, 1 << 32, AROUND, dtype=np.uint32), (n, 1))
    own = rng.choice([k for k in range(AROUND) if not SIDE <= k < SIDE + SHINGLE], n)
    words[np.arange(n), own] = rng.integers(1, 1 << 32, n, dtype=np.uint32)
    rows = {name: np.full(n, SIDE) for name in ("low", "high", "before", "after")}
    rows |= {"key": np.ones(n, np.int64), "doc_id": np.arange(n), "other": np.arange(n)}
    first, end, links = similar_parts(rows, words, Likeness(0.8))
    assert (end - first >= LEAST).all() and len(links) < 10 * n
    label = np.arange(n)
    for _ in range(n):
        before = label.copy()
        for x, y in (links.T, links.T[::-1]):
            np.minimum.at(label, x, label[y])
        if (before == label).all():
            break
    assert not label.any()


def test_places_of_a_text_do_not_depend_on_other_documents(spark):
    """Frequent phrases of the other documents change nothing.  The words are made up for the test."""
    rng = random.Random(8)
    phrase, own = ([f"w{rng.randrange(10**9)}" for _ in range(n)] for n in (60, 100))
    text = " ".join(own[:50] + phrase + own[50:])
    others = [(d, " ".join(phrase)) for d in range(1, 200)]
    alone, among = (
        find_places(spark.createDataFrame([(0, text), *rows], "doc_id long, text string"), Likeness(0.8)).where("doc_id = 0").collect()
        for rows in ([], others)
    )
    assert sorted(alone) == sorted(among) and alone


def test_a_similarity_that_allows_more_than_two_equal_runs_is_refused():
    with pytest.raises(ValueError, match="similarity"):
        Likeness(0.6)
