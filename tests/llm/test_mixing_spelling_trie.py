"""Mixing, spelling variants and the prefix trie against brute force, on rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from linkgraph.llm import mixing, prefix_trie, spelling

RNG = random.Random(5)
DOCS = "doc_id long, text string, source string, pieces string, _source string, size int"


def prose(n):
    return " ".join("".join(RNG.choices("abcde", k=RNG.randint(2, 6))) for _ in range(n))


# --- mixing ------------------------------------------------------------------------------


def test_targets_share_out_what_full_sources_cannot_give():
    sizes = {"a": 100, "b": 1000, None: 1000, "empty": 0}
    got = mixing.target_words(sizes, {"a": 3, "b": 1, None: 2, "empty": 5}, share=1, most=2)
    assert got == pytest.approx({"a": 200, "b": 1900 / 3, None: 3800 / 3, "empty": 0})
    with pytest.raises(ValueError):
        mixing.target_words(sizes, {"a": 1, "b": 0, None: 0, "empty": 0}, share=1, most=2)


def test_quotas_are_split_exactly_and_as_if_shuffled():
    quotas = np.array([500, 0, 37, 1])
    split = mixing.split_quotas(quotas, 9, seed=1)
    assert split.sum(0).tolist() == quotas.tolist() and split.min() >= 0
    assert set(split.sum(1)) <= {538 // 9, 538 // 9 + 1}
    means = np.mean([mixing.split_quotas(quotas, 4, seed)[:, 2] for seed in range(300)], axis=0)
    assert np.allclose(means, 37 / 4, atol=0.6)


def test_word_counts_equal_a_plain_pattern():
    texts = ["", None, " a", "a ", "\x0bé b\tc", "x\x1fy z", "\n\n"] + ["".join(RNG.choices("ab \n\té", k=9)) for _ in range(200)]
    expected = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    assert mixing.count_words.func(pa.array(texts)).to_pylist() == expected
    assert mixing.count_words.func(pa.array(texts)[3:90]).to_pylist() == expected[3:90]


def test_mixture_meets_targets_and_keeps_texts_whole(spark, scratch):
    """One source holds most words, one a single long text, and one text repeats with its ID."""
    rows = [(i, f" {prose(RNG.randint(0, 90))}\n", "hot" if i % 3 else f"s{i % 4}", "x", "y", 1) for i in range(300)]
    rows += [(900, prose(5000), "long", None, None, 1), (901, None, None, None, None, 1), (902, prose(7), None, None, None, 1), rows[5]]
    docs = spark.createDataFrame(rows, DOCS)
    weights = {"hot": 1, "s0": 3, "s1": 2, "s2": 1, "s3": 0, "long": 2, None: 9}
    mixed = mixing.mix_sources(docs, weights, share=0.9, most=2, shards=6, block=64)
    got = mixed.collect()
    assert len(got) == len(rows)
    taken, target, sizes = Counter(), {}, Counter()
    for r in got:
        assert r["size"] == len((r.text or "").split())
        assert all(0 <= p.first_word and p.first_word + p.n_words <= r["size"] for p in r.pieces)
        words = Counter(w for p in r.pieces for w in range(p.first_word, p.first_word + p.n_words))
        assert not words or max(words.values()) <= 2
        taken[r.source] += words.total()
        sizes[r.source] += r["size"]
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 0.5 for s, t in target.items())
    assert target == pytest.approx(mixing.target_words(sizes, weights, 0.9, 2))
    again = mixing.mix_sources(docs.repartition(7), weights, share=0.9, most=2, shards=6, block=64).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))

    mixing.write_mixture(mixed, f"{scratch}/mixture")
    parts = defaultdict(list)
    for r in spark.read.parquet(f"{scratch}/mixture").collect():
        parts[r.doc_id, r.copy].append((r.first_word, r.text))
    assert sum(len(t.split()) for p in parts.values() for _, t in p) == taken.total()
    whole = [r for r in got if r.text and r.doc_id != 5 and sum(p.n_words for p in r.pieces if p.copy == 0) == r["size"] > 0]
    assert whole and all("".join(t for _, t in sorted(parts[r.doc_id, 0])) == r.text for r in whole)


def test_mixing_nothing(spark):
    assert mixing.mix_sources(spark.createDataFrame([], DOCS), {}).count() == 0
    blank = spark.createDataFrame([(1, None, "a", None, None, 1), (None, " ", None, None, None, 1)], DOCS)
    assert [r.pieces for r in mixing.mix_sources(blank, {"a": 1, None: 1}).collect()] == [[], []]


# --- spelling ------------------------------------------------------------------------------


def plain_variants(counts, ratio):
    letters = set("".join(counts))
    near, form = {}, {}
    for w in counts:
        edits = {w[:i] + c + w[j:] for i in range(len(w) + 1) for j in (i, i + 1) for c in ["", *letters] if j <= len(w)}
        near[w] = sorted((x for x in edits - {w} if x in counts), key=lambda x: (-counts[x], x))
        form[w] = near[w][0] if near[w] and counts[near[w][0]] >= ratio * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_against_all_edits(spark):
    """Words of three letters and an accented one, with runs of equal letters, ties, and chains of forms."""
    counts = Counter()
    for _ in range(500):
        counts["".join(RNG.choices("abé", k=RNG.randint(3, 6)))] += int(2 ** RNG.uniform(0, 9))
    for k in range(5):  # each a form of the one before
        counts["zzzzz"[: 5 - k] + "yyyyy"[:k]] = 2 * 3**k
    words = [w for w, n in counts.items() for _ in range(n)]
    RNG.shuffle(words)
    texts = [(" - ".join(words[i : i + 900]).upper().replace("É", "é"), i) for i in range(0, len(words), 900)] + [(None, 0), ("", 0), ("12 % 9", 0)]
    got = spelling.spelling_variants(spark.createDataFrame(texts, "text string, word int"), shortest=3, least=2, ratio=3)
    assert {tuple(r) for r in got.collect()} == plain_variants({w: n for w, n in counts.items() if n >= 2}, 3)
    assert got.where("word = 'zzzzz'").first().root == "zyyyy"


def test_spelling_of_nothing_and_counts_in_parts(spark, monkeypatch):
    none = spark.createDataFrame([], "text string")
    assert spelling.spelling_variants(none).count() == 0
    monkeypatch.setattr(spelling, "WORDS_HELD", 3)
    table = spark.createDataFrame([(f"Wort{'x' * (i % 7)} Æon æon ×",) for i in range(50)], "text string")
    got = {r.word: r.n for r in spelling.count_spellings(table).collect()}
    assert got["Æon"] == got["æon"] == got["×"] == 50 and got["wortxx"] == 7


# --- prefix trie ------------------------------------------------------------------------------


def plain_trie(talks):
    members = defaultdict(list)
    for conv, turns in sorted(talks):
        for d in range(len(turns) + 1):
            members[turns[:d]].append((conv, len(turns) == d))
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, own in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += children[path] == 0
            saved[path[:d]] += (len(own) - 1) * len(path[-1][1].encode()) if path else 0
    rows = []
    for path, own in members.items():
        ends = ",".join(str(conv) for conv, last in own if last)
        parent = members[path[:-1]][0][0] if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((own[0][0], len(path), parent, len(own), children[path], leaves[path], saved[path], digest))
    return sorted(map(repr, rows))


@pytest.mark.parametrize("ranges", [1, 8, 40])
def test_trie_against_plain_dictionaries(spark, ranges):
    """Made-up conversations: most begin alike, many are copies, some have no turns, one is long."""
    talks = [(i, tuple((RNG.choice("ua"), RNG.choice(["", "é", "long text"])) for _ in range(RNG.randint(0, 5)))) for i in range(400)]
    talks += [(1000 + i, (("u", "same"), ("a", "copy"))) for i in range(300)] + [(7, (("u", "x"),) * 300), (12, ()), (12, ())]
    rows = [(conv, [(r or None, t or None) for r, t in turns] or None, "x") for conv, turns in talks] + [(None, [("u", "lost")], "x")]
    table = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>, node string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", ranges)
        got = [tuple(r) for r in prefix_trie.prefix_trie(table).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(repr, got)) == plain_trie(talks)


def test_trie_of_nothing(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], f"conv_id long, turns {prefix_trie.TURNS}")).count() == 0
