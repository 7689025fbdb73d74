"""Ranking, regions, communities, cores, triangles and bridges against plain versions on small random graphs."""

import random
import re
from collections import Counter, defaultdict

import pytest

from linkgraph.operators import cohesion, ranking, regions
from linkgraph.sources.io import LoopTable


def pair_graph(seed, n=60, m=90, hub=True):
    rng = random.Random(seed)
    pairs = {tuple(sorted(rng.sample(range(1, n), 2))) for _ in range(m)}
    pairs |= {(0, i) for i in range(1, n, 3)} if hub else set()
    return sorted(pairs | {(900, 901), (901, 902), (902, 903), (901, 903)})


def partners(pairs):
    near = defaultdict(set)
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    return near


def frame(spark, pairs, columns="page_a long, page_b long"):
    return spark.createDataFrame(pairs, columns)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_communities(spark, scratch):
    pairs = pair_graph(1)
    near = partners(pairs)
    labels = {v: v for v in near}
    for _ in range(5):
        counts = {v: Counter([labels[v], *(labels[u] for u in near[v])]) for v in near}
        labels = {v: min(c, key=lambda x: (-c[x], x)) for v, c in counts.items()}
    assert rows(cohesion.communities(frame(spark, pairs), scratch, rounds=5)) == sorted(labels.items())
    assert rows(cohesion.communities(frame(spark, []), f"{scratch}/none")) == []


def test_core_numbers(spark, scratch):
    pairs = pair_graph(2, m=200)
    left, cores, k = {v: set(p) for v, p in partners(pairs).items()}, {}, 0
    while left:
        v = min(left, key=lambda x: len(left[x]))
        k = max(k, len(left[v]))
        cores[v] = k
        for u in left.pop(v):
            left[u].discard(v)
    assert rows(cohesion.core_numbers(frame(spark, pairs), scratch)) == sorted(cores.items())


@pytest.mark.parametrize("find", [cohesion.communities, cohesion.core_numbers])
def test_rounds_shuffle_no_edges(spark, scratch, monkeypatch, find):
    """Only the pages' values, what they send to partners, and the pages' values again."""
    shuffles, write = [], LoopTable.write

    def counted(table, df, **figures):
        shuffles.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        return write(table, df, **figures)

    monkeypatch.setattr(LoopTable, "write", counted)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        find(frame(spark, pair_graph(4)), scratch)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(shuffles) > 2 and max(shuffles[1:]) <= 3


def test_triangles(spark, scratch):
    pairs = pair_graph(3, m=200)
    near, expected = partners(pairs), []
    for v, own in near.items():
        n = sum(1 for a in own for b in own if a < b and b in near[a])
        possible = len(own) * (len(own) - 1) // 2
        expected.append((v, n, n / possible if possible else None))
    assert rows(cohesion.triangles(frame(spark, pairs), scratch)) == sorted(expected)


def test_bridges(spark, scratch):
    pairs = pair_graph(4, m=45, hub=False)

    def reach(start, near):
        found = [start]
        for v in found:
            found += [u for u in sorted(near[v]) if u not in found]
        return set(found)

    expected = []
    for pair in pairs:
        a, b = (reach(end, partners([p for p in pairs if p != pair])) for end in pair)
        if a != b:
            expected.append((*pair, min(len(a), len(b))))
    assert len(expected) > 5
    assert rows(cohesion.bridges(frame(spark, pairs), scratch)) == sorted(expected)


@pytest.mark.parametrize("links", ["random", "star", "ring"])
def test_page_rank(spark, scratch, links):
    """A star and a ring with links both ways let ranks swing to and fro; the random one has pages without links."""
    rng = random.Random(6)
    graph = {
        "random": {(rng.randrange(40), rng.randrange(60)) for _ in range(110)},
        "star": {(0, i) for i in range(1, 30)} | {(i, 0) for i in range(1, 30)},
        "ring": {(i, (i + 1) % 6) for i in range(6)} | {(9, 0)},
    }[links]
    graph = sorted((a, b) for a, b in graph if a != b)
    pages = sorted({p for link in graph for p in link})
    out = Counter(a for a, _ in graph)
    rank = dict.fromkeys(pages, 1 / len(pages))
    for _ in range(400):
        spare = sum(rank[p] for p in pages if not out[p])
        new = dict.fromkeys(pages, 0.15 / len(pages) + 0.85 * spare / len(pages))
        for a, b in graph:
            new[b] += 0.85 * rank[a] / out[a]
        rank = new
    got = dict(rows(ranking.page_rank(frame(spark, graph, "src long, dst long"), scratch)))
    assert got.keys() == rank.keys() and sum(got.values()) == pytest.approx(1)
    assert all(abs(got[p] - rank[p]) <= 0.001 * rank[p] for p in pages)


def test_ranks_shuffle_no_links_in_rounds(spark, scratch, monkeypatch):
    """Only what pages pass on is shuffled, by the page that receives it."""
    shuffled, write = [], LoopTable.write

    def noted(table, df, **figures):
        if table.versions:
            shuffled.extend(re.findall(r"Exchange hashpartitioning\((\w+)#", df._jdf.queryExecution().executedPlan().toString()))
        return write(table, df, **figures)

    monkeypatch.setattr(LoopTable, "write", noted)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ranking.page_rank(frame(spark, [(1, 2), (2, 3), (3, 1), (1, 3)], "src long, dst long"), scratch, tolerance=0.5)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert set(shuffled) == {"dst"}


@pytest.mark.parametrize("seed", [7, 8])
def test_regions(spark, scratch, seed):
    rng = random.Random(seed)
    links = sorted({(a, b) for a, b in ((rng.randrange(70), rng.randrange(70)) for _ in range(100)) if a != b})
    onward = defaultdict(set)
    for a, b in links:
        onward[a].add(b)
    pages = sorted({p for link in links for p in link})
    reached = {}
    for p in pages:
        found = [p]
        for v in found:
            found += [u for u in onward[v] if u not in found]
        reached[p] = set(found)
    component = {p: min(q for q in reached[p] if p in reached[q]) for p in pages}
    sizes = Counter(component.values())
    core = min(sizes, key=lambda c: (-sizes[c], c))
    region = lambda p: "core" if component[p] == core else "in" if core in reached[p] else "out" if p in reached[core] else "other"
    got = rows(regions.link_graph_regions(frame(spark, links, "src long, dst long"), scratch))
    assert got == [(p, component[p], region(p)) for p in pages]


def test_regions_shuffle_no_links_in_rounds(spark, scratch, monkeypatch):
    """Each round of labels only shuffles what pages send along their links."""
    shuffles, write = [], LoopTable.write

    def counted(table, df, **figures):
        if {"label", "changed"} <= set(df.columns):
            shuffles.append((table.versions, df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")))
        return write(table, df, **figures)

    monkeypatch.setattr(LoopTable, "write", counted)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    links = [(0, i) for i in range(1, 9)] + [(i, 0) for i in range(1, 9)] + [(50, 3), (4, 60)]
    try:
        got = rows(regions.link_graph_regions(frame(spark, links, "src long, dst long"), scratch))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert got == [*((i, 0, "core") for i in range(9)), (50, 50, "in"), (60, 60, "out")]
    later = [n for version, n in shuffles if version]
    assert len(later) > 3 and max(later) == 1


def test_regions_without_cycles_or_links(spark, scratch):
    got = regions.link_graph_regions(frame(spark, [(1, 2), (2, 3)], "src long, dst long"), f"{scratch}/a")
    assert rows(got) == [(1, 1, "core"), (2, 2, "out"), (3, 3, "out")]
    assert rows(regions.link_graph_regions(frame(spark, [], "src long, dst long"), f"{scratch}/b")) == []
