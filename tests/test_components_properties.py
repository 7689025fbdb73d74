"""Component labels against an in-test union-find and breadth-first search on random graphs."""

import glob
import random
from collections import defaultdict, deque
from itertools import pairwise

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkgraph.operators import components as cc
from linkgraph.operators.components import update_components
from linkgraph.operators.stars import ComponentsDidNotConverge, Snapshots, run_stars, star_components
from linkgraph.sources.io import BucketedStore

ids = st.integers(min_value=1, max_value=40).map(lambda i: i * 7_919 + 2**33)
edge_lists = st.lists(st.tuples(ids, ids), min_size=0, max_size=40)


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    return {v: min(group) for group in members.values() for v in group}


def hops_to_min(edges, labels):
    adj = defaultdict(set)
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    hops = {}
    for root in set(labels.values()):
        hops[root] = 0
        queue = deque([root])
        while queue:
            u = queue.popleft()
            for w in adj[u]:
                if w not in hops:
                    hops[w] = hops[u] + 1
                    queue.append(w)
    return hops


def labels_of(run):
    return {r.vertex: r.component_id for r in run.labels.collect()}


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(edges=edge_lists)
def test_labels_match_union_find(spark, edges):
    import tempfile

    frame = spark.createDataFrame(edges, "page_a bigint, page_b bigint")
    expected = union_find(edges)
    stars, _ = star_components(frame, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert sorted(tuple(r) for r in stars.collect()) == sorted(expected.items())
    run = cc.propagate_to_end(frame, tempfile.mkdtemp(prefix="run-", dir="/tmp"), hub_edges=2)
    hops = hops_to_min(edges, expected)
    assert {r.pageid: r.settle_round for r in run.labels.collect()} == {v: hops[v] for v in expected}
    assert len(run.trace) == (max(hops.values()) + 1 if hops else 1)


@SETTINGS
@given(edges=edge_lists, more=edge_lists, drop=st.integers(min_value=0, max_value=40))
def test_incremental_update_matches_recomputation(spark, edges, more, drop):
    import tempfile

    def canon(es):
        return sorted({(min(a, b), max(a, b)) for a, b in es if a != b})

    old = canon(edges)
    new = canon(old[drop:] + more)
    old_df = spark.createDataFrame(old, "page_a bigint, page_b bigint")
    new_df = spark.createDataFrame(new, "page_a bigint, page_b bigint")
    old_labels = cc.propagate_to_end(old_df, tempfile.mkdtemp(prefix="run-", dir="/tmp")).labels
    updated = update_components(old_df, old_labels, new_df, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert {r.pageid: r.component_id for r in updated.collect()} == union_find(new)


def test_long_path_resumes_and_takes_few_rounds(spark, scratch):
    order = random.Random(5).sample(range(10_000), 10_000)
    path = spark.createDataFrame(list(pairwise(order)), "page_a bigint, page_b bigint")
    with pytest.raises(ComponentsDidNotConverge):
        run_stars(path, f"{scratch}/stopped", keep=Snapshots(f"{scratch}/snapshots"), max_rounds=8)
    run = run_stars(path, f"{scratch}/resumed", keep=Snapshots(f"{scratch}/snapshots", resume=True))
    assert run.resumed_from == 6 and run.rounds <= 25
    assert run.labels.where("component_id = 0").count() == run.labels.count() == 10_000


def test_edges_of_a_hub_are_spread(spark):
    star = spark.createDataFrame([(1, i) for i in range(2, 1002)] + [(7, 1)], "source_vertex bigint, target_vertex bigint")
    dealt, hubs = cc.split_hubs(star, hub_edges=100)
    assert [tuple(r) for r in hubs.collect()] == [(1, 10)]
    sizes = {tuple(r)[:2]: r["count"] for r in dealt.groupBy("source_vertex", "part").count().collect()}
    assert len(sizes) == 11 and sizes[7, 0] == 1 and max(sizes.values()) < 160


def test_each_bucket_is_one_file(spark, scratch):
    store = BucketedStore(spark, 4)
    store.write(spark.range(0, 1000, 1, 16), f"{scratch}/t", "id")
    store.close()
    assert len(glob.glob(f"{scratch}/t/part-*")) == 4


def test_result_independent_of_interval_orientation_and_partitions(spark, scratch):
    edges = [(i, i + 3) for i in range(1, 30)] + [(100 + i, 99 + i) for i in range(1, 10)] + [(500, 500)]
    expected = union_find(edges)
    frame = spark.createDataFrame(edges + [(b, a) for a, b in edges], "page_a bigint, page_b bigint")
    for interval, parts in ((1, 1), (2, 3), (7, 5)):
        run = run_stars(frame.repartition(parts), f"{scratch}/{interval}", keep=Snapshots(f"{scratch}/{interval}/s", interval))
        assert labels_of(run) == expected
        assert run.snapshots == [*range(interval, run.rounds, interval), run.rounds]


@pytest.mark.parametrize("fmt", ["parquet", "jsonl"])
def test_resume_from_any_snapshot_of_the_same_graph(spark, scratch, fmt):
    edges = [(i, i + 1) for i in range(1, 40)] + [(90, 90)]
    frame = spark.createDataFrame(edges, "page_a bigint, page_b bigint")
    for stop in (1, 2, 3):
        root = f"{scratch}/{stop}"
        with pytest.raises(ComponentsDidNotConverge):
            run_stars(frame, f"{root}/a", keep=Snapshots(root, 1, fmt), max_rounds=stop)
        resumed = run_stars(frame, f"{root}/b", keep=Snapshots(root, 3, fmt, resume=True))
        assert resumed.resumed_from == stop
        assert labels_of(resumed) == union_find(edges)
    again = run_stars(frame, f"{root}/c", keep=Snapshots(root, 3, fmt, resume=True))
    assert again.resumed_from == resumed.rounds and labels_of(again) == union_find(edges)
    other = spark.createDataFrame([(50, 51)], "page_a bigint, page_b bigint")
    fresh = run_stars(other, f"{root}/d", keep=Snapshots(root, 3, fmt, resume=True))
    assert fresh.resumed_from is None
    assert labels_of(fresh) == {50: 50, 51: 50}
