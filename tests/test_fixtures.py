"""Exact results on small hand-built wikis (all titles and IDs made up for the tests)."""

import pytest

from linkgraph.operators import components as cc
from linkgraph.operators import links, pairs
from linkgraph.operators.stars import Snapshots
from linkgraph.plans import pipeline
from linkgraph.schemas import LINKTARGET, PAGE, PAGELINKS, REDIRECT


def edge_case_wiki(spark):
    """Redirect chains, cycles, broken and cross-namespace redirects, one title in two namespaces."""
    pages = [
        (1, "Alder", 0), (2, "Birch", 0), (3, "Cedar", 0), (4, "Damson", 0), (5, "Elm", 0),
        (6, "Fir", 0), (7, "Betula", 0), (8, "Silver_birch", 0), (9, "Alder", 1), (10, "Gum", 0),
        (11, "Shortcut", 4), (12, "Hazel", 0), (13, "Loop_x", 0), (14, "Loop_y", 0),
    ]
    redirects = {7: "Birch", 8: "Betula", 10: "Missing", 11: "Cedar", 13: "Loop_y", 14: "Loop_x"}
    page = spark.createDataFrame(
        [(pid, t, ns, "wikitext", "true" if pid in redirects else "false") for pid, t, ns in pages], PAGE
    )
    linktarget = spark.createDataFrame(
        [(pid + 100, t, ns) for pid, t, ns in pages] + [(199, "Missing", 0)], LINKTARGET
    )
    redirect = spark.createDataFrame([(pid, 0, t, None) for pid, t in redirects.items()], REDIRECT)
    link_rows = [
        (1, 107), (2, 101), (2, 103), (2, 103), (11, 102), (4, 108), (8, 104), (5, 110),
        (10, 105), (6, 106), (7, 102), (6, 109), (9, 106), (12, 199), (12, 101), (None, 101),
        (13, 114),
    ]
    ns_of = {pid: ns for pid, _, ns in pages}
    pagelinks = spark.createDataFrame([(f, ns_of.get(f, 0), t) for f, t in link_rows], PAGELINKS)
    return pipeline.DumpTables(page, pagelinks, redirect, linktarget)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect()) if cols else sorted(tuple(r) for r in df.collect())


def test_redirect_map_one_hop(spark):
    t = edge_case_wiki(spark)
    assert rows(links.redirect_map(t.redirect, t.page)) == [(7, 2), (8, 7), (11, 3), (13, 14), (14, 13)]


def test_mutual_links(spark):
    t = edge_case_wiki(spark)
    assert rows(pipeline.mutual_links(t)) == [(1, 2), (2, 3), (4, 7), (5, 10)]


def test_rewritten_edges_equal_applying_redirects_to_link_edges(spark):
    t = edge_case_wiki(spark)
    targets = links.resolve_link_targets(t.linktarget, t.page)
    rmap = links.redirect_map(t.redirect, t.page)
    composed = links.apply_redirects(links.link_edges(t.pagelinks, targets), rmap)
    fused = links.rewritten_edges(t.pagelinks, targets, rmap)
    assert sorted(map(tuple, composed.collect()), key=str) == sorted(map(tuple, fused.collect()), key=str)


def test_symmetric_form_across_namespaces(spark):
    t = edge_case_wiki(spark)
    expected = sorted(
        [(1, 2), (2, 1), (2, 3), (3, 2), (4, 7), (7, 4), (5, 10), (10, 5), (6, 9), (9, 6), (2, 2), (6, 6)]
    )
    assert rows(pipeline.mutual_links_symmetric(t)) == expected


def test_symmetric_form_keyed_by_link_target_is_empty(spark):
    t = edge_case_wiki(spark)
    assert rows(pipeline.mutual_links_symmetric(t, target_key="lt_id")) == []


def test_redirect_chains(spark):
    t = edge_case_wiki(spark)
    chains = links.redirect_chains(links.redirect_map(t.redirect, t.page))
    assert rows(chains) == [(7, 2), (8, 2), (11, 3)]


def test_mutual_links_with_chains(spark):
    t = edge_case_wiki(spark)
    assert rows(pipeline.mutual_links(t, chains=True)) == [(1, 2), (2, 3), (2, 4), (5, 10)]


def test_components_and_trace(spark, scratch):
    run = cc.propagate_to_end(pipeline.mutual_links(edge_case_wiki(spark)), scratch)
    assert rows(run.labels, "pageid", "component_id") == [
        (1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (7, 4), (10, 5)
    ]
    assert run.trace == [(1, 4), (2, 1), (3, 0)]


def test_only_links_both_ways_make_a_pair(spark, scratch):
    """A ring of four, a chain that leaves it and returns by a redirect, and one page linked with three."""
    titles = {21: "Moss", 22: "Fern", 23: "Reed", 24: "Sedge", 31: "Ash", 32: "Oak", 33: "Yew", 34: "Larch", 40: "Taxus"}
    page = spark.createDataFrame([(i, t, 0, "wikitext", "false") for i, t in titles.items()], PAGE)
    linktarget = spark.createDataFrame([(i * 10, t, 0) for i, t in titles.items()], LINKTARGET)
    ring = [(21, 22), (22, 23), (23, 24), (24, 21)]
    hub = [(31, 32), (32, 31), (31, 40), (33, 31), (34, 31), (31, 34), (24, 31)]
    pagelinks = spark.createDataFrame([(f, 0, t * 10) for f, t in ring + hub], PAGELINKS)
    redirect = spark.createDataFrame([(40, 0, "Yew", None)], REDIRECT)
    mutual = pipeline.mutual_links(pipeline.DumpTables(page, pagelinks, redirect, linktarget))
    assert rows(mutual) == [(31, 32), (31, 33), (31, 34)]
    run = cc.propagate_to_end(mutual, scratch)
    assert rows(run.labels, "pageid", "component_id") == [(31, 31), (32, 31), (33, 31), (34, 31)]


def pair_frame(spark, edges):
    return spark.createDataFrame(edges, "page_a bigint, page_b bigint")


def test_path_trace(spark, scratch):
    run = cc.propagate_to_end(pair_frame(spark, [(i, i + 1) for i in range(1, 8)]), scratch)
    assert [c for _, c in run.trace] == [7, 6, 5, 4, 3, 2, 1, 0]
    assert rows(run.labels, "pageid", "settle_round") == [(i, i - 1) for i in range(1, 9)]


def test_star_trace(spark, scratch):
    run = cc.propagate_to_end(pair_frame(spark, [(100, i) for i in range(1, 6)]), scratch)
    assert [c for _, c in run.trace] == [1, 4, 0]


def test_empty_pairs(spark, scratch):
    run = cc.propagate_to_end(pair_frame(spark, []), scratch)
    assert run.labels.count() == 0
    assert run.trace == [(1, 0)]


def test_ids_above_two_to_the_31(spark, scratch):
    big = 2**31
    p = pair_frame(spark, [(big + 5, big + 9), (big + 9, big + 1), (None, big + 2)])
    run = cc.propagate_to_end(p, scratch)
    assert rows(run.labels, "pageid", "component_id") == [(big + 1, big + 1), (big + 5, big + 1), (big + 9, big + 1)]


def test_null_ends_repeats_and_orientation(spark):
    p = pair_frame(spark, [(1, 2), (2, 1), (1, 2), (None, 3), (4, None), (5, 5)])
    assert rows(pairs.undirected_edges(p)) == [(1, 2), (2, 1)]
    assert rows(pairs.vertices(p)) == [(1,), (2,), (3,), (4,), (5,)]


def test_bounded_rounds_fails_rather_than_returning_partial_labels(spark, scratch):
    with pytest.raises(cc.ComponentsDidNotConverge):
        cc.propagate_to_end(pair_frame(spark, [(i, i + 1) for i in range(1, 8)]), scratch, max_iterations=5)


def test_interval_below_one_is_rejected(scratch):
    with pytest.raises(ValueError):
        Snapshots(scratch, interval=0)
