"""Link, pair and component queries over dump tables stored under a root.

Each function takes a session and the root holding the dump tables and
returns a DataFrame.  Queries that run the component loop write their edge
list, round labels and snapshots to a fresh folder under the session's
checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkgraph.operators import components as cc
from linkgraph.operators import links, pairs, reports
from linkgraph.operators.stars import Snapshots, run_stars, star_components
from linkgraph.plans import pipeline
from linkgraph.plans.context import dump_tables, run_folder, table
from linkgraph.sources.io import Workspace

# --- links -------------------------------------------------------------------------


def main_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages of the main namespace, all columns."""
    return links.main_pages(table(spark, root, "page"))


def main_redirects(spark: SparkSession, root: str) -> DataFrame:
    """Redirects into the main namespace, all columns, repeats kept."""
    return links.main_redirects(table(spark, root, "redirect"))


def redirect_titles(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (redirecting page, destination title) pairs."""
    return links.redirect_titles(table(spark, root, "redirect"))


def resolve_link_targets(spark: SparkSession, root: str) -> DataFrame:
    """Link targets resolved to main-namespace pages by exact title."""
    t = dump_tables(spark, root)
    return links.resolve_link_targets(t.linktarget, t.page)


def link_edges(spark: SparkSession, root: str) -> DataFrame:
    """Directed page edges through resolved link targets, repeats kept."""
    t = dump_tables(spark, root)
    return links.link_edges(t.pagelinks, links.resolve_link_targets(t.linktarget, t.page))


def link_edges_by_target_id(spark: SparkSession, root: str) -> DataFrame:
    """Links whose target names a page in any namespace, keyed by link-target ID."""
    t = dump_tables(spark, root)
    return links.link_edges_by_target_id(t.pagelinks, t.linktarget, t.page)


def redirect_map(spark: SparkSession, root: str) -> DataFrame:
    """One-hop redirect map into the main namespace."""
    t = dump_tables(spark, root)
    return links.redirect_map(t.redirect, t.page)


def _link_edges(t: pipeline.DumpTables) -> DataFrame:
    return links.link_edges(t.pagelinks, links.resolve_link_targets(t.linktarget, t.page))


def apply_redirects(spark: SparkSession, root: str) -> DataFrame:
    """Link edges with both ends rewritten through the one-hop redirect map."""
    t = dump_tables(spark, root)
    return links.apply_redirects(_link_edges(t), links.redirect_map(t.redirect, t.page))


def redirect_chains(spark: SparkSession, root: str) -> DataFrame:
    """Redirect chains followed to their end, at most eight hops."""
    t = dump_tables(spark, root)
    return links.redirect_chains(links.redirect_map(t.redirect, t.page), max_hops=8)


# --- pairs -------------------------------------------------------------------------


def mutual_links(spark: SparkSession, root: str) -> DataFrame:
    """Main-namespace pages that link to each other after one-hop redirects."""
    return pipeline.mutual_links(dump_tables(spark, root))


def mutual_links_with_chains(spark: SparkSession, root: str) -> DataFrame:
    """Mutual links with redirect chains followed to their end."""
    return pipeline.mutual_links(dump_tables(spark, root), chains=True, max_hops=8)


def mutual_links_symmetric(spark: SparkSession, root: str) -> DataFrame:
    """Mutual links across all namespaces, both orientations and self-pairs."""
    return pipeline.mutual_links_symmetric(dump_tables(spark, root))


def reciprocal_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Reciprocal pairs of the link edges without redirect rewriting."""
    edges = _link_edges(dump_tables(spark, root))
    return pairs.reciprocal_pairs(edges, "source_id", "target_id")


def reciprocal_pairs_symmetric(spark: SparkSession, root: str) -> DataFrame:
    """Reciprocal pairs in both orientations over the rewritten main-namespace edges."""
    return pairs.reciprocal_pairs_symmetric(pipeline.graph_edges(dump_tables(spark, root)))


def canonical_pairs(spark: SparkSession, root: str) -> DataFrame:
    """One orientation of each symmetric reciprocal pair, self-pairs dropped."""
    return pairs.canonical_pairs(reciprocal_pairs_symmetric(spark, root))


def non_null_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Link edges with both ends known."""
    return pairs.non_null_pairs(link_edges(spark, root), "source_id", "target_id")


def distinct_edges(spark: SparkSession, root: str) -> DataFrame:
    """Distinct redirect-rewritten edges."""
    return pairs.distinct_edges(apply_redirects(spark, root))


def vertices(spark: SparkSession, root: str) -> DataFrame:
    """Vertices of the mutual-pair graph."""
    return pairs.vertices(mutual_links(spark, root))


def undirected_edges(spark: SparkSession, root: str) -> DataFrame:
    """Both directions of every mutual pair."""
    return pairs.undirected_edges(mutual_links(spark, root))


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of each stage of the mutual-link computation."""
    t = dump_tables(spark, root)
    targets = links.resolve_link_targets(t.linktarget, t.page)
    edges = links.link_edges(t.pagelinks, targets)
    rmap = links.redirect_map(t.redirect, t.page)
    rewritten = links.apply_redirects(edges, rmap)
    return reports.stage_counts(
        {
            "resolved_targets": targets,
            "link_edges": edges,
            "redirect_map": rmap,
            "rewritten_edges": rewritten,
            "mutual_pairs": pairs.reciprocal_pairs(rewritten),
        }
    )


# --- propagation steps -----------------------------------------------------------------


def initial_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every vertex of the mutual-pair graph labelled with its own ID."""
    return cc.initial_labels(vertices(spark, root))


def neighbor_labels(spark: SparkSession, root: str) -> DataFrame:
    """Initial labels sent along every directed edge of the pair graph."""
    pair_df = mutual_links(spark, root)
    return cc.neighbor_labels(pairs.undirected_edges(pair_df), cc.initial_labels(pairs.vertices(pair_df)))


def candidate_labels(spark: SparkSession, root: str) -> DataFrame:
    """Neighbours' labels plus each vertex's own."""
    pair_df = mutual_links(spark, root)
    labels = cc.initial_labels(pairs.vertices(pair_df))
    return cc.candidate_labels(cc.neighbor_labels(pairs.undirected_edges(pair_df), labels), labels)


def min_label(spark: SparkSession, root: str) -> DataFrame:
    """Smallest candidate label per vertex after the first exchange."""
    return cc.min_label(candidate_labels(spark, root))


def propagate_once(spark: SparkSession, root: str, rounds: int = 1) -> DataFrame:
    """Labels after ``rounds`` synchronous propagation rounds (default one)."""
    pair_df = mutual_links(spark, root)
    labels = cc.initial_labels(pairs.vertices(pair_df))
    return cc.propagate(pairs.undirected_edges(pair_df), labels, rounds)


def label_changes(spark: SparkSession, root: str) -> DataFrame:
    """Vertices whose label changes in the first round."""
    pair_df = mutual_links(spark, root)
    labels = cc.initial_labels(pairs.vertices(pair_df))
    after = cc.propagate(pairs.undirected_edges(pair_df), labels, 1)
    return cc.label_changes(labels, after)


# --- components --------------------------------------------------------------------------


def connected_components(spark: SparkSession, root: str) -> DataFrame:
    """Smallest page ID of its component for every vertex of the pair graph."""
    return _star_labels(mutual_links(spark, root), run_folder(spark, "components"))


def _star_labels(pair_df: DataFrame, work: str) -> DataFrame:
    labels, _ = star_components(pair_df, work)
    return labels.withColumnRenamed("vertex", "pageid")


def components_checkpointed(spark: SparkSession, root: str, checkpoint_interval: int = 3) -> DataFrame:
    """Components with labels stored every ``checkpoint_interval`` rounds and at convergence."""
    work = run_folder(spark, "checkpointed")
    run = run_stars(mutual_links(spark, root), work, keep=Snapshots(f"{work}/snapshots", checkpoint_interval))
    return run.labels.withColumnRenamed("vertex", "pageid")


def propagation(spark: SparkSession, root: str, max_iterations: int | None = None) -> cc.PropagationRun:
    """Label propagation to its end on the mutual pairs of the tables under ``root``."""
    return cc.propagate_to_end(mutual_links(spark, root), run_folder(spark, "propagation"), max_iterations)


def components_bounded_rounds(spark: SparkSession, root: str, max_iterations: int = 50) -> DataFrame:
    """Components, failing rather than returning partial labels past ``max_iterations`` rounds."""
    return propagation(spark, root, max_iterations).labels.select("pageid", "component_id")


def convergence_trace(spark: SparkSession, root: str) -> DataFrame:
    """Labels changed per propagation round, up to the first round that changes none."""
    return spark.createDataFrame(propagation(spark, root).trace, "iteration int, changes bigint")


def label_settle_round(spark: SparkSession, root: str) -> DataFrame:
    """Per vertex, the round its label becomes final: hops to the component's smallest page."""
    return propagation(spark, root).labels.withColumnRenamed("settle_round", "hops")


def component_sizes(spark: SparkSession, root: str) -> DataFrame:
    return reports.component_sizes(connected_components(spark, root))


def largest_components(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return reports.largest_components(component_sizes(spark, root), k)


def component_members(spark: SparkSession, root: str) -> DataFrame:
    return reports.component_members(connected_components(spark, root))


def component_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.component_size_histogram(component_sizes(spark, root))


def component_summary(spark: SparkSession, root: str) -> DataFrame:
    work = run_folder(spark, "summary")
    pair_df = Workspace(spark, work).materialize(mutual_links(spark, root), "pairs")
    return reports.component_summary(_star_labels(pair_df, work), pair_df)


def largest_component_pages(spark: SparkSession, root: str) -> DataFrame:
    return reports.largest_component_pages(connected_components(spark, root), table(spark, root, "page"))


def mutual_degree(spark: SparkSession, root: str) -> DataFrame:
    return reports.mutual_degree(mutual_links(spark, root))


def top_mutual_hubs(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return reports.top_mutual_hubs(mutual_degree(spark, root), table(spark, root, "page"), k)


def isolated_main_pages(spark: SparkSession, root: str) -> DataFrame:
    return reports.isolated_main_pages(table(spark, root, "page"), mutual_links(spark, root))


def pair_titles(spark: SparkSession, root: str) -> DataFrame:
    return reports.pair_titles(mutual_links(spark, root), table(spark, root, "page"))
