"""Link statistics, redirect and link checks, and input quality, over tables under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkgraph.operators import approx, distances, links, quality, reports
from linkgraph.plans import pipeline
from linkgraph.plans.context import dump_tables, run_folder, table
from linkgraph.schemas import GRAPH_INPUTS
from linkgraph.sources.io import Workspace

# --- link counts -------------------------------------------------------------------------


def _edges(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.graph_edges(dump_tables(spark, root))


def in_link_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct linking pages per page after targets and redirects are resolved."""
    return reports.in_link_counts(_edges(spark, root))


def out_link_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct main-namespace pages each page links to after redirects."""
    return reports.out_link_counts(_edges(spark, root))


def top_linked_pages(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most-linked pages with titles."""
    return reports.top_linked_pages(in_link_counts(spark, root), table(spark, root, "page"), k)


def reciprocity_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of distinct page links whose reverse link exists."""
    return reports.reciprocity_rate(_edges(spark, root))


def namespace_reciprocity(spark: SparkSession, root: str) -> DataFrame:
    """Reciprocity of links in all namespaces, by the namespace of the linking page."""
    t = dump_tables(spark, root)
    return reports.namespace_reciprocity(pipeline.graph_edges(t, namespaces=None), t.page)


def namespace_link_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Links by stored source namespace and target namespace, with names."""
    return reports.namespace_link_matrix(
        table(spark, root, "pagelinks"), table(spark, root, "linktarget"), table(spark, root, "ns_names")
    )


def redirect_usage(spark: SparkSession, root: str) -> DataFrame:
    """Links reaching each working redirect."""
    t = dump_tables(spark, root)
    edges = links.link_edges(t.pagelinks, links.resolve_link_targets(t.linktarget, t.page))
    return reports.redirect_usage(links.redirect_map(t.redirect, t.page), edges)


def page_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Working one-hop redirects of each destination page."""
    t = dump_tables(spark, root)
    return reports.page_aliases(links.redirect_map(t.redirect, t.page))


# --- approximate statistics ----------------------------------------------------------------


def approx_in_link_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimates of distinct linking pages per page."""
    return approx.approx_in_link_counts(_edges(spark, root))


def approx_top_linked(spark: SparkSession, root: str) -> DataFrame:
    """Pages drawing at least about a thousandth of all in-links."""
    return approx.approx_top_linked(_edges(spark, root))


def approx_in_degree_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of the in-link count distribution."""
    return approx.approx_in_degree_quantiles(in_link_counts(spark, root))


def approx_reciprocity_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of page links whose reverse exists, estimated from sketches of all links."""
    return approx.approx_reciprocity_rate(_edges(spark, root))


def click_distances(spark: SparkSession, root: str, start: int = 1) -> DataFrame:
    """Fewest clicks from page ``start`` to every page that can be reached from it."""
    return distances.click_distances(reports.proper_edges(_edges(spark, root)), start, run_folder(spark, "clicks"))


# --- redirect checks ---------------------------------------------------------------------------


def broken_redirects(spark: SparkSession, root: str) -> DataFrame:
    return quality.broken_redirects(table(spark, root, "redirect"), table(spark, root, "page"))


def double_redirects(spark: SparkSession, root: str) -> DataFrame:
    return quality.double_redirects(table(spark, root, "redirect"), table(spark, root, "page"))


def redirect_cycles(spark: SparkSession, root: str) -> DataFrame:
    t = dump_tables(spark, root)
    return quality.redirect_cycles(links.redirect_map(t.redirect, t.page), run_folder(spark, "cycles"))


def redirect_chain_lengths(spark: SparkSession, root: str, max_hops: int = 8) -> DataFrame:
    """Where each working main-namespace redirect's chain leads, and in how many hops."""
    t = dump_tables(spark, root)
    return links.redirect_chain_walk(links.redirect_map(t.redirect, t.page), max_hops)


def redirect_flag_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return quality.redirect_flag_mismatch(table(spark, root, "page"), table(spark, root, "redirect"))


# --- link checks ----------------------------------------------------------------------------------


def wanted_pages(spark: SparkSession, root: str) -> DataFrame:
    t = dump_tables(spark, root)
    return quality.wanted_pages(t.linktarget, t.pagelinks, t.page)


def orphan_pages(spark: SparkSession, root: str) -> DataFrame:
    t = dump_tables(spark, root)
    return quality.orphan_pages(t.page, t.redirect, pipeline.graph_edges(t))


def dead_end_pages(spark: SparkSession, root: str) -> DataFrame:
    t = dump_tables(spark, root)
    return quality.dead_end_pages(t.page, t.redirect, t.pagelinks)


def duplicate_links(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_links(table(spark, root, "pagelinks"))


def near_miss_targets(spark: SparkSession, root: str) -> DataFrame:
    return quality.near_miss_targets(table(spark, root, "linktarget"), table(spark, root, "page"))


def namespace_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return quality.namespace_mismatch(table(spark, root, "pagelinks"), table(spark, root, "page"))


def unresolved_links(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined link rows with their reason, written as a table and read back."""
    t = dump_tables(spark, root)
    rows = quality.unresolved_links(t.pagelinks, t.linktarget, t.page)
    return Workspace(spark, run_folder(spark, "quarantine")).materialize(rows, "unresolved_links")


# --- input reports ---------------------------------------------------------------------------------


def input_check(spark: SparkSession, root: str) -> DataFrame:
    """Which of the four input tables are empty."""
    t = dump_tables(spark, root)
    return reports.input_check({name: getattr(t, name) for name in GRAPH_INPUTS})


def input_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rule violations per input table, with the offending rows quarantined."""
    t = dump_tables(spark, root)
    tables = {name: getattr(t, name) for name in GRAPH_INPUTS}
    return quality.input_quality_report(tables, run_folder(spark, "input-quality"))
