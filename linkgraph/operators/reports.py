"""Reports over links, pairs and components.

Top-k reports sort with ``orderBy(...).limit(k)``, which Spark runs as a
per-partition top-k followed by a merge of at most k rows per partition; the
rank is numbered on those k rows only.  Counts over the skewed link table are
pre-aggregated on their grouping key before any join, so a hub target becomes
one row per map task before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.operators.links import MAIN, filter_namespaces


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    if k < 0:
        raise ValueError("k must be non-negative")
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _titles(page: DataFrame, namespaces=MAIN) -> DataFrame:
    return filter_namespaces(page, namespaces).select(
        F.col("page_id").alias("_tid"), F.col("page_title").alias("_title")
    )


def _with_title(df: DataFrame, page: DataFrame, key: str, name: str = "page_title") -> DataFrame:
    """Left-join the main-namespace title of page ``key`` (NULL when absent)."""
    titles = _titles(page)
    out = df.join(titles, df[key] == titles._tid, "left").drop("_tid")
    return out.withColumnRenamed("_title", name)


# --- link counts ----------------------------------------------------------------


def proper_edges(edges: DataFrame, src: str = "source_final", dst: str = "target_final", dealt_by: str | None = None) -> DataFrame:
    """Distinct edges with both ends non-NULL and different: ``(src, dst)``.

    With ``dealt_by``, one of these two, they come in partitions by it, so that storing them in buckets needs no shuffle of its own.
    """
    proper = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
    proper = proper.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    return (proper.repartition(dealt_by) if dealt_by else proper).distinct()


def in_link_counts(edges: DataFrame) -> DataFrame:
    """Distinct linking pages per page: ``(page_id, n_sources)``."""
    return proper_edges(edges).groupBy(F.col("dst").alias("page_id")).agg(
        F.count(F.lit(1)).alias("n_sources")
    )


def out_link_counts(edges: DataFrame) -> DataFrame:
    """Distinct linked pages per source: ``(page_id, n_targets)``."""
    return proper_edges(edges).groupBy(F.col("src").alias("page_id")).agg(
        F.count(F.lit(1)).alias("n_targets")
    )


def top_linked_pages(in_counts: DataFrame, page: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` pages with most linking pages, ties by smaller ID, with titles."""
    top = _ranked(in_counts, [F.desc("n_sources"), F.asc("page_id")], k)
    return _with_title(top, page, "page_id").select("rank", "page_id", "n_sources", "page_title")


def reciprocity_rate(edges: DataFrame) -> DataFrame:
    """One row: distinct proper edges, those whose reverse exists, and their ratio."""
    e = proper_edges(edges)
    per_pair = e.groupBy(F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi")).agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = per_pair.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_edges"),
        F.coalesce(F.sum(F.when(F.col("n") == 2, 2)), F.lit(0)).cast("long").alias("n_reciprocated"),
    )
    return totals.select(
        "n_edges",
        "n_reciprocated",
        F.when(F.col("n_edges") > 0, F.col("n_reciprocated") / F.col("n_edges")).alias("rate"),
    )


def namespace_reciprocity(edges: DataFrame, page: DataFrame) -> DataFrame:
    """``(page_namespace, n_edges, n_reciprocated, rate)`` by the namespace of the source page, NULL if it is no page."""
    pair = proper_edges(edges).groupBy(F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi"))
    both = pair.agg(F.collect_set("src").alias("_from"))  # one or two pages
    ends = both.select(F.explode("_from").alias("src"), (F.size("_from") == 2).alias("_mutual"))
    per_page = ends.groupBy("src").agg(F.count(F.lit(1)).alias("_n"), F.count_if("_mutual").alias("_r"))
    named = per_page.join(page.select("page_id", "page_namespace"), per_page.src == page.page_id, "left")
    totals = named.groupBy("page_namespace").agg(F.sum("_n").alias("n_edges"), F.sum("_r").alias("n_reciprocated"))
    return totals.withColumn("rate", F.col("n_reciprocated") / F.col("n_edges"))


def namespace_link_matrix(pagelinks: DataFrame, linktarget: DataFrame, ns_names: DataFrame) -> DataFrame:
    """Links by stored source namespace and target namespace, with namespace names."""
    per_target = pagelinks.groupBy("pl_from_namespace", "pl_target_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    lt = linktarget.select("lt_id", "lt_namespace")
    joined = per_target.join(lt, per_target.pl_target_id == lt.lt_id, "inner")
    counts = joined.groupBy(
        F.col("pl_from_namespace").alias("from_ns"), F.col("lt_namespace").alias("to_ns")
    ).agg(F.sum("_n").cast("long").alias("n_links"))
    src_names = ns_names.select(F.col("ns_id").alias("_fid"), F.col("ns_name").alias("from_name"))
    dst_names = ns_names.select(F.col("ns_id").alias("_tid"), F.col("ns_name").alias("to_name"))
    out = counts.join(src_names, counts.from_ns == src_names._fid, "left").join(
        dst_names, F.col("to_ns") == dst_names._tid, "left"
    )
    return out.select("from_ns", "from_name", "to_ns", "to_name", "n_links")


def redirect_usage(rmap: DataFrame, edges: DataFrame) -> DataFrame:
    """Links that reach each working redirect: ``(rd_source, rd_target, n_links)``.

    ``edges`` are the link edges before rewriting; repeats count.
    """
    per_target = edges.groupBy(F.col("target_id").alias("_t")).agg(F.count(F.lit(1)).alias("_n"))
    m = rmap.select("rd_source", "rd_target").distinct()
    joined = m.join(per_target, m.rd_source == per_target._t, "left")
    return joined.select("rd_source", "rd_target", F.coalesce("_n", F.lit(0)).cast("long").alias("n_links"))


def page_aliases(rmap: DataFrame) -> DataFrame:
    """Working one-hop redirects per destination: ``(page_id, n_aliases, alias_ids)``."""
    per_page = rmap.groupBy(F.col("rd_target").alias("page_id")).agg(
        F.sort_array(F.collect_set("rd_source")).alias("alias_ids")
    )
    return per_page.select("page_id", F.size("alias_ids").cast("long").alias("n_aliases"), "alias_ids")


# --- pairs and components -------------------------------------------------------


def mutual_degree(pairs: DataFrame) -> DataFrame:
    """Mutual-link partners per vertex: ``(pageid, degree)``."""
    ends = pairs.select(F.explode(F.array("page_a", "page_b")).alias("pageid")).where(
        F.col("pageid").isNotNull()
    )
    return ends.groupBy("pageid").agg(F.count(F.lit(1)).alias("degree"))


def top_mutual_hubs(degree: DataFrame, page: DataFrame, k: int = 100) -> DataFrame:
    top = _ranked(degree, [F.desc("degree"), F.asc("pageid")], k)
    return _with_title(top, page, "pageid").select("rank", "pageid", "degree", "page_title")


def pair_titles(pairs: DataFrame, page: DataFrame) -> DataFrame:
    out = _with_title(pairs, page, "page_a", "title_a")
    out = _with_title(out, page, "page_b", "title_b")
    return out.select("page_a", "page_b", "title_a", "title_b")


def isolated_main_pages(page: DataFrame, pairs: DataFrame) -> DataFrame:
    """Main-namespace pages in no pair."""
    ends = pairs.select(F.explode(F.array("page_a", "page_b")).alias("_v")).where(F.col("_v").isNotNull())
    pages = filter_namespaces(page, MAIN).select("page_id", "page_title")
    return pages.join(ends, pages.page_id == ends._v, "left_anti")


def component_sizes(labels: DataFrame) -> DataFrame:
    return labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("count"))


def largest_components(sizes: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest components, ties by smaller ``component_id``: ``(rank, component_id, count)``."""
    top = _ranked(sizes, [F.desc("count"), F.asc("component_id")], k)
    return top.select("rank", "component_id", "count")


def component_members(labels: DataFrame) -> DataFrame:
    """Sorted member list per component: ``(component_id, members)``.

    ``collect_list`` combines partial lists map-side; a component's whole
    member list still ends up in one row, as the output shape requires.
    """
    return labels.groupBy("component_id").agg(F.sort_array(F.collect_list("pageid")).alias("members"))


def component_size_histogram(sizes: DataFrame) -> DataFrame:
    return sizes.groupBy(F.col("count").alias("size")).agg(F.count(F.lit(1)).alias("n_components"))


def component_summary(labels: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per component: pages, pairs inside it and its largest page ID."""
    pages = labels.groupBy("component_id").agg(
        F.count(F.lit(1)).alias("n_pages"), F.max("pageid").alias("max_pageid")
    )
    lab = labels.select(F.col("pageid").alias("_v"), F.col("component_id").alias("_c"))
    pair_comp = pairs.join(lab, pairs.page_a == lab._v, "inner").groupBy(F.col("_c")).agg(
        F.count(F.lit(1)).alias("n_pairs")
    )
    out = pages.join(pair_comp, pages.component_id == pair_comp._c, "left")
    return out.select(
        "component_id", "n_pages", F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"), "max_pageid"
    )


def largest_component_pages(labels: DataFrame, page: DataFrame) -> DataFrame:
    """Members of the largest component (ties by smaller ID), with main-namespace titles."""
    top = largest_components(component_sizes(labels), 1).select(F.col("component_id").alias("_top"))
    members = labels.join(F.broadcast(top), labels.component_id == top._top, "inner").select("pageid")
    return _with_title(members, page, "pageid").select("pageid", "page_title")


# --- stage and input reports ----------------------------------------------------------


def stage_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named stage with its row count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("stage"), "n_rows")
        for name, df in stages.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def input_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``is_empty`` when it has no rows at all.

    Each check reads at most one row per partition.
    """
    parts = [
        df.limit(1)
        .agg((F.count(F.lit(1)) == 0).alias("is_empty"))
        .select(F.lit(name).alias("table_name"), "is_empty")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
