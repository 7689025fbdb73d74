"""From dump tables to page-to-page edges.

A link points at a link target, not a page; the target reaches a page only
through an exact (namespace, title) match.  Redirect pages are resolved through
a one-hop map from redirecting page to destination page.  All functions are
lazy DataFrame transformations: joins are plain equi-joins that Catalyst can
push filters through, and whose strategy (broadcast or sort-merge, skew splits)
adaptive execution picks from runtime sizes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.sources.io import Workspace

MAIN = (0,)


def _namespace_list(namespaces: Iterable[int] | None) -> list[int] | None:
    """``None`` or an empty collection means every namespace."""
    if namespaces is None:
        return None
    values = [int(n) for n in namespaces]
    return values or None


def filter_namespaces(
    df: DataFrame, namespaces: Iterable[int] | None = MAIN, column: str = "page_namespace"
) -> DataFrame:
    """Keep rows whose ``column`` is one of ``namespaces`` (all rows for ``None``/empty)."""
    values = _namespace_list(namespaces)
    if values is None:
        return df
    return df.where(F.col(column).isin(values))


def main_pages(page: DataFrame, namespaces: Iterable[int] | None = MAIN) -> DataFrame:
    """Pages of the chosen namespaces, all columns; redirect pages are kept."""
    return filter_namespaces(page, namespaces, "page_namespace")


def main_redirects(redirect: DataFrame, namespaces: Iterable[int] | None = MAIN) -> DataFrame:
    """Redirect rows whose destination lies in the chosen namespaces."""
    return filter_namespaces(redirect, namespaces, "rd_namespace")


def redirect_titles(redirect: DataFrame) -> DataFrame:
    """Distinct (redirecting page, destination title) pairs, all namespaces.

    The title column keeps the historical name ``target_id``.
    """
    return redirect.select(
        F.col("rd_from").alias("redirect_id"), F.col("rd_title").alias("target_id")
    ).distinct()


def resolve_link_targets(
    linktarget: DataFrame, page: DataFrame, namespaces: Iterable[int] | None = MAIN
) -> DataFrame:
    """Link targets that name a page: ``(lt_id, page_id)``.

    Titles compare exactly (case, spaces, Unicode form).  A target matched by
    two pages gives two rows.
    """
    pages = filter_namespaces(page, namespaces, "page_namespace").select(
        "page_id", "page_title", "page_namespace"
    )
    targets = filter_namespaces(linktarget, namespaces, "lt_namespace").select(
        "lt_id", "lt_title", "lt_namespace"
    )
    joined = targets.join(
        pages,
        (targets.lt_title == pages.page_title) & (targets.lt_namespace == pages.page_namespace),
        "inner",
    )
    return joined.select("lt_id", "page_id")


def link_edges(pagelinks: DataFrame, targets: DataFrame) -> DataFrame:
    """Directed edges ``(source_id, target_id)`` through resolved targets.

    ``targets`` is the output of :func:`resolve_link_targets`.  Repeated link
    rows stay repeated; the source is not checked against ``page`` and may be
    NULL.
    """
    links = pagelinks.select("pl_from", "pl_target_id")
    joined = links.join(targets, links.pl_target_id == targets.lt_id, "inner")
    return joined.select(F.col("pl_from").alias("source_id"), F.col("page_id").alias("target_id"))


def link_edges_by_target_id(pagelinks: DataFrame, linktarget: DataFrame, page: DataFrame) -> DataFrame:
    """Edges whose target names a page in any namespace, keyed by ``lt_id``.

    One row per (link row, target, matching page); ``target_id`` is the link
    target's own ID, not a page ID.
    """
    existing = resolve_link_targets(linktarget, page, None).select("lt_id")
    links = pagelinks.select("pl_from", "pl_target_id")
    joined = links.join(existing, links.pl_target_id == existing.lt_id, "inner")
    return joined.select(F.col("pl_from").alias("source_id"), F.col("lt_id").alias("target_id"))


def redirect_map(
    redirect: DataFrame, page: DataFrame, namespaces: Iterable[int] | None = MAIN
) -> DataFrame:
    """One-hop redirect map ``(rd_source, rd_target)``.

    Redirects whose destination is in ``namespaces`` and names an existing page
    there; broken redirects drop out, repeated redirect rows stay repeated, and
    a destination that itself redirects is still the target.
    """
    rd = main_redirects(redirect, namespaces).select("rd_from", "rd_namespace", "rd_title")
    pages = filter_namespaces(page, namespaces, "page_namespace").select(
        "page_id", "page_title", "page_namespace"
    )
    joined = rd.join(
        pages,
        (rd.rd_title == pages.page_title) & (rd.rd_namespace == pages.page_namespace),
        "inner",
    )
    return joined.select(F.col("rd_from").alias("rd_source"), F.col("page_id").alias("rd_target"))


def apply_redirects(
    edges: DataFrame,
    rmap: DataFrame,
    source: str = "source_id",
    target: str = "target_id",
) -> DataFrame:
    """Rewrite both ends of every edge through ``rmap``, once.

    Output ``(source_final, target_final)``: one row per (edge, matching map row
    for the source or none, matching map row for the target or none).  Ends
    without a mapping stay as they are; a NULL source stays NULL.
    """
    src_map = rmap.select(F.col("rd_source").alias("_src_key"), F.col("rd_target").alias("_src_to"))
    dst_map = rmap.select(F.col("rd_source").alias("_dst_key"), F.col("rd_target").alias("_dst_to"))
    e = edges.select(F.col(source).alias("_src"), F.col(target).alias("_dst"))
    out = e.join(src_map, e._src == src_map._src_key, "left").join(
        dst_map, F.col("_dst") == dst_map._dst_key, "left"
    )
    return out.select(
        F.coalesce("_src_to", "_src").alias("source_final"),
        F.coalesce("_dst_to", "_dst").alias("target_final"),
    )


def rewritten_edges(
    pagelinks: DataFrame,
    targets: DataFrame,
    rmap: DataFrame,
    target_column: str = "page_id",
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """``apply_redirects(link_edges(pagelinks, targets), rmap)`` with one fewer big shuffle.

    The target side is rewritten on the small dimension tables first (targets
    joined with the map), so the link table is joined twice rather than three
    times.  The result is the same multiset of ``(source_final, target_final)``.
    ``target_column`` names the ``targets`` column used as the edge target;
    ``carry`` names link-table columns to keep on every edge.
    """
    dst_map = rmap.select(F.col("rd_source").alias("_dst_key"), F.col("rd_target").alias("_dst_to"))
    t = targets.select("lt_id", F.col(target_column).alias("_target"))
    final_targets = t.join(dst_map, t._target == dst_map._dst_key, "left").select(
        "lt_id", F.coalesce("_dst_to", "_target").alias("target_final")
    )
    links = pagelinks.select("pl_from", "pl_target_id", *carry)
    edges = links.join(final_targets, links.pl_target_id == final_targets.lt_id, "inner")
    src_map = rmap.select(F.col("rd_source").alias("_src_key"), F.col("rd_target").alias("_src_to"))
    out = edges.join(src_map, edges.pl_from == src_map._src_key, "left")
    return out.select(
        F.coalesce("_src_to", "pl_from").alias("source_final"), F.col("target_final"), *carry
    )


def redirect_chain_walk(rmap: DataFrame, max_hops: int = 8) -> DataFrame:
    """Where each redirect's chain of steps leads: ``(rd_source, outcome, hops, end_page)``.

    Steps are the distinct rows of ``rmap``.  From each source, steps are
    followed while the current page is itself a source.  ``outcome`` is
    ``page`` when a page that is no source is reached (``end_page``, after
    ``hops`` steps, at most ``max_hops``), ``cycle`` when a step returns to a
    page already on the chain (``hops`` counts that step), and ``too_long``
    when ``max_hops`` steps end on another source.  A source with two
    destinations branches; each branch gives its own row.

    Each step is one join of the open chain ends with the map; the chain
    carries its visited pages (at most ``max_hops + 1``), so the plan is a
    linear sequence of ``max_hops`` joins.
    """
    if max_hops < 1:
        raise ValueError("max_hops must be at least 1")
    steps = rmap.select(F.col("rd_source").alias("_from"), F.col("rd_target").alias("_to")).distinct()
    state = steps.select(
        F.col("_from").alias("origin"),
        F.col("_to").alias("current"),
        F.array("_from", "_to").alias("visited"),
        F.lit(1).alias("hops"),
        F.when(F.col("_from") == F.col("_to"), F.lit("cycle")).alias("outcome"),
    )
    for _ in range(max_hops - 1):
        joined = state.join(steps, (state.current == steps._from) & state.outcome.isNull(), "left")
        extended = F.col("_to").isNotNull()
        revisit = extended & F.array_contains("visited", F.col("_to"))
        state = joined.select(
            "origin",
            F.when(extended, F.col("_to")).otherwise(F.col("current")).alias("current"),
            F.when(extended & ~revisit, F.concat("visited", F.array("_to")))
            .otherwise(F.col("visited"))
            .alias("visited"),
            F.when(extended, F.col("hops") + 1).otherwise(F.col("hops")).alias("hops"),
            F.when(F.col("outcome").isNotNull(), F.col("outcome"))
            .when(revisit, F.lit("cycle"))
            .when(~extended, F.lit("page"))
            .alias("outcome"),
        )
    # Chains still open after the last step end on a page or on another source.
    sources = steps.select(F.col("_from").alias("_src")).distinct()
    final = state.join(sources, (state.current == sources._src) & state.outcome.isNull(), "left")
    outcome = (
        F.when(F.col("outcome").isNotNull(), F.col("outcome"))
        .when(F.col("_src").isNull(), F.lit("page"))
        .otherwise(F.lit("too_long"))
    )
    return final.select(
        F.col("origin").alias("rd_source"),
        outcome.alias("outcome"),
        F.col("hops").cast("int").alias("hops"),
        F.when(outcome == "page", F.col("current")).alias("end_page"),
    ).distinct()


def redirect_chains(rmap: DataFrame, max_hops: int = 8) -> DataFrame:
    """Follow redirect chains to their end: ``(rd_source, rd_target)``.

    From each source, steps of the map are followed while the current page is
    itself a source.  ``rd_target`` is the first page on the chain that is not
    a source, reached in at most ``max_hops`` steps.  Chains that revisit a page
    (cycles) or are unfinished after ``max_hops`` steps give no row.  A source
    with two destinations branches, and each finished branch gives a row.
    """
    ended = redirect_chain_walk(rmap, max_hops).where("outcome = 'page'")
    return ended.select("rd_source", F.col("end_page").alias("rd_target")).distinct()


def number_in_order(rows: DataFrame, column: str, number: str, work_dir: str) -> DataFrame:
    """``(column, number)``: distinct values of ``column`` numbered from 0 without gaps, in ascending order.

    Values are sorted in ranges, one for each shuffle partition.  A value's number is its place in
    its range, plus the sizes of the ranges before, so no task sees them all.
    """
    spark = rows.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)  # the rest of that ID is the partition's number
    sorted_rows = rows.select(column).repartitionByRange(ranges, column).sortWithinPartitions(column)
    placed = Workspace(spark, work_dir).materialize(
        sorted_rows.select(column, F.spark_partition_id().alias("_range"), place.alias("_place")), "in_order"
    )
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    return placed.join(starts, "_range").select(column, (F.col("_before") + F.col("_place")).alias(number))
