"""Minimum-label propagation over the pair graph, and component labels that follow its changes.

Every vertex starts labelled with its own ID.  One synchronous round replaces
each label by the minimum of its own and its neighbours' labels, so after round
k a label is the smallest ID within k hops, and a final label is the smallest
ID of the component.

The loop in :func:`propagate_to_end` runs one Spark job per round and tells in which
round each label settles.  Where only the labels matter, use
:mod:`linkgraph.operators.stars`, which needs far fewer rounds.

* The edge list is written once, bucketed by source vertex.  The edges of a hub are dealt
  to several parts with buckets of their own, so no task holds all of them; only labels
  that changed in the previous round are sent to the parts.  Labels only decrease, so
  the minimum over changed neighbours gives the same labels as the full round.
* Each round's labels are written bucketed by vertex and read back, which cuts the
  lineage durably: a lost executor recomputes from files, not from round 1.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linkgraph.operators.pairs import non_null_pairs, undirected_edges, vertices
from linkgraph.operators.stars import ComponentsDidNotConverge, star_components
from linkgraph.schemas import PAIRS
from linkgraph.sources.io import BucketedStore, Workspace, read_parquet, remove_own_path, write_table

# --- single steps ------------------------------------------------------------


def initial_labels(vertex_ids: DataFrame, column: str = "pageid") -> DataFrame:
    """Each vertex labelled with its own ID: ``(pageid, component_id)``."""
    return vertex_ids.select(F.col(column).alias("pageid"), F.col(column).alias("component_id"))


def neighbor_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """One candidate per directed edge (u, v): ``(target_vertex = v, component_id = label of u)``."""
    lab = labels.select(F.col("pageid").alias("_u"), F.col("component_id").alias("_c"))
    joined = edges.join(lab, edges.source_vertex == lab._u, "inner")
    return joined.select("target_vertex", F.col("_c").alias("component_id"))


def candidate_labels(neighbors: DataFrame, labels: DataFrame) -> DataFrame:
    """The neighbours' candidates plus each vertex's own label (UNION ALL)."""
    own = labels.select(F.col("pageid").alias("target_vertex"), "component_id")
    return neighbors.select("target_vertex", "component_id").unionByName(own)


def min_label(candidates: DataFrame) -> DataFrame:
    """Smallest candidate per vertex: ``(target_vertex, min_component_id)``."""
    return candidates.groupBy("target_vertex").agg(F.min("component_id").alias("min_component_id"))


def propagate(edges: DataFrame, labels: DataFrame, rounds: int = 1) -> DataFrame:
    """``rounds`` synchronous rounds composed lazily: ``(pageid, component_id)``.

    Each round reads the previous labels twice, so the plan doubles per round;
    use :func:`propagate_to_end` for runs to convergence.
    """
    if rounds < 0:
        raise ValueError("rounds must be non-negative")
    for _ in range(rounds):
        best = min_label(candidate_labels(neighbor_labels(edges, labels), labels))
        labels = best.select(
            F.col("target_vertex").alias("pageid"), F.col("min_component_id").alias("component_id")
        )
    return labels


def label_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row: ``changes`` = vertices in both labellings whose label differs."""
    o = old.select(F.col("pageid").alias("_v"), F.col("component_id").alias("_old"))
    joined = o.join(new, o._v == new.pageid, "inner")
    return joined.agg(F.count_if(F.col("_old") != F.col("component_id")).alias("changes"))


# --- the loop ------------------------------------------------------------------


@dataclass
class PropagationRun:
    """Result of :func:`propagate_to_end`.

    ``labels`` has ``(pageid, component_id, settle_round)``, where ``settle_round`` is the round
    in which the vertex first held its final label: its hop distance to the component's
    smallest vertex.  ``trace`` lists ``(round, changed labels)``; its last round changed none.
    """

    labels: DataFrame
    trace: list[tuple[int, int]]


def split_hubs(edges: DataFrame, hub_edges: int) -> tuple[DataFrame, DataFrame]:
    """``edges`` with a ``part``, and ``(vertex, parts)`` of the vertices whose edges have more than one.

    A part has about ``hub_edges`` edges of a vertex at most.
    """
    degrees = edges.groupBy(F.col("source_vertex").alias("vertex")).agg(F.count(F.lit(1)).alias("n"))
    hubs = degrees.where(F.col("n") > hub_edges).select("vertex", F.ceil(F.col("n") / hub_edges).cast("int").alias("parts"))
    part = F.coalesce(F.pmod(F.hash("target_vertex"), F.col("parts")), F.lit(0))
    dealt = edges.join(hubs, edges.source_vertex == hubs.vertex, "left")
    return dealt.select("source_vertex", part.alias("part"), "target_vertex"), hubs


def propagate_to_end(
    pairs: DataFrame,
    work_dir: str,
    max_iterations: int | None = None,
    first: str = "page_a",
    second: str = "page_b",
    hub_edges: int = 1_000_000,
) -> PropagationRun:
    """Run synchronous rounds of label propagation over a pair table until one changes nothing.

    ``pairs`` may hold NULL ends (dropped), repeats and either orientation.  Edges and labels
    are written under ``work_dir``.  A run that has not converged after ``max_iterations``
    rounds raises :class:`~linkgraph.operators.stars.ComponentsDidNotConverge`.
    """
    if max_iterations is not None and max_iterations < 1:
        raise ValueError("max_iterations must be at least 1")
    spark, work = pairs.sparkSession, work_dir.rstrip("/")
    write_table(non_null_pairs(pairs.select(F.col(first).alias("page_a"), F.col(second).alias("page_b"))), f"{work}/pairs.parquet")
    clean = read_parquet(spark, f"{work}/pairs.parquet", PAIRS)
    dealt, hubs = split_hubs(undirected_edges(clean), hub_edges)
    hubs = Workspace(spark, work).materialize(hubs, "hubs")
    store = BucketedStore(spark, int(spark.conf.get("spark.sql.shuffle.partitions")))
    edges = store.write(dealt, f"{work}/edges.parquet", "source_vertex", "part")
    labels = vertices(clean).select(
        "pageid", F.col("pageid").alias("component_id"), F.lit(0).alias("settle_round"), F.lit(True).alias("changed")
    )
    trace: list[tuple[int, int]] = []
    previous = None
    try:
        while not trace or trace[-1][1]:
            k = len(trace) + 1
            if max_iterations is not None and k > max_iterations:
                raise ComponentsDidNotConverge(f"labels still changing after {max_iterations} rounds")
            changed = Observation(f"round_{k}")
            path = f"{work}/round_{k}.parquet"
            labels = store.write(
                _one_round(edges, hubs, labels, k).observe(changed, F.count_if("changed").alias("n")), path, "pageid"
            )
            trace.append((k, int(changed.get["n"])))
            if previous:  # nothing reads the labels of the round before any more
                remove_own_path(spark, previous)
            previous = path
    finally:
        store.close()
    final = read_parquet(spark, previous, labels.schema)
    return PropagationRun(final.select("pageid", "component_id", "settle_round"), trace)


def _one_round(edges: DataFrame, hubs: DataFrame, labels: DataFrame, k: int) -> DataFrame:
    """Labels after round ``k``, from those that the round before changed."""
    sent = labels.where("changed").join(hubs, labels.pageid == hubs.vertex, "left")
    parts = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    sent = sent.select(F.col("pageid").alias("source_vertex"), parts.alias("part"), F.col("component_id").alias("_c"))
    received = (
        edges.join(sent, ["source_vertex", "part"])
        .groupBy(F.col("target_vertex").alias("_v"))
        .agg(F.min("_c").alias("_m"))
    )
    joined = labels.join(received, labels.pageid == received._v, "left")
    improved = F.coalesce(F.col("_m") < F.col("component_id"), F.lit(False))
    return joined.select(
        "pageid",
        F.when(improved, F.col("_m")).otherwise(F.col("component_id")).alias("component_id"),
        F.when(improved, F.lit(k)).otherwise(F.col("settle_round")).alias("settle_round"),
        improved.alias("changed"),
    )


def largest_component_by_day(pair_masks: DataFrame, n_days: int, work_dir: str) -> DataFrame:
    """``(day_index, n_pages)``: size of the largest component at the end of each day that has a pair.

    ``pair_masks`` has ``(page_a, page_b, mask)``, with bit ``d + 1`` set if the pair
    holds at the end of day ``d``.  Pairs that hold on every day are joined once, into
    blocks of pages.  The components of a day then join blocks by the other pairs of
    that day, all days in one run, so the work follows the pairs that change.
    """
    ws = Workspace(pair_masks.sparkSession, work_dir)
    whole = (1 << n_days + 1) - 2
    days = F.col("mask").bitwiseAND(F.lit(whole))
    pairs = ws.materialize(pair_masks.select("page_a", "page_b", days.alias("mask")).where("mask != 0"), "pair_days")
    found, _ = star_components(pairs.where(F.col("mask") == whole), f"{ws.root}/lasting")
    blocks = ws.materialize(found, "blocks")
    sizes = ws.materialize(blocks.groupBy("component_id").agg(F.count(F.lit(1)).alias("n")), "block_sizes")

    a, b = (blocks.select(F.col("vertex").alias(end), F.col("component_id").alias(f"_{end}")) for end in ("page_a", "page_b"))
    day = F.explode(F.expr(f"filter(sequence(0, {n_days - 1}), d -> (shiftright(mask, d + 1) & 1) = 1)"))
    block = lambda end: F.struct("day_index", F.coalesce(f"_{end}", end).alias("block")).alias(end)
    changing = pairs.where(F.col("mask") != whole).join(a, "page_a", "left").join(b, "page_b", "left")
    daily = changing.withColumn("day_index", day).select(block("page_a"), block("page_b"))
    joined, _ = star_components(daily, f"{ws.root}/daily")
    members = joined.select("component_id", F.col("vertex.day_index").alias("day_index"), F.col("vertex.block").alias("block"))
    grown = (
        members.join(sizes.select(F.col("component_id").alias("block"), "n"), "block", "left")
        .groupBy("day_index", "component_id")
        .agg(F.sum(F.coalesce("n", F.lit(1))).alias("n_pages"))
        .select("day_index", "n_pages")
    )
    # Blocks hold on every day, whether or not a pair of that day touches them.
    alone = sizes.agg(F.max("n").alias("n_pages")).where("n_pages is not null")
    every_day = alone.select(F.explode(F.sequence(F.lit(0), F.lit(n_days - 1))).alias("day_index"), "n_pages")
    return grown.unionByName(every_day).groupBy("day_index").agg(F.max("n_pages").alias("n_pages"))


def update_components(old_pairs: DataFrame, old_labels: DataFrame, new_pairs: DataFrame, work_dir: str) -> DataFrame:
    """Component labels of ``new_pairs`` from those of ``old_pairs``, recomputing only what changed.

    Only a component that lost a pair can fall apart, so only those are labelled
    anew, from the pairs they kept.  Added pairs then join components: they are
    rewritten to labels, and the components of that small graph rename the labels.
    Vertices left without a pair get no row.  Output ``(pageid, component_id)``,
    equal to a full recomputation.
    """
    key = ["page_a", "page_b"]
    root = work_dir.rstrip("/")
    old_p = non_null_pairs(old_pairs.select(*key))
    new_p = non_null_pairs(new_pairs.select(*key))
    added = new_p.join(old_p, key, "left_anti")
    removed = old_p.join(new_p, key, "left_anti")
    labels = old_labels.select("pageid", "component_id")
    broken = labels.join(vertices(removed), "pageid", "left_semi").select("component_id").distinct()
    loose = labels.join(broken, "component_id", "left_semi").select("pageid")
    kept_pairs = new_p.join(old_p, key, "left_semi").join(loose.withColumnRenamed("pageid", "page_a"), "page_a", "left_semi")
    again, _ = star_components(kept_pairs, f"{root}/broken")
    ws = Workspace(labels.sparkSession, root)
    base = ws.materialize(
        labels.join(loose, "pageid", "left_anti").unionByName(again.withColumnRenamed("vertex", "pageid")), "labels_of_kept_pairs"
    )
    label_of = lambda end: F.coalesce(F.col(f"_{end}"), F.col(end)).alias(end)
    a, b = (base.select(F.col("pageid").alias(end), F.col("component_id").alias(f"_{end}")) for end in key)
    bridges = added.join(a, "page_a", "left").join(b, "page_b", "left").select(label_of("page_a"), label_of("page_b"))
    joined, _ = star_components(bridges, f"{root}/joined")
    new_vertices = vertices(added).join(base, "pageid", "left_anti").select("pageid", F.col("pageid").alias("component_id"))
    every = base.unionByName(new_vertices)
    renamed = joined.select(F.col("vertex").alias("_label"), F.col("component_id").alias("_root"))
    return every.join(renamed, every.component_id == renamed._label, "left").select(
        "pageid", F.coalesce("_root", "component_id").alias("component_id")
    )
