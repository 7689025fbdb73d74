"""Queries over the link change log together with the dump tables."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.functions.columns import utc_day
from linkgraph.operators import changes, components
from linkgraph.operators.stars import star_components
from linkgraph.plans import pipeline
from linkgraph.plans.context import dump_tables, run_folder, table
from linkgraph.sources.io import Workspace

# The instant of the link-state snapshot query.
ASOF_INSTANT = dt.datetime(2026, 11, 15, tzinfo=dt.timezone.utc)


@dataclass
class MergeResult:
    links: DataFrame
    quarantine: DataFrame


def run_link_changes_merge(
    spark: SparkSession, pagelinks: DataFrame, link_changes: DataFrame, output_root: str
) -> MergeResult:
    """Merge the change log into the link table and store both outcomes.

    Invalid changes go to ``change_quarantine``; the merged links go to
    ``pagelinks_merged`` under ``output_root``.  The merge keeps the latest
    change per link, so applying the log again, after a stop or twice over,
    writes the same table.
    """
    out = Workspace(spark, output_root)
    quarantine = out.materialize(changes.invalid_changes(link_changes), "change_quarantine")
    merged = changes.merge_link_changes(pagelinks, changes.valid_changes(link_changes))
    return MergeResult(out.materialize(merged, "pagelinks_merged"), quarantine)


def link_changes_merge(spark: SparkSession, root: str) -> DataFrame:
    """Current link set after the change log is applied to pagelinks."""
    result = run_link_changes_merge(
        spark, table(spark, root, "pagelinks"), table(spark, root, "link_changes"), run_folder(spark, "merge")
    )
    return result.links


def link_state_asof(spark: SparkSession, root: str, instant: dt.datetime = ASOF_INSTANT) -> DataFrame:
    """The links present at ``instant``."""
    valid = changes.valid_changes(table(spark, root, "link_changes"))
    state = changes.merge_link_changes(table(spark, root, "pagelinks"), valid, before=instant)
    return state.select("pl_from", "pl_target_id")


def daily_link_churn_by_page(spark: SparkSession, root: str) -> DataFrame:
    """Links added and removed per linking page and UTC day."""
    return changes.daily_link_churn(changes.valid_changes(table(spark, root, "link_changes")))


def late_changes(spark: SparkSession, root: str) -> DataFrame:
    """Valid changes that arrived after their hourly window's deadline, stored as a side table."""
    late = changes.late_changes(changes.valid_changes(table(spark, root, "link_changes")))
    return Workspace(spark, run_folder(spark, "late")).materialize(late, "late_changes")


def new_mutual_pairs_daily(spark: SparkSession, root: str) -> DataFrame:
    """Mutual pairs that first hold at the end of each day of the change log."""
    valid = changes.valid_changes(table(spark, root, "link_changes"))
    found = spark.createDataFrame([], "day date, page_a long, page_b long")
    for first_day, n_days in changes.spans_with_changes(valid):
        edges = _daily_edges(spark, root, valid, first_day, n_days)
        found = found.unionByName(changes.new_pairs_by_day(edges, first_day, n_days))
    return found


def _daily_edges(spark: SparkSession, root: str, valid: DataFrame, first_day: dt.date, n_days: int) -> DataFrame:
    """Page links with a mask of the midnights at which they were present."""
    t = dump_tables(spark, root)
    masks = changes.daily_presence(t.pagelinks, valid, first_day, n_days)
    daily = pipeline.DumpTables(t.page, masks, t.redirect, t.linktarget)
    return pipeline.graph_edges(daily, carry=("mask",))


def component_growth_daily(spark: SparkSession, root: str) -> DataFrame:
    """Pages in the largest component of mutual links at the end of each day with changes."""
    valid = changes.valid_changes(table(spark, root, "link_changes"))
    sizes = spark.createDataFrame([], "day date, n_pages long")
    for first_day, n_days in changes.spans_with_changes(valid):
        pairs = changes.pair_presence(_daily_edges(spark, root, valid, first_day, n_days))
        largest = components.largest_component_by_day(pairs, n_days, run_folder(spark, "growth"))
        sizes = sizes.unionByName(largest.select(F.date_add(F.lit(first_day), F.col("day_index")).alias("day"), "n_pages"))
    days = valid.select(utc_day("event_time").alias("day")).distinct()
    return days.join(sizes, "day", "left").select("day", F.coalesce("n_pages", F.lit(0)).cast("long").alias("n_pages"))


def rising_pages_daily(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The pages that gained the most linking pages on each day with changes."""
    valid = changes.valid_changes(table(spark, root, "link_changes"))
    dates = [r["day"] for r in valid.select(utc_day("event_time").alias("day")).distinct().collect()]
    found = spark.createDataFrame([], "day date, page_id long, n_sources long, gain long")
    for first_day, n_days in changes.spans_with_changes(valid):
        days = [i for i in range(n_days) if first_day + dt.timedelta(days=i) in dates]
        rising = changes.rising_pages(_daily_edges(spark, root, valid, first_day, n_days), days, top)
        found = found.unionByName(rising.withColumn("day", F.date_add(F.lit(first_day), F.col("day_index"))).drop("day_index"))
    return found


def link_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every period in which a link was present, stored as a history table."""
    valid = changes.valid_changes(table(spark, root, "link_changes"))
    history = changes.link_history(table(spark, root, "pagelinks"), valid)
    return Workspace(spark, run_folder(spark, "history")).materialize(history, "link_history")


def incremental_components(spark: SparkSession, root: str) -> DataFrame:
    """Component labels updated for the link changes, from the labels before them."""
    t = dump_tables(spark, root)
    folder = run_folder(spark, "incremental")
    ws = Workspace(spark, folder)
    # One pass over the links finds the pairs of both states.
    masks = changes.presence_before_and_after(t.pagelinks, changes.valid_changes(table(spark, root, "link_changes")))
    edges = pipeline.graph_edges(pipeline.DumpTables(t.page, masks, t.redirect, t.linktarget), carry=("mask",))
    pairs = ws.materialize(changes.pair_presence(edges), "pairs")
    old_pairs, new_pairs = (pairs.where(F.getbit("mask", F.lit(bit)) == 1).select("page_a", "page_b") for bit in (0, 1))
    old_run, _ = star_components(old_pairs, f"{folder}/before")
    old_labels = ws.materialize(old_run.withColumnRenamed("vertex", "pageid"), "components_before")
    updated = components.update_components(old_pairs, old_labels, new_pairs, f"{folder}/after")
    return ws.materialize(updated, "components_after")
