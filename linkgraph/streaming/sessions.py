"""Bursts of edits to a page, kept current while the change log streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgraph.functions.columns import utc_day
from linkgraph.plans.context import run_folder
from linkgraph.sources.io import path_exists
from linkgraph.streaming.jobs import changes_with, run_batches, store_first_copies, stored_copies

SESSIONS = "pl_from long, session_start timestamp, session_end timestamp, n_changes long"


def _joined(parts: DataFrame, pause_minutes: int, *within: str) -> DataFrame:
    """Join parts of sessions that follow each other within less than the pause, in each group of ``within``."""
    in_order = Window.partitionBy(*within).orderBy("session_start", "session_end")
    before = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("session_start") - F.unix_micros(before) >= pause_minutes * 60_000_000
    numbered = parts.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("long")).withColumn("_session", F.sum("_new").over(in_order))
    return numbered.groupBy(*within, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("n_changes").alias("n_changes")
    ).drop("_session")


def edit_sessions(changes: DataFrame, pause_minutes: int = 60) -> DataFrame:
    """``(pl_from, session_start, session_end, n_changes)``: each page's changes, split where it pauses.

    ``changes`` are valid first copies.  A change less than ``pause_minutes`` after the one before belongs to
    its session.  Changes at one instant are counted first, then joined within a day, and only the parts of
    days are joined over a page's whole history, so a page that is edited all the time fits in its tasks.
    """
    instants = changes.groupBy("pl_from", F.col("event_time").alias("session_start")).agg(F.count(F.lit(1)).alias("n_changes"))
    instants = instants.withColumns({"session_end": F.col("session_start"), "day": utc_day("session_start")})
    days = _joined(instants, pause_minutes, "pl_from", "day")
    return _joined(days, pause_minutes, "pl_from").select("pl_from", "session_start", "session_end", "n_changes")


def run_edit_sessions(
    spark: SparkSession,
    source_path: str,
    output_root: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    pause_minutes: int = 60,
) -> DataFrame:
    """Keep the sessions of all pages under ``<output_root>/sessions`` while changes stream in.

    A batch writes all sessions of the pages that its changes touch, which replace the stored ones.  So a row
    that is read late extends, joins or splits sessions as if it had been there before.  A page whose
    only change turns out to belong elsewhere gets a row without times, and no session.
    """
    out = output_root.rstrip("/")
    copies_dir, sessions_dir = f"{out}/changes", f"{out}/sessions"

    def update_batch(batch: DataFrame, batch_id: int) -> None:
        fresh, replaced = store_first_copies(batch, copies_dir, batch_id)
        touched = fresh.unionByName(replaced).select("pl_from").distinct()
        found = edit_sessions(changes_with(stored_copies(spark, copies_dir, batch_id), touched), pause_minutes)
        touched.join(found, "pl_from", "left").write.mode("overwrite").parquet(f"{sessions_dir}/batch_id={batch_id}")

    run_batches(spark, source_path, checkpoint_dir, max_files_per_trigger, update_batch)
    return current_sessions(spark, output_root)


def current_sessions(spark: SparkSession, output_root: str) -> DataFrame:
    """The stored sessions after the latest batch."""
    folder = f"{output_root.rstrip('/')}/sessions"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], SESSIONS)
    written = spark.read.schema(f"{SESSIONS}, batch_id long").parquet(folder)
    latest = written.groupBy("pl_from").agg(F.max("batch_id").alias("batch_id"))
    return written.join(latest, ["pl_from", "batch_id"], "left_semi").where("session_start is not null").drop("batch_id")


def page_edit_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of link edits per page over ``root``'s change log, read as a stream."""
    folder = run_folder(spark, "sessions")
    return run_edit_sessions(spark, f"{root}/link_changes.parquet", folder, f"{folder}/checkpoint")
