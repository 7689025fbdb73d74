"""Structured Streaming jobs over the link change log.

All three jobs read the log as a file stream with a declared schema, keep
their progress in a checkpoint folder, and write only through sinks that
survive a restart without loss or repeats: each micro-batch writes its own
``batch_id=N`` folders, and a batch that is run again replaces them.

Rows may come in any order, and copies of a change may differ.  So every job keeps the
copies that were the first of their change when they were read, and what it derives from a
change is corrected when an earlier copy turns up (:func:`store_first_copies`).

* :func:`run_change_ingest` stores valid, de-duplicated changes and invalid rows.
* :func:`run_hourly_activity` counts on-time changes per event hour and action.
* :func:`run_streaming_mutual_links` keeps the mutual pairs of the merged link
  state current: each micro-batch rechecks only the pairs its changes touch.

Queries here run with ``availableNow``: they process what the log holds and
stop, and a later run continues from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from linkgraph.functions.columns import MICROS_PER_HOUR, is_valid_change, utc_hour_start
from linkgraph.operators import changes
from linkgraph.operators.pairs import reciprocal_pairs
from linkgraph.plans import pipeline
from linkgraph.plans.context import dump_tables, run_folder
from linkgraph.schemas import LINK_CHANGES, PAIRS
from linkgraph.sources.io import path_exists, read_parquet


COLUMNS = LINK_CHANGES.fieldNames()


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts: a folder, or a glob naming exactly one file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{hpath.getParent().toString()}/{{{hpath.getName()}}}"
    return path


def read_change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change log at ``path`` as a stream with its declared schema.

    ``path`` is one file or a folder whose files (at any depth) are read
    oldest first, each once.
    """
    reader = spark.readStream.schema(LINK_CHANGES).option("recursiveFileLookup", "true")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


# --- the first copy of every change ------------------------------------------------------------------


def stored_copies(spark: SparkSession, folder: str, last_batch: int | None = None) -> DataFrame:
    """Copies stored by the batches up to ``last_batch``, or by all; later ones replace others of their change."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], LINK_CHANGES)
    rows = spark.read.schema(StructType([*LINK_CHANGES.fields, StructField("batch_id", LongType())])).parquet(folder)
    if last_batch is not None:
        rows = rows.where(F.col("batch_id") <= last_batch)
    return rows.select(*COLUMNS)


def store_first_copies(batch: DataFrame, folder: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Store the batch's valid changes under ``folder``, except copies of a change that was stored from an earlier copy.

    Returns the stored rows and the ones from earlier batches that they replace.
    """
    spark = batch.sparkSession
    new = changes.first_copies(batch.where(is_valid_change()).select(*COLUMNS))
    known = stored_copies(spark, folder, batch_id - 1).join(new.select("change_id"), "change_id", "left_semi")
    known = changes.first_copies(known).select("change_id", F.struct(*changes.ARRIVAL).alias("_known"))
    first = F.col("_known").isNull() | (F.struct(*changes.ARRIVAL) < F.col("_known"))
    path = f"{folder}/batch_id={batch_id}"
    new.join(known, "change_id", "left").where(first).select(*COLUMNS).write.mode("overwrite").parquet(path)
    fresh = read_parquet(spark, path, new.schema)
    earlier = stored_copies(spark, folder, batch_id - 1).join(fresh.select("change_id"), "change_id", "left_semi")
    return fresh, changes.first_copies(earlier)


def changes_with(copies: DataFrame, keys: DataFrame) -> DataFrame:
    """The changes whose first copy among ``copies`` agrees with a row of distinct ``keys``."""
    names = keys.columns
    ids = copies.join(keys, names, "left_semi").select("change_id").distinct()
    return changes.first_copies(copies.join(ids, "change_id", "left_semi")).join(keys, names, "left_semi")


def run_batches(
    spark: SparkSession,
    source_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None,
    handle: Callable[[DataFrame, int], None],
) -> None:
    """Pass what the log holds beyond the checkpoint to ``handle``, batch by batch."""
    stream = read_change_stream(spark, source_path, max_files_per_trigger).writeStream.foreachBatch(handle)
    stream.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination()


# --- ingest ---------------------------------------------------------------------------------------


@dataclass
class IngestResult:
    changes: DataFrame
    quarantine: DataFrame


def run_change_ingest(
    spark: SparkSession,
    source_path: str,
    output_root: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> IngestResult:
    """Store valid changes under ``<output_root>/changes`` and invalid rows, unchanged, under ``quarantine``.

    Of a change's copies the one that arrived first counts, also if it is read later.
    """
    out = output_root.rstrip("/")
    changes_dir, quarantine_dir = f"{out}/changes", f"{out}/quarantine"

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        batch.where(~is_valid_change()).write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")
        store_first_copies(batch, changes_dir, batch_id)

    run_batches(spark, source_path, checkpoint_dir, max_files_per_trigger, ingest_batch)
    return IngestResult(changes.first_copies(stored_copies(spark, changes_dir)), stored_copies(spark, quarantine_dir))


def link_changes_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Valid changes of ``root``'s change log, ingested as a stream."""
    folder = run_folder(spark, "ingest")
    return run_change_ingest(spark, f"{root}/link_changes.parquet", folder, f"{folder}/checkpoint").changes


# --- hourly activity -----------------------------------------------------------------------------------


HOURLY_SCHEMA = "window_start timestamp, action string, n_changes bigint"


def run_hourly_activity(
    spark: SparkSession,
    source_path: str,
    output_root: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Count on-time changes per hour and action.

    A window is written under ``<output_root>/windows`` once the log has reached the time after which
    its changes are late, and again if a row read later changes it.  The result adds the
    windows that are still open, counted from the stored changes.
    """
    out = output_root.rstrip("/")
    copies_dir, windows_dir, reached_dir = f"{out}/changes", f"{out}/windows", f"{out}/reached"
    hour = utc_hour_start("event_time").alias("window_start")
    closing = F.timestamp_micros(F.unix_micros("window_start") + changes.ON_TIME_HOURS * MICROS_PER_HOUR)

    def reached(last_batch: int | None = None) -> Column:
        """The latest arrival that was read so far."""
        if not path_exists(spark, reached_dir):
            return F.lit(None).cast("timestamp")
        rows = spark.read.schema("ingest_time timestamp, batch_id long").parquet(reached_dir)
        rows = rows if last_batch is None else rows.where(F.col("batch_id") <= last_batch)
        return F.lit(rows.agg(F.max("ingest_time")).first()[0]).cast("timestamp")

    def counted(windows: DataFrame) -> DataFrame:
        copies = stored_copies(spark, copies_dir).withColumn("window_start", hour)
        counts = changes.hourly_link_activity(changes_with(copies, windows))
        every = windows.select("window_start", F.explode(F.array(F.lit("insert"), F.lit("delete"))).alias("action"))
        return every.join(counts, ["window_start", "action"], "left").fillna(0, "n_changes")

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        fresh, replaced = store_first_copies(batch, copies_dir, batch_id)
        before = reached(batch_id - 1)
        batch.agg(F.max("ingest_time").alias("ingest_time")).write.mode("overwrite").parquet(f"{reached_dir}/batch_id={batch_id}")
        touched = fresh.unionByName(replaced).select(hour)
        waiting = stored_copies(spark, copies_dir).select(hour).where(F.coalesce(closing > before, F.lit(True)))
        closed = touched.unionByName(waiting).distinct().where(closing <= reached(batch_id))
        counted(closed).write.mode("overwrite").parquet(f"{windows_dir}/batch_id={batch_id}")

    run_batches(spark, source_path, checkpoint_dir, max_files_per_trigger, count_batch)
    if not path_exists(spark, windows_dir):
        return spark.createDataFrame([], HOURLY_SCHEMA)
    written = spark.read.schema(f"{HOURLY_SCHEMA}, batch_id long").parquet(windows_dir)
    latest = written.groupBy("window_start", "action").agg(F.max_by("n_changes", "batch_id").alias("n_changes"))
    still_open = stored_copies(spark, copies_dir).select(hour).distinct().where(closing > reached())
    return latest.unionByName(counted(still_open)).where("n_changes > 0")


def hourly_link_activity(spark: SparkSession, root: str) -> DataFrame:
    """On-time link edits per event hour and action over ``root``'s whole change log."""
    folder = run_folder(spark, "hourly")
    return run_hourly_activity(spark, f"{root}/link_changes.parquet", folder, f"{folder}/checkpoint")


# --- mutual links kept current ------------------------------------------------------------------------------


def _latest_per_link(valid: DataFrame) -> DataFrame:
    """``(pl_from, pl_target_id, present)`` after the latest change to each link."""
    latest = F.max_by(F.col("action") == "insert", F.struct("event_time", "change_id"))
    return valid.groupBy(*changes.LINK_KEY).agg(latest.alias("present"))


def run_streaming_mutual_links(
    spark: SparkSession,
    tables: pipeline.DumpTables,
    source_path: str,
    output_root: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the mutual pairs of the merged link state current while changes stream in.

    State under ``output_root``, each micro-batch writing only its own
    ``batch_id=N`` folders (overwritten when a batch is re-run):

    * ``changes``: the copies that came first of their changes so far;
    * ``edge_deltas``: per rewritten edge, the change in the number of
      present links that map to it;
    * ``pair_updates``: for every pair an edge delta touched, whether it is
      mutual after the batch.

    ``edge_base`` and ``pairs_base`` hold the state before the first change.
    A batch looks up the changes to its own links, and to links of copies that it replaces,
    and rechecks only the pairs of links that these turn on or off.  Returns the current pairs: the base
    pairs with the latest update of every touched pair applied.
    """
    out = output_root.rstrip("/")
    key = ["pl_from", "pl_target_id"]
    copies_dir, deltas_dir, updates_dir = f"{out}/changes", f"{out}/edge_deltas", f"{out}/pair_updates"
    edge_base_path, pairs_base_path = f"{out}/edge_base.parquet", f"{out}/pairs_base.parquet"

    def proper(edges: DataFrame) -> DataFrame:
        return edges.where(
            F.col("source_final").isNotNull()
            & F.col("target_final").isNotNull()
            & (F.col("source_final") != F.col("target_final"))
        )

    if not path_exists(spark, f"{pairs_base_path}/_SUCCESS"):
        # Dealt by target, so that the join with the link targets needs no other shuffle.
        base_links = tables.pagelinks.where(F.col("pl_from").isNotNull()).select(*key).repartition("pl_target_id").distinct()
        base_edges = proper(pipeline.graph_edges(pipeline.DumpTables(tables.page, base_links, tables.redirect, tables.linktarget)))
        base_edges.groupBy("source_final", "target_final").agg(F.count(F.lit(1)).alias("n")).write.mode(
            "overwrite"
        ).parquet(edge_base_path)
        reciprocal_pairs(spark.read.parquet(edge_base_path)).write.mode("overwrite").parquet(pairs_base_path)
    all_links = tables.pagelinks.where(F.col("pl_from").isNotNull()).select(*key)

    def update_batch(batch: DataFrame, batch_id: int) -> None:
        fresh, replaced = store_first_copies(batch, copies_dir, batch_id)
        touched_links = fresh.unionByName(replaced).select(*key).distinct()
        states = [
            _latest_per_link(changes_with(stored_copies(spark, copies_dir, last), touched_links)).withColumnRenamed("present", name)
            for last, name in ((batch_id - 1, "_before"), (batch_id, "_after"))
        ]
        base_links = all_links.join(touched_links, key, "left_semi").distinct().withColumn("_base", F.lit(True))
        known = touched_links.join(base_links, key, "left").join(states[0], key, "left").join(states[1], key, "left")
        was, now = (F.coalesce(name, "_base", F.lit(False)) for name in ("_before", "_after"))
        flipped = known.where(was != now).select(*key, F.when(now, 1).otherwise(-1).alias("delta"))
        flipped_tables = pipeline.DumpTables(tables.page, flipped, tables.redirect, tables.linktarget)
        deltas = (
            proper(pipeline.graph_edges(flipped_tables, carry=("delta",)))
            .groupBy("source_final", "target_final")
            .agg(F.sum("delta").alias("delta"))
        )
        deltas.write.mode("overwrite").parquet(f"{deltas_dir}/batch_id={batch_id}")
        touched_edges = spark.read.parquet(f"{deltas_dir}/batch_id={batch_id}")
        touched = touched_edges.select(
            F.least("source_final", "target_final").alias("page_a"),
            F.greatest("source_final", "target_final").alias("page_b"),
        ).distinct()
        both_ways = touched.select(
            F.explode(
                F.array(
                    F.struct(F.col("page_a").alias("source_final"), F.col("page_b").alias("target_final")),
                    F.struct(F.col("page_b").alias("source_final"), F.col("page_a").alias("target_final")),
                )
            ).alias("e")
        ).select("e.*")
        counts = (
            spark.read.parquet(edge_base_path)
            .join(both_ways, ["source_final", "target_final"], "left_semi")
            .select("source_final", "target_final", F.col("n").alias("delta"))
            .unionByName(
                spark.read.parquet(deltas_dir)
                .where(F.col("batch_id") <= batch_id)
                .join(both_ways, ["source_final", "target_final"], "left_semi")
                .select("source_final", "target_final", "delta")
            )
            .groupBy("source_final", "target_final")
            .agg(F.sum("delta").alias("n"))
            .where(F.col("n") > 0)
        )
        present = counts.groupBy(
            F.least("source_final", "target_final").alias("page_a"),
            F.greatest("source_final", "target_final").alias("page_b"),
        ).agg(F.count(F.lit(1)).alias("_dirs"))
        status = touched.join(present, ["page_a", "page_b"], "left").select(
            "page_a", "page_b", F.coalesce(F.col("_dirs") == 2, F.lit(False)).alias("mutual")
        )
        status.write.mode("overwrite").parquet(f"{updates_dir}/batch_id={batch_id}")

    run_batches(spark, source_path, checkpoint_dir, max_files_per_trigger, update_batch)
    return current_pairs(spark, output_root)


def current_pairs(spark: SparkSession, output_root: str) -> DataFrame:
    """The stored pairs after the latest batch: base pairs with each touched pair's latest status."""
    out = output_root.rstrip("/")
    base = read_parquet(spark, f"{out}/pairs_base.parquet", PAIRS)
    updates_dir = f"{out}/pair_updates"
    if not path_exists(spark, updates_dir):
        return base
    latest = (
        spark.read.parquet(updates_dir)
        .groupBy("page_a", "page_b")
        .agg(F.max_by("mutual", "batch_id").alias("mutual"))
    )
    kept = base.join(latest, ["page_a", "page_b"], "left_anti")
    return kept.unionByName(latest.where("mutual").select("page_a", "page_b"))


def streaming_mutual_links(spark: SparkSession, root: str) -> DataFrame:
    """Mutual pairs kept current while ``root``'s change log streams in."""
    folder = run_folder(spark, "streaming-pairs")
    return run_streaming_mutual_links(
        spark, dump_tables(spark, root), f"{root}/link_changes.parquet", folder, f"{folder}/checkpoint"
    )
