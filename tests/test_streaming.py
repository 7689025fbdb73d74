"""Streaming jobs: results independent of batching, restarts without loss or repeats."""

import datetime as dt
import os
import random
import shutil

from linkgraph.operators import changes
from linkgraph.plans import pipeline
from linkgraph.plans.context import dump_tables, table
from linkgraph.schemas import LINK_CHANGES, LINKTARGET, PAGE, PAGELINKS, REDIRECT
from linkgraph.streaming import jobs


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def split_log(spark, root, folder, parts):
    """Write the change log in arrival order as ``parts`` files, oldest first."""
    log = table(spark, root, "link_changes").orderBy("ingest_time", "change_id")
    os.makedirs(folder)
    rows = log.collect()
    size = len(rows) // parts + 1
    for i in range(parts):
        chunk = rows[i * size : (i + 1) * size]
        spark.createDataFrame(chunk, log.schema).coalesce(1).write.parquet(f"{folder}/part_{i:03d}")
    return log


def test_ingest_in_batches_and_restart(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    source = f"{scratch}/log"
    log = split_log(spark, root, source, 4)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    first = jobs.run_change_ingest(spark, source, out, ckpt, max_files_per_trigger=1)
    expected = multiset(changes.valid_changes(log))
    assert multiset(first.changes) == expected
    assert first.quarantine.count() == changes.invalid_changes(log).count()
    again = jobs.run_change_ingest(spark, source, out, ckpt, max_files_per_trigger=1)
    assert multiset(again.changes) == expected


def test_hourly_counts_do_not_depend_on_batching_or_order(spark, data_dir, scratch):
    """Also where copies of a change differ in their event time and the log is out of order."""
    for name, folder in (("sf0.001", "a"), ("odd", "b")):
        source = f"{scratch}/{folder}/log"
        log = split_log(spark, f"{data_dir}/{name}", source, 3)
        expected = multiset(changes.hourly_link_activity(changes.valid_changes(log)))
        got = jobs.run_hourly_activity(spark, source, f"{scratch}/{folder}/out", f"{scratch}/{folder}/ckpt", 1)
        assert multiset(got) == expected


def test_jobs_go_on_with_new_files(spark, data_dir, scratch):
    """Each job stops after two files, then a later run finds the third."""
    root, source = f"{data_dir}/sf0.001", f"{scratch}/log"
    log = split_log(spark, root, f"{scratch}/parts", 3)
    os.makedirs(source)
    t = dump_tables(spark, root)
    for n in (2, 3):
        for i in range(n):
            if not os.path.exists(f"{source}/part_{i:03d}"):
                shutil.copytree(f"{scratch}/parts/part_{i:03d}", f"{source}/part_{i:03d}")
        ingested = jobs.run_change_ingest(spark, source, f"{scratch}/i", f"{scratch}/ic").changes
        hourly = jobs.run_hourly_activity(spark, source, f"{scratch}/h", f"{scratch}/hc")
        pairs = jobs.run_streaming_mutual_links(spark, t, source, f"{scratch}/p", f"{scratch}/pc")
    valid = changes.valid_changes(log)
    state = changes.merge_link_changes(t.pagelinks, valid)
    assert multiset(ingested) == multiset(valid)
    assert multiset(hourly) == multiset(changes.hourly_link_activity(valid))
    assert multiset(pairs) == multiset(pipeline.mutual_links(pipeline.DumpTables(t.page, state, t.redirect, t.linktarget)))


def test_streaming_pairs_equal_pairs_of_merged_state(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    source = f"{scratch}/log"
    log = split_log(spark, root, source, 3)
    t = dump_tables(spark, root)
    state = changes.merge_link_changes(t.pagelinks, changes.valid_changes(log))
    expected = multiset(pipeline.mutual_links(pipeline.DumpTables(t.page, state, t.redirect, t.linktarget)))
    got = jobs.run_streaming_mutual_links(
        spark, t, source, f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=1
    )
    assert multiset(got) == expected


def test_any_order_and_batching_gives_the_same_results(spark, scratch):
    """A made-up log whose copies of a change differ in time, link and action, with ties on arrival."""
    at = lambda hour, minute=0: dt.datetime(2025, 3, 1, hour, minute, tzinfo=dt.timezone.utc)
    page = spark.createDataFrame([(i, t, 0, None, None) for i, t in enumerate("ABC", 1)], PAGE)
    linktarget = spark.createDataFrame([(i, t, 0) for i, t in enumerate("ABC", 11)], LINKTARGET)
    t = pipeline.DumpTables(page, spark.createDataFrame([(1, 0, 12)], PAGELINKS), spark.createDataFrame([], REDIRECT), linktarget)
    log = [
        (1, 2, 0, 11, "insert", at(1), at(5)),
        (1, 3, 0, 11, "insert", at(4), at(4)),  # the first copy, which names another link
        (2, 2, 0, 11, "insert", at(2), at(6)),
        (2, 2, 0, 11, "delete", at(1, 30), at(6)),  # tied with the one above, earlier by event time
        (3, 1, 0, 13, "insert", at(3), at(3, 30)),
        (4, 3, 0, 11, "moved", at(9), at(9)),
    ]
    valid = changes.valid_changes(spark.createDataFrame(log, LINK_CHANGES))
    state = changes.merge_link_changes(t.pagelinks, valid)
    merged = pipeline.DumpTables(t.page, state, t.redirect, t.linktarget)
    expected = [multiset(valid), multiset(changes.hourly_link_activity(valid)), multiset(pipeline.mutual_links(merged))]
    assert expected[2] == [(1, 3)]
    rng = random.Random(4)
    for k, n_files in enumerate((3, 3, 2)):
        rng.shuffle(log)
        root = f"{scratch}/{k}"
        for i in range(n_files):
            spark.createDataFrame(log[i::n_files], LINK_CHANGES).coalesce(1).write.parquet(f"{root}/log/part_{i}")
        got = [
            jobs.run_change_ingest(spark, f"{root}/log", f"{root}/i", f"{root}/ic", 1).changes,
            jobs.run_hourly_activity(spark, f"{root}/log", f"{root}/h", f"{root}/hc", 1),
            jobs.run_streaming_mutual_links(spark, t, f"{root}/log", f"{root}/p", f"{root}/pc", 1),
        ]
        assert [multiset(x) for x in got] == expected
