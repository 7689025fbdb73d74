"""Edit sessions as a stream, and the pages that gain most links in a day."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from linkgraph.operators import changes, reports
from linkgraph.plans import change_queries, pipeline
from linkgraph.plans.context import dump_tables, table
from linkgraph.schemas import LINK_CHANGES
from linkgraph.streaming import sessions


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def plain_sessions(valid, minutes=60):
    times = defaultdict(list)
    for r in valid.collect():
        times[r["pl_from"]].append(r["event_time"])
    found = []
    for page, own in times.items():
        for t in sorted(own):
            if found and found[-1][0] == page and t - found[-1][2] < dt.timedelta(minutes=minutes):
                found[-1] = (page, found[-1][1], t, found[-1][3] + 1)
            else:
                found.append((page, t, t, 1))
    return sorted(found)


def test_sessions_do_not_depend_on_order_batches_or_restarts(spark, scratch):
    """A made-up log with sessions over midnight, pauses of exactly an hour, and copies that name another page or time."""
    rng = random.Random(5)
    start = dt.datetime(2025, 3, 1, 20, tzinfo=dt.timezone.utc)
    log = []
    for i in range(120):
        at = start + dt.timedelta(minutes=20 * rng.randrange(40))
        log.append((i, rng.randrange(1, 5), 0, 11, "insert", at, at + dt.timedelta(minutes=5)))
    log += [(i, 9, 0, 11, "delete", start + dt.timedelta(minutes=i), start + dt.timedelta(days=i % 2 * 3 - 1)) for i in range(12)]
    log += [(500, None, 0, 11, "insert", start, start), (501, 7, 0, 11, "moved", start, start)]
    expected = plain_sessions(changes.valid_changes(spark.createDataFrame(log, LINK_CHANGES)))
    assert any(a.date() != b.date() for _, a, b, _ in expected)
    for k in range(2):
        rng.shuffle(log)
        root = f"{scratch}/{k}"
        for i in range(3):
            spark.createDataFrame(log[i::3], LINK_CHANGES).coalesce(1).write.parquet(f"{root}/log/part_{i}")
            if i:  # the first run finds two files, a later one the third
                found = sessions.run_edit_sessions(spark, f"{root}/log", f"{root}/out", f"{root}/checkpoint", 1)
        assert rows(found) == expected


def test_sessions_of_the_change_log(spark, data_dir):
    for name in ("sf0.001", "odd"):
        valid = changes.valid_changes(table(spark, f"{data_dir}/{name}", "link_changes"))
        assert rows(sessions.page_edit_sessions(spark, f"{data_dir}/{name}")) == plain_sessions(valid)


def test_rising_pages_equal_the_difference_of_two_states(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    t, valid = dump_tables(spark, root), changes.valid_changes(table(spark, root, "link_changes"))
    found = defaultdict(list)
    for r in change_queries.rising_pages_daily(spark, root).collect():
        found[r["day"]].append((r["page_id"], r["n_sources"], r["gain"]))
    days = sorted(found)
    assert len(days) > 10
    for day in (days[0], days[len(days) // 2], days[-1]):
        midnight = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        counts = []
        for instant in (midnight, midnight + dt.timedelta(days=1)):
            links = changes.merge_link_changes(t.pagelinks, valid, before=instant)
            edges = pipeline.graph_edges(pipeline.DumpTables(t.page, links, t.redirect, t.linktarget))
            counts.append(dict(reports.in_link_counts(edges).select("page_id", F.col("n_sources")).collect()))
        gains = [(page, n, n - counts[0].get(page, 0)) for page, n in counts[1].items() if n > counts[0].get(page, 0)]
        assert sorted(found[day]) == sorted(sorted(gains, key=lambda g: (-g[2], g[0]))[:20])
