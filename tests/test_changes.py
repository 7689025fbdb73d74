"""The change log: merge rules on made-up rows, and daily state against a day-by-day recomputation."""

import datetime as dt

from linkgraph.operators import changes
from linkgraph.plans import pipeline
from linkgraph.plans.context import dump_tables, table
from linkgraph.schemas import LINK_CHANGES, PAGELINKS

UTC = dt.timezone.utc


def ts(day, hour=0, minute=0):
    return dt.datetime(2026, 11, day, hour, minute, tzinfo=UTC)


def test_merge_rules(spark):
    base = spark.createDataFrame(
        [(1, 0, 10), (1, 4, 10), (2, 0, 20), (None, 0, 30), (3, 0, 30)], PAGELINKS
    )
    # Made-up change rows: redeliveries, bad spellings, ties on event time.
    log = spark.createDataFrame(
        [
            (1, 2, 0, 20, "delete", ts(2), ts(2, 1)),
            (2, 2, 0, 20, "insert", ts(1), ts(1, 1)),
            (3, 5, 1, 50, "insert", ts(3), ts(3, 1)),
            (3, 5, 1, 50, "insert", ts(3), ts(4, 1)),
            (4, 6, 0, 60, "Insert", ts(3), ts(3, 1)),
            (5, 7, 0, 70, "delete", ts(3), ts(3, 1)),
            (6, 3, 0, 30, "delete", ts(5), ts(5, 1)),
            (7, 3, 2, 30, "insert", ts(5), ts(5, 2)),
            (8, None, 0, 80, "insert", ts(5), ts(5, 1)),
        ],
        LINK_CHANGES,
    )
    valid = changes.valid_changes(log)
    assert sorted(r.change_id for r in valid.collect()) == [1, 2, 3, 5, 6, 7]
    assert {r.change_id for r in changes.invalid_changes(log).collect()} == {4, 8}
    merged = sorted(tuple(r) for r in changes.merge_link_changes(base, valid).collect())
    assert merged == [(1, 10, 0), (3, 30, 2), (5, 50, 1)]
    early = changes.merge_link_changes(base, valid, before=ts(2))
    assert sorted((r.pl_from, r.pl_target_id) for r in early.collect()) == [(1, 10), (2, 20), (3, 30)]


def test_new_pairs_by_day_match_daily_recomputation(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    t = dump_tables(spark, root)
    valid = changes.valid_changes(table(spark, root, "link_changes"))
    first, n_days = dt.date(2026, 11, 1), 30
    masks = changes.daily_presence(t.pagelinks, valid, first, n_days)
    daily = pipeline.DumpTables(t.page, masks, t.redirect, t.linktarget)
    got = sorted(
        (r.day, r.page_a, r.page_b)
        for r in changes.new_pairs_by_day(pipeline.graph_edges(daily, carry=("mask",)), first, n_days).collect()
    )

    def pairs_at(day):
        instant = dt.datetime.combine(day, dt.time(), tzinfo=UTC)
        state = changes.merge_link_changes(t.pagelinks, valid, before=instant)
        current = pipeline.DumpTables(t.page, state, t.redirect, t.linktarget)
        return {(r.page_a, r.page_b) for r in pipeline.mutual_links(current).collect()}

    expected = []
    before = pairs_at(first)
    for d in range(n_days):
        day = first + dt.timedelta(days=d)
        after = pairs_at(day + dt.timedelta(days=1))
        expected += [(day, a, b) for a, b in after - before]
        before = after
    assert got == sorted(expected)


def test_day_and_hour_do_not_depend_on_session_time_zone(spark):
    df = spark.createDataFrame([(ts(3, 23, 30),)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        from linkgraph.functions.columns import utc_day, utc_hour_start

        row = df.select(utc_day("t").alias("d"), utc_hour_start("t").alias("h")).first()
        assert row.d == dt.date(2026, 11, 3)
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        row = df.select(utc_hour_start("t").alias("h")).first()
        assert row.h == dt.datetime(2026, 11, 3, 23, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_both_link_states_in_one_pass_equal_the_merge(spark):
    """Made-up rows, some repeated, with NULL ends and several changes to one link."""
    base = spark.createDataFrame([(1, 0, 10), (1, 0, 10), (2, 0, 20), (None, 0, 30), (3, 0, None), (4, 0, 40)], PAGELINKS)
    log = [(1, 2, 20, "delete", 2), (2, 2, 20, "insert", 1), (3, 5, 50, "insert", 3), (4, 4, 40, "delete", 1), (5, 4, 40, "insert", 2), (6, 6, 60, "delete", 3)]
    valid = changes.valid_changes(spark.createDataFrame([(i, a, 0, b, action, ts(d), ts(d, 1)) for i, a, b, action, d in log], LINK_CHANGES))
    masks = {(r.pl_from, r.pl_target_id): r.mask for r in changes.presence_before_and_after(base, valid).collect()}
    assert masks == {(1, 10): 3, (2, 20): 1, (3, None): 3, (4, 40): 3, (5, 50): 2}
    after = {(r.pl_from, r.pl_target_id) for r in changes.merge_link_changes(base, valid).collect()}
    assert after == {link for link, mask in masks.items() if mask & 2}
