"""The link change log: validation, de-duplication, merging and link state in time.

A change is valid when its action is exactly ``insert`` or ``delete`` and its
source is known.  A redelivered change repeats every column but a later
``ingest_time``; the copy that arrived first is the one kept.  Per link
``(pl_from, pl_target_id)`` the valid change with the latest ``event_time``
(ties by larger ``change_id``) decides whether the link is present.

Link state over a span of days is held as a bit mask per link, one bit per
midnight, so the state of every day comes out of one aggregation instead of
one merge per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.functions.columns import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    is_valid_change,
    utc_day,
    utc_hour_start,
)

LINK_KEY = ["pl_from", "pl_target_id"]

# A change is on time for its hourly window when it arrives before the window
# start plus this many hours (at most two hours after the window closes).
ON_TIME_HOURS = 3


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Rows that no link state may apply: bad action or NULL source, unchanged."""
    return changes.where(~is_valid_change())


#: Which of two copies of a change came first; the later columns settle ties, so row order never does.
ARRIVAL = ["ingest_time", "event_time", "pl_from", "pl_target_id", "pl_from_namespace", "action"]


def first_copies(changes: DataFrame) -> DataFrame:
    """One row per ``change_id``: the copy with the smallest ``ingest_time``, ties by ``ARRIVAL``."""
    cols = changes.columns
    best = changes.groupBy("change_id").agg(F.min_by(F.struct(*cols), F.struct(*ARRIVAL)).alias("_r"))
    return best.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def valid_changes(changes: DataFrame) -> DataFrame:
    """Valid changes, one per ``change_id`` (the first copy to arrive)."""
    return first_copies(changes.where(is_valid_change()))


def _latest(order: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def merge_link_changes(
    pagelinks: DataFrame, changes: DataFrame, before: dt.datetime | Column | None = None
) -> DataFrame:
    """Current links after applying valid ``changes`` to ``pagelinks``.

    ``changes`` must already be valid (see :func:`valid_changes`); applying a
    change twice changes nothing, since the latest change per link wins.  With
    ``before``, only changes with an earlier ``event_time`` apply.  Output:
    ``(pl_from, pl_target_id, pl_from_namespace)``, one row per present link;
    the namespace comes from the winning insert, else the smallest stored one.
    """
    ch = changes
    if before is not None:
        ch = ch.where(F.col("event_time") < (before if isinstance(before, Column) else F.lit(before)))
    winners = ch.groupBy(*LINK_KEY).agg(
        F.max_by(
            F.struct(F.col("action").alias("action"), F.col("pl_from_namespace").alias("ns")),
            _latest(["event_time", "change_id"]),
        ).alias("_w")
    )
    base = (
        pagelinks.where(F.col("pl_from").isNotNull())
        .groupBy(*LINK_KEY)
        .agg(F.min("pl_from_namespace").alias("_base_ns"))
    )
    joined = base.join(winners, LINK_KEY, "full")
    inserted = F.col("_w.action") == "insert"
    present = F.col("_w").isNull() | inserted
    return joined.where(present).select(
        *LINK_KEY,
        F.when(inserted, F.col("_w.ns")).otherwise(F.col("_base_ns")).alias("pl_from_namespace"),
    )


def presence_before_and_after(pagelinks: DataFrame, changes: DataFrame) -> DataFrame:
    """``(pl_from, pl_target_id, mask)``: bit 0 is set for links of ``pagelinks``, bit 1 for those present after ``changes``.

    ``changes`` are valid, and the links after them are those of :func:`merge_link_changes`.
    """
    inserted = F.max_by(F.col("action") == "insert", _latest(["event_time", "change_id"])).alias("_inserted")
    base = pagelinks.where(F.col("pl_from").isNotNull()).select(*LINK_KEY).distinct().withColumn("_before", F.lit(True))
    joined = base.join(changes.groupBy(*LINK_KEY).agg(inserted), LINK_KEY, "full")
    before = F.coalesce("_before", F.lit(False))
    mask = before.cast("long") + F.coalesce("_inserted", before).cast("long") * 2
    return joined.select(*LINK_KEY, mask.alias("mask")).where("mask != 0")


def daily_link_churn(changes: DataFrame) -> DataFrame:
    """Inserts and deletes per linking page and UTC day of ``event_time``."""
    return changes.groupBy("pl_from", utc_day("event_time").alias("day")).agg(
        F.count_if(F.col("action") == "insert").alias("n_inserts"),
        F.count_if(F.col("action") == "delete").alias("n_deletes"),
    )


def with_hour_window(changes: DataFrame) -> DataFrame:
    """Adds ``window_start`` (UTC hour of ``event_time``) and ``on_time``."""
    ws = utc_hour_start("event_time")
    deadline = F.timestamp_micros(F.unix_micros(ws) + F.lit(ON_TIME_HOURS * MICROS_PER_HOUR))
    return changes.withColumn("window_start", ws).withColumn(
        "on_time", F.col("ingest_time") < deadline
    )


def hourly_link_activity(changes: DataFrame) -> DataFrame:
    """On-time valid changes per event hour and action: ``(window_start, action, n_changes)``.

    The batch form of the streaming job; ``changes`` are valid first copies.
    """
    return (
        with_hour_window(changes)
        .where("on_time")
        .groupBy("window_start", "action")
        .agg(F.count(F.lit(1)).alias("n_changes"))
    )


def late_changes(changes: DataFrame) -> DataFrame:
    """Valid first copies that arrived after their hourly window's deadline."""
    delay_micros = F.unix_micros("ingest_time") - F.unix_micros("event_time")
    delay = (delay_micros - F.pmod(delay_micros, F.lit(1_000_000))) / F.lit(1_000_000)
    return (
        with_hour_window(changes)
        .where(~F.col("on_time"))
        .select("change_id", "event_time", "ingest_time", delay.cast("long").alias("delay_seconds"))
    )


def link_history(pagelinks: DataFrame, changes: DataFrame) -> DataFrame:
    """Every period in which a link was present: ``(pl_from, pl_target_id, valid_from, valid_to)``.

    ``changes`` are valid first copies.  ``valid_from`` is NULL for links that
    were there before the log, ``valid_to`` for those still present.  Of changes to
    a link at one instant the one with the largest ``change_id`` counts, and a change
    that alters nothing neither ends nor starts a period.
    """
    states = changes.groupBy(*LINK_KEY, F.col("event_time").alias("valid_from")).agg(
        F.max_by(F.col("action") == "insert", "change_id").alias("_present")
    )
    before_log = (
        pagelinks.where(F.col("pl_from").isNotNull())
        .select(*LINK_KEY)
        .distinct()
        .select(*LINK_KEY, F.lit(None).cast("timestamp").alias("valid_from"), F.lit(True).alias("_present"))
    )
    in_time = Window.partitionBy(*LINK_KEY).orderBy(F.asc_nulls_first("valid_from"))
    turns = (
        before_log.unionByName(states)
        .withColumn("_before", F.lag("_present", 1, False).over(in_time))
        .where("_present != _before")
    )
    ended = turns.withColumn("valid_to", F.lead("valid_from").over(in_time))
    return ended.where("_present").select(*LINK_KEY, "valid_from", "valid_to")


# --- link state per day as bit masks --------------------------------------------------------

#: Days that one mask covers.
SPAN_DAYS = 60


def spans_with_changes(changes: DataFrame) -> list[tuple[dt.date, int]]:
    """``(first day, days)`` of spans of at most ``SPAN_DAYS`` days that together hold all changes."""
    days = [r["day"] for r in changes.select(utc_day("event_time").alias("day")).distinct().orderBy("day").collect()]
    spans: list[tuple[dt.date, int]] = []
    for day in days:
        if not spans or (day - spans[-1][0]).days >= SPAN_DAYS:
            spans.append((day, 1))
        else:
            spans[-1] = (spans[-1][0], (day - spans[-1][0]).days + 1)
    return spans


def _midnight_micros(day: dt.date) -> int:
    epoch = dt.date(1970, 1, 1)
    return (day - epoch).days * MICROS_PER_DAY


def daily_presence(pagelinks: DataFrame, changes: DataFrame, first_day: dt.date, n_days: int) -> DataFrame:
    """Presence of each link at the midnights of a span of days, as a bit mask.

    ``changes`` are valid first copies.  Output ``(pl_from, pl_target_id,
    mask)`` for every link present at some midnight: bit ``b`` (0 to
    ``n_days``) is set when the link is present at the midnight that starts
    day ``first_day + b``; so bit 0 is the state before the first day and bit
    ``d + 1`` the state at the end of day ``d``.  Per link at most
    ``n_days + 1`` daily winners are kept, so no group grows with the log.
    """
    if not 1 <= n_days <= 62:
        raise ValueError("n_days must be between 1 and 62")
    start = _midnight_micros(first_day)
    offset = F.unix_micros("event_time") - F.lit(start)
    day_index = F.greatest(
        ((offset - F.pmod(offset, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int"), F.lit(-1)
    )
    per_day = (
        changes.select(*LINK_KEY, "action", "event_time", "change_id", day_index.alias("day_index"))
        .where(F.col("day_index") < n_days)
        .groupBy(*LINK_KEY, "day_index")
        .agg(F.max_by(F.col("action") == "insert", _latest(["event_time", "change_id"])).alias("ins"))
    )
    per_link = per_day.groupBy(*LINK_KEY).agg(
        F.collect_list(F.struct("day_index", "ins")).alias("entries")
    )
    base = pagelinks.where(F.col("pl_from").isNotNull()).select(*LINK_KEY).distinct().withColumn(
        "base", F.lit(True)
    )
    joined = base.join(per_link, LINK_KEY, "full")
    state_at = (
        "aggregate(array_sort(coalesce(entries, array())), coalesce(base, false), "
        "(acc, e) -> IF(e.day_index < b, e.ins, acc))"
    )
    mask = F.expr(
        f"aggregate(sequence(0, {n_days}), CAST(0 AS BIGINT), "
        f"(m, b) -> IF({state_at}, m | shiftleft(CAST(1 AS BIGINT), b), m))"
    )
    return joined.select(*LINK_KEY, mask.alias("mask")).where(F.col("mask") != 0)


def pair_presence(edge_masks: DataFrame) -> DataFrame:
    """``(page_a, page_b, mask)``: the midnights at which two pages link to each other.

    ``edge_masks`` holds ``(source_final, target_final, mask)`` rows, possibly
    several per edge; an edge is present at a midnight when any of its rows is.
    """
    src, dst = F.col("source_final"), F.col("target_final")
    e = edge_masks.where(src.isNotNull() & dst.isNotNull() & (src != dst))
    per_pair = e.groupBy(F.least(src, dst).alias("page_a"), F.greatest(src, dst).alias("page_b")).agg(
        F.bit_or(F.when(src < dst, F.col("mask")).otherwise(F.lit(0).cast("long"))).alias("_up"),
        F.bit_or(F.when(src > dst, F.col("mask")).otherwise(F.lit(0).cast("long"))).alias("_down"),
    )
    return per_pair.select("page_a", "page_b", F.col("_up").bitwiseAND(F.col("_down")).alias("mask")).where("mask != 0")


def new_pairs_by_day(edge_masks: DataFrame, first_day: dt.date, n_days: int) -> DataFrame:
    """Pairs that become mutual on each day, from per-edge presence masks (see :func:`pair_presence`).

    Output ``(day, page_a, page_b)`` for each day whose end finds the pair
    mutual while the midnight before did not.
    """
    rising = pair_presence(edge_masks).select(
        "page_a",
        "page_b",
        F.col("mask").bitwiseAND(F.bitwise_not(F.shiftleft(F.col("mask"), 1))).alias("_new"),
    ).where(F.col("_new") > 1)
    bits = F.expr(f"filter(sequence(1, {n_days}), b -> (shiftright(_new, b) & 1) = 1)")
    days = rising.select("page_a", "page_b", F.explode(bits).alias("_b"))
    return days.select(
        F.date_add(F.lit(first_day), F.col("_b") - 1).alias("day"), "page_a", "page_b"
    )


def rising_pages(edge_masks: DataFrame, days: list[int], top: int = 20) -> DataFrame:
    """``(day_index, page_id, n_sources, gain)``: the ``top`` pages of each day by linking pages gained.

    ``edge_masks`` is as in :func:`pair_presence`, and ``days`` are the days of its span that count.  Only
    links that come or go on a day are counted for it; the totals follow for the pages on the list.
    """
    src, dst = F.col("source_final"), F.col("target_final")
    edges = edge_masks.where(src.isNotNull() & dst.isNotNull() & (src != dst))
    edges = edges.groupBy(src.alias("src"), dst.alias("page_id")).agg(F.bit_or("mask").alias("mask"))
    at = lambda midnight: F.getbit("mask", midnight).cast("long")
    day = F.explode(F.array(*map(F.lit, days))).alias("day_index")
    turned = edges.where(F.col("mask").bitwiseXOR(F.shiftright("mask", 1)) != 0).select("page_id", "mask", day)
    step = (at(F.col("day_index") + 1) - at(F.col("day_index"))).alias("step")
    gains = turned.select("page_id", "day_index", step).where("step != 0").groupBy("day_index", "page_id").agg(F.sum("step").alias("gain"))
    place = F.row_number().over(Window.partitionBy("day_index").orderBy(F.desc("gain"), "page_id"))
    listed = gains.where("gain > 0").withColumn("_place", place).where(F.col("_place") <= top).drop("_place")
    total = F.sum(at(F.col("day_index") + 1)).alias("n_sources")
    return edges.join(listed, "page_id").groupBy("day_index", "page_id", "gain").agg(total).select("day_index", "page_id", "n_sources", "gain")
