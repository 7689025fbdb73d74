"""Daily component growth and click distances, on made-up graphs against plain recomputation."""

import datetime as dt
import random

from linkgraph.operators.components import largest_component_by_day
from linkgraph.plans import change_queries
from linkgraph.schemas import LINK_CHANGES, LINKTARGET, PAGE, PAGELINKS, REDIRECT
from linkgraph.sources.io import Workspace


def largest(pairs):
    """Size of the largest component, by merging sets."""
    groups = []
    for pair in pairs:
        touched = [g for g in groups if g & set(pair)]
        groups = [g for g in groups if not g & set(pair)] + [set(pair).union(*touched)]
    return max(map(len, groups), default=None)


def test_largest_component_by_day(spark, scratch):
    days, rng = 5, random.Random(1)
    pairs = {tuple(sorted(rng.sample(range(40), 2))): rng.choice([0b111110, rng.randrange(64)]) for _ in range(45)}
    table = spark.createDataFrame([(*pair, mask) for pair, mask in pairs.items()], "page_a long, page_b long, mask long")
    got = {r.day_index: r.n_pages for r in largest_component_by_day(table, days, scratch).collect()}
    assert got == {d: largest([p for p, mask in pairs.items() if mask >> d + 1 & 1]) for d in range(days)}


def test_day_without_pairs_has_no_component(spark, scratch):
    table = spark.createDataFrame([(1, 2, 0b010), (2, 3, 0b001)], "page_a long, page_b long, mask long")
    assert [tuple(r) for r in largest_component_by_day(table, 2, scratch).collect()] == [(0, 2)]


def test_growth_ends_at_the_updated_components(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    growth = change_queries.component_growth_daily(spark, root).orderBy("day").collect()
    sizes = change_queries.incremental_components(spark, root).groupBy("component_id").count()
    assert growth[-1].n_pages == sizes.agg({"count": "max"}).first()[0]


def test_growth_over_a_long_log_of_another_year(spark, scratch):
    """Made-up changes on four days over more than a hundred; each adds or removes one pair's second link."""
    ws = Workspace(spark, scratch)
    ws.write(spark.createDataFrame([(i, f"P{i}", 0, None, None) for i in range(1, 5)], PAGE), "page")
    ws.write(spark.createDataFrame([(i + 10, f"P{i}", 0) for i in range(1, 5)], LINKTARGET), "linktarget")
    ws.write(spark.createDataFrame([], REDIRECT), "redirect")
    ws.write(spark.createDataFrame([(1, 0, 12), (2, 0, 13), (3, 0, 14)], PAGELINKS), "pagelinks")
    first = dt.datetime(2024, 12, 30, 12, tzinfo=dt.timezone.utc)
    steps = [(0, 2, 11, "insert"), (70, 3, 12, "insert"), (70, 4, 13, "insert"), (119, 3, 12, "delete"), (120, 2, 11, "delete")]
    times = [first + dt.timedelta(days=d) for d, *_ in steps]
    log = [(k, a, 0, b, action, t, t) for k, ((_, a, b, action), t) in enumerate(zip(steps, times, strict=True))]
    ws.write(spark.createDataFrame(log, LINK_CHANGES), "link_changes")
    day = lambda n: first.date() + dt.timedelta(days=n)
    got = {r.day: r.n_pages for r in change_queries.component_growth_daily(spark, scratch).collect()}
    assert got == {day(0): 2, day(70): 4, day(119): 2, day(120): 2}
    pairs = sorted(tuple(r) for r in change_queries.new_mutual_pairs_daily(spark, scratch).collect())
    assert pairs == [(day(0), 1, 2), (day(70), 2, 3), (day(70), 3, 4)]
