"""Importance of pages in the link graph.

The rank of a page is the chance to be there for a reader who follows a random link with
probability ``damping`` and otherwise, or where there is no link, goes to any page.  Pages
without links only scale all ranks alike.  So ranks are proportional to the solution of
``total = 1 + received``, where a page passes ``damping`` of its total on to the pages it links to.

What is missing in this equation is passed on along the links, several times in one Spark job, and
then so much of each step is added to the totals that least is missing.  Links are stored in buckets,
so that a step only shuffles what pages pass on.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.sources.io import BucketedStore, LoopTable

#: How often what is missing is passed on in one Spark job.
STEPS = 5


def _sum(columns: list[Column]) -> Column:
    total = columns[0]
    for column in columns[1:]:
        total = total + column
    return total


def page_rank(edges: DataFrame, work_dir: str, damping: float = 0.85, tolerance: float = 0.001) -> DataFrame:
    """``(pageid, rank)`` for every page of distinct links ``(src, dst)``; ranks sum to 1.

    Every rank is within ``tolerance`` of the exact one, relative to it.  A page's limit is a small share
    of the mean of one and of what it receives when every total is one.  If no page misses more than its
    limit, every total is off by that share of the exact one at most.  Parts below a fifth of the limit
    wait on their page until more has come together.
    """
    if not 0 < damping < 1 or not 0 < tolerance < 1:
        raise ValueError("damping and tolerance must lie between 0 and 1")
    spark, root = edges.sparkSession, work_dir.rstrip("/")
    store = BucketedStore(spark, int(spark.conf.get("spark.sql.shuffle.partitions")))
    links = store.write(edges.select("src", "dst"), f"{root}/links.parquet", "src")

    def passed_on(pages: DataFrame, value: Column) -> DataFrame:
        sent = pages.select(F.col("pageid").alias("src"), (value * F.col("share")).cast("float").alias("part"))
        return links.join(sent, "src").groupBy(F.col("dst").alias("pageid")).agg(F.sum("part").alias("received"))

    out = links.groupBy(F.col("src").alias("pageid")).agg((F.lit(damping) / F.count(F.lit(1))).cast("float").alias("share"))
    start = out.join(passed_on(out, F.lit(1.0)), "pageid", "full").select("pageid", "share", F.coalesce("received", F.lit(0.0)).cast("float").alias("first"))
    table = LoopTable(f"{root}/ranks", store)
    state, found = table.write(start, pages=F.count(F.lit(1)), linking=F.count("share"))
    # With the same total everywhere, as much is missing on some pages as is too much on others.
    even = found["pages"] / (found["pages"] - damping * found["linking"]) if found["pages"] else 1.0
    state = state.select("pageid", "share", "first", F.lit(even).alias("total"), (1 - even + even * F.col("first")).alias("missing"))
    limit = 0.99 * tolerance / (2 + tolerance) * (1 + F.col("first")) / 2
    sent = lambda value: F.when(F.abs(value) > limit / STEPS, value).otherwise(0.0)
    names = ["missing", *(f"step_{k}" for k in range(1, STEPS + 1))]
    passed = [sent(F.col(name)) for name in names[:-1]]
    settled = [value - F.col(name) for value, name in zip(passed, names[1:], strict=True)]
    while True:
        every, here = state, state
        for before, name in zip(names, names[1:], strict=False):
            received = passed_on(here.where(F.abs(before) > limit / STEPS), F.col(before)).withColumnRenamed("received", name)
            here = state.select("pageid", "share", "first").join(received, "pageid")
            every = every.join(received, "pageid", "left")
        every = every.select("pageid", *(F.coalesce(c, F.lit(0.0)).cast("float").alias(c) for c in ("share", "first", "total", *names)))
        # Least squares: how much of each step to add.
        columns = [*settled, F.col("missing")]
        products = {f"p_{i}_{j}": F.sum(columns[i] * columns[j] / (1 + F.col("first"))) for i in range(STEPS) for j in range(i, STEPS + 1)}
        stored, found = table.write(every, **products)
        square = np.array([[found[f"p_{min(i, j)}_{max(i, j)}"] or 0.0 for j in range(STEPS)] for i in range(STEPS)])
        best = np.linalg.lstsq(square, np.array([found[f"p_{i}_{STEPS}"] or 0.0 for i in range(STEPS)]), rcond=1e-12)[0]
        # All of each step leaves less missing in any case, so the other choice must be at least as good.
        left = lambda shares: F.col("missing") - _sum([float(s) * c for s, c in zip(shares, settled, strict=True)])
        whole = [1.0] * STEPS
        sums = stored.agg(F.sum(F.abs(left(best))), F.sum(F.abs(left(whole)))).first()
        shares = best if (sums[0] or 0.0) <= (sums[1] or 0.0) else whole
        total = F.col("total") + _sum([float(s) * c for s, c in zip(shares, passed, strict=True)])
        state = stored.select("pageid", "share", "first", total.alias("total"), left(shares).alias("missing"))
        ranks = F.col("total") + F.col("missing")
        unsettled, whole_sum = state.agg(F.count_if(F.abs("missing") > limit), F.sum(ranks)).first()
        if not unsettled:
            ranked = state.select("pageid", (ranks / (whole_sum or 1.0)).alias("rank"))
            ranked, _ = LoopTable(f"{root}/result").write(ranked)
            store.close()
            return ranked
