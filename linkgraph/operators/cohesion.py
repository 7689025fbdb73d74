"""How closely the pages of the mutual-link graph hang together.

All functions take ``pairs`` with distinct ``(page_a, page_b)``, both known and different.
Loops over rounds store the edges in buckets once, so that a round only shuffles what pages
send to their partners.  A task keeps counts by value of these, not the values themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.operators.components import propagate_to_end
from linkgraph.operators.pairs import undirected_edges
from linkgraph.sources.io import BucketedStore, LoopTable, Workspace


def _bucketed_edges(pairs: DataFrame, work_dir: str) -> tuple[DataFrame, BucketedStore]:
    """Both directions of all pairs in buckets by ``source_vertex``, and the store to close after the last round."""
    spark = pairs.sparkSession
    store = BucketedStore(spark, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ends = [F.struct(F.col(a).alias("source_vertex"), F.col(b).alias("target_vertex")) for a, b in (("page_a", "page_b"), ("page_b", "page_a"))]
    both = pairs.select(F.inline(F.array(*ends)))
    return store.write(both, f"{work_dir.rstrip('/')}/edges.parquet", "source_vertex"), store


def communities(pairs: DataFrame, work_dir: str, rounds: int = 20) -> DataFrame:
    """``(pageid, community_id)`` by majority label propagation.

    Every page begins with its own ID as label.  In each round all pages take the label held most
    often among their partners and themselves, of equals the smallest.  Stops early once a
    round changes nothing.
    """
    edges, store = _bucketed_edges(pairs, work_dir)
    table = LoopTable(f"{work_dir.rstrip('/')}/labels")
    labels, _ = table.write(edges.select(F.col("source_vertex").alias("pageid")).distinct().withColumn("community_id", F.col("pageid")))
    for _ in range(rounds):
        sent = edges.join(labels.withColumnRenamed("pageid", "source_vertex"), "source_vertex")
        # One shuffle by page serves the counts, the choice and the page's own label.
        held = sent.select(F.col("target_vertex").alias("pageid"), "community_id").repartition("pageid")
        counted = held.groupBy("pageid", "community_id").agg(F.count(F.lit(1)).alias("n"))
        before = labels.withColumnRenamed("community_id", "own")
        n = F.col("n") + F.when(F.col("own") == F.col("community_id"), 1).otherwise(0)
        most = F.max(F.struct(n.alias("n"), (-F.col("community_id")).alias("label")))
        best = counted.join(before, "pageid").groupBy("pageid", "own").agg(most.alias("most"))
        # Where no partner has the page's own label, that is held once.
        most = F.greatest("most", F.struct(F.lit(1).cast("long").alias("n"), (-F.col("own")).alias("label")))
        taken = best.select("pageid", (-most["label"]).alias("community_id"), "own")
        labels, found = table.write(taken, changed=F.count_if(F.col("own") != F.col("community_id")))
        labels = labels.drop("own")
        if not found["changed"]:
            break
    store.close()
    return labels


def core_numbers(pairs: DataFrame, work_dir: str) -> DataFrame:
    """``(pageid, core_number)``: the largest k for which the page is in a set where all have k partners or more.

    A page's number of partners is an upper bound.  A better one is the largest k such that k
    partners have bounds of k or more.  Bounds that no longer sink are the core numbers.
    """
    edges, store = _bucketed_edges(pairs, work_dir)
    table = LoopTable(f"{work_dir.rstrip('/')}/bounds")
    bounds, _ = table.write(edges.groupBy(F.col("source_vertex").alias("pageid")).agg(F.count(F.lit(1)).alias("core_number")))
    while True:
        partner = bounds.select(F.col("pageid").alias("source_vertex"), F.col("core_number").alias("theirs"))
        own = bounds.select(F.col("pageid").alias("target_vertex"), F.col("core_number").alias("own"))
        value = F.least("theirs", "own").alias("value")
        counted = (
            edges.join(partner, "source_vertex")
            .select("target_vertex", "theirs")
            .repartition("target_vertex")  # serves the join and both groupings
            .join(own, "target_vertex")
            .groupBy(F.col("target_vertex").alias("pageid"), "own", value)
            .agg(F.count(F.lit(1)).alias("n"))
        )
        # The largest value that as many partners reach, from the highest value down.
        steps = F.reverse(F.sort_array(F.collect_list(F.struct("value", "n"))))
        begin = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("best"))

        def reach(state, step):
            n = state["n"] + step["n"]
            return F.struct(n.alias("n"), F.greatest(state["best"], F.least(n, step["value"])).alias("best"))

        sunk = counted.groupBy("pageid", "own").agg(F.aggregate(steps, begin, reach, lambda state: state["best"]).alias("core_number"))
        bounds, found = table.write(sunk, changed=F.count_if(F.col("own") != F.col("core_number")))
        bounds = bounds.drop("own")
        if not found["changed"]:
            store.close()
            return bounds


def triangles(pairs: DataFrame, work_dir: str) -> DataFrame:
    """``(pageid, n_triangles, clustering)``: how many pairs of a page's partners are partners too, and which share.

    ``clustering`` is NULL for a page with one partner.  Every pair points to the page with more
    partners, so even a hub points to few pages, and only pages that one page points to are combined.
    """
    ws = Workspace(pairs.sparkSession, work_dir)
    edges = undirected_edges(pairs)
    degrees = ws.materialize(edges.groupBy(F.col("source_vertex").alias("pageid")).agg(F.count(F.lit(1)).alias("degree")), "degrees")
    a, b = (degrees.select(F.col("pageid").alias(end), F.struct("degree", "pageid").alias(f"{end}_rank")) for end in ("page_a", "page_b"))
    ranked = pairs.join(a, "page_a").join(b, "page_b")
    low, high = F.least("page_a_rank", "page_b_rank"), F.greatest("page_a_rank", "page_b_rank")
    pointed = ws.materialize(ranked.select(low["pageid"].alias("low"), high["pageid"].alias("high"), high.alias("rank")), "pointed")
    one = pointed.select("low", F.col("high").alias("middle"), F.col("rank").alias("middle_rank"))
    wedges = one.join(pointed, "low").where(F.col("middle_rank") < F.col("rank")).select("low", "middle", "high")
    closing = pointed.select(F.col("low").alias("middle"), "high")
    found = wedges.join(closing, ["middle", "high"]).select(F.explode(F.array("low", "middle", "high")).alias("pageid"))
    counts = found.groupBy("pageid").agg(F.count(F.lit(1)).alias("n"))
    n, possible = F.coalesce("n", F.lit(0)), F.col("degree") * (F.col("degree") - 1) / 2
    return degrees.join(counts, "pageid", "left").select("pageid", n.alias("n_triangles"), F.try_divide(n, possible).alias("clustering"))


def bridges(pairs: DataFrame, work_dir: str) -> DataFrame:
    """``(page_a, page_b, n_cut_off)``: pairs whose loss splits a component, and the pages in the smaller part.

    The shortest ways to each component's smallest page form a tree.  Every pair outside it gets
    a random mark, which both its pages carry, and marks are combined from the leaves up so that
    those of pairs inside a subtree cancel out.  The pair above a subtree is a bridge if no mark
    is left, as then no other pair leads out.  Marks have 128 bits, so a false one is as good as
    impossible.  The tree takes one round for each of its levels.
    """
    ws = Workspace(pairs.sparkSession, work_dir)
    pairs = ws.materialize(pairs.select("page_a", "page_b"), "bridge_pairs")
    run = propagate_to_end(pairs, f"{ws.root}/levels")
    levels = run.labels.withColumnRenamed("settle_round", "level")
    own = levels.select(F.col("pageid").alias("source_vertex"), F.col("level").alias("own"))
    above = levels.select(F.col("pageid").alias("target_vertex"), F.col("level").alias("theirs"))
    up = undirected_edges(pairs).join(own, "source_vertex").join(above, "target_vertex").where("theirs = own - 1")
    parents = ws.materialize(up.groupBy(F.col("source_vertex").alias("pageid")).agg(F.min("target_vertex").alias("parent")), "parents")
    tree = parents.select(F.least("pageid", "parent").alias("page_a"), F.greatest("pageid", "parent").alias("page_b"))
    marks = [F.xxhash64("page_a", "page_b", F.lit(k)).alias(f"mark_{k}") for k in (1, 2)]
    others = pairs.join(tree, ["page_a", "page_b"], "left_anti").select(F.explode(F.array("page_a", "page_b")).alias("pageid"), *marks)
    carried = others.groupBy("pageid").agg(*(F.bit_xor(f"mark_{k}").alias(f"mark_{k}") for k in (1, 2)))
    zero = F.lit(0).cast("long")
    start = (
        levels.join(parents, "pageid", "left")
        .join(carried, "pageid", "left")
        .select("pageid", "parent", "component_id", "level", *(F.coalesce(f"mark_{k}", zero).alias(f"mark_{k}") for k in (1, 2)))
    )
    start = ws.materialize(start.withColumn("pages", F.lit(1).cast("long")), "tree")
    columns = ["pages", "mark_1", "mark_2"]
    sums = [F.sum("pages").alias("pages"), F.bit_xor("mark_1").alias("mark_1"), F.bit_xor("mark_2").alias("mark_2")]
    below, done = None, []
    for level in range(len(run.trace) - 1, -1, -1):
        here = start.where(F.col("level") == level)
        if below is not None:
            passed = below.select(F.col("parent").alias("pageid"), *columns)
            summed = here.select("pageid", *columns).unionByName(passed).groupBy("pageid").agg(*sums)
            here = here.drop(*columns).join(summed, "pageid")
        below = ws.materialize(here.select(*start.columns), f"level_{level}")
        done.append(f"{ws.root}/level_{level}.parquet")
    every = pairs.sparkSession.read.schema(start.schema).parquet(*done)
    sizes = every.where("parent is null").select("component_id", F.col("pages").alias("whole"))
    cut = every.where("parent is not null and mark_1 = 0 and mark_2 = 0").join(sizes, "component_id")
    return cut.select(
        F.least("pageid", "parent").alias("page_a"),
        F.greatest("pageid", "parent").alias("page_b"),
        F.least("pages", F.col("whole") - F.col("pages")).alias("n_cut_off"),
    )
