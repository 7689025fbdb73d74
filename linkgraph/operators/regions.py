"""The large-scale shape of the directed link graph: strong components and what leads to and from the core.

Links are stored in buckets, once by each end, and so are the pages' labels.  A round then only
shuffles what pages send along their links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.sources.io import BucketedStore, LoopTable, Workspace


def _turned(links: DataFrame) -> DataFrame:
    return links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def spread(links: DataFrame, labels: DataFrame, work_dir: str, store: BucketedStore) -> DataFrame:
    """``(pageid, label)``: the smallest label among a page and all pages it can be reached from.

    ``links`` has ``(src, dst)``; ``labels`` has every page, with NULL for one without a label.
    Pages that are not in ``labels`` are passed by.  Each round sends on the labels that the round
    before lowered.
    """
    table = LoopTable(work_dir, store)
    state, found = table.write(
        labels.select("pageid", "label", F.col("label").isNotNull().alias("changed")), changed=F.count_if("changed")
    )
    while found["changed"]:
        sent = state.where("changed").select(F.col("pageid").alias("src"), "label")
        received = links.join(sent, "src").groupBy(F.col("dst").alias("pageid")).agg(F.min("label").alias("_received"))
        lower = F.coalesce(F.col("_received") < F.col("label"), F.col("_received").isNotNull())
        joined = state.drop("changed").join(received, "pageid", "left")
        state, found = table.write(
            joined.select("pageid", F.least("label", "_received").alias("label"), lower.alias("changed")), changed=F.count_if("changed")
        )
    return state.select("pageid", "label")


def lead_back(back: DataFrame, first: DataFrame, work_dir: str, store: BucketedStore) -> DataFrame:
    """``(pageid, label, member)``: whether the page leads back to the page that is its label.

    ``first`` is what :func:`spread` found from pages labelled with their own IDs, and ``back`` has the
    links turned round.  A page's label is never smaller than those of the pages it links to.  So it
    leads back if the largest label among those of them that do is its own.  Every page sends once.
    """
    table = LoopTable(work_dir, store)
    root = F.coalesce(F.col("pageid") == F.col("label"), F.lit(False))
    state, found = table.write(first.select("pageid", "label", root.alias("member"), root.alias("changed")), changed=F.count_if("changed"))
    while found["changed"]:
        sent = state.where("changed").select(F.col("pageid").alias("src"), "label")
        received = back.join(sent, "src").groupBy(F.col("dst").alias("pageid")).agg(F.max("label").alias("_received"))
        joined = state.drop("changed").join(received, "pageid", "left")
        new = ~F.col("member") & F.coalesce(F.col("_received") == F.col("label"), F.lit(False))
        state, found = table.write(
            joined.select("pageid", "label", (F.col("member") | new).alias("member"), new.alias("changed")), changed=F.count_if("changed")
        )
    return state.drop("changed")


def strong_components(links: DataFrame, work_dir: str, store: BucketedStore) -> DataFrame:
    """``(pageid, component_id)`` of every page that can return to itself over another; the rest stand alone.

    ``links`` has distinct ``(src, dst)`` with different ends.  Every page first gets the smallest
    page that leads to it.  Pages with the same one that also lead back to it are its strong
    component.  Links between different ones belong to none, so the search goes on in the links
    that are left.  Pages without a link in or out can't return and are dropped at once.
    """
    ws, turn, found = Workspace(links.sparkSession, work_dir), 0, []
    table = LoopTable(f"{ws.root}/links")
    while True:
        turn += 1
        for _ in range(2):
            links = links.join(links.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
            links = links.join(links.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi")
        links, left = table.write(links.select("src", "dst"), n=F.count(F.lit(1)))
        if not left["n"]:
            break
        pages = links.select(F.explode(F.array("src", "dst")).alias("pageid")).distinct()
        first = spread(links, pages.withColumn("label", F.col("pageid")), f"{ws.root}/forward_{turn}", store)
        state = lead_back(_turned(links), first, f"{ws.root}/back_{turn}", store)
        members = state.where("member").select("pageid", F.col("label").alias("component_id"))
        ws.write(members, f"found_{turn}")
        found.append(f"{ws.root}/found_{turn}.parquet")
        links = _among(links, state.where("not member"))
    if not found:
        return links.select(F.col("src").alias("pageid"), F.col("dst").alias("component_id"))
    return links.sparkSession.read.parquet(*found)


def _among(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Links between ``pages`` that have the same label, or none."""
    a, b = (pages.select(F.col("pageid").alias(end), F.col("label").alias(f"{end}_label")) for end in ("src", "dst"))
    return links.join(a, "src").join(b, "dst").where("src_label <=> dst_label").select("src", "dst")


def link_graph_regions(edges: DataFrame, work_dir: str) -> DataFrame:
    """``(pageid, component_id, region)`` for every page of distinct links ``(src, dst)``.

    ``component_id`` is the smallest page of the strong component.  The component with most pages,
    of equals that with the smallest ID, is the ``core``; other pages lead to it (``in``), can be
    reached from it (``out``), or neither (``other``).

    The strong components of the pages with most links are found first, in few rounds and without
    labels that are replaced later.  They mostly are the large ones, so that few links are left to search.
    """
    spark = edges.sparkSession
    ws, store = Workspace(spark, work_dir), BucketedStore(spark, int(spark.conf.get("spark.sql.shuffle.partitions")))
    links = store.write(edges.select("src", "dst"), ws.path("links"), "src")
    back = store.write(_turned(links), ws.path("back"), "src")
    n_out, n_in = (x.groupBy(F.col("src").alias("pageid")).agg(F.count(F.lit(1)).alias(n)) for x, n in ((links, "n_out"), (back, "n_in")))
    passed = F.least(F.coalesce("n_out", F.lit(0)), F.coalesce("n_in", F.lit(0))).alias("passed")
    pages, most = LoopTable(f"{ws.root}/pages", store).write(n_out.join(n_in, "pageid", "full").select("pageid", passed), most=F.max("passed"))
    hub = F.when((F.col("passed") > 0) & (F.col("passed") >= (most["most"] or 0) / 2), F.col("pageid"))
    first = spread(links, pages.select("pageid", hub.alias("label")), f"{ws.root}/from_hubs", store)
    state = lead_back(back, first, f"{ws.root}/to_hubs", store)
    strong = strong_components(_among(links, state.where("not member")), f"{ws.root}/strong", store)
    lowest = state.where("member").groupBy("label").agg(F.min("pageid").alias("lowest"))
    own = F.coalesce("component_id", "lowest", "pageid").alias("component_id")
    known = state.select("pageid", F.when(F.col("member"), F.col("label")).alias("label")).join(lowest, "label", "left")
    pages, _ = LoopTable(f"{ws.root}/components", store).write(known.join(strong, "pageid", "left").select("pageid", own))
    sizes = pages.groupBy("component_id").agg(F.count(F.lit(1)).alias("n"))
    core = sizes.orderBy(F.desc("n"), "component_id").select("component_id").first()
    if core is None:
        store.close()
        return ws.materialize(pages.withColumn("region", F.lit("other")), "regions")
    inside, outside = pages.where(F.col("component_id") == core[0]), pages.where(F.col("component_id") != core[0])
    result = pages
    for name, ahead, behind in (("after", links, back), ("before", back, links)):
        # Only links that end outside the core can lead on from it.
        onward = _turned(behind.join(outside.select(F.col("pageid").alias("src")), "src"))
        onward = store.write(onward, ws.path(f"{name}_links"), "src")
        next_to = onward.join(inside.select(F.col("pageid").alias("src")), "src").select(F.col("dst").alias("pageid"), F.lit(1).alias("label")).distinct()
        reached = spread(onward, outside.select("pageid").join(next_to, "pageid", "left"), f"{ws.root}/{name}", store)
        result = result.join(reached.withColumnRenamed("label", name), "pageid", "left")
    region = (
        F.when(F.col("component_id") == core[0], "core").when(F.col("before") == 1, "in").when(F.col("after") == 1, "out").otherwise("other")
    )
    result = ws.materialize(result.select("pageid", "component_id", region.alias("region")), "regions")
    store.close()
    return result
