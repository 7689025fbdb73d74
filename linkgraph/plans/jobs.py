"""Batch jobs that read and write tables by location.

* :func:`run_link_graph_job` is the whole job: read the four dump tables with
  declared schemas, report empty inputs, find mutual links, store them, label
  their components with periodic snapshots, store the labels and report the
  largest components.
* :func:`run_mutual_links_job` is the first job as originally written: mutual
  links across all namespaces, keyed by link-target ID, in both orientations.
* :func:`run_components_job` is the second job: components of a stored pair
  table.
* :func:`run_dump_import` loads SQL dump files into typed tables.
* :func:`run_graph_export` writes the link graph with pages numbered from 0, as graph tools need it.

Every job takes its input and output locations as arguments and returns the
stored results, read back from the files it wrote.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.operators.links import number_in_order
from linkgraph.operators.reports import component_sizes, input_check, largest_components, proper_edges
from linkgraph.operators.stars import Snapshots, StarRun, run_stars
from linkgraph.plans import pipeline
from linkgraph.schemas import DUMP_TABLES, GRAPH_INPUTS, PAIRS
from linkgraph.sources.io import Workspace, load_tables
from linkgraph.sources.sql_dump import read_sql_dump


@dataclass
class LinkGraphJobResult:
    input_check: DataFrame
    pairs: DataFrame
    components: DataFrame
    largest: DataFrame
    run: StarRun
    output: Workspace


def run_link_graph_job(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    fmt: str = "parquet",
    input_fmt: str | None = None,
    checkpoint_interval: int = 3,
    top_k: int = 20,
    resume: bool = False,
) -> LinkGraphJobResult:
    """Whole job from the four dump tables to stored pairs, components and report.

    Outputs under ``output_root`` (in ``fmt``): ``input_check``,
    ``mutual_links`` (page_a, page_b), ``components`` (pageid, component_id),
    ``largest_components``, and label snapshots under ``snapshots``.  With ``resume``, labelling
    goes on from the latest snapshot that a stopped job with the same pairs left there.  An empty
    redirect table means no rewriting; any other empty input gives empty
    outputs, never a failure.
    """
    tables = load_tables(spark, input_root, GRAPH_INPUTS, input_fmt or fmt)
    out = Workspace(spark, output_root, fmt)
    checked = out.materialize(input_check(tables), "input_check")
    pairs = out.materialize(pipeline.mutual_links(pipeline.DumpTables.from_dict(tables)), "mutual_links")
    run = run_stars(pairs, f"{out.root}/work", keep=Snapshots(f"{out.root}/snapshots", checkpoint_interval, fmt, resume))
    components = out.materialize(run.labels.withColumnRenamed("vertex", "pageid"), "components")
    largest = out.materialize(largest_components(component_sizes(components), top_k), "largest_components")
    return LinkGraphJobResult(checked, pairs, components, largest, run, out)


def run_mutual_links_job(
    spark: SparkSession, input_root: str, output_path: str, input_fmt: str = "parquet"
) -> DataFrame:
    """First job: symmetric mutual links keyed by link-target ID, written as Parquet.

    Link targets resolve in any namespace, redirects into the main namespace
    rewrite both ends once, and the target end keeps its link-target ID.
    The pairs table at ``output_path`` is overwritten and read back.
    """
    tables = pipeline.DumpTables.from_dict(load_tables(spark, input_root, GRAPH_INPUTS, input_fmt))
    result = pipeline.mutual_links_symmetric(tables, namespaces=None, target_key="lt_id")
    result.write.mode("overwrite").parquet(output_path)
    return spark.read.schema(PAIRS).parquet(output_path)


def run_components_job(
    spark: SparkSession,
    pairs_path: str,
    output_root: str,
    checkpoint_interval: int = 3,
    fmt: str = "parquet",
    resume: bool = False,
) -> DataFrame:
    """Second job: components of the pair table stored at ``pairs_path`` (Parquet).

    Pairs with a NULL end are dropped; orientation and repeats do not matter.
    Labels are snapshotted under ``<output_root>/snapshots`` and the final
    table is written to ``components`` under ``output_root``.
    """
    pairs = spark.read.schema(PAIRS).parquet(pairs_path)
    out = Workspace(spark, output_root, fmt)
    run = run_stars(pairs, f"{out.root}/work", keep=Snapshots(f"{out.root}/snapshots", checkpoint_interval, fmt, resume))
    return out.materialize(run.labels.withColumnRenamed("vertex", "pageid"), "components")


def run_dump_import(spark: SparkSession, dumps: dict[str, str], output_root: str, fmt: str = "parquet") -> Workspace:
    """Store the tables of SQL dump files under ``output_root`` with their declared schemas.

    ``dumps`` maps a dump table's name to its file or folder.
    """
    out = Workspace(spark, output_root, fmt)
    for name, path in dumps.items():
        out.write(read_sql_dump(spark, path, name, DUMP_TABLES[name]), name)
    return out


def run_graph_export(spark: SparkSession, tables: pipeline.DumpTables, output_root: str) -> Workspace:
    """Write ``nodes`` (node, pageid, title) and ``links`` (source_node, target_node) under ``output_root``.

    Nodes are the pages at either end of a link between different pages, redirects applied, numbered
    from 0 without gaps in ascending order of their IDs.  The title is NULL where no page has the ID.
    """
    out = Workspace(spark, output_root)
    links = out.materialize(proper_edges(pipeline.graph_edges(tables)), "work/links")
    pages = links.select(F.explode(F.array("src", "dst")).alias("pageid")).distinct()
    numbered = out.materialize(number_in_order(pages, "pageid", "node", f"{out.root}/work"), "work/numbered")
    titles = tables.page.groupBy(F.col("page_id").alias("pageid")).agg(F.min("page_title").alias("title"))
    out.write(numbered.join(titles, "pageid", "left").select("node", "pageid", "title"), "nodes")
    source, target = (numbered.select(F.col("pageid").alias(end), F.col("node").alias(name)) for end, name in (("src", "source_node"), ("dst", "target_node")))
    out.write(links.join(source, "src").join(target, "dst").select("source_node", "target_node"), "links")
    return out
