"""Source and sink queries, and the jobs, addressed by the root of the dump tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkgraph.plans import graph_queries, jobs
from linkgraph.plans.context import dump_tables, run_folder, table
from linkgraph.schemas import PAGE, PAGELINKS
from linkgraph.sources.io import Workspace, read_jsonl, register_view, write_table


def parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """The page table read by name under ``root`` with its declared schema."""
    return Workspace(spark, root, "parquet").read("page", schema=PAGE)


def parquet_sink(spark: SparkSession, root: str, mode: str = "overwrite") -> DataFrame:
    """The redirect table written under a fresh root with ``mode``, read back."""
    out = Workspace(spark, run_folder(spark, "parquet-sink"), "parquet")
    redirect = table(spark, root, "redirect")
    out.write(redirect, "redirect", mode=mode)
    return out.read("redirect")


def jsonl_sink(spark: SparkSession, root: str, num_files: int | None = None) -> DataFrame:
    """The pagelinks table written as JSON Lines, read back with its declared schema."""
    path = f"{run_folder(spark, 'jsonl-sink')}/pagelinks.jsonl"
    write_table(table(spark, root, "pagelinks"), path, "jsonl", "overwrite", num_files)
    return read_jsonl(spark, path, PAGELINKS)


def named_view(spark: SparkSession, root: str, name: str = "linktarget", cache: bool = False) -> DataFrame:
    """The linktarget table registered as a view and queried by name."""
    return register_view(table(spark, root, "linktarget"), name, cache)


def materialize_stage(spark: SparkSession, root: str) -> DataFrame:
    """Mutual pairs stored as a stage and continued from the stored copy."""
    ws = Workspace(spark, run_folder(spark, "stage"), "parquet")
    return ws.materialize(graph_queries.mutual_links(spark, root), "mutual_links")


def link_graph_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole job on the tables under ``root``; returns the stored components."""
    result = jobs.run_link_graph_job(spark, root, run_folder(spark, "link-graph"))
    return result.components


def mutual_links_job(spark: SparkSession, root: str) -> DataFrame:
    """The first job; returns the stored symmetric pairs."""
    out = f"{run_folder(spark, 'mutual-links-job')}/mutual_links.parquet"
    return jobs.run_mutual_links_job(spark, root, out)


def components_from_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    """The second job on the mutual pairs of ``root``, written first as a pair table."""
    folder = run_folder(spark, "components-job")
    pairs_path = f"{folder}/mutual_links.parquet"
    write_table(graph_queries.mutual_links(spark, root), pairs_path)
    return jobs.run_components_job(spark, pairs_path, f"{folder}/out")


def graph_export_job(spark: SparkSession, root: str) -> DataFrame:
    """The link graph of ``root`` exported for graph tools; returns the stored links."""
    return jobs.run_graph_export(spark, dump_tables(spark, root), run_folder(spark, "graph-export")).read("links", infer=True)
