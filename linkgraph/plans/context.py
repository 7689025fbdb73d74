"""Opening the dump tables and run folders for jobs addressed by location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkgraph.plans.pipeline import DumpTables
from linkgraph.schemas import GRAPH_INPUTS
from linkgraph.sources.io import Workspace, load_tables, new_run_dir


def dump_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> DumpTables:
    """The four graph tables under ``root`` with their declared schemas."""
    return DumpTables.from_dict(load_tables(spark, root, GRAPH_INPUTS, fmt))


def table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One dump table under ``root`` with its declared schema."""
    return Workspace(spark, root, fmt).read(name)


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run, under the session's checkpoint directory."""
    return new_run_dir(spark, label)
