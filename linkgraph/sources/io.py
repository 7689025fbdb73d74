"""Reading and writing tables by name under a root location.

A :class:`Workspace` addresses every table as ``<root>/<name>.<ext>`` in one
format, Parquet (``.parquet``) or JSON Lines (``.jsonl``).  Reads use declared
schemas unless inference is asked for, so IDs stay 64-bit and column order in
the files does not matter.  A missing path is an error, never an empty table.

Run folders for snapshots and staged results live under the session's
checkpoint directory (``spark.checkpoint.dir``), the shared location a cluster
names for exactly this purpose.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from linkgraph.schemas import DUMP_TABLES

FORMATS = {"parquet": "parquet", "jsonl": "jsonl"}
SAVE_MODES = ("overwrite", "append", "errorifexists", "error", "ignore")


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read Parquet files at ``path``, with ``schema`` if given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_jsonl(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read JSON Lines at ``path``.

    With a schema, values that do not fit their declared type and absent fields
    read as NULL and extra fields are ignored.  Without one, Spark infers it:
    columns in name order, whole numbers as bigint, all-NULL fields dropped.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    num_files: int | None = None,
) -> None:
    """Write ``df`` to ``path`` with a save mode (overwrite by default).

    ``num_files`` fixes the file count through a shuffle; leave it unset for
    large tables so every task writes its own file.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {sorted(FORMATS)}")
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {SAVE_MODES}")
    if num_files is not None:
        if num_files < 1:
            raise ValueError("num_files must be at least 1")
        df = df.repartition(num_files)
    writer = df.write.mode(mode)
    if fmt == "parquet":
        writer.parquet(path)
    else:
        writer.json(path)


@dataclass
class Workspace:
    """Tables by name under ``root`` in one format."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"

    def __post_init__(self) -> None:
        if self.fmt not in FORMATS:
            raise ValueError(f"unknown format {self.fmt!r}; expected one of {sorted(FORMATS)}")
        self.root = self.root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{FORMATS[self.fmt]}"

    def read(self, name: str, schema: StructType | None = None, infer: bool = False) -> DataFrame:
        """Read table ``name``; dump tables get their declared schema by default."""
        if schema is None and not infer:
            schema = DUMP_TABLES.get(name)
        if self.fmt == "parquet":
            return read_parquet(self.spark, self.path(name), schema)
        return read_jsonl(self.spark, self.path(name), schema)

    def write(
        self, df: DataFrame, name: str, mode: str = "overwrite", num_files: int | None = None
    ) -> str:
        path = self.path(name)
        write_table(df, path, self.fmt, mode, num_files)
        return path

    def materialize(self, df: DataFrame, name: str, num_files: int | None = None) -> DataFrame:
        """Store ``df`` as table ``name`` and continue from the stored copy.

        The returned frame reads the files, so later steps neither recompute
        ``df`` nor see later changes to its sources.
        """
        self.write(df, name, "overwrite", num_files)
        return self.read(name, schema=df.schema)

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))


def register_view(df: DataFrame, name: str, cache: bool = False) -> DataFrame:
    """Register ``df`` as temp view ``name`` (replacing any earlier one) and return it by name."""
    if cache:
        df = df.persist()
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def load_tables(
    spark: SparkSession, root: str, names: tuple[str, ...], fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """Open dump tables ``names`` under ``root`` with their declared schemas."""
    ws = Workspace(spark, root, fmt)
    return {name: ws.read(name) for name in names}


class BucketedStore:
    """Tables written in buckets by some columns, so joins on them need no shuffle of the stored side.

    Each table is written to a path the caller chooses and registered in the
    session catalog under a unique name; reading it by name gives Spark its
    bucket layout.  Two tables bucketed by their join keys into the same
    number of buckets join without an exchange.  ``close`` drops the catalog
    entries and leaves the files.
    """

    def __init__(self, spark: SparkSession, buckets: int) -> None:
        if buckets < 1:
            raise ValueError("buckets must be at least 1")
        self.spark = spark
        self.buckets = buckets
        self._prefix = f"linkgraph_{uuid.uuid4().hex[:12]}"
        self._names: list[str] = []

    def write(self, df: DataFrame, path: str, *columns: str) -> DataFrame:
        name = f"{self._prefix}_{len(self._names)}"
        # Rows go to their bucket's task first, so each bucket is one file.
        (
            df.repartition(self.buckets, *columns)
            .write.mode("overwrite")
            .format("parquet")
            .bucketBy(self.buckets, *columns)
            .option("path", path)
            .saveAsTable(name)
        )
        self._names.append(name)
        return self.spark.table(name)

    def close(self) -> None:
        for name in self._names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self._names.clear()


class LoopTable:
    """A table that a loop rewrites: each version is written and read back, and the one before it is removed.

    A lost executor so costs a round at most, whatever came before.  With a ``store``, versions
    are kept in buckets by ``column``, and a loop that joins them by it need not shuffle them.
    """

    def __init__(self, folder: str, store: BucketedStore | None = None, column: str = "pageid") -> None:
        self.folder, self.versions, self.store, self.column = folder.rstrip("/"), 0, store, column

    def write(self, df: DataFrame, **figures: Column) -> tuple[DataFrame, dict]:
        """Store the next version; ``figures`` are aggregates over its rows, taken while it is written."""
        found = Observation()
        if self.store:
            # Dealt before the figures are taken, as Spark gives none for an empty table that is dealt afterwards.
            df = df.repartition(self.store.buckets, self.column)
        if figures:
            df = df.observe(found, *[value.alias(name) for name, value in figures.items()])
        self.versions += 1
        path = f"{self.folder}/version_{self.versions}.parquet"
        if self.store:
            stored = self.store.write(df, path, self.column)
        else:
            write_table(df, path)
            stored = read_parquet(df.sparkSession, path, df.schema)
        if self.versions > 1:
            remove_own_path(df.sparkSession, f"{self.folder}/version_{self.versions - 1}.parquet")
        return stored, found.get if figures else {}


# --- locations -------------------------------------------------------------


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    ``spark.checkpoint.dir`` names it on a cluster, where it must be set.  A local
    session without one gets a folder under the SQL warehouse directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/linkgraph-checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's outputs, under the checkpoint directory."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


# --- file-system helpers through the Hadoop API ------------------------------


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it does not exist."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
