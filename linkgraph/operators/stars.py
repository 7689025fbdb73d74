"""Connected components by turning every component into a star around its smallest vertex.

Each round rewrites the edge list twice: first every vertex passes its smallest
neighbour to its larger neighbours, then every vertex passes its smallest
neighbour to its smaller ones.  Both steps keep components connected, and the
edge list stops changing exactly when each component is a star.  The number of
rounds grows with the logarithm of a component's size, whatever its diameter:
a path of 10,000 vertices with random IDs takes 12.

A vertex's minimum is joined back as a side with one row for each vertex, so adaptive
execution can split the edges of a star's centre over many tasks.

Every vertex's label is the smallest it is linked to.  The whole state of a run is its edge
list, so a stored edge list is a snapshot of the labels, and a stopped run goes on from it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkgraph.sources.io import Workspace, is_complete, list_children, read_parquet, remove_own_path, write_table


class ComponentsDidNotConverge(RuntimeError):
    """A run needs more rounds than its cap allows; no labels are returned."""


def _pass_to_larger(edges: DataFrame) -> DataFrame:
    """Link every vertex's larger neighbours to the smallest vertex among it and its neighbours."""
    # A vertex without a smaller neighbour is the smallest itself.
    smallest = edges.groupBy(F.col("high").alias("_v")).agg(F.min("low").alias("_m"))
    passed = edges.join(smallest, edges.low == smallest._v, "left").select("high", F.coalesce("_m", "low").alias("low"))
    # Dealt by the vertex that the next step groups and joins by, so that one shuffle serves all of it.
    return passed.repartition("high").distinct()


def _pass_to_smaller(edges: DataFrame) -> DataFrame:
    """Link every vertex and its smaller neighbours to the smallest of them, and that to itself."""
    smallest = edges.groupBy(F.col("high").alias("_v")).agg(F.min("low").alias("_m"))
    moved = (
        edges.join(smallest, edges.high == smallest._v)
        .where("low != _m")
        .select(F.col("low").alias("high"), F.col("_m").alias("low"))
    )
    own = smallest.select(F.explode(F.array("_v", "_m")).alias("high"), F.col("_m").alias("low"))
    return moved.unionByName(own).distinct()


_SNAPSHOT_NAME = re.compile(r"iteration_(\d+)\.(parquet|jsonl)")


def latest_snapshot(spark: SparkSession, folder: str, fmt: str = "parquet") -> int | None:
    """Round of the latest completely written snapshot in ``folder``."""
    found = [(_SNAPSHOT_NAME.fullmatch(name), name) for name in list_children(spark, folder)]
    rounds = [int(m[1]) for m, name in found if m and m[2] == fmt and is_complete(spark, f"{folder}/{name}")]
    return max(rounds, default=None)


@dataclass
class Snapshots:
    """Where a run keeps its labels: after every ``interval`` rounds and at the end, each round's under its own name.

    Snapshots of a graph lie in a folder named for its edges, so those of other graphs
    are never read.  With ``resume``, a run goes on from the latest complete one.
    """

    root: str
    interval: int = 3
    fmt: str = "parquet"
    resume: bool = False

    def __post_init__(self) -> None:
        if self.interval < 1:
            raise ValueError("the snapshot interval must be at least 1")


@dataclass
class StarRun:
    """``labels`` has ``(vertex, component_id)``; ``rounds`` counts those of stopped runs that this one continued."""

    labels: DataFrame
    rounds: int
    snapshot_folder: str | None = None
    resumed_from: int | None = None
    snapshots: list[int] = field(default_factory=list)


def run_stars(
    edges: DataFrame,
    work_dir: str,
    first: str = "page_a",
    second: str = "page_b",
    keep: Snapshots | None = None,
    max_rounds: int | None = None,
) -> StarRun:
    """Label every vertex of an edge list with the smallest vertex of its component.

    Edges may repeat, point either way, join a vertex to itself or have a NULL end; the last
    kind is dropped.  Every round's edge list is written and read back, so a lost executor
    recomputes one round.  Lists under ``work_dir`` are removed once the next one is written,
    snapshots stay.  A run that is not finished after ``max_rounds`` raises
    :class:`ComponentsDidNotConverge`.
    """
    if max_rounds is not None and max_rounds < 1:
        raise ValueError("max_rounds must be at least 1")
    spark, work = edges.sparkSession, work_dir.rstrip("/")
    a, b = F.col(first), F.col(second)

    def stored(df: DataFrame, path: str, fmt: str = "parquet") -> tuple:
        """Write ``df`` and return its number of rows and a hash of them."""
        state = Observation()
        row = F.xxhash64("pageid", "component_id")
        write_table(df.observe(state, F.count(F.lit(1)).alias("n"), F.bit_xor(row).alias("h")), path, fmt)
        return state.get["n"], state.get["h"]

    start = f"{work}/start.parquet"
    ends = edges.where(a.isNotNull() & b.isNotNull()).select(F.greatest(a, b).alias("pageid"), F.least(a, b).alias("component_id"))
    seen = stored(ends.distinct(), start)
    given = read_parquet(spark, start, ends.schema)
    run, current, scratch = StarRun(given, 0), given, None
    if keep:
        run.snapshot_folder = f"{keep.root.rstrip('/')}/input_{seen[0]}-{(seen[1] or 0) & (1 << 64) - 1:016x}"
        named = Workspace(spark, run.snapshot_folder, keep.fmt)
        if keep.resume:
            run.resumed_from = latest_snapshot(spark, run.snapshot_folder, keep.fmt)
        if run.resumed_from is not None:
            run.rounds = run.resumed_from
            current = named.read(f"iteration_{run.rounds}", ends.schema)
    done = False
    while not done:
        if max_rounds is not None and run.rounds >= max_rounds:
            raise ComponentsDidNotConverge(f"labels may still change after {run.rounds} rounds")
        run.rounds += 1
        links = current.where("pageid != component_id").toDF("high", "low")
        rewritten = _pass_to_smaller(_pass_to_larger(links)).toDF("pageid", "component_id")
        name, before = f"iteration_{run.rounds}", scratch
        if keep and run.rounds % keep.interval == 0:
            now, scratch = stored(rewritten, named.path(name), keep.fmt), None
            run.snapshots.append(run.rounds)
            current = named.read(name, ends.schema)
        else:
            scratch = f"{work}/{name}.parquet"
            now = stored(rewritten, scratch)
            current = read_parquet(spark, scratch, ends.schema)
        if before:
            remove_own_path(spark, before)
        done, seen = now == seen or not now[0], now
    if keep and run.rounds not in run.snapshots:
        current = named.materialize(current, name)
        run.snapshots.append(run.rounds)
    # Vertices that are only joined to themselves take no part in the rounds.
    alone = given.where("pageid = component_id").join(current.select("pageid"), "pageid", "left_anti")
    run.labels = current.unionByName(alone).withColumnRenamed("pageid", "vertex")
    return run


def star_components(edges: DataFrame, work_dir: str, first: str = "page_a", second: str = "page_b") -> tuple[DataFrame, int]:
    """``(vertex, component_id)`` for every vertex of an edge list, and the rounds it took; see :func:`run_stars`."""
    run = run_stars(edges, work_dir, first, second)
    return run.labels, run.rounds
