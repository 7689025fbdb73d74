"""Reciprocal pairs and the undirected pair graph.

Reciprocity is found by aggregation rather than a self-join: edges are keyed
by their unordered end pair ``(least, greatest)`` and a group is a pair when it
holds both directions.  That is one shuffle with map-side combining, and a
repeated edge costs a counter instead of multiplying join output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def non_null_pairs(df: DataFrame, first: str = "page_a", second: str = "page_b") -> DataFrame:
    """Rows whose two end columns are both non-NULL; nothing else is removed."""
    return df.where(F.col(first).isNotNull() & F.col(second).isNotNull())


def distinct_edges(df: DataFrame) -> DataFrame:
    """Remove repeated rows; NULL counts as a value."""
    return df.distinct()


def canonical_pairs(pairs: DataFrame, first: str = "page_a", second: str = "page_b") -> DataFrame:
    """Keep one orientation (``first < second``) of a symmetric pair table.

    Self-pairs and reversed rows go; the input is expected to hold each ordered
    row once, as :func:`reciprocal_pairs_symmetric` gives it.
    """
    return pairs.where(F.col(first) < F.col(second)).select(
        F.col(first).alias("page_a"), F.col(second).alias("page_b")
    )


def _direction_flags(edges: DataFrame, src: str, dst: str) -> DataFrame:
    e = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
    return e.groupBy(
        F.least(src, dst).alias("lo"), F.greatest(src, dst).alias("hi")
    ).agg(
        F.bool_or(F.col(src) < F.col(dst)).alias("up"),
        F.bool_or(F.col(src) > F.col(dst)).alias("down"),
    )


def reciprocal_pairs(edges: DataFrame, src: str = "source_final", dst: str = "target_final") -> DataFrame:
    """Unordered pairs ``(page_a < page_b)`` with edges in both directions.

    Repeats count once; self-edges and NULL ends never form a pair.
    """
    flags = _direction_flags(edges.where(F.col(src) != F.col(dst)), src, dst)
    return flags.where("up AND down").select(F.col("lo").alias("page_a"), F.col("hi").alias("page_b"))


def reciprocal_pairs_symmetric(
    edges: DataFrame, src: str = "source_final", dst: str = "target_final"
) -> DataFrame:
    """Ordered pairs with edges both ways: both orientations, plus ``(a, a)`` for self-edges."""
    flags = _direction_flags(edges, src, dst)
    self_pairs = flags.where(F.col("lo") == F.col("hi")).select(
        F.col("lo").alias("page_a"), F.col("hi").alias("page_b")
    )
    mutual = flags.where("up AND down").select(
        F.explode(
            F.array(
                F.struct(F.col("lo").alias("page_a"), F.col("hi").alias("page_b")),
                F.struct(F.col("hi").alias("page_a"), F.col("lo").alias("page_b")),
            )
        ).alias("p")
    ).select("p.page_a", "p.page_b")
    return self_pairs.unionByName(mutual)


def vertices(pairs: DataFrame, first: str = "page_a", second: str = "page_b") -> DataFrame:
    """Distinct non-NULL IDs at either end of a pair: ``(pageid)``.  One scan."""
    ids = pairs.select(F.explode(F.array(first, second)).alias("pageid"))
    return ids.where(F.col("pageid").isNotNull()).distinct()


def undirected_edges(pairs: DataFrame, first: str = "page_a", second: str = "page_b") -> DataFrame:
    """Both directions of every pair, each distinct row once: ``(source_vertex, target_vertex)``.

    Pairs with a NULL end and self-pairs are dropped.
    """
    p = pairs.where(
        F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col(first) != F.col(second))
    )
    both = p.select(
        F.explode(
            F.array(
                F.struct(F.col(first).alias("source_vertex"), F.col(second).alias("target_vertex")),
                F.struct(F.col(second).alias("source_vertex"), F.col(first).alias("target_vertex")),
            )
        ).alias("e")
    ).select("e.source_vertex", "e.target_vertex")
    return both.distinct()
