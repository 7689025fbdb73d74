"""Mutual links: the pages that link to each other once redirects are applied.

These functions compose the link and pair operators into one lazy plan per
result.  Nothing here runs a Spark action.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from linkgraph.operators.links import (
    MAIN,
    redirect_chains,
    redirect_map,
    resolve_link_targets,
    rewritten_edges,
)
from linkgraph.operators.pairs import reciprocal_pairs, reciprocal_pairs_symmetric


@dataclass
class DumpTables:
    """The four dump tables the link graph is built from."""

    page: DataFrame
    pagelinks: DataFrame
    redirect: DataFrame
    linktarget: DataFrame

    @classmethod
    def from_dict(cls, tables: dict[str, DataFrame]) -> "DumpTables":
        return cls(tables["page"], tables["pagelinks"], tables["redirect"], tables["linktarget"])


def graph_edges(
    t: DumpTables,
    namespaces: Iterable[int] | None = MAIN,
    redirect_namespaces: Iterable[int] | None = MAIN,
    chains: bool = False,
    max_hops: int = 8,
    target_key: str = "page_id",
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Redirect-rewritten link edges ``(source_final, target_final)``, repeats kept.

    ``namespaces`` limits the pages link targets may resolve to,
    ``redirect_namespaces`` the redirect destinations.  ``chains`` follows
    redirect chains up to ``max_hops`` instead of one hop.  ``target_key="lt_id"``
    keeps the link-target ID as the edge target.  ``carry`` keeps columns of
    the link table on every edge.
    """
    targets = resolve_link_targets(t.linktarget, t.page, namespaces)
    rmap = redirect_map(t.redirect, t.page, redirect_namespaces)
    if chains:
        rmap = redirect_chains(rmap, max_hops)
    if target_key == "lt_id":
        targets = targets.select("lt_id", targets.lt_id.alias("lt_target"))
        return rewritten_edges(t.pagelinks, targets, rmap, target_column="lt_target", carry=carry)
    if target_key != "page_id":
        raise ValueError("target_key must be 'page_id' or 'lt_id'")
    return rewritten_edges(t.pagelinks, targets, rmap, carry=carry)


def mutual_links(
    t: DumpTables,
    namespaces: Iterable[int] | None = MAIN,
    redirect_namespaces: Iterable[int] | None = MAIN,
    chains: bool = False,
    max_hops: int = 8,
) -> DataFrame:
    """Pairs ``(page_a < page_b)`` of pages that link to each other after redirects.

    An empty redirect table means no rewriting; any other empty input gives no
    rows.
    """
    edges = graph_edges(t, namespaces, redirect_namespaces, chains, max_hops)
    return reciprocal_pairs(edges)


def mutual_links_symmetric(
    t: DumpTables,
    namespaces: Iterable[int] | None = None,
    redirect_namespaces: Iterable[int] | None = MAIN,
    target_key: str = "page_id",
) -> DataFrame:
    """Mutual links in symmetric form: both orientations, plus ``(a, a)`` for rewritten self-links.

    By default link targets resolve in every namespace while redirect
    destinations stay in the main one.
    """
    edges = graph_edges(t, namespaces, redirect_namespaces, target_key=target_key)
    return reciprocal_pairs_symmetric(edges)
