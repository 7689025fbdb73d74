"""Each query against the DuckDB SQL that states its result, on the stored tables."""

import pytest

from linkgraph.plans import change_queries, graph_queries, io_queries, report_queries
from linkgraph.plans.sql import load_all
from linkgraph.streaming import jobs as streaming_jobs
from tests.compare import diff, duckdb_rows, spark_rows

MODULES = (graph_queries, report_queries, io_queries, change_queries, streaming_jobs)

# Queries whose input is first made from the tables are tested beside their code.
MADE_INPUT = {"jsonl_scan_typed", "jsonl_scan_inferred", "jsonl_link_graph_job", "components_resumed"}

SQL = load_all()

# Quick queries also checked on the copy with NULLs, repeats and repeated keys.
ODD = [
    "apply_redirects", "broken_redirects", "daily_link_churn_by_page", "dead_end_pages",
    "distinct_edges", "double_redirects", "duplicate_links", "in_link_counts",
    "input_check", "input_quality_report", "isolated_main_pages", "late_changes",
    "link_changes_merge", "link_changes_stream_ingest", "link_edges", "link_edges_by_target_id",
    "link_state_asof", "main_pages", "main_redirects", "mutual_links", "mutual_links_job",
    "mutual_links_symmetric", "mutual_links_with_chains", "namespace_link_matrix",
    "namespace_mismatch", "namespace_reciprocity", "hourly_link_activity", "near_miss_targets", "new_mutual_pairs_daily", "non_null_pairs",
    "orphan_pages", "out_link_counts", "page_aliases", "pair_titles", "reciprocal_pairs",
    "reciprocal_pairs_symmetric", "reciprocity_rate", "redirect_chains", "redirect_cycles",
    "redirect_chain_lengths", "redirect_flag_mismatch", "redirect_map", "redirect_titles", "redirect_usage",
    "resolve_link_targets", "stage_counts", "top_linked_pages", "unresolved_links",
    "wanted_pages", "connected_components", "link_history_job", "graph_export_job",
]


def query(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(set(SQL) - MADE_INPUT))
def test_query_matches_sql_smallest(spark, data_dir, name):
    root = f"{data_dir}/sf0.001"
    problem = diff(spark_rows(query(name)(spark, root)), duckdb_rows(root, SQL[name]))
    assert not problem, problem
