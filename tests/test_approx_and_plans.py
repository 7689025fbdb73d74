"""Approximate statistics against their exact counterparts, and plan shape checks."""

import pytest

from linkgraph.operators import reports
from linkgraph.plans import pipeline
from linkgraph.plans.context import dump_tables


@pytest.fixture(scope="module")
def edges(spark, data_dir):
    return pipeline.graph_edges(dump_tables(spark, f"{data_dir}/sf0.01"))


@pytest.fixture(scope="module")
def exact_in(edges):
    return {r.page_id: r.n_sources for r in reports.in_link_counts(edges).collect()}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_mutual_links_plan(spark, data_dir):
    df = pipeline.mutual_links(dump_tables(spark, f"{data_dir}/sf0.01"))
    text = plan_text(df)
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in text
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "PushedFilters: [IsNotNull(page_namespace), EqualTo(page_namespace,0)" in formatted or (
        "EqualTo(page_namespace,0)" in formatted
    )
    assert "ReadSchema: struct<pl_from:bigint,pl_target_id:bigint>" in formatted
