"""Inputs that several steps of a query need are made once."""

from linkgraph.operators import stars
from linkgraph.plans import pipeline
from linkgraph.streaming import jobs


def test_streaming_pairs_start_from_the_stored_links(spark, data_dir, monkeypatch):
    """The links are resolved once for the base and once for each batch, not again for the first pairs."""
    made, edges = [], pipeline.graph_edges

    def counted(*args, **kwargs):
        made.append(kwargs.get("carry"))
        return edges(*args, **kwargs)

    monkeypatch.setattr(pipeline, "graph_edges", counted)
    jobs.streaming_mutual_links(spark, f"{data_dir}/sf0.001")
    assert made.count(None) == 1


def test_the_second_step_of_a_star_round_needs_no_shuffle_of_its_own_links(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        moved = stars._pass_to_larger(spark.createDataFrame([(1, 2), (2, 3), (3, 4)], "low long, high long"))
        plan = stars._pass_to_smaller(moved)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") <= 10
        assert sorted(map(tuple, moved.select("high", "low").collect())) == [(2, 1), (3, 1), (4, 2)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
