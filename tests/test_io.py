"""Sources and sinks: round trips, save modes, declared and inferred JSON schemas, jobs."""

import json
import os

import pytest
from pyspark.errors import AnalysisException

from linkgraph.operators.reports import input_check
from linkgraph.plans.context import dump_tables
from linkgraph.plans.jobs import run_graph_export, run_link_graph_job
from linkgraph.schemas import GRAPH_INPUTS, LINKTARGET, PAGE, REDIRECT
from linkgraph.sources.io import Workspace, checkpoint_root, read_jsonl, register_view, write_table


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_parquet_save_modes(spark, data_dir, scratch):
    redirect = Workspace(spark, f"{data_dir}/sf0.001").read("redirect")
    out = Workspace(spark, scratch)
    out.write(redirect, "redirect")
    out.write(redirect, "redirect")
    assert multiset(out.read("redirect")) == multiset(redirect)
    out.write(redirect, "redirect", mode="append")
    assert out.read("redirect").count() == 2 * redirect.count()
    with pytest.raises(AnalysisException):
        out.write(redirect, "redirect", mode="errorifexists")
    assert out.read("redirect").count() == 2 * redirect.count()
    assert out.read("redirect").schema == REDIRECT


def test_missing_paths_are_errors(spark, scratch):
    with pytest.raises(AnalysisException):
        Workspace(spark, scratch).read("page").collect()
    with pytest.raises(AnalysisException):
        read_jsonl(spark, f"{scratch}/absent.jsonl", LINKTARGET).collect()


def test_jsonl_typed_read(spark, scratch):
    path = f"{scratch}/lt.jsonl"
    os.makedirs(path)
    # Made-up link targets: a big ID, a namespace too large for int, a missing field, an extra field.
    lines = [
        {"lt_id": 2**40, "lt_title": "Café ", "lt_namespace": 0},
        {"lt_id": 7, "lt_title": "Zöe", "lt_namespace": 2**40},
        {"lt_id": 8, "lt_namespace": 1, "extra": "x"},
    ]
    with open(f"{path}/part-0.json", "w", encoding="utf-8") as f:
        f.write("\n".join(json.dumps(line, ensure_ascii=False) for line in lines) + "\n")
    got = sorted(tuple(r) for r in read_jsonl(spark, path, LINKTARGET).collect())
    assert got == [(7, "Zöe", None), (8, None, 1), (2**40, "Café ", 0)]


def test_jsonl_inferred_read(spark, data_dir, scratch):
    redirect = Workspace(spark, f"{data_dir}/sf0.001").read("redirect").drop("rd_fragment")
    Workspace(spark, scratch, "jsonl").write(redirect, "redirect")
    back = read_jsonl(spark, f"{scratch}/redirect.jsonl")
    assert back.columns == ["rd_from", "rd_namespace", "rd_title"]
    assert dict(back.dtypes)["rd_namespace"] == "bigint"
    assert multiset(back) == multiset(redirect)


def test_jsonl_sink_single_file(spark, data_dir, scratch):
    links = Workspace(spark, f"{data_dir}/sf0.001").read("pagelinks")
    path = f"{scratch}/pl.jsonl"
    write_table(links, path, "jsonl", num_files=1)
    parts = [n for n in os.listdir(path) if n.startswith("part-")]
    assert len(parts) == 1
    back = read_jsonl(spark, path, links.schema)
    assert multiset(back) == multiset(links)


@pytest.mark.parametrize("fmt", ["parquet", "jsonl"])
def test_empty_table_round_trip(spark, scratch, fmt):
    ws = Workspace(spark, scratch, fmt)
    ws.write(spark.createDataFrame([], PAGE), "page")
    back = ws.read("page")
    assert back.count() == 0
    assert back.schema == PAGE


def test_named_view_and_cache(spark, data_dir):
    lt = Workspace(spark, f"{data_dir}/sf0.001").read("linktarget")
    first = register_view(lt.limit(3), "lt_view")
    assert first.count() == 3
    again = register_view(lt, "lt_view", cache=True)
    assert multiset(spark.table("lt_view")) == multiset(lt)
    assert again.schema == LINKTARGET


def test_materialized_stage_keeps_its_rows(spark, data_dir, scratch):
    src = Workspace(spark, scratch + "/src")
    src.write(Workspace(spark, f"{data_dir}/sf0.001").read("redirect"), "redirect")
    stage = Workspace(spark, scratch + "/stage").materialize(src.read("redirect"), "stage")
    before = multiset(stage)
    src.write(spark.createDataFrame([], REDIRECT), "redirect")
    assert src.read("redirect").count() == 0
    assert multiset(stage) == before


def test_input_check_reports_empty_tables(spark):
    nulls = spark.createDataFrame([(None, None, None, None)], REDIRECT)
    empty = spark.createDataFrame([], PAGE)
    got = {r.table_name: r.is_empty for r in input_check({"page": empty, "redirect": nulls}).collect()}
    assert got == {"page": True, "redirect": False}


def copy_tables(spark, src, dst, fmt="parquet", empty=()):
    ws_in, ws_out = Workspace(spark, src), Workspace(spark, dst, fmt)
    for name in GRAPH_INPUTS:
        df = ws_in.read(name)
        ws_out.write(df.limit(0) if name in empty else df, name)


def test_job_on_empty_redirects_and_empty_pages(spark, data_dir, scratch):
    copy_tables(spark, f"{data_dir}/sf0.001", f"{scratch}/no-redirects", empty=("redirect",))
    result = run_link_graph_job(spark, f"{scratch}/no-redirects", f"{scratch}/out1")
    assert result.pairs.count() > 0
    assert {r.table_name for r in result.input_check.where("is_empty").collect()} == {"redirect"}
    copy_tables(spark, f"{data_dir}/sf0.001", f"{scratch}/no-pages", empty=("page",))
    result = run_link_graph_job(spark, f"{scratch}/no-pages", f"{scratch}/out2")
    assert result.components.count() == 0
    assert result.largest.count() == 0


def test_jsonl_job_equals_parquet_job(spark, data_dir, scratch):
    copy_tables(spark, f"{data_dir}/sf0.001", f"{scratch}/json-in", fmt="jsonl")
    via_json = run_link_graph_job(spark, f"{scratch}/json-in", f"{scratch}/json-out", fmt="jsonl")
    via_parquet = run_link_graph_job(spark, f"{data_dir}/sf0.001", f"{scratch}/pq-out")
    assert multiset(via_json.components) == multiset(via_parquet.components)
    snaps = os.listdir(via_json.run.snapshot_folder)
    assert any(name.endswith(".jsonl") for name in snaps)
    assert dict(via_json.components.dtypes) == {"pageid": "bigint", "component_id": "bigint"}


def test_exported_nodes_are_numbered_in_order_with_titles(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    out = run_graph_export(spark, dump_tables(spark, root), scratch)
    nodes = out.read("nodes", infer=True).orderBy("node").collect()
    assert [r.node for r in nodes] == list(range(len(nodes)))
    ids = [r.pageid for r in nodes]
    assert ids == sorted(set(ids))
    titles = {r.page_id: r.page_title for r in Workspace(spark, root).read("page").collect()}
    assert all(r.title == titles.get(r.pageid) for r in nodes)


def test_cluster_without_shared_folder_is_refused(spark, monkeypatch):
    """A made-up session on a cluster that names no checkpoint folder."""

    class Context:
        master = "yarn"

        def getCheckpointDir(self):
            return None

    class Conf:
        def get(self, key, default=None):
            return default

    class Session:
        sparkContext, conf = Context(), Conf()

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(Session())
