"""Physical plan properties the jobs rely on to scale."""

from __future__ import annotations

import inspect

import pytest

from fieldwork.plans.incidents import jobs as incidents
from fieldwork.plans.text import jobs as text
from fieldwork.plans.weather import jobs as weather

from .conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def batch_jobs():
    for module in (text, weather, incidents):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith(("_", "write_"))
                    and params[:2] == ["spark", "folder"]):
                yield name, fn


JOBS = sorted(batch_jobs())


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_no_row_udfs_cartesian_products_or_stray_nested_loops(spark, name, job):
    if name == "ingest_text_folder":
        pytest.skip("reads a folder of text files, not the stored tables")
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan


def test_corpus_scan_prunes_columns_and_pushes_the_null_filter(spark):
    plan = plan_of(text.word_count(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(line)]" in plan
    assert "ReadSchema: struct<line:string>" in plan


def test_weather_scan_reads_only_id_and_line(spark):
    plan = plan_of(weather.max_temperature_by_year(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<line:string>" in plan or \
        "ReadSchema: struct<record_id:bigint,line:string>" in plan


def test_landmark_proximity_is_an_equi_join_on_cells(spark):
    plan = plan_of(incidents.assaults_near_landmarks(spark, data_dir("sf0.001")))
    assert ("BroadcastHashJoin [_cx" in plan) or ("SortMergeJoin [_cx" in plan)


def test_top_k_broadcasts_only_the_cut_ranks(spark):
    plan = plan_of(text.top_tokens(spark, data_dir("sf0.001"), k=5))
    lines = plan.split("\n")
    at = next(i for i, line in enumerate(lines) if "BroadcastExchange" in line)
    # The broadcast side is the rank table already cut to ranks 1..5.
    assert any("<= 5)" in line for line in lines[at + 1:at + 4]) and "BroadcastHashJoin [n" in plan


def test_frequent_tokens_stay_in_the_jvm(spark):
    plan = plan_of(text.approx_top_tokens(spark, data_dir("sf0.001")))
    assert "approx_top_k" in plan and "Python" not in plan and "MapIn" not in plan


def test_reading_lines_moves_no_rows(spark):
    assert "Exchange" not in plan_of(text.token_table(spark, data_dir("sf0.001")))
