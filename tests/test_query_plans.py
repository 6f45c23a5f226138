"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql.functions import col

from loadgate.catalog import jobs
from loadgate.operators import joins
from loadgate.plans.retention import compact_sample_history
from loadgate.sinks.store import read_table
from loadgate.sources.tables import Tables
from tests.support.frames import (
    get_physical_plan,
    recorded_plans,
    settings,
    collect_sorted_tuples,
)

REPORT_JOBS = [
    name
    for name, job in jobs().items()
    if job.run.__module__.split(".")[1] in ("sources", "operators", "analytics")
]


@pytest.fixture
def plan(spark):
    """Return a helper that captures the physical plans of a query and its materialized steps."""

    def explain(build_df):
        spark_conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        }
        with settings(spark, spark_conf), recorded_plans() as plans:
            plans.append(get_physical_plan(build_df()))
        return "\n".join(plans)

    return explain


@pytest.fixture
def query_plan(spark, awkward_dir, plan):
    return lambda name: plan(lambda: jobs()[name].query(spark, awkward_dir))


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_use_equi_joins_and_avoid_python_udfs(query_plan, name):
    plan_text = query_plan(name)
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan_text)
    assert ("MapInArrow" in plan_text) == (name == "accepted_baseline_chain")
    assert ("SinglePartition" in plan_text) == (name == "frequent_failures")


def test_gate_scans_samples_once_with_column_pruning(query_plan):
    scans = re.findall(
        r"request_samples.*ReadSchema: (\S+)", query_plan("release_gate_from_logs")
    )
    assert scans == [
        "struct<run_id:bigint,elapsed_ms:bigint,label:string,response_code:string>"
    ]


@pytest.mark.parametrize(
    "name",
    [
        "latency_by_concurrency",
        "approx_distinct_urls",
        "label_profile_clusters",
        "load_plan_conformance",
        "latency_load_model",
        "overlapping_runs",
    ],
)
def test_samples_are_scanned_once_and_aggregated_before_shuffle(
    query_plan, monkeypatch, name
):
    monkeypatch.setattr(joins, "_BROADCAST_VALUES", 0)
    plan_above_scan, *extra_scans = query_plan(name).split("request_samples")[:-1]
    assert not extra_scans
    assert re.findall("Aggregate|Exchange|Join", plan_above_scan)[-1] == "Aggregate"


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("creeping_slowdowns", "run_summaries"),
        ("compare_delivered_files", "log_files"),
    ],
)
def test_expensive_inputs_are_scanned_once(query_plan, name, table):
    assert query_plan(name).count(f"{table}.parquet") == 1


def test_history_joins_are_salted_to_avoid_skew(query_plan, monkeypatch):
    monkeypatch.setattr(joins, "_BROADCAST_VALUES", 0)
    outer_join_keys = re.findall(
        r"Join \[(.*?)\].*LeftOuter", query_plan("replace_run_logs")
    )
    assert outer_join_keys and all("_salt" in keys for keys in outer_join_keys)


def test_response_code_filter_is_pushed_down(query_plan):
    assert "In(response_code, [500,501,502,503])" in query_plan("server_error_samples")


@pytest.mark.parametrize(
    "name",
    [
        "slowest_requests",
        "top_errors_by_label",
        "worst_regressions",
        "newest_objects_per_folder",
    ],
)
def test_top_n_queries_apply_group_limit_before_shuffle(query_plan, name):
    assert re.search(r"WindowGroupLimit .*Partial", query_plan(name))


def test_day_filter_prunes_history_partitions(spark, awkward_dir, plan, out):
    compact_sample_history(Tables(spark, awkward_dir).samples, out)
    single_day_df = read_table(spark, out, "compact_samples").where(
        col("day") == "2025-03-01"
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*= 2025-03-01", plan(lambda: single_day_df)
    )


@pytest.mark.parametrize(
    "name", ["release_gate_from_logs", "error_bursts", "replace_run_logs"]
)
def test_skips_broadcast_above_size_threshold(
    spark, awkward_dir, query_plan, monkeypatch, name
):
    expected = collect_sorted_tuples(jobs()[name].query(spark, awkward_dir))
    monkeypatch.setattr(joins, "_BROADCAST_VALUES", 0)
    assert "Broadcast" not in query_plan(name)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_sorted_tuples(jobs()[name].query(spark, awkward_dir)) == expected
