"""Tests that sketches and samples stay within their stated error bounds."""

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from loadgate.analytics.latency import (
    approx_latency_percentiles,
    approx_latency_percentiles_query,
)
from loadgate.analytics.load import approx_distinct_urls_query
from loadgate.plans import retention
from loadgate.sinks.store import read_table
from loadgate.sources.tables import Tables
from tests.support.brute_force import (
    SERVER_ERRORS,
    group_rows,
    nearest_rank_percentile,
    load_samples_with_runs,
    load_timed_samples,
)
from tests.support.frames import (
    at,
    collect_dicts,
    read_table_rows,
    table,
    collect_sorted_tuples,
)


def with_total_rows(rows):
    label_rows = [row | {"is_total": False} for row in rows]
    return label_rows + [
        row | {"is_total": True, "label": "Total"} for row in label_rows
    ]


def pair_with_input_groups(result, rows, *key_columns):
    """Pair each result row with its group's input rows, asserting that the group keys match."""
    result_groups = group_rows(collect_dicts(result), *key_columns)
    input_groups = group_rows(rows, *key_columns)
    assert result_groups.keys() == input_groups.keys()
    return [(row, input_groups[key]) for key, (row,) in result_groups.items()]


def test_approx_percentiles_are_within_rank_error(spark, data_dir):
    timed_samples = (
        row
        for row in read_table_rows(data_dir, "request_samples")
        if row["elapsed_ms"] is not None
    )
    result = approx_latency_percentiles_query(spark, data_dir)
    for actual, rows in pair_with_input_groups(
        result, with_total_rows(timed_samples), "run_id", "is_total", "label"
    ):
        assert actual["samples"] == len(rows)
        for p in (90, 95, 99):
            assert (
                nearest_rank_percentile(rows, p - 0.5)
                <= actual[f"p{p}_ms"]
                <= nearest_rank_percentile(rows, p + 0.5)
            )


def test_approx_percentiles_stay_accurate_across_many_partitions(spark):
    samples = spark.range(1, 1_000_001, numPartitions=200).select(
        lit(1).alias("run_id"), lit("a").alias("label"), col("id").alias("elapsed_ms")
    )
    for actual in collect_sorted_tuples(
        approx_latency_percentiles(samples), "p90_ms p95_ms p99_ms"
    ):
        assert actual == pytest.approx((900_000, 950_000, 990_000), abs=5000)


def test_approx_distinct_urls_are_within_tolerance(spark, data_dir):
    samples_with_url = (
        row
        for row in load_samples_with_runs(data_dir)
        if row["url"] not in (None, "", "null")
    )
    result = approx_distinct_urls_query(spark, data_dir)
    for actual, rows in pair_with_input_groups(
        result, with_total_rows(samples_with_url), "suite", "is_total", "label"
    ):
        assert 1 <= actual["distinct_urls"] <= actual["samples"] == len(rows)
        exact_count = len({row["url"] for row in rows})
        assert actual["distinct_urls"] == pytest.approx(exact_count, rel=0.05, abs=2)


def test_merged_digest_percentiles_are_within_tolerance(spark, data_dir):
    timed_samples = load_timed_samples(data_dir)
    monthly_rows = [
        row | {"month": row["started_at"].date().replace(day=1)}
        for row in timed_samples
    ]
    rollup_rows = monthly_rows + [row | {"month": None} for row in timed_samples]
    result = retention.merged_suite_percentiles_query(spark, data_dir)
    for actual, rows in pair_with_input_groups(result, rollup_rows, "suite", "month"):
        assert (actual["runs"], actual["samples"]) == (
            len(group_rows(rows, "run_id")),
            len(rows),
        )
        for p in (50, 90, 99):
            assert actual[f"p{p}_ms"] == pytest.approx(
                nearest_rank_percentile(rows, p), rel=0.005
            )


def test_digests_are_small_and_persist_after_logs_are_deleted(spark, out):
    runs = table(spark, "test_runs", "run_id suite started_at", (1, "s", at()))
    samples = spark.range(500_000).select(
        lit(1).alias("run_id"), col("id").alias("elapsed_ms")
    )
    expected = collect_sorted_tuples(
        retention.merged_suite_percentiles(samples, runs, out)
    )
    assert (
        collect_sorted_tuples(
            retention.merged_suite_percentiles(samples.limit(0), runs, out)
        )
        == expected
    )
    assert len(read_table(spark, out, "latency_digests").first().digest) < 1000


def test_downsampling_keeps_all_failures_and_weights_sampled_rows(spark, data_dir):
    samples_by_key = {
        (r["run_id"], r["sample_seq"]): r
        for r in read_table_rows(data_dir, "request_samples")
    }
    retained_rows = collect_dicts(retention.thin_sample_logs_query(spark, data_dir))
    weights = {
        (row["run_id"], row["sample_seq"]): row.pop("weight") for row in retained_rows
    }
    assert len(weights) == len(retained_rows)
    assert all(
        row.items() <= samples_by_key[row["run_id"], row["sample_seq"]].items()
        for row in retained_rows
    )

    non_failures = []
    for key, row in samples_by_key.items():
        if row["success"] is False or row["response_code"] in SERVER_ERRORS:
            assert weights[key] == 1
        else:
            non_failures.append(row | {"weight": weights.get(key)})
    for rows in group_rows(non_failures, "run_id", "label").values():
        sample_size = min(len(rows), 20)
        assert [row["weight"] for row in rows if row["weight"]] == [
            len(rows) / sample_size
        ] * sample_size

    pdf = pd.DataFrame(non_failures)
    for column in ("sample_seq", "elapsed_ms"):
        groups = pdf.groupby(["run_id", "label"], dropna=False)[column]
        percentile_rank = (groups.rank(na_option="bottom") - 0.5) / groups.transform(
            "size"
        )
        assert percentile_rank[pdf.weight.notna()].mean() == pytest.approx(
            0.5, abs=0.02
        )


def test_downsampling_depends_on_seed_but_not_partitioning(
    spark, awkward_dir, tmp_path
):
    samples = Tables(spark, awkward_dir).samples

    def downsample(num_partitions, seed):
        out = str(tmp_path / f"{num_partitions}-{seed}")
        return collect_sorted_tuples(
            retention.thin_sample_logs(
                samples.repartition(num_partitions), out, seed=seed
            )
        )

    assert downsample(1, seed=0) == downsample(5, seed=0) != downsample(5, seed=1)
