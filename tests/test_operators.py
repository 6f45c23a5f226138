"""Tests that compare the distributed operators with reference implementations."""

import math
import random
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, explode, lit, sequence, spark_partition_id

from loadgate.functions.numbers import floor_to
from loadgate.operators import folds, server_errors, summarize
from loadgate.operators.components import connected_components
from loadgate.operators.joins import join_run_columns
from loadgate.operators.ordered import with_running_aggregates
from loadgate.operators.percentiles import group_median, group_percentiles
from loadgate.operators.releases import latest_pair, objects_in_latest_folder
from loadgate.operators.summaries import overall_metrics, move_total_last
from loadgate.sources.tables import Tables
from tests.support import frames
from tests.support.frames import (
    assert_same_rows,
    at,
    collect_dicts,
    table,
    collect_sorted_tuples,
)

few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)
groups = st.sampled_from([None, "a", "b"])


@few_examples
@given(
    st.dictionaries(
        st.tuples(groups, st.integers(-40, 40)), st.integers(-9, 9), min_size=15
    ),
    st.sampled_from([1, 7, 1000]),
)
def test_running_aggregates_do_not_depend_on_block_width(spark, values, width):
    df = spark.createDataFrame(
        [(*key, v) for key, v in values.items()], "g string, t int, v int"
    )
    result = with_running_aggregates(
        df,
        ["g"],
        ["t"],
        floor_to("t", width),
        before={"sum_before": folds.total("v")},
        after={"next_t": folds.lowest("t")},
    )
    expected = set()
    for group, t in values:
        preceding_values = [
            v for (g, other_t), v in values.items() if g == group and other_t < t
        ]
        following_times = [
            other_t for g, other_t in values if g == group and other_t > t
        ]
        expected.add(
            (
                group,
                t,
                sum(preceding_values) if preceding_values else None,
                min(following_times, default=None),
            )
        )
    actual = collect_sorted_tuples(result, "g t sum_before next_t")
    assert set(actual) == expected and len(actual) == len(expected)


def test_percentiles_are_nearest_rank_for_every_group_size(spark):
    df = spark.range(1, 401).select(
        "id", explode(sequence(lit(1), "id")).alias("elapsed_ms")
    )
    result = group_percentiles(df, ["id"], {"p7": 7, "p90": 90, "p99": 99})
    assert collect_sorted_tuples(result) == [
        (n, *[math.ceil(p * n / 100) for p in (7, 90, 99)]) for n in range(1, 401)
    ]


@few_examples
@given(st.lists(st.tuples(groups, st.integers(-6, 6).map(lambda n: n / 4)), min_size=8))
def test_median_of_continuous_values(spark, rows):
    result = group_median(
        spark.createDataFrame(rows, "g string, v double"), ["g"], col("v"), "m", 1
    )
    expected = {
        group: statistics.median(v for g, v in rows if g == group) for group, _ in rows
    }
    assert dict(collect_sorted_tuples(result)) == expected


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(1).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, n) for n in range(200, 260)],
        (7, 7),
        (501, 500),
    ]
    result = connected_components(spark.createDataFrame(edges * 2, "a int, b int"))
    expected = dict.fromkeys(chain, 0) | dict.fromkeys([*range(200, 260), 999], 200)
    assert collect_sorted_tuples(result) == sorted(
        (expected | {500: 500, 501: 500}).items()
    )


def test_skewed_join_key_is_spread_across_partitions_without_broadcast(spark):
    samples = spark.range(2_000_000).select(
        lit(1).alias("run_id"), col("id").alias("sample_seq")
    )
    samples = samples.union(spark.range(2, 50).select("id", "id"))
    runs = spark.range(40).select(col("id").alias("run_id"), col("id").alias("tag"))
    no_broadcast_or_aqe = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with frames.settings(spark, no_broadcast_or_aqe):
        by_partition = join_run_columns(samples, runs, "left").groupBy(
            spark_partition_id()
        )
        _, partition_sizes, match_counts = zip(
            *collect_sorted_tuples(by_partition.agg(count("*"), count("tag")))
        )
    assert (sum(partition_sizes), sum(match_counts)) == (2_000_048, 2_000_038)
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_error_matrix_matches_composed_operators(spark, awkward_dir):
    samples = Tables(spark, awkward_dir).samples
    counts = server_errors.count_by_label(server_errors.filter_codes(samples))
    expected = server_errors.join_counts_or_zero(
        server_errors.distinct_labels(samples), counts, ["run_id", "label"]
    )
    matrix = server_errors.error_matrix(samples)
    assert collect_sorted_tuples(expected) == collect_sorted_tuples(
        matrix, "run_id label first_seen errors_5xx"
    )


@pytest.mark.parametrize(
    ("part", "columns"),
    [
        (summarize.sample_counts, "samples error_count error_pct"),
        (summarize.latency_stats, "avg_ms min_ms max_ms"),
        (summarize.latency_percentiles, "p90_ms p95_ms p99_ms"),
        (summarize.throughput_rates, "throughput received_kb_s sent_kb_s"),
    ],
)
def test_summary_matches_individual_aggregations(spark, awkward_dir, part, columns):
    samples = Tables(spark, awkward_dir).samples.dropna(subset="elapsed_ms")
    label_summaries = summarize.summarize_samples(samples).where("NOT is_total")
    assert collect_sorted_tuples(
        part(samples), f"run_id label {columns}"
    ) == collect_sorted_tuples(label_summaries, f"run_id label {columns}")


def test_summary_does_not_depend_on_partitioning(spark, awkward_dir):
    samples = Tables(spark, awkward_dir).samples
    single_partition, multi_partition = (
        collect_dicts(summarize.summarize_samples(samples.repartition(n)))
        for n in (1, 13)
    )
    assert_same_rows(multi_partition, single_partition)


def test_move_total_last_moves_only_first_exact_match(spark):
    labels = {1: ["TOTAL", "a"], 2: ["Total", "a", "Total", "b"]}
    rows = [
        (run_id, pos, label, str(pos))
        for run_id in labels
        for pos, label in enumerate(labels[run_id])
    ]
    reordered = move_total_last(
        table(spark, "run_summaries", "run_id row_pos label error_pct", *rows)
    )
    assert [
        row[2] for row in collect_sorted_tuples(reordered, "run_id row_pos error_pct")
    ] == [*"01", *"1230"]
    assert collect_sorted_tuples(overall_metrics(reordered), "run_id error_pct") == [
        (1, 1.0),
        (2, 0.0),
    ]


def test_latest_pair_breaks_ties_by_object_key(spark):
    objects = table(
        spark,
        "store_objects",
        "bucket object_key last_modified",
        ("many", "a/1.csv", at(1)),
        ("many", "b/1.csv", at(2)),
        ("many", "a/3.csv", at(3)),
        ("many", "a/2.csv", at(3)),
        ("one", "a/1.csv", at(1)),
        ("top", "a/1.csv", at(1)),
        ("top", "2.csv", at(2)),
    )
    assert collect_sorted_tuples(
        latest_pair(objects_in_latest_folder(objects)),
        "bucket current_key previous_key",
    ) == [
        ("many", "a/2.csv", "a/3.csv"),
        ("one", "a/1.csv", None),
        ("top", "2.csv", "a/1.csv"),
    ]
