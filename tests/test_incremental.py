"""Tests that incremental loads produce the same tables when batched, replayed or interrupted."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from loadgate.plans import corrections
from loadgate.plans.artifact_catalog import upsert_artifact_catalog
from loadgate.plans.backfill import backfill_release_comparisons
from loadgate.plans.daily_rollup import refresh_daily_rollup
from loadgate.plans.retention import COMPACT_SAMPLES, compact_sample_history
from loadgate.reference_sql import statement
from loadgate.sinks.store import Store, read_table
from loadgate.sources.tables import Tables
from tests.support import brute_force
from tests.support.frames import (
    assert_same_rows,
    at,
    collect_dicts,
    run_sql,
    stopping_at_commit,
    table,
    collect_sorted_tuples,
)


@pytest.fixture
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


def assert_matches_sql(result, tables, query_name):
    assert_same_rows(
        collect_dicts(result), run_sql(tables.data_dir, statement(query_name))
    )


def test_upsert_never_overwrites_newer_summary_with_older(spark, tables, out):
    is_late = col("arrived_at") > at()
    with stopping_at_commit(2):
        corrections.upsert_summary_history(tables.summaries, tables.summary_files, out)
    for batch_filter in (is_late, ~is_late, ~is_late):
        files = tables.summary_files.where(batch_filter)
        history = corrections.upsert_summary_history(tables.summaries, files, out)
    assert_same_rows(
        collect_dicts(history), brute_force.upsert_summary_history(tables.data_dir)
    )
    valid_file_ids = {
        row["file_id"] for row in brute_force.ingest_summary_files(tables.data_dir)
    }
    invalid_count = tables.summary_files.count() - len(valid_file_ids)
    assert read_table(spark, out, "rejected_summaries").count() == invalid_count


def test_replace_run_logs_is_order_independent(tables, out):
    is_late = col("arrived_at") > at()
    for batch_filter in (is_late, ~is_late):
        history = corrections.replace_run_logs(
            tables.samples, tables.log_files.where(batch_filter), out
        )
    assert_same_rows(
        collect_dicts(history), brute_force.replace_run_logs(tables.data_dir)
    )


def test_log_file_without_run_id_is_rejected(spark, out):
    orphan_files = table(
        spark,
        "log_files",
        "file_id arrived_at content",
        (1, at(), "label,responseCode\na,1"),
    )
    assert corrections.replace_run_logs(
        table(spark, "request_samples"), orphan_files, out
    ).isEmpty()
    assert collect_sorted_tuples(
        read_table(spark, out, "rejected_logs"), "problem"
    ) == [("NO_RUN_ID",)]


def test_backfill_resumes_without_reprocessing_finished_runs(spark, tables, out):
    with stopping_at_commit(2):
        backfill_release_comparisons(tables.runs, tables.summaries, tables.samples, out)
    finished_pairs = read_table(spark, out, "finished_pairs")
    assert 0 < finished_pairs.count() < tables.runs.count()
    pending_samples = tables.samples.join(finished_pairs, "run_id", "left_anti")
    history = backfill_release_comparisons(
        tables.runs, tables.summaries, pending_samples, out
    )
    assert_matches_sql(history, tables, "backfill_release_comparisons")
    assert (
        read_table(spark, out, "finished_pairs").where("problem IS NOT NULL").count()
        > 0
    )


def test_backfill_handles_late_arriving_runs_and_overwrites_on_redo(spark, out):
    runs = table(
        spark,
        "test_runs",
        "run_id suite started_at",
        *[(n, "s", at(n)) for n in (1, 2, 3)]
    )
    samples = table(
        spark, "request_samples", "run_id sample_seq label", (1, 1, "a"), (3, 1, "a")
    )
    summaries = table(spark, "run_summaries")

    def run_backfill(runs, samples, **options):
        history = backfill_release_comparisons(
            runs, summaries, samples, out, slices=1, **options
        )
        return collect_sorted_tuples(history, "run_id previous_run_id")

    assert run_backfill(runs.where("run_id <> 2"), samples) == [(1, None), (3, 1)]
    assert run_backfill(runs, samples) == [(1, None), (3, 2)]
    assert run_backfill(runs, samples.where("run_id = 3"), redo=True) == [(3, 2)]


def test_rollup_counts_each_run_once(tables, out):
    with stopping_at_commit(2):
        refresh_daily_rollup(
            tables.samples.where("run_id > 10"), tables.runs, out, loads=2
        )
    refresh_daily_rollup(tables.samples, tables.runs, out)
    rollup = refresh_daily_rollup(tables.samples, tables.runs, out)
    assert_matches_sql(rollup, tables, "refresh_daily_rollup")


def test_catalog_upsert_handles_reordering_replays_and_late_downloads(
    spark, tables, out
):
    empty_archives = tables.archives.limit(0)
    is_late = col("fetched_at") > at()
    upsert_artifact_catalog(tables.listings.where(is_late), empty_archives, out)
    upsert_artifact_catalog(tables.listings.where(~is_late), empty_archives, out)
    upsert_artifact_catalog(tables.listings.where(is_late), tables.archives, out)
    catalog = upsert_artifact_catalog(tables.listings, empty_archives, out)
    assert_matches_sql(catalog, tables, "upsert_artifact_catalog")
    artifact_rows = run_sql(tables.data_dir, statement("read_artifacts"))
    expected = sorted(
        {row["listing_id"]: row["error"] for row in artifact_rows}.items()
    )
    assert collect_sorted_tuples(read_table(spark, out, "loaded_listings")) == expected


def test_compaction_is_atomic_and_preserves_all_distinct_rows(spark, tables, out):
    with stopping_at_commit(1):
        compact_sample_history(tables.samples, out)
    assert not Store(spark, out).has(COMPACT_SAMPLES)

    compact_sample_history(tables.samples, out)
    compacted = read_table(spark, out, "compact_samples")
    assert collect_sorted_tuples(compacted.drop("day")) == collect_sorted_tuples(
        tables.samples.distinct()
    )
    assert "day=2025-03-01" in {
        Path(path).parent.name for path in compacted.inputFiles()
    }
    rerun_stats = compact_sample_history(compacted, out)
    assert set(collect_sorted_tuples(rerun_stats, "copies_removed")) == {(0,)}
