"""Tests for the outputs of the gate and publishing jobs, including reruns."""

import csv
import io

import pytest
from pyspark.sql.functions import col

from loadgate.plans import gate, publish
from loadgate.plans.release_chain import publish_and_gate_releases
from loadgate.sinks.store import read_table
from loadgate.sources.published import read_summaries
from loadgate.sources.tables import Tables
from tests.support import brute_force
from tests.support.frames import (
    assert_same_rows,
    at,
    collect_dicts,
    read_files,
    stopping_at_commit,
    table,
    collect_sorted_tuples,
)

SUMMARY_HEADER = (
    "Label,Samples,errorCount,Error %,Average,Min,Max,90% Line,95% Line,99% Line,throughput,"
    "receivedKBytesPerSec,sentKBytesPerSec\n"
)
COMPARISON_HEADER = (
    "Label,Sum of 5xx Error Count,90% Line Previous Release,90% Line Current Release,"
    "90% Line Difference,% Response Time Deviation,Status\n"
)


@pytest.fixture
def releases(spark):
    """Bucket `shop` has two releases, `solo` has one, and `twice` has a duplicate label."""
    published_runs = [("shop", 1), ("shop", 2), ("solo", 2), ("twice", 3)]
    objects = table(
        spark,
        "store_objects",
        "bucket object_key last_modified run_id",
        *[
            (bucket, f"Performance_test/{run}.csv", at(run), run)
            for bucket, run in published_runs
        ],
    )
    summaries = table(
        spark,
        "run_summaries",
        "run_id row_pos label p90_ms error_pct",
        (1, 0, "z", 100.0, "0"),
        (2, 0, "z", 112.0, "0"),
        (3, 0, "z", 1.0, "0"),
        (3, 1, "z", 1.0, "0"),
    )
    samples = table(
        spark,
        "request_samples",
        "run_id sample_seq label response_code",
        (2, 9, "<a>, b", "500"),
        (2, 4, "z", "200"),
        (3, 1, "z", "200"),
    )
    return objects, summaries, samples


def test_each_listing_is_published_once_or_rejected(spark, awkward_dir, out):
    tables = Tables(spark, awkward_dir)
    with stopping_at_commit(1):
        publish.publish_run_summaries(tables.listings, tables.archives, out)
    publish.publish_run_summaries(tables.listings, tables.archives, out)

    expected = brute_force.group_rows(
        brute_force.publish_run_summaries(awkward_dir), "object_key"
    )
    written_files = read_files(out, "Performance_test/*")
    assert set(written_files) == {key for (key,) in expected}
    for key, text in written_files.items():
        assert text.startswith(SUMMARY_HEADER)
        labels = [row["Label"] for row in csv.DictReader(io.StringIO(text, newline=""))]
        assert labels == [row["label"] for row in expected[key,]]
    outcomes = [
        (row["listing_id"], row["outcome"])
        for row in brute_force.publish_outcomes(awkward_dir)
    ]
    failures = sorted(outcome for outcome in outcomes if outcome[1] != "OK")
    assert (
        collect_sorted_tuples(
            read_table(spark, out, "rejected_listings"), "listing_id problem"
        )
        == failures
    )


def test_aggregate_report_overwrites_only_input_runs(spark, out):
    columns = "run_id sample_seq label ts elapsed_ms bytes"
    initial_samples = table(
        spark,
        "request_samples",
        columns,
        (1, 1, "a", at(), 500, 1024),
        (2, 1, "old", *[None] * 3),
    )
    publish.aggregate_report(initial_samples, out)
    publish.aggregate_report(
        table(spark, "request_samples", "run_id sample_seq label", (2, 1, " b")), out
    )
    metrics = "1,0,0.0" + ",500.0" * 6 + ",2.0,2.0,"
    null_metrics = "1,0,0.0" + "," * 9
    assert read_files(out, "*") == {
        "1.csv": f"{SUMMARY_HEADER}a,{metrics}\nTotal,{metrics}\n",
        "2.csv": f"{SUMMARY_HEADER} b,{null_metrics}\nTotal,{null_metrics}\n",
    }


def test_comparison_overwrites_only_compared_buckets(spark, releases, out):
    objects, summaries, samples = releases
    gate.compare_latest_releases(objects, summaries, samples, out)
    initial_files = read_files(out, "*.csv")
    assert initial_files == {
        "bucket=shop/comparison.csv": (
            f'{COMPARISON_HEADER}z,0,100.0,112.0,-12.0,-10.71,FAIL\n"<a>, b",1,,,,,FAIL\n'
        ),
        "bucket=solo/comparison.csv": (
            f'{COMPARISON_HEADER}z,0,,112.0,,,FAIL\n"<a>, b",1,,,,,FAIL\n'
        ),
    }
    rejected_buckets = read_table(spark, out, "refused_buckets")
    assert collect_sorted_tuples(rejected_buckets, "bucket problem") == [
        ("twice", "REPEATED_LABEL_IN_CURRENT")
    ]

    shop_objects = objects.where(col("bucket") == "shop")
    gate.compare_latest_releases(
        shop_objects, summaries, samples.where("label = 'z'"), out
    )
    updated_files = {
        "bucket=shop/comparison.csv": f"{COMPARISON_HEADER}z,0,100.0,112.0,-12.0,-10.71,FAIL\n",
    }
    assert read_files(out, "*.csv") == initial_files | updated_files


def test_rejects_output_paths_inside_scanned_locations(releases, out):
    with pytest.raises(ValueError, match="searched"):
        gate.compare_latest_releases(
            *releases, f"{out}/shop/Performance_test/comparisons"
        )
    with pytest.raises(ValueError, match="searched"):
        gate.latest_release_report(*releases, "s3a://shop/reports")
    assert (
        gate.compare_latest_releases(*releases, f"{out}/Published", prefix="P").count()
        == 4
    )


def test_reports_are_written_once_per_timestamp(releases, out):
    objects, summaries, samples = releases
    first_ts = "20250301120000"
    second_ts = "20250302120000"
    with stopping_at_commit(1):
        gate.latest_release_report(*releases, out, first_ts)
    initial_rows = collect_sorted_tuples(
        gate.latest_release_report(*releases, out, first_ts)
    )
    assert (
        collect_sorted_tuples(
            gate.latest_release_report(
                objects, summaries, samples.limit(0), out, first_ts
            )
        )
        == initial_rows
    )
    gate.latest_release_report(*releases, out, second_ts)

    pages = read_files(out, "*.html")
    assert set(pages) == {
        f"{ts}/bucket={bucket}/report_{ts}.html"
        for ts in (first_ts, second_ts)
        for bucket in ("shop", "solo")
    }
    page = pages[f"{first_ts}/bucket=shop/report_{first_ts}.html"]
    assert '<td style="background: #FF0000">-10.71</td>' in page
    assert page.count('<th style="background: #00FF00">PASS</th>') == 1
    assert "<td>&lt;a&gt;, b</td>" in page


@pytest.mark.parametrize("stamp", ["2025", "20251301120000", "../20250301120"])
def test_rejects_invalid_report_timestamp(releases, out, stamp):
    with pytest.raises(ValueError):
        gate.latest_release_report(*releases, out, stamp)


def test_compare_delivered_files_records_rejected_inputs(spark, out):
    header = "Label,90% Line,Error %\n"
    columns = "file_id run_id arrived_at content"
    # The truncated file and the ragged record are synthetic test data.
    summaries = [
        (1, "a,90,0"),
        (1, "a,100,0"),
        (1, "a,1"),
        (2, "a,1,0"),
        (3, "a,1,0\na,2,0"),
    ]
    summary_files = table(
        spark,
        "summary_files",
        columns,
        *[
            (file_id, run, at(), header + rows)
            for file_id, (run, rows) in enumerate(summaries)
        ],
    )
    log_csv = "label,responseCode\na,500\nragged\n"
    log_files = table(
        spark,
        "log_files",
        columns,
        (7, 1, at(), log_csv),
        (8, 3, at(), log_csv),
        (9, 2, at(), ""),
    )
    runs = table(
        spark, "test_runs", "run_id suite", (1, "fine"), (2, "unlogged"), (3, "twice")
    )
    gate.compare_delivered_files(summary_files, log_files, runs, out)

    assert read_files(out, "*.csv") == {
        "suite=fine/comparison.csv": f"{COMPARISON_HEADER}a,1,90.0,100.0,-10.0,-10.0,FAIL\n"
    }
    assert collect_sorted_tuples(
        read_table(spark, out, "refused_suites"), "suite problem"
    ) == [
        ("twice", "REPEATED_LABEL_IN_CURRENT"),
        ("unlogged", "NO_LOG"),
    ]
    assert collect_sorted_tuples(
        read_table(spark, out, "rejected_summaries"), "file_id problem"
    ) == [
        (2, "FIELD_COUNT"),
    ]
    assert collect_sorted_tuples(
        read_table(spark, out, "rejected_logs"), "file_id record_no rejected_text"
    ) == [
        (7, 2, "ragged"),
        (8, 2, "ragged"),
        (9, None, ""),
    ]


def test_rerun_stores_one_verdict_or_rejection_per_document(spark, releases, out):
    _, summaries, samples = releases
    body = '{"z": {"pct1ResTime": 100}, "Total": {"errorPct": 1}}'
    documents = table(
        spark, "statistics_docs", "doc_id run_id body", (1, 2, body), (2, 2, "[]")
    )
    runs = table(
        spark, "test_runs", "run_id suite started_at", (1, "s", at(1)), (2, "s", at(2))
    )
    gate.gate_new_statistics(documents, runs, summaries, samples, out)
    verdicts = gate.gate_new_statistics(documents, runs, summaries, samples, out)
    assert collect_sorted_tuples(verdicts) == [(1, 2, 1, 2, 1, 1, 1.0, "PASS")]
    assert collect_sorted_tuples(read_table(spark, out, "rejected_documents")) == [
        (2, 2, "NOT_OBJECT", "[]")
    ]


def test_published_summaries_round_trip_with_run_ids(spark, awkward_dir, out):
    tables = Tables(spark, awkward_dir)
    published_df = publish.publish_run_summaries(tables.listings, tables.archives, out)
    result_df = read_summaries(spark, f"{out}/Performance_test")
    assert collect_sorted_tuples(
        result_df, "run_id row_pos p90_ms"
    ) == collect_sorted_tuples(published_df, "run_id row_pos p90_ms")


def test_export_excludes_previously_exported_rows(spark, out):
    for run_id in (1, 2):
        summary = table(
            spark, "run_summaries", "run_id row_pos label", (run_id, 0, "a")
        )
        assert collect_sorted_tuples(
            publish.export_summary_files(summary, out), "run_id"
        ) == [(run_id,)]


def test_restarted_pipeline_writes_each_summary_and_report_once(
    spark, awkward_dir, tmp_path, out
):
    tables = Tables(spark, awkward_dir)
    job_args = (tables.listings, tables.archives, tables.runs, tables.samples, out)
    with stopping_at_commit(2):
        publish_and_gate_releases(*job_args, stamp="20250301120000")
    report = publish_and_gate_releases(*job_args, stamp="20250301120000")
    assert_same_rows(
        collect_dicts(report), brute_force.publish_and_gate_releases(awkward_dir)
    )

    keys = collect_sorted_tuples(
        read_table(spark, f"{out}/buckets", "published_keys"), "object_key"
    )
    assert [key for (key,) in keys] == sorted(
        read_files(tmp_path / "out/buckets", "*.csv")
    )
    rejected_listings = read_table(spark, f"{out}/buckets", "rejected_listings")
    assert len(keys) + rejected_listings.count() == tables.listings.count()
    reported_suites = set(collect_sorted_tuples(report, "suite"))
    unreported_df = read_table(
        spark, f"{out}/reports/20250301120000", "unreported_suites"
    )
    unreported_suites = collect_sorted_tuples(unreported_df, "suite")
    assert len(read_files(tmp_path / "out/reports", "*.html")) == len(reported_suites)
    assert sorted([*reported_suites, *unreported_suites]) == collect_sorted_tuples(
        tables.runs.select("suite").distinct()
    )
