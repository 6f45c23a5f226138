"""Boundary conditions that are too rare to appear in generated test data."""

from loadgate.analytics.load import load_plan_conformance
from loadgate.analytics.overlaps import overlapping_runs
from loadgate.analytics.quality import sample_quality_profile
from tests.support.frames import at, table, collect_sorted_tuples


def test_run_conforms_at_90_percent_of_planned_duration(spark):
    runs = table(spark, "test_runs", "run_id started_at", (1, at()), (2, at()))
    samples = table(
        spark,
        "request_samples",
        "run_id ts all_threads",
        (1, at(135), 10),
        (2, at(134.999999), 10),
    )
    result = load_plan_conformance(runs, samples)
    assert collect_sorted_tuples(result, "run_id finding") == [
        (1, "OK"),
        (2, "CUT_SHORT"),
    ]


def test_overlap_is_start_inclusive_and_end_exclusive(spark):
    runs = table(
        spark,
        "test_runs",
        "run_id target_host started_at duration_s",
        (1, "host", at(), 30),
        (2, "host", at(10), 10),
        (3, "host", at(30), 10),
    )
    sample_rows = [(1, at(9), 1), (1, at(10), 50), (1, at(20), 3)]
    samples = table(spark, "request_samples", "run_id ts elapsed_ms", *sample_rows)
    assert collect_sorted_tuples(overlapping_runs(runs, samples)) == [
        (1, 2, "host", at(10), 10.0, 1, 50.0, 2.0),
        (2, 1, "host", at(10), 10.0, 0, None, None),
    ]


def test_log_line_is_late_only_when_delay_exceeds_30_seconds(spark):
    samples = table(
        spark,
        "request_samples",
        "run_id sample_seq ts elapsed_ms",
        (1, 1, at(99), 1000),
        (1, 500_000, at(70), 0),
        (1, 900_000, at(69.999999), 0),
    )
    assert collect_sorted_tuples(sample_quality_profile(samples), "late_lines") == [
        (1,)
    ]
