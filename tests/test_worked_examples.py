"""Small test cases with hand-calculated expected results."""

import pytest

from loadgate.analytics.causes import latency_attribution, response_size_changes
from loadgate.analytics.confidence import regression_confidence
from loadgate.analytics.journeys import user_journeys
from loadgate.analytics.run_changes import failing_streaks
from loadgate.plans.gate import release_report_from_logs
from tests.support.frames import at, table, collect_sorted_tuples


@pytest.fixture
def runs(spark):
    return table(
        spark, "test_runs", "run_id suite started_at", (1, "s", at()), (2, "s", at(60))
    )


def log(spark, columns, requests):
    numbered_rows = [(seq, *request) for seq, request in enumerate(requests)]
    return table(spark, "request_samples", f"sample_seq {columns}", *numbered_rows)


def test_regression_confidence_classifies_each_finding(spark, runs):
    # For 100 samples, the p90 bounds are at ranks 90 -/+ 1.645 * 3, rounded outwards: 85 and 95.
    offsets = {"slower": (0, 115), "same": (915, 915), "unsure": (0, 5)}
    requests = [
        (run, label, offset + rank)
        for label, run_offsets in offsets.items()
        for run, offset in enumerate(run_offsets, 1)
        for rank in range(1, 101)
    ]
    requests += [(1, "short", 1), (2, "short", 1000)]
    result_df = regression_confidence(
        runs, log(spark, "run_id label elapsed_ms", requests)
    )
    assert collect_sorted_tuples(
        result_df, "label worst_case_pct best_case_pct finding"
    ) == [
        ("same", pytest.approx(-1000 / 1010), pytest.approx(1), "WITHIN_LIMIT"),
        ("short", None, None, "INCONCLUSIVE"),
        ("slower", pytest.approx(-12500 / 210), pytest.approx(-52.5), "REGRESSED"),
        ("unsure", pytest.approx(-15), pytest.approx(500 / 90), "INCONCLUSIVE"),
    ]


@pytest.mark.parametrize(
    ("policy", "verdict"), [("strict", "FAIL"), ("lenient", "PASS")]
)
def test_release_report_from_logs_applies_policy(spark, runs, policy, verdict):
    # A single 5xx error is within the threshold, but a 20% error rate (1 in 5) is not.
    baseline = [
        (1, label, 100, "200", True)
        for label in ("fast", "edge", "slow", "broken", "gone")
    ]
    current = [(2, "slow", 125), (2, "fast", 80), (2, "edge", 111), (2, "new", 7)]
    current = [(*request, "200", True) for request in current] + [
        (2, "broken", 100, "503", False)
    ]
    samples = log(
        spark, "run_id label elapsed_ms response_code success", baseline + current
    )
    report = release_report_from_logs(runs, samples, policy)
    assert collect_sorted_tuples(
        report, "row_index label errors_5xx deviation_pct status band run_verdict"
    ) == [
        (0, "slow", 0, -20.0, "FAIL", "RED", verdict),
        (1, "fast", 0, 25.0, "PASS", "GREEN", verdict),
        (2, "edge", 0, -9.91, "PASS", "AMBER", verdict),
        (3, "new", 0, None, "FAIL", None, verdict),
        (4, "broken", 1, 0.0, "FAIL", "GREEN", verdict),
    ]


def test_journeys_start_at_most_frequent_entry_label(spark):
    steps_by_user = {"u1": "home pay pay home", "u2": "home", "u3": "pay home"}
    requests = [
        (1, user, label, at(offset_s), 250, label == "home")
        for user, labels in steps_by_user.items()
        for offset_s, label in enumerate(labels.split())
    ]
    result_df = user_journeys(
        log(spark, "run_id thread_name label ts elapsed_ms success", requests)
    )
    columns = (
        "thread_name journey_no requests labels busy_ms duration_ms first_failed_label"
    )
    assert collect_sorted_tuples(result_df, columns) == [
        ("u1", 1, 3, 2, 750, 2250, "pay"),
        ("u1", 2, 1, 1, 250, 250, None),
        ("u2", 1, 1, 1, 250, 250, None),
        ("u3", 1, 1, 1, 250, 250, "pay"),
        ("u3", 2, 1, 1, 250, 250, None),
    ]


def test_latency_attribution_separates_speed_and_mix_effects(spark, runs):
    # Both existing labels get faster, but the request mix raises mean latency from 325 to 575 ms.
    # The speed and mix effects sum to that 250 ms increase.
    baseline = [(1, "fast", 100)] * 3 + [(1, "slow", 1000)]
    current = [
        (2, "fast", 80),
        (2, "slow", 900),
        (2, "slow", 900),
        (2, "new", 420),
        (2, "new", -1),
    ]
    result_df = latency_attribution(
        runs, log(spark, "run_id label elapsed_ms", baseline + current)
    )
    assert collect_sorted_tuples(result_df, "label speed_effect_ms mix_effect_ms") == [
        ("fast", -10, -45),
        ("new", 0, 105),
        ("slow", -37.5, 237.5),
    ]


def test_response_size_changes_ignores_failed_requests(spark, runs):
    baseline = [
        (1, label, 999, True) for label in ("emptied", "bloated", "same", "gone")
    ]
    current = [
        (2, "emptied", 9, True),
        (2, "bloated", 999, True),
        (2, "bloated", 8999, True),
    ]
    current += [(2, "same", 999, True), (2, "same", 0, False)]
    result_df = response_size_changes(
        runs, log(spark, "run_id label bytes success", baseline + current)
    )
    assert collect_sorted_tuples(result_df, "label size_ratio finding") == [
        ("bloated", pytest.approx(3), "GREW"),
        ("emptied", pytest.approx(0.01), "SHRUNK"),
        ("same", pytest.approx(1), "SIMILAR"),
    ]


def test_failing_streak_ends_at_next_passing_run(spark):
    error_rates = dict(enumerate(["5", "2", "0", "1", "9", "0", "n/a"], 1))
    run_rows = [(run, "s", at(60 * run)) for run in error_rates]
    summary_rows = [(run, 0, rate) for run, rate in error_rates.items()]
    result_df = failing_streaks(
        table(spark, "test_runs", "run_id suite started_at", *run_rows),
        table(spark, "run_summaries", "run_id row_pos error_pct", *summary_rows),
        table(spark, "request_samples"),
    )
    assert collect_sorted_tuples(
        result_df, "first_run_id last_run_id failed_runs recovery_run_id recovery_s"
    ) == [
        (1, 2, 2, 3, 120),
        (5, 5, 1, 6, 60),
        (7, 7, 1, None, None),
    ]
