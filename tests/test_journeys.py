"""Tests for user journeys, which are sessionized per hour and then merged."""

import re

from loadgate.analytics.journeys import user_journeys
from tests.support.frames import (
    at,
    get_physical_plan,
    recorded_plans,
    settings,
    table,
    collect_sorted_tuples,
)


def test_journeys_span_hours_and_requests_are_shuffled_once(spark):
    steps = [
        (0, "pay"),
        (1, "home"),
        (2, "pay"),
        (3600, "pay"),
        (7200, "cart"),
        (7201, "home"),
    ]
    requests = [("u1", *step) for step in steps] + [
        ("u2", 0, "home"),
        ("u2", 3600, "home"),
    ]
    rows = [
        (1, seq, user, label, at(offset_s), 10, offset_s < 3600 or label == "home")
        for seq, (user, offset_s, label) in enumerate(requests)
    ]
    columns = "run_id sample_seq thread_name label ts elapsed_ms success"
    samples = table(spark, "request_samples", columns, *rows, rows[1], rows[3])
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), recorded_plans() as plans:
        result = user_journeys(samples)
        plans.append(get_physical_plan(result))

    result_columns = (
        "thread_name journey_no requests labels duration_ms failed first_failed_label"
    )
    assert collect_sorted_tuples(result, result_columns) == [
        ("u1", 1, 1, 1, 10, 0, None),
        ("u1", 2, 4, 3, 7_199_010, 2, "pay"),
        ("u1", 3, 1, 1, 10, 0, None),
        ("u2", 1, 1, 1, 10, 0, None),
        ("u2", 2, 1, 1, 10, 0, None),
    ]
    plan_text = "\n".join(plans)
    assert not re.search(
        r"Exchange hashpartitioning\(.*\b(sample_seq|label)#", plan_text
    )
    aggregation_match = re.search(r"(?s)collect_set.*?row_number", plan_text)
    assert aggregation_match and "Exchange" not in aggregation_match[0]
