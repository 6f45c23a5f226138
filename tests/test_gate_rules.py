"""Tests for the gate thresholds and their boundary conditions."""

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit

from loadgate import GateLimits
from loadgate.functions.gate import lenient_verdict, strict_verdict
from loadgate.functions.keys import key_folder, stamped_key
from loadgate.functions.numbers import parse_percent, round_half_even
from loadgate.functions.times import utc_day
from loadgate.operators.comparison import (
    compare_releases,
    release_report,
    validate_pairs,
)
from loadgate.sources.tables import Tables
from tests.support.frames import at, settings, table, collect_sorted_tuples

INF, NAN = float("inf"), float("nan")

# Inputs: label, response codes, previous and current p90. Expected: errors, deviation, status, band.
CASES = [
    ("fast", ["200", "504"], 200.0, 160.0, 0, 25.0, "PASS", "GREEN"),
    (
        "flat",
        ["Non HTTP response code: timeout"],
        300.0,
        300.0,
        0,
        0.0,
        "PASS",
        "GREEN",
    ),
    ("on the limit", ["200"], 90.0, 100.0, 0, -10.0, "PASS", "AMBER"),
    ("11% slower", ["200"], 100.0, 111.0, 0, -9.91, "PASS", "AMBER"),
    ("12% slower", ["200"], 100.0, 112.0, 0, -10.71, "FAIL", "RED"),
    ("a hair over", ["200"], 89996.0, 100000.0, 0, -10.0, "FAIL", "AMBER"),
    ("a hair slower", ["200"], 99999.0, 100000.0, 0, 0.0, "PASS", "GREEN"),
    (
        "errors",
        ["500", "501", "502", "503", "504"],
        120.0,
        100.0,
        4,
        20.0,
        "FAIL",
        "GREEN",
    ),
    ("new", ["200"], None, 50.0, 0, None, "FAIL", None),
    ("instant", ["200"], 10.0, 0.0, 0, INF, "PASS", "GREEN"),
    ("always instant", ["200"], 0.0, 0.0, 0, None, "FAIL", None),
    ("not a number", ["200"], NAN, 5.0, 0, None, "FAIL", None),
    (None, ["500"], 5.0, 5.0, 1, 0.0, "FAIL", "GREEN"),
]


def evaluate(spark, expression, schema, values):
    return [
        row[0]
        for row in spark.createDataFrame(values, schema).select(expression).collect()
    ]


def report(spark, overall_error_pct="0.5%", more_previous=(), **options):
    requests = [(label, code) for label, codes, *_ in CASES for code in codes]
    samples = table(
        spark,
        "request_samples",
        "run_id sample_seq label response_code",
        *[(2, seq, *request) for seq, request in enumerate(requests)],
    )
    previous_rows = [
        (1, case[0], case[2], "0") for case in CASES if case[2] is not None
    ]
    current_rows = [(2, case[0], case[3], "50%") for case in CASES]
    summary_rows = [
        *previous_rows,
        (1, "gone", 7.0, "0"),
        *more_previous,
        *current_rows,
        (2, "Total", 1.0, overall_error_pct),
    ]
    summaries = table(
        spark,
        "run_summaries",
        "row_pos run_id label p90_ms error_pct",
        *[(pos, *row) for pos, row in enumerate(summary_rows)],
    )
    pairs = spark.createDataFrame([(2, 1)], "run_id bigint, previous_run_id bigint")
    return release_report(
        samples, summaries, validate_pairs(pairs, summaries), "run_id", **options
    )


def test_report_preserves_log_order_and_applies_limits(spark):
    assert collect_sorted_tuples(
        report(spark), "row_index label errors_5xx deviation_pct status band"
    ) == [(index, case[0], *case[4:]) for index, case in enumerate(CASES)]


def test_error_codes_and_limits_are_configurable(spark):
    result = report(
        spark, limits=GateLimits(codes=("504",), min_deviation_pct=-20, max_5xx=2)
    )
    statuses = dict(collect_sorted_tuples(result, "label status"))
    assert (statuses["fast"], statuses["12% slower"], statuses[None]) == (
        "FAIL",
        "PASS",
        "PASS",
    )
    assert set(collect_sorted_tuples(result, "run_verdict")) == {("PASS",)}


def test_policies_differ_when_one_limit_is_exceeded(spark):
    columns = "run_verdict verdict_fill"
    assert set(collect_sorted_tuples(report(spark), columns)) == {("FAIL", "FF0000")}
    assert set(collect_sorted_tuples(report(spark, policy="lenient"), columns)) == {
        ("PASS", "00FF00")
    }
    with pytest.raises(ValueError, match="policy"):
        report(spark, policy="kind")


def test_duplicate_label_invalidates_pair_even_without_matching_samples(spark):
    assert report(spark, more_previous=[(1, "gone", 7.0, "0")]).isEmpty()


def test_lenient_and_strict_verdicts(spark):
    cases = {
        (0.0, 0): ["PASS", "PASS"],
        (1.0, 1): ["PASS", "PASS"],
        (1.01, 1): ["PASS", "FAIL"],
        (1.0, 2): ["PASS", "FAIL"],
        (1.01, 2): ["FAIL", "FAIL"],
        (None, 0): ["FAIL", "FAIL"],
        (NAN, 0): ["FAIL", "FAIL"],
    }
    verdicts = array(
        lenient_verdict("rate", "errors"), strict_verdict("rate", "errors")
    )
    assert evaluate(spark, verdicts, "rate double, errors int", list(cases)) == [
        *cases.values()
    ]


def test_run_compared_with_itself_has_zero_deviation(spark, stored_dir):
    tables = Tables(spark, stored_dir)
    pairs = tables.runs.select("run_id", col("run_id").alias("previous_run_id"))
    result = compare_releases(
        tables.samples, tables.summaries, validate_pairs(pairs, tables.summaries)
    )
    assert set(
        collect_sorted_tuples(result.where("p90_current > 0"), "deviation_pct")
    ) == {(0.0,)}


def test_parse_percent(spark):
    cases = {
        "0.5": 0.5,
        " 0.50 %": 0.5,
        "%1e1": 10.0,
        "0,4%": None,
        "NaN": None,
        "1d": None,
        "": None,
    }
    assert evaluate(spark, parse_percent("value"), "string", list(cases)) == [
        *cases.values()
    ]


def test_round_half_even_matches_numpy(spark):
    values = np.arange(-5000, 5001) / 1000
    rounded = evaluate(spark, round_half_even("value"), "double", values.tolist())
    assert rounded == values.round(2).tolist()
    assert "-0.0" not in map(str, rounded)


def test_key_folder(spark):
    cases = {
        "a/b/c.csv": "a/b/",
        "c.csv": "/",
        "a/": "a/",
        "a//c": "a/",
        "/c": "/",
        "a\n/b": "a\n/",
    }
    assert evaluate(spark, key_folder("value"), "string", list(cases)) == [
        *cases.values()
    ]


def test_key_timestamps_and_days_use_utc_regardless_of_session_time_zone(spark):
    key_and_day = array(
        stamped_key("f", lit("x"), "value", "csv"), utc_day("value").cast("string")
    )
    timestamps = [at(hours=11, minutes=59, seconds=59.9), at().replace(year=1969)]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert evaluate(spark, key_and_day, "timestamp", timestamps) == [
            ["f/x_20250301235959.csv", "2025-03-01"],
            ["f/x_19690301120000.csv", "1969-03-01"],
        ]


@pytest.mark.parametrize("codes", ["500", (500,), (), ("500", "500")])
def test_invalid_error_codes_are_rejected(codes):
    with pytest.raises((TypeError, ValueError)):
        GateLimits(codes=codes)
