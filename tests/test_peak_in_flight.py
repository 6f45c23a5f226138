"""Tests for the block-wise sweep-line count of in-flight requests."""

import re

from loadgate.analytics.load import peak_in_flight
from loadgate.operators import tasks
from tests.support.frames import at, get_physical_plan, table, collect_sorted_tuples


def test_partition_count_scales_with_input_without_grouping_by_timestamp(
    spark, monkeypatch
):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 2)
    for num_rows in (500, 1000):
        rows = [(1, seq, at(seq), 5) for seq in range(num_rows)]
        samples = table(
            spark, "request_samples", "run_id sample_seq ts elapsed_ms", *rows
        )
        plan = get_physical_plan(peak_in_flight(samples))
        assert re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan) == [str(num_rows + 1)]
        assert not re.search(r"Aggregate\(keys=\[[^]]*\b(at|ts)#", plan)


def test_concurrency_and_idle_gaps_carry_across_block_boundaries(spark):
    # Two requests are in flight during 9-12 s and 51-53 s, and none during 35-50 s and 54-56 s.
    requests = [(0, 35), (9, 2), (11, 1), (50, 3), (51, 3), (56, 4)]
    rows = [
        (1, seq, at(start_s), 1000 * duration_s)
        for seq, (start_s, duration_s) in enumerate(requests)
    ]
    samples = table(
        spark, "request_samples", "run_id sample_seq ts elapsed_ms", *rows, rows[1]
    )
    assert collect_sorted_tuples(peak_in_flight(samples)) == [
        (1, 6, 2, at(9), 43_000.0, 48 / 60)
    ]
