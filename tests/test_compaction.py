"""Tests for compacting the request history into daily partitions."""

import re
from collections import Counter
from pathlib import Path

from loadgate.operators import tasks
from loadgate.plans.retention import compact_sample_history
from loadgate.sinks.store import read_table
from tests.support.frames import at, recorded_plans, table, collect_sorted_tuples


def test_single_shuffle_deduplicates_and_splits_only_large_partitions(
    spark, out, monkeypatch
):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 10)
    large_day_rows = [(1, seq << 16, at(seq)) for seq in range(40)]
    null_ts_rows = [(2, seq << 16, None) for seq in range(40)]
    small_day_rows = [(run_id, 1, at(days=1)) for run_id in (3, 4, 5)]
    rows = large_day_rows + null_ts_rows + small_day_rows
    samples = table(spark, "request_samples", "run_id sample_seq ts", *rows, *rows[::2])
    with recorded_plans() as plans:
        compact_sample_history(samples, out)

    assert (
        len(re.findall(r"\bExchange ", plans[-1]))
        == len(re.findall(r"\bSort ", plans[-1]))
        == 1
    )
    compacted = read_table(spark, out, "compact_samples")
    assert collect_sorted_tuples(compacted, "run_id sample_seq ts") == rows
    file_counts = Counter(Path(path).parent.name for path in compacted.inputFiles())
    assert file_counts.pop("day=2025-03-02") == 1
    assert len(file_counts) == 2 and min(file_counts.values()) > 1
