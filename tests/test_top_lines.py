"""Tests for selecting the top N log lines per group without sorting full rows."""

import re

import pytest
from pyspark.sql.functions import desc

from loadgate.operators import joins
from loadgate.operators.samples import top_lines
from tests.support.frames import (
    get_physical_plan,
    recorded_plans,
    table,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("broadcast_values", [0, 1000])
def test_ranking_scans_only_key_and_sort_columns(
    spark, out, monkeypatch, broadcast_values
):
    monkeypatch.setattr(joins, "_BROADCAST_VALUES", broadcast_values)
    rows = [(1, seq, [None, "a"][seq % 2], seq, f"/{seq}") for seq in range(-2, 66)]
    rows += [*rows[-3:], (2, None, "a", 7, "/unnumbered")]
    samples = table(
        spark, "request_samples", "run_id sample_seq label elapsed_ms url", *rows
    )
    samples.repartition(3).write.parquet(out)
    with recorded_plans() as plans:
        top_df = top_lines(
            spark.read.parquet(out), ["run_id", "label"], [desc("elapsed_ms")], 2
        )
        plans.append(get_physical_plan(top_df))

    scans = re.findall(r"(?s)dense_rank.*?ReadSchema: struct<(\S+)", "\n".join(plans))
    assert scans == ["run_id:bigint,sample_seq:bigint,elapsed_ms:bigint,label:string>"]
    assert collect_sorted_tuples(top_df, "run_id label place url") == [
        (1, None, 1, "/64"),
        (1, None, 2, "/62"),
        (1, "a", 1, "/65"),
        (1, "a", 2, "/63"),
        (2, "a", 1, "/unnumbered"),
    ]
