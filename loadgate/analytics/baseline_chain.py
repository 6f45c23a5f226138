"""Replay the latency gate, updating the baseline only when a run passes.

Each decision depends on the previous one, but a long series can still be processed in parallel by
partitioning it into time blocks. If any point in a block is accepted, so is the one with the lowest
p90, and later decisions no longer depend on the block's initial baseline. A block therefore reduces
to a single point that is evaluated on its minimum p90 and yields a known final baseline. The same
sequential scan runs three times: within blocks to summarise them, across those summaries, and
within blocks again, seeded with their actual initial baselines.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct
from pyspark.sql.types import StructType

from loadgate.functions.gate import deviation_pct
from loadgate.functions.times import DAY, time_block
from loadgate.limits import DEFAULT_LIMITS, GateLimits
from loadgate.operators.history import RUN_ORDER, SERIES_KEYS, series_points
from loadgate.sources.tables import Tables

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DECISION_SCHEMA = "baseline_run_id bigint, baseline_ms double, accepted boolean"


def _evaluate_baseline_batches(
    limit_pct: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Evaluate sorted rows batch by batch, keeping only the current baseline as state."""
    baseline_run_id, baseline_ms = None, None
    for batch in batches:
        baseline_run_ids = []
        baseline_values = []
        decisions = []
        columns = (
            batch.select(["opens", "tested_ms", "run_id", "p90_ms"])
            .to_pydict()
            .values()
        )
        for is_group_start, tested_ms, run_id, p90_ms in zip(*columns):
            if is_group_start:
                baseline_run_id, baseline_ms = None, None
            accepted = (
                is_group_start
                or (baseline_ms - tested_ms) / tested_ms * 100 >= limit_pct
            )
            baseline_run_ids.append(baseline_run_id)
            baseline_values.append(baseline_ms)
            decisions.append(accepted)
            if accepted:
                baseline_run_id, baseline_ms = run_id, p90_ms
        yield (
            batch.append_column(
                "baseline_run_id", pa.array(baseline_run_ids, pa.int64())
            )
            .append_column("baseline_ms", pa.array(baseline_values, pa.float64()))
            .append_column("accepted", pa.array(decisions, pa.bool_()))
        )


def _build_baseline_chain(
    df: DataFrame, keys: Sequence[str], limits: GateLimits
) -> DataFrame:
    """Evaluate `tested_ms` in run order; an accepted row's `p90_ms` becomes the baseline."""
    is_group_start = (
        row_number().over(Window.partitionBy(*keys).orderBy(*RUN_ORDER)) == 1
    )
    sorted_df = df.withColumn("opens", is_group_start).sortWithinPartitions(
        *keys, *RUN_ORDER
    )
    schema = StructType([*sorted_df.schema, *StructType.fromDDL(_DECISION_SCHEMA)])
    return sorted_df.mapInArrow(
        partial(_evaluate_baseline_batches, limits.min_deviation_pct), schema
    )


def accepted_baseline_chain(
    runs: DataFrame, summaries: DataFrame, limits: GateLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compare each label's p90 with its last accepted p90, so regressions never set a baseline."""
    block_keys = [*SERIES_KEYS, "block"]
    points = series_points(runs, summaries).select(
        *SERIES_KEYS,
        time_block("started_at", DAY).alias("block"),
        *RUN_ORDER,
        "p90_ms",
        col("p90_ms").alias("tested_ms"),
    )
    block_summaries = (
        _build_baseline_chain(points, block_keys, limits)
        .where("accepted")
        .groupBy(*block_keys)
        .agg(
            F.max(struct(*RUN_ORDER, "p90_ms")).alias("exit"),
            F.min("p90_ms").alias("tested_ms"),
        )
        .select(*block_keys, "exit.*", "tested_ms")
    )
    # An initial baseline has a null start time, so it sorts first in its block and seeds the scan.
    initial_baselines = (
        _build_baseline_chain(block_summaries, SERIES_KEYS, limits)
        .where(~col("opens"))
        .select(*block_keys, "baseline_run_id", "baseline_ms")
        .toDF(*block_keys, "run_id", "p90_ms")
    )
    return (
        _build_baseline_chain(
            points.unionByName(initial_baselines, allowMissingColumns=True),
            block_keys,
            limits,
        )
        .where(col("started_at").isNotNull())
        .select(
            *SERIES_KEYS,
            "run_id",
            "p90_ms",
            "baseline_run_id",
            "baseline_ms",
            deviation_pct("baseline_ms", "p90_ms").alias("deviation_pct"),
            "accepted",
        )
    )


def accepted_baseline_chain_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return accepted_baseline_chain(tables.runs, tables.summaries)
