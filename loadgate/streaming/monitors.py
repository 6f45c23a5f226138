"""Streaming dashboard metrics and alerts over the request stream. Rows are not deduplicated.

These jobs hold no streaming state. Each micro-batch merges its counts into the affected stored
rows, and reads only the key range of the stored table that it spans.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from loadgate.functions.gate import is_failed, is_server_error
from loadgate.functions.numbers import finite_or_null
from loadgate.functions.times import MINUTE, SECOND, time_block
from loadgate.limits import DEFAULT_LIMITS, GateLimits
from loadgate.operators import folds
from loadgate.operators.folds import MergeableAggregate
from loadgate.operators.history import with_previous_run
from loadgate.operators.joins import join_null_safe
from loadgate.operators.summaries import first_per_label
from loadgate.sinks.store import TOMBSTONE, Store, StoredTable
from loadgate.sources.tables import Tables
from loadgate.storage import checkpoint_to_storage, scratch_folder
from loadgate.streaming.feeds import replay
from loadgate.streaming.runtime import TableChanges, LiveJob

_COUNTS_DDL = "samples bigint, failed bigint, errors_5xx bigint"
LABEL_WINDOWS = StoredTable(
    "label_windows",
    f"run_id bigint, label string, window_start timestamp, {_COUNTS_DDL}, avg_ms double, "
    "max_ms bigint, timed bigint, total_ms double",
    key=("run_id", "label", "window_start"),
)
ERROR_ALERTS = StoredTable(
    "error_alerts",
    f"run_id bigint, window_start timestamp, {_COUNTS_DDL}",
    key=("run_id", "window_start"),
)
ERROR_TIME_BUCKETS = StoredTable("error_ticks", ERROR_ALERTS.schema, ERROR_ALERTS.key)
BASELINE_BREACHES = StoredTable(
    "baseline_breaches",
    "run_id bigint, label string, previous_run_id bigint, baseline_ms double, samples bigint, "
    "breaches bigint, at_risk boolean",
    key=("run_id", "label"),
)

_TIME_BUCKET_SIZE = 10 * SECOND
_MONITOR_INPUT = ("run_id", "ts", "label", "elapsed_ms", "success", "response_code")


def _count_aggregations(limits: GateLimits) -> dict[str, MergeableAggregate]:
    return {
        "samples": folds.count(),
        "failed": folds.count(is_failed()),
        "errors_5xx": folds.count(is_server_error(limits)),
    }


def _assign_windows(samples: DataFrame, window_size: int) -> DataFrame:
    window_start = timestamp_micros(time_block("ts", window_size)).alias("window_start")
    return samples.where(col("ts").isNotNull()).select(*_MONITOR_INPUT, window_start)


def stream_label_windows(
    samples: DataFrame, limits: GateLimits = DEFAULT_LIMITS
) -> LiveJob:
    """Maintain per-minute traffic, error and latency metrics for each label in `label_windows`.

    Late rows update their window, with no limit on lateness.
    """
    aggregations = _count_aggregations(limits) | {
        "timed": folds.count(col("elapsed_ms").isNotNull()),
        "total_ms": folds.total(col("elapsed_ms").cast("double")),
        "max_ms": folds.highest("elapsed_ms"),
    }

    def build_changes(batch: DataFrame, store: Store) -> TableChanges:
        batch_metrics = checkpoint_to_storage(
            batch.groupBy(*LABEL_WINDOWS.key).agg(
                *folds.partial_aggregates(aggregations)
            )
        )
        combined = store.with_stored(LABEL_WINDOWS, batch_metrics, near="window_start")
        merged = combined.groupBy(*LABEL_WINDOWS.key).agg(*folds.merge(aggregations))
        return {
            LABEL_WINDOWS: merged.withColumn("avg_ms", try_divide("total_ms", "timed"))
        }

    return LiveJob(_assign_windows(samples, MINUTE), LABEL_WINDOWS, build_changes)


def _explode_tick_offsets(
    buckets: DataFrame, min_offset: int, max_offset: int
) -> DataFrame:
    """Emit each row once per bucket offset in the inclusive range, shifting `window_start`."""
    start_us = unix_micros("window_start")
    shifted = [
        timestamp_micros(start_us + offset * _TIME_BUCKET_SIZE)
        for offset in range(min_offset, max_offset + 1)
    ]
    return buckets.withColumn("window_start", explode(array(*shifted)))


def stream_error_alerts(
    samples: DataFrame, limits: GateLimits = DEFAULT_LIMITS
) -> LiveJob:
    """Maintain an alert in `error_alerts` for each one-minute window over both error limits.

    Windows slide every ten seconds and are summed from the ten-second buckets in `error_ticks`. An
    alert is retracted if late rows bring its error rate back within the limit.
    """
    aggregations = _count_aggregations(limits)
    keys = list(ERROR_TIME_BUCKETS.key)
    max_offset = MINUTE // _TIME_BUCKET_SIZE - 1
    is_new = col("is_new")
    totals = [*folds.merge(aggregations), F.max("is_new").alias("touched")]

    def exceeds_limits(row_filter: Column) -> Column:
        samples, failed, errors = (
            F.sum(when(row_filter, col(name))) for name in aggregations
        )
        return (failed * 100 > samples * limits.max_error_pct) & (
            errors > limits.max_5xx
        )

    def build_changes(batch: DataFrame, store: Store) -> TableChanges:
        batch_counts = checkpoint_to_storage(
            batch.groupBy(*keys).agg(*folds.partial_aggregates(aggregations))
        )
        neighbor_keys = _explode_tick_offsets(
            batch_counts.select(*keys), -max_offset, max_offset
        )
        stored_counts = store.read_near(ERROR_TIME_BUCKETS, neighbor_keys, keys).join(
            neighbor_keys, keys, "left_semi"
        )
        buckets = checkpoint_to_storage(
            batch_counts.withColumn("is_new", lit(True)).union(
                stored_counts.withColumn("is_new", lit(False))
            )
        )
        alert_flags = [
            exceeds_limits(~is_new).alias("held"),
            (~exceeds_limits(lit(True))).alias(TOMBSTONE),
        ]
        windows = (
            _explode_tick_offsets(buckets, -max_offset, 0)
            .groupBy(*keys)
            .agg(*totals, *alert_flags)
        )
        return {
            ERROR_TIME_BUCKETS: buckets.groupBy(*keys).agg(*totals).where("touched"),
            ERROR_ALERTS: windows.where(
                col("touched") & (col("held") | ~col(TOMBSTONE))
            ),
        }

    return LiveJob(
        _assign_windows(samples, _TIME_BUCKET_SIZE), ERROR_ALERTS, build_changes
    )


def _get_baseline_p90s(runs: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the previous run's p90 for each run and label, keeping only finite values."""
    baselines = first_per_label(summaries, "p90_ms").select(
        col("run_id").alias("previous_run_id"),
        "label",
        finite_or_null("p90_ms").alias("baseline_ms"),
    )
    run_pairs = with_previous_run(runs).select("run_id", "previous_run_id")
    return run_pairs.join(
        baselines.where(col("baseline_ms").isNotNull()), "previous_run_id"
    )


def stream_baseline_breaches(
    samples: DataFrame,
    runs: DataFrame,
    summaries: DataFrame,
    limits: GateLimits = DEFAULT_LIMITS,
) -> LiveJob:
    """Count requests that exceed the previous release's p90 by more than the allowed deviation.

    A label is `at_risk` once more than 10% of its requests breach, as its own p90 would then fail
    the gate. `runs` and `summaries` are static and are read when the job is built.
    """
    baselines = checkpoint_to_storage(_get_baseline_p90s(runs, summaries))
    group_keys = [*BASELINE_BREACHES.key, "previous_run_id", "baseline_ms"]

    def build_changes(batch: DataFrame, store: Store) -> TableChanges:
        # Deviation check rearranged to avoid division: at -10 it is 9 * elapsed > 10 * baseline.
        elapsed_factor = (100 + limits.min_deviation_pct) / 10
        is_breach = col("elapsed_ms") * elapsed_factor > col("baseline_ms") * 10
        totals = [
            F.sum("samples").alias("samples"),
            F.sum("breaches").alias("breaches"),
        ]
        # Pre-aggregate by duration so that a high-volume run does not skew the join.
        duration_counts = batch.groupBy("run_id", "label", "elapsed_ms").agg(
            count("*").alias("samples")
        )
        batch_counts = checkpoint_to_storage(
            join_null_safe(duration_counts, baselines, BASELINE_BREACHES.key)
            .withColumn("breaches", when(is_breach, col("samples")).otherwise(0))
            .groupBy(*group_keys)
            .agg(*totals)
        )
        combined = store.with_stored(BASELINE_BREACHES, batch_counts, near="run_id")
        merged = combined.groupBy(*group_keys).agg(*totals)
        at_risk = col("breaches") * 10 > col("samples")
        return {BASELINE_BREACHES: merged.withColumn("at_risk", at_risk)}

    timed_samples = samples.select("run_id", "label", "elapsed_ms").where(
        col("elapsed_ms").isNotNull()
    )
    return LiveJob(timed_samples, BASELINE_BREACHES, build_changes)


def stream_label_windows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = replay(Tables(spark, data_dir), "request_samples", _MONITOR_INPUT)
    return (
        stream_label_windows(samples)
        .run(scratch_folder(spark))
        .drop("timed", "total_ms")
    )


def stream_error_alerts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = replay(Tables(spark, data_dir), "request_samples", _MONITOR_INPUT)
    return stream_error_alerts(samples).run(scratch_folder(spark))


def stream_baseline_breaches_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    samples = replay(tables, "request_samples", _MONITOR_INPUT)
    job = stream_baseline_breaches(samples, tables.runs, tables.summaries)
    return job.run(scratch_folder(spark))
