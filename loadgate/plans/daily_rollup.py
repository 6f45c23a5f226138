"""Incrementally aggregate daily traffic, errors and latency per suite and label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from loadgate.functions.gate import is_failed, is_server_error
from loadgate.functions.times import utc_day
from loadgate.limits import DEFAULT_LIMITS, GateLimits
from loadgate.operators import folds
from loadgate.plans.slices import range_predicates
from loadgate.sinks.store import Store, StoredTable
from loadgate.sources.tables import Tables
from loadgate.storage import checkpoint_to_storage, scratch_folder

# Store the mean as a sum and a count so that incremental loads merge exactly.
DAILY_ROLLUP = StoredTable(
    "daily_rollup",
    "suite string, day date, label string, runs bigint, samples bigint, failed bigint, "
    "errors_5xx bigint, timed bigint, total_ms double, max_ms bigint",
    key=("suite", "day", "label"),
)
LOADED_RUNS = StoredTable("loaded_runs", "run_id bigint")


def _merge_runs(
    store: Store, samples: DataFrame, runs: DataFrame, limits: GateLimits
) -> None:
    metrics = {
        "samples": folds.count(),
        "failed": folds.count(is_failed()),
        "errors_5xx": folds.count(is_server_error(limits)),
        "timed": folds.count(col("elapsed_ms").isNotNull()),
        "total_ms": folds.total(col("elapsed_ms").cast("double")),
        "max_ms": folds.highest("elapsed_ms"),
    }
    run_aggregates = checkpoint_to_storage(
        samples.where(col("ts").isNotNull())
        .groupBy("run_id", utc_day("ts").alias("day"), "label")
        .agg(lit(1).alias("runs"), *folds.partial_aggregates(metrics))
        .join(store.read(LOADED_RUNS), "run_id", "left_anti")
        .join(runs.select("run_id", "suite"), "run_id", "left")
    )
    merged = (
        store.with_stored(DAILY_ROLLUP, run_aggregates, near="day")
        .groupBy(*DAILY_ROLLUP.key)
        .agg(F.sum("runs").alias("runs"), *folds.merge(metrics))
    )
    store.commit(
        {DAILY_ROLLUP: merged, LOADED_RUNS: run_aggregates.select("run_id").distinct()}
    )


def refresh_daily_rollup(
    samples: DataFrame,
    runs: DataFrame,
    output_root: str,
    loads: int = 1,
    limits: GateLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Merge complete runs into `daily_rollup`, which has one row per suite, UTC day and label.

    Each load writes only the affected rows, so a late-arriving run updates only its own days. Run
    IDs are recorded in the same commit, and runs that are already loaded are skipped.
    """
    store = Store(samples.sparkSession, output_root)
    for batch_filter in range_predicates(runs, "run_id", loads):
        _merge_runs(
            store, samples.where(batch_filter), runs.where(batch_filter), limits
        )
    return store.read(DAILY_ROLLUP).select(
        *DAILY_ROLLUP.key,
        "runs",
        "samples",
        "failed",
        "errors_5xx",
        try_divide("total_ms", "timed").alias("avg_ms"),
        "max_ms",
    )


def refresh_daily_rollup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return refresh_daily_rollup(
        tables.samples, tables.runs, scratch_folder(spark), loads=3
    )
