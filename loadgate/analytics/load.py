"""Reports on the load actually generated: timelines, concurrency, pacing and plan conformance."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    least,
    lit,
    max_by,
    min_by,
    stack,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from loadgate.functions.gate import is_failed
from loadgate.functions.load_plan import PLAN_DEFAULTS, get_plan_setting
from loadgate.functions.numbers import floor_to, zero_if_null, percent
from loadgate.functions.times import (
    MILLISECOND,
    MINUTE,
    SECOND,
    request_end,
    seconds_between,
    time_block,
)
from loadgate.operators import folds
from loadgate.operators.ordered import with_running_aggregates
from loadgate.operators.percentiles import group_percentiles
from loadgate.operators.samples import count_distinct_lines, distinct_lines, with_total
from loadgate.operators.tasks import spread, deduplicate_by_window
from loadgate.sources.tables import Tables

# HyperLogLog with 2 ** 13 registers: a standard error near 1.2 percent, in at most 8 KB.
_URL_SKETCH_BITS = 13


def run_timeline(
    samples: DataFrame, window_s: int = 10, trailing_s: int = 60
) -> DataFrame:
    """Aggregate each run's traffic, failures, p90 and active users per tumbling window.

    Empty windows are omitted; `empty_before` counts those skipped. The trailing error rate
    covers the `trailing_s` seconds up to the end of the window.
    """
    window_us = window_s * SECOND
    window_stats = group_percentiles(
        samples.where(col("ts").isNotNull()).withColumn(
            "start", time_block("ts", window_us)
        ),
        ["run_id", "start"],
        {"p90_ms": 90},
        {
            "samples": folds.count(),
            "failed": folds.count(is_failed()),
            "active_users": folds.highest("all_threads"),
            "bytes_received": folds.total(zero_if_null("bytes")),
        },
    )
    run_window = Window.partitionBy("run_id").orderBy("start")
    trailing_window = run_window.rangeBetween(
        min(window_us - trailing_s * SECOND, 0), Window.currentRow
    )
    trailing_pct = percent(
        F.sum("failed").over(trailing_window), F.sum("samples").over(trailing_window)
    )
    skipped_windows = (col("start") - lag("start").over(run_window)) / window_us - 1
    return window_stats.select(
        "run_id",
        timestamp_micros("start").alias("window_start"),
        "samples",
        "failed",
        "p90_ms",
        "active_users",
        "bytes_received",
        trailing_pct.alias("trailing_error_pct"),
        zero_if_null(skipped_windows.cast("bigint")).alias("empty_before"),
    )


def _sweep_time_blocks(requests: DataFrame) -> DataFrame:
    """Run a sweep line per run and ten-second block, with concurrency relative to the block start.

    End events sort before start events at the same timestamp, so intermediate counts never
    overstate concurrency.
    """
    start, end = unix_micros("ts"), request_end()
    event_cols = stack(lit(2), start, lit(1), end, lit(-1)).alias("at", "change")
    events = requests.select("run_id", "sample_seq", "elapsed_ms", event_cols)
    events = events.withColumn("block", floor_to("at", 10 * SECOND))
    keys = ["run_id", "block"]
    sweep_window = Window.partitionBy(*keys).orderBy(
        "at", "change", "sample_seq", "elapsed_ms"
    )
    running_level = F.sum("change").over(
        sweep_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    event_levels = deduplicate_by_window(
        spread(events, 2 * requests.count(), *keys), sweep_window
    ).withColumns(
        {
            "level": running_level - col("change"),
            "lasted": col("at") - lag("at").over(sweep_window),
        }
    )
    aggregates = {
        "net": folds.total("change"),
        "first_at": folds.lowest("at"),
        "last_at": folds.highest("at"),
        "request_time": folds.total(col("lasted").cast("double") * col("level")),
    }
    level_stats = event_levels.groupBy(*keys, "level").agg(
        *folds.partial_aggregates(aggregates),
        F.sum("lasted").alias("time"),
        F.min(when(col("change") > 0, col("at"))).alias("rose_at"),
    )
    level_after_start = when(col("rose_at").isNotNull(), col("level") + 1)
    return level_stats.groupBy(*keys).agg(
        *folds.merge(aggregates),
        F.max(level_after_start).alias("highest"),
        max_by("rose_at", level_after_start).alias("highest_at"),
        F.min("level").alias("lowest"),
        min_by("time", "level").alias("time_at_lowest"),
    )


def peak_in_flight(samples: DataFrame) -> DataFrame:
    """Compute each run's concurrency as the peak and mean number of in-flight requests.

    A request that ends as another starts does not overlap it. Redelivered log lines are
    deduplicated.
    """
    requests = samples.where((col("elapsed_ms") > 0) & request_end().isNotNull())
    run_window = Window.partitionBy("run_id").orderBy("block")
    blocks = _sweep_time_blocks(requests).withColumns(
        {
            "base": F.sum("net").over(run_window) - col("net"),
            "since": coalesce(lag("last_at").over(run_window), "first_at"),
        }
    )
    base_level = col("base")
    prev_event_at = col("since")
    idle_before = when(base_level == 0, col("first_at") - prev_event_at)
    idle_within = when(base_level + col("lowest") == 0, col("time_at_lowest"))
    idle_time = F.sum(zero_if_null(idle_before) + zero_if_null(idle_within))
    request_time = F.sum(
        zero_if_null("request_time")
        + (col("last_at") - prev_event_at).cast("double") * base_level
    )
    run_duration = F.max("last_at") - F.min("first_at")
    block_peak = base_level + col("highest")
    peak_at = max_by("highest_at", struct(block_peak, -col("block")))
    peaks = blocks.groupBy("run_id").agg(
        F.max(block_peak).alias("peak"),
        timestamp_micros(peak_at).alias("peak_at"),
        ((run_duration - idle_time) / MILLISECOND).alias("busy_ms"),
        (request_time / run_duration).alias("mean_in_flight"),
    )
    return count_distinct_lines(requests, ["run_id"], "requests").join(peaks, "run_id")


def thread_pacing(samples: DataFrame, stall_ms: int = 10_000) -> DataFrame:
    """Measure the pauses between each virtual user's requests to detect stalls.

    A pause runs from one request's end to the next one's start. A negative pause is an overlap,
    which suggests an overloaded load generator or a shared thread name. Redelivered log lines are
    deduplicated.
    """
    keys = ["run_id", "thread_name"]
    valid_samples = samples.dropna(subset=["thread_name", "ts"]).where(
        col("elapsed_ms") >= 0
    )
    request = struct("ts", "sample_seq", request_end().alias("end"))
    requests = with_running_aggregates(
        distinct_lines(valid_samples, "thread_name", "ts", "elapsed_ms"),
        keys,
        ["ts", "sample_seq"],
        time_block("ts", 5 * MINUTE),
        before={"previous": folds.highest(request)},
    ).withColumn("pause_ms", (unix_micros("ts") - col("previous.end")) / MILLISECOND)
    pause = col("pause_ms")
    pacing = group_percentiles(
        requests,
        keys,
        {"median_pause_ms": 50},
        {
            "requests": folds.count(),
            "paused_ms": folds.total(pause),
            "max_pause_ms": folds.highest(pause),
            "stalls": folds.count(pause > stall_ms),
            "overlaps_seen": folds.count(pause < 0),
        },
        value="pause_ms",
    )
    avg_pause = try_divide("paused_ms", col("requests") - 1).alias("avg_pause_ms")
    return pacing.select(
        *keys,
        "requests",
        avg_pause,
        "median_pause_ms",
        "max_pause_ms",
        "stalls",
        "overlaps_seen",
    )


def load_plan_conformance(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Check that each run reached its planned user count and 90% of its planned duration."""
    settings = [
        get_plan_setting(setting).alias(f"planned_{setting}")
        for setting in PLAN_DEFAULTS
    ]
    plans = runs.select("run_id", *settings, "started_at")
    first_s, last_s = (
        seconds_between("started_at", ts_col) for ts_col in ("first_ts", "last_ts")
    )
    at_full_load = col("all_threads") >= col("planned_users")
    observed = (
        samples.where(col("ts").isNotNull())
        .groupBy("run_id", "thread_name", "all_threads")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .join(plans, "run_id")
        .groupBy("run_id")
        .agg(
            count_distinct("thread_name").alias("threads_seen"),
            F.max("all_threads").alias("peak_users"),
            F.min(when(at_full_load, first_s)).alias("actual_rampup_s"),
            F.max(last_s).alias("actual_duration_s"),
        )
    )
    min_duration_s = col("planned_duration_s") * 9.0 / 10
    finding = (
        when(col("peak_users").isNull(), "NO_DATA")
        .when(col("actual_duration_s") < min_duration_s, "CUT_SHORT")
        .when(col("peak_users") < col("planned_users"), "TOO_FEW_USERS")
        .otherwise("OK")
    )
    return (
        plans.drop("started_at")
        .join(observed, "run_id", "left")
        .fillna({"threads_seen": 0})
        .withColumn("finding", finding)
    )


def approx_distinct_urls(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Estimate the number of distinct URLs requested per suite and label.

    Many samples on few URLs mean that a test may only have hit a cache.
    """
    per_label = (
        samples.where(~col("url").isin("", "null"))
        .groupBy("run_id", "label")
        .agg(
            count("*").alias("samples"),
            hll_sketch_agg("url", _URL_SKETCH_BITS).alias("urls"),
        )
        .join(runs.select("run_id", "suite"), "run_id")
    )
    estimate = hll_sketch_estimate(hll_union_agg("urls"))
    return (
        with_total(per_label)
        .groupBy("suite", "is_total", "label")
        .agg(
            F.sum("samples").alias("samples"),
            least(estimate, F.sum("samples")).alias("distinct_urls"),
        )
    )


def run_timeline_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_timeline(Tables(spark, data_dir).samples)


def peak_in_flight_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_in_flight(Tables(spark, data_dir).samples)


def thread_pacing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return thread_pacing(Tables(spark, data_dir).samples)


def load_plan_conformance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return load_plan_conformance(tables.runs, tables.samples)


def approx_distinct_urls_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return approx_distinct_urls(tables.samples, tables.runs)
