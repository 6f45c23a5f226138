"""Request latency reports: distributions, phases, outliers and endpoints.

Percentiles are nearest-rank. Redelivered log lines are not deduplicated unless stated otherwise.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    first,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    substr,
    substring_index,
    try_divide,
    when,
)

from loadgate.functions.gate import is_failed, is_server_error
from loadgate.functions.numbers import floor_to, percent
from loadgate.functions.times import SECOND
from loadgate.limits import DEFAULT_LIMITS, GateLimits
from loadgate.operators import folds
from loadgate.operators.joins import join_null_safe
from loadgate.operators.percentiles import (
    cumulative_histogram,
    group_percentiles,
    reaches_percentile,
)
from loadgate.operators.samples import (
    distinct_lines,
    filter_steady_state,
    suite_durations,
    top_lines,
    with_total,
)
from loadgate.operators.summarize import latency_percentiles
from loadgate.sources.tables import Tables

_LOAD_LEVEL_KEYS = ("label", "all_threads")
_NUMERIC_SEGMENT = r"/[0-9]++(?=/|\z)"


def _summarize_samples(samples: DataFrame, keys: list[str]) -> DataFrame:
    """Compute `samples`, `error_pct`, `avg_ms` and `p90_ms` per group."""
    aggregates = {
        "samples": folds.count(),
        "failed": folds.count(is_failed()),
        "timed": folds.count(col("elapsed_ms").isNotNull()),
        "total_ms": folds.total(col("elapsed_ms").cast("double")),
    }
    return group_percentiles(samples, keys, {"p90_ms": 90}, aggregates).select(
        *keys,
        "samples",
        percent("failed", "samples").alias("error_pct"),
        try_divide("total_ms", "timed").alias("avg_ms"),
        "p90_ms",
    )


def steady_state_summary(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarise each label over the run's steady-state phase, so ramp-up does not bias results.

    `throughput` is samples per second over the planned duration of the phase.
    """
    planned_s = (col("steady_until") - col("steady_from")) / SECOND
    steady_samples = filter_steady_state(samples, runs).withColumn(
        "planned_s", planned_s
    )
    return (
        _summarize_samples(steady_samples, ["run_id", "label", "planned_s"])
        .withColumn("throughput", try_divide("samples", "planned_s"))
        .drop("planned_s")
    )


def latency_by_concurrency(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Report latency and error rate per suite, label and number of active users.

    `slowdown` is the mean duration relative to that at the label's lowest load.
    """
    valid_samples = samples.where((col("all_threads") >= 1) & (col("elapsed_ms") >= 0))
    durations = suite_durations(valid_samples, runs, *_LOAD_LEVEL_KEYS)
    keys = ["suite", *_LOAD_LEVEL_KEYS]
    aggregates = {
        "samples": folds.total("samples"),
        "failed": folds.total("failed"),
        "total_ms": folds.total(col("elapsed_ms").cast("double") * col("samples")),
    }
    level_stats = group_percentiles(
        durations, keys, {"p90_ms": 90}, aggregates, weight="samples"
    ).select(
        *keys,
        "samples",
        percent("failed", "samples").alias("error_pct"),
        (col("total_ms") / col("samples")).alias("avg_ms"),
        "p90_ms",
    )
    min_load_avg_ms = first("avg_ms").over(
        Window.partitionBy("suite", "label").orderBy("all_threads")
    )
    return level_stats.withColumn("slowdown", try_divide("avg_ms", min_load_avg_ms))


def latency_histogram(samples: DataFrame, bin_ms: int = 100) -> DataFrame:
    """Build a histogram of non-negative durations per run and label, omitting empty bins."""
    binned = samples.where(col("elapsed_ms") >= 0).withColumn(
        "bin_start_ms", floor_to("elapsed_ms", bin_ms)
    )
    return cumulative_histogram(binned, ["run_id", "label"], "bin_start_ms").select(
        "run_id",
        "label",
        "bin_start_ms",
        col("at_value").alias("samples"),
        percent("at_value", "in_group").alias("share_pct"),
        percent("up_to_value", "in_group").alias("cumulative_pct"),
    )


def apdex_by_label(
    samples: DataFrame, satisfied_ms: int = 500, tolerated_ms: int = 1500
) -> DataFrame:
    """Compute the Apdex score per label and per run. Failed requests always count as frustrated."""
    elapsed = col("elapsed_ms")
    is_frustrated = (is_failed() | (elapsed > tolerated_ms)).eqNullSafe(True)
    counts = {
        "satisfied": folds.count(~is_frustrated & (elapsed <= satisfied_ms)),
        "tolerating": folds.count(~is_frustrated & (elapsed > satisfied_ms)),
        "frustrated": folds.count(is_frustrated),
    }
    per_label = (
        samples.where(elapsed >= 0)
        .groupBy("run_id", "label")
        .agg(*folds.partial_aggregates(counts))
    )
    satisfied, tolerating, frustrated = map(col, counts)
    return (
        with_total(per_label)
        .groupBy("run_id", "is_total", "label")
        .agg(*folds.merge(counts))
        .withColumn(
            "apdex",
            (satisfied + tolerating / 2) / (satisfied + tolerating + frustrated),
        )
    )


def latency_phase_breakdown(samples: DataFrame) -> DataFrame:
    """Break down each label's response time into connect, server and download phases.

    `tail_phase` is the phase with the most total time among requests at or above p90; ties go to
    the earlier phase. Samples with inconsistent timings are excluded.
    """
    connect = col("connect_ms")
    first_byte = col("latency_ms")
    elapsed = col("elapsed_ms")
    phases = {
        "connect": connect,
        "server": first_byte - connect,
        "download": elapsed - first_byte,
    }
    valid_samples = samples.where(
        (connect >= 0) & (connect <= first_byte) & (first_byte <= elapsed)
    )
    phase_totals = {
        phase: folds.total(duration.cast("double"))
        for phase, duration in phases.items()
    }
    tail_totals = {
        phase: F.sum(when(reaches_percentile(90), col(phase))) for phase in phases
    }
    max_tail_total = greatest(*tail_totals.values())
    tail_phase = coalesce(
        *[when(total == max_tail_total, phase) for phase, total in tail_totals.items()]
    )
    return (
        cumulative_histogram(
            valid_samples, ["run_id", "label"], "elapsed_ms", phase_totals
        )
        .groupBy("run_id", "label")
        .agg(
            F.sum("at_value").alias("samples"),
            *[
                (F.sum(phase) / F.sum("at_value")).alias(f"avg_{phase}_ms")
                for phase in phases
            ],
            tail_phase.alias("tail_phase"),
        )
    )


def slowest_requests(samples: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each run's slowest requests, with their duration as a multiple of the label's median.

    Redelivered log lines are deduplicated.
    """
    detail_cols = ["ts", "label", "url", "response_code", "elapsed_ms"]
    timed_samples = samples.where(col("elapsed_ms").isNotNull()).select(
        "run_id", "sample_seq", *detail_cols
    )
    slowest = top_lines(timed_samples, ["run_id"], [desc("elapsed_ms")], top_n)
    deduplicated = distinct_lines(timed_samples, "label", "elapsed_ms")
    medians = group_percentiles(
        deduplicated, ["run_id", "label"], {"label_median_ms": 50}
    )
    median = col("label_median_ms")
    return join_null_safe(slowest, medians, ["run_id", "label"]).select(
        "run_id",
        "place",
        "sample_seq",
        *detail_cols,
        median,
        when(median > 0, col("elapsed_ms") / median).alias("times_median"),
    )


def endpoint_rollup(
    samples: DataFrame, limits: GateLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Report traffic, errors and p90 per endpoint across all runs, regardless of label.

    An endpoint is a URL's path with numeric segments replaced by `{id}`. The row with a null
    endpoint is the host-level subtotal.
    """
    base_url = substring_index(substring_index("url", "?", 1), "#", 1)
    origin = substring_index(base_url, "/", 3)
    is_http = lower(substring_index("url", "/", 2)).isin("http:/", "https:/")
    path = concat(lit("/"), substr(base_url, length(origin) + 2))
    requests = samples.where(is_http & col("url").contains("://")).withColumns(
        {
            "host": lower(substring_index(origin, "/", -1)),
            "endpoint": regexp_replace(path, _NUMERIC_SEGMENT, "/{id}"),
        }
    )
    # Count durations and list runs at both rollup levels in one pass, so URLs are parsed only once.
    grouping_sets = [
        [*level_keys, detail_col]
        for level_keys in (["host", "endpoint"], ["host"])
        for detail_col in ("elapsed_ms", "run_id")
    ]
    counts = requests.groupingSets(
        grouping_sets, "host", "endpoint", "elapsed_ms", "run_id"
    ).agg(
        count("*").alias("samples"),
        count_if(is_server_error(limits)).alias("errors_5xx"),
    )
    is_duration_row = col("run_id").isNull()
    aggregates = {
        "runs": folds.count(~is_duration_row),
        "samples": folds.total(when(is_duration_row, col("samples"))),
        "errors_5xx": folds.total(when(is_duration_row, col("errors_5xx"))),
    }
    counts = counts.withColumn("timed", when(isnotnull("elapsed_ms"), col("samples")))
    return group_percentiles(
        counts, ["host", "endpoint"], {"p90_ms": 90}, aggregates, weight="timed"
    )


def approx_latency_percentiles(samples: DataFrame) -> DataFrame:
    """Estimate p90, p95 and p99 per label and per run with bounded-size sketches in one shuffle."""
    return latency_percentiles(
        with_total(samples), ["run_id", "is_total", "label"], exact=False
    )


def steady_state_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return steady_state_summary(tables.samples, tables.runs)


def latency_by_concurrency_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return latency_by_concurrency(tables.samples, tables.runs)


def latency_histogram_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency_histogram(Tables(spark, data_dir).samples)


def apdex_by_label_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return apdex_by_label(Tables(spark, data_dir).samples)


def latency_phase_breakdown_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency_phase_breakdown(Tables(spark, data_dir).samples)


def slowest_requests_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return slowest_requests(Tables(spark, data_dir).samples)


def endpoint_rollup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return endpoint_rollup(Tables(spark, data_dir).samples)


def approx_latency_percentiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_latency_percentiles(Tables(spark, data_dir).samples)
