"""Trends in each label's published p90 across releases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_list,
    count_if,
    explode,
    get,
    lit,
    max_by,
    size,
    sort_array,
    stddev_samp,
    try_divide,
    try_element_at,
)

from loadgate.functions.gate import deviation_pct, is_regression
from loadgate.functions.numbers import floor_to, percent
from loadgate.functions.times import utc_month
from loadgate.limits import DEFAULT_LIMITS, GateLimits
from loadgate.operators import folds
from loadgate.operators.history import (
    SERIES_KEYS,
    latest,
    with_prior_run_aggregates,
    series_points,
    series_deviations,
)
from loadgate.operators.ordered import top_n_per_group
from loadgate.sources.tables import Tables
from loadgate.storage import checkpoint_to_storage

SWEEP_LIMITS = (-5, -10, -15, -20, -30, -50)

_POINTS_PER_CHUNK = 4096


def _with_recent_p90s(points: DataFrame, lookback: int) -> DataFrame:
    """Add `recent`, the p90s of up to `lookback` immediately preceding points, oldest first.

    A long series is partitioned into chunks. Each chunk also includes the last rows of the
    previous one, so windows are complete at chunk boundaries.
    """
    chunk_size = max(_POINTS_PER_CHUNK, lookback)
    primary_chunk = floor_to("number", chunk_size)
    chunks = array_distinct(
        array(primary_chunk, floor_to(col("number") + lookback, chunk_size))
    )
    window = (
        Window.partitionBy(*SERIES_KEYS, "chunk")
        .orderBy("number")
        .rowsBetween(-lookback, -1)
    )
    return (
        with_prior_run_aggregates(points, SERIES_KEYS, number=folds.count())
        .fillna({"number": 0})
        .withColumn("chunk", explode(chunks))
        .withColumn("recent", collect_list("p90_ms").over(window))
        .where(col("chunk") == primary_chunk)
    )


def rolling_baseline_comparison(
    runs: DataFrame,
    summaries: DataFrame,
    releases: int = 5,
    limits: GateLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compare each label's p90 with the rolling median of its previous releases.

    The median is robust to a single outlier baseline, and later runs never change a row.
    """
    count = size("recent")
    sorted_p90s = sort_array("recent")
    lower, upper = (
        get(sorted_p90s, (index / 2).cast("int")) for index in (count - 1, count)
    )
    return (
        _with_recent_p90s(series_points(runs, summaries), releases)
        .select(
            *SERIES_KEYS,
            "run_id",
            "p90_ms",
            count.alias("baseline_points"),
            ((lower + upper) / 2).alias("baseline_ms"),
        )
        .withColumn("deviation_pct", deviation_pct("baseline_ms", "p90_ms"))
        .withColumn("regressed", is_regression("deviation_pct", limits))
    )


def flaky_labels(
    runs: DataFrame,
    summaries: DataFrame,
    min_points: int = 4,
    limits: GateLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Measure how noisy each label's p90 is, and how often its latency result flips."""
    p90_lag1, p90_lag2 = (try_element_at("recent", lit(offset)) for offset in (-1, -2))
    current_regressed = is_regression(deviation_pct(p90_lag1, "p90_ms"), limits)
    previous_regressed = is_regression(deviation_pct(p90_lag2, p90_lag1), limits)
    flip_count = count_if(current_regressed != previous_regressed)
    return (
        _with_recent_p90s(series_points(runs, summaries), 2)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("points"),
            count_if(current_regressed).alias("regressions"),
            flip_count.alias("flips"),
            try_divide(flip_count, F.count("*") - 2).alias("flip_rate"),
            percent(stddev_samp("p90_ms"), avg("p90_ms")).alias("variation_pct"),
        )
        .where(col("points") >= min_points)
    )


def creeping_slowdowns(
    runs: DataFrame,
    summaries: DataFrame,
    min_points: int = 3,
    limits: GateLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Find labels whose p90 increased over consecutive releases.

    `missed_by_gate` flags streaks that add up to a regression although every step passed.
    """
    p90_increased = (col("p90_ms") > col("previous.p90_ms")).eqNullSafe(True)
    deviations = checkpoint_to_storage(series_deviations(runs, summaries))
    deviations = with_prior_run_aggregates(
        deviations, SERIES_KEYS, start=latest("p90_ms", where=~p90_increased)
    )
    total_deviation = deviation_pct("first_p90_ms", F.max("p90_ms"))
    missed_by_gate = is_regression(total_deviation, limits) & ~is_regression(
        F.min("deviation_pct"), limits
    )
    return (
        deviations.where(p90_increased)
        .withColumns(
            {"first_run_id": col("start.run_id"), "first_p90_ms": col("start.p90_ms")}
        )
        .groupBy(*SERIES_KEYS, "first_run_id", "first_p90_ms")
        .agg(
            max_by("run_id", "p90_ms").alias("last_run_id"),
            (F.count("*") + 1).alias("points"),
            F.max("p90_ms").alias("last_p90_ms"),
            total_deviation.alias("total_deviation_pct"),
            missed_by_gate.alias("missed_by_gate"),
        )
        .where(col("points") >= min_points)
        .select(
            *SERIES_KEYS,
            "first_run_id",
            "last_run_id",
            "points",
            "first_p90_ms",
            "last_p90_ms",
            "total_deviation_pct",
            "missed_by_gate",
        )
    )


def worst_regressions(
    runs: DataFrame,
    summaries: DataFrame,
    top: int = 20,
    limits: GateLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Rank the worst p90 regressions of each month across all suites."""
    regressions = (
        series_deviations(runs, summaries)
        .where(is_regression("deviation_pct", limits))
        .withColumn("month", utc_month("started_at"))
    )
    return top_n_per_group(
        regressions, ["month"], ["deviation_pct", "run_id", "label"], top
    ).select(
        "month",
        "place",
        "suite",
        "run_id",
        "release_tag",
        "label",
        col("previous.p90_ms").alias("p90_previous"),
        col("p90_ms").alias("p90_current"),
        "deviation_pct",
    )


def threshold_sweep(
    runs: DataFrame, summaries: DataFrame, limit_pcts: Sequence[int] = SWEEP_LIMITS
) -> DataFrame:
    """Backtest the latency gate with different deviation limits, to help choose one per suite."""
    return (
        series_deviations(runs, summaries)
        .where(col("previous").isNotNull())
        .withColumn("limit_pct", explode(lit(sorted(set(limit_pcts)))))
        .groupBy("suite", "limit_pct", "run_id")
        .agg(
            F.count("*").alias("comparisons"),
            count_if(col("deviation_pct") < col("limit_pct")).alias("failing"),
        )
        .groupBy("suite", "limit_pct")
        .agg(
            F.sum("comparisons").alias("comparisons"),
            F.sum("failing").alias("failing"),
            F.count("*").alias("runs"),
            count_if(col("failing") > 0).alias("failing_runs"),
        )
    )


def rolling_baseline_comparison_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return rolling_baseline_comparison(tables.runs, tables.summaries)


def flaky_labels_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return flaky_labels(tables.runs, tables.summaries)


def creeping_slowdowns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return creeping_slowdowns(tables.runs, tables.summaries)


def worst_regressions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return worst_regressions(tables.runs, tables.summaries)


def threshold_sweep_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return threshold_sweep(tables.runs, tables.summaries)
