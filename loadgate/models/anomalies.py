"""Compute an anomaly score for each run relative to its suite.

A run is described by features of its latency distribution, error mix, throughput and their change
over time. Each feature is converted to a robust z-score using the suite's median and median
absolute deviation (MAD), which are resistant to outlier runs. The variance of a small suite is
shrunk towards the pooled variance of all suites, and each feature's sampling error is added to it,
so short logs and short histories are still scored, but conservatively.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    lit,
    log,
    log1p,
    map_from_arrays,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from loadgate.functions.gate import failure_class, is_failed
from loadgate.functions.load_plan import get_plan_setting
from loadgate.functions.times import SECOND, time_block
from loadgate.operators import folds
from loadgate.operators.joins import hash_salt, join_skewed
from loadgate.operators.percentiles import group_percentiles
from loadgate.operators.summaries import overall_metrics
from loadgate.sources.tables import Tables
from loadgate.storage import checkpoint_to_storage

# Features are logarithms, ratios or square roots of rates, so a change of 0.1 is modest in each.
# Without this floor on the spread, noise in a near-constant feature would cause false positives.
_MIN_SPREAD = 0.05
# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826
_WINDOW_S = 10
# Weight of the pooled variance, expressed as an equivalent number of the suite's own runs.
_POOLED_RUNS = 4
# Weight of the largest absolute z-score, so that a single extreme feature can flag a run.
_SINGLE_FEATURE_WEIGHT = 0.5
# Approximate standard error of each feature times sqrt(sample count), assuming log-normal
# durations with sigma 0.5. Published metrics are based on their own samples.
_SAMPLING_ERRORS = {
    "median_latency": 0.6,
    "latency_spread": 0.9,
    "latency_tail": 1.8,
    "server_errors": 0.5,
    "connection_errors": 0.5,
    "other_failures": 0.5,
    "throughput": 1.0,
    "throughput_swings": 0.7,
    "latency_drift": 0.5,
    "latency_swings": 0.5,
    "failure_bursts": 0.5,
    "published_p90": 0.0,
    "published_errors": 0.0,
}

_ERROR_FEATURES = {
    "server_errors": ("counted_5xx", "other_5xx"),
    "connection_errors": ("non_http",),
    "other_failures": ("client_4xx", "other_failed"),
}


def _distribution_features(samples: DataFrame) -> DataFrame:
    """Compute latency distribution and error mix features for each run."""
    error_counts = {
        name: folds.count(col("class").isin(*classes))
        for name, classes in _ERROR_FEATURES.items()
    }
    profiles = group_percentiles(
        samples.withColumn("class", failure_class()),
        ["run_id"],
        {"p50": 50, "p90": 90, "p99": 99},
        error_counts | {"samples": folds.count()},
    )
    return profiles.select(
        "run_id",
        "samples",
        log1p("p50").alias("median_latency"),
        (log1p("p90") - log1p("p50")).alias("latency_spread"),
        (log1p("p99") - log1p("p90")).alias("latency_tail"),
        *[sqrt(col(name) / col("samples")).alias(name) for name in error_counts],
    )


def _time_series_features(samples: DataFrame) -> DataFrame:
    """Compute throughput and the variation in latency, traffic and failures across 10 s windows."""
    windows = (
        samples.where(col("ts").isNotNull())
        .groupBy("run_id", time_block("ts", _WINDOW_S * SECOND).alias("start"))
        .agg(
            count("*").alias("samples"),
            count_if(is_failed()).alias("failed"),
            avg(log1p("elapsed_ms")).alias("latency"),
        )
    )
    return windows.groupBy("run_id").agg(
        log(avg("samples") / _WINDOW_S).alias("throughput"),
        (stddev_pop("samples") / avg("samples")).alias("throughput_swings"),
        try_divide(covar_pop("latency", "start"), stddev_pop("start")).alias(
            "latency_drift"
        ),
        stddev_pop("latency").alias("latency_swings"),
        stddev_pop(col("failed") / col("samples")).alias("failure_bursts"),
    )


def extract_run_features(
    samples: DataFrame, runs: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Return each run's non-null features as rows of `trait`, `value` and sampling `noise`."""
    elapsed = col("elapsed_ms")
    samples = samples.withColumn("elapsed_ms", when(elapsed >= 0, elapsed))
    error_rate = when(col("error_pct").between(0, 100), col("error_pct") / 100)
    published = overall_metrics(summaries).select(
        "run_id",
        log("p90_ms").alias("published_p90"),
        sqrt(error_rate).alias("published_errors"),
    )
    wide = runs.select("run_id", "suite", get_plan_setting("users").alias("users"))
    for features in (
        _distribution_features(samples),
        _time_series_features(samples),
        published,
    ):
        wide = wide.join(features, "run_id", "left")
    # Normalize throughput per user so that a deliberately larger test is not flagged as an anomaly.
    wide = wide.withColumn("throughput", col("throughput") - log("users")).drop("users")
    features = wide.unpivot(["run_id", "suite", "samples"], None, "trait", "value")
    std_errors = map_from_arrays(
        lit([*_SAMPLING_ERRORS]), lit([*_SAMPLING_ERRORS.values()])
    )
    noise = std_errors[col("trait")] / sqrt(coalesce("samples", lit(1)))
    return features.dropna(subset=["value"]).withColumn("noise", noise).drop("samples")


def _median(value: Column) -> Column:
    return (percentile_approx(value, 0.5) - percentile_approx(-value, 0.5)) / 2


def _with_group_stats(
    features: DataFrame, by: list[str], *aggregates: Column
) -> DataFrame:
    group_stats = features.groupBy(*by).agg(*aggregates)
    return checkpoint_to_storage(
        join_skewed(features, group_stats, by, hash_salt("run_id"))
    )


def anomalous_runs(
    samples: DataFrame, runs: DataFrame, summaries: DataFrame, threshold: float = 3.0
) -> DataFrame:
    """Score each run against the other runs of its suite and report its most anomalous feature.

    `score` is the greater of the root mean square of the run's robust z-scores and half the largest
    absolute z-score, so a typical run scores about 1. `score` and `is_anomalous` are null only for
    a run that shares no feature with another run of its suite. In a suite of just two runs, both
    count as equally anomalous.
    """
    by = ["suite", "trait"]
    deviation = col("value") - col("typical")
    features = checkpoint_to_storage(extract_run_features(samples, runs, summaries))
    baseline_aggs = [
        _median(col("value")).alias("typical"),
        (count("*") - 1).alias("peers"),
    ]
    features = _with_group_stats(features, by, *baseline_aggs).where(col("peers") > 0)
    variance = (_median(F.abs(deviation)) * _MAD_TO_SIGMA) ** 2
    features = _with_group_stats(features, by, variance.alias("own"))
    pooled_variances = broadcast(
        features.groupBy("trait").agg(variance.alias("pooled"))
    )

    suite_weight = col("peers") / (col("peers") + _POOLED_RUNS)
    between_run_variance = suite_weight * col("own") + (1 - suite_weight) * col(
        "pooled"
    )
    z = deviation / sqrt(between_run_variance + col("noise") ** 2 + _MIN_SPREAD**2)
    top_feature = F.max(
        struct(F.abs(z), col("trait").alias("top_trait"), z.alias("top_z"))
    )
    score = greatest(sqrt(avg(z * z)), F.max(F.abs(z)) * _SINGLE_FEATURE_WEIGHT)
    scores = (
        features.join(pooled_variances, "trait")
        .groupBy("run_id")
        .agg(count("*").alias("traits"), score.alias("score"), top_feature.alias("top"))
    )
    return (
        runs.join(scores, "run_id", "left")
        .fillna({"traits": 0})
        .select("run_id", "suite", "traits", "score", "top.top_trait", "top.top_z")
        .withColumn("is_anomalous", col("score") >= threshold)
    )


def anomalous_runs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return anomalous_runs(tables.samples, tables.runs, tables.summaries)
