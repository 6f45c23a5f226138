"""Least-squares fits of response time against load and against time.

Both use only successful requests, deduplicate redelivered log lines, and are computed from
mergeable moments, so a group's samples never need to be collected.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    log,
    regr_sxx,
    regr_sxy,
    try_divide,
    unix_micros,
    when,
)

from loadgate.functions.times import SECOND, seconds_between
from loadgate.operators import folds
from loadgate.operators.samples import distinct_lines, filter_steady_state
from loadgate.sources.tables import Tables


def latency_load_model(
    samples: DataFrame, runs: DataFrame, min_samples: int = 30
) -> DataFrame:
    """Regress each label's response time on active users and predict it at twice the peak load."""
    elapsed = col("elapsed_ms")
    users = col("all_threads")
    valid_samples = samples.where(col("success") & (elapsed >= 0) & (users >= 1))
    deduplicated = distinct_lines(valid_samples, "label", "elapsed_ms", "all_threads")
    x = users.cast("double")
    y = elapsed.cast("double")
    terms = {"x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    moments = {name: folds.total(term) for name, term in terms.items()} | {
        "samples": folds.count(),
        "min_users": folds.lowest(users),
        "max_users": folds.highest(users),
        "min_ms": folds.lowest(elapsed),
        "max_ms": folds.highest(elapsed),
    }

    def scaled_covariance(left: str, right: str) -> Column:
        return col("samples") * col(left + right) - col(left) * col(right)

    slope = try_divide(scaled_covariance("x", "y"), scaled_covariance("x", "x"))
    intercept = (col("y") - slope * col("x")) / col("samples")
    r_squared = try_divide(
        slope * scaled_covariance("x", "y"), scaled_covariance("y", "y")
    )
    return (
        deduplicated.groupBy("run_id", "label")
        .agg(*folds.partial_aggregates(moments))
        .join(runs.select("run_id", "suite"), "run_id")
        .groupBy("suite", "label")
        .agg(*folds.merge(moments))
        .where((col("samples") >= min_samples) & (col("min_users") < col("max_users")))
        .select(
            "suite",
            "label",
            "samples",
            "max_users",
            intercept.alias("intercept_ms"),
            slope.alias("ms_per_user"),
            when(col("min_ms") < col("max_ms"), r_squared).alias("r_squared"),
            (intercept + slope * 2 * col("max_users")).alias("doubled_load_ms"),
        )
    )


def latency_drift_model(
    samples: DataFrame, runs: DataFrame, min_samples: int = 30
) -> DataFrame:
    """Detect runs that slow down under constant load, e.g. due to resource leaks in soak tests.

    Log duration is regressed on time with one intercept per label and a shared slope, so a
    changing mix of labels does not look like drift. `growth_factor` is the fitted slowdown from the
    first to the last request of the steady-state phase.
    """
    valid_samples = samples.where(col("success") & (col("elapsed_ms") > 0))
    steady = filter_steady_state(
        distinct_lines(valid_samples, "label", "ts", "elapsed_ms"), runs
    )
    offset_s = (unix_micros("ts") - col("steady_from")) / SECOND
    label_stats = steady.groupBy("run_id", "label").agg(
        count("*").alias("samples"),
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
        regr_sxy(log("elapsed_ms"), offset_s).alias("sxy"),
        regr_sxx(log("elapsed_ms"), offset_s).alias("sxx"),
    )
    has_time_span = col("first") < col("last")
    slope = try_divide(F.sum("sxy"), F.sum(when(has_time_span, col("sxx"))))
    span_s = seconds_between(F.min("first"), F.max("last"))
    return (
        label_stats.groupBy("run_id")
        .agg(
            F.sum("samples").alias("samples"),
            count("*").alias("labels"),
            span_s.alias("span_s"),
            exp(slope * span_s).alias("growth_factor"),
        )
        .where((col("samples") >= min_samples) & col("growth_factor").isNotNull())
    )


def latency_load_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return latency_load_model(tables.samples, tables.runs)


def latency_drift_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return latency_drift_model(tables.samples, tables.runs)
