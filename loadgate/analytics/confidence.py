"""Distinguish real latency regressions from sampling noise.

The p90 of a few dozen requests is a noisy estimate. Two order statistics around it give a
distribution-free confidence interval with about 90% coverage, assuming independent requests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, isnotnull, sqrt, struct, when

from loadgate.functions.gate import deviation_pct, is_regression, within_limit
from loadgate.limits import DEFAULT_LIMITS, GateLimits
from loadgate.operators.history import latest_run_pair, latest_runs, join_run_pairs
from loadgate.operators.joins import prefilter_by_runs
from loadgate.operators.percentiles import cumulative_histogram, reaches_percentile
from loadgate.operators.samples import distinct_lines
from loadgate.sources.tables import Tables


def p90_intervals(samples: DataFrame, z: float) -> DataFrame:
    """Return the `p90` interval per run and label as `struct(samples, low, estimate, high)`.

    The number of samples below the true p90 is binomially distributed, so the bounds lie `z`
    standard deviations from rank 0.9 n. A bound is null if there are too few samples for its rank.
    """
    n = col("in_group")
    margin = z * sqrt(n * 0.09)
    low_rank = floor(n * 0.9 - margin)
    high_rank = ceil(n * 0.9 + margin)
    rank_conditions = {
        "low": (low_rank >= 1) & (col("up_to_value") >= low_rank),
        "estimate": reaches_percentile(90),
        "high": col("up_to_value") >= high_rank,
    }
    interval_cols = [
        F.min(when(cond, col("elapsed_ms"))).alias(name)
        for name, cond in rank_conditions.items()
    ]
    deduplicated = distinct_lines(
        samples.where(col("elapsed_ms") >= 0), "label", "elapsed_ms"
    )
    return (
        cumulative_histogram(deduplicated, ["run_id", "label"], "elapsed_ms")
        .groupBy("run_id", "label")
        .agg(struct(F.max(n).alias("samples"), *interval_cols).alias("p90"))
    )


def regression_confidence(
    runs: DataFrame,
    samples: DataFrame,
    z: float = 1.645,
    limits: GateLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Classify each label's latency change in a suite's latest run using confidence intervals.

    `finding` is REGRESSED if even the best case violates the limit, WITHIN_LIMIT if even the worst
    case satisfies it, and otherwise INCONCLUSIVE, meaning a longer run is needed. Only labels with
    durations in both runs are included. Redelivered log lines are deduplicated.
    """
    intervals = p90_intervals(prefilter_by_runs(samples, latest_runs(runs)), z)
    best_case = deviation_pct("previous.high", "current.low")
    worst_case = deviation_pct("previous.low", "current.high")
    finding = (
        when(is_regression(best_case, limits), "REGRESSED")
        .when(within_limit(worst_case, limits), "WITHIN_LIMIT")
        .otherwise("INCONCLUSIVE")
    )
    return (
        join_run_pairs(intervals, latest_run_pair(runs), ["label"], "p90")
        .where(isnotnull("previous") & isnotnull("current"))
        .select(
            "suite",
            "run_id",
            "previous_run_id",
            "label",
            col("previous.samples").alias("n_previous"),
            col("current.samples").alias("n_current"),
            deviation_pct("previous.estimate", "current.estimate").alias(
                "deviation_pct"
            ),
            worst_case.alias("worst_case_pct"),
            best_case.alias("best_case_pct"),
            finding.alias("finding"),
        )
    )


def regression_confidence_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return regression_confidence(tables.runs, tables.samples)
