"""Run-over-run changes within a suite, and suite results over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from loadgate.functions.gate import deviation_pct, within_limit
from loadgate.functions.messages import normalize_label
from loadgate.functions.numbers import finite_or_null, percent
from loadgate.functions.times import seconds_between, utc_month
from loadgate.limits import DEFAULT_LIMITS, GateLimits
from loadgate.operators import folds
from loadgate.operators.history import (
    RUN_ORDER,
    consecutive_pairs,
    latest,
    with_prior_run_aggregates,
    join_run_pairs,
)
from loadgate.operators.joins import join_null_safe
from loadgate.operators.samples import distinct_lines
from loadgate.operators.server_errors import count_by_label
from loadgate.operators.summaries import first_per_label
from loadgate.operators.verdicts import evaluate_runs
from loadgate.sources.tables import Tables
from loadgate.storage import checkpoint_to_storage

LATENCY_METRICS = ("avg_ms", "p90_ms", "p95_ms", "p99_ms", "max_ms")

# Critical value of the two-sample Kolmogorov-Smirnov test at the 5 percent level.
_KS_CRITICAL = 1.358


def multi_metric_comparison(
    runs: DataFrame, summaries: DataFrame, limits: GateLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compare every run with its predecessor on mean, p90, p95, p99 and maximum response time."""
    current = first_per_label(summaries, *LATENCY_METRICS).select(
        "run_id", "label", struct(*LATENCY_METRICS).alias("current")
    )
    previous = current.toDF("previous_run_id", "label", "previous")
    joined = join_null_safe(
        consecutive_pairs(runs).join(current, "run_id"),
        previous,
        ["previous_run_id", "label"],
    )
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            "previous_run_id",
            finite_or_null(f"previous.{metric}").alias("previous_value"),
            finite_or_null(f"current.{metric}").alias("current_value"),
        )
        for metric in LATENCY_METRICS
    ]
    return (
        joined.select("run_id", "label", inline(array(*metric_structs)))
        .withColumn("deviation_pct", deviation_pct("previous_value", "current_value"))
        .withColumn("within_limit", within_limit("deviation_pct", limits))
    )


def label_churn(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Find labels that were added or removed between consecutive runs that have logs.

    The gate fails an added label and ignores a removed one. `has_lookalike` flags a likely
    rename: the other run has the same label, ignoring case and leading or trailing spaces.
    """
    runs_with_logs = runs.join(
        samples.select("run_id").distinct(), "run_id", "left_semi"
    )
    labels = join_run_pairs(
        count_by_label(samples), consecutive_pairs(runs_with_logs), ["label"], "samples"
    )
    label_window = Window.partitionBy("run_id", normalize_label("label"))
    in_both_runs = (count("current").over(label_window) > 0) & (
        count("previous").over(label_window) > 0
    )
    return (
        labels.withColumn("has_lookalike", in_both_runs)
        .where(col("current").isNull() | col("previous").isNull())
        .select(
            "run_id",
            "label",
            "previous_run_id",
            when(col("previous").isNull(), "ADDED")
            .otherwise("REMOVED")
            .alias("change_kind"),
            coalesce("current", "previous").alias("samples"),
            "has_lookalike",
        )
    )


def latency_shift_test(
    runs: DataFrame, samples: DataFrame, min_samples: int = 20
) -> DataFrame:
    """Test whether each label's latency distribution changed between consecutive runs.

    Returns the Kolmogorov-Smirnov distance and the probability that a current request is slower
    than a previous one. Both are exact and computed from the two histograms, which avoids a cross
    join of samples. Redelivered lines are deduplicated.
    """
    latency_counts = (
        distinct_lines(samples.where(col("elapsed_ms") >= 0), "label", "elapsed_ms")
        .groupBy("run_id", "label", "elapsed_ms")
        .count()
    )
    histograms = join_run_pairs(
        latency_counts, consecutive_pairs(runs), ["label", "elapsed_ms"], "count"
    )
    histograms = histograms.fillna(0, ["previous", "current"])
    keys = ["run_id", "label", "previous_run_id"]
    running_window = Window.partitionBy(*keys).orderBy("elapsed_ms")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_counts = histograms.select(
        "*",
        *[
            F.sum(side).over(full_window).alias(f"n_{side}")
            for side in ("previous", "current")
        ],
        *[
            F.sum(side).over(running_window).alias(f"{side}_so_far")
            for side in ("previous", "current")
        ],
    ).where(least("n_previous", "n_current") >= max(min_samples, 1))
    n_previous = col("n_previous")
    n_current = col("n_current")
    cdf_diff = col("previous_so_far") / n_previous - col("current_so_far") / n_current
    slower_pairs = col("current") * (col("previous_so_far") - col("previous") / 2)
    critical_value = _KS_CRITICAL * sqrt(1 / n_previous + 1 / n_current)
    return (
        cumulative_counts.groupBy(*keys, "n_previous", "n_current")
        .agg(
            F.max(F.abs(cdf_diff)).alias("ks_distance"),
            (F.sum(slower_pairs) / (n_previous.cast("double") * n_current)).alias(
                "prob_slower"
            ),
        )
        .withColumn("shifted", col("ks_distance") > critical_value)
    )


def last_passing_baseline(
    runs: DataFrame,
    summaries: DataFrame,
    samples: DataFrame,
    limits: GateLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compare each run's overall p90 with the suite's last run that passed the strict verdict."""
    numbered_runs = with_prior_run_aggregates(
        runs, ["suite"], number=folds.count()
    ).fillna({"number": 0})
    evaluated_runs = evaluate_runs(numbered_runs, summaries, samples, limits)
    last_pass = latest("number", "p90_ms", where=col("passed"))
    return with_prior_run_aggregates(
        evaluated_runs, ["suite"], baseline=last_pass
    ).select(
        "run_id",
        "suite",
        "passed",
        col("baseline.run_id").alias("baseline_run_id"),
        (col("number") - col("baseline.number") - 1).alias("runs_skipped"),
        col("baseline.p90_ms").alias("p90_baseline"),
        col("p90_ms").alias("p90_current"),
        deviation_pct("baseline.p90_ms", "p90_ms").alias("deviation_pct"),
    )


def suite_scorecard(
    runs: DataFrame,
    summaries: DataFrame,
    samples: DataFrame,
    limits: GateLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Report strict pass rates and traffic by suite and month. Null keys mark total rows."""
    return (
        evaluate_runs(runs, summaries, samples, limits)
        .withColumn("month", utc_month("started_at"))
        .cube("suite", "month")
        .agg(
            count("*").alias("runs"),
            count_if("passed").alias("passed_runs"),
            percent(count_if("passed"), count("*")).alias("pass_pct"),
            F.sum("samples").alias("samples"),
            F.sum("total_5xx").alias("total_5xx"),
        )
    )


def failing_streaks(
    runs: DataFrame,
    summaries: DataFrame,
    samples: DataFrame,
    limits: GateLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Report each suite's streaks of runs that failed the strict verdict, one row per streak.

    `recovery_s` is the time from the start of the streak's first run to the start of the next
    passing run. It and `recovery_run_id` are null while the suite is still failing.
    """
    passed = col("passed")
    run_key = struct(*RUN_ORDER)
    evaluated_runs = evaluate_runs(runs, summaries, samples, limits).select(
        "suite", *RUN_ORDER, passed
    )
    return (
        with_prior_run_aggregates(
            checkpoint_to_storage(evaluated_runs),
            ["suite"],
            earlier_passes=folds.count(passed),
        )
        .fillna({"earlier_passes": 0})
        .groupBy("suite", "earlier_passes")
        .agg(
            F.min(run_key).alias("first"),
            F.max(when(~passed, run_key)).alias("last"),
            F.max(when(passed, run_key)).alias("recovery"),
            count_if(~passed).alias("failed_runs"),
        )
        .where(col("failed_runs") > 0)
        .select(
            "suite",
            col("first.run_id").alias("first_run_id"),
            col("last.run_id").alias("last_run_id"),
            "failed_runs",
            col("recovery.run_id").alias("recovery_run_id"),
            seconds_between("first.started_at", "recovery.started_at").alias(
                "recovery_s"
            ),
        )
    )


def multi_metric_comparison_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return multi_metric_comparison(tables.runs, tables.summaries)


def label_churn_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return label_churn(tables.runs, tables.samples)


def latency_shift_test_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return latency_shift_test(tables.runs, tables.samples)


def last_passing_baseline_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return last_passing_baseline(tables.runs, tables.summaries, tables.samples)


def suite_scorecard_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return suite_scorecard(tables.runs, tables.summaries, tables.samples)


def failing_streaks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return failing_streaks(tables.runs, tables.summaries, tables.samples)
