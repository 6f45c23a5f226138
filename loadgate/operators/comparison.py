"""Compare a release with the previous release, label by label.

A comparison has one row per label of the current request log. The log is aggregated to counts per
label first, so every join here is between summary-sized tables.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from loadgate.functions.gate import (
    VERDICT_POLICIES,
    deviation_band,
    deviation_pct,
    label_status,
    latency_difference,
    verdict_fill,
)
from loadgate.functions.numbers import finite_or_null, round_half_even
from loadgate.limits import DEFAULT_LIMITS, GateLimits
from loadgate.operators.joins import join_null_safe
from loadgate.operators.server_errors import error_matrix
from loadgate.operators.summaries import duplicate_labels, overall_metrics
from loadgate.schemas import COMPARISON_FIELDS, names
from loadgate.sources.parsing import accepted

REPORT_COLUMNS = (
    "row_index",
    *names(COMPARISON_FIELDS),
    "band",
    "fill",
    "run_verdict",
    "verdict_fill",
)


class PairKeys(NamedTuple):
    """Join keys between a table of release pairs and its inputs.

    Attributes:
        source: The column that identifies one log in the samples and one summary in the summaries.
        log, current, previous: The pair's foreign key columns that reference `source`.
    """

    source: str
    log: str
    current: str
    previous: str


RUN_KEYS = PairKeys(
    source="run_id", log="run_id", current="run_id", previous="previous_run_id"
)


def select_release_p90(
    summaries: DataFrame, source_key: str, pair_key: str, name: str
) -> DataFrame:
    """Select each label's p90 as `name` (null if not finite), keyed by `pair_key`."""
    return summaries.select(
        col(source_key).alias(pair_key), "label", finite_or_null("p90_ms").alias(name)
    )


def join_previous(
    labels: DataFrame, summaries: DataFrame, keys: PairKeys = RUN_KEYS
) -> DataFrame:
    """Add `p90_previous`, null where the previous summary lacks the label."""
    previous_p90 = select_release_p90(
        summaries, keys.source, keys.previous, "p90_previous"
    )
    return join_null_safe(labels, previous_p90, [keys.previous, "label"], "left")


def join_current(
    labels: DataFrame, summaries: DataFrame, keys: PairKeys = RUN_KEYS
) -> DataFrame:
    """Add `p90_current`, null where the current summary lacks the label."""
    current_p90 = select_release_p90(
        summaries, keys.source, keys.current, "p90_current"
    )
    return join_null_safe(labels, current_p90, [keys.current, "label"], "left")


def round_report(report: DataFrame, digits: int = 2) -> DataFrame:
    """Round every double column using half-even rounding."""
    double_columns = [
        name for name, data_type in report.dtypes if data_type == "double"
    ]
    return report.withColumns(
        {name: round_half_even(name, digits) for name in double_columns}
    )


def evaluate_labels(
    labels: DataFrame, limits: GateLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Derive difference, deviation and `status` from each label's errors and p90s, then round."""
    deviation = deviation_pct("p90_previous", "p90_current")
    evaluated = labels.withColumns(
        {
            "p90_difference": latency_difference("p90_previous", "p90_current"),
            "deviation_pct": deviation,
            "status": label_status("errors_5xx", deviation, limits),
        }
    )
    return round_report(evaluated)


def validate_pairs(
    pairs: DataFrame, summaries: DataFrame, keys: PairKeys = RUN_KEYS
) -> DataFrame:
    """Add `problem`, set where a duplicate label in either summary makes its p90 ambiguous."""
    ambiguous_ids = (
        duplicate_labels(summaries, [keys.source]).select(keys.source).distinct()
    )
    for column, flag in ((keys.current, "_current"), (keys.previous, "_previous")):
        # A first release falls back to its own id to avoid partition skew from null join keys.
        summary_id = coalesce(column, keys.current)
        pairs = pairs.join(ambiguous_ids.toDF(flag), summary_id == col(flag), "left")
    problem = when(col("_current").isNotNull(), "REPEATED_LABEL_IN_CURRENT").when(
        col("_previous").isNotNull(), "REPEATED_LABEL_IN_PREVIOUS"
    )
    return pairs.withColumn("problem", problem).drop("_current", "_previous")


def compare_counts(
    errors: DataFrame,
    summaries: DataFrame,
    validated_pairs: DataFrame,
    limits: GateLimits = DEFAULT_LIMITS,
    keys: PairKeys = RUN_KEYS,
) -> DataFrame:
    """Like `compare_releases`, but with a precomputed `error_matrix` and configurable join keys."""
    counts = errors.select(
        col(keys.source).alias(keys.log), "label", "first_seen", "errors_5xx"
    )
    labels = accepted(validated_pairs).join(counts, keys.log)
    labels = join_current(join_previous(labels, summaries, keys), summaries, keys)
    return evaluate_labels(labels, limits)


def compare_releases(
    samples: DataFrame,
    summaries: DataFrame,
    validated_pairs: DataFrame,
    limits: GateLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compare each pair of `run_id` and `previous_run_id` that `validate_pairs` accepted.

    Rows keep the pair's columns. A label missing from a summary fails, and a label found only in
    summaries is omitted.
    """
    return compare_counts(
        error_matrix(samples, limits=limits), summaries, validated_pairs, limits
    )


def with_row_index(comparison: DataFrame, by: str) -> DataFrame:
    """Add a zero-based `row_index` to each report's labels in first-seen order."""
    row_number = F.row_number().over(Window.partitionBy(by).orderBy("first_seen"))
    return comparison.withColumn("row_index", row_number.cast("bigint") - 1)


def attach_verdict(
    comparison: DataFrame,
    summaries: DataFrame,
    by: str,
    limits: GateLimits = DEFAULT_LIMITS,
    policy: str = "strict",
) -> DataFrame:
    """Add the current run's `run_verdict` and `verdict_fill` to each row of its report."""
    if policy not in VERDICT_POLICIES:
        raise ValueError(
            f"policy must be one of {sorted(VERDICT_POLICIES)}, got {policy!r}"
        )
    total_errors = F.sum("errors_5xx").over(Window.partitionBy(by))
    return (
        comparison.join(
            overall_metrics(summaries).select("run_id", "error_pct"), "run_id", "left"
        )
        .withColumn(
            "run_verdict", VERDICT_POLICIES[policy]("error_pct", total_errors, limits)
        )
        .withColumn("verdict_fill", verdict_fill("run_verdict"))
        .drop("error_pct")
    )


def style_report(
    comparison: DataFrame,
    summaries: DataFrame,
    by: str,
    limits: GateLimits = DEFAULT_LIMITS,
    policy: str = "strict",
) -> DataFrame:
    """Add row numbers, colour bands and the verdict to comparisons; `by` identifies a pair."""
    band = deviation_band("deviation_pct", limits)
    report = with_row_index(
        attach_verdict(comparison, summaries, by, limits, policy), by
    )
    return report.withColumns({"band": band["band"], "fill": band["fill"]})


def release_report(
    samples: DataFrame,
    summaries: DataFrame,
    validated_pairs: DataFrame,
    by: str,
    limits: GateLimits = DEFAULT_LIMITS,
    policy: str = "strict",
) -> DataFrame:
    """Build the release report by applying `compare_releases`, then `style_report`."""
    comparison = compare_releases(samples, summaries, validated_pairs, limits)
    return style_report(comparison, summaries, by, limits, policy)
