"""Find and count the responses that the gate treats as server errors."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from loadgate.functions.gate import is_server_error
from loadgate.functions.numbers import zero_if_null
from loadgate.limits import DEFAULT_LIMITS, GateLimits
from loadgate.operators import folds
from loadgate.operators.joins import join_run_columns, join_null_safe, log_block
from loadgate.operators.ordered import with_running_aggregates
from loadgate.sources.tables import Tables
from loadgate.storage import checkpoint_to_storage

BY_RUN = ("run_id",)


def filter_codes(samples: DataFrame, limits: GateLimits = DEFAULT_LIMITS) -> DataFrame:
    """Keep samples whose response code is one of the gate's server error codes."""
    return samples.where(is_server_error(limits))


def count_by_label(samples: DataFrame, by: Sequence[str] = BY_RUN) -> DataFrame:
    """Count `samples` per group and label."""
    return samples.groupBy(*by, "label").agg(F.count("*").alias("samples"))


def distinct_labels(samples: DataFrame, by: Sequence[str] = BY_RUN) -> DataFrame:
    """Return each group's distinct labels, with their first log position as `first_seen`."""
    return samples.groupBy(*by, "label").agg(F.min("sample_seq").alias("first_seen"))


def join_counts_or_zero(
    df: DataFrame, counts: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join `df` to `counts` on null-safe keys, filling missing counts with 0."""
    count_cols = [name for name in counts.columns if name not in on]
    return join_null_safe(df, counts, on, "left").fillna(0, count_cols)


def total_5xx(samples: DataFrame, limits: GateLimits = DEFAULT_LIMITS) -> DataFrame:
    """Count requests (`samples`) and server errors (`total_5xx`) per run."""
    return samples.groupBy("run_id").agg(
        F.count("*").alias("samples"),
        count_if(is_server_error(limits)).alias("total_5xx"),
    )


def error_matrix(
    samples: DataFrame, by: Sequence[str] = BY_RUN, limits: GateLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute `first_seen`, a `count_<code>` for each code, and the error total per label.

    Labels without errors are included. A single conditional aggregation computes all columns, so
    only partial counts are shuffled.
    """
    counts = {code: count_if(col("response_code") == code) for code in limits.codes}
    return samples.groupBy(*by, "label").agg(
        F.min("sample_seq").alias("first_seen"),
        *[count.alias(f"count_{code}") for code, count in counts.items()],
        reduce(add, counts.values()).alias("errors_5xx"),
    )


def server_error_matrix(
    samples: DataFrame, limits: GateLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count each server error code per run and label, with labels in first-seen order."""
    matrix = checkpoint_to_storage(error_matrix(samples, limits=limits))
    metric_cols = [
        f"`{name}`" for name in matrix.columns if name not in ("run_id", "label")
    ]
    # When labels are full URLs, label cardinality in a long run approaches its sample count.
    indexed = with_running_aggregates(
        matrix,
        BY_RUN,
        ["first_seen"],
        log_block("first_seen"),
        {"row_index": folds.count()},
    )
    return indexed.select(
        "run_id", "label", zero_if_null("row_index").alias("row_index"), *metric_cols
    )


def server_error_samples(
    samples: DataFrame, runs: DataFrame, limits: GateLimits = DEFAULT_LIMITS
) -> DataFrame:
    """List the requests that count as server errors, with their suite and release."""
    releases = runs.select("run_id", "suite", "release_tag")
    return join_run_columns(filter_codes(samples, limits), releases, "left").select(
        "suite",
        "release_tag",
        "run_id",
        "sample_seq",
        "ts",
        "label",
        "response_code",
        "elapsed_ms",
        "url",
        "failure_message",
    )


def server_error_matrix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return server_error_matrix(Tables(spark, data_dir).samples)


def server_error_samples_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return server_error_samples(tables.samples, tables.runs)
