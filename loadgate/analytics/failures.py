"""Failure reports: top errors, bursts, new signatures and failures the gate does not count."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lag,
    min_by,
    struct,
    when,
)

from loadgate.functions.gate import FAILURE_CLASSES, failure_class, is_failed
from loadgate.functions.messages import first_line, mask_numbers
from loadgate.functions.numbers import zero_if_null, percent
from loadgate.functions.times import SECOND, seconds_between, time_block
from loadgate.limits import DEFAULT_LIMITS, GateLimits
from loadgate.operators import folds
from loadgate.operators.history import RUN_ORDER, with_prior_run_aggregates
from loadgate.operators.joins import is_broadcastable, join_null_safe
from loadgate.operators.ordered import top_n_per_group
from loadgate.operators.samples import count_distinct_lines, distinct_lines
from loadgate.operators.server_errors import filter_codes
from loadgate.sources.tables import Tables
from loadgate.storage import checkpoint_to_storage


def top_errors_by_label(samples: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most frequent (code, message) pairs among failures per run and label."""
    keys = ["run_id", "label"]
    error_cols = ["response_code", "response_message"]
    counts = (
        samples.where(is_failed())
        .groupBy(*keys, *error_cols)
        .agg(count("*").alias("failures"))
    )
    top_errors = top_n_per_group(
        counts, keys, [desc("failures"), *map(asc_nulls_last, error_cols)], top_n
    )
    totals = counts.groupBy(*keys).agg(F.sum("failures").alias("all_failures"))
    return join_null_safe(top_errors, totals, keys).select(
        *keys,
        "place",
        *error_cols,
        "failures",
        percent("failures", "all_failures").alias("share_pct")
    )


def frequent_failures(samples: DataFrame, one_in_n: int = 500) -> DataFrame:
    """Find the (label, code) pairs that account for at least `1 / one_in_n` of all failures.

    Counts are exact: partial aggregation runs before the shuffle, so a sketch would save little.
    """
    grouped = samples.where(is_failed()).groupBy("label", "response_code")
    counts = grouped.agg(count("*").alias("failures"))
    return counts.withColumn(
        "all_failures", counts.agg(F.sum("failures")).scalar()
    ).where(col("failures") * one_in_n >= col("all_failures"))


def _error_burst_buckets(errors: DataFrame, gap_s: int) -> DataFrame:
    """Return each time bucket (`cell`) containing an error, with its burst's start and end."""
    run_window = Window.partitionBy("run_id").orderBy("cell")
    continues_burst = seconds_between(lag("last").over(run_window), "first") <= gap_s
    return (
        errors.groupBy("run_id", "cell")
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
        .withColumn("opens", when(~continues_burst.eqNullSafe(True), col("first")))
        .withColumn("burst_start", F.max("opens").over(run_window))
        .withColumn(
            "burst_end", F.max("last").over(Window.partitionBy("run_id", "burst_start"))
        )
        .select("run_id", "cell", "burst_start", "burst_end")
    )


def error_bursts(
    samples: DataFrame, gap_s: int = 5, limits: GateLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Group each run's server errors into bursts to distinguish outages from isolated failures.

    A burst ends when no error follows within `gap_s` seconds. `requests` counts all samples that
    started during it. Redelivered log lines are deduplicated.

    Timestamps are bucketed into `gap_s`-second intervals. A bucket cannot overlap two bursts, so
    only buckets need to be sessionized, and samples are matched to bursts by a bucket equi-join.
    """
    bucketed = samples.where(isnotnull("ts")).withColumn(
        "cell", time_block("ts", gap_s * SECOND)
    )
    buckets = checkpoint_to_storage(
        _error_burst_buckets(filter_codes(bucketed, limits), gap_s)
    )
    burst_samples = bucketed.join(
        broadcast(buckets) if is_broadcastable(buckets) else buckets, ["run_id", "cell"]
    )
    burst_samples = burst_samples.where(
        col("ts").between(col("burst_start"), col("burst_end"))
    )
    interval_cols = ["burst_start", "burst_end"]
    burst_keys = ["run_id", *interval_cols]
    return (
        distinct_lines(
            filter_codes(burst_samples, limits), *interval_cols, "ts", "label"
        )
        .groupBy(*burst_keys, "label")
        .agg(
            count("*").alias("errors"), F.min(struct("ts", "sample_seq")).alias("first")
        )
        .groupBy(*burst_keys)
        .agg(
            F.sum("errors").alias("errors"),
            count("*").alias("labels"),
            min_by("label", "first").alias("first_label"),
        )
        .join(count_distinct_lines(burst_samples, burst_keys, "requests"), burst_keys)
    )


def new_failure_signatures(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Group failure messages by signature and flag the signatures each release introduced.

    A signature is a message's first line with numbers and ids replaced by "#".
    """
    signature = mask_numbers(first_line("failure_message"), "#").alias("signature")
    per_run = (
        samples.where(is_failed() & col("failure_message").isNotNull())
        .groupBy("run_id", signature)
        .agg(count("*").alias("failures"), F.min("sample_seq").alias("first_seq"))
        .join(runs, "run_id")
    )
    first_run = folds.lowest(struct(*RUN_ORDER))
    history = with_prior_run_aggregates(
        per_run, ["suite", "signature"], first=first_run, earlier=folds.count()
    )
    return history.select(
        "run_id",
        "signature",
        "suite",
        "failures",
        "first_seq",
        coalesce("first.run_id", "run_id").alias("first_run_id"),
        zero_if_null("earlier").alias("earlier_runs"),
        col("earlier").isNull().alias("is_new"),
    )


def gate_blind_spots(
    samples: DataFrame, limits: GateLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count failures outside the gate's response codes, such as timeouts and connection errors.

    `hidden_outage` flags runs within the server error limit only because these are not counted.
    """
    class_counts = [
        zero_if_null(F.sum(when(col("class") == name, col("count")))).alias(name)
        for name in FAILURE_CLASSES
    ]
    counted_5xx = col("counted_5xx")
    server_failures = counted_5xx + col("other_5xx") + col("non_http")
    return (
        samples.groupBy("run_id", "response_code", "success")
        .count()
        .withColumn("class", failure_class(limits))
        .groupBy("run_id")
        .agg(F.sum("count").alias("samples"), *class_counts)
        .withColumn(
            "hidden_outage",
            (counted_5xx <= limits.max_5xx) & (server_failures > limits.max_5xx),
        )
    )


def top_errors_by_label_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_errors_by_label(Tables(spark, data_dir).samples)


def frequent_failures_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_failures(Tables(spark, data_dir).samples)


def error_bursts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_bursts(Tables(spark, data_dir).samples)


def new_failure_signatures_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return new_failure_signatures(tables.samples, tables.runs)


def gate_blind_spots_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate_blind_spots(Tables(spark, data_dir).samples)
