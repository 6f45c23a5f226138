"""Sessionize each virtual user's requests into journeys, one per iteration of the test plan."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    size,
    struct,
    try_sum,
    when,
)

from loadgate.functions.gate import is_failed
from loadgate.functions.numbers import one_if
from loadgate.functions.times import HOUR, MILLISECOND, request_end, time_block
from loadgate.operators import folds
from loadgate.operators.joins import hash_salt, join_skewed
from loadgate.operators.tasks import spread, deduplicate_by_window
from loadgate.sources.tables import Tables
from loadgate.storage import materialize_parquet

_USER_KEYS = ["run_id", "thread_name"]
_USER_HOUR_KEYS = [*_USER_KEYS, "hour"]
_ORDER_COLUMNS = ["ts", "sample_seq"]


def _user_hours(requests: DataFrame) -> DataFrame:
    """Return one row per user and hour, with the run's most common first label as `opening_label`.

    `first_label` is null except in each user's earliest hour.
    """
    first_label = F.min(struct(*_ORDER_COLUMNS, "label")).label.alias("first_label")
    is_earliest = col("hour") == F.min("hour").over(Window.partitionBy(*_USER_KEYS))
    user_hours = requests.groupBy(*_USER_HOUR_KEYS).agg(first_label)
    user_hours = materialize_parquet(
        user_hours.withColumn("first_label", when(is_earliest, col("first_label")))
    )
    users = user_hours.dropna(subset="first_label")
    most_common_label = F.min(struct(-col("count"), "first_label")).first_label.alias(
        "opening_label"
    )
    opening_labels = (
        users.groupBy("run_id", "first_label")
        .count()
        .groupBy("run_id")
        .agg(most_common_label)
    )
    return join_skewed(user_hours, opening_labels, ["run_id"], hash_salt("thread_name"))


def _number_journeys_per_hour(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add `opened`, the running count of journey starts per user and hour.

    The join, deduplication, numbering and any aggregation within user hours share one shuffle.
    """
    user_hours = _user_hours(requests).hint("shuffle_hash")
    joined = spread(requests, requests.count(), *_USER_HOUR_KEYS).join(
        user_hours, _USER_HOUR_KEYS
    )
    hour_window = Window.partitionBy(*_USER_HOUR_KEYS).orderBy(
        *_ORDER_COLUMNS, "label", "elapsed_ms", "success"
    )
    running_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    starts_journey = one_if(col("label") == col("opening_label"))
    starts_mid_journey = one_if(col("first_label") != col("opening_label"))
    journeys_started = F.sum(starts_journey).over(running_window) + starts_mid_journey
    return deduplicate_by_window(joined, hour_window).withColumn(
        "opened", journeys_started
    )


def user_journeys(samples: DataFrame) -> DataFrame:
    """Report the duration and first failed step of each virtual user's journeys.

    A journey starts at a user's first request and at every later one with the run's opening label.
    Failures do not end it. Redelivered log lines are deduplicated, and requests without a user,
    label, start time or valid duration are excluded.
    """
    valid_samples = samples.dropna(subset=["thread_name", "label", "ts"]).where(
        col("elapsed_ms") >= 0
    )
    hour = time_block("ts", HOUR).alias("hour")
    requests = valid_samples.select(
        *_USER_KEYS, hour, *_ORDER_COLUMNS, "label", "elapsed_ms", "success"
    )
    aggregates = {
        "started_at": folds.lowest("ts"),
        "requests": folds.count(),
        "busy_ms": folds.MergeableAggregate(try_sum, col("elapsed_ms")),
        "end": folds.highest(request_end()),
        "failed": folds.count(is_failed()),
        "first_failure": folds.lowest(
            when(is_failed(), struct(*_ORDER_COLUMNS, "label"))
        ),
    }
    partial_journeys = materialize_parquet(
        _number_journeys_per_hour(requests)
        .groupBy(*_USER_HOUR_KEYS, "opened", "opening_label")
        .agg(
            *folds.partial_aggregates(aggregates), collect_set("label").alias("labels")
        )
    )
    # A partial journey with `opened` = 0 continues one from an earlier hour and takes its number.
    prior_journeys = F.sum("opened").over(
        Window.partitionBy(*_USER_KEYS).orderBy("hour")
    ) - col("opened")
    offsets = (
        partial_journeys.groupBy(*_USER_HOUR_KEYS)
        .agg(F.max("opened").alias("opened"))
        .select(*_USER_HOUR_KEYS, prior_journeys.alias("earlier"))
    )
    journey_keys = [*_USER_KEYS, "journey_no", "opening_label"]
    label_count = size(array_distinct(flatten(collect_list("labels")))).cast("bigint")
    return (
        partial_journeys.join(offsets, _USER_HOUR_KEYS)
        .withColumn("journey_no", col("earlier") + col("opened"))
        .groupBy(*journey_keys)
        .agg(*folds.merge(aggregates), label_count.alias("labels"))
        .select(
            *journey_keys,
            "started_at",
            "requests",
            "labels",
            "busy_ms",
            expr(f"(end - unix_micros(started_at)) div {MILLISECOND}").alias(
                "duration_ms"
            ),
            "failed",
            col("first_failure.label").alias("first_failed_label"),
        )
    )


def user_journeys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_journeys(Tables(spark, data_dir).samples)
