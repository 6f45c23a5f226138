"""CI runner utilization and wait time metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, min_by, posexplode, struct

from loadgate.functions.json_text import json_integer, json_string
from loadgate.functions.numbers import zero_if_null
from loadgate.functions.times import HOUR, time_block, utc_day
from loadgate.operators import folds
from loadgate.operators.ordered import with_running_aggregates
from loadgate.operators.percentiles import group_percentiles
from loadgate.operators.waits import ACTIONS, SLEEP_S, is_waiting, wait_metrics
from loadgate.sources.runners import RUNNER_LABEL, parse_polls
from loadgate.sources.tables import Tables
from loadgate.storage import checkpoint_to_storage


def _deduplicate_polls(polls: DataFrame) -> DataFrame:
    """Keep one status per runner and timestamp: the first by wait, poll and list position."""
    runner = col("runner")
    return (
        parse_polls(polls)
        .select("*", posexplode("runners").alias("pos", "runner"))
        .withColumn("status", json_string(runner, "status"))
        .groupBy(json_integer(runner, "id").alias("runner_id"), "polled_at")
        .agg(min_by("status", struct("wait_id", "poll_no", "pos")).alias("status"))
        .where(col("runner_id").isNotNull())
    )


def runner_status_history(polls: DataFrame) -> DataFrame:
    """Build each runner's status history (SCD Type 2) from runner snapshots.

    A period is valid until the next one begins. Gaps in the observations do not close it.
    """
    window_args = {
        "by": ["runner_id"],
        "order": ["polled_at"],
        "block": time_block("polled_at", HOUR),
    }
    observations = with_running_aggregates(
        checkpoint_to_storage(_deduplicate_polls(polls)),
        **window_args,
        before={"previous": folds.highest(struct("polled_at", "status"))},
        after={"remaining": folds.count(), "final_at": folds.highest("polled_at")},
    )
    changed = col("previous").isNull() | ~col("status").eqNullSafe(
        col("previous.status")
    )
    period_starts = observations.where(changed).withColumn(
        "from_here", zero_if_null("remaining") + 1
    )
    next_period = folds.lowest(struct("polled_at", "previous", "from_here"))
    return with_running_aggregates(
        period_starts, **window_args, after={"next": next_period}
    ).select(
        "runner_id",
        col("polled_at").alias("valid_from"),
        col("next.polled_at").alias("valid_to"),
        coalesce("next.previous.polled_at", "final_at", "polled_at").alias("last_seen"),
        "status",
        (col("from_here") - zero_if_null("next.from_here")).alias("observations"),
    )


def runner_wait_daily(polls: DataFrame, runner_label: str = RUNNER_LABEL) -> DataFrame:
    """Report the time spent waiting for runners, by the UTC day on which each wait began.

    `avoidable_s` is the time spent waiting while another eligible runner was idle, which happens
    because only the first is monitored.
    """
    waits = wait_metrics(polls, runner_label).withColumns(
        {"day": utc_day("began_at"), "cost_s": col("busy_polls") * SLEEP_S}
    )
    continued = col("action") == ACTIONS["idle"]
    wait_aggs = {
        "waits": folds.count(),
        "continued": folds.count(continued),
        "stopped": folds.count(~continued & ~is_waiting()),
        "undecided": folds.count(is_waiting()),
        "slept_s": folds.total("cost_s"),
    }
    avoidable_agg = {"avoidable_s": folds.total(col("avoidable_polls") * SLEEP_S)}
    daily_metrics = group_percentiles(
        waits, ["day"], {"p90_slept_s": 90}, wait_aggs | avoidable_agg, "cost_s"
    )
    return daily_metrics.select("day", *wait_aggs, "p90_slept_s", *avoidable_agg)


def runner_status_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return runner_status_history(Tables(spark, data_dir).polls)


def runner_wait_daily_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return runner_wait_daily(Tables(spark, data_dir).polls)
