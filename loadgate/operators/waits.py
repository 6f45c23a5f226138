"""Decide whether a CI job waiting for a runner can proceed.

A waiting job polls the runner list, sleeping between polls while its runner is busy.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count_if,
    get,
    lit,
    min_by,
    size,
    struct,
    transform,
    when,
)

from loadgate.functions.json_text import json_string
from loadgate.functions.numbers import floor_to, zero_if_null
from loadgate.operators import folds
from loadgate.operators.ordered import with_running_aggregates
from loadgate.sources.parsing import with_parsed
from loadgate.sources.runners import RUNNER_LABEL, has_label, parse_polls
from loadgate.sources.tables import Tables

# Maps runner status to job action; any other status stops the job as UNKNOWN.
ACTIONS = {"idle": "CONTINUE", "busy": "WAIT", "offline": "OFFLINE"}
SLEEP_S = 20

_POLLS_PER_BLOCK = 4096


def runner_action(status: Column) -> Column:
    cases = [when(status == name, action) for name, action in ACTIONS.items()]
    return coalesce(*cases, lit("UNKNOWN"))


def is_waiting() -> Column:
    return col("action") == ACTIONS["busy"]


def runner_status(polls: DataFrame, runner_label: str = RUNNER_LABEL) -> DataFrame:
    """Return the first matching runner's `status` and the resulting `action` for each poll.

    Other runners with `runner_label` do not affect the action, but `any_idle` flags whether any
    match was idle. A failed poll, or one with no matching runner, is treated as offline.
    """
    matching_runners = F.filter(
        "runners", lambda runner: has_label(runner, runner_label)
    )
    statuses = transform(matching_runners, lambda runner: json_string(runner, "status"))
    status = when(size("statuses") > 0, get("statuses", 0)).otherwise("offline")
    return with_parsed(parse_polls(polls), statuses=statuses).select(
        "wait_id",
        "poll_no",
        "polled_at",
        status.alias("status"),
        runner_action(status).alias("action"),
        array_contains("statuses", "idle").eqNullSafe(True).alias("any_idle"),
    )


def deciding_poll() -> Column:
    """Aggregate a wait's statuses to its first non-busy poll, or its last poll if all are busy.

    Uses a single `min_by`, so it is insensitive to row order and duplicates and has fixed-size state.
    """
    poll_no = col("poll_no")
    precedence = struct(is_waiting(), when(is_waiting(), -poll_no).otherwise(poll_no))
    return min_by(struct("poll_no", "polled_at", "status", "action"), precedence)


def wait_outcome(statuses: DataFrame) -> DataFrame:
    """Return the deciding poll for each wait, from batch or streaming `runner_status` rows."""
    outcomes = statuses.groupBy("wait_id").agg(deciding_poll().alias("poll"))
    return outcomes.select("wait_id", "poll.*")


def wait_metrics(polls: DataFrame, runner_label: str = RUNNER_LABEL) -> DataFrame:
    """Return each wait's deciding poll, start time (`began_at`) and poll counts.

    `busy_polls` counts the polls after which the job slept. `avoidable_polls` counts the subset
    where another matching runner was idle.
    """
    statuses = with_running_aggregates(
        runner_status(polls, runner_label).distinct(),
        by=["wait_id"],
        order=["poll_no"],
        block=floor_to("poll_no", _POLLS_PER_BLOCK),
        before={"decisions": folds.count(~is_waiting())},
    )
    caused_sleep = is_waiting() & (zero_if_null("decisions") == 0)
    return (
        statuses.groupBy("wait_id")
        .agg(
            deciding_poll().alias("poll"),
            F.min("polled_at").alias("began_at"),
            count_if(caused_sleep).alias("busy_polls"),
            count_if(caused_sleep & col("any_idle")).alias("avoidable_polls"),
        )
        .select("wait_id", "poll.*", "began_at", "busy_polls", "avoidable_polls")
    )


def runner_wait_gate(polls: DataFrame, runner_label: str = RUNNER_LABEL) -> DataFrame:
    """Decide whether each waiting CI job should continue, keep waiting or stop.

    Duplicate polls and polls after the decision are ignored.
    """
    waits = wait_metrics(polls, runner_label).drop("began_at", "avoidable_polls")
    return waits.withColumn("slept_s", col("busy_polls") * SLEEP_S)


def runner_wait_gate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return runner_wait_gate(Tables(spark, data_dir).polls)
