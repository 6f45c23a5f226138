"""Parse stored responses from the CI runner API."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    coalesce,
    col,
    posexplode_outer,
    transform,
    when,
)

from loadgate.functions.json_text import json_integer, json_list, json_string
from loadgate.sources.parsing import is_http_ok, spread, with_json, with_parsed
from loadgate.sources.tables import Tables

# Label of the CI runners that may run load tests.
RUNNER_LABEL = "perf"


def parse_polls(polls: DataFrame) -> DataFrame:
    """Extract each response's raw `runners` array, null if the request or parsing failed."""
    parsed = with_json(spread(polls), "_body", when(is_http_ok(), col("body")))
    parsed = with_parsed(parsed, runners=json_list(col("_body"), "runners"))
    return parsed.select("wait_id", "poll_no", "polled_at", "runners")


def label_names(runner: Column) -> Column:
    """Return a raw runner's label names in order, or an empty array if it has none."""
    names = transform(
        json_list(runner, "labels"), lambda label: json_string(label, "name")
    )
    return coalesce(array_compact(names), array())


def has_label(runner: Column, name: str) -> Column:
    return array_contains(label_names(runner), name)


def read_runners(polls: DataFrame, runner_label: str = RUNNER_LABEL) -> DataFrame:
    """Flatten runner snapshots to one row per runner, flagging the one the gate monitors.

    Polls are deduplicated. A poll without runners yields one row with null runner columns.
    """
    runner = col("runner")
    label_matches = transform("runners", lambda entry: has_label(entry, runner_label))
    return (
        parse_polls(polls.distinct())
        .withColumn("watched_pos", array_position(label_matches, True) - 1)
        .select("*", posexplode_outer("runners").alias("pos", "runner"))
        .withColumn("label_names", when(col("pos").isNotNull(), label_names(runner)))
        .select(
            "wait_id",
            "poll_no",
            "pos",
            json_integer(runner, "id").alias("runner_id"),
            json_string(runner, "name").alias("runner_name"),
            json_string(runner, "status").alias("status"),
            "label_names",
            array_contains("label_names", runner_label).alias("has_label"),
            (col("pos") == col("watched_pos")).alias("is_watched"),
        )
        .fillna(False)
    )


def read_runners_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_runners(Tables(spark, data_dir).polls)
