"""Release discovery: identify the current and previous published summaries.

Objects are ordered by modification time, newest first, with ties broken by object key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, struct

from loadgate.functions.keys import is_under, key_folder, newest_first_sort_key
from loadgate.functions.numbers import zero_if_null
from loadgate.functions.times import WEEK, seconds_between, time_block
from loadgate.operators import folds
from loadgate.operators.joins import hash_salt, join_skewed
from loadgate.operators.ordered import (
    pivot_top_two,
    with_running_aggregates,
    top_n_per_group,
)
from loadgate.sources.tables import Tables

BY_BUCKET = ("bucket",)


def published_summaries(objects: DataFrame, prefix: str = "") -> DataFrame:
    """Return the run summary objects under `prefix`, excluding reports, logs and markers."""
    return objects.where(
        col("run_id").isNotNull() & col("object_key").startswith(prefix)
    )


def latest_object(objects: DataFrame) -> DataFrame:
    """Return the `object_key` of each bucket's latest object."""
    return objects.groupBy("bucket").agg(
        F.min(newest_first_sort_key()).object_key.alias("object_key")
    )


def latest_objects(
    objects: DataFrame, by: Sequence[str] = BY_BUCKET, n: int = 2
) -> DataFrame:
    """Return the latest `n` objects per group, with a 1-based rank in `place`."""
    return top_n_per_group(objects, by, [newest_first_sort_key()], n)


def latest_pair(objects: DataFrame, by: Sequence[str] = BY_BUCKET) -> DataFrame:
    """Return the key, modification time and run ID of each group's latest two objects.

    The `previous_*` columns are null if the group has only one object.
    """
    latest = latest_objects(objects, by)
    return pivot_top_two(latest, by, ["object_key", "last_modified", "run_id"]).select(
        *by,
        col("first.object_key").alias("current_key"),
        col("first.last_modified").alias("current_modified"),
        col("first.run_id").alias("run_id"),
        col("second.object_key").alias("previous_key"),
        col("second.last_modified").alias("previous_modified"),
        col("second.run_id").alias("previous_run_id"),
    )


def objects_in_latest_folder(objects: DataFrame) -> DataFrame:
    """Return objects in or below `latest_folder`, the folder of their bucket's latest object."""
    folder = key_folder("object_key").alias("latest_folder")
    latest_folders = latest_object(objects).select("bucket", folder)
    joined = join_skewed(objects, latest_folders, BY_BUCKET, hash_salt("object_key"))
    return joined.where(is_under("object_key", "latest_folder"))


def with_recency_rank(
    objects: DataFrame, by: Sequence[str], **aggs: folds.MergeableAggregate
) -> DataFrame:
    """Add a 1-based `recency` rank per group, and `aggs` computed over the group's older objects."""
    with_sort_key = objects.withColumn("_order", newest_first_sort_key())
    week_block = -time_block("last_modified", WEEK)
    ranked = with_running_aggregates(
        with_sort_key, by, ["_order"], week_block, {"recency": folds.count()}, aggs
    )
    return ranked.withColumn("recency", zero_if_null("recency") + 1)


def release_pairs(objects: DataFrame) -> DataFrame:
    """Pair every published summary with the previous one in its folder.

    `gap_s` is the time between them in whole seconds. A run published twice can pair with itself.
    """
    summaries = published_summaries(objects).withColumn(
        "folder", key_folder("object_key")
    )
    previous = folds.lowest(struct("_order", "last_modified", "run_id"))
    return with_recency_rank(summaries, ["bucket", "folder"], previous=previous).select(
        "bucket",
        "object_key",
        "folder",
        "run_id",
        "recency",
        col("previous._order.object_key").alias("previous_key"),
        col("previous.run_id").alias("previous_run_id"),
        floor(seconds_between("previous.last_modified", "last_modified")).alias(
            "gap_s"
        ),
    )


def latest_folder_objects(objects: DataFrame) -> DataFrame:
    """List all objects under the folder of each bucket's latest object, ranked by recency."""
    return with_recency_rank(objects_in_latest_folder(objects), BY_BUCKET).select(
        "bucket",
        "object_key",
        "latest_folder",
        "last_modified",
        "size_bytes",
        "recency",
    )


def newest_objects_per_folder(objects: DataFrame) -> DataFrame:
    """Return each folder's size and its latest two objects.

    `picks_non_summary` flags folders where discovery by modification time alone would mistake a
    report or a folder marker for a release.
    """
    by = ["bucket", "folder"]
    with_folder = objects.withColumn("folder", key_folder("object_key"))
    folder_sizes = with_folder.groupBy(*by).agg(
        count("*").alias("objects"), F.sum("size_bytes").alias("total_bytes")
    )
    previous_is_non_summary = (
        col("previous_key").isNotNull() & col("previous_run_id").isNull()
    )
    return folder_sizes.join(latest_pair(with_folder, by), by).select(
        *folder_sizes.columns,
        "current_key",
        "current_modified",
        "previous_key",
        (col("run_id").isNull() | previous_is_non_summary).alias("picks_non_summary"),
    )


def release_pairs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_pairs(Tables(spark, data_dir).objects)


def latest_folder_objects_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_folder_objects(Tables(spark, data_dir).objects)


def newest_objects_per_folder_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return newest_objects_per_folder(Tables(spark, data_dir).objects)
