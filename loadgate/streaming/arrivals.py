"""Streaming jobs that track releases as their summaries and statistics arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, struct

from loadgate.functions.keys import SUMMARY_PREFIX
from loadgate.operators.releases import latest_pair, published_summaries
from loadgate.plans.corrections import build_delivery_upserts
from loadgate.schemas import SUMMARY_FIELDS, ddl
from loadgate.sinks.quarantine import REJECTED_DOCUMENTS
from loadgate.sinks.store import Store, StoredTable
from loadgate.sources.parsing import accepted, filter_rejected
from loadgate.sources.statistics import statistics_rows
from loadgate.sources.tables import Tables
from loadgate.storage import checkpoint_to_storage, scratch_folder
from loadgate.streaming.feeds import replay
from loadgate.streaming.runtime import TableChanges, LiveJob

LATEST_PAIRS = StoredTable(
    "latest_pairs",
    "bucket string, summaries bigint, current_key string, current_run_id bigint, "
    "previous_key string, previous_run_id bigint, current_modified timestamp, "
    "previous_modified timestamp",
    key=("bucket",),
)
LIVE_SUMMARIES = StoredTable(
    "live_summaries",
    f"run_id bigint, row_pos int, doc_id bigint, {ddl(SUMMARY_FIELDS)}",
    key=("run_id",),
)


def _stored_object_struct(column_prefix: str) -> Column:
    return struct(
        col(f"{column_prefix}_key").alias("object_key"),
        col(f"{column_prefix}_modified").alias("last_modified"),
        col(f"{column_prefix}_run_id").alias("run_id"),
    )


def stream_latest_pair(objects: DataFrame, prefix: str = SUMMARY_PREFIX) -> LiveJob:
    """Track each bucket's current and previous release in `latest_pairs`.

    New objects are ranked together with the stored pair by modification time, so late arrivals are
    still ordered correctly.
    """

    def build_changes(batch: DataFrame, store: Store) -> TableChanges:
        batch_counts = batch.groupBy("bucket").agg(count("*").alias("summaries"))
        combined = checkpoint_to_storage(store.with_stored(LATEST_PAIRS, batch_counts))
        stored_objects = combined.select(
            "bucket",
            inline(
                array(
                    _stored_object_struct("current"), _stored_object_struct("previous")
                )
            ),
        ).where(col("object_key").isNotNull())
        pairs = latest_pair(
            stored_objects.unionByName(batch.select(*stored_objects.columns))
        )
        counts = combined.groupBy("bucket").agg(F.sum("summaries").alias("summaries"))
        merged = counts.join(
            pairs.withColumnRenamed("run_id", "current_run_id"), "bucket"
        )
        return {LATEST_PAIRS: merged}

    return LiveJob(published_summaries(objects, prefix), LATEST_PAIRS, build_changes)


def stream_summary_upsert(documents: DataFrame) -> LiveJob:
    """Parse statistics documents as they arrive and upsert each run's latest valid summary.

    A run's rows in `live_summaries` are replaced atomically. Invalid documents are quarantined in
    `rejected_documents`.
    """

    def build_changes(batch: DataFrame, store: Store) -> TableChanges:
        parsed = checkpoint_to_storage(batch)
        upserts = build_delivery_upserts(
            store, LIVE_SUMMARIES, accepted(parsed), "doc_id"
        )
        return upserts | {REJECTED_DOCUMENTS: filter_rejected(parsed)}

    return LiveJob(statistics_rows(documents), LIVE_SUMMARIES, build_changes)


def stream_latest_pair_query(spark: SparkSession, data_dir: str) -> DataFrame:
    job = stream_latest_pair(replay(Tables(spark, data_dir), "store_objects"))
    return job.run(scratch_folder(spark)).drop("current_modified", "previous_modified")


def stream_summary_upsert_query(spark: SparkSession, data_dir: str) -> DataFrame:
    job = stream_summary_upsert(replay(Tables(spark, data_dir), "statistics_docs"))
    return job.run(scratch_folder(spark)).select(
        "run_id", "row_pos", "doc_id", "label", "samples", "error_pct", "p90_ms"
    )
