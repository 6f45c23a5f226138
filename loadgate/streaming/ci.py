"""Streaming jobs over the CI system's runner polls, artifact listings and downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from loadgate.functions.times import seconds_between
from loadgate.operators.waits import runner_status, wait_outcome
from loadgate.sinks.store import Store, StoredTable
from loadgate.sources.artifacts import REPORT_ARTIFACT, downloads, first_artifact
from loadgate.sources.runners import RUNNER_LABEL
from loadgate.sources.tables import Tables
from loadgate.storage import checkpoint_to_storage, scratch_folder
from loadgate.streaming.feeds import replay
from loadgate.streaming.runtime import TableChanges, LiveJob

WAIT_DECISIONS = StoredTable(
    "wait_decisions",
    "wait_id bigint, poll_no bigint, status string, action string",
    key=("wait_id",),
)
DOWNLOAD_MATCHES = StoredTable(
    "download_matches",
    "listing_id bigint, run_id bigint, artifact_id bigint, on_time boolean, delay_s double, "
    "fetched_at timestamp",
    key=("listing_id", "artifact_id"),
)
DOWNLOADS = StoredTable("downloads", "artifact_id bigint, downloaded_at timestamp")

_SELECTED_ARTIFACT_COLUMNS = ("listing_id", "run_id", "artifact_id", "fetched_at")


def stream_runner_wait_gate(
    polls: DataFrame, runner_label: str = RUNNER_LABEL
) -> LiveJob:
    """Upsert each waiting job's continue, wait or stop decision into `wait_decisions`.

    An earlier poll that arrives late corrects the decision.
    """
    return LiveJob(
        wait_outcome(runner_status(polls, runner_label)), WAIT_DECISIONS, mode="update"
    )


def stream_download_match(
    listings: DataFrame,
    archives: DataFrame,
    artifact_name: str = REPORT_ARTIFACT,
    within_s: int = 300,
) -> LiveJob:
    """Flag reports in `download_matches` not downloaded within `within_s` seconds of their listing.

    A stream-stream outer join emits unmatched rows only after the watermark passes. This job stores
    a listing as unmatched immediately and updates it when its download arrives.
    """
    artifacts = first_artifact(listings, artifact_name).where(
        col("artifact_id").isNotNull()
    )
    events = artifacts.select(*_SELECTED_ARTIFACT_COLUMNS).unionByName(
        downloads(archives), allowMissingColumns=True
    )

    def build_changes(batch: DataFrame, store: Store) -> TableChanges:
        batch = checkpoint_to_storage(batch)
        is_download = col("listing_id").isNull()
        new_downloads = batch.where(is_download).select("artifact_id", "downloaded_at")
        known_downloads = store.read_near(
            DOWNLOADS, batch, ["artifact_id"]
        ).unionByName(new_downloads)
        unmatched = store.read_near(
            DOWNLOAD_MATCHES, new_downloads, ["artifact_id"]
        ).where("NOT on_time")
        delay = seconds_between("fetched_at", "downloaded_at")
        matches = (
            unmatched.join(new_downloads, "artifact_id", "left_semi")
            .select(*_SELECTED_ARTIFACT_COLUMNS)
            .unionByName(batch.where(~is_download).select(*_SELECTED_ARTIFACT_COLUMNS))
            .join(known_downloads, "artifact_id", "left")
            .groupBy(*_SELECTED_ARTIFACT_COLUMNS)
            .agg(F.min(when(delay.between(0, within_s), delay)).alias("delay_s"))
            .withColumn("on_time", col("delay_s").isNotNull())
        )
        return {DOWNLOAD_MATCHES: matches, DOWNLOADS: new_downloads}

    return LiveJob(events, DOWNLOAD_MATCHES, build_changes)


def stream_runner_wait_gate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    polls = replay(Tables(spark, data_dir), "runner_polls")
    return stream_runner_wait_gate(polls).run(scratch_folder(spark))


def stream_download_match_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    listings = replay(tables, "artifact_listings")
    archives = replay(
        tables, "report_archives", ["archive_path", "fetched_at", "http_status"]
    )
    job = stream_download_match(listings, archives)
    return job.run(scratch_folder(spark)).drop("fetched_at")
