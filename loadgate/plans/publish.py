"""Jobs that publish run summaries as CSV from report archives, logs or stored history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    try_validate_utf8,
    when,
)

from loadgate.functions.keys import SUMMARY_FOLDER, run_key, stamped_key
from loadgate.operators.summaries import move_total_last, cast_metrics
from loadgate.operators.summarize import summarize_samples
from loadgate.schemas import SUMMARY_FIELDS, names
from loadgate.sinks.objects import write_summaries
from loadgate.sinks.quarantine import REJECTED_LISTINGS
from loadgate.sinks.store import TOMBSTONE, Store
from loadgate.sources.archives import unpack_archives
from loadgate.sources.artifacts import REPORT_ARTIFACT, archive_path, first_artifact
from loadgate.sources.parsing import accepted, filter_rejected
from loadgate.sources.published import PUBLISHED_KEYS, read_chosen_summaries
from loadgate.sources.statistics import (
    explode_statistics,
    parse_statistics,
    project_summary,
)
from loadgate.sources.tables import Tables
from loadgate.storage import Location, checkpoint_to_storage, scratch_folder

STATISTICS_MEMBER = "statistics.json"
# Twice the maximum value size of Spark's JSON parser, so any parseable document fits in one chunk.
_DOCUMENT_CHUNK_BYTES = 256 << 20


def _archive_statistics(archives: DataFrame) -> DataFrame:
    """Return the `entries` of each archive's top-level statistics document, or its `problem`."""
    chunks = unpack_archives(archives, STATISTICS_MEMBER, _DOCUMENT_CHUNK_BYTES)
    documents = chunks.where(col("chunk_no") == 0).select(
        "archive_path",
        "error",
        try_validate_utf8(col("content").cast("string")).alias("body"),
    )
    problem = (
        when(col("error") == "EMPTY", "NO_STATISTICS")
        .when(col("error").isNotNull(), col("error"))
        .when(col("problem").isNotNull(), "BAD_STATISTICS")
    )
    return parse_statistics(documents).select(
        "archive_path", problem.alias("problem"), "entries"
    )


def summaries_from_archives(archives: DataFrame) -> DataFrame:
    """Extract summary rows from every downloaded report archive, even if no listing references it.

    An invalid archive produces a single row with its `problem` and no metrics.
    """
    entries = explode_statistics(_archive_statistics(archives))
    return project_summary(entries, "archive_path", "problem")


def listing_statistics(
    listings: DataFrame, archives: DataFrame, artifact_name: str
) -> DataFrame:
    """Return each listing's report `entries`, or the first `problem` encountered loading them.

    Each archive is unpacked once, in the task that reads it, and only its statistics are joined.
    """
    problem = (
        when(col("error") == "HTTP_ERROR", "LISTING_FAILED")
        .when(col("error") == "NO_LIST", "LISTING_INVALID")
        .when(col("artifact_id").isNull(), "NO_ARTIFACT")
        .when(col("archive_path").isNull(), "DOWNLOAD_FAILED")
        .otherwise(col("problem"))
    )
    join_condition = archive_path("artifact_id") == col("archive_path")
    return (
        first_artifact(listings, artifact_name)
        .join(_archive_statistics(archives), join_condition, "left")
        .withColumn("problem", problem)
    )


def publish_outcomes(
    listings: DataFrame, archives: DataFrame, artifact_name: str = REPORT_ARTIFACT
) -> DataFrame:
    """Return each artifact listing's outcome: `OK`, or why its summary cannot be published."""
    return listing_statistics(listings, archives, artifact_name).select(
        "listing_id",
        "run_id",
        "artifact_id",
        coalesce("problem", lit("OK")).alias("outcome"),
        array_size("entries").cast("bigint").alias("labels"),
    )


def publish_statistics(statistics: DataFrame, root: str, key: Column) -> DataFrame:
    """Write each valid `listing_statistics` row as a summary under `key`; record all outcomes."""
    entries = explode_statistics(statistics.withColumn("object_key", key))
    rows = project_summary(
        entries, "listing_id", "run_id", "object_key", "artifact_id", "problem"
    )
    rows = checkpoint_to_storage(rows)
    write_summaries(accepted(rows), root, col("object_key"))
    published = rows.where(col("row_pos") == 0)
    # Tombstones remove previously rejected listings from quarantine once they are published.
    quarantine = (
        filter_rejected(rows).union(published).withColumn(TOMBSTONE, isnull("problem"))
    )
    store = Store(rows.sparkSession, root)
    store.commit({PUBLISHED_KEYS: published, REJECTED_LISTINGS: quarantine})
    return accepted(rows).drop("artifact_id", "is_total")


def publish_run_summaries(
    listings: DataFrame,
    archives: DataFrame,
    output_root: str,
    artifact_name: str = REPORT_ARTIFACT,
) -> DataFrame:
    """Publish one summary CSV per artifact listing, from the report that the listing references.

    The key, `Performance_test/<listing_id>_<fetch time>.csv`, depends only on the listing, so
    reruns are idempotent. `published_keys` maps each key to its run, and listings that fail
    validation are quarantined in `rejected_listings`.
    """
    key = stamped_key(SUMMARY_FOLDER, "listing_id", "fetched_at", "csv")
    statistics = listing_statistics(listings, archives, artifact_name)
    return publish_statistics(statistics, output_root, key)


def aggregate_report(samples: DataFrame, output_root: str) -> DataFrame:
    """Summarise every run from its request log and publish it as `<run_id>.csv`.

    Existing files for runs that are not in `samples` are left unchanged.
    """
    summary = checkpoint_to_storage(summarize_samples(samples))
    write_summaries(summary, output_root, run_key())
    return summary


def export_summary_files(summaries: DataFrame, output_root: str) -> DataFrame:
    """Export stored summaries as `<run_id>.csv` with the Total row last, then read them back."""
    write_summaries(move_total_last(cast_metrics(summaries)), output_root, run_key())
    root = Location(summaries.sparkSession, output_root).uri
    files = summaries.select("run_id", concat(lit(f"{root}/"), run_key()).alias("path"))
    rows = accepted(read_chosen_summaries(files.distinct()))
    return rows.select("run_id", "row_pos", *names(SUMMARY_FIELDS))


def summaries_from_archives_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries_from_archives(Tables(spark, data_dir).archives)


def publish_outcomes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return publish_outcomes(tables.listings, tables.archives)


def publish_run_summaries_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return publish_run_summaries(
        tables.listings, tables.archives, scratch_folder(spark)
    )


def aggregate_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_report(Tables(spark, data_dir).samples, scratch_folder(spark))


def export_summary_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_summary_files(
        Tables(spark, data_dir).summaries, scratch_folder(spark)
    )
