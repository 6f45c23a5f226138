"""End-to-end job from CI artifacts to release reports: publish, discover, compare and report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    format_string,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from loadgate.functions.keys import SUMMARY_PREFIX, partition_key
from loadgate.functions.times import utc_stamp
from loadgate.limits import DEFAULT_LIMITS, GateLimits
from loadgate.operators.joins import prefilter_by_runs
from loadgate.operators.ordered import pivot_top_two, top_n_per_group
from loadgate.plans.folder_gate import report_on_files
from loadgate.plans.publish import listing_statistics, publish_statistics
from loadgate.schemas import COMPARISON_FIELDS, ddl
from loadgate.sinks.quarantine import REJECTED_SUMMARIES
from loadgate.sinks.report import report_stamp, write_report
from loadgate.sinks.store import Store, StoredTable
from loadgate.sources.artifacts import REPORT_ARTIFACT
from loadgate.sources.objects import list_prefixes
from loadgate.sources.parsing import filter_rejected
from loadgate.sources.published import published_runs
from loadgate.sources.tables import Tables
from loadgate.storage import Location, checkpoint_to_storage, scratch_folder

SUITE_REPORTS = StoredTable(
    "suite_reports",
    "suite string, published bigint, current_key string, run_id bigint, previous_key string, "
    f"previous_run_id bigint, row_index bigint, {ddl(COMPARISON_FIELDS)}, band string, "
    "fill string, run_verdict string, verdict_fill string",
)
UNREPORTED_SUITES = StoredTable(
    "unreported_suites", "suite string, run_id bigint, problem string"
)


def discover_releases(runs: DataFrame, buckets: Location, prefix: str) -> DataFrame:
    """Return the summary count and the two latest summaries under `prefix` in each suite's bucket.

    Files are ranked by the timestamp in the key, which unlike modification time is stable across
    reruns.
    """
    prefix_uri = concat(lit(f"{buckets.uri}/"), partition_key("suite", prefix))
    num_partitions = runs.sparkSession.sparkContext.defaultParallelism
    suites = runs.select("suite").distinct().repartition(num_partitions, "suite")
    files = checkpoint_to_storage(
        list_prefixes(suites.select(prefix_uri))
        .join(published_runs(runs.sparkSession, buckets), "path")
        .join(runs.select("run_id", "suite"), "run_id")
        .withColumn("key", regexp_replace("object_key", "^[^/]*/", ""))
    )
    key_timestamp = regexp_extract("key", r"_([0-9]{14})\.csv\z", 1)
    latest_files = top_n_per_group(files, ["suite"], [key_timestamp.desc(), "key"], 2)
    return (
        pivot_top_two(latest_files, ["suite"], ["key", "path", "run_id"])
        .toDF("suite", "current", "previous")
        .join(files.groupBy("suite").agg(count("*").alias("published")), "suite")
        .selectExpr(
            "*",
            "current.run_id",
            "current.key AS current_key",
            "previous.run_id AS previous_run_id",
            "previous.key AS previous_key",
        )
    )


def publish_and_gate_releases(
    listings: DataFrame,
    archives: DataFrame,
    runs: DataFrame,
    samples: DataFrame,
    output_root: str,
    prefix: str = SUMMARY_PREFIX,
    artifact_name: str = REPORT_ARTIFACT,
    stamp: str | None = None,
    limits: GateLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Publish each suite's summaries from CI artifacts and report on the two latest in storage.

    Summaries are written to `<output_root>/buckets/suite=<name>/<prefix>`, with `published_keys`
    and `rejected_listings` under `buckets`. Report pages, `suite_reports` and `unreported_suites`
    are written to `<output_root>/reports/<stamp>`. Earlier reports are preserved, and rerunning
    with a completed `stamp` returns the existing report unchanged.
    """
    spark = runs.sparkSession
    stamp = report_stamp(stamp)
    buckets = Location(spark, output_root) / "buckets"
    report_root = f"{output_root}/reports/{stamp}"
    store = Store(spark, report_root)
    if store.has(SUITE_REPORTS):
        return store.read(SUITE_REPORTS)

    statistics = (
        listing_statistics(listings, archives, artifact_name)
        .join(runs.select("run_id", "suite"), "run_id", "left")
        .withColumn(
            "problem", coalesce("problem", when(isnull("suite"), "UNKNOWN_RUN"))
        )
        .withColumn("entries", when(isnull("problem"), col("entries")))
    )
    file_name = format_string("%d_%s.csv", "listing_id", utc_stamp("fetched_at"))
    publish_statistics(
        statistics, buckets.uri, concat(partition_key("suite", prefix), file_name)
    )

    pairs = checkpoint_to_storage(discover_releases(runs, buckets, prefix))
    report, pairs, summaries = report_on_files(
        pairs, prefilter_by_runs(samples, pairs), limits
    )
    report = checkpoint_to_storage(report)
    reason = when(isnull("run_id"), "NOTHING_PUBLISHED").otherwise("NO_SAMPLES")
    unreported = (
        runs.select("suite")
        .subtract(report.select("suite"))
        .join(pairs, "suite", "left")
        .withColumn("problem", coalesce("problem", reason))
    )
    write_report(report, report_root, "suite", stamp)
    quarantine = {
        UNREPORTED_SUITES: unreported,
        REJECTED_SUMMARIES: filter_rejected(summaries),
    }
    store.commit({SUITE_REPORTS: report} | quarantine)
    return store.read(SUITE_REPORTS)


def publish_and_gate_releases_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return publish_and_gate_releases(
        tables.listings,
        tables.archives,
        tables.runs,
        tables.samples,
        scratch_folder(spark),
    )
