"""Release gate jobs that check the latest release for latency regressions and server errors.

The jobs apply the same rules but read the two releases from different sources.
"""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    when,
)

from loadgate.functions.gate import FAIL, is_server_error, strict_verdict
from loadgate.functions.keys import SUMMARY_PREFIX, key_folder
from loadgate.limits import DEFAULT_LIMITS, GateLimits
from loadgate.operators import folds
from loadgate.operators.comparison import (
    REPORT_COLUMNS,
    PairKeys,
    compare_counts,
    compare_releases,
    join_current,
    join_previous,
    evaluate_labels,
    release_report,
    validate_pairs,
    style_report,
)
from loadgate.operators.history import (
    latest_run_pair,
    latest_runs,
    join_run_pairs,
    with_previous_run,
)
from loadgate.operators.joins import prefilter_by_runs
from loadgate.operators.ordered import pivot_top_two, top_n_per_group
from loadgate.operators.percentiles import group_percentiles
from loadgate.operators.releases import (
    latest_pair,
    objects_in_latest_folder,
    published_summaries,
)
from loadgate.operators.server_errors import error_matrix, join_counts_or_zero
from loadgate.operators.summaries import first_per_label, overall_metrics
from loadgate.operators.summarize import summarize_samples
from loadgate.plans.folder_gate import parse_gate_input
from loadgate.schemas import COMPARISON_FIELDS, ddl, names
from loadgate.sinks.objects import write_comparison
from loadgate.sinks.quarantine import (
    REJECTED_DOCUMENTS,
    REJECTED_LOGS,
    REJECTED_SUMMARIES,
)
from loadgate.sinks.report import report_stamp, write_report
from loadgate.sinks.store import Store, StoredTable
from loadgate.sources.csv_files import parse_summaries
from loadgate.sources.log_lines import parse_delivered_logs
from loadgate.sources.parsing import accepted, filter_rejected
from loadgate.sources.statistics import statistics_rows
from loadgate.sources.tables import Tables
from loadgate.storage import checkpoint_to_storage, scratch_folder

REJECTED_BUCKETS = StoredTable(
    "refused_buckets",
    "bucket string, run_id bigint, previous_run_id bigint, problem string",
)
REJECTED_SUITES = StoredTable(
    "refused_suites",
    "suite string, run_id bigint, current_file_id bigint, previous_file_id bigint, problem string",
)
REPORT = StoredTable(
    "report",
    "bucket string, folder string, run_id bigint, previous_run_id bigint, row_index bigint, "
    f"{ddl(COMPARISON_FIELDS)}, band string, fill string, run_verdict string, verdict_fill string",
)
DOCUMENT_VERDICTS = StoredTable(
    "document_verdicts",
    "doc_id bigint, run_id bigint, previous_run_id bigint, labels bigint, failed_labels bigint, "
    "total_5xx bigint, error_pct double, run_verdict string",
    key=("doc_id",),
)

_FILE_KEYS = PairKeys("file_id", "log_file_id", "current_file_id", "previous_file_id")
_DOCUMENT_KEYS = PairKeys("doc_id", "run_id", "doc_id", "previous_run_id")


def release_gate_from_logs(
    runs: DataFrame, samples: DataFrame, limits: GateLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Check each label in each suite's latest run for regressions, using only request logs.

    Exact p90s for both releases are computed in a single scan of the samples.
    """
    samples = prefilter_by_runs(samples, latest_runs(runs))
    error_aggs = {"errors_5xx": folds.count(is_server_error(limits))}
    metrics = group_percentiles(
        samples, ["run_id", "label"], {"p90_ms": 90}, error_aggs
    )
    metrics = metrics.withColumn("figures", struct("errors_5xx", "p90_ms"))
    labels = (
        join_run_pairs(metrics, latest_run_pair(runs), ["label"], "figures")
        .where(col("current").isNotNull())
        .withColumns(
            {
                "errors_5xx": col("current.errors_5xx"),
                "p90_previous": col("previous.p90_ms").cast("double"),
                "p90_current": col("current.p90_ms").cast("double"),
            }
        )
        .drop("previous", "current")
    )
    return evaluate_labels(labels, limits)


def release_report_from_logs(
    runs: DataFrame,
    samples: DataFrame,
    policy: str = "strict",
    limits: GateLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Build the full report, with bands and verdict, for each suite's latest run using only logs.

    Both summaries are computed the same way, so differences between tools cannot affect the result.
    """
    samples = prefilter_by_runs(samples, latest_runs(runs))
    summaries = checkpoint_to_storage(summarize_samples(samples))
    # A request may itself be labelled Total. Dropping the total row keeps labels unique.
    labels = summaries.where(~col("is_total"))
    pairs = latest_run_pair(runs).withColumn("problem", lit(None))
    comparison = compare_releases(samples, labels, pairs, limits)
    report = style_report(comparison, summaries, "suite", limits, policy)
    return report.select("suite", "run_id", "previous_run_id", *REPORT_COLUMNS)


def _require_output_outside_prefix(
    objects: DataFrame, prefix: str, output_root: str
) -> None:
    """Raise if `output_root` is in a location that summary discovery would scan.

    The bucket is the URI's host. If `prefix` is set, a path segment matching a bucket name is also
    treated as a bucket.
    """
    url = urlsplit(output_root)
    segments = [url.netloc, *url.path.strip("/").split("/")]
    buckets = [
        name
        for depth, name in enumerate(segments if prefix else segments[:1], 1)
        if name and "/".join([*segments[depth:], ""]).startswith(prefix)
    ]
    if buckets and not objects.where(col("bucket").isin(buckets)).isEmpty():
        raise ValueError(f"output {output_root} lies where summaries are searched for")


def compare_latest_releases(
    objects: DataFrame,
    summaries: DataFrame,
    samples: DataFrame,
    output_root: str,
    prefix: str = SUMMARY_PREFIX,
    limits: GateLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compare each bucket's two latest summaries under a prefix and publish the result as CSV.

    Overwrites `bucket=<name>/comparison.csv` for each compared bucket. A bucket whose summaries
    contain duplicate labels keeps its existing file and is listed in `refused_buckets`.
    """
    _require_output_outside_prefix(objects, prefix, output_root)
    pairs = checkpoint_to_storage(
        validate_pairs(latest_pair(published_summaries(objects, prefix)), summaries)
    )
    samples = prefilter_by_runs(samples, pairs)
    comparison = checkpoint_to_storage(
        compare_releases(samples, summaries, pairs, limits)
    )
    write_comparison(comparison, output_root, "bucket")
    Store(pairs.sparkSession, output_root).commit(
        {REJECTED_BUCKETS: filter_rejected(pairs)}, replace=True
    )
    return comparison.select(
        "bucket", "run_id", "previous_run_id", *names(COMPARISON_FIELDS)
    )


def latest_release_report(
    objects: DataFrame,
    summaries: DataFrame,
    samples: DataFrame,
    output_root: str,
    stamp: str | None = None,
    policy: str = "strict",
    limits: GateLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Report on the two latest releases in each bucket's latest folder, with colours and verdict.

    Writes a colour-coded page per bucket and the `report` and `refused_buckets` tables under
    `<output_root>/<stamp>`. Earlier reports are preserved, and rerunning with a published `stamp`
    returns the existing report unchanged.
    """
    stamp = report_stamp(stamp)
    _require_output_outside_prefix(objects, "", output_root)
    root = f"{output_root}/{stamp}"
    store = Store(objects.sparkSession, root)
    if not store.has(REPORT):
        pairs = latest_pair(objects_in_latest_folder(published_summaries(objects)))
        pairs = pairs.withColumn("folder", key_folder("current_key"))
        pairs = checkpoint_to_storage(validate_pairs(pairs, summaries))
        samples = prefilter_by_runs(samples, pairs)
        report = checkpoint_to_storage(
            release_report(samples, summaries, pairs, "bucket", limits, policy)
        )
        write_report(report, root, "bucket", stamp)
        store.commit({REPORT: report, REJECTED_BUCKETS: filter_rejected(pairs)})
    return store.read(REPORT)


def _delivered_pairs(
    summaries: DataFrame, errors: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return each suite's two latest summary files and the latest log for the current run."""
    files = summaries.where(col("row_pos") == 0).join(
        runs.select("run_id", "suite"), "run_id"
    )
    latest_files = top_n_per_group(
        files, ["suite"], [desc("arrived_at"), desc("file_id")], 2
    )
    latest_logs = errors.groupBy("run_id").agg(
        F.max(struct("arrived_at", "file_id")).file_id.alias("log_file_id")
    )
    pairs = pivot_top_two(latest_files, ["suite"], ["file_id", "run_id"]).select(
        "suite",
        "first.run_id",
        col("first.file_id").alias("current_file_id"),
        col("second.file_id").alias("previous_file_id"),
    )
    log_error = when(col("log_file_id").isNull(), "NO_LOG")
    validated = validate_pairs(
        pairs.join(latest_logs, "run_id", "left"), summaries, _FILE_KEYS
    )
    return validated.withColumn("problem", coalesce(log_error, "problem"))


def compare_delivered_files(
    summary_files: DataFrame,
    log_files: DataFrame,
    runs: DataFrame,
    output_root: str,
    limits: GateLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compare each suite's two latest summary CSVs, using error counts from the matching CSV log.

    Publishes `suite=<name>/comparison.csv`. Invalid files and records are quarantined, and suites
    with duplicate labels or a missing log are listed in `refused_suites`.
    """
    summary_rows = checkpoint_to_storage(parse_summaries(summary_files))
    summaries = accepted(summary_rows)
    records = parse_gate_input(parse_delivered_logs(log_files))
    samples = accepted(records).withColumnRenamed("record_no", "sample_seq")
    errors = checkpoint_to_storage(
        error_matrix(samples, ["file_id", "run_id", "arrived_at"], limits)
    )
    pairs = checkpoint_to_storage(_delivered_pairs(summaries, errors, runs))
    comparison = checkpoint_to_storage(
        compare_counts(errors, summaries, pairs, limits, _FILE_KEYS)
    )
    write_comparison(comparison, output_root, "suite")
    quarantine = {
        REJECTED_SUITES: filter_rejected(pairs),
        REJECTED_SUMMARIES: filter_rejected(summary_rows),
        REJECTED_LOGS: filter_rejected(records),
    }
    Store(runs.sparkSession, output_root).commit(quarantine, replace=True)
    file_id_columns = ["current_file_id", "previous_file_id", "log_file_id"]
    return comparison.select(
        "suite", "run_id", *file_id_columns, *names(COMPARISON_FIELDS)
    )


def gate_new_statistics(
    documents: DataFrame,
    runs: DataFrame,
    summaries: DataFrame,
    samples: DataFrame,
    output_root: str,
    limits: GateLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Evaluate each delivered statistics document against its suite's previous published summary.

    Upserts one row per document into `document_verdicts`, with the failed label count and the
    strict verdict. Invalid documents are quarantined in `rejected_documents`.
    """
    rows = checkpoint_to_storage(statistics_rows(documents))
    entries = accepted(rows)
    run_pairs = with_previous_run(runs).select("run_id", "previous_run_id")
    overall = overall_metrics(entries, ["doc_id", "run_id"]).join(
        run_pairs, "run_id", "left"
    )
    overall = checkpoint_to_storage(overall)
    labels = overall.join(
        error_matrix(prefilter_by_runs(samples, overall), limits=limits), "run_id"
    )
    labels = join_previous(labels, first_per_label(summaries, "p90_ms"))
    counts = (
        evaluate_labels(join_current(labels, entries, _DOCUMENT_KEYS), limits)
        .groupBy("doc_id")
        .agg(
            count("*").alias("labels"),
            count_if(col("status") == FAIL).alias("failed_labels"),
            F.sum("errors_5xx").alias("total_5xx"),
        )
    )
    verdicts = join_counts_or_zero(overall, counts, ["doc_id"]).withColumn(
        "run_verdict", strict_verdict("error_pct", "total_5xx", limits)
    )
    store = Store(documents.sparkSession, output_root)
    store.commit(
        {DOCUMENT_VERDICTS: verdicts, REJECTED_DOCUMENTS: filter_rejected(rows)}
    )
    return store.read(DOCUMENT_VERDICTS)


def release_gate_from_logs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return release_gate_from_logs(tables.runs, tables.samples)


def release_report_from_logs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return release_report_from_logs(tables.runs, tables.samples)


def compare_latest_releases_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return compare_latest_releases(
        tables.objects, tables.summaries, tables.samples, scratch_folder(spark)
    )


def latest_release_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return latest_release_report(
        tables.objects, tables.summaries, tables.samples, scratch_folder(spark)
    )


def compare_delivered_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return compare_delivered_files(
        tables.summary_files, tables.log_files, tables.runs, scratch_folder(spark)
    )


def gate_new_statistics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return gate_new_statistics(
        tables.documents,
        tables.runs,
        tables.summaries,
        tables.samples,
        scratch_folder(spark),
    )
