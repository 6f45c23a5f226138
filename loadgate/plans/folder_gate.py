"""Run the release gate directly on files: folders of summary CSVs and raw logs of any size."""

import posixpath
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    substring_index,
    when,
    xxhash64,
)

from loadgate.functions.gate import FAIL, verdict_fill
from loadgate.functions.keys import (
    is_under,
    key_folder,
    newest_first_sort_key,
    partition_key,
)
from loadgate.limits import DEFAULT_LIMITS, GateLimits
from loadgate.operators import folds
from loadgate.operators.comparison import (
    REPORT_COLUMNS,
    PairKeys,
    compare_counts,
    validate_pairs,
    style_report,
)
from loadgate.operators.releases import with_recency_rank
from loadgate.operators.server_errors import error_matrix
from loadgate.sinks.objects import write_comparison
from loadgate.sinks.quarantine import REJECTED_LOGS, REJECTED_SUMMARIES
from loadgate.sinks.report import report_stamp, write_report
from loadgate.sinks.store import Store, StoredTable
from loadgate.sources.folders import delivery_metadata_columns
from loadgate.sources.log_lines import parse_log_lines, read_samples
from loadgate.sources.objects import list_objects
from loadgate.sources.parsing import accepted, filter_rejected
from loadgate.sources.published import read_chosen_summaries
from loadgate.storage import (
    Location,
    checkpoint_to_storage,
    require_output_outside_inputs,
    materialize_parquet,
)

UNREPORTED_RUNS = StoredTable(
    "unreported_runs", "run_id bigint, suite string, problem string"
)

_SIDES = ("current", "previous")
_FILE_KEYS = PairKeys("file_id", "run_id", "current_file", "previous_file")
_GATE_INPUT_COLUMNS = (
    "file_id",
    "run_id",
    "arrived_at",
    "record_no",
    "label",
    "response_code",
)


class FileReport(NamedTuple):
    """A `report`, its validated `pairs` with any `problem`, and the parsed source `summaries`."""

    report: DataFrame
    pairs: DataFrame
    summaries: DataFrame


def report_on_files(
    pairs: DataFrame, samples: DataFrame, limits: GateLimits, policy: str = "strict"
) -> FileReport:
    """Build a report for each `run_id`, reading only the summary files referenced by `pairs`.

    Args:
        pairs: One row per run, with nullable `current` and `previous` structs that hold a summary
            file's `path` and `run_id`.
    """
    sides = array(*(struct(f"{side}.path", f"{side}.run_id") for side in _SIDES))
    files = pairs.select(inline(sides)).where(isnotnull("path")).distinct()
    parsed = checkpoint_to_storage(read_chosen_summaries(files))
    summaries = accepted(parsed)
    ids = {
        f"{side}_file": when(isnotnull(f"{side}.path"), xxhash64(f"{side}.path"))
        for side in _SIDES
    }
    pairs = checkpoint_to_storage(
        validate_pairs(pairs.withColumns(ids), summaries, _FILE_KEYS)
    )
    errors = error_matrix(samples, limits=limits).withColumnRenamed("run_id", "file_id")
    comparison = compare_counts(errors, summaries, pairs, limits, _FILE_KEYS)
    current = summaries.join(
        pairs.selectExpr("current_file AS file_id"), "file_id", "left_semi"
    )
    return FileReport(
        style_report(comparison, current, "run_id", limits, policy), pairs, parsed
    )


def parse_gate_input(records: DataFrame) -> DataFrame:
    """Materialise only the columns the gate and quarantine need, so logs are parsed once."""
    return materialize_parquet(
        records.select(*_GATE_INPUT_COLUMNS, "problem", "rejected_text")
    )


def _report_on_logs(
    pairs: DataFrame, records: DataFrame, limits: GateLimits, policy: str = "strict"
) -> FileReport:
    """Build the report, also failing runs with an unclosed quote or a malformed multiline record.

    Such a record consumes subsequent log lines, which may contain errors.
    """
    sample_seq = struct("arrived_at", "file_id", "record_no").alias("sample_seq")
    result = report_on_files(
        pairs, accepted(records).select("*", sample_seq), limits, policy
    )
    spans_lines = (col("problem") == "UNCLOSED_QUOTE") | col("rejected_text").contains(
        "\n"
    )
    overrides = (
        records.where(spans_lines)
        .select("run_id", lit(FAIL).alias("forced"))
        .distinct()
    )
    report = (
        result.report.join(overrides, "run_id", "left")
        .withColumn("run_verdict", coalesce("forced", "run_verdict"))
        .withColumn("verdict_fill", verdict_fill("run_verdict"))
    )
    return result._replace(report=checkpoint_to_storage(report))


def _object_path(root: Location) -> Column:
    return concat(lit(f"{root.uri.rstrip('/')}/"), "object_key").alias("path")


def _latest_summary_pairs(spark: SparkSession, summary_root: str) -> DataFrame:
    """Pair the latest file per folder and run (`current`) with the next older file (`previous`)."""
    root = Location(spark, summary_root)
    objects = list_objects(spark, root.uri).where(col("object_key").endswith(".csv"))
    files = objects.select(
        "*", _object_path(root), key_folder("object_key").alias("folder")
    )
    file_name = substring_index("object_key", "/", -1).alias("name")
    file_info = struct(
        newest_first_sort_key().alias("order"), file_name, "path", "run_id"
    )
    paired = with_recency_rank(
        files.select("*", *delivery_metadata_columns()),
        ["folder"],
        previous=folds.lowest(file_info),
    )
    latest_pair = F.min(struct(file_info.alias("current"), "previous")).alias("pair")
    return (
        paired.groupBy("folder", "run_id")
        .agg(latest_pair)
        .select("folder", "run_id", "pair.*")
    )


def compare_folder(
    log_lines: DataFrame,
    runs: DataFrame,
    summary_root: str,
    output_root: str,
    limits: GateLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Evaluate each logged run using its raw log and its suite's folder of summary CSVs.

    Summaries are read from `<summary_root>/suite=<name>/<run_id>_<file_id>.csv`. A run's latest
    file is compared with the next older one in the folder, with no fallback if either is invalid.
    Each run's `run_id=<id>/report.html` is overwritten. Invalid files and records are quarantined,
    and logged runs without a report are listed in `unreported_runs` with the reason.
    """
    spark = runs.sparkSession
    require_output_outside_inputs(spark, output_root, summary_root)
    records = parse_gate_input(parse_log_lines(log_lines))
    file_problem = F.min(when(isnull("record_no"), col("problem")))
    all_invalid = count("problem") == count("*")
    logged_runs = checkpoint_to_storage(
        records.groupBy("run_id")
        .agg(
            when(all_invalid, coalesce(file_problem, lit("NO_GOOD_RECORD"))).alias(
                "problem"
            )
        )
        .join(runs.select("run_id", "suite"), "run_id", "left")
        .withColumn(
            "problem", when(isnull("suite"), "UNKNOWN_RUN").otherwise(col("problem"))
        )
    )
    valid_runs = accepted(logged_runs).withColumn("folder", partition_key("suite", ""))
    pairs = valid_runs.join(
        _latest_summary_pairs(spark, summary_root), ["folder", "run_id"], "left"
    )
    report, pairs, summaries = _report_on_logs(
        checkpoint_to_storage(pairs), records, limits
    )

    write_report(report, output_root, "run_id")
    quarantine = {
        UNREPORTED_RUNS: filter_rejected(logged_runs).unionByName(
            filter_rejected(pairs).select(*logged_runs.columns)
        ),
        REJECTED_SUMMARIES: filter_rejected(summaries),
        REJECTED_LOGS: filter_rejected(records),
    }
    Store(spark, output_root).commit(quarantine, replace=True)
    key_columns = [col(f"{side}.name").alias(f"{side}_key") for side in _SIDES]
    return report.select("suite", "run_id", *key_columns, *REPORT_COLUMNS)


def _newest_paths(spark: SparkSession, root: Location, prefix: str | None) -> list[str]:
    """Return the paths of the current summary and, if it exists, the previous one."""
    files = list_objects(spark, root.uri, prefix or "")
    files = files.where(col("object_key").endswith(".csv")).orderBy(
        newest_first_sort_key()
    )
    latest = files.select(key_folder("object_key").alias("folder")).first()
    if latest is None:
        raise FileNotFoundError(f"no summary CSV under {root.uri}/{prefix or ''}")
    if prefix is None:
        files = files.where(is_under("object_key", lit(latest.folder)))
    return [file.path for file in files.select(_object_path(root)).take(2)]


def _raise_on_problem(rows: DataFrame, description: str) -> None:
    rejected_row = filter_rejected(rows).select("problem").first()
    if rejected_row:
        raise ValueError(f"cannot use {description}: {rejected_row.problem}")


def gate_one_run(
    spark: SparkSession,
    summary_root: str,
    log_path: str,
    output_root: str,
    prefix: str | None = None,
    stamp: str | None = None,
    policy: str = "strict",
    limits: GateLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compare the two latest summary CSVs in a bucket or folder, using the latest run's log.

    Searches for summaries under `prefix`, defaulting to the folder of the latest CSV. The log is a
    file of any size, or a folder with one file per load generator. Publishes the comparison CSV and
    a timestamped report. Since only one run is evaluated, an invalid summary or log is an error.
    """
    stamp = report_stamp(stamp)
    require_output_outside_inputs(spark, output_root, summary_root, log_path)
    root = Location(spark, summary_root)
    paths = _newest_paths(spark, root, prefix)
    # The files have no run ID, so assign the same placeholder to all of them.
    run_id = lit(0).cast("bigint").alias("run_id")
    sides = [
        struct(lit(path).cast("string").alias("path"), run_id).alias(side)
        for side, path in zip(_SIDES, [*paths, None])
    ]
    bucket = lit(posixpath.basename(root.uri.rstrip("/"))).alias("bucket")
    pair = spark.range(1).select(bucket, run_id, *sides)

    records = parse_gate_input(
        read_samples(spark, log_path).withColumn("run_id", run_id)
    )
    Store(spark, output_root).commit(
        {REJECTED_LOGS: filter_rejected(records)}, replace=True
    )
    report, pair, summaries = _report_on_logs(pair, records, limits, policy)
    for validated in (summaries, pair):
        _raise_on_problem(validated, " against ".join(paths))
    if report.isEmpty():
        raise ValueError(f"{log_path} holds no usable request")
    _raise_on_problem(records.where(isnull("record_no")), f"a file of {log_path}")
    write_comparison(report, output_root, "bucket")
    write_report(report, output_root, "bucket", stamp)
    return report.select(*REPORT_COLUMNS)
