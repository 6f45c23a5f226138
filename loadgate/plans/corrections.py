"""Upsert new and corrected deliveries into a history table, replacing whole runs.

Each run keeps the rows of its latest valid delivery, ordered by arrival time and then by ID. This
makes the upsert idempotent and independent of the order in which files are applied.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from loadgate.functions.gate import is_server_error
from loadgate.limits import DEFAULT_LIMITS, GateLimits
from loadgate.operators.joins import join_skewed_by_count
from loadgate.operators.summaries import cast_metrics
from loadgate.schemas import SUMMARY_FIELDS, TABLE_SCHEMAS, ddl
from loadgate.sinks.quarantine import REJECTED_LOGS, REJECTED_SUMMARIES
from loadgate.sinks.store import Store, StoredTable
from loadgate.sources.csv_files import parse_summaries
from loadgate.sources.log_lines import parse_delivered_logs
from loadgate.sources.parsing import accepted, filter_rejected
from loadgate.sources.tables import Tables
from loadgate.storage import checkpoint_to_storage, scratch_folder

SUMMARY_HISTORY = StoredTable(
    "summary_history",
    f"run_id bigint, row_pos bigint, {ddl(SUMMARY_FIELDS)}, file_id bigint",
    key=("run_id",),
)
SAMPLE_HISTORY = StoredTable(
    "sample_history",
    f"{TABLE_SCHEMAS['request_samples']}, file_id bigint",
    key=("run_id",),
    position="sample_seq",
)


def build_delivery_upserts(
    store: Store, history: StoredTable, rows: DataFrame, id_column: str
) -> dict[StoredTable, DataFrame]:
    """Build upserts for each run's latest delivery, if it is newer than the stored one.

    A small state table tracks the latest delivery per run to avoid scanning the history table.
    """
    state_table = StoredTable(
        f"{history.name}_winners",
        f"run_id bigint, arrived_at timestamp, {id_column} bigint",
        key=("run_id",),
    )
    version = struct("arrived_at", id_column)
    stored = store.read_near(state_table, rows, ["run_id"]).select(
        "run_id", version.alias("held")
    )
    updates = (
        rows.groupBy("run_id")
        .agg(F.max(version).alias("offered"))
        .join(stored, "run_id", "left")
        .where(col("held").isNull() | (col("offered") > col("held")))
        .select("run_id", "offered.*")
    )
    join_keys = ["run_id", id_column]
    if not history.position:
        return {
            state_table: updates,
            history: rows.join(updates, join_keys, "left_semi"),
        }
    updates = checkpoint_to_storage(updates)
    new_rows = join_skewed_by_count(
        rows, updates.select(*join_keys), join_keys, history.position
    )
    return {state_table: updates, history: new_rows}


def _stage_parsed_rows(parsed: DataFrame) -> DataFrame:
    """Flag rows without a run ID, and checkpoint so the commit's tables share one parse."""
    run_error = when(col("run_id").isNull(), "NO_RUN_ID")
    return checkpoint_to_storage(
        parsed.withColumn("problem", coalesce("problem", run_error))
    )


def _open_history(initial: DataFrame, history: StoredTable, output_root: str) -> Store:
    store = Store(initial.sparkSession, output_root)
    if not store.has(history):
        store.commit({history: initial.withColumn("file_id", lit(None))})
    return store


def upsert_summary_history(
    summaries: DataFrame, summary_files: DataFrame, output_root: str
) -> DataFrame:
    """Upsert summary files into `summary_history`, seeding it from `summaries` on first use.

    Returns each stored row's error rate and p90, with its source `file_id`, if any.
    """
    store = _open_history(cast_metrics(summaries), SUMMARY_HISTORY, output_root)
    parsed = _stage_parsed_rows(parse_summaries(summary_files))
    changes = build_delivery_upserts(
        store, SUMMARY_HISTORY, accepted(parsed), "file_id"
    )
    store.commit(changes | {REJECTED_SUMMARIES: filter_rejected(parsed)})
    return store.read(SUMMARY_HISTORY).select(
        "run_id", "row_pos", "label", "error_pct", "p90_ms", "file_id"
    )


def replace_run_logs(
    samples: DataFrame,
    log_files: DataFrame,
    output_root: str,
    limits: GateLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Upsert request logs into `sample_history`, seeding it from `samples` on first use.

    Returns the stored sample and server error counts per run and label, with the source `file_id`.
    """
    store = _open_history(samples, SAMPLE_HISTORY, output_root)
    parsed = _stage_parsed_rows(parse_delivered_logs(log_files))
    records = accepted(parsed).withColumnRenamed("record_no", "sample_seq")
    changes = build_delivery_upserts(store, SAMPLE_HISTORY, records, "file_id")
    store.commit(changes | {REJECTED_LOGS: filter_rejected(parsed)})
    return (
        store.read(SAMPLE_HISTORY)
        .groupBy("run_id", "label", "file_id")
        .agg(
            count("*").alias("samples"),
            count_if(is_server_error(limits)).alias("errors_5xx"),
        )
    )


def upsert_summary_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return upsert_summary_history(
        tables.summaries, tables.summary_files, scratch_folder(spark)
    )


def replace_run_logs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return replace_run_logs(tables.samples, tables.log_files, scratch_folder(spark))
