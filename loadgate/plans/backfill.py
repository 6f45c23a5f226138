"""Backfill the comparison history for all runs in resumable batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadgate.limits import DEFAULT_LIMITS, GateLimits
from loadgate.operators.comparison import compare_releases, validate_pairs
from loadgate.operators.history import with_previous_run
from loadgate.operators.joins import join_null_safe, prefilter_by_runs
from loadgate.plans.slices import range_predicates
from loadgate.schemas import COMPARISON_FIELDS, ddl
from loadgate.sinks.store import TOMBSTONE, Store, StoredTable
from loadgate.sources.tables import Tables
from loadgate.storage import checkpoint_to_storage, scratch_folder

_PAIR_DDL = "suite string, run_id bigint, previous_run_id bigint"
COMPARISON_HISTORY = StoredTable(
    "comparison_history", f"{_PAIR_DDL}, {ddl(COMPARISON_FIELDS)}", key=("run_id",)
)
FINISHED_PAIRS = StoredTable(
    "finished_pairs", f"{_PAIR_DDL}, problem string", key=("run_id",)
)


def backfill_release_comparisons(
    runs: DataFrame,
    summaries: DataFrame,
    samples: DataFrame,
    output_root: str,
    slices: int = 2,
    redo: bool = False,
    limits: GateLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compare each run with its previous run and upsert the results into `comparison_history`.

    Each batch is committed together with its `finished_pairs` rows, where rejected pairs have a
    `problem`. A restart skips finished pairs unless a late-arriving run has changed their previous
    run. With `redo`, finished runs are reprocessed and their rows replaced.
    """
    store = Store(runs.sparkSession, output_root)
    pairs = with_previous_run(runs).select("suite", "run_id", "previous_run_id")
    if not redo:
        finished = store.read(FINISHED_PAIRS)
        pairs = join_null_safe(
            pairs, finished, ["run_id", "previous_run_id"], "left_anti"
        )
    pending = checkpoint_to_storage(validate_pairs(pairs, summaries))
    for batch_filter in range_predicates(pending, "run_id", slices):
        batch_pairs = pending.where(batch_filter)
        batch_samples = prefilter_by_runs(samples.where(batch_filter), batch_pairs)
        rows = compare_releases(batch_samples, summaries, batch_pairs, limits)
        # Tombstones delete a run's existing rows even if it now produces no rows.
        tombstones = batch_pairs.select("run_id", lit(True).alias(TOMBSTONE))
        rows = rows.unionByName(tombstones, allowMissingColumns=True)
        store.commit({COMPARISON_HISTORY: rows, FINISHED_PAIRS: batch_pairs})
    return store.read(COMPARISON_HISTORY)


def backfill_release_comparisons_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return backfill_release_comparisons(
        tables.runs, tables.summaries, tables.samples, scratch_folder(spark)
    )
