"""Null-safe and skew-aware join helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# A run's log is split into blocks of 2 ** 16 lines to distribute it across tasks.
_LOG_BLOCK_BITS = 16

# Maximum number of 8-byte values for a count-based broadcast: 32 MB before hashing.
_BROADCAST_VALUES = 4_000_000
_FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "double", "date", "timestamp"}


def log_block(position: str = "sample_seq") -> Column:
    """Return a sample's block index within its run's log."""
    return shiftright(position, _LOG_BLOCK_BITS)


def hash_salt(*columns: str, salts: int = 1024) -> Column:
    """Hash `columns` to a salt in [0, `salts`) that is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(salts))


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `left.join(right, on, how)`, but null keys match each other."""
    right_aliases = {key: f"_right_{key}" for key in on}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a stored table."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _fits_broadcast(df: DataFrame) -> bool:
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether `df` has only fixed-width columns and a row count low enough to broadcast."""
    if not {data_type for _, data_type in df.dtypes} <= _FIXED_WIDTH_TYPES:
        return False
    return df.count() * len(df.columns) <= _BROADCAST_VALUES


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to a `lookup` with one row per key.

    A lookup within `spark.sql.autoBroadcastJoinThreshold` is left for Spark to broadcast. A larger
    one uses a salted join, replicating each lookup row only for the `salt` values observed for its
    key. This distributes hot keys across tasks without needlessly replicating other keys.
    """
    if _fits_broadcast(lookup):
        return df.join(lookup, list(on), how)
    salted = df.withColumn("_salt", salt)
    salted_lookup = salted.select(*on, "_salt").distinct().join(lookup, list(on))
    return salted.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def join_skewed_by_count(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    position_col: str,
    how: str = "inner",
) -> DataFrame:
    """Like `join_skewed`, but first try to broadcast `lookup` based on its row count.

    Use this when the lookup is cheap to count and its size estimate is unreliable.
    """
    if is_broadcastable(lookup):
        return df.join(broadcast(lookup), list(on), how)
    return join_skewed(df, lookup, on, log_block(position_col), how)


def join_run_columns(
    samples: DataFrame, per_run: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add run-level columns to samples without shuffling an entire run into one partition."""
    return join_skewed(samples, per_run, ["run_id"], log_block(), how)


def prefilter_by_runs(samples: DataFrame, selected_runs: DataFrame) -> DataFrame:
    """Filter samples to `selected_runs` in the scan stage, if the run IDs can be broadcast.

    This is only an optimization. With too many IDs, samples are returned unfiltered, since
    aggregating first and joining afterwards is cheaper than shuffling them just to filter.
    """
    run_ids = selected_runs.select("run_id")
    if _fits_broadcast(run_ids) or is_broadcastable(run_ids):
        return samples.join(broadcast(run_ids), "run_id", "left_semi")
    return samples
