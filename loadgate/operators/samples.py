"""Shared preprocessing steps for request samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    count,
    count_if,
    dense_rank,
    explode,
    expr,
    lit,
    shiftright,
    spark_partition_id,
    unix_micros,
    when,
)

from loadgate.functions.gate import is_failed
from loadgate.functions.load_plan import micros_after_start, get_plan_setting
from loadgate.operators.joins import join_run_columns, is_broadcastable, join_null_safe
from loadgate.operators.ordered import top_n_per_group
from loadgate.operators.tasks import spread
from loadgate.schemas import TOTAL_LABEL
from loadgate.storage import materialize_parquet


def distinct_lines(samples: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate log lines, selecting only the key columns and `columns`.

    Rows with the same `run_id` and `sample_seq` are exact duplicates, so `distinct` is sufficient.
    It deduplicates map-side before the shuffle and distributes each run evenly across partitions.
    """
    return samples.select("run_id", "sample_seq", *columns).distinct()


def bitmap_word_index() -> Column:
    """Return the index of a line's 64-bit `word` in a bitmap of its run's log.

    `bitmap_bit_mask` selects the line's bit within that word.
    """
    return shiftright("sample_seq", 6).alias("word")


def bitmap_bit_mask() -> Column:
    return expr("shiftleft(1L, int(sample_seq & 63))")


def count_distinct_lines(
    samples: DataFrame, by: Sequence[str], output_col: str
) -> DataFrame:
    """Count distinct lines exactly, shuffling bitmaps instead of rows.

    `by` must include `run_id`.
    """
    bitmaps = samples.groupBy(*by, bitmap_word_index()).agg(
        bit_or(bitmap_bit_mask()).alias("bits")
    )
    return bitmaps.groupBy(*by).agg(F.sum(bit_count("bits")).alias(output_col))


def top_lines(
    samples: DataFrame, by: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Like `top_n_per_group` over deduplicated lines, with ties broken by log order.

    `by` must include `run_id`.

    Each input partition first finds its local top `n` by sorting only the keys, and records them in
    bitmaps. Full rows are then read for these candidates, and only those are deduplicated.
    """
    order = [*order, "sample_seq"]
    rank = dense_rank().over(Window.partitionBy(*by, "_partition").orderBy(*order))
    bitmaps = materialize_parquet(
        samples.withColumn("_partition", spark_partition_id())
        .withColumn("_rank", rank)
        .where(col("_rank") <= n)
        .groupBy("run_id", bitmap_word_index().alias("_word"))
        .agg(bit_or(bitmap_bit_mask()).alias("_bits"))
    )
    n_candidates = bitmaps.agg(F.sum(bit_count("_bits"))).first()[0] or 0
    lookup = (
        broadcast(bitmaps)
        if is_broadcastable(bitmaps)
        else bitmaps.hint("shuffle_hash")
    )
    candidates = (
        join_null_safe(
            samples.withColumn("_word", bitmap_word_index()),
            lookup,
            ["run_id", "_word"],
        )
        .where(~col("_bits").bitwiseAND(bitmap_bit_mask()).eqNullSafe(0))
        .drop("_word", "_bits")
    )
    return top_n_per_group(
        spread(candidates, n_candidates, *by).distinct(), by, order, n
    )


def with_total(df: DataFrame) -> DataFrame:
    """Duplicate each row under the Total label, flagged by `is_total`.

    A single aggregation can then produce both per-label and overall results.
    """
    return df.withColumn("is_total", explode(lit([False, True]))).withColumn(
        "label", when(col("is_total"), TOTAL_LABEL).otherwise(col("label"))
    )


def suite_durations(samples: DataFrame, runs: DataFrame, *by: str) -> DataFrame:
    """Count `samples` and `failed` per run, `by` and duration, and add each run's `suite`.

    Unknown runs are dropped. Samples are aggregated before the join, so they are scanned once and
    raw rows are never shuffled.
    """
    counts = [count("*").alias("samples"), count_if(is_failed()).alias("failed")]
    durations = samples.groupBy("run_id", *by, "elapsed_ms").agg(*counts)
    return durations.join(runs.select("run_id", "suite"), "run_id")


def filter_steady_state(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep samples that started under full load: after ramp-up and before the planned end.

    Adds the phase's bounds in microseconds, `steady_from` and `steady_until`.
    """
    steady_bounds = runs.select(
        "run_id",
        micros_after_start(get_plan_setting("rampup_s")).alias("steady_from"),
        micros_after_start(get_plan_setting("duration_s")).alias("steady_until"),
    )
    start_micros = unix_micros("ts")
    return join_run_columns(samples, steady_bounds).where(
        (start_micros >= col("steady_from")) & (start_micros < col("steady_until"))
    )
