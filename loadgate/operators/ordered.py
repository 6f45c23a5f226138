"""Order-dependent calculations over groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, struct, when

from loadgate.operators.folds import MergeableAggregate, merge


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    block: Column,
    before: Mapping[str, MergeableAggregate] | None = None,
    after: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add running aggregates over all preceding or following rows in each row's group.

    A count gives the row's rank, a sum gives a running total, and the max or min of
    `struct(*order, value)` acts as lag or lead. An aggregate over an empty frame is null.

    A window partitioned only by `by` would sort each group in one task. Instead, each group is
    split into blocks that are scanned in parallel. Each block starts with a seed row holding the
    aggregates of the preceding or following blocks, so the group-level window only processes one
    row per block.

    Args:
        order: Non-null columns that sort the rows of a group in ascending order, without ties.
        block: A coarse version of the sort key, such as a timestamp truncated to the hour. Must be
            monotonically non-decreasing with respect to `order`.
    """
    directions = ((before or {}, asc), (after or {}, desc))
    all_aggs = {name: agg for aggs, _ in directions for name, agg in aggs.items()}

    def apply_windows(
        result: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> DataFrame:
        for aggs, direction in directions:
            window = (
                Window.partitionBy(*partition_cols)
                .orderBy(desc("_is_seed"), *map(direction, order_cols))
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            result = result.withColumns(
                {name: agg.merge(name).over(window) for name, agg in aggs.items()}
            )
        return result

    agg_inputs = {name: agg.value for name, agg in all_aggs.items()}
    with_blocks = df.withColumns(
        {"_block": block, "_is_seed": lit(False), **agg_inputs}
    )
    block_aggregates = (
        with_blocks.groupBy(*by, "_block")
        .agg(*merge(all_aggs))
        .withColumn("_is_seed", lit(True))
    )
    seeded = with_blocks.unionByName(
        apply_windows(block_aggregates, by, ["_block"]), allowMissingColumns=True
    )
    windowed = apply_windows(seeded, [*by, "_block"], order)
    return windowed.where(~col("_is_seed")).drop("_block", "_is_seed")


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per group, with a 1-based rank in `place`.

    For `n` up to 1000 Spark also applies the limit before the shuffle, so a skewed group shuffles
    at most `n` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).where(col("place") <= n)


def pivot_top_two(
    ranked: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Pivot `top_n_per_group` output to one row per group, with structs `first` and `second`."""
    row_struct = struct(*columns)
    return ranked.groupBy(*by).agg(
        F.max(when(col("place") == 1, row_struct)).alias("first"),
        F.max(when(col("place") == 2, row_struct)).alias("second"),
    )
