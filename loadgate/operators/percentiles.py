"""Exact nearest-rank percentiles from value counts.

Samples are first counted per group and distinct value, which allows map-side aggregation and
distributes skewed groups across the cluster. Only the resulting histogram is sorted and scanned.
For integer milliseconds, its size depends on the range of the durations rather than the number of
samples. Unlike Spark's `percentile` aggregates, this does not need to hold the values in memory.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, when

from loadgate.functions.numbers import zero_if_null
from loadgate.operators import folds
from loadgate.operators.folds import MergeableAggregate
from loadgate.operators.ordered import with_running_aggregates


def cumulative_histogram(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    measures: Mapping[str, MergeableAggregate] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Build a histogram with one row per group and distinct `value`, aggregating `measures`.

    `at_value` is the value's frequency, `up_to_value` its cumulative frequency, and `in_group` the
    group total, all counting non-null values. If given, the `weight` column is each row's
    frequency weight.
    """
    frequency = F.sum(weight) if weight else count(value)
    window = Window.partitionBy(*by).orderBy(value)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.groupBy(*by, value)
        .agg(frequency.alias("at_value"), *folds.partial_aggregates(measures or {}))
        .withColumns(
            {
                "up_to_value": F.sum("at_value").over(cumulative_window),
                "in_group": F.sum("at_value").over(full_window),
            }
        )
    )


def reaches_percentile(percentile: int) -> Column:
    """Return whether a histogram row's cumulative count reaches rank ceil(percentile * n / 100)."""
    return col("up_to_value") * 100 >= col("in_group") * percentile


def group_percentiles(
    df: DataFrame,
    by: Sequence[str],
    percentiles: Mapping[str, int],
    measures: Mapping[str, MergeableAggregate] | None = None,
    value: str = "elapsed_ms",
    weight: str | None = None,
) -> DataFrame:
    """Compute named percentiles of `value` and any `measures` per group, in one pass over `df`."""
    measures = measures or {}
    return (
        cumulative_histogram(df, by, value, measures, weight)
        .groupBy(*by)
        .agg(
            *folds.merge(measures),
            *[
                F.min(when(reaches_percentile(percentile), col(value))).alias(name)
                for name, percentile in percentiles.items()
            ],
        )
    )


def group_median(
    df: DataFrame, by: Sequence[str], value: Column, output_col: str, block_width: float
) -> DataFrame:
    """Compute the exact median of a continuous `value` per group.

    For an even count, the two middle values are averaged. Continuous values rarely repeat, so they
    are ranked in parallel in blocks of `block_width`.
    """
    value_counts = (
        df.groupBy(*by, value.alias(output_col))
        .count()
        .where(col(output_col).isNotNull())
    )
    ranked = with_running_aggregates(
        value_counts,
        by,
        [output_col],
        floor(col(output_col) / block_width),
        before={"below": folds.total("count")},
        after={"above": folds.total("count")},
    )
    is_middle = F.abs(zero_if_null("below") - zero_if_null("above")) <= col("count")
    return ranked.where(is_middle).groupBy(*by).agg(avg(output_col).alias(output_col))
