"""Run history per suite, ordered by start time and run ID, and p90 time series per label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, struct, when

from loadgate.functions.gate import deviation_pct
from loadgate.functions.numbers import finite_or_null
from loadgate.functions.times import WEEK, time_block
from loadgate.operators import folds
from loadgate.operators.folds import MergeableAggregate
from loadgate.operators.ordered import (
    pivot_top_two,
    with_running_aggregates,
    top_n_per_group,
)
from loadgate.operators.summaries import first_per_label
from loadgate.schemas import TOTAL_LABEL
from loadgate.storage import checkpoint_to_storage

RUN_ORDER = ("started_at", "run_id")
SERIES_KEYS = ("suite", "label")


def with_prior_run_aggregates(
    df: DataFrame, by: Sequence[str], **earlier: MergeableAggregate
) -> DataFrame:
    """Add aggregates over all preceding runs in each group. Scales to long run histories."""
    return with_running_aggregates(
        df, by, RUN_ORDER, time_block("started_at", WEEK), before=earlier
    )


def latest(*columns: str, where: Column | None = None) -> MergeableAggregate:
    """Aggregate to a struct of the latest run's `started_at`, `run_id` and `columns`."""
    run_struct = struct(*RUN_ORDER, *columns)
    return folds.highest(run_struct if where is None else when(where, run_struct))


def with_previous_run(runs: DataFrame) -> DataFrame:
    """Add `previous_run_id`, null for a suite's first run."""
    paired = with_prior_run_aggregates(runs, ["suite"], previous_run_id=latest())
    return paired.withColumn("previous_run_id", col("previous_run_id.run_id"))


def consecutive_pairs(runs: DataFrame) -> DataFrame:
    """Return `run_id` and `previous_run_id` for every run except each suite's first."""
    return with_previous_run(runs).select("run_id", "previous_run_id").dropna()


def latest_runs(runs: DataFrame, n: int = 2) -> DataFrame:
    """Return the latest `n` runs per suite, with a 1-based rank in `place`."""
    return top_n_per_group(runs, ["suite"], [desc(name) for name in RUN_ORDER], n)


def latest_run_pair(runs: DataFrame) -> DataFrame:
    """Return each suite's latest `run_id` and its `previous_run_id`."""
    return pivot_top_two(latest_runs(runs), ["suite"], ["run_id"]).select(
        "suite", "first.run_id", col("second.run_id").alias("previous_run_id")
    )


def join_run_pairs(
    per_run: DataFrame, pairs: DataFrame, on: Sequence[str], value_col: str
) -> DataFrame:
    """Return both runs' `value_col` as `previous` and `current`, per run pair and join key.

    Equivalent to a full outer join of the two runs, but evaluates `per_run` only once.
    """
    exploded_pairs = pairs.withColumn(
        "member", explode(array("run_id", "previous_run_id"))
    )
    is_current = col("member") == col("run_id")
    return (
        exploded_pairs.join(per_run.withColumnRenamed("run_id", "member"), "member")
        .groupBy(*pairs.columns, *on)
        .agg(
            F.max(when(~is_current, col(value_col))).alias("previous"),
            F.max(when(is_current, col(value_col))).alias("current"),
        )
    )


def series_points(runs: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the first valid `p90_ms` per run and label, joined with the run's columns.

    Valid values are finite and positive. Total and unlabelled rows are excluded. Each suite and
    label combination forms one time series.
    """
    valid_summaries = summaries.where(
        (finite_or_null("p90_ms") > 0) & (col("label") != TOTAL_LABEL)
    )
    return first_per_label(valid_summaries, "p90_ms").join(runs, "run_id")


def series_deviations(runs: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return series points with the `previous` point and the `deviation_pct` from it.

    Both are null for the first point in a series.
    """
    points = checkpoint_to_storage(series_points(runs, summaries))
    with_previous = with_prior_run_aggregates(
        points, SERIES_KEYS, previous=latest("p90_ms")
    )
    return with_previous.withColumn(
        "deviation_pct", deviation_pct("previous.p90_ms", "p90_ms")
    )
