"""Compute run summaries from request logs: counts, latency, percentiles and rates."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    percentile_approx,
    try_divide,
    unix_micros,
    when,
)

from loadgate.functions.gate import is_failed
from loadgate.functions.numbers import percent
from loadgate.functions.times import SECOND, request_end
from loadgate.operators import folds
from loadgate.operators.folds import MergeableAggregate
from loadgate.operators.percentiles import group_percentiles
from loadgate.operators.samples import with_total
from loadgate.schemas import SUMMARY_FIELDS

BY_LABEL = ("run_id", "label")
SUMMARY_PERCENTILES = {"p90_ms": 90, "p95_ms": 95, "p99_ms": 99}

# Approximate percentiles have a relative rank error of at most 1 / 2000.
_SKETCH_ACCURACY = 2000


class _MetricGroup(NamedTuple):
    """Related summary metrics: aggregates over the samples and the columns derived from them."""

    gathered: dict[str, MergeableAggregate]
    results: dict[str, Column]

    def compute(self, samples: DataFrame, by: Sequence[str]) -> DataFrame:
        output_cols = [expr.alias(name) for name, expr in self.results.items()]
        return (
            samples.groupBy(*by)
            .agg(*folds.partial_aggregates(self.gathered))
            .select(*by, *output_cols)
        )


def _count_metrics() -> _MetricGroup:
    return _MetricGroup(
        {"samples": folds.count(), "error_count": folds.count(is_failed())},
        {
            "samples": col("samples"),
            "error_count": col("error_count"),
            "error_pct": percent("error_count", "samples"),
        },
    )


def _latency_metrics() -> _MetricGroup:
    return _MetricGroup(
        {
            "timed": folds.count(col("elapsed_ms").isNotNull()),
            "total_ms": folds.total(col("elapsed_ms").cast("double")),
            "min_ms": folds.lowest("elapsed_ms"),
            "max_ms": folds.highest("elapsed_ms"),
        },
        {
            "avg_ms": try_divide("total_ms", "timed"),
            "min_ms": col("min_ms"),
            "max_ms": col("max_ms"),
        },
    )


def _rate_metrics() -> _MetricGroup:
    raw_span_s = (col("last_end") - col("first_start")) / SECOND
    span_s = when(raw_span_s > 0, raw_span_s)
    return _MetricGroup(
        {
            "samples": folds.count(),
            "first_start": folds.lowest(
                when(request_end().isNotNull(), unix_micros("ts"))
            ),
            "last_end": folds.highest(request_end()),
            "received": folds.total(col("bytes").cast("double")),
            "sent": folds.total(col("sent_bytes").cast("double")),
        },
        {
            "throughput": col("samples") / span_s,
            "received_kb_s": col("received") / 1024 / span_s,
            "sent_kb_s": col("sent") / 1024 / span_s,
        },
    )


def sample_counts(samples: DataFrame, by: Sequence[str] = BY_LABEL) -> DataFrame:
    """Compute the request count, error count and error percentage per group."""
    return _count_metrics().compute(samples, by)


def latency_stats(samples: DataFrame, by: Sequence[str] = BY_LABEL) -> DataFrame:
    """Compute the mean, minimum and maximum latency per group."""
    return _latency_metrics().compute(samples, by)


def throughput_rates(samples: DataFrame, by: Sequence[str] = BY_LABEL) -> DataFrame:
    """Compute requests and kilobytes per second, from the earliest start to the latest end."""
    return _rate_metrics().compute(samples, by)


def latency_percentiles(
    samples: DataFrame, by: Sequence[str] = BY_LABEL, exact: bool = True
) -> DataFrame:
    """Count `samples` with a non-null duration and compute their nearest-rank p90, p95 and p99.

    With `exact=False`, a mergeable sketch of bounded size replaces the histogram, saving a shuffle.
    """
    timed_samples = samples.where(col("elapsed_ms").isNotNull())
    if exact:
        return group_percentiles(
            timed_samples, by, SUMMARY_PERCENTILES, {"samples": folds.count()}
        )
    quantiles = [percentile / 100 for percentile in SUMMARY_PERCENTILES.values()]
    estimates = percentile_approx("elapsed_ms", quantiles, _SKETCH_ACCURACY)
    return timed_samples.groupBy(*by).agg(
        count("*").alias("samples"),
        *[
            estimates[index].alias(name)
            for index, name in enumerate(SUMMARY_PERCENTILES)
        ],
    )


def summarize_samples(samples: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Build the 13-column summary of each run: labels in first-seen order, then the Total row.

    Percentiles are computed in a separate pass. Carrying ten more aggregates on every histogram row
    would triple the shuffle size; kept separate, they reduce map-side to one row per label.
    """
    aggs = {"first_seen": folds.lowest("sample_seq")}
    output_cols = {}
    for metric_group in (_count_metrics(), _latency_metrics(), _rate_metrics()):
        aggs |= metric_group.gathered
        output_cols |= metric_group.results
    group_cols = [*by, "is_total", "label"]
    per_label = samples.groupBy(*by, "label").agg(*folds.partial_aggregates(aggs))
    timed_count = count("elapsed_ms").alias("timed")
    histogram = with_total(samples.groupBy(*by, "label", "elapsed_ms").agg(timed_count))
    percentiles = group_percentiles(
        histogram, group_cols, SUMMARY_PERCENTILES, weight="timed"
    )
    # A single shuffle by run covers rolling up labels, merging percentiles and numbering rows.
    partials = with_total(per_label).unionByName(percentiles, allowMissingColumns=True)
    merge_exprs = folds.merge(
        aggs | {name: folds.highest(name) for name in SUMMARY_PERCENTILES}
    )
    summaries = (
        partials.repartition(*by)
        .groupBy(*group_cols)
        .agg(*merge_exprs)
        .withColumns(output_cols)
    )
    row_number = F.row_number().over(
        Window.partitionBy(*by).orderBy("is_total", "first_seen")
    )
    return summaries.select(
        *by,
        (row_number.cast("bigint") - 1).alias("row_pos"),
        "is_total",
        *[col(field.name).cast(field.type) for field in SUMMARY_FIELDS],
    )
