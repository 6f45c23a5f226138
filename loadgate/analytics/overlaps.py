"""Detect runs that hit the same host concurrently and may have affected each other's latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from loadgate.functions.load_plan import micros_after_start, get_plan_setting
from loadgate.functions.numbers import floor_to, zero_if_null
from loadgate.functions.times import MINUTE, SECOND
from loadgate.operators import folds
from loadgate.operators.joins import prefilter_by_runs
from loadgate.operators.ordered import with_running_aggregates
from loadgate.sources.tables import Tables
from loadgate.storage import checkpoint_to_storage

_MAX_TIMESTAMP_MICROS = 2**63 - 1


def host_overlaps(runs: DataFrame) -> DataFrame:
    """Return overlapping run pairs in both directions, with the overlap's `start` and `end`.

    Both bounds are in microseconds. The range join is binned by minute: a run is joined only to
    runs that start in a minute it covers. This matches each pair once and avoids comparing all
    pairs of runs on a busy host.
    """
    intervals = runs.select(
        "target_host",
        struct(
            unix_micros("started_at").alias("start"),
            "run_id",
            micros_after_start(get_plan_setting("duration_s")).alias("end"),
        ).alias("span"),
    ).where(col("span.start") < col("span.end"))
    first_minute = floor_to("span.start", MINUTE)
    minutes = explode(sequence(first_minute, col("span.end") - 1, lit(MINUTE)))
    active_bins = intervals.select(
        "target_host", minutes.alias("minute"), col("span").alias("earlier")
    )
    start_bins = intervals.select(
        "target_host", first_minute.alias("minute"), col("span").alias("later")
    )
    earlier, later = col("earlier"), col("later")
    symmetric_pairs = [
        struct(left.run_id.alias("run_id"), right.run_id.alias("other_run_id"))
        for left, right in ((earlier, later), (later, earlier))
    ]
    return (
        active_bins.join(start_bins, ["target_host", "minute"])
        .where((earlier < later) & (later.start < earlier.end))
        .select(
            inline(array(*symmetric_pairs)),
            "target_host",
            later.start.alias("start"),
            least(earlier.end, later.end).alias("end"),
        )
    )


def overlapping_runs(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Find runs that shared a host, with each run's mean latency inside and outside the overlap.

    Instead of joining samples to overlaps, each overlap looks up its run's cumulative totals at
    three points, so the cost stays linear regardless of how many overlaps a long run has.
    """
    overlaps = checkpoint_to_storage(host_overlaps(runs))
    timed_samples = samples.dropna(subset=["ts", "elapsed_ms"])
    totals_by_timestamp = checkpoint_to_storage(
        prefilter_by_runs(timed_samples, overlaps.select("run_id").distinct())
        .groupBy("run_id", unix_micros("ts").alias("at"))
        .agg(
            count("*").alias("samples"),
            F.sum(col("elapsed_ms").cast("double")).alias("ms"),
        )
    )
    lookup_points = create_map(
        lit("start"), "start", lit("end"), "end", lit("all"), lit(_MAX_TIMESTAMP_MICROS)
    )
    lookup_rows = overlaps.select("*", explode(lookup_points).alias("point", "at"))
    timeline = lookup_rows.unionByName(totals_by_timestamp, allowMissingColumns=True)
    # Lookup rows do not affect the totals, so their relative order does not matter. They sort
    # before samples with the same timestamp, making each overlap a half-open interval [start, end).
    cumulative_totals = with_running_aggregates(
        timeline.withColumn("is_sample", col("point").isNull()),
        ["run_id"],
        ["at", "is_sample"],
        floor_to("at", MINUTE),
        before={"samples": folds.total("samples"), "ms": folds.total("ms")},
    )
    pivot_exprs = [
        zero_if_null(F.sum(when(col("point") == point, col(name)))).alias(
            f"{name}_{point}"
        )
        for name in ("samples", "ms")
        for point in ("start", "end", "all")
    ]
    overlap_totals = (
        cumulative_totals.where(~col("is_sample"))
        .groupBy(*overlaps.columns)
        .agg(*pivot_exprs)
    )
    inside_count = col("samples_end") - col("samples_start")
    inside_ms = col("ms_end") - col("ms_start")
    outside_count = col("samples_all") - inside_count
    outside_ms = col("ms_all") - inside_ms
    return overlap_totals.select(
        "run_id",
        "other_run_id",
        "target_host",
        timestamp_micros("start").alias("overlap_start"),
        ((col("end") - col("start")) / SECOND).alias("overlap_s"),
        inside_count.alias("samples_inside"),
        try_divide(inside_ms, inside_count).alias("avg_inside_ms"),
        try_divide(outside_ms, outside_count).alias("avg_outside_ms"),
    )


def overlapping_runs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return overlapping_runs(tables.runs, tables.samples)
