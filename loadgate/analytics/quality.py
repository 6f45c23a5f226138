"""Data quality checks on the gate's inputs. Review these before relying on a verdict."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    trim,
    when,
)

from loadgate.functions.numbers import finite_or_null, one_if, parse_percent
from loadgate.functions.times import SECOND, request_end
from loadgate.operators import folds
from loadgate.operators.joins import join_null_safe, log_block
from loadgate.operators.ordered import with_running_aggregates
from loadgate.operators.percentiles import group_percentiles
from loadgate.operators.summaries import first_per_label
from loadgate.schemas import TOTAL_LABEL
from loadgate.sources.parsing import is_http_ok
from loadgate.sources.tables import Tables

_ORDERED_LATENCY_COLUMNS = ("min_ms", "p90_ms", "p95_ms", "p99_ms", "max_ms")


def summary_log_reconciliation(summaries: DataFrame, samples: DataFrame) -> DataFrame:
    """Reconcile each published summary against the request log that the gate pairs it with.

    A count or p90 is a mismatch if it differs from the log's value by more than 10 percent.
    """

    def exceeds_tolerance(metric: str) -> Column:
        log_value = col(f"log_{metric}").cast("double")
        return F.abs(log_value - col(f"summary_{metric}")) * 10 > log_value

    keys = ["run_id", "label"]
    is_not_total = ~col("label").eqNullSafe(TOTAL_LABEL)
    log_metrics = group_percentiles(
        samples.where(is_not_total),
        keys,
        {"log_p90_ms": 90},
        {"log_samples": folds.count()},
    )
    summary_metrics = first_per_label(
        summaries.where(is_not_total), "samples", "p90_ms"
    ).select(
        *keys,
        col("samples").alias("summary_samples"),
        finite_or_null("p90_ms").alias("summary_p90_ms"),
        lit(True).alias("is_published"),
    )
    metric_cols = ["log_samples", "summary_samples", "log_p90_ms", "summary_p90_ms"]
    finding = (
        when(col("is_published").isNull(), "LOG_ONLY")
        .when(col("log_samples").isNull(), "SUMMARY_ONLY")
        .when(greatest(*map(isnull, metric_cols)), "INCOMPLETE")
        .when(exceeds_tolerance("samples"), "COUNT_DIFFERS")
        .when(exceeds_tolerance("p90_ms"), "P90_DIFFERS")
        .otherwise("MATCH")
    )
    joined = join_null_safe(log_metrics, summary_metrics, keys, "full")
    return joined.select(*keys, *metric_cols, finding.alias("finding"))


def summary_consistency_audit(summaries: DataFrame) -> DataFrame:
    """Find published summaries that are internally inconsistent or would distort the verdict.

    Returns one row per run and violated rule, with the number of offending rows and the position
    of the first one.
    """
    latencies = [finite_or_null(name) for name in _ORDERED_LATENCY_COLUMNS]
    # Unless all five latencies are finite, the sum is null and the rule is skipped.
    order_violations = sum(
        (lower > higher).cast("int") for lower, higher in pairwise(latencies)
    )
    row_rules = {
        "BAD_ERROR_PCT": ~parse_percent("error_pct").between(0, 100).eqNullSafe(True),
        "BAD_P90": ~(finite_or_null("p90_ms") >= 0).eqNullSafe(True),
        "LATENCY_ORDER": order_violations > 0,
        "ERRORS_EXCEED_SAMPLES": col("error_count") > col("samples"),
    }
    findings = {
        rule: (count_if(is_violated), F.min(when(is_violated, col("row_pos"))))
        for rule, is_violated in row_rules.items()
    }

    total_pos = when(col("label") == TOTAL_LABEL, col("row_pos"))
    last_row_pos = F.max("row_pos")
    last_total_pos = F.max(total_pos)
    reported_total = max_by("samples", total_pos)
    computed_total = F.sum(col("samples").cast("decimal(20, 0)")) - reported_total
    is_checkable = (F.count("*") > 1) & (F.count("samples") == F.count("*"))
    findings["TOTAL_NOT_LAST"] = (
        one_if(~last_total_pos.eqNullSafe(last_row_pos)),
        last_row_pos,
    )
    findings["TOTAL_MISMATCH"] = (
        one_if(is_checkable & (reported_total != computed_total)),
        last_total_pos,
    )

    finding_structs = [
        struct(
            lit(rule).alias("broken_rule"),
            count.alias("bad_rows"),
            pos.alias("first_pos"),
        )
        for rule, (count, pos) in findings.items()
    ]
    return (
        summaries.groupBy("run_id")
        .agg(array(*finding_structs).alias("findings"))
        .select("run_id", inline("findings"))
        .where(col("bad_rows") > 0)
    )


def sample_quality_profile(samples: DataFrame, late_s: int = 30) -> DataFrame:
    """Count duplicate, incomplete, invalid and late-arriving lines in each run's log.

    Lines are written as requests complete. A line is late if its request ended more than `late_s`
    seconds before that of a preceding line. All counts except `copies` are over distinct lines.
    """
    elapsed = col("elapsed_ms")
    first_byte = col("latency_ms")
    checks = {
        "no_label": coalesce(trim("label"), lit("")) == "",
        "no_code": col("response_code").isNull(),
        "no_timing": col("ts").isNull() | elapsed.isNull(),
        "bad_timing": (elapsed < 0)
        | (first_byte > elapsed)
        | (col("connect_ms") > first_byte),
        "false_success": col("success")
        & col("response_code").rlike(r"^[45][0-9]{2}\z"),
    }
    lines = (
        samples.withColumns({"end": request_end(), **checks})
        .groupBy("run_id", "sample_seq", "end", *checks)
        .count()
    )
    lines = with_running_aggregates(
        lines,
        ["run_id"],
        ["sample_seq"],
        log_block(),
        before={"latest_end": folds.highest("end")},
    )
    return lines.groupBy("run_id").agg(
        F.count("*").alias("lines"),
        (F.sum("count") - F.count("*")).alias("copies"),
        *[count_if(check).alias(check) for check in checks],
        count_if(col("end") < col("latest_end") - late_s * SECOND).alias("late_lines"),
    )


def run_completeness(
    runs: DataFrame,
    samples: DataFrame,
    listings: DataFrame,
    summaries: DataFrame,
    objects: DataFrame,
) -> DataFrame:
    """Find runs whose record, log, listing, summary or published object is missing.

    `first_gap` names the earliest of those stages that has no rows for the run.
    """
    stages = {
        "samples": (samples, "NO_LOG"),
        "listings": (listings.where(is_http_ok()), "NO_LISTING"),
        "summary_rows": (summaries, "NO_SUMMARY"),
        "objects": (objects.where(col("run_id").isNotNull()), "NOT_PUBLISHED"),
    }
    presence_flags = runs.select("run_id").union(listings.select("run_id"))
    first_gap = when(col("suite").isNull(), "NO_RECORD")
    for name, (stage_df, gap_code) in stages.items():
        stage_flags = stage_df.select("run_id", lit(True).alias(name))
        presence_flags = presence_flags.unionByName(
            stage_flags, allowMissingColumns=True
        )
        first_gap = first_gap.when(col(name) == 0, gap_code)
    counts = presence_flags.groupBy("run_id").agg(
        *[F.count(name).alias(name) for name in stages]
    )
    return counts.join(runs.select("run_id", "suite"), "run_id", "left").select(
        "run_id", "suite", *stages, first_gap.alias("first_gap")
    )


def summary_log_reconciliation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return summary_log_reconciliation(tables.summaries, tables.samples)


def summary_consistency_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_consistency_audit(Tables(spark, data_dir).summaries)


def sample_quality_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_quality_profile(Tables(spark, data_dir).samples)


def run_completeness_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return run_completeness(
        tables.runs, tables.samples, tables.listings, tables.summaries, tables.objects
    )
