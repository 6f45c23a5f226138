"""Assign pass/fail verdicts to runs based on error rate and server error count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadgate.functions.gate import PASS, lenient_verdict, strict_verdict
from loadgate.limits import DEFAULT_LIMITS, GateLimits
from loadgate.operators.server_errors import total_5xx
from loadgate.operators.summaries import overall_metrics
from loadgate.sources.tables import Tables


def run_verdicts(
    summaries: DataFrame, samples: DataFrame, limits: GateLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute the lenient and strict verdicts for every run that has a summary or a log."""
    return (
        overall_metrics(summaries)
        .join(total_5xx(samples, limits), "run_id", "full")
        .fillna({"total_5xx": 0})
        .select(
            "run_id",
            "error_pct",
            "total_5xx",
            lenient_verdict("error_pct", "total_5xx", limits).alias("lenient_verdict"),
            strict_verdict("error_pct", "total_5xx", limits).alias("strict_verdict"),
        )
    )


def evaluate_runs(
    runs: DataFrame,
    summaries: DataFrame,
    samples: DataFrame,
    limits: GateLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Add overall metrics and a `passed` flag, based on the strict verdict, to each run."""
    return (
        runs.join(overall_metrics(summaries), "run_id", "left")
        .join(total_5xx(samples, limits), "run_id", "left")
        .fillna(0, ["samples", "total_5xx"])
        .withColumn(
            "passed", strict_verdict("error_pct", "total_5xx", limits) == lit(PASS)
        )
    )


def run_verdicts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return run_verdicts(tables.summaries, tables.samples)
