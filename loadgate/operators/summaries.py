"""Extract metrics from published summaries, where row order is significant."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, min_by, when

from loadgate.functions.numbers import finite_or_null, parse_percent
from loadgate.schemas import METRIC_FIELDS, TOTAL_LABEL
from loadgate.sources.tables import Tables


def cast_metrics(summaries: DataFrame) -> DataFrame:
    """Parse `error_pct` as a number, and replace NaN and infinite metrics with null."""
    finite_metrics = {
        field.name: finite_or_null(field.name)
        for field in METRIC_FIELDS
        if field.type == "double"
    }
    return summaries.withColumns(
        finite_metrics | {"error_pct": parse_percent("error_pct")}
    )


def move_total_last(summaries: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Renumber `row_pos` from 0, moving the first row labelled Total to the end."""
    window = Window.partitionBy(*by)
    first_total_pos = F.min(when(col("label") == TOTAL_LABEL, col("row_pos"))).over(
        window
    )
    row_number = F.row_number().over(window.orderBy("_moves", "row_pos"))
    return (
        summaries.withColumn("_moves", col("row_pos").eqNullSafe(first_total_pos))
        .withColumn("row_pos", row_number.cast("bigint") - 1)
        .drop("_moves")
    )


def overall_metrics(summaries: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Return each run's overall `error_pct` and `p90_ms` from its last row, regardless of label."""
    return summaries.groupBy(*by).agg(
        max_by(parse_percent("error_pct"), "row_pos").alias("error_pct"),
        max_by(finite_or_null("p90_ms"), "row_pos").alias("p90_ms"),
    )


def first_per_label(summaries: DataFrame, *metrics: str) -> DataFrame:
    """Deduplicate by run and label, keeping the `metrics` from the first row."""
    return summaries.groupBy("run_id", "label").agg(
        *[min_by(metric, "row_pos").alias(metric) for metric in metrics]
    )


def duplicate_labels(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find duplicate labels within each summary, with their first and last positions.

    `p90_conflict` flags duplicates with different p90 values; all non-finite values compare equal.
    """
    p90 = coalesce(finite_or_null("p90_ms"), lit(float("inf")))
    return (
        summaries.groupBy(*by, "label")
        .agg(
            count("*").alias("copies"),
            F.min("row_pos").alias("first_pos"),
            F.max("row_pos").alias("last_pos"),
            (F.min(p90) != F.max(p90)).alias("p90_conflict"),
        )
        .where(col("copies") > 1)
    )


def duplicate_summary_labels(summaries: DataFrame) -> DataFrame:
    """Find the duplicate summary labels that block a release comparison."""
    return duplicate_labels(summaries, ["run_id"])


def duplicate_summary_labels_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_summary_labels(Tables(spark, data_dir).summaries)
