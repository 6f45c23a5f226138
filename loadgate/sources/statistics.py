"""Parse statistics documents: JSON objects that map each label to an object of metrics.

Each document is validated, ordered and flattened within its own row, so no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_remove,
    array_size,
    array_sort,
    coalesce,
    col,
    concat,
    exists,
    get,
    inline_outer,
    lit,
    map_entries,
    map_values,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from loadgate.functions.json_text import (
    as_json_object,
    is_json_number,
    json_double,
    json_integer,
)
from loadgate.schemas import METRIC_FIELDS, TOTAL_LABEL
from loadgate.sources.parsing import spread, with_json, with_parsed
from loadgate.sources.tables import Tables


def _compare_by_key(left: Column, right: Column) -> Column:
    return when(left.key < right.key, -1).when(left.key > right.key, 1).otherwise(0)


def _ordered_entries(
    written_labels: Column, replaced_labels: Column, metrics_by_label: Column
) -> Column:
    """Assign each entry of the unordered map a `row_pos` in document order, with Total last."""
    labels = array_distinct(written_labels)
    total = array_intersect(labels, lit([TOTAL_LABEL]))
    positions = transform(
        concat(array_remove(labels, TOTAL_LABEL), total),
        lambda label, pos: struct(
            label.alias("label"), pos.cast("bigint").alias("row_pos")
        ),
    )

    def with_metrics(position: Column, entry: Column) -> Column:
        label = coalesce(
            try_element_at(replaced_labels, position.label), position.label
        )
        return position.withField("label", label).withField("metrics", entry.value)

    # Map lookups are linear in Spark, so both sides are sorted by label and zipped instead.
    sorted_entries = array_sort(map_entries(metrics_by_label), _compare_by_key)
    return zip_with(sort_array(positions), sorted_entries, with_metrics)


def parse_statistics(documents: DataFrame) -> DataFrame:
    """Add `problem` and, for valid documents, replace `body` with `written_labels` and `entries`.

    `problem` is the first failed check among MISSING, NOT_JSON, NOT_OBJECT, EMPTY and BAD_ENTRY (a
    value that is not an object). A duplicate label keeps its first position and its last value.
    """
    parsed = with_json(documents, "_document", col("body"), keys="_keys")
    parsed = with_parsed(parsed, _values=as_json_object(col("_document")))
    has_bad_entry = exists(
        map_values("_values"), lambda value: as_json_object(value).isNull()
    )
    problem = (
        when(col("body").isNull(), "MISSING")
        .when(col("_document").isNull(), "NOT_JSON")
        .when(col("_values").isNull(), "NOT_OBJECT")
        .when(size("_values") == 0, "EMPTY")
        .when(has_bad_entry, "BAD_ENTRY")
    )
    entries = _ordered_entries(
        *map(col, ("written_labels", "_keys.replaced", "_values"))
    )
    return (
        with_parsed(parsed, problem=problem)
        .withColumn(
            "written_labels", when(col("problem").isNull(), col("_keys.written"))
        )
        .withColumn("entries", entries)
        .withColumn("body", when(col("problem").isNotNull(), col("body")))
        .drop("_document", "_keys", "_values")
    )


def explode_statistics(parsed: DataFrame) -> DataFrame:
    """Explode entries to `label`, `row_pos` and raw `metrics`; an invalid document keeps one row."""
    return parsed.select("*", inline_outer("entries"))


def project_summary(
    entries: DataFrame, *passthrough_columns: Column | str
) -> DataFrame:
    """Select `passthrough_columns` and the summary columns for each entry.

    A missing or non-numeric metric, or a fractional count, is null without affecting other metrics.
    """
    readers = {"bigint": json_integer, "double": json_double}
    return entries.select(
        *passthrough_columns,
        "row_pos",
        (col("label") == TOTAL_LABEL).alias("is_total"),
        "label",
        *[
            readers[field.type](col("metrics"), field.json_name).alias(field.name)
            for field in METRIC_FIELDS
        ],
    )


def statistics_rows(documents: DataFrame) -> DataFrame:
    """Return each document's summary rows, or one row with `problem` and `body` if it is invalid."""
    entries = explode_statistics(parse_statistics(spread(documents)))
    return project_summary(entries, "doc_id", "run_id", "arrived_at", "problem", "body")


def validate_statistics(documents: DataFrame) -> DataFrame:
    """Report the validation error or completeness metrics of each statistics document.

    `repeated_keys` counts labels that appear more than once. `incomplete_entries` counts entries
    that lack a numeric value for at least one metric.
    """

    def is_incomplete(entry: Column) -> Column:
        numeric_checks = [
            is_json_number(entry.metrics, field.json_name) for field in METRIC_FIELDS
        ]
        return array_contains(array(*numeric_checks), False)

    parsed = parse_statistics(spread(documents))
    parsed = with_parsed(parsed, in_order=sort_array("written_labels"))
    duplicates = F.filter(
        "in_order", lambda label, pos: label == get("in_order", pos - 1)
    )
    return parsed.select(
        "doc_id",
        "run_id",
        "problem",
        array_size(array_distinct("in_order")).cast("bigint").alias("entries"),
        array_size(array_distinct(duplicates)).cast("bigint").alias("repeated_keys"),
        array_contains("in_order", TOTAL_LABEL).alias("has_total"),
        array_size(F.filter("entries", is_incomplete))
        .cast("bigint")
        .alias("incomplete_entries"),
    )


def validate_statistics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_statistics(Tables(spark, data_dir).documents)
