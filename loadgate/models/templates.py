"""Mine log templates from failure messages and stack traces.

Numbers and ids are always masked. Variable *words* are inferred from frequency counts over the
distinct lines, without pairwise comparison:

1. A word's support is the number of lines of equal length that have it at the same position. Words
   with at least their line's median support form its signature (after Nagappan and Vouk, 2010).
2. Among lines with the same signature, a position is variable if it has enough distinct words.

Every line of a message is used. Indented lines are treated as its stack trace. Repeated stack
frames are deduplicated so that recursion depth does not create new templates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    lit,
    md5,
    median,
    nullif,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from loadgate.functions.gate import is_failed
from loadgate.functions.messages import mask_numbers
from loadgate.operators.joins import hash_salt, join_skewed
from loadgate.operators.samples import distinct_lines
from loadgate.sources.tables import Tables
from loadgate.storage import checkpoint_to_storage

WILDCARD = "<*>"

_WORD = r"<\*>|[\p{L}\p{M}\p{N}_]++"
_LINE_BREAK = r"\r\n|[\r\n]"


def _collect_ordered(order_by: str, value: Column) -> Column:
    """Collect `value` into an array sorted by the `order_by` column."""
    return sort_array(collect_list(struct(order_by, value.alias("value")))).value


def _with_line_signatures(lines: DataFrame) -> DataFrame:
    """Add each line's signature as `frame`, a hash of its length and its high-support words."""
    words = lines.select(
        "line_id",
        size("words").alias("length"),
        posexplode("words").alias("place", "word"),
    )
    support_keys = ["length", "place", "word"]
    supports = (
        join_skewed(
            words,
            words.groupBy(*support_keys).count(),
            support_keys,
            hash_salt("line_id"),
        )
        .groupBy("line_id")
        .agg(
            _collect_ordered("place", col("count")).alias("supports"),
            median("count").alias("median"),
        )
    )
    signature = zip_with(
        "words", "supports", lambda word, support: when(support >= col("median"), word)
    )
    with_supports = lines.join(supports, "line_id", "left")
    return with_supports.select(
        *lines.columns, md5(array_join(signature, " ", "?")).alias("frame")
    )


def line_templates(lines: DataFrame, min_variants: int = 3) -> DataFrame:
    """Return the `template` of each distinct `line`, keyed by `line_id`, the line's MD5."""
    tokenized = lines.distinct().select(
        md5("line").alias("line_id"),
        regexp_extract_all("line", lit(_WORD), 0).alias("words"),
        split("line", _WORD).alias("gaps"),
    )
    with_signatures = checkpoint_to_storage(_with_line_signatures(tokenized))
    variable_masks = (
        with_signatures.select("frame", posexplode("words").alias("place", "word"))
        .groupBy("frame", "place")
        .agg((count_distinct("word") >= min_variants).alias("varies"))
        .groupBy("frame")
        .agg(_collect_ordered("place", col("varies")).alias("varies"))
    )
    masked_words = zip_with(
        "words",
        "varies",
        lambda word, is_variable: when(is_variable, WILDCARD).otherwise(word),
    )
    template_parts = zip_with(
        "gaps",
        coalesce(masked_words, "words"),
        lambda sep, word: concat_ws("", sep, word),
    )
    return join_skewed(
        with_signatures, variable_masks, ["frame"], hash_salt("line_id"), "left"
    ).select("line_id", array_join(template_parts, "").alias("template"))


def _message_templates(messages: DataFrame, min_variants: int) -> DataFrame:
    """Return the text `template` and the stack trace's `trace_template` for each `message_id`."""
    lines = messages.select(
        "message_id", posexplode(array_distinct(split("message", _LINE_BREAK)))
    ).toDF("message_id", "line_no", "line")
    templates = line_templates(lines.select("line"), min_variants)
    lines = lines.select("message_id", "line_no", md5("line").alias("line_id"))
    is_stack_frame = (col("line_no") > 0) & col("template").rlike(r"^[ \t]")

    def concat_templates(condition: Column) -> Column:
        selected = _collect_ordered("line_no", when(condition, col("template")))
        return array_join(array_distinct(array_remove(selected, "")), "\n")

    return (
        join_skewed(lines, templates, ["line_id"], hash_salt("message_id"))
        .groupBy("message_id")
        .agg(
            concat_templates(~is_stack_frame).alias("template"),
            nullif(concat_templates(is_stack_frame), lit("")).alias("trace_template"),
        )
    )


def failure_message_templates(samples: DataFrame, min_variants: int = 3) -> DataFrame:
    """Assign every failed request to a mined message template, where `<*>` marks variable parts.

    Falls back to the response message when the failure message is null. Redelivered log lines
    are deduplicated.
    """
    text = coalesce("failure_message", "response_message", lit(""))
    failed = samples.where(is_failed()).withColumn(
        "message", mask_numbers(text, WILDCARD)
    )
    failed = failed.withColumn("message_id", md5("message"))
    messages = checkpoint_to_storage(failed.select("message_id", "message").distinct())
    templates = _message_templates(messages, min_variants)
    failures = distinct_lines(failed, "message_id")
    assigned = join_skewed(
        failures, templates, ["message_id"], hash_salt("run_id", "sample_seq")
    )
    template_id = xxhash64("template").alias("template_id")
    return assigned.select(
        "run_id", "sample_seq", template_id, "template", "trace_template"
    )


def failure_message_templates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return failure_message_templates(Tables(spark, data_dir).samples)
