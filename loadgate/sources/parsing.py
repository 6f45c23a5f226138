"""DataFrame transformations shared by the readers that parse text in the JVM."""

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    inline,
    isnull,
    lit,
    map_keys,
    md5,
    struct,
    try_variant_get,
    when,
)

from loadgate.functions.arrays import bind
from loadgate.functions.json_limits import (
    may_exceed_limits,
    parse_as,
    key_placeholder_map,
    rewrite_within_limits,
)
from loadgate.functions.json_text import replace_lone_surrogates
from loadgate.operators.joins import estimated_bytes

# Spark's default minimum file split size.
_SMALLEST_SPLIT_BYTES = 4 << 20


def is_http_ok() -> Column:
    """Return whether a stored response has status 200; false if there was no response."""
    return col("http_status").eqNullSafe(200)


def spread(df: DataFrame) -> DataFrame:
    """Repartition highly compressed input that is too small to yield one split per core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or estimated_bytes(df) >= parallelism * _SMALLEST_SPLIT_BYTES:
        return df
    return df.repartition(parallelism)


def with_parsed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    With `withColumn`, the optimizer would inline the expression into every filter that uses it. A
    generator acts as an optimization barrier.
    """
    record = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(record)))


class _JsonSteps(NamedTuple):
    """The first parse `attempt`, a `rewrite` of rejected text, and the final `value` and `keys`."""

    attempt: Column
    rewrite: Column
    value: Column
    keys: Column


@cache
def _json_steps() -> _JsonSteps:
    """Build the expressions over `with_json`'s temporary columns. Cached because this is slow."""
    marker, elements, rewritten = map(col, ("_marker", "_elements", "_rewritten"))

    # The parser ignores trailing content after the first value. To detect it, parse the text as the
    # first element of an array whose second element must be a marker the text cannot forge.
    def value_if_complete(values: Column) -> Column:
        return when(try_variant_get(get(values, 1), "$", "string") == marker, values[0])

    def parse(elements_text: Column) -> Column:
        values = parse_as(concat(lit("["), elements_text, lit("]")), "array<variant>")
        return bind(values, value_if_complete)

    needs_rewrite = isnull("_value") & may_exceed_limits(elements)
    written_keys = map_keys(
        parse_as(coalesce(rewritten, elements), "map<string, variant>")
    )
    replaced_keys = when(rewritten.isNotNull(), key_placeholder_map(elements, marker))
    return _JsonSteps(
        attempt=parse(elements),
        rewrite=when(needs_rewrite, rewrite_within_limits(elements, marker)),
        value=coalesce("_value", parse(rewritten)),
        keys=struct(written_keys.alias("written"), replaced_keys.alias("replaced")),
    )


def with_json(
    df: DataFrame, name: str, text: Column, keys: str | None = None
) -> DataFrame:
    """Add the variant column `name`, null unless `text` is exactly one complete JSON value.

    Keys, strings, numbers and nesting may be of any size, as long as the document fits in a 128 MiB
    variant. Duplicate keys keep their last value. Spark supports that only through a session
    setting, which this function enables.

    Args:
        keys: Name of an optional struct column. Its `written` field lists an object's keys in
            document order, including duplicates. Its `replaced` field maps the placeholders of
            oversized keys to their full text.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    steps = _json_steps()
    marked_text = concat(replace_lone_surrogates(text), lit(',"'), "_marker", lit('"'))
    df = df.withColumn("_marker", md5(text)).withColumn("_elements", marked_text)
    df = with_parsed(with_parsed(df, _value=steps.attempt), _rewritten=steps.rewrite)
    output_columns = {name: steps.value} | ({keys: steps.keys} if keys else {})
    return df.withColumns(output_columns).drop(
        "_marker", "_elements", "_rewritten", "_value"
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the rows with a null `problem`, dropping that column."""
    return parsed.where(col("problem").isNull()).drop("problem")


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the rows with a non-null `problem`."""
    return parsed.where(col("problem").isNotNull())
