"""Array expressions with no built-in Spark equivalent."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

_SCAN_CHUNK = 256


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once even if it is referenced repeatedly."""
    return transform(array(value), lambda x: func(x))[0]


def array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)


def running_totals(numbers: Column) -> Column:
    """Return the prefix sums of a non-empty array.

    The sums are computed in chunks because each append copies the accumulator array.
    """

    def scan(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial).cast("array<int>"),
            lambda acc, x: concat(acc, array(element_at(acc, -1) + x)),
        )

    def split_into_chunks(values: Column) -> Column:
        starts = sequence(lit(1), size(values), lit(_SCAN_CHUNK))
        return transform(starts, lambda start: F.slice(values, start, _SCAN_CHUNK))

    def scan_chunks(chunks: Column) -> Column:
        offsets = F.slice(scan(transform(chunks, array_sum), lit(0)), 1, size(chunks))
        sums = zip_with(
            chunks,
            offsets,
            lambda chunk, offset: F.slice(scan(chunk, offset), 2, _SCAN_CHUNK),
        )
        return flatten(sums)

    return bind(bind(numbers, split_into_chunks), scan_chunks)
