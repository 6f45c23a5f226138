"""Mergeable aggregates that use the same function for partial and final aggregation."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from loadgate.functions.numbers import as_column, one_if


class MergeableAggregate(NamedTuple):
    """An aggregate whose `merge` function both aggregates `value` and combines partial results."""

    merge: Callable[[Column | str], Column]
    value: Column


def total(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(F.sum, as_column(value))


def count(condition: Column | None = None) -> MergeableAggregate:
    return total(lit(1).cast("bigint") if condition is None else one_if(condition))


def lowest(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(F.min, as_column(value))


def highest(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(F.max, as_column(value))


def partial_aggregates(aggregates: Mapping[str, MergeableAggregate]) -> list[Column]:
    """Build aliased expressions that aggregate the input rows."""
    return [agg.merge(agg.value).alias(name) for name, agg in aggregates.items()]


def merge(aggregates: Mapping[str, MergeableAggregate]) -> list[Column]:
    """Build aliased expressions that merge the partial result columns of the same names."""
    return [agg.merge(name).alias(name) for name, agg in aggregates.items()]
