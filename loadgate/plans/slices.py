"""Split a long-running job into loads that are committed separately."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx


def range_predicates(df: DataFrame, column: str, num_slices: int) -> list[Column]:
    """Return up to `num_slices` disjoint range predicates covering *all* non-null `column` values.

    The ranges have similar row counts in `df`. Range predicates are pushed down to the Parquet
    scan, so if files are clustered by the column, the loads together read the input about once.
    """
    if num_slices < 1:
        raise ValueError(f"a job needs at least one slice, got {num_slices}")
    if num_slices == 1:
        return [lit(True)]
    quantiles = [index / num_slices for index in range(1, num_slices)]
    boundaries = sorted(
        set(df.agg(percentile_approx(column, quantiles)).first()[0] or [])
    )
    at_or_below = [
        lit(False),
        *[col(column) <= bound for bound in boundaries],
        lit(True),
    ]
    return [~lower & upper for lower, upper in pairwise(at_or_below)]
