"""Repartitioning that keeps task size stable as input grows, and window-based deduplication."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import rank, row_number

# Sorting this many full sample rows takes about 100 MB of memory per task.
ROWS_PER_TASK = 250_000


def spread(df: DataFrame, n_rows: int, *key: Column | str) -> DataFrame:
    """Repartition by `key`, sized for about `n_rows` rows with at least one partition per core.

    Spark would size partitions by compressed bytes, which for log lines greatly underestimates the
    memory needed to sort or aggregate them.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, n_rows // ROWS_PER_TASK + 1), *key)


def deduplicate_by_window(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Deduplicate rows on the partition and sort keys of `window`.

    When the rows need sorting anyway, this avoids the hash tables that `distinct` builds.
    """
    is_first = row_number().over(window) == rank().over(window)
    return df.withColumn("_is_first", is_first).where("_is_first").drop("_is_first")
