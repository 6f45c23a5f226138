"""Shared DataFrame helpers for the corpus operators: keys, checkpoints and skew-aware joins."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from loadgate.operators.joins import hash_salt, join_skewed
from loadgate.sources.tables import Tables
from loadgate.storage import checkpoint_to_storage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Broadcast threshold, as a count of 8-byte values.
_BROADCAST_VALUES = 4_000_000
_MAX_HOT_KEYS = 100_000
_MIN_ROWS_PER_SALT = 256


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(Tables(spark, data_dir).path(name))


def quoted(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def digest(text: Column) -> Column:
    """Return a 128-bit hash of the text, treating null as an empty string."""
    return unhex(substring(sha2(coalesce(text, lit("")), 256), 1, 32))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage and clean up its upstream shuffle files."""
    # Spark cannot plan a union of checkpoints that share a column, so alias the columns first.
    temp_names = [f"column_{i}" for i in range(len(df.columns))]
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        checkpoint_df = checkpoint_to_storage(df.toDF(*temp_names))
    return checkpoint_df.toDF(*df.columns)


def total(df: DataFrame, value: Column | str) -> int:
    return df.agg(F.sum(value)).first()[0] or 0


def broadcast_if_small(df: DataFrame, n_values: int) -> DataFrame:
    """Add a broadcast hint if `n_values`, an upper bound on the values in `df`, is small enough."""
    return broadcast(df) if n_values <= _BROADCAST_VALUES else df


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: list[str],
    n_values: int,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Left-join a lookup of `n_values` values with a broadcast join if small, else a salted join."""
    if n_values <= _BROADCAST_VALUES:
        return df.join(broadcast(lookup_df), key, "left")
    return join_skewed(df, lookup_df, key, hash_salt(*salt_cols), "left")


class KeySalter:
    """Adds a `_salt` column that splits each hot key into buckets in proportion to its row count.

    A hot key has more than 1 / `_MAX_HOT_KEYS` of all rows, so there are at most `_MAX_HOT_KEYS` of
    them, which bounds the broadcast size. All other keys get salt 0.

    Args:
        counts_df: One row per value of the fixed-width `key`, with its `n_rows`. Evaluated twice.
    """

    def __init__(self, counts_df: DataFrame, key: Sequence[str]):
        bucket_size = max(
            _MIN_ROWS_PER_SALT, total(counts_df, "n_rows") // _MAX_HOT_KEYS + 1
        )
        hot_df = counts_df.where(col("n_rows") > bucket_size)
        self._key = list(key)
        self._hot = broadcast(
            hot_df.select(*key, ceil(col("n_rows") / bucket_size).alias("_salts"))
        )
        self.on = [*key, "_salt"]

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(self._hot, self._key, "left").fillna({"_salts": 1})
        return joined_df.withColumn("_salt", salt).drop("_salts")

    def scatter(self, df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
        """Assign each row to one of its key's salt buckets by hashing `salt_cols`."""
        return self._with_salt(df, pmod(xxhash64(*salt_cols), col("_salts")))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return self._with_salt(df, explode(sequence(lit(0), col("_salts") - 1)))


def salted_join_counts(
    df: DataFrame, counts_df: DataFrame, key: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Join `df` to its per-key aggregate `counts_df`, using `n_rows` to decide which keys to salt."""
    salter = KeySalter(counts_df, key)
    joined_df = salter.scatter(df, salt_cols).join(
        salter.replicate(counts_df), salter.on
    )
    return joined_df.drop("_salt")
