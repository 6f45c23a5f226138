"""Streaming sources for the input tables: watched directories and replays of historical data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadgate.schemas import TABLE_SCHEMAS
from loadgate.sources.tables import Tables
from loadgate.storage import Location, scratch_folder

# Small enough that a large batch is read by many tasks.
_ROWS_PER_FILE = 50_000
# Maximum on-disk input size per core in a replayed micro-batch.
_BATCH_BYTES_PER_CORE = 256 << 20


def read_file_stream(
    spark: SparkSession,
    table: str,
    source_dir: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in `source_dir`, using the schema of `table`."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    # By default Spark ignores files a week older than the newest, but late data must be processed.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(source_dir)


def replay(
    tables: Tables, table: str, columns: Sequence[str] = (), min_batches: int = 3
) -> DataFrame:
    """Replay a stored table in at least `min_batches` micro-batches to backfill a streaming job.

    A table with enough files is streamed in place. Otherwise its rows are first copied, unchanged,
    into more files. Pass the `columns` that the job reads to keep that copy small.
    """
    df = tables.read(table)
    source_dir = tables.path(table)
    if Location(tables.spark, source_dir).file_count() <= min_batches:
        source_dir = f"{scratch_folder(tables.spark)}/{table}"
        rows_per_file = min(math.ceil(df.count() / min_batches), _ROWS_PER_FILE)
        writer = df.select(*(columns or df.columns)).write
        writer.option("maxRecordsPerFile", rows_per_file).parquet(source_dir)
    max_bytes = _BATCH_BYTES_PER_CORE * tables.spark.sparkContext.defaultParallelism
    target_bytes = Location(tables.spark, source_dir).size_bytes() // min_batches
    return read_file_stream(
        tables.spark, table, source_dir, bytes_per_batch=min(target_bytes, max_bytes)
    )
