"""Publish text files under exact object keys, directly from the executors.

Release discovery relies on keys and modification times, so a summary must be one object with a
known name. Spark's file writers generate their own names and commit every output folder from a
single process, which dominates the runtime once there is a folder per run.
"""

import posixpath
import sys
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from loadgate.functions.csv_text import csv_record
from loadgate.functions.keys import partition_key
from loadgate.schemas import COMPARISON_FIELDS, SUMMARY_FIELDS, Field
from loadgate.sources.objects import path_opener
from loadgate.storage import Location

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 1 << 16


def _write_partition(
    root_uri: str, header: str, footer: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = path_opener()(root_uri)
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    object_count = 0
    for key, object_rows in groupby(rows, key=itemgetter(0)):
        if not key or {"", ".", ".."} & set(key.split("/")):
            raise ValueError(
                f"object key {key!r} does not name a file below the output root"
            )
        target_path = f"{root}/{key}"
        folder = posixpath.dirname(target_path)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(
            temp_path, buffer_size=_BUFFER_BYTES
        ) as stream:
            stream.write(header.encode())
            for _, text in object_rows:
                stream.write(text)
            stream.write(footer.encode())
        filesystem.move(temp_path, target_path)
        object_count += 1
    yield pa.record_batch({"objects": [object_count]})


def write_objects(
    df: DataFrame,
    root: str,
    key: Column,
    text: Column,
    sort_cols: Sequence[str] = (),
    header: str = "",
    footer: str = "",
) -> int:
    """Write one UTF-8 object per distinct `key` under `root` and return the object count.

    Each object contains `header`, the `text` of its rows ordered by `sort_cols`, and `footer`. Rows
    are streamed to a hidden temporary file that then replaces the target. Readers never see partial
    files, task retries and reruns are idempotent, and objects under other keys are unaffected.
    """
    write_partition = partial(
        _write_partition, Location(df.sparkSession, root).uri, header, footer
    )
    object_counts = (
        df.select(key.alias("_key"), text.cast("binary").alias("_text"), *sort_cols)
        .repartition("_key")
        .sortWithinPartitions("_key", *sort_cols)
        .select("_key", "_text")
        .mapInArrow(write_partition, "objects bigint")
    )
    return object_counts.agg(F.sum("objects")).first()[0] or 0


def write_csv_objects(
    df: DataFrame,
    root: str,
    key: Column,
    fields: Sequence[Field],
    sort_cols: Sequence[str],
) -> int:
    """Write one CSV with display headers per distinct `key`."""
    header = ",".join(field.header for field in fields) + "\n"
    record = concat(csv_record(col(field.name) for field in fields), lit("\n"))
    return write_objects(df, root, key, record, sort_cols, header)


def write_summaries(summary: DataFrame, root: str, key: Column) -> int:
    """Publish 13-column summaries with their rows in `row_pos` order."""
    return write_csv_objects(summary, root, key, SUMMARY_FIELDS, ["row_pos"])


def write_comparison(comparison: DataFrame, root: str, partition_col: str) -> int:
    """Publish `<by>=<value>/comparison.csv`: seven columns, labels in first-seen order."""
    key = partition_key(partition_col, "comparison.csv")
    return write_csv_objects(comparison, root, key, COMPARISON_FIELDS, ["first_seen"])
