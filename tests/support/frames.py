"""Helpers for building small input tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from loadgate.schemas import TABLE_SCHEMAS
from loadgate.storage import Location

START = datetime(2025, 3, 1, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds=0, **timedelta_kwargs):
    return START + timedelta(seconds=seconds, **timedelta_kwargs)


def to_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using an input table's schema. Missing columns are null."""
    columns = [column.split() for column in TABLE_SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(list(rows), schema)


def rows_to_dicts(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def table(spark, table_name, columns="", *rows):
    """Build an input DataFrame from tuples of values for the space-separated `columns`."""
    return spark.createDataFrame(
        to_arrow_table(table_name, rows_to_dicts(columns, *rows))
    )


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, columns=None):
    """Collect rows as sorted tuples (nulls first), optionally selecting space-separated `columns`."""
    selected_df = df.select(*columns.split()) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected_df)), key=_sort_key
    )


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table().to_pylist()


def _sort_key(values):
    return [(value is not None, value) for value in values]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts are equal, ignoring row order, with a 1e-9 float tolerance."""
    assert len(actual) == len(expected)
    if not expected:
        return
    assert set(actual[0]) == set(expected[0])
    float_columns = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(expected[0], key=lambda name: (name in float_columns, name))

    def sort_rows(rows):
        return sorted(rows, key=lambda row: _sort_key(row[name] for name in columns))

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        mismatched_columns = [
            name
            for name in columns
            if not _values_equal(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans():
    """Capture the physical plan of each DataFrame checkpointed or written to Parquet in the block."""
    plans = []
    original_checkpoint = DataFrame.checkpoint
    original_parquet = DataFrameWriter.parquet

    def record_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    def record_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    with patch.object(DataFrame, "checkpoint", record_checkpoint):
        with patch.object(DataFrameWriter, "parquet", record_write):
            yield plans


def write_files(root, contents):
    """Create files from a mapping of relative path to text or bytes."""
    for name, content in contents.items():
        path = Path(root, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())


def read_files(root, pattern):
    return {
        str(p.relative_to(root)): p.read_bytes().decode()
        for p in Path(root).rglob(pattern)
    }


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at_commit(number, after=False):
    """Inject a crash just before (or after) the nth commit and assert that the job fails with it."""
    original_create_text = Location.create_text
    commit_counter = count(1)

    def create_text_or_crash(location, text):
        should_crash = next(commit_counter) == number
        if after or not should_crash:
            original_create_text(location, text)
        if should_crash:
            raise SimulatedCrash("stopped by the test")

    with patch.object(Location, "create_text", create_text_or_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped by the test"
        ):
            yield
