"""Tests for the table store and the object sink."""

import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, isnull, lit, raise_error

from loadgate.functions.keys import partition_key
from loadgate.sinks.objects import write_objects
from loadgate.sinks.store import TOMBSTONE, Store, StoredTable, read_table, unused_loads
from loadgate.storage import scratch_folder, shared_folder
from tests.support.frames import read_files, stopping_at_commit, collect_sorted_tuples

KEYED_TABLE = StoredTable("keyed", "k string, v int", key=("k",))
APPEND_ONLY_TABLE = StoredTable("log", "k string, v int")


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, KEYED_TABLE.schema).coalesce(1)


def test_upsert_replaces_all_rows_with_matching_keys(spark, rows, out):
    store = Store(spark, out)
    assert collect_sorted_tuples(store.read(KEYED_TABLE)) == []
    base_df = rows(("a", 1), ("a", 2), ("b", 3), (None, 4))
    updates_df = rows(("a", 5), (None, 6))
    store.commit({KEYED_TABLE: base_df, APPEND_ONLY_TABLE: base_df})
    store.commit({KEYED_TABLE: updates_df, APPEND_ONLY_TABLE: updates_df})
    assert collect_sorted_tuples(read_table(spark, out, "keyed")) == [
        (None, 6),
        ("a", 5),
        ("b", 3),
    ]
    assert read_table(spark, out, "log").count() == 6
    store.commit({APPEND_ONLY_TABLE: rows(("c", 7))}, replace=True)
    assert collect_sorted_tuples(store.read(APPEND_ONLY_TABLE)) == [("c", 7)]
    with pytest.raises(LookupError, match="keyed"):
        read_table(spark, out, "other")


def test_failed_commit_leaves_all_tables_unchanged(spark, rows, out):
    store = Store(spark, out)
    store.commit({KEYED_TABLE: rows(("a", 1))})
    failing_df = rows(("b", 2)).withColumn("v", raise_error(lit("disk full")))
    with pytest.raises(PySparkException, match="disk full"):
        store.commit({KEYED_TABLE: rows(("a", 9)), APPEND_ONLY_TABLE: failing_df})
    reopened_store = Store(spark, out)
    assert collect_sorted_tuples(reopened_store.read(KEYED_TABLE)) == [
        ("a", 1)
    ] and not reopened_store.has(APPEND_ONLY_TABLE)


def test_rejects_conflicting_commit_from_concurrent_writer(spark, rows, out):
    first_writer = Store(spark, out)
    second_writer = Store(spark, out)
    first_writer.commit({KEYED_TABLE: rows(("a", 1))})
    with pytest.raises(FileExistsError):
        second_writer.commit({KEYED_TABLE: rows(("a", 2))})
    assert collect_sorted_tuples(read_table(spark, out, "keyed")) == [("a", 1)]


def test_compaction_preserves_updates_and_deletes(spark, rows, out, monkeypatch):
    monkeypatch.setattr("loadgate.sinks.store._MERGE_EVERY", 3)
    store, expected, rng = Store(spark, out), {}, random.Random(2)
    for version in range(13):
        changes = {
            key: rng.choice([version, version, None])
            for key in rng.sample("abcdefgh", 3)
        }
        expected |= changes
        store.commit(
            {KEYED_TABLE: rows(*changes.items()).withColumn(TOMBSTONE, isnull("v"))}
        )
        live_rows = sorted(
            (key, value) for key, value in expected.items() if value is not None
        )
        assert collect_sorted_tuples(store.read(KEYED_TABLE)) == live_rows
    assert (
        len({Path(path).parent for path in store.read(KEYED_TABLE).inputFiles()}) == 3
    )


def test_compaction_skips_large_loads(spark, rows, out, monkeypatch):
    monkeypatch.setattr("loadgate.sinks.store._MERGE_EVERY", 3)
    monkeypatch.setattr("loadgate.sinks.store._SETTLED_BYTES", 10_000)
    store = Store(spark, out)
    store.commit({KEYED_TABLE: rows(*[(str(n), n) for n in range(5000)])})
    large_load_files = set(store.read(KEYED_TABLE).inputFiles())
    store.commit({KEYED_TABLE: rows(("1", -1))})
    store.commit({KEYED_TABLE: rows(("2", None)).withColumn(TOMBSTONE, lit(True))})
    all_files = set(store.read(KEYED_TABLE).inputFiles())
    assert (
        large_load_files < all_files
        and len({Path(path).parent for path in all_files}) == 2
    )
    assert collect_sorted_tuples(store.read(KEYED_TABLE).where("v < 4")) == [
        ("0", 0),
        ("1", -1),
        ("3", 3),
    ]


def test_only_superseded_and_uncommitted_loads_are_unused(spark, rows, out):
    store = Store(spark, out)
    store.commit({KEYED_TABLE: rows(("a", 1)), APPEND_ONLY_TABLE: rows(("a", 1))})
    store.commit({APPEND_ONLY_TABLE: rows(("b", 2))}, replace=True)
    with stopping_at_commit(1):
        store.commit({KEYED_TABLE: rows(("c", 3))})
    write_objects(rows(("published/a.csv", 1)), out, col("k"), col("k"))
    unused_prefixes = [
        path.partition("-")[0]
        for path, _ in collect_sorted_tuples(unused_loads(spark, out))
    ]
    assert unused_prefixes == ["keyed/load=000000000003", "log/load=000000000001"]


def test_partition_paths_escape_special_characters(spark, rows, out):
    df = rows(("a b+c", 1), ("../up", 2), ("é*%2F=", 3), ("_hidden", 4))
    assert (
        write_objects(df, out, partition_key("k", "v.txt"), col("v").cast("string"))
        == 4
    )
    assert collect_sorted_tuples(
        spark.read.schema("v int, k string").csv(out), "k v"
    ) == collect_sorted_tuples(df)


def test_rejects_path_traversal_in_object_keys(rows, out, tmp_path):
    with pytest.raises(PySparkException, match="below the output root"):
        write_objects(rows(("../escaped", 1)), out, col("k"), col("k"))
    assert read_files(tmp_path, "*escaped*") == {}


def test_scratch_folders_are_unique_and_on_shared_storage(spark):
    first_dir = scratch_folder(spark)
    second_dir = scratch_folder(spark)
    assert first_dir != second_dir
    assert shared_folder(spark).removeprefix("file:") in first_dir
