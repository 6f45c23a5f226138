"""Parquet tables with atomic multi-table commits.

Each load is written to a new folder, `<root>/<table>/load=<id>`, and becomes visible only when a
manifest in `<root>/_manifests` references it. An interrupted commit therefore changes nothing, and
an update writes only the changed rows. Files are never overwritten or deleted.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from itertools import takewhile

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    substring_index,
)
from pyspark.sql.types import StructType

from loadgate.operators.joins import join_null_safe, join_skewed_by_count
from loadgate.sources.objects import list_objects
from loadgate.storage import Location

# Optional boolean column in a change set. A row marked true deletes its key and is never returned.
TOMBSTONE = "_withdrawn"

# Every 16th commit compacts the loads of the last 16, every 256th those of the last 256, and so on.
_MERGE_EVERY = 16
# Loads of at least this size are not compacted again, which bounds the duration of a commit.
_SETTLED_BYTES = 1 << 30


@dataclass(frozen=True)
class StoredTable:
    """A table definition.

    Attributes:
        key: Upsert key. New rows replace *all* stored rows with the same key. Without a key, rows
            are appended.
        partition_by: Partition columns, which allow partition pruning on read.
        position: For a table with skewed keys, the column that numbers the rows within a key.
            It is used to distribute reads across tasks. When set, rows with a null key are never
            replaced.
    """

    name: str
    schema: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    position: str | None = None


class Store:
    """A snapshot of the tables under `root`, as of this object's creation or its latest commit.

    A root supports one writer at a time. `commit` raises `FileExistsError` if another writer
    committed first.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = Location(spark, root)
        self._manifests = self._root / "_manifests"
        latest_manifest = self._manifests.last_match("*.json")
        empty_manifest = {"version": 0, "batch_id": -1, "tables": {}, "loads": {}}
        self._manifest = (
            json.loads(latest_manifest.read_text())
            if latest_manifest
            else empty_manifest
        )

    @property
    def last_batch_id(self) -> int:
        """The ID of the last committed streaming batch, or -1 if there is none."""
        return self._manifest["batch_id"]

    def tables(self) -> dict[str, StoredTable]:
        """Return the committed tables by name."""
        return {
            name: StoredTable(**table)
            for name, table in self._manifest["tables"].items()
        }

    def has(self, table: StoredTable) -> bool:
        return table.name in self._manifest["loads"]

    def folders(self) -> list[str]:
        """Return the load folders referenced by the manifest, relative to the root."""
        loads = self._manifest["loads"]
        return [f"{name}/load={load_id}" for name in loads for load_id in loads[name]]

    def read(self, table: StoredTable, predicate: Column | None = None) -> DataFrame:
        """Read the table's current rows, pushing an optional key `predicate` down to the scan."""
        if not self.has(table):
            fields = StructType.fromDDL(table.schema)
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name) for field in fields
            ]
            return self._spark.range(0).select(*null_cols).where(lit(False))
        df = self._merge(table, self._manifest["loads"][table.name], predicate)
        return df.where(~col(TOMBSTONE).eqNullSafe(True)).drop(TOMBSTONE)

    def read_near(
        self, table: StoredTable, df: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        """Read stored rows within the min/max range of `df` on the non-null `key_cols`.

        This lets Parquet statistics skip historical data that a small load cannot affect.
        """
        if not self.has(table):
            return self.read(table)
        bounds = df.agg(
            *[struct(F.min(name), F.max(name)) for name in key_cols]
        ).first()
        in_range = lit(True)
        for name, (min_value, max_value) in zip(key_cols, bounds):
            in_range &= col(name).between(lit(min_value), lit(max_value))
        return self.read(table, in_range)

    def with_stored(
        self, table: StoredTable, df: DataFrame, near: str | None = None
    ) -> DataFrame:
        """Union `df` with the stored rows that match its keys, ready to be merged.

        If `near` names a non-null key column, only the min/max range of `df` on it is read.
        """
        stored = self.read_near(table, df, [near]) if near else self.read(table)
        stored = join_null_safe(stored, df.select(*table.key), table.key, "left_semi")
        return stored.unionByName(df, allowMissingColumns=True)

    def commit(
        self,
        changes: Mapping[StoredTable, DataFrame],
        replace: bool = False,
        batch_id: int | None = None,
    ) -> None:
        """Apply `changes` atomically.

        Args:
            replace: Overwrite the contents of each table instead of upserting or appending.
            batch_id: The streaming batch that these changes complete.
        """
        version = self._manifest["version"] + 1

        @inheritable_thread_target(self._spark)
        def stage_table(table: StoredTable) -> tuple[str, list[str]]:
            retained_ids = (
                [] if replace else self._manifest["loads"].get(table.name, [])
            )
            load_ids = [*retained_ids, self._write(table, changes[table], version)]
            return table.name, self._merge_recent(table, load_ids, version)

        with ThreadPoolExecutor() as pool:
            loads = dict(pool.map(stage_table, changes))
        manifest = {
            "version": version,
            "batch_id": self.last_batch_id if batch_id is None else batch_id,
            "tables": self._manifest["tables"]
            | {table.name: asdict(table) for table in changes},
            "loads": self._manifest["loads"] | loads,
        }
        (self._manifests / f"{version:012d}.json").create_text(
            json.dumps(manifest, indent=1)
        )
        self._manifest = manifest

    def _write(self, table: StoredTable, df: DataFrame, version: int) -> str:
        load_id = f"{version:012d}-{uuid.uuid4().hex}"
        columns = [
            col(f.name).cast(f.dataType) for f in StructType.fromDDL(table.schema)
        ]
        tombstone_cols = [TOMBSTONE] if TOMBSTONE in df.columns else []
        writer = df.select(*columns, *tombstone_cols).write.partitionBy(
            *table.partition_by
        )
        writer.parquet(f"{self._root.uri}/{table.name}/load={load_id}")
        return load_id

    def _merge(
        self, table: StoredTable, load_ids: list[str], predicate: Column | None
    ) -> DataFrame:
        """Merge the given loads, keeping each key's rows from the latest load that contains it."""
        table_path = f"{self._root.uri}/{table.name}"

        def scan_loads(selected_ids: list[str]) -> DataFrame:
            reader = self._spark.read.schema(
                f"{table.schema}, {TOMBSTONE} boolean, load string"
            )
            paths = [f"{table_path}/load={load_id}" for load_id in selected_ids]
            scanned = reader.option("basePath", table_path).parquet(*paths)
            return scanned if predicate is None else scanned.where(predicate)

        df = scan_loads(load_ids)
        if table.key and len(load_ids) > 1:
            # Skip the first load here: it is usually by far the largest and supersedes no other.
            version = substring_index("load", "-", 1).cast("bigint")
            latest_versions = (
                scan_loads(load_ids[1:])
                .groupBy(*table.key)
                .agg(F.max(version).alias("_newest"))
            )
            if table.position:
                df = join_skewed_by_count(
                    df, latest_versions, table.key, table.position, "left"
                )
            else:
                df = join_null_safe(df, latest_versions, table.key, "left")
            df = df.where(version == coalesce("_newest", version))
        return df.select(*StructType.fromDDL(table.schema).names, TOMBSTONE)

    def _merge_recent(
        self, table: StoredTable, load_ids: list[str], version: int
    ) -> list[str]:
        """Compact recent small loads when compaction is due, to limit read amplification."""
        version_span = 1
        while version % (version_span * _MERGE_EVERY) == 0:
            version_span *= _MERGE_EVERY
        table_path = self._root / table.name

        def should_compact(load_id: str) -> bool:
            is_recent = int(load_id.partition("-")[0]) > version - version_span
            return (
                is_recent
                and (table_path / f"load={load_id}").size_bytes() < _SETTLED_BYTES
            )

        recent_ids = (
            sorted(takewhile(should_compact, reversed(load_ids)))
            if version_span > 1
            else []
        )
        if len(recent_ids) < 2:
            return load_ids
        compacted_id = self._write(table, self._merge(table, recent_ids, None), version)
        return [*load_ids[: -len(recent_ids)], compacted_id]


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read a table stored under a job's output root, such as a history or quarantine table."""
    store = Store(spark, root)
    tables = store.tables()
    if table not in tables:
        raise LookupError(f"{root} has no table {table!r}, only {sorted(tables)}")
    return store.read(tables[table])


def unused_loads(spark: SparkSession, root: str) -> DataFrame:
    """List the load folders under an output root that were superseded or never committed.

    They can be removed while no job is writing to the root or reading from it.
    """
    folder = regexp_extract("object_key", r"^[^/]+/load=[^/]+", 0).alias("folder")
    return (
        list_objects(spark, root)
        .groupBy(folder)
        .agg(F.sum("size_bytes").alias("size_bytes"))
        .where(~col("folder").isin("", *Store(spark, root).folders()))
    )
