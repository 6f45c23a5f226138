"""List and read stored objects on the executors.

Spark's file sources hold the whole listing on the driver, cannot read a computed set of keys, and
skip empty files. This module lists each level of a directory tree in parallel and includes empty
files. Only metadata and temporary files, such as `_SUCCESS` and hidden files, are excluded.
"""

import re
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    substr,
    timestamp_millis,
)

from loadgate.storage import Location, checkpoint_to_storage

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Paths = str | Sequence[str]

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_IGNORED_FILE_PATTERN = re.compile(
    r"\..*|.*\._COPYING_"
    r"|_(SUCCESS|temporary|metadata|common_metadata|spark_metadata|manifests|checkpoint)"
)
_ENTRY_DDL = "path string, size_bytes bigint, modified_ms bigint"
_ENTRY_TYPE = pa.struct(
    {"path": pa.string(), "size_bytes": pa.int64(), "modified_ms": pa.int64()}
)
_BATCH_BYTES = 16 << 20


def path_opener() -> Callable[[str], tuple[FileSystem, str]]:
    """Return a function that resolves a URI to an Arrow file system (cached per store) and path."""
    filesystem_cache = {}

    def resolve_uri(uri: str) -> tuple[FileSystem, str]:
        scheme, authority, path = re.fullmatch(
            r"(?s)(\w+):(?://([^/]*))?(.*)", uri
        ).groups("")
        store_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        if store_uri not in filesystem_cache:
            filesystem_cache[store_uri] = FileSystem.from_uri(store_uri)
        filesystem, base_path = filesystem_cache[store_uri]
        return filesystem, base_path.rstrip("/") + path

    return resolve_uri


def _list_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List the entries that match each prefix, non-recursively. Subfolder paths end in a slash."""
    resolve_uri = path_opener()
    for prefix in (prefix for batch in batches for prefix in batch[0].to_pylist()):
        folder, _, name_prefix = prefix.rpartition("/")
        filesystem, path = resolve_uri(f"{folder}/")
        if filesystem.get_file_info(path).type != FileType.Directory:
            continue
        entries = [
            (
                (f"{folder}/{info.base_name}", info.size, info.mtime_ns // 1_000_000)
                if info.is_file
                else (f"{folder}/{info.base_name}/", None, None)
            )
            for info in filesystem.get_file_info(FileSelector(path))
            if info.base_name.startswith(name_prefix)
            and not _IGNORED_FILE_PATTERN.fullmatch(info.base_name)
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(entries, _ENTRY_TYPE))


def _repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition across all cores regardless of data size, as each row costs a storage request."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, "path")


def _to_file_rows(entries: DataFrame) -> DataFrame:
    last_modified = timestamp_millis("modified_ms").alias("last_modified")
    return entries.where(isnotnull("size_bytes")).select(
        "path", "size_bytes", last_modified
    )


def list_prefixes(prefixes: DataFrame) -> DataFrame:
    """List `path`, `size_bytes` and `last_modified` for the files under a column of URI prefixes.

    Prefixes are matched literally. No folder outside them is visited, and no file is opened.
    """
    levels = [
        checkpoint_to_storage(prefixes.toDF("path").mapInArrow(_list_level, _ENTRY_DDL))
    ]
    while (folders := levels[-1].where(isnull("size_bytes")).select("path")).count():
        levels.append(
            checkpoint_to_storage(
                _repartition_across_cores(folders).mapInArrow(_list_level, _ENTRY_DDL)
            )
        )
    return _to_file_rows(reduce(DataFrame.union, levels))


def _literal_rows(spark: SparkSession, values: Sequence[str]) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        explode(lit(values).cast("array<string>"))
    )


def resolve_locations(spark: SparkSession, paths: Paths) -> list[Location]:
    """Resolve file or folder paths to locations, raising `FileNotFoundError` if any is missing."""
    locations = [
        Location(spark, path) for path in ([paths] if isinstance(paths, str) else paths)
    ]
    for location in locations:
        if not location.exists():
            raise FileNotFoundError(location.uri)
    return locations


def list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """List the given files and all files under the given folders, in the `list_prefixes` schema."""
    locations = resolve_locations(spark, paths)
    files = [location.uri for location in locations if location.is_file()]
    folders = [
        f"{location.uri.rstrip('/')}/"
        for location in locations
        if location.uri not in files
    ]
    listings = (
        [list_prefixes(_literal_rows(spark, folders))] if folders or not files else []
    )
    if files:
        prefix_matches = _literal_rows(spark, files).mapInArrow(_list_level, _ENTRY_DDL)
        listings.append(
            _to_file_rows(prefix_matches).where(col("path").isin(files)).distinct()
        )
    return reduce(DataFrame.union, listings)


def list_objects(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """List key, size and modification time for files under `root` whose key starts with `prefix`.

    The prefix is a literal string, not a folder or pattern. Folders outside it are not visited.
    """
    base_uri = f"{resolve_locations(spark, root)[0].uri.rstrip('/')}/"
    invalid_segments = {"", ".", ".."} & set(prefix.split("/")[:-1])
    files = list_prefixes(
        _literal_rows(spark, [] if invalid_segments else [base_uri + prefix])
    )
    key = substr("path", lit(len(base_uri) + 1)).alias("object_key")
    return files.select(key, "size_bytes", "last_modified")


def _read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    resolve_uri = path_opener()
    for batch in batches:
        contents, buffered_bytes = [], 0
        for files_read, uri in enumerate(batch["path"].to_pylist(), 1):
            filesystem, path = resolve_uri(uri)
            with filesystem.open_input_file(path) as stream:
                contents.append(stream.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BATCH_BYTES or files_read == len(batch):
                batch_slice = batch.slice(files_read - len(contents), len(contents))
                yield batch_slice.append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def with_content(files: DataFrame) -> DataFrame:
    """Add the binary `content` of the file at each row's `path`."""
    schema = files.withColumn("content", lit(None).cast("binary")).schema
    return _repartition_across_cores(files).mapInArrow(_read_contents, schema)
