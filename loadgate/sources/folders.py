"""Read folders of files into DataFrames with the same schemas as the stored tables.

Subfolders and empty files are included. A missing path raises an error.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract,
    xxhash64,
)

from loadgate.sources.objects import Paths, list_files, with_content

# An input file is named `<run_id>_<file_id>.<ext>` or `<run_id>.<ext>`, or is in folder `<run_id>`.
# A name that ends in a timestamp belongs to a published summary and does not identify the run.
_IDS_IN_NAME = r"/([0-9]+)(?:_(?!(?:19|20)[0-9]{12}(?![0-9]))([0-9]+))?(?:\.[^/]*)?\z"
_RUN_IN_FOLDER = r"/([0-9]+)/[^/]*\z"
_ARCHIVE_PATH = r"/(artifacts/[0-9]+/zip)(?:\.[^/]*)?\z"


def delivery_metadata_columns(
    path_col: str = "path", mtime_col: str = "last_modified"
) -> list[Column]:
    """Derive the `file_id`, `run_id` and `arrived_at` columns for a delivered file.

    If the name has no file ID, a hash of the path and modification time is used. It is stable across
    reads and changes when the file is rewritten. `run_id` is null if the path does not contain one.
    """

    def extract_id(pattern: str, group: int) -> Column:
        return regexp_extract(path_col, pattern, group).try_cast("bigint")

    return [
        coalesce(extract_id(_IDS_IN_NAME, 2), xxhash64(path_col, mtime_col)).alias(
            "file_id"
        ),
        coalesce(extract_id(_IDS_IN_NAME, 1), extract_id(_RUN_IN_FOLDER, 1)).alias(
            "run_id"
        ),
        col(mtime_col).alias("arrived_at"),
    ]


def with_text(files: DataFrame) -> DataFrame:
    """Add the `content` of the file at each row's `path`, read as UTF-8."""
    text = make_valid_utf8(col("content").cast("string"))
    return with_content(files).withColumn("content", text)


def read_deliveries(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read whole text files with the `summary_files` schema. For logs, see `read_log_files`."""
    return with_text(list_files(spark, paths)).select(
        *delivery_metadata_columns(), "content"
    )


def read_statistics(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read whole JSON documents with the `statistics_docs` schema."""
    files = read_deliveries(spark, paths)
    return files.withColumnsRenamed({"file_id": "doc_id", "content": "body"})


def read_archives(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read downloaded archives, regardless of extension, with the `report_archives` schema.

    Paths ending in `artifacts/<id>/zip` are trimmed to that suffix so they join to artifact
    listings. Other archives keep their full path.
    """
    artifact_path = nullif(regexp_extract("path", _ARCHIVE_PATH, 1), lit(""))
    return with_content(list_files(spark, paths)).select(
        coalesce(artifact_path, "path").alias("archive_path"),
        col("last_modified").alias("fetched_at"),
        lit(200).alias("http_status"),
        "content",
    )
