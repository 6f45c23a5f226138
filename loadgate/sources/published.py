"""Read published summaries and resolve their run IDs.

A published object key does not include the run ID, so publishing records the mapping in the
`published_keys` table under the same root.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, xxhash64

from loadgate.sinks.store import Store, StoredTable
from loadgate.sources.csv_files import parse_summaries
from loadgate.sources.folders import delivery_metadata_columns, with_text
from loadgate.sources.objects import Paths, list_files, resolve_locations
from loadgate.storage import Location

PUBLISHED_KEYS = StoredTable(
    "published_keys",
    "object_key string, listing_id bigint, run_id bigint",
    key=("object_key",),
)


def published_runs(spark: SparkSession, root: Location) -> DataFrame:
    """Return `path`, `object_key`, `listing_id` and `run_id` for objects published under `root`."""
    keys = Store(spark, root.uri).read(PUBLISHED_KEYS)
    return keys.withColumn(
        "path", concat(lit(f"{root.uri.rstrip('/')}/"), "object_key")
    )


def read_summary_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read delivered or published summary files or directories into the `summary_files` schema."""
    files = list_files(spark, paths).select("path", *delivery_metadata_columns())
    folders = {
        parent.uri: parent
        for loc in resolve_locations(spark, paths)
        for parent in loc.with_parents()
    }
    for folder in folders.values():
        if not folder.is_file() and (folder / PUBLISHED_KEYS.name).exists():
            run_lookup = published_runs(spark, folder).select(
                "path", col("run_id").alias("recorded")
            )
            files = files.join(run_lookup, "path", "left")
            files = files.withColumn("run_id", coalesce("recorded", "run_id")).drop(
                "recorded"
            )
    return with_text(files).drop("path")


def read_summaries(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read summary files or directories and parse them with `parse_summaries`."""
    return parse_summaries(read_summary_files(spark, paths))


def read_chosen_summaries(files: DataFrame) -> DataFrame:
    """Parse the summaries listed by `path` and `run_id`, using the path's hash as `file_id`."""
    metadata_columns = {
        "file_id": xxhash64("path"),
        "arrived_at": lit(None).cast("timestamp"),
    }
    return parse_summaries(
        with_text(files.select("path", "run_id")).withColumns(metadata_columns)
    )
