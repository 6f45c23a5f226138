"""Batch and streaming readers for stored CI artifact API responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    get,
    lit,
    posexplode_outer,
    size,
    split,
    transform,
    when,
)

from loadgate.functions.json_text import (
    json_boolean,
    json_integer,
    json_list,
    json_string,
)
from loadgate.sources.parsing import is_http_ok, spread, with_json, with_parsed
from loadgate.sources.tables import Tables

# Name under which the CI workflow uploads a load test's report.
REPORT_ARTIFACT = "jmeter-html-reports"


def archive_path(artifact_id_col: str) -> Column:
    """Build the storage path of an artifact's downloaded archive."""
    return concat(lit("artifacts/"), col(artifact_id_col).cast("string"), lit("/zip"))


def downloads(archives: DataFrame) -> DataFrame:
    """Return `artifact_id` and `downloaded_at` per successful download, without reading content."""
    artifact_id = get(split("archive_path", "/"), 1).try_cast("bigint")
    return (
        archives.withColumn("artifact_id", artifact_id)
        .where(is_http_ok() & (archive_path("artifact_id") == col("archive_path")))
        .select("artifact_id", col("fetched_at").alias("downloaded_at"))
    )


def _parse_listings(listings: DataFrame, artifact_name: str) -> DataFrame:
    """Add the raw `artifacts`, `chosen_pos` (index of the first name match, or -1), and `error`."""
    parsed = with_json(spread(listings), "_body", when(is_http_ok(), col("body")))
    parsed = with_parsed(parsed, artifacts=json_list(col("_body"), "artifacts"))
    artifact_names = transform(
        "artifacts", lambda artifact: json_string(artifact, "name")
    )
    return parsed.withColumns(
        {
            "chosen_pos": (array_position(artifact_names, artifact_name) - 1).cast(
                "int"
            ),
            "error": when(~is_http_ok(), "HTTP_ERROR")
            .when(col("artifacts").isNull(), "NO_LIST")
            .when(size("artifacts") == 0, "EMPTY_LIST"),
        }
    )


def read_artifacts(
    listings: DataFrame, artifact_name: str = REPORT_ARTIFACT
) -> DataFrame:
    """Flatten artifact listings to one row per artifact, flagging the report to fetch.

    A listing without entries produces one row, with `error` HTTP_ERROR, NO_LIST or EMPTY_LIST.
    """
    artifact = col("artifact")
    return (
        _parse_listings(listings, artifact_name)
        .select("*", posexplode_outer("artifacts").alias("pos", "artifact"))
        .select(
            "listing_id",
            "fetched_at",
            "pos",
            json_integer(artifact, "id").alias("artifact_id"),
            json_string(artifact, "name").alias("name"),
            json_integer(artifact, "size_in_bytes").alias("size_bytes"),
            json_boolean(artifact, "expired").alias("expired"),
            coalesce(col("pos") == col("chosen_pos"), lit(False)).alias("is_chosen"),
            "error",
        )
    )


def first_artifact(
    listings: DataFrame, artifact_name: str = REPORT_ARTIFACT
) -> DataFrame:
    """Return each listing's `error` and the `artifact_id` of its first exact name match.

    The ID is null if nothing matches or the first match has no ID; later matches are ignored.
    """
    parsed = _parse_listings(listings, artifact_name)
    return with_parsed(parsed, chosen=get("artifacts", "chosen_pos")).select(
        "listing_id",
        "run_id",
        "fetched_at",
        json_integer(col("chosen"), "id").alias("artifact_id"),
        "error",
    )


def read_artifacts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_artifacts(Tables(spark, data_dir).listings).drop("fetched_at")
