"""Maintain one catalog row per CI artifact from overlapping listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, min_by, struct

from loadgate.plans.slices import range_predicates
from loadgate.sinks.store import Store, StoredTable
from loadgate.sources.artifacts import downloads, read_artifacts
from loadgate.sources.tables import Tables
from loadgate.storage import checkpoint_to_storage, scratch_folder

# `last_seen` and `last_listing_id` identify the listing that supplied the current state.
ARTIFACT_CATALOG = StoredTable(
    "artifact_catalog",
    "artifact_id bigint, name string, size_bytes bigint, expired boolean, first_seen timestamp, "
    "last_seen timestamp, listings bigint, downloaded boolean, last_listing_id bigint",
    key=("artifact_id",),
)
# Skipped listings are recorded with a non-null `error`.
LOADED_LISTINGS = StoredTable("loaded_listings", "listing_id bigint, error string")

_STATE_COLUMNS = ("name", "size_bytes", "expired")


def _to_catalog_rows(entries: DataFrame) -> DataFrame:
    """Build one catalog row per listing and artifact, keeping the first of any duplicates."""
    return (
        entries.where(col("artifact_id").isNotNull())
        .groupBy("artifact_id", "listing_id", "fetched_at")
        .agg(min_by(struct(*_STATE_COLUMNS), "pos").alias("state"))
        .select(
            "artifact_id",
            "state.*",
            col("fetched_at").alias("first_seen"),
            col("fetched_at").alias("last_seen"),
            col("listing_id").alias("last_listing_id"),
            lit(1).alias("listings"),
            lit(True).alias("newly_seen"),
        )
    )


def _merge_listings(store: Store, listings: DataFrame, archives: DataFrame) -> None:
    new_listings = listings.join(store.read(LOADED_LISTINGS), "listing_id", "left_anti")
    entries = checkpoint_to_storage(read_artifacts(new_listings))
    download_flags = downloads(archives).select(
        "artifact_id", lit(True).alias("fetched")
    )
    updates = _to_catalog_rows(entries).unionByName(
        download_flags, allowMissingColumns=True
    )
    was_downloaded = count_if("downloaded") > 0
    has_download = count_if("fetched") > 0
    upserts = (
        store.with_stored(ARTIFACT_CATALOG, updates)
        .groupBy("artifact_id")
        .agg(
            F.max(struct("last_seen", "last_listing_id", *_STATE_COLUMNS)).alias(
                "newest"
            ),
            F.min("first_seen").alias("first_seen"),
            F.sum("listings").alias("listings"),
            (was_downloaded | has_download).alias("downloaded"),
            (bool_or("newly_seen") | (has_download & ~was_downloaded)).alias("changed"),
        )
        .where(col("changed") & col("listings").isNotNull())
        .select("*", "newest.*")
    )
    loaded_listings = entries.where(col("error").isNotNull() | (col("pos") == 0))
    store.commit({ARTIFACT_CATALOG: upserts, LOADED_LISTINGS: loaded_listings})


def upsert_artifact_catalog(
    listings: DataFrame, archives: DataFrame, output_root: str, loads: int = 1
) -> DataFrame:
    """Upsert each artifact's latest state and download status into `artifact_catalog`.

    The latest listing containing an artifact determines its state, including nulls, regardless of
    merge order. Artifacts missing from later listings are retained, and reprocessing a listing is
    a no-op.
    """
    store = Store(listings.sparkSession, output_root)
    for batch_predicate in range_predicates(listings, "listing_id", loads):
        _merge_listings(store, listings.where(batch_predicate), archives)
    return store.read(ARTIFACT_CATALOG).drop("last_listing_id")


def upsert_artifact_catalog_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return upsert_artifact_catalog(
        tables.listings, tables.archives, scratch_folder(spark), loads=3
    )
