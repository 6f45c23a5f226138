"""Group labels that repeatedly regress together on one host, which suggests a shared backend.

An occasion is a (host, UTC day) pair. Two series are linked if they regress on at least two of the
same occasions, which forms a 4-cycle in the bipartite graph of series and occasions. Cycles are
enumerated from their highest-degree node (Chiba and Nishizeki, 1985). This finds every link
without generating all pairs of series for a high-degree occasion, or all pairs of occasions for a
high-degree series.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    reverse,
    sequence,
    struct,
    xxhash64,
)

from loadgate.functions.gate import is_regression
from loadgate.functions.times import utc_day
from loadgate.limits import DEFAULT_LIMITS, GateLimits
from loadgate.operators.components import connected_components
from loadgate.operators.history import series_deviations
from loadgate.operators.joins import hash_salt, join_skewed
from loadgate.sources.tables import Tables
from loadgate.storage import checkpoint_to_storage

# Series (suite, label) and occasions (host, day) share one node schema.
_NODE = "struct<is_series: boolean, scope: string, name: string>"
# Paths through a node are spread across tasks, with one salt bucket per this many of its edges.
_EDGES_PER_SALT = 4096


def _find_regressions(
    runs: DataFrame, summaries: DataFrame, limits: GateLimits
) -> DataFrame:
    """Return the distinct (`series`, `occasion`) pairs that have a regression."""
    series = struct(lit(True), "suite", "label").cast(_NODE)
    occasion = struct(lit(False), "target_host", utc_day("started_at")).cast(_NODE)
    return (
        series_deviations(runs, summaries)
        .where(is_regression("deviation_pct", limits) & col("target_host").isNotNull())
        .select(series.alias("series"), occasion.alias("occasion"))
        .distinct()
    )


def _ranked_edges(regressions: DataFrame) -> DataFrame:
    """Return candidate cycle edges in both directions, with `struct(degree, node)` endpoints."""
    edges = regressions
    for side in ("series", "occasion"):
        degrees = (
            regressions.groupBy(side)
            .agg(count("*").alias("degree"))
            .where("degree > 1")
        )
        rank = struct("degree", col(side).alias("node"))
        ranks = degrees.select(side, rank.alias(f"_{side}"))
        edges = join_skewed(edges, ranks, [side], hash_salt("series", "occasion"))
    endpoints = array("_series", "_occasion")
    return edges.select(
        inline(arrays_zip(endpoints, reverse(endpoints))).alias("middle", "end")
    )


def _build_series_links(regressions: DataFrame) -> DataFrame:
    """Return pairs of series that give the same connected components as the full set of links."""
    edges = checkpoint_to_storage(_ranked_edges(regressions))
    endpoint_keys = ["top", "end"]
    num_salts = ceil(col("middle.degree") / _EDGES_PER_SALT)
    # Two-hop paths top - middle - end, where `top` is the highest-ranked node.
    paths = (
        edges.withColumnRenamed("end", "top")
        .where(col("middle") < col("top"))
        .withColumn("salt", pmod(xxhash64("top"), num_salts) + 1)
        .join(
            edges.withColumn("salt", explode(sequence(lit(1), num_salts))),
            ["middle", "salt"],
        )
        .where(col("end") < col("top"))
    )
    cycles = checkpoint_to_storage(
        paths.groupBy(*endpoint_keys)
        .agg(F.min("middle").alias("hub"), count("*").alias("paths"))
        .where(col("paths") > 1)
    )
    connects_series = col("top.node.is_series")
    direct_links = cycles.where(connects_series).select("top.node", "end.node")
    # Series sharing two occasions form a clique; a star gives the same connectivity.
    star_links = join_skewed(
        paths.where(~connects_series), cycles, endpoint_keys, hash_salt("middle")
    )
    return direct_links.union(star_links.select("middle.node", "hub.node")).toDF(
        "one", "other"
    )


def co_regression_groups(
    runs: DataFrame, summaries: DataFrame, limits: GateLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Group the labels that regress together, directly or transitively.

    A group is identified by its smallest member. A label without links forms a singleton group.
    """
    regressions = checkpoint_to_storage(_find_regressions(runs, summaries, limits))
    members = (
        regressions.groupBy(col("series").alias("node"))
        .agg(count("*").alias("occasions"))
        .join(connected_components(_build_series_links(regressions)), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    group_sizes = members.groupBy("component").agg(count("*").alias("group_size"))
    return join_skewed(members, group_sizes, ["component"], hash_salt("node")).select(
        col("node.scope").alias("suite"),
        col("node.name").alias("label"),
        "occasions",
        col("component.scope").alias("group_suite"),
        col("component.name").alias("group_label"),
        "group_size",
    )


def co_regression_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return co_regression_groups(tables.runs, tables.summaries)
