"""Cluster labels by median latency, tail and failure rate so similar endpoints can share limits."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, get, lit, log1p, stddev_pop, struct

from loadgate.operators import folds
from loadgate.operators.history import SERIES_KEYS
from loadgate.operators.percentiles import group_percentiles
from loadgate.operators.samples import suite_durations
from loadgate.sources.tables import Tables
from loadgate.storage import checkpoint_to_storage

_PROFILES_PER_TASK = 250_000
_MIN_TASKS = 4
# K-means can converge to a poor local optimum, so restart until it explains this variance ratio.
_TARGET_EXPLAINED_VARIANCE = 0.5
_MAX_STARTS = 8


def label_profiles(
    samples: DataFrame, runs: DataFrame, min_samples: int = 30
) -> DataFrame:
    """Compute the median, p90 and failure rate per suite and label across all runs."""
    durations = suite_durations(samples.where(col("elapsed_ms") >= 0), runs, "label")
    counts = {"samples": folds.total("samples"), "failed": folds.total("failed")}
    return (
        group_percentiles(
            durations,
            SERIES_KEYS,
            {"p50_ms": 50, "p90_ms": 90},
            counts,
            weight="samples",
        )
        .where(col("samples") >= min_samples)
        .withColumn("failure_share", col("failed") / col("samples"))
        .drop(*counts)
    )


def _standardize(profiles: DataFrame) -> tuple[DataFrame, int]:
    """Add `features` with mean 0 and variance 1; also return their total sum of squares."""
    raw = [log1p("p50_ms"), log1p("p90_ms") - log1p("p50_ms"), col("failure_share")]
    moments = [struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in raw]
    count, *stats = profiles.agg(F.count("*"), *moments).first()
    scaled = [
        (x - mean) / sigma for x, (mean, sigma, varies) in zip(raw, stats) if varies
    ]
    # K-means initialization samples by row position, so partitioning and row order must depend
    # only on the data.
    partitioned = profiles.repartition(
        max(count // _PROFILES_PER_TASK, _MIN_TASKS), *SERIES_KEYS
    )
    features = array_to_vector(array(*scaled).cast("array<double>"))
    points = partitioned.sortWithinPartitions(*SERIES_KEYS).withColumn(
        "features", features
    )
    return points, count * len(scaled)


def _fit_best_kmeans(
    points: DataFrame, num_clusters: int, total_sum_squares: int
) -> KMeansModel:
    models = []
    for seed in range(_MAX_STARTS):
        models.append(KMeans(k=num_clusters, seed=seed, maxIter=100).fit(points))
        if (
            models[-1].summary.trainingCost
            <= (1 - _TARGET_EXPLAINED_VARIANCE) * total_sum_squares
        ):
            break
    return min(models, key=lambda model: model.summary.trainingCost)


def label_profile_clusters(
    samples: DataFrame, runs: DataFrame, num_clusters: int = 5, min_samples: int = 30
) -> DataFrame:
    """Cluster each suite's labels by median latency, tail latency and failure rate.

    Clusters are numbered from 0, fastest first.
    """
    points, total_sum_squares = _standardize(
        checkpoint_to_storage(label_profiles(samples, runs, min_samples))
    )
    if total_sum_squares == 0:
        return points.drop("features").withColumn("cluster_id", lit(0))
    model = _fit_best_kmeans(points, num_clusters, total_sum_squares)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    assigned = model.transform(points).withColumn(
        "cluster_id", get(cluster_ids, "prediction")
    )
    return assigned.drop("features", "prediction")


def label_profile_clusters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return label_profile_clusters(tables.samples, tables.runs)
