"""Score document quality with regularised quadratic discriminant analysis (Friedman, 1989)."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    crc32,
    exp,
    lit,
    monotonically_increasing_id,
    struct,
)

from loadgate.llm.frames import KeySalter, read_table, checkpoint_and_cleanup
from loadgate.llm.gaussians import (
    factorise_covariance,
    mean_and_covariance,
    moment_sums,
    quantize,
    squared_mahalanobis,
)
from loadgate.llm.text_counts import text_counts, text_statistics

_MIN_VARIANCE = 1e-4
_FOLDS = 5
_MIN_GOOD_SCORE = 0.3


@dataclass(frozen=True)
class ClassDensity:
    """Gaussian density for one class, with its covariance factorised once at fit time."""

    mean: list[float]
    whitener: list[float]
    log_det: float

    def as_column(self) -> Column:
        return struct(
            lit(self.mean).alias("mean"), lit(self.whitener).alias("whitener")
        )


@dataclass(frozen=True)
class Discriminant:
    """Prior log-odds of label 1, plus the densities of labels 0 and 1 if both were observed."""

    prior_log_odds: float
    densities: tuple[ClassDensity, ...] = ()

    def with_score(self, features_df: DataFrame) -> DataFrame:
        """Add `score`, the probability of label 1 given a row's `statistics`."""
        log_odds = lit(self.prior_log_odds)
        for sign, name, density in zip((-1, 1), ("_bad", "_good"), self.densities):
            features_df = features_df.withColumn(name, density.as_column())
            n_dims = len(density.mean)
            distance = squared_mahalanobis(
                "statistics", f"{name}.mean", f"{name}.whitener", n_dims
            )
            log_odds -= sign * (distance + density.log_det) / 2
        return features_df.withColumn("score", 1 / (1 + exp(-log_odds))).drop(
            "_bad", "_good"
        )


def _feature_columns() -> list[Column]:
    return [quantize(value) for value in text_statistics(col("counts")).values()]


def extract_features(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and `statistics`, a feature vector computed from its full text."""
    counts_df = docs.select("doc_id", text_counts("text").alias("counts"))
    return counts_df.select("doc_id", array(*_feature_columns()).alias("statistics"))


def fit_discriminant(
    train_df: DataFrame, pooling: float = 0.05, shrinkage: float = 0.05
) -> Discriminant:
    """Fit the model on all rows of `train_df`, which have `statistics` and a `label` of 0 or 1.

    Only the moment sums of the two classes are collected to the driver.

    Args:
        pooling: Weight of the pooled covariance when blended with each class's covariance.
        shrinkage: Strength of the subsequent shrinkage towards the pooled covariance's diagonal.
    """
    n_dims = len(_feature_columns())
    moments = dict(
        train_df.groupBy("label").agg(moment_sums("statistics", n_dims)).take(2)
    )
    counts = [moments[label][0] if label in moments else 0 for label in (0, 1)]
    prior_log_odds = math.log((counts[1] + 1) / (counts[0] + 1))
    if not all(counts):
        return Discriminant(prior_log_odds)

    estimates = [mean_and_covariance(moments[label], n_dims) for label in (0, 1)]
    pooled = np.average(
        [covariance for _, covariance in estimates], axis=0, weights=counts
    )
    diagonal = np.diag(shrinkage * pooled.diagonal() + _MIN_VARIANCE)

    def build_density(mean: np.ndarray, covariance: np.ndarray) -> ClassDensity:
        blended = (1 - pooling) * covariance + pooling * pooled
        whitener, log_det = factorise_covariance((1 - shrinkage) * blended + diagonal)
        return ClassDensity(mean.tolist(), whitener.tolist(), log_det)

    return Discriminant(
        prior_log_odds, tuple(build_density(*estimate) for estimate in estimates)
    )


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on `labels` and return a `score` from 0 to 1 per row of `docs`, using only its text.

    Null text is treated as empty. Duplicate rows all count in training and get the same score.
    Other columns are ignored, and empty input returns an empty result. Unless both classes have
    examples, every score is the smoothed fraction of label 1 (0.5 if there are no examples).

    Args:
        labels: `doc_id` and `quality` (0 or 1). Other values, null ids and documents with
            conflicting labels are ignored.
    """
    features_df = checkpoint_and_cleanup(extract_features(docs))
    valid_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("highest"))
        .where(col("label") == col("highest"))
    )
    salter = KeySalter(
        features_df.groupBy("doc_id").agg(count("*").alias("n_rows")), ["doc_id"]
    )
    numbered = features_df.withColumn("row_no", monotonically_increasing_id())
    train_df = salter.scatter(numbered, ["row_no"]).join(
        salter.replicate(valid_labels), salter.on
    )
    return fit_discriminant(train_df).with_score(features_df).select("doc_id", "score")


def score_quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents, holding out one fifth of them from training."""
    held_out = (crc32(col("doc_id").cast("string")) % _FOLDS).eqNullSafe(0)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return score_quality(read_table(spark, data_dir, "documents"), labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= _MIN_GOOD_SCORE).cast("int").alias("predicted"),
    )
