"""Minimum-covariance-determinant (MCD) estimation for any number of cohorts, without sampling.

Estimates are initialised from medians and interquartile ranges, then refined by concentration steps
(Rousseeuw and Van Driessen, 1999), which refit on the rows nearest to the current estimate. Each
step is one aggregation. Tasks sum moments per cohort and narrow distance band, so no single node
has to hold all rows of a cohort or all cohorts of a corpus.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    hypot,
    lit,
    log1p,
    percentile,
    sqrt,
    struct,
)

from loadgate.llm.frames import broadcast_or_salted_join, checkpoint_and_cleanup
from loadgate.llm.gaussians import (
    chi_square_cdf,
    chi_square_quantile,
    factorise_covariance,
    mean_and_covariance,
    moment_sums,
    squared_mahalanobis,
)

# Every row also belongs to this cohort, whose estimate is used to stabilise those of small cohorts.
_POOLED_COHORT = 0
# Row count at which a cohort's own estimate and the pooled estimate are weighted equally.
_HALF_SHRINKAGE_ROWS = 50
_BANDS_PER_LOG_UNIT = 16
_NORMAL_IQR = 1.349
_ESTIMATE_DDL = (
    "_cohort long, n double, mean array<double>, covariance array<double>, "
    "whitener array<double>, log_det double"
)


@dataclass(frozen=True)
class CohortModels:
    """Location and scatter estimates per `_cohort`, for vectors of dimension `size`."""

    estimates: DataFrame
    n_cohorts: int
    size: int

    def with_distance(self, df: DataFrame) -> DataFrame:
        """Add `_distance`, the Mahalanobis distance of `_vector` (null for unknown cohorts)."""
        models = self.estimates.select(
            "_cohort", struct("mean", "whitener").alias("_model")
        )
        n_values = self.n_cohorts * (self.size + 1) ** 2
        joined = broadcast_or_salted_join(
            df, models, ["_cohort"], n_values, ["_vector"]
        )
        squared_dist = squared_mahalanobis(
            "_vector", "_model.mean", "_model.whitener", self.size
        )
        return joined.withColumn("_distance", sqrt(squared_dist)).drop("_model")


def _initial_estimates(df: DataFrame, min_stddevs: Sequence[float]) -> DataFrame:
    dims = range(len(min_stddevs))
    quartiles = [percentile(col("_vector")[i], [0.25, 0.5, 0.75]) for i in dims]
    stddevs = [
        hypot((quartile[2] - quartile[0]) / _NORMAL_IQR, min_stddev)
        for quartile, min_stddev in zip(quartiles, min_stddevs)
    ]
    diagonal = [1 / stddevs[i] if i == j else lit(0.0) for i in dims for j in dims]
    return df.groupBy("_cohort").agg(
        array(*(quartile[1] for quartile in quartiles)).alias("mean"),
        array(*diagonal).alias("whitener"),
    )


def _build_estimate_row(
    cohort: int, n: float, mean: np.ndarray, covariance: np.ndarray
) -> tuple:
    return cohort, n, mean, covariance.ravel(), *factorise_covariance(covariance)


def _run_concentration_step(
    df: DataFrame, models: CohortModels, min_stddevs: Sequence[float], support: float
) -> DataFrame:
    n_dims = models.size
    # Corrects the downward bias in covariance caused by trimming the tails of Gaussian data.
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, n_dims), n_dims + 2
    )

    def fit_on_support(bands: pd.DataFrame) -> pd.DataFrame:
        moments = np.stack(bands.sort_values("band")["moments"].to_list())
        counts = moments[:, 0]
        n_support = np.ceil(support * counts.sum())
        band_weights = np.clip(
            (n_support - (np.cumsum(counts) - counts)) / counts, 0, 1
        )
        mean, scatter = mean_and_covariance(band_weights @ moments, n_dims)
        covariance = consistency_factor * scatter + np.diag(np.square(min_stddevs))
        return pd.DataFrame(
            [_build_estimate_row(bands["_cohort"][0], counts.sum(), mean, covariance)]
        )

    band = floor(log1p("_distance") * _BANDS_PER_LOG_UNIT).alias("band")
    return (
        models.with_distance(df)
        .groupBy("_cohort", band)
        .agg(moment_sums("_vector", n_dims).alias("moments"))
        .groupBy("_cohort")
        .applyInPandas(fit_on_support, _ESTIMATE_DDL)
    )


def _shrink_to_pool(
    pool: dict, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    def shrink_estimate(row: dict) -> tuple:
        weight = row["n"] ** 2 / (row["n"] ** 2 + _HALF_SHRINKAGE_ROWS**2)
        mean, covariance = (
            weight * row[field] + (1 - weight) * np.array(pool[field])
            for field in ("mean", "covariance")
        )
        return _build_estimate_row(
            row["_cohort"], row["n"], mean, covariance.reshape(len(mean), -1)
        )

    for batch in batches:
        yield pd.DataFrame(map(shrink_estimate, batch.to_dict("records")))


def fit_cohorts(
    df: DataFrame,
    min_stddevs: Sequence[float],
    support: float = 0.75,
    tolerance: float = 0.01,
    max_steps: int = 20,
) -> CohortModels:
    """Fit a regularised MCD estimate to each cohort.

    Args:
        df: Rows with a non-zero long `_cohort` and a `_vector` of values produced by `quantize`.
            It is read once per step, so it should be checkpointed.
        min_stddevs: Minimum standard deviation of each dimension. Keeps the covariance non-singular
            when a dimension is constant or most rows are duplicates.
        support: Fraction of each cohort used for its estimate. The rest may be arbitrary outliers.
        tolerance: Stop once the row-weighted mean log-determinant changes by less than this.
    """
    n_dims = len(min_stddevs)
    cohort_ids = explode(array("_cohort", lit(_POOLED_COHORT)))
    exploded_df = df.select(cohort_ids.alias("_cohort"), "_vector")
    estimates = checkpoint_and_cleanup(_initial_estimates(exploded_df, min_stddevs))
    n_cohorts = estimates.count()
    if not n_cohorts:
        return CohortModels(estimates, 0, n_dims)

    objective = float("inf")
    for _ in range(max_steps):
        models = CohortModels(estimates, n_cohorts, n_dims)
        estimates = checkpoint_and_cleanup(
            _run_concentration_step(exploded_df, models, min_stddevs, support)
        )
        previous = objective
        objective = estimates.selectExpr("sum(n * log_det) / sum(n)").first()[0]
        if abs(previous - objective) < tolerance:
            break
    pooled_estimate = estimates.where(col("_cohort") == _POOLED_COHORT).first().asDict()
    regularised = estimates.mapInPandas(
        partial(_shrink_to_pool, pooled_estimate), _ESTIMATE_DDL
    )
    return CohortModels(regularised, n_cohorts, n_dims)
