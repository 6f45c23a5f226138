"""Multivariate normal models: moment aggregation in Spark and distances as column expressions."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr, rint


def quantize(value: Column) -> Column:
    """Round to a multiple of 1/256 so that sums of products do not depend on summation order."""
    return rint(value * 256) / 256


def moment_sums(vector_col: str, dim: int) -> Column:
    """Aggregate an array column into its row count, element sums and pairwise product sums."""
    terms = ["1D", *(f"{vector_col}[{i}]" for i in range(dim))]
    sum_exprs = (
        f"sum({terms[i]} * {terms[j]})" for i, j in zip(*np.tril_indices(dim + 1))
    )
    return expr(f"array({', '.join(sum_exprs)})")


def mean_and_covariance(
    moments: Sequence[float], dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the maximum-likelihood estimates from the `moment_sums` of at least one row."""
    lower = np.zeros((dim + 1, dim + 1))
    lower[np.tril_indices(dim + 1)] = np.divide(moments, moments[0])
    moment_matrix = lower + np.tril(lower, -1).T
    mean = moment_matrix[1:, 0]
    return mean, moment_matrix[1:, 1:] - np.outer(mean, mean)


def factorise_covariance(covariance: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the flattened inverse Cholesky factor and the log-determinant of the covariance."""
    factor = np.linalg.cholesky(covariance)
    return np.linalg.inv(factor).ravel(), 2 * float(np.log(factor.diagonal()).sum())


def squared_mahalanobis(
    vector_col: str, mean_col: str, whitening_col: str, dim: int
) -> Column:
    """Compute the squared Mahalanobis distance from array columns.

    `whitening_col` holds the flattened whitening matrix from `factorise_covariance`.
    """

    def whiten_component(i: int) -> str:
        return " + ".join(
            f"{whitening_col}[{i * dim + j}] * ({vector_col}[{j}] - {mean_col}[{j}])"
            for j in range(i + 1)
        )

    return expr(" + ".join(f"pow({whiten_component(i)}, 2)" for i in range(dim)))


def chi_square_cdf(x: float, dof: int) -> float:
    """Compute the chi-square CDF using the power series of the incomplete gamma function."""
    shape, half_x = dof / 2, x / 2
    return sum(
        math.exp((shape + k) * math.log(half_x) - half_x - math.lgamma(shape + k + 1))
        for k in range(100 + int(x))
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        if chi_square_cdf(mid, dof) < probability:
            low = mid
        else:
            high = mid
    return high
