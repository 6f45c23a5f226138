"""Separate run-wide slowdowns from label-specific ones using Tukey's median polish.

The log of each p90 is decomposed into a series effect and a run effect. Medians make the run effect
follow the majority of labels, so it does not mask a single regressed label.

Suites share no runs or series. Suites with a small row count are fitted in batches within tasks,
after one shuffle. Larger ones get the same fit from distributed exact medians.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, log, try_divide

from loadgate.operators.history import SERIES_KEYS, series_points
from loadgate.operators.joins import hash_salt, join_skewed
from loadgate.operators.percentiles import group_median
from loadgate.sources.tables import Tables
from loadgate.storage import checkpoint_to_storage, materialize_parquet

_POINT_COLUMNS = ("suite", "run_id", "label", "p90_ms")
_FITTED_DDL = (
    "suite string, run_id bigint, label string, p90_ms double, series_effect double, "
    "run_effect double"
)
_MEDIAN_BLOCK_WIDTH = 0.001


def _fit_per_group(points: DataFrame, num_tasks: int, iterations: int) -> DataFrame:
    def fit_median_polish(batch: pa.Table) -> pa.Table:
        codes = {
            name: batch[name].combine_chunks().dictionary_encode().indices.to_numpy()
            for name in ("suite", "label", "run_id")
        }
        log_p90 = pd.Series(np.log(batch["p90_ms"].to_numpy()))
        series_ids = log_p90.groupby([codes["suite"], codes["label"]]).ngroup()
        run_effect = 0.0
        for _ in range(iterations):
            series_effect = (
                (log_p90 - run_effect).groupby(series_ids).transform("median")
            )
            run_effect = (
                (log_p90 - series_effect).groupby(codes["run_id"]).transform("median")
            )
        fitted = batch.select(_POINT_COLUMNS).append_column(
            "series_effect", pa.array(series_effect)
        )
        return fitted.append_column("run_effect", pa.array(run_effect))

    bucketed = points.withColumn("bundle", hash_salt("suite", salts=num_tasks))
    return bucketed.groupBy("bundle").applyInArrow(fit_median_polish, _FITTED_DDL)


def _fit_distributed(points: DataFrame, iterations: int) -> DataFrame:
    fitted = points.withColumn("run_effect", lit(0.0))
    steps = (
        (SERIES_KEYS, "series_effect", "run_effect"),
        (["run_id"], "run_effect", "series_effect"),
    )
    for by, effect, other_effect in steps * iterations:
        residual = log("p90_ms") - col(other_effect)
        medians = group_median(fitted, by, residual, effect, _MEDIAN_BLOCK_WIDTH)
        salt = hash_salt("run_id", "label")
        fitted = materialize_parquet(
            join_skewed(fitted.drop(effect), medians, by, salt)
        )
    return fitted


def run_slowdown_factors(
    runs: DataFrame,
    summaries: DataFrame,
    iterations: int = 10,
    points_per_task: int = 250_000,
) -> DataFrame:
    """Decompose each p90 into its label's baseline, a run-wide factor and a label-specific factor.

    A high `run_factor` indicates a slow environment; a high `own_factor` indicates a slow label.
    """
    if iterations < 1:
        raise ValueError(f"the fit needs at least one sweep, got {iterations}")
    points = checkpoint_to_storage(
        series_points(runs, summaries).select(*_POINT_COLUMNS)
    )
    suite_sizes = points.groupBy("suite").count()
    num_points, max_suite_size = (
        suite_sizes.agg(F.sum("count"), F.max("count")).fillna(1).first()
    )
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(math.ceil(num_points / points_per_task), parallelism)
    if max_suite_size <= points_per_task:
        fitted = _fit_per_group(points, num_tasks, iterations)
    else:
        with_sizes = join_skewed(points, suite_sizes, ["suite"], hash_salt("run_id"))
        is_large = col("count") > points_per_task
        small, large = (
            with_sizes.where(condition).drop("count")
            for condition in (~is_large, is_large)
        )
        fitted = _fit_per_group(small, num_tasks, iterations).unionByName(
            _fit_distributed(large, iterations)
        )
    typical_ms = exp("series_effect")
    run_factor = exp("run_effect")
    return fitted.select(
        *_POINT_COLUMNS,
        typical_ms.alias("typical_ms"),
        run_factor.alias("run_factor"),
        try_divide("p90_ms", typical_ms * run_factor).alias("own_factor"),
    )


def run_slowdown_factors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return run_slowdown_factors(tables.runs, tables.summaries)
