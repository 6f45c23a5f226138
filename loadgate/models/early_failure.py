"""Predict from a run's first seconds whether it will exceed the server error limit.

A run that has already exceeded it needs no model. For the others, a logistic regression uses early
errors, the expected remaining traffic, and how often the suite's earlier runs exceeded the limit.
The model is stored as two plain tables, so scoring is a column expression.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    log1p,
    map_from_arrays,
    when,
)

from loadgate.functions.gate import is_failed, is_server_error
from loadgate.functions.load_plan import get_plan_setting
from loadgate.functions.numbers import zero_if_null
from loadgate.functions.times import HOUR, seconds_between, time_block
from loadgate.limits import DEFAULT_LIMITS, GateLimits
from loadgate.operators import folds
from loadgate.operators.history import RUN_ORDER
from loadgate.operators.joins import join_run_columns
from loadgate.operators.ordered import with_running_aggregates
from loadgate.sinks.store import Store, StoredTable
from loadgate.sources.tables import Tables
from loadgate.storage import checkpoint_to_storage, scratch_folder

FAILURE_MODEL = StoredTable(
    "failure_model",
    "training_runs bigint, opening_s int, codes array<string>, max_5xx int, intercept double, "
    "weights map<string, double>",
)
SUITE_FAILURE_HISTORY = StoredTable(
    "suite_records", "suite string, past_runs bigint, past_breaks bigint"
)

_RIDGE_PENALTY = 0.01
# Distributed floating-point sums vary in their last bits; round to keep the output deterministic.
_DIGITS = 6


def _features() -> dict[str, Column]:
    past_breaches = zero_if_null("past_breaks")
    past_runs = zero_if_null("past_runs")
    return {
        "server_errors": col("early_5xx").cast("double"),
        "other_failures": log1p("early_other"),
        "traffic_ahead": log1p(col("early_samples") * col("openings_ahead")),
        "suite_odds": log((past_breaches + 0.5) / (past_runs - past_breaches + 1.5)),
    }


def _early_window_counts(
    samples: DataFrame, runs: DataFrame, early_window_s: int, limits: GateLimits
) -> DataFrame:
    """Return early-window counts and the whole-run `broke_limit` flag for each run with samples."""
    is_early = seconds_between("started_at", "ts") < early_window_s
    is_counted_5xx = is_server_error(limits).eqNullSafe(True)
    counts = (
        join_run_columns(samples, runs.select("run_id", "started_at"))
        .groupBy("run_id")
        .agg(
            (count_if(is_counted_5xx) > limits.max_5xx).alias("broke_limit"),
            count_if(is_early).alias("early_samples"),
            count_if(is_early & is_counted_5xx).alias("early_5xx"),
            count_if(is_early & ~is_counted_5xx & is_failed()).alias("early_other"),
        )
    )
    remaining_windows = greatest(
        get_plan_setting("duration_s") / early_window_s - 1, lit(0.0)
    )
    return counts.join(
        runs.select("suite", *RUN_ORDER, remaining_windows.alias("openings_ahead")),
        "run_id",
    )


def _train(
    training: DataFrame, store: Store, early_window_s: int, limits: GateLimits
) -> None:
    features = _features()
    is_undecided = col("early_5xx") <= limits.max_5xx
    training_runs, undecided_runs, breaches = training.agg(
        count("*"), count_if(is_undecided), count_if(is_undecided & col("broke_limit"))
    ).first()
    if 0 < breaches < undecided_runs:
        examples = training.where(is_undecided).select(
            col("broke_limit").cast("double").alias("label"),
            array_to_vector(array(*features.values())).alias("features"),
        )
        lr_model = LogisticRegression(regParam=_RIDGE_PENALTY).fit(examples)
        intercept = lr_model.intercept
        weights = lr_model.coefficients.toArray().tolist()
    else:
        intercept = math.log((breaches + 1) / (undecided_runs - breaches + 1))
        weights = [0.0] * len(features)
    model = training.sparkSession.range(1, numPartitions=1).withColumns(
        {
            "training_runs": lit(training_runs),
            "opening_s": lit(early_window_s),
            "codes": lit(list(limits.codes)),
            "max_5xx": lit(limits.max_5xx),
            "intercept": lit(intercept),
            "weights": map_from_arrays(lit(list(features)), lit(weights)),
        }
    )
    suite_history = training.groupBy("suite").agg(
        count("*").alias("past_runs"), count_if("broke_limit").alias("past_breaks")
    )
    store.commit(
        {FAILURE_MODEL: model, SUITE_FAILURE_HISTORY: suite_history}, replace=True
    )


def _score(early_counts: DataFrame, store: Store) -> DataFrame:
    model = store.read(FAILURE_MODEL).first()
    logit = model.intercept + sum(
        model.weights[name] * x for name, x in _features().items()
    )
    probability = (
        when(lit(model.training_runs == 0), 0.5)
        .when(col("early_5xx") > model.max_5xx, 1.0)
        .otherwise(F.round(1 / (1 + exp(-logit)), _DIGITS))
    )
    return early_counts.join(store.read(SUITE_FAILURE_HISTORY), "suite", "left").select(
        "run_id", "suite", "broke_limit", probability.alias("probability")
    )


def score_early_failure(
    samples: DataFrame, runs: DataFrame, model_root: str
) -> DataFrame:
    """Score runs, finished or in progress, with the model stored by `early_failure_model`."""
    store = Store(samples.sparkSession, model_root)
    model = store.read(FAILURE_MODEL).first()
    if model is None:
        raise FileNotFoundError(f"no early failure model is stored in {model_root}")
    limits = GateLimits(codes=tuple(model.codes), max_5xx=model.max_5xx)
    return _score(_early_window_counts(samples, runs, model.opening_s, limits), store)


def early_failure_model(
    samples: DataFrame,
    runs: DataFrame,
    output_root: str,
    early_window_s: int = 30,
    limits: GateLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Train and store the early failure model, and score each suite's held-out last run."""
    early_counts = with_running_aggregates(
        checkpoint_to_storage(
            _early_window_counts(samples, runs, early_window_s, limits)
        ),
        ["suite"],
        RUN_ORDER,
        time_block("started_at", HOUR),
        before={
            "past_runs": folds.count(),
            "past_breaks": folds.count(col("broke_limit")),
        },
        after={"later_runs": folds.count()},
    )
    early_counts = checkpoint_to_storage(early_counts)
    is_held_out = col("later_runs").isNull()
    store = Store(samples.sparkSession, output_root)
    _train(early_counts.where(~is_held_out), store, early_window_s, limits)
    return _score(
        early_counts.where(is_held_out).drop("past_runs", "past_breaks"), store
    )


def early_failure_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return early_failure_model(tables.samples, tables.runs, scratch_folder(spark))
