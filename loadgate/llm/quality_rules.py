"""Reject documents that are too short, too repetitive, or outliers by language and source."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, struct, to_json, when, xxhash64

from loadgate.llm.frames import quoted, read_table, checkpoint_and_cleanup
from loadgate.llm.gaussians import chi_square_quantile, quantize
from loadgate.llm.robust_covariance import CohortModels, fit_cohorts
from loadgate.llm.text_counts import text_counts, text_statistics

# Features used for outlier detection, each with its minimum standard deviation. Length is excluded
# because very long texts are rare but not low quality.
_RESOLUTION = {
    "word_length": 0.05,
    "symbols": 0.025,
    "capitals": 0.04,
    "digits": 0.08,
    "punctuation": 0.04,
    "short_words": 0.05,
    "repeated_words": 0.15,
    "repeated_lines": 0.2,
}
_REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    Attributes:
        cohort: Grouping columns, with one model fitted per group. Null is a valid group key.
        support: Fraction of each cohort used to fit its model.
        false_alarm_rate: Expected rejection rate for documents with normally distributed features.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    cohort: tuple[str, ...] = ("lang", "source")
    support: float = 0.75
    false_alarm_rate: float = 1e-6

    @property
    def max_distance(self) -> float:
        return chi_square_quantile(1 - self.false_alarm_rate, len(_RESOLUTION)) ** 0.5


def _with_quality_metrics(
    docs: DataFrame, passthrough: Column, rules: QualityRules
) -> DataFrame:
    cohort = xxhash64(to_json(struct(*rules.cohort))).bitwiseOR(1)
    counts_df = docs.select(
        passthrough, cohort.alias("_cohort"), text_counts("text").alias("counts")
    )
    counts = col("counts")
    statistics = text_statistics(counts)
    too_short = counts["n_words"] < rules.min_words
    too_repetitive = (
        100 * counts["n_repeat_words"] > rules.max_repeat_percent * counts["n_words"]
    )
    return counts_df.withColumns(
        {
            "_vector": array(*(quantize(statistics[name]) for name in _RESOLUTION)),
            "base_failed": too_short | too_repetitive,
        }
    )


def _fit_cohort_models(metrics_df: DataFrame, rules: QualityRules) -> CohortModels:
    passed_df = metrics_df.where(~col("base_failed"))
    return fit_cohorts(passed_df, list(_RESOLUTION.values()), rules.support)


def _with_verdict(
    metrics_df: DataFrame, models: CohortModels, rules: QualityRules
) -> DataFrame:
    passes = when(col("base_failed"), False).otherwise(
        col("_distance") <= rules.max_distance
    )
    return models.with_distance(metrics_df).withColumn("kept", passes)


def quality_verdicts(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return a pass/fail verdict per row of `docs`, with the underlying counts and `distance`.

    Texts that are too short (including null or empty) or too repetitive are marked `base_failed`
    and have a null distance. The rest are used to fit a minimum-covariance-determinant estimate per
    cohort, and are marked `kept` if their Mahalanobis distance from it is within the threshold.

    Each row is evaluated on its own text, so ids may be null or duplicated. Duplicate rows all
    count in the fit and get the same verdict. Other columns are ignored, and empty input returns
    an empty result.
    """
    metrics_df = checkpoint_and_cleanup(
        _with_quality_metrics(docs, col("doc_id"), rules)
    )
    return _with_verdict(
        metrics_df, _fit_cohort_models(metrics_df, rules), rules
    ).select(
        "doc_id",
        *(f"counts.{name}" for name in _REPORTED_COUNTS),
        "base_failed",
        "kept",
        when(~col("base_failed"), col("_distance")).alias("distance"),
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `quality_verdicts`, with all columns unchanged.

    Text counts are computed twice to avoid shuffling the text in a join with the verdicts.
    """
    metrics_df = _with_quality_metrics(
        docs, struct(*map(quoted, docs.columns)).alias("row"), rules
    )
    models = _fit_cohort_models(
        checkpoint_and_cleanup(metrics_df.select("_cohort", "_vector", "base_failed")),
        rules,
    )
    return _with_verdict(metrics_df, models, rules).where("kept").select("row.*")


def quality_verdicts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_verdicts(read_table(spark, data_dir, "documents"))
