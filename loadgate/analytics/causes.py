"""Root-cause reports for run-to-run changes where latency metrics alone would be misleading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, exp, log1p, struct, when

from loadgate.functions.numbers import zero_if_null
from loadgate.operators.history import consecutive_pairs, join_run_pairs
from loadgate.operators.joins import hash_salt, join_skewed
from loadgate.sources.tables import Tables
from loadgate.storage import materialize_parquet


def _join_previous_run(
    runs: DataFrame, label_stats: DataFrame, value_col: str
) -> DataFrame:
    """Pair each label's `value_col` with that of the suite's previous run in `label_stats`."""
    run_pairs = consecutive_pairs(
        runs.join(label_stats.select("run_id").distinct(), "run_id")
    )
    return join_run_pairs(label_stats, run_pairs, ["label"], value_col)


def latency_attribution(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Decompose the change in each run's mean response time into speed and traffic mix effects.

    A run can slow down overall even if no label did, by calling slow labels more often.
    Following Kitagawa (1955), a label's `speed_effect_ms` is the change in its mean weighted by its
    average share, and its `mix_effect_ms` is the change in its share weighted by its average mean.
    Summed over a run's labels, they equal the total change. A label present in only one run counts
    as a mix effect.

    Samples without a valid duration are excluded. Rows are not deduplicated.
    """
    label_stats = materialize_parquet(
        samples.where(col("elapsed_ms") >= 0)
        .groupBy("run_id", "label")
        .agg(count("*").alias("samples"), avg("elapsed_ms").alias("avg_ms"))
    )
    run_totals = label_stats.groupBy("run_id").agg(F.sum("samples").alias("total"))
    metrics = struct((col("samples") / col("total")).alias("share"), "avg_ms")
    shares = join_skewed(label_stats, run_totals, ["run_id"], hash_salt("label"))
    old_share = zero_if_null("previous.share")
    new_share = zero_if_null("current.share")
    old_mean = coalesce("previous.avg_ms", "current.avg_ms")
    new_mean = coalesce("current.avg_ms", "previous.avg_ms")
    return _join_previous_run(
        runs, materialize_parquet(shares.withColumn("figures", metrics)), "figures"
    ).select(
        "run_id",
        "label",
        "previous_run_id",
        old_share.alias("share_previous"),
        new_share.alias("share_current"),
        col("previous.avg_ms").alias("avg_previous"),
        col("current.avg_ms").alias("avg_current"),
        ((new_mean - old_mean) * (old_share + new_share) / 2).alias("speed_effect_ms"),
        ((new_share - old_share) * (old_mean + new_mean) / 2).alias("mix_effect_ms"),
    )


def response_size_changes(
    runs: DataFrame, samples: DataFrame, factor: float = 2.0
) -> DataFrame:
    """Compare the size of each label's successful responses with the previous run.

    An error page or empty list returned with status 200 is fast and passes the gate; this report
    flags it as SHRUNK. GREW may explain a regression. GREW requires a `size_ratio` above `factor`,
    and SHRUNK one below `1 / factor`. Sizes are geometric means of `bytes + 1`, which limits the
    influence of very large outliers.
    """
    sizes = materialize_parquet(
        samples.where(col("success") & (col("bytes") >= 0))
        .groupBy("run_id", "label")
        .agg(exp(avg(log1p("bytes"))).alias("size"))
    )
    ratio = col("current") / col("previous")
    finding = (
        when(ratio > factor, "GREW")
        .when(ratio < 1 / factor, "SHRUNK")
        .otherwise("SIMILAR")
    )
    return (
        _join_previous_run(runs, sizes, "size")
        .where(ratio.isNotNull())
        .select(
            "run_id",
            "label",
            "previous_run_id",
            (col("previous") - 1).alias("bytes_previous"),
            (col("current") - 1).alias("bytes_current"),
            ratio.alias("size_ratio"),
            finding.alias("finding"),
        )
    )


def latency_attribution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return latency_attribution(tables.runs, tables.samples)


def response_size_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return response_size_changes(tables.runs, tables.samples)
