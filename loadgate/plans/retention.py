"""Reduce request logs for long-term storage by deduplicating, downsampling or building digests."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from loadgate.functions.gate import is_failed, is_server_error
from loadgate.functions.numbers import zero_if_null
from loadgate.functions.times import utc_day, utc_month
from loadgate.limits import DEFAULT_LIMITS, GateLimits
from loadgate.operators import folds, tasks
from loadgate.operators.joins import join_null_safe, log_block
from loadgate.operators.percentiles import group_percentiles
from loadgate.operators.samples import count_distinct_lines, top_lines
from loadgate.schemas import TABLE_SCHEMAS
from loadgate.sinks.store import Store, StoredTable
from loadgate.sources.tables import Tables
from loadgate.storage import scratch_folder, materialize_parquet

_SAMPLES_DDL = TABLE_SCHEMAS["request_samples"]
COMPACT_SAMPLES = StoredTable(
    "compact_samples", f"{_SAMPLES_DDL}, day date", partition_by=("day",)
)
DOWNSAMPLED_SAMPLES = StoredTable(
    "thinned_samples", f"{_SAMPLES_DDL}, weight double", key=("run_id",)
)
LATENCY_DIGESTS = StoredTable(
    "latency_digests",
    "run_id bigint, suite string, month date, digest array<struct<bin int, samples bigint>>",
    key=("run_id",),
)

# Digest bins grow by 1 percent, as in DDSketch (Masson et al., 2019). A bin's centre is within half
# a percent of all its values, and 4,400 bins cover every 64-bit duration.
_BIN_GROWTH = 1.01
_ZERO_BIN = -1


def _deduplicate_by_day(samples: DataFrame) -> DataFrame:
    """Deduplicate rows and cluster them by day in log order, with one shuffle and one sort.

    A small day stays in one task, and so in one file. A large day is salted into as many
    partitions as it needs. The salt is derived from the log block, so duplicates stay co-located.
    """
    num_salts = ceil(count("*") / tasks.ROWS_PER_TASK).alias("_parts")
    day_counts = materialize_parquet(
        samples.groupBy("day").agg(count("*").alias("lines"), num_salts)
    )
    large_days = broadcast(day_counts.where(col("_parts") > 1).drop("lines"))
    salt = zero_if_null(pmod(xxhash64("run_id", log_block()), col("_parts")))
    salted = (
        join_null_safe(samples, large_days, ["day"], "left")
        .withColumn("_part", salt)
        .drop("_parts")
    )
    salted = tasks.spread(
        salted, day_counts.agg(F.sum("lines")).first()[0] or 0, "day", "_part"
    )
    sort_cols = ["day", "run_id", "sample_seq"]
    value_cols = [salted[name] for name in samples.columns if name not in sort_cols]
    window = Window.partitionBy(*sort_cols, "_part").orderBy(*value_cols)
    return (
        tasks.deduplicate_by_window(salted, window)
        .sortWithinPartitions(*sort_cols)
        .drop("_part")
    )


def compact_sample_history(samples: DataFrame, output_root: str) -> DataFrame:
    """Rewrite the request history without duplicate rows, partitioned by UTC day.

    Replaces `compact_samples` atomically. Returns a manifest per run and day that reconciles the
    row counts in the written files with the input row counts.
    """
    day = utc_day("ts").alias("day")
    deduplicated = _deduplicate_by_day(samples.withColumn("day", day))
    store = Store(samples.sparkSession, output_root)
    store.commit({COMPACT_SAMPLES: deduplicated}, replace=True)

    input_rows = samples.select("run_id", day, lit(True).alias("is_input"))
    rows_read = count("is_input")
    rows_kept = count("sample_seq")
    return (
        store.read(COMPACT_SAMPLES)
        .unionByName(input_rows, allowMissingColumns=True)
        .groupBy("run_id", "day")
        .agg(
            rows_read.alias("rows_read"),
            rows_kept.alias("rows_kept"),
            (rows_read - rows_kept).alias("copies_removed"),
            F.min("sample_seq").alias("first_seq"),
            F.max("sample_seq").alias("last_seq"),
            zero_if_null(F.sum("bytes")).alias("bytes_received"),
        )
    )


def thin_sample_logs(
    samples: DataFrame,
    output_root: str,
    per_label: int = 20,
    seed: int = 0,
    limits: GateLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Write every failure and a weighted random sample of the other rows to `thinned_samples`.

    Selects the `per_label` rows with the lowest hash for each run and label, so sampling is uniform
    and deterministic across task retries. Weights sum to the number of distinct rows.
    """
    if per_label < 1:
        raise ValueError(f"per_label must be at least 1, got {per_label}")
    group_cols = ["run_id", "label"]
    is_failure = (is_failed() | is_server_error(limits)).eqNullSafe(True)
    failures = samples.where(is_failure).distinct().withColumn("weight", lit(1.0))
    non_failures = samples.where(~is_failure)
    hash_order = [xxhash64(lit(seed), "run_id", "sample_seq")]
    sampled = top_lines(non_failures, group_cols, hash_order, per_label)
    sampled = join_null_safe(
        sampled, count_distinct_lines(non_failures, group_cols, "lines"), group_cols
    )
    sampled = sampled.withColumn(
        "weight", col("lines") / least("lines", lit(per_label))
    )
    store = Store(samples.sparkSession, output_root)
    store.commit(
        {DOWNSAMPLED_SAMPLES: failures.unionByName(sampled.select(*failures.columns))}
    )
    return store.read(DOWNSAMPLED_SAMPLES).select(
        "run_id",
        "sample_seq",
        "ts",
        "label",
        "response_code",
        "success",
        "elapsed_ms",
        "weight",
    )


def latency_digests(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Build a mergeable, bounded-size digest of the non-negative durations in each recorded run."""
    elapsed = col("elapsed_ms")
    log_bin = ceil(log(elapsed) / math.log(_BIN_GROWTH))
    return (
        samples.where(elapsed >= 0)
        .groupBy("run_id", when(elapsed > 0, log_bin).otherwise(_ZERO_BIN).alias("bin"))
        .agg(count("*").alias("samples"))
        .groupBy("run_id")
        .agg(sort_array(collect_list(struct("bin", "samples"))).alias("digest"))
        .join(
            runs.select("run_id", "suite", utc_month("started_at").alias("month")),
            "run_id",
        )
    )


def digest_percentiles(digests: DataFrame) -> DataFrame:
    """Compute pooled p50, p90 and p99 per suite and month, plus an all-time rollup (null month)."""
    bin_centre = F.pow(lit(_BIN_GROWTH), "bin") * 2 / (1 + _BIN_GROWTH)
    bins = (
        digests.withColumn("month", explode(array("month", lit(None))))
        .select("suite", "month", posexplode("digest"))
        .select("suite", "month", "pos", "col.*")
        .withColumn(
            "centre_ms", when(col("bin") == _ZERO_BIN, 0.0).otherwise(bin_centre)
        )
    )
    return group_percentiles(
        bins,
        ["suite", "month"],
        {"p50_ms": 50, "p90_ms": 90, "p99_ms": 99},
        {"runs": folds.count(col("pos") == 0), "samples": folds.total("samples")},
        value="centre_ms",
        weight="samples",
    )


def merged_suite_percentiles(
    samples: DataFrame, runs: DataFrame, output_root: str
) -> DataFrame:
    """Upsert a latency digest per run, then compute suite percentiles from the digests alone.

    Digests from earlier calls remain in `latency_digests`, so their source logs can be deleted.
    """
    store = Store(samples.sparkSession, output_root)
    store.commit({LATENCY_DIGESTS: latency_digests(samples, runs)})
    return digest_percentiles(store.read(LATENCY_DIGESTS))


def compact_sample_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return compact_sample_history(
        Tables(spark, data_dir).samples, scratch_folder(spark)
    )


def thin_sample_logs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return thin_sample_logs(Tables(spark, data_dir).samples, scratch_folder(spark))


def merged_suite_percentiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return merged_suite_percentiles(tables.samples, tables.runs, scratch_folder(spark))
