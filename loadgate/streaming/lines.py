"""Streaming jobs that count each log line exactly once, despite duplicate or late delivery.

Deduplication state is a stored bitmap table with one bit per line. That is far smaller than one
state store entry per line, which would have to be retained indefinitely without a watermark.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    broadcast,
    col,
    collect_list,
    flatten,
    get,
    lit,
    sequence,
    sort_array,
    when,
)

from loadgate.functions.gate import is_failed, is_server_error, strict_verdict
from loadgate.functions.numbers import zero_if_null, percent
from loadgate.limits import DEFAULT_LIMITS, GateLimits
from loadgate.operators.joins import is_broadcastable
from loadgate.operators.ordered import top_n_per_group
from loadgate.operators.samples import bitmap_bit_mask, bitmap_word_index
from loadgate.schemas import TABLE_SCHEMAS
from loadgate.sinks.store import Store, StoredTable
from loadgate.sources.tables import Tables
from loadgate.storage import checkpoint_to_storage, scratch_folder
from loadgate.streaming.feeds import replay
from loadgate.streaming.runtime import TableChanges, LiveJob

# Each micro-batch appends the bitmap words for the lines it contains.
SEEN_LINES = StoredTable("seen_lines", "run_id bigint, word bigint, lines bigint")
LANDED_SAMPLES = StoredTable("landed_samples", TABLE_SCHEMAS["request_samples"])
LIVE_VERDICTS = StoredTable(
    "live_verdicts",
    "run_id bigint, samples bigint, failed bigint, error_pct double, total_5xx bigint, "
    "run_verdict string, abort_seq bigint, first_errors array<bigint>",
    key=("run_id",),
)

_BITMAP_KEYS = ["run_id", "word"]
_VERDICT_INPUT_COLUMNS = ("run_id", "sample_seq", "success", "response_code")


def _build_line_bitmaps(batch: DataFrame, **conditions: Column) -> DataFrame:
    """Aggregate the batch into `lines` bitmap words, plus one bitmap per named condition."""
    bitmap_aggs = [
        bit_or(when(cond, bitmap_bit_mask())).alias(name)
        for name, cond in conditions.items()
    ]
    bitmaps = batch.groupBy("run_id", bitmap_word_index()).agg(
        bit_or(bitmap_bit_mask()).alias("lines"), *bitmap_aggs
    )
    return checkpoint_to_storage(bitmaps.fillna(0))


def _with_seen_bitmap(bitmaps: DataFrame, store: Store) -> DataFrame:
    """Add a `seen` bitmap to each word, marking the lines processed by earlier batches."""
    stored_by_word = store.read_near(SEEN_LINES, bitmaps, _BITMAP_KEYS).groupBy(
        *_BITMAP_KEYS
    )
    return bitmaps.join(
        stored_by_word.agg(bit_or("lines").alias("seen")), _BITMAP_KEYS, "left"
    ).fillna(0)


def stream_sample_ingest(samples: DataFrame) -> LiveJob:
    """Append each line of a request stream to `landed_samples` exactly once."""

    def build_changes(batch: DataFrame, store: Store) -> TableChanges:
        bitmaps = _build_line_bitmaps(batch)
        overlaps = _with_seen_bitmap(bitmaps, store).where(
            col("lines").bitwiseAND(col("seen")) != 0
        )
        new_samples = (
            batch.select("*", bitmap_word_index())
            .join(
                broadcast(overlaps) if is_broadcastable(bitmaps) else overlaps,
                _BITMAP_KEYS,
                "left",
            )
            .where(zero_if_null("seen").bitwiseAND(bitmap_bit_mask()) == 0)
        )
        return {
            LANDED_SAMPLES: new_samples.select(*batch.columns).distinct(),
            SEEN_LINES: bitmaps,
        }

    return LiveJob(samples, LANDED_SAMPLES, build_changes)


def stream_live_verdict(
    samples: DataFrame, limits: GateLimits = DEFAULT_LIMITS
) -> LiveJob:
    """Maintain a running strict verdict for every run in `live_verdicts`.

    `abort_seq` is the line whose server error exceeded the limit, after which the run could no
    longer pass. Late data can move it earlier, so the run's `first_errors` are stored with it.
    """
    abort_threshold = limits.max_5xx + 1
    conditions = {
        "samples": lit(True),
        "failed": is_failed(),
        "total_5xx": is_server_error(limits),
    }
    new_bits = {name: col(name).bitwiseAND(bitwise_not("seen")) for name in conditions}
    word_seqs = sequence(col("word") * 64, col("word") * 64 + 63)
    error_seqs = F.filter(
        word_seqs, lambda _, bit: bit_get(new_bits["total_5xx"], bit) == 1
    )
    earliest_errors = F.slice(
        sort_array(flatten(collect_list("first_errors"))), 1, abort_threshold
    )

    def build_changes(batch: DataFrame, store: Store) -> TableChanges:
        bitmaps = checkpoint_to_storage(
            _with_seen_bitmap(_build_line_bitmaps(batch, **conditions), store)
        )
        counts = bitmaps.select(
            "run_id", *[bit_count(new_bits[name]).alias(name) for name in conditions]
        )
        error_bitmaps = top_n_per_group(
            bitmaps.where(new_bits["total_5xx"] != 0),
            ["run_id"],
            ["word"],
            abort_threshold,
        )
        first_errors = error_bitmaps.select("run_id", error_seqs.alias("first_errors"))
        verdicts = (
            store.with_stored(LIVE_VERDICTS, counts, near="run_id")
            .unionByName(first_errors, allowMissingColumns=True)
            .groupBy("run_id")
            .agg(
                *[F.sum(name).alias(name) for name in conditions],
                earliest_errors.alias("first_errors")
            )
            .withColumn("error_pct", percent("failed", "samples"))
            .withColumn("run_verdict", strict_verdict("error_pct", "total_5xx", limits))
            .withColumn("abort_seq", get("first_errors", abort_threshold - 1))
        )
        return {LIVE_VERDICTS: verdicts, SEEN_LINES: bitmaps}

    return LiveJob(
        samples.select(*_VERDICT_INPUT_COLUMNS), LIVE_VERDICTS, build_changes
    )


def stream_sample_ingest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = replay(Tables(spark, data_dir), "request_samples")
    return stream_sample_ingest(samples).run(scratch_folder(spark))


def stream_live_verdict_query(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = replay(Tables(spark, data_dir), "request_samples", _VERDICT_INPUT_COLUMNS)
    return stream_live_verdict(samples).run(scratch_folder(spark)).drop("first_errors")
