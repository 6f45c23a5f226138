"""Mix sources to target weights, in shards that are as well shuffled as one global permutation.

Each source forms a stream of documents in hash order, repeated as needed and truncated at its
target word count. The stream is split into blocks, and the block count is the source's exact quota.
A binary tree distributes the quotas across shards, with a multivariate hypergeometric draw at each
node. Each shard gets a range of each source's permuted blocks and shuffles their documents locally.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    xxhash64,
)

from loadgate.llm.batches import segment_offsets, segment_ids
from loadgate.llm.frames import (
    WORD_PATTERN,
    KeySalter,
    digest,
    quoted,
    read_table,
    checkpoint_and_cleanup,
)

Source = str | None
WeightFunction = Callable[[Sequence[Source]], Mapping[Source, float]]

# The mix plan is a small table with one row per source. This bounds what is collected and broadcast.
_MAX_SOURCES = 100_000
# NumPy's hypergeometric sampler requires a population below one billion.
_MAX_BLOCKS = 900_000_000


@dataclass(frozen=True)
class MixOptions:
    """Size and layout options for a mix.

    Attributes:
        volume: Target word count of the mix, as a multiple of the total input word count.
        max_epochs: Maximum number of times a document can be sampled.
        block_words: Words per block. Increased if there would be over 900 million blocks.
    """

    volume: float = 1.5
    max_epochs: int = 2
    block_words: int = 1024
    shard_blocks: int = 256
    seed: int = 0


def cycling_weights(sources: Sequence[Source]) -> dict[Source, float]:
    """Assign the repeating weights 5, 2, 1 to the sources in order."""
    return dict(zip(sources, cycle((5, 2, 1))))


def source_targets(
    sizes: np.ndarray, weights: np.ndarray, options: MixOptions
) -> np.ndarray:
    """Allocate the word budget by weight, redistributing any source's shortfall to the others."""
    caps = options.max_epochs * sizes
    targets = np.zeros(len(sizes))
    remaining_words = options.volume * sizes.sum()
    remaining_weight = weights.sum()
    for i in sorted(np.flatnonzero(weights), key=lambda i: caps[i] / weights[i]):
        targets[i] = min(caps[i], remaining_words * weights[i] / remaining_weight)
        remaining_words = remaining_words - targets[i]
        remaining_weight = remaining_weight - weights[i]
    return targets


def shard_block_counts(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts assigned to earlier shards and to this shard.

    Each tree node seeds its own draw, so every shard can compute its counts independently.
    """
    n_blocks = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low = 0
    high = n_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = middle * n_blocks // n_shards - low * n_blocks // n_shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_capacity)
        if shard < middle:
            quotas, high = left_counts, middle
        else:
            offsets = offsets + left_counts
            quotas = quotas - left_counts
            low = middle
    return offsets, quotas


def _coprime_stride(quota: int) -> int:
    """Return a stride that visits all `quota` blocks and spaces consecutive draws far apart."""
    stride = round(quota * (math.sqrt(5) - 1) / 2)
    while math.gcd(stride, quota) != 1:
        stride += 1
    return stride


def assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, options: MixOptions
) -> DataFrame:
    """Assign each (`source_no`, `block`) to a `shard`. Shard sizes differ by at most one block."""
    n_shards = math.ceil(quotas.sum() / options.shard_blocks)
    strides = np.array(list(map(_coprime_stride, quotas.tolist())))
    seed = options.seed

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            offsets, counts = shard_block_counts(quotas, n_shards, shard, seed)
            source_ids = segment_ids(counts)
            draw_indices = (
                offsets[source_ids]
                + np.arange(len(source_ids))
                - segment_offsets(counts)[source_ids]
            )
            block_ids = draw_indices * strides[source_ids] % quotas[source_ids]
            columns = {
                "source_no": source_ids,
                "block": block_ids,
                "shard": np.full(len(source_ids), shard),
            }
            yield pa.record_batch(columns)

    return spark.range(n_shards).mapInArrow(
        assign_blocks, "source_no long, block long, shard long"
    )


def _row_key(docs: DataFrame) -> Column:
    metadata_json = to_json(
        struct(*(quoted(name) for name in docs.columns if name != "text"))
    )
    return digest(concat_ws("\n", metadata_json, "text"))


def _with_stream_offset(df: DataFrame, seed: int) -> DataFrame:
    """Add `offset`, the cumulative word count of the source's preceding documents in hash order.

    A source with n documents is split into about sqrt(n) runs, limiting window partitions to that size.
    """
    order = xxhash64("key", lit(seed))
    df = df.withColumns({"order": order, "run": pmod(order, ceil(sqrt("n_docs")))})
    source_window = Window.partitionBy("source_no").orderBy("run")
    run_window = Window.partitionBy("source_no", "run").orderBy(
        "order", "key", "row_no"
    )
    run_offsets = (
        df.groupBy("source_no", "run")
        .agg(F.sum("size").alias("size"))
        .select(
            "source_no",
            "run",
            (F.sum("size").over(source_window) - col("size")).alias("at"),
        )
    )
    offset = col("at") + F.sum("size").over(run_window) - col("size")
    return df.join(run_offsets, ["source_no", "run"]).withColumn("offset", offset)


class Mix:
    """A sampling plan that determines each document's sample count and shard assignments.

    Documents are sampled whole, so a source misses its target by at most half a document. Null and
    empty texts have no words and are never sampled. Null is treated as its own source, sorted last.
    Duplicate rows are separate documents, ids may be null, and empty input produces an empty mix.
    Sampling depends only on the row values and the seed.

    Args:
        weight_fn: Maps the sources, sorted by code point, to weights. Omitted sources get weight 0.

    Raises:
        ValueError: If there are over 100,000 sources.
    """

    def __init__(
        self,
        docs: DataFrame,
        weight_fn: WeightFunction,
        options: MixOptions = MixOptions(),
    ):
        self._docs, self._options = docs, options
        word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        doc_stats = checkpoint_and_cleanup(
            docs.select(
                "doc_id",
                "source",
                word_count.cast("long").alias("size"),
                _row_key(docs).alias("key"),
                monotonically_increasing_id().alias("row_no"),
            )
        )
        sources = self._plan_sources(doc_stats, weight_fn)
        self._targets = sources["target"].to_numpy()
        source_lookup = broadcast(docs.sparkSession.createDataFrame(sources))
        self._rows = doc_stats.join(
            source_lookup, col("source").eqNullSafe(col("name"))
        )

    def _plan_sources(
        self, doc_stats: DataFrame, weight_fn: WeightFunction
    ) -> pa.Table:
        totals = doc_stats.groupBy(col("source").alias("name")).agg(
            F.sum("size").alias("source_size"), count("*").alias("n_docs")
        )
        sources = totals.limit(_MAX_SOURCES + 1).toArrow().sort_by("name")
        if len(sources) > _MAX_SOURCES:
            raise ValueError(
                f"a mix can weigh {_MAX_SOURCES} sources; group them first"
            )
        names = sources["name"].to_pylist()
        weights_by_source = weight_fn(names)
        weights = np.array([weights_by_source.get(name, 0) for name in names], float)
        targets = source_targets(
            sources["source_size"].to_numpy(), weights, self._options
        )
        indexed_sources = sources.append_column(
            "source_no", pa.array(np.arange(len(names)))
        )
        return indexed_sources.append_column("target", pa.array(targets))

    def placements(self) -> DataFrame:
        """Return the `row_no`, `key`, `epoch` and `shard` of each sampled copy of a document."""
        options = self._options
        block_words = max(
            options.block_words, math.ceil(self._targets.sum() / _MAX_BLOCKS)
        )
        quotas = np.ceil(self._targets / block_words).astype(np.int64)
        start = col("epoch") * col("source_size") + col("offset")
        samples = (
            _with_stream_offset(self._rows.where(col("size") > 0), options.seed)
            .withColumn("epoch", explode(lit(list(range(options.max_epochs)))))
            .where(start + col("size") / 2 < col("target"))
            .withColumn("block", floor(start / block_words))
        )
        # Force a sort-merge join: Spark underestimates the block table as one row per shard.
        blocks = assign_blocks_to_shards(self._docs.sparkSession, quotas, options).hint(
            "merge"
        )
        return samples.join(blocks, ["source_no", "block"]).select(
            "row_no", "key", "epoch", "shard"
        )

    def usage(self) -> DataFrame:
        """Return each row's `size`, source size and `target`, words sampled (`taken`) and `shards`."""
        shards_by_row = (
            self.placements()
            .groupBy("row_no")
            .agg(collect_list("shard").alias("shards"))
        )
        shards = sort_array(coalesce("shards", array()))
        return self._rows.join(shards_by_row, "row_no", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * size(shards)).alias("taken"),
            shards.alias("shards"),
        )

    def shards(self) -> DataFrame:
        """Return each sampled `document` row with its read order: `shard` and zero-based `position`."""
        placements = checkpoint_and_cleanup(self.placements())
        salter = KeySalter(
            placements.groupBy("key").agg(count("*").alias("n_rows")), ["key"]
        )
        doc_struct = struct(*map(quoted, self._docs.columns)).alias("document")
        keyed_docs = self._docs.select(_row_key(self._docs).alias("key"), doc_struct)
        documents = salter.replicate(keyed_docs).dropDuplicates(salter.on)
        joined = salter.scatter(placements, ["row_no"]).join(documents, salter.on)
        order = xxhash64("key", "epoch", lit(self._options.seed))
        position = row_number().over(Window.partitionBy("shard").orderBy(order)) - 1
        return joined.select("shard", position.alias("position"), "document")


def mix_documents(
    docs: DataFrame, weight_fn: WeightFunction, options: MixOptions = MixOptions()
) -> DataFrame:
    """Return the sampled rows with the schema of `docs`, grouped by shard and sorted by position."""
    shards = Mix(docs, weight_fn, options).shards()
    return shards.sortWithinPartitions("shard", "position").select("document.*")


def source_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mix(read_table(spark, data_dir, "documents"), cycling_weights).usage()
