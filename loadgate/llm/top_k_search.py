"""Exact top-k inner-product search with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Each index segment is split into blocks of consecutive rows. Each dimension maps to two terms, one
per sign, and each block stores the maximum of every term. The query-weighted sum of these maxima is
an upper bound on any score in the block. A query scores blocks through their forward index in
descending order of upper bound, and stops when the next bound is below its kth best score.

Spark pairs every segment with every query batch. Both are bounded in size, so neither the vectors
nor the queries are broadcast, and each task returns k rows per query.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
)

from loadgate.llm.batches import segment_offsets
from loadgate.llm.frames import read_table, checkpoint_and_cleanup
from loadgate.operators.ordered import top_n_per_group

_LONG = np.iinfo(np.int64)
_QUERY_SAMPLE_INTERVAL = 50


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and an integer `vector`, computed as floor(scale * x) over `embedding`.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    valid_df = embeddings.where(col("vec_id").isNotNull() & is_finite)
    return valid_df.select("vec_id", vector.alias("vector"))


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Zero-pad vectors to a common width, using a dtype that keeps their inner products exact."""
    columns = [table["vector"].combine_chunks() for table in tables]
    lengths = [column.value_lengths().to_numpy() for column in columns]
    width = max(1, *(int(row_lengths.max()) for row_lengths in lengths))
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, row_lengths in zip(matrices, columns, lengths):
        matrix[np.arange(width) < row_lengths[:, None]] = column.flatten().to_numpy()
    bound = width * math.prod(
        max(int(matrix.max()), -int(matrix.min()), 1) for matrix in matrices
    )
    return [
        matrix.astype(np.float64 if bound < 2**52 else object) for matrix in matrices
    ]


def _split_into_blocks(
    vectors: np.ndarray, rows: np.ndarray, block_rows: int
) -> list[np.ndarray]:
    """Recursively bisect rows on the highest-variance dimension to keep block bounds tight."""
    if len(rows) <= block_rows:
        return [rows]
    subset = vectors[rows].astype(np.float64)
    values = subset[:, subset.var(axis=0).argmax()]
    min_rows = len(rows) // 32 + 1
    split_idx = np.clip(
        np.count_nonzero(values < values.mean()), min_rows, len(rows) - min_rows
    )
    halves = np.split(rows[np.argsort(values)], [split_idx])
    return [
        block
        for half in halves
        for block in _split_into_blocks(vectors, half, block_rows)
    ]


class BlockIndex:
    """Block-max index for one segment, storing each block's forward index and term maxima."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int):
        blocks = _split_into_blocks(vectors, np.arange(len(ids)), block_rows)
        self._ids = [ids[rows] for rows in blocks]
        self._forward = [vectors[rows].T for rows in blocks]
        self._maxima = np.column_stack(
            [
                np.concatenate((block.max(axis=1), -block.min(axis=1)))
                for block in self._forward
            ]
        )
        self.blocks_scored = 0

    def _score(
        self,
        block: int,
        query_ids: np.ndarray,
        queries: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        self.blocks_scored += len(queries)
        ids = self._ids[block]
        scores = queries @ self._forward[block]
        query_idx, row = np.nonzero(
            (scores >= thresholds[:, None]) & (ids != query_ids[:, None])
        )
        return query_idx, ids[row], scores[query_idx, row]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.Table:
        """Return the top `k` rows per query.

        All queries are processed together, and the number of blocks considered doubles each round.
        """
        upper_bounds = np.maximum(np.hstack((queries, -queries)), 0) @ self._maxima
        block_order = np.argsort(-upper_bounds, axis=1)
        thresholds = np.full(len(queries), -np.inf, queries.dtype)
        top_k = (
            np.zeros(0, np.int64),
            np.zeros(0, np.int64),
            np.zeros(0, queries.dtype),
        )
        n_visited = 0
        while n_visited < len(self._ids):
            to_score = np.zeros(upper_bounds.shape, bool)
            np.put_along_axis(
                to_score, block_order[:, n_visited : 2 * n_visited + 1], True, axis=1
            )
            # A block whose bound equals the kth score may still contain a tie with a smaller id.
            to_score &= upper_bounds >= thresholds[:, None]
            if not to_score.any():
                break
            candidates = [top_k]
            for block in np.flatnonzero(to_score.any(axis=0)):
                active = np.flatnonzero(to_score[:, block])
                hit_idx, *rest = self._score(
                    block, query_ids[active], queries[active], thresholds[active]
                )
                candidates.append((active[hit_idx], *rest))
            query_idx, ids, scores = map(np.concatenate, zip(*candidates))
            order = np.lexsort(
                (ids, np.unique(-scores, return_inverse=True)[1], query_idx)
            )
            rank = (
                np.arange(len(query_idx))
                - segment_offsets(np.bincount(query_idx))[query_idx[order]]
            )
            kth_idx = order[rank == k - 1]
            top_idx = order[rank < k]
            thresholds[query_idx[kth_idx]] = scores[kth_idx]
            top_k = (query_idx[top_idx], ids[top_idx], scores[top_idx])
            n_visited = 2 * n_visited + 1
        query_idx, ids, scores = top_k
        clipped = np.clip(scores, _LONG.min, _LONG.max).astype(np.int64)
        return pa.table(
            {"query_id": query_ids[query_idx], "vec_id": ids, "score": clipped}
        )


def _with_row_number(vectors: DataFrame) -> DataFrame:
    row_no = monotonically_increasing_id().alias("row_no")
    return checkpoint_and_cleanup(
        vectors.select(col("vec_id").cast("long"), "vector", row_no)
    )


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    block_rows: int = 64,
    segment_rows: int = 16_384,
    batch_queries: int = 8_192,
) -> DataFrame:
    """Return the top `k` inner products per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs must be in the format returned by `quantise`. Rows with the query's own id are
    excluded, and ties are broken by the smaller id. Duplicate rows are listed separately, and
    queries with the same id share one ranking. Shorter vectors are zero-padded, and scores are
    clipped to the range of a long. If either input is empty, the result is empty.

    Args:
        segment_rows, batch_queries: Approximate number of rows and queries a task holds in memory.
            Rows are shuffled once per batch and queries once per segment, so increase both as far
            as memory allows.
    """
    queries = _with_row_number(queries)
    vectors = _with_row_number(vectors)
    n_buckets = {
        "batch": queries.count() // batch_queries + 1,
        "segment": vectors.count() // segment_rows + 1,
    }

    def bucket_and_replicate(
        df: DataFrame, bucket_col: str, replica_col: str
    ) -> DataFrame:
        bucketed = df.withColumn(
            bucket_col, pmod(F.hash("row_no"), lit(n_buckets[bucket_col]))
        )
        return bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_buckets[replica_col] - 1)))
        )

    def search_segment(batch: pa.Table, segment: pa.Table) -> pa.Table:
        if not batch.num_rows or not segment.num_rows:
            return pa.table(
                dict.fromkeys(("query_id", "vec_id", "score"), np.zeros(0, np.int64))
            )
        query_matrix, segment_matrix = _to_padded_matrices(batch, segment)
        index = BlockIndex(segment["vec_id"].to_numpy(), segment_matrix, block_rows)
        return index.search(batch["vec_id"].to_numpy(), query_matrix, k)

    local_top_k = (
        bucket_and_replicate(queries, "batch", "segment")
        .groupBy(*n_buckets)
        .cogroup(bucket_and_replicate(vectors, "segment", "batch").groupBy(*n_buckets))
        .applyInArrow(search_segment, "query_id long, vec_id long, score long")
    )
    global_top_k = top_n_per_group(
        local_top_k, ["query_id"], [desc("score"), "vec_id"], k
    )
    return global_top_k.select(
        "query_id", col("place").alias("rank"), "vec_id", "score"
    )


def top_k_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose `vec_id` is a multiple of 50."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"))
    return top_k_search(
        vectors.where(col("vec_id") % _QUERY_SAMPLE_INTERVAL == 0), vectors
    )
