import math

import numpy as np

from loadgate.llm.top_k_search import (
    BlockIndex,
    quantise,
    top_k_search,
    top_k_search_query,
)
from tests.llm.support import with_conflicting_columns
from tests.support.frames import read_table_rows, collect_sorted_tuples


def brute_force_top_k(rows, is_query, k):
    vectors = [
        (vec_id, [math.floor(256 * x) for x in embedding])
        for vec_id, embedding in rows
        if None not in (vec_id, embedding)
        and all(x is not None and math.isfinite(x) for x in embedding)
    ]
    result = []
    for query_id, query in (row for row in vectors if is_query(row[0])):
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        result += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(scored[:k], 1)
        ]
    return sorted(result)


def search(spark, rows, k, **options):
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors_df = quantise(with_conflicting_columns(embeddings_df))
    return collect_sorted_tuples(
        top_k_search(vectors_df.where("vec_id % 10 = 0"), vectors_df, k, **options)
    )


def test_stored_embeddings_match_brute_force(spark, stored_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(stored_dir, "embeddings")
    ]
    expected = brute_force_top_k(rows, lambda vec_id: vec_id % 50 == 0, 5)
    assert collect_sorted_tuples(top_k_search_query(spark, stored_dir)) == expected


def test_handles_ties_duplicates_and_edge_cases_across_segments(spark):
    coarse_vectors = np.random.default_rng(0).integers(-2, 3, (300, 4)) / 256
    rows = list(enumerate(coarse_vectors.tolist() + [[0.01, 0.0, 0.0, 0.0]] * 150, -20))
    edge_cases = [
        None,
        [],
        [1.0],
        [0.5] * 9,
        [None, 1.0],
        [math.nan],
        [-math.inf, 0.0],
        [0.0] * 4,
    ]
    rows += [(1000 + 10 * i, embedding) for i, embedding in enumerate(edge_cases)]
    rows += [(None, [9.0] * 4), (2001, [3.0] * 4), (2001, [3.0] * 4)]
    actual = search(spark, rows, 5, block_rows=4, segment_rows=100, batch_queries=20)
    assert actual == brute_force_top_k(rows, lambda vec_id: vec_id % 10 == 0, 5)


def test_handles_scores_beyond_double_precision(spark):
    rows = [(i, [2.0**22, (i + 1) / 256]) for i in range(4)]
    assert search(spark, rows, 5) == brute_force_top_k(
        rows, lambda vec_id: vec_id == 0, 5
    )
    assert search(spark, [(0, [1e30]), (1, [1e30])], 5) == [(0, 1, 1, 2**63 - 1)]


def test_returns_no_rows_without_queries_or_candidates(spark):
    assert search(spark, [], 5) == search(spark, [(0, [1.0])], 5) == []
    assert search(spark, [(1, [1.0]), (2, [1.0])], 5) == []


def test_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = np.rint(rng.normal(200 * np.eye(16)[rng.integers(16, size=4096)], 5))
    index = BlockIndex(np.arange(4096), vectors, block_rows=16)
    actual = index.search(np.arange(50), vectors[:50], 3)
    scores = vectors[:50] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert actual["score"].to_pylist() == (-np.sort(-scores)[:, :3]).ravel().tolist()
    assert index.blocks_scored < 0.2 * 50 * 256
