from collections import Counter, defaultdict

import numpy as np
import pytest

from loadgate.llm.mixing import (
    Mix,
    MixOptions,
    cycling_weights,
    assign_blocks_to_shards,
    mix_documents,
    shard_block_counts,
    source_mix_query,
    source_targets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support.frames import collect_dicts, read_table_rows, collect_sorted_tuples

SMALL_SHARDS = MixOptions(block_words=64, shard_blocks=32)


def compute_expected_targets(sizes):
    weights = cycling_weights(sorted(sizes, key=lambda name: (name is None, name)))
    capped = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if targets[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_reaches_targets(usage, rows):
    assert len(usage) == len(rows)
    docs_by_id = {
        doc_id: (len(split_words(text)), source) for doc_id, text, source in rows
    }
    usage_by_source = defaultdict(list)
    for row in usage:
        size, source = docs_by_id[row["doc_id"]]
        assert row["size"] == size and row["taken"] in (0, size, 2 * size)
        usage_by_source[source].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in usage_by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        source_rows = usage_by_source[source]
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert [row["target"] for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        deviation = abs(sum(row["taken"] for row in source_rows) - target)
        assert deviation <= max(row["size"] for row in source_rows) / 2 + 1e-6


def make_edge_case_rows():
    generator = TextGenerator()
    sources = ["hot", "hot", "hot", "Zebra", "é", "\U0001f9ec", "～", "", None]
    texts = [
        generator.text(generator.random.randint(1, 6)) for _ in range(400)
    ] + EDGE_CASE_TEXTS
    rows = [
        (i, text, None, sources[i % 9])
        for i, text in enumerate([*texts, generator.text(2000)])
    ]
    return [
        *rows,
        *[rows[0]] * 300,
        (None, "no id", "en", "hot"),
        (999, None, "en", "wordless"),
    ]


def test_redistributes_shortfall_of_capped_sources():
    targets = source_targets(
        np.array([10, 100, 890]), np.array([5.0, 2.0, 1.0]), MixOptions()
    )
    assert targets.tolist() == [20, 200, 1280]
    assert source_targets(
        np.array([5, 5]), np.array([0.0, 1.0]), MixOptions()
    ).tolist() == [0, 10]


def test_assigns_each_block_once_and_balances_shards(spark):
    quotas = np.array([1000, 0, 1, 333, 64])
    assignments = collect_sorted_tuples(
        assign_blocks_to_shards(spark, quotas, SMALL_SHARDS)
    )
    expected_blocks = [
        (source, i) for source, quota in enumerate(quotas) for i in range(quota)
    ]
    assert [row[:2] for row in assignments] == expected_blocks
    assert set(Counter(row[2] for row in assignments).values()) == {31, 32}


def test_shard_block_counts_are_hypergeometric():
    counts = [
        shard_block_counts(np.array([300, 700]), 10, 3, seed)[1][0]
        for seed in range(2000)
    ]
    assert np.mean(counts) == pytest.approx(30, abs=0.4)
    assert np.var(counts) == pytest.approx(100 * 0.3 * 0.7 * 900 / 999, rel=0.1)


def test_stored_documents_reach_source_targets(spark, stored_dir):
    rows = [
        (r["doc_id"], r["text"], r["source"])
        for r in read_table_rows(stored_dir, "documents")
    ]
    assert_reaches_targets(collect_dicts(source_mix_query(spark, stored_dir)), rows)


def test_edge_case_rows_reach_targets_and_shard_deterministically(spark):
    rows = make_edge_case_rows()
    mix = Mix(documents(spark, rows), cycling_weights, SMALL_SHARDS)
    usage = collect_dicts(mix.usage())
    shards = collect_sorted_tuples(mix.shards(), "shard position document.doc_id")
    assert_reaches_targets(
        usage, [(doc_id, text, source) for doc_id, text, _, source in rows]
    )
    expected_assignments = Counter(
        (shard, row["doc_id"]) for row in usage for shard in row["shards"]
    )
    assert (
        Counter((shard, doc_id) for shard, _, doc_id in shards) == expected_assignments
    )
    shard_sizes = Counter(shard for shard, _, _ in shards)
    assert [row[:2] for row in shards] == [
        (s, i) for s, n in shard_sizes.items() for i in range(n)
    ]

    reordered_mix = Mix(
        documents(spark, rows[::-1], partitions=7), cycling_weights, SMALL_SHARDS
    )
    assert (
        collect_sorted_tuples(reordered_mix.shards(), "shard position document.doc_id")
        == shards
    )


def test_preserves_extra_columns(spark):
    docs_df = with_conflicting_columns(documents(spark, ["a b", "c d e"]))
    assert_conflicting_columns_preserved(
        mix_documents(docs_df, cycling_weights), docs_df
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_words_produces_no_shards(spark, texts):
    mix = Mix(documents(spark, texts), cycling_weights)
    assert collect_sorted_tuples(mix.usage(), "target taken") == [(0.0, 0)] * len(texts)
    assert mix.shards().isEmpty()
