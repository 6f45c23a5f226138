from collections import Counter, defaultdict

import pytest

from loadgate.llm import frames, line_dedup
from loadgate.llm.line_dedup import dedup_lines, dedup_lines_query, drop_repeated_lines
from loadgate.operators import joins
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support.frames import collect_dicts, read_table_rows, collect_sorted_tuples


def brute_force_line_dedup(texts_by_id, percent=80):
    """Deduplicate lines by Jaccard similarity to every earlier line that shares a word."""
    line_sizes = []
    inverted_index = defaultdict(list)
    result = {}
    for doc_id in sorted(texts_by_id, key=lambda doc_id: (doc_id is None, doc_id)):
        retained_lines, removed_indices = [], []
        for line_index, line in enumerate((texts_by_id[doc_id] or "").split("\n")):
            words = set(split_words(line))
            overlaps = Counter(
                line_id for word in words for line_id in inverted_index[word]
            )
            if any(
                100 * n >= percent * (len(words) + line_sizes[i] - n)
                for i, n in overlaps.items()
            ):
                removed_indices.append(line_index)
            else:
                retained_lines.append(line)
            for word in words:
                inverted_index[word].append(len(line_sizes))
            line_sizes.append(len(words))
        result[doc_id] = (
            texts_by_id[doc_id] and "\n".join(retained_lines),
            removed_indices,
        )
    return result


def assert_matches_brute_force(spark, rows, percent=80):
    expected = brute_force_line_dedup(dict(rows), percent)
    result = collect_dicts(dedup_lines(documents(spark, rows), percent))
    assert len(result) == len(rows)
    for row in result:
        assert (row["text"], row["removed_lines"]) == expected[
            row["document"]["doc_id"]
        ]


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_varied_line_lengths_near_similarity_threshold(spark, percent):
    generator, lines = TextGenerator(percent), []
    for size in [*range(1, 30), 63, 64, 65, 128, 200, 400, 900]:
        words = generator.random.sample(sorted(set(generator.vocabulary)), size)
        lines += [" ".join(words), "\t".join(words[::-1]) + " \r"]
        for edit_fraction in (0.05, 0.1, 0.12, 0.2, 0.21, 0.35, 0.5):
            n_edits = round(size * edit_fraction)
            lines += [
                generator.edited(" ".join(words), n_edits),
                " ".join(words[n_edits:]),
            ]
    generator.random.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    assert_matches_brute_force(spark, list(enumerate(texts)), percent)


def test_matches_at_exact_threshold_when_rarest_words_differ(spark):
    texts = []
    for size in (4, 64, 128, 640):
        shared = [f"{size}w{i}" for i in range(size)]
        texts += [
            " ".join(shared),
            " ".join(shared + [f"{size}rare{i}" for i in range(size // 4)]),
        ]
    assert [
        removed
        for _, removed in brute_force_line_dedup(dict(enumerate(texts))).values()
    ] == [[], [0]] * 4
    assert_matches_brute_force(spark, list(enumerate(texts)))


def test_skewed_groups_and_edge_cases_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "_BROADCAST_VALUES", -1)
    monkeypatch.setattr(joins, "_BROADCAST_VALUES", -1)
    monkeypatch.setattr(line_dedup, "_LONG_DOUBLINGS", 3)
    monkeypatch.setattr(line_dedup, "_HOT_DOUBLINGS", 8)
    generator = TextGenerator()
    common_line = generator.line()
    base_line = " ".join(f"w{i}" for i in range(12))
    texts = [
        f"{common_line}\n{generator.edited(base_line, 1)}\n{generator.line()}"
        for _ in range(700)
    ]
    rows = list(
        enumerate(
            EDGE_CASE_TEXTS + texts + [generator.line(40_000), generator.text(1500)], -5
        )
    )
    assert_matches_brute_force(
        spark, [*rows, rows[20], rows[8], (None, f"{common_line}\nonly without an id")]
    )


def test_drops_line_matching_an_already_removed_line(spark):
    words = [f"w{i}" for i in range(12)]
    texts = [" ".join(words[offset : offset + 10]) for offset in range(3)]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts[:2], texts[2] + "\nnew", None, " "])
    )
    result_df = drop_repeated_lines(docs_df)
    expected = [(0, texts[0], 29), (2, "new", 3), (3, None, None), (4, " ", 1)]
    assert collect_sorted_tuples(result_df, "doc_id text n_chars") == expected
    assert_conflicting_columns_preserved(result_df, docs_df)


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [])


def test_stored_documents_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts_by_id = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    expected = [
        (doc_id, *result)
        for doc_id, result in brute_force_line_dedup(texts_by_id).items()
    ]
    assert collect_sorted_tuples(dedup_lines_query(spark, data_dir)) == expected
