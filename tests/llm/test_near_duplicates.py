import math
import re
from itertools import combinations

from loadgate.llm.near_duplicates import (
    SimilarityOptions,
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicate_groups_query,
)
from loadgate.operators import joins
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support.frames import read_table_rows, collect_sorted_tuples

COLUMNS = "doc_id n_shingles component_id kept"


def brute_force_near_duplicates(texts_by_id, shingle_words, min_percent):
    def build_shingles(text):
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        return {tuple(words[start : start + shingle_words]) for start in starts}

    shingle_sets = {
        doc_id: set(map(hash, build_shingles(text)))
        for doc_id, text in texts_by_id.items()
    }
    components = {doc_id: doc_id for doc_id in texts_by_id}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        if components[left_id] == components[right_id] or not left_set:
            continue
        overlap = len(left_set & right_set)
        if 100 * overlap >= min_percent * (len(left_set) + len(right_set) - overlap):
            min_label, max_label = sorted((components[left_id], components[right_id]))
            components = {
                key: min_label if label == max_label else label
                for key, label in components.items()
            }
    return sorted(
        (key, len(shingle_sets[key]), label, key == label)
        for key, label in components.items()
    )


def assert_matches_brute_force(spark, texts, options):
    actual = collect_sorted_tuples(
        near_duplicate_groups(documents(spark, texts), options), COLUMNS
    )
    assert actual == brute_force_near_duplicates(
        dict(enumerate(texts)), options.shingle_words, options.min_percent
    )


def test_collision_threshold_bounds_false_negative_rate():
    def false_negative_rate(threshold):
        return sum(
            math.comb(96, k) * 0.85**k * 0.15 ** (96 - k) for k in range(threshold)
        )

    threshold = SimilarityOptions(min_percent=85).min_collisions
    assert false_negative_rate(threshold) <= 1e-6 < false_negative_rate(threshold + 1)
    assert SimilarityOptions(min_percent=100).min_collisions == 96


def test_stored_documents_match_brute_force(spark, stored_dir):
    texts_by_id = {
        row["doc_id"]: row["text"] for row in read_table_rows(stored_dir, "documents")
    }
    assert collect_sorted_tuples(
        near_duplicate_groups_query(spark, stored_dir)
    ) == brute_force_near_duplicates(texts_by_id, 3, 85)


def test_finds_non_pivot_edges_with_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(joins, "_BROADCAST_VALUES", -1)
    generator = TextGenerator()
    variants = [generator.line(200)]
    for _ in range(250):
        variants.append(
            generator.edited(
                generator.random.choice(variants), generator.random.randint(1, 7)
            )
        )
    shared_prefix = generator.line(120)
    texts = variants + [
        f"{shared_prefix} {generator.line(generator.random.randint(9, 40))}"
        for _ in range(80)
    ]
    generator.random.shuffle(texts)
    assert_matches_brute_force(spark, texts, SimilarityOptions(3, 85, tile_rows=16))


def test_skewed_groups_threshold_boundaries_and_edge_cases(spark):
    generator = TextGenerator()
    duplicate_text = generator.text()
    base_text = generator.line(300)
    long_text = generator.text(4000)
    words = [f"w{i}" for i in range(104)]
    other_words = [f"v{i}" for i in range(104)]
    boundary_texts = [
        " ".join(part) for part in (words, words[:84], other_words, other_words[:83])
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\tTwo ",
        "one two three",
        "Ünï",
        "ünï",
        *boundary_texts,
    ]
    texts += [duplicate_text] * 400 + [
        generator.edited(base_text, 1) for _ in range(400)
    ]
    assert_matches_brute_force(
        spark, [*texts, long_text, generator.edited(long_text, 50)], SimilarityOptions()
    )


def test_null_ids_duplicate_rows_and_extra_columns(spark):
    generator = TextGenerator()
    text_a = generator.line(200)
    text_b = generator.line(200)
    rows = [
        (None, text_a),
        (7, text_a),
        (3, generator.edited(text_a, 1)),
        (None, text_b, None, None),
        (5, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows + rows))
    groups = collect_sorted_tuples(
        near_duplicate_groups(docs_df), "doc_id component_id kept"
    )
    expected = [
        (None, None, True),
        (None, 3, False),
        (3, 3, True),
        (5, 5, True),
        (7, 3, False),
    ]
    assert groups[::2] == groups[1::2] == expected
    deduplicated_df = drop_near_duplicates(docs_df)
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [(None,), (3,), (5,)]
    assert_conflicting_columns_preserved(deduplicated_df, docs_df)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
