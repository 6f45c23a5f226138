import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loadgate.llm import frames
from loadgate.llm.gaussians import chi_square_quantile
from loadgate.llm.quality_classifier import (
    fit_discriminant,
    score_quality,
    score_quality_query,
)
from loadgate.llm.quality_rules import (
    drop_low_quality,
    quality_verdicts,
    quality_verdicts_query,
)
from loadgate.llm.robust_covariance import fit_cohorts
from loadgate.llm.text_counts import count_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support.frames import collect_dicts, read_table_rows, collect_sorted_tuples


def compute_expected_counts(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


@given(st.lists(st.none() | st.text("ab#é \n\t ", max_size=40), max_size=6))
def test_batch_counts_match_per_text_reference(texts):
    for text, counts in zip(
        texts, count_texts(pa.array(texts, pa.string())).to_pylist()
    ):
        assert compute_expected_counts(text).items() <= counts.items()


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 8) == pytest.approx(17.535, abs=1e-3)
    assert chi_square_quantile(0.5, 3) == pytest.approx(2.366, abs=1e-3)


@pytest.mark.parametrize("broadcast_values", [10**6, 0])
def test_estimates_are_robust_to_20_percent_clustered_outliers(
    spark, monkeypatch, broadcast_values
):
    monkeypatch.setattr(frames, "_BROADCAST_VALUES", broadcast_values)
    rng = np.random.default_rng(0)
    true_params = {1: ([0, 0], [[1, 0.8], [0.8, 1]]), 2: ([5, 5], [[2, -1], [-1, 1]])}
    rows = []
    for cohort, (mean, covariance) in true_params.items():
        outliers = rng.normal(
            np.add(mean, [6, -6] if cohort == 1 else [7, 7]), 0.1, (500, 2)
        )
        points = np.vstack((rng.multivariate_normal(mean, covariance, 2000), outliers))
        rows += [(cohort, point) for point in (np.rint(points * 256) / 256).tolist()]
    vectors_df = frames.checkpoint_and_cleanup(
        spark.createDataFrame(rows, "_cohort long, _vector array<double>")
    )
    models = fit_cohorts(vectors_df, [0.01, 0.01])
    estimates = {row["_cohort"]: row for row in collect_dicts(models.estimates)}
    for cohort, (mean, covariance) in true_params.items():
        scaled_covariance = np.divide(
            estimates[cohort]["covariance"], estimates[cohort]["covariance"][3]
        )
        assert estimates[cohort]["mean"] == pytest.approx(mean, abs=0.1)
        assert scaled_covariance == pytest.approx(np.ravel(covariance), abs=0.2)
    assert models.with_distance(vectors_df).where("_distance > 5").count() == 1000


def test_verdicts_for_edge_case_long_duplicate_and_junk_rows(spark):
    generator = TextGenerator()
    clean_texts = [generator.text() for _ in range(150)] + [generator.text(4000)]
    junk_texts = [generator.junk(kind) for kind in range(9)]
    boundary_texts = [" ".join(generator.vocabulary[100 : 100 + n]) for n in (49, 50)]
    texts = clean_texts + junk_texts + boundary_texts + EDGE_CASE_TEXTS
    cohorts = [("en", "web"), ("en", None), (None, None)]
    rows = [(i, text, *cohorts[i % 3]) for i, text in enumerate(texts)]
    rows += [
        rows[0],
        (None, clean_texts[1], "en", "web"),
        (999, junk_texts[0], "xx", "alone"),
    ]
    texts_by_id = {row[0]: row[1] for row in rows}

    verdicts = collect_dicts(
        quality_verdicts(with_conflicting_columns(documents(spark, rows)))
    )
    assert len(verdicts) == len(rows)
    for verdict in verdicts:
        text = texts_by_id[verdict["doc_id"]]
        counts = compute_expected_counts(text)
        assert counts.items() <= verdict.items()
        should_fail = (
            counts["n_words"] < 50 or 2 * counts["n_repeat_words"] > counts["n_words"]
        )
        assert verdict["base_failed"] == should_fail == (verdict["distance"] is None)
        assert text in boundary_texts or verdict["kept"] == (text in clean_texts)


def test_detects_outliers_per_source(spark):
    generator = TextGenerator()
    rows = [(i, generator.text(), "en", "web") for i in range(900)]
    rows += [(1000 + i, generator.junk(1), "en", "code") for i in range(280)]
    rows += [(2000, generator.junk(1), "en", "web")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    filtered_df = drop_low_quality(docs_df)
    assert {row[0] for row in rows} - {
        doc_id for (doc_id,) in collect_sorted_tuples(filtered_df, "doc_id")
    } == {2000}
    assert_conflicting_columns_preserved(filtered_df, docs_df)


@pytest.mark.parametrize("texts", [[], [None, "too short"]])
def test_rules_handle_input_without_eligible_documents(spark, texts):
    assert collect_sorted_tuples(quality_verdicts(documents(spark, texts)), "kept") == [
        (False,)
    ] * len(texts)
    assert drop_low_quality(documents(spark, texts)).isEmpty()


def test_rules_agree_with_stored_labels(spark, stored_dir):
    labels_by_id = {
        row["doc_id"]: row["quality"] for row in read_table_rows(stored_dir, "labels")
    }
    verdicts = collect_dicts(
        quality_verdicts_query(spark, stored_dir).where("NOT base_failed")
    )
    is_correct = [
        row["kept"] == labels_by_id[row["doc_id"]]
        for row in verdicts
        if row["doc_id"] in labels_by_id
    ]
    assert np.mean(is_correct) > 0.97


def test_discriminant_matches_reference_formula(spark):
    rng = np.random.default_rng(1)
    class_samples = [rng.normal(0, 1.5, (60, 12)), rng.normal(0.3, 1, (140, 12))]
    rows = [
        (label, point)
        for label, points in enumerate(class_samples)
        for point in points.tolist()
    ]
    train_df = spark.createDataFrame(rows, "label int, statistics array<double>")
    scored_rows = collect_dicts(
        fit_discriminant(train_df, pooling=0.2, shrinkage=0.1).with_score(train_df)
    )

    class_covs = [np.cov(points.T, bias=True) for points in class_samples]
    pooled_cov = 0.3 * class_covs[0] + 0.7 * class_covs[1]

    def compute_weighted_density(label, point):
        covariance = 0.9 * (0.8 * class_covs[label] + 0.2 * pooled_cov) + np.diag(
            0.1 * np.diag(pooled_cov) + 1e-4
        )
        offset = point - class_samples[label].mean(axis=0)
        density = np.exp(-offset @ np.linalg.solve(covariance, offset) / 2)
        return (
            (len(class_samples[label]) + 1)
            * density
            / np.sqrt(np.linalg.det(covariance))
        )

    for row in scored_rows:
        negative, positive = (
            compute_weighted_density(label, np.array(row["statistics"]))
            for label in (0, 1)
        )
        assert row["score"] == pytest.approx(positive / (positive + negative), abs=1e-9)


def test_held_out_accuracy(spark, stored_dir):
    labels_by_id = {
        row["doc_id"]: row["quality"] for row in read_table_rows(stored_dir, "labels")
    }
    scored_rows = collect_dicts(score_quality_query(spark, stored_dir))
    for row in scored_rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert row["predicted"] == (row["score"] >= 0.3)
    held_out_rows = [
        row for row in scored_rows if row["held_out"] and row["doc_id"] in labels_by_id
    ]
    assert (
        np.mean(
            [row["predicted"] == labels_by_id[row["doc_id"]] for row in held_out_rows]
        )
        > 0.95
    )


def test_scores_edge_case_rows_with_null_and_conflicting_labels(spark):
    generator = TextGenerator()
    texts = [generator.junk(i) if i % 4 == 0 else generator.text() for i in range(200)]
    rows = list(enumerate(texts + EDGE_CASE_TEXTS + [generator.text(4000)]))
    rows += [(None, texts[1]), (1, texts[1], None, None)]
    labels = [(i, int(i % 4 > 0)) for i in range(150)] + [
        (None, 1),
        (1, 1),
        (2, 0),
        (3, None),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")

    scored_rows = collect_sorted_tuples(
        score_quality(with_conflicting_columns(documents(spark, rows)), labels)
    )
    assert len(scored_rows) == len(rows)
    assert all(0 <= score <= 1 for _, score in scored_rows)
    assert len({score for doc_id, score in scored_rows if doc_id in (None, 1)}) == 1
    scores = dict(scored_rows)
    assert scores[200] == scores[201]
    assert [scores[i] > 0.5 for i in range(150, 200)] == [
        i % 4 > 0 for i in range(150, 200)
    ]


@pytest.mark.parametrize(
    "texts, labels, expected",
    [([], [], []), (["a"], [], [0.5]), (["a", "b"], [(0, 1), (1, 1)], [0.75, 0.75])],
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(
    spark, texts, labels, expected
):
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    scored_rows = collect_sorted_tuples(score_quality(documents(spark, texts), labels))
    assert [score for _, score in scored_rows] == pytest.approx(expected)
