"""Compute word, character and line counts per text, and derive model features from them."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, asin, greatest, lit, log1p, sqrt

from loadgate.llm.batches import (
    TokenizedBatch,
    apply_in_slices,
    dictionary_encode,
    segment_ids,
    split_words,
)

_SYMBOLS = "#*$%&|<>"
_CHARACTER_CLASSES = {
    "n_symbols": _SYMBOLS,
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": "".join(
        char for char in string.punctuation if char not in _SYMBOLS
    ),
}
_WORD_COUNTS = (
    "n_words",
    "word_chars",
    "n_short_words",
    "n_distinct_words",
    "n_top_word",
    "n_repeat_words",
)
_COUNTS = (*_WORD_COUNTS, *_CHARACTER_CLASSES, "n_lines", "n_dup_lines")
_SHORT_WORD_CHARS = 3


def _repeated_trigram_mask(
    words: TokenizedBatch, text_word_ids: np.ndarray
) -> np.ndarray:
    """Flag each word that is part of a trigram occurring more than once in the same text."""
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    bigram_ids, _ = dictionary_encode(
        text_word_ids[starts] * vocab_size + words.ids[starts + 1]
    )
    trigram_ids, _ = dictionary_encode(bigram_ids * vocab_size + words.ids[starts + 2])
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    mask = np.zeros(len(words.ids), bool)
    mask[np.add.outer(repeated_starts, np.arange(3))] = True
    return mask


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    vocab_size = max(len(words.vocabulary), 1)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    text_word_ids, distinct_keys = dictionary_encode(
        words.owners * vocab_size + words.ids
    )
    distinct_word_text_ids = distinct_keys.to_numpy() // vocab_size
    max_word_freq = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_freq, distinct_word_text_ids, np.bincount(text_word_ids))

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, values, len(texts))

    return {
        "n_words": words.per_text,
        "word_chars": sum_per_text(lengths),
        "n_short_words": sum_per_text(lengths <= _SHORT_WORD_CHARS),
        "n_distinct_words": np.bincount(distinct_word_text_ids, minlength=len(texts)),
        "n_top_word": max_word_freq,
        "n_repeat_words": sum_per_text(_repeated_trigram_mask(words, text_word_ids)),
    }


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    histograms = np.zeros((len(texts), 256), np.int64)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        histograms[row] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return {
        name: histograms[:, list(chars.encode())].sum(axis=1)
        for name, chars in _CHARACTER_CLASSES.items()
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    flat_lines = lines.flatten()
    is_non_blank = (
        pc.binary_length(pc.ascii_ltrim_whitespace(flat_lines)).to_numpy() > 0
    )
    text_ids = segment_ids(lines.value_lengths().to_numpy())[is_non_blank]
    line_ids, _ = dictionary_encode(flat_lines.filter(is_non_blank))
    distinct_line_text_ids = np.unique(line_ids * len(texts) + text_ids) % max(
        len(texts), 1
    )
    n_lines = np.bincount(text_ids, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.bincount(distinct_line_text_ids, minlength=len(texts)),
    }


def count_texts(texts: pa.Array) -> pa.StructArray:
    """Compute the `text_counts` struct for a batch of texts."""
    texts = texts.fill_null("")
    counts = _word_counts(texts) | _character_counts(texts) | _line_counts(texts)
    return pa.StructArray.from_arrays(
        [counts[name].astype(np.int64) for name in _COUNTS], _COUNTS
    )


def text_counts(text: Column | str) -> Column:
    """Return a struct of exact counts over the full text, all zero for null or empty text.

    Words are split on ASCII whitespace, and `word_chars` is their total length in code points.
    `n_repeat_words` counts the words in repeated trigrams, and `n_top_word` is the frequency of
    the most common word. Blank lines are ignored, and `n_dup_lines` counts lines that duplicate
    an earlier line. Character classes are ASCII only.
    """

    @arrow_udf(", ".join(f"{name} long" for name in _COUNTS))
    def count(texts: pa.Array) -> pa.Array:
        return apply_in_slices(count_texts, texts)

    return count(text)


def text_statistics(counts: Column) -> dict[str, Column]:
    """Derive finite, approximately normally distributed features from `text_counts`.

    Lengths are log-transformed. Proportions use the variance-stabilising arcsine square root.
    """

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    def arcsine_ratio(numerator: str, denominator: str) -> Column:
        return asin(sqrt(ratio(numerator, denominator)))

    return {
        "length": log1p(counts["n_words"]),
        "word_length": log1p(ratio("word_chars", "n_words")),
        "line_length": log1p(ratio("n_words", "n_lines")),
        "symbols": arcsine_ratio("n_symbols", "word_chars"),
        "capitals": arcsine_ratio("n_capitals", "word_chars"),
        "digits": arcsine_ratio("n_digits", "word_chars"),
        "punctuation": arcsine_ratio("n_punctuation", "word_chars"),
        "short_words": arcsine_ratio("n_short_words", "n_words"),
        "distinct_words": arcsine_ratio("n_distinct_words", "n_words"),
        "top_word": arcsine_ratio("n_top_word", "n_words"),
        "repeated_words": arcsine_ratio("n_repeat_words", "n_words"),
        "repeated_lines": arcsine_ratio("n_dup_lines", "n_lines"),
    }
