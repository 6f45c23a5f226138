"""Compute word shingle sets and MinHash signatures for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from loadgate.llm.batches import (
    to_list_array,
    apply_in_slices,
    segment_offsets,
    split_words,
)

# The low bits of each signature entry hold its index, and the remaining bits its hash value.
COORDINATE_BITS = 8


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to each value."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, concatenated, and the count per text."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.ids
    ]

    offsets = segment_offsets(words.per_text)
    positions = np.arange(len(hashes))
    words_left = offsets[words.owners + 1] - positions
    starts = np.flatnonzero(
        (words_left >= width) | (positions == offsets[words.owners])
    )
    text_ids = words.owners[starts]
    words_left = words_left[starts]
    shingles = np.zeros(len(starts), np.uint64)
    for step in range(width):
        shingles = _splitmix64_finalize(
            shingles + hashes.take(starts + step, mode="clip") * (step < words_left)
        )

    shingles = shingles.view(np.int64)
    for text_shingles in np.split(shingles, np.flatnonzero(np.diff(text_ids)) + 1):
        text_shingles.sort()
    distinct_mask = np.ones(len(shingles), bool)
    distinct_mask[1:] = (shingles[1:] != shingles[:-1]) | (
        text_ids[1:] != text_ids[:-1]
    )
    return shingles[distinct_mask], np.bincount(
        text_ids[distinct_mask], minlength=len(texts)
    )


def _compute_sketches(texts: pa.Array, width: int, n_hashes: int) -> pa.StructArray:
    shingles, sizes = _shingle_sets(texts, width)
    starts = segment_offsets(sizes)[:-1][sizes > 0]
    hash_indices = np.arange(n_hashes, dtype=np.uint64)
    min_hashes = np.empty((len(starts), n_hashes), np.uint64)
    # Multiplying by an odd number permutes the 64-bit hashes.
    for hash_idx, multiplier in enumerate(_splitmix64_finalize(hash_indices + 1) | 1):
        min_hashes[:, hash_idx] = np.minimum.reduceat(
            shingles.view(np.uint64) * multiplier, starts
        )
    entries = (min_hashes << COORDINATE_BITS | hash_indices).view(np.int64)
    signatures = to_list_array(entries.ravel(), (sizes > 0) * n_hashes)
    return pa.StructArray.from_arrays([sizes, signatures], ["n_shingles", "signature"])


def shingle_set(text: Column | str, width: int) -> Column:
    """Return the sorted 64-bit hashes of a text's distinct `width`-word shingles.

    ASCII letters are lowercased first. A text shorter than `width` words produces one shingle, and
    a text with no words produces none.
    """

    @arrow_udf("array<long>")
    def shingle(texts: pa.Array) -> pa.Array:
        return apply_in_slices(
            lambda chunk: to_list_array(*_shingle_sets(chunk, width)), texts
        )

    return shingle(text)


def minhash_sketch(text: Column | str, width: int, n_hashes: int) -> Column:
    """Return the shingle count `n_shingles` and the MinHash `signature` (empty if no shingles)."""

    @arrow_udf("n_shingles long, signature array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        return apply_in_slices(
            lambda chunk: _compute_sketches(chunk, width, n_hashes), texts
        )

    return sketch(text)
