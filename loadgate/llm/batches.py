"""Array helpers for vectorized processing of text batches."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use tens of bytes per byte of text, so batches are sliced by size.
_SLICE_SIZE = 1 << 20


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(segment_offsets(lengths), pa.int32()), pa.array(values)
    )


def _iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = segment_offsets(length_func(values).fill_null(0).to_numpy())[:-1]
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(offsets // _SLICE_SIZE)) + 1),
        len(values),
    ]
    return (values[start:end] for start, end in zip(boundaries, boundaries[1:]))


def apply_in_slices(func: Callable[[pa.Array], pa.Array], values: pa.Array) -> pa.Array:
    """Apply `func` to slices of about a million bytes or elements, never splitting a text or list."""
    result = pa.concat_arrays([func(chunk) for chunk in _iter_slices(values)])
    # Workers are reused across tasks, and Arrow's pool would retain freed memory while they idle.
    pa.default_memory_pool().release_unused()
    return result


def dictionary_encode(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return the dictionary index of each value and the dictionary of distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


class TokenizedBatch(NamedTuple):
    """All words of a batch in order, encoded as indices into `vocabulary`."""

    ids: np.ndarray
    owners: np.ndarray
    per_text: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Tokenize texts on ASCII whitespace. Null texts produce no tokens."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_non_empty = pc.binary_length(tokens).to_numpy() > 0
    text_indices = segment_ids(token_lists.value_lengths().to_numpy())[is_non_empty]
    ids, vocabulary = dictionary_encode(tokens.filter(is_non_empty))
    return TokenizedBatch(
        ids, text_indices, np.bincount(text_indices, minlength=len(texts)), vocabulary
    )
