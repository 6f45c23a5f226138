"""Batched SentencePiece byte-pair encoding (BPE) using vectorized merge rounds.

The distinct words of a batch are stored in one flat symbol array. Each round finds every word's
lowest-ranked pair with a segmented minimum and merges its leftmost occurrence in all words at once.
The array is then compacted, dropping words with no mergeable pairs.
"""

import heapq
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from loadgate.llm.batches import (
    to_list_array,
    dictionary_encode,
    segment_offsets,
    segment_ids,
)

_SPACE_MARK = "▁"
_NO_PAIR = np.iinfo(np.int32).max
# One round per merge is quadratic in word length, so words longer than this use a heap.
_MAX_ROUND_SYMBOLS = 256
# Detects models that normalize text or whitespace, or lack a leading space or byte fallback.
_PROBE_TEXT = "  The ﬁrst  tokenizer\tprobe:\n１2 é \U0001f9ec "


def _decode_utf8_lossy(data: pa.Array) -> pa.Array:
    """Decode UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return data.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (value.decode(errors="surrogateescape") for value in data.to_pylist())
        return pa.array([re.sub("[\udc80-\udcff]", "�", text) for text in escaped])


def _split_bytes(data: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), data]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class PieceCodec:
    """Table-based encoder and decoder for a BPE model with byte fallback and no normalization.

    A symbol is a piece ID or, for an out-of-vocabulary character, the vocabulary size plus its code
    point. The `sentencepiece` library is used only to load and validate the model.

    Raises:
        ValueError: If the model is of any other type.
    """

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.size = model.vocab_size()
        self.begin_id = model.bos_id()
        self.end_id = model.eos_id()
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        vocab = {
            model.id_to_piece(i).replace(_SPACE_MARK, " "): i
            for i in range(self.size)
            if not any(check(i) for check in special_checks)
        }
        self._index_surfaces(vocab, model.unk_id(), model.decode([model.unk_id()]))
        self._index_pairs(vocab, [model.get_score(i) for i in range(self.size)])
        has_multiword_piece = any(" " in piece.lstrip(" ") for piece in vocab)
        expected = [self.begin_id, *model.encode(_PROBE_TEXT), self.end_id]
        if has_multiword_piece or self.encode(pa.array([_PROBE_TEXT])).to_pylist() != [
            expected
        ]:
            raise ValueError(
                f"{model_path} is not a plain BPE model with byte fallback"
            )

    def _index_surfaces(
        self, vocab: dict[str, int], unknown_id: int, unknown_text: str
    ) -> None:
        surfaces = {i: piece.encode() for piece, i in vocab.items()}
        surfaces |= {i: bytes([byte]) for byte, i in enumerate(self._byte_ids.tolist())}
        surfaces[unknown_id] = unknown_text.encode()
        # The table's second half decodes a text's first piece, without the space added by encoding.
        stripped = surfaces | {
            i: piece.removeprefix(" ").encode() for piece, i in vocab.items()
        }
        self._unknown_id = unknown_id
        self._is_control = np.array([i not in surfaces for i in range(self.size)])
        self._surfaces = pa.array(
            [
                table.get(i, b"")
                for table in (surfaces, stripped)
                for i in range(self.size)
            ]
        )

    def _index_pairs(self, vocab: dict[str, int], scores: list[float]) -> None:
        characters = {ord(piece): i for piece, i in vocab.items() if len(piece) == 1}
        merges = {
            vocab[piece[:split]] << 32 | vocab[piece[split:]]: i
            for piece, i in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        piece_ranks = np.unique(np.negative(scores), return_inverse=True)[1]
        merged_ids = np.array(list(merges.values()), np.int64)
        self._characters = pd.Index(list(characters))
        self._pairs = pd.Index(list(merges))
        # A failed lookup returns index -1, which selects the sentinel at the end of these tables.
        self._character_ids = np.array([*characters.values(), -1])
        self._merged = np.append(merged_ids, -1)
        self._ranks = np.append(piece_ranks[merged_ids], _NO_PAIR)

    def _find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left << 32 | right)

    def _merge_in_rounds(
        self, result: np.ndarray, indices: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge the words at `indices` of `result` in place, setting consumed symbols to -1."""
        symbols = result[indices]
        pairs = self._find_pairs(symbols, np.roll(symbols, -1))
        while len(lengths):
            offsets = segment_offsets(lengths)
            pairs[offsets[1:] - 1] = -1
            rank_keys = self._ranks[pairs] << 32 | np.arange(len(pairs))
            min_keys = np.minimum.reduceat(rank_keys, offsets[:-1])
            can_merge = min_keys >> 32 != _NO_PAIR
            left = min_keys[can_merge] & 0xFFFFFFFF
            result[indices[left]] = self._merged[pairs[left]]
            result[indices[left + 1]] = -1

            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[left + 1] = False
            indices = indices[keep_mask]
            pairs = pairs[keep_mask]
            lengths = lengths[can_merge] - 1
            left += segment_offsets(lengths)[:-1] - offsets[:-1][can_merge]
            changed = np.concatenate((left - 1, left))
            next_indices = indices.take(changed + 1, mode="wrap")
            pairs[changed] = self._find_pairs(
                result[indices[changed]], result[next_indices]
            )

    def _merge_by_heap(self, word: np.ndarray) -> list[int]:
        """Merge one very long word in O(n log n), in the same order as `_merge_in_rounds`."""
        symbols, end = word.tolist(), len(word)
        next_indices = list(range(1, end + 1))
        prev_indices = list(range(-1, end))
        heap = []

        def push_pair(left: int, right: int) -> None:
            if (
                left >= 0
                and right < end
                and (key := symbols[left] << 32 | symbols[right]) in pairs
            ):
                pair = pairs.get_loc(key)
                heapq.heappush(heap, (self._ranks.item(pair), left, right, key, pair))

        pairs = self._pairs
        for i in range(end - 1):
            push_pair(i, i + 1)
        while heap:
            _, left, right, key, pair = heapq.heappop(heap)
            if symbols[left] << 32 | symbols[right] == key:
                symbols[left], symbols[right] = self._merged.item(pair), -1
                next_indices[left] = next_indices[right]
                prev_indices[next_indices[left]] = left
                push_pair(prev_indices[left], left)
                push_pair(left, next_indices[left])
        return symbols

    def _fall_back_to_bytes(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of `symbols` after byte fallback, and the ID count per symbol."""
        is_oov = symbols >= self.size
        code_points = symbols[is_oov] - self.size
        id_counts = np.ones(len(symbols), np.int64)
        id_counts[is_oov] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, side="right"
        )
        utf8 = code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
        ids = np.repeat(symbols, id_counts)
        ids[np.repeat(is_oov, id_counts)] = self._byte_ids[
            np.frombuffer(utf8, np.uint8)
        ]
        return ids.astype(np.int32), id_counts

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        piece_ids = self._character_ids[self._characters.get_indexer(code_points)]
        symbols = np.where(piece_ids >= 0, piece_ids, self.size + code_points)

        is_short = lengths <= _MAX_ROUND_SYMBOLS
        self._merge_in_rounds(
            symbols, np.flatnonzero(np.repeat(is_short, lengths)), lengths[is_short]
        )
        for start, length in zip(
            segment_offsets(lengths)[:-1][~is_short], lengths[~is_short]
        ):
            symbols[start : start + length] = self._merge_by_heap(
                symbols[start : start + length]
            )

        ids, id_counts = self._fall_back_to_bytes(symbols[symbols >= 0])
        word_indices = np.repeat(segment_ids(lengths)[symbols >= 0], id_counts)
        return to_list_array(ids, np.bincount(word_indices, minlength=len(words)))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token IDs wrapped in BOS and EOS. Null is treated as empty."""
        prefixed = [
            (" " + text.replace(_SPACE_MARK, " ")).encode() if text else b""
            for text in _decode_utf8_lossy(
                texts.fill_null("").cast(pa.binary())
            ).to_pylist()
        ]
        data = pa.py_buffer(b"".join(prefixed))
        text_offsets = segment_offsets(
            np.fromiter(map(len, prefixed), np.int64, len(prefixed))
        )
        # Pieces contain only leading spaces, so each run of spaces starts a new word.
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_word_start = np.zeros(len(is_space) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)

        word_indices, distinct_words = dictionary_encode(
            _split_bytes(data, word_offsets)
        )
        words = distinct_words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids_per_word = self._encode_words(words).take(word_indices)
        bounds = ids_per_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        special_ids = np.tile([self.begin_id, self.end_id], len(texts))
        ids = np.insert(
            ids_per_word.flatten().to_numpy(), np.repeat(bounds, 2)[1:-1], special_ids
        )
        return to_list_array(ids, np.diff(bounds) + 2)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each ID list, treating null lists as empty and null or invalid IDs as unknown."""
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self.size), ids, self._unknown_id)
        non_control = np.flatnonzero(~self._is_control[ids])
        first_indices = non_control[
            np.diff(segment_ids(lengths)[non_control], prepend=-1) > 0
        ]
        ids[first_indices] += self.size
        _, offsets, data = self._surfaces.take(ids).buffers()
        bounds = np.frombuffer(offsets, np.int32)[segment_offsets(lengths)]
        return _decode_utf8_lossy(_split_bytes(data, bounds))
