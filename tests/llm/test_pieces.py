import os
import struct
from hashlib import sha256

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from loadgate.llm.pieces import (
    decode_documents,
    encode_documents,
    load_codec,
    piece_round_trip_query,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)
from tests.support.frames import collect_dicts, read_table_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece.SentencePieceProcessor(
        model_file=path, add_bos=True, add_eos=True
    )


@pytest.fixture(scope="module")
def codec():
    return load_codec()


def assert_matches_library(codec, library, texts):
    encoded = codec.encode(pa.array(texts, pa.string()))
    expected = [library.encode(text or "") for text in texts]
    assert encoded.to_pylist() == expected
    assert codec.decode(encoded).to_pylist() == [
        library.decode(ids) for ids in expected
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.none() | st.text() | st.text("a ▁\n=.-the<s>", max_size=80), max_size=5)
)
def test_batch_encoding_and_decoding_match_sentencepiece(codec, library, texts):
    assert_matches_library(codec, library, texts)


def test_runs_and_words_below_and_above_merge_round_limit(codec, library):
    runs = [
        pattern * n + "b"
        for pattern in (" ", "a", "=", "ab")
        for n in (*range(40), 254, 255, 9000)
    ]
    assert_matches_library(
        codec, library, [*runs, "".join(TextGenerator().words(30_000)), "語🧬" * 3000]
    )


def test_every_vocabulary_piece_matches_sentencepiece(codec, library):
    assert_matches_library(
        codec, library, library.id_to_piece(list(range(library.vocab_size())))
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 275) | st.just(28705), min_size=1), max_size=4))
def test_decoding_arbitrary_ids_matches_sentencepiece(codec, library, id_lists):
    decoded = codec.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]


def test_decodes_missing_and_invalid_ids(codec):
    id_lists = pa.array([None, [], [None], [-5], [99_999]], pa.list_(pa.int32()))
    assert codec.decode(id_lists).to_pylist() == ["", "", " ⁇ ", " ⁇ ", " ⁇ "]


def test_edge_case_rows_round_trip(spark, codec, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, TextGenerator().text(20_000), None, None),
        (4, "one"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "0 ids", "0 decoded"
    )
    result = collect_dicts(decode_documents(encode_documents(docs_df, codec), codec))
    assert len(result) == len(rows)
    for row in result:
        assert row["ids"] == library.encode(row["text"] or "")
        assert (row["n_tokens"], row["decoded"]) == (len(row["ids"]), row["text"] or "")
    assert (
        decode_documents(encode_documents(docs_df.limit(0), codec), codec).collect()
        == []
    )


def test_stored_document_checksums_match_sentencepiece(spark, stored_dir, library):
    def build_expected_row(row):
        ids = library.encode(row["text"] or "")
        id_bytes = struct.pack(f"<{len(ids)}I", *ids)
        text_bytes = library.decode(ids).encode()
        return (
            row["doc_id"],
            len(ids),
            sha256(id_bytes).hexdigest(),
            sha256(text_bytes).hexdigest(),
        )

    rows = read_table_rows(stored_dir, "documents")
    assert collect_sorted_tuples(piece_round_trip_query(spark, stored_dir)) == sorted(
        map(build_expected_row, rows)
    )
