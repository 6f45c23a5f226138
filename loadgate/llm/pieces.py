"""Encode documents to SentencePiece token IDs and decode them back, without a shuffle."""

import os
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, sha2, size

from loadgate.llm.batches import apply_in_slices, segment_offsets
from loadgate.llm.frames import read_table
from loadgate.llm.piece_codec import PieceCodec

_DEFAULT_MODEL = "piece_bpe_32k.model"


def load_codec(model_path: str | None = None) -> PieceCodec:
    """Load a model, defaulting to the 32k BPE model in the `TOKENIZER_DIR` directory.

    Its lookup tables (about 2 MB) are serialized with the job, so executors do not need the file.
    """
    return PieceCodec(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL)
    )


def encode_documents(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Add `ids`, the token IDs of the full `text` with BOS and EOS, and their count `n_tokens`.

    Null or empty text yields only BOS and EOS. Rows are encoded independently. Existing `ids` and
    `n_tokens` columns are replaced, and all other columns are kept.
    """

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return apply_in_slices(codec.encode, texts)

    # Mark as nondeterministic so Spark does not re-encode for each Python UDF that reads the IDs.
    encoded = docs.withColumn("ids", encode.asNondeterministic()("text"))
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


def decode_documents(encoded: DataFrame, codec: PieceCodec) -> DataFrame:
    """Add or replace `decoded` with the text decoded from `ids`.

    Null decodes to an empty string, an out-of-vocabulary ID to the unknown token's text, and an
    invalid UTF-8 byte to U+FFFD.
    """

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return apply_in_slices(codec.decode, id_lists)

    return encoded.withColumn("decoded", decode("ids"))


def ids_sha256(ids: Column | str) -> Column:
    """Return the SHA-256 hex digest of `ids` serialized as little-endian 32-bit integers."""

    @arrow_udf("string")
    def hash_ids(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().to_numpy().astype("<i4", copy=False)
        bounds = segment_offsets(id_lists.value_lengths().to_numpy())
        hashes = [
            sha256(flat_ids[start:end]).hexdigest()
            for start, end in zip(bounds, bounds[1:])
        ]
        return pa.array(hashes, pa.string())

    return hash_ids(ids)


def piece_round_trip_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token IDs and decoded text."""
    codec = load_codec()
    encoded = encode_documents(read_table(spark, data_dir, "documents"), codec)
    return decode_documents(encoded, codec).select(
        "doc_id",
        "n_tokens",
        ids_sha256("ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
