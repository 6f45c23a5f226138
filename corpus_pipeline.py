"""Build a filtered, deduplicated, mixed and tokenised training corpus from raw documents.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. Every stage except the last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadgate.llm.frames import digest, read_table
from loadgate.llm.line_dedup import drop_repeated_lines
from loadgate.llm.mixing import cycling_weights, mix_documents
from loadgate.llm.near_duplicates import drop_near_duplicates
from loadgate.llm.pieces import decode_documents, encode_documents, load_codec
from loadgate.llm.quality_rules import drop_low_quality
from loadgate.storage import scratch_folder, materialize_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive documents, and outliers within their language and source."""
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, then drop documents left with no words."""
    return drop_repeated_lines(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (five-word shingles, 0.8 similarity)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights."""
    return mix_documents(docs, cycling_weights)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token `ids` and flag whether the round trip is lossless.

    The ids are materialized before decoding. Encoding and decoding in one task would start two
    Python workers, and an executor retains its workers and their memory for all later jobs.
    """
    codec = load_codec()
    encoded = encode_documents(docs, codec).withColumn("_digest", digest(col("text")))
    decoded = decode_documents(materialize_parquet(encoded.drop("text")), codec)
    is_lossless = digest(col("decoded")) == col("_digest")
    return decoded.withColumn("lossless", is_lossless).drop("_digest", "decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output as Parquet to shared scratch storage."""
    scratch_dir = scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
