"""Queries that run the corpus operators on exported tables with production settings.

Each query takes ``(spark, data_dir)``. The directory contains ``documents`` (``doc_id``,
``text``, ``lang``, ``source``, ``n_chars``), ``labels`` (``doc_id``, ``quality``), ``embeddings``
(``vec_id``, ``embedding``) and ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    when,
    xxhash64,
)

from orderloom.llm import (
    chat,
    embedding_dedup,
    jaccard,
    mixing,
    neighbours,
    packing,
    quality,
    secret_scan,
    sharding,
    substrings,
)
from orderloom.llm.frames import materialize
from orderloom.llm.secret_findings import generate_synthetic_findings
from orderloom.sources import storage
from orderloom.sources.exports import read_export

TOKENIZER_NAME = "word_bpe_49k.json"
N_SHARDS = 40


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents labelled as high quality."""
    return (
        read_export(spark, data_dir, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
    )


def piece_checksums(sequences: DataFrame) -> DataFrame:
    """Return each packed piece's position and a checksum of its token ids."""
    return packing.explode_pieces(sequences).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mixing.mix_sources(read_export(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 2048 tokens and return one row per piece."""
    docs = read_export(spark, data_dir, "documents")
    return piece_checksums(packing.pack_documents(docs, resolve_tokenizer_path()))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, co-locating identical texts.

    A document's size is its UTF-8 length plus 16 bytes. ``slot`` is its position in the shard.
    """
    records = materialize(
        read_export(spark, data_dir, "documents").select(
            "doc_id",
            (coalesce(octet_length("text"), lit(0)).cast("long") + 16).alias("size"),
            crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
            when(col("text").isNotNull(), xxhash64("text")).alias("text_hash"),
        )
    )
    slot_map_dir = storage.scratch_folder(spark, "slot-maps")
    sharding.plan_shards(records, N_SHARDS, "doc_id", "size", "text_hash").save(
        spark, slot_map_dir
    )
    slot_map = sharding.SlotMap.load(spark, slot_map_dir)
    return sharding.assign_shards(records, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, dropping any that are a prefix of another."""
    return chat.format_chats(read_export(spark, data_dir, "conversations"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.85."""
    docs = read_export(spark, data_dir, "documents")
    return jaccard.cluster_by_jaccard(docs, words=4, threshold=0.85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document and return per-document statistics."""
    cleaned = substrings.remove_repeats(
        read_export(spark, data_dir, "documents"), length=50
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text, and whether it passes."""
    docs = read_export(spark, data_dir, "documents")
    return quality.evaluate_quality(docs, read_trusted_ids(spark, data_dir))


def secret_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate credentials in the documents and classify them with a random forest."""
    forest = secret_scan.SecretForest.train(generate_synthetic_findings(spark))
    return secret_scan.find_secrets(read_export(spark, data_dir, "documents"), forest)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 inner-product neighbours for each vector id divisible by 20."""
    vectors = read_export(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and cluster at a cosine threshold of 0.95."""
    return embedding_dedup.cluster_similar_embeddings(
        read_export(spark, data_dir, "embeddings"), 0.95
    )
