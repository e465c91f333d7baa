"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Its result is materialized as Parquet, so
losing an executor never recomputes more than part of one stage.

All stages share the same executors, so off-heap memory retained by one is unavailable to the next.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from orderloom.llm import jaccard, mixing, packing, quality, queries, secret_scan
from orderloom.llm.frames import (
    ARROW_BATCH_BYTES_SETTING,
    VECTORED_READS_SETTING,
    materialize,
)
from orderloom.llm.secret_findings import generate_synthetic_findings
from orderloom.session import setting
from orderloom.sources import storage
from orderloom.sources.exports import read_export

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_vectored_reads_disabled(stage: Stage) -> Stage:
    """Wrap a stage to disable vectored reads unless the user has explicitly enabled them.

    The setting is not restored, because the returned DataFrame is lazy and only reads its input
    when the caller runs an action.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(
            VECTORED_READS_SETTING, spark.conf.get(VECTORED_READS_SETTING, "false")
        )
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_vectored_reads_disabled
def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a language model trained on trusted documents."""
    return quality.drop_low_quality(docs, queries.read_trusted_ids(spark, sf_dir))


@_with_vectored_reads_disabled
def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard >= 0.8 on 5-word shingles)."""
    return jaccard.drop_near_duplicates(docs, words=5, threshold=0.8)


@_with_vectored_reads_disabled
def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` for the affected documents."""
    forest = secret_scan.SecretForest.train(generate_synthetic_findings(spark))
    return secret_scan.redact_secrets(docs, forest, length="n_chars")


@_with_vectored_reads_disabled
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mixing.mix_sources(docs, numbered=False)


@_with_vectored_reads_disabled
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack into 2048-token sequences; return one row per piece with its position and token ids."""
    sequences = packing.pack_documents(docs, queries.resolve_tokenizer_path())
    # Cap Arrow batches at one step's input; any excess would be buffered off-heap in several copies.
    with setting(spark, ARROW_BATCH_BYTES_SETTING, str(packing.TEXT_BYTES_PER_STEP)):
        return materialize(packing.explode_pieces(sequences))


STAGES = [
    ("quality_classifier", keep_fluent),
    ("jaccard_join", keep_distinct),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, then restore the Spark config."""
    docs = read_export(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with (
        setting(
            spark,
            VECTORED_READS_SETTING,
            spark.conf.get(VECTORED_READS_SETTING, "false"),
        ),
        storage.temporary_folder(spark, "corpus-pipeline") as temp_dir,
    ):
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir), temp_dir)
        return final_stage(spark, docs, sf_dir)
