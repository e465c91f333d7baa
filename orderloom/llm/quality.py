"""Filter documents by their perplexity under a language model trained on trusted text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exp,
    expr,
    isnull,
    lit,
    percentile,
    sqrt,
    when,
    xxhash64,
)

from orderloom.llm.frames import (
    VECTORED_READS_SETTING,
    nest_columns,
    hash_partition_id,
    materialize,
    unnest_columns,
)
from orderloom.llm.kneser_ney import KneserNeyModel, materialize_in_batches
from orderloom.session import setting
from orderloom.sources import storage

MIN_TRUSTED_TEXTS = 5
# Broadcast the trusted ids up to this row count. Above it, the join shuffles the texts.
MOST_BROADCAST_IDS = 8_000_000
# Number of scoring passes per fold. Each pass frees its disk space before the next one.
SCORING_PASSES = 3
# Spark uses a shuffled hash join (no sort) when no partition on one side exceeds this size.
HASH_JOINS = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64m"


def evaluate_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = 0.99,
    tolerance: float = 12.0,
) -> DataFrame:
    """Score each document's perplexity and flag whether it passes the quality filter.

    Returns ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``max_perplexity`` and ``kept`` for
    each input row.

    Models are trained on all documents whose ``doc_id`` is in ``trusted_ids``. Texts are hashed
    into two folds, each scored by the model trained on the other, so trusted texts have no
    advantage over equally good unlabelled ones. The threshold for each ``lang`` is the
    ``quantile`` of its trusted perplexities. Because scores of short texts are noisy, the threshold
    for a document with ``n`` tokens is multiplied by ``exp(tolerance / sqrt(n))``.

    Null or blank text has no perplexity and is rejected. A document is kept with a null threshold
    if its language has no model or fewer than five scored trusted texts. A null ``lang`` is treated
    as a separate language. Identical texts get the same result regardless of id, including null
    ids. The threshold is inclusive. Other columns are ignored, and empty input produces an empty
    result.
    """
    evaluations = _evaluate_distinct_texts(docs, trusted_ids, quantile, tolerance)
    keyed_docs = docs.select(
        "doc_id", "lang", _text_key(), _has_words().alias("has_words")
    )
    return keyed_docs.join(evaluations, "text_key", "left").select(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        "max_perplexity",
        coalesce("passes", "has_words").alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = 0.99,
    tolerance: float = 12.0,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all input columns."""
    evaluations = _evaluate_distinct_texts(docs, trusted_ids, quantile, tolerance)
    keyed_docs = nest_columns(docs.filter(_has_words()), text_key=_text_key())
    return unnest_columns(
        keyed_docs.join(evaluations.filter(~col("passes")), "text_key", "left_anti")
    )


def _text_key() -> Column:
    return xxhash64("lang", isnull("text"), "text").alias("text_key")


def _has_words() -> Column:
    return coalesce(col("text").rlike(r"[^ \t-\r]"), lit(False))


def _materialize_scores(
    model: KneserNeyModel, texts: DataFrame, scores_dir: str
) -> DataFrame:
    """Materialize the scores in ``scores_dir`` and delete the intermediate files."""
    with storage.temporary_folder(texts.sparkSession, "scoring") as chunks_dir:
        return materialize_in_batches(model.score(texts, chunks_dir), scores_dir)


def _read_task_count(texts: DataFrame) -> int:
    """Return the number of tasks to read ``texts`` with.

    Each pass keeps only a fraction of a partition, so a task reads several to fill its chunks.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, texts.rdd.getNumPartitions() // (2 * SCORING_PASSES))


def _evaluate_distinct_texts(
    docs: DataFrame, trusted_ids: DataFrame, quantile: float, tolerance: float
) -> DataFrame:
    """Return one row per distinct scorable text, materialized for the application's lifetime."""
    texts = docs.select("doc_id", "lang", "text", _text_key())
    scores = []
    trusted_ids = trusted_ids.select("doc_id")
    if trusted_ids.count() <= MOST_BROADCAST_IDS:
        trusted_ids = broadcast(trusted_ids)
    trusted_texts = texts.join(trusted_ids, "doc_id", "semi")
    in_first_fold = hash_partition_id(2, "text") == 0
    assigned_pass = hash_partition_id(SCORING_PASSES, "text_key")
    n_tasks = _read_task_count(texts)
    with (
        setting(docs.sparkSession, VECTORED_READS_SETTING, "false"),
        setting(docs.sparkSession, *HASH_JOINS),
        storage.temporary_folder(docs.sparkSession, "quality") as scores_dir,
    ):
        for in_fold in (in_first_fold, ~in_first_fold):
            with storage.temporary_folder(
                docs.sparkSession, "language-model"
            ) as scratch:
                model = KneserNeyModel.train(
                    trusted_texts.filter(~in_fold).coalesce(n_tasks), scratch
                )
                for pass_idx in range(SCORING_PASSES):
                    pass_texts = texts.filter(
                        in_fold & (assigned_pass == pass_idx)
                    ).coalesce(n_tasks)
                    scores.append(_materialize_scores(model, pass_texts, scores_dir))
        scores = reduce(DataFrame.union, scores)
        # Round to bound the number of distinct values the exact percentile holds in memory.
        cutoff = percentile(F.round("log_perplexity", 3), quantile)
        lang_cutoffs = (
            scores.join(trusted_texts.select("text_key").distinct(), "text_key")
            .groupBy(col("lang").alias("limit_lang"))
            .agg(when(count("*") >= MIN_TRUSTED_TEXTS, cutoff).alias("cut"))
        )
        log_threshold = col("cut") + tolerance / sqrt("n_tokens")
        # Safe to broadcast: one row per language, and a model has a bounded number of languages.
        scores_with_cutoffs = scores.join(
            broadcast(lang_cutoffs), expr("lang <=> limit_lang"), "left"
        )
        return materialize(
            scores_with_cutoffs.select(
                "text_key",
                "n_tokens",
                exp("log_perplexity").alias("perplexity"),
                exp(log_threshold).alias("max_perplexity"),
                (col("log_perplexity") <= log_threshold).alias("passes"),
            )
        )
