"""Interpolated modified Kneser-Ney trigram models (Chen and Goodman), one per language.

All counts grow with the corpus, so they stay in distributed tables: trigram and bigram counts are
sharded by word pair, and unigram counts live in the vocabulary. Each shard also has a copy of the
statistics for the words in its pairs. Only a few dozen values per language are sent to every task.

To score texts, each trigram is joined with the shard for its last two words. That shard does not
have the interpolation weight of the first two, but the weight factors out of the probability,

    p(c | a b) = weight(a b) * (discounted(a b c) / discount mass(a b) + p(c | b)),

and the preceding trigram is looked up in the shard that does, so it applies the factor in advance.
Likewise, p(c | b) is weight(b) * p(c) for an unseen pair. These factors are applied to every word
in the vocabulary join, and each shard cancels them for the pairs it contains. The product is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, log, rint, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm import arrays
from orderloom.llm.arrays import BlockCodec
from orderloom.llm.frames import (
    ARROW_BATCH_BYTES_SETTING,
    choose_partition_count,
    materialize,
)
from orderloom.llm.vocabulary import (
    BEGIN,
    END,
    FIRST_WORD_ID,
    NO_TOKEN,
    EncodedChunk,
    Vocabulary,
    chunked,
)
from orderloom.session import setting
from orderloom.sources import storage

WORDS_PER_SHARD = 2_000_000
LOOKUPS_PER_TASK = 16_000_000
LOOKUPS_PER_STEP = 1 << 17
LOAD_SAMPLE = 0.02
# The JVM pools buffers of this size. Larger ones are allocated off-heap for every batch.
BLOCK_BYTES_PER_STEP = 1 << 20
# Blocks are already compressed. Parquet's codec would copy them into off-heap buffers.
AS_PACKED = {"compression": "none", "parquet.enable.dictionary": "false"}
# A word-shape token represents this many equally likely words.
WORDS_PER_SHAPE = 1 << 20
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Costs (negative log probabilities) are scaled to integers so that sums are order-independent.
COST_UNITS = 1 << 20

# A key is a pair of 32-bit tokens plus a third token. The pair is the shard key: a trigram's first
# two tokens during counting, and its last two in the model. A pair's context statistics are stored
# with CONTEXT as the third token.
CONTEXT = NO_TOKEN
KEY = [("gap", "<u8"), ("third", "<u4")]
COUNTED = np.dtype([*KEY, ("count", "<i8")])
# ``n1`` to ``n3`` count the distinct words that follow the context 1, 2 and 3+ times.
ENTRY = np.dtype([*KEY, ("count", "<i8"), ("n1", "<u4"), ("n2", "<u4"), ("n3", "<u4")])
WORD = np.dtype(
    [("token", "<u4"), ("probability", "<f8"), ("total", "<i8"), ("weight", "<f8")]
)
LOOKUP = np.dtype([*KEY, ("text", "<u4")])
TOKEN = np.dtype("<u4")
# Every copy of a text adds 1 to ``copies`` and its language index to ``languages``.
SUBTOTAL = np.dtype(
    [(n, "<i8") for n in ("text_key", "cost", "tokens", "copies", "languages")]
)

BLOCKS = pa.schema({"part": pa.int32(), "block": pa.binary()})
# Block kinds, in the order a scoring task receives them.
ENTRIES, WORDS, LOOKUPS, SUBTOTALS = range(4)
MESSAGES = pa.schema([*BLOCKS, ("kind", pa.int32()), ("text_keys", pa.binary())])
# A chunk after the vocabulary join: one subtotal per text, plus the texts' concatenated tokens.
TOKENISED = pa.schema(
    {
        "n_words": "int64",
        "first_token": "int64",
        "subtotals": "binary",
        "tokens": "binary",
    }
)
LOADS = pa.schema({"shard": pa.int32(), "n": pa.int64()})
SCORES = pa.schema(
    {
        "text_key": "int64",
        "lang": "string",
        "n_tokens": "int64",
        "log_perplexity": "double",
    }
)
# Per language and word: the number of distinct predecessors, the total continuation count of the
# pairs starting with the word, and how many of those counts are 1, 2 and 3+. Ids 1 to 4 also carry
# the count-of-counts: how many pairs and how many trigrams have a count equal to the id.
WORD_FIGURES = ("predecessors", "total", "n1", "n2", "n3", "pairs", "trigrams")
FIGURES = pa.schema(
    dict.fromkeys(("part", "token", "language", "id", *WORD_FIGURES), pa.int64())
)
STATISTICS = "token long, probability double, total long, weight double"


class SmoothingParams(NamedTuple):
    """Per-language discounts for counts 0 to 3+, unigram discount mass per token and pair count."""

    word_discounts: np.ndarray
    pair_discounts: np.ndarray
    trigram_discounts: np.ndarray
    share: np.ndarray
    n_pairs: np.ndarray


@dataclass(frozen=True)
class KneserNeyModel:
    """A sharded trigram model. Word costs are in the vocabulary, others in ``stand_in_costs``."""

    vocabulary: Vocabulary
    smoothing: SmoothingParams
    stand_in_costs: np.ndarray
    shards: DataFrame
    n_shards: int

    @classmethod
    def train(cls, texts: DataFrame, scratch: str | None = None) -> KneserNeyModel:
        """Train one model per ``lang`` on all trigrams in ``text``, without pruning."""
        spark = texts.sparkSession
        block_schema = from_arrow_schema(BLOCKS)
        with storage.temporary_folder(spark, "word-counts") as temp_dir:
            chunks = chunked(texts.withColumn("text_key", lit(0)), temp_dir)
            vocabulary = Vocabulary.learn(chunks, temp_dir)
            n_shards = choose_partition_count(
                spark, vocabulary.n_running_words, WORDS_PER_SHARD
            )
            entries = materialize_in_batches(
                vocabulary.encode(
                    chunks, partial(_count_trigrams, n_shards=n_shards), BLOCKS
                )
                .repartitionById(n_shards, "part")
                .mapInArrow(
                    partial(_build_model_entries, n_shards=n_shards), block_schema
                ),
                scratch,
                **AS_PACKED,
            )
            count_words = partial(
                _partial_word_stats, first_token=vocabulary.first_token
            )
            by_shard = entries.repartitionById(n_shards, "part")
            partial_stats = by_shard.mapInArrow(count_words, from_arrow_schema(FIGURES))
            partial_stats = materialize_in_batches(partial_stats, temp_dir)
            sums = [F.sum(name).alias(name) for name in WORD_FIGURES]
            totals = materialize(
                partial_stats.groupBy("token", "language", "id").agg(*sums), temp_dir
            )
            bucket_stats = totals.groupBy(
                "language",
                least("id", lit(FIRST_WORD_ID)).alias("id"),
                least("predecessors", lit(5)).alias("seen"),
            ).agg(count("*").alias("words"), *sums)
            smoothing, stand_in_costs = _estimate_smoothing(
                bucket_stats.toArrow(), vocabulary.n_tokens
            )
            compute_stats = partial(_word_statistics_batches, smoothing=smoothing)
            word_stats = materialize(
                totals.mapInArrow(compute_stats, STATISTICS), temp_dir
            )
            cost = sum(
                rint(-COST_UNITS * log(factor)) for factor in ("probability", "weight")
            )
            costs = word_stats.select("token", cost.cast("int").alias("cost"))
            words = vocabulary.words.join(costs, "token")
            vocabulary = replace(vocabulary, words=materialize(words, scratch))
            word_blocks = materialize(
                partial_stats.select(col("part").cast("int"), "token")
                .join(word_stats, "token")
                .repartitionById(n_shards, "part")
                .mapInArrow(_pack_words, block_schema),
                scratch,
                **AS_PACKED,
            )
        shards = entries.withColumn("kind", lit(ENTRIES))
        shards = shards.union(word_blocks.withColumn("kind", lit(WORDS)))
        return cls(vocabulary, smoothing, stand_in_costs, shards, n_shards)

    def score(self, texts: DataFrame, scratch: str | None = None) -> DataFrame:
        """Return ``lang``, ``n_tokens`` (including END) and ``log_perplexity`` per ``text_key``.

        ``texts`` must have ``lang``, ``text`` and a numeric ``text_key`` shared only by duplicates.
        Texts with no words, or in a language the model was not trained on, are omitted.
        """
        chunks = self._tokenised(texts, scratch)
        vocabulary = self.vocabulary
        first_task = arrays.lengths_to_offsets(self._tasks_per_shard(chunks))
        n_tasks = int(first_task[-1])
        schema = from_arrow_schema(MESSAGES)
        route_lookups = partial(_route_lookups, first_task=first_task)
        scorer_factory = partial(
            _ShardScorer, smoothing=self.smoothing, first_token=vocabulary.first_token
        )
        join_lookups = partial(
            _hash_join_lookups, scorer_of=scorer_factory, n_parts=n_tasks
        )
        sum_subtotals = partial(_sum_subtotals, languages=vocabulary.languages)
        return (
            chunks.mapInArrow(route_lookups, schema)
            .union(_replicate_shards(self.shards, first_task))
            .repartitionById(n_tasks, "part")
            .sortWithinPartitions("kind")
            .mapInArrow(join_lookups, from_arrow_schema(BLOCKS))
            .repartitionById(n_tasks, "part")
            .mapInArrow(sum_subtotals, from_arrow_schema(SCORES))
        )

    def _tokenised(self, texts: DataFrame, scratch: str | None) -> DataFrame:
        """Materialize texts as tokens, deleting temporary word files before the trigram shuffle."""
        tokenise = partial(_tokenise, stand_in_costs=self.stand_in_costs)
        with storage.temporary_folder(texts.sparkSession, "words") as temp_dir:
            chunks = chunked(texts, temp_dir, counted=False)
            tokens = self.vocabulary.encode(chunks, tokenise, TOKENISED)
            return materialize_in_batches(tokens, scratch, **AS_PACKED)

    def _tasks_per_shard(self, chunks: DataFrame) -> np.ndarray:
        """Return the task count per shard, with more for hot shards. Sampling only affects load."""
        task_counts = np.ones(self.n_shards, np.int64)
        n_words = chunks.agg(F.sum("n_words")).first()[0] or 0
        if n_words <= LOOKUPS_PER_TASK:
            return task_counts
        count_lookups = partial(_count_lookups_per_shard, n_shards=self.n_shards)
        sampled = chunks.sample(LOAD_SAMPLE, seed=0).mapInArrow(
            count_lookups, from_arrow_schema(LOADS)
        )
        # Chunks are few and uneven, so the sample estimates relative load better than absolute.
        loads = dict(sampled.groupBy("shard").agg(F.sum("n")).collect())
        shares = np.array([*loads.values()]) / sum(loads.values())
        task_counts[list(loads)] = np.ceil(shares * n_words / LOOKUPS_PER_TASK)
        return task_counts


def materialize_in_batches(
    df: DataFrame, scratch: str | None = None, **options: str
) -> DataFrame:
    """Materialize ``df`` using small Arrow batches, since each task must also hold a shard."""
    with setting(df.sparkSession, ARROW_BATCH_BYTES_SETTING, str(BLOCK_BYTES_PER_STEP)):
        return materialize(df, scratch, **options)


def discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts 0 to 3 from the numbers of n-grams seen one to four times."""
    estimate = FALLBACK_DISCOUNTS
    if count_of_counts.all():
        counts = np.arange(1, 4)
        scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
        fitted = (
            counts - (counts + 1) * scale * count_of_counts[1:] / count_of_counts[:-1]
        )
        estimate = fitted if (fitted > 0).all() else estimate
    return np.array([0.0, *estimate])


def _extract_trigrams(
    tokens: np.ndarray, lengths: np.ndarray, first_token: int
) -> tuple[np.ndarray, ...]:
    """Return trigrams as three token arrays. An n-word text has n + 2; the first is all BEGIN."""
    offsets = arrays.lengths_to_offsets(lengths + 4)
    padded = np.full(offsets[-1], first_token + BEGIN, np.uint32)
    padded[arrays.concat_ranges(offsets[:-1] + 3, lengths)] = tokens
    padded[offsets[1:] - 1] = first_token + END
    starts = arrays.concat_ranges(offsets[:-1], lengths + 2)
    return padded[starts], padded[1:][starts], padded[2:][starts]


def _pack_pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.uint64) << 32 | low


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (pairs >> 32).astype(np.uint32), pairs.astype(np.uint32)


def _language_indexes(tokens: np.ndarray, first_token: np.ndarray) -> np.ndarray:
    return np.searchsorted(first_token, tokens, "right") - 1


def _probability_to_cost(probability: np.ndarray) -> np.ndarray:
    return np.rint(-COST_UNITS * np.log(probability))


def _shard_ids(pairs: np.ndarray, n_shards: int) -> np.ndarray:
    return (arrays.mix_hash64(pairs) % n_shards).astype(np.int32)


def _group_by_partition(partition_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each partition id with its row indexes, in ascending order."""
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    return (
        (partition_id, order[run])
        for partition_id, run in arrays.iter_runs(partition_ids[order])
    )


def _delta_encode(keys: np.ndarray) -> np.ndarray:
    return np.diff(keys, prepend=np.uint64(0))


def _order(keys: np.ndarray, third_tokens: np.ndarray | None = None) -> np.ndarray:
    """Argsort by key, then by third token. Two plain sorts are faster than ``lexsort``."""
    order = np.argsort(keys)
    if third_tokens is None:
        return order
    ranks = np.zeros(len(keys), np.uint32)
    ranks[arrays.run_starts(keys[order])] = 1
    return order[
        np.argsort(_pack_pairs(np.cumsum(ranks, out=ranks), third_tokens[order]))
    ]


def _pack_shard_blocks(
    dtype: np.dtype, n_shards: int, pairs: np.ndarray, *fields: np.ndarray
) -> pa.RecordBatch:
    """Pack records into one block per shard. ``pairs`` must be sorted in ascending order."""
    codec, shards, blocks = BlockCodec(), [], []
    for shard, indexes in _group_by_partition(_shard_ids(pairs, n_shards)):
        shards.append(shard)
        block = arrays.make_structured_array(
            dtype, _delta_encode(pairs[indexes]), *(field[indexes] for field in fields)
        )
        blocks.append(codec.pack(block))
    return pa.record_batch([shards, blocks], schema=BLOCKS)


def _limit_batch_bytes(*batches: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return arrays.bounded_batches(batches, "block", BLOCK_BYTES_PER_STEP)


def _unpack_blocks(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype, *field_names: str
) -> Iterator[list[np.ndarray]]:
    """Yield the requested fields of each block, or all fields if none are given."""
    codec = BlockCodec()
    blocks = (block.as_py() for batch in batches for block in batch["block"])
    return (
        codec.unpack_fields(block, dtype, *(field_names or dtype.names))
        for block in blocks
    )


def _sum_by_key(
    blocks: Iterable[tuple[np.ndarray, ...]], n_key_cols: int = 1
) -> tuple[np.ndarray, ...]:
    """Group by the first ``n_key_cols`` columns and sum the rest, in O(distinct keys) memory."""

    def merge_buffer() -> tuple[np.ndarray, ...]:
        columns = list(map(np.concatenate, zip(*buffer)))
        buffer.clear()
        order = _order(*columns[:n_key_cols])
        starts = arrays.run_starts(*(key[order] for key in columns[:n_key_cols]))
        sums = (
            np.add.reduceat(column[order], starts) for column in columns[n_key_cols:]
        )
        return *(key[order[starts]] for key in columns[:n_key_cols]), *sums

    buffer, n_unmerged = [], 0
    for block in blocks:
        buffer.append(block)
        n_unmerged += len(block[0])
        if n_unmerged > WORDS_PER_SHARD:
            buffer, n_unmerged = [merge_buffer()], 0
    return merge_buffer() if buffer else ()


def _count_trigrams(chunk: EncodedChunk, n_shards: int) -> pa.RecordBatch:
    tokens = chunk.tokens[chunk.codes]
    first, middle, last = _extract_trigrams(
        tokens, chunk.texts["length"], chunk.first_token
    )
    non_padding = last != chunk.first_token + BEGIN
    occurrences = (
        _pack_pairs(first, middle)[non_padding],
        last[non_padding],
        np.ones(non_padding.sum(), np.int64),
    )
    return _pack_shard_blocks(COUNTED, n_shards, *_sum_by_key([occurrences], 2))


@arrays.releasing
def _build_model_entries(
    batches: Iterable[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate trigram counts per context, then reshard each trigram by its last two words."""
    blocks = (
        (np.cumsum(deltas), *rest) for deltas, *rest in _unpack_blocks(batches, COUNTED)
    )
    if aggregated := _sum_by_key(blocks, 2):
        arrays.release_memory()
        pairs, last, counts = aggregated
        starts = arrays.run_starts(pairs)
        successor_counts = [
            np.add.reduceat(np.minimum(counts, 3) == n, starts, dtype=np.uint32)
            for n in (1, 2, 3)
        ]
        markers = np.full(len(starts), CONTEXT, np.uint32)
        totals = np.add.reduceat(counts, starts)
        yield from _limit_batch_bytes(
            _pack_shard_blocks(
                ENTRY, n_shards, pairs[starts], markers, totals, *successor_counts
            )
        )
        run_lengths = np.diff(starts, append=len(pairs))
        first = (pairs >> 32).astype(np.uint32)
        pairs = _pack_pairs(pairs.astype(np.uint32), last)
        del aggregated, last, starts, markers, totals
        order = np.argsort(pairs)
        pairs, first, counts = pairs[order], first[order], counts[order]
        successor_counts = [np.repeat(n, run_lengths)[order] for n in successor_counts]
        del order, run_lengths
        yield from _limit_batch_bytes(
            _pack_shard_blocks(ENTRY, n_shards, pairs, first, counts, *successor_counts)
        )


@arrays.releasing
def _partial_word_stats(
    batches: Iterable[pa.RecordBatch], first_token: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Compute one shard's partial aggregates for each token in its pairs."""
    if not (batches := list(batches)):
        return

    def counts_to_tokens(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        tokens = (
            first_token[_language_indexes(keys.astype(np.uint32), first_token)] + counts
        )
        return tokens.astype(np.uint32)[counts <= 4]

    def decode_trigrams(block: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        deltas, third_tokens, counts = block
        is_trigram = third_tokens != CONTEXT
        suffixes = np.cumsum(deltas)[is_trigram]
        return suffixes, counts_to_tokens(suffixes, counts[is_trigram])

    blocks = _unpack_blocks(batches, ENTRY, "gap", "third", "count")
    suffixes, count_tokens = map(np.concatenate, zip(*map(decode_trigrams, blocks)))
    suffixes.sort()
    starts = arrays.run_starts(suffixes)
    pairs = suffixes[starts]
    continuation_counts = np.diff(starts, append=len(suffixes))
    del suffixes, starts
    prev_word, word = _unpack_pairs(pairs)
    starts = arrays.run_starts(prev_word)
    value_counts = partial(np.unique, return_counts=True)
    contributions = {
        "predecessors": value_counts(word),
        "total": (prev_word[starts], np.add.reduceat(continuation_counts, starts)),
        **{
            f"n{n}": value_counts(prev_word[np.minimum(continuation_counts, 3) == n])
            for n in (1, 2, 3)
        },
        "pairs": value_counts(counts_to_tokens(pairs, continuation_counts)),
        "trigrams": value_counts(count_tokens),
    }
    tokens, _ = value_counts(
        np.concatenate([stat_tokens for stat_tokens, _ in contributions.values()])
    )
    stats = np.zeros((len(WORD_FIGURES), len(tokens)), np.int64)
    for stat, (stat_tokens, values) in zip(stats, map(contributions.get, WORD_FIGURES)):
        stat[np.searchsorted(tokens, stat_tokens)] = values
    partition_ids = np.full(len(tokens), batches[0]["part"][0].as_py())
    language = _language_indexes(tokens, first_token)
    columns = [partition_ids, tokens, language, tokens - first_token[language], *stats]
    rows_per_batch = BLOCK_BYTES_PER_STEP // sum(
        field.type.byte_width for field in FIGURES
    )
    yield from pa.table(columns, schema=FIGURES).to_batches(rows_per_batch)


def _estimate_smoothing(
    bucket_stats: pa.Table, n_tokens: np.ndarray
) -> tuple[SmoothingParams, np.ndarray]:
    """Estimate smoothing parameters and costs for ids below FIRST_WORD_ID from bucketed counts."""
    language, ids, n_predecessors, n_words, *stats = (
        column.to_numpy() for column in bucket_stats.columns
    )
    dense = np.zeros((len(n_tokens), FIRST_WORD_ID + 1, len(WORD_FIGURES)), np.int64)
    np.add.at(dense, (language, ids), np.transpose(stats))
    count_of_counts = np.zeros((len(n_tokens), 6), np.int64)
    np.add.at(count_of_counts, (language, n_predecessors), n_words)
    *stats_by_id, pairs, trigrams = np.moveaxis(dense, 2, 0)
    discount_tables = [
        np.reshape([discounts(lang_counts[1:5]) for lang_counts in counts], (-1, 4))
        for counts in (count_of_counts, pairs, trigrams)
    ]
    discount_mass = (
        discount_tables[0][:, np.minimum(np.arange(6), 3)] * count_of_counts
    ).sum(axis=1)
    smoothing = SmoothingParams(
        *discount_tables, discount_mass / (n_tokens - 1), stats_by_id[0].sum(axis=1)
    )
    languages = np.arange(len(n_tokens))[:, None]
    probability, _, weight = _word_statistics(smoothing, languages, *stats_by_id)
    probability[:, BEGIN] = 1.0
    probability[:, END + 1 :] /= WORDS_PER_SHAPE
    return (
        smoothing,
        (_probability_to_cost(probability) + _probability_to_cost(weight))[
            :, :FIRST_WORD_ID
        ],
    )


def _word_statistics(
    smoothing: SmoothingParams, language: np.ndarray, *stats: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's unigram probability, context total and interpolation weight."""
    n_predecessors, total, *successor_counts = stats
    discounted = (
        n_predecessors
        - smoothing.word_discounts[language, np.minimum(n_predecessors, 3)]
    )
    probability = (discounted + smoothing.share[language]) / smoothing.n_pairs[language]
    discount_mass = sum(
        smoothing.pair_discounts[language, n] * successor_counts[n - 1]
        for n in (1, 2, 3)
    )
    return (
        probability,
        np.maximum(total, 1),
        np.where(total > 0, discount_mass / np.maximum(total, 1), 1.0),
    )


def _word_statistics_batches(
    batches: Iterable[pa.RecordBatch], smoothing: SmoothingParams
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = (batch[name].to_numpy() for name in ("language", *WORD_FIGURES[:5]))
        yield pa.record_batch(
            [batch["token"], *_word_statistics(smoothing, *columns)], WORD.names
        )


def _pack_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = BlockCodec()
    for batch in batches:
        block = arrays.make_structured_array(
            WORD, *(batch[name].to_numpy() for name in WORD.names)
        )
        yield pa.record_batch([batch["part"][:1], [codec.pack(block)]], schema=BLOCKS)


def _count_lookups_per_shard(
    batches: Iterable[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    for _, (_, middle, last) in _read_trigrams(batches):
        shards = _shard_ids(_pack_pairs(middle, last), n_shards)
        yield pa.record_batch(list(np.unique(shards, return_counts=True)), schema=LOADS)


def _replicate_shards(shards: DataFrame, first_task: np.ndarray) -> DataFrame:
    """Replicate each model block to every task assigned to its shard."""
    task_offsets = lit(first_task.astype(np.int32))
    shard = col("part")
    task_ids = explode(
        sequence(task_offsets[shard], task_offsets[shard + 1] - 1)
    ).alias("part")
    return shards.select(
        task_ids, "block", "kind", lit(None).cast("binary").alias("text_keys")
    )


def _word_subtotals(chunk: EncodedChunk, stand_in_costs: np.ndarray) -> np.ndarray:
    """Compute each text's baseline cost, treating all of its pairs as unseen."""
    costs = stand_in_costs.take(chunk.tokens - chunk.first_token, mode="clip")
    costs[chunk.known["code"].to_numpy()] = chunk.known["cost"].to_numpy()
    lengths = chunk.texts["length"]
    text_costs = np.add.reduceat(
        costs[chunk.codes], arrays.lengths_to_offsets(lengths)[:-1]
    )
    text_costs += stand_in_costs[BEGIN] + stand_in_costs[END]
    return arrays.make_structured_array(
        SUBTOTAL, chunk.texts["text_key"], text_costs, lengths + 1, 1, chunk.language
    )


def _tokenise(chunk: EncodedChunk, stand_in_costs: np.ndarray) -> pa.RecordBatch:
    codec = BlockCodec()
    subtotals = codec.pack(_word_subtotals(chunk, stand_in_costs[chunk.language]))
    tokens = codec.pack(chunk.tokens.astype(TOKEN)[chunk.codes])
    columns = [[len(chunk.codes)], [chunk.first_token], [subtotals], [tokens]]
    return pa.record_batch(columns, schema=TOKENISED)


def _read_trigrams(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, tuple[np.ndarray, ...]]]:
    """Yield the subtotals and trigrams of each tokenised chunk."""
    codec = BlockCodec()
    for batch in arrays.bounded_batches(batches, "tokens", BLOCK_BYTES_PER_STEP):
        for chunk in batch.to_pylist():
            subtotals = codec.unpack(chunk["subtotals"], SUBTOTAL)
            tokens = codec.unpack(chunk["tokens"], TOKEN)
            yield subtotals, _extract_trigrams(
                tokens, subtotals["tokens"] - 1, chunk["first_token"]
            )


@arrays.releasing
def _route_lookups(
    batches: Iterable[pa.RecordBatch], first_task: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for subtotals, trigrams in _read_trigrams(batches):
        yield from _limit_batch_bytes(
            _build_lookup_messages(subtotals, trigrams, first_task)
        )


def _build_lookup_messages(
    subtotals: np.ndarray, trigrams: tuple[np.ndarray, ...], first_task: np.ndarray
) -> pa.RecordBatch:
    codec = BlockCodec()
    text_keys = subtotals["text_key"]
    first, middle, last = trigrams
    pairs = _pack_pairs(middle, last)
    order = np.argsort(pairs)
    text_idx = np.repeat(
        np.arange(len(text_keys), dtype=np.int32), subtotals["tokens"] + 1
    )
    shards = _shard_ids(pairs, len(first_task) - 1)
    task_ids = first_task.take(shards)
    n_replicas = np.diff(first_task)
    salted_idx = np.flatnonzero((n_replicas > 1).take(shards))
    task_ids[salted_idx] += (
        text_keys[text_idx[salted_idx]] % n_replicas[shards[salted_idx]]
    )
    # Subtotals are only forwarded, so they can go to any task.
    messages = [
        (int(text_keys[0] % first_task[-1]), codec.pack(subtotals), SUBTOTALS, None)
    ]
    for task_id, positions in _group_by_partition(task_ids[order]):
        indexes = order[positions]
        task_text_idx = text_idx[indexes].astype(np.intp)
        present = np.bincount(task_text_idx, minlength=len(text_keys)) > 0
        local_text_idx = (np.cumsum(present) - 1)[task_text_idx]
        lookups = arrays.make_structured_array(
            LOOKUP, _delta_encode(pairs[indexes]), first[indexes], local_text_idx
        )
        messages.append(
            (task_id, codec.pack(lookups), LOOKUPS, text_keys[present].tobytes())
        )
    return pa.record_batch(list(zip(*messages)), schema=MESSAGES)


class _ShardScorer:
    """Computes adjustments to baseline word costs for trigrams ending in one shard's pairs."""

    def __init__(
        self,
        entries: list[bytes],
        words: list[bytes],
        smoothing: SmoothingParams,
        first_token: np.ndarray,
    ) -> None:
        self._smoothing = smoothing
        self._first_token = first_token
        self._read_entries(entries)
        word_stats = BlockCodec().unpack_all(pa.array(words, pa.binary()), WORD)
        self._statistics = word_stats.take(np.argsort(word_stats["token"]))
        self._tokens = self._statistics["token"].copy()
        # Most pairs are rare and never looked up, so their weights are computed lazily.
        self._weighed = np.zeros(len(self._pairs), bool)
        self._bigram, self._paid = np.ones(len(self._pairs)), np.zeros(len(self._pairs))
        self._in_advance = np.empty(len(self._pairs))
        arrays.release_memory()

    def _read_entries(self, entries: list[bytes]) -> None:
        """Index entry values by (pair index, third token). Clears ``entries`` in place."""
        codec = BlockCodec()
        trigram_discounts = self._smoothing.trigram_discounts
        # A sentinel context with the maximum key keeps every binary search in bounds.
        entries.append(codec.pack(np.array([(2**64 - 1, CONTEXT, 1, 1, 0, 0)], ENTRY)))
        n_entries = sum(codec.count(packed, ENTRY) for packed in entries)
        keys, third_tokens, values = (
            np.empty(n_entries, dtype) for dtype in (np.uint64, np.uint32, float)
        )
        start = 0
        for block in entries:
            deltas, third, counts, *successor_counts = codec.unpack_fields(
                block, ENTRY, *ENTRY.names
            )
            pairs = np.cumsum(deltas)
            stop = start + len(deltas)
            language = _language_indexes(pairs.astype(np.uint32), self._first_token)
            discount_mass = sum(
                trigram_discounts[:, n][language] * successor_counts[n - 1]
                for n in (1, 2, 3)
            )
            trigram_term = (
                counts - trigram_discounts[language, np.minimum(counts, 3)]
            ) / discount_mass
            values[start:stop] = np.where(
                third == CONTEXT, discount_mass / counts, trigram_term
            )
            keys[start:stop], third_tokens[start:stop] = pairs, third
            start = stop
        entries.clear()
        values[-1] = 1.0
        # Each block is already sorted by pair, so a stable sort only has to merge the runs.
        order = np.argsort(keys, kind="stable")
        for column in (keys, third_tokens, values):
            column[:] = column[order]
        del order
        is_first = np.append(True, keys[1:] != keys[:-1])
        self._pairs = keys[is_first]
        self._starts = np.flatnonzero(np.append(is_first, True)).astype(np.uint32)
        keys[0], keys[1:] = 0, is_first[1:]
        np.cumsum(keys, out=keys)
        keys <<= 32
        keys |= third_tokens
        del third_tokens, is_first
        order = np.argsort(keys, kind="stable")
        for column in (keys, values):
            column[:] = column[order]
        self._keys, self._values = keys, values

    def _weigh_pairs(self, pair_idx: np.ndarray) -> None:
        """Cache the context weight, bigram probability and baseline cost of the given pairs."""
        word_stats = self._statistics
        last_idx = self._starts[pair_idx + 1].astype(np.intp) - 1
        is_context = self._keys[last_idx].astype(np.uint32) == CONTEXT
        self._in_advance[pair_idx] = np.where(is_context, self._values[last_idx], 1.0)
        self._weighed[pair_idx] = True
        continuation_counts = last_idx - self._starts[pair_idx] + ~is_context
        suffix_idx = pair_idx[continuation_counts > 0]
        counts = continuation_counts[continuation_counts > 0]
        tokens = _unpack_pairs(self._pairs[suffix_idx])
        language = _language_indexes(tokens[0], self._first_token)
        discounted = (
            counts - self._smoothing.pair_discounts[language, np.minimum(counts, 3)]
        )
        prev_idx, word_idx = (
            np.searchsorted(self._tokens, column) for column in tokens
        )
        weight = word_stats["weight"][prev_idx]
        probability = word_stats["probability"][word_idx]
        ids = tokens[1] - self._first_token[language]
        words_per_token = np.where(
            (ids > END) & (ids < FIRST_WORD_ID), WORDS_PER_SHAPE, 1
        )
        self._bigram[suffix_idx] = (
            discounted / word_stats["total"][prev_idx] + weight * probability
        )
        self._in_advance[suffix_idx] /= words_per_token
        self._paid[suffix_idx] = _probability_to_cost(weight) + _probability_to_cost(
            probability / words_per_token
        )

    def cost(self, pairs: np.ndarray, third_tokens: np.ndarray) -> np.ndarray:
        """Return cost adjustments (0 for unseen pairs), searching once per run of equal pairs."""
        starts = arrays.run_starts(pairs)
        costs = np.zeros(len(pairs))
        query_pairs = pairs[starts]
        run_lengths = np.diff(starts, append=len(pairs))
        pair_idx = np.searchsorted(self._pairs, query_pairs)
        found = self._pairs[pair_idx] == query_pairs
        pair_idx = pair_idx[found]
        self._weigh_pairs(pair_idx[~self._weighed[pair_idx]])
        pair_idx = pair_idx.repeat(run_lengths[found])
        matched_idx = np.flatnonzero(found.repeat(run_lengths))
        unweighted = (
            _lookup_sorted(
                self._keys,
                self._values,
                _pack_pairs(pair_idx, third_tokens[matched_idx]),
                0.0,
            )
            + self._bigram[pair_idx]
        )
        costs[matched_idx] = (
            _probability_to_cost(unweighted * self._in_advance[pair_idx])
            - self._paid[pair_idx]
        )
        return costs


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, absent: float
) -> np.ndarray:
    indexes = np.searchsorted(keys, query_keys)
    return np.where(keys[indexes] == query_keys, values[indexes], absent)


def _lookup_subtotals(
    scorer: _ShardScorer, messages: list[tuple[bytes, bytes]]
) -> Iterator[np.ndarray]:
    """Yield per-text cost adjustments for the lookup blocks, batching small blocks together."""
    codec = BlockCodec()
    sizes = [codec.count(block, LOOKUP) for block, _ in messages]
    for _, batch_slice in arrays.iter_runs(
        arrays.lengths_to_offsets(sizes)[:-1] // LOOKUPS_PER_STEP
    ):
        blocks = [codec.unpack(block, LOOKUP) for block, _ in messages[batch_slice]]
        pairs = np.concatenate([np.cumsum(block["gap"]) for block in blocks])
        costs = scorer.cost(pairs, np.concatenate([block["third"] for block in blocks]))
        by_block = np.split(costs, np.cumsum(sizes[batch_slice])[:-1])
        sums = [
            np.bincount(block["text"].astype(np.intp), block_costs)
            for block, block_costs in zip(blocks, by_block)
        ]
        text_keys = np.frombuffer(
            b"".join(keys for _, keys in messages[batch_slice]), "<i8"
        )
        yield arrays.make_structured_array(
            SUBTOTAL, text_keys, np.concatenate(sums), 0, 0, 0
        )


@arrays.releasing
def _hash_join_lookups(
    batches: Iterable[pa.RecordBatch], scorer_of: partial[_ShardScorer], n_parts: int
) -> Iterator[pa.RecordBatch]:
    """Hash join one partition: load the shard (build side), then stream lookups (probe side)."""
    codec = BlockCodec()
    shard = {ENTRIES: [], WORDS: []}
    scorer = None
    for batch in arrays.bounded_batches(batches, "block", BLOCK_BYTES_PER_STEP):
        subtotals, lookups = [np.empty(0, SUBTOTAL)], []
        for _, block, kind, text_keys in zip(*batch.to_pydict().values()):
            if kind in shard:
                shard[kind].append(block)
            elif kind == SUBTOTALS:
                subtotals.append(codec.unpack(block, SUBTOTAL))
            else:
                lookups.append((block, text_keys))
        if lookups:
            scorer = scorer or scorer_of(shard.pop(ENTRIES), shard.pop(WORDS))
            subtotals.extend(_lookup_subtotals(scorer, lookups))
        subtotals = np.concatenate(subtotals)
        partitions = dict(_group_by_partition(subtotals["text_key"] % n_parts))
        blocks = [
            codec.pack(subtotals.take(indexes)) for indexes in partitions.values()
        ]
        yield pa.record_batch([list(partitions), blocks], schema=BLOCKS)


def _sum_subtotals(
    batches: Iterable[pa.RecordBatch], languages: list[str | None]
) -> Iterator[pa.RecordBatch]:
    if aggregated := _sum_by_key(map(tuple, _unpack_blocks(batches, SUBTOTAL))):
        text_keys, cost, n_tokens, n_copies, language_idx_sums = aggregated
        language = pa.array(languages, pa.string()).take(language_idx_sums // n_copies)
        columns = [
            text_keys,
            language,
            n_tokens // n_copies,
            cost / COST_UNITS / n_tokens,
        ]
        yield pa.record_batch(columns, schema=SCORES)
