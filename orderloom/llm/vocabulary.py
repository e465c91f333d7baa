"""Language model tokenization: a token per word seen at least twice, and shape tokens for the rest.

The vocabulary grows with the corpus, so it stays a DataFrame and is never loaded into one task.
Texts are stored in chunks of a few megabytes, and only the distinct words of each chunk are joined
with the vocabulary, using 64-bit hashes as the join key.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm import arrays
from orderloom.llm.arrays import BlockCodec
from orderloom.llm.frames import (
    ARROW_BATCH_BYTES_SETTING,
    hash_partition_id,
    choose_partition_count,
    materialize,
)
from orderloom.session import setting

MAX_LANGUAGES = 256
TEXT_BYTES_PER_STEP = 6 << 20
# Tasks receive texts in small batches and buffer them by language.
INPUT_BATCH_BYTES = 1 << 20
MAX_BUFFERED_BYTES = 3 * TEXT_BYTES_PER_STEP
# Readers load a whole row group, and by default Parquet writes at least 100 chunks per group.
# Dictionary encoding is disabled because the words in a chunk are already distinct.
CHUNK_WRITE_OPTIONS = {
    "parquet.block.size": str(TEXT_BYTES_PER_STEP),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}
TOKENS_PER_PARTITION = 16_000_000
NO_TOKEN = 0xFFFFFFFF

# STUTTER marks a word equal to the previous two, which is rare in real text but common in filler.
BEGIN, END, STUTTER, FIRST_SHAPE = range(4)
CASE_PREDICATES = (
    pc.utf8_is_lower,
    pc.utf8_is_title,
    pc.utf8_is_upper,
    pc.utf8_is_digit,
)
N_ENDINGS = 5
FIRST_WORD_ID = FIRST_SHAPE + (len(CASE_PREDICATES) + 1) * N_ENDINGS

# ``codes`` are indices into ``words``, with one extra index for STUTTER. ``stand_ins`` holds the
# fallback id of each code, used when its word is out of vocabulary.
CHUNK_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "n_words": pa.int64(),
        "words": pa.list_(pa.string()),
        "counts": pa.list_(pa.int64()),
        "texts": pa.binary(),
        "codes": pa.binary(),
        "stand_ins": pa.binary(),
    }
)
TEXT_DTYPE = np.dtype([("text_key", "<i8"), ("length", "<i8")])
CODE_DTYPE = np.dtype("<u4")


class EncodedChunk(NamedTuple):
    """A tokenized chunk, where ``tokens[codes]`` gives the concatenated tokens of its texts.

    A token is the language's ``first_token`` offset plus an id, such as END or a word id.
    ``known`` holds the vocabulary rows that match the chunk, keyed by ``code``.
    """

    language: int
    first_token: int
    texts: np.ndarray
    codes: np.ndarray
    tokens: np.ndarray
    known: pa.Table


def chunked(
    texts: DataFrame, scratch: str | None = None, counted: bool = True
) -> DataFrame:
    """Materialize texts and their ``text_key`` as single-language chunks.

    Texts without words are dropped. The word counts needed to learn a vocabulary are kept only
    if ``counted`` is true.
    """
    chunks = texts.select("text_key", "lang", "text").mapInArrow(
        _build_chunks, from_arrow_schema(CHUNK_SCHEMA)
    )
    chunks = chunks.withColumn("chunk", monotonically_increasing_id())
    with setting(texts.sparkSession, ARROW_BATCH_BYTES_SETTING, str(INPUT_BATCH_BYTES)):
        return materialize(
            chunks if counted else chunks.drop("counts"), scratch, **CHUNK_WRITE_OPTIONS
        )


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from ``lang`` and ``word`` to ``token``, with each language's token offset."""

    languages: list[str | None]
    words: DataFrame
    first_token: np.ndarray
    n_tokens: np.ndarray
    n_running_words: int

    @classmethod
    def learn(cls, chunks: DataFrame, scratch: str | None = None) -> Vocabulary:
        """Build a vocabulary from the words that occur at least twice within a ``lang``."""
        word_totals = dict(
            chunks.groupBy("lang").agg(F.sum("n_words")).take(MAX_LANGUAGES + 1)
        )
        if len(word_totals) > MAX_LANGUAGES:
            raise ValueError(f"One model holds at most {MAX_LANGUAGES} languages")
        languages = sorted(word_totals, key=repr)
        n_running_words = sum(word_totals.values())
        # Rank words within each partition and interleave the ids across partitions. Frequent words
        # get small ids, which compress well.
        n_partitions = choose_partition_count(
            chunks.sparkSession, n_running_words, TOKENS_PER_PARTITION
        )
        partition_id = hash_partition_id(n_partitions, "word")
        rank = row_number().over(
            Window.partitionBy("lang", partition_id).orderBy(desc("n"), "word")
        )
        word_id = FIRST_WORD_ID + (rank.cast("long") - 1) * n_partitions + partition_id
        words = materialize(
            chunks.select("lang", inline(arrays_zip("words", "counts")))
            .groupBy("lang", col("words").alias("word"))
            .agg(F.sum("counts").alias("n"))
            .filter("n > 1")
            .select("lang", "word", word_id.alias("id")),
            scratch,
        )
        n_tokens, n_ids = np.full((2, len(languages)), FIRST_WORD_ID, np.int64)
        for language, count, max_id in (
            words.groupBy("lang").agg(F.count("*"), F.max("id")).collect()
        ):
            lang_index = languages.index(language)
            n_tokens[lang_index], n_ids[lang_index] = FIRST_WORD_ID + count, max_id + 1
        if n_ids.sum() > NO_TOKEN:
            raise ValueError(f"One model holds at most {NO_TOKEN} tokens")
        first_token = arrays.lengths_to_offsets(n_ids)[:-1]
        token_offset = when(lit(False), 0)
        for language, token in zip(languages, first_token.tolist()):
            token_offset = token_offset.when(col("lang").eqNullSafe(language), token)
        words = words.select("lang", "word", (token_offset + col("id")).alias("token"))
        return cls(languages, words, first_token, n_tokens, n_running_words)

    def encode(
        self,
        chunks: DataFrame,
        transform: Callable[[EncodedChunk], pa.RecordBatch],
        output_schema: pa.Schema,
    ) -> DataFrame:
        """Tokenize each chunk and apply ``transform`` to it, skipping unknown languages."""
        languages = self.languages
        first_token = self.first_token.tolist()

        def encode_chunk(chunk: pa.Table, known_words: pa.Table) -> pa.Table:
            if (language := chunk["lang"][0].as_py()) not in languages:
                return output_schema.empty_table()
            codec = BlockCodec()
            lang_index = languages.index(language)
            texts = codec.unpack_all(chunk["texts"], TEXT_DTYPE)
            codes = codec.unpack_all(chunk["codes"], CODE_DTYPE)
            tokens = (
                codec.unpack_all(chunk["stand_ins"], CODE_DTYPE)
                + first_token[lang_index]
            )
            tokens[known_words["code"].to_numpy()] = known_words["token"].to_numpy()
            encoded = EncodedChunk(
                lang_index, first_token[lang_index], texts, codes, tokens, known_words
            )
            return pa.Table.from_batches([transform(encoded)])

        join_key = xxhash64("lang", "word").alias("key")
        known_words = (
            chunks.select("chunk", "lang", posexplode("words").alias("code", "word"))
            .select(col("chunk").alias("its_chunk"), "code", join_key)
            .join(self.words.select("*", join_key).drop("lang", "word"), "key")
            .drop("key")
        )
        by_chunk = chunks.drop("words", "counts").groupBy("chunk")
        return by_chunk.cogroup(known_words.groupBy("its_chunk")).applyInArrow(
            encode_chunk, from_arrow_schema(output_schema)
        )


def _batch_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer rows into large single-language batches, since each word is joined once per chunk."""
    buffers = defaultdict(list)
    buffer_bytes = Counter()

    def flush(language: str | None) -> pa.RecordBatch:
        del buffer_bytes[language]
        return pa.concat_batches(buffers.pop(language))

    for batch in arrays.bounded_batches(batches, "text", INPUT_BATCH_BYTES):
        for language in batch["lang"].unique().to_pylist():
            rows = batch.filter(
                pc.is_in(batch["lang"], pa.array([language], pa.string()))
            )
            if (
                language in buffers
                and buffer_bytes[language] + rows.nbytes > TEXT_BYTES_PER_STEP
            ):
                yield flush(language)
            buffers[language].append(rows)
            buffer_bytes[language] += rows.nbytes
        while buffer_bytes.total() > MAX_BUFFERED_BYTES:
            yield flush(max(buffer_bytes, key=buffer_bytes.get))
    yield from map(flush, list(buffers))


@arrays.releasing
def _build_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = BlockCodec()
    for batch in _batch_by_language(batches):
        distinct_words, codes, offsets = arrays.split_words(batch["text"])
        if not len(codes):
            continue
        counts = pa.array(np.bincount(codes, minlength=len(distinct_words)))
        is_repeat = np.append(np.diff(codes, prepend=-1) == 0, False)
        is_repeat[offsets] = False
        codes[np.flatnonzero(is_repeat[1:] & is_repeat[:-1]) + 1] = len(distinct_words)
        fallback_ids = np.append(FIRST_SHAPE + _word_shapes(distinct_words), STUTTER)
        texts = arrays.make_structured_array(
            TEXT_DTYPE, batch["text_key"].to_numpy(), np.diff(offsets)
        )
        list_columns = [
            pa.ListArray.from_arrays([0, len(distinct_words)], values)
            for values in (distinct_words, counts)
        ]
        blocks = (
            texts[texts["length"] > 0],
            codes.astype(CODE_DTYPE),
            fallback_ids.astype(CODE_DTYPE),
        )
        packed_columns = ([codec.pack(block)] for block in blocks)
        yield pa.record_batch(
            [batch["lang"][:1], [len(codes)], *list_columns, *packed_columns],
            schema=CHUNK_SCHEMA,
        )


def _word_shapes(words: pa.Array) -> np.ndarray:
    """Return a shape id for each word, based on its letter case and trailing punctuation."""
    case_masks = [
        is_case(words).to_numpy(zero_copy_only=False) for is_case in CASE_PREDICATES
    ]
    data, offsets = arrays.to_byte_buffer(words)
    data = np.pad(data, (2, 0))
    last_byte = data[offsets[1:] + 1]
    second_last_byte = data[offsets[1:]]
    is_punct = np.isin(np.arange(256), list(string.punctuation.encode()))
    has_double_punct = (
        is_punct[last_byte] & is_punct[second_last_byte] & (np.diff(offsets) > 1)
    )
    ending_masks = [
        has_double_punct,
        last_byte == ord("."),
        last_byte == ord(","),
        is_punct[last_byte],
    ]
    case_ids = np.select(case_masks, range(len(case_masks)), len(case_masks))
    return case_ids * N_ENDINGS + np.select(
        ending_masks, range(len(ending_masks)), len(ending_masks)
    )
