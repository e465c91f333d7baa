import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from orderloom.llm import kneser_ney, quality, queries
from orderloom.llm.arrays import BlockCodec
from orderloom.llm.frames import materialize
from orderloom.llm.kneser_ney import WORDS_PER_SHAPE, KneserNeyModel
from orderloom.llm.vocabulary import (
    BEGIN,
    END,
    FIRST_WORD_ID,
    MAX_BUFFERED_BYTES,
    STUTTER,
    TEXT_BYTES_PER_STEP,
    Vocabulary,
    _batch_by_language,
    chunked,
)
from tests.llm.support import generate_text, sample_rows
from tests.support import get_executed_plan, sample_dir

DOCS = "doc_id long, lang string, text string"
TEXTS = "text_key long, lang string, text string"


class ReferenceModel:
    """Dictionary-based trigram model with Chen and Goodman's modified Kneser-Ney smoothing."""

    def __init__(self, sentences, n_tokens):
        self.uniform = 1 / (n_tokens - 1)
        counts = Counter(
            ngram for sentence in sentences for ngram in self.trigrams(sentence)
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order in (3, 2, 1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n, discounts = Counter(counts.values()), [0]
            if all(n[c] for c in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                discounts = [c - (c + 1) * y * n[c + 1] / n[c] for c in (1, 2, 3)]
            self.discounts[order] = [
                0,
                *(discounts if min(discounts) > 0 else (0.5, 1, 1.5)),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def trigrams(sentence):
        padded = [BEGIN, BEGIN, *sentence, END]
        return list(zip(padded, padded[1:], padded[2:]))

    def probability(self, ngram):
        if not ngram:
            return self.uniform
        lower_order_prob = self.probability(ngram[1:])
        next_counts = self.followers.get(ngram[:-1])
        if not next_counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(c, 3)] for c in next_counts.values())
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_counts.values())

    def log_perplexity(self, sentence):
        ngrams = self.trigrams(sentence)
        oov_penalty = sum(token < FIRST_WORD_ID for token in sentence) * math.log(
            WORDS_PER_SHAPE
        )
        return (
            oov_penalty - sum(math.log(self.probability(ngram)) for ngram in ngrams)
        ) / len(ngrams)


def tokens(spark, vocabulary, rows):
    """Return each text's token IDs, relative to its language's offset, keyed by text_key."""
    schema = pa.schema({"text_key": pa.int64(), "ids": pa.list_(pa.int64())})

    def extract_token_ids(chunk):
        ids = chunk.tokens[chunk.codes].astype(np.int64) - chunk.first_token
        ids_per_text = np.split(ids, np.cumsum(chunk.texts["length"])[:-1])
        return pa.record_batch(
            [chunk.texts["text_key"].tolist(), ids_per_text], schema=schema
        )

    chunks = chunked(spark.createDataFrame(rows, TEXTS))
    return dict(vocabulary.encode(chunks, extract_token_ids, schema).collect())


def test_encodes_rare_words_by_shape_and_repeated_words_as_stutter_tokens(spark):
    trusted_df = spark.createDataFrame([(0, "en", "the cat the dog the cat")], TEXTS)
    rows = [
        (0, "en", " the cat cat cat cat"),
        (1, "en", "dog émeu Dog DOG dog. dog, dog!! 12 |"),
    ]
    actual = tokens(spark, Vocabulary.learn(chunked(trusted_df)), rows)
    the_id, cat_id = FIRST_WORD_ID, FIRST_WORD_ID + 1
    assert actual[0] == [the_id, cat_id, cat_id, STUTTER, STUTTER]
    dog_id, emeu_id, *other_ids = actual[1]
    assert (
        dog_id == emeu_id
        and len({dog_id, *other_ids}) == 8
        and max(other_ids) < FIRST_WORD_ID
    )


def test_sharded_scores_match_reference_model(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "WORDS_PER_SHARD", 2000)
    monkeypatch.setattr(kneser_ney, "LOOKUPS_PER_TASK", 2500)
    monkeypatch.setattr(kneser_ney, "LOAD_SAMPLE", 1.0)
    sample = [row for row in sample_rows("documents") if len(row["text"]) < 1500]
    rows = [
        (r["doc_id"], {"es": None}.get(r["lang"], r["lang"]), r["text"]) for r in sample
    ]
    train_rows = rows[::2]
    model = KneserNeyModel.train(spark.createDataFrame(train_rows, TEXTS))
    counts = Counter(
        (lang, word) for _, lang, text in train_rows for word in text.encode().split()
    )
    vocab_words = {
        (row.lang, row.word.encode()) for row in model.vocabulary.words.collect()
    }
    assert model.n_shards > 2 and vocab_words == {
        word for word, n in counts.items() if n > 1
    }

    unscorable = [(-1, "en", None), (-2, "en", " "), (-3, "xx", "no model")]
    scored = model.score(
        spark.createDataFrame(rows + rows[:5] + unscorable, TEXTS)
    ).collect()
    actual = {row.text_key: tuple(row[1:]) for row in scored}
    expected = {}
    sentences = tokens(spark, model.vocabulary, rows)
    for lang, n_tokens in zip(model.vocabulary.languages, model.vocabulary.n_tokens):
        lang_sentences = {
            key: sentences[key] for key, row_lang, _ in rows if row_lang == lang
        }
        reference = ReferenceModel(
            [lang_sentences[key] for key, _, _ in train_rows if key in lang_sentences],
            n_tokens,
        )
        total = sum(
            reference.probability((BEGIN, BEGIN, word)) for word in range(1, n_tokens)
        )
        assert total == pytest.approx(1)
        for key, sentence in lang_sentences.items():
            log_perplexity = pytest.approx(reference.log_perplexity(sentence))
            expected[key] = lang, len(sentence) + 1, log_perplexity
    assert len(scored) == len(rows) and actual == expected


def test_large_vocabulary_keeps_separate_counts_per_word(spark):
    n_words = 70_000
    ids = range(FIRST_WORD_ID, FIRST_WORD_ID + n_words)
    # The last sentence gives one context enough distinct successors to overflow a 16-bit counter.
    sentences = [list(ids[n : n + 100]) for n in range(0, n_words, 100)]
    sentences.append([word for last in ids for word in (ids[0], ids[1], last)])
    eval_sentences = [
        sentences[0],
        sentences[-2],
        sentences[-2][::-1],
        sentences[-1][-30:],
    ]

    def make_texts_df(sentences):
        rows = [
            (n, "en", " ".join(f"w{word}" for word in sentence))
            for n, sentence in enumerate(sentences)
        ]
        return spark.createDataFrame(rows, TEXTS)

    scored = (
        KneserNeyModel.train(make_texts_df(sentences))
        .score(make_texts_df(eval_sentences))
        .collect()
    )
    reference = ReferenceModel(sentences, FIRST_WORD_ID + n_words)
    expected = [reference.log_perplexity(sentence) for sentence in eval_sentences]
    assert [row.log_perplexity for row in sorted(scored)] == pytest.approx(expected)


def test_large_shard_is_emitted_in_small_batches():
    token_ids = np.random.default_rng(0).integers(
        FIRST_WORD_ID, 200_000, (3, 400_000), np.uint32
    )
    pairs = np.sort(kneser_ney._pack_pairs(*token_ids[:2]))
    ones = np.ones(400_000, np.int64)
    count_blocks = kneser_ney._pack_shard_blocks(
        kneser_ney.COUNTED, 1, pairs, token_ids[2], ones
    )
    entries = list(kneser_ney._build_model_entries([count_blocks], n_shards=16))
    word_stats = list(kneser_ney._partial_word_stats(entries, np.array([0])))
    assert max(batch.nbytes for batch in entries + word_stats) < 2 << 20
    assert sum(batch["trigrams"].to_numpy().sum() for batch in word_stats) == len(ones)


def test_words_are_removed_from_disk_before_trigram_lookup(spark, tmp_path):
    texts_df = spark.createDataFrame(
        [(n, "en", generate_text(n, 50, 30)) for n in range(20)], TEXTS
    )
    scores_df = KneserNeyModel.train(texts_df).score(texts_df, str(tmp_path))
    (staging_path,) = tmp_path.iterdir()
    assert "words" not in spark.read.parquet(str(staging_path)).columns
    assert "Join" not in get_executed_plan(scores_df)
    assert sorted(row.text_key for row in scores_df.collect()) == list(range(20))


def test_chunks_deduplicate_words_across_small_arrow_batches(spark, configure):
    rows = [(n, ("en", "de", None)[n % 3], f"the same words w{n}") for n in range(60)]
    texts_df = materialize(spark.createDataFrame(rows, TEXTS).coalesce(1))
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    chunks = [
        (row.lang, row.n_words, len(row.words)) for row in chunked(texts_df).collect()
    ]
    assert Counter(chunks) == Counter([("en", 80, 23), ("de", 80, 23), (None, 80, 23)])


def test_chunks_combine_multiple_input_partitions(spark, monkeypatch):
    chunk_counts = []
    cores = spark.sparkContext.defaultParallelism

    def record_chunk_count(*args, **kwargs):
        chunks = chunked(*args, **kwargs)
        chunk_counts.append(chunks.count())
        return chunks

    monkeypatch.setattr(kneser_ney, "chunked", record_chunk_count)
    docs = spark.range(0, 300 * cores, 1, 6 * cores).selectExpr(
        "id AS doc_id", "'en' AS lang", "concat('the same words w', id) AS text"
    )
    quality_df = quality.evaluate_quality(docs, docs)
    assert quality_df.filter("n_tokens = 5").count() == 300 * cores
    assert max(chunk_counts) <= cores


def test_batch_by_language_bounds_buffer_and_preserves_all_rows():
    text, n_rows, consumed, emitted = "word " * 20_000, 1000, [], []

    def generate_batches():
        for key in range(n_rows):
            assert (len(consumed) - len(emitted)) * len(text) <= MAX_BUFFERED_BYTES
            consumed.append((key, "en" if key % 2 else f"l{key % 80}"))
            yield pa.record_batch(
                {"text_key": [key], "lang": [consumed[-1][1]], "text": [text]}
            )

    for batch in _batch_by_language(generate_batches()):
        assert (
            len(batch["lang"].unique()) == 1
            and len(batch) * len(text) <= TEXT_BYTES_PER_STEP
        )
        emitted += zip(batch["text_key"].to_pylist(), batch["lang"].to_pylist())
    assert sorted(emitted) == consumed and len(consumed) == n_rows


@pytest.mark.parametrize(
    "rows", [[], [(2**64 - 1, 0, -1, 2**24, 0, 7), (0, 0, 2**40, 1, 0, 0)]]
)
def test_unpacked_fields_match_original_records(rows):
    codec = BlockCodec()
    records = np.array(rows, kneser_ney.ENTRY)
    names = records.dtype.names[::-1]
    fields = codec.unpack_fields(codec.pack(records), records.dtype, *names)
    for name, field in zip(names, fields, strict=True):
        np.testing.assert_array_equal(field, records[name], strict=True)


def test_context_only_shard_produces_no_word_stats():
    context = np.array(
        [(5 << 32 | 6, kneser_ney.CONTEXT, 1, 1, 0, 0)], kneser_ney.ENTRY
    )
    shard = pa.record_batch(
        [[0], [BlockCodec().pack(context)]], schema=kneser_ney.BLOCKS
    )
    assert sum(map(len, kneser_ney._partial_word_stats([shard], np.array([0])))) == 0


@pytest.mark.parametrize(("fraction", "tasks"), [(0.0, 1), (0.3, 40), (0.7, 40)])
def test_task_count_scales_with_total_words_not_sample_size(
    spark, monkeypatch, fraction, tasks
):
    monkeypatch.setattr(kneser_ney, "LOOKUPS_PER_TASK", 11)
    monkeypatch.setattr(kneser_ney, "LOAD_SAMPLE", fraction)
    subtotals = BlockCodec().pack(np.array([(0, 0, 41, 1, 0)], kneser_ney.SUBTOTAL))
    chunk = (
        40,
        0,
        subtotals,
        BlockCodec().pack(np.full(40, FIRST_WORD_ID, kneser_ney.TOKEN)),
    )
    chunks = spark.createDataFrame([chunk] * 11, kneser_ney.TOKENISED.names).coalesce(1)
    model = KneserNeyModel(None, None, None, None, n_shards=1)
    assert model._tasks_per_shard(chunks).tolist() == [tasks]


def test_handles_edge_case_rows(spark, monkeypatch):
    valid_rows = [
        (n, "en" if n % 2 else None, generate_text(n, 200, 300)) for n in range(60)
    ]
    edge_cases = {
        (100, "en", None): False,
        (101, "en", ""): False,
        (102, None, " \n"): False,
        (103, "xx", "a language without trusted text"): True,
        (104, "en", "w1"): True,
        (105, "en", generate_text(105, 100_000, 300)): True,
        (106, "en", "w1 " * 300): False,
        (107, None, generate_text(107, 200, 300).upper()): False,
        (None, "en", generate_text(108, 200, 300)): True,
    }
    conflicting_columns = {
        name: lit("x") for name in ("text_key", "kept", "row", "passes")
    }
    docs = spark.createDataFrame(
        [*valid_rows, *edge_cases, *edge_cases], DOCS
    ).withColumns(conflicting_columns)
    trusted_df = spark.createDataFrame(
        [(n,) for n in [*range(50), 0, 100, None]], "doc_id long"
    )
    actual = quality.evaluate_quality(docs, trusted_df).collect()
    expected = [(row[0], True) for row in valid_rows] + [
        (row[0], kept) for row, kept in edge_cases.items()
    ] * 2
    assert Counter((row.doc_id, row.kept) for row in actual) == Counter(expected)
    assert {row.doc_id for row in actual if row.perplexity is None} == {
        100,
        101,
        102,
        103,
    }

    monkeypatch.setattr(quality, "MOST_BROADCAST_IDS", 0)
    filtered_df = quality.drop_low_quality(docs, trusted_df)
    assert filtered_df.columns == docs.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        n for n, ok in expected if ok
    )


@pytest.mark.parametrize("rows", [[], [(1, "en", "nothing here is trusted")]])
def test_keeps_documents_when_training_set_is_empty(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    assert [
        row.kept for row in quality.evaluate_quality(docs, docs.limit(0)).collect()
    ] == [True for _ in rows]


def test_accuracy_on_held_out_labels(spark):
    data_dir = sample_dir("sf0.01")
    trusted_df = queries.read_trusted_ids(spark, data_dir).filter("doc_id % 3 != 0")
    quality_df = quality.evaluate_quality(
        spark.read.parquet(f"{data_dir}/documents.parquet"), trusted_df
    )
    predictions = dict(quality_df.select("doc_id", "kept").collect())
    labels = sample_rows("labels", "sf0.01")
    high_quality_preds = [
        predictions[row["doc_id"]]
        for row in labels
        if row["quality"] and row["doc_id"] % 3 == 0
    ]
    low_quality_preds = [
        predictions[row["doc_id"]] for row in labels if not row["quality"]
    ]
    assert sum(high_quality_preds) >= 0.99 * len(high_quality_preds)
    assert sum(low_quality_preds) <= 0.1 * len(low_quality_preds)
