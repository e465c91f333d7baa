from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from orderloom.llm import packing
from orderloom.llm.frames import VECTORED_READS_SETTING, materialize
from orderloom.llm.tally import ChunkedCorpus
from tests.llm.support import replace_random_words, generate_text
from tests.llm.test_packing import expected_pieces

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
# Fake credential used only for testing.
TOKEN = "3b7e1c9a04f6d28e5a7c0b19d4e86f2a71c5093d"


def export(spark, data_dir, rows, trusted_ids):
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels_df = spark.createDataFrame(
        [(n, 1) for n in trusted_ids], "doc_id long, quality int"
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    texts = {n: generate_text(n, 300, 400) for n in range(60)}
    texts |= {
        60: f'{generate_text(60, 300, 400)} token = "{TOKEN}"',
        61: generate_text(61, 30_000, 400),
    }
    clean_ids = set(texts)
    texts |= {
        70: None,
        71: "",
        72: "BUY!! NOW!! " * 100,
        80: texts[1],
        81: replace_random_words(texts[2], 3, 0),
    }
    rows = [(n, text, "en", ("web", None)[n % 2], None) for n, text in texts.items()]
    data_dir = export(spark, tmp_path, [*rows, rows[5]], range(40))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = docs.selectExpr("*", "1 AS row", "2 AS copy")
    results, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        results.append(docs.collect())
    filtered, deduplicated, redacted, mixed, packed = results

    assert {row.doc_id for row in filtered} == clean_ids | {80, 81}
    assert sorted(row.doc_id for row in deduplicated) == sorted(clean_ids)
    redacted_text = texts[60].replace(TOKEN, "[REDACTED]")
    assert set(redacted) - set(deduplicated) == {
        (60, redacted_text, "en", "web", len(redacted_text), 1, 2)
    }
    assert len(redacted) == len(deduplicated)
    assert set(mixed) < set(redacted) and max(Counter(mixed).values()) > 2
    expected = expected_pieces([row[:2] for row in mixed], 2048)
    assert Counter(row[:4] for row in packed) == Counter(
        piece[:4] for piece in expected
    )


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None)]])
def test_corpus_without_text_produces_no_sequences(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, export(spark, tmp_path, rows, [])).isEmpty()


@pytest.mark.parametrize(("chosen", "in_force"), [(None, "false"), ("true", "true")])
def test_mixing_disables_vectored_reads_unless_configured(spark, chosen, in_force):
    session = spark.newSession()
    if chosen:
        session.conf.set(VECTORED_READS_SETTING, chosen)
    corpus_pipeline.mix(
        session, session.createDataFrame([(1, "a", "en", "web", 1)], DOCUMENTS), ""
    )
    assert session.conf.get(VECTORED_READS_SETTING, None) == in_force


def test_packing_input_batch_size_is_bounded(spark, monkeypatch):
    original = packing.bounded_batches
    batch_bytes = packing.TEXT_BYTES_PER_STEP

    def check_batch_sizes(batches, *args):
        for batch in batches:
            if batch.nbytes > 1.5 * batch_bytes:
                raise MemoryError(batch.nbytes)
            yield from original([batch], *args)

    monkeypatch.setattr(packing, "bounded_batches", check_batch_sizes)
    docs = spark.range(0, 48, 1, 1).selectExpr(
        "id AS doc_id", f"repeat(' ', {batch_bytes // 16}) AS text"
    )
    assert corpus_pipeline.pack(spark, docs, "").count() == 48


def test_chunk_processing_uses_system_memory_pool(spark):
    output_schema = pa.schema({"allocator": pa.string()})
    corpus = ChunkedCorpus.of(
        spark.createDataFrame([(1, "a", "en", "web", 1)], DOCUMENTS)
    )
    allocator_df = corpus.revisit(
        spark.createDataFrame([(0,)], "chunk int"),
        lambda *_: pa.table(
            [[pa.default_memory_pool().backend_name]], schema=output_schema
        ),
        output_schema,
    )
    assert allocator_df.collect() == [("system",)]
