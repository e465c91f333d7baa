import math
import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from orderloom.llm import packing, queries, tokens
from tests.llm.support import DOCS, generate_text, sample_rows
from tests.support import sample_dir

FRAGMENTS = [
    "it",
    "'s",
    "'",
    "A",
    " ",
    "\n",
    ".",
    "!!",
    "7",
    "é",
    "́",
    "Σ",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)


@pytest.fixture(scope="module", params=[queries.TOKENIZER_NAME, "byte_bpe_50k.json"])
def tokenizer_and_encoder(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text("utf-8")
    encoder = tokens.Encoder(tokenizer_json)
    assert encoder.by_word == (request.param == queries.TOKENIZER_NAME)
    return Tokenizer.from_str(tokenizer_json), encoder


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path())
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), zlib.crc32(
                as_bytes(piece_tokens)
            )


def assert_packed(pieces, rows, capacity):
    """Check piece contents and offsets, and return the length of each sequence."""
    assert Counter(row[:5] for row in pieces) == Counter(
        expected_pieces(rows, capacity)
    )
    sequence_lengths = Counter()
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] <= capacity - row.length
        sequence_lengths[row.sequence_id] += row.length
    return list(sequence_lengths.values())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.none() | TEXTS))
def test_encoder_matches_tokenizer(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    expected = [
        as_bytes(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts
    ]
    assert encoder.encode(pa.array(texts, pa.string())) == expected


@given(st.lists(st.integers(1, 20)), st.integers(1, 6))
def test_best_fit_matches_reference_implementation(lengths, open_bins):
    bins, closed_bins = [], []
    for length in lengths:
        best_fit = max((load for load in bins if load + length <= 20), default=0)
        if best_fit:
            bins.remove(best_fit)
        bins = sorted([*bins, best_fit + length])
        if len(bins) > open_bins:
            closed_bins.append(bins.pop())
    pieces = [(n, 0, 0, bytes(4 * length)) for n, length in enumerate(lengths)]
    packed = packing.pack_best_fit(pieces, 20, open_bins)
    assert [len(sequence.ids) // 4 for sequence in packed] == closed_bins + bins[::-1]


def test_handles_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(packing, "TEXT_BYTES_PER_STEP", 10)
    monkeypatch.setattr(tokens, "MOST_REMEMBERED_BYTES", 30)
    rows = [(1, None), (2, ""), (None, "no id"), (3, "a " * 15), (4, "a " * 16)]
    rows.append((5, generate_text(1, 20_000)))
    conflicting_columns = {
        name: lit("x") for name in ("ids", "length", "offset", "sequence_id")
    }
    docs = (
        spark.createDataFrame(rows * 2, DOCS)
        .coalesce(2)
        .withColumns(conflicting_columns)
    )
    sequences_df = packing.pack_documents(
        docs, queries.resolve_tokenizer_path(), capacity=16, open_bins=3
    )
    assert_packed(queries.piece_checksums(sequences_df).collect(), rows * 2, 16)
    assert packing.pack_documents(
        docs.limit(0), queries.resolve_tokenizer_path()
    ).isEmpty()


def test_query_packs_sample_documents_near_optimally(spark):
    rows = [(row["doc_id"], row["text"]) for row in sample_rows("documents", "sf0.01")]
    pieces = queries.packed_pieces(spark, sample_dir("sf0.01")).collect()
    lengths = assert_packed(pieces, rows, 2048)
    assert len(lengths) <= 1.02 * math.ceil(sum(lengths) / 2048)
