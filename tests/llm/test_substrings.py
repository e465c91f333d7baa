import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from orderloom.llm import queries, substrings
from orderloom.llm.induced_sort import iter_sorted_suffixes
from orderloom.llm.spill import Workspace
from tests.llm.support import (
    DOCS,
    replace_random_words,
    to_sorted_tuples,
    generate_text,
    sample_rows,
)
from tests.support import sample_dir

TINY_WORKSPACE = Workspace(memory=64, block=5)
FRAGMENTS = [b"a", b"b", b"c", b"\0", b"\xff", b"abab", b"cabcab" * 3]


def assert_suffix_order_matches_python(text, limit, space):
    blocks = list(iter_sorted_suffixes(np.frombuffer(text, np.uint8), limit, space))
    expected_order = sorted(range(len(text)), key=lambda pos: text[pos:], reverse=True)
    prefixes = [text[pos : pos + limit] for pos in expected_order]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert [pos for positions, _ in blocks for pos in positions] == expected_order
    assert [n for _, lengths in blocks for n in lengths] == expected_lcp


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40),
    st.integers(1, 30),
    st.sampled_from([TINY_WORKSPACE, Workspace()]),
)
def test_suffix_order_and_common_prefixes(fragments, limit, space):
    assert_suffix_order_matches_python(b"".join(fragments), limit, space)


@pytest.mark.parametrize("space", [Workspace(512, 50), Workspace()])
def test_suffix_sort_handles_deep_recursion(space):
    previous, fibonacci = b"a", b"ab"
    while len(fibonacci) < 2000:
        previous, fibonacci = fibonacci, fibonacci + previous
    for text in (fibonacci, b"z" * 300, generate_text(1, 200, 30).encode() * 4):
        assert_suffix_order_matches_python(text, 50, space)


def test_external_suffix_sort_has_bounded_peak_memory():
    space = Workspace(memory=32 << 10, block=2048)
    half = (
        random.Random(0)
        .randbytes(500_000)
        .translate(bytes(97 + n % 4 for n in range(256)))
    )
    text = space.collect([np.frombuffer(half * 2, np.uint8)], np.uint8)
    tracemalloc.start()
    repeat_count = sum(
        (lcp == 50).sum() for _, lcp in iter_sorted_suffixes(text, 50, space)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert repeat_count == len(half) - 49
    assert peak_bytes < 8 * len(text) / 4


def brute_force_deduplicate(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for pos in range(len(text) - length + 1):
            first_doc_ids.setdefault(text[pos : pos + length], doc_id)
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if doc_id is not None and first_doc_ids[text[pos : pos + length]] < doc_id:
                removal_mask[pos : pos + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, removed in zip(text, removal_mask) if not removed
        )


def assert_matches_brute_force(docs_df, rows, length=50, **options):
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            [tuple(span) for span in row.removed],
            bytes(row.kept),
        )
        for row in substrings.remove_repeats(docs_df, length, **options).collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force_deduplicate(rows, length)
    )


def test_remove_repeats_handles_edge_case_rows(spark):
    passage = generate_text(1, 40)
    other_passage = generate_text(2, 40)
    rows = [
        (-5, f"{passage}|{other_passage}"),
        (1, passage[:49]),
        (2, passage[:50]),
        (3, passage[:50] + other_passage[-50:]),
        (4, None),
        (5, ""),
        (6, "é東" * 40),
        (7, "x" + "é東" * 30),
        (8, generate_text(3, 30) * 2),
        (8, generate_text(3, 30) * 2),
        (None, generate_text(4, 30) + passage),
        (9, generate_text(4, 30)),
        (10, "a" * 9000),
        (11, "a" * 60),
        (12, generate_text(5, 30)[:30]),
        (13, generate_text(5, 30)[30:60]),
        (14, generate_text(5, 30)),
        (2**62, generate_text(6, 40_000) + other_passage),
    ]
    conflicting_columns = {
        name: lit("x") for name in ("chunk", "start", "kept", "shard")
    }
    assert_matches_brute_force(
        spark.createDataFrame(rows, DOCS).withColumns(conflicting_columns), rows
    )


@pytest.mark.parametrize("length", [8, 50])
def test_many_chunks_hot_anchors_and_spilled_shards(
    spark, small_chunks, monkeypatch, length
):
    monkeypatch.setattr(substrings, "SHARD_BYTES", 30_000)
    monkeypatch.setattr(substrings, "HOT_ANCHOR", 20)
    near_duplicates = [
        replace_random_words(generate_text(0, 80), seed % 4, seed) for seed in range(60)
    ]
    pairs = [
        replace_random_words(generate_text(seed // 2, 150), 3, seed)
        + generate_text(99, 12)
        for seed in range(2, 70)
    ]
    texts = near_duplicates + pairs
    rows = list(zip(random.Random(0).sample(range(1000), len(texts)), texts))
    assert_matches_brute_force(
        spark.createDataFrame(rows, DOCS), rows, length, space=Workspace(4096, 256)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, generate_text(1, 30)), (2, generate_text(2, 30))]]
)
def test_input_without_duplicates_is_unchanged(spark, rows):
    assert_matches_brute_force(spark.createDataFrame(rows, DOCS), rows)


def test_repeated_passages_matches_brute_force_on_sample_documents(spark):
    rows = [(row["doc_id"], row["text"]) for row in sample_rows("documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_deduplicate(rows, 50)
    ]
    actual = queries.repeated_passages(spark, sample_dir("sf0.001")).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
