import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from orderloom.llm import jaccard, queries, signature_tree
from orderloom.llm.components import connected_components
from orderloom.llm.signature_tree import Member, merge_similar_groups
from tests.llm.support import (
    DOCS,
    replace_random_words,
    to_sorted_tuples,
    generate_text,
    sample_rows,
    reference_connected_components,
)
from tests.support import sample_dir


def is_similar(a, b, threshold):
    return bool(a) and len(a & b) >= Fraction(str(threshold)) * len(a | b)


def brute_force_clusters(rows, words, threshold):
    shingle_sets = []
    for doc_id, text in rows:
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - words + 1, bool(tokens)))
        shingle_sets.append(
            (doc_id, {tuple(tokens[start : start + words]) for start in starts})
        )
    sets_with_id = [entry for entry in shingle_sets if entry[0] is not None]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(sets_with_id, 2)
        if is_similar(x, y, threshold)
    ]
    components = reference_connected_components(
        [doc_id for doc_id, _ in shingle_sets], edges
    )
    return to_sorted_tuples(
        (doc_id, len(shingles), components[doc_id]) for doc_id, shingles in shingle_sets
    )


def assert_matches_brute_force(docs, rows, words, threshold):
    actual = jaccard.cluster_by_jaccard(docs, words, threshold).collect()
    assert to_sorted_tuples(actual) == brute_force_clusters(rows, words, threshold)


def make_members(sets):
    return [
        Member(n, len(shingles), np.array(sorted(shingles), np.uint64))
        for n, shingles in enumerate(sets)
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=2, max_size=20),
    st.sampled_from([0.3, 0.5, 0.85, 1.0]),
    st.booleans(),
)
def test_signature_trees_find_every_group(sets, threshold, bipartite):
    members = make_members(sets)
    half = len(sets) // 2
    min_similarity = Fraction(str(threshold))
    sides = (members[:half], members[half:]) if bipartite else (members, None)
    pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if a < half <= b or not bipartite
    ]
    edges = [(a, b) for a, b in pairs if is_similar(sets[a], sets[b], threshold)]
    expected = reference_connected_components(range(len(sets)), edges)
    assert dict(merge_similar_groups(*sides, min_similarity)) == {
        n: root for n, root in expected.items() if n != root
    }


def test_signature_trees_prune_most_pairs(monkeypatch):
    dense_cluster = [set(range(100)) - {n % 100} for n in range(256)]
    pairs = [set(range(1000 * (n // 2), 1000 * (n // 2) + 100)) for n in range(2, 258)]
    calls = []
    original = signature_tree._DualTreeTraversal._may_link
    monkeypatch.setattr(
        signature_tree._DualTreeTraversal,
        "_may_link",
        lambda *args: calls.append(1) or original(*args),
    )
    assert (
        len(
            merge_similar_groups(
                make_members(dense_cluster + pairs), None, Fraction(4, 5)
            )
        )
        == 255 + 128
    )
    assert len(calls) < 5 * 512


def test_handles_edge_case_rows(spark):
    words = [f"t{n}" for n in range(23)]
    long_text = generate_text(1, 60_000)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:20])),  # Jaccard similarity to document 1 is exactly 0.85
        (3, " ".join(words[4:])),
        (4, None),
        (5, ""),
        (6, " \t\n"),
        (7, "Two  Words"),
        (8, "\x0btwo\r\nWORDS "),
        (9, "two words"),
        (10, "École"),
        (11, "école"),
        (12, "a a a a a a a a"),
        (13, "a a a a"),
        (14, "a a a"),
        (None, "two words"),
        (15, long_text),
        (15, long_text),
        (-(2**62), replace_random_words(long_text, 300, 1)),
    ]
    conflicting_columns = {
        name: lit("x") for name in ("chunk", "component_id", "row", "digest")
    }
    docs = spark.createDataFrame(rows, DOCS).withColumns(conflicting_columns)
    assert_matches_brute_force(docs, rows, 4, 0.85)
    deduplicated_df = jaccard.drop_near_duplicates(docs, 4, 0.85)
    assert deduplicated_df.columns == docs.columns
    assert {doc_id for doc_id, _ in rows} - {
        row.doc_id for row in deduplicated_df.collect()
    } == {2, 8, 13, 15}


def test_finds_matches_across_tiles_of_large_block(spark, small_chunks, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_DOCUMENTS", 8)
    dense_cluster = [
        replace_random_words(generate_text(0, 200), seed % 3, seed)
        for seed in range(50)
    ]
    # These variants are similar to the original text, but not to each other.
    star_cluster = [
        generate_text(1, 200),
        *(
            replace_random_words(generate_text(1, 200), 4, seed)
            for seed in range(100, 150)
        ),
    ]
    chain_cluster = [
        " ".join(generate_text(2, 400).split()[start : start + 100])
        for start in range(0, 300, 8)
    ]
    texts = dense_cluster + star_cluster + chain_cluster
    rows = list(zip(random.Random(0).sample(range(1000), len(texts)), texts))
    assert_matches_brute_force(spark.createDataFrame(rows, DOCS), rows, 5, 0.8)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "alone")]])
def test_handles_empty_or_single_document_input(spark, rows):
    assert_matches_brute_force(spark.createDataFrame(rows, DOCS), rows, 5, 0.8)


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((9999, node) for node in range(1000, 1200)),
        (7000, 7000),
    ]
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    star_component = dict.fromkeys([*range(1001, 1200), 9999], 1000)
    assert actual == dict.fromkeys(range(1, 300), 0) | star_component


def test_query_matches_brute_force_on_sample_documents(spark):
    rows = [(row["doc_id"], row["text"]) for row in sample_rows("documents")]
    actual = queries.near_duplicate_groups(spark, sample_dir("sf0.001")).collect()
    assert to_sorted_tuples(actual) == brute_force_clusters(rows, 4, 0.85)


def test_deduplicates_redelivered_rows(spark):
    first, second, third = (generate_text(n, 50) for n in range(3))
    expected = [
        (1, first, "a"),
        (1, second, "a"),
        (None, third, "a"),
        (3, None, "a"),
        (4, None, "a"),
    ]
    rows = [(1, first, "b"), (2, first, "a"), (2, first, "a"), *expected * 3]
    docs = spark.createDataFrame(rows, f"{DOCS}, id string")
    assert to_sorted_tuples(
        jaccard.drop_near_duplicates(docs).collect()
    ) == to_sorted_tuples(expected)
