"""Test helpers for small corpora of synthetic text."""

import random

import pyarrow.parquet as pq

from tests.support import sample_dir

DOCS = "doc_id long, text string"


def sample_rows(table, scale="sf0.001"):
    return pq.read_table(f"{sample_dir(scale)}/{table}.parquet").to_pylist()


def generate_text(seed, n_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def replace_random_words(text, n_edits, seed):
    """Replace ``n_edits`` random words with tokens unique to the seed and word position."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def reference_connected_components(nodes, edges):
    """Compute connected components by minimum-label propagation."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def to_sorted_tuples(rows):
    return sorted((tuple(row) for row in rows), key=repr)


def assert_no_python_udfs(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
