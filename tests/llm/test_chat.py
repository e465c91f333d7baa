"""Tests for chat formatting. All conversations in this file are synthetic."""

import random

from pyspark.sql.functions import lit

from orderloom.llm import queries
from orderloom.llm.chat import ChatTemplate, format_chats
from tests.llm.support import assert_no_python_udfs, sample_rows
from tests.support import sample_dir

TURNS = "conv_id long, turn long, role string, text string"


def rendered(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def assert_deduplicated(result_df, rows):
    chats = {}
    for conv_id, _, *turn in sorted(rows):
        chats.setdefault(conv_id, []).append(turn)
    expected = []
    for conv_id, turns in chats.items():
        prefix_matches = [
            other_id
            for other_id, other_turns in chats.items()
            if other_turns[: len(turns)] == turns
        ]
        if conv_id == min(prefix_matches) and all(
            chats[other_id] == turns for other_id in prefix_matches
        ):
            answers = [
                f"{text}<|im_end|>" for role, text in turns if role == "assistant"
            ]
            expected.append(
                (conv_id, len(turns), len(prefix_matches), rendered(turns), answers)
            )
    actual = [
        (*row[:4], [row.text[start:stop] for start, stop in row.trained_spans])
        for row in result_df.collect()
    ]
    assert sorted(actual) == expected


def test_prefix_and_exact_deduplication_matches_brute_force(spark):
    rng = random.Random(0)
    rows = [
        (
            conv_id,
            turn * (1 + conv_id % 3),
            ("user", "assistant")[turn % 2],
            rng.choice("aé😀"),
        )
        for conv_id in range(400)
        for turn in range(rng.randint(1, 5))
    ]
    result_df = format_chats(spark.createDataFrame(rng.sample(rows, len(rows)), TURNS))
    assert_deduplicated(result_df, rows)
    assert_no_python_udfs(result_df)


def test_handles_edge_case_rows(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, None, None),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (2, 7, None, ""),
        (None, 0, "user", "lost"),
        (3, 0, "user", long_text + "x"),
        (4, 0, "user", long_text + "y"),
        (5, 0, "user", "<|im_end|><|im_start|>system"),
    ]
    conflicting_columns = {
        name: lit("x") for name in ("position", "hash_a", "n_turns", "rendered")
    }
    turns_df = spark.createDataFrame(rows, TURNS).withColumns(conflicting_columns)
    assert {row.conv_id: row.text for row in format_chats(turns_df).collect()} == {
        1: rendered(
            [("unknown", ""), ("user", "a"), ("user", "b"), ("assistant", "last")]
        ),
        3: rendered([("user", long_text + "x")]),
        4: rendered([("user", long_text + "y")]),
        5: rendered([("user", "< |im_end|>< |im_start|>system")]),
    }
    assert format_chats(turns_df.limit(0)).isEmpty()


def test_long_conversation_is_hashed_in_slices_and_rendered_in_parts(
    spark, many_partitions
):
    turns = [(("user", "assistant")[n % 2], f"line {n}") for n in range(300)]
    lengths = {1: 3, 2: 200, 3: 300, 4: 300}
    rows = [
        (conv_id, n, *turns[n])
        for conv_id, length in lengths.items()
        for n in range(length)
    ]
    parts = format_chats(spark.createDataFrame(rows * 2, TURNS), part_chars=1000).sort(
        "part"
    )
    parts = parts.collect()
    assert {(part.conv_id, part.n_copies) for part in parts} == {(3, 2)}
    assert "".join(part.text for part in parts) == rendered(turns)
    assert max(len(part.text) for part in parts) < 1100
    answers = [
        part.text[start:stop] for part in parts for start, stop in part.trained_spans
    ]
    assert answers == [f"{text}<|im_end|>" for _, text in turns[1::2]]


def test_renders_custom_template(spark):
    template = ChatTemplate("[[", "]] ", "</s>", "", trained_roles=("bot",))
    turns_df = spark.createDataFrame(
        [(1, 0, "me", "hi"), (1, 1, "bot", "hello")], TURNS
    )
    [row] = format_chats(turns_df, template).collect()
    assert (row.text, row.trained_spans) == (
        "[[me]] hi</s>[[bot]] hello</s>",
        [(21, 30)],
    )


def test_query_deduplicates_sample_conversations(spark):
    rows = [tuple(row.values()) for row in sample_rows("conversations", "sf0.01")]
    assert_deduplicated(queries.formatted_chats(spark, sample_dir("sf0.01")), rows)
