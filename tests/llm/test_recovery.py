"""Test that results are unchanged when shuffle output is recomputed, as after executor loss."""

import pytest

from orderloom.llm import chat, mixing, sharding, substrings
from orderloom.llm.frames import materialize
from orderloom.llm.kneser_ney import KneserNeyModel
from tests.llm.support import replace_random_words, to_sorted_tuples, generate_text


def scores(docs):
    return KneserNeyModel.train(docs).score(
        docs.selectExpr("*", "xxhash64(text) AS text_key")
    )


def shards(docs):
    records = docs.selectExpr("*", "length(text) AS size")
    return sharding.assign_shards(
        records, sharding.plan_shards(records, 4, "doc_id", "size")
    )


def chats(docs):
    turns_df = docs.selectExpr(
        "doc_id % 9 AS conv_id", "doc_id AS turn", "source AS role", "text"
    )
    return chat.format_chats(turns_df)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (
            n,
            replace_random_words(generate_text(n % 20, 80), n % 3, n),
            "en",
            f"source{n % 3}",
        )
        for n in range(90)
    ]
    schema = "doc_id long, text string, lang string, source string"
    return materialize(spark.createDataFrame(rows, schema))


def count_map_outputs(tracker):
    """Return the number of available map outputs for each shuffle ID."""
    shuffle_ids = map(int, tracker.shuffleStatuses().keySet().mkString(" ").split())
    return {
        shuffle_id: tracker.getNumAvailableOutputs(shuffle_id)
        for shuffle_id in shuffle_ids
    }


@pytest.mark.parametrize(
    "operator", [substrings.remove_repeats, scores, mixing.mix_sources, shards, chats]
)
def test_results_are_unchanged_after_partial_shuffle_loss(spark, docs, operator):
    spark_env = spark._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    result_df = operator(docs)
    existing_shuffles = count_map_outputs(tracker)
    expected = result_df.collect()
    new_shuffles = {
        key: count
        for key, count in count_map_outputs(tracker).items()
        if key not in existing_shuffles
    }
    for shuffle_id, count in new_shuffles.items():
        for map_index in range(0, count, 2):
            tracker.unregisterMapOutput(shuffle_id, map_index, shuffle_server_id)
    n_remaining_outputs = sum(map(tracker.getNumAvailableOutputs, new_shuffles))

    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected) != []
    assert n_remaining_outputs < sum(map(tracker.getNumAvailableOutputs, new_shuffles))
