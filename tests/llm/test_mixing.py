import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, when

from orderloom.llm import mixing, queries
from tests.llm.support import assert_no_python_udfs
from tests.support import sample_dir

DOCS = "doc_id long, text string, source string"


@pytest.fixture
def corpus(spark):
    source = when(col("id") < 15_000, "web").when(col("id") < 19_000, "books")
    text = repeat(lit("x"), when(source == "books", 39).otherwise(9))
    return (
        spark.range(20_000)
        .select(col("id"), text, source)
        .toDF("doc_id", "text", "source")
    )


def poisson_pmf(count, rate):
    return math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))


def test_cdf_tables_match_poisson_distribution_across_rates(spark):
    rates = [(rate, rate) for rate in (0.0, 1e-9, 0.7, 40.0, 3000.0)]
    tables = mixing.build_poisson_cdfs(
        spark.createDataFrame(rates, ["source", "rate"])
    ).collect()
    assert len(tables) == 4
    for rate, min_count, cdf in tables:
        pmf = [b - a for a, b in zip([0, *cdf], cdf)]
        expected = [poisson_pmf(min_count + n, rate) for n in range(len(cdf))]
        assert pmf == pytest.approx(expected, abs=1e-10)


def test_source_proportions_match_weights_with_poisson_counts(corpus):
    mixed_df = mixing.mix_sources(
        corpus, {"web": 2, "books": 5, None: 3, "absent": 90}, epochs=2
    )
    rows, sizes = mixed_df.collect(), Counter()
    for row in rows:
        sizes[row.source] += len(row.text) + 1
    assert sizes == pytest.approx(
        {"web": 128_000, "books": 320_000, None: 192_000}, rel=0.04
    )
    copies = Counter(row.doc_id for row in rows if row.source == "books")
    for count in range(1, 6):
        assert Counter(copies.values())[count] / 4000 == pytest.approx(
            poisson_pmf(count, 2), abs=0.025
        )
    assert len({(row.doc_id, row.copy) for row in rows}) == len(rows)
    assert_no_python_udfs(mixed_df)


def test_order_is_shuffled_and_depends_only_on_seed(corpus):
    def collect_mixed_ids(docs, **options):
        return [row.doc_id for row in mixing.mix_sources(docs, **options).collect()]

    ids = collect_mixed_ids(corpus)
    assert (
        ids
        == collect_mixed_ids(corpus.repartition(13), numbered=False)
        != collect_mixed_ids(corpus, seed=1)
    )
    assert sum(a < b for a, b in zip(ids, ids[1:])) / len(ids) == pytest.approx(
        0.5, abs=0.02
    )


def test_partitions_are_balanced_and_globally_sorted_without_range_sampling(
    corpus, monkeypatch
):
    monkeypatch.setattr(mixing, "BYTES_PER_PART", 3000)
    mixed_df = mixing.mix_sources(corpus)
    rows = mixed_df.select("shuffle_key", spark_partition_id()).collect()
    sizes = Counter(partition_id for _, partition_id in rows)
    assert rows == sorted(rows)
    assert len(sizes) > 100 and max(sizes.values()) < 2 * min(sizes.values())
    assert (
        "rangepartitioning"
        not in mixed_df._jdf.queryExecution().executedPlan().toString()
    )


def test_texts_sharing_placeholder_id_are_sampled_and_shuffled_independently(spark):
    docs = spark.range(6000).selectExpr(
        "0L AS doc_id", "string(id) AS text", "'web' AS source"
    )
    keys = [row.shuffle_key for row in mixing.mix_sources(docs).collect()]
    assert len(set(keys)) == len(keys) == pytest.approx(6000, rel=0.05)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (None, "x", None),
        *[(3, "long " * 50_000, "b")] * 2,
    ]
    conflicting_columns = {
        name: lit("mine") for name in ("rate", "row", "draw", "key", "COPY", "a.b")
    }
    docs = spark.createDataFrame([*rows, (4, "unlisted", "c")], DOCS).withColumns(
        conflicting_columns
    )
    mixed_df = mixing.mix_sources(docs, {"a": 1, None: 1, "b": 200_000}, epochs=10)
    assert mixed_df.columns == [name.lower() for name in docs.columns] + ["shuffle_key"]
    actual = mixed_df.collect()
    assert {row[:7] for row in actual} == {(*row, *["mine"] * 4) for row in rows}
    assert set(Counter(row.copy for row in actual if row.doc_id == 3).values()) == {2}
    assert mixing.mix_sources(docs.limit(0)).isEmpty()
    assert mixing.mix_sources(docs, {"absent": 1}).isEmpty()
    with pytest.raises(ValueError):
        mixing.mix_sources(docs, {"a": -1})


def test_query_samples_about_one_epoch(spark):
    mixed_df = queries.mixed_sources(spark, sample_dir("sf0.01"))
    assert mixed_df.count() == pytest.approx(1000, rel=0.1)
