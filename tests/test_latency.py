"""Tests for latency statistics and approximate percentiles against brute-force results."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from orderloom.functions.clock import MINUTE, SECOND
from orderloom.operators import latency
from orderloom.queries import feed, timeliness
from tests.support import NOW, frame, collect_as_dicts, rows, sample_dir


def generate_timestamps(seed, count):
    """Generate rows with one hot key and unordered timestamps with ties and shared subseconds."""
    rng = random.Random(seed)
    ids = ["hot"] * 5 + ["a", "b", f"only in {seed}", None]
    ages = [
        rng.randrange(900) + rng.choice([0, 0.25, 0.5, 0.999999])
        for _ in range(count // 2)
    ]
    return [(rng.choice(ids), NOW - rng.choice(ages) * SECOND) for _ in range(count)]


def compute_latency_stats(spark, processed, ingested, stats_fn=latency.latency_stats):
    silver_df = frame(spark, processed, "order_id string, processed_time timestamp")
    bronze_df = frame(spark, ingested, "order_id string, ingestion_time timestamp")
    (row,) = rows(stats_fn(silver_df, bronze_df, NOW))
    return row


@pytest.mark.parametrize("pairs_per_split", [50, 10**6])
def test_latency_stats_match_brute_force(
    spark, many_partitions, monkeypatch, pairs_per_split
):
    monkeypatch.setattr(latency, "TICK_PAIRS_PER_SPLIT", pairs_per_split)
    processed = generate_timestamps(1, 120)
    ingested = generate_timestamps(2, 160)
    latencies = [
        int((processed_time - ingestion_time).total_seconds())
        for order_id, processed_time in processed
        for ingested_id, ingestion_time in ingested
        if order_id is not None
        and order_id == ingested_id
        and processed_time >= NOW - 10 * MINUTE
    ]
    expected = (
        np.mean(latencies),
        min(latencies),
        max(latencies),
        np.percentile(latencies, 95),
    )
    assert compute_latency_stats(spark, processed, ingested) == pytest.approx(expected)
    mean = compute_latency_stats(spark, processed, ingested, latency.processing_latency)
    assert mean == pytest.approx(expected[:1])


def test_percentile_interpolates_between_negative_latencies(spark):
    ingested = [("a", NOW + seconds * SECOND) for seconds in (1.5, 2000, 90000)]
    expected = -92001 / 3, -90000, -1, np.percentile([-1, -2000, -90000], 95)
    assert compute_latency_stats(spark, [("a", NOW)], ingested) == pytest.approx(
        expected
    )


def test_latency_stats_exclude_orders_not_recently_processed(spark):
    processed = [("a", NOW)] * 2
    ingested = [("a", NOW - MINUTE), ("b", NOW), (None, NOW)]
    assert compute_latency_stats(spark, processed, ingested) == (60, 60, 60, 60)


def test_daily_percentile_rank_error_is_within_one_percent(spark):
    delays = defaultdict(list)
    for order in collect_as_dicts(feed.silver(spark, sample_dir("sf0.01"))):
        for stage, (start, end) in latency.STAGES.items():
            if order[start]:
                delay = (order[end] - order[start]).total_seconds()
                delays[order["processed_time"].date(), stage].append(delay)

    estimates = rows(timeliness.daily_latency_percentiles(spark, sample_dir("sf0.01")))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(d) for key, d in delays.items()
    }
    for day, stage, count, *percentiles in estimates:
        sorted_delays = sorted(delays[day, stage])
        for quantile, estimate in zip((0.5, 0.95), percentiles):
            lower_bound = sorted_delays[
                max(math.floor((quantile - 0.01) * count), 1) - 1
            ]
            upper_bound = sorted_delays[
                min(math.ceil((quantile + 0.01) * count), count) - 1
            ]
            assert lower_bound <= estimate <= upper_bound
