"""Tests for the time, money and customer segment column expressions."""

import random
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count

from orderloom.functions import clock, money, segments
from orderloom.functions.clock import DAY, HOUR, MINUTE, SECOND, utc
from tests.support import NOW, frame, rows, values

VALID_TIMESTAMPS = {
    "2025-03-30 02:30:00": utc(2025, 3, 30, 2, 30),
    "2025-03-30T02:30:00": utc(2025, 3, 30, 2, 30),
    "2025-03-30 02:30": utc(2025, 3, 30, 2, 30),
    "2025-03-30T02:30:00Z": utc(2025, 3, 30, 2, 30),
    "2025-03-30T02:30+02:00": utc(2025, 3, 30, 0, 30),
    "2025-03-30T02:30:00-0530": utc(2025, 3, 30, 8),
    "2025-03-30 02:30:00.250": utc(2025, 3, 30, 2, 30, 0, 250_000),
    "2025-03-30": utc(2025, 3, 30),
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "now",
    "2025",
    "12:00:00",
    "30/3/2025",
    "2025-02-30",
    "2025-3-30 02:30:00Z",
]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_iso_timestamps_are_parsed_in_utc(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    df = frame(
        spark,
        [(text,) for text in [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]],
        "text string",
    )
    parsed = dict(rows(df, "text", clock.parse_iso_timestamp("text")))
    assert parsed == VALID_TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS)


def test_elapsed_time_is_truncated_toward_zero(spark):
    end_times = [(NOW + minutes * MINUTE,) for minutes in (-61, -59, 59, 60)]
    hours = clock.elapsed_units(clock.to_timestamp_column(NOW), "end", HOUR)
    assert values(frame(spark, end_times, "end timestamp"), hours) == [-1, 0, 0, 1]


def test_dates_and_hours_use_utc_before_and_after_epoch(spark, configure):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    df = frame(spark, [(utc(1969, 12, 31, 23, 59),), (NOW,)], "time timestamp")
    assert rows(df, clock.utc_date("time"), clock.utc_hour("time")) == [
        (date(1969, 12, 31), 23),
        (date(2025, 6, 30), 18),
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.decimals(-(10**6), 10**6, places=2), min_size=1, max_size=200))
def test_exact_sum_matches_decimal_sum(spark, amounts):
    df = frame(
        spark, [(float(amount),) for amount in amounts], "amount double"
    ).repartition(3)
    assert rows(df.agg(money.exact_sum("amount"))) == [(float(sum(amounts)),)]


def test_exact_sum_handles_high_precision_large_amounts_and_nulls(spark):
    groups = {1: [0.1234567891, 0.2], 2: [1e300, 1e300], 3: [None], 4: [5e-9, None]}
    data = [(key, amount) for key, amounts in groups.items() for amount in amounts]
    grouped = frame(spark, data, "key int, amount double").groupBy("key")
    sums = dict(rows(grouped.agg(money.exact_sum("amount"))))
    assert sums.pop(3) is None
    assert sums == pytest.approx({1: 0.3234567891, 2: 2e300, 4: 5e-9}, rel=1e-15, abs=0)


def test_means_round_half_up_on_decimal_values(spark):
    rng, groups = random.Random(1), defaultdict(list)
    for _ in range(3000):
        groups[rng.randrange(1000)].append(Decimal(rng.randrange(1, 100_000)) / 100)
    data = [
        (key, float(amount)) for key, amounts in groups.items() for amount in amounts
    ]
    mean = money.rounded_ratio(money.exact_sum("amount"), count("*"))
    assert dict(
        rows(frame(spark, data, "key int, amount double").groupBy("key").agg(mean))
    ) == {
        key: float(
            (sum(amounts) / len(amounts)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        for key, amounts in groups.items()
    }


def test_percentage_is_null_for_zero_denominator(spark):
    counts_df = frame(spark, [(1, 800), (0, 0)], "part long, whole long")
    assert values(counts_df, money.percentage("part", "whole")) == [0.13, None]


@pytest.mark.parametrize(
    ("scheme", "expected"),
    [
        (
            segments.STANDARD_TIERS,
            {249.99: "BRONZE", 250: "SILVER", 500: "GOLD", 1e3: "PLATINUM"},
        ),
        (
            segments.RFM_TIERS,
            {1e3: "BRONZE", 5e3: "SILVER", 1e4: "GOLD", 10000.01: "VIP"},
        ),
    ],
)
def test_tier_thresholds(spark, scheme, expected):
    totals_df = frame(spark, [(float(total),) for total in expected], "total double")
    assert dict(rows(totals_df, "total", scheme.tier(col("total")))) == expected


def test_status_by_elapsed_time_and_by_calendar_days(spark):
    ages = [30 * DAY, 30 * DAY + SECOND, 90 * DAY, 90 * DAY + SECOND, 91 * DAY]
    last_order_df = frame(
        spark, [*((NOW - age,) for age in ages), (None,)], "last timestamp"
    )
    schemes = (segments.STANDARD_RECENCY, segments.RFM_RECENCY)
    assert rows(last_order_df, *(scheme.status("last", NOW) for scheme in schemes)) == [
        ("Active", "Active"),
        ("At Risk", "Active"),
        ("At Risk", "At Risk"),
        ("Inactive", "At Risk"),
        ("Inactive", "Churned"),
        ("Inactive", "Churned"),
    ]
