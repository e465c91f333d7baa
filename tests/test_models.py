"""Tests for the churn model and RFM customer clustering."""

import numpy as np
import pytest

from orderloom.functions.clock import DAY
from orderloom.operators import models
from orderloom.queries import feed
from tests.support import NOW, frame, collect_as_dicts, rows, values

CUTOFF = NOW - 90 * DAY
ORDERS_SCHEMA = "user_id string, order_timestamp timestamp, amount double"


def area_under_curve(scored_rows, score_column):
    churned = np.array([row[score_column] for row in scored_rows if row["churned"]])[
        :, None
    ]
    retained = np.array(
        [row[score_column] for row in scored_rows if not row["churned"]]
    )
    return (churned > retained).mean() + (churned == retained).mean() / 2


def test_churn_risk_defaults_to_50_percent_without_training_data(spark):
    orders_df = frame(
        spark,
        [("a", CUTOFF - DAY, 5.0), ("b", None, 5.0), ("c", CUTOFF, 5.0)],
        ORDERS_SCHEMA,
    )
    assert rows(models.churn_risk(orders_df, CUTOFF)) == [("a", 1, 5.0, 1, True, 0.5)]


def test_customers_with_identical_rfm_features_share_a_segment(spark):
    identical_orders = [(user_id, NOW + DAY, 5.0) for user_id in "abc"]
    uniform_df = models.customer_rfm_clusters(
        frame(spark, identical_orders, ORDERS_SCHEMA), NOW
    )
    assert rows(uniform_df, "recency_days", "segment") == [(0, 1)] * 3
    mixed_df = models.customer_rfm_clusters(
        frame(spark, [*identical_orders, ("d", NOW, 900.0)], ORDERS_SCHEMA), NOW
    )
    assert values(mixed_df.sort("user_id"), "segment") == [1, 1, 1, 2]
