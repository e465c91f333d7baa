"""Churn prediction and customer segmentation models trained on order history."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    bool_and,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    try_divide,
    when,
)

from orderloom.functions.clock import (
    DAY,
    Clock,
    elapsed_units,
    to_timestamp_column,
    utc_date,
)
from orderloom.functions.money import exact_sum
from orderloom.operators.figures import combine_single_rows
from orderloom.sources.storage import stage

CHURN_HORIZON = 90 * DAY
RFM_FEATURES = ("recency_days", "lifetime_orders", "lifetime_value")
CHURN_FEATURES = (*RFM_FEATURES, "tenure_days", "recent_orders")


def churn_snapshot(
    orders: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Build customer features as of ``cutoff``, with a churn label for the next ``horizon``."""
    order_time = col("order_timestamp")
    cutoff_time = to_timestamp_column(cutoff)
    before_cutoff = order_time < cutoff_time
    return (
        orders.filter(order_time < to_timestamp_column(cutoff + horizon))
        .groupBy("user_id")
        .agg(
            count_if(before_cutoff).alias("lifetime_orders"),
            exact_sum(when(before_cutoff, col("amount"))).alias("lifetime_value"),
            elapsed_units(F.max(when(before_cutoff, order_time)), cutoff_time, DAY)
            .cast("int")
            .alias("recency_days"),
            elapsed_units(F.min(order_time), cutoff_time, DAY)
            .cast("int")
            .alias("tenure_days"),
            count_if(
                before_cutoff & (order_time >= to_timestamp_column(cutoff - horizon))
            ).alias("recent_orders"),
            bool_and(before_cutoff).alias("churned"),
        )
        .filter(col("lifetime_orders") > 0)
    )


def churn_risk(
    orders: DataFrame, cutoff: datetime, horizon: timedelta = CHURN_HORIZON
) -> DataFrame:
    """Score how likely each customer is to place no order within ``horizon`` after ``cutoff``.

    A logistic regression is trained on a snapshot from one horizon earlier, whose labels are all
    known at the cutoff. Later orders only populate the ``churned`` column, for evaluation.
    """
    features = array_to_vector(array(*map(log1p, CHURN_FEATURES)))
    training_df = stage(
        churn_snapshot(orders, cutoff - horizon, horizon), "churn-training"
    )
    customer_count, churned_count = training_df.agg(
        count("*"), count_if("churned")
    ).first()

    scoring_df = churn_snapshot(orders, cutoff, horizon)
    if 0 < churned_count < customer_count:
        labeled_df = training_df.select(
            features.alias("features"), col("churned").cast("double")
        )
        estimator = LogisticRegression(labelCol="churned", regParam=0.01, tol=1e-4)
        scoring_df = estimator.fit(labeled_df).transform(
            scoring_df.withColumn("features", features)
        )
        score = vector_to_array(col("probability"))[1]
    else:
        # A classifier needs both classes in the training data; fall back to a smoothed base rate.
        score = lit((churned_count + 1) / (customer_count + 2))
    return scoring_df.select(
        "user_id",
        "lifetime_orders",
        "lifetime_value",
        "recency_days",
        "churned",
        score.alias("churn_score"),
    )


def churn_quality(scores_df: DataFrame) -> DataFrame:
    """Evaluate the calibration and ROC AUC of churn scores, with a recency-only baseline AUC.

    Scores are rounded to four decimal places to bound the number of thresholds in each ROC curve.
    """

    def compute_auc(score_col: str, output_col: str) -> DataFrame:
        positives = col("left")
        negatives = col("stayed")
        bins_df = scores_df.groupBy(F.round(score_col, 4).alias("step")).agg(
            count_if("churned").cast("double").alias("left"),
            count_if(~col("churned")).alias("stayed"),
        )
        negatives_below = F.sum(negatives).over(Window.orderBy("step")) - negatives / 2
        return bins_df.withColumn("wins", positives * negatives_below).agg(
            try_divide(F.sum("wins"), F.sum(positives) * F.sum(negatives)).alias(
                output_col
            )
        )

    calibration_df = scores_df.agg(
        count("*").alias("customers"),
        avg(col("churned").cast("double")).alias("churned_share"),
        avg("churn_score").alias("mean_score"),
    )
    return combine_single_rows(
        calibration_df,
        compute_auc("churn_score", "model_auc"),
        compute_auc("recency_days", "recency_auc"),
    )


def customer_rfm_clusters(
    orders: DataFrame, as_of: Clock = None, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster customers by recency, frequency and value; segment 1 has the lowest mean value.

    Features are log-transformed and standardized so that a few high-spending outliers do not form
    their own segment.
    """
    recency_days = datediff(
        utc_date(to_timestamp_column(as_of)), utc_date(F.max("order_timestamp"))
    )
    rfm_df = (
        orders.filter(col("order_timestamp").isNotNull())
        .groupBy("user_id")
        .agg(
            greatest(recency_days, lit(0)).alias("recency_days"),
            count("*").alias("lifetime_orders"),
            exact_sum("amount").alias("lifetime_value"),
        )
    )
    rfm_df = stage(rfm_df, "rfm")

    log_features = [log1p(name) for name in RFM_FEATURES]
    stat_exprs = (array(*map(agg_func, log_features)) for agg_func in (avg, stddev_pop))
    means, stds = rfm_df.agg(*stat_exprs).first()
    scaled_features = [
        (x - mean) / std for x, mean, std in zip(log_features, means, stds) if std
    ]
    if not scaled_features:
        return rfm_df.withColumn("segment", lit(1))

    features_df = rfm_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=200, tol=5e-3).fit(features_df)
    clustered_df = model.transform(features_df)
    cluster_values = (
        clustered_df.groupBy("prediction")
        .agg(avg("lifetime_value").alias("worth"))
        .collect()
    )
    ranked_clusters = [
        row.prediction for row in sorted(cluster_values, key=lambda row: row.worth)
    ]
    segment = array_position(lit(ranked_clusters), col("prediction")).cast("int")
    return clustered_df.select(*rfm_df.columns, segment.alias("segment"))
