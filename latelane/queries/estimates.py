"""Queries for statistical estimates, experiments and predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from latelane.estimators import (
    complaints,
    delivery_time,
    experiments,
    late_forecast,
    late_risk,
    review_effects,
    segments,
    shrinkage,
)
from latelane.estimators import lateness_effects as effects
from latelane.estimators.purchase_features import build_purchase_features
from latelane.operators import deliveries, sketches
from latelane.operators.facts import (
    orders_with,
    with_customer,
    with_reviews,
    with_sole_seller,
)
from latelane.queries.definitions import with_export_model
from latelane.session import new_work_dir
from latelane.sources.parquet import ParquetFolder
from latelane.sources.releases import publish_tables

TRAINING_CUTOFF = date(2018, 6, 1)


def _publish_and_read(name: str, df: DataFrame) -> DataFrame:
    return publish_tables(
        df.sparkSession, new_work_dir(df.sparkSession, name), **{name: df}
    )[name]


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and tail delivery times of every dashboard selection, from stored sketches."""
    orders = orders_with(ParquetFolder(spark, data_dir), with_customer)
    return sketches.delivery_percentiles(
        _publish_and_read("duration_sketches", sketches.duration_sketches(orders))
    )


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers, overall and with a late delivery, per filter combination from stored sketches."""
    orders = orders_with(ParquetFolder(spark, data_dir), with_customer)
    return sketches.unique_customers(
        _publish_and_read("buyer_sketches", sketches.buyer_sketches(orders))
    )


def approx_late_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for at least 0.5% of the items in late orders."""
    sources = ParquetFolder(spark, data_dir)
    return deliveries.frequent_late_products(
        orders_with(sources), sources["order_items"]
    )


FREQUENT_LATE_PRODUCTS_SQL = with_export_model("""
    SELECT product_id, count(*) AS late_items, (sum(count(*)) OVER ())::BIGINT AS total_late_items
    FROM order_items JOIN fact USING (order_id) WHERE is_late = 1 AND product_id IS NOT NULL
    GROUP BY product_id QUALIFY late_items >= 0.005 * total_late_items""")


def review_gap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the late vs. on-time difference in mean review score, with a 95% bootstrap confidence interval."""
    return review_effects.bootstrap_review_gap(
        orders_with(ParquetFolder(spark, data_dir), with_reviews)
    )


def review_score_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress review score on lateness and delivery time, controlling for destination and month."""
    return review_effects.fit_review_score_regression(
        orders_with(ParquetFolder(spark, data_dir), with_customer, with_reviews)
    )


def notification_test_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return balanced random assignments of customers with open orders for a delay notification A/B test."""
    orders = orders_with(ParquetFolder(spark, data_dir), with_customer)
    return _publish_and_read("assignments", experiments.assign_treatment_arms(orders))


def notification_test_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the treatment effect on review scores, using feed reviews of each arm's open orders."""
    sources = ParquetFolder(spark, data_dir)
    orders = orders_with(sources, with_customer)
    reviews = sources["review_feed"].dropDuplicates(["message_id"])
    return experiments.estimate_treatment_effect(
        experiments.assign_treatment_arms(orders), orders, reviews
    )


def lateness_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate additive seller, destination and month effects on the late rate, each controlling for the others."""
    sources = ParquetFolder(spark, data_dir)
    return effects.estimate_lateness_effects(
        orders_with(sources, with_customer, with_sole_seller), sources["sellers"]
    )


def seller_rate_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each seller's late rate, shrinking small-sample rates toward the marketplace rate."""
    sources = ParquetFolder(spark, data_dir)
    return shrinkage.estimate_smoothed_late_rates(
        orders_with(sources, with_sole_seller), sources["sellers"]
    )


def seller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers in four performance segments by late rate, delivery time and reviews."""
    sources = ParquetFolder(spark, data_dir)
    return segments.cluster_sellers(
        orders_with(sources, with_sole_seller, with_reviews), sources["sellers"]
    )


def late_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train and save the late delivery model, and return risk scores for orders placed on or after `cutoff`."""
    features = build_purchase_features(ParquetFolder(spark, data_dir))
    return late_risk.train(features, cutoff, new_work_dir(spark, "late-risk"))[
        "predictions"
    ]


def delivery_time_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train and save the delivery time model, and return forecast and promise for orders from `cutoff` on."""
    features = build_purchase_features(ParquetFolder(spark, data_dir))
    return delivery_time.train(features, cutoff, new_work_dir(spark, "delivery-time"))[
        "predictions"
    ]


def late_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast weekly late order counts per customer state for the four weeks after the export ends."""
    sources = ParquetFolder(spark, data_dir)
    as_of = deliveries.latest_purchase_time(sources["market_orders"])
    return late_forecast.forecast(orders_with(sources, with_customer), as_of)


def late_volume_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the late order forecast against actuals at four-week intervals over one year."""
    sources = ParquetFolder(spark, data_dir)
    as_of = deliveries.latest_purchase_time(sources["market_orders"])
    return late_forecast.backtest(orders_with(sources, with_customer), as_of)


def review_complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract complaint topics from low-scoring reviews and compare them between late and on-time orders."""
    sources = ParquetFolder(spark, data_dir)
    return complaints.complaint_topics(orders_with(sources), sources["order_reviews"])
