"""Additive components: counts and sums grouped by purchase year, customer state and one label.

Rates cannot be averaged, so components store numerators and denominators from which the rate for any
selection can be recomputed. Sales and review measures are omitted when the fact table lacks the
corresponding columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from latelane.functions.columns import named_columns
from latelane.functions.measures import (
    DELIVERED,
    DELIVERY_GROUP,
    ELIGIBLE,
    cents_to_brl,
    exact_sum,
    if_delivered,
    percent,
    ratio,
    total,
)
from latelane.operators.facts import PURCHASED_AT, join_known_sellers
from latelane.operators.frames import union_all

COMPONENT_KEY = ("year", "state", "label")
REVIEW_COMPONENT_KEY = ("year", "state", "is_late")


def _aggregate_components(fact: DataFrame, label_col: str, sales_col: str) -> DataFrame:
    measures = {"orders": "count(*)", "delivered": f"count_if({DELIVERED})"}
    if sales_col in fact.columns:
        measures.update(
            sales_orders=f"count({if_delivered(sales_col)})",
            sales_cents=total(if_delivered(sales_col)),
        )
    measures.update(
        eligible=total("eligible_delivery"),
        late=total("is_late"),
        days_sum=total("delivery_days"),
    )
    if "review_score" in fact.columns:
        score = f"if({ELIGIBLE}, review_score, NULL)"
        measures.update(review_sum=total(score), reviewed=f"count({score})")
    grouped = fact.groupBy("purchase_year", "customer_state", label_col).agg(
        *named_columns(**measures)
    )
    return grouped.toDF(*COMPONENT_KEY, *measures)


def monthly_components(orders: DataFrame) -> DataFrame:
    """Aggregate components by purchase month. Each order contributes to exactly one row."""
    return _aggregate_components(orders, "purchase_month", "item_sales_cents")


def seller_components(
    seller_orders: DataFrame, sellers: DataFrame | None = None
) -> DataFrame:
    """Aggregate components by seller for single-seller orders, restricted to `sellers` if provided."""
    components = _aggregate_components(
        seller_orders, "sole_seller_id", "item_sales_cents"
    )
    if sellers is None:
        return components
    matched = join_known_sellers(
        components.selectExpr("*", "label AS sole_seller_id"), sellers
    )
    return matched.select(*components.columns)


def category_components(category_orders: DataFrame) -> DataFrame:
    """Aggregate components by category. Orders count in each of their categories, so only sales sum across them."""
    return _aggregate_components(category_orders, "category", "category_sales_cents")


def review_components(orders: DataFrame) -> DataFrame:
    """Aggregate review counts and score sums for eligible orders, split by late and on-time delivery."""
    measures = {
        "eligible": "count(*)",
        "reviewed": "count(review_score)",
        "review_sum": total("review_score"),
    }
    grouped = orders.filter(ELIGIBLE).groupBy(
        "purchase_year", "customer_state", "is_late"
    )
    return grouped.agg(*named_columns(**measures)).toDF(
        *REVIEW_COMPONENT_KEY, *measures
    )


def daily_components(orders: DataFrame) -> DataFrame:
    """Count orders per purchase date. Unlike min and max dates, these counts can be corrected incrementally."""
    return orders.groupBy(*named_columns(day=f"date({PURCHASED_AT})")).agg(
        *named_columns(orders="count(*)")
    )


def to_fact_columns(components: DataFrame) -> DataFrame:
    """Alias components to the fact table column names, for reports that only sum eligible and late orders."""
    return components.selectExpr(
        "state AS customer_state",
        "label AS sole_seller_id",
        "eligible AS eligible_delivery",
        "late AS is_late",
    )


def headline_from_components(monthly: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute the `reports.headline_kpis` row from components, without scanning a fact table."""
    sales = f"if(sum(sales_orders) > 0, {cents_to_brl(exact_sum('sales_cents'))}, NULL)"
    return union_all([monthly, daily.select("day")]).agg(
        *named_columns(
            all_orders=total("orders"),
            first_purchase="min(day)",
            last_purchase="max(day)",
            delivered_orders=total("delivered"),
            delivered_sales_brl=sales,
            aov_brl=ratio(sales, "sum(sales_orders)"),
            eligible_orders=total("eligible"),
            late_orders="if(sum(eligible) > 0, sum(late), NULL)",
            late_pct=percent("sum(late)", "sum(eligible)"),
            avg_delivery_days=ratio("sum(days_sum)", "sum(eligible)"),
        )
    )


def reviews_by_delivery(reviews: DataFrame) -> DataFrame:
    """Compute the `reports.reviews_by_delivery` rows from the review components."""
    mean = ratio("sum(review_sum)", "sum(reviewed)")
    measures = named_columns(
        eligible_orders="sum(eligible)",
        reviewed_orders="sum(reviewed)",
        mean_review=mean,
    )
    return reviews.groupBy(*named_columns(delivery_group=DELIVERY_GROUP)).agg(*measures)
