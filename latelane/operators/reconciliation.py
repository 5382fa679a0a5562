"""Reconcile the model against control totals to detect dropped or duplicated records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from latelane.functions.columns import named_columns
from latelane.functions.measures import DELAY_DAYS, DELIVERED, if_delivered, total
from latelane.functions.parsing import parse_cents, parse_time
from latelane.operators.facts import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    parse_item_amounts,
)
from latelane.operators.frames import union_all
from latelane.operators.reports import headline_kpis


def _aggregate_comparison_sides(
    rows: DataFrame, aggregates_by_side: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    metric_structs = ", ".join(
        f"struct('{name}' AS check_name, '{side}' AS side, bigint({sql}) AS figure)"
        for side, aggregates in aggregates_by_side.items()
        for name, sql in aggregates.items()
    )
    return rows.agg(*named_columns(entries=f"array({metric_structs})")).selectExpr(
        "inline(entries)"
    )


def aggregate_metrics(side: str, rows: DataFrame, **aggregates: str) -> DataFrame:
    """Return one row per named aggregate over `rows`, labeled as the 'expected' or 'actual' side of a comparison."""
    return _aggregate_comparison_sides(rows, {side: aggregates})


def compare(*metric_dfs: DataFrame) -> DataFrame:
    """Compare expected and actual `aggregate_metrics` results by name. Null or missing totals count as 0."""
    sum_exprs = {
        side: total(f"if(side = '{side}', figure, 0)")
        for side in ("expected", "actual")
    }
    return (
        union_all(metric_dfs)
        .groupBy("check_name")
        .agg(*named_columns(**sum_exprs))
        .selectExpr("*", "expected = actual AS passed")
    )


def _monthly_metrics(monthly_df: DataFrame) -> DataFrame:
    return aggregate_metrics(
        "actual", monthly_df, snapshot_orders="sum(orders)", snapshot_late="sum(late)"
    )


def reconcile_snapshot(headline_df: DataFrame, monthly_df: DataFrame) -> DataFrame:
    """Check that the monthly components sum to the headline order and late order counts."""
    expected_df = aggregate_metrics(
        "expected",
        headline_df,
        snapshot_orders="sum(all_orders)",
        snapshot_late="sum(late_orders)",
    )
    return compare(expected_df, _monthly_metrics(monthly_df))


def compute_fact_metrics(model: Tables, **expected_aggregates: str) -> list[DataFrame]:
    """Compute expected and actual metrics for order grain, item sales and, if its fact exists, category sales.

    The order fact is scanned once. The same pass computes `expected_aggregates` for any additional checks.
    """
    orders = model["market_orders"]
    items = parse_item_amounts(model["order_items"])
    fact_aggregates = {
        "actual": {
            "order_grain": "count(*)",
            "distinct_orders": "count(DISTINCT order_id)",
            "item_sales": "sum(item_sales_cents)",
        },
        "expected": expected_aggregates,
    }
    metric_dfs = [
        aggregate_metrics(
            "expected", orders, order_grain="count(*)", distinct_orders="count(*)"
        ),
        _aggregate_comparison_sides(model["order_fact"], fact_aggregates),
    ]
    if "category_fact" not in model:
        return [
            *metric_dfs,
            aggregate_metrics("expected", items, item_sales="sum(price_cents)"),
        ]
    sales_per_order = items.groupBy("order_id").agg(
        *named_columns(cents="sum(price_cents)")
    )
    order_sales = sales_per_order.join(
        orders.select("order_id", "order_status").filter(DELIVERED), "order_id", "left"
    )
    return [
        *metric_dfs,
        aggregate_metrics(
            "expected",
            order_sales,
            item_sales="sum(cents)",
            category_sales=f"sum({if_delivered('cents')})",
        ),
        aggregate_metrics(
            "actual",
            model["category_fact"],
            category_sales=f"sum({if_delivered('category_sales_cents')})",
        ),
    ]


def reconcile_model(model: Tables) -> DataFrame:
    """Check order grain, sales totals to the cent, and that the components sum to the headline KPIs."""
    metric_dfs = compute_fact_metrics(
        model, snapshot_orders="count(*)", snapshot_late="sum(is_late)"
    )
    return compare(*metric_dfs, _monthly_metrics(model["monthly_components"]))


def reconcile_against_raw(
    orders: DataFrame, items: DataFrame, order_fact: DataFrame
) -> DataFrame:
    """Recompute five headline KPIs from raw orders and items and compare them with the order fact.

    The raw calculation shares only the parsers with the model and is deliberately implemented differently: it
    uses date differences, and combines prices and statuses with a union and aggregation instead of a join.
    """
    parsed_orders = orders.selectExpr(
        "order_status",
        *(
            f"{parse_time(column)} AS {column}"
            for column in (PURCHASED_AT, DELIVERED_AT, ESTIMATED_DELIVERY_AT)
        ),
    )
    is_eligible = f"{DELIVERED} AND {DELIVERED_AT} >= {PURCHASED_AT} AND datediff(date({ESTIMATED_DELIVERY_AT}), date({PURCHASED_AT})) >= 0"
    expected_counts = aggregate_metrics(
        "expected",
        parsed_orders,
        all_orders="count(*)",
        delivered_orders=f"count_if({DELIVERED})",
        eligible_orders=f"count_if({is_eligible})",
        late_orders=f"count_if({DELAY_DAYS} > 0 AND {is_eligible})",
    )
    statuses_and_prices = union_all(
        [
            orders.filter(DELIVERED).selectExpr("order_id", "true AS delivered"),
            items.selectExpr("order_id", f"{parse_cents('price')} AS cents"),
        ]
    )
    sales_per_order = statuses_and_prices.groupBy("order_id").agg(
        *named_columns(cents="if(any(delivered), sum(cents), NULL)")
    )
    expected_sales = aggregate_metrics(
        "expected", sales_per_order, delivered_sales_cents="sum(cents)"
    )

    headline_df = headline_kpis(
        order_fact, delivered_sales_cents=f"sum({if_delivered('item_sales_cents')})"
    )
    metric_names = (
        "all_orders",
        "delivered_orders",
        "eligible_orders",
        "late_orders",
        "delivered_sales_cents",
    )
    actual_metrics = aggregate_metrics(
        "actual", headline_df, **{metric: f"sum({metric})" for metric in metric_names}
    )
    return compare(expected_counts, expected_sales, actual_metrics).withColumnRenamed(
        "check_name", "metric"
    )
