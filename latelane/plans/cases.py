"""Build and publish late-order cases, the order-level detail used to investigate the rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from latelane.functions.columns import named_columns
from latelane.functions.measures import DELAY_DAYS
from latelane.functions.parsing import parse_time
from latelane.operators.facts import DELIVERED_AT, SHIPPED_AT, PURCHASED_AT
from latelane.sources.releases import Release, create_draft
from latelane.sources.schemas import Tables


def late_order_cases(
    model: Tables, year: str | None = None, state: str | None = None
) -> DataFrame:
    """Return late orders with their sellers and categories, optionally filtered by purchase year and customer state.

    `missed_handoff` is true if the carrier received the order after the latest shipping deadline of its items.
    It is null if there is no deadline, or no handoff timestamp between purchase and delivery.
    """

    def filter_late_rows(fact_name: str) -> DataFrame:
        df = model[fact_name].filter("is_late = 1")
        for column, value in ("purchase_year", year), ("customer_state", state):
            df = df if value is None else df.filter(col(column) == value)
        return df

    late_orders = filter_late_rows("order_fact")
    item_aggs = named_columns(
        seller_ids="sort_array(collect_set(seller_id))",
        deadline=f"max({parse_time('shipping_limit_date')})",
    )
    sellers = (
        model["order_items"]
        .join(late_orders, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(*item_aggs)
    )
    categories = (
        filter_late_rows("category_fact")
        .groupBy("order_id")
        .agg(*named_columns(categories="sort_array(collect_set(category))"))
    )
    return (
        late_orders.join(sellers, "order_id", "left")
        .join(categories, "order_id", "left")
        .selectExpr(
            "order_id",
            "purchase_year",
            "customer_state",
            f"{DELAY_DAYS} AS days_late",
            "item_sales_cents",
            "review_score",
            "coalesce(seller_ids, array()) AS seller_ids",
            "coalesce(categories, array()) AS categories",
            f"if({SHIPPED_AT} BETWEEN {PURCHASED_AT} AND {DELIVERED_AT}, {SHIPPED_AT} > deadline, NULL) AS missed_handoff",
        )
    )


def publish_cases(
    release: Release, output: str, year: str | None = None, state: str | None = None
) -> Release:
    """Publish the matching late orders from a release's fact tables, overwriting the `cases` table."""
    with create_draft(release.spark, output) as draft:
        cases = late_order_cases(release, year, state).sortWithinPartitions(
            "purchase_year", "customer_state"
        )
        draft.replace("cases", cases, ["purchase_year"])
        return draft.publish()
