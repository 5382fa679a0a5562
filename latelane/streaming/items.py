"""Streaming aggregation of sales per category from the item feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from latelane.operators.changes import own_defect
from latelane.operators.facts import parse_item_amounts
from latelane.operators.skew import hot_keys, salted_join
from latelane.session import run_in_parallel
from latelane.sources.releases import Draft, create_draft_from_live
from latelane.sources.schemas import MESSAGE_VERSION_COLUMNS, SOURCES
from latelane.streaming.runner import start_update_stream
from latelane.streaming.state import (
    REJECTED_ID,
    aggregate_deltas,
    track_revisions,
    set_aside,
    add_rejection_columns,
)

ITEM_KEY = SOURCES["order_items"].key

_MEASURES = ("item_count", "price_cents", "freight_cents")


def _apply_revisions(draft: Draft, revised: DataFrame) -> None:
    current_df = revised.select("current.*")
    previous_totals = [draft["category_sales"]] if draft.notes["batch"] else []
    additions = [current_df.filter("refused IS NULL"), *previous_totals]
    retractions = [revised.select("replaced.*")]
    totals_df = aggregate_deltas(additions, retractions, "category", _MEASURES).filter(
        "item_count > 0"
    )
    write_tasks = partial(draft.replace, "category_sales", totals_df), partial(
        set_aside, draft, current_df
    )
    hot_products, *_ = run_in_parallel(
        draft.spark, [partial(hot_keys, current_df, "product_id"), *write_tasks]
    )
    draft.notes["hot_products"] = list(hot_products.items())


def track_category_sales(
    item_feed: DataFrame,
    categories_df: DataFrame,
    output: str,
    every: str | None = None,
    arrived: DataFrame | None = None,
) -> StreamingQuery:
    """Maintain `category_sales`: item count, price and freight totals from each item's latest valid message.

    `categories_df` is the result of `facts.product_categories`. Messages with a null key, an invalid amount or an
    unknown product go to `quarantine`. A stream's skew cannot be measured up front, so the join salts the hot
    products from the previous run's last micro-batch or, on the first run, from the existing messages in `arrived`.
    """
    saved_hot_products = create_draft_from_live(
        item_feed.sparkSession, output
    ).notes.get("hot_products")
    hot_products = (
        hot_keys(arrived, "product_id")
        if saved_hot_products is None and arrived is not None
        else dict(saved_hot_products or ())
    )
    enriched_df = salted_join(
        item_feed, categories_df, "product_id", "left", hot_products, ["message_id"]
    )
    reason_expr = (
        f"coalesce({own_defect('item_feed')}, if(category IS NULL, 'orphan', NULL))"
    )
    items_df = parse_item_amounts(
        add_rejection_columns(enriched_df, reason_expr, item_feed.columns)
    ).selectExpr("*", "1L AS item_count")
    key = (*ITEM_KEY, REJECTED_ID)
    revisions_df = track_revisions(
        items_df.select(
            *key,
            *MESSAGE_VERSION_COLUMNS,
            "product_id",
            "category",
            *_MEASURES,
            "refused",
        ),
        key,
    )
    return start_update_stream(revisions_df, output, _apply_revisions, every)
