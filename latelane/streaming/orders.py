"""Incrementally maintained views of the order feed."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from latelane.functions.columns import named_columns
from latelane.functions.measures import PENDING, percent
from latelane.functions.parsing import parse_time
from latelane.operators.changes import REPORTED_LATE, merged_source, newest
from latelane.operators.facts import ESTIMATED_DELIVERY_AT, with_delivery_outcomes
from latelane.operators.frames import null_safe_semi_join
from latelane.session import run_in_parallel, scratch
from latelane.sources.releases import Draft, create_draft_from_live
from latelane.sources.schemas import MESSAGE_VERSION_COLUMNS
from latelane.streaming.runner import day_range_filter, start, start_update_stream
from latelane.streaming.state import (
    REJECTED_ID,
    aggregate_deltas,
    track_revisions,
    set_aside,
    add_rejection_columns,
)

ORDER_KEY = ("order_id",)

_STATE_MEASURES = {
    "orders": "1",
    "eligible_orders": "eligible_delivery",
    "late_orders": "is_late",
}


def track_orders(
    order_feed: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `current_orders`: each order's status and delivery outcome from its latest message.

    Messages without an order id go to `quarantine`.
    """
    columns = (
        "order_id",
        "message_id",
        "changed_at",
        "order_status",
        "eligible_delivery",
        "is_late",
        "delivery_days",
    )
    flagged_df = add_rejection_columns(
        order_feed, "if(order_id IS NULL, 'null_key', NULL)", order_feed.columns
    )
    outcomes_df = with_delivery_outcomes(flagged_df).select(
        *columns, REJECTED_ID, "refused"
    )

    def upsert_orders(draft: Draft, updates_df: DataFrame) -> None:
        upsert_valid = partial(
            draft.upsert,
            "current_orders",
            updates_df.filter("refused IS NULL").select(*columns),
            ORDER_KEY,
        )
        run_in_parallel(
            draft.spark, [upsert_valid, partial(set_aside, draft, updates_df)]
        )

    return start_update_stream(
        newest(outcomes_df, (*ORDER_KEY, REJECTED_ID)), output, upsert_orders, every
    )


def _select_order_measures(orders_df: DataFrame, *extra_columns: str) -> DataFrame:
    return with_delivery_outcomes(orders_df).select(
        "order_id", "customer_id", *extra_columns, *named_columns(**_STATE_MEASURES)
    )


def _compute_state_rates(*count_dfs: DataFrame) -> DataFrame:
    totals_df = aggregate_deltas(
        count_dfs, [], "customer_state", _STATE_MEASURES
    ).filter("orders > 0")
    return totals_df.selectExpr(
        "*", f"{percent('late_orders', 'eligible_orders')} AS late_pct"
    )


def _seed_state_rates(
    draft: Draft,
    orders_df: DataFrame,
    customers_df: DataFrame,
    customer_feed: DataFrame,
) -> None:
    current_customers_df = merged_source(
        "customers", customers_df, customer_feed.filter("customer_id IS NOT NULL")
    )
    states_df = draft.replace(
        "customer_states", current_customers_df.select("customer_id", "customer_state")
    )
    customer_totals_df = aggregate_deltas(
        [draft.replace("export_orders", _select_order_measures(orders_df))],
        [],
        "customer_id",
        _STATE_MEASURES,
    )
    rates_df = draft.replace(
        "export_rates",
        _compute_state_rates(customer_totals_df.join(states_df, "customer_id", "left")),
    )
    draft.replace("state_late_rates", rates_df)
    draft.publish()


def _update_state_rates(draft: Draft, revised: DataFrame) -> None:
    """Apply deltas, summed by customer before joining states. An order's first message replaces its export row."""
    exported_df = draft.lookup(
        "export_orders", revised.filter("replaced IS NULL").select("current.order_id")
    )
    additions = [revised.select("current.*")]
    retractions = [revised.select("replaced.*"), exported_df]
    previous_rates_df = draft[
        "state_late_rates" if draft.notes["batch"] else "export_rates"
    ]
    with scratch(draft.spark) as materialize:
        customer_deltas_df = materialize(
            aggregate_deltas(additions, retractions, "customer_id", _STATE_MEASURES)
        )
        states_df = draft.lookup(
            "customer_states", customer_deltas_df.select("customer_id")
        )
        draft.replace(
            "state_late_rates",
            _compute_state_rates(
                previous_rates_df,
                customer_deltas_df.join(states_df, "customer_id", "left"),
            ),
        )


def track_state_late_rates(
    order_feed: DataFrame,
    output: str,
    orders_df: DataFrame,
    customers_df: DataFrame,
    customer_feed: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `state_late_rates` as deliveries and corrections arrive.

    The first run seeds the rates from the export's `orders_df` and snapshots each customer's state from
    `customers_df` and the full `customer_feed`. The snapshot is not refreshed afterwards.
    """
    with create_draft_from_live(order_feed.sparkSession, output) as seed_draft:
        if "state_late_rates" not in seed_draft:
            _seed_state_rates(seed_draft, orders_df, customers_df, customer_feed)
    messages_df = _select_order_measures(
        order_feed.filter("order_id IS NOT NULL"), *MESSAGE_VERSION_COLUMNS
    )
    return start_update_stream(
        track_revisions(messages_df, ORDER_KEY), output, _update_state_rates, every
    )


def count_daily_statuses(
    order_feed: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `daily_status_counts`: distinct and late-arriving message counts per event date and status.

    Duplicates share the same event date, so deduplication only scans the batch's date range.
    """
    messages_df = order_feed.selectExpr(
        "message_id",
        "date(changed_at) AS day",
        "order_status",
        f"{REPORTED_LATE} AS delayed",
    )

    def update_counts(draft: Draft, batch_df: DataFrame) -> None:
        deduplicated_df = batch_df.distinct()
        if "seen_messages" in draft:
            seen_df = null_safe_semi_join(
                draft["seen_messages"].filter(day_range_filter(batch_df)),
                batch_df.select("message_id"),
            )
            deduplicated_df = deduplicated_df.join(seen_df, "message_id", "left_anti")
        counts_df = draft.append(
            "seen_messages", deduplicated_df.sortWithinPartitions("day")
        ).selectExpr(
            "day",
            "order_status",
            "1L AS messages",
            "bigint(delayed) AS delayed_messages",
        )
        if "daily_status_counts" in draft:
            counts_df = counts_df.unionByName(draft["daily_status_counts"])
        aggregations = named_columns(
            messages="sum(messages)", delayed_messages="sum(delayed_messages)"
        )
        draft.replace(
            "daily_status_counts",
            counts_df.groupBy("day", "order_status").agg(*aggregations),
        )

    return start(messages_df, output, update_counts, every)


def track_overdue_orders(
    order_feed: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `overdue_alerts`: undelivered orders past their estimated delivery date.

    The as-of date comes from the maximum event time seen, never the wall clock, so replays are deterministic.
    While it stays the same only updated orders are re-evaluated; when it advances, all open orders are.
    """
    messages_df = order_feed.filter("order_id IS NOT NULL").selectExpr(
        "order_id",
        *MESSAGE_VERSION_COLUMNS,
        "customer_id",
        "order_status",
        f"date({parse_time(ESTIMATED_DELIVERY_AT)}) AS estimated_date",
    )

    def get_overdue_orders(orders_df: DataFrame, as_of_date: str) -> DataFrame:
        overdue_df = orders_df.filter(f"estimated_date < DATE '{as_of_date}'")
        return overdue_df.selectExpr(
            "*", f"datediff(DATE '{as_of_date}', estimated_date) AS days_overdue"
        )

    def update_alerts(draft: Draft, updates_df: DataFrame) -> None:
        pending_df = updates_df.filter(
            f"{PENDING} AND estimated_date IS NOT NULL"
        ).drop(*MESSAGE_VERSION_COLUMNS)
        upserted_df = draft.upsert(
            "open_orders", pending_df, ORDER_KEY, removed=updates_df
        )
        max_event_date = updates_df.selectExpr("string(date(max(changed_at)))").first()[
            0
        ]
        previous_date = draft.notes.get("today")
        as_of_date = draft.notes["today"] = max(
            filter(None, [previous_date, max_event_date]), default=date.min.isoformat()
        )
        if as_of_date == previous_date:
            draft.upsert(
                "overdue_alerts",
                get_overdue_orders(upserted_df, as_of_date),
                ORDER_KEY,
                removed=updates_df,
            )
        else:
            draft.replace(
                "overdue_alerts", get_overdue_orders(draft["open_orders"], as_of_date)
            )

    return start_update_stream(
        newest(messages_df, ORDER_KEY), output, update_alerts, every
    )
