"""Batch change feed queries: quarantine, merges and incremental refreshes."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from latelane.operators import changes, monitoring, sellers
from latelane.operators.facts import orders_with, with_items, with_sole_seller
from latelane.operators.frames import union_all
from latelane.operators.model import COMPONENTS, FACTS
from latelane.operators.reports import seller_delivery_metrics
from latelane.operators.status_history import status_periods
from latelane.plans import feeds
from latelane.plans.build import create_draft_from_tables, write_model
from latelane.plans.refresh import apply_feeds
from latelane.queries.definitions import (
    VALIDATED_FEED_CTES,
    fact_rows_sql,
    with_export_model,
    with_merged_model,
)
from latelane.session import new_work_dir
from latelane.sources.parquet import ParquetFolder
from latelane.sources.releases import Release, create_draft, publish_tables
from latelane.sources.schemas import FEEDS, SOURCES, Tables

SECOND_BATCH_START = "TIMESTAMP_NTZ '2018-11-01'"
ARRIVAL_WEEK = "trunc(date(received_at), 'week')"


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid messages, quarantine the rest, and return the quarantined ones with their rejection reasons."""
    tables = ParquetFolder(spark, data_dir)
    messages = {feed: tables[feed] for feed in FEEDS}
    draft = create_draft(spark, new_work_dir(spark, "quarantine"))
    feeds.update_quarantine(
        draft, messages, feeds.write_accepted_messages(draft, tables, messages)
    )
    release = draft.publish()
    return union_all(
        release[feeds.quarantine_table(feed)].selectExpr(
            f"'{feed}' AS feed_name", "message_id", "reason"
        )
        for feed in FEEDS
    )


FEED_QUARANTINE_SQL = f"WITH {VALIDATED_FEED_CTES} " + " UNION ALL ".join(
    f"SELECT '{feed}' AS feed_name, message_id, reason FROM judged_{feed} WHERE reason IS NOT NULL"
    for feed in FEEDS
)


def sources_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the export, upsert the feeds into it in two batches, and return the merged orders."""
    tables = ParquetFolder(spark, data_dir)
    output_dir = new_work_dir(spark, "merge")
    create_draft_from_tables(tables, output_dir, copy=FEEDS.values()).publish()
    for batch_filter in (
        f"received_at < {SECOND_BATCH_START}",
        f"received_at >= {SECOND_BATCH_START}",
    ):
        release = apply_feeds(
            spark,
            output_dir,
            {feed: tables[feed].filter(batch_filter) for feed in FEEDS},
        )
    return release["market_orders"].selectExpr(
        *SOURCES["market_orders"].columns,
        "coalesce(merge_action, 'kept') AS action",
        "message_id",
    )


SOURCES_MERGE_SQL = with_merged_model("""
    SELECT * EXCLUDE (message_id, changed_at, received_at, reason),
           CASE WHEN message_id IS NULL THEN 'kept'
                WHEN order_id IN (SELECT order_id FROM market_orders) THEN 'updated' ELSE 'inserted' END AS action,
           message_id
    FROM current_market_orders""")


def _message_outcomes(release: Release, feed: str) -> DataFrame:
    current_ids = (
        release[FEEDS[feed]]
        .filter("message_id IS NOT NULL")
        .selectExpr("message_id", "true AS stands")
    )
    messages = union_all(
        release[name_fn(feed)]
        for name_fn in (feeds.accepted_table, feeds.quarantine_table)
    )
    return messages.join(current_ids, "message_id", "left").selectExpr(
        f"'{feed}' AS feed_name",
        "message_id",
        f"{ARRIVAL_WEEK} AS arrival_week",
        "date(batch) AS merged_week",
        "coalesce(reason, if(merged_week = arrival_week, 'accepted', 'released')) AS outcome",
        "stands IS NOT NULL AS is_current",
    )


def feed_orphan_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feeds in weekly batches and report when each message was merged and whether it is still current."""
    tables = ParquetFolder(spark, data_dir)
    output_dir = new_work_dir(spark, "weekly-merge")
    create_draft_from_tables(tables, output_dir, copy=FEEDS.values()).publish()
    weeks = union_all(
        tables[feed].selectExpr(f"string({ARRIVAL_WEEK}) AS week") for feed in FEEDS
    ).distinct()
    # If there are no messages, run one empty batch to create the tables read below.
    for week in sorted(row.week for row in weeks.collect()) or [date.min.isoformat()]:
        batch = {
            feed: tables[feed].filter(f"{ARRIVAL_WEEK} = DATE '{week}'")
            for feed in FEEDS
        }
        release = apply_feeds(spark, output_dir, batch, week)
    return union_all(_message_outcomes(release, feed) for feed in FEEDS)


def _feed_arrival_sql(feed: str) -> str:
    """Build a CTE of a feed's validated messages with their merge week.

    The merge week is the first week in which both the message and all its parent records were available.
    """
    week_exprs = ["date_trunc('week', received_at)::DATE"]
    week_exprs += [
        f"""if(own.{column} IN (SELECT {column} FROM {parent}), NULL,
               (SELECT min(merged_week) FROM timed_{SOURCES[parent].feed} WHERE {column} = own.{column}))"""
        for column, parent in SOURCES[FEEDS[feed]].parents.items()
        if SOURCES[parent].feed
    ]
    partition_clause = (
        f"PARTITION BY reason, {', '.join(SOURCES[FEEDS[feed]].key or ['message_id'])}"
    )
    return f"""timed_{feed} AS (
        SELECT *, {week_exprs[0]} AS arrival_week, if(reason IS NULL, greatest({", ".join(week_exprs)}), NULL) AS merged_week,
               reason IS NULL AND row_number() OVER ({partition_clause} ORDER BY changed_at DESC, message_id DESC) = 1
                   AS is_current
        FROM judged_{feed} own)"""


_TIMED_FEEDS = ", ".join(
    _feed_arrival_sql(feed) for level in changes.FEED_LEVELS for feed in level
)
FEED_ORPHAN_RETRY_SQL = f"WITH {VALIDATED_FEED_CTES}, {_TIMED_FEEDS} " + " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed_name, message_id, arrival_week, merged_week,
               coalesce(reason, if(merged_week > arrival_week, 'released', 'accepted')) AS outcome, is_current
        FROM timed_{feed}""" for feed in FEEDS
)


def _build_and_refresh(
    spark: SparkSession, data_dir: str, stored: Collection[str]
) -> Release:
    tables = ParquetFolder(spark, data_dir)
    output_dir = new_work_dir(spark, "refresh")
    draft = create_draft_from_tables(tables, output_dir)
    write_model(draft, stored)
    draft.publish()
    return apply_feeds(spark, output_dir, {feed: tables[feed] for feed in FEEDS})


def order_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact from the export, refresh the orders affected by the feeds, and return the full table."""
    return _build_and_refresh(spark, data_dir, ["order_fact"])["order_fact"]


ORDER_FACT_REFRESH_SQL = with_merged_model(fact_rows_sql("fact"))


def components_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the components from the export, refresh the groups affected by the feeds, and return all groups."""
    release = _build_and_refresh(spark, data_dir, [*FACTS, *COMPONENTS])
    members = {
        "monthly": "monthly_components",
        "sellers": "seller_components",
        "categories": "category_components",
    }
    return union_all(
        release[table].selectExpr(f"'{member}' AS member", "*")
        for member, table in members.items()
    )


COMPONENTS_REFRESH_SQL = with_merged_model("FROM components")


def _merged_orders_and_items(tables: Tables) -> Tables:
    accepted = changes.accepted_messages(
        tables, {feed: tables[feed] for feed in FEEDS if feed != "review_feed"}
    )
    return {
        name: changes.merged_source(name, tables[name], accepted[SOURCES[name].feed])
        for name in ("market_orders", "order_items")
    }


def monthly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how and why accepted messages change each purchase month's metrics, for review before publishing."""
    tables = ParquetFolder(spark, data_dir)
    old_df, new_df = (
        orders_with(sources, with_items)
        for sources in (tables, _merged_orders_and_items(tables))
    )
    return monitoring.monthly_restatement(old_df, new_df)


_CONTRIBUTIONS = """
    SELECT order_id, purchase_month, order_status, is_late, [1, eligible_delivery, coalesce(is_late, 0),
           if(order_status = 'delivered', coalesce(item_sales_cents, 0), 0)] AS figures
    FROM fact"""
MONTHLY_RESTATEMENT_SQL = f"""
    WITH earlier AS ({with_export_model(_CONTRIBUTIONS)}), later AS ({with_merged_model(_CONTRIBUTIONS)}), causes AS (
        SELECT later.order_id, CASE
            WHEN earlier.order_id IS NULL THEN 'new_order'
            WHEN earlier.purchase_month IS DISTINCT FROM later.purchase_month THEN 'moved'
            WHEN earlier.figures = later.figures THEN NULL
            WHEN earlier.order_status IS DISTINCT FROM later.order_status THEN 'status'
            WHEN earlier.is_late IS DISTINCT FROM later.is_late THEN 'dates' ELSE 'items' END AS cause
        FROM later LEFT JOIN earlier ON earlier.order_id = later.order_id
    )
    SELECT purchase_month, cause, count(DISTINCT order_id) AS changed_orders,
           sum(way * figures[1])::BIGINT AS orders_change, sum(way * figures[2])::BIGINT AS eligible_change,
           sum(way * figures[3])::BIGINT AS late_change, sum(way * figures[4])::BIGINT AS sales_cents_change
    FROM (SELECT *, 1 AS way FROM later UNION ALL SELECT *, -1 FROM earlier) JOIN causes USING (order_id)
    WHERE cause IS NOT NULL GROUP BY ALL"""


def seller_queue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the seller investigation queue before and after applying the accepted messages."""
    tables = ParquetFolder(spark, data_dir)
    merged = _merged_orders_and_items(tables)

    def build_queue(sources: Tables) -> DataFrame:
        return seller_delivery_metrics(
            orders_with(sources, with_sole_seller),
            tables["sellers"],
            sellers.SMALL_SAMPLE_THRESHOLD,
        )

    return sellers.compare_seller_queues(build_queue(tables), build_queue(merged))


_QUEUE = """
    SELECT sole_seller_id, row_number() OVER (ORDER BY sum(is_late) DESC, sole_seller_id), sum(is_late)::BIGINT
    FROM by_seller GROUP BY sole_seller_id HAVING count(is_late) >= 30"""
SELLER_QUEUE_CHANGES_SQL = f"""
    SELECT *, CASE WHEN old_position IS NULL THEN 'entered' WHEN new_position IS NULL THEN 'left'
                   ELSE ['up', 'same', 'down'][sign(new_position - old_position) + 2] END AS movement
    FROM ({with_export_model(_QUEUE)}) earlier(seller_id, old_position, old_late_orders)
    FULL JOIN ({with_merged_model(_QUEUE)}) later(seller_id, new_position, new_late_orders) USING (seller_id)"""


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the order status history (SCD Type 2), used to measure time spent in each status."""
    periods = status_periods(ParquetFolder(spark, data_dir)["order_feed"])
    return publish_tables(
        spark, new_work_dir(spark, "status-history"), status_history=periods
    )["status_history"]


ORDER_STATUS_HISTORY_SQL = """
    WITH placed AS (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at, message_id) AS place,
               place - row_number() OVER (PARTITION BY order_id, order_status ORDER BY changed_at, message_id)
                   AS island
        FROM (SELECT DISTINCT * FROM order_feed WHERE order_id IS NOT NULL)
    )
    SELECT order_id, (row_number() OVER periods)::INTEGER AS version, order_status, min(changed_at) AS valid_from,
           lead(min(changed_at)) OVER periods AS valid_to, count(*) AS messages
    FROM placed GROUP BY order_id, order_status, island
    WINDOW periods AS (PARTITION BY order_id ORDER BY min(place))"""
