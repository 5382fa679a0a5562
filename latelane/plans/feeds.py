"""Validate change messages and merge the accepted ones into the source tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from latelane.operators import changes
from latelane.operators.facts import parse_item_amounts
from latelane.operators.frames import null_safe_semi_join, union_all
from latelane.plans.batch_joins import lookup_keys
from latelane.session import Stage, run_in_parallel
from latelane.sources.releases import Draft
from latelane.sources.schemas import (
    FEEDS,
    MERGE_COLUMNS,
    MESSAGE_VERSION_COLUMNS,
    SOURCES,
    Tables,
)

MESSAGE_KEY = ("message_id",)


def accepted_table(feed: str) -> str:
    return f"{feed}_accepted"


def quarantine_table(feed: str) -> str:
    return f"{feed}_quarantine"


def get_pending_messages(
    draft: Draft, feeds: Mapping[str, DataFrame], stage: Stage
) -> dict[str, DataFrame]:
    """Return the input messages not yet merged, plus quarantined orphans whose parent is among them."""
    pending: dict[str, DataFrame] = {}

    def stage_pending(feed: str) -> None:
        message_dfs = [feeds[feed]] if feed in feeds else []
        if message_dfs and accepted_table(feed) in draft:
            merged_df = draft.lookup(
                accepted_table(feed), feeds[feed].select(*MESSAGE_KEY)
            )
            message_dfs = [feeds[feed].join(merged_df, list(MESSAGE_KEY), "left_anti")]
        for foreign_key, parent in SOURCES[FEEDS[feed]].parents.items():
            if SOURCES[parent].feed in pending and quarantine_table(feed) in draft:
                orphans_df = (
                    draft[quarantine_table(feed)]
                    .filter("reason = 'orphan'")
                    .drop("reason")
                )
                retry_df = orphans_df.join(
                    pending[SOURCES[parent].feed], foreign_key, "left_semi"
                )
                message_dfs.append(retry_df.select(orphans_df.columns))
        if message_dfs:
            pending[feed] = stage(union_all(message_dfs))

    for level in changes.FEED_LEVELS:
        run_in_parallel(draft.spark, (partial(stage_pending, feed) for feed in level))
    return pending


def keys_around(
    draft: Draft, messages: Mapping[str, DataFrame], stage: Stage
) -> dict[str, DataFrame]:
    """Return the keys and versions of the stored rows that the messages may replace or reference.

    These columns are sufficient for a merge when there are no fact tables to refresh.
    """
    keys_by_source: dict[str, list[DataFrame]] = {}
    for feed, df in messages.items():
        for name in (FEEDS[feed], *SOURCES[FEEDS[feed]].parents.values()):
            if SOURCES[name].key:
                keys_by_source.setdefault(name, []).append(
                    df.select(SOURCES[name].key[0])
                )

    def fetch_versions(name: str) -> DataFrame:
        table = draft.tables[name].narrowed([*SOURCES[name].key, *MERGE_COLUMNS])
        return stage(table.lookup(lookup_keys(union_all(keys_by_source[name]), stage)))

    return dict(
        zip(
            keys_by_source,
            run_in_parallel(
                draft.spark, (partial(fetch_versions, name) for name in keys_by_source)
            ),
        )
    )


def rows_around(
    draft: Draft, messages: Mapping[str, DataFrame], stage: Stage
) -> dict[str, DataFrame]:
    """Return the stored rows that the messages may replace or reference, plus those needed to rebuild their orders.

    This is the batch's only scan of the source tables. Only the two key columns of the orders are read twice.
    """
    messages_by_source = {FEEDS[feed]: df for feed, df in messages.items()}
    order_id_dfs = [
        df.select("order_id")
        for name, df in messages_by_source.items()
        if name != "customers"
    ]
    if "customers" in messages_by_source:
        # The history may match orders since reassigned to another customer; fetching them is harmless.
        order_history = draft.tables["market_orders"].history(draft.spark)
        order_id_dfs.append(
            null_safe_semi_join(
                order_history,
                lookup_keys(
                    messages_by_source["customers"].select("customer_id"), stage
                ),
            ).select("order_id")
        )
    order_ids = lookup_keys(union_all(order_id_dfs), stage)
    related_rows = {}

    def fetch_parent(name: str, foreign_key: str, parent: str) -> None:
        key_sources = [
            related_rows[name],
            *(
                messages_by_source[table]
                for table in (name, parent)
                if table in messages_by_source
            ),
        ]
        fetch_rows(
            parent,
            lookup_keys(union_all(df.select(foreign_key) for df in key_sources), stage),
        )

    def fetch_rows(name: str, keys_df: DataFrame) -> None:
        related_rows[name] = stage(draft.lookup(name, keys_df))
        parent_refs = [
            (foreign_key, parent)
            for foreign_key, parent in SOURCES[name].parents.items()
            if parent != "market_orders"
        ]
        run_in_parallel(
            draft.spark, (partial(fetch_parent, name, *ref) for ref in parent_refs)
        )

    child_tables = ("order_items", "order_reviews")
    run_in_parallel(
        draft.spark,
        (
            partial(fetch_rows, name, order_ids)
            for name in ("market_orders", *child_tables)
        ),
    )
    return related_rows


def write_accepted_messages(
    draft: Draft,
    sources: Tables,
    feeds: Mapping[str, DataFrame],
    batch: str | None = None,
) -> dict[str, DataFrame]:
    """Append each feed's deduplicated accepted messages to `<feed>_accepted`, tagged with `batch`, and return them."""
    batch_label = lit(batch or f"release {draft.number}")
    return changes.accepted_messages(
        sources,
        feeds,
        lambda feed, df: draft.append(
            accepted_table(feed), df.withColumn("batch", batch_label)
        ),
    )


def get_rejected_messages(
    messages: DataFrame, accepted: DataFrame, stage: Stage
) -> DataFrame:
    """Return the rejected messages, anti-joining on IDs only to avoid shuffling the many accepted rows."""
    rejected_ids = messages.select(*MESSAGE_KEY).join(
        accepted, list(MESSAGE_KEY), "left_anti"
    )
    return null_safe_semi_join(messages, lookup_keys(rejected_ids, stage))


def update_quarantine(
    draft: Draft, feeds: Mapping[str, DataFrame], accepted: Mapping[str, DataFrame]
) -> None:
    """Upsert rejected messages and their reasons into `<feed>_quarantine`, and remove those now accepted."""

    def upsert_quarantine(feed: str) -> None:
        table = quarantine_table(feed)
        resolved_df = (
            draft.lookup(table, accepted[feed].select(*MESSAGE_KEY))
            if table in draft
            else None
        )
        draft.upsert(
            table,
            changes.refused_messages(feed, feeds[feed], accepted[feed]),
            MESSAGE_KEY,
            resolved_df,
        )

    run_in_parallel(draft.spark, (partial(upsert_quarantine, feed) for feed in feeds))


def _merge_source(
    draft: Draft, name: str, stored: Tables, accepted: DataFrame
) -> DataFrame:
    source = SOURCES[name]
    messages = accepted.select(*source.columns, *MESSAGE_VERSION_COLUMNS)
    if "price_cents" in draft.tables[name].columns:
        messages = parse_item_amounts(messages)
    if not source.key:
        return draft.append(
            name, messages.selectExpr("*", "'inserted' AS merge_action")
        )
    action_expr = (
        "if(replaced IS NULL, 'inserted', coalesce(replaced.merge_action, 'updated'))"
    )
    upserts_df = changes.superseding(
        messages, stored[name].select(*source.key, *MERGE_COLUMNS), source.key
    )
    return draft.upsert(
        name,
        upserts_df.selectExpr("* EXCEPT (replaced)", f"{action_expr} AS merge_action"),
        source.key,
    )


def add_merge_columns(draft: Draft) -> None:
    """Add the merge metadata columns, which track each row's originating message, to every source with a feed."""
    for name in FEEDS.values():
        draft.set_columns(name, draft.tables[name].columns | MERGE_COLUMNS)


def merge_sources(
    draft: Draft, stored: Tables, accepted: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Upsert newly accepted messages into their source tables and return the written rows by source.

    A message replaces the entire `stored` row unless that row came from a newer message; review messages are
    appended. `merge_action` indicates whether a row is 'inserted' or 'updated' relative to the original export.
    """
    merge_tasks = {
        FEEDS[feed]: partial(_merge_source, draft, FEEDS[feed], stored, df)
        for feed, df in accepted.items()
    }
    return dict(zip(merge_tasks, run_in_parallel(draft.spark, merge_tasks.values())))
