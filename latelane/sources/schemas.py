"""Marketplace table definitions: columns, primary keys, foreign keys and validation rules."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame

from latelane.functions.columns import quoted
from latelane.functions.parsing import parse_cents, parse_score, parse_time


class Tables(Protocol):
    """A lookup of DataFrames by table name, such as a dict, a Parquet directory or a published release."""

    def __getitem__(self, name: str, /) -> DataFrame: ...

    def __contains__(self, name: str, /) -> bool: ...


@dataclass(frozen=True)
class Source:
    """The definition of one source table in the export. All columns are raw strings."""

    columns: tuple[str, ...]
    key: tuple[str, ...] = ()
    # Columns that a CSV file may omit.
    optional: tuple[str, ...] = ()
    # Foreign key column -> the parent source, whose key column has the same name.
    parents: Mapping[str, str] = field(default_factory=dict)
    # Column -> the parser that validates its values.
    rules: Mapping[str, Callable[[str], str]] = field(default_factory=dict)
    # The name of this source's change feed table.
    feed: str | None = None

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(column for column in self.columns if column not in self.optional)


SOURCES = {
    "market_orders": Source(
        columns=(
            "order_id",
            "customer_id",
            "order_status",
            "order_purchase_timestamp",
            "order_delivered_carrier_date",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        ),
        key=("order_id",),
        optional=("order_delivered_carrier_date",),
        parents={"customer_id": "customers"},
        rules={"order_purchase_timestamp": parse_time},
        feed="order_feed",
    ),
    "customers": Source(
        columns=(
            "customer_id",
            "customer_unique_id",
            "customer_city",
            "customer_state",
        ),
        key=("customer_id",),
        optional=("customer_city",),
        feed="customer_feed",
    ),
    "order_items": Source(
        columns=(
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            "shipping_limit_date",
            "price",
            "freight_value",
        ),
        key=("order_id", "order_item_id"),
        optional=("shipping_limit_date",),
        parents={
            "order_id": "market_orders",
            "product_id": "products",
            "seller_id": "sellers",
        },
        rules={"price": parse_cents, "freight_value": parse_cents},
        feed="item_feed",
    ),
    "order_reviews": Source(
        columns=(
            "order_id",
            "review_score",
            "review_comment_message",
            "review_creation_date",
        ),
        optional=("review_comment_message", "review_creation_date"),
        parents={"order_id": "market_orders"},
        rules={"review_score": parse_score},
        feed="review_feed",
    ),
    "sellers": Source(
        columns=("seller_id", "seller_city", "seller_state"), key=("seller_id",)
    ),
    "products": Source(
        columns=("product_id", "product_category_name", "product_weight_g"),
        key=("product_id",),
        optional=("product_weight_g",),
    ),
    "category_translation": Source(
        columns=("product_category_name", "product_category_name_english"),
        key=("product_category_name",),
    ),
}

# Change feed -> the source table it updates.
FEEDS = {source.feed: name for name, source in SOURCES.items() if source.feed}
MESSAGE_HEADER_SCHEMA = (
    "message_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz"
)
# Ordering columns for messages with the same key; the greatest is the latest.
MESSAGE_VERSION_COLUMNS = ("changed_at", "message_id")
# Metadata columns that a merge adds to stored source rows; all null for rows from the export.
MERGE_COLUMNS = {
    "changed_at": "timestamp_ntz",
    "message_id": "bigint",
    "merge_action": "string",
}


def string_schema(columns: Iterable[str]) -> str:
    """Return a DDL schema in which every column is a string."""
    return ", ".join(f"{quoted(column)} string" for column in columns)


SCHEMAS = {
    **{name: string_schema(source.columns) for name, source in SOURCES.items()},
    **{
        feed: f"{MESSAGE_HEADER_SCHEMA}, {string_schema(SOURCES[name].columns)}"
        for feed, name in FEEDS.items()
    },
    "csv_files": "file_name string, source_name string, content binary",
}
