"""Build a corrupted copy of a sample dataset for tests. All corrupted values are synthetic."""

from __future__ import annotations

import random

from latelane.sources.schemas import FEEDS, SOURCES
from tests.support import read_rows

EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2018",
    "2018-7-5",
    "2018-02-30",
    "2018-03-01 24:00",
    " 2018-03-01",
    "2018-03-01T10:00:00Z",
    "2017-10-15",
    "2017-10-15 00:30",
    "2018-02-17T23:30:00.000001",
    "2016-02-29 23:59:59.999999",
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    "0",
    "-0.00",
    "-1",
    "12.345",
    "12.340",
    " 7.5 ",
    "+.5",
    "1.5e2",
    "1e-3",
    "NaN",
    "1,50",
    "1e16",
]
EDGE_CASE_VALUES = {
    "order_status": [
        None,
        "Delivered",
        "delivered ",
        "shipped",
        "processing",
        "canceled",
    ],
    "customer_state": [None, "", "kv", "KV ", "NA", 'a,"b"'],
    "seller_state": [None, "", "kv"],
    "seller_city": [
        None,
        " padded ",
        'a "quoted", \\ city',
        "two\nlines",
        "two\r\nlines",
        "null",
    ],
    "review_score": [None, "0", "5.0", " 1", "\uff11", "1", "2"],
    "product_category_name": [None, "Unknown", "untranslated "],
    "price": EDGE_CASE_AMOUNTS,
    "freight_value": EDGE_CASE_AMOUNTS,
}
CORRUPTION_RATE = 0.03


def _get_edge_case_values(column: str, rows: list[dict]) -> list:
    if column.endswith("_id"):
        return [None, "unknown", rows[0][column], rows[1][column]]
    if column.endswith(("_date", "_timestamp")):
        return EDGE_CASE_TIMESTAMPS
    return EDGE_CASE_VALUES.get(column, [None, "junk"])


def make_corrupted_tables(folder: str) -> dict[str, list[dict]]:
    """Return the sample tables with randomly chosen values replaced by edge cases.

    Export keys remain non-null and unique, and duplicate messages are corrupted identically.
    """
    tables = {"csv_files": read_rows(folder, "csv_files")}
    for name in (*SOURCES, *FEEDS):
        source, rows = SOURCES[FEEDS.get(name, name)], read_rows(folder, name)
        choices = {
            column: _get_edge_case_values(column, rows) for column in source.columns
        }
        for row_index, row in enumerate(rows):
            rng = random.Random(f"{name} {row.get('message_id', row_index)}")
            for column in source.columns:
                if (
                    name in FEEDS or column not in source.key
                ) and rng.random() < CORRUPTION_RATE:
                    row[column] = rng.choice(choices[column])
        tables[name] = rows
    return tables
