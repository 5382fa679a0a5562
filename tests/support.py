"""Shared test helpers for building small input tables and comparing results with DuckDB."""

from __future__ import annotations

import csv
import hashlib
import math
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from latelane.sources.schemas import FEEDS, SCHEMAS, SOURCES

_DUCKDB_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}

# Minimal export that passes all validation checks: a single late order.
VALID_EXPORT = {
    "market_orders": [
        {
            "order_id": "o",
            "customer_id": "c",
            "order_status": "delivered",
            "order_purchase_timestamp": "2018-03-01 08:00:00",
            "order_delivered_customer_date": "2018-03-11 08:00:00",
            "order_estimated_delivery_date": "2018-03-08",
        }
    ],
    "customers": [
        {"customer_id": "c", "customer_unique_id": "person", "customer_state": "KV"}
    ],
    "order_items": [
        {
            "order_id": "o",
            "order_item_id": "1",
            "product_id": "p",
            "seller_id": "s",
            "price": "9",
            "freight_value": "1",
        }
    ],
    "order_reviews": [{"order_id": "o", "review_score": "2"}],
    "sellers": [{"seller_id": "s", "seller_state": "ZU"}],
    "products": [{"product_id": "p", "product_category_name": "luz"}],
    "category_translation": [
        {"product_category_name": "luz", "product_category_name_english": "lighting"}
    ],
}


def sample_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_fake_id(number: int) -> str:
    return hashlib.md5(str(number).encode()).hexdigest()


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named source, feed or upload schema. Omitted columns are null."""
    if name == "csv_files":
        columns = [
            ("file_name", pa.string()),
            ("source_name", pa.string()),
            ("content", pa.binary()),
        ]
    else:
        header = [
            ("message_id", pa.int64()),
            ("changed_at", pa.timestamp("us")),
            ("received_at", pa.timestamp("us")),
        ]
        columns = header if name in FEEDS else []
        columns += [
            (column, pa.string()) for column in SOURCES[FEEDS.get(name, name)].columns
        ]
    return pa.Table.from_pylist(list(rows), pa.schema(columns))


def make_table_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame from one or more tuples via Arrow, which is much faster than passing a list."""
    column_names = [column.split()[0] for column in schema.split(",")]
    return spark.createDataFrame(pa.table(dict(zip(column_names, zip(*rows)))), schema)


def make_source_dfs(
    spark: SparkSession, **rows: Iterable[Mapping]
) -> dict[str, DataFrame]:
    """Build DataFrames for all seven sources. Omitted sources are empty."""
    return {name: make_table_df(spark, name, rows.get(name, [])) for name in SOURCES}


def write_tables(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write every input table as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            folder / f"{name}.parquet",
            row_group_size=500,
        )
    return str(folder)


def write_export(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write each source as a spreadsheet-style CSV file, with a UTF-8 BOM and CRLF line endings."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        with open(
            folder / f"{name}.csv", "w", encoding="utf-8-sig", newline=""
        ) as file:
            writer = csv.DictWriter(
                file,
                list(
                    dict.fromkeys([*SOURCES[name].columns, *(rows[0] if rows else ())])
                ),
            )
            writer.writeheader()
            writer.writerows(rows)
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_sql(folder: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the folder's tables and return the result's Spark dtypes and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = connection.execute(query)
        dtypes = [
            (name, _DUCKDB_TYPES.get(str(dtype), str(dtype)))
            for name, dtype, *_ in result.description
        ]
        return dtypes, result.fetchall()


def sql_rows(folder: str, query: str) -> list[dict]:
    dtypes, rows = run_sql(folder, query)
    return [dict(zip(dict(dtypes), row)) for row in rows]


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that rows match within floating-point tolerance, ignoring row order unless `ordered` is set."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for row, exp_row in zip(actual, expected):
        assert len(row) == len(exp_row) and all(
            map(_values_equal, row, exp_row)
        ), f"{row} instead of {exp_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    df: DataFrame, folder: str, query: str, ordered: bool = False
) -> None:
    expected_dtypes, expected_rows = run_sql(folder, query)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
    assert_rows(df.collect(), expected_rows, ordered)


def executed_plan(df: DataFrame) -> str:
    """Return the DataFrame's current physical plan, reflecting any actions already run on it."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scans_and_shuffles(df: DataFrame) -> tuple[int, int]:
    plan = executed_plan(df)
    return plan.count("FileScan"), plan.count("Exchange hashpartitioning")


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the rows that Spark tasks read from files and persisted results during `action`."""
    return sum_stage_metric(spark, action, "inputRecords")


def sum_stage_metric(
    spark: SparkSession, action: Callable[[], object], metric: str
) -> int:
    """Sum a Spark stage metric across all stages triggered by `action`."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    )
    stages = {
        stage
        for job in jobs
        if job
        for stage in job.stageIds
        if tracker.getStageInfo(stage)
    }
    return sum(
        getattr(context.statusStore().lastStageAttempt(stage), metric)()
        for stage in stages
    )
