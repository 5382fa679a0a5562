"""CSV and JSON exports for analysts and BI tools."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from latelane.operators import dashboard, reports
from latelane.operators.components import (
    to_fact_columns,
    headline_from_components,
    reviews_by_delivery,
)
from latelane.operators.dashboard import Selection
from latelane.session import run_in_parallel
from latelane.sources.releases import Draft, Release, create_draft
from latelane.sources.schemas import Tables
from latelane.sources.text_formats import read_csv, read_json, write_csv, write_json

CSV_REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    "monthly": lambda model: model["monthly_components"],
    "category_by_year_state": lambda model: model["category_components"],
    "seller_priority": lambda model: reports.seller_priority(
        to_fact_columns(model["seller_components"]), model["sellers"]
    ),
    "state_priority": lambda model: reports.state_priority(
        to_fact_columns(model["monthly_components"])
    ),
    "reviews_by_delivery": lambda model: reviews_by_delivery(
        model["review_components"]
    ),
}
REPORTS = (*CSV_REPORTS, "summary")
SUMMARY_SCHEMA = """all_orders bigint, first_purchase date, last_purchase date, delivered_orders bigint,
    delivered_sales_brl double, aov_brl double, eligible_orders bigint, late_orders bigint, late_pct double,
    avg_delivery_days double"""
SELLER_QUEUE_SCHEMA = (
    "seller_id string, eligible_orders bigint, late_orders bigint, late_pct double"
)


def _current_report_path(name: str) -> str:
    return f"reports/{name}.{'csv' if name in CSV_REPORTS else 'json'}"


def write_reports(draft: Draft, model: Tables) -> None:
    """Write the five CSV reports and the JSON summary from the component tables, replacing any previous versions.

    Once published, they are also available as the single files `<output>/reports/<name>.csv` and `summary.json`.
    """

    def write_report(name: str) -> None:
        path = draft.new_file(f"reports/{name}", also_at=_current_report_path(name))
        if name in CSV_REPORTS:
            write_csv(CSV_REPORTS[name](model), path)
        else:
            write_json(
                headline_from_components(
                    model["monthly_components"], model["daily_components"]
                ),
                path,
            )

    run_in_parallel(draft.spark, (partial(write_report, name) for name in REPORTS))


def publish_reports(spark: SparkSession, model: Tables, output: str) -> Release:
    """Publish only the reports, atomically replacing all six from any previous run."""
    with create_draft(spark, output) as draft:
        write_reports(draft, model)
        return draft.publish()


def read_report(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read a current CSV report or the JSON summary from its fixed path. CSV columns are read as strings."""
    path = f"{output}/{_current_report_path(name)}"
    return (
        read_csv(spark, path)
        if name in CSV_REPORTS
        else read_json(spark, path, SUMMARY_SCHEMA)
    )


def export_seller_queue(
    seller_components: DataFrame, selection: Selection, output: str
) -> str:
    """Publish all qualifying sellers for a selection as CSV, in rank order, and return the CSV directory."""
    queue_df = dashboard.seller_queue(seller_components, selection).selectExpr(
        "seller_id",
        "eligible AS eligible_orders",
        "late AS late_orders",
        "cast(late_pct AS decimal(7, 4)) AS late_pct",
    )
    with create_draft(seller_components.sparkSession, output) as draft:
        write_csv(queue_df, draft.new_file("seller_queue", also_at="seller_queue.csv"))
        return draft.publish().files["seller_queue"]
