"""The dashboard snapshot: reconciled aggregates as compressed JSON, without order or customer records."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from latelane.operators.dashboard import Selection, panels
from latelane.operators.model import Model
from latelane.operators.quality import quality_warnings, require_checks_passed
from latelane.operators.reconciliation import reconcile_snapshot
from latelane.operators.reports import headline_kpis
from latelane.plans.exports import SUMMARY_SCHEMA
from latelane.session import run_in_parallel, materialize
from latelane.sources.releases import Release, create_draft, get_live_release
from latelane.sources.schemas import Tables
from latelane.sources.text_formats import read_json, write_json

_COMPONENT_SCHEMA = """year string, state string, label string, orders bigint, delivered bigint,
    sales_orders bigint, sales_cents bigint, eligible bigint, late bigint, days_sum double, review_sum double,
    reviewed bigint"""
MEMBER_SCHEMAS = {
    "overall": SUMMARY_SCHEMA,
    "warnings": "warning string, records bigint",
    "monthly": _COMPONENT_SCHEMA,
    "sellers": _COMPONENT_SCHEMA,
    "categories": _COMPONENT_SCHEMA,
    "reviews": "year string, state string, is_late int, eligible bigint, reviewed bigint, review_sum double",
}


class SnapshotUnreadableError(RuntimeError):
    def __init__(self, location: str):
        super().__init__(
            f"No usable dashboard snapshot at {location}. Run the snapshot job to make a new one."
        )


def write_snapshot(spark: SparkSession, model: Tables, location: str) -> Release:
    """Publish the six snapshot datasets, replacing the previous snapshot.

    Nothing is written unless the monthly components reconcile with the headline KPIs.
    """
    overall_df, monthly_df = run_in_parallel(
        spark,
        [
            lambda: materialize(headline_kpis(model["order_fact"])),
            lambda: materialize(model["monthly_components"]),
        ],
    )
    require_checks_passed(
        "Reconciling the snapshot", reconcile_snapshot(overall_df, monthly_df).collect()
    )
    datasets = {
        "overall": overall_df,
        "warnings": quality_warnings(model),
        "monthly": monthly_df,
        "sellers": model["seller_components"],
        "categories": model["category_components"],
        "reviews": model["review_components"],
    }
    with create_draft(spark, location) as draft:
        run_in_parallel(
            spark,
            (
                partial(write_json, df, draft.new_file(name), "gzip")
                for name, df in datasets.items()
            ),
        )
        return draft.publish()


def refresh_snapshot(spark: SparkSession, build_output: str, location: str) -> Release:
    """Rebuild the snapshot from the live release in `build_output`."""
    return write_snapshot(spark, Model(get_live_release(spark, build_output)), location)


def read_snapshot(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """Return the live snapshot's datasets by name. Raise `SnapshotUnreadableError` if it or any dataset is missing."""
    try:
        release = get_live_release(spark, location)
        return {
            name: read_json(spark, release.files[name], schema)
            for name, schema in MEMBER_SCHEMAS.items()
        }
    except (LookupError, ValueError, PySparkException, Py4JJavaError) as error:
        raise SnapshotUnreadableError(location) from error


def quality_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return the dashboard's data quality warning counts. They cover the whole build, regardless of the selection."""
    return read_snapshot(spark, location)["warnings"].orderBy("warning")


def dashboard_view(
    spark: SparkSession, location: str, selections: Mapping[str, Selection]
) -> DataFrame:
    """Compute every dashboard panel for the named selections using only the snapshot.

    The result is materialized eagerly so that a corrupt file also raises `SnapshotUnreadableError` here.
    """
    panels_df = panels(read_snapshot(spark, location), selections)
    try:
        return materialize(panels_df)
    except (PySparkException, Py4JJavaError) as error:
        if "FAILED_READ_FILE" in str(error):
            raise SnapshotUnreadableError(location) from error
        raise
