"""Command-line interface: `python -m latelane JOB ...`."""

from __future__ import annotations

import argparse
import csv
import importlib
import logging
import signal
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from latelane.estimators import delivery_time, late_risk
from latelane.estimators.purchase_features import build_purchase_features
from latelane.operators.dashboard import Selection
from latelane.operators.facts import product_categories
from latelane.operators.quality import DataQualityError
from latelane.operators.reports import MINIMUM_SAMPLE, executive_summary
from latelane.plans import (
    audit,
    build,
    cases,
    control_totals,
    exports,
    rebuild,
    refresh,
    snapshot,
    workbook,
)
from latelane.session import create_session
from latelane.sources.files import FileSystem
from latelane.sources.parquet import ParquetFolder
from latelane.sources.releases import (
    ReleaseNotFoundError,
    PublishConflictError,
    get_live_release,
)
from latelane.sources.schemas import FEEDS, SOURCES
from latelane.streaming import items, landing, orders, reviews

MODELS = {"late-risk": late_risk, "delivery-time": delivery_time}
STREAMS = (
    "landing",
    "orders",
    "state-rates",
    "daily-counts",
    "overdue",
    "care-cases",
    "category-sales",
)


def _print_csv(df: DataFrame) -> None:
    """Print all rows as CSV, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator(prefetchPartitions=True))


def _write_or_print(df: DataFrame, args: argparse.Namespace) -> None:
    if args.to:
        df.write.parquet(args.to)
    else:
        _print_csv(df)


def _parse_source_file(text: str) -> tuple[str, str]:
    source, _, name = text.partition("=")
    if source not in SOURCES or not name:
        raise argparse.ArgumentTypeError(
            f"expected SOURCE=NAME, with one of {', '.join(SOURCES)}"
        )
    return source, name


def _selection_from_args(args: argparse.Namespace) -> Selection:
    return Selection(args.year, args.state, args.minimum)


def _run_rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build and publish everything from a folder of seven CSV sources."""
    _print_csv(
        control_totals.build_totals(
            rebuild.rebuild(spark, args.sources, args.build, dict(args.file))
        )
    )


def _run_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build and publish the fact tables from Parquet sources, and report failed reconciliation checks."""
    release = build.publish_model(ParquetFolder(spark, args.tables), args.build)
    _print_csv(
        control_totals.fact_totals(release).orderBy("fact_name", "purchase_year")
    )
    for check in release.notes["checks"]:
        if not check["passed"]:
            print(f"Does not reconcile: {check}", file=sys.stderr)


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate a CSV export and publish only its audit record."""
    _print_csv(
        audit.audit_entries(
            rebuild.audit_export(spark, args.sources, args.output, dict(args.file))
        )
    )


def _run_apply_feeds(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a build from the Parquet feeds available in a folder."""
    tables = ParquetFolder(spark, args.feeds)
    fs = FileSystem(spark, args.feeds)
    available_feeds = {
        feed: tables[feed] for feed in FEEDS if fs.exists(tables.path(feed))
    }
    print(
        f"Published release {refresh.apply_feeds(spark, args.build, available_feeds).number}"
    )
    if args.snapshot:
        _run_snapshot(spark, args)


def _run_snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a build's aggregates as the dashboard snapshot."""
    print(
        f"Published release {snapshot.refresh_snapshot(spark, args.build, args.snapshot).number}"
    )


def _run_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show every dashboard panel for a selection, and the quality counts of the whole build."""
    view = snapshot.dashboard_view(
        spark, args.snapshot, {"chosen": _selection_from_args(args)}
    )
    _print_csv(view.drop("selection").orderBy("panel", "position", "metric"))
    print()
    _print_csv(snapshot.quality_counts(spark, args.snapshot))


def _run_seller_queue(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export every qualifying seller of a selection as CSV."""
    sellers = snapshot.read_snapshot(spark, args.snapshot)["sellers"]
    print(exports.export_seller_queue(sellers, _selection_from_args(args), args.output))


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one read-only statement on the tables of any output."""
    workbook.register_views(spark, args.output)
    _write_or_print(workbook.run_query(spark, args.statement), args)


def _run_workbook(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the ten standard statements on a build."""
    workbook.register_views(spark, args.build)
    for statement in workbook.load_standard_statements():
        _print_csv(workbook.run_query(spark, statement))
        print()


def _run_findings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the executive summary metrics for a build."""
    release = get_live_release(spark, args.build)
    _print_csv(executive_summary(release["order_fact"], release["sellers"]))


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        module, function = name.split(".")
        return getattr(importlib.import_module(f"latelane.queries.{module}"), function)
    except (ValueError, ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"{name} is not in latelane.queries"
        ) from error


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a question of latelane.queries, such as diagnostics.lane_priority, from Parquet tables."""
    _write_or_print(args.question(spark, args.tables), args)


def _start_stream(
    name: str, tables: ParquetFolder, output: str, trigger_interval: str | None
) -> StreamingQuery:
    if name == "landing":
        return landing.ingest_files(
            tables.stream("csv_files"), output, trigger_interval
        )
    if name == "category-sales":
        feed = tables.stream("item_feed")
        categories = product_categories(tables)
        return items.track_category_sales(
            feed, categories, output, trigger_interval, tables["item_feed"]
        )
    feed = tables.stream("order_feed")
    if name == "care-cases":
        return reviews.match_late_reviews(
            feed, tables.stream("review_feed"), output, every=trigger_interval
        )
    if name == "state-rates":
        static_tables = (
            tables[table] for table in ("market_orders", "customers", "customer_feed")
        )
        return orders.track_state_late_rates(
            feed, output, *static_tables, trigger_interval
        )
    jobs = {
        "orders": orders.track_orders,
        "daily-counts": orders.count_daily_statuses,
        "overdue": orders.track_overdue_orders,
    }
    return jobs[name](feed, output, trigger_interval)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on a folder of Parquet tables."""
    _start_stream(
        args.job, ParquetFolder(spark, args.tables), args.output, args.every
    ).awaitTermination()


def _run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a prediction model on a build and show its evaluation metrics on later orders."""
    model = MODELS[args.model].train(
        build_purchase_features(get_live_release(spark, args.build)),
        args.cutoff,
        args.output,
    )
    _print_csv(model["quality"])


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the live tables and files of any output, and the run folders that contain them."""
    release = get_live_release(spark, args.output)
    print(f"release {release.number}")
    for name in release.tables:
        print(f"table {name}")
    for name, path in release.files.items():
        print(f"file {name} {path}")
    for folder in release.runs_in_use():
        print(f"run {folder}")


def _run_unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the run folders of an output that its live release does not need, for a retention job to remove."""
    for folder in get_live_release(spark, args.output).unused_runs():
        print(folder)


def _run_cases(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the late orders of a build, or of one year and state, for investigators."""
    release = cases.publish_cases(
        get_live_release(spark, args.build), args.output, args.year, args.state
    )
    print(f"Published release {release.number}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="latelane", description="Marketplace delivery and seller analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    argument_options = {
        "job": {"choices": STREAMS},
        "model": {"choices": MODELS},
        "question": {"type": _resolve_query},
    }

    def add_job(
        name: str, handler: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for argument in arguments:
            command.add_argument(argument, **argument_options.get(argument, {}))
        return command

    for command in add_job("rebuild", _run_rebuild, "sources", "build"), add_job(
        "audit", _run_audit, "sources", "output"
    ):
        usage = {
            "metavar": "SOURCE=NAME",
            "help": "a source whose file or directory is not called SOURCE.csv",
        }
        command.add_argument(
            "--file", type=_parse_source_file, action="append", default=[], **usage
        )
    add_job("model", _run_model, "tables", "build")
    add_job("apply-feeds", _run_apply_feeds, "feeds", "build").add_argument(
        "--snapshot", help="renew this snapshot as well"
    )
    add_job("snapshot", _run_snapshot, "build", "snapshot")
    ranking_commands = add_job("dashboard", _run_dashboard, "snapshot"), add_job(
        "seller-queue", _run_seller_queue, "snapshot", "output"
    )
    for command in *ranking_commands, add_job("cases", _run_cases, "build", "output"):
        command.add_argument("--year", help="purchase year; all if left out")
        command.add_argument("--state", help="customer state; all if left out")
    for command in ranking_commands:
        command.add_argument(
            "--minimum",
            type=int,
            default=MINIMUM_SAMPLE,
            help="eligible orders needed to be ranked",
        )
    for command in add_job("sql", _run_sql, "output", "statement"), add_job(
        "query", _run_query, "question", "tables"
    ):
        command.add_argument(
            "--to",
            help="write the rows to this new Parquet folder instead of printing them",
        )
    add_job("workbook", _run_workbook, "build")
    add_job("findings", _run_findings, "build")
    stream_command = add_job("stream", _run_stream, "job", "tables", "output")
    stream_command.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    train_command = add_job("train", _run_train, "model", "build", "output")
    train_command.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        required=True,
        help="first day that is not learnt from",
    )
    add_job("status", _status, "output")
    add_job("unused", _run_unused, "output")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. If its input is rejected, print the error and return exit status 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("latelane").setLevel(logging.INFO)
    # Raise SystemExit on SIGTERM so the job unwinds as it would on failure and discards partial output.
    signal.signal(signal.SIGTERM, lambda signum, _frame: sys.exit(128 + signum))
    try:
        args.run(create_session(), args)
    except (
        DataQualityError,
        ReleaseNotFoundError,
        PublishConflictError,
        snapshot.SnapshotUnreadableError,
        workbook.NotAQueryError,
    ) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
