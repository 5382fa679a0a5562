"""Verify that streaming results are unaffected by batch size, arrival order, duplicates and restarts."""

import random
import shutil
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from latelane.cli import main
from latelane.queries import streams, uploads
from latelane.sources.parquet import ParquetFolder
from latelane.sources.releases import Draft, get_live_release
from latelane.streaming.landing import landing_summary
from latelane.streaming.orders import track_orders
from tests.support import (
    VALID_EXPORT,
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    read_rows,
    count_rows_read,
)

STATIC_TABLES = (
    "market_orders",
    "customers",
    "customer_feed",
    "products",
    "category_translation",
)


class StreamHarness:
    """Write input files to a source folder and run a streaming job against it."""

    def __init__(self, folder, job):
        self.folder = folder
        self.job = job
        self.output = f"{folder}/output"

    def deliver(self, table_name, rows):
        table_dir = self.folder / f"{table_name}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(make_arrow_table(table_name, rows), self.folder / "arriving")
        (self.folder / "arriving").rename(
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )

    def run(self):
        assert main(["stream", self.job, str(self.folder), self.output]) == 0

    def run_and_crash(self, monkeypatch, after_publishing):
        original_publish = Draft.publish

        def failing_publish(draft):
            if after_publishing:
                original_publish(draft)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(Draft, "publish", failing_publish)
            self.run()


def run_out_of_order_with_crashes(data_dir, work_dir, job, feeds, monkeypatch):
    """Run the job on shuffled feeds in three overlapping batches, crashing and restarting on the last two."""
    for table_name in STATIC_TABLES:
        shutil.copyfile(
            f"{data_dir}/{table_name}.parquet", work_dir / f"{table_name}.parquet"
        )
    harness = StreamHarness(work_dir, job)
    rows_by_feed = {feed: read_rows(data_dir, feed) for feed in feeds}
    for messages in rows_by_feed.values():
        random.Random(5).shuffle(messages)
    for batch in range(3):
        for feed, messages in rows_by_feed.items():
            harness.deliver(
                feed,
                [
                    row
                    for i, row in enumerate(messages)
                    if i % 3 == batch or i % 10 == 0
                ],
            )
        if batch:
            harness.run_and_crash(monkeypatch, after_publishing=batch == 2)
        harness.run()
    return harness.output


@pytest.mark.parametrize(
    ("job", "feeds", "table", "statement"),
    [
        ("orders", ["order_feed"], "current_orders", streams.STREAM_ORDER_UPSERT_SQL),
        (
            "state-rates",
            ["order_feed"],
            "state_late_rates",
            streams.STREAM_STATE_LATE_RATES_SQL,
        ),
        (
            "daily-counts",
            ["order_feed"],
            "daily_status_counts",
            streams.STREAM_DAILY_STATUS_COUNTS_SQL,
        ),
        (
            "overdue",
            ["order_feed"],
            "overdue_alerts",
            streams.STREAM_OVERDUE_ALERTS_SQL,
        ),
        (
            "care-cases",
            ["order_feed", "review_feed"],
            "late_review_matches",
            streams.STREAM_LATE_REVIEW_MATCHES_SQL,
        ),
        (
            "category-sales",
            ["item_feed"],
            "category_sales",
            streams.STREAM_CATEGORY_SALES_SQL,
        ),
    ],
    ids=[
        "orders",
        "state-rates",
        "daily-counts",
        "overdue",
        "care-cases",
        "category-sales",
    ],
)
def test_out_of_order_feeds_match_reference_sql(
    spark, odd, tmp_path, monkeypatch, job, feeds, table, statement
):
    release = get_live_release(
        spark, run_out_of_order_with_crashes(odd, tmp_path, job, feeds, monkeypatch)
    )
    assert release[table].count() > 0
    assert_matches_sql(release[table], odd, statement)
    if "quarantine" in release:
        null_key_rows = {
            tuple(row.values())
            for row in read_rows(odd, feeds[0])
            if row["order_id"] is None
        }
        assert_rows(
            release["quarantine"].filter("order_id IS NULL").collect(),
            [(*row, "null_key") for row in null_key_rows],
        )


def test_out_of_order_files_match_source_manifest(spark, sample, tmp_path, monkeypatch):
    release = get_live_release(
        spark,
        run_out_of_order_with_crashes(
            sample, tmp_path, "landing", ["csv_files"], monkeypatch
        ),
    )
    expected = {}
    for file in uploads.source_manifest(spark, sample).collect():
        accepted, rejected, total_rows = expected.get(file.source_name, (0, 0, 0))
        expected[file.source_name] = (
            (accepted + 1, rejected, total_rows + file.row_count)
            if file.row_count
            else (accepted, rejected + 1, total_rows)
        )
    expected = [(source_name, *counts) for source_name, counts in expected.items()]
    assert_rows(landing_summary(release).collect(), expected)
    assert_rows(streams.stream_csv_landing(spark, sample).collect(), expected)


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        ("daily-counts", "daily_status_counts", streams.STREAM_DAILY_STATUS_COUNTS_SQL),
        ("state-rates", "state_late_rates", streams.STREAM_STATE_LATE_RATES_SQL),
    ],
    ids=["daily-counts", "state-rates"],
)
def test_replay_after_checkpoint_loss_is_idempotent(
    spark, sample, tmp_path, job, table, statement
):
    assert main(["stream", job, sample, f"{tmp_path}/first"]) == 0
    output = str(
        shutil.copytree(
            tmp_path / "first",
            tmp_path / "second",
            ignore=shutil.ignore_patterns("checkpoint"),
        )
    )
    assert main(["stream", job, sample, output]) == 0
    assert (
        get_live_release(spark, output).number
        == get_live_release(spark, f"{tmp_path}/first").number + 1
    )
    assert_matches_sql(get_live_release(spark, output)[table], sample, statement)


def message(number, changed_at, **columns):
    return {
        "message_id": number,
        "changed_at": changed_at,
        "received_at": changed_at,
        **columns,
    }


@pytest.mark.parametrize("job", ["orders", "overdue", "state-rates", "category-sales"])
def test_small_batch_avoids_full_state_scan(spark, tmp_path, job):
    harness = StreamHarness(tmp_path, job)
    feed = "item_feed" if job == "category-sales" else "order_feed"
    for table_name in STATIC_TABLES:
        harness.deliver(table_name, VALID_EXPORT.get(table_name, []))
    row = {
        **VALID_EXPORT["market_orders"][0],
        **VALID_EXPORT["order_items"][0],
        "order_status": "shipped",
    }
    harness.deliver(
        feed,
        [
            message(i, datetime(2018, 10, 1), **row | {"order_id": str(i)})
            for i in range(1500)
        ],
    )
    harness.run()
    harness.deliver(
        feed, [message(1500, datetime(2018, 10, 1), **row | {"order_id": "7"})]
    )
    assert 0 < count_rows_read(spark, harness.run) < 30


def test_running_stream_picks_up_new_files(spark, tmp_path):
    harness = StreamHarness(tmp_path, "orders")
    tables = ParquetFolder(spark, str(tmp_path))
    harness.deliver(
        "order_feed",
        [message(1, datetime(2018, 10, 1), order_id="o", order_status="processing")],
    )
    query = track_orders(
        tables.stream("order_feed"), harness.output, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        harness.deliver(
            "order_feed",
            [message(2, datetime(2018, 10, 2), order_id="o", order_status="shipped")],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert [
        row.order_status
        for row in get_live_release(spark, harness.output)["current_orders"].collect()
    ] == ["shipped"]


def test_overdue_alert_opens_as_time_advances_and_clears_on_delivery(spark, tmp_path):
    harness = StreamHarness(tmp_path, "overdue")

    def process_update_and_get_alerts(number, day, order_id, status):
        order = {
            "order_id": order_id,
            "order_status": status,
            "order_estimated_delivery_date": "2018-10-05",
        }
        harness.deliver(
            "order_feed", [message(number, datetime(2018, 10, day), **order)]
        )
        harness.run()
        return get_live_release(spark, harness.output)["overdue_alerts"].collect()

    assert process_update_and_get_alerts(1, 5, "slow", "shipped") == []
    assert process_update_and_get_alerts(2, 30, None, "shipped") == []
    assert process_update_and_get_alerts(3, 8, "other", "canceled") == [
        ("slow", None, "shipped", date(2018, 10, 5), 3)
    ]
    assert process_update_and_get_alerts(4, 7, "slow", "delivered") == []


def test_reviews_match_within_one_week_before_or_after_inclusive(spark, tmp_path):
    harness = StreamHarness(tmp_path, "care-cases")
    order_event_time = datetime(2018, 10, 10, 12)
    week = timedelta(hours=168)
    epsilon = timedelta(microseconds=1)
    offsets = [-week - epsilon, -week, week, week + epsilon]
    harness.deliver("order_feed", [])
    reviews = [
        message(i, order_event_time + offset, order_id="o", review_score="1")
        for i, offset in enumerate(offsets)
    ]
    harness.deliver("review_feed", reviews)
    harness.run()
    harness.deliver(
        "order_feed", [message(1, order_event_time, **VALID_EXPORT["market_orders"][0])]
    )
    harness.run()
    assert_rows(
        get_live_release(spark, harness.output)["late_review_matches"].collect(),
        [(1, 1, "o", 1, 3), (1, 2, "o", 1, 3)],
    )
