"""Test that an incremental refresh matches a full rebuild from the merged sources, however the feeds are batched."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from latelane.cli import main
from latelane.operators.model import Model
from latelane.operators.quality import DataQualityError
from latelane.plans import refresh
from latelane.plans.build import create_draft_from_tables, write_model
from latelane.plans.exports import write_reports
from latelane.queries import feeds
from latelane.queries.definitions import fact_rows_sql, with_merged_model
from latelane.sources.parquet import ParquetFolder
from latelane.sources.releases import Draft, create_draft_from_live, get_live_release
from latelane.sources.schemas import FEEDS
from tests.support import (
    VALID_EXPORT,
    assert_matches_sql,
    assert_rows,
    make_table_df,
    read_rows,
    count_rows_read,
    run_sql,
    write_tables,
)


def message(feed, number, day, **overrides):
    """Build a feed message dated `day` in October 2018 from its source's `VALID_EXPORT` row plus `overrides`."""
    ts = datetime(2018, 10, day)
    return {
        "message_id": number,
        "changed_at": ts,
        "received_at": ts,
        **VALID_EXPORT[FEEDS[feed]][0],
        **overrides,
    }


def apply_messages(spark, output, **messages):
    return refresh.apply_feeds(
        spark,
        output,
        {feed: make_table_df(spark, feed, rows) for feed, rows in messages.items()},
    )


@pytest.fixture
def draft(spark, tmp_path):
    return create_draft_from_tables(
        ParquetFolder(spark, write_tables(tmp_path / "export", VALID_EXPORT)),
        f"{tmp_path}/build",
    )


def test_overlapping_out_of_order_batches_match_full_rebuild(
    spark, odd, tmp_path, treat_tables_as_large
):
    tables = ParquetFolder(spark, odd)
    output = str(tmp_path)
    draft = create_draft_from_tables(tables, output, copy=FEEDS.values())
    write_model(draft)
    draft.publish()
    refresh.apply_feeds(
        spark,
        output,
        {feed: tables[feed].filter("message_id % 3 > 0") for feed in FEEDS},
    )
    treat_tables_as_large()
    release = refresh.apply_feeds(
        spark,
        output,
        {feed: tables[feed].filter("message_id % 3 < 2") for feed in FEEDS},
    )

    expected_sql = {
        "order_fact": fact_rows_sql("fact"),
        "seller_fact": fact_rows_sql("by_seller"),
        "category_fact": "FROM by_category",
        "monthly_components": "SELECT * EXCLUDE (member) FROM components WHERE member = 'monthly'",
        "seller_components": "SELECT * EXCLUDE (member) FROM components WHERE member = 'sellers'",
        "category_components": "SELECT * EXCLUDE (member) FROM components WHERE member = 'categories'",
    }
    for name, statement in expected_sql.items():
        assert_matches_sql(release[name], odd, with_merged_model(statement))
    rebuilt_df = Model({"order_fact": release["order_fact"]})["review_components"]
    assert_rows(release["review_components"].collect(), rebuilt_df.collect())
    quarantined = [
        (feed, row.message_id, row.reason)
        for feed in FEEDS
        for row in release[f"{feed}_quarantine"].collect()
    ]
    assert_rows(quarantined, run_sql(odd, feeds.FEED_QUARANTINE_SQL)[1])


def test_older_message_does_not_overwrite_newer_message(spark, draft):
    output = draft.publish().output
    apply_messages(
        spark, output, order_feed=[message("order_feed", 5, day=9, order_status=None)]
    )
    release = apply_messages(
        spark,
        output,
        order_feed=[message("order_feed", 4, day=9), message("order_feed", 6, day=8)],
    )
    [order] = release["market_orders"].collect()
    assert (order.order_status, order.message_id, order.merge_action) == (
        None,
        5,
        "updated",
    )


def test_batch_interrupted_before_publish_is_applied_exactly_once_on_retry(
    spark, draft, monkeypatch
):
    output = draft.publish().output
    reviews = [message("review_feed", 1, day=1)] * 2

    def interrupt_publish(_draft):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Draft, "publish", interrupt_publish)
        apply_messages(spark, output, review_feed=reviews)
    assert get_live_release(spark, output)["order_reviews"].count() == 1
    for _ in range(2):
        assert (
            apply_messages(spark, output, review_feed=reviews)["order_reviews"].count()
            == 2
        )


def test_correction_regroups_order_and_removes_empty_groups(spark, draft, tmp_path):
    write_model(draft)
    write_reports(draft, draft)
    output = draft.publish().output
    corrections = {
        "customer_feed": [message("customer_feed", 1, day=1, customer_state=None)],
        "item_feed": [message("item_feed", 1, day=1, price="12.5")],
    }
    assert (
        main(["apply-feeds", write_tables(tmp_path / "feeds", corrections), output])
        == 0
    )
    release = get_live_release(spark, output)
    assert release["seller_components"].collect() == [
        ("2018", None, "s", 1, 1, 1, 1250, 1, 1, 10.0, 2.0, 1)
    ]
    assert release["review_components"].collect() == [("2018", None, 1, 1, 1, 2.0)]
    [summary_path] = Path(release.files["reports/summary"]).glob("part-*")
    assert json.loads(summary_path.read_text())["delivered_sales_brl"] == 12.5


def test_refresh_is_not_published_when_reconciliation_fails(spark, draft):
    write_model(draft, ["order_fact"])
    output = draft.publish().output
    corrupt_draft = create_draft_from_live(spark, output)
    corrupt_draft.replace(
        "order_fact",
        corrupt_draft["order_fact"].replace("o", "an order that no source has"),
    )
    release_number = corrupt_draft.publish().number
    with pytest.raises(DataQualityError, match="order_grain"):
        apply_messages(spark, output, review_feed=[message("review_feed", 1, day=1)])
    assert get_live_release(spark, output).number == release_number


def test_orphan_is_revalidated_only_when_parent_arrives(spark, draft):
    output = draft.publish().output
    parent_keys = [None, "never", "later"]
    orphans = [
        message("order_feed", i, day=1, order_id=str(i), customer_id=key)
        for i, key in enumerate(parent_keys)
    ]
    apply_messages(
        spark,
        output,
        order_feed=orphans,
        review_feed=[message("review_feed", 1, day=1, order_id="2")],
    )
    release = apply_messages(
        spark,
        output,
        customer_feed=[message("customer_feed", 1, day=2, customer_id="later")],
    )
    history_df = release.tables["order_feed_quarantine"].history(spark)
    assert sorted(row.message_id for row in history_df.collect()) == [0, 1, 2]
    assert sorted(
        row.message_id for row in release["order_feed_quarantine"].collect()
    ) == [0, 1]
    assert [
        (row.order_id, row.batch) for row in release["review_feed_accepted"].collect()
    ] == [("2", "release 3")]


def test_refresh_scans_each_stored_table_about_once(spark, sample, tmp_path):
    draft = create_draft_from_tables(ParquetFolder(spark, sample), str(tmp_path))
    write_model(draft)
    write_reports(draft, draft)
    release = draft.publish()
    stored_row_count = sum(release[name].count() for name in release.tables)
    messages = {feed: read_rows(sample, feed)[:2] for feed in FEEDS}
    # Allow headroom: order keys are read twice, and reports read the component tables, which are relatively large here.
    assert (
        count_rows_read(
            spark, lambda: apply_messages(spark, release.output, **messages)
        )
        < 1.5 * stored_row_count
    )
