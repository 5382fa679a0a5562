"""Test how much data builds and refreshes shuffle, write and send to the driver."""

import pytest
from pyspark.sql.functions import expr, lit

from latelane.plans import batch_joins, refresh
from latelane.plans.build import create_draft_from_tables, write_model
from latelane.session import configured, scratch
from latelane.sources.parquet import ParquetFolder
from latelane.sources.releases import create_draft, get_live_release
from tests.support import (
    VALID_EXPORT,
    make_fake_id,
    count_rows_read,
    sum_stage_metric,
    write_tables,
)
from tests.test_refresh import message

ORDER_COUNT = 20_000


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Build a synthetic export with one cancellation message per order."""
    ids = [make_fake_id(i) for i in range(ORDER_COUNT)]
    rows = {
        name: [
            {**VALID_EXPORT[name][0], "order_id": key, "customer_id": key}
            for key in ids
        ]
        for name in ("market_orders", "customers", "order_items", "order_reviews")
    }
    rows["order_feed"] = [
        message(
            "order_feed",
            i,
            day=1,
            order_id=key,
            customer_id=key,
            order_status="canceled",
        )
        for i, key in enumerate(ids)
    ]
    return ParquetFolder(
        spark, write_tables(tmp_path_factory.mktemp("export"), VALID_EXPORT | rows)
    )


def cancel_orders(tables, output, num_orders):
    messages = tables["order_feed"].filter(f"message_id < {num_orders}")
    return refresh.apply_feeds(tables.spark, output, {"order_feed": messages})


def test_large_batch_is_not_collected_to_driver(spark, tables, tmp_path):
    def measure_result_bytes(num_orders):
        output = (
            create_draft_from_tables(tables, f"{tmp_path}/{num_orders}")
            .publish()
            .output
        )
        return sum_stage_metric(
            spark, lambda: cancel_orders(tables, output, num_orders), "resultSize"
        )

    # Task results always include metrics, so compare only the increase against the size of one ID per extra message.
    assert (
        measure_result_bytes(ORDER_COUNT) - measure_result_bytes(ORDER_COUNT // 2)
        < 32 * ORDER_COUNT // 2
    )


def test_overlapping_config_overrides_restore_original_value(spark):
    key = batch_joins.BROADCAST_SETTING
    original = spark.conf.get(key)
    overrides = [configured(spark, {key: size}) for size in ("1k", "2k")]
    for override in overrides:
        override.__enter__()
    for override in overrides:
        assert spark.conf.get(key) == "2k"
        override.__exit__(None, None, None)
    assert spark.conf.get(key) == original


def total_file_bytes(df):
    files = df.select("_metadata.file_path", "_metadata.file_size").distinct()
    return sum(size for _, size in files.collect())


def test_stored_ids_are_compressed(spark, tables, tmp_path):
    stored_df = create_draft(spark, str(tmp_path)).replace(
        "ids", tables["market_orders"].select("order_id")
    )
    assert total_file_bytes(stored_df) < 20 * ORDER_COUNT


def test_staged_ids_are_compressed(spark, tables):
    with scratch(spark) as stage:
        assert (
            total_file_bytes(stage(tables["market_orders"].select("order_id")))
            < 20 * ORDER_COUNT
        )


def test_refresh_avoids_full_table_shuffle(
    spark, tables, tmp_path, treat_tables_as_large
):
    draft = create_draft_from_tables(tables, str(tmp_path))
    write_model(draft)
    output = draft.publish().output
    treat_tables_as_large()
    assert (
        sum_stage_metric(
            spark, lambda: cancel_orders(tables, output, 50), "shuffleWriteRecords"
        )
        < ORDER_COUNT / 2
    )
    assert get_live_release(spark, output)["seller_components"].select(
        "orders", "delivered"
    ).collect() == [(ORDER_COUNT, ORDER_COUNT - 50)]


def test_quarantine_does_not_reshuffle_valid_messages(
    spark, tables, tmp_path, treat_tables_as_large
):
    output = create_draft_from_tables(tables, str(tmp_path)).publish().output
    count = 500
    length = 6400
    # Generate synthetic, incompressible comments and one invalid score.
    comment = expr(
        f"array_join(transform(sequence(1, {length // 64}), at -> sha2(order_id || at, 256)), '')"
    )
    messages = tables["order_feed"].filter(f"message_id < {count}")
    reviews = messages.withColumns(
        {
            "review_score": expr("if(message_id = 7, '9', '5')"),
            "review_comment_message": comment,
            "review_creation_date": lit("2018-10-01"),
        }
    ).select(tables["review_feed"].columns)
    treat_tables_as_large()
    batch = {"review_feed": reviews}
    shuffle_bytes = sum_stage_metric(
        spark, lambda: refresh.apply_feeds(spark, output, batch), "shuffleWriteBytes"
    )
    # Each message is shuffled twice: once to join to its order and once for deduplication.
    assert shuffle_bytes < 2.5 * count * length
    assert get_live_release(spark, output)["review_feed_quarantine"].select(
        "message_id", "reason"
    ).collect() == [(7, "bad_value")]


def test_merge_without_fact_tables_reads_only_changed_source_and_parent(
    spark, tables, tmp_path
):
    output = create_draft_from_tables(tables, str(tmp_path)).publish().output
    assert (
        count_rows_read(spark, lambda: cancel_orders(tables, output, 50))
        < 2.5 * ORDER_COUNT
    )
    assert (
        get_live_release(spark, output)["market_orders"]
        .filter("merge_action = 'updated'")
        .count()
        == 50
    )
