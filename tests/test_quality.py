"""Test that each data quality check passes on a valid export and fails only on the synthetic defect it targets."""

import pytest

from latelane.operators import facts, quality, reconciliation
from latelane.operators.model import Model
from tests.support import VALID_EXPORT, assert_rows, make_source_dfs


def export_with_extra_row(spark, table, **overrides):
    """Return the valid export plus a copy of the table's first row with `overrides` applied."""
    return make_source_dfs(
        spark,
        **{
            **VALID_EXPORT,
            table: [*VALID_EXPORT[table], {**VALID_EXPORT[table][0], **overrides}],
        }
    )


def failures(checks_df):
    return {check.check_name for check in checks_df.collect() if not check.passed}


def test_valid_export_passes_all_checks(spark):
    checks = quality.run_source_checks(make_source_dfs(spark, **VALID_EXPORT)).collect()
    assert len(checks) == 28
    quality.require_checks_passed("Checking", checks)


@pytest.mark.parametrize(
    ("table", "changes", "failed"),
    [
        ("sellers", {}, {"key_unique"}),
        ("category_translation", {"product_category_name": None}, {"key_not_null"}),
        ("order_items", {"order_item_id": "01"}, set()),
        (
            "order_items",
            {"order_item_id": None, "price": "1.001"},
            {"key_not_null", "valid_price"},
        ),
        ("order_items", {"order_id": None}, {"key_not_null", "references_order_id"}),
        (
            "order_items",
            {"seller_id": "S", "freight_value": None},
            {"key_unique", "references_seller_id", "valid_freight_value"},
        ),
        (
            "order_items",
            {"order_item_id": "2", "product_id": None},
            {"references_product_id"},
        ),
        (
            "market_orders",
            {"order_id": "new", "customer_id": "c "},
            {"references_customer_id"},
        ),
        (
            "market_orders",
            {"order_id": "new", facts.PURCHASED_AT: "2018"},
            {"valid_order_purchase_timestamp"},
        ),
        ("market_orders", {"order_id": "new", facts.DELIVERED_AT: "junk"}, set()),
        (
            "order_reviews",
            {"order_id": "lost", "review_score": "5.0"},
            {"references_order_id", "valid_review_score"},
        ),
    ],
)
def test_defect_fails_only_expected_checks(spark, table, changes, failed):
    checks = quality.run_source_checks(
        export_with_extra_row(spark, table, **changes)
    ).collect()
    assert {row for row in checks if not row.passed} == {
        (table, check, 1, False) for check in failed
    }


def test_data_quality_error_lists_all_failures(spark):
    with pytest.raises(
        quality.DataQualityError, match="source_name=sellers, check_name=not_empty"
    ) as exc_info:
        quality.require_checks_passed(
            "Checking", quality.run_source_checks(make_source_dfs(spark)).collect()
        )
    assert [failure["check_name"] for failure in exc_info.value.failures] == [
        "not_empty"
    ] * 7


def test_key_violations_and_orphan_keys_are_reported_by_value(spark):
    sources = make_source_dfs(
        spark,
        sellers=[{"seller_id": seller} for seller in ("s", "s", None, None)],
        order_items=[
            {"order_id": "o", "seller_id": seller}
            for seller in ("s", None, "gone", "gone")
        ],
        market_orders=[{"order_id": "o", "customer_id": "c"}],
        customers=[{"customer_id": "c"}],
    )
    assert_rows(
        quality.find_key_violations(sources).collect(),
        [
            ("sellers", "s", None, "repeated_key", 2),
            ("sellers", None, None, "null_key", 2),
            ("order_items", "o", None, "null_key", 4),
        ],
    )
    assert_rows(
        quality.find_orphan_keys(sources).collect(),
        [
            ("order_items", "seller_id", None, 1),
            ("order_items", "seller_id", "gone", 2),
            ("order_items", "product_id", None, 4),
        ],
    )


def test_reconciliation_detects_missing_sales(spark):
    unknown_order = export_with_extra_row(spark, "order_items", order_id="lost")
    assert failures(reconciliation.reconcile_model(Model(unknown_order))) == {
        "item_sales"
    }
    unknown_product = export_with_extra_row(
        spark, "order_items", order_item_id="2", product_id="lost"
    )
    assert failures(reconciliation.reconcile_model(Model(unknown_product))) == {
        "category_sales"
    }


def test_reconciliation_detects_duplicate_fact_rows(spark):
    valid_model = Model(make_source_dfs(spark, **VALID_EXPORT))
    duplicated_df = valid_model["order_fact"].union(valid_model["order_fact"])
    model = Model(valid_model, order_fact=duplicated_df)
    expected_failures = {
        "order_grain",
        "item_sales",
        "snapshot_orders",
        "snapshot_late",
    }
    assert failures(reconciliation.reconcile_model(model)) == expected_failures
    checks_df = reconciliation.reconcile_against_raw(
        valid_model["market_orders"], valid_model["order_items"], duplicated_df
    )
    assert [row.actual / row.expected for row in checks_df.collect()] == [2] * 5
