"""Test that the monitoring reports detect known patterns in synthetic data."""

from datetime import date, datetime, timedelta

from latelane.operators import monitoring
from latelane.operators.facts import PURCHASED_AT
from tests.support import assert_rows, make_df


def test_decomposes_late_rate_change_into_mix_and_performance_effects(spark):
    rows = [
        ("2017-12", "near", 300, 0),
        ("2017-12", "far", 100, 20),
        ("2018-01", "near", 100, 0),
        ("2018-01", "far", 100, 20),
        ("2018-02", "near", 100, 10),
        ("2018-02", "far", 100, 20),
        ("2018-04", "far", 100, 90),
    ]
    monthly_df = make_df(
        spark, rows, "label string, state string, eligible bigint, late bigint"
    )
    expected = [("2018-01", 10.0, 5.0, 5.0, 0.0), ("2018-02", 15.0, 10.0, 0.0, 5.0)]
    assert_rows(monitoring.decompose_late_rate_change(monthly_df).collect(), expected)


def test_flags_only_anomalous_week_as_spike(spark):
    late_per_week = [5, 6, 4, 30, 5, 9]
    orders = [
        (
            "KV",
            datetime(2018, 1, 1) + timedelta(weeks=week, days=i % 7),
            1,
            int(i < late_count),
        )
        for week, late_count in enumerate(late_per_week)
        for i in range(100)
    ]
    schema = f"customer_state string, {PURCHASED_AT} timestamp_ntz, eligible_delivery int, is_late int"
    weeks = monitoring.detect_late_rate_spikes(make_df(spark, orders, schema)).collect()
    assert len(weeks) == 5
    assert [
        (week.week_start, week.baseline_late_pct) for week in weeks if week.is_spike
    ] == [(date(2018, 1, 22), 5)]
