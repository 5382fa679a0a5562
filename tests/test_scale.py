"""Force the code paths for large or skewed data on small inputs, and check the physical plans."""

import itertools
import random
import re
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from latelane.operators import frames, graph, quality, ranking, reconciliation, skew
from latelane.operators.model import build_reporting_model
from latelane.operators.status_history import (
    HOT_ORDER_MESSAGE_THRESHOLD,
    status_periods,
)
from latelane.queries import dashboard, diagnostics, facts, reports, uploads
from latelane.sources.parquet import ParquetFolder
from tests.support import (
    assert_matches_sql,
    assert_rows,
    executed_plan,
    make_table_df,
    read_rows,
    make_df,
    count_scans_and_shuffles,
    write_tables,
)

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "23",
}


def test_running_totals_carry_across_range_buckets(spark, configure):
    configure(MANY_PARTITIONS_CONF)
    rng = random.Random(6)
    rows = [(rng.choice([1, 1, 1, 2, 9]), name) for name in range(600)]
    df = make_df(spark, rows, "points bigint, name bigint")
    bucket_counts_df = (
        ranking.with_range_buckets(df, ["-points", "name"]).groupBy("slice").count()
    )
    assert max(size for _, size in bucket_counts_df.collect()) < 60
    rows.sort(key=lambda row: (-row[0], row[1]))
    running_totals = list(itertools.accumulate(points for points, _ in rows))
    expected = [
        (*row, i + 1, running_totals[i], len(rows), running_totals[-1])
        for i, row in enumerate(rows)
    ]
    assert_rows(
        ranking.with_running_totals(
            df, ["-points", "name"], place="1", so_far="points"
        ).collect(),
        expected,
    )


@pytest.mark.parametrize(
    "flood",
    [0, 400, HOT_ORDER_MESSAGE_THRESHOLD],
    ids=["all flooded", "one flooded", "none flooded"],
)
def test_status_periods_are_merged_across_range_buckets(spark, configure, flood):
    configure(MANY_PARTITIONS_CONF)
    rng, messages, expected = random.Random(7), [], []
    for order_id, num_runs in [("flooded", 40), ("plain", 2), ("stuck", 1)]:
        statuses = [
            status
            for _ in range(num_runs)
            for status in [rng.choice(["shipped", "processing", None])]
            * rng.choice([1, 1, 2, 5, 150])
        ]
        history = [
            {
                "message_id": len(messages) + i,
                "changed_at": datetime(2018, 10, 1) + timedelta(minutes=i // 3),
                "order_id": order_id,
                "order_status": status,
            }
            for i, status in enumerate(statuses)
        ]
        periods = [
            list(run)
            for _, run in itertools.groupby(history, lambda row: row["order_status"])
        ]
        start_times = [period[0]["changed_at"] for period in periods] + [None]
        expected += [
            (
                order_id,
                i + 1,
                period[0]["order_status"],
                start_times[i],
                start_times[i + 1],
                len(period),
            )
            for i, period in enumerate(periods)
        ]
        messages += history
    messages += messages[::9]
    rng.shuffle(messages)
    assert_rows(
        status_periods(make_table_df(spark, "order_feed", messages), flood).collect(),
        expected,
    )


def test_connected_components_on_chain_star_and_pairs(spark):
    edges = [(f"chain {i}", f"chain {i + 1}") for i in range(400)]
    edges += [("star centre", f"star {i}") for i in range(200)]
    edges += [(f"pair{i} left", f"pair{i} right") for i in range(20)]
    labels = graph.connected_components(
        make_df(spark, edges, "one string, other string")
    ).collect()
    assert sorted(node for node, _ in labels) == sorted(
        {node for edge in edges for node in edge}
    )
    assert all(node.split()[0] == component.split()[0] for node, component in labels)
    assert {component for _, component in labels} == {
        "chain 0",
        "star 0",
        *(f"pair{i} left" for i in range(20)),
    }


def test_null_safe_joins_match_nulls_and_composite_keys(spark, treat_tables_as_large):
    treat_tables_as_large()
    rows = list(itertools.product([None, *map(str, range(60))], repeat=2))
    lookup_keys = rows[::37]
    df, keys_df = (
        make_df(spark, values, "first string, second string")
        for values in (rows, lookup_keys)
    )
    assert_rows(frames.null_safe_semi_join(df, keys_df).collect(), lookup_keys)
    assert_rows(
        frames.null_safe_anti_join(df, keys_df).collect(), set(rows) - set(lookup_keys)
    )


@pytest.fixture(scope="module")
def skewed(sample, tmp_path_factory):
    """Write a copy of the sample in which one customer, product and seller each cover about a third of the rows."""
    names = "market_orders customers order_items order_reviews sellers products category_translation".split()
    tables = {name: read_rows(sample, name) for name in names}
    for name, column in [
        ("market_orders", "customer_id"),
        ("order_items", "product_id"),
        ("order_items", "seller_id"),
    ]:
        for row in tables[name]:
            if row["order_id"] < "6":
                row[column] = tables[name][0][column]
    return write_tables(tmp_path_factory.mktemp("skewed"), tables)


parametrize_skewed_joins = pytest.mark.parametrize(
    ("query", "statement", "key"),
    [
        (facts.order_fact, facts.ORDER_FACT_SQL, "customer_id"),
        (facts.seller_fact, facts.SELLER_FACT_SQL, "sole_seller_id"),
        (facts.category_fact, facts.CATEGORY_FACT_SQL, "product_id"),
    ],
    ids=["customer", "seller", "product"],
)


@parametrize_skewed_joins
def test_hot_keys_of_large_tables_are_salted(
    spark, skewed, treat_tables_as_large, query, statement, key
):
    treat_tables_as_large()
    result_df = query(spark, skewed)
    assert_matches_sql(result_df, skewed, statement)
    assert re.search(rf"SortMergeJoin \[{key}#\d+, _salt#", executed_plan(result_df))


def test_salted_join_balances_partitions_and_keeps_unmatched_rows(
    spark, configure, treat_tables_as_large
):
    treat_tables_as_large()
    configure({"spark.sql.adaptive.enabled": "false"})
    fact_df = spark.range(8000).selectExpr(
        "id", "elt(int(id % 4 + 1), 'hot', 'unknown', NULL, string(id)) AS key"
    )
    dim_df = make_df(
        spark, [("hot", 1), ("3", 2), (None, 3)], "key string, value bigint"
    )
    hot_keys = skew.hot_keys(fact_df, "key")
    assert set(hot_keys) == {"hot", "unknown", None}
    joined_df = skew.salted_join(fact_df, dim_df, "key", "left", hot_keys, ["id"])
    rows = joined_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert Counter(row.value for row in rows) == {1: 2000, 2: 1, None: 5999}
    assert max(Counter(row.task for row in rows).values()) < 2000


def test_hot_key_at_end_of_each_partition_is_salted(
    spark, configure, treat_tables_as_large
):
    treat_tables_as_large()
    configure({"spark.sql.adaptive.enabled": "false"})
    fact_df = spark.range(0, 60_000, 1, 4).selectExpr(
        "id", "if(id % 15000 < 10000, id, -1) AS key"
    )
    joined_df = skew.auto_salted_join(
        fact_df, spark.range(-1, 60_000).toDF("key"), "key"
    )
    sizes = [
        size
        for _, size in joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(sizes) == 60_000 and max(sizes) < 1.5 * 60_000 / 8


@parametrize_skewed_joins
def test_aqe_skew_join_handles_unsalted_hot_keys(
    spark, skewed, configure, monkeypatch, query, statement, key
):
    monkeypatch.setattr(skew, "HOT_ROWS", 10**9)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.maxPartitionBytes": "50k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    result_df = query(spark, skewed)
    assert_matches_sql(result_df, skewed, statement)
    assert f"SortMergeJoin(skew=true) [{key}#" in executed_plan(result_df)


def test_plans_avoid_python_udfs_and_cartesian_or_nested_loop_joins(spark, sample):
    for query in (
        facts.seller_fact,
        facts.category_components,
        reports.executive_findings,
        dashboard.all_scope_kpis,
        diagnostics.daily_backlog,
        diagnostics.repeat_purchase_after_delay,
        uploads.source_manifest,
    ):
        plan = executed_plan(query(spark, sample))
        assert not [
            node
            for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
            if node in plan
        ], query.__name__


def test_filters_are_pushed_down_and_unused_columns_are_pruned(
    spark, sample, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = executed_plan(dashboard.scoped_kpis(spark, sample))
    assert (
        "EqualTo(customer_state,ZU)" in plan
        and "StringStartsWith(order_purchase_timestamp,2017)" in plan
    )
    assert not [
        column
        for column in ("seller_id", "freight_value", "customer_city", "carrier")
        if column in plan
    ]


def test_outcome_filter_does_not_reparse_timestamps(spark, sample):
    assert (
        executed_plan(reports.reviews_by_delivery(spark, sample)).count(
            "as timestamp_ntz"
        )
        == 3
    )


def test_top_k_limits_are_applied_before_shuffle(spark, sample):
    assert "TakeOrderedAndProject(limit=15" in executed_plan(
        reports.seller_top_k(spark, sample)
    )
    assert "row_number(), 15, Partial" in executed_plan(
        dashboard.all_scope_seller_queues(spark, sample)
    )


def test_scan_and_shuffle_counts(spark, sample, treat_tables_as_large):
    treat_tables_as_large()
    tables = ParquetFolder(spark, sample)
    assert count_scans_and_shuffles(facts.order_item_totals(spark, sample)) == (1, 1)
    assert count_scans_and_shuffles(facts.order_fact(spark, sample)) == (4, 5)
    assert count_scans_and_shuffles(quality.run_source_checks(tables)) == (7, 2)
    assert count_scans_and_shuffles(
        reconciliation.reconcile_model(build_reporting_model(tables))
    ) == (9, 11)
