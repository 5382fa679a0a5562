"""Test that each query with a SQL definition matches its rows and types on clean, edge-case and empty tables."""

import pytest

from latelane.queries import (
    builds,
    dashboard,
    diagnostics,
    estimates,
    facts,
    feeds,
    monitoring,
    quality,
    reports,
    streams,
)
from tests.support import assert_matches_sql

# Queries whose row order must also match.
ORDERED_QUERIES = {
    *"status_distribution monthly_trend state_priority state_priority_by_rate seller_priority seller_top_k".split(),
    *"category_priority seller_rank_in_state filter_domains scoped_monthly_sales scoped_reviews".split(),
    *"scoped_state_ranking scoped_seller_ranking scoped_category_ranking seller_queue_export".split(),
}


def collect_sql_cases(*modules):
    return [
        pytest.param(query, statement, id=name)
        for module in modules
        for name, query in vars(module).items()
        if (statement := getattr(module, f"{name.upper()}_SQL", None))
    ]


QUERY_CASES = collect_sql_cases(
    facts, reports, dashboard, quality, diagnostics, monitoring
) + [
    pytest.param(
        estimates.approx_late_products,
        estimates.FREQUENT_LATE_PRODUCTS_SQL,
        id="approx_late_products",
    )
]
JOB_CASES = collect_sql_cases(builds, feeds, streams) + [
    pytest.param(builds.ad_hoc_sql, builds.FREIGHT_BY_STATE_SQL, id="ad_hoc_sql")
]


@pytest.mark.parametrize(("query", "statement"), QUERY_CASES)
def test_query_matches_sql_on_clean_tables(spark, sample, query, statement):
    assert_matches_sql(
        query(spark, sample),
        sample,
        statement,
        ordered=query.__name__ in ORDERED_QUERIES,
    )


@pytest.mark.parametrize(("query", "statement"), QUERY_CASES + JOB_CASES)
def test_query_matches_sql_on_edge_case_tables(spark, odd, query, statement):
    assert_matches_sql(
        query(spark, odd), odd, statement, ordered=query.__name__ in ORDERED_QUERIES
    )


@pytest.mark.parametrize(("query", "statement"), QUERY_CASES + JOB_CASES)
def test_query_matches_sql_on_empty_tables(spark, empty, query, statement):
    assert_matches_sql(query(spark, empty), empty, statement)
