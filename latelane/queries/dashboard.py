"""Dashboard panel queries. Filterable panels take a `Selection` and default to a sample filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latelane.operators import components, dashboard, reports
from latelane.operators.dashboard import Selection
from latelane.operators.facts import (
    Step,
    orders_with,
    with_categories,
    with_customer,
    with_items,
    with_reviews,
    with_sole_seller,
)
from latelane.operators.model import build_reporting_model
from latelane.plans import exports, snapshot
from latelane.queries.definitions import unpivot_metrics_sql, with_export_model
from latelane.session import new_work_dir
from latelane.sources.parquet import ParquetFolder
from latelane.sources.text_formats import read_csv

EVERYTHING = Selection()
YEAR_AND_STATE = Selection(year="2017", state="ZU")
ONE_STATE = Selection(state="KV", minimum=30)
EARLIER_YEAR = Selection(year="2017", minimum=30)
LATER_YEAR = Selection(year="2018", minimum=30)
VIEWS = {
    "default": EVERYTHING,
    "filtered": Selection(year="2018", state="KV", minimum=30),
}

_LATENESS = "count(is_late) AS eligible, count(*) FILTER (is_late = 1) AS late, 100 * avg(is_late) AS late_pct"
_SALES = "coalesce(sum({0}) FILTER (order_status = 'delivered'), 0) / 100 AS sales_brl"
_KPIS = f"""count(order_id) AS orders, count(*) FILTER (order_status = 'delivered') AS delivered,
    {_SALES.format("item_sales_cents")}, avg(item_sales_cents) FILTER (order_status = 'delivered') / 100 AS aov_brl,
    {_LATENESS}, avg(delivery_days) AS avg_delivery_days"""
_YEARS = "(SELECT purchase_year AS scope_year FROM fact UNION SELECT NULL)"
_STATES = "(SELECT customer_state AS scope_state FROM fact WHERE customer_state <> '' UNION SELECT NULL)"
_MINIMUMS = "(SELECT unnest([30, 100, 300]) AS minimum)"
_IN_YEAR = "(scope_year IS NULL OR scope_year = purchase_year)"
_IN_STATE = "(scope_state IS NULL OR scope_state = customer_state)"


def _orders(
    spark: SparkSession, data_dir: str, selection: Selection, *steps: Step
) -> DataFrame:
    return orders_with(
        selection.prune(ParquetFolder(spark, data_dir)), with_customer, *steps
    )


def _monthly_components(
    spark: SparkSession, data_dir: str, selection: Selection, *steps: Step
) -> DataFrame:
    return components.monthly_components(_orders(spark, data_dir, selection, *steps))


def _seller_components(
    spark: SparkSession, data_dir: str, selection: Selection
) -> DataFrame:
    orders = _orders(spark, data_dir, selection, with_sole_seller)
    return components.seller_components(
        orders, ParquetFolder(spark, data_dir)["sellers"]
    )


def scoped_late_rate(
    spark: SparkSession, data_dir: str, selection: Selection = YEAR_AND_STATE
) -> DataFrame:
    """Compute the filtered late rate directly from order rows, to reconcile against the dashboard."""
    orders = _orders(spark, data_dir, selection)
    return reports.late_rate(
        selection.filter(orders, year="purchase_year", state="customer_state")
    )


SCOPED_LATE_RATE_SQL = with_export_model("""
    SELECT count(*) AS all_orders, sum(eligible_delivery)::BIGINT AS eligible_orders,
           sum(is_late)::BIGINT AS late_orders, 100 * avg(is_late) AS late_pct
    FROM fact WHERE year(bought) = 2017 AND customer_state = 'ZU'""")


def scoped_kpis(
    spark: SparkSession, data_dir: str, selection: Selection = YEAR_AND_STATE
) -> DataFrame:
    """Compute KPIs for the selected filters from the monthly aggregates."""
    return dashboard.kpis(
        _monthly_components(spark, data_dir, selection, with_items), selection
    )


SCOPED_KPIS_SQL = with_export_model(
    f"SELECT {_KPIS} FROM fact WHERE year(bought) = 2017 AND customer_state = 'ZU'"
)


def scoped_monthly_sales(
    spark: SparkSession, data_dir: str, selection: Selection = ONE_STATE
) -> DataFrame:
    """Aggregate delivered sales by purchase month for the selected filters."""
    return dashboard.monthly_sales(
        _monthly_components(spark, data_dir, selection, with_items), selection
    )


_MONTHLY_SALES = f"""
    SELECT purchase_month AS month, {_SALES.format("item_sales_cents")},
           count(*) FILTER (order_status = 'delivered') AS delivered
    FROM fact WHERE {{0}} GROUP BY ALL ORDER BY 1"""
SCOPED_MONTHLY_SALES_SQL = with_export_model(
    _MONTHLY_SALES.format("customer_state = 'KV'")
)


def scoped_reviews(
    spark: SparkSession, data_dir: str, selection: Selection = YEAR_AND_STATE
) -> DataFrame:
    """Compute the mean review scores of on-time and late orders for the selected filters."""
    orders = _orders(spark, data_dir, selection, with_reviews)
    return dashboard.review_means(components.review_components(orders), selection)


_REVIEW_MEANS = """
    SELECT delivery_group, count(review_score) AS reviewed, avg(review_score) AS mean_review
    FROM (VALUES (0, 'On time'), (1, 'Late')) kinds(lateness, delivery_group)
    LEFT JOIN fact ON is_late = lateness AND {0}
    GROUP BY ALL ORDER BY 1 DESC"""
SCOPED_REVIEWS_SQL = with_export_model(
    _REVIEW_MEANS.format("year(bought) = 2017 AND customer_state = 'ZU'")
)


def scoped_state_ranking(
    spark: SparkSession, data_dir: str, selection: Selection = EARLIER_YEAR
) -> DataFrame:
    """Return the top 7 customer states by late order count for the selected filters."""
    return dashboard.state_ranking(
        _monthly_components(spark, data_dir, selection), selection
    )


SCOPED_STATE_RANKING_SQL = with_export_model(f"""
    SELECT customer_state AS state, {_LATENESS} FROM fact WHERE year(bought) = 2017
    GROUP BY ALL HAVING eligible >= 30 ORDER BY late DESC, 1 LIMIT 7""")


def scoped_seller_ranking(
    spark: SparkSession, data_dir: str, selection: Selection = LATER_YEAR
) -> DataFrame:
    """Return the top 15 sellers by late order count for the selected filters."""
    return dashboard.seller_ranking(
        _seller_components(spark, data_dir, selection), selection
    )


SCOPED_SELLER_RANKING_SQL = with_export_model(f"""
    SELECT sole_seller_id AS seller_id, {_LATENESS} FROM by_seller WHERE year(bought) = 2018
    GROUP BY ALL HAVING eligible >= 30 ORDER BY late DESC, 1 LIMIT 15""")


def scoped_category_ranking(
    spark: SparkSession, data_dir: str, selection: Selection = ONE_STATE
) -> DataFrame:
    """Return the top 10 categories by late order count, with their sales, for the selected filters."""
    orders = _orders(spark, data_dir, selection, with_categories)
    return dashboard.category_ranking(components.category_components(orders), selection)


SCOPED_CATEGORY_RANKING_SQL = with_export_model(
    f"""
    SELECT category, {_LATENESS}, {_SALES.format("category_sales_cents")} FROM by_category
    WHERE customer_state = 'KV' GROUP BY ALL HAVING eligible >= 30 ORDER BY late DESC, 1 LIMIT 10"""
)


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase years and customer states available as dashboard filter values."""
    return dashboard.filter_domains(_monthly_components(spark, data_dir, EVERYTHING))


FILTER_DOMAINS_SQL = with_export_model(
    """
    SELECT 'year' AS dimension, purchase_year AS value FROM fact WHERE bought IS NOT NULL
    UNION SELECT 'state', customer_state FROM fact WHERE customer_state <> '' ORDER BY ALL"""
)


def investigation_focus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer state with the most late orders for each year filter and minimum sample size."""
    return dashboard.investigation_focus(
        _monthly_components(spark, data_dir, EVERYTHING)
    )


INVESTIGATION_FOCUS_SQL = with_export_model(
    f"""
    SELECT scope_year, minimum, customer_state AS state, {_LATENESS}
    FROM {_YEARS}, {_MINIMUMS}, fact WHERE {_IN_YEAR} GROUP BY 1, 2, 3 HAVING eligible >= minimum
    QUALIFY row_number() OVER (PARTITION BY scope_year, minimum ORDER BY late DESC, state) = 1"""
)


def all_scope_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for every combination of the dashboard's year and state filters."""
    return dashboard.all_scope_kpis(
        _monthly_components(spark, data_dir, EVERYTHING, with_items)
    )


ALL_SCOPE_KPIS_SQL = with_export_model(
    f"""
    SELECT scope_year, scope_state, {_KPIS}
    FROM (FROM {_YEARS}, {_STATES}) LEFT JOIN fact ON {_IN_YEAR} AND {_IN_STATE} GROUP BY ALL"""
)


def all_scope_seller_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 sellers by late order count for every year, state and minimum sample size filter."""
    return dashboard.all_scope_seller_queues(
        _seller_components(spark, data_dir, EVERYTHING)
    )


ALL_SCOPE_SELLER_QUEUES_SQL = with_export_model(f"""
    SELECT scope_year, scope_state, minimum,
           (row_number() OVER (PARTITION BY scope_year, scope_state, minimum
                               ORDER BY sum(is_late) DESC, sole_seller_id))::INTEGER AS "position",
           sole_seller_id AS seller_id, {_LATENESS}
    FROM {_YEARS}, {_STATES}, {_MINIMUMS}, by_seller WHERE {_IN_YEAR} AND {_IN_STATE}
    GROUP BY 1, 2, 3, 5 HAVING eligible >= minimum QUALIFY "position" <= 15""")


def seller_queue_export(
    spark: SparkSession, data_dir: str, selection: Selection = LATER_YEAR
) -> DataFrame:
    """Export all sellers matching the selected filters to CSV and read the file back."""
    sellers = _seller_components(spark, data_dir, selection)
    path = exports.export_seller_queue(
        sellers, selection, new_work_dir(spark, "seller-queue")
    )
    return read_csv(spark, path, exports.SELLER_QUEUE_SCHEMA)


SELLER_QUEUE_EXPORT_SQL = with_export_model(
    """
    SELECT sole_seller_id AS seller_id, count(is_late) AS eligible_orders, sum(is_late)::BIGINT AS late_orders,
           ((2000000 * sum(is_late) + count(is_late)) // (2 * count(is_late))) / 10000 AS late_pct
    FROM by_seller WHERE year(bought) = 2018 GROUP BY ALL HAVING eligible_orders >= 30 ORDER BY 3 DESC, 1"""
)


def dashboard_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot, then compute every panel from only that snapshot for the default and filtered views."""
    snapshot_dir = new_work_dir(spark, "snapshot")
    snapshot.write_snapshot(
        spark, build_reporting_model(ParquetFolder(spark, data_dir)), snapshot_dir
    )
    return snapshot.dashboard_view(spark, snapshot_dir, VIEWS)


def _panels_sql(name: str, selection: Selection) -> str:
    filters = {"purchase_year": selection.year, "customer_state": selection.state}
    predicate = (
        " AND ".join(
            f"{column} = '{value}'" for column, value in filters.items() if value
        )
        or "true"
    )

    def top_k_sql(table: str, key: str, k: int, measures: str = _LATENESS) -> str:
        query = f"SELECT {key}, {measures} FROM {table} WHERE {predicate} GROUP BY 1 HAVING eligible >= {selection.minimum}"
        return unpivot_metrics_sql(
            f"{query} ORDER BY late DESC, 1 LIMIT {k}", key, f"late DESC, {key}"
        )

    panels = {
        "kpis": unpivot_metrics_sql(
            f"SELECT {_KPIS} FROM fact WHERE {predicate}", None
        ),
        "monthly": unpivot_metrics_sql(
            _MONTHLY_SALES.format(predicate), "month", "month"
        ),
        "reviews": unpivot_metrics_sql(
            _REVIEW_MEANS.format(predicate), "delivery_group", "delivery_group DESC"
        ),
        "states": top_k_sql("fact", "customer_state", 7),
        "focus": top_k_sql("fact", "customer_state", 1),
        "sellers": top_k_sql("by_seller", "sole_seller_id", 15),
        "categories": top_k_sql(
            "by_category",
            "category",
            10,
            f"{_LATENESS}, {_SALES.format('category_sales_cents')}",
        ),
    }
    return " UNION ALL ".join(
        f"SELECT '{name}' AS selection, '{panel}' AS panel, * {from_clause}"
        for panel, from_clause in panels.items()
    )


DASHBOARD_VIEW_SQL = with_export_model(
    " UNION ALL ".join(_panels_sql(*view) for view in VIEWS.items())
)
