"""Jobs that write the model or its reports. Each writes to a working directory and summarizes its output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from latelane.operators.frames import union_all
from latelane.operators.model import FACTS, build_reporting_model
from latelane.plans import cases, control_totals, exports, snapshot, workbook
from latelane.plans.build import create_draft_from_tables, publish_model, write_model
from latelane.queries import facts, quality, reports
from latelane.queries.definitions import (
    unpivot_metrics_sql,
    with_export_model,
    parse_timestamp_sql,
)
from latelane.session import run_in_parallel, new_work_dir
from latelane.sources.parquet import ParquetFolder
from latelane.sources.releases import get_live_release

# Ad hoc query not covered by the standard reports: is freight higher relative to sales where deliveries are late?
FREIGHT_BY_STATE_QUESTION = """
    SELECT customer_state,
           count(*) AS eligible_orders,
           avg(100D * is_late) AS late_pct,
           try_divide(100D * sum(freight_cents), sum(item_sales_cents)) AS freight_pct_of_sales
    FROM order_fact
    WHERE eligible_delivery = 1
    GROUP BY customer_state
    ORDER BY late_pct DESC, customer_state"""


def _publish_facts(spark: SparkSession, data_dir: str) -> str:
    draft = create_draft_from_tables(
        ParquetFolder(spark, data_dir), new_work_dir(spark, "model")
    )
    write_model(draft, FACTS)
    return draft.publish().output


def build_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three fact tables, record reconciliation results and warnings, and return totals by purchase year."""
    return control_totals.fact_totals(
        publish_model(ParquetFolder(spark, data_dir), new_work_dir(spark, "model"))
    )


BUILD_MODEL_SQL = with_export_model("""
    SELECT fact_name, purchase_year, count(*) AS row_count, count(DISTINCT order_id) AS distinct_orders,
           sum(coalesce(item_sales_cents, category_sales_cents, 0))::BIGINT AS sales_cents,
           count(is_late) AS eligible, count(*) FILTER (is_late = 1) AS late
    FROM (SELECT *, 'order_fact' AS fact_name FROM fact
          UNION ALL BY NAME SELECT *, 'seller_fact' AS fact_name FROM by_seller
          UNION ALL BY NAME SELECT *, 'category_fact' AS fact_name FROM by_category)
    GROUP BY ALL""")


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five CSV reports and the JSON summary, then read back each report's header and totals."""
    model = build_reporting_model(ParquetFolder(spark, data_dir))
    release = exports.publish_reports(spark, model, new_work_dir(spark, "reports"))

    def summarize_report(name: str) -> DataFrame:
        report_df = exports.read_report(spark, release.output, name)
        header = ",".join(report_df.columns)
        return control_totals.report_totals(report_df).selectExpr(
            f"'{name}' AS report", f"'{header}' AS header", "*"
        )

    return union_all(
        run_in_parallel(
            spark, (partial(summarize_report, name) for name in exports.REPORTS)
        )
    )


REPORT_SQL = {
    "monthly": facts.MONTHLY_COMPONENTS_SQL,
    "category_by_year_state": facts.CATEGORY_COMPONENTS_SQL,
    "seller_priority": reports.SELLER_PRIORITY_SQL,
    "state_priority": reports.STATE_PRIORITY_SQL,
    "reviews_by_delivery": reports.REVIEWS_BY_DELIVERY_SQL,
}
_ELIGIBLE_TOTAL = "coalesce(sum(COLUMNS('^eligible(_orders)?$')), 0)"
_LATE_TOTAL = "coalesce(sum(COLUMNS('^late(_orders)?$')), 0)"
EXPORT_REPORTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS report, (SELECT string_agg(column_name, ',') FROM (DESCRIBE {query})) AS header,
               count(*) AS row_count, {_ELIGIBLE_TOTAL}::BIGINT AS eligible_total,
               {"NULL" if name == "reviews_by_delivery" else _LATE_TOTAL}::BIGINT AS late_total
        FROM ({query})"""
    for name, query in {**REPORT_SQL, "summary": reports.HEADLINE_KPIS_SQL}.items()
)


def snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a build, write its dashboard snapshot, and read back each dataset's totals."""
    location = new_work_dir(spark, "snapshot")
    snapshot.refresh_snapshot(spark, _publish_facts(spark, data_dir), location)
    return union_all(
        control_totals.report_totals(df).selectExpr(f"'{name}' AS member", "*")
        for name, df in snapshot.read_snapshot(spark, location).items()
    )


SNAPSHOT_MEMBER_SQL = {
    "overall": reports.HEADLINE_KPIS_SQL,
    "warnings": quality.QUALITY_WARNINGS_SQL,
    "monthly": facts.MONTHLY_COMPONENTS_SQL,
    "sellers": facts.SELLER_COMPONENTS_SQL,
    "categories": facts.CATEGORY_COMPONENTS_SQL,
    "reviews": facts.REVIEW_COMPONENTS_SQL,
}
_MEMBER_LATE_TOTALS = {
    "warnings": "NULL",
    "reviews": "coalesce(sum(eligible) FILTER (is_late = 1), 0)",
}
SNAPSHOT_REFRESH_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS member, count(*) AS row_count,
               {"NULL" if name == "warnings" else _ELIGIBLE_TOTAL}::BIGINT AS eligible_total,
               {_MEMBER_LATE_TOTALS.get(name, _LATE_TOTAL)}::BIGINT AS late_total
        FROM ({query})""" for name, query in SNAPSHOT_MEMBER_SQL.items()
)


def sql_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a build, register its ten tables as temporary views, and run the ten standard statements."""
    workbook.register_views(spark, _publish_facts(spark, data_dir))
    return workbook.run_workbook(spark, workbook.load_standard_statements())


# Reference query and label column for each standard statement.
_WORKBOOK = [
    (reports.STATUS_DISTRIBUTION_SQL, "order_status"),
    (
        f"""SELECT * EXCLUDE (first_purchase, last_purchase)
                     RENAME (delivered_sales_brl AS delivered_item_sales_brl, aov_brl AS item_aov_brl)
            FROM ({reports.HEADLINE_KPIS_SQL})""",
        None,
    ),
    (reports.MONTHLY_TREND_SQL, "purchase_month"),
    (reports.STATE_PRIORITY_SQL, "customer_state"),
    (
        f"SELECT * EXCLUDE (seller_city, seller_state) FROM ({reports.SELLER_TOP_K_SQL})",
        "sole_seller_id",
    ),
    (reports.CATEGORY_PRIORITY_SQL, "category"),
    (
        f"SELECT * RENAME (mean_review AS mean_order_review) FROM ({reports.REVIEWS_BY_DELIVERY_SQL})",
        "delivery_group",
    ),
    (
        with_export_model(
            'SELECT count(*) AS "rows", count(DISTINCT order_id) AS distinct_orders FROM fact'
        ),
        None,
    ),
    (
        f"SELECT * EXCLUDE (seller_state) FROM ({reports.SELLER_RANK_IN_STATE_SQL})",
        "sole_seller_id",
    ),
    (reports.CANCELLATION_RATE_SQL, None),
]
SQL_WORKBOOK_SQL = " UNION ALL ".join(
    f"SELECT {position} AS statement, label, metric, value FROM ({unpivot_metrics_sql(query, label_column)})"
    for position, (query, label_column) in enumerate(_WORKBOOK, 1)
)


def ad_hoc_sql(
    spark: SparkSession, data_dir: str, statement: str = FREIGHT_BY_STATE_QUESTION
) -> DataFrame:
    """Publish a build and run a read-only query against it in a new session, using only its output path."""
    output = _publish_facts(spark, data_dir)
    query_session = spark.newSession()
    workbook.register_views(query_session, output)
    return workbook.run_query(query_session, statement)


FREIGHT_BY_STATE_SQL = with_export_model("""
    SELECT customer_state, count(*) AS eligible_orders, 100 * avg(is_late) AS late_pct,
           100 * sum(freight_cents) / nullif(sum(item_sales_cents), 0) AS freight_pct_of_sales
    FROM fact WHERE is_late IS NOT NULL GROUP BY ALL""")


def late_order_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a build, write a case for each late order, and read the cases back."""
    return cases.publish_cases(
        get_live_release(spark, _publish_facts(spark, data_dir)),
        new_work_dir(spark, "cases"),
    )["cases"]


LATE_ORDER_CASES_SQL = with_export_model(f"""
    SELECT order_id, purchase_year, customer_state, (arrived::DATE - promised::DATE)::INTEGER AS days_late,
           item_sales_cents, review_score,
           list_sort(list_distinct(ARRAY(SELECT seller_id FROM priced WHERE order_id = fact.order_id))) AS seller_ids,
           list_sort(ARRAY(SELECT category FROM by_category WHERE order_id = fact.order_id)) AS categories,
           CASE WHEN handed_off >= bought AND handed_off <= arrived THEN handed_off > (
               SELECT max({parse_timestamp_sql("shipping_limit_date")}) FROM priced WHERE order_id = fact.order_id)
           END AS missed_handoff
    FROM fact WHERE is_late = 1""")
