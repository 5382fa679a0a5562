"""Control totals computed by reading back a job's stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame

from latelane.functions.columns import named_columns, quoted
from latelane.functions.measures import total
from latelane.operators.frames import combine_single_rows, union_all
from latelane.operators.reports import headline_kpis
from latelane.plans import audit, exports, snapshot
from latelane.sources.releases import Release
from latelane.sources.schemas import SOURCES

SALES_COLUMNS = {
    "order_fact": "item_sales_cents",
    "seller_fact": "item_sales_cents",
    "category_fact": "category_sales_cents",
}


def build_totals(release: Release) -> DataFrame:
    """Return one row with the seller and category fact row counts and the headline KPIs."""
    return combine_single_rows(
        release["seller_fact"].agg(*named_columns(seller_fact_rows="count(*)")),
        release["category_fact"].agg(*named_columns(category_fact_rows="count(*)")),
        headline_kpis(release["order_fact"]),
    )


def source_totals(release: Release) -> DataFrame:
    """Return the row count, null count and sum (of string lengths or cents) for each source column."""

    def build_totals_expr(column: str, dtype: str) -> str:
        value_expr = (
            f"length({quoted(column)})" if dtype == "string" else quoted(column)
        )
        return f"""struct('{column}' AS column_name, count(*) AS row_count,
            count_if({quoted(column)} IS NULL) AS null_count, {total(value_expr)} AS total)"""

    def compute_table_totals(name: str) -> DataFrame:
        df = release[name]
        totals_df = df.agg(
            *named_columns(
                totals=f"array({', '.join(build_totals_expr(*field) for field in df.dtypes)})"
            )
        )
        return totals_df.selectExpr(f"'{name}' AS source_name", "inline(totals)")

    return union_all(compute_table_totals(name) for name in SOURCES)


def fact_totals(release: Release) -> DataFrame:
    """Return row, order, eligible and late counts, and sales across all statuses, per fact and purchase year."""
    common_columns = ("purchase_year", "order_id", "eligible_delivery", "is_late")
    facts_df = union_all(
        release[name].selectExpr(
            f"'{name}' AS fact_name", *common_columns, f"{sales_column} AS cents"
        )
        for name, sales_column in SALES_COLUMNS.items()
    )
    return facts_df.groupBy("fact_name", "purchase_year").agg(
        *named_columns(
            row_count="count(*)",
            distinct_orders="count(DISTINCT order_id)",
            sales_cents=total("cents"),
            eligible=total("eligible_delivery"),
            late=total("is_late"),
        )
    )


def report_totals(df: DataFrame) -> DataFrame:
    """Return the row count and eligible and late totals of a report or snapshot dataset. Missing metrics are null."""

    def build_total_expr(metric: str) -> str:
        column = next(
            (name for name in (metric, f"{metric}_orders") if name in df.columns), None
        )
        return total(f"bigint({column})") if column else "bigint(NULL)"

    late_expr = (
        total("is_late * eligible")
        if "is_late" in df.columns
        else build_total_expr("late")
    )
    return df.agg(
        *named_columns(
            row_count="count(*)",
            eligible_total=build_total_expr("eligible"),
            late_total=late_expr,
        )
    )


def output_totals(release: Release, snapshot_location: str) -> DataFrame:
    """Return counts from a release's audit record, facts, current reports and dashboard, by `section` and `name`."""
    audit_df = (
        audit.audit_entries(release)
        .filter("section <> 'checks'")
        .selectExpr("'audit_' || section", "name", "value")
    )
    warnings_df = snapshot.quality_counts(release.spark, snapshot_location).selectExpr(
        "'dashboard_warnings'", "*"
    )
    count_dfs = [
        audit_df,
        warnings_df,
        *(
            release[name].selectExpr("'facts'", f"'{name}'", "count(*)")
            for name in SALES_COLUMNS
        ),
    ]
    for name in exports.REPORTS:
        stack_expr = f"stack(2, 'report_rows', '{name}', row_count, 'report_eligible', '{name}', eligible_total)"
        count_dfs.append(
            report_totals(
                exports.read_report(release.spark, release.output, name)
            ).selectExpr(stack_expr)
        )
    return union_all(df.toDF("section", "name", "value") for df in count_dfs)
