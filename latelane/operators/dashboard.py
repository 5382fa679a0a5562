"""Dashboard panels, computed only from the additive component tables.

Every panel filters first, then aggregates, and only then computes ratios or applies the minimum sample size.
KPIs and state metrics must come from the monthly components: the seller components exclude
multi-seller orders, and the category components count an order once per category.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, inline, lit

from latelane.functions.columns import named_columns
from latelane.functions.measures import cents_to_brl, percent, ratio, total
from latelane.operators.facts import PURCHASED_AT
from latelane.operators.frames import union_all
from latelane.operators.model import Model
from latelane.operators.ranking import sort_descending
from latelane.operators.reports import MINIMUM_SAMPLE, QUEUE_LENGTH
from latelane.sources.schemas import Tables

# Dashboard filter options and display limits.
MINIMUM_SAMPLE_OPTIONS = (30, 100, 300)
NUM_TOP_STATES = 7
NUM_TOP_CATEGORIES = 10

SCOPE_COLUMNS = ("scope_year", "scope_state")

_SALES_BRL = cents_to_brl(total("sales_cents"))
_PUNCTUALITY_MEASURES = {
    "eligible": total("eligible"),
    "late": total("late"),
    "late_pct": percent("sum(late)", "sum(eligible)"),
}


@dataclass(frozen=True)
class Selection:
    """A dashboard filter. An unset year or state matches all values, including nulls.

    The minimum sample size applies only to rankings, never to KPIs.
    """

    year: str | None = None
    state: str | None = None
    minimum: int = MINIMUM_SAMPLE

    def filter(
        self, df: DataFrame, year: str = "year", state: str = "state"
    ) -> DataFrame:
        """Return the rows whose `year` and `state` columns match the selection."""
        for column, value in ((year, self.year), (state, self.state)):
            if value is not None:
                df = df.filter(col(column) == value)
        return df

    def prune(self, sources: Tables) -> Tables:
        """Filter source orders to the selected year, using the raw timestamp string to allow predicate pushdown."""
        if self.year is None:
            return sources
        return Model(
            sources,
            market_orders=sources["market_orders"].filter(
                col(PURCHASED_AT).startswith(self.year)
            ),
        )


def _kpi_columns() -> list[Column]:
    return named_columns(
        orders=total("orders"),
        delivered=total("delivered"),
        sales_brl=_SALES_BRL,
        aov_brl=ratio(_SALES_BRL, "sum(sales_orders)"),
        **_PUNCTUALITY_MEASURES,
        avg_delivery_days=ratio("sum(days_sum)", "sum(eligible)"),
    )


def kpis(monthly: DataFrame, selection: Selection) -> DataFrame:
    """Compute the KPIs for a selection. If no rows match, counts are zero and ratios are null."""
    return selection.filter(monthly).agg(*_kpi_columns())


def monthly_sales(monthly: DataFrame, selection: Selection) -> DataFrame:
    """Aggregate delivered sales and orders by purchase month. A month without sales has 0, not null."""
    by_month = selection.filter(monthly).groupBy(*named_columns(month="label"))
    sales = by_month.agg(
        *named_columns(sales_brl=_SALES_BRL, delivered="sum(delivered)")
    )
    return sales.orderBy(asc_nulls_last("month"))


def review_means(reviews: DataFrame, selection: Selection) -> DataFrame:
    """Compute the reviewed order count and mean score for on-time and late orders. Always returns two rows."""

    def build_group_struct(label: str, is_late: int) -> str:
        reviewed = total(f"if(is_late = {is_late}, reviewed, 0)")
        mean = ratio(f"sum(if(is_late = {is_late}, review_sum, 0))", reviewed)
        return f"struct('{label}' AS delivery_group, {reviewed} AS reviewed, {mean} AS mean_review)"

    group_stats = selection.filter(reviews).agg(
        *named_columns(
            both=f"array({build_group_struct('On time', 0)}, {build_group_struct('Late', 1)})"
        )
    )
    return group_stats.select(inline("both"))


def _rank_by_late_orders(
    components: DataFrame,
    selection: Selection,
    group_column: str,
    key: str,
    **measures: str,
) -> DataFrame:
    groups = (
        selection.filter(components)
        .groupBy(*named_columns(**{key: group_column}))
        .agg(*named_columns(**_PUNCTUALITY_MEASURES, **measures))
    )
    return sort_descending(
        groups.filter(f"eligible >= {selection.minimum:d}"), "late", key
    )


def state_ranking(
    monthly: DataFrame, selection: Selection, k: int = NUM_TOP_STATES
) -> DataFrame:
    """Return the top `k` customer states by late order count."""
    return _rank_by_late_orders(monthly, selection, "state", "state").limit(k)


def seller_queue(sellers: DataFrame, selection: Selection) -> DataFrame:
    """Rank all sellers that meet the minimum sample size by late order count."""
    return _rank_by_late_orders(sellers, selection, "label", "seller_id")


def seller_ranking(
    sellers: DataFrame, selection: Selection, k: int = QUEUE_LENGTH
) -> DataFrame:
    """Return the top `k` sellers by late order count."""
    return seller_queue(sellers, selection).limit(k)


def category_ranking(
    categories: DataFrame, selection: Selection, k: int = NUM_TOP_CATEGORIES
) -> DataFrame:
    """Return the top `k` categories by late order count, with their sales."""
    return _rank_by_late_orders(
        categories, selection, "label", "category", sales_brl=_SALES_BRL
    ).limit(k)


def filter_domains(monthly: DataFrame) -> DataFrame:
    """Return the distinct years and states available as filter values."""
    values = monthly.selectExpr(
        "stack(2, 'year', year, 'state', state) AS (dimension, value)"
    )
    return values.filter("value <> ''").distinct().orderBy("dimension", "value")


def panels(snapshot: Tables, selections: Mapping[str, Selection]) -> DataFrame:
    """Build every panel for each named selection in long format, one row per displayed value."""

    def to_panel_rows(
        panel: str, df: DataFrame, label: str = "string(NULL)", sort_key: str = "0"
    ) -> DataFrame:
        metrics = ", ".join(
            f"'{name}', double({name})" for name in df.columns if name != label
        )
        return df.select(
            *named_columns(
                panel=f"'{panel}'",
                label=label,
                rank=sort_key,
                metrics=f"map({metrics})",
            )
        )

    def build_view(selection: Selection) -> DataFrame:
        reviews = review_means(snapshot["reviews"], selection)
        return union_all(
            [
                to_panel_rows("kpis", kpis(snapshot["monthly"], selection)),
                to_panel_rows(
                    "monthly", monthly_sales(snapshot["monthly"], selection), "month"
                ),
                to_panel_rows(
                    "reviews", reviews, "delivery_group", "int(delivery_group = 'Late')"
                ),
                to_panel_rows(
                    "states",
                    state_ranking(snapshot["monthly"], selection),
                    "state",
                    "-late",
                ),
                to_panel_rows(
                    "sellers",
                    seller_ranking(snapshot["sellers"], selection),
                    "seller_id",
                    "-late",
                ),
                to_panel_rows(
                    "categories",
                    category_ranking(snapshot["categories"], selection),
                    "category",
                    "-late",
                ),
            ]
        )

    views = union_all(
        build_view(selection).withColumn("selection", lit(name))
        for name, selection in selections.items()
    )
    ranked = views.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY selection, panel ORDER BY rank, label NULLS LAST) AS position",
    )
    target_panels = (
        "if(panel = 'states' AND position = 1, array(panel, 'focus'), array(panel))"
    )
    panel_rows = ranked.selectExpr(
        "selection",
        f"explode({target_panels}) AS panel",
        "position",
        "label",
        "metrics",
    )
    return panel_rows.selectExpr(
        "* EXCEPT (metrics)", "explode(metrics) AS (metric, value)"
    )


def explode_scopes(
    df: DataFrame, dimensions: Sequence[str] = ("year", "state")
) -> DataFrame:
    """Explode each row into one row per matching selection, identified by `scope_<dimension>`; null means "all".

    A row with a null or empty dimension value is included only in that dimension's "all" scope.
    """
    for name in dimensions:
        scopes = f"if({name} <> '', array({name}, NULL), array(string(NULL)))"
        df = df.selectExpr("*", f"explode({scopes}) AS scope_{name}")
    return df


def all_scope_kpis(monthly: DataFrame) -> DataFrame:
    """Compute the KPIs for every year and state selection, including those with no data."""
    measures = (
        "orders",
        "delivered",
        "sales_orders",
        "sales_cents",
        "eligible",
        "late",
        "days_sum",
    )
    sums = named_columns(**{name: f"sum({name})" for name in measures})
    global_scope = monthly.sparkSession.sql(
        "SELECT string(NULL) AS scope_year, string(NULL) AS scope_state"
    )
    scope_totals = (
        union_all([explode_scopes(monthly), global_scope])
        .groupBy(*SCOPE_COLUMNS)
        .agg(*sums)
    )
    # Each state's all-years row generates a placeholder for every year. The window input is only one row per selection.
    with_years = scope_totals.selectExpr(
        "*", "collect_set(scope_year) OVER () AS years"
    )
    padded = with_years.selectExpr(
        "*",
        "explode(if(scope_year IS NULL, array_append(years, scope_year), array(scope_year))) AS year",
    )
    masked_measures = [
        f"if(year <=> scope_year, {name}, NULL) AS {name}" for name in measures
    ]
    return (
        padded.selectExpr("year AS scope_year", "scope_state", *masked_measures)
        .groupBy(*SCOPE_COLUMNS)
        .agg(*_kpi_columns())
    )


def _top_k_per_scope(
    groups: DataFrame,
    scope_columns: Sequence[str],
    key: str,
    min_sample_sizes: Sequence[int],
    k: int,
) -> DataFrame:
    """Return the top `k` groups per scope and minimum sample size. Spark applies the limit per task before the shuffle."""
    size_literals = ", ".join(f"{size:d}" for size in min_sample_sizes)
    window = f"PARTITION BY {', '.join(scope_columns)}, minimum ORDER BY late DESC, {key} NULLS LAST"
    return (
        groups.selectExpr("*", f"explode(array({size_literals})) AS minimum")
        .filter("eligible >= minimum")
        .selectExpr(
            *scope_columns,
            "minimum",
            f"row_number() OVER ({window}) AS position",
            key,
            *_PUNCTUALITY_MEASURES,
        )
        .filter(f"position <= {k:d}")
    )


def investigation_focus(
    monthly: DataFrame, min_sample_sizes: Sequence[int] = MINIMUM_SAMPLE_OPTIONS
) -> DataFrame:
    """Return the state with the most late orders for every selectable year and minimum sample size."""
    states = (
        explode_scopes(monthly, ["year"])
        .groupBy("scope_year", "state")
        .agg(*named_columns(**_PUNCTUALITY_MEASURES))
    )
    return _top_k_per_scope(
        states, ["scope_year"], "state", min_sample_sizes, k=1
    ).drop("position")


def all_scope_seller_queues(
    sellers: DataFrame,
    min_sample_sizes: Sequence[int] = MINIMUM_SAMPLE_OPTIONS,
    k: int = QUEUE_LENGTH,
) -> DataFrame:
    """Return the top `k` sellers by late order count for every year, state and minimum sample size."""
    by_scope = explode_scopes(sellers).groupBy(
        *SCOPE_COLUMNS, *named_columns(seller_id="label")
    )
    return _top_k_per_scope(
        by_scope.agg(*named_columns(**_PUNCTUALITY_MEASURES)),
        SCOPE_COLUMNS,
        "seller_id",
        min_sample_sizes,
        k,
    )
