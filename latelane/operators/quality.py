"""Source data quality checks: fatal checks that fail a build, and warnings that only flag caveats in its metrics.

Primary and foreign keys are validated with aggregations instead of joins. Every occurrence of a key, in its
own table or in a child table, goes into one aggregation, so even a hot key that covers a third of the rows
is partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, Row

from latelane.functions.columns import named_columns
from latelane.functions.measures import DELIVERED, total
from latelane.operators.frames import union_all
from latelane.sources.schemas import SOURCES, Tables

KEYED_TABLES = [name for name, source in SOURCES.items() if source.key]
# (child table, column, parent table)
FOREIGN_KEYS = [
    (name, *reference)
    for name, source in SOURCES.items()
    for reference in source.parents.items()
]
_CHILD_TABLES = [name for name, source in SOURCES.items() if source.parents]
# (table, column, parser used to validate the column)
_RULES = [
    (name, *rule) for name, source in SOURCES.items() for rule in source.rules.items()
]


class DataQualityError(Exception):
    """Raised when a job's input or output fails validation. `failures` describes every failed check."""

    def __init__(self, stage: str, failures: list[dict]):
        self.stage = stage
        self.failures = failures
        lines = (
            ", ".join(f"{name}={value}" for name, value in failure.items())
            for failure in failures
        )
        super().__init__("\n  ".join([f"{stage} failed:", *lines]))


def require_checks_passed(stage: str, checks: Iterable[Row]) -> None:
    """Raise `DataQualityError` listing all failures unless every check has `passed`."""
    failures = [check.asDict() for check in checks if not check.passed]
    if failures:
        raise DataQualityError(stage, failures)


def _count_key_occurrences(
    sources: Tables,
    tables: Collection[str],
    with_children: bool,
    with_values: bool = False,
) -> DataFrame:
    """Count rows per table and key value, along with referencing rows in one column per child table.

    Each source is scanned once, and each row is exploded into its key occurrences. `with_values` also counts
    invalid values, in one column per validation rule.
    """
    rules = _RULES if with_values else []

    def get_key_references(source_name: str) -> list[tuple[str, tuple[str, ...]]]:
        primary_keys = (
            [(source_name, SOURCES[source_name].key)] if source_name in tables else []
        )
        return primary_keys + [
            (parent, (column,))
            for column, parent in SOURCES[source_name].parents.items()
            if with_children
        ]

    def explode_keys(source_name: str) -> DataFrame:
        key_structs = ", ".join(
            f"""struct('{table}' AS keyed_table, {key[0]} AS key_1, {key[1] if key[1:] else "string(NULL)"} AS key_2,
                       {" OR ".join(f"{column} IS NULL" for column in key)} AS incomplete, {index == 0} AS first_use)"""
            for index, (table, key) in enumerate(get_key_references(source_name))
        )
        invalid_flags = [
            f"first_use AND {parse(name)} IS NULL AS {name}"
            for table, name, parse in rules
            if table == source_name
        ]
        exploded_df = sources[source_name].selectExpr(
            *SOURCES[source_name].rules, f"inline(array({key_structs}))"
        )
        return exploded_df.selectExpr(
            "keyed_table",
            "key_1",
            "key_2",
            "incomplete",
            f"'{source_name}' AS used_by",
            *invalid_flags,
        )

    count_exprs = {child: f"count_if(used_by = '{child}')" for child in _CHILD_TABLES}
    count_exprs |= {column: f"count_if({column})" for _, column, _ in rules}
    occurrences = union_all(
        explode_keys(source_name)
        for source_name in SOURCES
        if get_key_references(source_name)
    )
    grouped = occurrences.groupBy("keyed_table", "key_1", "key_2", "incomplete")
    return grouped.agg(
        *named_columns(own_rows="count_if(used_by = keyed_table)", **count_exprs)
    )


def find_key_violations(sources: Tables) -> DataFrame:
    """Return the null and duplicate primary keys of the six keyed tables, with a row count for each."""
    key_counts = _count_key_occurrences(sources, KEYED_TABLES, with_children=False)
    return key_counts.filter("incomplete OR own_rows > 1").selectExpr(
        "keyed_table AS source_name",
        "key_1",
        "key_2",
        "if(incomplete, 'null_key', 'repeated_key') AS problem",
        "own_rows AS row_count",
    )


def find_orphan_keys(sources: Tables) -> DataFrame:
    """Return foreign key values, including null, that match no customer, order, product or seller."""
    parents = sorted({parent for _, _, parent in FOREIGN_KEYS})
    unmatched_df = _count_key_occurrences(sources, parents, with_children=True).filter(
        "incomplete OR own_rows = 0"
    )
    foreign_key_structs = ", ".join(
        f"""struct('{child}' AS source_name, '{column}' AS column_name, key_1 AS key_value,
                   if(keyed_table = '{parent}', {child}, 0) AS row_count)"""
        for child, column, parent in FOREIGN_KEYS
    )
    return unmatched_df.selectExpr(f"inline(array({foreign_key_structs}))").filter(
        "row_count > 0"
    )


def _count_violations(df: DataFrame, checks: dict[tuple[str, str], str]) -> DataFrame:
    """Return one violation count per (source, check), computed in a single pass over `df`."""
    result_structs = ", ".join(
        f"struct('{source}' AS source_name, '{check}' AS check_name, bigint({count_expr}) AS violations)"
        for (source, check), count_expr in checks.items()
    )
    return df.agg(*named_columns(results=f"array({result_structs})")).selectExpr(
        "inline(results)"
    )


def run_source_checks(sources: Tables) -> DataFrame:
    """Count violations of every fatal check on the seven sources. Use `require_checks_passed` to enforce them."""
    count_columns = named_columns(
        all_rows="sum(own_rows)",
        null_keys="sum(if(incomplete, own_rows, 0))",
        repeated_keys="count_if(NOT incomplete AND own_rows > 1)",
        **{
            f"{name}_rows": f"sum({name})"
            for name in SOURCES
            if name not in KEYED_TABLES
        },
        **{
            f"{child}_orphans": f"sum(if(incomplete OR own_rows = 0, {child}, 0))"
            for child in _CHILD_TABLES
        },
        **{column: f"sum({column})" for _, column, _ in _RULES},
    )
    table_counts = (
        _count_key_occurrences(
            sources, KEYED_TABLES, with_children=True, with_values=True
        )
        .groupBy("keyed_table")
        .agg(*count_columns)
    )

    def sum_for_table(table: str, count_column: str) -> str:
        return total(f"if(keyed_table = '{table}', {count_column}, 0)")

    checks = {
        (name, "not_empty"): f"{total(f'{name}_rows')} = 0"
        for name in SOURCES
        if name not in KEYED_TABLES
    }
    for table in KEYED_TABLES:
        checks[table, "not_empty"] = f"{sum_for_table(table, 'all_rows')} = 0"
        checks[table, "key_not_null"] = sum_for_table(table, "null_keys")
        checks[table, "key_unique"] = sum_for_table(table, "repeated_keys")
    for child, column, parent in FOREIGN_KEYS:
        checks[child, f"references_{column}"] = sum_for_table(
            parent, f"{child}_orphans"
        )
    for name, column, _ in _RULES:
        checks[name, f"valid_{column}"] = total(column)
    return _count_violations(table_counts, checks).selectExpr(
        "*", "violations = 0 AS passed"
    )


def quality_warnings(model: Tables) -> DataFrame:
    """Count the records affected by each of the eight non-fatal issues that limit metric coverage."""

    def count_warnings(df: DataFrame, **conditions: str) -> DataFrame:
        counts = df.agg(
            *named_columns(
                **{name: f"count_if({sql})" for name, sql in conditions.items()}
            )
        )
        return counts.unpivot([], None, "warning", "records")

    reviews_per_order = (
        model["order_reviews"]
        .groupBy("order_id")
        .agg(*named_columns(reviews="count(*)"))
    )
    return union_all(
        [
            count_warnings(
                reviews_per_order, orders_with_multiple_reviews="reviews > 1"
            ),
            count_warnings(
                model["products"],
                products_without_category="product_category_name IS NULL",
            ),
            count_warnings(
                model["order_fact"],
                delivered_orders_excluded_from_delivery_kpis=f"{DELIVERED} AND eligible_delivery = 0",
                delivered_orders_missing_items=f"{DELIVERED} AND item_sales_cents IS NULL",
                multi_seller_orders_excluded_from_seller_ranking="seller_count > 1",
                orders_without_reviews="review_score IS NULL",
                orders_without_items="item_sales_cents IS NULL",
                missing_customer_states="customer_state IS NULL",
            ),
        ]
    )
