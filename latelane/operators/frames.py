"""DataFrame utilities shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from latelane.functions.columns import named_columns, quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of DataFrames with at most one row each into one row; an empty DataFrame gives nulls."""
    unioned = union_all(dfs)
    return unioned.agg(
        *named_columns(
            **{column: f"max({quoted(column)})" for column in unioned.columns}
        )
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on columns of the same name using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {column: f"right_{column}" for column in join_keys}
    condition = " AND ".join(
        f"{column} <=> {alias}" for column, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def null_safe_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that have a match in `keys_df` on all of its columns, using null-safe equality."""
    return null_safe_join(df, keys_df, keys_df.columns, "left_semi")


def null_safe_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that have no match in `keys_df`: the complement of `null_safe_semi_join`."""
    return null_safe_join(df, keys_df, keys_df.columns, "left_anti")


def get_latest_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order_by` values.

    Uses an aggregate instead of a window so that hot keys are partially aggregated before the shuffle.
    """
    value_columns = ", ".join(
        quoted(column) for column in df.columns if column not in key_columns
    )
    latest_expr = f"max_by(struct({value_columns}), struct({', '.join(order_by)}))"
    columns = [
        quoted(column) if column in key_columns else f"winner.{quoted(column)}"
        for column in df.columns
    ]
    return (
        df.groupBy(*key_columns)
        .agg(*named_columns(winner=latest_expr))
        .selectExpr(*columns)
    )
