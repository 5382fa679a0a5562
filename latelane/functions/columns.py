"""Helpers for building columns from SQL strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def named_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword for `select` or `agg`, e.g. `named_columns(late="sum(is_late)")`."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]
