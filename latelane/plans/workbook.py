"""SQL access to a published build: temporary views, ad hoc queries and the standard workbook."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial
from importlib.resources import files

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from latelane.functions.columns import quoted
from latelane.operators.frames import union_all
from latelane.session import run_in_parallel
from latelane.sources.releases import Release, get_live_release

_EXPLAIN_PATTERN = re.compile(
    r"\A(?:\s|--.*\n)*EXPLAIN(?:\s+(?:EXTENDED|FORMATTED|CODEGEN|COST))?\b",
    re.IGNORECASE,
)


class NotAQueryError(ValueError):
    """Raised when a statement is not a single read-only SQL query."""


def register_views(spark: SparkSession, output: str) -> list[str]:
    """Register the live release's tables as temporary views in this session and return their names.

    The views stay pinned to this release, even if a newer one is published.
    """
    release = get_live_release(spark, output)
    run_in_parallel(
        spark, (partial(_create_view, release, name) for name in release.tables)
    )
    return list(release.tables)


def _create_view(release: Release, name: str) -> None:
    release[name].createOrReplaceTempView(name)


def run_query(spark: SparkSession, statement: str) -> DataFrame:
    """Run or EXPLAIN one SQL query. Other statements, such as INSERT or DROP, raise `NotAQueryError` without running.

    Spark's grammar allows only a query after DESCRIBE QUERY, so Spark's own parser validates the statement as written.
    This guards against mistakes; access control must be enforced by the file system.
    """
    try:
        describe_df = spark.sql(
            f"DESCRIBE QUERY\n{_EXPLAIN_PATTERN.sub('', statement)}"
        )
    except ParseException as error:
        raise NotAQueryError(f"Expected a single read-only query. {error}") from error
    except AnalysisException as error:
        # A single-word command, such as RESET, is parsed as a column of a table named QUERY.
        if "`QUERY`" not in str(error):
            raise
        describe_df = None
    if describe_df is None or describe_df.columns[0] != "col_name":
        raise NotAQueryError("Expected a single read-only query.")
    return spark.sql(statement)


def load_standard_statements() -> list[str]:
    """Load the ten statements from `workbook.sql`."""
    script = files(__package__).joinpath("workbook.sql").read_text(encoding="utf-8")
    return [statement for statement in script.split(";\n") if statement.strip()]


def run_workbook(spark: SparkSession, statements: Sequence[str]) -> DataFrame:
    """Run the statements and unpivot their numeric columns, labelling rows by the first column unless it is numeric."""

    def query_metrics(position: int, statement: str) -> DataFrame:
        result_df = run_query(spark, statement)
        metric_columns = [
            field.name
            for field in result_df.schema
            if isinstance(field.dataType, NumericType)
        ]
        label_expr = (
            "NULL"
            if result_df.columns[0] in metric_columns
            else quoted(result_df.columns[0])
        )
        cast_exprs = (
            f"double({quoted(name)}) AS {quoted(name)}" for name in metric_columns
        )
        labelled_df = result_df.selectExpr(
            f"{position} AS statement", f"string({label_expr}) AS label", *cast_exprs
        )
        return labelled_df.unpivot(["statement", "label"], None, "metric", "value")

    return union_all(
        query_metrics(position, statement)
        for position, statement in enumerate(statements, 1)
    )
