"""Ingest CSV uploads as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from latelane.functions.columns import named_columns
from latelane.operators.frames import union_all
from latelane.plans.load import UPLOADED_FILES, load_uploads
from latelane.sources.releases import Release
from latelane.sources.schemas import SOURCES
from latelane.sources.uploads import ACCEPTED
from latelane.streaming.runner import start


def ingest_files(
    files_df: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append each new file's records to its source table exactly once. Invalid files are rejected."""
    return start(files_df, output, load_uploads, every)


def landing_summary(release: Release) -> DataFrame:
    """Count accepted files, rejected files and stored records for each source that has received a file."""
    record_dfs = (
        release[name].selectExpr(f"'{name}' AS source_name") for name in SOURCES
    )
    combined_df = union_all(
        [release[UPLOADED_FILES].select("source_name", "verdict"), *record_dfs]
    )
    return combined_df.groupBy("source_name").agg(
        *named_columns(
            accepted_files=f"count_if({ACCEPTED})",
            refused_files=f"count_if(NOT {ACCEPTED})",
            records="count_if(verdict IS NULL)",
        )
    )
