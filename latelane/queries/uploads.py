"""Validation and ingestion of uploaded CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latelane.operators.frames import union_all
from latelane.plans.load import load_uploads
from latelane.session import new_work_dir
from latelane.sources import uploads
from latelane.sources.parquet import ParquetFolder
from latelane.sources.releases import create_draft
from latelane.sources.schemas import SOURCES


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file and report sources with no file."""
    return uploads.check_files(ParquetFolder(spark, data_dir)["csv_files"])


def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's size, record count and SHA-256 checksum, so a build can be traced to its inputs."""
    return uploads.manifest(
        uploads.judge_files(ParquetFolder(spark, data_dir)["csv_files"])
    )


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid files into their source tables, quarantine the rest, and return the loaded records."""
    draft = create_draft(spark, new_work_dir(spark, "uploads"))
    load_uploads(draft, ParquetFolder(spark, data_dir)["csv_files"])
    release = draft.publish()
    return union_all(
        release[name].selectExpr(
            f"'{name}' AS source_name",
            "file_name",
            f"array({', '.join(source.columns)}) AS fields",
        )
        for name, source in SOURCES.items()
    )
