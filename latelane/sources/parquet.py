"""Parquet input tables, each stored as a `<name>.parquet` file or directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from latelane.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class ParquetFolder:
    """Lazy reader for the source, feed and upload tables in a directory, using their declared schemas."""

    spark: SparkSession
    folder: str

    def __contains__(self, name: str) -> bool:
        return name in SCHEMAS

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read the table as a file stream, including files that arrive later."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # Use a glob so the path can be either a single file or a directory.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
