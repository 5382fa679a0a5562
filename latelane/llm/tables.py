"""Input tables for the text operators, each stored as a `<name>.parquet` file or directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from latelane.llm.shipping import limit_arrow_batch_size


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a full Parquet table, and limit the session's Arrow batch size for processing in Python workers."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file on the submitting machine, under `folder` or, by default, $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
