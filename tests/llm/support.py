"""Test data builders for the text operators. All text is generated from random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ka lo mi ne ru sa té vo zu bri dal fen gor hus".split()


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, clashing: str = ""
) -> DataFrame:
    """Create a DataFrame from zero or more rows, adding a string column per name in `clashing` to test collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    return df.select("*", *(lit("other").alias(name) for name in clashing.split()))


def documents(
    spark: SparkSession, rows: Iterable[Sequence], clashing: str = ""
) -> DataFrame:
    return table(spark, rows, "doc_id long, text string", clashing)


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))
