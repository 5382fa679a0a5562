"""Many-to-one joins on skewed keys, where one customer, product, seller or other key has a large share of the rows.

Adaptive query execution detects skew by shuffle size in bytes, and rows with the same key compress so
well that tens of millions of them can go undetected. Key frequencies are therefore counted over the whole
column first, and hot keys are salted. The choice of salted keys affects only performance, never the join result.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lit, pmod, sequence, when

# A key is hot if it would fill half a shuffle partition by itself and has at least HOT_ROWS rows.
HOT_ROWS, MOST_HOT_KEYS = 1000, 1000
# Sketch counters per candidate hot key. More counters give more accurate counts.
COUNTERS_PER_KEY = 16
SALTS_PER_PARTITION = 16


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_keys(table: DataFrame, column: str) -> dict[Hashable, float]:
    """Map each hot key in a string or numeric column, including null, to its fraction of the rows.

    Uses a fixed-size frequent-items sketch over all rows, which avoids shuffling by key.
    """
    max_keys = min(2 * _get_shuffle_partitions(table), MOST_HOT_KEYS)
    [(frequent_items, row_count)] = table.selectExpr(
        f"approx_top_k({column}, {max_keys}, {COUNTERS_PER_KEY * max_keys})", "count(*)"
    ).collect()
    return {
        key: count / row_count
        for key, count in frequent_items
        if count >= max(HOT_ROWS, row_count / max_keys)
    }


def hot_keys_for_join(
    table: DataFrame, column: str, parent: DataFrame
) -> dict[Hashable, float]:
    """Like `hot_keys`, but skip the scan and return no keys if Spark would broadcast `parent` instead of shuffling."""
    explain_query = f"EXPLAIN SELECT * FROM range({10**12}) huge JOIN {{parent}} ON huge.id = hash({parent.columns[0]})"
    [(plan,)] = table.sparkSession.sql(explain_query, parent=parent).collect()
    return (
        {}
        if plan.split("Join")[0].endswith("BroadcastHash")
        else hot_keys(table, column)
    )


def salted_join(
    many: DataFrame,
    one: DataFrame,
    key: str,
    how: str,
    hot_key_fractions: Mapping[Hashable, float],
    spread_by: Sequence[str],
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys by a hash of `spread_by` to distribute them across tasks.

    Only rows of `one` that have a hot key are replicated, each in proportion to its key's frequency.
    """
    if not hot_key_fractions:
        return many.join(one, [key, *also_on], how)
    total_salts = SALTS_PER_PARTITION * _get_shuffle_partitions(many)
    salts_per_key = {
        value: math.ceil(fraction * total_salts)
        for value, fraction in hot_key_fractions.items()
    }
    num_salts = when(col(key).isNull(), salts_per_key.pop(None, 1))
    if salts_per_key:
        lookup = create_map(
            *(lit(item) for entry in salts_per_key.items() for item in entry)
        )
        num_salts = num_salts.when(col(key).isin(list(salts_per_key)), lookup[col(key)])
    num_salts = num_salts.otherwise(1)
    salted_df = many.withColumn("_salt", pmod(F.hash(*spread_by), num_salts))
    replicated_df = one.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [key, *also_on, "_salt"], how).drop("_salt")


def auto_salted_join(
    many: DataFrame,
    one: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Run `salted_join` with hot keys detected from `many`, which is scanned twice and so should be materialized."""
    return salted_join(
        many, one, key, how, hot_keys(many, key), spread_by or many.columns
    )
