"""A merge-on-read table stored as Parquet directories (parts), oldest first, so updates write only changed rows.

An unkeyed table is the union of its parts. In a keyed table, the parts after the base form a change log: the
highest version of each key wins, and a tombstone (a row flagged as removed) deletes its key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from latelane.functions.columns import quoted
from latelane.operators.frames import (
    get_latest_per_key,
    null_safe_semi_join,
    union_all,
    null_safe_anti_join,
)

VERSION, REMOVED = "_version", "_removed"


@dataclass(frozen=True)
class StoredTable:
    # Column -> Spark SQL type. Columns missing from a part are read as null; unlisted columns are ignored.
    columns: dict[str, str]
    parts: Sequence[str]
    partition_by: Sequence[str] = ()
    key: Sequence[str] = ()

    def with_parts(self, parts: Sequence[str]) -> StoredTable:
        return replace(self, parts=parts)

    def narrowed(self, column_names: Sequence[str]) -> StoredTable:
        """Project the table to `column_names`, which must include its key."""
        return replace(
            self,
            columns={
                name: dtype
                for name, dtype in self.columns.items()
                if name in column_names
            },
        )

    def read(self, spark: SparkSession) -> DataFrame:
        if len(self.parts) == 1 or not self.key:
            return self._scan(spark, self.parts, self.columns)
        # The base part holds nearly all rows, so it is only filtered, never regrouped by key.
        changes_df = self.with_parts(self.parts[1:])._log(spark)
        unchanged_df = null_safe_anti_join(
            self._scan(spark, self.parts[:1], self.columns),
            changes_df.selectExpr(*self.key),
        )
        return unchanged_df.unionByName(_drop_tombstones(self._newest(changes_df)))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Semi-join the table with `keys_df`, on all columns of `keys_df`."""
        if len(self.parts) > 1 and set(keys_df.columns) <= set(self.key):
            return _drop_tombstones(
                self._newest(
                    null_safe_semi_join(self._log(keys_df.sparkSession), keys_df)
                )
            )
        return null_safe_semi_join(self.read(keys_df.sparkSession), keys_df)

    def history(self, spark: SparkSession) -> DataFrame:
        """Return the rows of all parts, including superseded versions. Cheaper to scan than the merged table."""
        return _drop_tombstones(self._log(spark))

    def net_changes(self, spark: SparkSession) -> DataFrame:
        """Collapse all parts into one equivalent set of rows and tombstones."""
        return self._newest(self._log(spark)) if self.key else self.read(spark)

    def _scan(
        self, spark: SparkSession, parts: Sequence[str], columns: dict[str, str]
    ) -> DataFrame:
        reader = spark.read.schema(
            ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())
        )
        if not self.partition_by:
            return reader.parquet(*parts)
        # Spark's partition discovery supports only one root path at a time.
        return union_all(
            reader.parquet(part).selectExpr(*map(quoted, columns)) for part in parts
        )

    def _log(self, spark: SparkSession) -> DataFrame:
        return self._scan(
            spark, self.parts, {**self.columns, VERSION: "bigint", REMOVED: "boolean"}
        )

    def _newest(self, changelog_df: DataFrame) -> DataFrame:
        return get_latest_per_key(
            changelog_df, self.key, [VERSION, f"{REMOVED} IS NULL"]
        )


def _drop_tombstones(changelog_df: DataFrame) -> DataFrame:
    return changelog_df.filter(f"{REMOVED} IS NULL").drop(VERSION, REMOVED)
