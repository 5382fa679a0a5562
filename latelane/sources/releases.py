"""Atomic publishing of multiple outputs on a plain file system.

Spark commits one directory at a time, but a build's tables and reports must go live together. Each job
therefore writes to its own run directory and commits by adding a small manifest that lists the live outputs:

    <output>/runs/<time>-<id>/<name>/...    immutable once written
    <output>/releases/0000000007.json       manifest; the highest number is the live release
    <output>/releases/latest                a recent release number, so readers need not list all manifests
    <output>/reports/<name>.csv             copies of the live reports at stable paths

A job that is rejected or interrupted adds no manifest, so readers never see its output, and it deletes its own
run directory on exit. No job deletes data written by another run.
"""

from __future__ import annotations

import dataclasses
import itertools
import json
import uuid
from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime, timezone
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from latelane.operators.frames import union_all
from latelane.session import PARQUET_CODEC, run_in_parallel
from latelane.sources.files import FileSystem
from latelane.sources.stored_table import REMOVED, VERSION, StoredTable

# Compact a table once it has more parts (directories) than this.
MAX_PARTS = 16
COMPACTED_FILE_BYTES = 64 << 20
_LATEST = "releases/latest"


class ReleaseNotFoundError(LookupError):
    """The output directory contains no published release."""


class PublishConflictError(RuntimeError):
    """Another job published to the same output directory first."""


class Release:
    """The tables, file outputs and metadata (`notes`) published atomically by one job."""

    def __init__(self, spark: SparkSession, output: str, listing: dict[str, Any]):
        self.spark = spark
        self.output = output.rstrip("/")
        self.number: int = listing["number"]
        self.files: dict[str, str] = {
            name: self._resolve(path) for name, path in listing.get("files", {}).items()
        }
        self.notes: dict[str, Any] = listing.get("notes", {})
        self.tables = {
            name: StoredTable(**table).with_parts(
                [self._resolve(part) for part in table["parts"]]
            )
            for name, table in listing.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name].read(self.spark)

    def lookup(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Semi-join a table with the distinct keys in `keys_df`, on all columns of `keys_df`."""
        return self.tables[name].lookup(keys_df)

    def runs_in_use(self) -> list[str]:
        """Return the run directories referenced by this release, regardless of age."""
        prefix = f"{self.output}/runs/"
        paths = itertools.chain(
            self.files.values(), *(table.parts for table in self.tables.values())
        )
        return sorted(
            {
                prefix + path.removeprefix(prefix).split("/")[0]
                for path in paths
                if path.startswith(prefix)
            }
        )

    def unused_runs(self) -> list[str]:
        """Return superseded or orphaned run directories. They are safe to delete once no job or reader is active."""
        names = FileSystem(self.spark, self.output).names(f"{self.output}/runs")
        return sorted(
            {f"{self.output}/runs/{name}" for name in names} - set(self.runs_in_use())
        )

    def _resolve(self, path: str) -> str:
        return f"{self.output}/{path}" if path.startswith("runs/") else path

    def _listing(self) -> dict[str, Any]:
        """Build the manifest that `__init__` reads. Paths are relative so the output can be moved or copied."""

        def to_relative(path: str) -> str:
            return (
                path.removeprefix(f"{self.output}/")
                if path.startswith(f"{self.output}/runs/")
                else path
            )

        tables = {
            name: table.with_parts(list(map(to_relative, table.parts)))
            for name, table in self.tables.items()
        }
        return {
            "number": self.number,
            "tables": {
                name: dataclasses.asdict(table) for name, table in tables.items()
            },
            "files": {name: to_relative(path) for name, path in self.files.items()},
            "notes": self.notes,
        }


class Draft(Release):
    """An uncommitted release. It can be read like a release, but is visible only to the job writing it.

    Each write returns its rows read back from storage, so later steps do not recompute them. As a context
    manager, the draft is discarded on exit unless it has been published.
    """

    def __init__(self, spark: SparkSession, output: str, previous: dict[str, Any]):
        super().__init__(spark, output, {**previous, "number": previous["number"] + 1})
        self._run = f"{self.output}/runs/{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:12]}"
        self._writes = itertools.count()
        self._copies: dict[str, str] = {}
        self._may_be_live = False

    def __enter__(self) -> Draft:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        if not self._may_be_live:
            FileSystem(self.spark, self.output).remove(self._run)

    def new_file(self, name: str, also_at: str | None = None) -> str:
        """Register a file output, such as a report, and return its path. It replaces any output of the same name.

        If `also_at` is set, publishing also concatenates its part files into `<output>/<also_at>`.
        """
        self.files[name] = f"{self._run}/{name}"
        if also_at:
            self._copies[also_at] = self.files[name]
        return self.files[name]

    def link(self, name: str, path: str, columns: dict[str, str]) -> None:
        """Register an external Parquet table without copying it. Its owner must not modify it."""
        self.tables[name] = StoredTable(
            columns, [FileSystem(self.spark, path).absolute(path)]
        )

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with `rows`."""
        self.tables[name] = StoredTable(
            dict(rows.dtypes), [self._write(name, rows, partition_by)], partition_by
        )
        return self[name]

    def append(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows to an unkeyed table, creating it with the given partitioning if it does not exist."""
        return (
            self._extend(name, rows, key=())
            if name in self
            else self.replace(name, rows, partition_by)
        )

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        removed: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert `rows`, which must be unique by key, and delete the keys in `removed` that are not in `rows`."""
        if name not in self:
            return self.replace(name, rows)
        if removed is not None:
            rows = union_all([rows, removed.selectExpr(*key, f"true AS {REMOVED}")])
        version = (self.number << 32) + next(self._writes)
        return self._extend(name, rows.selectExpr("*", f"{version}L AS {VERSION}"), key)

    def set_columns(self, name: str, columns: dict[str, str]) -> None:
        """Change a table's schema without rewriting its data. New columns are null in existing rows."""
        self.tables[name] = dataclasses.replace(self.tables[name], columns=columns)

    def publish(self) -> Release:
        """Atomically commit all writes as the new live release."""
        fs = FileSystem(self.spark, self.output)
        manifest = self._listing()
        staged_path = f"{self._run}/release.json"
        for name, parts_dir in self._copies.items():
            fs.join_parts(
                parts_dir, f"{self._run}/copies/{name}", headed=name.endswith(".csv")
            )
        fs.write_text(f"{self._run}/copies/{_LATEST}", str(self.number))
        fs.write_text(staged_path, json.dumps(manifest))
        # If the rename is interrupted its outcome is unknown, so the run directory must be kept.
        self._may_be_live = True
        self._may_be_live = fs.rename_if_absent(
            staged_path, _manifest_path(self.output, self.number)
        )
        if not self._may_be_live:
            raise PublishConflictError(
                f"Release {self.number} of {self.output} was published by another job."
            )
        for name in (*self._copies, _LATEST):
            fs.supersede(f"{self._run}/copies/{name}", f"{self.output}/{name}")
        return Release(self.spark, self.output, manifest)

    def _write(self, name: str, rows: DataFrame, partition_by: Sequence[str]) -> str:
        part = f"{self._run}/{name}/{next(self._writes)}"
        rows.write.parquet(
            part, partitionBy=list(partition_by) or None, compression=PARQUET_CODEC
        )
        return part

    def _extend(self, name: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        table = self.tables[name]
        part = self._write(name, rows, table.partition_by)
        table = dataclasses.replace(table, key=key, parts=[*table.parts, part])
        self.tables[name] = (
            self._compacted(name, table) if len(table.parts) > MAX_PARTS else table
        )
        return table.with_parts([part]).history(self.spark)

    def _compacted(self, name: str, table: StoredTable) -> StoredTable:
        """Compact the deltas into one part, or rewrite the whole table once they reach the size of the base part."""
        base_size, *delta_sizes = (
            FileSystem(self.spark, part).size(part) for part in table.parts
        )
        retained_parts = table.parts[:1] if base_size > sum(delta_sizes) else []
        df = (
            table.with_parts(table.parts[1:]).net_changes(self.spark)
            if retained_parts
            else table.read(self.spark)
        )
        # Unlike a shuffle, coalescing adjacent partitions keeps rows that arrived together in the same file.
        df = df.coalesce(sum(delta_sizes) // COMPACTED_FILE_BYTES + 1)
        return table.with_parts(
            [*retained_parts, self._write(name, df, table.partition_by)]
        )


def _manifest_path(output: str, number: int) -> str:
    return f"{output}/releases/{number:010d}.json"


def _read_live_manifest(spark: SparkSession, output: str) -> dict[str, Any]:
    fs = FileSystem(spark, output)
    latest_path = f"{output}/{_LATEST}"
    number = 0
    # The number is only a hint, so ignore read failures while the file is being replaced.
    with suppress(Py4JJavaError):
        number = int(fs.read_text(latest_path)) if fs.exists(latest_path) else 0
    while fs.exists(_manifest_path(output, number + 1)):
        number += 1
    return (
        json.loads(fs.read_text(_manifest_path(output, number)))
        if number
        else {"number": 0}
    )


def get_live_release(spark: SparkSession, output: str) -> Release:
    """Return the latest release published to `output`. It remains readable while newer ones are written."""
    manifest = _read_live_manifest(spark, output)
    if not manifest["number"]:
        raise ReleaseNotFoundError(f"Nothing has been published to {output}.")
    return Release(spark, output, manifest)


def create_draft(spark: SparkSession, output: str) -> Draft:
    """Create an empty draft that replaces the live release when published."""
    return Draft(
        spark, output, {"number": _read_live_manifest(spark, output)["number"]}
    )


def create_draft_from_live(spark: SparkSession, output: str) -> Draft:
    """Create a draft based on the live release, or an empty draft if there is none."""
    return Draft(spark, output, _read_live_manifest(spark, output))


def publish_tables(spark: SparkSession, output: str, **tables: DataFrame) -> Release:
    """Write the given tables and publish them atomically."""
    with create_draft(spark, output) as draft:
        run_in_parallel(
            spark, (partial(draft.replace, name, df) for name, df in tables.items())
        )
        return draft.publish()
