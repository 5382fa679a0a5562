"""Build and write the fact and component tables, and reconcile them against their sources."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Row

from latelane.operators.facts import parse_item_amounts
from latelane.operators.model import COMPONENTS, FACTS, Model, derive
from latelane.operators.quality import quality_warnings
from latelane.operators.reconciliation import reconcile_model
from latelane.session import run_in_parallel
from latelane.sources.parquet import ParquetFolder
from latelane.sources.releases import Draft, Release, create_draft
from latelane.sources.schemas import SOURCES


@dataclass(frozen=True)
class ModelCheckResult:
    # Rows returned by `reconciliation.reconcile_model`.
    checks: list[Row]
    warnings: dict[str, int]


def create_draft_from_tables(
    tables: ParquetFolder, output_path: str, copy: Collection[str] = ()
) -> Draft:
    """Create a draft release from existing Parquet sources. Tables not in `copy` are referenced in place."""
    draft = create_draft(tables.spark, output_path)

    def copy_table(name: str) -> None:
        draft.replace(
            name,
            parse_item_amounts(tables[name]) if name == "order_items" else tables[name],
        )

    for name in SOURCES:
        if name not in copy:
            draft.link(
                name, tables.path(name), dict.fromkeys(SOURCES[name].columns, "string")
            )
    run_in_parallel(tables.spark, (partial(copy_table, name) for name in copy))
    return draft


def write_model(
    draft: Draft, table_names: Collection[str] = (*FACTS, *COMPONENTS)
) -> None:
    """Write the order fact and the other named facts and components, each as soon as its upstream table is written.

    Facts are partitioned by purchase year and sorted by state within each file. Nearly every query filters on
    these columns, and Parquet statistics then allow data skipping by state without a shuffle to cluster the rows.
    """

    def write_with_dependents(name: str) -> None:
        df = derive(draft, name)
        if name in FACTS:
            draft.replace(
                name,
                df.sortWithinPartitions("purchase_year", "customer_state"),
                ["purchase_year"],
            )
        else:
            draft.replace(name, df)
        dependents = [
            dependent
            for dependent, component in COMPONENTS.items()
            if component.fact == name
        ]
        if name == "order_fact":
            dependents += [dependent for dependent in FACTS if dependent != name]
        run_in_parallel(
            draft.spark,
            (
                partial(write_with_dependents, dependent)
                for dependent in dependents
                if dependent in table_names
            ),
        )

    write_with_dependents("order_fact")


def check_model(draft: Draft) -> ModelCheckResult:
    """Reconcile the stored facts with their sources and count data quality warnings."""
    model = Model(draft)
    checks, warnings = run_in_parallel(
        draft.spark,
        [
            lambda: reconcile_model(model).collect(),
            lambda: quality_warnings(model).collect(),
        ],
    )
    return ModelCheckResult(checks, dict(warnings))


def publish_model(tables: ParquetFolder, output_path: str) -> Release:
    """Publish the three fact tables from Parquet sources, with reconciliation results and warnings as release notes.

    Unlike a full rebuild, this skips source validation and publishes even if reconciliation checks fail.
    """
    with create_draft_from_tables(tables, output_path) as draft:
        write_model(draft, FACTS)
        check_result = check_model(draft)
        draft.notes.update(
            checks=[check.asDict() for check in check_result.checks],
            warnings=check_result.warnings,
        )
        return draft.publish()
