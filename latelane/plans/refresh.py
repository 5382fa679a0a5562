"""Incrementally refresh a published build from the change feeds.

Each stored table is scanned once for the rows related to the batch's orders, and all later steps use those rows.
The affected orders' fact rows are recomputed and upserted. Components, row counts and warnings are adjusted by the
delta between those orders' new and previous contributions. Reports are then regenerated from the components.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from latelane.functions.columns import named_columns
from latelane.operators.facts import DETAIL_COLUMNS
from latelane.operators.frames import (
    null_safe_semi_join,
    union_all,
    null_safe_anti_join,
)
from latelane.operators.model import COMPONENTS, FACTS, Model, derive
from latelane.operators.quality import quality_warnings, require_checks_passed
from latelane.operators.reconciliation import (
    compare,
    compute_fact_metrics,
    aggregate_metrics,
)
from latelane.plans import feeds as feed_jobs
from latelane.plans.audit import AUDIT_FILE, refresh_audit
from latelane.plans.batch_joins import (
    lookup_keys,
    enable_runtime_filters,
    limit_broadcast_size,
)
from latelane.plans.exports import write_reports
from latelane.session import Stage, run_in_parallel, scratch
from latelane.sources.releases import (
    Draft,
    ReleaseNotFoundError,
    Release,
    create_draft_from_live,
)
from latelane.sources.schemas import SOURCES

# Maps each floating-point sum to its count column. The sum is reset when the count is zero to clear rounding error.
_FRACTIONAL_SUMS = {"days_sum": "eligible", "review_sum": "reviewed"}
_ORDER_KEYED_SOURCES = ("market_orders", "order_items", "order_reviews")


class _RefreshContext:
    """Source and fact rows of the affected orders, `before` and `after` the merge that wrote the `changed` rows."""

    def __init__(
        self,
        draft: Draft,
        related_rows: Mapping[str, DataFrame],
        changed: Mapping[str, DataFrame],
        stage: Stage,
    ):
        self.draft, self.stage = draft, stage
        order_id_dfs = [
            df.select("order_id")
            for name, df in changed.items()
            if name in _ORDER_KEYED_SOURCES
        ]
        if "customers" in changed:
            order_id_dfs.append(
                null_safe_semi_join(
                    related_rows["market_orders"],
                    changed["customers"].select("customer_id"),
                ).select("order_id")
            )
        self.touched = lookup_keys(union_all(order_id_dfs), stage)
        affected_dfs = run_in_parallel(
            draft.spark,
            (
                partial(stage, null_safe_semi_join(related_rows[name], self.touched))
                for name in _ORDER_KEYED_SOURCES
            ),
        )
        self.before = {**related_rows, **dict(zip(_ORDER_KEYED_SOURCES, affected_dfs))}
        self.after = dict(self.before)

        def apply_changes(name: str) -> None:
            key, changed_df = SOURCES[name].key, changed[name]
            unchanged_df = (
                null_safe_anti_join(self.before[name], changed_df.select(*key))
                if key
                else self.before[name]
            )
            self.after[name] = stage(unchanged_df.unionByName(changed_df))

        run_in_parallel(draft.spark, (partial(apply_changes, name) for name in changed))

    def _adjust_component(self, name: str) -> None:
        key = COMPONENTS[name].key
        fact_name = COMPONENTS[name].fact
        build_component = COMPONENTS[name].build
        additions_df = build_component(self.after[fact_name])
        measures = additions_df.columns[len(key) :]
        retractions_df = build_component(self.before[fact_name]).selectExpr(
            *key, *(f"-{measure} AS {measure}" for measure in measures)
        )
        delta_df = additions_df.unionByName(retractions_df)
        sum_exprs = {measure: f"sum({measure})" for measure in measures}
        for measure in sum_exprs.keys() & _FRACTIONAL_SUMS:
            sum_exprs[measure] = (
                f"if(sum({_FRACTIONAL_SUMS[measure]}) = 0, 0, sum({measure}))"
            )
        updated_df = (
            self.draft.lookup(name, delta_df.select(*key))
            .unionByName(delta_df)
            .groupBy(*key)
            .agg(*named_columns(**sum_exprs))
        )
        # The first measure is the group's row count, so this filter drops empty groups.
        self.draft.upsert(
            name, updated_df.filter(f"{measures[0]} > 0"), key, removed=retractions_df
        )

    def update_fact(self, name: str) -> None:
        """Replace the affected orders' rows in a fact table, then update its downstream tables."""
        draft = self.draft
        previous_df = self.draft.lookup(name, self.touched).drop(*DETAIL_COLUMNS)
        self.before[name], recomputed_df = run_in_parallel(
            draft.spark,
            [
                partial(self.stage, previous_df),
                partial(derive, Model(draft, **self.after), name),
            ],
        )
        self.after[name] = draft.upsert(
            name, recomputed_df, FACTS[name].key, removed=self.before[name]
        )
        downstream = {
            table: self._adjust_component
            for table, component in COMPONENTS.items()
            if component.fact == name
        }
        if name == "order_fact":
            downstream |= {table: self.update_fact for table in FACTS if table != name}
        run_in_parallel(
            draft.spark,
            (
                partial(update, table)
                for table, update in downstream.items()
                if table in draft
            ),
        )

    def checks(self, stored_order_count: int) -> DataFrame:
        """Reconcile the affected orders' grain and sales, and check that monthly counts sum to the total order count.

        The rows of all other orders are unchanged and were reconciled when they were written.
        """
        orders_before = self.before["market_orders"]
        orders_after = self.after["market_orders"]
        model = {
            **self.after,
            "order_items": null_safe_semi_join(
                self.after["order_items"], orders_after.select("order_id")
            ),
        }
        if AUDIT_FILE not in self.draft.files:
            # Unvalidated sources may contain items with unknown products, which have no category.
            model.pop("category_fact", None)
        metric_dfs = [
            *compute_fact_metrics(model),
            aggregate_metrics("expected", orders_before, stored_order_grain="count(*)"),
            aggregate_metrics(
                "actual", self.before["order_fact"], stored_order_grain="count(*)"
            ),
        ]
        if "monthly_components" in self.draft:
            metric_dfs += [
                aggregate_metrics(
                    "expected",
                    orders_before,
                    monthly_orders=f"{stored_order_count} - count(*)",
                ),
                aggregate_metrics("expected", orders_after, monthly_orders="count(*)"),
                aggregate_metrics(
                    "actual",
                    self.draft["monthly_components"],
                    monthly_orders="sum(orders)",
                ),
            ]
        return compare(*metric_dfs)

    def growth(self) -> dict[str, int]:
        """Return the net change in row count per source and, if the build is audited, per warning type."""
        delta_dfs = []
        for sign, tables in (1, self.after), (-1, self.before):
            delta_dfs += [
                tables[name].selectExpr(f"'{name}'", f"{sign}L")
                for name in (*_ORDER_KEYED_SOURCES, "customers")
            ]
            if AUDIT_FILE in self.draft.files:
                delta_dfs.append(
                    quality_warnings(tables).selectExpr("warning", f"{sign} * records")
                )
        return dict(
            union_all(df.toDF("name", "gain") for df in delta_dfs)
            .groupBy("name")
            .sum()
            .collect()
        )


def _refresh_model(context: _RefreshContext, stored_order_count: int) -> None:
    draft = context.draft
    context.update_fact("order_fact")
    tasks = [lambda: context.checks(stored_order_count).collect(), context.growth]
    if "reports/summary" in draft.files:
        tasks.append(partial(write_reports, draft, Model(draft)))
    check_results, count_deltas, *_ = run_in_parallel(draft.spark, tasks)
    require_checks_passed("Reconciling the refresh", check_results)
    draft.notes["orders"] = stored_order_count + count_deltas.get("market_orders", 0)
    if AUDIT_FILE in draft.files:
        refresh_audit(draft, count_deltas)


def _apply_messages(
    draft: Draft, messages: Mapping[str, DataFrame], batch: str | None, stage: Stage
) -> None:
    stored_orders = draft["market_orders"]
    fetch_related = (
        feed_jobs.rows_around if "order_fact" in draft else feed_jobs.keys_around
    )
    related_rows = fetch_related(draft, messages, stage)
    accepted = feed_jobs.write_accepted_messages(draft, related_rows, messages, batch)

    def merge_accepted() -> None:
        changed = feed_jobs.merge_sources(draft, related_rows, accepted)
        if "order_fact" in draft:
            stored_order_count = draft.notes.get("orders") or stored_orders.count()
            _refresh_model(
                _RefreshContext(draft, related_rows, changed, stage), stored_order_count
            )

    def quarantine_rejected(feed: str) -> None:
        feed_jobs.update_quarantine(
            draft,
            {
                feed: feed_jobs.get_rejected_messages(
                    messages[feed], accepted[feed], stage
                )
            },
            accepted,
        )

    run_in_parallel(
        draft.spark,
        [merge_accepted, *(partial(quarantine_rejected, feed) for feed in messages)],
    )


def apply_feeds(
    spark: SparkSession,
    output: str,
    feeds: Mapping[str, DataFrame],
    batch: str | None = None,
) -> Release:
    """Apply a batch of messages, keyed by feed name, to the live release in `output` and publish a new release.

    The quarantine tables, sources and any facts, components, reports and audit record in the release are updated
    atomically. Batches may overlap or arrive out of order: a child that arrives before its parent is quarantined,
    then merged with the batch that contains the parent. Merged messages are tagged with `batch`, or with the
    release number if no batch name is given.
    """
    with create_draft_from_live(spark, output) as draft, scratch(
        spark
    ) as stage, limit_broadcast_size(spark):
        if "market_orders" not in draft:
            raise ReleaseNotFoundError(
                f"{output} holds no sources to apply messages to."
            )
        feed_jobs.add_merge_columns(draft)
        messages = feed_jobs.get_pending_messages(draft, feeds, stage)
        if messages:
            with enable_runtime_filters(
                spark,
                union_all(df.select("message_id") for df in messages.values()).count(),
            ):
                _apply_messages(draft, messages, batch, stage)
        return draft.publish()
