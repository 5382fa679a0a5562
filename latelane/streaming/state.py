"""Track the latest message per key in Spark's state store.

Messages may arrive arbitrarily late, so there is no watermark and keys are never evicted. With RocksDB, which
`create_session` configures, state is stored on disk and each micro-batch accesses only the keys it contains.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, struct, to_json
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from latelane.functions.columns import named_columns
from latelane.functions.measures import total
from latelane.operators.frames import union_all
from latelane.sources.releases import Draft

# Extra key column that is null for valid messages and gives each rejected message its own state key.
REJECTED_ID = "refused_id"
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def add_rejection_columns(
    messages_df: DataFrame, reason_expr: str, columns: Sequence[str]
) -> DataFrame:
    """Add REJECTED_ID and a `refused` struct to carry a rejected message's `columns` and reason through the state."""
    flagged_df = messages_df.selectExpr("*", f"{reason_expr} AS reason")
    rejection_exprs = {
        REJECTED_ID: "message_id",
        "refused": f"struct({', '.join(columns)}, reason)",
    }
    return flagged_df.select(
        *messages_df.columns,
        *named_columns(
            **{
                name: f"nvl2(reason, {sql}, NULL)"
                for name, sql in rejection_exprs.items()
            }
        ),
    )


def set_aside(draft: Draft, changed: DataFrame) -> None:
    """Upsert rejected messages into `quarantine` with their original values and rejection reason."""
    draft.upsert(
        "quarantine",
        changed.where("refused IS NOT NULL").select("refused.*"),
        ["message_id"],
    )


def track_revisions(messages_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """When a key's latest message changes, emit it as `current` with the previous one as `replaced`.

    A streaming aggregation does not expose its previous value, which is needed to retract it from the totals.
    """

    def update_state(
        _key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = state.getOption
        latest = max(
            max(zip(*(pdf[name].tolist() for name in ("changed", "number", "message"))))
            for pdf in pdf_iter
        )
        if previous is None or latest[:2] > previous[:2]:
            state.update(latest)
            yield pd.DataFrame(
                [(latest[2], previous and previous[2])], columns=["current", "replaced"]
            )

    # Strings are cheapest to pass through pandas, and timestamps in this format sort chronologically.
    serialized_df = messages_df.select(
        to_json(struct(*key)).alias("key"),
        *named_columns(changed="string(changed_at)", number="message_id"),
        to_json(struct("*"), _JSON_TIMESTAMP_OPTIONS).alias("message"),
    )
    revisions_df = serialized_df.groupBy("key").applyInPandasWithState(
        update_state,
        "current string, replaced string",
        "changed string, number long, message string",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return revisions_df.select(
        [
            from_json(name, messages_df.schema, _JSON_TIMESTAMP_OPTIONS).alias(name)
            for name in revisions_df.columns
        ]
    )


def aggregate_deltas(
    additions: Iterable[DataFrame],
    retractions: Iterable[DataFrame],
    group_column: str,
    measures: Sequence[str],
) -> DataFrame:
    """Sum `measures` by `group_column` over `additions`, subtracting `retractions`."""
    delta_dfs = [df.select(group_column, *measures) for df in additions]
    delta_dfs += [
        df.select(
            group_column, *named_columns(**{name: f"-{name}" for name in measures})
        )
        for df in retractions
    ]
    return (
        union_all(delta_dfs)
        .groupBy(group_column)
        .agg(*named_columns(**{name: total(name) for name in measures}))
    )
