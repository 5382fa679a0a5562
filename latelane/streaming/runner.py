"""Run streaming queries that publish one release per micro-batch.

Each micro-batch updates all of a job's tables atomically. Replaying a batch after a restart is idempotent,
and a stream that loses its checkpoint reprocesses its feed and produces the same tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from latelane.session import scratch
from latelane.sources.releases import Draft, create_draft_from_live

BatchHandler = Callable[[Draft, DataFrame], None]


def _run(writer: DataStreamWriter, output: str, every: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", f"{output}/checkpoint")
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def start(
    stream_df: DataFrame, output: str, handler: BatchHandler, every: str | None = None
) -> StreamingQuery:
    """Start a query that calls `handler` with a draft and each micro-batch. It must deduplicate replayed rows.

    With a trigger interval `every`, such as '5 minutes', the query runs until stopped. Otherwise it processes the
    available data and terminates. In both cases it resumes from the checkpoint under `output`.
    """

    def publish_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with create_draft_from_live(batch_df.sparkSession, output) as draft:
            handler(draft, batch_df)
            draft.publish()

    return _run(stream_df.writeStream.foreachBatch(publish_batch), output, every)


def start_update_stream(
    updates_df: DataFrame, output: str, handler: BatchHandler, every: str | None = None
) -> StreamingQuery:
    """Like `start`, for a stateful stream in update mode. The micro-batch ID is stored in `notes["batch"]`.

    Each batch is applied once. Batch 0 means the state starts empty, so running totals over its updates must reset.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with create_draft_from_live(batch_df.sparkSession, output) as draft, scratch(
            batch_df.sparkSession
        ) as materialize:
            # State is only committed when the batch is consumed, so materialize replayed batches too.
            changes_df = materialize(batch_df)
            if batch_id == 0 or batch_id != draft.notes.get("batch"):
                draft.notes["batch"] = batch_id
                handler(draft, changes_df)
                draft.publish()

    return _run(
        updates_df.writeStream.outputMode("update").foreachBatch(publish_batch),
        output,
        every,
    )


def day_range_filter(batch_df: DataFrame, margin_days: int = 0) -> Column:
    """Return a predicate limiting `day` to its range in `batch_df`, extended by `margin_days` on each side.

    The bounds are literals, so predicate pushdown lets Parquet skip the data for other days.
    """
    min_day, max_day = batch_df.selectExpr(
        "unix_date(min(day))", "unix_date(max(day))"
    ).first()
    if min_day is None:
        return lit(False)
    return expr(
        f"day BETWEEN date_from_unix_date({min_day - margin_days}) AND date_from_unix_date({max_day + margin_days})"
    )
