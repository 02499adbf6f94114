"""Shared ``foreachBatch`` setup for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pennyloom.sources.published import CommitMetadata
from pennyloom.sources.warehouse import Warehouse


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: Callable[[DataFrame, CommitMetadata], None],
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls ``handler`` on each micro-batch.

    ``every`` is the trigger interval (e.g. ``"1 minute"``). If None, the query processes all available data and stops.

    Checkpoints are stored in the warehouse alongside the related tables. After an interruption, Spark replays the last
    batch with the same commit metadata, so a handler must either be idempotent or write with that metadata.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: handler(batch_df, {name: str(batch_id)})
        )
        .option("checkpointLocation", warehouse.progress(name))
        .trigger(**trigger)
        .start()
    )
