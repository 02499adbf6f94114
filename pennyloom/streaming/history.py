"""Maintain each conversation's recent history from a message stream.

State is stored in a table that never exceeds the history limit for any conversation. A micro-batch rewrites only the
files containing the conversations it updates. Conversations are never evicted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pennyloom.assistant.conversations import (
    CONVERSATION_KEYS,
    HISTORY_LENGTH,
    select_history_columns,
    get_latest_messages,
)
from pennyloom.sources.keyed import partition_by_hash
from pennyloom.sources.published import CommitMetadata
from pennyloom.sources.scratch import cached
from pennyloom.sources.warehouse import Warehouse
from pennyloom.streaming.batches import start

HISTORY_TABLE = "conversation_history"


def remember_messages(
    messages: DataFrame,
    warehouse: Warehouse,
    length: int = HISTORY_LENGTH,
    every: str | None = None,
) -> StreamingQuery:
    """Store the latest ``length`` messages of each conversation for ``read_history``.

    Late messages are inserted in order, or dropped if too old. Redelivered messages have no effect.
    """
    table = warehouse.keyed_table(
        HISTORY_TABLE, CONVERSATION_KEYS, partition_by_hash(*CONVERSATION_KEYS)
    )

    def merge_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        if not table.has_stamp(metadata):
            with cached(batch_df):
                table.merge(
                    batch_df,
                    lambda combined_df: get_latest_messages(combined_df, length),
                    metadata,
                )

    return start(messages, warehouse, HISTORY_TABLE, merge_batch, every)


def read_history(warehouse: Warehouse) -> DataFrame:
    """Return the current history of every conversation, in the same format as ``recent_history``."""
    return select_history_columns(warehouse.table(HISTORY_TABLE).read())
