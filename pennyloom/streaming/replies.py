"""Streaming jobs that reply to incoming chat questions.

Each micro-batch calls ``read_ledger`` again, so a long-running stream answers from the latest data. Events are
deduplicated against the outbox, so redeliveries and replayed batches add no rows. The outbox is
partitioned by event date, and each batch reads and writes only its own date partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pennyloom.assistant.conversations import CONVERSATION_KEYS, extract_questions
from pennyloom.assistant.dialogs import QUESTION_COLUMNS, last_questions
from pennyloom.assistant.free_questions import answer_questions
from pennyloom.assistant.last_transaction import answer_requests, payee_requests
from pennyloom.functions.dates import utc_date
from pennyloom.sources.keyed import by_day, partition_by_hash
from pennyloom.sources.published import CommitMetadata
from pennyloom.sources.scratch import materialize, temporary_results
from pennyloom.sources.warehouse import Warehouse
from pennyloom.streaming.batches import start

OUTBOX = "reply_outbox"
CHAT_OUTBOX = "chat_outbox"
CHAT_MEMORY = "chat_memory"


def reply_to_requests(
    events: DataFrame,
    read_ledger: Callable[[], DataFrame],
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Append one reply to the outbox for each last-transaction question, as of the UTC date it was asked."""
    requests = payee_requests(extract_questions(events), "text").select(
        "event_id",
        "budget_id",
        utc_date("event_time").alias("asked_on"),
        "conversation_key",
        "payee_text",
    )
    outbox = warehouse.table(OUTBOX, by_day(col("asked_on")))

    def process_batch(batch_df: DataFrame, _: CommitMetadata) -> None:
        with temporary_results(warehouse.spark):
            outbox.append(
                answer_requests(
                    read_ledger(), outbox.unknown(batch_df.distinct(), ["event_id"])
                )
            )

    return start(requests, warehouse, OUTBOX, process_batch, every)


def reply_to_questions(
    events: DataFrame,
    read_ledger: Callable[[], DataFrame],
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Append a reply to the chat outbox for each question, using its conversation history as context.

    Each conversation's latest questions are persisted, so follow-ups like "and the month before?" work after a restart.
    If a conversation arrives in order, its replies match those of ``answer_questions``. A late question uses the stored
    questions that precede it as context, and never changes a reply that has already been emitted.
    """
    outbox = warehouse.table(CHAT_OUTBOX, by_day(utc_date("event_time")))
    history_table = warehouse.keyed_table(
        CHAT_MEMORY, CONVERSATION_KEYS, partition_by_hash(*CONVERSATION_KEYS)
    )

    def process_batch(batch_df: DataFrame, _: CommitMetadata) -> None:
        with temporary_results(warehouse.spark):
            incoming_df = materialize(
                batch_df.select(*QUESTION_COLUMNS).distinct(),
                "arrived",
                warehouse.spark,
            )
            history_table.create(incoming_df.schema)
            unanswered_df = materialize(
                outbox.unknown(incoming_df, ["event_id"]), "unanswered"
            )
            if not (outbox.exists() and unanswered_df.isEmpty()):
                history_df = history_table.find(
                    unanswered_df, history_table.partitions_of(unanswered_df)
                ).select(*QUESTION_COLUMNS)
                outbox.append(
                    answer_questions(
                        read_ledger(),
                        unanswered_df,
                        materialize(history_df, "remembered"),
                    )
                )
            history_table.merge(incoming_df, last_questions)

    return start(
        extract_questions(events), warehouse, CHAT_OUTBOX, process_batch, every
    )
