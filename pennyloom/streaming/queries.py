"""Entry points that run each stream over all available data in a snapshot folder and return its output table.

Without ``warehouse_dir``, a stream starts from scratch in a new warehouse. Reusing a ``warehouse_dir`` resumes from the
checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pennyloom.plans import maintenance
from pennyloom.sources.dataset import FILES_PER_BATCH, Dataset
from pennyloom.sources.warehouse import Warehouse
from pennyloom.streaming import history, ledger, replies


def ingest_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest all responses, each in its own load mode, and return the stored ledger."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.ledger.start_from(data.ledger)
    ledger.ingest_responses(
        data.stream("api_responses", files_per_batch), warehouse
    ).awaitTermination()
    return warehouse.ledger.read()


def late_records_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count on-time, late, future-dated and invalid feed records per budget and fetch date.

    Late records, which an incremental load would skip, are saved for the next full refresh.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    ledger.watch_late_records(
        data.stream("feed_records", files_per_batch), warehouse
    ).awaitTermination()
    return warehouse.table(ledger.ARRIVAL_COUNTS).read()


def monthly_savings_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Process the entire feed and return the savings report."""
    data = Dataset(spark, data_dir)
    report = maintenance.savings_report(
        Warehouse(spark, warehouse_dir), data.ledger, data.payee_rules
    )
    ledger.follow_feed(
        data.stream("feed_records", files_per_batch), report
    ).awaitTermination()
    return report.read()


def account_activity_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Process the entire feed and return each account's settled balance, pending balance and last activity."""
    data = Dataset(spark, data_dir)
    report = maintenance.balances_report(Warehouse(spark, warehouse_dir), data.ledger)
    ledger.follow_feed(
        data.stream("feed_records", files_per_batch), report
    ).awaitTermination()
    return report.read()


def history_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Process all chat messages and return the latest 20 per conversation."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    history.remember_messages(
        data.stream("chat_messages", files_per_batch), warehouse
    ).awaitTermination()
    return history.read_history(warehouse)


def last_transaction_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Process all chat events and return the outbox of replies to last-transaction questions."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    events = data.stream("chat_events", files_per_batch)
    replies.reply_to_requests(events, lambda: data.ledger, warehouse).awaitTermination()
    return warehouse.table(replies.OUTBOX).read()


def chat_replies_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Process all chat events and return the outbox of replies to all questions, including follow-ups.

    This runs the chat assistant as a service: it answers each question once and persists conversation history.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    events = data.stream("chat_events", files_per_batch)
    replies.reply_to_questions(
        events, lambda: data.ledger, warehouse
    ).awaitTermination()
    return warehouse.table(replies.CHAT_OUTBOX).read()
