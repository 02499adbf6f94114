"""Entry points that run the assistant's queries and replies against a snapshot directory."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pennyloom.assistant import (
    calls,
    conversations,
    dialogs,
    digest,
    documents,
    free_questions,
    last_transaction,
    tools,
)
from pennyloom.functions.dates import utc_date
from pennyloom.operators.columns import union_all
from pennyloom.sources.dataset import SNAPSHOT_DAY, Dataset
from pennyloom.sources.scratch import materialize
from pennyloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _year_to_date(today: date) -> tuple[date, date]:
    return today.replace(month=1, day=1), today


def spending_by_category(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Return year-to-date net spending per budget and category."""
    return tools.spending_by_category(
        Dataset(spark, data_dir).ledger, *_year_to_date(today)
    )


def spending_by_payee(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Return each budget's top 200 payees by year-to-date net spending."""
    return tools.spending_by_payee(
        Dataset(spark, data_dir).ledger, *_year_to_date(today)
    )


def total_spending(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Return the year-to-date net outflow and transaction count per budget."""
    return tools.total_spending(Dataset(spark, data_dir).ledger, *_year_to_date(today))


def recent_transactions(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Return each budget's 20 most recent transactions in the year to date."""
    return tools.recent_transactions(
        Dataset(spark, data_dir).ledger, *_year_to_date(today)
    )


def date_range_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest transaction date per budget.

    The assistant uses this to distinguish a period with no activity from one with no data.
    """
    return tools.date_range_available(Dataset(spark, data_dir).ledger)


def to_json_records(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """``recent_transactions`` as one JSON array per budget.

    This is the form in which a language model receives a result: dates and amounts as strings, nulls kept.
    """
    return documents.to_json_records(
        recent_transactions(spark, data_dir, today), Dataset(spark, data_dir).budgets
    )


def validate_tool_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the arguments of logged tool calls and fill in defaults.

    The arguments are generated by a language model, so they are treated as untrusted input.
    """
    return calls.validate_tool_calls(Dataset(spark, data_dir).table("tool_calls"))


def weekly_digest(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Summarize each budget's previous week in total, by category and by payee."""
    return digest.weekly_digest(Dataset(spark, data_dir).ledger, today)


def weekly_summary_text(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Format each budget's previous week as a chat message with aligned tables of all categories and payees."""
    digest_df = digest.weekly_digest(
        Dataset(spark, data_dir).ledger, today, payee_limit=None
    )
    return digest.format_digest_messages(materialize(digest_df, "digest"))


def key_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users' chat questions with their conversation keys."""
    return conversations.key_messages(Dataset(spark, data_dir).table("chat_events"))


def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 20 messages of each conversation, oldest first.

    These provide the context for interpreting follow-up questions.
    """
    return conversations.recent_history(Dataset(spark, data_dir).table("chat_messages"))


def last_user_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest user message in each conversation's recent history."""
    return conversations.last_user_message(recent_history(spark, data_dir))


def extract_payee_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged messages that ask for the last transaction at a payee, with the extracted payee text.

    These can be answered directly from the ledger, without a language model.
    """
    return last_transaction.extract_payee_requests(
        Dataset(spark, data_dir).table("chat_messages")
    )


def answer_last_transaction(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Answer every chat question about the last transaction at a payee, as of ``today``."""
    dataset = Dataset(spark, data_dir)
    questions = last_transaction.payee_requests(
        conversations.extract_questions(dataset.table("chat_events")), "text"
    )
    requests = questions.select(
        "event_id",
        "budget_id",
        "conversation_key",
        "payee_text",
        lit(today).alias("asked_on"),
    )
    return last_transaction.answer_requests(dataset.ledger, requests.distinct()).drop(
        "asked_on"
    )


def interpret_questions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    held_out_from: date = date(2025, 6, 1),
) -> DataFrame:
    """Convert questions from chat and the dialog log into tool calls, using conversation context.

    Questions that match no query get no call. Label agreement and error rates on the holdout set (questions asked on
    or after ``held_out_from``) are logged and stored as ``question_calls_evaluation``.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    dialog = dataset.table("dialog_questions").withColumnsRenamed(
        {"question_id": "event_id", "asked_at": "event_time"}
    )
    sources = {"chat": key_messages(spark, data_dir), "dialog": dialog.distinct()}
    questions = union_all(
        df.withColumn("source", lit(name)) for name, df in sources.items()
    )
    parsed_calls = dialogs.interpret(
        questions, ["source", *conversations.CONVERSATION_KEYS]
    ).select(
        "source",
        col("event_id").alias("question_id"),
        "call_no",
        *conversations.CONVERSATION_KEYS,
        utc_date("event_time").alias("asked_on"),
        "tool_name",
        *calls.ARGUMENTS,
    )
    stored_calls = warehouse.store("question_calls", parsed_calls)
    held_out = stored_calls.filter(
        (col("source") == "dialog") & (col("asked_on") >= held_out_from)
    )
    report = warehouse.store(
        "question_calls_evaluation",
        dialogs.agreement(held_out, dataset.table("dialog_labels")),
    )
    log.info("question_calls: %s", report.first().asDict())
    return stored_calls


def answer_free_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every chat question as of the date it was asked."""
    return free_questions.answer_questions(
        Dataset(spark, data_dir).ledger, key_messages(spark, data_dir)
    )
