"""Answer logged tool calls and chat questions, generate the weekly digest, and store the results."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, format_string, lit, when

from pennyloom.assistant.answers import execute_tool_calls
from pennyloom.assistant.calls import validate_tool_calls
from pennyloom.assistant.conversations import key_messages
from pennyloom.assistant.digest import format_digest_messages
from pennyloom.assistant.documents import build_answer_fragments
from pennyloom.assistant.free_questions import answer_questions
from pennyloom.assistant.tools import PAYEE_LIMIT
from pennyloom.sources.loose_files import write_files
from pennyloom.sources.scratch import cached, materialize, temporary_results
from pennyloom.sources.warehouse import Warehouse

ANSWER_ROWS = "call_answer_rows"
ANSWER_DOCUMENTS = "call_answers"
REPLIES = "question_replies"
DIGEST = "weekly_digest"
DIGEST_MESSAGES = "weekly_messages"


def _store_documents(warehouse: Warehouse, fragments: DataFrame) -> None:
    """Store one row per call with its JSON ``answer``, or an ``answer_file`` path if it is too large to inline."""
    output_dir = f"{warehouse.root}/long_answers/{uuid4().hex}"
    file_name = format_string("call-%d.json", "call_id")
    is_oversized = col("fragments") > 1
    if not (oversized_df := fragments.filter(is_oversized)).isEmpty():
        sorted_df = oversized_df.repartition("call_id").sortWithinPartitions(
            "call_id", "fragment_no"
        )
        write_files(
            sorted_df.select(file_name.alias("name"), col("text").alias("content")),
            output_dir,
        )
    answer = when(~is_oversized, col("text"))
    answer_file = when(is_oversized, concat(lit(f"{output_dir}/"), file_name))
    columns = "call_id", answer.alias("answer"), answer_file.alias("answer_file")
    warehouse.table(ANSWER_DOCUMENTS).replace(
        fragments.filter(col("fragment_no") == 1).select(*columns)
    )


def answer_call_log(
    warehouse: Warehouse, ledger: DataFrame, calls: DataFrame
) -> DataFrame:
    """Store each call's answer as rows and as JSON, and return the rows. An invalid call does not block the others."""
    with temporary_results(warehouse.spark):
        answers = warehouse.store(
            ANSWER_ROWS, execute_tool_calls(ledger, validate_tool_calls(calls))
        )
    with cached(build_answer_fragments(answers)) as fragments:
        _store_documents(warehouse, fragments)
    return answers.drop("tool_name")


def answer_chat_log(
    warehouse: Warehouse, ledger: DataFrame, events: DataFrame
) -> DataFrame:
    """Store and return a reply to every question in a log of chat events."""
    with temporary_results(warehouse.spark):
        return warehouse.store(REPLIES, answer_questions(ledger, key_messages(events)))


def publish_digest(warehouse: Warehouse, digest: DataFrame) -> DataFrame:
    """Store the weekly metrics (top payees only) and the chat messages (all payees), and return the messages."""
    with temporary_results(warehouse.spark):
        metrics = materialize(digest, "digest")
        warehouse.table(DIGEST).replace(
            metrics.filter((col("section") != "payee") | (col("row_no") <= PAYEE_LIMIT))
        )
        return warehouse.store(DIGEST_MESSAGES, format_digest_messages(metrics))
