"""Extract questions from chat events and build the conversation history used as context for follow-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    lit,
    regexp_replace,
    struct,
    when,
)

from pennyloom.functions.text import null_if_empty, strip_white_space
from pennyloom.operators.columns import with_computed_once
from pennyloom.operators.ranking import top_n_per_group

HISTORY_LENGTH = 20
CONVERSATION_KEYS = ["budget_id", "conversation_key"]

# The chat platform's syntax for user and bot mentions.
MENTION_PATTERN = "<@[A-Z0-9]+>"


def extract_questions(events: DataFrame) -> DataFrame:
    """Extract user questions from chat events, with their ``kind``, conversation key and cleaned text.

    Direct messages are keyed by channel, mentions by thread and commands by user. The transformation is
    stateless, so it supports streaming DataFrames and does not deduplicate redelivered events.
    """
    event_type = col("type")
    kind = col("kind")
    channel = col("channel")
    is_from_user = null_if_empty("bot_id").isNull()
    kind_expr = (
        when(
            (event_type == "message") & (col("channel_type") == "im") & is_from_user,
            "direct",
        )
        .when((event_type == "app_mention") & is_from_user, "mention")
        .when(event_type == "slash_command", "command")
    )
    thread_id = when(
        kind == "mention", coalesce(null_if_empty("thread_ts"), null_if_empty("ts"))
    )
    key = when(
        kind == "command",
        concat(lit("slash:"), null_if_empty(strip_white_space("user_id"))),
    ).when(channel.isNotNull(), concat_ws(":", channel, thread_id))
    question_text = when(
        kind == "mention", regexp_replace("text", MENTION_PATTERN, "")
    ).otherwise(col("text"))
    user_events = events.withColumn("kind", kind_expr).filter(kind.isNotNull())
    questions = with_computed_once(
        user_events, "text", strip_white_space(question_text)
    )
    return questions.filter(col("text") != "").select(
        "event_id",
        "budget_id",
        "event_time",
        kind,
        key.alias("conversation_key"),
        "text",
    )


def key_messages(events: DataFrame) -> DataFrame:
    """Return the deduplicated output of ``extract_questions``."""
    return extract_questions(events).distinct()


def get_latest_messages(messages: DataFrame, length: int = HISTORY_LENGTH) -> DataFrame:
    """Return the latest ``length`` distinct messages per conversation, with ``turn_no`` 1 for the oldest retained.

    Redeliveries are deduplicated per message and long conversations are truncated before the shuffle, so
    neither a heavily duplicated message nor a very long conversation causes task skew.
    """
    latest = top_n_per_group(
        messages.distinct(),
        CONVERSATION_KEYS,
        [desc("sent_at"), desc("message_id")],
        length,
        "age",
    )
    message_count = F.max("age").over(Window.partitionBy(*CONVERSATION_KEYS))
    return latest.withColumn("turn_no", message_count - col("age") + 1).drop("age")


def select_history_columns(turns: DataFrame) -> DataFrame:
    """Select the columns the assistant needs from the output of ``get_latest_messages``."""
    return turns.select(*CONVERSATION_KEYS, "turn_no", "message_id", "role", "content")


def recent_history(messages: DataFrame, length: int = HISTORY_LENGTH) -> DataFrame:
    """Return each conversation's history, limited to the latest ``length`` messages."""
    return select_history_columns(get_latest_messages(messages, length))


def last_user_message(history: DataFrame) -> DataFrame:
    """Return the latest user message in each conversation's history, with empty content if there is none."""
    user_message = when(
        col("role") == "user", struct("turn_no", "message_id", "content")
    )
    return (
        history.groupBy(*CONVERSATION_KEYS)
        .agg(F.max(user_message).alias("last"))
        .select(
            *CONVERSATION_KEYS,
            "last.message_id",
            coalesce("last.content", lit("")).alias("content"),
        )
    )
