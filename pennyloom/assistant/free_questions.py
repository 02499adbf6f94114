"""Answer natural-language chat questions using the five named queries.

Each question is interpreted in the context of its conversation, the resulting tool calls run in one batch, and the
results are formatted as replies. Unparsed questions get the status ``not_understood`` and can go to a language model.

Identical calls are deduplicated into one *lookup*, so each result table is computed and formatted only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    concat_ws,
    explode,
    format_string,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)

from pennyloom.assistant import wording
from pennyloom.assistant.answers import execute_tool_calls
from pennyloom.assistant.calls import ARGUMENTS, OK
from pennyloom.assistant.dialogs import QUESTION_COLUMNS, interpret
from pennyloom.assistant.intents import (
    BY_CATEGORY,
    BY_PAYEE,
    DATE_RANGE,
    LISTING,
    SMALL_TALK,
    TOTAL,
)
from pennyloom.assistant.last_transaction import format_reply
from pennyloom.operators.columns import union_all
from pennyloom.operators.joins import join_null_safe
from pennyloom.sources.scratch import materialize

HELP_REPLY = (
    "I can total your spending, break it down by category or payee, list recent transactions, and tell you "
    'which dates I hold. Try "how much went on groceries last month?"'
)
THANKS_REPLY = "You're welcome!"
NO_ACCOUNTS_REPLY = (
    "My figures cover all your accounts and cards together; I can't single one out."
)
NOTHING_FOUND_REPLY = "I found no transactions."

_THANKS_PATTERN = r"(?i)\b(?:thanks|thank you|merci)\b"
_ACCOUNTS_PATTERN = r"(?i)\b(?:cards?|accounts?)\b"

_HEADINGS = {
    BY_CATEGORY: "Category",
    BY_PAYEE: "Payee",
    LISTING: wording.TRANSACTIONS_HEADING,
}
_LOOKUP_KEYS = ["budget_id", "tool_name", "status", *ARGUMENTS]


def _execute_lookups(ledger: DataFrame, lookups: DataFrame) -> DataFrame:
    """Run the lookups and materialize the results. Table lookups also get a grand total that ignores the row limit."""
    tool = col("tool_name")
    # Payee tables exclude rows without a payee name; the "_" pattern excludes them from the total too.
    payee_filter = coalesce("payee_filter", when(tool == BY_PAYEE, "_"))
    total_overrides = {
        "tool_name": lit(TOTAL),
        "payee_filter": payee_filter,
        "row_limit": lit(None),
    }
    all_lookups = lookups.unionByName(
        lookups.filter(tool.isin(*_HEADINGS)).withColumns(total_overrides)
    )
    answers = execute_tool_calls(
        ledger, all_lookups.withColumnRenamed("lookup", "call_id")
    ).filter(col("row_no") > 0)
    return materialize(
        answers.withColumnRenamed("call_id", "lookup").drop("memo"), "answers"
    )


def _summarize_answers(answers: DataFrame) -> DataFrame:
    """Return the ``first`` row and the page count (``parts``) of each answer."""
    row_no = col("row_no")
    first_row = any_value(
        when(
            row_no == 1, struct(*answers.drop("lookup", "tool_name", "row_no").columns)
        ),
        True,
    )
    page_starts = answers.filter((row_no - 1) % wording.LINES_PER_MESSAGE == 0).groupBy(
        "lookup", "tool_name"
    )
    return page_starts.agg(
        first_row.alias("first"), wording.page_number(F.max(row_no)).alias("parts")
    )


def _heading() -> Column:
    return coalesce(
        *(
            when(col("tool_name") == name, heading)
            for name, heading in _HEADINGS.items()
        )
    )


def _format_tables(answers: DataFrame) -> DataFrame:
    tool = col("tool_name")
    lines = answers.filter(tool.isin(*_HEADINGS)).withColumns(
        {
            "heading": _heading(),
            "name": coalesce("payee_name", "category_name"),
            "transaction_count": coalesce("transaction_count", lit(1)),
        }
    )
    totals = answers.filter(tool == TOTAL).select(
        "lookup", "dollars", "transaction_count"
    )
    return wording.format_table_pages(
        lines,
        ["lookup"],
        totals,
        when(tool == LISTING, wording.format_transaction_line()),
    )


def _format_reply() -> Column:
    """Format a reply from a call, its ``first`` row and a ``table`` page, prefixed with the date range and filters."""
    first_row = col("first")
    tool = col("tool_name")
    text = col("text")
    dates = (first_row[name].cast("string") for name in ("min_date", "max_date"))
    total = wording.format_net_spending(
        first_row["dollars"], first_row["transaction_count"]
    )
    body = (
        when(
            first_row["min_date"].isNotNull(),
            format_string("Your transactions run from %s to %s.", *dates),
        )
        .when((tool == TOTAL) & (first_row["transaction_count"] > 0), total)
        .otherwise(coalesce("table", lit(NOTHING_FOUND_REPLY)))
    )
    scope = concat_ws(
        ", ",
        concat_ws(" to ", "start_date", "end_date"),
        "category_filter",
        "payee_filter",
    )
    return (
        when((col("status") == SMALL_TALK) & text.rlike(_THANKS_PATTERN), THANKS_REPLY)
        .when(
            col("status") != OK,
            when(text.rlike(_ACCOUNTS_PATTERN), NO_ACCOUNTS_REPLY).otherwise(
                HELP_REPLY
            ),
        )
        .when(
            col("payee_text").isNotNull(),
            format_reply(
                first_row["date"], first_row["payee_name"], first_row["dollars"]
            ),
        )
        .otherwise(
            concat_ws(
                "\n", when(tool != DATE_RANGE, format_string("*%s*", scope)), body
            )
        )
    )


def answer_questions(
    ledger: DataFrame, questions: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Answer the questions from ``key_messages``, returning each message's tool call and ``reply``.

    There is one message per ``call_no``, or per ``part_no`` for a paginated table. Unless the question sets a limit
    or asks for all rows, replies list all payees or 20 transactions. A truncated table ends with a remainder line
    and the grand total. Questions in ``history`` provide context only and get no reply.
    """
    new_questions = questions.select(*QUESTION_COLUMNS, lit(True).alias("is_new"))
    parsed = interpret(
        new_questions if history is None else union_all([new_questions, history])
    ).filter("is_new")
    limit = when(col("tool_name") == BY_PAYEE, col("named_limit")).otherwise(
        col("row_limit")
    )
    calls = materialize(
        parsed.withColumns(
            {"row_limit": limit, "number": monotonically_increasing_id()}
        ),
        "questions",
    )
    valid_calls = calls.filter(col("status") == OK)
    lookups = materialize(
        valid_calls.groupBy(*_LOOKUP_KEYS).agg(F.min("number").alias("lookup")),
        "lookups",
    )
    answers = _execute_lookups(ledger, lookups)
    messages = (
        join_null_safe(
            calls,
            lookups.join(_summarize_answers(answers), ["lookup", "tool_name"]),
            _LOOKUP_KEYS,
            "left",
        )
        # Unanswered calls use their own unique ID as the join key to avoid skew on nulls.
        .withColumn("lookup", coalesce("lookup", "number"))
        .withColumn("part_no", explode(sequence(lit(1), coalesce("parts", lit(1)))))
        .withColumn("heading", _heading())
        .join(_format_tables(answers), ["lookup", "heading", "part_no"], "left")
    )
    return messages.select(
        *QUESTION_COLUMNS,
        "status",
        "call_no",
        "part_no",
        "tool_name",
        *ARGUMENTS,
        _format_reply().alias("reply"),
    )
