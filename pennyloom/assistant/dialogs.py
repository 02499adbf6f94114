"""Resolve questions into tool calls (named queries) using their conversation history.

After each question, a conversation's state is a *request*: a set of tools, periods, categories and payees that expands
to one call per combination. A follow-up overrides only the fields it specifies, any other question inherits only the
period (initially the current month), and small talk leaves the state unchanged. A question that is not understood
leaves no request for a follow-up to inherit.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    arrays_overlap,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    flatten,
    forall,
    greatest,
    isnull,
    lit,
    lower,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from pennyloom.assistant.calls import ARGUMENTS, OK
from pennyloom.assistant.conversations import CONVERSATION_KEYS, HISTORY_LENGTH
from pennyloom.assistant.intents import (
    BY_CATEGORY,
    BY_PAYEE,
    DATE_RANGE,
    LISTING,
    NOT_UNDERSTOOD,
    SMALL_TALK,
    TOTAL,
    with_intent,
)
from pennyloom.assistant.last_transaction import EARLIEST_DATE
from pennyloom.assistant.periods import span, previous_period, period_to_date
from pennyloom.assistant.tools import PAYEE_LIMIT, TRANSACTION_LIMIT
from pennyloom.functions.dates import utc_date
from pennyloom.operators.columns import with_computed_once
from pennyloom.operators.ranking import top_n_per_group
from pennyloom.operators.series import range_bucket_id_if_large, with_lags

QUESTION_COLUMNS = ["event_id", *CONVERSATION_KEYS, "event_time", "text"]

# Every question gets a reply, so questions make up half of the message history.
_MAX_HISTORY_QUESTIONS = HISTORY_LENGTH // 2

# Reject text whose periods, categories and payees produce more combinations than this.
_MAX_COMBINATIONS = 1000

_REQUEST_SCHEMA = """struct<tools: array<string>, categories: array<string>, payees: array<string>,
    periods: array<struct<start_date: date, end_date: date>>, row_limit: long, wants_all: boolean, all_time: boolean>"""


def _null_if_empty_array(values: Column) -> Column:
    return when(size(values) > 0, values)


def _resolve_tools(said: Column, inherited: Column) -> Column:
    """Select a question's tools by precedence: explicit, a continued listing, implied by filters, then inherited."""
    has_category = size(said["categories"]) > 0
    has_payee = size(said["payees"]) > 0
    is_unfiltered_sum = said["wants_sum"] & ~has_category & ~has_payee
    has_category |= is_unfiltered_sum & inherited["categories"].isNotNull()
    has_payee |= is_unfiltered_sum & inherited["payees"].isNotNull()
    return (
        when(said["wants_latest"], lit([LISTING]))
        .when(size(said["tools"]) > 0, said["tools"])
        .when(
            array_contains(inherited["tools"], LISTING) & ~said["wants_sum"],
            inherited["tools"],
        )
        .when(has_category & has_payee, lit([LISTING]))
        .when(has_category, lit([BY_CATEGORY]))
        .when(has_payee, lit([BY_PAYEE]))
        .when(said["follows_up"] & ~said["wants_sum"], inherited["tools"])
        .otherwise(lit([TOTAL]))
    )


def _update_request(previous: Column, said: Column) -> Column:
    """Merge the parsed intent ``said`` into the previous request. ``tools`` is null if there is nothing to query.

    A request for the latest transaction searches all time, but later questions do not inherit that as their period.
    """
    inherited = when(said["follows_up"], previous)
    is_resolvable = (said["status"] == OK) & (
        ~said["follows_up"] | previous["tools"].isNotNull()
    )
    shifted = transform(
        previous["periods"],
        lambda period: previous_period(period["start_date"], said["step_back"]),
    )
    periods = when(said["step_back"].isNotNull(), shifted).otherwise(
        _null_if_empty_array(said["periods"])
    )
    is_same_query = (size(said["tools"]) == 0) & ~said["wants_sum"] & ~said["wants_all"]
    this_month = array(period_to_date(said["today"], lit("month")))
    same_query = when(is_same_query, inherited)
    fields = {
        "tools": when(
            is_resolvable & (said["step_back"].isNull() | periods.isNotNull()),
            _resolve_tools(said, inherited),
        ),
        "categories": coalesce(
            _null_if_empty_array(said["categories"]), inherited["categories"]
        ),
        "payees": coalesce(_null_if_empty_array(said["payees"]), inherited["payees"]),
        "periods": when(
            is_resolvable, coalesce(periods, previous["periods"], this_month)
        ),
        "row_limit": when(said["wants_latest"], 1).otherwise(
            coalesce(said["row_limit"], same_query["row_limit"])
        ),
        "wants_all": said["wants_all"] | same_query["wants_all"].eqNullSafe(True),
        "all_time": periods.isNull()
        & (said["wants_latest"] | same_query["all_time"].eqNullSafe(True)),
    }
    request = struct(*(field.alias(name) for name, field in fields.items())).cast(
        _REQUEST_SCHEMA
    )
    return when(said["status"] == SMALL_TALK, previous).otherwise(request)


def _is_supported(request: Column, said: Column) -> Column:
    """Check that every tool supports all of the request's filters and at least one supports any newly given limit."""

    def supports_filters(tool: Column) -> Column:
        return (
            (request["categories"].isNull() | tool.isin(BY_CATEGORY, LISTING))
            & (request["payees"].isNull() | tool.isin(BY_PAYEE, LISTING))
            & ((tool != DATE_RANGE) | (size(said["tools"]) > 0))
        )

    supports_limit = said["row_limit"].isNull() | arrays_overlap(
        request["tools"], lit([BY_PAYEE, LISTING])
    )
    sizes = (
        greatest(size(request[name]), lit(1.0))
        for name in ("periods", "categories", "payees")
    )
    is_valid_question = (said["status"] == OK) & (math.prod(sizes) <= _MAX_COMBINATIONS)
    return (
        is_valid_question & forall(request["tools"], supports_filters) & supports_limit
    )


def _expand_tool_calls(request: Column, today: Column) -> Column:
    """Build one tool call per distinct combination of a request's tools, periods, categories and payees."""
    periods = when(
        request["all_time"], array(span(lit(EARLIEST_DATE), today))
    ).otherwise(request["periods"])
    unfiltered = array(lit(None).cast("string"))
    dimensions = [
        request["tools"],
        periods,
        coalesce(request["categories"], unfiltered),
        coalesce(request["payees"], unfiltered),
    ]

    def build_call(
        tool: Column, period: Column, category: Column, payee: Column
    ) -> Column:
        default_limit = when(
            ~request["wants_all"],
            when(tool == LISTING, TRANSACTION_LIMIT).otherwise(PAYEE_LIMIT),
        )
        dates = (
            when(tool != DATE_RANGE, period[name])
            for name in ("start_date", "end_date")
        )
        limit = when(
            tool.isin(BY_PAYEE, LISTING), coalesce(request["row_limit"], default_limit)
        )
        fields = zip(
            ["tool_name", *ARGUMENTS],
            [tool, *dates, category, payee, limit],
            strict=True,
        )
        return struct(*(field.alias(name) for name, field in fields))

    def expand_combinations(*selected: Column) -> Column:
        if len(selected) == len(dimensions):
            return array(build_call(*selected))
        return flatten(
            transform(
                dimensions[len(selected)],
                lambda value: expand_combinations(*selected, value),
            )
        )

    return array_distinct(expand_combinations())


def interpret(
    questions: DataFrame, conversation_keys: Sequence[str] = CONVERSATION_KEYS
) -> DataFrame:
    """Return a row per question and call with ``status``, ``call_no``, ``tool_name``, ``ARGUMENTS``, ``named_limit``.

    A question with no calls gets one row with ``call_no`` 0. A question with a null conversation key uses no history.
    """
    intent, request = col("said"), col("request")
    lags = {
        f"said_{offset}": ("said", offset)
        for offset in range(_MAX_HISTORY_QUESTIONS, 0, -1)
    }
    standalone_key = when(col("conversation_key").isNull(), col("event_id"))
    order = ["event_time", "event_id"]
    parsed_df = with_intent(questions, utc_date("event_time"), "said").withColumn(
        "alone", standalone_key
    )
    df = with_lags(
        parsed_df,
        [*conversation_keys, "alone"],
        order,
        range_bucket_id_if_large(questions, *order),
        lags,
    )

    turns = array_compact(array(*lags, intent))
    df = with_computed_once(
        df,
        "request",
        aggregate(turns, lit(None).cast(_REQUEST_SCHEMA), _update_request),
    )
    calls = when(
        _is_supported(request, intent), _expand_tool_calls(request, intent["today"])
    )
    status = when(isnull("call") & (intent["status"] == OK), NOT_UNDERSTOOD).otherwise(
        intent["status"]
    )
    return df.select("*", posexplode_outer(calls).alias("place", "call")).select(
        *questions.columns,
        "payee_text",
        status.alias("status"),
        zeroifnull(col("place") + 1).alias("call_no"),
        "call.*",
        request["row_limit"].alias("named_limit"),
    )


def last_questions(questions: DataFrame) -> DataFrame:
    """Return each conversation's latest questions, up to the lookback limit used by ``interpret``."""
    keyed_df = questions.filter(col("conversation_key").isNotNull()).distinct()
    newest_first = [desc("event_time"), desc("event_id")]
    return top_n_per_group(
        keyed_df, CONVERSATION_KEYS, newest_first, _MAX_HISTORY_QUESTIONS
    ).select(*QUESTION_COLUMNS)


def agreement(calls: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the exact-match rate over labelled questions and the fraction with at least one unexpected call."""

    def normalize_call(call: Column) -> Column:
        filters = (lower(call[name]) for name in ("category_filter", "payee_filter"))
        return struct(
            call["tool_name"],
            call["start_date"],
            call["end_date"],
            call["row_limit"],
            *filters,
        )

    predicted = collect_set(
        when(col("call_no") > 0, normalize_call(struct("tool_name", *ARGUMENTS)))
    )
    joined_df = (
        calls.groupBy("question_id")
        .agg(predicted.alias("made"))
        .join(labels, "question_id")
    )
    expected = transform("calls", normalize_call)
    has_extra = size(array_except("made", expected)) > 0
    has_missing = size(array_except(expected, "made")) > 0
    return joined_df.agg(
        count("*").alias("held_out_rows"),
        avg((~has_extra & ~has_missing).cast("int")).alias("agreement"),
        avg(has_extra.cast("int")).alias("wrong_call_share"),
    )
