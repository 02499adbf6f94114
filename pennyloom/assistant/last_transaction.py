"""Answer questions like "when was my last purchase at X?" from the ledger, without a language model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    format_string,
    greatest,
    lit,
    lower,
    regexp_extract,
    struct,
    unix_date,
    when,
)

from pennyloom.functions.money import dollars_spent, format_money
from pennyloom.functions.status import is_not_deleted
from pennyloom.functions.text import null_if_empty, strip_white_space
from pennyloom.operators.as_of import join_as_of
from pennyloom.operators.columns import mark_for_shuffle_reuse, with_computed_once
from pennyloom.operators.joins import join_per_group, prefilter_by_keys
from pennyloom.operators.name_search import search_names
from pennyloom.sources.scratch import materialize

EARLIEST_DATE = date(1900, 1, 1)

# Payee extraction pattern and reply templates. The flags enable case-insensitive matching, Unicode character
# classes, and Unix lines mode (only a line feed ends a line).
PAYEE_PATTERN = r"(?iUd)\b(?:at|from)\s+(.+?)([?.!]|$)"
FOUND_REPLY = "Your last transaction at %s was on %s for %s."
NOT_FOUND_REPLY = "I couldn't find any transactions matching '%s'."


def extract_requested_payee(text: Column) -> Column:
    """Extract the payee from a last-transaction question, or return null for any other text."""
    contains = lower(text).contains
    is_request = (
        contains("last transaction")
        | contains("last purchase")
        | (contains("last time") & (contains("transaction") | contains("purchase")))
    )
    phrase = btrim(regexp_extract(text, PAYEE_PATTERN, 1), lit(" ?!."))
    return when(is_request, null_if_empty(strip_white_space(phrase)))


def payee_requests(df: DataFrame, text_column: str) -> DataFrame:
    """Filter to last-transaction requests and add the extracted ``payee_text``."""
    extracted = with_computed_once(
        df, "payee_text", extract_requested_payee(col(text_column))
    )
    return extracted.filter(col("payee_text").isNotNull())


def extract_payee_requests(messages: DataFrame) -> DataFrame:
    """Return the deduplicated ``payee_requests`` found in logged user messages."""
    requests = payee_requests(messages.filter(col("role") == "user"), "content")
    return requests.select(
        "message_id", "budget_id", "conversation_key", "payee_text"
    ).distinct()


def format_reply(
    transaction_date: Column, payee_name: Column, amount: Column
) -> Column:
    """Format the reply for the row's ``payee_text``. A null ``transaction_date`` means no transaction matched."""
    amount_text = coalesce(format_money(amount), lit("None"))
    found_reply = format_string(
        FOUND_REPLY, payee_name, transaction_date.cast("string"), amount_text
    )
    return when(
        transaction_date.isNull(), format_string(NOT_FOUND_REPLY, "payee_text")
    ).otherwise(found_reply)


def _get_latest_per_day(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the latest ``row`` per requested budget, payee ``name`` and ``date``. The struct sorts newest first.

    Dates before the earliest request are clamped to its date, which collapses that history to one row per name.
    """
    min_request_date, max_request_date = requests.agg(
        F.min("asked_on"), F.max("asked_on")
    ).first()
    df = prefilter_by_keys(ledger, requests, ["budget_id"]).filter(
        is_not_deleted() & col("date").between(EARLIEST_DATE, max_request_date)
    )
    name = col("payee_name").alias("name")
    clamped_date = greatest("date", lit(min_request_date)).alias("date")
    row = struct(
        (-unix_date("date")).alias("age"), "id", "date", "payee_name", "amount"
    )
    return df.groupBy("budget_id", name, clamped_date).agg(F.min(row).alias("row"))


def answer_requests(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the latest matching transaction's ``date``, ``payee_name`` and ``amount_dollars``, and the ``reply``.

    Each request has ``budget_id``, ``payee_text`` and ``asked_on``; transactions after ``asked_on`` are ignored. The
    payee text is matched against each budget's distinct payee names, and only the matching names are looked up.
    """
    stored_requests = materialize(requests, "payee-requests", ledger.sparkSession)
    request_keys = ["budget_id", "payee_text", "asked_on"]
    searches = (
        stored_requests.select(*request_keys)
        .distinct()
        .withColumn("search", col("payee_text"))
    )

    daily_latest = materialize(
        _get_latest_per_day(ledger, stored_requests), "payee-days"
    )
    name_matches = searches.join(
        search_names(daily_latest, searches, ["budget_id"]), ["budget_id", "search"]
    )
    candidates = join_as_of(
        mark_for_shuffle_reuse(name_matches),
        "asked_on",
        daily_latest,
        ["budget_id", "name"],
        col("row"),
        "last",
    )
    latest_per_request = candidates.groupBy(*request_keys).agg(
        F.min("last").alias("last")
    )

    latest = col("last")
    amount = dollars_spent(latest["amount"])
    reply = format_reply(latest["date"], latest["payee_name"], amount)
    return join_per_group(
        stored_requests, latest_per_request, request_keys, "left"
    ).select(
        *stored_requests.columns,
        "last.date",
        "last.payee_name",
        amount.alias("amount_dollars"),
        reply.alias("reply"),
    )
