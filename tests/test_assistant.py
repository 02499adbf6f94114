"""Tests for the assistant's answers. All chat texts here are synthetic."""

import json
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from pennyloom import schemas
from pennyloom.assistant import (
    calls,
    conversations,
    dialogs,
    digest,
    documents,
    free_questions,
    queries,
    tools,
)
from pennyloom.plans.answering import answer_call_log
from pennyloom.sources.dataset import Dataset
from tests.comparing import collect_by_key, collect_rows
from tests.samples import NOW, TODAY, make_df, make_ledger_df, transaction

JULY = {"start_date": "2025-07-01", "end_date": "2025-07-31"}


@pytest.fixture(scope="module")
def ledger(spark):
    return make_ledger_df(
        spark,
        transaction("a", "2025-07-08", amount=-12_345, memo=""),
        transaction(
            "b",
            "2025-07-09",
            amount=-700_000,
            payee_name="Landlord",
            category_name="Rent",
        ),
        transaction(
            "c", "2025-07-10", amount=5_000, payee_name=None, category_name=None
        ),
        transaction("d", "2025-06-15", amount=-40_000),
    )


def questions(spark, texts, channel=lambda event_id: "direct"):
    events = (
        {
            "event_id": event_id,
            "budget_id": 1,
            "event_time": NOW + timedelta(minutes=event_id),
            "text": text,
        }
        | {"type": "message", "channel_type": "im", "channel": channel(event_id)}
        for event_id, text in enumerate(texts)
    )
    return conversations.key_messages(make_df(spark, schemas.CHAT_EVENTS, events))


def test_filters_apply_before_limit(ledger):
    payees_df = tools.spending_by_payee(ledger, **JULY, payee_filter="S_o", limit=1)
    assert collect_by_key(payees_df, "row_no", "payee_name") == {1: "Shop"}
    transactions_df = tools.recent_transactions(
        ledger, **JULY, limit=1, category="RENT"
    )
    assert collect_by_key(transactions_df, "row_no", "payee_name") == {1: "Landlord"}
    categories_df = tools.spending_by_category(ledger, **JULY, category_filter="%")
    assert collect_by_key(categories_df, "row_no", "category_name") == {
        1: "Groceries",
        2: "Rent",
    }


@pytest.mark.parametrize("limit", [None, 5000])
def test_recent_transactions_accepts_large_or_no_limit(ledger, limit):
    transactions_df = tools.recent_transactions(
        ledger, **JULY, limit=limit, payee_filter=""
    )
    assert collect_by_key(transactions_df, "row_no", "payee_name") == {
        1: None,
        2: "Landlord",
        3: "Shop",
    }


def test_rejects_unknown_query(ledger):
    with pytest.raises(ValueError, match="unknown query"):
        tools.run_query(ledger, "drop_everything")


def test_every_call_gets_one_json_answer(spark, warehouse, ledger):
    call_log = [
        ("total_spending", JULY),
        ("recent_transactions", JULY | {"payee_filter": "shop"}),
        ("spending_by_payee", JULY | {"limit": 0}),
        ("spending_by_category", {}),
        ("weather", {}),
    ]
    rows = (
        (call_id, 1, NOW, None, name, json.dumps(arguments))
        for call_id, (name, arguments) in enumerate(call_log)
    )
    answer_call_log(warehouse, ledger, make_df(spark, schemas.TOOL_CALLS, rows))
    answers = collect_by_key(
        warehouse.table("call_answers").read(), "call_id", "answer"
    )
    shop_row = {
        "date": "2025-07-08",
        "payee_name": "Shop",
        "category_name": "Groceries",
    }
    assert [json.loads(answers[call_id]) for call_id in range(len(call_log))] == [
        {"total_dollars": "707.345", "transaction_count": 3},
        [shop_row | {"amount_dollars": "12.345", "memo": ""}],
        [],
        {"error": "bad_arguments: spending_by_category"},
        {"error": "unknown_tool: weather"},
    ]


def test_weekly_digest_table_rows_sum_to_total(spark, ledger):
    combined_df = ledger.unionByName(
        make_ledger_df(spark, transaction("idle", "2020-01-01", budget_id=2))
    )
    messages = collect_by_key(
        digest.format_digest_messages(digest.weekly_digest(combined_df, TODAY)),
        "budget_id",
        "message",
    )
    assert (
        messages[2]
        == "*Weekly summary: 2025-07-07 to 2025-07-13*\nNo transactions were recorded."
    )
    assert (
        messages[1]
        .splitlines()[1]
        .startswith("Net spending was $707.35 over 3 transaction(s).")
    )
    assert messages[1].partition("*By payee*\n")[2].splitlines() == [
        "```",
        "Payee         Count   Amount",
        "------------  -----  -------",
        "Landlord          1  $700.00",
        "Shop              1   $12.35",
        "(all others)      1   $-5.00",
        "------------  -----  -------",
        "Total             3  $707.35",
        "```",
    ]


@pytest.fixture(scope="module")
def many_payees(spark):
    return make_ledger_df(
        spark, *(transaction(str(i), payee_name=f"Shop {i}") for i in range(250))
    )


def test_long_tables_are_paginated_and_totals_include_all_rows(spark, many_payees):
    texts = [
        "spending by payee this month",
        "list all transactions this month",
        "top 3 payees",
        "my newest charges",
    ]
    rows = collect_rows(
        free_questions.answer_questions(many_payees, questions(spark, texts))
    )
    replies = {(row["event_id"], row["part_no"]): row["reply"] for row in rows}
    row_counts = {key: reply.count("Shop ") for key, reply in replies.items()}
    assert row_counts == {
        (0, 1): 200,
        (0, 2): 50,
        (1, 1): 200,
        (1, 2): 50,
        (2, 1): 3,
        (3, 1): 20,
    }
    footers = {
        key: [" ".join(line.split()) for line in reply.splitlines()[-4::2]]
        for key, reply in replies.items()
    }
    assert (
        footers[0, 2][1] == "Total 250 $2500.00"
        and footers[1, 2][1] == "Total 250 transaction(s) $2500.00"
    )
    assert footers[2, 1] == ["(all others) 247 $2470.00", "Total 250 $2500.00"]
    assert footers[3, 1] == [
        "(earlier) 230 transaction(s) $2300.00",
        "Total 250 transaction(s) $2500.00",
    ]


def test_weekly_digest_lists_every_payee(many_payees):
    messages = collect_by_key(
        digest.format_digest_messages(digest.weekly_digest(many_payees, TODAY, None)),
        "part_no",
        "message",
    )
    assert {part: message.count("Shop ") for part, message in messages.items()} == {
        1: 200,
        2: 50,
    }


def test_large_json_answer_is_written_as_single_document(
    spark, warehouse, many_payees, monkeypatch
):
    monkeypatch.setattr(documents, "ROWS_PER_FRAGMENT", 100)
    call_log = [
        (
            limit,
            1,
            NOW,
            None,
            "recent_transactions",
            json.dumps(JULY | {"limit": limit}),
        )
        for limit in (100, 201)
    ]
    answer_call_log(
        warehouse, many_payees, make_df(spark, schemas.TOOL_CALLS, call_log)
    )
    answers = collect_by_key(
        warehouse.table("call_answers").read(), "call_id", "answer", "answer_file"
    )
    inline_answer = json.loads(answers[100][0])
    file_answer = json.loads(Path(answers[201][1]).read_text())
    assert (
        len({row["payee_name"] for row in file_answer}) == 201
        and file_answer[:100] == inline_answer
    )


def get_last_question_calls(spark, transcripts):
    """Return the tool calls for each conversation's last question, formatted as short strings."""
    turns = [
        (str(i), text)
        for i, transcript in enumerate(transcripts)
        for text in transcript.split(" > ")
    ]
    questions_df = questions(
        spark, (text for _, text in turns), channel=lambda event_id: turns[event_id][0]
    )
    last_event_ids = {channel: event_id for event_id, (channel, _) in enumerate(turns)}
    calls_by_event = {}
    for row in sorted(
        collect_rows(dialogs.interpret(questions_df)), key=lambda row: row["call_no"]
    ):
        values = (
            str(row[name])
            for name in ("tool_name", *calls.ARGUMENTS)
            if row[name] is not None
        )
        calls_by_event.setdefault(row["event_id"], []).extend(
            [" ".join(values)] if row["call_no"] else []
        )
    return {
        transcript: calls_by_event[last_event_ids[str(i)]]
        for i, transcript in enumerate(transcripts)
    }


def test_questions_map_to_expected_tool_calls(spark):
    june = "2025-06-01 2025-06-30"
    july = "2025-07-01 2025-07-20"
    expected = {
        "Compare my total spending this month with last month": [
            f"total_spending {july}",
            f"total_spending {june}",
        ],
        "compare this month to last month": [
            f"total_spending {july}",
            f"total_spending {june}",
        ],
        "What did we pay for pets and for dining out in June?": [
            f"spending_by_category {june} pets",
            f"spending_by_category {june} dining out",
        ],
        "how much went to St. Anne's Wok & Grill": [
            f"spending_by_payee {july} st. anne's wok & grill 200"
        ],
        "What went on pets? > in June, please": [f"spending_by_category {june} pets"],
        "What went on pets? > What did I buy in June?": [
            f"recent_transactions {june} 20"
        ],
        "my last seven purchases": [f"recent_transactions {july} 7"],
        "What went on groceries? > and dining last year?": [
            "spending_by_category 2024-01-01 2024-12-31 dining"
        ],
        "What went on groceries in June? > thanks > What about dining?": [
            f"spending_by_category {june} dining"
        ],
        "any charges from Shop? > just 5 > and the month before?": [
            f"recent_transactions {june} shop 5"
        ],
        f"how much on {'x' * 300}": [f"spending_by_category {july} {'x' * 300}"],
    }
    assert get_last_question_calls(spark, list(expected)) == expected


def test_unsupported_questions_produce_no_tool_calls(spark):
    unsupported_questions = [
        "How much did I spend on my Visa card last month?",
        "How much did I earn last month?",
        "How much did I spend on February 30?",
        "How much did I spend two months ago?",
        "How much did I spend last summer?",
        "How much did I spend before March?",
        "How much did I spend on groceries on Tuesday?",
        "What was my average spending last year?",
        "total except rent",
        "How much did I get paid last month?",
        "show my last twenty five transactions",
        "total " + " ".join(f"at shop{i}, in {1900 + i}" for i in range(40)),
        "list purchases over 100 dollars",
        "spending by category at Shop",
        "what about last month?",
        "total this month > move 5 dollars to savings > and last year?",
        "did at on " * 3000 + "word " * 5000,
    ]
    assert get_last_question_calls(spark, unsupported_questions) == dict.fromkeys(
        unsupported_questions, []
    )


def test_held_out_questions_match_labelled_calls(spark, snapshots, warehouse):
    queries.interpret_questions(spark, f"{snapshots}/sf0.01", warehouse.root)
    report = warehouse.table("question_calls_evaluation").read().first()
    assert (
        report.held_out_rows > 100
        and report.agreement > 0.97
        and report.wrong_call_share < 0.01
    )


def test_periods_resolve_relative_to_question_date(spark):
    periods = {
        "today": ("2025-07-20", "2025-07-20"),
        "yesterday": ("2025-07-19", "2025-07-19"),
        "last week": ("2025-07-07", "2025-07-13"),
        "this year": ("2025-01-01", "2025-07-20"),
        "in the past 30 days": ("2025-06-21", "2025-07-20"),
        "over the last 2 months": ("2025-05-21", "2025-07-20"),
        "in December": ("2024-12-01", "2024-12-31"),
        "in February 2024": ("2024-02-01", "2024-02-29"),
        "in 2023": ("2023-01-01", "2023-12-31"),
        "from 2025-01-05 to 2025-02-01": ("2025-01-05", "2025-02-01"),
        "since 2025-03-01": ("2025-03-01", "2025-07-20"),
        "since March": ("2025-03-01", "2025-07-20"),
        "in Q1": ("2025-01-01", "2025-03-31"),
        "in the fourth quarter of 2023": ("2023-10-01", "2023-12-31"),
        "last quarter": ("2025-04-01", "2025-06-30"),
        "in the last three months": ("2025-04-21", "2025-07-20"),
        "in the last 1000 days": ("2022-10-25", "2025-07-20"),
        "in Jan 2025": ("2025-01-01", "2025-01-31"),
        "in March last year": ("2024-03-01", "2024-03-31"),
        "from January to March": ("2025-01-01", "2025-03-31"),
        "between November and February": ("2024-11-01", "2025-02-28"),
        "on the 3rd of August": ("2024-08-03", "2024-08-03"),
        "": ("2025-07-01", "2025-07-20"),
    }
    questions_df = questions(
        spark, (f"How much did I spend {period}?" for period in periods), channel=str
    )
    parsed_calls = collect_by_key(
        dialogs.interpret(questions_df),
        "event_id",
        "tool_name",
        "start_date",
        "end_date",
    )
    expected = (
        ("total_spending", *map(date.fromisoformat, date_range))
        for date_range in periods.values()
    )
    assert parsed_calls == dict(enumerate(expected))


def test_last_transaction_lookup_searches_all_dates_and_preserves_conversation_period(
    spark,
):
    questions_df = questions(
        spark, ["total last month", "last time I ate at Corner Diner?", "why so high"]
    )
    parsed_calls = collect_by_key(
        dialogs.interpret(questions_df),
        "event_id",
        "tool_name",
        "start_date",
        "payee_filter",
        "row_limit",
    )
    assert parsed_calls[1] == (
        "recent_transactions",
        date(1900, 1, 1),
        "corner diner",
        1,
    )
    assert parsed_calls[2] == ("spending_by_category", date(2025, 6, 1), None, None)


def test_conversation_retains_query_and_period_for_twenty_messages(spark, ledger):
    texts = [
        "What went on groceries this month?",
        "and the month before?",
        "thanks!",
        "and the month before?",
    ]
    texts += [
        "When was my last purchase at landlord?",
        "Which dates do you hold?",
        "total last month",
    ]
    texts += ["same for the other card", *["hmm"] * 8, "and last year?"]
    replies = collect_by_key(
        free_questions.answer_questions(ledger, questions(spark, texts)),
        "event_id",
        "reply",
    )
    assert (
        replies[0].startswith("*2025-07-01 to 2025-07-20, groceries*")
        and "Groceries      1  $12.35" in replies[0]
    )
    assert (
        replies[1].startswith("*2025-06-01 to 2025-06-30, groceries*")
        and "$40.00" in replies[1]
    )
    assert replies[2] == free_questions.THANKS_REPLY
    assert (
        replies[3] == "*2025-05-01 to 2025-05-31, groceries*\nI found no transactions."
    )
    assert (
        replies[4] == "Your last transaction at Landlord was on 2025-07-09 for $700.00."
    )
    assert replies[5] == "Your transactions run from 2025-06-15 to 2025-07-10."
    assert replies[6].endswith("Net spending was $40.00 over 1 transaction(s).")
    assert replies[7] == free_questions.NO_ACCOUNTS_REPLY
    assert replies[len(texts) - 1] == free_questions.HELP_REPLY


def test_parsed_calls_mostly_match_logged_calls(spark, snapshots):
    call_log_df = Dataset(spark, f"{snapshots}/sf0.01").table("tool_calls")
    questions_df = call_log_df.filter(col("question") != "").select(
        col("call_id").alias("event_id"),
        "budget_id",
        col("called_at").alias("event_time"),
        lit(None).cast("string").alias("conversation_key"),
        col("question").alias("text"),
    )
    parsed_calls = {
        row["event_id"]: row for row in collect_rows(dialogs.interpret(questions_df))
    }
    valid_calls_df = calls.validate_tool_calls(call_log_df).filter(
        col("status") == "ok"
    )
    logged_calls = [
        row for row in collect_rows(valid_calls_df) if row["call_id"] in parsed_calls
    ]
    for name in (
        "tool_name",
        "start_date",
        "end_date",
        "category_filter",
        "payee_filter",
    ):
        match_count = sum(
            str(call[name]).lower() == str(parsed_calls[call["call_id"]][name]).lower()
            for call in logged_calls
        )
        assert match_count / len(logged_calls) > 0.85, name
