import json
import re
from datetime import date
from pathlib import Path

import pytest

from pennyloom import cli, schemas
from pennyloom.catalog import discover_queries, get_docstring_summary
from pennyloom.commands import EXIT_CHECKS_FAILED
from pennyloom.ingest.merge import is_full_refresh
from pennyloom.sources.landing import land
from tests.comparing import collect_by_key
from tests.samples import (
    NOW,
    make_feed_df,
    make_feed_record,
    make_df,
    make_ledger_df,
    record,
    response,
    make_responses_df,
    transaction,
)


@pytest.fixture
def run(warehouse):
    return lambda *args: cli.main([*map(str, args), "--warehouse", warehouse.root])


@pytest.mark.parametrize(
    ("setting", "is_full"),
    [("TRUE", True), ("1", True), ("Yes", True), (" true", False), (None, False)],
)
def test_parses_full_refresh_setting(setting, is_full):
    assert is_full_refresh(setting) is is_full


def test_import_ingest_build_and_query_end_to_end(spark, run, tmp_path):
    make_ledger_df(spark, transaction("undated", None)).drop("budget_id").write.parquet(
        str(tmp_path / "old")
    )
    response_path = tmp_path / "saved.json"
    response_path.write_text(
        json.dumps({"data": {"transactions": [record("old", "2020-01-01")]}}, indent=2)
    )
    assert run("import-ledger", tmp_path / "old") == 0
    assert run("land", response_path) == 0
    assert run("ingest", "--at", "2025-07-20T14:00Z", "--full-refresh", "YES") == 0
    assert run("build") == EXIT_CHECKS_FAILED
    assert run("build", "--model", "card_usage") == 0
    assert run("build", "--checks-only") == EXIT_CHECKS_FAILED

    arguments_json = json.dumps({"start_date": "2020-01-01", "end_date": "2020-12-31"})
    assert (
        run("ask", "total_spending", arguments_json, "--output", tmp_path / "answer")
        == 0
    )
    assert collect_by_key(
        spark.read.parquet(str(tmp_path / "answer")), "budget_id", "total_dollars"
    ) == {1: 10}

    assert (
        run("sql", "SELECT * FROM monthly_spend", "--output", tmp_path / "months") == 0
    )
    assert collect_by_key(
        spark.read.parquet(str(tmp_path / "months")), "year_month", "total_spend"
    ) == {None: 10, "2020-01": 10}


def test_show_sorts_accounts_and_weeks_by_date_descending(
    spark, warehouse, run, capsys
):
    rows = [
        (1, "a", "A", date(2025, month, 1), date(2025, month, 2)) for month in (5, 7, 6)
    ]
    schema = "budget_id long, account_id string, account_name string, last_used_date date, first_day_of_week date"
    for table_name in ("card_usage", "weekly_spend"):
        warehouse.store(table_name, make_df(spark, schema, rows))
        assert run("show", table_name) == 0
        assert re.findall(r"2025-0(\d)-01", capsys.readouterr().out) == ["7", "6", "5"]


def test_streams_read_from_landing_directories(spark, warehouse, run):
    land(
        make_responses_df(spark, response(1, record("polled"))),
        warehouse.landing("api_responses"),
    )
    land(
        make_feed_df(spark, make_feed_record(1, "fed", cleared="uncleared")),
        warehouse.landing("feed_records"),
    )
    # Synthetic chat message.
    message_row = (1, 1, "direct", NOW, "user", "hello")
    land(
        make_df(spark, schemas.CHAT_MESSAGES, [message_row]),
        warehouse.landing("chat_messages"),
    )
    assert [run("stream", name) for name in ("ingest", "balances", "history")] == [
        0,
        0,
        0,
    ]

    balances_df = warehouse.table("current_balances").read()
    assert collect_by_key(
        balances_df, "account_id", "settled_balance", "pending_balance"
    ) == {"card": (-10, -10)}
    assert collect_by_key(
        warehouse.table("conversation_history").read(), "content", "sent_at"
    ) == {"hello": NOW}


def test_weekly_summary_reflects_loaded_feed(spark, warehouse, run, capsys):
    warehouse.ledger.start_from(make_ledger_df(spark, transaction("a")))
    (initial_file,) = warehouse.ledger.read().inputFiles()
    land(
        make_feed_df(spark, make_feed_record(1, "a", amount=-2_500)),
        warehouse.landing("feed_records"),
    )
    assert run("load-feed") == 0

    assert run("unused-folders") == 0
    superseded_dir, empty_dir = capsys.readouterr().out.splitlines()
    assert (
        superseded_dir in initial_file
        and "quarantine" in empty_dir
        and not list(Path(empty_dir).rglob("*.parquet"))
    )

    assert run("weekly-summary", "--today", "2025-07-14") == 0
    assert "Net spending was $2.50 over 1 transaction(s)." in capsys.readouterr().out


def test_failed_command_returns_failure_exit_code(run):
    assert run("ingest") == cli.EXIT_FAILURE


def test_query_command_prints_result(spark, snapshots, capsys):
    assert cli.main(["query", "date_range_available", f"{snapshots}/sf0.001"]) == 0
    assert "min_date" in capsys.readouterr().out


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        get_docstring_summary(query) and get_docstring_summary(query) in help_text
        for query in discover_queries().values()
    )
