"""Tests for streaming queries with late data, duplicate deliveries, restarts and replayed batches."""

from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest

from pennyloom import schemas
from pennyloom.assistant.queries import answer_free_questions
from pennyloom.plain_sql import statement
from pennyloom.plans.loading import load_feed
from pennyloom.plans.maintenance import balances_report, savings_report
from pennyloom.rules import PayeeRules
from pennyloom.sources.dataset import Dataset
from pennyloom.sources.landing import land, stream_landed
from pennyloom.sources.published import PublishedTable
from pennyloom.streaming import history, ledger, queries, replies
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_by_key,
    replace_ledger,
    collect_rows,
)
from tests.samples import (
    NOW,
    make_feed_df,
    make_feed_record,
    make_df,
    make_ledger_df,
    record,
    response,
    transaction,
)


@pytest.fixture
def deliver(spark, warehouse, monkeypatch):
    """Return a helper that writes each batch to the landing directory and restarts the stream to process it.

    The first run fails right after publishing ``last_table``, so the next run replays its batch.
    """

    def run_batches(table, start_query, last_table, *batches):
        landing_dir = warehouse.landing(table)
        schema = schemas.TABLES[table]
        original_publish = PublishedTable._publish

        def publish_then_fail(target, after, schema, files, stamp=None):
            original_publish(target, after, schema, files, stamp)
            if Path(target.path).name == last_table and files:
                raise InterruptedError("made to stop")

        for batch_index, rows in enumerate(batches):
            land(make_df(spark, schema, rows), landing_dir)
            if batch_index > 0:
                start_query(
                    stream_landed(spark, landing_dir, schema)
                ).awaitTermination()
                continue
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="made to stop"
            ):
                patch.setattr(PublishedTable, "_publish", publish_then_fail)
                start_query(
                    stream_landed(spark, landing_dir, schema)
                ).awaitTermination()

    return run_batches


def test_late_response_does_not_overwrite_newer_response(warehouse, deliver):
    newer = response(5, record("a", memo="newer"), record("too old", "2025-07-05"))
    late = response(
        4,
        record("a", memo="late"),
        record("caught up", "2020-01-01"),
        full_refresh="Yes",
    )
    failed = response(6, record("a", memo="from an error page"), http_status=500)
    start_query = partial(ledger.ingest_responses, warehouse=warehouse)
    deliver("api_responses", start_query, "ledger", [newer], [late, newer, failed])
    assert collect_by_key(warehouse.ledger.read(), "id", "memo", "load_timestamp") == {
        "a": ("newer", newer["fetched_at"]),
        "caught up": (None, late["fetched_at"]),
    }
    assert collect_by_key(
        warehouse.quarantine("api_responses").read(), "response_id", "status"
    ) == {6: "http_error"}


def test_late_records_are_counted_and_stored_exactly_once(warehouse, deliver):
    first_batch = [
        make_feed_record(1, "a", "2025-07-05"),
        make_feed_record(2, "b", "2030-01-01"),
        make_feed_record(3, None),
    ]
    second_batch = [
        *first_batch,
        make_feed_record(4, "c", "2025-07-06"),
        make_feed_record(5, "d", "2025-06-20"),
    ]
    start_query = partial(ledger.watch_late_records, warehouse=warehouse)
    deliver(
        "feed_records", start_query, ledger.ARRIVAL_COUNTS, first_batch, second_batch
    )
    counts_df = warehouse.table(ledger.ARRIVAL_COUNTS).read()
    counts = collect_by_key(
        counts_df, "fetch_day", "on_time", "late", "future", "invalid", "max_days_late"
    )
    assert counts == {date(2025, 7, 20): (1, 2, 1, 1, 30)}
    assert collect_by_key(
        warehouse.table(ledger.LATE_RECORDS).read(), "id", "days_late"
    ) == {"a": 15, "d": 30}
    assert collect_by_key(
        warehouse.quarantine("feed_records").read(), "record_id", "reason"
    ) == {3: "null_id"}


def test_savings_report_drops_month_with_no_remaining_income(spark, warehouse, deliver):
    income_fields = {"amount": 100_000, "category_name": "Inflow: Ready to Assign"}
    ledger_df = make_ledger_df(
        spark, transaction("pay", "2025-05-01", **income_fields), transaction("food")
    )
    report = savings_report(warehouse, ledger_df, PayeeRules())
    june_update = make_feed_record(2, "pay", "2025-06-01", **income_fields)
    july_update = make_feed_record(3, "pay", "2025-07-01", **income_fields)
    stale_update = make_feed_record(1, "pay", "2025-04-01", **income_fields)
    start_query = partial(ledger.follow_feed, report=report)
    deliver(
        "feed_records",
        start_query,
        f"{report.name}_edits",
        [june_update],
        [july_update],
        [stale_update],
    )
    assert collect_by_key(report.read(), "year_month", "total_savings") == {
        "2025-07": 90
    }


def test_streaming_report_picks_up_external_loads_and_preserves_edits(spark, warehouse):
    store = warehouse.ledger
    landing_dir = warehouse.landing("feed_records")
    store.start_from(
        make_ledger_df(
            spark,
            *(transaction(name, account_id=name) for name in ("edited", "loaded")),
        )
    )
    report = balances_report(warehouse, store.read())
    land(
        make_feed_df(
            spark, make_feed_record(1, "edited", account_id="edited", amount=1000)
        ),
        landing_dir,
    )
    query = ledger.follow_feed(
        stream_landed(spark, landing_dir, schemas.FEED_RECORDS),
        report,
        "100 milliseconds",
        store,
    )
    try:
        query.processAllAvailable()
        load_feed(
            warehouse,
            make_feed_df(
                spark, make_feed_record(2, "loaded", account_id="loaded", amount=2000)
            ),
            NOW,
        )
        land(
            make_feed_df(
                spark, make_feed_record(3, "new", account_id="new", amount=3000)
            ),
            landing_dir,
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_by_key(report.read(), "account_id", "settled_balance") == {
        "edited": 1,
        "loaded": 2,
        "new": 3,
    }


def test_batch_rewrites_only_affected_partition_and_newer_load_supersedes_edits(
    spark, warehouse
):
    def make_income_fields(amount):
        return {"amount": amount, "category_name": "Inflow: Ready to Assign"}

    store = warehouse.ledger
    income_transactions = (
        transaction(f"m{month}", f"2025-0{month}-01", **make_income_fields(1000))
        for month in (5, 6, 7)
    )
    store.start_from(make_ledger_df(spark, *income_transactions))
    report = savings_report(warehouse, store.read(), PayeeRules()).over(store)
    report.start()
    unaffected_files = {
        path for path in report.read().inputFiles() if "2025-07" not in path
    }
    edits_table = warehouse.table(f"{report.name}_edits")
    for record_id in (1, 2):
        report.apply(
            make_feed_df(
                spark,
                make_feed_record(
                    record_id, "m7", **make_income_fields(2000 * record_id)
                ),
            )
        )
    assert collect_by_key(edits_table.read(), "id", "amount") == {"m7": 4000}

    load_feed(
        warehouse,
        make_feed_df(spark, make_feed_record(9, "m7", **make_income_fields(9000))),
        NOW,
    )
    report = report.over(store)
    report.start()
    report.apply(
        make_feed_df(spark, make_feed_record(3, "m7", **make_income_fields(3000)))
    )
    assert collect_by_key(report.read(), "year_month", "total_income") == {
        "2025-05": 1,
        "2025-06": 1,
        "2025-07": 9,
    }
    assert (
        len(unaffected_files) == 2
        and unaffected_files < set(report.read().inputFiles())
        and edits_table.read().isEmpty()
    )


def test_streamed_savings_match_sql_on_upserted_ledger(spark, messy_snapshot):
    connection = connect(messy_snapshot)
    replace_ledger(connection, statement("upsert_ledger"))
    streamed_df = queries.monthly_savings_stream(
        spark, messy_snapshot, files_per_batch=1
    )
    assert_matches_sql(streamed_df, connection, statement("monthly_savings"))


def test_file_and_directory_sources_are_streamed_exactly_once(
    spark, snapshots, messy_snapshot, tmp_path
):
    for snapshot, file_count in [(f"{snapshots}/sf0.001", 1), (messy_snapshot, 2)]:
        root = tmp_path / str(file_count)
        for _ in range(2):
            queries.history_stream(spark, snapshot, str(root), files_per_batch=1)
        assert (
            len(list(root.glob(f"tables/{history.HISTORY_TABLE}/versions/*.json")))
            == file_count
        )


def test_late_message_is_inserted_in_order_or_dropped(warehouse, deliver):
    def make_messages(*message_ids):
        # Synthetic chat turns.
        return [
            (
                message_id,
                1,
                "direct",
                NOW + timedelta(seconds=message_id),
                "user",
                f"turn {message_id}",
            )
            for message_id in message_ids
        ]

    null_text_message = (99, 2, "direct", NOW, "user", None)
    start_query = partial(history.remember_messages, warehouse=warehouse, length=3)
    deliver(
        "chat_messages",
        start_query,
        history.HISTORY_TABLE,
        [*make_messages(2, 3, 6), null_text_message],
        make_messages(1, 5, 6),
        make_messages(2),
    )
    assert collect_by_key(history.read_history(warehouse), "message_id", "turn_no") == {
        3: 1,
        5: 2,
        6: 3,
        99: 1,
    }
    assert warehouse.table(history.HISTORY_TABLE).read().count() == 4


def test_each_question_is_answered_once_as_of_event_date(spark, warehouse, deliver):
    def make_question(event_id, days_ago):
        # Synthetic chat event.
        event = {
            "event_id": event_id,
            "budget_id": 1,
            "event_time": NOW - timedelta(days=days_ago),
        }
        return event | {
            "type": "slash_command",
            "user_id": "U1",
            "text": "last purchase at shop?",
        }

    ledger_df = make_ledger_df(
        spark,
        transaction("a", "2025-07-10"),
        transaction("b", "2025-07-20", amount=None),
    )
    first_batch = [make_question(1, 0)]
    second_batch = [make_question(1, 0), make_question(2, 1), make_question(3, 11)]
    start_query = partial(
        replies.reply_to_requests, read_ledger=lambda: ledger_df, warehouse=warehouse
    )
    deliver("chat_events", start_query, replies.OUTBOX, first_batch, second_batch)
    assert collect_by_key(
        warehouse.table(replies.OUTBOX).read(), "event_id", "reply"
    ) == {
        1: "Your last transaction at Shop was on 2025-07-20 for None.",
        2: "Your last transaction at Shop was on 2025-07-10 for $10.00.",
        3: "I couldn't find any transactions matching 'shop'.",
    }


def test_streamed_replies_match_batch_job_for_in_order_events(
    spark, messy_snapshot, warehouse, deliver
):
    dataset = Dataset(spark, messy_snapshot)
    events = collect_rows(
        dataset.table("chat_events").orderBy("event_time", "event_id")
    )
    start_query = partial(
        replies.reply_to_questions,
        read_ledger=lambda: dataset.ledger,
        warehouse=warehouse,
    )
    deliver(
        "chat_events",
        start_query,
        replies.CHAT_OUTBOX,
        events[: len(events) // 2],
        events,
    )
    streamed_df = warehouse.table(replies.CHAT_OUTBOX).read()
    assert_same_rows(
        collect_rows(streamed_df),
        collect_rows(answer_free_questions(spark, messy_snapshot)),
    )


def test_chat_stream_retains_conversation_context_and_picks_up_new_loads(
    spark, warehouse
):
    landing_dir = warehouse.landing("chat_events")

    def send_message(event_id, text):
        # Synthetic chat event.
        event = {
            "event_id": event_id,
            "budget_id": 1,
            "event_time": NOW,
            "type": "slash_command",
            "user_id": "U1",
        }
        land(
            make_df(spark, schemas.CHAT_EVENTS, [event | {"text": text}]).coalesce(1),
            landing_dir,
        )

    warehouse.ledger.start_from(make_ledger_df(spark, transaction("july")))
    send_message(1, "total this month")
    events_df = stream_landed(spark, landing_dir, schemas.CHAT_EVENTS)
    query = replies.reply_to_questions(
        events_df, warehouse.ledger.read, warehouse, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        load_feed(
            warehouse,
            make_feed_df(
                spark, make_feed_record(1, "june", "2025-06-15", amount=-40_000)
            ),
            NOW,
        )
        send_message(2, "and the month before?")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_by_key(
        warehouse.table(replies.CHAT_OUTBOX).read(), "event_id", "reply"
    ) == {
        1: "*2025-07-01 to 2025-07-20*\nNet spending was $10.00 over 1 transaction(s).",
        2: "*2025-06-01 to 2025-06-30*\nNet spending was $40.00 over 1 transaction(s).",
    }
