"""Check that jobs avoid unnecessary shuffles and writes. All chat messages here are synthetic."""

import json
import re
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pennyloom import schemas
from pennyloom.assistant.answers import execute_tool_calls
from pennyloom.assistant.calls import validate_tool_calls
from pennyloom.assistant.conversations import key_messages
from pennyloom.assistant.free_questions import answer_questions
from pennyloom.models.accounts import card_usage
from pennyloom.models.transactions import enrich_transactions
from pennyloom.operators import joins
from pennyloom.plans.answering import answer_chat_log
from pennyloom.plans.build import ModelBuilder
from pennyloom.plans.restore import restore_responses
from pennyloom.rules import PayeeRule, PayeeRules
from pennyloom.sources import keyed as keyed_tables
from pennyloom.sources.dataset import Dataset
from pennyloom.sources.landing import read_landed
from pennyloom.sources.ledger_store import with_unknown_arrival
from pennyloom.streaming.ledger import ingest_responses
from tests.comparing import assert_same_rows, collect_by_key, collect_rows
from tests.samples import (
    NOW,
    TODAY,
    make_df,
    make_ledger_df,
    record,
    response,
    make_responses_df,
    transaction,
)


@pytest.fixture
def as_if_large(spark):
    """Simulate large tables by lowering the threshold so that Spark does not auto-broadcast them."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_shuffled_columns(plan):
    """Return the input column names of each shuffle in a query plan."""
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]


def read_intermediate_rows(spark, written_plans, step):
    (path,) = (path for path in written_plans if Path(path).name.startswith(step))
    return spark.read.parquet(path)


def day(offset):
    return date(2025, 1, 1) + timedelta(days=offset)


def answer_sample_calls(spark, *call_specs):
    """Execute (tool, start day, end day, limit) calls on a ledger of 100 daily $10 purchases with distinct payees."""
    rows = (
        transaction(f"t{i}", str(day(i)), payee_name=f"Shop {i}") for i in range(100)
    )
    calls = (
        (
            call_id,
            1,
            NOW,
            None,
            tool,
            json.dumps(
                {"start_date": str(day(start)), "end_date": str(day(end))} | limit
            ),
        )
        for call_id, (tool, start, end, limit) in enumerate(call_specs)
    )
    return execute_tool_calls(
        make_ledger_df(spark, *rows),
        validate_tool_calls(make_df(spark, schemas.TOOL_CALLS, calls)),
    )


def test_listings_fetch_only_days_within_the_limit(spark, written_plans):
    result_df = answer_sample_calls(
        spark,
        ("recent_transactions", 0, 90, {"limit": 1}),
        ("recent_transactions", 0, 40, {"limit": 2}),
    )
    listed_dates = {
        (row["call_id"], row["row_no"]): row["date"] for row in collect_rows(result_df)
    }
    assert listed_dates == {(0, 1): day(90), (1, 1): day(40), (1, 2): day(39)}
    assert read_intermediate_rows(spark, written_plans, "listed").count() == 3


@pytest.mark.parametrize(
    ("ranges", "subtotals"), [(2, 2), (40, 104)], ids=["by range", "by day and month"]
)
def test_selection_is_preaggregated_by_day_only_for_many_date_ranges(
    spark, written_plans, ranges, subtotals
):
    result_df = answer_sample_calls(
        spark, *(("total_spending", i, 99 - i, {}) for i in range(ranges))
    )
    assert collect_by_key(result_df, "call_id", "dollars") == {
        i: 10 * (100 - 2 * i) for i in range(ranges)
    }
    assert (
        read_intermediate_rows(spark, written_plans, "totals-by-period").count()
        == subtotals
    )


def test_rendered_tables_are_joined_to_questions_without_being_shuffled(
    spark, warehouse, written_plans, as_if_large
):
    question = {
        "event_id": 1,
        "budget_id": 1,
        "event_time": NOW,
        "text": "spending by payee this month",
    }
    events_df = make_df(
        spark,
        schemas.CHAT_EVENTS,
        [question | {"type": "message", "channel_type": "im", "channel": "direct"}],
    )
    (message,) = collect_rows(
        answer_chat_log(warehouse, make_ledger_df(spark, transaction("a")), events_df)
    )
    *_, plan = written_plans.values()
    shuffled_columns = set().union(*get_shuffled_columns(plan))
    assert (
        "Shop" in message["reply"]
        and "part_no" in shuffled_columns
        and not shuffled_columns & {"body", "table"}
    )


def test_identical_questions_share_answer_rows(spark, written_plans):
    question = {
        "event_time": NOW,
        "text": "spending by payee this month",
        "type": "message",
        "channel_type": "im",
    }
    senders = (
        {"event_id": i, "budget_id": budget_id, "channel": f"D{i}"}
        for i, budget_id in enumerate([1, 1, 1, 2])
    )
    events_df = make_df(
        spark, schemas.CHAT_EVENTS, [question | sender for sender in senders]
    )
    ledger_df = make_ledger_df(
        spark, transaction("a"), transaction("b", payee_name="Kiosk", budget_id=2)
    )
    messages = collect_rows(answer_questions(ledger_df, key_messages(events_df)))
    replies = {message["event_id"]: message["reply"] for message in messages}
    assert len(messages) == 4 and replies[0] == replies[1] == replies[2]
    assert [("Shop" in replies[i], "Kiosk" in replies[i]) for i in (0, 3)] == [
        (True, False),
        (False, True),
    ]
    assert read_intermediate_rows(spark, written_plans, "answers").count() == 4


def assert_rewrite_without_shuffle(plan):
    """Assert that the keys to remove are broadcast, with no shuffle between the anti join and the write."""
    *preceding_lines, join_prefix = plan[
        : plan.index("BroadcastHashJoin LeftAnti")
    ].splitlines()
    depth = len(join_prefix)
    for line in reversed(preceding_lines):
        if (indent := len(line) - len(line.lstrip(" :+-"))) < depth:
            assert "Exchange" not in line
            depth = indent


def test_upsert_does_not_shuffle_unchanged_rows(
    spark, warehouse, written_plans, as_if_large
):
    warehouse.ledger.start_from(
        make_ledger_df(spark, transaction("edited"), transaction("copied"))
    )
    warehouse.ledger.upsert(
        with_unknown_arrival(make_ledger_df(spark, transaction("edited", memo="new")))
    )
    *_, plan = written_plans.values()
    assert_rewrite_without_shuffle(plan)
    assert collect_by_key(warehouse.ledger.read(), "id", "memo") == {
        "edited": "new",
        "copied": None,
    }


def test_selection_excludes_payees_outside_its_date_ranges(spark, written_plans):
    result_df = answer_sample_calls(
        spark, ("spending_by_payee", 0, 0, {}), ("total_spending", 98, 99, {})
    )
    assert collect_by_key(result_df, "call_id", "payee_name", "dollars") == {
        0: ("Shop 0", 10),
        1: (None, 20),
    }
    assert read_intermediate_rows(spark, written_plans, "selected-kinds").count() == 3


def test_restored_responses_are_compressed_and_read_back_unchanged(
    spark, warehouse, tmp_path
):
    responses_df = make_responses_df(
        spark, response(1, *(record(f"t{i}") for i in range(100)))
    )
    responses_df.write.parquet(f"{tmp_path}/api_responses.parquet")
    restore_responses(warehouse, Dataset(spark, str(tmp_path)))
    landing_dir = warehouse.landing("api_responses")
    assert_same_rows(
        collect_rows(read_landed(spark, landing_dir, schemas.API_RESPONSES)),
        collect_rows(responses_df),
    )
    assert (
        sum(path.stat().st_size for path in Path(landing_dir).glob("part-*"))
        < len(responses_df.first().body) / 5
    )


def test_bloom_filter_with_fewer_slots_than_keys_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "SIEVE_SLOTS", 64)
    keys_df = make_df(spark, "id long", [(None,), *((i,) for i in range(300))])
    matched_ids = [
        row.id
        for row in joins.bloom_filter_by_keys(
            keys_df.union(spark.range(300, 5000)), keys_df, ["id"]
        ).collect()
    ]
    assert {None, *range(300)} <= set(matched_ids) and len(set(matched_ids)) == len(
        matched_ids
    ) < 500


def test_streaming_ingest_does_not_shuffle_unchanged_rows(
    spark, warehouse, tmp_path, written_plans, as_if_large
):
    make_responses_df(spark, response(1, record("edited", memo="new"))).write.parquet(
        f"{tmp_path}/api_responses.parquet"
    )
    warehouse.ledger.start_from(
        make_ledger_df(spark, transaction("edited"), transaction("copied"))
    )
    ingest_responses(
        Dataset(spark, str(tmp_path)).stream("api_responses"), warehouse
    ).awaitTermination()
    *_, plan = written_plans.values()
    assert_rewrite_without_shuffle(plan)
    assert collect_by_key(warehouse.ledger.read(), "id", "memo") == {
        "edited": "new",
        "copied": None,
    }


def test_stored_tables_use_zstd_compression(spark, warehouse):
    warehouse.ledger.start_from(make_ledger_df(spark, transaction("a")))
    (file,) = Path(warehouse.root).rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_large_correction_rewrites_in_batches_and_commits_once(
    spark, warehouse, written_plans, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "KEYS_PER_COPY", 2)
    ledger, months = warehouse.ledger, range(1, 6)
    rows = [
        transaction(f"{name}{month}", f"2025-0{month}-01", payee_name=name)
        for name in "AB"
        for month in months
    ]
    ledger.start_from(make_ledger_df(spark, *rows))
    ledger.correct_payees(PayeeRules((PayeeRule(1, "a", "C"),)), "morning")
    _, *rewrite_plans = written_plans.values()
    assert (len(rewrite_plans), ledger.table.version(), ledger.read().count()) == (
        3,
        2,
        10,
    )
    for plan in rewrite_plans:
        assert_rewrite_without_shuffle(plan)
    assert collect_by_key(ledger.read(), "id", "payee_name") == {
        row["id"]: row["payee_name"].replace("A", "C") for row in rows
    }


def count_rows_per_file(ledger):
    return [
        row["count"]
        for row in ledger.table.located()
        .groupBy(keyed_tables.FILE_COLUMN)
        .count()
        .collect()
    ]


def test_sort_partition_count_scales_with_row_width(spark, warehouse, monkeypatch):
    ledger_df = make_ledger_df(
        spark, *(transaction(f"t{i}", budget_id=i) for i in range(40))
    )
    monkeypatch.setattr(
        keyed_tables,
        "VALUES_PER_SORT",
        10 * len(with_unknown_arrival(ledger_df).columns),
    )
    warehouse.ledger.start_from(ledger_df)
    assert count_rows_per_file(warehouse.ledger) == [10] * 4


def test_correction_does_not_coalesce_rewritten_files_into_one_sort(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "ROWS_PER_FILE", 20)
    monkeypatch.setattr(keyed_tables, "STORED_BYTES_PER_SORT", 1 << 20)
    ledger = warehouse.ledger
    original_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    rows = [
        transaction(f"t{i}", budget_id=i, payee_name="B" if i % 20 else "A")
        for i in range(160)
    ]
    ledger.start_from(make_ledger_df(spark, *rows))
    ledger.correct_payees(PayeeRules((PayeeRule(1, "a", "C"),)), "morning")
    assert sorted(count_rows_per_file(ledger)) == [8, *[19] * 8]
    assert collect_by_key(ledger.read(), "id", "payee_name") == {
        row["id"]: row["payee_name"].replace("A", "C") for row in rows
    }
    assert (
        spark.conf.get("spark.sql.files.maxPartitionBytes") == original_partition_bytes
    )


def test_build_prefilters_duplicate_and_null_ids_by_hash(
    spark, warehouse, written_plans
):
    ledger_df = make_ledger_df(
        spark, *map(transaction, ["a", "a", "b", None]), transaction("b", budget_id=2)
    )
    builder = ModelBuilder(warehouse, ledger_df, TODAY)
    for model in ("stage_transactions", "enrich_transactions"):
        builder.build_one(model)
    *_, plan = written_plans.values()
    assert collect_by_key(
        builder.failures(["enrich_transactions"]), "budget_id", "unique", "not_null"
    ) == {1: (1, 1)}
    assert "id" not in get_shuffled_columns(plan)[0]


def test_card_usage_groups_names_with_hash_aggregation(spark, warehouse, written_plans):
    ledger_df = make_ledger_df(
        spark,
        transaction("a", amount=-50_000),
        transaction("b", "2025-07-11", payee_name="Kiosk"),
    )
    usage_df = warehouse.store(
        "usage", card_usage(enrich_transactions(ledger_df), TODAY)
    )
    (plan,) = written_plans.values()
    assert collect_by_key(
        usage_df, "account_id", "top_payee_name", "last_transaction_payee_name"
    ) == {"card": ("Shop", "Kiosk")}
    assert set(re.findall(r"\) (\w+Aggregate)\nInput.*\nKeys \[5\]", plan)) == {
        "HashAggregate"
    }
