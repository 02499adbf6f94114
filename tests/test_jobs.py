"""Test the results, intermediate outputs and restart behaviour of multi-step jobs."""

import json
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, format_string, lit, repeat, size

from pennyloom.ingest import responses
from pennyloom.plain_sql import statement
from pennyloom.plans import loading, nightly, queries, scheduled
from pennyloom.plans.build import MODELS, ModelBuilder
from pennyloom.rules import CategoryRules, PayeeRule, PayeeRules
from pennyloom.sources.files import Folder
from pennyloom.sources.landing import land
from pennyloom.sources.ledger_store import LedgerStore
from pennyloom.sources.published import PublishedTable
from tests.comparing import (
    assert_same_rows,
    connect,
    collect_by_key,
    replace_ledger,
    collect_rows,
    fetch_sql_rows,
)
from tests.samples import (
    NOW,
    TODAY,
    make_feed_df,
    make_feed_record,
    make_ledger_df,
    record,
    response,
    make_responses_df,
    transaction,
)

MONDAY_MORNING = datetime(2025, 7, 21, 14, tzinfo=UTC)


def land_responses(warehouse, *rows):
    land(make_responses_df(warehouse.spark, *rows), warehouse.landing("api_responses"))


def failed_models(connection):
    failures_by_budget = defaultdict(set)
    for check in fetch_sql_rows(
        connection, f"{statement('quality_report')} WHERE NOT passed"
    ):
        failures_by_budget[check["budget_id"]].add(check["model"])
    assert failures_by_budget
    return dict(failures_by_budget)


def stop(*_, **__):
    raise InterruptedError


def test_only_full_refresh_loads_old_records_and_neither_mode_deletes_rows(
    spark, warehouse
):
    warehouse.ledger.start_from(
        make_ledger_df(spark, transaction("history", "2020-01-01"))
    )
    records = [
        record("redated", "2025-07-06"),
        record("future", "2025-08-01"),
        record("old", "2025-07-05"),
    ]
    invalid = response(3, record("beside a bad one"), record(None))
    land_responses(
        warehouse,
        response(1, *records),
        response(2, record("redated", "2025-01-01")),
        invalid,
        invalid,
    )
    # Synthetic file, deliberately corrupted for this test.
    Path(warehouse.landing("api_responses"), "torn.json").write_text(
        '{"response_id": 4, "bo'
    )

    loading.ingest(warehouse, TODAY, NOW)
    incremental_dates = {
        "history": date(2020, 1, 1),
        "redated": date(2025, 7, 6),
        "future": date(2025, 8, 1),
    }
    assert collect_by_key(warehouse.ledger.read(), "id", "date") == incremental_dates
    loading.ingest(warehouse, TODAY, NOW, full_refresh=True)
    refreshed_dates = {"redated": date(2025, 1, 1), "old": date(2025, 7, 5)}
    assert (
        collect_by_key(warehouse.ledger.read(), "id", "date")
        == incremental_dates | refreshed_dates
    )
    quarantined = collect_by_key(
        warehouse.quarantine("api_responses").read(), "status", "body"
    )
    assert quarantined == {
        "bad_record": invalid["body"],
        "bad_body": '{"response_id": 4, "bo',
    }


def test_second_ingest_skips_processed_files_and_preserves_timestamps_and_newer_rows(
    spark, warehouse
):
    first_response = response(1, record("a", memo="polled"), record("b"))
    land_responses(warehouse, first_response)
    loading.ingest(warehouse, TODAY, NOW)
    loading.load_feed(
        warehouse, make_feed_df(spark, make_feed_record(1, "a", memo="newer")), NOW
    )
    for path in Path(warehouse.landing("api_responses")).glob("*.json"):
        path.write_text("deliberately corrupted for the test")

    land_responses(
        warehouse, first_response, response(2, record("a", memo="late"), record("c"))
    )
    for _ in range(2):
        loading.ingest(warehouse, TODAY, MONDAY_MORNING)
    stored = collect_by_key(warehouse.ledger.read(), "id", "memo", "load_timestamp")
    assert stored == {
        "a": ("newer", NOW),
        "b": (None, NOW),
        "c": (None, MONDAY_MORNING),
    }
    assert collect_by_key(loading.export_landed(warehouse, TODAY), "id", "memo") == {
        "a": "late",
        "b": None,
        "c": None,
    }
    assert warehouse.quarantine("api_responses").read().isEmpty()


def test_response_body_can_exceed_variant_size_limit(spark):
    large_record = format_string(
        '{"id":"a","date":"2025-07-10","memo":"%s"},',
        repeat(col("id").cast("string"), 2**20),
    )
    body = concat(
        lit('{"data":{"transactions":['),
        repeat(large_record, 137),
        lit(json.dumps(record("b")) + "]}}"),
    )
    validated_df = responses.check_responses(
        spark.range(1).select(lit(200).alias("http_status"), body.alias("body"))
    )
    assert validated_df.select("status", size("records")).collect() == [("ok", 138)]


def test_response_body_must_be_a_single_valid_json_document(spark):
    valid = response(0, record("a"))["body"]
    # Synthetic response bodies, deliberately corrupted for this test.
    malformed = [
        f"{valid} x",
        f"{valid},{valid}",
        f"[{valid}]",
        valid[:-1],
        valid.replace('"', "'"),
        f"{valid}]",
    ]
    malformed += [
        valid[:-2] + ',"x":tru}}',
        valid[:-1] + ',"x":[1,]}',
        '{"x":NaN,' + valid[1:],
    ]
    malformed += [valid.replace("false", "fals")]
    responses_df = make_responses_df(
        spark, *(response(i, body=body) for i, body in enumerate([valid, *malformed]))
    )
    statuses = collect_by_key(
        responses.check_responses(responses_df).select("body", "status"),
        "body",
        "status",
    )
    assert statuses == {valid: "ok"} | dict.fromkeys(malformed, "bad_body")


def test_subtransactions_of_any_type_are_preserved_as_json(spark):
    values = {"text": "oops", "quoted list": "[]", "list": [{"memo": "é"}], "number": 5}
    responses_df = make_responses_df(
        spark,
        response(
            1, *(record(id, subtransactions=value) for id, value in values.items())
        ),
    )
    actual = collect_by_key(
        responses.read_payloads(responses_df), "id", "subtransactions"
    )
    assert {id: json.loads(text) for id, text in actual.items()} == values


def test_interrupted_nightly_run_is_logged_once_and_includes_late_responses(
    warehouse, monkeypatch
):
    run_at = datetime(2025, 7, 21, 3, tzinfo=UTC)
    at_cutoff = response(
        1, record("a", amount=-5), record("old", "2025-07-06"), fetched_at=run_at
    )
    after_cutoff = response(
        2, record("a", amount=-7), fetched_at=run_at + timedelta(microseconds=1)
    )
    land_responses(warehouse, at_cutoff, at_cutoff, after_cutoff)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PublishedTable, "clear", stop)
        nightly.run_nightly_loads(warehouse)
    land_responses(
        warehouse,
        after_cutoff,
        response(3, record("a", amount=-1)),
        response(4, http_status=500),
    )
    metrics = (
        "responses",
        "rejected",
        "records",
        "too_old",
        "inserted",
        "updated",
        "amount_change",
    )
    assert collect_by_key(nightly.run_nightly_loads(warehouse), "run_at", *metrics) == {
        run_at: (3, 1, 3, 1, 1, 0, -5),
        run_at + timedelta(days=1): (1, 0, 1, 0, 0, 1, -2),
    }
    assert collect_by_key(warehouse.ledger.read(), "id", "amount") == {"a": -7}


def test_failed_load_keeps_export_and_skips_model_build(warehouse, monkeypatch):
    land_responses(warehouse, response(1, record("a")))
    monkeypatch.setattr(LedgerStore, "upsert", stop)
    with pytest.raises(InterruptedError):
        scheduled.refresh_and_build(
            warehouse, TODAY, NOW, PayeeRules(), CategoryRules()
        )
    assert len(list(Path(warehouse.exports).glob("year=*/month=*/day=*/*.csv"))) == 15
    assert not warehouse.table("stage_transactions").exists()


def test_build_summary_matches_sql_reference(spark, messy_snapshot):
    connection = connect(messy_snapshot)
    failures_by_budget = failed_models(connection)
    expected = []
    budget_ids = [
        row["budget_id"]
        for row in fetch_sql_rows(connection, "SELECT DISTINCT budget_id FROM ledger")
    ]
    for model in MODELS:
        rows = fetch_sql_rows(connection, statement(model))
        total_columns = [
            "total_savings",
            "total_income",
            "total_spend",
            "total_lifetime_spend",
            "amount_spent",
        ]
        column = next((name for name in total_columns if name in rows[0]), None)
        for budget_id in budget_ids:
            skipped = model == "monthly_savings" and budget_id in failures_by_budget
            values = [
                row.get(column)
                for row in rows
                if row["budget_id"] == budget_id and not skipped
            ]
            amounts = [amount for amount in values if amount is not None]
            status = (
                "skipped"
                if skipped
                else (
                    "failed"
                    if model in failures_by_budget.get(budget_id, ())
                    else "built"
                )
            )
            metrics = {
                "row_count": len(values),
                "total": sum(amounts) if amounts else None,
            }
            expected.append(
                {"budget_id": budget_id, "model": model, "status": status} | metrics
            )
    assert_same_rows(
        collect_rows(queries.build_models(spark, messy_snapshot)), expected
    )


def test_duplicate_id_excludes_its_budget_from_downstream_models(spark, warehouse):
    builder = ModelBuilder(
        warehouse,
        make_ledger_df(
            spark, transaction("a"), transaction("a"), transaction("b", budget_id=2)
        ),
        TODAY,
    )
    builder.build_all()
    outcomes = {
        (row["budget_id"], row["model"]): (row["status"], row["row_count"])
        for row in collect_rows(builder.summary())
    }
    upstream_outcomes = {
        "stage_transactions": ("built", 2),
        "enrich_transactions": ("failed", 2),
    }
    expected = dict.fromkeys(MODELS, ("skipped", 0)) | upstream_outcomes
    assert {model: outcomes[1, model] for model in MODELS} == expected
    assert {outcomes[2, model][0] for model in MODELS} == {"built"} and outcomes[
        2, "weekly_spend"
    ] == ("built", 1)
    results = collect_rows(builder.check_results())
    failed_checks = (row for row in results if not row["passed"])
    failures = [
        (row["budget_id"], row["model"], row["check_name"], row["failures"])
        for row in failed_checks
    ]
    assert len(results) == 24 and failures == [(1, "enrich_transactions", "unique", 1)]


def test_build_error_skips_only_downstream_models(spark, warehouse, monkeypatch):
    built = []
    monkeypatch.setattr(
        ModelBuilder,
        "build_one",
        lambda _, model: stop() if model == "spend_rows" else built.append(model),
    )
    with pytest.raises(InterruptedError):
        ModelBuilder(warehouse, make_ledger_df(spark), TODAY).build_all()
    assert MODELS.keys() - set(built) == {
        "spend_rows",
        "monthly_spend",
        "weekly_spend",
        "monthly_savings",
    }
    assert all(
        built.index(parent) < built.index(model)
        for model in built
        for parent in MODELS[model]
    )


def test_manual_refresh_reports_savings_from_loaded_ledger(spark, messy_snapshot):
    connection = connect(messy_snapshot)
    replace_ledger(connection, statement("ingest_incremental"))
    failures_by_budget = failed_models(connection)
    expected = [
        row
        for row in fetch_sql_rows(connection, statement("monthly_savings"))
        if row["budget_id"] not in failures_by_budget
    ]
    assert expected
    assert_same_rows(
        collect_rows(queries.refresh_and_build(spark, messy_snapshot)), expected
    )


def test_monday_run_builds_digest_from_loaded_and_corrected_ledger(
    spark, messy_snapshot
):
    connection = connect(messy_snapshot)
    replace_ledger(
        connection, statement("ingest_incremental").replace("2025-07-06", "2025-07-07")
    )
    replace_ledger(connection, statement("correct_ledger_payees"))
    failures_by_budget = failed_models(connection)
    digest_sql = (
        statement("weekly_digest")
        .replace("2025-07-13", "2025-07-20")
        .replace("2025-07-07", "2025-07-14")
    )
    expected = [
        row
        for row in fetch_sql_rows(connection, digest_sql)
        if row["budget_id"] not in failures_by_budget
    ]
    assert expected
    assert_same_rows(
        collect_rows(queries.scheduled_run(spark, messy_snapshot)), expected
    )


def test_restarted_run_does_not_reapply_payee_corrections(
    spark, warehouse, monkeypatch
):
    rules = PayeeRules((PayeeRule(1, "shop", "Store"), PayeeRule(2, "store", "Group")))
    land_responses(warehouse, response(1, record("a", "2025-07-15")))
    original_publish_text = Folder.publish_text

    def fail_before_correction_checkpoint(folder, name, text):
        return (
            stop()
            if name == "correct_payees"
            else original_publish_text(folder, name, text)
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish_text", fail_before_correction_checkpoint)
        scheduled.scheduled_run(warehouse, MONDAY_MORNING, rules, CategoryRules())

    monkeypatch.setattr(scheduled, "ingest", stop)
    scheduled.scheduled_run(warehouse, MONDAY_MORNING, rules, CategoryRules())
    digest = collect_by_key(warehouse.table("weekly_digest").read(), "section", "name")
    assert digest == {"total": None, "category": "Groceries", "payee": "Store"}
    assert "Store" in warehouse.table("weekly_messages").read().first().message


@pytest.mark.parametrize(
    ("instant", "is_due"),
    [
        ("2025-07-21T14:00Z", True),
        ("2025-07-21T15:00Z", False),
        ("2025-01-20T15:59Z", True),
        ("2025-07-22T02:00Z", False),
        ("2025-07-20T14:00Z", False),
    ],
)
def test_digest_is_due_during_monday_9am_hour_in_local_time(instant, is_due):
    assert scheduled.is_digest_time(datetime.fromisoformat(instant)) is is_due


def test_applying_incremental_report_changes_matches_full_rebuild(
    spark, messy_snapshot, warehouse
):
    connection = connect(messy_snapshot)

    def fetch_monthly_totals():
        rows = fetch_sql_rows(connection, statement("monthly_spend"))
        return {
            (row["budget_id"], row["year_month"]): row["total_spend"] for row in rows
        }

    report = fetch_monthly_totals()
    changes = collect_rows(
        queries.refresh_changed_reports(spark, messy_snapshot, warehouse.root)
    )
    for change in changes:
        key = change["budget_id"], change["year_month"]
        assert (key in report) == (change["action"] != "insert")
        assert report.pop(key, None) == change["old_total"]
        assert (
            change["action"] != "update" or change["old_total"] != change["new_total"]
        )
        if change["action"] != "delete":
            report[key] = change["new_total"]
    replace_ledger(connection, statement("upsert_ledger"))
    assert changes and report == fetch_monthly_totals()
    assert queries.refresh_changed_reports(
        spark, messy_snapshot, warehouse.root
    ).isEmpty()
