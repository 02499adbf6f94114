"""Boundary tests for insights and audits, using datasets small enough to verify by hand."""

from datetime import date, timedelta

import pytest

from pennyloom.ingest.monitoring import poll_health
from pennyloom.insights import charges, dashboards
from pennyloom.models.transactions import (
    enrich_transactions,
    spend_rows,
    stage_transactions,
)
from pennyloom.quality import audits, checks
from pennyloom.rules import CategoryRules
from tests.comparing import collect_by_key, collect_rows
from tests.samples import (
    NOW,
    TODAY,
    make_ledger_df,
    response,
    make_responses_df,
    transaction,
)


def paid(spark, *payments):
    """Build enriched transactions for one subscription payee from (day, dollars) pairs, using the day as the id."""
    ledger_df = make_ledger_df(
        spark,
        *(transaction(day, day, amount=-1000 * dollars) for day, dollars in payments),
    )
    return enrich_transactions(
        stage_transactions(ledger_df), CategoryRules(subscriptions=("%",))
    )


def test_duplicate_charges_are_detected_within_three_days(spark):
    spend_df = spend_rows(
        paid(
            spark,
            ("2025-01-30", 5),
            ("2025-02-02", 5),
            ("2025-02-03", 6),
            ("2025-02-06", 5),
        )
    )
    assert collect_by_key(charges.duplicate_charges(spend_df), "id", "earlier_id") == {
        "2025-02-02": "2025-01-30"
    }


def test_refund_matching_uses_ninety_day_lookback(spark):
    spend_df = spend_rows(
        paid(
            spark,
            ("2025-01-01", 5),
            ("2025-04-01", -5),
            ("2025-04-02", -5),
            ("2025-04-03", 5),
        )
    )
    assert collect_by_key(charges.match_refunds(spend_df), "id", "days_to_refund") == {
        "2025-04-01": 90,
        "2025-04-02": None,
    }


def test_price_change_requires_stable_previous_price(spark):
    prices = [
        (f"2025-0{month}-05", dollars)
        for month, dollars in enumerate([8, 10, 10, 12, 15, 15], start=1)
    ]
    changes = collect_by_key(
        charges.price_changes(paid(spark, *prices)),
        "date",
        "old_price",
        "new_price",
        "change",
    )
    assert changes == {date(2025, 4, 5): (10, 12, 0.2)}


def test_spending_pace_compares_month_to_date_and_projects_from_historical_average(
    spark,
):
    out_of_range = [("2025-03-31", 999), ("2025-07-21", 999)]
    spend_df = spend_rows(
        paid(
            spark,
            ("2025-04-20", 30),
            ("2025-06-21", 60),
            ("2025-07-20", 25),
            *out_of_range,
        )
    )
    metrics = ["month_to_date", "usual_to_date", "usual_month", "projected_month"]
    assert collect_by_key(
        dashboards.spending_pace(spend_df, TODAY), "category_name", *metrics
    ) == {"Groceries": (25, 10, 30, 45)}


def test_unsettled_transactions_are_bucketed_by_age_in_days(spark):
    days = [
        None,
        "2025-07-21",
        "2025-07-20",
        "2025-07-13",
        "2025-07-12",
        "2025-06-20",
        "2025-06-19",
    ]
    ledger_df = make_ledger_df(
        spark,
        transaction("settled"),
        *(transaction(str(day), day, cleared=None) for day in days),
    )
    counts = collect_by_key(
        audits.unsettled_ageing(ledger_df, TODAY), "age", "transaction_count"
    )
    assert counts == {"undated": 1, "future": 1, "pending": 2, "overdue": 2, "stale": 1}


def test_name_history_includes_only_entities_with_multiple_names(spark):
    ledger_df = make_ledger_df(
        spark,
        transaction("a"),
        transaction("b"),
        transaction("c", "2025-07-11", account_name="Gold"),
    )
    history = collect_by_key(
        audits.name_history(ledger_df), "name", "kind", "name_rows", "latest_name"
    )
    assert history == {"Card": ("account", 2, "Gold"), "Gold": ("account", 1, "Gold")}


def test_poll_health_counts_failures_since_last_success(spark):
    failed = response(3, http_status=500)
    stale = response(4, budget_id=2, fetched_at=NOW - timedelta(hours=25))
    null_body = response(5, budget_id=3, body=None)
    polls_df = make_responses_df(
        spark, response(1, body=""), response(2), failed, failed, stale, null_body
    )
    health = collect_by_key(
        poll_health(polls_df, NOW),
        "budget_id",
        "rejected",
        "rejected_since",
        "is_stale",
    )
    assert health == {1: (2, 1, False), 2: (0, 0, True), 3: (1, 1, True)}


@pytest.mark.parametrize(
    ("category", "failing"),
    [
        ("Groceries", {"enrich_transactions", "spend_rows"}),
        ("Inflow: Ready to Assign", {"enrich_transactions"}),
    ],
)
def test_uniqueness_check_fails_only_models_containing_duplicate_ids(
    spark, category, failing
):
    ledger_df = make_ledger_df(
        spark, transaction("twice"), transaction("twice", category_name=category)
    )
    report = collect_rows(
        checks.quality_report(
            enrich_transactions(ledger_df), ledger_df.select("budget_id").distinct()
        )
    )
    failures = {
        (row["model"], row["check_name"], row["failures"])
        for row in report
        if not row["passed"]
    }
    assert len(report) == 12 and failures == {(model, "unique", 1) for model in failing}
