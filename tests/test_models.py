"""Tests for the derived tables, using a ledger small enough to verify by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from pennyloom.assistant import tools
from pennyloom.models import accounts, frequency, periods, transactions, utilities
from pennyloom.rules import CategoryRules, PayeeRule, PayeeRules
from tests.comparing import assert_same_rows, collect_by_key, collect_rows
from tests.samples import make_ledger_df, transaction

TODAY = date(2025, 3, 15)
INFLOW = "Inflow: Ready to Assign"
CATEGORY_RULES = CategoryRules(("%annual fee%",), ("%subscription%",), ("%electric%",))

ROWS = [
    (
        "m01",
        "2025-01-01",
        5_000_000,
        "Starting Balance",
        INFLOW,
        "Checking",
        {"cleared": "reconciled"},
    ),
    ("m02", "2025-01-03", 2_000_000, "Employer", INFLOW, "Checking", {}),
    ("m03", "2025-01-05", -12_345, "Mia’s Market", "Groceries", "Card", {}),
    ("m04", "2025-01-06", -80_000, "City Power", "Electric", "Checking", {}),
    ("m05", "2025-01-31", -30_000, "Barber", "Haircut", "Card", {}),
    ("m06", "2025-01-31", 1_500, "Interest Paid", INFLOW, "Checking", {}),
    ("m07", "2025-02-06", -100_000, "City Power", "Electric", "Checking", {}),
    ("m08", "2025-02-10", -500_000, "Transfer : Card", None, "Checking", {}),
    ("m09", "2025-02-11", -9_990, "Pinterest", "Streaming Subscription", "Card", {}),
    ("m10", "2025-02-12", -20_000, None, "Groceries", "Card", {}),
    ("m11", "2025-02-18", -40_000, "Shoe Shop", "Clothes", "Card", {}),
    ("m12", "2025-02-19", 40_000, "Shoe Shop", "Clothes", "Card", {}),
    ("m13", "2025-03-01", -35_000, "Barber", "Haircut", "Card", {}),
    (
        "m14",
        "2025-03-03",
        -95_000,
        "Card Issuer",
        "💳 Annual Fee",
        "Card",
        {"deleted": None},
    ),
    (
        "m15",
        "2025-03-04",
        -7_000,
        "Mia’s Market",
        "Groceries",
        "Card",
        {"cleared": "uncleared"},
    ),
    ("m16", "2025-04-02", -60_000, "Barber", "Haircut", "Card", {"deleted": True}),
    ("m17", "2024-12-20", 100_000, "Employer", INFLOW, "Checking", {}),
]


@pytest.fixture(scope="module")
def ledger(spark):
    def make_row(id, day, amount, payee, category, account, overrides):
        fields = {
            "payee_name": payee,
            "category_name": category,
            "account_id": account,
            "account_name": account,
        }
        return transaction(id, day, amount=amount, **fields, **overrides)

    return make_ledger_df(spark, *(make_row(*values) for values in ROWS))


@pytest.fixture(scope="module")
def enriched(ledger):
    return transactions.enrich_transactions(
        transactions.stage_transactions(ledger), CATEGORY_RULES
    )


def test_staging_drops_deleted_and_uncleared_rows(enriched):
    payees = collect_by_key(enriched, "id", "payee_name")
    assert {row[0] for row in ROWS} - payees.keys() == {"m15", "m16"}
    assert payees["m03"] == "Mia's Market"


@pytest.mark.parametrize("idle_rules", [0, 1000], ids=["row by row", "name by name"])
def test_first_matching_payee_rule_applies_once(spark, idle_rules):
    unmatched_rules = (
        PayeeRule(10 + i, f"nobody {i}%", "Never") for i in range(idle_rules)
    )
    rules = PayeeRules(
        (
            *unmatched_rules,
            PayeeRule(2, "MIA'S%", "Second"),
            PayeeRule(1, "mia%", "Hidden"),
            PayeeRule(3, "second", "Third"),
        )
    )
    df = make_ledger_df(
        spark,
        transaction("a", payee_name="Mia‘s"),
        transaction("b", payee_name=None),
        transaction("c"),
    )
    assert collect_by_key(rules.correct(df), "id", "payee_name") == {
        "a": "Second",
        "b": None,
        "c": "Shop",
    }
    assert rules.correct(df).columns == df.columns


def test_enrichment_adds_calendar_and_label_columns(enriched):
    calendar = collect_by_key(
        enriched, "id", "amount_spent", "first_day_of_week", "day_of_week"
    )
    assert calendar["m03"] == (Decimal("12.35"), date(2024, 12, 30), "Sunday   ")
    label_columns = [
        "transaction_type",
        "fee_category",
        "subscription_category",
        "credit_card_fee_category",
    ]
    labels = collect_by_key(enriched, "id", *label_columns)
    assert labels["m08"] == ("transfer", "other", "other", "other")
    assert labels["m09"] == ("interest", "other", "subscription", "other")
    assert labels["m14"] == (
        "non-transfer",
        "recurring fees",
        "other",
        "credit card fee",
    )


def test_income_and_spend_exclude_transfers_starting_balances_and_null_payees(enriched):
    assert sorted(
        collect_by_key(transactions.income_rows(enriched), "id", "amount")
    ) == ["m02", "m06", "m17"]
    spend_ids = sorted(
        collect_by_key(transactions.spend_rows(enriched), "id", "amount")
    )
    assert spend_ids == ["m03", "m04", "m05", "m07", "m11", "m12", "m13", "m14"]


def test_savings_cover_only_income_months_and_are_not_zero_filled(enriched):
    income_df = transactions.income_rows(enriched)
    spend_df = transactions.spend_rows(enriched)
    savings_df = periods.monthly_savings(
        periods.monthly_income(income_df), periods.monthly_spend(spend_df)
    )
    assert collect_by_key(
        savings_df, "year_month", "total_savings", "savings_rate", "savings_status"
    ) == {
        "2024-12": (None, None, None),
        "2025-01": (Decimal("1879.15"), 1879.15 / 2001.5, "saved"),
    }
    assert_same_rows(
        collect_rows(periods.savings_from_transactions(enriched)),
        collect_rows(savings_df),
    )


def test_weekly_pct_change_is_relative_to_current_week(enriched):
    weeks = collect_rows(
        periods.newest_weeks_first(
            periods.weekly_spend(transactions.spend_rows(enriched))
        )
    )
    assert [week["total_spend"] for week in weeks] == [
        95,
        35,
        0,
        100,
        30,
        80,
        Decimal("12.35"),
    ]
    assert [week["pct_change"] for week in weeks] == pytest.approx(
        [60 / 95, 1, 0, 0.7, -50 / 30, 0.845625, None]
    )


def test_card_usage(enriched):
    card, checking = collect_rows(
        accounts.last_used_first(accounts.card_usage(enriched, TODAY))
    )
    assert (
        card.items()
        >= {
            "total_lifetime_spend": Decimal("107.34"),
            "total_lifetime_transaction_count": 7,
            "days_since_last_use": 14,
            "top_payee_spend": 65,
            "top_payee_by_count_name": "Barber",
            "current_month_spend": 35,
        }.items()
    )
    assert (
        checking.items()
        >= {
            "total_lifetime_spend": Decimal("-6921.50"),
            "top_payee_name": "City Power",
            "current_month_transaction_count": 0,
            "top_category_current_month": None,
        }.items()
    )


def test_utility_mom_change_is_relative_to_previous_bill(enriched):
    trends_df = utilities.utility_trends(enriched, CATEGORY_RULES)
    assert collect_by_key(trends_df, "id", "previous_month_amount", "mom_change") == {
        "m04": (None, None),
        "m07": (80, 0.25),
    }


def test_next_purchase_date_is_projected_from_mean_interval(enriched):
    intervals_df = frequency.transaction_frequency(frequency.repeat_purchases(enriched))
    assert collect_by_key(intervals_df, "id", "days_between") == {
        "m05": None,
        "m13": 29,
    }
    projected_df = frequency.next_projected_date(intervals_df, TODAY)
    assert collect_by_key(projected_df, "id", "next_projected_date") == {
        "m13": datetime(2025, 3, 30)
    }


def test_named_queries_include_uncleared_rows_and_date_range_includes_deleted_rows(
    ledger,
):
    march_df = tools.run_query(
        ledger, "total_spending", start_date="2025-03-01", end_date="2025-03-31"
    )
    assert collect_by_key(
        march_df, "budget_id", "total_dollars", "transaction_count"
    ) == {1: (137, 3)}
    assert collect_by_key(
        tools.date_range_available(ledger), "budget_id", "max_date"
    ) == {1: date(2025, 4, 2)}
