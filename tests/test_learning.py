"""Tests for the ML models: holdout accuracy, no future data leakage, and sparse training data."""

import math
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import trunc

from pennyloom.assistant.tools import TOOLS
from pennyloom.learning import categories, forecasts, queries, routing, segments
from pennyloom.plain_sql import statement
from tests.comparing import (
    assert_same_rows,
    connect,
    collect_by_key,
    collect_rows,
    fetch_sql_rows,
)
from tests.samples import make_df

SPEND_SCHEMA = "budget_id long, id string, date date, payee_name string, category_name string, amount_spent decimal(18,2)"


@pytest.fixture
def snapshot(snapshots):
    return f"{snapshots}/sf0.01"


def make_spend_df(spark, rows):
    return make_df(spark, SPEND_SCHEMA, rows).withColumn(
        "first_day_of_month", trunc("date", "month")
    )


def test_suggests_categories_for_holdout_rows_and_from_stored_model(
    spark, snapshot, warehouse
):
    result_df = queries.suggest_categories(spark, snapshot, warehouse.root)
    suggestions = collect_by_key(
        result_df, "id", "kind", "suggested_category", "confidence"
    )
    eligible_filter = "date IS NOT NULL AND category_name NOT IN ('', 'Split')"
    eligible_rows = fetch_sql_rows(
        connect(snapshot), f"{statement('spend_rows')} WHERE {eligible_filter}"
    )
    unlabelled_ids = {
        row["id"] for row in eligible_rows if row["category_name"] == "Uncategorized"
    }
    holdout_rows = (
        row
        for row in eligible_rows
        if row["date"] >= date(2025, 5, 1) and row["id"] not in unlabelled_ids
    )
    true_labels = {row["id"]: row["category_name"] for row in holdout_rows}
    expected_kinds = dict.fromkeys(true_labels, "held_out") | dict.fromkeys(
        unlabelled_ids, "unlabelled"
    )
    assert {id: kind for id, (kind, _, _) in suggestions.items()} == expected_kinds
    assert all(
        category and 0 < confidence < 1
        for _, category, confidence in suggestions.values()
    )
    accuracy = np.mean(
        [suggestions[id][1] == category for id, category in true_labels.items()]
    )
    assert accuracy > 0.9
    assert warehouse.table(
        "category_suggestions_evaluation"
    ).read().first().accuracy == pytest.approx(accuracy)

    unseen_df = make_df(
        spark,
        "budget_id long, payee_name string",
        [(-1, "Unheard-of Barbers #7"), (-1, "")],
    )
    model_df = warehouse.table("category_model").read()
    predictions = collect_by_key(
        categories.suggest_categories(model_df, unseen_df),
        "payee_name",
        "suggested_category",
    )
    assert predictions["Unheard-of Barbers #7"] == "Haircut" and predictions[""]


def test_routes_questions_for_holdout_calls_and_from_stored_model(
    spark, snapshot, warehouse
):
    routed = collect_rows(
        queries.route_questions(spark, snapshot, warehouse_dir=warehouse.root)
    )
    assert (
        len(routed) > 100
        and np.mean([row["predicted_tool"] == row["tool_name"] for row in routed])
        > 0.85
    )
    assert_same_rows(
        collect_rows(
            queries.route_questions(spark, snapshot, warehouse.root, train=False)
        ),
        routed,
    )

    # Synthetic questions written for this test.
    unseen_df = make_df(
        spark, "question string", [("top payees",), ("TOP PAYEES",), ("",), ("zzz",)]
    )
    model_df = warehouse.table("routing_model").read()
    predictions = collect_by_key(
        routing.route_questions(model_df, unseen_df),
        "question",
        "predicted_tool",
        "confidence",
    )
    assert (
        predictions["top payees"] == predictions["TOP PAYEES"]
        and predictions["top payees"][0] == "spending_by_payee"
    )
    assert predictions[""] == predictions["zzz"] and 0.2 <= predictions[""][1] < 0.5


def test_routing_predicts_a_valid_tool_without_training_data(spark):
    model_df = routing.train_routing_model(
        make_df(spark, "question string, tool_name string", [])
    )
    (row,) = collect_rows(
        routing.route_questions(
            model_df, make_df(spark, "question string", [("anything",)])
        )
    )
    assert row["predicted_tool"] in TOOLS and row["confidence"] == 0.2


def test_spend_forecast_outperforms_last_month_baseline(spark, snapshot):
    monthly_rows = fetch_sql_rows(
        connect(snapshot), f"{statement('monthly_spend')} WHERE year_month IS NOT NULL"
    )
    totals = {
        (row["budget_id"], row["year_month"]): row["total_spend"] or 0
        for row in monthly_rows
    }
    training_budget_ids = [budget for budget, month in totals if month <= "2025-03"]
    eligible_budgets = {
        budget
        for budget in training_budget_ids
        if training_budget_ids.count(budget) >= 6
    }
    expected_keys = [
        (budget, f"2025-0{month}") for budget in eligible_budgets for month in (4, 5, 6)
    ]
    rows = collect_rows(queries.forecast_monthly_spend(spark, snapshot))
    actuals = {
        (row["budget_id"], row["year_month"]): row["actual_spend"] for row in rows
    }
    assert actuals == {key: totals.get(key, 0) for key in expected_keys}
    absolute_error = sum(
        abs(row["predicted_spend"] - float(row["actual_spend"])) for row in rows
    )
    assert absolute_error < sum(
        abs(totals.get((row["budget_id"], "2025-03"), 0) - row["actual_spend"])
        for row in rows
    )


def test_bill_forecast_substantially_outperforms_mean_baseline(spark, snapshot):
    bills = queries.forecast_utility_bills(spark, snapshot).toArrow().to_pandas()
    actuals = bills.amount_spent.astype(float)
    assert len(bills) > 100 and (bills.expected_amount > 0).all()
    assert (bills.expected_amount - actuals).abs().mean() < 0.4 * (
        bills.baseline_amount - actuals
    ).abs().mean()


def test_forecasts_have_no_target_leakage(spark):
    def run_forecasts(future_amount):
        months = range(6, 13)
        rows = [
            *(
                (
                    1,
                    f"m{month}",
                    date(2024, month, 5),
                    "Power",
                    "Electric",
                    Decimal(10 * month),
                )
                for month in months
            ),
            (1, "undated", None, "Power", "Electric", Decimal(1)),
            (1, "blank", date(2024, 12, 6), "Power", "", None),
            (1, "next", date(2025, 1, 5), "Power", "Unseen", future_amount),
            (2, "new", date(2025, 1, 5), "Power", "", future_amount),
        ]
        spend_df = make_spend_df(spark, rows)
        monthly = collect_by_key(
            forecasts.forecast_monthly_spend(spend_df, date(2025, 1, 1)),
            "year_month",
            "predicted_spend",
        )
        return monthly | collect_by_key(
            forecasts.forecast_utility_bills(spend_df, date(2025, 1, 1)),
            "id",
            "expected_amount",
        )

    baseline = run_forecasts(Decimal(1))
    assert baseline.keys() == {"2025-01", "2025-02", "2025-03", "next"} and all(
        map(math.isfinite, baseline.values())
    )
    assert run_forecasts(Decimal(10**6)) == baseline


def test_segments_have_low_inertia_and_exact_centroid_distances(
    spark, snapshot, warehouse
):
    charges = (
        connect(snapshot).sql(f"{statement('spend_rows')} WHERE amount_spent > 0").df()
    )
    category_spend = charges.pivot_table(
        "amount_spent", "budget_id", "category_name", "sum", fill_value=0
    )
    profiles = category_spend.div(category_spend.sum(axis=1), axis=0)
    result_df = queries.segment_budgets(spark, snapshot, warehouse.root)
    members = result_df.toArrow().to_pandas().set_index("budget_id").sort_index()

    assert profiles.shape[1] > 20 and list(members.segment.drop_duplicates()) == [
        1,
        2,
        3,
        4,
        5,
    ]
    centroid_offsets = profiles - profiles.groupby(members.segment).transform("mean")
    assert list(members.distance) == pytest.approx(
        list(np.linalg.norm(centroid_offsets, axis=1)), abs=1e-7
    )
    assert (members.distance**2).sum() < 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    share_totals_df = (
        warehouse.table("segment_profiles")
        .read()
        .groupBy("segment")
        .agg(F.sum("mean_share").alias("all"))
    )
    assert collect_by_key(share_totals_df, "segment", "all") == pytest.approx(
        dict.fromkeys(range(1, 6), 1)
    )


@pytest.mark.parametrize("budgets", [1, 3])
def test_assigns_one_segment_per_budget_when_fewer_budgets_than_segments(
    spark, budgets
):
    pairs = ((budget, category) for budget in range(budgets) for category in range(30))
    rows = [
        (budget, "a", None, "Shop", f"c{category}", Decimal(1 + (category == budget)))
        for budget, category in pairs
    ]
    members_df = segments.segment_budgets(make_spend_df(spark, rows)).members
    assert collect_by_key(members_df, "budget_id", "segment") == {
        budget: budget + 1 for budget in range(budgets)
    }


def test_lowest_spend_categories_still_separate_segments(spark):
    shared_rows = [
        (budget, "a", None, "Shop", f"c{i}", Decimal(10))
        for budget in range(25)
        for i in range(255)
    ]
    distinguishing_rows = [
        (budget, "b", None, "Shop", f"own {budget % 5}", Decimal(40))
        for budget in range(25)
    ]
    members_df = segments.segment_budgets(
        make_spend_df(spark, shared_rows + distinguishing_rows)
    ).members
    assert collect_by_key(members_df, "budget_id", "segment") == {
        budget: budget % 5 + 1 for budget in range(25)
    }


@pytest.mark.parametrize("budgets", [0, 3])
def test_identical_profiles_share_a_segment(spark, budgets):
    spend_df = make_spend_df(
        spark,
        [
            (budget, "a", None, "Shop", "", Decimal(budget + 1))
            for budget in range(budgets)
        ],
    )
    members_df = segments.segment_budgets(spend_df).members
    assert collect_by_key(
        members_df, "budget_id", "segment", "distance"
    ) == dict.fromkeys(range(budgets), (1, 0))
