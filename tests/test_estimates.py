"""Compare sketch estimates with exact results, and name suggestions with a brute-force pairwise search."""

from collections import Counter, defaultdict

import pytest

from pennyloom.insights import queries
from pennyloom.insights.yardsticks import QUANTILES
from pennyloom.payees.queries import similar_payee_names
from pennyloom.plain_sql import statement
from tests.brute_force import edit_distance
from tests.comparing import (
    assert_same_rows,
    connect,
    collect_by_key,
    collect_rows,
    fetch_sql_rows,
)


@pytest.fixture(params=["messy", "large"])
def snapshot(request, messy_snapshot, snapshots):
    return messy_snapshot if request.param == "messy" else f"{snapshots}/sf0.1"


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, snapshot):
    amounts_by_category = defaultdict(list)
    for row in fetch_sql_rows(
        connect(snapshot), f"{statement('spend_rows')} WHERE amount_spent > 0"
    ):
        amounts_by_category[row["category_name"]].append(row["amount_spent"])
    estimates = collect_by_key(
        queries.category_spend_quantiles(spark, snapshot),
        "category_name",
        "purchases",
        *QUANTILES,
    )
    assert estimates.keys() == amounts_by_category.keys()
    for category, (purchase_count, *values) in estimates.items():
        amounts = amounts_by_category[category]
        assert purchase_count == len(amounts) and values == sorted(values)
        for value, quantile in zip(values, QUANTILES.values(), strict=True):
            assert value in amounts
            assert (
                sum(amount < value for amount in amounts)
                <= (quantile + 0.005) * purchase_count + 1
            )
            assert (
                sum(amount <= value for amount in amounts)
                >= (quantile - 0.005) * purchase_count - 1
            )


def test_distinct_counts_are_within_five_percent(spark, snapshot):
    exact_counts_sql = f"""
        SELECT period, count(*) AS n, count(DISTINCT payee_name) AS payees, count(DISTINCT budget_id) AS budgets
        FROM (SELECT *, unnest([year_month, year_month[:4], 'all']) AS period FROM ({statement("spend_rows")}))
        WHERE date IS NOT NULL GROUP BY period
    """
    expected = {
        row["period"]: (
            row["n"],
            *(pytest.approx(row[name], rel=0.05) for name in ("payees", "budgets")),
        )
        for row in fetch_sql_rows(connect(snapshot), exact_counts_sql)
    }
    estimates_df = queries.distinct_payees_by_period(spark, snapshot)
    assert (
        collect_by_key(estimates_df, "period", "transaction_count", "payees", "budgets")
        == expected
    )


def test_similar_names_match_brute_force_pairwise_comparison(spark, messy_snapshot):
    staged_rows = fetch_sql_rows(
        connect(messy_snapshot),
        f"{statement('stage_transactions')} WHERE length(payee_name) >= 6",
    )
    counts = Counter(
        (row["budget_id"], row["payee_name"].lower()) for row in staged_rows
    )
    expected = []
    for (budget_id, name), row_count in counts.items():
        candidates = [
            (edit_distance(name, other_name), -other_count, other_name)
            for (other_budget_id, other_name), other_count in counts.items()
            if other_budget_id == budget_id and other_count > row_count
        ]
        distance, negated_count, suggestion = min(candidates, default=(3, 0, ""))
        if distance <= 2:
            name_fields = {
                "budget_id": budget_id,
                "name": name,
                "suggestion": suggestion,
            }
            expected.append(
                name_fields
                | {
                    "distance": distance,
                    "name_rows": row_count,
                    "suggestion_rows": -negated_count,
                }
            )
    assert expected
    assert_same_rows(collect_rows(similar_payee_names(spark, messy_snapshot)), expected)
