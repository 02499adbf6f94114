"""Train each model on the older part of a snapshot, score the newer part, and store the model and its evaluation.

With ``train=False``, a query scores with the model that an earlier run saved in ``warehouse_dir``.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from pennyloom.assistant.tools import TOOLS
from pennyloom.learning import categories, evaluation, forecasts, routing, segments
from pennyloom.models import queries as models
from pennyloom.models.transactions import enrich_transactions
from pennyloom.models.utilities import filter_utility_bills
from pennyloom.sources.dataset import Dataset
from pennyloom.sources.warehouse import Warehouse


def suggest_categories(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    holdout_start: date = date(2025, 5, 1),
    *,
    train: bool = True,
) -> DataFrame:
    """Suggest categories for uncategorized transactions, and for held-out labelled ones to measure accuracy."""
    warehouse = Warehouse(spark, warehouse_dir)
    dated = models.spend_rows(spark, data_dir).filter(col("date").isNotNull())
    is_train = col("date") < holdout_start
    is_labelled = categories.is_labelled()
    category = col("category_name")
    model = warehouse.table("category_model")
    if train:
        model.replace(
            categories.train_category_model(dated.filter(is_labelled & is_train))
        )

    kind = when(category == categories.UNCATEGORIZED, "unlabelled").when(
        is_labelled & ~is_train, "held_out"
    )
    to_score = dated.filter(kind.isNotNull()).select(
        "budget_id", "id", kind.alias("kind"), "payee_name", category
    )
    is_correct = when(
        col("kind") == "held_out", category.eqNullSafe(col("suggested_category"))
    )
    scored = categories.suggest_categories(model.read(), to_score)
    stored = evaluation.write_evaluation(
        warehouse, "category_suggestions", scored, evaluation.accuracy(is_correct)
    )
    return stored.drop("payee_name", "category_name")


def route_questions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    holdout_start: datetime = datetime(2025, 6, 1, tzinfo=UTC),
    *,
    train: bool = True,
) -> DataFrame:
    """Return the predicted and actual tool (named query) for each held-out question.

    Questions routed with high confidence can skip the language model.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    call_log = Dataset(spark, data_dir).table("tool_calls")
    calls = call_log.filter(col("question").isNotNull() & col("tool_name").isin(*TOOLS))
    is_train = col("called_at") < holdout_start
    model = warehouse.table("routing_model")
    if train:
        model.replace(routing.train_routing_model(calls.filter(is_train)))

    scored = routing.route_questions(
        model.read(), calls.filter(~is_train).select("call_id", "tool_name", "question")
    )
    metrics = evaluation.accuracy(col("predicted_tool") == col("tool_name"))
    return evaluation.write_evaluation(
        warehouse, "routed_questions", scored.drop("question"), metrics
    )


def forecast_monthly_spend(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_month: date = date(2025, 4, 1),
) -> DataFrame:
    """Return three months of predicted and actual spending per budget, evaluated against a last-month baseline."""
    scored = forecasts.forecast_monthly_spend(
        models.spend_rows(spark, data_dir), first_month
    )
    metrics = evaluation.mean_absolute_errors(
        "actual_spend", "predicted_spend", "last_month_spend"
    )
    stored = evaluation.write_evaluation(
        Warehouse(spark, warehouse_dir), "spend_forecast", scored, metrics
    )
    return stored.drop("last_month_spend")


def forecast_utility_bills(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = date(2025, 1, 1),
) -> DataFrame:
    """Predict the amount of each new utility bill, evaluated against the mean of its payee's earlier bills.

    The forecast accounts for seasonality, so it can distinguish a high winter bill from an incorrect one.
    """
    enriched = enrich_transactions(models.stage_transactions(spark, data_dir))
    bills = filter_utility_bills(enriched, Dataset(spark, data_dir).category_rules)
    scored = forecasts.forecast_utility_bills(bills, first_day)
    metrics = evaluation.mean_absolute_errors(
        "amount_spent", "expected_amount", "baseline_amount"
    )
    return evaluation.write_evaluation(
        Warehouse(spark, warehouse_dir), "bill_forecast", scored, metrics
    )


def segment_budgets(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each budget's segment and its distance from the segment centroid, and store the centroids.

    A segment groups budgets with a similar spending mix, so each can be compared with its peers.
    """
    segmentation = segments.segment_budgets(models.spend_rows(spark, data_dir))
    Warehouse(spark, warehouse_dir).table("segment_profiles").replace(
        segmentation.profiles
    )
    return segmentation.members
