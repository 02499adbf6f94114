"""Rebuild and validate the twelve derived tables.

A table that fails a key check for a budget is still written, but that budget is excluded from all downstream
tables. Other budgets are unaffected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    explode,
    lit,
    when,
)

from pennyloom.functions.money import CENTS_TOTAL_TYPE
from pennyloom.models import accounts, frequency, periods, transactions, utilities
from pennyloom.operators.columns import union_all
from pennyloom.quality.checks import (
    MODEL_KEYS,
    count_key_failures,
    prefilter_key_failures,
    report_failures,
)
from pennyloom.rules import CategoryRules, PayeeRules
from pennyloom.sources.published import Partitioning, PublishedTable
from pennyloom.sources.warehouse import Warehouse

# Each model and its direct dependencies, in topological order. The first model reads from the ledger.
MODELS: dict[str, tuple[str, ...]] = {
    "stage_transactions": (),
    "enrich_transactions": ("stage_transactions",),
    "income_rows": ("enrich_transactions",),
    "spend_rows": ("enrich_transactions",),
    "monthly_income": ("income_rows",),
    "monthly_spend": ("spend_rows",),
    "monthly_savings": ("monthly_income", "monthly_spend"),
    "weekly_spend": ("spend_rows",),
    "card_usage": ("enrich_transactions",),
    "utility_trends": ("enrich_transactions",),
    "transaction_frequency": ("enrich_transactions",),
    "next_projected_date": ("transaction_frequency",),
}

CHECK_RESULTS_TABLE = "check_results"

# A table's control total is the sum of the first of these columns present in its schema.
CONTROL_COLUMNS = (
    "total_savings",
    "total_income",
    "total_spend",
    "total_lifetime_spend",
    "amount_spent",
)


def _get_upstream_models(model: str) -> set[str]:
    return {
        ancestor
        for parent in MODELS[model]
        for ancestor in (parent, *_get_upstream_models(parent))
    }


@dataclass(frozen=True)
class ModelBuilder:
    """Builds the derived tables of a warehouse from a ledger."""

    warehouse: Warehouse
    ledger: DataFrame
    today: date
    payee_rules: PayeeRules = PayeeRules()
    category_rules: CategoryRules = CategoryRules()

    def build_all(self) -> None:
        """Rebuild and validate every table. Each atomically replaces its previous version once complete.

        Independent tables are built concurrently, so small jobs use capacity that large ones leave idle.
        """
        futures: dict[str, Future] = {}

        def build_after_dependencies(model: str) -> None:
            for parent in MODELS[model]:
                futures[parent].result()
            self.build_one(model)

        with ThreadPoolExecutor(len(MODELS)) as pool:
            for model in MODELS:
                futures[model] = pool.submit(
                    inheritable_thread_target(self.warehouse.spark)(
                        build_after_dependencies
                    ),
                    model,
                )
        for future in futures.values():
            future.result()
        self._store_check_results()

    def build_one(self, model: str) -> None:
        """Rebuild one table from its stored upstream tables and validate it."""
        inputs = [self.warehouse.table(name).read() for name in MODELS[model]] or [
            self.ledger
        ]
        df = self._definitions()[model](*inputs)
        if checked_upstream_models := sorted(
            _get_upstream_models(model) & MODEL_KEYS.keys()
        ):
            df = df.join(
                self.failures(checked_upstream_models), "budget_id", "left_anti"
            )
        self.warehouse.table(model).replace(df)
        if model in MODEL_KEYS:
            self._check(model)

    def check_all(self) -> None:
        """Run the key checks on the stored tables without rebuilding them."""
        for model in MODEL_KEYS:
            self._check(model)
        self._store_check_results()

    def failures(self, models: Iterable[str] = MODEL_KEYS) -> DataFrame:
        """Return the stored failures, with one row per budget and table that failed a check."""
        return union_all(self._failure_table(model).read() for model in models)

    def failed_models(self, models: Iterable[str]) -> list[str]:
        """Return the given models that have at least one stored check failure."""
        return [
            model
            for model in models
            if model in MODEL_KEYS and not self.failures([model]).isEmpty()
        ]

    def check_results(self) -> DataFrame:
        """Return the results of the last full build or check, including passes: twelve rows per budget."""
        return self.warehouse.table(CHECK_RESULTS_TABLE).read()

    def summary(self) -> DataFrame:
        """Return the status (``built``, ``failed`` or ``skipped``), row count and control total per budget and table."""
        model = col("model")
        failures = self.failures().select("budget_id", "model")
        downstream_models = array_compact(
            array(
                *(
                    when(model.isin(sorted(_get_upstream_models(name))), name)
                    for name in MODELS
                )
            )
        )
        summary_inputs = [
            self._budgets().withColumn("model", explode(lit(list(MODELS)))),
            failures.withColumn("failed", lit(True)),
            failures.withColumn("model", explode(downstream_models)).withColumn(
                "skipped", lit(True)
            ),
            *map(self._control_amounts, MODELS),
        ]
        status = (
            when(bool_or("skipped"), "skipped")
            .when(bool_or("failed"), "failed")
            .otherwise("built")
        )
        total = F.sum("amount").cast(CENTS_TOTAL_TYPE)
        model_groups = union_all(summary_inputs).groupBy("budget_id", model)
        return model_groups.agg(
            status.alias("status"),
            count("stored").alias("row_count"),
            total.alias("total"),
        )

    def _definitions(self) -> dict[str, Callable[..., DataFrame]]:
        return {
            "stage_transactions": lambda df: transactions.stage_transactions(
                df, self.payee_rules
            ),
            "enrich_transactions": lambda df: transactions.enrich_transactions(
                df, self.category_rules
            ),
            "income_rows": transactions.income_rows,
            "spend_rows": transactions.spend_rows,
            "monthly_income": periods.monthly_income,
            "monthly_spend": periods.monthly_spend,
            "monthly_savings": periods.monthly_savings,
            "weekly_spend": periods.weekly_spend,
            "card_usage": lambda df: accounts.card_usage(df, self.today),
            "utility_trends": lambda df: utilities.utility_trends(
                df, self.category_rules
            ),
            "transaction_frequency": lambda df: frequency.transaction_frequency(
                frequency.repeat_purchases(df)
            ),
            "next_projected_date": lambda df: frequency.next_projected_date(
                df, self.today
            ),
        }

    def _check(self, model: str) -> None:
        stored_df = self.warehouse.table(model).read()
        key = MODEL_KEYS[model]
        df = prefilter_key_failures(stored_df, key) if key == "id" else stored_df
        self._failure_table(model).replace(
            count_key_failures(df, key, {model: lit(True)})
        )

    def _store_check_results(self) -> None:
        self.warehouse.table(CHECK_RESULTS_TABLE).replace(
            report_failures(self.failures(), self._budgets())
        )

    def _failure_table(self, model: str) -> PublishedTable:
        # A partitioned table has no files when all checks pass, so Spark can skip the anti join on failed budgets.
        return self.warehouse.table(
            f"{model}_failures", Partitioning("table", col("model"))
        )

    def _budgets(self) -> DataFrame:
        return self.ledger.select("budget_id").distinct()

    def _control_amounts(self, model: str) -> DataFrame:
        df = self.warehouse.table(model).read()
        amount = next(
            (col(name) for name in CONTROL_COLUMNS if name in df.columns), lit(None)
        )
        return df.select(
            "budget_id",
            lit(model).alias("model"),
            lit(True).alias("stored"),
            amount.cast(CENTS_TOTAL_TYPE).alias("amount"),
        )
