"""Manually maintained rules that correct payee names and label categories.

Rules are treated as configuration and compiled into column expressions, so applying a typical rule set requires no
join or shuffle, regardless of ledger size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, lit, lower, when

from pennyloom.functions.patterns import matches
from pennyloom.functions.text import normalize_apostrophes
from pennyloom.operators.columns import with_computed_once
from pennyloom.operators.joins import join_per_group

MAX_RULES = 10_000

# Above this many rules, it is cheaper to evaluate them on distinct names and join back than to evaluate them per row.
MAX_RULES_PER_ROW = 200


def _collect_rules(rules_df: DataFrame) -> list[Row]:
    rows = rules_df.coalesce(1).take(MAX_RULES + 1)
    if len(rows) > MAX_RULES:
        raise ValueError(f"a rule table may hold at most {MAX_RULES} rules")
    return rows


@dataclass(frozen=True)
class PayeeRule:
    """A rule that replaces names matching ``pattern`` with ``corrected_name``."""

    rule_id: int
    pattern: str
    corrected_name: str


@dataclass(frozen=True)
class PayeeRules:
    """Payee correction rules in evaluation order. An empty rule set only normalizes apostrophes."""

    rules: tuple[PayeeRule, ...] = ()

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> PayeeRules:
        """Load rules from a ``payee_rules`` table in ascending order of priority, then rule id."""
        rows = sorted(
            _collect_rules(rules_df), key=lambda row: (row.priority, row.rule_id)
        )
        return cls(
            tuple(
                PayeeRule(row.rule_id, row.pattern, row.corrected_name) for row in rows
            )
        )

    def first_match(
        self, lower_name: Column, value_fn: Callable[[PayeeRule], object]
    ) -> Column:
        """Return ``value_fn(rule)`` for the first rule matching a lowercase name, or null if none matches."""
        case_expr = when(lit(False), None)
        for rule in self.rules:
            case_expr = case_expr.when(
                matches(lower_name, rule.pattern), value_fn(rule)
            )
        return case_expr

    def correct(self, df: DataFrame, column: str = "payee_name") -> DataFrame:
        """Normalize apostrophes in a name column, then apply the first matching rule in a single pass."""
        if len(self.rules) <= MAX_RULES_PER_ROW:
            return self._correct_each(df, column)
        name = col(column)
        corrected_name = col("_corrected")
        lookup_df = self._correct_each(
            df.select(name).distinct().withColumn("_corrected", name), "_corrected"
        )
        joined_df = join_per_group(
            df, lookup_df.filter(corrected_name != name), [column], "left"
        )
        return joined_df.withColumn(column, coalesce(corrected_name, name)).drop(
            "_corrected"
        )

    def _correct_each(self, df: DataFrame, column: str) -> DataFrame:
        normalized_df = df.withColumn(column, normalize_apostrophes(col(column)))
        corrected_name = self.first_match(
            col("_lower_name"), lambda rule: rule.corrected_name
        )
        prepared_df = normalized_df.withColumn("_lower_name", lower(column))
        return with_computed_once(
            prepared_df, column, coalesce(corrected_name, column)
        ).drop("_lower_name")


@dataclass(frozen=True)
class CategoryRules:
    """Patterns that classify a category as a recurring fee, a subscription or a utility."""

    recurring_fees: tuple[str, ...] = ()
    subscriptions: tuple[str, ...] = ()
    utilities: tuple[str, ...] = ()

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> CategoryRules:
        """Load rules from a ``category_rules`` table, ignoring unknown rule kinds."""
        rows = sorted(_collect_rules(rules_df), key=lambda row: row.rule_id)

        def get_patterns(kind: str) -> tuple[str, ...]:
            return tuple(row.pattern for row in rows if row.rule_kind == kind)

        return cls(
            get_patterns("recurring_fee"),
            get_patterns("subscription"),
            get_patterns("utility"),
        )
