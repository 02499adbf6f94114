"""Reports on a snapshot's payee names and rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pennyloom.models import queries as models
from pennyloom.payees import rule_effects, spellings
from pennyloom.sources.dataset import Dataset


def payee_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rule's coverage of the ledger, flagging rules that are unused or shadowed by earlier ones."""
    dataset = Dataset(spark, data_dir)
    return rule_effects.rule_coverage(dataset.ledger, dataset.payee_rules)


def settle_payee_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final value of each name when every scheduled run reapplies the correction rules."""
    dataset = Dataset(spark, data_dir)
    return rule_effects.resolve_corrections(dataset.ledger, dataset.payee_rules)


def payee_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group payee aliases linked by shared payee ids and bank names.

    Each group with several names is a candidate for a correction rule.
    """
    return spellings.group_aliases(Dataset(spark, data_dir).ledger)


def similar_payee_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for misspelled payees that the rules miss."""
    return spellings.find_similar_names(models.stage_transactions(spark, data_dir))
