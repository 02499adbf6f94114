"""Data quality checks and audits for a snapshot directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, lit

from pennyloom.models.transactions import enrich_transactions, stage_transactions
from pennyloom.operators.columns import union_all
from pennyloom.quality import audits, checks
from pennyloom.sources.csv_archive import split_records, parse_complete_records
from pennyloom.sources.dataset import SNAPSHOT_DAY, Dataset


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the twelve key checks on the derived tables for each budget, without quarantining any rows."""
    dataset = Dataset(spark, data_dir)
    return checks.quality_report(
        enrich_transactions(stage_transactions(dataset.ledger, dataset.payee_rules)),
        dataset.budgets,
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids within each feed batch. ``n_records`` is 1 if redelivery is the only cause."""
    feed_df = Dataset(spark, data_dir).table("feed_records")
    return checks.check_unique(
        feed_df, "id", ["batch_id"], count_distinct("record_id").alias("n_records")
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed records with a null id or date, and ledger rows with a null date.

    The derived tables' keys depend on these columns, so this catches source rows that would fail a build.
    """
    dataset = Dataset(spark, data_dir)
    feed_nulls_df = checks.check_not_null(
        dataset.table("feed_records"), "id", "date"
    ).select(
        lit("feed_records").alias("table_name"),
        "column_name",
        "budget_id",
        "record_id",
        "id",
    )
    ledger_nulls_df = checks.check_not_null(dataset.ledger, "date").select(
        lit("ledger").alias("table_name"), "column_name", "budget_id", "id"
    )
    return union_all([feed_nulls_df, ledger_nulls_df])


def reconcile_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that are missing, duplicated or stale in the CSV archive or the ledger."""
    dataset = Dataset(spark, data_dir)
    files_df = dataset.table("export_files")
    return audits.reconcile_exports(
        dataset.ledger, parse_complete_records(split_records(files_df)), files_df
    )


def transfer_pair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that both legs of every transfer exist, reference each other and sum to zero.

    A broken pair makes a transfer between a budget's accounts change its total balance.
    """
    return audits.transfer_pair_audit(Dataset(spark, data_dir).ledger)


def spend_definition_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between the assistant's monthly total and the spend report."""
    dataset = Dataset(spark, data_dir)
    return audits.spend_definition_bridge(dataset.ledger, dataset.payee_rules)


def unsettled_ageing(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Report the amount and age of unsettled transactions for each account.

    The reports exclude these rows, so stale ones cause spending to be understated.
    """
    return audits.unsettled_ageing(Dataset(spark, data_dir).ledger, today)


def name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find renamed accounts, payees and categories, which appear as separate entries in the reports."""
    return audits.name_history(Dataset(spark, data_dir).ledger)
