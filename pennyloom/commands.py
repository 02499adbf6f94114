"""CLI command handlers. Each takes a SparkSession and the parsed options, and may return an exit status."""

from __future__ import annotations

import json
import logging
from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from pennyloom import schemas
from pennyloom.assistant.digest import weekly_digest
from pennyloom.assistant.tools import run_query
from pennyloom.catalog import discover_queries
from pennyloom.models.accounts import last_used_first
from pennyloom.models.periods import newest_weeks_first
from pennyloom.plans import (
    answering,
    backfill,
    copies,
    loading,
    maintenance,
    nightly,
    scheduled,
)
from pennyloom.plans.build import MODELS, ModelBuilder
from pennyloom.rules import CategoryRules, PayeeRules
from pennyloom.sources import landing
from pennyloom.sources.database import DatabaseLedger
from pennyloom.sources.dataset import Dataset
from pennyloom.sources.warehouse import Warehouse
from pennyloom.streaming import history, ledger, replies

log = logging.getLogger(__name__)

EXIT_CHECKS_FAILED = 3
STREAMS = (
    "ingest",
    "late-records",
    "savings",
    "balances",
    "history",
    "replies",
    "chat",
)

# Stored tables are unordered, so these reports are sorted at display time.
DISPLAY_ORDERS = {"card_usage": last_used_first, "weekly_spend": newest_weeks_first}


def _load_rules(
    spark: SparkSession, options: Namespace
) -> tuple[PayeeRules, CategoryRules]:
    if options.rules is None:
        return PayeeRules(), CategoryRules()
    dataset = Dataset(spark, options.rules)
    return dataset.payee_rules, dataset.category_rules


def _resolve_today(options: Namespace) -> date:
    return options.today or scheduled.to_home_timezone(options.at).date()


def _open_database_ledger(
    spark: SparkSession, url: str, options: Namespace
) -> DatabaseLedger:
    properties = (
        json.loads(options.properties.read_text()) if options.properties else None
    )
    return DatabaseLedger(spark, url, options.table, properties)


def _read_landing_table(warehouse: Warehouse, table: str) -> DataFrame:
    return landing.read_landed(
        warehouse.spark, warehouse.landing(table), schemas.TABLES[table]
    )


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)


def _sort_for_display(name: str, df: DataFrame) -> DataFrame:
    return DISPLAY_ORDERS[name](df) if name in DISPLAY_ORDERS else df


def import_ledger(spark: SparkSession, options: Namespace) -> None:
    """Initialize the warehouse ledger from a Parquet or database table, unless it already exists."""
    if options.source.startswith("jdbc:"):
        source_df = _open_database_ledger(spark, options.source, options).read()
    else:
        source_df = spark.read.schema(schemas.LEDGER).parquet(options.source)
    Warehouse(spark, options.warehouse).ledger.start_from(
        source_df.fillna({"budget_id": options.budget})
    )


def land(spark: SparkSession, options: Namespace) -> None:
    """Write one budget's saved API responses to the landing directory."""
    responses_df = landing.read_raw_response_bodies(
        spark, options.source, options.budget, options.full_refresh
    )
    landing.land(
        responses_df, Warehouse(spark, options.warehouse).landing(loading.RESPONSES)
    )


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Export recent days as CSV and load the landed API responses into the ledger."""
    loading.ingest(
        Warehouse(spark, options.warehouse),
        _resolve_today(options),
        options.at,
        full_refresh=options.full_refresh,
        days_back=options.days_back,
    )


def load_nightly(spark: SparkSession, options: Namespace) -> None:
    """Load new responses in nightly batches and show the run log for each budget."""
    run_log_df = nightly.run_nightly_loads(Warehouse(spark, options.warehouse))
    _write_or_show(run_log_df.orderBy(desc("run_at"), "budget_id"), options)


def recover(spark: SparkSession, options: Namespace) -> None:
    """Backfill missing ledger transactions from the CSV archive and show the inserted rows."""
    _write_or_show(backfill.backfill(Warehouse(spark, options.warehouse)), options)


def load_feed(spark: SparkSession, options: Namespace) -> None:
    """Load the landed feed records into the ledger."""
    warehouse = Warehouse(spark, options.warehouse)
    loading.load_feed(
        warehouse, _read_landing_table(warehouse, loading.FEED), options.at
    )


def correct_payees(spark: SparkSession, options: Namespace) -> None:
    """Apply the payee rules to the ledger's raw payee names, once per run ID."""
    payee_rules, _ = _load_rules(spark, options)
    Warehouse(spark, options.warehouse).ledger.correct_payees(
        payee_rules, options.run_id
    )


def build(spark: SparkSession, options: Namespace) -> int | None:
    """Rebuild and validate one or all derived tables, or run only the checks."""
    warehouse = Warehouse(spark, options.warehouse)
    builder = ModelBuilder(
        warehouse,
        warehouse.ledger.read(),
        _resolve_today(options),
        *_load_rules(spark, options),
    )
    if options.checks_only:
        builder.check_all()
    elif options.model:
        builder.build_one(options.model)
    else:
        builder.build_all()
    if failed_models := builder.failed_models(
        [options.model] if options.model else MODELS
    ):
        log.error(
            "key checks failed for some budgets in %s; see the tables <name>_failures",
            ", ".join(failed_models),
        )
        return EXIT_CHECKS_FAILED
    return None


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Load landed data, rebuild the derived tables and show monthly savings."""
    warehouse = Warehouse(spark, options.warehouse)
    _write_or_show(
        scheduled.refresh_and_build(
            warehouse, _resolve_today(options), options.at, *_load_rules(spark, options)
        ),
        options,
    )


def scheduled_run(spark: SparkSession, options: Namespace) -> None:
    """Run the production pipeline. Rerun with the same timestamp to resume."""
    warehouse = Warehouse(spark, options.warehouse)
    scheduled.scheduled_run(
        warehouse,
        options.at,
        *_load_rules(spark, options),
        full_refresh=options.full_refresh,
    )


def weekly_summary(spark: SparkSession, options: Namespace) -> None:
    """Publish and show each budget's digest for the previous week, regardless of the current weekday."""
    warehouse = Warehouse(spark, options.warehouse)
    digest_df = weekly_digest(
        warehouse.ledger.read(), _resolve_today(options), payee_limit=None
    )
    _write_or_show(answering.publish_digest(warehouse, digest_df), options)


def ask(spark: SparkSession, options: Namespace) -> None:
    """Run one of the five named queries on the ledger."""
    ledger_df = Warehouse(spark, options.warehouse).ledger.read()
    if options.budget is not None:
        ledger_df = ledger_df.filter(col("budget_id") == options.budget)
    result_df = run_query(ledger_df, options.tool, **options.arguments)
    _write_or_show(
        result_df.orderBy(
            *(name for name in ("budget_id", "row_no") if name in result_df.columns)
        ),
        options,
    )


def answer_calls(spark: SparkSession, options: Namespace) -> None:
    """Execute the landed tool calls and store one JSON result per call."""
    warehouse = Warehouse(spark, options.warehouse)
    answering.answer_call_log(
        warehouse, warehouse.ledger.read(), _read_landing_table(warehouse, "tool_calls")
    )


def answer_questions(spark: SparkSession, options: Namespace) -> None:
    """Store a reply to every natural-language question in the landed chat events."""
    warehouse = Warehouse(spark, options.warehouse)
    answering.answer_chat_log(
        warehouse,
        warehouse.ledger.read(),
        _read_landing_table(warehouse, "chat_events"),
    )


def show(spark: SparkSession, options: Namespace) -> None:
    """Show a stored table, sorting accounts by most recent use and weeks newest first."""
    df = Warehouse(spark, options.warehouse).table(options.name).read()
    _write_or_show(_sort_for_display(options.name, df), options)


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL statement on the warehouse's tables."""
    Warehouse(spark, options.warehouse).create_views()
    _write_or_show(spark.sql(options.statement), options)


def sync_database(spark: SparkSession, options: Namespace) -> None:
    """Write ledger rows changed since the last sync to a relational database."""
    copies.sync_warehouse(
        Warehouse(spark, options.warehouse),
        _open_database_ledger(spark, options.url, options),
    )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming query over the landing directories, either until caught up or indefinitely."""
    warehouse = Warehouse(spark, options.warehouse)
    interval = options.every
    max_files = options.files_per_batch

    def read_stream(table: str) -> DataFrame:
        return landing.stream_landed(
            spark, warehouse.landing(table), schemas.TABLES[table], max_files
        )

    match options.name:
        case "ingest":
            responses_df = landing.stream_responses(
                spark, warehouse.landing(loading.RESPONSES), max_files
            )
            streaming_query = ledger.ingest_responses(
                responses_df, warehouse, every=interval
            )
        case "late-records":
            streaming_query = ledger.watch_late_records(
                read_stream(loading.FEED), warehouse, every=interval
            )
        case "savings":
            payee_rules, _ = _load_rules(spark, options)
            report = maintenance.savings_report(
                warehouse, warehouse.ledger.read(), payee_rules
            )
            streaming_query = ledger.follow_feed(
                read_stream(loading.FEED), report, interval, warehouse.ledger
            )
        case "balances":
            report = maintenance.balances_report(warehouse, warehouse.ledger.read())
            streaming_query = ledger.follow_feed(
                read_stream(loading.FEED), report, interval, warehouse.ledger
            )
        case "history":
            streaming_query = history.remember_messages(
                read_stream("chat_messages"), warehouse, every=interval
            )
        case "replies":
            streaming_query = replies.reply_to_requests(
                read_stream("chat_events"), warehouse.ledger.read, warehouse, interval
            )
        case _:
            streaming_query = replies.reply_to_questions(
                read_stream("chat_events"), warehouse.ledger.read, warehouse, interval
            )
    streaming_query.awaitTermination()


def unused_folders(spark: SparkSession, options: Namespace) -> None:
    """List the directories of superseded table versions for retention cleanup."""
    for table in Warehouse(spark, options.warehouse).stored_tables().values():
        for folder in table.unused_folders():
            print(folder)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a snapshot directory."""
    _write_or_show(
        _sort_for_display(
            options.name, discover_queries()[options.name](spark, options.data_dir)
        ),
        options,
    )
