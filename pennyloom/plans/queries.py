"""Entry points that run each job end to end on a snapshot directory and return its stored output.

Jobs use the warehouse at ``warehouse_dir``, defaulting to a new warehouse in the shared working directory.
Any missing inputs (ledger, landed responses, CSV archive) are first restored from the snapshot.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pennyloom.ingest import history
from pennyloom.ingest.merge import select_rows_to_load, upsert
from pennyloom.operators.columns import union_all
from pennyloom.plans import archive, backfill, loading, maintenance, nightly, scheduled
from pennyloom.plans.answering import DIGEST, answer_call_log
from pennyloom.plans.build import ModelBuilder
from pennyloom.plans.restore import restore_archive, restore_responses
from pennyloom.sources.dataset import SNAPSHOT_DAY, SNAPSHOT_TIME, Dataset
from pennyloom.sources.warehouse import Warehouse

DATABASE_URL_SETTING = "spark.pennyloom.database.url"

# The first digest run after the snapshot: Monday at 09:00 in the home time zone.
NEXT_DIGEST_RUN = datetime(2025, 7, 21, 14, tzinfo=UTC)


def _prepare_warehouse(dataset: Dataset, warehouse_dir: str | None) -> Warehouse:
    warehouse = Warehouse(dataset.spark, warehouse_dir)
    warehouse.ledger.start_from(dataset.ledger)
    restore_responses(warehouse, dataset)
    return warehouse


def validate_responses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the validation result for each response and quarantine those that are not ``ok``."""
    return loading.validate_responses(
        Warehouse(spark, warehouse_dir), Dataset(spark, data_dir).table("api_responses")
    )


def export_daily_csv(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    today: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Export the last 15 days from the landed responses, and read the files back.

    Recent data can still change, so each run overwrites all 15 daily partitions. Older ones are kept as an archive.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    restore_responses(warehouse, Dataset(spark, data_dir))
    return loading.export_landed(warehouse, today)


def ingest_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Run an incremental load with a 14-day lookback and return the ledger.

    Invalid responses are quarantined and the recent days are exported first. Rows are never deleted.
    """
    warehouse = _prepare_warehouse(Dataset(spark, data_dir), warehouse_dir)
    loading.ingest(warehouse, scheduled.to_home_timezone(now).date(), now)
    return warehouse.ledger.read()


def ingest_full_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Load all landed records regardless of age and return the ledger.

    This picks up edits outside the lookback window. History that the API no longer returns is preserved.
    """
    warehouse = _prepare_warehouse(Dataset(spark, data_dir), warehouse_dir)
    loading.ingest(
        warehouse, scheduled.to_home_timezone(now).date(), now, full_refresh=True
    )
    return warehouse.ledger.read()


def load_run_log(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the nightly loads and return their metrics per run and budget.

    Each run processes only the responses fetched since the previous run, so its metrics reflect that night's changes.
    """
    return nightly.run_nightly_loads(
        _prepare_warehouse(Dataset(spark, data_dir), warehouse_dir)
    )


def bootstrap_ledger(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Create an empty ledger, populate it from the feed, and return it."""
    warehouse = Warehouse(spark, warehouse_dir)
    loading.load_feed(warehouse, Dataset(spark, data_dir).table("feed_records"), now)
    return warehouse.ledger.read()


def upsert_ledger(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Upsert the feed into the stored ledger and return the result.

    The latest valid record per id replaces the entire row. Invalid records are quarantined.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.ledger.start_from(dataset.ledger)
    loading.load_feed(warehouse, dataset.table("feed_records"), now)
    return warehouse.ledger.read()


def correct_ledger_payees(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_id: str = "first",
) -> DataFrame:
    """Apply the payee rules to the stored raw payee names, once per ``run_id``, and return the ledger.

    The named queries read raw names and would otherwise miss the corrections.
    """
    dataset = Dataset(spark, data_dir)
    ledger = Warehouse(spark, warehouse_dir).ledger
    ledger.start_from(dataset.ledger)
    ledger.correct_payees(dataset.payee_rules, run_id)
    return ledger.read()


def ledger_lookups(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    end: date = date(2025, 6, 30),
    category: str = "Groceries",
    payee: str = "Parcelorn Online",
) -> DataFrame:
    """Store the ledger and run three lookups as of ``end``: month to date, and year to date by category and by payee."""
    ledger = Warehouse(spark, warehouse_dir).ledger
    ledger.start_from(Dataset(spark, data_dir).ledger)
    year_start = end.replace(month=1, day=1)
    lookups = {
        "by_date": ledger.lookup(end.replace(day=1), end),
        "by_category": ledger.lookup(year_start, end, category=category),
        "by_payee": ledger.lookup(year_start, end, payee=payee),
    }
    output_columns = [
        "id",
        "budget_id",
        "date",
        "amount",
        "payee_name",
        "category_name",
    ]
    return union_all(
        df.select(lit(name).alias("lookup"), *output_columns)
        for name, df in lookups.items()
    )


def read_export_archive(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Restore the CSV archive to its daily partitions and read it as one typed table.

    The export schema has changed over time, so each file is parsed using its own header.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    restore_archive(warehouse, Dataset(spark, data_dir))
    return archive.read_archive(warehouse)


def backfill_from_archive(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the stored ledger with transactions found only in the CSV archive, and return the inserted rows.

    These gaps occur when a load fails after its export has been written.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.ledger.start_from(dataset.ledger)
    restore_archive(warehouse, dataset)
    return backfill.backfill(warehouse, dataset.table("export_files"))


def build_models(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    today: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Build and validate the twelve derived tables, and return each table's status per budget.

    A budget that fails a check on a table is excluded from its downstream tables.
    """
    dataset = Dataset(spark, data_dir)
    builder = ModelBuilder(
        Warehouse(spark, warehouse_dir),
        dataset.ledger,
        today,
        dataset.payee_rules,
        dataset.category_rules,
    )
    builder.build_all()
    return builder.summary()


def refresh_and_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Run an incremental load and a full build, and return the stored savings report."""
    dataset = Dataset(spark, data_dir)
    today = scheduled.to_home_timezone(now).date()
    warehouse = _prepare_warehouse(dataset, warehouse_dir)
    return scheduled.refresh_and_build(
        warehouse, today, now, dataset.payee_rules, dataset.category_rules
    )


def scheduled_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_at: datetime = NEXT_DIGEST_RUN,
) -> DataFrame:
    """Run the Monday morning production pipeline and return its digest.

    The pipeline loads data, corrects raw payee names, and rebuilds and validates all tables. It can resume after an
    interruption.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = _prepare_warehouse(dataset, warehouse_dir)
    scheduled.scheduled_run(
        warehouse, run_at, dataset.payee_rules, dataset.category_rules
    )
    return warehouse.table(DIGEST).read()


def refresh_changed_reports(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the monthly spend report, update it incrementally from the feed, and return the changed months.

    Only months that a record enters or leaves are recomputed.
    """
    dataset = Dataset(spark, data_dir)
    report = maintenance.spend_report(
        Warehouse(spark, warehouse_dir), dataset.ledger, dataset.payee_rules
    )
    report.start()
    before = report.read()
    report.apply(dataset.table("feed_records"))
    return maintenance.monthly_spend_changes(before, report.read())


def answer_tool_calls(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the result rows for every logged tool call, and store one JSON answer per call alongside them."""
    dataset = Dataset(spark, data_dir)
    return answer_call_log(
        Warehouse(spark, warehouse_dir), dataset.ledger, dataset.table("tool_calls")
    )
