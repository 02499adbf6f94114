"""Jobs that read and update the archive of daily CSV files."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    sequence,
    try_sum,
    when,
    zeroifnull,
)

from pennyloom.ingest.export import EXPORT_COLUMNS
from pennyloom.ingest.merge import LOOKBACK_DAYS, get_latest_versions
from pennyloom.operators.columns import union_all
from pennyloom.sources import csv_archive
from pennyloom.sources.csv_export import (
    day_partition_path,
    date_range,
    overwrite_day_partitions,
)
from pennyloom.sources.scratch import materialize
from pennyloom.sources.warehouse import Warehouse

QUARANTINE_TABLE = "export_records"

_DAY_KEYS = ["budget_id", "file_day"]


def parse_archive_records(warehouse: Warehouse) -> DataFrame:
    """Split the archive into records. Those with the wrong number of fields are also written to quarantine."""
    files = csv_archive.read_files(warehouse.spark, warehouse.exports)
    # Opening many small files dominates the cost, so materialize to read them only once.
    records = csv_archive.split_records(
        materialize(files.hint("rebalance"), "archive-files")
    )
    warehouse.quarantine(QUARANTINE_TABLE).append_new(
        csv_archive.get_malformed_records(records), [*csv_archive.FILE_COLUMNS, "text"]
    )
    return records


def read_archive(warehouse: Warehouse) -> DataFrame:
    """Read the archive's complete records into a single typed DataFrame."""
    return csv_archive.parse_complete_records(parse_archive_records(warehouse))


def _daily_archive_totals(warehouse: Warehouse) -> DataFrame:
    """Return the record count and total amount for each budget and day that has a file, including empty files."""
    spark, root = warehouse.spark, warehouse.exports
    records = csv_archive.parse_complete_records(
        csv_archive.split_records(csv_archive.read_files(spark, root))
    )
    combined_df = union_all(
        [
            records.withColumn("is_record", lit(True)),
            csv_archive.list_budget_files(spark, root),
        ]
    )
    return combined_df.groupBy(*_DAY_KEYS).agg(
        count("is_record").alias("rows_before"), try_sum("amount").alias("old_amount")
    )


def _build_manifest(
    previous_totals: DataFrame,
    written_df: DataFrame,
    budgets: DataFrame,
    start: date,
    end: date,
) -> DataFrame:
    window_days = budgets.withColumn(
        "file_day", explode(sequence(lit(start), lit(end)))
    )
    new_rows = written_df.select(
        "budget_id", col("date").alias("file_day"), lit(True).alias("is_new"), "amount"
    )
    daily_groups = union_all([previous_totals, new_rows, window_days]).groupBy(
        *_DAY_KEYS
    )

    is_outside_window = ~col("file_day").between(start, end)
    rows_before = zeroifnull(F.sum("rows_before"))
    rows_written = count("is_new")
    action = (
        when(is_outside_window, "kept")
        .when(rows_written > 0, "written")
        .when(rows_before > 0, "emptied")
        .otherwise("empty")
    )
    return daily_groups.agg(
        day_partition_path("file_day").alias("folder"),
        action.alias("action"),
        rows_before.alias("rows_before"),
        when(is_outside_window, rows_before)
        .otherwise(rows_written)
        .alias("rows_after"),
        try_sum(
            when(is_outside_window, col("old_amount")).otherwise(col("amount"))
        ).alias("amount_after"),
    )


def replace_window(
    warehouse: Warehouse,
    records: DataFrame,
    today: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Overwrite the partitions in the lookback window with the latest version of ``records`` and return a manifest.

    The manifest has one row per budget and day in the window, plus one for every other day on which a budget has a
    file. Its ``action`` is ``kept``, ``written``, ``emptied`` or ``empty``, based on counts from the files themselves.
    """
    start = today - timedelta(days=lookback_days)
    # Materialize the existing totals before any files are overwritten.
    previous_totals = materialize(_daily_archive_totals(warehouse), "archive")
    latest_df = materialize(
        get_latest_versions(records).select(*EXPORT_COLUMNS), "export"
    )
    written_df = overwrite_day_partitions(
        latest_df, warehouse.exports, date_range(start, today)
    )
    return _build_manifest(
        previous_totals,
        written_df,
        union_all([previous_totals, latest_df]).select("budget_id").distinct(),
        start,
        today,
    )
