"""Backfill transactions that exist only in the CSV archive, to recover from loads that failed after their export."""

from __future__ import annotations

import ast
import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, desc, isnull, when

from pennyloom import schemas
from pennyloom.operators.ranking import first_per_group
from pennyloom.plans.archive import QUARANTINE_TABLE, parse_archive_records
from pennyloom.sources import csv_archive
from pennyloom.sources.ledger_store import with_unknown_arrival
from pennyloom.sources.scratch import materialize, temporary_results
from pennyloom.sources.shipping import ship_library
from pennyloom.sources.warehouse import Warehouse

RECOVERED_TABLE = "recovered_transactions"


def list_as_json(text: str | None) -> str | None:
    """Convert a JSON array or Python list literal to JSON. Return None for any other input."""
    for parse in (json.loads, ast.literal_eval):
        try:
            value = parse((text or "").strip())
            return (
                json.dumps(value, allow_nan=False) if isinstance(value, list) else None
            )
        except (ValueError, SyntaxError, TypeError, RecursionError, MemoryError):
            continue
    return None


def _lists_as_json(texts: pa.Array) -> pa.Array:
    encoded = texts.dictionary_encode()
    return pa.array(
        map(list_as_json, encoded.dictionary.to_pylist()), pa.string()
    ).take(encoded.indices)


def _get_latest_archived_records(
    warehouse: Warehouse, write_times: DataFrame | None
) -> DataFrame:
    """Return the latest archived record per id in the ledger schema. Quarantine records missing an id or date."""
    records = csv_archive.parse_complete_records(
        parse_archive_records(warehouse), "written_at", "position", "text"
    )
    reject_reason = when(isnull("id"), "null_id").when(isnull("date"), "bad_date")
    invalid_df = records.filter(reject_reason.isNotNull()).select(
        *csv_archive.FILE_COLUMNS, "text", reject_reason.alias("reason")
    )
    warehouse.quarantine(QUARANTINE_TABLE).append_new(
        invalid_df, [*csv_archive.FILE_COLUMNS, "text"]
    )

    written_at = col("written_at")
    if write_times is not None:
        records = records.join(
            write_times.select("file_id", written_at.alias("noted_at")),
            "file_id",
            "left",
        )
        written_at = coalesce("noted_at", written_at)
    valid_df = records.filter(reject_reason.isNull()).withColumn(
        "load_timestamp", written_at
    )
    newest_first = [desc("load_timestamp"), desc("file_id"), desc("position")]
    return first_per_group(valid_df, ["id"], newest_first).select(*schemas.LEDGER.names)


def backfill(warehouse: Warehouse, write_times: DataFrame | None = None) -> DataFrame:
    """Insert archived transactions whose id is missing from the ledger, and return all rows backfilled to date.

    Existing ledger rows are never updated. Records are deduplicated by id, keeping the one from the most recently
    written file. That write time becomes the load timestamp: it is the ``written_at`` for the ``file_id`` in
    ``write_times``, falling back to the file's own timestamp.
    """
    ship_library(warehouse.spark)
    warehouse.ledger.ensure()
    ledger_table = warehouse.ledger.table
    recovered_table = warehouse.table(RECOVERED_TABLE)
    with temporary_results(warehouse.spark):
        archived_df = materialize(
            _get_latest_archived_records(warehouse, write_times), "archived"
        )
        missing_df = archived_df.join(ledger_table.find(archived_df), "id", "left_anti")
        subtransactions_json = arrow_udf(_lists_as_json, "string")("subtransactions")
        recovered_df = materialize(
            missing_df.withColumn("subtransactions", subtransactions_json), "recovered"
        )
        recovered_table.append_new(recovered_df, ["id"])
        ledger_table.append(with_unknown_arrival(recovered_df))
    return recovered_table.read()
