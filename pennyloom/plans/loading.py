"""Load API responses from the landing zone and decoded feed records into the stored ledger.

Each landed file is parsed once. Its records are staged in one table until they are loaded, and a second table keeps
the latest record per id for exports and full refreshes. The cost of an incremental load therefore scales with the new
data rather than the full history.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import MapType, StructType

from pennyloom import schemas
from pennyloom.functions.dates import utc_date
from pennyloom.ingest import feed, responses
from pennyloom.ingest.export import (
    EXPORT_COLUMNS,
    group_days_by_unknown_keys,
    with_unknown_columns,
)
from pennyloom.ingest.merge import (
    LOOKBACK_DAYS,
    get_latest_versions,
    nightly_run_after,
    select_rows_to_load,
    is_within_lookback,
)
from pennyloom.operators.columns import union_all
from pennyloom.sources.csv_export import date_range, overwrite_day_partitions
from pennyloom.sources.keyed import KeyedTable, by_day
from pennyloom.sources.landing import stream_responses
from pennyloom.sources.ledger_store import partition_by_month
from pennyloom.sources.published import PublishedTable, CommitMetadata
from pennyloom.sources.scratch import cached
from pennyloom.sources.warehouse import Warehouse
from pennyloom.streaming.batches import start

RESPONSES, FEED = "api_responses", "feed_records"

_LATEST_RECORD_SCHEMA = (
    StructType([schemas.LEDGER[name] for name in EXPORT_COLUMNS])
    .add("arrival", schemas.ARRIVAL)
    .add("unknown_fields", MapType(schemas.TEXT, schemas.TEXT))
)


def waiting_records(warehouse: Warehouse) -> PublishedTable:
    """Return the staging table of parsed responses pending load, partitioned by the date of their nightly run."""
    return warehouse.table(
        "waiting_records", by_day(utc_date(nightly_run_after("fetched_at")))
    )


def last_records(warehouse: Warehouse) -> KeyedTable:
    """Return the table of the latest record per id across all accepted responses, including unknown fields."""
    return warehouse.keyed_table(
        "last_records", ["id"], ranges=["date", "budget_id", "id"]
    )


def _quarantine_rejected(warehouse: Warehouse, validated: DataFrame) -> None:
    quarantine = warehouse.quarantine(
        RESPONSES, partition_by_month(utc_date("fetched_at"))
    )
    quarantine.append_new(
        responses.rejected_responses(validated), ["response_id", "body"]
    )


def validate_responses(warehouse: Warehouse, raw_responses: DataFrame) -> DataFrame:
    """Quarantine invalid responses, then store and return one validation result per response."""
    with cached(
        responses.drop_payloads(responses.check_responses(raw_responses))
    ) as validated:
        _quarantine_rejected(warehouse, validated)
        return warehouse.store(
            "response_verdicts",
            validated.select(*responses.VALIDATION_COLUMNS).distinct(),
        )


@contextmanager
def screened(warehouse: Warehouse, raw_responses: DataFrame) -> Iterator[DataFrame]:
    """Parse and cache responses, quarantine rejected ones, and yield all parsed rows without the ``body`` column."""
    with cached(
        responses.unpack_records(responses.check_responses(raw_responses))
    ) as parsed:
        _quarantine_rejected(warehouse, parsed)
        yield parsed.drop("body")


def ingest_landed_files(warehouse: Warehouse) -> None:
    """Parse the files that have landed since the last call, skipping responses that were already ingested."""
    staging_table = waiting_records(warehouse)
    seen_table = warehouse.table("seen_responses", by_day(utc_date("fetched_at")))

    def process_batch(batch: DataFrame, commit_metadata: CommitMetadata) -> None:
        with screened(warehouse, batch) as parsed:
            new_rows = seen_table.unknown(parsed, ["response_id"])
            records = responses.filter_record_rows(new_rows).select(
                *_LATEST_RECORD_SCHEMA.names
            )
            last_records(warehouse).upsert(get_latest_versions(records), operator.gt)
            if not staging_table.has_stamp(commit_metadata):
                staging_table.append(new_rows.drop("unknown_fields"), commit_metadata)
            # Mark responses as seen last, so a retried batch finds either the same new responses or none.
            seen_table.append(new_rows.select("response_id", "fetched_at").distinct())

    response_stream = stream_responses(warehouse.spark, warehouse.landing(RESPONSES))
    last_records(warehouse).create(_LATEST_RECORD_SCHEMA)
    start(
        response_stream, warehouse, "landed_responses", process_batch, every=None
    ).awaitTermination()


def export_recent_days(
    warehouse: Warehouse,
    latest_records: DataFrame,
    today: date,
    days_back: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Overwrite the CSV partitions for today and the previous ``days_back`` days, and return their contents.

    ``latest_records`` holds the latest record per transaction. Deleted and uncleared transactions are exported too.
    """
    days = date_range(today - timedelta(days=days_back), today)
    recent_records = latest_records.filter(col("date").between(days[0], today))
    return union_all(
        overwrite_day_partitions(
            with_unknown_columns(recent_records, unknown_keys),
            warehouse.exports,
            group_days,
        ).select("folder", *EXPORT_COLUMNS)
        for unknown_keys, group_days in group_days_by_unknown_keys(
            recent_records, days
        ).items()
    )


def export_landed(
    warehouse: Warehouse, today: date, days_back: int = LOOKBACK_DAYS
) -> DataFrame:
    """Ingest newly landed files, export the recent days, and return the exported rows."""
    ingest_landed_files(warehouse)
    return export_recent_days(
        warehouse, last_records(warehouse).read(), today, days_back
    )


def ingest(
    warehouse: Warehouse,
    today: date,
    loaded_at: datetime,
    *,
    full_refresh: bool = False,
    days_back: int = LOOKBACK_DAYS,
) -> None:
    """Quarantine invalid responses, export the recent days, then upsert the records into the ledger.

    An incremental load upserts new records from the last ``days_back`` days; a full refresh upserts the latest record
    for every id. Neither deletes a row or overwrites one that arrived later. The export runs first and is not rolled
    back if the load fails.
    """
    export_landed(warehouse, today, days_back)
    warehouse.ledger.ensure()
    staging_table = waiting_records(warehouse)
    if full_refresh:
        warehouse.ledger.upsert(
            select_rows_to_load(last_records(warehouse).read(), loaded_at), operator.ge
        )
    elif staging_table.partitions():
        new_records = responses.filter_record_rows(staging_table.read())
        warehouse.ledger.upsert(
            select_rows_to_load(
                new_records, loaded_at, is_within_lookback(today, days_back)
            ),
            operator.gt,
        )
    staging_table.clear()


def quarantine_invalid(warehouse: Warehouse, records: DataFrame) -> None:
    """Quarantine invalid feed records, deduplicated by ``record_id``."""
    quarantine = warehouse.quarantine(FEED, partition_by_month(utc_date("fetched_at")))
    quarantine.append_new(feed.invalid_records(records), ["record_id"])


def load_feed(warehouse: Warehouse, records: DataFrame, loaded_at: datetime) -> None:
    """Create the ledger if missing, quarantine invalid feed records and upsert the rest with no lookback limit."""
    warehouse.ledger.ensure()
    quarantine_invalid(warehouse, records)
    warehouse.ledger.upsert(select_rows_to_load(feed.valid_records(records), loaded_at))
