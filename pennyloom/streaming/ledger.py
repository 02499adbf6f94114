"""Streaming jobs for ledger ingestion, late-data monitoring and incremental report updates."""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, when
from pyspark.sql.streaming import StreamingQuery

from pennyloom.functions.dates import parse_iso_date, utc_date
from pennyloom.ingest import feed
from pennyloom.ingest.merge import (
    LOOKBACK_DAYS,
    is_full_refresh_requested,
    select_rows_to_load,
    is_within_lookback,
)
from pennyloom.ingest.responses import filter_record_rows
from pennyloom.plans.loading import quarantine_invalid, screened
from pennyloom.plans.maintenance import IncrementalReport
from pennyloom.sources.keyed import by_day
from pennyloom.sources.ledger_store import LedgerStore
from pennyloom.sources.published import CommitMetadata
from pennyloom.sources.scratch import cached
from pennyloom.sources.warehouse import Warehouse
from pennyloom.streaming.batches import start

LATE_RECORDS = "late_records"
ARRIVAL_COUNTS = "arrival_counts"

_FETCH_DAY_KEYS = ["budget_id", "fetch_day"]


def ingest_responses(
    responses: DataFrame,
    warehouse: Warehouse,
    days_back: int = LOOKBACK_DAYS,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert incoming responses into the ledger, using each response's load mode and fetch timestamp.

    The lookback window is relative to each response's fetch date. A watermark is unsuitable because one future-dated
    record would advance it for the whole stream. A late response never overwrites data from a newer one.
    """
    should_load = is_full_refresh_requested() | is_within_lookback(
        utc_date("fetched_at"), days_back
    )

    def upsert_batch(batch_df: DataFrame, _: CommitMetadata) -> None:
        with screened(warehouse, batch_df) as parsed_df:
            warehouse.ledger.upsert(
                select_rows_to_load(
                    filter_record_rows(parsed_df), col("fetched_at"), should_load
                ),
                operator.gt,
            )

    warehouse.ledger.ensure()
    return start(responses, warehouse, "ingest", upsert_batch, every)


def follow_feed(
    records: DataFrame,
    report: IncrementalReport,
    every: str | None = None,
    store: LedgerStore | None = None,
) -> StreamingQuery:
    """Incrementally update a stored report from a stream of feed records.

    If the report's ledger ``store`` is provided, each micro-batch also picks up data that other jobs have loaded into it.
    """

    def sync_report() -> IncrementalReport:
        current_report = report.over(store) if store else report
        current_report.start()
        return current_report

    sync_report()
    return start(
        records,
        report.warehouse,
        report.name,
        lambda batch_df, _: sync_report().apply(batch_df),
        every,
    )


def _build_arrival_conditions(days_back: int) -> dict[str, Column]:
    age = col("days_late")
    return {
        "on_time": age.between(0, days_back),
        "late": age > days_back,
        "future": age < 0,
        "invalid": age.isNull(),
    }


def _to_count_rows(arrivals_df: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """Map each record to a row with a 0/1 count for each arrival status, ready for aggregation."""
    return arrivals_df.select(
        "budget_id",
        utc_date("fetched_at").alias("fetch_day"),
        *(
            condition.eqNullSafe(True).cast("long").alias(name)
            for name, condition in conditions.items()
        ),
        when(conditions["late"], col("days_late")).alias("max_days_late"),
    )


def watch_late_records(
    records: DataFrame,
    warehouse: Warehouse,
    days_back: int = LOOKBACK_DAYS,
    every: str | None = None,
) -> StreamingQuery:
    """Save feed records older than the lookback window for the next full refresh, and count arrivals per budget and day.

    Duplicates can arrive arbitrarily late, so seen IDs are stored in a table partitioned by fetch date rather than in
    streaming state. Each batch reads only its own date partitions of that table and of the counts table.
    """
    late_table = warehouse.table(LATE_RECORDS)
    seen_table = warehouse.table("seen_records", by_day(utc_date("fetched_at")))
    counts_table = warehouse.keyed_table(
        ARRIVAL_COUNTS, _FETCH_DAY_KEYS, by_day(col("fetch_day"))
    )
    days_late = when(
        feed.defect().isNull(),
        datediff(utc_date("fetched_at"), parse_iso_date(col("date"))),
    )
    conditions = _build_arrival_conditions(days_back)

    def aggregate_counts(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in conditions)
        return df.groupBy(*_FETCH_DAY_KEYS).agg(
            *sums, F.max("max_days_late").alias("max_days_late")
        )

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        with cached(
            seen_table.unknown(batch_df.dropDuplicates(["record_id"]), ["record_id"])
        ) as new_df:
            quarantine_invalid(warehouse, new_df)
            arrivals_df = new_df.withColumn("days_late", days_late)
            if not late_table.has_stamp(metadata):
                late_table.append(arrivals_df.filter(conditions["late"]), metadata)
            if not counts_table.has_stamp(metadata):
                counts_table.merge(
                    _to_count_rows(arrivals_df, conditions), aggregate_counts, metadata
                )
            # Mark IDs as seen last, so a replayed batch finds either the same new records or none.
            seen_table.append(new_df.select("record_id", "fetched_at"))

    return start(records, warehouse, LATE_RECORDS, process_batch, every)
