"""Replay landed responses as a sequence of nightly loads, logging metrics per run and budget."""

from __future__ import annotations

import operator
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from pennyloom import schemas
from pennyloom.ingest.merge import (
    LOOKBACK_DAYS,
    NIGHTLY_HOUR,
    select_rows_to_load,
    is_within_lookback,
)
from pennyloom.ingest.responses import OK, filter_record_rows
from pennyloom.operators.columns import union_all
from pennyloom.plans.loading import ingest_landed_files, waiting_records
from pennyloom.sources.keyed import KeyedTable
from pennyloom.sources.scratch import cached
from pennyloom.sources.warehouse import Warehouse

RUN_LOG_TABLE = "load_run_log"

_LOG_KEYS = ["run_at", "budget_id"]
_METRIC_COLUMNS = [
    "responses",
    "rejected",
    "records",
    "too_old",
    "inserted",
    "updated",
    "amount_change",
]
_LOG_COLUMN_TYPES = {"run_at": schemas.INSTANT} | dict.fromkeys(
    ["budget_id", *_METRIC_COLUMNS], schemas.LONG
)
_LOG_SCHEMA = StructType(
    [StructField(name, data_type) for name, data_type in _LOG_COLUMN_TYPES.items()]
)


def _sum_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy(*_LOG_KEYS).agg(
        *(
            zeroifnull(F.sum(name)).try_cast("long").alias(name)
            for name in _METRIC_COLUMNS
        )
    )


def _compute_ingest_metrics(
    staged_rows: DataFrame, today: date, days_back: int
) -> DataFrame:
    distinct_rows = staged_rows.select(
        "budget_id", "response_id", "status", "record_no", "date"
    ).distinct()
    is_first_in_response = coalesce("record_no", lit(1)) == 1
    return distinct_rows.groupBy("budget_id").agg(
        count_if(is_first_in_response).alias("responses"),
        count_if(col("status") != OK).alias("rejected"),
        count("record_no").alias("records"),
        count_if(~is_within_lookback(today, days_back)).alias("too_old"),
    )


def _compute_upsert_metrics(rows_to_load: DataFrame, ledger: KeyedTable) -> DataFrame:
    old = col("old")
    joined = rows_to_load.join(
        ledger.find(rows_to_load).select(
            "id", struct("amount", "arrival").alias("old")
        ),
        "id",
        "left",
    )
    return joined.filter(
        old["arrival"].isNull() | (col("arrival") > old["arrival"])
    ).select(
        "budget_id",
        old.isNull().cast("long").alias("inserted"),
        old.isNotNull().cast("long").alias("updated"),
        (zeroifnull("amount").cast("decimal(20,0)") - zeroifnull(old["amount"])).alias(
            "amount_change"
        ),
    )


def _load_pending_partitions(warehouse: Warehouse, days_back: int) -> None:
    staging_table = waiting_records(warehouse)
    run_log = warehouse.table(RUN_LOG_TABLE)
    for partition in staging_table.partitions():
        run_date = date.fromisoformat(partition)
        staged_rows = staging_table.read([partition])
        run_at = datetime.combine(run_date, time(NIGHTLY_HOUR), UTC)
        with cached(
            select_rows_to_load(
                filter_record_rows(staged_rows),
                run_at,
                is_within_lookback(run_date, days_back),
            )
        ) as rows_to_load:
            # Write the log first, because the metrics must be computed against the ledger before the upsert.
            if not run_log.has_stamp(
                commit_metadata := {"waiting": str(staging_table.version())}
            ):
                metrics = union_all(
                    [
                        _compute_ingest_metrics(staged_rows, run_date, days_back),
                        _compute_upsert_metrics(rows_to_load, warehouse.ledger.table),
                    ]
                )
                run_log.append(
                    _sum_metrics(metrics.withColumn("run_at", lit(run_at))),
                    commit_metadata,
                )
            warehouse.ledger.upsert(rows_to_load, operator.gt)
        staging_table.clear([partition])


def run_nightly_loads(
    warehouse: Warehouse, days_back: int = LOOKBACK_DAYS
) -> DataFrame:
    """Load new responses one nightly run at a time and return the full run log.

    Each response belongs to the first run at or after its fetch time. A late-arriving response is added to that run's
    metrics and never overwrites data loaded by a later run.
    """
    warehouse.ledger.ensure()
    warehouse.table(RUN_LOG_TABLE).create(_LOG_SCHEMA)
    # Finish any interrupted run with its original input before ingesting new files.
    _load_pending_partitions(warehouse, days_back)
    ingest_landed_files(warehouse)
    _load_pending_partitions(warehouse, days_back)
    return _sum_metrics(warehouse.table(RUN_LOG_TABLE).read())
