"""Deduplicate transactions to their latest version and upsert them into a ledger.

"Records" here are rows with the record fields, ``budget_id`` and ``arrival``, from either the API or the feed.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_sub,
    desc,
    lit,
    lower,
    pmod,
    timestamp_micros,
    unix_micros,
)

from pennyloom.operators.ranking import first_per_group

LOOKBACK_DAYS = 14

# The hour of the nightly load, in UTC.
NIGHTLY_HOUR = 3

# Case-insensitive values of the mode setting that enable a full refresh.
FULL_REFRESH_TRUE_VALUES = ("true", "1", "yes")


def is_full_refresh(setting: str | None) -> bool:
    """Check whether a raw mode setting requests a full refresh."""
    return setting is not None and setting.lower() in FULL_REFRESH_TRUE_VALUES


def is_full_refresh_requested() -> Column:
    """Check whether a response's ``full_refresh`` column requests a full refresh; null if the column is null."""
    return lower("full_refresh").isin(*FULL_REFRESH_TRUE_VALUES)


def is_within_lookback(
    today: date | Column, lookback_days: int = LOOKBACK_DAYS
) -> Column:
    """Check whether a record is within the incremental load's lookback window. Future dates are included."""
    return col("date") >= date_sub(lit(today), lookback_days)


def nightly_run_after(timestamp: Column | str) -> Column:
    """Return the time of the first nightly load at or after ``timestamp``."""
    micros_per_hour = 3_600_000_000
    micros = unix_micros(timestamp)
    return timestamp_micros(
        micros
        + pmod(NIGHTLY_HOUR * micros_per_hour - micros, lit(24 * micros_per_hour))
    )


def get_latest_versions(records_df: DataFrame) -> DataFrame:
    """Return the latest record for each ID, by arrival order."""
    return first_per_group(records_df, ["id"], [desc("arrival")])


def select_rows_to_load(
    records_df: DataFrame, loaded_at: datetime | Column, condition: Column | None = None
) -> DataFrame:
    """Return the latest record matching ``condition`` for each ID, with ``load_timestamp`` set to ``loaded_at``.

    Filtering precedes deduplication, so a version outside the lookback window never supersedes one inside it.
    """
    filtered_df = records_df if condition is None else records_df.filter(condition)
    return get_latest_versions(filtered_df).withColumn("load_timestamp", lit(loaded_at))


def upsert(ledger_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the ledger with ``updates_df`` upserted by ID. Nothing is written to storage."""
    unchanged_df = ledger_df.join(updates_df.select("id"), "id", "left_anti")
    return updates_df.select(*ledger_df.columns).unionByName(unchanged_df)
