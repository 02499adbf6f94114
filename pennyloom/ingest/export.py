"""Prepare accepted records for the daily CSV export, which retains keys that the ledger drops."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, map_keys, try_element_at

from pennyloom import schemas
from pennyloom.sources.csv_export import RESERVED_COLUMNS

EXPORT_COLUMNS = ["budget_id", *schemas.RECORD_FIELDS]

# With at most this many unknown keys, all days share a header and can be exported in a single write.
MAX_SHARED_HEADER_KEYS = 50


def group_days_by_unknown_keys(
    records_df: DataFrame, days: Sequence[date]
) -> dict[frozenset[str], list[date]]:
    """Group days by the unknown keys in their header. Above the shared header limit, each day uses only its own keys."""
    keys_by_day = {day: set() for day in days}
    for day, key in (
        records_df.select("date", explode(map_keys("unknown_fields")))
        .distinct()
        .collect()
    ):
        keys_by_day[day].add(key)
    all_keys = frozenset().union(*keys_by_day.values())
    groups = defaultdict(list)
    for day, day_keys in keys_by_day.items():
        groups[
            all_keys if len(all_keys) <= MAX_SHARED_HEADER_KEYS else frozenset(day_keys)
        ].append(day)
    return groups


def with_unknown_columns(records_df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Select ``EXPORT_COLUMNS`` plus a string column for each given ``unknown_fields`` key, null where it is missing.

    Column name collisions (case-insensitive) are resolved by appending underscores.
    """
    used_names = {"", *EXPORT_COLUMNS, *RESERVED_COLUMNS}
    columns = []
    for key in sorted(keys):
        name = key
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        columns.append(try_element_at("unknown_fields", lit(key)).alias(name))
    return records_df.select(*EXPORT_COLUMNS, *columns)
