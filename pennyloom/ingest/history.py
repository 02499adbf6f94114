"""Reconstruct the transaction change history that upserts overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, struct

from pennyloom.operators.columns import mark_for_shuffle_reuse, union_all
from pennyloom.operators.series import (
    range_bucket_id_if_large,
    with_lags,
    with_row_number,
)

TRACKED_FIELDS = [
    "date",
    "amount",
    "cleared",
    "deleted",
    "payee_name",
    "category_name",
    "account_id",
    "memo",
]


def transaction_versions(ledger_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each transaction, with versions numbered from 1 and their validity intervals.

    The ledger row comes first, then the records in arrival order. A new version starts whenever a tracked
    field differs from the previous observation, even if it reverts to an earlier value. Ledger rows with no
    matching record have a single version and bypass the window functions.
    """
    state = struct(*TRACKED_FIELDS).alias("state")
    existing_df = ledger_df.select(
        "id", "budget_id", col("load_timestamp").alias("valid_from"), state
    )
    incoming_df = records_df.select(
        "id",
        "budget_id",
        col("arrival.fetched_at").alias("valid_from"),
        state,
        "arrival",
    )
    incoming_ids_df = records_df.select("id", lit(True).alias("mentioned")).distinct()
    flagged_df = mark_for_shuffle_reuse(existing_df.join(incoming_ids_df, "id", "left"))

    # The ledger row has a null arrival, so it sorts first.
    observations_df = union_all(
        [flagged_df.filter("mentioned").drop("mentioned"), incoming_df.distinct()]
    )
    bucket_id = range_bucket_id_if_large(records_df, "arrival")
    lagged_df = with_lags(
        observations_df, ["id"], ["arrival"], bucket_id, {"state_before": ("state", 1)}
    )
    changes_df = lagged_df.filter(~col("state").eqNullSafe(col("state_before"))).drop(
        "state_before"
    )
    versioned_df = with_row_number(
        changes_df, ["id"], ["arrival"], bucket_id, "version"
    )
    history_df = with_lags(
        versioned_df,
        ["id"],
        [desc("version")],
        bucket_id,
        {"valid_to": ("valid_from", 1)},
    )

    unmatched_df = flagged_df.filter(col("mentioned").isNull()).withColumn(
        "version", lit(1)
    )
    return union_all([history_df, unmatched_df]).select(
        "id",
        col("version").cast("int"),
        "budget_id",
        "valid_from",
        "valid_to",
        "state.*",
    )
