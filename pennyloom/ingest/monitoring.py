"""Monitor API responses for polling failures and schema drift."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    is_variant_null,
    lit,
    posexplode_outer,
    when,
    zeroifnull,
)

from pennyloom import schemas
from pennyloom.functions import json_values as js
from pennyloom.functions.dates import utc_date
from pennyloom.ingest.merge import is_full_refresh_requested
from pennyloom.ingest.responses import OK, check_responses
from pennyloom.operators.columns import union_all, with_computed_once
from pennyloom.operators.joins import join_per_group
from pennyloom.sources.scratch import materialize

# Budgets are polled twice a day, so a full day without an accepted response means two missed polls.
STALENESS_THRESHOLD = timedelta(days=1)


def poll_health(
    responses_df: DataFrame,
    now: datetime,
    staleness_threshold: timedelta = STALENESS_THRESHOLD,
) -> DataFrame:
    """Report each budget's last successful poll, the number of failures since, and whether its data is stale."""
    is_accepted = col("accepted")
    fetched_at = col("fetched_at")
    last_accepted_at = col("last_accepted_at")
    checked_df = check_responses(responses_df).select(
        "response_id",
        "budget_id",
        fetched_at,
        "full_refresh",
        (col("status") == OK).alias("accepted"),
    )
    polls_df = materialize(checked_df.distinct(), "polls")
    last_success_df = (
        polls_df.filter(is_accepted)
        .groupBy("budget_id")
        .agg(F.max(fetched_at).alias("last_accepted_at"))
    )
    by_budget = join_per_group(
        polls_df, last_success_df, ["budget_id"], "left"
    ).groupBy("budget_id", last_accepted_at)
    return by_budget.agg(
        F.max(when(is_accepted & is_full_refresh_requested(), fetched_at)).alias(
            "last_full_refresh_at"
        ),
        count("*").alias("responses"),
        count_if(~is_accepted).alias("rejected"),
        count_if(last_accepted_at.isNull() | (fetched_at > last_accepted_at)).alias(
            "rejected_since"
        ),
        (
            last_accepted_at.isNull() | (last_accepted_at < now - staleness_threshold)
        ).alias("is_stale"),
    )


def _count_keys(responses_df: DataFrame) -> DataFrame:
    """Count non-null and null values per fetch day and key. ``first_keys`` counts each record once, even if empty."""
    checked_df = check_responses(responses_df.dropDuplicates(["response_id"]))
    records_df = checked_df.select(
        utc_date("fetched_at").alias("fetch_day"), explode("records").alias("record")
    )
    objects_df = with_computed_once(
        records_df, "keys", js.members(col("record"))
    ).filter(col("keys").isNotNull())
    entries_df = objects_df.select(
        "fetch_day", posexplode_outer("keys").alias("place", "field", "value")
    )
    is_null = is_variant_null("value")
    return entries_df.groupBy("fetch_day", "field").agg(
        count_if(~is_null).alias("with_value"),
        count_if(is_null).alias("with_null"),
        count_if(zeroifnull("place") == 0).alias("first_keys"),
    )


def schema_drift(responses_df: DataFrame) -> DataFrame:
    """Count the records in which each key is populated, null or missing, per UTC fetch day.

    Expected ledger fields are listed for every day, so a field dropped by the API shows as missing from all records.
    """
    key_counts_df = materialize(_count_keys(responses_df), "key-counts")
    daily_totals_df = key_counts_df.groupBy("fetch_day").agg(
        F.sum("first_keys").alias("records")
    )
    expected_fields_df = daily_totals_df.select(
        "fetch_day", explode(lit(list(schemas.RECORD_FIELDS))).alias("field")
    )
    field_counts_df = (
        union_all([key_counts_df.filter(col("field").isNotNull()), expected_fields_df])
        .groupBy("fetch_day", "field")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("with_value", "with_null")
            )
        )
    )
    return field_counts_df.join(daily_totals_df, "fetch_day").select(
        "fetch_day",
        "field",
        col("field").isin(*schemas.RECORD_FIELDS).alias("known"),
        "with_value",
        "with_null",
        (col("records") - col("with_value") - col("with_null")).alias("missing"),
    )
