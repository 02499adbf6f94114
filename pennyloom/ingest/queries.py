"""Read-only queries over a snapshot's landed API responses and feed records."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from pennyloom.ingest import monitoring, responses
from pennyloom.operators import columns
from pennyloom.sources.dataset import SNAPSHOT_DAY, SNAPSHOT_TIME, Dataset
from pennyloom.sources.landing import land_one_per_file, read_response_files
from pennyloom.sources.scratch import new_scratch_path


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each response to its own JSON file and read the files back as typed transaction rows."""
    landing_path = new_scratch_path(spark, "landing")
    land_one_per_file(
        Dataset(spark, data_dir).table("api_responses"), landing_path, "response_id"
    )
    return responses.read_payloads(read_response_files(spark, landing_path))


def encode_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed records with subtransactions serialized as JSON strings.

    CSV files and the ledger's flat columns cannot hold nested values.
    """
    return columns.encode_nested(Dataset(spark, data_dir).table("feed_records"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which keys were present in the API records on each day.

    This surfaces added or removed fields before they break a load.
    """
    return monitoring.schema_drift(Dataset(spark, data_dir).table("api_responses"))


def poll_health(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Report polling failures and data staleness for each budget."""
    return monitoring.poll_health(Dataset(spark, data_dir).table("api_responses"), now)
