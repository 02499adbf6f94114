"""Landing directories of JSON Lines files written by pollers and chat handlers.

A file may contain one or more documents. Each API response is wrapped in an envelope whose ``body`` holds the raw
payload, so a malformed payload never corrupts its file.
"""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    from_json,
    inline,
    lit,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from pennyloom import schemas
from pennyloom.sources.loose_files import write_files

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
}

# Gzip files are not splittable, so keep each small enough for a single task.
_COMPRESSED_WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 1000}

# By default a stream ignores files over a week older than its latest file, which could skip files that are moved in.
MAX_FILE_AGE = "36500d"

_CORRUPT_RECORD_COLUMN = "unreadable_text"
_ENVELOPE_SCHEMA = StructType(
    [*schemas.API_RESPONSES.fields, StructField(_CORRUPT_RECORD_COLUMN, schemas.TEXT)]
)


def land(df: DataFrame, landing_dir: str, *, compressed: bool = False) -> None:
    """Replay stored rows into a landing directory, for example to backfill a new warehouse.

    The landing readers support both ``compressed`` and uncompressed files.
    """
    df.write.options(
        **_JSON_OPTIONS, **(_COMPRESSED_WRITE_OPTIONS if compressed else {})
    ).json(landing_dir, mode="append")


def land_one_per_file(df: DataFrame, landing_dir: str, key: str) -> None:
    """Deduplicate rows by ``key`` and write each to a JSON file named after its key, as a poller does."""
    file_name = format_string("%s.json", key)
    document = to_json(struct("*"), _JSON_OPTIONS)
    write_files(
        df.dropDuplicates([key]).select(
            file_name.alias("name"), document.alias("content")
        ),
        landing_dir,
    )


def read_landed(spark: SparkSession, landing_dir: str, schema: StructType) -> DataFrame:
    """Read all documents in a landing directory. Values that do not match the schema become null."""
    return spark.read.options(**_JSON_OPTIONS).json(
        landing_dir, schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )


def stream_landed(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the documents in a landing directory as a stream."""
    reader = spark.readStream.options(**_JSON_OPTIONS, maxFileAge=MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.json(
        landing_dir, schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )


def read_response_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read API responses from files that each contain a single, possibly multiline, JSON document."""
    files_df = spark.read.load(landing_dir, "binaryFile", pathGlobFilter="*.json")
    options = _JSON_OPTIONS | {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    envelope = from_json(col("content").cast("string"), _ENVELOPE_SCHEMA, options)
    return _envelopes_to_responses(files_df.select(inline(array(envelope))))


def read_raw_response_bodies(
    spark: SparkSession, path: str, budget_id: int, full_refresh: bool = False
) -> DataFrame:
    """Read a budget's raw API response bodies (one per file, no envelope), using modification time as fetch time."""
    return spark.read.load(path, "binaryFile").select(
        xxhash64("path", "modificationTime").alias("response_id"),
        lit(budget_id).cast("long").alias("budget_id"),
        col("modificationTime").alias("fetched_at"),
        lit(HTTPStatus.OK.value).alias("http_status"),
        lit(full_refresh).cast("string").alias("full_refresh"),
        col("content").cast("string").alias("body"),
    )


def stream_responses(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the API responses in a landing directory as a stream."""
    return _envelopes_to_responses(
        stream_landed(spark, landing_dir, _ENVELOPE_SCHEMA, files_per_batch)
    )


def _envelopes_to_responses(envelopes_df: DataFrame) -> DataFrame:
    """Use the raw text of each corrupt envelope as its response body, so that it is quarantined downstream."""
    return envelopes_df.withColumn(
        "body", coalesce(_CORRUPT_RECORD_COLUMN, "body")
    ).drop(_CORRUPT_RECORD_COLUMN)
