"""Validate API responses and parse them into typed records.

Validation is all-or-nothing: one invalid record means that the whole response cannot be trusted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    map_filter,
    nullif,
    posexplode_outer,
    struct,
    to_json,
    transform,
    when,
)

from pennyloom import schemas
from pennyloom.functions import json_values as js
from pennyloom.functions.dates import parse_iso_date
from pennyloom.operators.columns import with_computed_once

OK = "ok"

VALIDATION_COLUMNS = [
    "response_id",
    "budget_id",
    "status",
    "record_count",
    "bad_records",
]
PAYLOAD_COLUMNS = [
    "response_id",
    "record_no",
    "budget_id",
    "fetched_at",
    *schemas.RECORD_FIELDS,
]


def _is_invalid_record(record: Column) -> Column:
    is_valid = (
        js.get_member(record, "id", "string").isNotNull()
        & parse_iso_date(js.get_member(record, "date", "string")).isNotNull()
        & js.is_null_or_json_type(js.get_member(record, "amount"), js.INTEGER)
        & js.is_null_or_json_type(js.get_member(record, "approved"), js.BOOLEAN)
        & js.is_null_or_json_type(js.get_member(record, "deleted"), js.BOOLEAN)
    )
    return ~is_valid


def check_responses(responses_df: DataFrame) -> DataFrame:
    """Add each response's parsed ``records``, its ``bad_records`` count and its validation ``status``.

    The status is the first match among ``http_error``, ``bad_body`` (no array at ``data.transactions``),
    ``bad_record`` and ``ok``. Rows are validated independently, so this works on streams and keeps duplicates.
    """
    is_http_error = coalesce(col("http_status").between(400, 599), lit(False))
    transactions = js.parse_array_at(col("body"), "data.transactions")
    parsed_df = with_computed_once(
        responses_df, "records", when(~is_http_error, transactions)
    )
    counted_df = with_computed_once(
        parsed_df,
        "bad_records",
        array_size(F.filter("records", _is_invalid_record)).cast("long"),
    )
    status = (
        when(is_http_error, "http_error")
        .when(col("records").isNull(), "bad_body")
        .when(col("bad_records") > 0, "bad_record")
        .otherwise(OK)
    )
    return counted_df.withColumn("status", status)


def drop_payloads(checked_df: DataFrame) -> DataFrame:
    """Shrink checked responses by replacing ``records`` with ``record_count`` and nulling out accepted bodies."""
    summary_columns = {
        "record_count": array_size("records").cast("long"),
        "body": _body_if_rejected(),
    }
    return checked_df.withColumns(summary_columns).drop("records")


def _body_if_rejected() -> Column:
    return when(col("status") != OK, col("body"))


def rejected_responses(checked_df: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with their raw columns and status."""
    return checked_df.filter(col("status") != OK).select(
        *schemas.API_RESPONSES.names, "status"
    )


def _to_string_map(record: Column) -> Column:
    """Convert a record to a string map, which is several times faster than a VARIANT lookup per field.

    The cast unquotes strings, so subtransactions, which must remain JSON regardless of type, go in a separate field.
    """
    subtransactions_json = nullif(
        to_json(js.get_member(record, "subtransactions")), lit("null")
    )
    return struct(
        record.try_cast("map<string,string>").alias("texts"),
        subtransactions_json.alias("split_lines"),
    )


def unpack_records(checked_df: DataFrame) -> DataFrame:
    """Explode accepted responses into typed records; rejected or empty responses yield one row with null ``record_no``.

    Each row has the response columns, the record fields, its ``arrival`` and an ``unknown_fields`` map with
    the string values of any keys outside the ledger schema.
    """
    records = transform(when(col("status") == OK, col("records")), _to_string_map)
    string_map = col("record.texts")
    record_no = col("position") + 1
    typed_fields = {
        name: string_map[name].cast(data_type)
        for name, data_type in schemas.RECORD_TYPES.items()
    }
    responses_df = checked_df.withColumn("body", _body_if_rejected())
    return responses_df.select(
        "*", posexplode_outer(records).alias("position", "record")
    ).select(
        *schemas.API_RESPONSES.names,
        "status",
        record_no.alias("record_no"),
        *(
            value.alias(name)
            for name, value in (
                typed_fields | {"subtransactions": col("record.split_lines")}
            ).items()
        ),
        struct("fetched_at", "response_id", record_no)
        .cast(schemas.ARRIVAL)
        .alias("arrival"),
        map_filter(string_map, lambda key, _: ~key.isin(*schemas.RECORD_FIELDS)).alias(
            "unknown_fields"
        ),
    )


def filter_record_rows(unpacked_df: DataFrame) -> DataFrame:
    """Filter the output of ``unpack_records`` to rows that contain a record."""
    return unpacked_df.filter(col("record_no").isNotNull()).drop(
        "http_status", "body", "status"
    )


def accepted_records(checked_df: DataFrame) -> DataFrame:
    """Return one typed row per record in the accepted responses."""
    return filter_record_rows(unpack_records(checked_df))


def read_payloads(responses_df: DataFrame) -> DataFrame:
    """Deduplicate responses by ID and return the accepted ones as typed records, numbered within each response."""
    return accepted_records(
        check_responses(responses_df.dropDuplicates(["response_id"]))
    ).select(*PAYLOAD_COLUMNS)
