"""Builders for small test inputs. All names, texts and figures in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pennyloom import schemas

TODAY = date(2025, 7, 20)
NOW = datetime(2025, 7, 20, 14, tzinfo=UTC)
PREVIOUS_LOAD_TIME = datetime(2025, 7, 1, tzinfo=UTC)

_DEFAULT_FIELDS = {
    "amount": -10_000,
    "cleared": "cleared",
    "deleted": False,
    "payee_name": "Shop",
    "category_name": "Groceries",
    "account_id": "card",
    "account_name": "Card",
}


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Missing dict keys become nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = (
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    )
    return spark.createDataFrame(make_arrow_table(schema, row_dicts), schema)


def transaction(id: str, day: str | None = "2025-07-10", **fields: object) -> dict:
    transaction_date = date.fromisoformat(day) if day else None
    return {
        "id": id,
        "date": transaction_date,
        "budget_id": 1,
        "load_timestamp": PREVIOUS_LOAD_TIME,
        **_DEFAULT_FIELDS,
        **fields,
    }


def make_ledger_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.LEDGER, rows)


def record(id: str | None, day: str | None = "2025-07-10", **fields: object) -> dict:
    return {"id": id, "date": day, **_DEFAULT_FIELDS, **fields}


def response(number: int, *records: object, **fields: object) -> dict:
    """Build a valid API response row. A higher ``number`` gives a later ``fetched_at``."""
    body = json.dumps({"data": {"transactions": list(records)}})
    fetched_at = NOW + timedelta(microseconds=number)
    return {
        "response_id": number,
        "budget_id": 1,
        "fetched_at": fetched_at,
        "http_status": 200,
        "body": body,
    } | fields


def make_responses_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.API_RESPONSES, rows)


def make_feed_record(
    number: int, id: str | None, day: str | None = "2025-07-10", **fields: object
) -> dict:
    """Build a feed record. A higher ``number`` gives a later ``fetched_at``."""
    metadata = {
        "record_id": number,
        "batch_id": 1,
        "budget_id": 1,
        "fetched_at": NOW + timedelta(seconds=number),
    }
    return metadata | record(id, day, **fields)


def make_feed_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.FEED_RECORDS, rows)
