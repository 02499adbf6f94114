"""Serialize query results to JSON for the assistant. Dates and amounts become strings, and nulls are preserved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    greatest,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType, DecimalType

from pennyloom.assistant.calls import OK
from pennyloom.functions.json_values import json_text

ROWS_PER_FRAGMENT = 10_000

# Mapping from JSON keys to result columns for each tool.
_TOTAL_FIELDS = {"total_dollars": "dollars", "transaction_count": "transaction_count"}
_JSON_FIELDS_BY_TOOL = {
    "spending_by_category": {"category_name": "category_name", **_TOTAL_FIELDS},
    "spending_by_payee": {"payee_name": "payee_name", **_TOTAL_FIELDS},
    "total_spending": _TOTAL_FIELDS,
    "recent_transactions": {
        "date": "date",
        "payee_name": "payee_name",
        "category_name": "category_name",
        "amount_dollars": "dollars",
        "memo": "memo",
    },
    "date_range_available": {"min_date": "min_date", "max_date": "max_date"},
}
_SINGLE_OBJECT_TOOLS = ("total_spending", "date_range_available")


def _json_object(df: DataFrame, fields: dict[str, str]) -> Column:
    def to_json_value(name: str) -> Column:
        needs_string_cast = isinstance(df.schema[name].dataType, DateType | DecimalType)
        return col(name).cast("string") if needs_string_cast else col(name)

    return json_text(
        struct(*(to_json_value(name).alias(key) for key, name in fields.items()))
    )


def _concat_in_row_order(text: Column) -> Column:
    """Aggregate ``text`` into a comma-separated string ordered by ``row_no``."""
    return array_join(
        sort_array(collect_list(struct("row_no", text.alias("text"))))["text"], ","
    )


def to_json_records(result: DataFrame, budgets: DataFrame) -> DataFrame:
    """Serialize a row-limited query result to one JSON array per budget. Budgets with no rows get ``[]``."""
    fields = {
        name: name for name in result.columns if name not in ("budget_id", "row_no")
    }
    serialized = result.groupBy("budget_id").agg(
        count("*").cast("int").alias("rows"),
        _concat_in_row_order(_json_object(result, fields)).alias("objects"),
    )
    return budgets.join(serialized, "budget_id", "left").select(
        "budget_id",
        zeroifnull("rows").alias("record_count"),
        concat_ws("", lit("["), "objects", lit("]")).alias("result"),
    )


def build_answer_fragments(results: DataFrame) -> DataFrame:
    """Serialize the output of ``execute_tool_calls`` to JSON fragments. Calls that are not ``ok`` get an error object.

    Concatenating a call's ``text`` values in ``fragment_no`` order yields one JSON document. The fragment count,
    ``fragments``, exceeds 1 only for calls that return more than ``ROWS_PER_FRAGMENT`` rows.
    """
    tool = col("tool_name")
    fragment_no = col("fragment_no")
    status = col("status")
    json_objects = (
        when(tool == name, _json_object(results, fields))
        for name, fields in _JSON_FIELDS_BY_TOOL.items()
    )
    numbered = results.withColumn(
        "fragment_no", greatest(ceil(col("row_no") / ROWS_PER_FRAGMENT), lit(1))
    )
    multi_fragment_calls = numbered.filter(col("row_no") > ROWS_PER_FRAGMENT).groupBy(
        "call_id"
    )
    fragments = (
        numbered.groupBy("call_id", fragment_no, tool, status)
        .agg(
            _concat_in_row_order(
                when(col("row_no") > 0, coalesce(*json_objects))
            ).alias("objects")
        )
        .join(
            multi_fragment_calls.agg(F.max(fragment_no).alias("fragments")),
            "call_id",
            "left",
        )
        .fillna({"fragments": 1})
    )
    prefix = when(fragment_no == 1, "[").otherwise(",")
    suffix = when(fragment_no == col("fragments"), "]").otherwise("")
    text = (
        when(
            status != OK, to_json(struct(concat_ws(": ", status, tool).alias("error")))
        )
        .when(tool.isin(*_SINGLE_OBJECT_TOOLS), col("objects"))
        .otherwise(concat(prefix, "objects", suffix))
    )
    return fragments.select("call_id", fragment_no, "fragments", text.alias("text"))
