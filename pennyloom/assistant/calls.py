"""Validate the JSON arguments of logged tool calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, when, zeroifnull

from pennyloom.assistant.tools import PAYEE_LIMIT, TOOLS, TRANSACTION_LIMIT
from pennyloom.functions import json_values as js
from pennyloom.functions.dates import parse_iso_date
from pennyloom.functions.text import null_if_empty
from pennyloom.operators.columns import with_computed_once

OK = "ok"
ARGUMENTS = ["start_date", "end_date", "category_filter", "payee_filter", "row_limit"]

# Argument keys used by each tool. Any other keys are ignored.
_UNDATED_TOOL = "date_range_available"
_CATEGORY_ARGUMENT_KEYS = {
    "spending_by_category": "category_filter",
    "recent_transactions": "category",
}
_DEFAULT_LIMITS = {
    "spending_by_payee": PAYEE_LIMIT,
    "recent_transactions": TRANSACTION_LIMIT,
}


def _extract_arguments(json_args: Column) -> Column:
    """Extract the JSON values for ``ARGUMENTS`` into a struct. Arguments that the row's tool does not use are null."""
    tool = col("tool_name")
    accepts_dates = tool != _UNDATED_TOOL
    accepts_limit = tool.isin(*_DEFAULT_LIMITS)
    category = coalesce(
        *(
            when(tool == name, json_args[key])
            for name, key in _CATEGORY_ARGUMENT_KEYS.items()
        )
    )
    return struct(
        when(accepts_dates, json_args["start_date"]).alias("start_date"),
        when(accepts_dates, json_args["end_date"]).alias("end_date"),
        category.alias("category_filter"),
        when(accepts_limit, json_args["payee_filter"]).alias("payee_filter"),
        when(accepts_limit, json_args["limit"]).alias("row_limit"),
    )


def _cast_arguments(raw_args: Column) -> Column:
    """Cast the extracted JSON values to dates, strings and a long. A missing limit uses the tool's default."""
    default_limit = coalesce(
        *(
            when(col("tool_name") == name, limit)
            for name, limit in _DEFAULT_LIMITS.items()
        )
    )
    return struct(
        *(
            parse_iso_date(raw_args[name].cast("string")).alias(name)
            for name in ("start_date", "end_date")
        ),
        *(
            null_if_empty(raw_args[name].cast("string")).alias(name)
            for name in ("category_filter", "payee_filter")
        ),
        when(raw_args["row_limit"].isNull(), default_limit)
        .otherwise(raw_args["row_limit"].try_cast("long"))
        .alias("row_limit"),
    )


def validate_tool_calls(calls: DataFrame) -> DataFrame:
    """Return each call with a validation ``status`` and, if ``ok``, its typed arguments with defaults applied.

    Other statuses are ``unknown_tool`` and ``bad_arguments``. A ``limit`` of JSON null means no limit.
    """
    tool, json_args, raw_args, typed_args = map(
        col, ("tool_name", "given", "read", "typed")
    )
    is_valid = (
        json_args.isNotNull()
        & (
            (tool == _UNDATED_TOOL)
            | (
                typed_args["start_date"].isNotNull()
                & typed_args["end_date"].isNotNull()
            )
        )
        & js.is_null_or_json_type(raw_args["category_filter"], js.STRING)
        & js.is_null_or_json_type(raw_args["payee_filter"], js.STRING)
        & js.is_null_or_json_type(raw_args["row_limit"], js.INTEGER)
        & (zeroifnull(typed_args["row_limit"]) >= 0)
    )
    derived_columns = {
        "given": js.members(js.parse_document(col("arguments"))),
        "read": _extract_arguments(json_args),
        "typed": _cast_arguments(raw_args),
        "status": when(~tool.isin(*TOOLS), "unknown_tool")
        .when(is_valid, OK)
        .otherwise("bad_arguments"),
    }
    for name, expr in derived_columns.items():
        calls = with_computed_once(calls, name, expr)
    argument_columns = (
        when(col("status") == OK, typed_args[name]).alias(name) for name in ARGUMENTS
    )
    return calls.select("call_id", "budget_id", tool, "status", *argument_columns)
