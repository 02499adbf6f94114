"""Small helpers for transforming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, inline, struct
from pyspark.sql.types import ArrayType, MapType, StructType

from pennyloom.functions.json_values import json_text


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def with_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, evaluating an expensive expression only once per row.

    Catalyst inlines a projected expression into every downstream filter that references it. It cannot inline
    through a generator, so a single-element ``explode`` prevents re-evaluation, while filters on other columns
    are still pushed down to the scan. The expression stays in a projection, where Spark always uses codegen.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))


def mark_for_shuffle_reuse(df: DataFrame) -> DataFrame:
    """Add an optimizer barrier to a DataFrame used repeatedly in a plan, so that its upstream shuffles run once.

    Spark reuses a shuffle only between identical subplans, and per-consumer column pruning or filter pushdown
    makes them differ. This generator blocks both optimizations.
    """
    return df.select(inline(array(struct("*"))))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, which is negative if auto-broadcast is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_small(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within the broadcast threshold, without triggering a job."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= broadcast_limit(df.sparkSession)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def encode_nested(df: DataFrame) -> DataFrame:
    """Serialize array, map and struct columns to JSON strings, so that the result has a flat schema."""
    nested_cols = (
        field.name
        for field in df.schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    )
    return df.withColumns({name: json_text(quoted(name)) for name in nested_cols})
