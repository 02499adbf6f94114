"""As-of join at daily granularity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, lit

from pennyloom.operators.columns import union_all


def join_as_of(
    df: DataFrame,
    as_of_col: str,
    events: DataFrame,
    keys: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the ``value`` of the latest event for each row's key on or before ``as_of_col``.

    Events are ordered by their ``date`` column, and same-day ties resolve to the minimum ``value``. Rows with
    no matching event get null. Join keys must not be null.

    Both sides are aggregated to one row per key and day before the forward fill, so window partitions are bounded
    by the number of days and ``df`` is never joined to individual events.
    """
    event_values = events.filter(col("date").isNotNull()).select(
        *keys, col("date").alias(as_of_col), value.alias(output_col)
    )
    lookup_dates = df.select(*keys, as_of_col, lit(True).alias("_asked"))
    grouped_by_day = union_all([event_values, lookup_dates]).groupBy(*keys, as_of_col)
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy(as_of_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    as_of_values = (
        grouped_by_day.agg(
            F.min(output_col).alias(output_col), F.max("_asked").alias("_asked")
        )
        .withColumn(output_col, last(output_col, ignorenulls=True).over(fill_window))
        .filter("_asked")
        .drop("_asked")
    )
    return df.join(as_of_values, [*keys, as_of_col], "left")
