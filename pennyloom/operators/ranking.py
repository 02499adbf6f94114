"""Rank rows within groups."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from pennyloom.operators.series import with_row_number

# Spark's default threshold for pushing a window group limit below the shuffle.
EARLY_LIMIT = 1000


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str = "row_no",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Filtering directly on the row number lets Spark apply the limit before the shuffle (for limits up
    to ``EARLY_LIMIT``), so even a skewed group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, order, 1, "_rank").drop("_rank")


@dataclass(frozen=True)
class Ordering:
    """A sort order. ``slicing`` assigns non-decreasing range bucket ids so large groups can be ranked in parallel."""

    order: Sequence[Column]
    slicing: Callable[[DataFrame], Column | None]

    def number(
        self, df: DataFrame, keys: Sequence[str], limit: int | None = None
    ) -> DataFrame:
        """Number each group's rows from 1 as ``row_no``, placed after the keys, and keep the first ``limit``."""
        if limit is not None and limit <= EARLY_LIMIT:
            ranked_df = top_n_per_group(df, keys, self.order, limit)
        else:
            ranked_df = with_row_number(
                df, keys, self.order, self.slicing(df), "row_no"
            )
            ranked_df = (
                ranked_df if limit is None else ranked_df.filter(col("row_no") <= limit)
            )
        non_key_cols = (name for name in df.columns if name not in keys)
        return ranked_df.select(*keys, col("row_no").cast("int"), *non_key_cols)


def top_name_by(
    name: Column, metric: Column, condition: Column | None = None
) -> Column:
    """Return an aggregate that selects the ``name`` with the highest ``metric``, as a struct containing both.

    A null metric ranks highest and ties go to the lowest name. Null names and rows that fail ``condition`` are ignored.
    """
    is_eligible = (
        name.isNotNull() if condition is None else name.isNotNull() & condition
    )
    return F.min(
        when(
            is_eligible,
            struct((-metric).alias("rank"), name.alias("name"), metric.alias("figure")),
        )
    )
