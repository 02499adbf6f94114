"""Evaluate models on held-out rows and store the results."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from pennyloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def stable(value: Column) -> Column:
    """Cast a double to a decimal so that sums do not depend on row order."""
    return value.cast("decimal(27,9)")


def accuracy(is_correct: Column) -> list[Column]:
    """Return aggregates for the number of rows where ``is_correct`` is non-null and the fraction where it is true."""
    return [
        count(is_correct).alias("held_out_rows"),
        avg(is_correct.cast("int")).alias("accuracy"),
    ]


def mean_absolute_errors(actual: str, predicted: str, baseline: str) -> list[Column]:
    """Return aggregates for the row count and the mean absolute errors of the prediction and the baseline."""
    return [
        count("*").alias("held_out_rows"),
        avg(F.abs(col(predicted) - col(actual)))
        .cast("double")
        .alias("mean_absolute_error"),
        avg(F.abs(col(baseline) - col(actual)))
        .cast("double")
        .alias("baseline_mean_absolute_error"),
    ]


def write_evaluation(
    warehouse: Warehouse, name: str, scored: DataFrame, metrics: list[Column]
) -> DataFrame:
    """Write scored rows to the table ``name`` and ``metrics`` to ``<name>_evaluation``; return the stored rows."""
    stored = warehouse.store(name, scored)
    log.info(
        "%s: %s",
        name,
        warehouse.store(f"{name}_evaluation", stored.agg(*metrics)).first().asDict(),
    )
    return stored
