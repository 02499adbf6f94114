"""Cross-budget benchmarks. Category and month groups are very large, so tasks shuffle only partial aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from pennyloom.functions.dates import year_month

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The rank error is at most 1/2000 of a category's row count.
_QUANTILE_ACCURACY = 2000

# With 2**14 HyperLogLog registers, the standard error of a distinct count is 0.8%.
_SKETCH_BITS = 14


def category_spend_quantiles(spend: DataFrame) -> DataFrame:
    """Estimate purchase amount quantiles per category. Each is an observed amount, never an interpolated one."""
    estimates = percentile_approx(
        "amount_spent", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    purchases = spend.filter(col("amount_spent") > 0)
    return purchases.groupBy("category_name").agg(
        count("*").alias("purchases"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def distinct_payees_by_period(spend: DataFrame) -> DataFrame:
    """Estimate distinct counts of active payees and budgets per month, per year and over all time.

    HyperLogLog sketches are built once per month, then merged for the yearly and all-time counts.
    """
    month = col("first_day_of_month")
    # Hash names first because the sketch would skip empty strings.
    sketch_inputs = {"payees": xxhash64("payee_name"), "budgets": col("budget_id")}
    sketches = (
        hll_sketch_agg(value, _SKETCH_BITS).alias(name)
        for name, value in sketch_inputs.items()
    )
    monthly_sketches = (
        spend.filter(col("date").isNotNull())
        .groupBy(month)
        .agg(count("*").alias("rows"), *sketches)
    )

    periods = array(year_month(month), date_format(month, "yyyy"), lit("all"))
    exploded = monthly_sketches.withColumn("period", explode(periods))
    return exploded.groupBy("period").agg(
        F.sum("rows").alias("transaction_count"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in sketch_inputs
        ),
    )


def frequent_payees(spend: DataFrame, share_denominator: int = 200) -> DataFrame:
    """Find payees that account for at least ``1 / share_denominator`` of all spend rows.

    Partial aggregation combines hot keys before the shuffle, so the counts can be exact.
    """
    counts = spend.groupBy("payee_name").agg(count("*").alias("estimated_count"))
    with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("estimated_count")).scalar()
    )
    return with_total.filter(
        col("estimated_count") * share_denominator >= col("total_rows")
    )
