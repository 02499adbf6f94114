"""Reconciliation audits that explain discrepancies between metrics or between copies of the ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    inline,
    lit,
    struct,
    try_add,
    try_sum,
    when,
    zeroifnull,
)

from pennyloom.functions.dates import month_start, year_month
from pennyloom.functions.money import (
    CENTS_TYPE,
    UNROUNDED_TYPE,
    dollars_spent,
    sum_or_zero,
)
from pennyloom.functions.status import is_not_deleted, is_settled
from pennyloom.functions.text import null_if_empty
from pennyloom.models.transactions import is_income, is_spend, transaction_type
from pennyloom.operators.columns import mark_for_shuffle_reuse
from pennyloom.operators.joins import join_per_group
from pennyloom.rules import PayeeRules

# Entity types that a transaction references by both id and name.
NAMED_ENTITY_TYPES = ("account", "payee", "category")

# Transactions usually clear within days and are unlikely to clear at all after a month.
PENDING_DAYS, OVERDUE_DAYS = 7, 30


def transfer_pair_audit(ledger: DataFrame) -> DataFrame:
    """Check that each non-deleted transfer leg has a counterpart that links back to it and offsets its amount."""
    counterpart_id = col("transfer_transaction_id")
    legs = ledger.filter(is_not_deleted() & counterpart_id.isNotNull()).select(
        "budget_id", "id", counterpart_id, "amount", "date"
    )
    counterparts = ledger.select(
        "budget_id",
        col("id").alias("transfer_transaction_id"),
        struct("deleted", counterpart_id.alias("link"), "amount", "date").alias(
            "partner"
        ),
    )
    counterpart = when(counterpart_id != col("id"), col("partner"))
    imbalance = try_add("amount", counterpart["amount"])
    status = (
        when(counterpart.isNull(), "missing")
        .when(counterpart["deleted"], "partner_deleted")
        .when(~counterpart["link"].eqNullSafe(col("id")), "one_way")
        .when(imbalance == 0, "ok")
        .otherwise("amount_mismatch")
    )
    return legs.join(
        counterparts, ["budget_id", "transfer_transaction_id"], "left"
    ).select(
        "budget_id",
        "id",
        counterpart_id,
        status.alias("status"),
        imbalance.alias("imbalance"),
        datediff(counterpart["date"], "date").alias("days_apart"),
    )


def reconcile_exports(
    ledger: DataFrame, archive: DataFrame, covered_days: DataFrame
) -> DataFrame:
    """Return the transactions that differ between the CSV archive and the ledger.

    Only ``covered_days``, the ``budget_id`` and ``file_day`` pairs that have an export file, are compared. CSV
    cannot distinguish empty strings from nulls, so the comparison treats them as equal.
    """
    day_keys = ["budget_id", "file_day"]
    text_columns = (
        null_if_empty(name).alias(name)
        for name in ("cleared", "payee_name", "category_name")
    )
    compared_fields = struct("amount", "deleted", *text_columns)
    rows_with_id = archive.filter(col("id").isNotNull())
    exported = rows_with_id.groupBy(*day_keys, "id").agg(
        count("*").alias("export_records"),
        try_sum("amount").alias("export_amount"),
        F.min(compared_fields).alias("exported"),
    )
    # The archive covers few of the ledger's days. Collect its date bounds as literals to enable predicate pushdown.
    first_day, last_day = covered_days.agg(F.min("file_day"), F.max("file_day")).first()
    ledger_in_range = ledger.filter(col("date").between(first_day, last_day))
    ledger_rows = ledger_in_range.select(
        "budget_id",
        col("date").alias("file_day"),
        "id",
        compared_fields.alias("booked"),
    )
    expected = join_per_group(
        ledger_rows, covered_days.select(*day_keys).distinct(), day_keys, "left_semi"
    )
    discrepancy_type = (
        when(col("exported").isNull(), "only_in_ledger")
        .when(col("booked").isNull(), "only_in_export")
        .when(col("export_records") > 1, "repeated")
        .when(col("exported") != col("booked"), "differs")
    )
    comparison = exported.join(expected, [*day_keys, "id"], "full").select(
        *day_keys,
        "id",
        discrepancy_type.alias("problem"),
        zeroifnull("export_records").alias("export_records"),
        "export_amount",
        col("booked.amount").alias("ledger_amount"),
    )
    return comparison.filter(col("problem").isNotNull())


def spend_definition_bridge(ledger: DataFrame, rules: PayeeRules) -> DataFrame:
    """Itemize the adjustments that reconcile the assistant's raw total with the spend report, per budget and month."""
    transactions = rules.correct(
        ledger.filter(is_not_deleted() & col("date").isNotNull())
    )
    classification = (
        when(~is_settled().eqNullSafe(True), "unsettled")
        .when(col("transaction_type") == "transfer", "transfers")
        .when(is_income(), "income")
        .when(is_spend(), "spend")
        .otherwise("other_excluded")
    )
    classified = transactions.withColumn("transaction_type", transaction_type()).select(
        "budget_id",
        month_start("date").alias("month"),
        classification.alias("kind"),
        dollars_spent(col("amount")).alias("value"),
    )
    value = col("value")

    def sum_for_kind(kind: str, amount: Column = value) -> Column:
        return sum_or_zero(when(col("kind") == kind, amount), UNROUNDED_TYPE)

    monthly_totals = classified.groupBy("budget_id", "month").agg(
        year_month("month").alias("year_month"),
        sum_or_zero(value, UNROUNDED_TYPE).alias("raw_total"),
        *(
            sum_for_kind(kind).alias(kind)
            for kind in ("unsettled", "transfers", "income", "other_excluded")
        ),
        sum_for_kind("spend", value - value.cast(CENTS_TYPE)).alias("rounding"),
        sum_for_kind("spend", value.cast(CENTS_TYPE)).alias("model_spend"),
    )
    return monthly_totals.drop("month")


def unsettled_ageing(ledger: DataFrame, today: date) -> DataFrame:
    """Aggregate the non-deleted transactions that reports exclude as unsettled, by account and ``age`` bucket.

    The buckets are ``future``, ``pending``, ``overdue``, ``stale`` and ``undated``.
    """
    age_days = datediff(lit(today), "date")
    age_bucket = (
        when(age_days.isNull(), "undated")
        .when(age_days < 0, "future")
        .when(age_days <= PENDING_DAYS, "pending")
        .when(age_days <= OVERDUE_DAYS, "overdue")
        .otherwise("stale")
    )
    unsettled = ledger.filter(
        is_not_deleted() & (col("cleared").isNull() | ~is_settled())
    )
    return unsettled.groupBy("budget_id", "account_id", age_bucket.alias("age")).agg(
        count("*").alias("transaction_count"),
        sum_or_zero(dollars_spent(col("amount")), UNROUNDED_TYPE).alias(
            "total_dollars"
        ),
        F.min("date").alias("oldest_date"),
    )


def name_history(ledger: DataFrame) -> DataFrame:
    """Return one row per name for each account, payee and category that has multiple names.

    Reports group by name, so these entities are split across groups. ``latest_name`` is the most recently used name.
    """

    def build_entity_struct(entity_type: str) -> Column:
        entity_id = col(f"{entity_type}_id").alias("named_id")
        entity_name = col(f"{entity_type}_name").alias("name")
        return struct(lit(entity_type).alias("kind"), entity_id, entity_name)

    entity_keys = ["budget_id", "kind", "named_id"]
    entity_refs = ledger.filter(is_not_deleted()).select(
        "budget_id",
        "date",
        inline(array(*map(build_entity_struct, NAMED_ENTITY_TYPES))),
    )
    name_stats = mark_for_shuffle_reuse(
        entity_refs.filter((col("named_id") != "") & (col("name") != ""))
        .groupBy(*entity_keys, "name")
        .agg(
            count("*").alias("name_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    latest_name = F.max(struct("last_date", "name_rows", "name"))["name"]
    entities = name_stats.groupBy(*entity_keys).agg(
        count("*").alias("names"), latest_name.alias("latest_name")
    )
    return join_per_group(name_stats, entities.filter(col("names") > 1), entity_keys)
