"""Incrementally maintain stored reports as feed records insert, update, move and delete transactions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, last_day, struct, when

from pennyloom import schemas
from pennyloom.functions.dates import month_start
from pennyloom.ingest.feed import valid_records
from pennyloom.ingest.merge import get_latest_versions
from pennyloom.models import accounts, periods
from pennyloom.models.transactions import (
    enrich_transactions,
    spend_rows,
    stage_transactions,
)
from pennyloom.operators.columns import union_all
from pennyloom.operators.joins import prefilter_by_keys, build_key_prefilter
from pennyloom.rules import PayeeRules
from pennyloom.sources.keyed import KeyedTable, partition_by_hash
from pennyloom.sources.ledger_store import (
    LedgerStore,
    partition_by_month,
    with_unknown_arrival,
)
from pennyloom.sources.published import CommitMetadata
from pennyloom.sources.scratch import materialize, temporary_results
from pennyloom.sources.warehouse import Warehouse

# Ledger columns required by the reports below. Unused columns are not stored in the edits table.
_MONEY_FIELDS = ("budget_id", "date", "amount", "cleared", "deleted")
_MONTHLY_FIELDS = (*_MONEY_FIELDS, "payee_name", "category_name")
_BALANCE_FIELDS = (*_MONEY_FIELDS, "account_id")

_MONTH_COLUMN = "first_day_of_month"


@dataclass(frozen=True)
class IncrementalReport:
    """A materialized report over a read-only ``ledger`` and all feed records applied on top of it.

    ``compute`` is the report's batch transformation, and ``fields`` lists the ledger columns it reads. ``group`` is the
    grouping key, drawn from those columns and ``first_day_of_month``. Only groups that a record enters or leaves are
    recomputed from their current rows, so any aggregate is supported and updates are idempotent and order-independent.

    An *edits* table holds the latest record per id for as long as it is newer than the ledger row. It is always
    written after the report, so a retry after an interruption recomputes the same groups.
    """

    warehouse: Warehouse
    name: str
    ledger: DataFrame
    fields: Sequence[str]
    group: Sequence[str]
    compute: Callable[[DataFrame], DataFrame]
    store: LedgerStore | None = None
    ledger_version: int = 0

    def over(self, store: LedgerStore) -> IncrementalReport:
        """Return a copy of this report pinned to the current version of ``store``. Call ``start`` to refresh it."""
        return replace(self, store=store, ledger_version=store.table.version())

    def start(self) -> None:
        """Build the report if it is missing, or refresh it from the ledger files rewritten since the last refresh."""
        report_ledger_version = self._report.stamps().get("ledger")
        commit_metadata = {"ledger": str(self.ledger_version)}
        self._edits.create(self._ledger_rows([]).schema)
        if self._edits.has_stamp(commit_metadata):
            return
        # An interruption between the two writes below leaves the tables out of sync, which forces a full recompute.
        edits_ledger_version = int(self._edits.stamps().get("ledger", 0))
        rewritten = (
            self.store
            and edits_ledger_version
            and self.store.table.rewritten_between(
                edits_ledger_version, self.ledger_version
            )
        )
        with temporary_results(self.warehouse.spark):
            if rewritten and report_ledger_version == str(edits_ledger_version):
                before, after = (df.select(*self._columns) for df in rewritten)
                superseded_edits = self._overtaken_by(after)
                changed_rows = (
                    before.union(after)
                    .groupBy(*self._columns)
                    .count()
                    .filter("count = 1")
                )
                self._recompute(
                    union_all([changed_rows, superseded_edits]),
                    self._edits_without(superseded_edits),
                    commit_metadata,
                )
            else:
                superseded_edits = self._overtaken_by(self._ledger_rows())
                edits = self._edits_without(superseded_edits)
                self._report.replace(
                    self._computed(self._ledger_rows(), edits, edits), commit_metadata
                )
            self._edits.swap(superseded_edits, self._edits.read([]), commit_metadata)

    def read(self) -> DataFrame:
        """Read the current version of the stored report."""
        return self._report.read()

    def apply(self, feed: DataFrame) -> None:
        """Merge the inserts, updates and deletes from a batch of feed records into the report."""
        with temporary_results(self.warehouse.spark):
            incoming = get_latest_versions(valid_records(feed).select(*self._columns))
            batch = materialize(incoming, "batch", self.warehouse.spark)
            # An update can move a row to another month, so look up ids across all partitions.
            existing = prefilter_by_keys(
                self._ledger_rows().union(self._edits.read()), batch, ["id"]
            )
            existing = materialize(
                get_latest_versions(existing.join(batch, "id", "left_semi")), "held"
            )
            updates = batch.join(
                _filter_already_loaded(batch, existing), "id", "left_anti"
            )
            self._recompute(
                batch.union(existing), self._edits_without(updates).union(updates)
            )
            self._edits.upsert(updates, operator.gt)

    @property
    def _columns(self) -> list[str]:
        return ["id", "arrival", *self.fields]

    @property
    def _report(self) -> KeyedTable:
        partitioning = (
            partition_by_month(_MONTH_COLUMN)
            if _MONTH_COLUMN in self.group
            else partition_by_hash(*self.group)
        )
        return self.warehouse.keyed_table(self.name, self.group, partitioning)

    @property
    def _edits(self) -> KeyedTable:
        return self.warehouse.keyed_table(
            f"{self.name}_edits", ["id"], ranges=["budget_id", "id"]
        )

    def _ledger_rows(self, months: Collection[str] | None = None) -> DataFrame:
        """Return the ledger rows. For a stored ledger, ``months`` limits which partitions are read."""
        df = (
            self.store.table.read(months, self.ledger_version)
            if self.store
            else with_unknown_arrival(self.ledger)
        )
        return df.select(*self._columns)

    def _overtaken_by(self, ledger_rows: DataFrame) -> DataFrame:
        return materialize(
            _filter_already_loaded(self._edits.located(), ledger_rows), "overtaken"
        )

    def _edits_without(self, excluded: DataFrame) -> DataFrame:
        return self._edits.read().join(excluded, "id", "left_anti")

    def _computed(
        self, ledger_rows: DataFrame, all_edits: DataFrame, scoped_edits: DataFrame
    ) -> DataFrame:
        current_rows = ledger_rows.join(all_edits, "id", "left_anti").unionByName(
            scoped_edits
        )
        return materialize(self.compute(current_rows.to(schemas.LEDGER)), "report-rows")

    def _recompute(
        self,
        row_versions: DataFrame,
        edits: DataFrame,
        commit_metadata: CommitMetadata | None = None,
    ) -> None:
        """Recompute the groups affected by ``row_versions``, scanning only their months and budget id range.

        The same filters apply to the report and its input, so false-positive groups are recomputed as well. This
        avoids a join on the grouping key, so rows of a skewed group stay distributed across the tasks that read them.
        """
        affected_groups = materialize(
            _with_month(row_versions).select(*self.group).distinct(), "groups"
        )
        partitions = self._report.partitions_of(affected_groups)
        prefilter = build_key_prefilter(affected_groups, self.group)
        in_budget_range = col("budget_id").between(
            *affected_groups.select(F.min("budget_id"), F.max("budget_id")).first()
        )
        pruning_predicate = (
            in_budget_range | isnull("budget_id")
        ) & self._report.partitioning.value.isin(partitions)

        def filter_to_scope(df: DataFrame) -> DataFrame:
            return prefilter(_with_month(df).filter(pruning_predicate))

        if _MONTH_COLUMN in self.group:
            in_month_range = col("date").between(
                *affected_groups.select(
                    F.min(_MONTH_COLUMN), last_day(F.max(_MONTH_COLUMN))
                ).first()
            )
            ledger_rows = self._ledger_rows(partitions).filter(
                in_month_range | isnull("date")
            )
        else:
            ledger_rows = self._ledger_rows()
        rows_to_replace = prefilter(
            self._report.located(partitions).filter(pruning_predicate)
        )
        self._report.swap(
            rows_to_replace,
            self._computed(filter_to_scope(ledger_rows), edits, filter_to_scope(edits)),
            commit_metadata,
        )


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(_MONTH_COLUMN, month_start("date"))


def _filter_already_loaded(records: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the records whose id appears in ``existing`` with the same or a later arrival."""
    existing_versions = existing.select(
        col("id").alias("held_id"), col("arrival").alias("held_arrival")
    )
    return records.join(
        existing_versions, expr("id = held_id AND arrival <= held_arrival"), "left_semi"
    )


def spend_report(
    warehouse: Warehouse, ledger: DataFrame, rules: PayeeRules
) -> IncrementalReport:
    """Define the incremental monthly spend report."""

    def compute(df: DataFrame) -> DataFrame:
        return periods.monthly_spend(
            spend_rows(enrich_transactions(stage_transactions(df, rules)))
        )

    return IncrementalReport(
        warehouse, "current_spend", ledger, _MONTHLY_FIELDS, periods.MONTH_KEYS, compute
    )


def savings_report(
    warehouse: Warehouse, ledger: DataFrame, rules: PayeeRules
) -> IncrementalReport:
    """Define the incremental monthly savings report. A month is dropped when it has no income rows left."""

    def compute(df: DataFrame) -> DataFrame:
        return periods.savings_from_transactions(
            enrich_transactions(stage_transactions(df, rules))
        )

    return IncrementalReport(
        warehouse,
        "current_savings",
        ledger,
        _MONTHLY_FIELDS,
        periods.MONTH_KEYS,
        compute,
    )


def balances_report(warehouse: Warehouse, ledger: DataFrame) -> IncrementalReport:
    """Define the incremental account balances report.

    An account's last activity date can move back if its latest transaction is deleted, redated or reassigned.
    """
    account_keys = ["budget_id", "account_id"]
    return IncrementalReport(
        warehouse,
        "current_balances",
        ledger,
        _BALANCE_FIELDS,
        account_keys,
        accounts.account_balances,
    )


def monthly_spend_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the diff between two versions of ``monthly_spend`` as ``insert``, ``update`` and ``delete`` rows."""
    join_key = struct("budget_id", "year_month").alias("key")
    old, new = col("old"), col("new")
    joined = before.select(join_key, struct("total_spend").alias("old")).join(
        after.select(join_key, struct("total_spend").alias("new")), "key", "full"
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        "key.*",
        when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .otherwise("update")
        .alias("action"),
        old["total_spend"].alias("old_total"),
        new["total_spend"].alias("new_total"),
    )
