"""Ledger storage: one row per transaction id, in Parquet partitioned by month.

Partition pruning replaces a date index. Large months are range-partitioned into files by budget, and updates rewrite
only the files that contain changed rows. Rows within each file are sorted by category and payee, so lookups on those
columns can skip data using Parquet page statistics.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructField, StructType

from pennyloom import schemas
from pennyloom.functions.dates import year_month
from pennyloom.rules import PayeeRules
from pennyloom.sources.keyed import KeyedTable, Precedence
from pennyloom.sources.published import Partitioning
from pennyloom.sources.scratch import cached

UNDATED_PARTITION = "undated"

_STORAGE_SCHEMA = StructType(
    [*schemas.LEDGER.fields, StructField("arrival", schemas.ARRIVAL)]
)


def partition_by_month(date_col: Column | str) -> Partitioning:
    """Partition by month (YYYY-MM), assigning null dates to ``UNDATED_PARTITION``."""
    return Partitioning("month", coalesce(year_month(date_col), lit(UNDATED_PARTITION)))


def with_unknown_arrival(ledger_df: DataFrame) -> DataFrame:
    """Add a null ``arrival`` to ledger rows so that any incoming record takes precedence."""
    return ledger_df.withColumn("arrival", lit(None).cast(schemas.ARRIVAL)).select(
        *_STORAGE_SCHEMA.names
    )


class LedgerStore:
    """Reads and updates the ledger at a given path. All writes are atomic."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        layout = {
            "ranges": ["budget_id", "date", "id"],
            "order": ["category_name", "payee_name", "date"],
        }
        self.table = KeyedTable(
            spark, path, ["id"], partition_by_month("date"), **layout
        )

    def ensure(self) -> None:
        """Create an empty ledger if none exists."""
        self.table.create(_STORAGE_SCHEMA)

    def start_from(self, ledger_df: DataFrame) -> None:
        """Initialize the ledger with the given rows if it does not exist."""
        if not self.table.exists():
            self.table.replace(with_unknown_arrival(ledger_df))

    def read(self) -> DataFrame:
        """Read the full ledger."""
        return self.table.read().drop("arrival")

    def lookup(
        self,
        start: date,
        end: date,
        category: str | None = None,
        payee: str | None = None,
    ) -> DataFrame:
        """Read an inclusive date range with partition pruning, optionally filtered by exact category or payee."""
        months = {
            month
            for month in self.table.partitions()
            if start.isoformat()[:7] <= month <= end.isoformat()[:7]
        }
        df = self.table.read(months).filter(col("date").between(start, end))
        if category is not None:
            df = df.filter(col("category_name") == category)
        if payee is not None:
            df = df.filter(col("payee_name") == payee)
        return df.drop("arrival")

    def upsert(self, df: DataFrame, precedence: Precedence | None = None) -> None:
        """Upsert entire rows by id, leaving all other rows unchanged.

        ``df`` must have unique ids, the ledger's columns and ``arrival``. With ``precedence``, an incoming row
        never overwrites an existing row with a later arrival, so the result is independent of load order.
        """
        self.table.upsert(df.select(*_STORAGE_SCHEMA.names), precedence)

    def correct_payees(self, rules: PayeeRules, run_id: str) -> None:
        """Apply the correction rules to the raw payee names, once per ``run_id``.

        A corrected name may match another rule, so a restarted run must not reapply the rules.
        """
        metadata = {"correct_payees": run_id}
        if self.table.has_stamp(metadata):
            return
        corrected_df = rules.correct(
            self.table.located().withColumn("old_name", col("payee_name"))
        )
        with cached(
            corrected_df.filter(col("payee_name") != col("old_name"))
        ) as changed_df:
            self.table.swap(changed_df, changed_df, metadata)
