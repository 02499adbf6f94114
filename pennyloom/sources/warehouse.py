"""Storage layout for all data that the jobs persist."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pennyloom.session import configure
from pennyloom.sources.files import Folder
from pennyloom.sources.keyed import KeyedTable
from pennyloom.sources.ledger_store import LedgerStore
from pennyloom.sources.published import Partitioning, PublishedTable
from pennyloom.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)


class Warehouse:
    """Resolves tables and paths under a root folder, which defaults to a new path in shared scratch storage."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = configure(spark)
        self.root = (root or new_scratch_path(spark, "warehouse")).rstrip("/")

    @property
    def ledger(self) -> LedgerStore:
        """The raw ledger."""
        return LedgerStore(self.spark, f"{self.root}/ledger")

    @property
    def exports(self) -> str:
        """The root path of the daily CSV exports."""
        return f"{self.root}/exports"

    def table(
        self, name: str, partitioning: Partitioning | None = None
    ) -> PublishedTable:
        """Return a derived table, report, outbox or trained model by name."""
        return PublishedTable(self.spark, f"{self.root}/tables/{name}", partitioning)

    def keyed_table(
        self,
        name: str,
        key: Sequence[str],
        partitioning: Partitioning | None = None,
        ranges: Sequence[str] = (),
    ) -> KeyedTable:
        """Return the same table as ``table(name)``, with support for updates by key."""
        return KeyedTable(
            self.spark, f"{self.root}/tables/{name}", key, partitioning, ranges
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with ``df`` and read it back."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def quarantine(
        self, name: str, partitioning: Partitioning | None = None
    ) -> PublishedTable:
        """Return the named quarantine table, which holds rejected input and the rejection reasons."""
        return PublishedTable(
            self.spark, f"{self.root}/quarantine/{name}", partitioning
        )

    def stored_tables(self) -> dict[str, PublishedTable]:
        """Return all existing tables by name, including the ledger and the quarantine tables."""
        tables = {"ledger": self.ledger.table}
        tables |= {
            name: self.table(name)
            for name in Folder(self.spark, self.root).names("tables")
        }
        for name in Folder(self.spark, self.root).names("quarantine"):
            tables[f"quarantined_{name}"] = self.quarantine(name)
        return {name: table for name, table in tables.items() if table.exists()}

    def create_views(self) -> None:
        """Register the current snapshot of each table in ``stored_tables`` as a temporary view."""
        for name, table in self.stored_tables().items():
            table.read().createOrReplaceTempView(name)

    def landing(self, name: str) -> str:
        """Return the landing path for the named source's JSON files."""
        return f"{self.root}/landing/{name}"

    def progress(self, name: str) -> str:
        """Return the checkpoint path for a stream or scheduled run."""
        return f"{self.root}/progress/{name}"

    def once(self, run_id: str, step: str, action: Callable[[], object]) -> None:
        """Run a step and write its completion marker, unless an earlier attempt of the run already completed it."""
        markers = Folder(self.spark, self.progress(run_id))
        if markers.has(step):
            log.info("%s: %s was already done", run_id, step)
            return
        action()
        markers.publish_text(step, datetime.now(UTC).isoformat())
        log.info("%s: %s done", run_id, step)
