"""Read a snapshot directory of the service's tables, each stored as a file or directory named ``<name>.parquet``."""

from __future__ import annotations

from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pennyloom import schemas
from pennyloom.rules import CategoryRules, PayeeRules
from pennyloom.session import configure
from pennyloom.sources.landing import MAX_FILE_AGE

# Default as-of time for the built-in snapshot queries.
SNAPSHOT_TIME = datetime(2025, 7, 20, 14, tzinfo=UTC)
SNAPSHOT_DAY: date = SNAPSHOT_TIME.date()

# Maximum number of files per micro-batch when a stream processes a backlog.
FILES_PER_BATCH = 1000


class Dataset:
    """Reads the tables of one snapshot with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure(spark)
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        """Read a table listed in ``schemas.TABLES``."""
        return self.spark.read.schema(schemas.TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read a table as a stream. If the table is a directory, files added later are also picked up."""
        options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": MAX_FILE_AGE}
        reader = self.spark.readStream.schema(schemas.TABLES[name]).options(**options)
        # The braces turn the path into a glob, which the streaming file source requires to read a single file.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")

    @property
    def ledger(self) -> DataFrame:
        """The raw ledger."""
        return self.table("ledger")

    @property
    def budgets(self) -> DataFrame:
        """The distinct ``budget_id`` values in the ledger."""
        return self.ledger.select("budget_id").distinct()

    @cached_property
    def payee_rules(self) -> PayeeRules:
        """The snapshot's payee correction rules."""
        return PayeeRules.from_table(self.table("payee_rules"))

    @cached_property
    def category_rules(self) -> CategoryRules:
        """The snapshot's category classification rules."""
        return CategoryRules.from_table(self.table("category_rules"))
