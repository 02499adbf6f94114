"""Status predicates for ledger rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

# Case-sensitive values of ``cleared`` that mean the bank has confirmed a transaction.
SETTLED_STATES = ("cleared", "reconciled")


def is_not_deleted() -> Column:
    """Check that the row is not soft-deleted. A null ``deleted`` flag counts as not deleted."""
    return col("deleted").isNull() | ~col("deleted")


def is_settled() -> Column:
    """Check whether the bank has confirmed the transaction; null if ``cleared`` is null."""
    return col("cleared").isin(*SETTLED_STATES)
