"""Salt skewed keys to spread their rows across tasks, for joins on coarse keys such as the budget."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from pennyloom.operators.columns import is_small

SALT = "_salt"

ROWS_PER_SALT = 200_000
MAX_SALTED_KEYS = 100_000


class Salting:
    """Assigns each key one salt per ``ROWS_PER_SALT`` rows it has in ``df``. Join on the keys and ``SALT``.

    Only the ``MAX_SALTED_KEYS`` most frequent keys are broadcast; any other is too small a share to cause a straggler.
    Small inputs skip the count entirely. Salting changes how a join is distributed, never its result.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        self._key = xxhash64(*keys).alias("_key")
        salt_counts = df.groupBy(self._key).agg(
            ceil(count("*") / ROWS_PER_SALT).alias("_salts")
        )
        skewed_keys = salt_counts.filter(col("_salts") > 1).orderBy(
            desc("_salts"), "_key"
        )
        self._crowded = broadcast(
            skewed_keys.limit(0 if is_small(df) else MAX_SALTED_KEYS)
        )
        self._salts = coalesce("_salts", lit(1))

    def dealt(self, df: DataFrame) -> DataFrame:
        """Assign each row one of its key's salts by hashing all columns, so task retries are deterministic."""
        return self._with_salt(df, pmod(xxhash64(*df.columns), self._salts))

    def repeated(self, df: DataFrame, only: Column | None = None) -> DataFrame:
        """Replicate each row once per salt of its key. Rows that fail the ``only`` condition get just salt 0."""
        max_salt = (
            self._salts - 1
            if only is None
            else when(only, self._salts - 1).otherwise(0)
        )
        return self._with_salt(df, explode(sequence(lit(0), max_salt)))

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.select("*", self._key)
            .join(self._crowded, "_key", "left")
            .select(*df.columns, salt.alias(SALT))
        )


def salted_join(
    skewed_df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join with salting. ``skewed_df`` should have distinct rows, and ``other_df`` only a few rows per key."""
    salting = Salting(skewed_df, keys)
    return (
        salting.dealt(skewed_df)
        .join(salting.repeated(other_df), [*keys, SALT])
        .drop(SALT)
    )
