"""Tests that each query with a SQL equivalent returns the same rows and uses only parallel write plans."""

import pytest

from pennyloom.catalog import discover_queries
from pennyloom.plain_sql import has_statement, statement
from tests.comparing import assert_matches_sql, assert_scalable_plans, connect


@pytest.mark.parametrize(
    "name", [name for name in discover_queries() if has_statement(name)]
)
def test_query_matches_reference_sql(spark, messy_snapshot, written_plans, name):
    # Streaming queries receive out-of-order rows in two micro-batches, with duplicates in both.
    options = {"files_per_batch": 1} if name.endswith("_stream") else {}
    result_df = discover_queries()[name](spark, messy_snapshot, **options)
    assert_matches_sql(result_df, connect(messy_snapshot), statement(name))
    assert_scalable_plans(*written_plans.values())
