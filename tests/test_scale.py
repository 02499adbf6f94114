"""Scalability tests: efficient query plans, hot keys distributed across tasks, and safe task retries."""

import re
from contextlib import contextmanager
from datetime import date
from itertools import takewhile
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr, format_string, length, lit, spark_partition_id

from pennyloom.assistant.tools import order_by_total_desc
from pennyloom.catalog import discover_queries
from pennyloom.operators import salting
from pennyloom.operators.joins import join_per_group
from pennyloom.operators.name_search import search_names
from pennyloom.operators.series import range_bucket_id, with_lags, with_row_number
from pennyloom.plain_sql import statement
from pennyloom.plans.build import MODELS
from pennyloom.plans.maintenance import spend_report
from pennyloom.rules import PayeeRules
from pennyloom.sources.dataset import Dataset
from pennyloom.sources.loose_files import write_files
from tests.comparing import assert_matches_sql, assert_scalable_plans, connect
from tests.samples import make_feed_df, make_feed_record

NUM_ROWS = 30_000

REPORTS = [
    *MODELS,
    *[
        "spending_by_category",
        "spending_by_payee",
        "recent_transactions",
        "weekly_digest",
        "quality_report",
    ],
    *[
        "recent_history",
        "duplicate_charges",
        "match_refunds",
        "unusual_charges",
        "trailing_30_day_spend",
    ],
    *["answer_last_transaction", "weekly_summary_text"],
]

# Queries that use range bucketing or salting only when the tables are large.
SIZED_PLANS = [
    *["utility_trends", "spending_by_category", "unusual_charges"],
    *["answer_tool_calls", "answer_last_transaction", "weekly_digest"],
]


@pytest.fixture
def plan_of(spark, snapshots, capsys):
    def explain_query(name):
        discover_queries()[name](spark, f"{snapshots}/sf0.001").explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.fixture(
    params=["md5(string(id))", "format_string('import-2025-%012d', id)"],
    ids=["random ids", "serial ids"],
)
def hot(spark, request):
    """Build a skewed DataFrame in which all rows have the same key and date."""
    ids_df = spark.range(NUM_ROWS, numPartitions=8).select(
        expr(request.param).alias("id")
    )
    return ids_df.withColumns({"key": length("id"), "date": lit(date(2025, 7, 1))})


@contextmanager
def sql_settings(spark, settings):
    for name, value in settings.items():
        spark.conf.set(f"spark.sql.{name}", value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(f"spark.sql.{name}")


def max_rows_per_task(df):
    """Return the maximum number of rows output by any task in the final stage."""
    return (
        df.withColumn("task", spark_partition_id())
        .toArrow()
        .to_pandas()
        .task.value_counts()
        .max()
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_plans_are_parallel_and_jvm_only(plan_of, name):
    assert_scalable_plans(plan_of(name))


def test_answer_tool_calls_pushes_down_date_filter_and_aggregates_before_join(
    spark, snapshots, written_plans
):
    discover_queries()["answer_tool_calls"](spark, f"{snapshots}/sf0.001")
    for step in ("selected-kinds", "totals", "listed"):
        (plan,) = (
            plan
            for path, plan in written_plans.items()
            if Path(path).name.startswith(step)
        )
        scans = re.findall(
            r"ledger.parquet\]\nPushedFilters: (.*)\nReadSchema: (.*)", plan
        )
        assert scans and all(
            "GreaterThanOrEqual(date" in filters and "memo" not in schema
            for filters, schema in scans
        )
        operators = re.findall(
            r"^\(\d+\) (\w+)", plan.partition("ledger.parquet")[2], re.MULTILINE
        )
        assert "Generate" not in takewhile(
            lambda name: name != "HashAggregate", operators
        )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("enrich_transactions", 0), ("spend_rows", 0), ("monthly_savings", 1)],
)
def test_ledger_is_scanned_once_with_minimal_shuffles(plan_of, name, shuffles):
    operators = re.findall(r"^\(\d+\) (\w+)", plan_of(name), re.MULTILINE)
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, shuffles)


def test_date_filter_is_pushed_down_and_limit_applies_before_shuffle(plan_of):
    plan = plan_of("spending_by_payee")
    assert (
        "GreaterThanOrEqual(date,2025-01-01)"
        in re.search("PushedFilters: (.*)", plan)[1]
    )
    columns = re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan)[1])
    assert columns == ["date", "amount", "deleted", "payee_name", "budget_id"]
    assert "row_number(), 200, Partial" in plan


def test_weekly_digest_reads_only_budget_ids_outside_its_date_range(plan_of):
    scans = re.findall(
        r"PushedFilters: (.*)\nReadSchema: (.*)|\]\nReadSchema: (.*)",
        plan_of("weekly_digest"),
    )
    assert {full_scan_schema for _, _, full_scan_schema in scans} == {
        "",
        "struct<budget_id:bigint>",
    }
    assert all(
        "GreaterThanOrEqual(date,2025-07-07)" in filters
        for filters, _, full_scan_schema in scans
        if not full_scan_schema
    )


def test_skewed_series_is_distributed_across_tasks(spark, hot):
    bucket_id = range_bucket_id(hot, "date", "id")
    with sql_settings(spark, {"adaptive.coalescePartitions.enabled": False}):
        assert (
            max_rows_per_task(
                with_lags(
                    hot, ["key"], ["date", "id"], bucket_id, {"before": ("id", 1)}
                )
            )
            < NUM_ROWS / 2
        )
        assert (
            max_rows_per_task(
                with_row_number(hot, ["key"], ["id"], bucket_id, "position")
            )
            < NUM_ROWS / 2
        )


@pytest.mark.parametrize("name", SIZED_PLANS)
def test_large_table_plans_match_reference_sql(spark, messy_snapshot, name):
    with sql_settings(spark, {"autoBroadcastJoinThreshold": -1}):
        assert_matches_sql(
            discover_queries()[name](spark, messy_snapshot),
            connect(messy_snapshot),
            statement(name),
        )


def test_incremental_report_update_avoids_join_on_group_keys(
    spark, snapshots, warehouse, written_plans
):
    report = spend_report(
        warehouse, Dataset(spark, f"{snapshots}/sf0.001").ledger, PayeeRules()
    )
    report.start()
    with sql_settings(spark, {"autoBroadcastJoinThreshold": -1}):
        report.apply(make_feed_df(spark, make_feed_record(1, "new", "2025-06-10")))
    *_, plan = (plan for path, plan in written_plans.items() if "report-rows" in path)
    assert (
        "GreaterThanOrEqual(date,2025-06-01)" in plan
        and "LessThanOrEqual(budget_id,1)" in plan
    )
    assert set(re.findall(r"SortMergeJoin\nLeft keys \[\d+\]: \[(\w+)", plan)) == {"id"}


def test_ranking_tied_totals_is_distributed_across_tasks(spark, hot):
    totals_df = hot.withColumn("total_dollars", lit(10))
    with sql_settings(
        spark,
        {
            "adaptive.coalescePartitions.enabled": False,
            "autoBroadcastJoinThreshold": -1,
        },
    ):
        assert (
            max_rows_per_task(order_by_total_desc("id").number(totals_df, ["key"]))
            < NUM_ROWS / 2
        )


def test_group_join_splits_skewed_partition(spark, hot):
    skew_join_settings = {
        "autoBroadcastJoinThreshold": -1,
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with sql_settings(spark, skew_join_settings):
        assert (
            max_rows_per_task(join_per_group(hot, hot.groupBy("key").count(), ["key"]))
            < NUM_ROWS / 2
        )


def test_name_search_distributes_hot_key_without_adaptive_execution(
    spark, hot, monkeypatch
):
    monkeypatch.setattr(salting, "ROWS_PER_SALT", NUM_ROWS // 100)
    names_df = hot.withColumnRenamed("id", "name")
    searches_df = hot.select("key", lit("_").alias("search"))
    with sql_settings(
        spark, {"adaptive.enabled": False, "autoBroadcastJoinThreshold": -1}
    ):
        matches_df = search_names(names_df, searches_df, ["key"])
        assert (
            matches_df.count() == NUM_ROWS
            and max_rows_per_task(matches_df) < NUM_ROWS / 2
        )


def test_writes_are_idempotent_under_task_retries(spark, warehouse, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made to fail")

    files_df = spark.range(8).select(
        format_string("%d.txt", "id").alias("name"), lit("text").alias("content")
    )
    flaky_df = files_df.mapInArrow(fail_on_first_attempt, files_df.schema)
    names = [f"{i}.txt" for i in range(8)]
    assert (
        sorted(row.name for row in warehouse.store("files", flaky_df).collect())
        == names
    )
    write_files(flaky_df, str(tmp_path / "loose"))
    assert {
        path.name: path.read_text() for path in Path(tmp_path, "loose").iterdir()
    } == dict.fromkeys(names, "text")
