from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from pennyloom import schemas
from pennyloom.ingest.merge import upsert
from pennyloom.plans.loading import load_feed
from pennyloom.rules import PayeeRule, PayeeRules
from pennyloom.sources import keyed as keyed_tables
from pennyloom.sources import published, scratch
from pennyloom.sources.dataset import Dataset
from pennyloom.sources.files import Folder
from pennyloom.sources.landing import land, read_landed
from tests.comparing import assert_same_rows, collect_by_key, collect_rows
from tests.messy import STREAMED_TABLES
from tests.samples import (
    PREVIOUS_LOAD_TIME,
    NOW,
    make_feed_df,
    make_feed_record,
    make_df,
    make_ledger_df,
    transaction,
)


def ids(df):
    return sorted(row["id"] for row in collect_rows(df))


@pytest.mark.parametrize("table", STREAMED_TABLES)
def test_edge_case_rows_round_trip_through_landing_folder(
    spark, messy_snapshot, warehouse, table
):
    df = Dataset(spark, messy_snapshot).table(table)
    folder = warehouse.landing(table)
    land(df, folder)
    assert_same_rows(
        collect_rows(read_landed(spark, folder, schemas.TABLES[table])),
        collect_rows(df),
    )


def test_failed_write_is_not_visible_to_readers(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(2))
    fail_on_last_row = when(col("id") < 7, 9).otherwise(raise_error("made to fail"))
    with pytest.raises(Exception, match="made to fail"):
        table.replace(spark.range(8).withColumn("id", fail_on_last_row))
    assert ids(table.read()) == [0, 1]


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(2), {"job": "1"})
    previous_df = table.read()
    table.replace(previous_df.withColumn("id", col("id") + 10), {"other": "1"})
    assert (ids(previous_df), ids(table.read())) == ([0, 1], [10, 11])
    assert table.has_stamp({"job": "1"}) and not table.has_stamp({"job": "2"})
    (unused_folder,) = table.unused_folders()
    assert all(unused_folder in path for path in previous_df.inputFiles())


def test_append_new_deduplicates_by_key(spark, warehouse):
    table = warehouse.table("log")
    for batch in ([(1,), (1,), (None,)], [(None,), (2,)]):
        table.append_new(make_df(spark, "id int", batch), ["id"])
    assert_same_rows(collect_rows(table.read()), [{"id": 1}, {"id": 2}, {"id": None}])


def test_compaction_merges_small_appends_and_skips_large_files(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(published, "MAX_SMALL_WRITES", 3)
    monkeypatch.setattr(published, "SMALL_FILE_BYTES", 2000)
    table = warehouse.table("log")
    table.append(spark.range(4, 2000, numPartitions=1))
    (large_file,) = table.read().inputFiles()
    for i in range(4):
        table.append(spark.range(i, i + 1), {"job": str(i)})
    assert ids(table.read()) == list(range(2000)) and table.has_stamp({"job": "3"})
    assert (
        large_file in table.read().inputFiles() and len(table.read().inputFiles()) == 2
    )


def test_second_writer_cannot_overwrite_published_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_reading_unpublished_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("absent").read()


def test_reinitializing_ledger_preserves_existing_rows(spark, warehouse):
    warehouse.ledger.ensure()
    assert (
        warehouse.ledger.read().dtypes == make_ledger_df(spark).dtypes
        and warehouse.ledger.read().isEmpty()
    )
    load_feed(warehouse, make_feed_df(spark, make_feed_record(1, "a")), NOW)
    warehouse.ledger.ensure()
    warehouse.ledger.start_from(make_ledger_df(spark, transaction("b")))
    assert ids(warehouse.ledger.read()) == ["a"]


def test_dataframe_upsert_replaces_entire_rows(spark):
    target_df = make_ledger_df(
        spark, transaction("edited", memo="old"), transaction("kept", memo="kept")
    )
    merged_df = upsert(
        target_df,
        make_ledger_df(spark, transaction("edited"), transaction("new", memo="new")),
    )
    assert collect_by_key(merged_df, "id", "memo") == {
        "edited": None,
        "kept": "kept",
        "new": "new",
    }


@pytest.fixture(
    params=[10 << 20, 150, -1], ids=["broadcasts allowed", "only tiny ones", "none"]
)
def broadcast_limit(spark, request):
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, request.param)
    yield request.param
    spark.conf.set(config_key, original_value)


@pytest.mark.parametrize("broadcast_limit", [10 << 20, -1], indirect=True)
def test_join_on_deleted_keys_respects_broadcast_threshold(
    spark, tmp_path, written_plans, broadcast_limit
):
    table = keyed_tables.KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(4, numPartitions=1))
    table.swap(table.located().filter("id = 1"), spark.range(9, 10))
    *_, plan = written_plans.values()
    assert ("BroadcastHashJoin" in plan) == (broadcast_limit > 0)
    assert ids(table.read()) == [0, 2, 3, 9]


def test_upsert_moves_rows_without_rewriting_unaffected_partitions(
    spark, warehouse, broadcast_limit
):
    existing_rows = [
        transaction("moves", "2025-01-15", memo="old"),
        transaction("undated", None),
        transaction("stays", "2024-03-01"),
    ]
    warehouse.ledger.start_from(make_ledger_df(spark, *existing_rows))
    march_files = {
        path for path in warehouse.ledger.read().inputFiles() if "2024-03" in path
    }
    feed_df = make_feed_df(
        spark,
        make_feed_record(2, "moves"),
        make_feed_record(1, "moves", memo="outdated"),
        make_feed_record(3, "undated"),
        make_feed_record(4, None),
        make_feed_record(5, "stays", "2025-06-31"),
    )
    for _ in range(2):
        load_feed(warehouse, feed_df, NOW)
    assert collect_by_key(
        warehouse.ledger.read(), "id", "date", "memo", "load_timestamp"
    ) == {
        "moves": (date(2025, 7, 10), None, NOW),
        "undated": (date(2025, 7, 10), None, NOW),
        "stays": (date(2024, 3, 1), None, PREVIOUS_LOAD_TIME),
    }
    assert march_files and march_files < set(warehouse.ledger.read().inputFiles())
    assert collect_by_key(
        warehouse.quarantine("feed_records").read(), "record_id", "reason"
    ) == {4: "null_id", 5: "bad_date"}


def test_single_update_or_payee_correction_rewrites_only_affected_file(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "ROWS_PER_FILE", 10)
    ledger = warehouse.ledger
    payees = {f"t{i}": f"Shop {i}" for i in range(40)}
    rows = (
        transaction(id, budget_id=int(id[1:]), payee_name=name)
        for id, name in payees.items()
    )
    ledger.start_from(make_ledger_df(spark, *rows))
    initial_files = set(ledger.read().inputFiles())
    load_feed(
        warehouse,
        make_feed_df(spark, make_feed_record(1, "t0", payee_name="Edited")),
        NOW,
    )
    updated_files = set(ledger.read().inputFiles())
    ledger.correct_payees(
        PayeeRules((PayeeRule(1, "shop 39", "Corrected"),)), "morning"
    )
    final_files = set(ledger.read().inputFiles())
    assert (
        len(initial_files),
        len(initial_files - updated_files),
        len(updated_files - final_files),
    ) == (4, 1, 1)

    ledger.correct_payees(PayeeRules((PayeeRule(1, "corrected", "Again"),)), "evening")
    _, rewritten_df = ledger.table.rewritten_between(
        ledger.table.version() - 1, ledger.table.version()
    )
    assert ids(rewritten_df) == ["t39"]
    assert collect_by_key(ledger.read(), "id", "payee_name") == payees | {
        "t0": "Edited",
        "t39": "Again",
    }


def test_append_only_partition_is_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr(published, "MAX_SMALL_WRITES", 2)
    warehouse.ledger.start_from(
        make_ledger_df(spark, transaction("a"), transaction("old", "2024-03-01"))
    )
    march_files = {
        path for path in warehouse.ledger.read().inputFiles() if "2024-03" in path
    }
    for record_id, id in enumerate("bc"):
        load_feed(warehouse, make_feed_df(spark, make_feed_record(record_id, id)), NOW)
    files = set(warehouse.ledger.read().inputFiles())
    assert ids(warehouse.ledger.read()) == ["a", "b", "c", "old"]
    assert (
        march_files < files
        and len({Path(path).parent for path in files - march_files}) == 1
    )


def test_lookup_prunes_partitions_outside_date_range(spark, warehouse):
    warehouse.ledger.start_from(
        make_ledger_df(
            spark, transaction("a", "2025-06-30"), transaction("b", "2025-07-01")
        )
    )
    (july_file,) = Path(warehouse.root).rglob("month=2025-07/*.parquet")
    july_file.write_text("deliberately corrupted for the test")
    assert ids(
        warehouse.ledger.lookup(date(2025, 1, 1), date(2025, 6, 30), payee="Shop")
    ) == ["a"]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        warehouse.ledger.read().collect()


def test_payees_are_corrected_once_per_run(spark, warehouse):
    rules = PayeeRules((PayeeRule(1, "shop", "Store"), PayeeRule(2, "store", "Group")))
    warehouse.ledger.start_from(make_ledger_df(spark, transaction("a")))
    payee_names = []
    for run_id in ("morning", "morning", "evening"):
        warehouse.ledger.correct_payees(rules, run_id)
        payee_names.append(warehouse.ledger.read().first().payee_name)
    assert payee_names == ["Store", "Store", "Group"]


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    shared_folder = spark.conf.get(scratch.SHARED_FOLDER_SETTING, None)
    first_path = scratch.new_scratch_path(spark, "test")
    second_path = scratch.new_scratch_path(spark, "test")
    assert first_path != second_path and first_path.startswith(shared_folder or "/")


def test_scratch_path_does_not_fall_back_to_local_folder_on_cluster():
    context_without_checkpoint_dir = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.master": "yarn"}, sparkContext=context_without_checkpoint_dir
    )
    with pytest.raises(ValueError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.new_scratch_path(session, "test")


def test_temporary_results_cleans_up_only_its_own_scratch_files(spark):
    retained_df = scratch.materialize(spark.range(1), "lasting")
    with scratch.temporary_results(spark):
        temp_files = scratch.materialize(spark.range(1), "fleeting").inputFiles()
    folder, _, name = temp_files[0].rpartition("/")
    assert not Folder(spark, folder).has(name) and ids(retained_df) == [0]
