import csv
import json
from collections import defaultdict
from datetime import date, timedelta
from itertools import product
from pathlib import Path

from pennyloom import schemas
from pennyloom.ingest import responses
from pennyloom.plain_sql import statement
from pennyloom.plans import archive, loading, queries
from pennyloom.plans.backfill import list_as_json
from pennyloom.quality.queries import reconcile_exports
from pennyloom.sources.csv_archive import unpack_archive
from tests.brute_force import parse_archive_records
from tests.comparing import (
    assert_same_rows,
    connect,
    collect_by_key,
    collect_rows,
    fetch_sql_rows,
)
from tests.samples import TODAY, make_df, record, response, make_responses_df


def make_records_df(spark, *records):
    return responses.accepted_records(
        responses.check_responses(make_responses_df(spark, response(1, *records)))
    )


def read_export_lines(warehouse, day):
    lines = []
    for path in Path(warehouse.exports).glob(f"year=2025/month=07/day={day:02}/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            lines += csv.reader(file)
    return lines


def sum_non_null(amounts):
    non_null = [amount for amount in amounts if amount is not None]
    return sum(non_null) if non_null else None


def test_exported_special_characters_round_trip_through_all_readers(spark, warehouse):
    memos = {
        str(i): "".join(chars)
        for i, chars in enumerate(product(',"\\\n\r #🙂', repeat=3))
    }
    records_df = make_records_df(
        spark, *(record(id, memo=memo) for id, memo in memos.items())
    )
    exported_df = loading.export_recent_days(warehouse, records_df, TODAY)
    header, *lines = read_export_lines(warehouse, 10)
    assert {
        line[header.index("id")]: line[header.index("memo")] for line in lines
    } == memos
    assert collect_by_key(exported_df, "id", "memo") == memos
    archived = collect_by_key(
        archive.read_archive(warehouse), "id", "budget_id", "memo"
    )
    assert archived == {id: (1, memo) for id, memo in memos.items()}


def test_export_adds_unknown_keys_to_sorted_header(spark, warehouse):
    extra_fields = {
        "a.b": "dotted",
        "Memo": "other case",
        "year": 1999,
        "origin": {"kind": "bank"},
    }
    loading.export_recent_days(
        warehouse,
        make_records_df(spark, record("a", **extra_fields), record("b")),
        TODAY,
    )
    header, *lines = read_export_lines(warehouse, 10)
    assert header == sorted(header)
    actual = [
        [line[header.index(name)] for name in ("id", "a.b", "Memo_", "year_", "origin")]
        for line in lines
    ]
    assert sorted(actual) == [
        ["a", "dotted", "other case", "1999", '{"kind":"bank"}'],
        ["b", "", "", "", ""],
    ]


def test_many_unknown_keys_become_columns_only_in_their_date_partition(
    spark, warehouse
):
    extra_fields = {f"key_{i}": str(i) for i in range(501)}
    records_df = make_records_df(
        spark, record("wide", **extra_fields), record("narrow", "2025-07-11", extra="x")
    )
    assert collect_by_key(
        loading.export_recent_days(warehouse, records_df, TODAY), "id", "amount"
    ).keys() == {"wide", "narrow"}
    wide, narrow = (
        dict(zip(*read_export_lines(warehouse, day), strict=True)) for day in (10, 11)
    )
    assert wide.items() >= extra_fields.items() and narrow.keys() ^ wide.keys() == {
        "extra",
        *extra_fields,
    }


def test_backfill_inserts_archive_only_rows_idempotently(
    spark, messy_snapshot, warehouse
):
    connection = connect(messy_snapshot)
    ledger_by_id = {row["id"]: row for row in fetch_sql_rows(connection, "FROM ledger")}
    expected = {}
    for file in fetch_sql_rows(
        connection, "FROM export_files ORDER BY written_at, file_id"
    ):
        for row in parse_archive_records([file]):
            if (
                row["id"] is not None
                and row["date"] is not None
                and row["id"] not in ledger_by_id
            ):
                row |= {
                    "load_timestamp": file["written_at"],
                    "subtransactions": list_as_json(row["subtransactions"]),
                }
                expected[row["id"]] = {name: row[name] for name in schemas.LEDGER.names}
    assert expected
    for _ in range(2):
        backfilled_df = queries.backfill_from_archive(
            spark, messy_snapshot, warehouse.root
        )
        assert_same_rows(collect_rows(backfilled_df), expected.values())
    assert_same_rows(
        collect_rows(warehouse.ledger.read()), (ledger_by_id | expected).values()
    )


def test_list_as_json_accepts_only_python_and_json_lists():
    lines = [
        {
            "memo": 'it\'s "None" \\ True\n🙂',
            "amount": -5,
            "deleted": False,
            "category_id": None,
        }
    ]
    assert (
        json.loads(list_as_json(repr(lines)))
        == json.loads(list_as_json(json.dumps(lines)))
        == lines
    )
    assert {
        list_as_json(text)
        for text in (None, "", "{}", "[{'cut", "[b'x']", "[NaN]", "[exit()]")
    } == {None}


def test_export_overwrites_only_partitions_in_its_date_window(spark, warehouse):
    daily_records = [
        record(f"day {day}", f"2025-07-{day:02}") for day in (5, 6, 20, 21)
    ]
    loading.export_recent_days(
        warehouse, make_records_df(spark, *daily_records), TODAY - timedelta(days=1)
    )
    before_window = read_export_lines(warehouse, 5)
    exported_df = loading.export_recent_days(
        warehouse, make_records_df(spark, *daily_records[2:]), TODAY
    )
    assert collect_by_key(exported_df, "id", "folder") == {
        "day 20": "year=2025/month=07/day=20"
    }
    assert read_export_lines(warehouse, 5) == before_window and len(before_window) == 2
    assert read_export_lines(warehouse, 6) == before_window[:1]
    assert read_export_lines(warehouse, 21) == []


def test_archive_reader_matches_csv_module(spark, messy_snapshot):
    expected = parse_archive_records(
        fetch_sql_rows(connect(messy_snapshot), "FROM export_files")
    )
    assert_same_rows(
        collect_rows(queries.read_export_archive(spark, messy_snapshot)), expected
    )


def test_incomplete_archive_records_are_quarantined(spark, warehouse):
    # Synthetic records, deliberately corrupted for this test.
    long_memo = 'x""' * 30_000
    content = f'amount,id,memo\r\n1,a,"{long_memo}"\r\n\r\n2,short\r\n3,b,5" nail\r\n4,c,"open,\r\nquote'
    files = [{"file_id": 1, "budget_id": 7, "file_day": TODAY, "content": content}]
    unpack_archive(make_df(spark, schemas.EXPORT_FILES, files), warehouse.exports)
    assert_same_rows(
        collect_rows(archive.read_archive(warehouse)), parse_archive_records(files)
    )
    assert collect_by_key(
        warehouse.quarantine("export_records").read(), "file_id", "text"
    ) == {1: "2,short"}


def test_reconciliation_matches_row_by_row_comparison(spark, messy_snapshot):
    connection = connect(messy_snapshot)
    files = fetch_sql_rows(connection, "FROM export_files")
    exported_partitions = {(file["budget_id"], file["file_day"]) for file in files}
    ledger_by_key = {
        (row["budget_id"], row["date"], row["id"]): row
        for row in fetch_sql_rows(connection, "FROM ledger")
    }
    exports_by_key = defaultdict(list)
    for row in parse_archive_records(files):
        exports_by_key[row["budget_id"], row["file_day"], row["id"]].append(row)

    def get_compared_values(row):
        text_values = (
            row[name] or None for name in ("cleared", "payee_name", "category_name")
        )
        return row["amount"], row["deleted"], *text_values

    def classify_mismatch(export_rows, ledger_row):
        if not export_rows or not ledger_row:
            return "only_in_export" if export_rows else "only_in_ledger"
        if len(export_rows) > 1:
            return "repeated"
        return (
            "differs"
            if get_compared_values(export_rows[0]) != get_compared_values(ledger_row)
            else None
        )

    expected = []
    for key in {
        key
        for key in [*ledger_by_key, *exports_by_key]
        if key[:2] in exported_partitions and key[2] is not None
    }:
        export_rows, row = exports_by_key[key], ledger_by_key.get(key)
        if mismatch := classify_mismatch(export_rows, row):
            export_amount = sum_non_null(
                export_row["amount"] for export_row in export_rows
            )
            amounts = {
                "export_amount": export_amount,
                "ledger_amount": row and row["amount"],
            }
            key_fields = dict(zip(("budget_id", "file_day", "id"), key, strict=True))
            expected.append(
                key_fields
                | {"problem": mismatch, "export_records": len(export_rows)}
                | amounts
            )
    assert len({row["problem"] for row in expected}) == 4
    assert_same_rows(collect_rows(reconcile_exports(spark, messy_snapshot)), expected)
