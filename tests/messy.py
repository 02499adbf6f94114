"""Generate a snapshot of edge-case rows: nulls, ties, duplicates, skewed keys and malformed text.

All data, including chat turns and corrupted response bodies, is synthetic. Values are sampled from
short lists so that they collide often.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from pennyloom import schemas
from pennyloom.assistant.tools import TOOLS
from tests.samples import make_arrow_table

STREAMED_TABLES = ("api_responses", "feed_records", "chat_events", "chat_messages")

FIRST_ID = 1_000_000
BUDGETS = [901, 901, 901, 902, 903]
PAYEES = [
    *[
        None,
        "",
        " ",
        "Starting Balance",
        "starting balance",
        "TRANSFER : Card",
        "Pinterest",
        "xfer to Mia",
    ],
    *[
        "Mia’s Market",
        "Mia's Market",
        "Mia's Markt",
        "Mai's Market",
        "Café Zoë",
        "Café Zoë",
        "🛒🛒 Market",
    ],
    *[
        "zendamart #1",
        "Tovik Coffee",
        "back\\",
        "50% off_er",
        "Loop A",
        "Curly",
        *["City Power"] * 12,
    ],
]
CATEGORIES = [
    None,
    "",
    "Inflow: Ready to Assign",
    "Split",
    "Uncategorized",
    "💳 Annual Fee",
    *["Natural Gas"] * 4,
]
AMOUNTS = [
    None,
    0,
    4,
    5,
    -5,
    -1005,
    20_000,
    -20_000,
    -20_000,
    -21_000,
    -19_995,
    -23_500,
    -900_000,
    2_500_000,
]
MEMOS = [
    None,
    "",
    " padded ",
    'say "hi", then\\',
    "two\r\nlines",
    "lone\rreturn\n",
    "NULL",
    "#1 🙂",
    "long " * 900,
]
SPLITS = [
    *[
        None,
        "",
        "[]",
        "[]",
        "{}",
        "[{",
        '[{"amount": -20000}] x',
        '[null, 3, {"amount": "5"}, {"amount": 1.5}]',
    ],
    '[{"amount": -15000, "category_name": "Fun"}, {"amount": -5000, "category_name": null}]',
    '[{"amount": -1, "deleted": true}, {"amount": -2, "deleted": "true", "category_name": ""}]',
]
DAYS = [
    *[
        date(2019, 12, 31),
        date(2020, 1, 1),
        date(2020, 2, 29),
        date(2021, 7, 19),
        date(2021, 7, 20),
    ],
    *[
        date(2024, 2, 29),
        date(2024, 4, 30),
        date(2024, 6, 1),
        date(2025, 1, 1),
        date(2025, 6, 30),
    ],
    *[date(2025, 7, day) for day in (1, 5, 6, 7, 13, 14, 14, 14, 14, 20, 21)],
]
FILTERS = [
    None,
    "",
    "mia",
    "MARKET",
    "%",
    "m_a%t",
    "50\\%",
    "\\m",
    "back\\",
    "gas",
    "’",
    "é",
    "nobody",
    7,
]
QUESTIONS = [
    *[
        None,
        "",
        "  \n",
        "<@U1> <@U2>",
        "thanks!",
        "and the month before?",
        "last transaction at ?",
    ],
    *[
        "Last purchase from St. Mia",
        " last transaction at mia!",
        "last time I made a purchase at\n_ity %er\n",
    ],
    *[
        "<@U1> LAST TRANSACTION AT 50\\% <@u2>",
        "last purchase at mia\nand from City Power?",
        "last time at mia",
    ],
    *[
        "that last purchase, what was it",
        "last purchase at nobody",
        "top 2 payees last month",
    ],
]
BODIES = [
    None,
    "",
    "<html>",
    '{"data": {"transactions": [{"id": "a',
    '{"data": {"transactions": {}}}',
    "[]",
    "null",
]


class _EdgeCaseGenerator:
    def __init__(self) -> None:
        self.pick = Random(7).choice
        self.ids = [f"odd-{i:03}" for i in range(420)] + ["", "ODD-001"]

    def instant(self) -> datetime:
        return datetime(
            2025,
            7,
            self.pick([14, 19, 20]),
            self.pick([0, 23]),
            59,
            59,
            self.pick([0, 1]),
            UTC,
        )

    def fields(self, transaction_id: str | None) -> dict:
        pick = self.pick
        return {
            "id": transaction_id,
            "date": pick(DAYS),
            "amount": pick(AMOUNTS),
            "approved": pick([None, True, False]),
            "cleared": pick(
                [None, "Cleared", "uncleared", "reconciled", *["cleared"] * 8]
            ),
            "deleted": pick([None, True, *[False] * 6]),
            "import_payee_name": pick([None, "", *[None] * 60, "BANK 1", "BANK 2"]),
            "memo": pick(MEMOS),
            "payee_id": pick([None, "", *[None] * 60, "p1", "BANK 1"]),
            "payee_name": pick(PAYEES),
            "category_name": pick(CATEGORIES),
            "account_id": pick([None, "a", "a", "a", "b"]),
            "account_name": pick([None, "Card", "Card", "Card", "Renamed"]),
            "transfer_transaction_id": pick(
                [None, None, transaction_id, "gone", pick(self.ids)]
            ),
        }

    def ledger(self) -> list[dict]:
        rows = [
            self.fields(transaction_id) | {"budget_id": self.pick(BUDGETS)}
            for transaction_id in self.ids[20:]
        ]
        rows += [
            self.fields(f"undated-{i}") | {"date": None, "budget_id": 903}
            for i in range(40)
        ]
        rows += [
            self.fields("alone") | {"date": None, "deleted": True, "budget_id": 904}
        ]
        dst_overlap_time = datetime(2024, 11, 3, 6, 30, tzinfo=UTC)
        timestamps = [
            dst_overlap_time,
            dst_overlap_time + timedelta(hours=1, microseconds=1),
        ]
        return [
            row
            | {
                "subtransactions": self.pick(SPLITS),
                "load_timestamp": self.pick(timestamps),
            }
            for row in rows
        ]

    def record(self) -> dict:
        fields = self.fields(self.pick([*self.ids[:90], *["odd-050"] * 20]))
        subtransaction = {
            "id": None,
            "amount": -5,
            "memo": self.pick(MEMOS),
            "category_id": "c",
            "category_name": "Fun",
        }
        subtransactions = self.pick(
            [None, [], [None, subtransaction | {"deleted": False}]]
        )
        return fields | {
            "date": fields["date"].isoformat(),
            "subtransactions": subtransactions,
        }

    def feed_records(self) -> list[dict]:
        invalid_fields = [
            {"id": None},
            *(
                {"date": day}
                for day in (None, "", "2025-02-30", "2025-7-1", "2025-07-01\n")
            ),
        ]
        rows = [
            {
                "record_id": FIRST_ID + i,
                "batch_id": FIRST_ID + i // 10,
                "budget_id": self.pick([*BUDGETS, 905]),
                "fetched_at": self.instant(),
                **self.record(),
                **self.pick([*invalid_fields, *[{}] * 40]),
            }
            for i in range(200)
        ]
        return rows + rows[::7]

    def api_responses(self) -> list[dict]:
        schema_drift_fields = [
            {},
            {},
            {"memo": 12},
            {"flag_name": {"a": [True]}},
            {"new.key": None},
            {"Memo": "x", "year": 1},
        ]
        invalid_amounts = [{"amount": amount} for amount in ("5", 1.0, 2**63)]
        invalid_fields = [
            {"id": None},
            {"date": "20250701"},
            *invalid_amounts,
            {"deleted": 0},
        ]
        batches = [
            [
                self.record() | self.pick(schema_drift_fields)
                for _ in range(self.pick([0, 3, 9]))
            ]
            for _ in range(36)
        ]
        batches += [
            [self.record(), self.record() | override] for override in invalid_fields
        ] + [[self.record(), None, 1, "{}", {}]]
        bodies = [
            json.dumps({"data": {"transactions": batch}}, indent=self.pick([None, 1]))
            for batch in batches
        ]
        rows = [
            {
                "response_id": FIRST_ID + i,
                "budget_id": self.pick(BUDGETS),
                "fetched_at": self.instant(),
                "http_status": self.pick([*[200] * 9, 399, 400, 599]),
                "full_refresh": self.pick([None, "false", " true", "YES", "1"]),
                "body": body,
            }
            for i, body in enumerate([*bodies, *BODIES, bodies[0] + "]"])
        ]
        return rows + rows[::5]

    def export_files(self, ledger_rows: list[dict]) -> list[dict]:
        files = []
        for i in range(30):
            budget_id, day = self.pick([*BUDGETS, 906]), self.pick(DAYS[-12:])
            rows = [
                row
                for row in ledger_rows
                if (row["budget_id"], row["date"]) == (budget_id, day)
            ]
            rows = [
                row | self.pick([{}, {}, {"amount": "1.5"}, {"deleted": "no"}])
                for row in rows[i % 2 :]
            ]
            header = sorted(
                {*schemas.RECORD_FIELDS, "extra"}
                - {self.pick(["extra", "memo", "cleared"])}
            )
            buffer = io.StringIO()
            writer = csv.DictWriter(buffer, header, extrasaction="ignore")
            writer.writeheader()
            writer.writerows([*rows, self.fields(self.pick([None, "stray"]))])
            content = self.pick(
                [
                    "",
                    buffer.getvalue(),
                    buffer.getvalue() + "\r\n",
                    buffer.getvalue()[:-25],
                ]
            )
            metadata = {
                "file_id": FIRST_ID + i,
                "budget_id": budget_id,
                "file_day": day,
            }
            files.append(metadata | {"written_at": self.instant(), "content": content})
        return files

    def tool_calls(self) -> list[dict]:
        def make_arguments_json() -> str | None:
            days = [day.isoformat() for day in DAYS]
            all_args = {
                "start_date": self.pick([*days, *["1900-01-01"] * 12, None, "soon"]),
                "end_date": self.pick([*days[5:], "9999-12-31", "2025-02-30"]),
                "limit": self.pick(
                    [None, None, 0, 1, 3, 3, 70, 2**63 - 1, -1, "5", 1.0]
                ),
                **{
                    key: self.pick(FILTERS)
                    for key in ("category", "category_filter", "payee_filter")
                },
            }
            sampled_args = {
                key: value
                for key, value in all_args.items()
                if key.endswith("date") or self.pick([True, False])
            }
            return self.pick([*[json.dumps(sampled_args)] * 25, None, "[]", "{"])

        tool_names = [
            *TOOLS,
            "recent_transactions",
            "spending_by_payee",
            "Total_Spending",
        ]
        return [
            {
                "call_id": FIRST_ID + i,
                "budget_id": self.pick([*BUDGETS * 2, 904, 999]),
                "called_at": self.instant(),
                "tool_name": self.pick(tool_names),
                "arguments": make_arguments_json(),
            }
            for i in range(400)
        ]

    def chat_events(self) -> list[dict]:
        choices = {
            "budget_id": [*BUDGETS, 999],
            "type": ["message", "app_mention", "slash_command", "other", None],
            "channel_type": ["im", "im", None],
            "channel": [None, "", "C1", "C1"],
            "ts": [None, "", "1.1"],
            "thread_ts": [None, "", "2.2"],
            "bot_id": [None, None, "", "B1"],
            "user_id": [None, " ", " U1 "],
            "text": QUESTIONS,
        }
        rows = [
            {"event_id": FIRST_ID + i, "event_time": self.instant()}
            | {name: self.pick(values) for name, values in choices.items()}
            for i in range(300)
        ]
        return rows + rows[::4]

    def chat_messages(self) -> list[dict]:
        def make_message(index: int, key: str, role: str) -> dict:
            id_fields = {
                "message_id": FIRST_ID + index,
                "budget_id": self.pick(BUDGETS),
                "conversation_key": key,
            }
            return id_fields | {
                "sent_at": self.instant(),
                "role": role,
                "content": self.pick(QUESTIONS),
            }

        keys = ["a", "a", "a ", ""]
        roles = ["user", "assistant"]
        rows = [make_message(i, self.pick(keys), self.pick(roles)) for i in range(200)]
        rows += [make_message(i, "monologue", "assistant") for i in range(200, 240)]
        return rows + rows[::3]


def write_snapshot(source_dir: str, output_dir: Path) -> None:
    """Copy the tables in ``source_dir`` to ``output_dir``, appending edge-case rows.

    Each streaming source table is written as a directory of two files, with rows distributed round-robin.
    """
    generator = _EdgeCaseGenerator()
    ledger_rows = generator.ledger()
    payee_rules = [
        ("back\\", "Backslash"),
        ("\\loop a", "Loop B"),
        ("loop b", "Loop A"),
        ("curly", "Curly’s"),
    ]
    edge_cases_by_table = {
        "ledger": ledger_rows,
        "feed_records": generator.feed_records(),
        "api_responses": generator.api_responses(),
        "export_files": generator.export_files(ledger_rows),
        "tool_calls": generator.tool_calls(),
        "chat_events": generator.chat_events(),
        "chat_messages": generator.chat_messages(),
        "dialog_questions": [],
        "dialog_labels": [],
        "payee_rules": [
            {
                "rule_id": FIRST_ID + i,
                "priority": 5,
                "pattern": pattern,
                "corrected_name": name,
            }
            for i, (pattern, name) in enumerate(payee_rules)
        ],
        "category_rules": [{"rule_id": FIRST_ID, "rule_kind": "other", "pattern": "%"}],
    }
    for name, rows in edge_cases_by_table.items():
        all_rows = pq.read_table(f"{source_dir}/{name}.parquet").to_pylist() + rows
        path = output_dir / f"{name}.parquet"
        if name in STREAMED_TABLES:
            path.mkdir()
            for part in range(2):
                pq.write_table(
                    make_arrow_table(schemas.TABLES[name], all_rows[part::2]),
                    path / f"part-{part}.parquet",
                )
        else:
            pq.write_table(make_arrow_table(schemas.TABLES[name], all_rows), path)
