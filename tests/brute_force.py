"""Brute-force reference implementations of logic that cannot be expressed in SQL."""

from __future__ import annotations

import csv
import io
import re
from datetime import date

from pennyloom import schemas


def pattern_matches(pattern: str, name: str) -> bool:
    wildcards = {"%": ".*", "_": "."}
    parts = (
        wildcards.get(part, re.escape(part[-1]))
        for part in re.findall(r"(?s)\\.|.", pattern.lower())
    )
    return re.fullmatch("".join(parts), name.lower(), re.DOTALL) is not None


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def _cast_field(name: str, text: str) -> object:
    data_type = schemas.RECORD_TYPES[name]
    if data_type == schemas.BOOLEAN:
        return {"true": True, "false": False}.get(text.lower())
    if data_type == schemas.LONG:
        return int(text) if re.fullmatch(r"-?\d+", text) else None
    if data_type == schemas.DATE:
        return (
            date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        )
    return text or None


def parse_archive_records(files: list[dict]) -> list[dict]:
    """Parse CSV files with Python's ``csv`` module, skipping rows whose field count differs from the header's."""
    records = []
    for file in files:
        rows = [
            row for row in csv.reader(io.StringIO(file["content"], newline="")) if row
        ]
        for row in rows[1:]:
            if len(row) == len(rows[0]):
                raw_fields = dict(zip(rows[0], row, strict=True))
                fields = {
                    name: _cast_field(name, raw_fields.get(name, ""))
                    for name in schemas.RECORD_FIELDS
                }
                records.append(
                    {name: file[name] for name in ("file_id", "budget_id", "file_day")}
                    | fields
                )
    return records
