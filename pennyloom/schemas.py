"""Explicit schemas for the service's tables. The library never uses schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DATE = DateType()
INSTANT = TimestampType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()


def _struct(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# Fields of a transaction record from the budgeting API. ``amount`` is in milliunits and is negative for outflows.
RECORD_TYPES: dict[str, DataType] = {
    "id": TEXT,
    "date": DATE,
    "amount": LONG,
    "approved": BOOLEAN,
    "cleared": TEXT,
    "debt_transaction_type": TEXT,
    "deleted": BOOLEAN,
    "flag_color": TEXT,
    "flag_name": TEXT,
    "import_id": TEXT,
    "import_payee_name": TEXT,
    "import_payee_name_original": TEXT,
    "matched_transaction_id": TEXT,
    "memo": TEXT,
    "payee_id": TEXT,
    "payee_name": TEXT,
    "category_id": TEXT,
    "category_name": TEXT,
    "account_id": TEXT,
    "account_name": TEXT,
    "subtransactions": TEXT,
    "transfer_account_id": TEXT,
    "transfer_transaction_id": TEXT,
}
RECORD_FIELDS = tuple(RECORD_TYPES)

LEDGER = _struct(**RECORD_TYPES, load_timestamp=INSTANT, budget_id=LONG)

# Sort key for the versions of a transaction: fetch time, response or feed record id, and position within that source.
ARRIVAL = _struct(fetched_at=INSTANT, source_id=LONG, position=INT)

SPLIT_LINE = _struct(
    id=TEXT,
    amount=LONG,
    memo=TEXT,
    category_id=TEXT,
    category_name=TEXT,
    deleted=BOOLEAN,
)

API_RESPONSES = _struct(
    response_id=LONG,
    budget_id=LONG,
    fetched_at=INSTANT,
    http_status=INT,
    full_refresh=TEXT,
    body=TEXT,
)
FEED_RECORDS = _struct(
    record_id=LONG,
    batch_id=LONG,
    budget_id=LONG,
    fetched_at=INSTANT,
    **(RECORD_TYPES | {"date": TEXT, "subtransactions": ArrayType(SPLIT_LINE)}),
)
EXPORT_FILES = _struct(
    file_id=LONG, budget_id=LONG, file_day=DATE, written_at=INSTANT, content=TEXT
)
TOOL_CALLS = _struct(
    call_id=LONG,
    budget_id=LONG,
    called_at=INSTANT,
    question=TEXT,
    tool_name=TEXT,
    arguments=TEXT,
)
CHAT_EVENTS = _struct(
    event_id=LONG,
    budget_id=LONG,
    event_time=INSTANT,
    type=TEXT,
    channel_type=TEXT,
    channel=TEXT,
    ts=TEXT,
    thread_ts=TEXT,
    bot_id=TEXT,
    user_id=TEXT,
    text=TEXT,
)
CHAT_MESSAGES = _struct(
    message_id=LONG,
    budget_id=LONG,
    conversation_key=TEXT,
    sent_at=INSTANT,
    role=TEXT,
    content=TEXT,
)
DIALOG_QUESTIONS = _struct(
    question_id=LONG, budget_id=LONG, conversation_key=TEXT, asked_at=INSTANT, text=TEXT
)
CALL = _struct(
    tool_name=TEXT,
    start_date=DATE,
    end_date=DATE,
    category_filter=TEXT,
    payee_filter=TEXT,
    row_limit=LONG,
)
DIALOG_LABELS = _struct(question_id=LONG, calls=ArrayType(CALL))
PAYEE_RULES = _struct(rule_id=LONG, priority=INT, pattern=TEXT, corrected_name=TEXT)
CATEGORY_RULES = _struct(rule_id=LONG, rule_kind=TEXT, pattern=TEXT)

TABLES = {
    "ledger": LEDGER,
    "api_responses": API_RESPONSES,
    "feed_records": FEED_RECORDS,
    "export_files": EXPORT_FILES,
    "tool_calls": TOOL_CALLS,
    "chat_events": CHAT_EVENTS,
    "chat_messages": CHAT_MESSAGES,
    "dialog_questions": DIALOG_QUESTIONS,
    "dialog_labels": DIALOG_LABELS,
    "payee_rules": PAYEE_RULES,
    "category_rules": CATEGORY_RULES,
}
