from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import product

from pyspark.sql.functions import array, col, lit, lower, to_json

from pennyloom.functions import dates, json_values, money, patterns, text
from pennyloom.functions.text_tables import format_text_table
from tests.brute_force import pattern_matches
from tests.comparing import collect_rows
from tests.samples import make_df


def evaluate(spark, schema, rows, expression):
    return [
        row["value"]
        for row in collect_rows(
            make_df(spark, schema, rows).select(expression.alias("value"))
        )
    ]


def test_cents_round_half_away_from_zero(spark):
    amounts = {
        5: "0.01",
        -5: "-0.01",
        4: "0.00",
        -4: "0.00",
        1005: "1.01",
        -(2**63): "-9223372036854775.81",
    }
    amounts[2**63 - 1] = "9223372036854775.81"
    actual = evaluate(
        spark,
        "amount long",
        [(amount,) for amount in amounts],
        money.to_rounded_dollars(col("amount")),
    )
    assert actual == [Decimal(dollars) for dollars in amounts.values()]


def test_format_money_avoids_negative_zero(spark):
    formatted = money.format_money(money.dollars(col("amount")))
    assert evaluate(spark, "amount long", [(1234500,), (-4995,), (-4,)], formatted) == [
        "$1234.50",
        "$-5.00",
        "$0.00",
    ]


def test_parse_iso_date_accepts_only_valid_dates_in_exact_format(spark):
    malformed = [
        "2025-02-29",
        "2025-7-01",
        " 2025-07-01",
        "2025-07-01\n",
        "2025-07-01T00",
        "0000-01-01",
        None,
    ]
    date_strings = ["2024-02-29", *malformed]
    actual = evaluate(
        spark,
        "day string",
        [(day,) for day in date_strings],
        dates.parse_iso_date(col("day")),
    )
    assert actual == [date(2024, 2, 29), *[None] * 7]


def test_fractional_months_between_uses_length_of_earlier_month(spark):
    pairs = [
        (date(2024, 6, 1), date(2024, 4, 30)),
        (date(2025, 3, 1), date(2025, 2, 28)),
        (date(2025, 3, 5),) * 2,
    ]
    actual = evaluate(
        spark,
        "a date, b date",
        pairs,
        dates.fractional_months_between(col("a"), col("b")),
    )
    assert actual == [1 + 1 / 30.4375, 1 / 30.4375, 0]


def test_dst_fall_back_maps_two_instants_to_same_local_time(spark):
    instants = [(datetime(2024, 11, 3, hour, 30, tzinfo=UTC),) for hour in (6, 7)]
    assert (
        evaluate(spark, "at timestamp", instants, dates.to_local_timestamp("at"))
        == [datetime(2024, 11, 3, 1, 30)] * 2
    )


def test_add_mean_days_preserves_fractional_days(spark):
    projected = dates.add_mean_days(lit(date(2025, 1, 1)), col("days"), col("gaps"))
    actual = evaluate(
        spark, "days long, gaps long", [(92, 3), (1, 16384), (0, 0)], projected
    )
    assert actual == [
        datetime(2025, 1, 31, 16),
        datetime(2025, 1, 1, 0, 0, 5, 273438),
        None,
    ]


def test_strips_only_leading_and_trailing_unicode_whitespace(spark):
    rows = [(" \t a  b\n ",), ("　",)]
    assert evaluate(spark, "text string", rows, text.strip_white_space("text")) == [
        "a  b",
        "",
    ]


def test_only_a_single_strict_json_document_is_parsed(spark):
    valid = ['{"a": 1}', ' {\n"a" : 1 } ', '{"a": 0, "a": 1}']
    # Synthetic documents, deliberately corrupted for this test.
    malformed = ['{"a": 1} x', '{"a": 1}]', '{"a": 1}, 2', '{"a": 1}{"a": 1}']
    malformed += ["{'a': 1}", '{"a": 1,}', '{"a": NaN}', "", None]
    parsed = to_json(json_values.parse_document(col("text")))
    actual = evaluate(
        spark, "text string", [(document,) for document in valid + malformed], parsed
    )
    assert actual == ['{"a":1}'] * len(valid) + [None] * len(malformed)


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def test_rule_patterns_match_regex_reference(spark):
    names = generate_all_strings("é%\\🙂\n", 2)
    rules = generate_all_strings("É%_\\", 3)
    match_flags = array(*(patterns.matches(lower("name"), rule) for rule in rules))
    actual = evaluate(spark, "name string", [(name,) for name in names], match_flags)
    assert actual == [[pattern_matches(rule, name) for rule in rules] for name in names]


def test_contains_pattern_matches_regex_reference(spark):
    pairs = list(
        product(generate_all_strings("É%_\\🙂", 3), generate_all_strings("é%_\\", 3))
    )
    actual = evaluate(
        spark,
        "name string, text string",
        pairs,
        patterns.contains_pattern(col("name"), col("text")),
    )
    assert actual == [pattern_matches(f"%{pattern}%", name) for name, pattern in pairs]


def test_filter_with_many_wildcards_avoids_catastrophic_backtracking(spark):
    pattern = "%a" * 30 + "%%z"
    names = ["z" + "a" * 200, "a" * 30 + "z", "a" * 29 + "z"]
    rows = [(name, pattern) for name in names]
    for predicate in (
        patterns.contains_pattern(col("name"), col("text")),
        patterns.passes_filter("name", pattern),
    ):
        assert evaluate(spark, "name string, text string", rows, predicate) == [
            False,
            True,
            False,
        ]


def test_text_table_aligns_its_columns(spark):
    table = format_text_table(["Name", "Sum"], col("lines"), lit(["Total", "$1001.00"]))
    (actual,) = evaluate(
        spark,
        "lines array<array<string>>",
        [([["Groceries", "$1.00"], ["Rent", "$1000.00"]],)],
        table,
    )
    assert actual.splitlines() == [
        "```",
        "Name            Sum",
        "---------  --------",
        "Groceries     $1.00",
        "Rent       $1000.00",
        "---------  --------",
        "Total      $1001.00",
        "```",
    ]
