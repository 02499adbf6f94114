"""Rule-based intent parsing for a single chat question.

Periods, payees, a limit and categories are extracted from the text in turn. Every remaining word must belong to a small
vocabulary, so unsupported questions (earnings, a single card, averages) are rejected rather than misclassified.

An *intent* is a struct of the parse ``status``, the matched ``tools``, the extracted ``categories``, ``payees`` and
``periods``, the time unit of a previous-period reference (``step_back``), the ``row_limit``, and a few flags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    forall,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    when,
)

from pennyloom.assistant.calls import OK
from pennyloom.assistant.last_transaction import extract_requested_payee
from pennyloom.assistant.periods import (
    MONTHS,
    NUMBER,
    PERIOD,
    PREVIOUS_PERIOD,
    UNIT,
    parse_number,
    with_periods,
)
from pennyloom.operators.columns import with_computed_once

SMALL_TALK = "small_talk"
NOT_UNDERSTOOD = "not_understood"

BY_CATEGORY = "spending_by_category"
BY_PAYEE = "spending_by_payee"
TOTAL = "total_spending"
LISTING = "recent_transactions"
DATE_RANGE = "date_range_available"


def _any_of(words: str) -> str:
    return rf"(?:{'|'.join(words.split())})\b"


_TRANSACTION_NOUNS = _any_of("transactions? charges? purchases? payments? entries")
_CONNECTIVES = "and or than versus vs with compared please thanks at from on for in by to cost total spending so did"
_PRONOUNS = "i me my we us our you it that this those these them the a an what which who all each every everything"
_VOCABULARY = _any_of(
    rf"""{_CONNECTIVES} {_PRONOUNS} {_TRANSACTION_NOUNS} is was are were be do does have has had can could would will s ve d m
    of about there where when why how much far back up down out any most more less
    show list give tell find see look get got need want know like rank split break add compare hold ate eat
    spend spent pay paid go goes gone went buy bought made make shop shopped visit visited money outgoings expenses
    net outflow overall altogether grand sum bad high breakdown categor(?:y|ies) payees? shops stores merchants
    top first latest newest recent last time dates? range data records same thing now just only again instead per
    then also too thank ok okay"""
)

# Filters that the five queries do not support, and time terms left over from an unparsed period.
_ACCOUNT_TERMS = _any_of("cards? accounts? visa mastercard amex checking savings cash")
_UNPARSED_TIME_TERMS = _any_of(
    rf"{UNIT}s? weekends? ago next before after since until between"
)
_UNSUPPORTED_TERMS = _any_of(
    rf"""{_ACCOUNT_TERMS} {_UNPARSED_TIME_TERMS} {" ".join(MONTHS)} \w*(?:mon|tues|nes|thurs|fri|satur|sun)days?
    spring summer autumn fall winter christmas daily weekly monthly yearly annual average median typical usual
    biggest largest smallest highest lowest cheapest oldest earliest big large small
    earn\w* income g[eo]t\Wpaid ma[kd]e(?!\Wa\b) refunds? flag\w* pending cleared uncleared deleted
    other not no without except excluding {NUMBER}"""
)

# Extracted text is replaced with this placeholder, which also terminates a name match.
_MATCH_PLACEHOLDER = " | "
_WORD = r"[\w%][\w%'’&\\/+#-]*+"
_NAME_CONTINUATION = (
    rf"(?: (?!{_any_of(_CONNECTIVES)}|{_TRANSACTION_NOUNS})(?:& )?{_WORD})*+"
)
_NAME_START = rf"(?!{_any_of(f'{_CONNECTIVES} {_PRONOUNS}')}(?![-'’]))"

_PAYEE_NAME = rf"{_NAME_START}(?:st\. )?+{_WORD}{_NAME_CONTINUATION}"
_PAYEE_PREFIX = (
    rf"\b(?:at|from|(?<=pay |paid |went )to|did(?= (?:the )?+{_PAYEE_NAME} cost\b))"
)
_PAYEE = rf"(?U){_PAYEE_PREFIX} (?:the |my )?+({_PAYEE_NAME})"

# A category is a sequence of out-of-vocabulary words before or after one of these cues. Matching only from the
# start of each sequence keeps the search linear on long texts.
_OUT_OF_VOCABULARY = rf"(?!{_VOCABULARY}|\d)"
_UNKNOWN_PHRASE = rf"(?:{_OUT_OF_VOCABULARY}|(?<=\bon ){_NAME_START}(?!\d)){_WORD}(?: (?:out\b|{_OUT_OF_VOCABULARY}(?:& )?{_WORD}))*+"
_AFTER_CATEGORY_PREFIX = rf"(?<=\b{_any_of('on for about just only and or versus vs with than compare')} (?:my |the )?)"
_AT_PHRASE_START = rf"(?<=^|\W |\b{_any_of('my our the all any me show list total latest newest recent last')} )"
_CATEGORY = rf"(?U){_AFTER_CATEGORY_PREFIX}{_UNKNOWN_PHRASE}|{_AT_PHRASE_START}{_UNKNOWN_PHRASE}(?= (?:spending|total|expenses|{_TRANSACTION_NOUNS}))"

_LIMIT = rf"(?<=\b(?:top|first|last|latest|newest|show|list|me|my|only|just) ){NUMBER}"
_LIMIT += rf"|\b{NUMBER}(?= (?:newest|latest|most recent|payees|{_TRANSACTION_NOUNS}))"

_OPENER = r"(?U)^(?:\W|(?:hey|hi|hello|ok|okay|so|sorry|please)\b|(?:again|quick \w+|question):)++|\bone number\b"
_SMALL_TALK = rf"^\P{{L}}*+$|\b{_any_of('thanks thank merci great nice cool wow ouch oh hm+ bye')}"
_FOLLOW_UP = r"^(?:and|(?:what|how) about|now|just|only)\b|\b(?:same|of (?:that|it|them|th[oe]se)|(?:that|it) down)\b"
_TOTAL_CUES = r"\b(?:total|overall|altogether|outflow|add up|how (?:much|bad)|cost|spen(?:d|t|ding)|pay|paid|went|compare)\b"
_TOOL_CUES = {
    DATE_RANGE: r"\bhow far back\b|\b(?:which|what) dates\b|\bup to date\b|\bdate range\b",
    TOTAL: r"\btotal and\b|\band the total\b",
    BY_CATEGORY: r"\b(?:categor(?:y|ies)|why|where)\b|\bbreakdown\b(?! by)",
    BY_PAYEE: r"\b(?:payees?|shops|stores|merchants|who)\b",
    LISTING: rf"\b(?:{_TRANSACTION_NOUNS}|buy\b|bought\b)",
}
_ANY_CUE = "|".join([_TOTAL_CUES, _FOLLOW_UP, *_TOOL_CUES.values()])

# Matches what remains of "in May, please" or "at the bakery?" after extraction. These can only be follow-ups.
_FILLER_ONLY = rf"^(?:\W|{_any_of('on for please')})*+$"


def _extract_distinct_matches(
    text: Column | str, pattern: str, group: int = 0
) -> Column:
    return array_distinct(regexp_extract_all(text, lit(pattern), group))


def _classify_status(wants_latest: Column) -> Column:
    rest_matches = col("rest").rlike
    is_unsupported = (
        rest_matches(rf"(?U)\b(?!{_VOCABULARY})\w")
        | col("unpaid").rlike(rf"\b{_UNSUPPORTED_TERMS}")
        | array_join("payees", _MATCH_PLACEHOLDER).rlike(
            rf"\b(?:{_ACCOUNT_TERMS}|{_UNPARSED_TIME_TERMS})"
        )
        | ~forall(
            "periods", lambda period: period["start_date"] <= period["end_date"]
        ).eqNullSafe(True)
        | (rest_matches(r"\b(?:when|time)\b") & ~wants_latest)
        | (rest_matches(r"\bfirst\b") & rest_matches(_TRANSACTION_NOUNS))
        | (size("limits") > 1)
    )
    is_request = (
        rest_matches(_ANY_CUE)
        | wants_latest
        | (rest_matches(_FILLER_ONLY) & (col("rest") != col("plain")))
    )
    return (
        when(col("payee_text").isNotNull() | (is_request & ~is_unsupported), OK)
        .when(~is_request & col("plain").rlike(_SMALL_TALK), SMALL_TALK)
        .otherwise(NOT_UNDERSTOOD)
    )


def _parse_intent(today: Column) -> Column:
    """Build the intent struct. A fixed-form last-transaction question (non-null ``payee_text``) overrides other cues."""
    rest_matches = col("rest").rlike
    is_free_form = col("payee_text").isNull()
    wants_latest = ~is_free_form | (
        (size("payees") > 0) & rest_matches(r"\b(?:when|last time)\b")
    )

    def keep_if_free_form(values: Column | str) -> Column:
        return F.filter(values, lambda _: is_free_form)

    previous_period_unit = get(
        _extract_distinct_matches("plain", PREVIOUS_PERIOD, 1), 0
    )
    fields = {
        "status": _classify_status(wants_latest),
        "tools": array_compact(
            array(*(when(rest_matches(cue), name) for name, cue in _TOOL_CUES.items()))
        ),
        "categories": keep_if_free_form("categories"),
        "payees": when(is_free_form, col("payees")).otherwise(array("payee_text")),
        "periods": keep_if_free_form("periods"),
        "step_back": when(is_free_form, previous_period_unit),
        "row_limit": parse_number(get("limits", 0)),
        "wants_all": rest_matches(r"\b(?:all|every)\b"),
        "wants_sum": rest_matches(r"\bhow much\b|\btotal\b"),
        "wants_latest": wants_latest,
        "follows_up": ~wants_latest
        & (rest_matches(_FOLLOW_UP) | ~rest_matches(_ANY_CUE)),
        "today": today,
    }
    return struct(*(expr.alias(name) for name, expr in fields.items()))


def with_intent(questions: DataFrame, today: Column, output_column: str) -> DataFrame:
    """Add the intent and ``payee_text`` parsed from ``text``. Periods like "last week" are relative to ``today``."""
    single_line = regexp_replace(lower("text"), r"(?U)\s+", " ")
    # In a comparison, "to" separates the two periods being compared rather than forming a date range.
    connector = when(
        single_line.rlike(r"\bcompare\b") & ~single_line.rlike(r"\bfrom\b"), " with "
    ).otherwise(" to ")
    normalized = regexp_replace(
        regexp_replace(single_line, lit(" to (?!date)"), connector), _OPENER, ""
    )
    df = with_periods(
        with_computed_once(questions, "plain", normalized), "plain", today
    )
    without_payees = regexp_replace("timeless", _PAYEE, _MATCH_PLACEHOLDER)
    derived_columns = {
        "payee_text": extract_requested_payee(col("text")),
        "timeless": regexp_replace(
            "plain", f"{PERIOD}|{PREVIOUS_PERIOD}", _MATCH_PLACEHOLDER
        ),
        "payees": _extract_distinct_matches("timeless", _PAYEE, 1),
        "limits": _extract_distinct_matches(without_payees, _LIMIT),
        "unpaid": regexp_replace(without_payees, _LIMIT, _MATCH_PLACEHOLDER),
        "categories": _extract_distinct_matches("unpaid", _CATEGORY),
        "rest": regexp_replace("unpaid", _CATEGORY, _MATCH_PLACEHOLDER),
        output_column: _parse_intent(today),
    }
    for name, expr in derived_columns.items():
        df = with_computed_once(df, name, expr)
    return df.select(*questions.columns, "payee_text", output_column)
