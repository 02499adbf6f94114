"""Execute a log of tool calls as one batch, each call with its own date range, filters and limit.

Joining calls directly to their budget's transactions would cost O(calls * transactions). This implementation
scales with the ledger size plus the result size:

* Identical calls are deduplicated into one *request*.
* Each filter is matched once against the budget's distinct names, producing a *selection*: the set of matching
  (payee, category) pairs.
* Only the requested dates are read, and transactions are pre-aggregated by pair and day before joining to selections.
* Selections with few requests are aggregated directly over the requested ranges. Those with many get daily and
  monthly subtotals, so a long range reads few rows.
* For listings, daily counts identify the days that contain requested rows. Only those days are fetched and numbered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    date_add,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    make_ym_interval,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    unix_date,
    when,
)

from pennyloom.assistant import tools
from pennyloom.assistant.calls import ARGUMENTS, OK
from pennyloom.functions.dates import month_start
from pennyloom.functions.money import UNROUNDED_TYPE, dollars_spent
from pennyloom.functions.patterns import contains_pattern
from pennyloom.operators.columns import mark_for_shuffle_reuse, union_all
from pennyloom.operators.joins import (
    join_null_safe,
    join_per_group,
    build_key_prefilter,
    bloom_filter_by_keys,
)
from pennyloom.operators.name_search import search_names
from pennyloom.operators.salting import salted_join
from pennyloom.operators.series import range_bucket_id_if_large, with_row_number
from pennyloom.sources.scratch import materialize

ANSWER_COLUMNS = [
    "date",
    "payee_name",
    "category_name",
    "memo",
    "dollars",
    "transaction_count",
    "min_date",
    "max_date",
]

MAX_INLINE_REQUESTS = 16

_REQUEST_KEYS = ["budget_id", "tool_name", "status", *ARGUMENTS]
_SELECTION_KEYS = ["budget_id", "tool_name", "category_filter", "payee_filter"]
_PERIOD_KEYS = ["selection", "first_day", "last_day", "by_day"]
_DAY_KEYS = ["selection", "date"]
_POSITIONS_PER_BLOCK = 32
_PAYEE_CATEGORY_KEYS = ["budget_id", "payee_name", "category_name"]


def _is_tool(*names: str) -> Column:
    return col("tool_name").isin(*names)


def execute_tool_calls(ledger: DataFrame, calls: DataFrame) -> DataFrame:
    """Execute validated calls and return their result rows, numbered from 1 in each tool's sort order.

    A call that is not ``ok`` or has an empty result produces a single row with ``row_no`` 0.
    """
    call_log = materialize(
        calls.withColumn("number", monotonically_increasing_id()), "calls"
    )
    budget_rows = build_key_prefilter(call_log, ["budget_id"])(ledger)
    requests = materialize(
        _get_distinct_requests(call_log, tools.date_range_available(budget_rows)),
        "requests",
    )
    transactions = budget_rows.filter(
        tools.is_active_between(
            *requests.select(F.min("start_date"), F.max("end_date")).first()
        )
    )
    pairs = materialize(
        _match_payee_categories(
            transactions, requests.filter(col("start_date").isNotNull())
        ),
        "selected-kinds",
    )
    subtotals = materialize(_compute_subtotals(transactions, pairs), "totals-by-period")

    date_ranges = requests.filter(_is_tool("date_range_available")).select(
        "request", "min_date", "max_date"
    )
    tool_results = _answer_aggregate_requests(
        subtotals, requests
    ), _answer_listing_requests(transactions, pairs, subtotals, requests)
    results = union_all([*tool_results, date_ranges.withColumn("row_no", lit(1))])

    # A total with no matching transactions still returns one row, with a count of 0.
    is_valid_total = _is_tool("total_spending") & (col("status") == OK)
    keyed_calls = join_null_safe(
        call_log, requests.select(*_REQUEST_KEYS, "request"), _REQUEST_KEYS, "left"
    )
    request_id = coalesce("request", "number").alias("request")
    call_results = keyed_calls.select(
        "call_id", "tool_name", "status", request_id
    ).join(results, "request", "left")
    return call_results.withColumns(
        {
            "row_no": coalesce("row_no", is_valid_total.cast("int")).cast("int"),
            "transaction_count": coalesce("transaction_count", when(is_valid_total, 0)),
        }
    ).select("call_id", "tool_name", "row_no", "status", *ANSWER_COLUMNS)


def _get_distinct_requests(call_log: DataFrame, date_ranges: DataFrame) -> DataFrame:
    """Deduplicate valid calls into requests and attach each budget's available date range.

    ``busy`` flags selections with more than ``MAX_INLINE_REQUESTS`` requests. The ``request`` and ``selection`` IDs
    are the minimum ``number`` of their calls, a surrogate key compact enough to carry on every row.
    """
    requests = mark_for_shuffle_reuse(
        call_log.filter(col("status") == OK)
        .groupBy(*_REQUEST_KEYS)
        .agg(F.min("number").alias("request"))
    )
    is_busy = F.count("*") > MAX_INLINE_REQUESTS
    selections = requests.groupBy(*_SELECTION_KEYS).agg(
        F.min("request").alias("selection"), is_busy.alias("busy")
    )
    return join_per_group(
        requests,
        join_per_group(selections, date_ranges, ["budget_id"], "left"),
        _SELECTION_KEYS,
    )


def _build_period(first_day: Column, last_day: Column, by_day: Column | bool) -> Column:
    """Build a period struct. ``by_day`` selects daily subtotals instead of one total for the period."""
    return struct(
        first_day.alias("first_day"),
        last_day.alias("last_day"),
        lit(by_day).alias("by_day"),
    )


def _requested_period() -> Column:
    return _build_period(col("start_date"), col("end_date"), by_day=False)


def _match_payee_categories(transactions: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each selection's (payee, category) pairs with its earliest and latest requested dates.

    Selections with few requests also carry their individual ``ranges``. Pairs are joined on the names matching the
    payee filter if set, otherwise on those matching the category filter, or on the budget alone if neither is set.
    """
    payee_filter = col("payee_filter")
    category_filter = col("category_filter")
    date_bounds = F.min("start_date").alias("start_date"), F.max("end_date").alias(
        "end_date"
    )
    ranges = collect_set(
        when(~col("busy") & ~_is_tool("recent_transactions"), _requested_period())
    )
    selections = mark_for_shuffle_reuse(
        requests.groupBy("selection", *_SELECTION_KEYS).agg(
            *date_bounds, ranges.alias("ranges")
        )
    )
    pairs = mark_for_shuffle_reuse(
        transactions.groupBy(*_PAYEE_CATEGORY_KEYS).agg(
            F.min("date").alias("min_date"), F.max("date").alias("max_date")
        )
    )

    scope_keys = ["budget_id", "by_category"]
    search_term = coalesce(payee_filter, category_filter)
    searches = selections.withColumns(
        {"search": search_term, "by_category": payee_filter.isNull().cast("int")}
    )
    searches = searches.filter(search_term.isNotNull())
    unfiltered = selections.filter(search_term.isNull())
    names = pairs.select(
        "*",
        posexplode(array("payee_name", "category_name")).alias("by_category", "name"),
    )
    name_matches = search_names(names, searches, scope_keys).join(
        searches, [*scope_keys, "search"]
    )
    matches_category = category_filter.isNull() | contains_pattern(
        col("category_name"), category_filter
    )
    matched_pairs = salted_join(names, name_matches, [*scope_keys, "name"]).filter(
        matches_category
    )
    selected_pairs = union_all(
        [matched_pairs, salted_join(pairs, unfiltered, ["budget_id"])]
    )
    overlaps_range = (col("min_date") <= col("end_date")) & (
        col("start_date") <= col("max_date")
    )
    return selected_pairs.filter(overlaps_range).select(
        "selection",
        "tool_name",
        "start_date",
        "end_date",
        "ranges",
        *_PAYEE_CATEGORY_KEYS,
    )


def _join_selections(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each row to every selection that includes its (payee, category) pair and covers its date."""
    return join_null_safe(df, pairs, _PAYEE_CATEGORY_KEYS).filter(
        col("date").between(col("start_date"), col("end_date"))
    )


def _compute_subtotals(transactions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Aggregate spending and transaction counts by selection, period and the tool's grouping column.

    ``date`` is populated only for periods aggregated by day.
    """
    by_payee = _is_tool("spending_by_payee")
    by_category = _is_tool("spending_by_category")
    grouping_conditions = {
        "payee_name": by_payee,
        "category_name": by_category,
        "date": col("by_day"),
    }
    day = col("date")
    spent = dollars_spent(col("amount"))
    daily_totals = transactions.groupBy(*_PAYEE_CATEGORY_KEYS, day).agg(
        F.sum(spent).alias("dollars"), F.count("*").alias("transaction_count")
    )
    daily, monthly = (
        _build_period(month_start(day), F.last_day(day), by_day)
        for by_day in (True, False)
    )
    periods = (
        when(_is_tool("recent_transactions"), array(daily))
        .when(size("ranges") > 0, col("ranges"))
        .otherwise(array(daily, monthly))
    )
    return (
        _join_selections(
            daily_totals, pairs.filter(~by_payee | (col("payee_name") != ""))
        )
        .select("*", inline(periods))
        .filter(day.between(col("first_day"), col("last_day")))
        .withColumns(
            {
                name: when(is_grouped, col(name))
                for name, is_grouped in grouping_conditions.items()
            }
        )
        .groupBy(
            *_PERIOD_KEYS,
            *grouping_conditions,
            _is_tool("recent_transactions").alias("for_listing"),
        )
        .agg(
            F.sum("dollars").alias("dollars"),
            F.sum("transaction_count").alias("transaction_count"),
        )
    )


def _explode_request_periods(requests: DataFrame) -> DataFrame:
    """Explode requests into periods: the requested range or, if ``busy``, its months within the budget's date range."""
    start = greatest("start_date", "min_date")
    end = least("end_date", "max_date")

    def build_month_period(month: Column) -> Column:
        return _build_period(
            month, F.last_day(month), by_day=(month < start) | (end < F.last_day(month))
        )

    months = sequence(
        month_start(start), month_start(end), make_ym_interval(months=lit(1))
    )
    periods = when(col("busy"), transform(months, build_month_period)).otherwise(
        array(_requested_period())
    )
    requests_in_range = requests.filter(col("min_date").isNotNull() & (start <= end))
    return requests_in_range.select("*", inline(periods))


def _answer_aggregate_requests(subtotals: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute results for the three aggregate tools. A month's daily subtotals are summed within the join task."""
    by_payee = _is_tool("spending_by_payee")
    totals = (
        _explode_request_periods(
            requests.filter(
                by_payee | _is_tool("spending_by_category", "total_spending")
            )
        )
        .join(subtotals.filter(~col("for_listing")), _PERIOD_KEYS)
        .filter(
            ~col("by_day") | col("date").between(col("start_date"), col("end_date"))
        )
        .groupBy("request", "tool_name", "row_limit", "payee_name", "category_name")
        .agg(
            F.sum("dollars").cast(UNROUNDED_TYPE).alias("dollars"),
            F.sum("transaction_count").alias("transaction_count"),
        )
    )
    totals = materialize(totals, "request-totals")
    # Sort payees by total descending (nulls first) and categories by total ascending (nulls last).
    sort_key = when(by_payee, -col("dollars")).otherwise(col("dollars"))
    order_by = [
        sort_key.isNull() & ~by_payee,
        sort_key,
        "payee_name",
        isnull("category_name"),
        "category_name",
    ]
    # Range-bucket by request first so that only large results are split across buckets.
    ranked = with_row_number(
        totals,
        ["request"],
        order_by,
        range_bucket_id_if_large(totals, "request", *order_by),
        "row_no",
    )
    within_limit = col("row_limit").isNull() | (col("row_no") <= col("row_limit"))
    return ranked.filter(within_limit).drop("tool_name", "row_limit")


def _explode_blocks(offset: Column, length: Column) -> Column:
    """Generate one row per block overlapping positions ``offset + 1`` through ``offset + length``."""
    return explode(sequence(_block_index(offset + 1), _block_index(offset + length)))


def _block_index(position: Column) -> Column:
    return floor(position / _POSITIONS_PER_BLOCK)


def _compute_running_counts(
    daily_counts: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Union daily counts with range boundaries and add ``since``, the selection's row count on or after each date."""
    boundary_rows = boundaries.select(
        *_DAY_KEYS, lit(0).alias("count"), lit(True).alias("is_edge")
    ).distinct()
    window = Window.partitionBy("selection").orderBy(desc("date"))
    return union_all([daily_counts, boundary_rows]).withColumn(
        "since", F.sum("count").over(window)
    )


def _compute_row_ranges(running_counts: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Compute each request's offset (``skipped``) and row count (``length``), with one row per ``block`` covered.

    A selection's rows are numbered newest first. A request skips rows dated after its range and stops at its
    limit or the last row in its range. Both positions are derived from the selection's running counts.
    """
    offset = F.min("since")
    end_position = F.max("since")
    return (
        boundaries.join(running_counts.filter("is_edge"), _DAY_KEYS)
        .groupBy("request", "selection", "budget_id", "row_limit")
        .agg(
            offset.alias("skipped"),
            least(end_position - offset, "row_limit").alias("length"),
        )
        .filter(col("length") > 0)
        .withColumn("block", _explode_blocks(col("skipped"), col("length")))
    )


def _select_required_days(subtotals: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return the days in each selection that contribute at least one row to a listing."""
    daily_counts = subtotals.filter("for_listing").select(
        *_DAY_KEYS, col("transaction_count").alias("count")
    )
    running_counts = mark_for_shuffle_reuse(
        _compute_running_counts(daily_counts, boundaries)
    )
    count = col("count")
    running_count = col("since")
    offset = col("skipped")
    return (
        running_counts.filter(count > 0)
        .withColumn("block", _explode_blocks(running_count - count, count))
        .join(_compute_row_ranges(running_counts, boundaries), ["selection", "block"])
        .filter(
            (running_count - count < offset + col("length")) & (offset < running_count)
        )
        .select("budget_id", *_DAY_KEYS)
        .distinct()
    )


def _answer_listing_requests(
    transactions: DataFrame, pairs: DataFrame, subtotals: DataFrame, requests: DataFrame
) -> DataFrame:
    """The answers of ``recent_transactions``.

    Leaving out the days that no request shows changes no answer, so only the others are fetched and numbered.
    Memos can be long, so they are fetched last and only for the rows of those days.
    """
    listing_requests = requests.filter(
        _is_tool("recent_transactions") & (col("start_date") <= col("end_date"))
    )
    boundary_date = explode(array(date_add("end_date", 1), "start_date")).alias("date")
    boundaries = listing_requests.select(
        "request", "selection", "budget_id", "row_limit", boundary_date
    )
    required_days = materialize(
        _select_required_days(subtotals, boundaries), "shown-days"
    )
    candidates = bloom_filter_by_keys(
        transactions.select(*_PAYEE_CATEGORY_KEYS, "id", "date", "amount"),
        required_days,
        ["budget_id", "date"],
    )
    selected = bloom_filter_by_keys(
        _join_selections(candidates, pairs.filter(_is_tool("recent_transactions"))),
        required_days,
        _DAY_KEYS,
    )
    listing_rows = materialize(
        selected.select(*_DAY_KEYS, "id", "amount", "payee_name", "category_name"),
        "listed",
    )

    bucket_id = range_bucket_id_if_large(
        listing_rows, "selection", -unix_date("date"), "id"
    )
    numbered = with_row_number(
        listing_rows,
        ["selection"],
        tools.order_by_date_desc().order,
        bucket_id,
        "position",
    )
    memos = transactions.filter(col("memo").isNotNull()).select("id", "memo")
    return (
        _compute_row_ranges(
            _compute_running_counts(
                listing_rows.groupBy(*_DAY_KEYS).count(), boundaries
            ),
            boundaries,
        )
        .join(
            numbered.withColumn("block", _block_index(col("position"))),
            ["selection", "block"],
        )
        .withColumns(
            {
                "row_no": col("position") - col("skipped"),
                "dollars": dollars_spent(col("amount")),
            }
        )
        .filter(col("row_no").between(1, col("length")))
        .join(bloom_filter_by_keys(memos, listing_rows, ["id"]), "id", "left")
        .select(
            "request",
            "row_no",
            "date",
            "payee_name",
            "category_name",
            "memo",
            "dollars",
        )
    )
