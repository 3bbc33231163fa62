"""Batch evaluation of all requests for a report in a single pass over the margin fact table.

The fact table is aggregated once to the report's grain, and the requests are joined to the aggregates. Requests are
broadcast if they are small enough; otherwise the joins run as shuffle joins, since all are equi-joins. The batch
functions take the output of ``resolve_requests`` and return the report rows with ``request_id`` as the first column.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    when,
)

from marginscope.functions import measures
from marginscope.functions.columns import evaluate_once, ranking_order
from marginscope.functions.months import month_cutoff, month_number
from marginscope.functions.scopes import is_core, is_goods, is_order
from marginscope.functions.text import (
    fold_case,
    matches_prepared,
    null_if_empty,
    prepare_search,
)
from marginscope.operators.filters import (
    PRODUCT_SEARCH_COLUMNS,
    build_month_filter,
    filter_trailing_months,
)
from marginscope.operators.joins import broadcast_if_small, hash_bucket, lookup_join
from marginscope.operators.ranking import top_per_group
from marginscope.reports.customers import (
    ACCOUNT_HISTORY_COLUMNS,
    CUSTOMER_KEYS,
    TOP_CUSTOMER_COLUMNS,
    aggregate_customer_months,
)
from marginscope.reports.limits import CUSTOMER_ROWS, HISTORY_MONTHS, PRODUCT_ROWS
from marginscope.reports.margin import monthly_margin
from marginscope.reports.periods import ReportPeriods
from marginscope.reports.products import (
    PRODUCT_COLUMNS,
    PRODUCT_KEYS,
    aggregate_product_months,
)
from marginscope.reports.registry import REPORT_NAMES
from marginscope.sources.scratch import stage

# Wildcard join key for an omitted filter.
_ANY = ""

# Maximum length of the n-grams used to join names to search patterns.
_PIECE_LENGTH = 4

# Limits the number of hash buckets for names so the per-bucket cutoff months can always be broadcast.
_SLOT_BITS = 19

# An account's products are split into one set per this many lines, which bounds the size of each set.
_LINES_PER_SET = 2**18


def resolve_requests(requests: DataFrame, periods: ReportPeriods) -> DataFrame:
    """Add ``accepted`` and the arguments with defaults and bounds applied. Arguments a report doesn't take are null."""
    report = col("report_name")
    is_accepted = report.isin(*REPORT_NAMES) & (
        (report != "account_history") | col("account_name").isNotNull()
    )
    has_lookback = is_accepted & report.isin("margin_history", "account_history")
    is_customer_report = report == "top_customers"
    is_product_report = report == "product_performance"
    limit = when(is_customer_report, CUSTOMER_ROWS.settle_column("row_limit"))
    return requests.withColumns(
        {
            "accepted": is_accepted,
            "months_used": when(
                has_lookback, HISTORY_MONTHS.settle_column("month_count")
            ),
            "limit_used": limit.when(
                is_product_report, PRODUCT_ROWS.settle_column("row_limit")
            ),
            "period_used": when(
                is_customer_report | is_product_report,
                coalesce(null_if_empty("period_month"), periods.current),
            ),
        }
    )


def get_report_requests(resolved_requests: DataFrame, report_name: str) -> DataFrame:
    return broadcast_if_small(
        resolved_requests.filter(_is_accepted_request_for(report_name))
    )


def top_customers_batch(fact: DataFrame, resolved_requests: DataFrame) -> DataFrame:
    """Return the top customers for each request, with their rank in ``place``."""
    requests = get_report_requests(resolved_requests, "top_customers").select(
        "request_id",
        "limit_used",
        col("period_used").alias("period_month"),
        _request_join_key("region_name").alias("region_key"),
        _request_join_key("channel_name").alias("channel_key"),
    )
    join_keys = ["period_month", "region_key", "channel_key"]
    candidates = (
        aggregate_customer_months(
            _filter_requested_months(
                fact.filter(is_core()), resolved_requests, "top_customers"
            )
        )
        .withColumn("region_key", _row_join_keys("region"))
        .withColumn("channel_key", _row_join_keys("customer_type"))
        .transform(lookup_join, requests.select(*join_keys), join_keys, "left_semi")
    )
    return _top_n_per_request(
        candidates,
        requests,
        join_keys,
        CUSTOMER_KEYS,
        CUSTOMER_ROWS.maximum,
        TOP_CUSTOMER_COLUMNS,
    )


def product_performance_batch(
    fact: DataFrame, resolved_requests: DataFrame
) -> DataFrame:
    """Return the top products for each request, with their rank in ``place``."""
    requests = get_report_requests(resolved_requests, "product_performance").select(
        "request_id",
        "limit_used",
        col("period_used").alias("period_month"),
        coalesce("product_search", lit(_ANY)).alias("search_text"),
    )
    join_keys = ["period_month", "search_text"]
    searches = (
        requests.select(*join_keys)
        .distinct()
        .withColumn("search", prepare_search("search_text"))
    )
    match_conditions = (
        matches_prepared(f"folded_{name}", "search") for name in PRODUCT_SEARCH_COLUMNS
    )
    candidates = (
        aggregate_product_months(
            _filter_requested_months(
                fact.filter(is_order()), resolved_requests, "product_performance"
            )
        )
        .withColumns(
            {f"folded_{name}": fold_case(name) for name in PRODUCT_SEARCH_COLUMNS}
        )
        .join(searches, "period_month")
        .filter(reduce(operator.or_, match_conditions, col("search_text") == _ANY))
    )
    return _top_n_per_request(
        candidates,
        requests,
        join_keys,
        PRODUCT_KEYS,
        PRODUCT_ROWS.maximum,
        PRODUCT_COLUMNS,
    )


def account_history_batch(
    fact: DataFrame, resolved_requests: DataFrame, today: date | None = None
) -> DataFrame:
    """Return the account history for each request.

    Distinct search patterns are matched against distinct names, and all other joins are keyed by name or pattern.
    Patterns are therefore never evaluated per line, and duplicate requests add no cost until responses are written.
    Lines are prefiltered without a shuffle, using the earliest month requested for any name in their hash bucket.
    False positives are dropped after aggregation. Distinct products are counted using sets, so only aggregates are
    shuffled.
    """
    requests = get_report_requests(resolved_requests, "account_history").select(
        "request_id",
        "account_name",
        month_cutoff(col("months_used"), today).alias("first_month"),
    )
    searches = requests.groupBy("account_name").agg(
        F.min("first_month").alias("earliest")
    )
    lines = filter_trailing_months(
        fact.filter(is_goods()), HISTORY_MONTHS.maximum, today
    )
    names = lines.groupBy("parentname").agg(measures.row_count("line_count"))
    matches = stage(_match_account_names(names, searches), "matching-names")

    bucket = hash_bucket(["parentname"], _SLOT_BITS).alias("slot")
    num_sets = ceil(F.max("line_count") / _LINES_PER_SET).alias("parts")
    bucket_cutoffs = broadcast(
        matches.groupBy(bucket).agg(F.min("earliest").alias("earliest"), num_sets)
    )
    candidate_lines = (
        lines.select("*", bucket)
        .join(bucket_cutoffs, "slot")
        .filter("period_month >= earliest")
    )
    # A broadcast would not help: matches scale with accounts, and the aggregates are already partitioned by account.
    history = aggregate_customer_months(candidate_lines, col("parts")).join(
        matches.hint("merge"), "parentname"
    )
    responses = history.join(requests, "account_name").filter(
        "period_month >= first_month"
    )
    return responses.select("request_id", *ACCOUNT_HISTORY_COLUMNS)


def margin_history_batch(
    fact: DataFrame, resolved_requests: DataFrame, today: date | None = None
) -> DataFrame:
    """Return the margin trend for each request."""
    requests = _explode_lookback_months(
        get_report_requests(resolved_requests, "margin_history"), today
    ).drop("period_month")
    history = monthly_margin(
        filter_trailing_months(fact, HISTORY_MONTHS.maximum, today)
    )
    responses = history.withColumn("age", _month_age(today)).join(
        requests, _is_requested_month()
    )
    return responses.select("request_id", *history.columns)


def subgroup_performance_batch(
    subgroups: DataFrame, resolved_requests: DataFrame
) -> DataFrame:
    """Return the subgroup rows for each request's channel, or for all channels if none is specified."""
    requests = get_report_requests(resolved_requests, "subgroup_performance").select(
        "request_id", _request_join_key("channel_name").alias("key")
    )
    responses = subgroups.withColumn("key", _row_join_keys("channel")).join(
        requests, "key"
    )
    return responses.select("request_id", *subgroups.columns)


def _is_accepted_request_for(report_name: str) -> Column:
    return col("accepted") & (col("report_name") == report_name)


def _filter_requested_months(
    lines: DataFrame, resolved_requests: DataFrame, report_name: str
) -> DataFrame:
    return lines.filter(
        build_month_filter(
            resolved_requests.filter(_is_accepted_request_for(report_name)).select(
                "period_used"
            )
        )
    )


def _match_account_names(names: DataFrame, searches: DataFrame) -> DataFrame:
    """Join each ``parentname`` to the searches whose ``account_name`` pattern it matches.

    A matching name must contain the leading n-gram of the pattern's longest literal, so that n-gram is the join key.
    """
    ngrams_sql = f"""array_distinct(flatten(transform(sequence(1, length(folded) + 1), start ->
        transform(sequence(1, {_PIECE_LENGTH}), size -> substr(folded, start, size)))))"""
    ngram_index = names.withColumn("folded", evaluate_once(fold_case("parentname")))
    ngram_index = ngram_index.withColumn("piece", explode(expr(ngrams_sql)))
    keyed_searches = searches.withColumn("search", prepare_search("account_name"))
    keyed_searches = keyed_searches.withColumn(
        "piece", col("search.literal").substr(1, _PIECE_LENGTH)
    )
    # Spark's size estimate ignores the explode, so it might shuffle or broadcast the n-grams, each with its full name.
    matches = (
        ngram_index.hint("merge")
        .join(broadcast_if_small(keyed_searches), "piece")
        .filter(matches_prepared("folded", "search"))
    )
    return matches.select(*names.columns, *searches.columns)


def _request_join_key(column: str) -> Column:
    return coalesce(fold_case(column), lit(_ANY))


def _row_join_keys(column: str) -> Column:
    """Explode into the row's own key and the wildcard key, so it matches both filtered and unfiltered requests."""
    return explode(array_distinct(array(_request_join_key(column), lit(_ANY))))


def _top_n_per_request(
    candidates: DataFrame,
    requests: DataFrame,
    join_keys: list[str],
    keys: Sequence[str],
    max_rows: int,
    columns: Sequence[str],
) -> DataFrame:
    """Rank the top ``max_rows`` by revenue once per ``join_keys`` group, then apply each request's limit."""
    ranked = top_per_group(
        candidates, join_keys, ranking_order("revenue", keys), max_rows
    )
    return (
        ranked.join(requests, join_keys)
        .filter("place <= limit_used")
        .select("request_id", "place", *columns)
    )


def _explode_lookback_months(requests: DataFrame, today: date | None) -> DataFrame:
    """Explode each request into one row per lookback month, turning a range join into an equi-join."""
    return requests.withColumn(
        "first_month", month_cutoff(col("months_used"), today)
    ).withColumn("asked_age", explode(sequence(lit(0), "months_used")))


def _month_age(today: date | None) -> Column:
    """Return the age in months. Future and malformed months get 0, so only the string comparison filters them."""
    return greatest(month_number(month_cutoff(0, today)) - month_number(), lit(0))


def _is_requested_month() -> Column:
    return expr("age = asked_age AND period_month >= first_month")
