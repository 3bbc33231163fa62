"""DuckDB SQL equivalents of the saved drill-down queries."""

from marginscope.functions.sql import (
    CORE,
    CURRENT,
    GOODS,
    GP,
    LIST_PRICED,
    PERIOD_ROWS,
    PLACEMENT,
    pct,
    ratio,
)
from marginscope.reports.sql import CHANNEL_MARGIN_VIEW, product_search_predicate


def _select_lines_sql(rows: str, *extra_cols: str) -> str:
    columns = ", ".join(
        ["line_id", "period_month", *extra_cols, "sales_amt", "cogs_amt"]
    )
    return f"SELECT {columns} FROM margin_fact WHERE {rows}"


ALL_LINES = "SELECT * FROM margin_fact"
LINES_WITH_REPORT_NAMES = _select_lines_sql(
    "true",
    "parentname AS customer",
    "customer_type AS channel",
    "price_branch_region AS region",
)
CORE_LINES = _select_lines_sql(CORE)
GOODS_LINES = _select_lines_sql(GOODS, "is_period_crossover")
PLACEMENT_LINES = _select_lines_sql(PLACEMENT, "parentname")
SALE_LINES = _select_lines_sql("sales_amt > 0")
SALES_REGION_LINES = _select_lines_sql(
    "price_branch_region <> 'Corporate'", "price_branch_region"
)
RECENT_LINES = _select_lines_sql("period_month >= '2025-09'")
MONTH_LINES = _select_lines_sql(f"period_month = {CURRENT}")
CHANNEL_LINES = _select_lines_sql(
    "lower(customer_type) = 'industrial'", "customer_type"
)
ACCOUNT_LINES = _select_lines_sql("parentname ILIKE '%pallet%llc%'", "parentname")
PRODUCT_LINES = _select_lines_sql(product_search_predicate("'s_rew'"), "item_sn2")
NARROWED_LINES = _select_lines_sql(
    "lower(price_branch_region) = 'lakes' AND " + product_search_predicate("'coil'"),
    "price_branch_region",
    "customer_type",
    "item_sn2",
)

SETTINGS_WITH_ROW_COUNTS = """
SELECT *, (SELECT count(*) FROM margin_fact WHERE period_month = current_period) AS current_rows,
       (SELECT count(*) FROM margin_fact WHERE period_month = comparison_period) AS comparison_rows
FROM report_control
"""

PERIOD_TOTALS = f"""
SELECT period_label, period_month, count(*) AS row_count, sum(sales_amt) AS revenue FROM {PERIOD_ROWS} GROUP BY ALL
"""

CURRENT_MONTH_BY_CATEGORY = f"""
SELECT period_month, gl_code, sum(sales_amt) AS revenue FROM margin_fact WHERE period_month = {CURRENT} GROUP BY ALL
"""

HISTORY_REACH = """
SELECT months, first_month, count(*) AS row_count
FROM (
    SELECT range AS months, strftime(DATE '2026-03-01' - to_months(range::INT), '%Y-%m') AS first_month
    FROM range(1, 25)
)
JOIN margin_fact ON period_month >= first_month
GROUP BY ALL
"""

TOTALS_BY_CHANNEL = """
SELECT period_month, customer_type, sum(sales_amt) AS revenue, sum(cogs_amt) AS cogs, sum(sales_qty) AS total_qty
FROM margin_fact GROUP BY ALL
"""

LINE_COUNTS_BY_CATEGORY = (
    "SELECT period_month, gl_code, count(*) AS row_count FROM margin_fact GROUP BY ALL"
)

GROSS_PROFIT_BY_GROUP = f"""
SELECT master2, sum(sales_amt) AS revenue, sum(cogs_amt) AS cogs, sum({GP}) AS gp FROM margin_fact GROUP BY ALL
"""

REVENUE_BY_FLAG = """
SELECT period_month, sum(if(is_tfa, sales_amt, 0)) AS tfa_revenue, sum(if(is_service, sales_amt, 0)) AS service_revenue,
       sum(if(is_period_crossover, sales_amt, 0)) AS crossover_revenue
FROM margin_fact GROUP BY ALL
"""

BLENDED_MARGIN_BY_TIER = f"""
SELECT period_month, customer_tier, {pct(f"sum({GP})", "sum(sales_amt)")} AS margin_pct FROM margin_fact GROUP BY ALL
"""

CORE_MARGIN_BY_REGION = f"""
SELECT period_month, price_branch_region,
       {pct(f"sum(if({CORE}, {GP}, 0))", f"sum(sales_amt) FILTER ({CORE})")} AS core_margin_pct
FROM margin_fact GROUP BY ALL
"""

TFA_DRAG_BY_CHANNEL = f"""
SELECT period_month, customer_type, {pct(f"sum(if(is_tfa, {GP}, 0))", "sum(sales_amt)")} AS tfa_drag_pp
FROM margin_fact GROUP BY ALL
"""

PRODUCT_BREADTH = "SELECT parentname, count(DISTINCT item_sn2) AS distinct_products FROM margin_fact GROUP BY ALL"

AVERAGE_UNIT_PRICES = f"""
SELECT period_month, item_sn2, sum(sales_amt) AS revenue, sum(sales_qty) AS total_qty,
       {ratio("sum(sales_amt)", "sum(sales_qty)")} AS unit_price
FROM margin_fact GROUP BY ALL
"""

ROUNDED_INVOICE_TOTALS = """
SELECT txn_id, sum(sales_amt) AS revenue, round(sum(sales_amt)) AS rounded_revenue FROM margin_fact GROUP BY ALL
"""

DAILY_REVENUE_BY_CATEGORY = f"""
SELECT period_label, gl_code, days AS period_days_calc, {ratio("sum(sales_amt)", "max(days)")} AS revenue_per_day
FROM {PERIOD_ROWS} GROUP BY ALL
"""

UNROUNDED_CHANNEL_TOTALS = f"""
SELECT period_label, customer_type, sum(COLUMNS(* EXCLUDE (period_label, customer_type, customer_subtype)))
FROM ({CHANNEL_MARGIN_VIEW}) GROUP BY period_label, customer_type
"""

REGION_SPELLINGS = """
SELECT price_branch_region, count(*) AS row_count, upper(price_branch_region) AS matched_as
FROM margin_fact GROUP BY price_branch_region
"""

REVENUE_AT_THREE_GRAINS = """
SELECT CASE 0 WHEN grouping(period_month) THEN 'MONTH' WHEN grouping(customer_type) THEN 'CHANNEL' ELSE 'REGION' END
           AS record_type,
       period_month, customer_type, price_branch_region, sum(sales_amt) AS revenue
FROM margin_fact GROUP BY GROUPING SETS (period_month, customer_type, price_branch_region)
"""

SUBGROUP_REVENUE_SHARES = f"""
SELECT *, {pct("revenue", "sum(revenue) OVER (PARTITION BY period_month)")} AS revenue_share_pct
FROM (SELECT period_month, customer_subtype, sum(sales_amt) AS revenue FROM margin_fact WHERE {CORE} GROUP BY ALL)
"""

ITEM_GROUPS_IN_REPORT_ORDER = f"""
SELECT period_month, master2, {pct(f"sum({GP})", "sum(sales_amt)")} AS margin_pct
FROM margin_fact GROUP BY period_month, master2 ORDER BY period_month DESC, sum(sales_amt) DESC, master2
"""

BIGGEST_ACCOUNTS_EVER = """
SELECT parentname, sum(sales_amt) AS revenue FROM margin_fact GROUP BY ALL ORDER BY revenue DESC, parentname LIMIT 100
"""

BIGGEST_ACCOUNTS_BY_MONTH = """
SELECT *, row_number() OVER (PARTITION BY period_month ORDER BY revenue DESC, parentname) AS place
FROM (SELECT period_month, parentname, sum(sales_amt) AS revenue FROM margin_fact GROUP BY ALL)
QUALIFY place <= 10
"""

PRODUCT_OPPORTUNITY_RANKS = f"""
SELECT *, row_number() OVER (PARTITION BY period_label ORDER BY gp_opportunity DESC, item_sn2, master2)
              AS rank_by_opportunity
FROM (
    SELECT period_label, period_month, item_sn2, master2, sum(sales_amt) AS actual_revenue,
           sum(suggested_amt) AS suggested_revenue, sum(greatest(suggested_amt - sales_amt, 0)) AS gp_opportunity
    FROM {PERIOD_ROWS} WHERE {LIST_PRICED} GROUP BY ALL
)
"""

_PLACEMENTS = f"""(
    SELECT period_month, parentname, price_branch_region, min(customer_type) AS customer_type,
           sum(sales_amt) AS tfa_revenue, sum(cogs_amt) AS tfa_cogs, sum({GP}) AS tfa_gp
    FROM margin_fact WHERE {PLACEMENT} GROUP BY ALL
)"""

LARGE_PLACEMENTS_EVER = f"FROM {_PLACEMENTS} WHERE tfa_gp < -500"

LARGE_PLACEMENT_COSTS = f"""
SELECT period_month, parentname, price_branch_region, round(-tfa_gp) AS placement_cost FROM ({LARGE_PLACEMENTS_EVER})
"""

PLACEMENT_ACCOUNT_TRADE = f"""
SELECT parentname, price_branch_region, tfa_gp, current_revenue, current_gp, prior_revenue, prior_rows
FROM {_PLACEMENTS} LEFT JOIN (
    SELECT parentname, sum(sales_amt) FILTER (period_label = 'CURRENT') AS current_revenue,
           sum({GP}) FILTER (period_label = 'CURRENT') AS current_gp,
           sum(sales_amt) FILTER (period_label = 'COMPARISON') AS prior_revenue,
           count(*) FILTER (period_label = 'COMPARISON') AS prior_rows
    FROM {PERIOD_ROWS} WHERE {CORE} GROUP BY ALL
) USING (parentname)
WHERE period_month = {CURRENT}
"""

PLACEMENT_REVENUE_SHOWN = f"""
SELECT parentname, price_branch_region, coalesce(current_revenue, 0) AS current_revenue,
       coalesce(prior_revenue, 0) AS prior_revenue
FROM ({PLACEMENT_ACCOUNT_TRADE})
"""

PLACEMENTS_AT_NEW_ACCOUNTS = f"""
SELECT parentname, price_branch_region, coalesce(prior_rows, 0) = 0 AS is_new_account FROM ({PLACEMENT_ACCOUNT_TRADE})
"""

PLACEMENT_STATUS_TOTALS = f"""
SELECT CASE WHEN coalesce(prior_rows, 0) = 0 THEN 'New Account'
            WHEN coalesce(current_revenue, 0) = 0 THEN 'No Revenue Yet'
            WHEN current_revenue > coalesce(prior_revenue, 0) THEN 'Growing'
            ELSE 'Flat / Declining' END AS revenue_status,
       count(*) AS placements, sum(tfa_gp) AS tfa_gp
FROM ({PLACEMENT_ACCOUNT_TRADE}) GROUP BY ALL
"""
