"""DuckDB SQL for the margin cube and the other exact distinct-account counts."""

from marginscope.functions.sql import (
    CORE,
    GP,
    ORDER,
    VALID_MONTH,
    month_number,
    raw_pct,
)

MARGIN_CUBE = f"""
SELECT grouping(period_month, customer_type, price_branch_region, master2) AS rolled_up,
       period_month, customer_type AS channel, price_branch_region AS region, master2, count(*) AS row_count,
       sum(sales_amt) AS revenue, sum({GP}) AS gp, {raw_pct(f"sum({GP})", "sum(sales_amt)")} AS blended_margin_pct,
       {raw_pct(f"sum({GP}) FILTER ({CORE})", f"sum(sales_amt) FILTER ({CORE})")} AS core_margin_pct,
       count(DISTINCT parentname) AS customer_count
FROM margin_fact GROUP BY CUBE (period_month, customer_type, price_branch_region, master2)
"""

ITEM_GROUP_REACH = f"""
WITH buyers AS (
    SELECT DISTINCT master2, period_month, {month_number()} AS n, parentname
    FROM margin_fact WHERE {ORDER} AND parentname IS NOT NULL
)
SELECT sold.master2, sold.period_month, count(*) FILTER (buyers.n = sold.n) AS month_buyers,
       count(DISTINCT parentname) AS trailing_buyers,
       trailing_buyers - count(DISTINCT parentname) FILTER (buyers.n < sold.n) AS new_buyers
FROM (SELECT DISTINCT master2, period_month, n FROM buyers) sold
JOIN buyers ON buyers.master2 IS NOT DISTINCT FROM sold.master2 AND buyers.n BETWEEN sold.n - 11 AND sold.n
GROUP BY sold.master2, sold.period_month
"""

_BUYER_LINES = (
    f"(FROM margin_fact WHERE {ORDER} AND {VALID_MONTH} AND parentname IS NOT NULL)"
)

QUARTERLY_BUYER_MOVEMENT = f"""
SELECT region, master2, count(*) FILTER (earlier) AS earlier_buyers, count(*) FILTER (later) AS later_buyers,
       count(*) FILTER (earlier AND later) AS kept_buyers, count(*) FILTER (NOT earlier) AS gained_buyers,
       count(*) FILTER (NOT later) AS lost_buyers
FROM (
    SELECT price_branch_region AS region, master2, parentname,
           min(period_month) < '2025-12' AS earlier, max(period_month) >= '2025-12' AS later
    FROM {_BUYER_LINES} WHERE period_month BETWEEN '2025-09' AND '2026-02' GROUP BY ALL
)
GROUP BY ALL
"""

LAPSED_GROUP_BUYERS = f"""
SELECT master2, parentname FROM {_BUYER_LINES} WHERE period_month BETWEEN '2025-03' AND '2025-11'
EXCEPT SELECT master2, parentname FROM {_BUYER_LINES} WHERE period_month BETWEEN '2025-12' AND '2026-03'
"""
