"""DuckDB SQL for the trend queries."""

from marginscope.functions.sql import (
    COMPARISON,
    CORE,
    CURRENT,
    GP,
    VALID_MONTH,
    month_number,
    pct,
    raw_pct,
)

_SEGMENT_MONTHS = f"""(
    SELECT period_month, {month_number()} AS n, customer_type AS channel, price_branch_region AS region,
           sum(sales_amt) AS revenue, sum({GP}) AS gp
    FROM margin_fact WHERE {CORE} AND {VALID_MONTH} GROUP BY ALL
)"""

MARGIN_YEAR_OVER_YEAR = f"""
SELECT a.period_month, a.channel, a.region, a.revenue, a.gp, {raw_pct("a.gp", "a.revenue")} AS margin_pct,
       b.revenue AS prior_revenue, {raw_pct("b.gp", "b.revenue")} AS prior_margin_pct,
       {raw_pct("a.revenue - b.revenue", "abs(b.revenue)")} AS revenue_growth_pct
FROM {_SEGMENT_MONTHS} a LEFT JOIN {_SEGMENT_MONTHS} b
  ON b.n = a.n - 12 AND a.channel IS NOT DISTINCT FROM b.channel AND a.region IS NOT DISTINCT FROM b.region
"""

REVENUE_SEASONALITY = f"""
WITH lines AS (
    SELECT *, {month_number()} % 12 + 1 AS sold_in FROM margin_fact WHERE {CORE} AND {VALID_MONTH}
    QUALIFY count(DISTINCT period_month) OVER (PARTITION BY period_month[1:4]) = 12
), seasons AS (
    SELECT g.master2, month_of_year, coalesce(sum(sales_amt), 0) AS revenue, sum({GP}) AS gp
    FROM (SELECT master2, unnest(range(1, 13)) AS month_of_year FROM (SELECT DISTINCT master2 FROM lines)) g
    LEFT JOIN lines ON lines.master2 IS NOT DISTINCT FROM g.master2 AND sold_in = month_of_year
    GROUP BY ALL
)
SELECT master2, month_of_year, revenue,
       12 * revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY master2), 0) AS seasonal_index,
       {raw_pct("gp", "revenue")} AS margin_pct
FROM seasons
"""

REGIONAL_SHARE_SHIFT = f"""
SELECT master2, region, prior_revenue, current_revenue, {pct("prior_revenue", "prior_all")} AS prior_share_pct,
       {pct("current_revenue", "current_all")} AS current_share_pct, current_share_pct - prior_share_pct AS shift_pp
FROM (
    SELECT *, sum(prior_revenue) OVER (PARTITION BY master2) AS prior_all,
           sum(current_revenue) OVER (PARTITION BY master2) AS current_all
    FROM (
        SELECT master2, price_branch_region AS region,
               coalesce(sum(sales_amt) FILTER (period_month = {COMPARISON}), 0) AS prior_revenue,
               coalesce(sum(sales_amt) FILTER (period_month = {CURRENT}), 0) AS current_revenue
        FROM margin_fact WHERE {CORE} AND period_month IN ({CURRENT}, {COMPARISON}) GROUP BY ALL
    )
)
WHERE region <> 'Corporate'
"""


def _month_to_date_sum(amount: str, month: str) -> str:
    return f"coalesce(sum({amount}) FILTER (period_month = {month} AND day(txn_date) <= day_of_month), 0)"


MONTH_TO_DATE_PACING = f"""
SELECT *, {raw_pct("current_revenue", "prior_revenue")} AS pace_pct
FROM (
    SELECT price_branch_region AS region, day_of_month,
           {_month_to_date_sum("sales_amt", CURRENT)} AS current_revenue, {_month_to_date_sum(GP, CURRENT)} AS current_gp,
           {_month_to_date_sum("sales_amt", COMPARISON)} AS prior_revenue, {_month_to_date_sum(GP, COMPARISON)} AS prior_gp
    FROM (
        SELECT *, unnest(range(1, 32)) AS day_of_month FROM margin_fact
        WHERE {CORE} AND period_month IN ({CURRENT}, {COMPARISON}) AND strftime(txn_date, '%Y-%m') = period_month
    )
    GROUP BY ALL
)
"""


def _sum_with_tolerance(expr: str) -> str:
    return f"if(abs(sum({expr})) <= 1e-6, 0, sum({expr}))"


MARGIN_BRIDGE_HISTORY = f"""
WITH cells AS (
    SELECT *, revenue::DOUBLE / sum(revenue) OVER (PARTITION BY n, region) AS w,
           100 * coalesce(gp, 0)::DOUBLE / revenue AS m
    FROM {_SEGMENT_MONTHS} WHERE revenue <> 0
    QUALIFY sum(revenue) OVER (PARTITION BY n, region) > 0
), changes AS (
    SELECT DISTINCT period_month, n, region FROM cells a
    WHERE EXISTS (FROM cells b WHERE b.n = a.n - 1 AND b.region IS NOT DISTINCT FROM a.region)
), channels AS (
    SELECT k.period_month, k.region, channel,
           coalesce(max(w) FILTER (c.n < k.n), 0) AS w0, coalesce(max(w) FILTER (c.n = k.n), 0) AS w1,
           arg_min(m, c.n) AS m0, arg_max(m, c.n) AS m1
    FROM changes k JOIN cells c ON c.n IN (k.n - 1, k.n) AND c.region IS NOT DISTINCT FROM k.region
    GROUP BY ALL
)
SELECT period_month, region, {_sum_with_tolerance("w0 * m0")} AS prior_margin_pct, {_sum_with_tolerance("w1 * m1")} AS margin_pct,
       {_sum_with_tolerance("(w1 - w0) * m0")} AS mix_pp, {_sum_with_tolerance("w0 * (m1 - m0)")} AS rate_pp,
       {_sum_with_tolerance("(w1 - w0) * (m1 - m0)")} AS interaction_pp
FROM channels GROUP BY ALL
"""

DAILY_MARGIN_ALERTS = f"""
WITH days AS (
    SELECT txn_date, price_branch_region AS region, customer_type AS channel, sum(sales_amt) AS revenue,
           {pct(f"sum({GP})", "sum(sales_amt)")} AS margin_pct
    FROM margin_fact WHERE {CORE} AND txn_date IS NOT NULL AND {GP} IS NOT NULL
    GROUP BY ALL HAVING revenue > 0
)
SELECT *, coalesce(abs(margin_pct - baseline_pct) > 10, false) AS is_alert
FROM (
    SELECT a.*, count(b.txn_date) AS baseline_days, quantile_disc(b.margin_pct, 0.5) AS baseline_pct
    FROM days a LEFT JOIN days b ON a.txn_date - b.txn_date BETWEEN 1 AND 28
     AND a.region IS NOT DISTINCT FROM b.region AND a.channel IS NOT DISTINCT FROM b.channel
    GROUP BY ALL
)
"""
