"""DuckDB reference queries for each streaming job's expected output once all input has been processed."""

from marginscope.analytics.sql.placements import PLACEMENT_DAYS
from marginscope.functions.sql import (
    CORE,
    GP,
    LATEST_CHANGES,
    ORDER,
    PLACEMENT,
    EFFECTIVE_PRICE,
    raw_pct,
)
from marginscope.reports.sql import MONTHLY_MARGIN

STREAM_MONTHLY_MARGIN = f"SELECT * EXCLUDE (cogs) FROM ({MONTHLY_MARGIN})"

STREAM_DAILY_SALES_ONCE = f"""
SELECT txn_date, price_branch_region AS region, count(*) AS line_count, sum(sales_amt) AS revenue, sum({GP}) AS gp
FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM margin_fact WHERE txn_date IS NOT NULL)
GROUP BY ALL
"""

STREAM_ROLLING_CHANNEL_MARGIN = f"""
SELECT first_day, first_day + 6 AS last_day, customer_type AS channel, count(*) AS row_count,
       sum(sales_amt) AS revenue, sum({GP}) AS gp, {raw_pct(f"sum({GP})", "sum(sales_amt)")} AS margin_pct
FROM (SELECT *, txn_date - unnest([0, 1, 2, 3, 4, 5, 6]) AS first_day FROM margin_fact WHERE {CORE})
WHERE first_day IS NOT NULL
GROUP BY ALL
"""

STREAM_LARGE_PLACEMENT_WATCH = f"""
SELECT period_month, parentname AS customer, price_branch_region AS region, count(*) AS row_count,
       sum({GP}) AS tfa_gp, max(txn_date) AS last_date
FROM margin_fact WHERE {PLACEMENT} GROUP BY ALL HAVING tfa_gp < -500
"""

STREAM_PLACEMENT_FOLLOWUP = f"""
SELECT p.parentname, placed_on, count(txn_date) AS order_rows, coalesce(sum(sales_amt), 0) AS order_revenue,
       min(txn_date) AS first_order_on
FROM {PLACEMENT_DAYS} p LEFT JOIN (FROM margin_fact WHERE {ORDER}) o
  ON o.parentname = p.parentname AND txn_date - placed_on BETWEEN 1 AND 30
GROUP BY ALL
"""

STREAM_LINE_UPSERTS = f"""
SELECT line_id, change_id, period_month, txn_date, account_id, product_id, sales_amt, cogs_amt, sales_qty
FROM {LATEST_CHANGES} WHERE change_type <> 'D'
"""

STREAM_DISCOUNT_ALERTS = f"""
SELECT change_id, line_id, product_id, account_name, sales_amt, unit_price, suggested - sales_amt AS shortfall
FROM (
    SELECT *, sales_qty::DECIMAL(20, 2) * unit_price AS suggested
    FROM (SELECT DISTINCT *, {EFFECTIVE_PRICE} AS unit_price FROM ledger_changes line)
)
LEFT JOIN customer_accounts USING (account_id)
WHERE change_type <> 'D' AND agreement_id IS NULL AND sales_amt > 0 AND sales_qty > 0 AND sales_amt * 4 < suggested * 3
"""
