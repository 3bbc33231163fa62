"""DuckDB SQL for the account queries."""

from marginscope.functions.sql import (
    CORE,
    CURRENT,
    GOODS,
    GP,
    ORDER,
    PLACEMENT,
    VALID_MONTH,
    month_number,
    pct,
    raw_pct,
)

TOP_CUSTOMERS_BY_MARGIN = f"""
SELECT region, row_number() OVER (PARTITION BY region ORDER BY margin_pct DESC, revenue DESC, parentname) AS place,
       parentname, revenue, gp, margin_pct
FROM (
    SELECT price_branch_region AS region, parentname, sum(sales_amt) AS revenue, sum({GP}) AS gp,
           {pct(f"sum({GP})", "sum(sales_amt)")} AS margin_pct
    FROM margin_fact WHERE {CORE} AND period_month = {CURRENT} GROUP BY ALL
)
WHERE revenue >= 1000 AND gp IS NOT NULL
QUALIFY place <= 20
"""

ACCOUNT_PRODUCT_MIX = f"""
SELECT parentname, master2, revenue, gp,
       {raw_pct("revenue", "sum(revenue) OVER (PARTITION BY parentname)")} AS share_pct, distinct_products, last_bought,
       row_number() OVER (PARTITION BY parentname ORDER BY revenue DESC, master2) AS place
FROM (
    SELECT parentname, master2, sum(sales_amt) AS revenue, sum({GP}) AS gp,
           count(DISTINCT item_sn2) AS distinct_products, max(txn_date) FILTER (sales_amt > 0) AS last_bought
    FROM margin_fact WHERE {GOODS} AND parentname IS NOT NULL GROUP BY ALL
)
"""

ACCOUNT_TRAILING_MARGIN = f"""
WITH lines AS (
    SELECT *, {month_number()} AS n FROM margin_fact WHERE {GOODS} AND parentname IS NOT NULL AND {VALID_MONTH}
)
SELECT k.parentname, k.period_month, sum(sales_amt) FILTER (l.n = k.n) AS revenue, sum(sales_amt) AS trailing_revenue,
       sum({GP}) AS trailing_gp, {raw_pct(f"sum({GP})", "sum(sales_amt)")} AS trailing_margin_pct,
       count(DISTINCT item_sn2) AS trailing_products
FROM (SELECT DISTINCT parentname, period_month, n FROM lines) k
JOIN lines l ON l.parentname = k.parentname AND k.n - l.n BETWEEN 0 AND 11
GROUP BY ALL
"""

ACCOUNT_REVENUE_MOVEMENT = f"""
WITH months AS (
    SELECT parentname, {month_number()} AS n, sum(sales_amt) AS amount
    FROM margin_fact WHERE {ORDER} AND parentname IS NOT NULL AND {VALID_MONTH} GROUP BY ALL
), compared AS (
    SELECT *, min(n) OVER (PARTITION BY parentname) AS first_n
    FROM months FULL JOIN (SELECT parentname, n + 1 AS n, amount AS earlier FROM months) USING (parentname, n)
)
SELECT printf('%04d-%02d', n // 12, n % 12 + 1) AS period_month,
       CASE WHEN n = first_n THEN 'NEW' WHEN earlier IS NULL THEN 'RETURNING' WHEN amount IS NULL THEN 'LOST'
            WHEN amount > earlier THEN 'GROWING' WHEN amount < earlier THEN 'DECLINING' ELSE 'FLAT' END AS movement,
       count(*) AS accounts, coalesce(sum(amount), 0) AS revenue, coalesce(sum(earlier), 0) AS prior_revenue
FROM compared WHERE n <= (SELECT max(n) FROM months) GROUP BY ALL
"""

ACCOUNT_COHORT_RETENTION = f"""
WITH lines AS (
    SELECT *, min(period_month) OVER (PARTITION BY parentname) AS first_month
    FROM margin_fact WHERE ({ORDER} OR {PLACEMENT}) AND parentname IS NOT NULL AND {VALID_MONTH}
), starts AS (
    SELECT *, count(*) OVER (PARTITION BY first_month, started_with_tools) AS cohort_accounts
    FROM (
        SELECT parentname, first_month, bool_or(is_tfa) AS started_with_tools
        FROM lines WHERE period_month = first_month GROUP BY ALL
    )
)
SELECT * EXCLUDE (revenue, gp), {raw_pct("ordering_accounts", "cohort_accounts")} AS retention_pct, revenue, gp
FROM (
    SELECT first_month, started_with_tools, {month_number()} - {month_number("first_month")} AS months_on,
           cohort_accounts, count(DISTINCT parentname) FILTER (NOT is_tfa) AS ordering_accounts,
           sum(sales_amt) FILTER (NOT is_tfa) AS revenue, sum({GP}) FILTER (NOT is_tfa) AS gp
    FROM lines JOIN starts USING (parentname, first_month) GROUP BY ALL
)
"""

CUSTOMER_PROFIT_CONCENTRATION = f"""
SELECT *, row_number() OVER ranking AS place, sum(gp) OVER ranking AS cumulative_gp,
       {raw_pct("sum(gp) OVER ranking", "sum(gp) OVER ()")} AS cumulative_gp_pct
FROM (
    SELECT parentname, coalesce(sum(sales_amt), 0) AS revenue, coalesce(sum({GP}), 0) AS gp,
           coalesce(sum({GP}) FILTER (is_tfa), 0) AS tfa_gp
    FROM margin_fact WHERE parentname IS NOT NULL GROUP BY ALL
)
WINDOW ranking AS (ORDER BY gp DESC, parentname)
"""

OVERDUE_REORDERS = f"""
SELECT parentname, item_sn2, count(*) AS purchase_days, quantile_disc(gap, 0.5) AS usual_gap_days,
       max(txn_date) AS last_bought, DATE '2026-03-10' - max(txn_date) AS days_since, sum(amount) AS revenue
FROM (
    SELECT parentname, item_sn2, txn_date, sum(sales_amt) AS amount,
           txn_date - lag(txn_date) OVER (PARTITION BY parentname, item_sn2 ORDER BY txn_date) AS gap
    FROM margin_fact
    WHERE {GOODS} AND sales_amt > 0 AND parentname IS NOT NULL AND item_sn2 IS NOT NULL AND txn_date <= '2026-03-10'
    GROUP BY parentname, item_sn2, txn_date
)
GROUP BY ALL HAVING purchase_days >= 4 AND days_since > 2 * usual_gap_days
"""
