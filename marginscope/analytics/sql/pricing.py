"""DuckDB SQL for the pricing queries."""

from marginscope.functions.sql import (
    CURRENT,
    LIST_PRICED,
    PERIOD_ROWS,
    UNIT_PRICED,
    VALID_MONTH,
    month_number,
    pct,
    ratio,
)

_OPPORTUNITY = f"""
    sum(sales_amt) AS actual_revenue, sum(suggested_amt) AS suggested_revenue,
    sum(greatest(suggested_amt - sales_amt, 0)) AS gp_opportunity,
    {pct("sum(sales_amt)", "sum(suggested_amt)")} AS realization_pct"""

CUSTOMER_OPPORTUNITY_RANKING = f"""
SELECT period_label, row_number() OVER ranking AS rank_by_opportunity, * EXCLUDE (period_label),
       sum(gp_opportunity) OVER ranking AS running_opportunity
FROM (
    SELECT period_label, parentname AS customer, customer_type, customer_tier, price_branch_region AS region,
           {_OPPORTUNITY}
    FROM {PERIOD_ROWS} WHERE {LIST_PRICED} GROUP BY ALL
)
WINDOW ranking AS (
    PARTITION BY period_label ORDER BY gp_opportunity DESC, customer, customer_type, customer_tier, region
)
"""

PRODUCT_OPPORTUNITY_BY_MONTH = f"""
SELECT period_month, region, row_number() OVER ranking AS rank_by_opportunity, * EXCLUDE (period_month, region)
FROM (
    SELECT period_month, price_branch_region AS region, item_sn2, master2, {_OPPORTUNITY}
    FROM margin_fact WHERE {LIST_PRICED} GROUP BY ALL
)
WINDOW ranking AS (PARTITION BY period_month, region ORDER BY gp_opportunity DESC, item_sn2, master2)
QUALIFY rank_by_opportunity <= 20
"""

PRICE_DISPERSION = f"""
SELECT item_sn2, customer_tier, count(*) AS row_count, sum(sales_amt)::DOUBLE / sum(sales_qty) AS average_price,
       quantile_cont(price, 0.1) AS p10, quantile_cont(price, 0.5) AS p50, quantile_cont(price, 0.9) AS p90
FROM (SELECT *, sales_amt::DOUBLE / sales_qty AS price FROM margin_fact WHERE {UNIT_PRICED})
GROUP BY ALL
"""

UNDERPRICED_LINES = f"""
SELECT line_id, period_month, parentname, item_sn2, unit_price, peer_price,
       unit_price * 5 < peer_price * 4 AS below_peers, coalesce(sales_amt < cogs_amt, false) AS below_cost
FROM (
    SELECT *, quantile_disc(unit_price, 0.5) OVER (PARTITION BY item_sn2, period_month) AS peer_price
    FROM (
        SELECT *, {ratio("sales_amt", "sales_qty")} AS unit_price
        FROM margin_fact WHERE {UNIT_PRICED} AND period_month IS NOT NULL
    )
)
WHERE below_peers OR below_cost
"""

COST_PASS_THROUGH = f"""
WITH purchases AS (
    SELECT parentname, item_sn2, txn_date, sum(sales_qty) AS qty,
           {ratio("sum(sales_amt)", "sum(sales_qty)")} AS price, {ratio("sum(cogs_amt)", "sum(sales_qty)")} AS cost
    FROM margin_fact
    WHERE {UNIT_PRICED} AND parentname IS NOT NULL AND txn_date IS NOT NULL AND cogs_amt IS NOT NULL
    GROUP BY ALL
)
SELECT a.parentname, a.item_sn2, a.txn_date, b.txn_date AS previous_date, a.price AS unit_price,
       b.price AS previous_price, a.cost AS unit_cost, b.cost AS previous_cost,
       (a.cost - b.cost) * a.qty AS absorbed_cost
FROM purchases a
ASOF JOIN purchases b ON a.parentname = b.parentname AND a.item_sn2 = b.item_sn2 AND a.txn_date > b.txn_date
WHERE a.cost > b.cost AND a.price <= b.price
"""

LIST_MARGIN_EROSION = f"""
WITH items AS (
    SELECT item_sn2, {month_number(CURRENT)} - {month_number()} AS age,
           sum(suggested_amt) AS list, sum(cogs_amt) AS cost
    FROM margin_fact WHERE {LIST_PRICED} AND cogs_amt > 0 AND {VALID_MONTH} GROUP BY item_sn2, period_month
)
SELECT item_sn2, {pct("a.list - a.cost", "a.list")} AS earlier_list_margin_pct,
       {pct("b.list - b.cost", "b.list")} AS list_margin_pct,
       100 * (b.cost / a.cost * a.list / b.list - 1) AS increase_needed_pct,
       b.cost / a.cost * a.list - b.list AS gp_at_stake
FROM items a JOIN items b USING (item_sn2)
WHERE a.age = 12 AND b.age = 0 AND b.cost * a.list > a.cost * b.list
"""

LIKE_FOR_LIKE_PRICE_INDEX = f"""
WITH items AS (
    SELECT gl_code, item_sn2, period_month, {month_number()} AS n, sum(sales_qty)::DOUBLE AS qty,
           sum(sales_amt)::DOUBLE / sum(sales_qty) AS price, sum(cogs_amt)::DOUBLE / sum(sales_qty) AS cost
    FROM margin_fact WHERE {UNIT_PRICED} AND cogs_amt > 0 AND {VALID_MONTH} GROUP BY ALL
)
SELECT *, 100 * product(price_link) OVER chain AS price_index, 100 * product(cost_link) OVER chain AS cost_index
FROM (
    SELECT a.gl_code, a.period_month, count(*) AS matched_items,
           sum(b.qty * a.price) / sum(b.qty * b.price) AS price_link,
           sum(b.qty * a.cost) / sum(b.qty * b.cost) AS cost_link
    FROM items a JOIN items b ON a.gl_code IS NOT DISTINCT FROM b.gl_code AND a.item_sn2 = b.item_sn2 AND a.n = b.n + 1
    GROUP BY ALL
)
WINDOW chain AS (PARTITION BY gl_code ORDER BY period_month)
"""
