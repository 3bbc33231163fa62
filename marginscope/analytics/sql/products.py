"""DuckDB SQL for the product queries."""

from marginscope.functions.sql import (
    CURRENT,
    GOODS,
    GP,
    ORDER,
    PERIOD_ROWS,
    UNIT_PRICED,
    pct,
)

BEST_MARGIN_PRODUCTS = f"""
WITH items AS (
    SELECT gl_code, item_sn2, sum(sales_amt) AS revenue, sum({GP}) AS gp,
           {pct(f"sum({GP})", "sum(sales_amt)")} AS margin_pct
    FROM margin_fact WHERE {ORDER} AND period_month = {CURRENT}
    GROUP BY ALL HAVING revenue >= 1000 AND gp IS NOT NULL
)
SELECT gl_code, side, place, item_sn2, revenue, gp, margin_pct
FROM (
    SELECT *, 'BEST' AS side,
           row_number() OVER (PARTITION BY gl_code ORDER BY margin_pct DESC, revenue DESC, item_sn2) AS place FROM items
    UNION ALL
    SELECT *, 'WORST', row_number() OVER (PARTITION BY gl_code ORDER BY margin_pct, revenue DESC, item_sn2) FROM items
)
WHERE place <= 20
"""

PRODUCT_PRICE_VOLUME_BRIDGE = f"""
WITH items AS (
    SELECT period_label, item_sn2, sum({GP}) AS gp, sum(sales_qty)::DOUBLE AS q,
           sum(sales_amt)::DOUBLE / sum(sales_qty) AS p, sum(cogs_amt)::DOUBLE / sum(sales_qty) AS c
    FROM {PERIOD_ROWS} WHERE {UNIT_PRICED} AND cogs_amt IS NOT NULL GROUP BY ALL
)
SELECT item_sn2, status, prior_gp, current_gp, if(abs(volume) <= 1e-6, 0, volume) AS volume_effect,
       if(abs(price) <= 1e-6, 0, price) AS price_effect, if(abs(cost) <= 1e-6, 0, cost) AS cost_effect
FROM (
    SELECT item_sn2, CASE WHEN a.q IS NULL THEN 'NEW' WHEN b.q IS NULL THEN 'LOST' ELSE 'CONTINUING' END AS status,
           coalesce(a.gp, 0) AS prior_gp, coalesce(b.gp, 0) AS current_gp,
           coalesce((b.q - a.q) * (a.p - a.c), current_gp - prior_gp) AS volume,
           coalesce(b.q * (b.p - a.p), 0) AS price, coalesce(b.q * (a.c - b.c), 0) AS cost
    FROM (FROM items WHERE period_label = 'COMPARISON') a
    FULL JOIN (FROM items WHERE period_label = 'CURRENT') b USING (item_sn2)
)
"""

PRODUCT_AFFINITY_PAIRS = f"""
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY item_sn2) AS invoices
    FROM (SELECT DISTINCT txn_id, item_sn2 FROM margin_fact WHERE {ORDER} AND item_sn2 IS NOT NULL)
)
SELECT *, invoices_both::DOUBLE * (SELECT count(DISTINCT txn_id) FROM held) / invoices_a / invoices_b AS lift
FROM (
    SELECT a.item_sn2 AS item_a, b.item_sn2 AS item_b, count(*) AS invoices_both,
           a.invoices AS invoices_a, b.invoices AS invoices_b
    FROM held a JOIN held b ON a.txn_id = b.txn_id AND a.item_sn2 < b.item_sn2
    GROUP BY ALL HAVING invoices_both >= 3
)
"""

RETURN_MATCHING = f"""
WITH days AS (
    SELECT parentname, item_sn2, txn_date, sales_amt > 0 AS is_sale, abs(sum(sales_amt)) AS amount
    FROM margin_fact
    WHERE {GOODS} AND sales_amt <> 0 AND parentname IS NOT NULL AND item_sn2 IS NOT NULL AND txn_date IS NOT NULL
    GROUP BY ALL
)
SELECT r.parentname, r.item_sn2, r.txn_date AS returned_on, r.amount AS returned_amt, s.txn_date AS sold_on,
       s.amount AS sold_amt, r.txn_date - s.txn_date AS days_held, coalesce(r.amount > s.amount, true) AS exceeds_sale
FROM (FROM days WHERE NOT is_sale) r ASOF LEFT JOIN (FROM days WHERE is_sale) s
  ON r.parentname = s.parentname AND r.item_sn2 = s.item_sn2 AND r.txn_date >= s.txn_date
"""
