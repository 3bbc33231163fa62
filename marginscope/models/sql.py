"""DuckDB SQL for the model queries that have a closed-form solution."""

from marginscope.functions.sql import GP, LIST_PRICED, UNIT_PRICED

PRICE_ELASTICITY = f"""
SELECT master2, count(*) AS row_count, count(DISTINCT (item_sn2, item_name)) AS products,
       if(sum(x * x) < 1e-9, NULL, sum(x * y) / sum(x * x)) AS elasticity
FROM (
    SELECT *, ln(sales_amt / sales_qty) - avg(ln(sales_amt / sales_qty)) OVER product AS x,
           ln(sales_qty) - avg(ln(sales_qty)) OVER product AS y
    FROM margin_fact
    WHERE {UNIT_PRICED} AND master2 IS NOT NULL AND sales_amt BETWEEN suggested_amt * 0.5 AND suggested_amt * 2
    WINDOW product AS (PARTITION BY master2, item_sn2, item_name)
)
GROUP BY master2
"""

DISCOUNT_LIMIT_SCENARIOS = f"""
SELECT limit_pct, customer_type AS channel, customer_tier,
       count(*) FILTER ((100 - limit_pct) * suggested_amt > 100::BIGINT * sales_amt) AS raised_rows,
       sum(sales_amt) AS revenue, sum({GP}) AS gp, sum(f * sales_amt - cogs_amt) AS same_volume_gp,
       sum(v * f * sales_amt) AS scenario_revenue, sum(v * (f * sales_amt - cogs_amt)) AS scenario_gp
FROM (
    SELECT *, greatest((1 - limit_pct / 100) * suggested_amt / sales_amt, 1) AS f,
           pow(f, least(coalesce(elasticity, -1), 0)) AS v
    FROM margin_fact LEFT JOIN ({PRICE_ELASTICITY}) USING (master2), range(0, 35, 5) limits(limit_pct)
    WHERE {LIST_PRICED} AND cogs_amt IS NOT NULL
)
GROUP BY ALL
"""
