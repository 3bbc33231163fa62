"""DuckDB SQL for the placement queries."""

from marginscope.functions.sql import (
    CORE,
    GP,
    ORDER,
    PLACEMENT,
    VALID_MONTH,
    month_number,
    raw_pct,
)

_MONTHLY_PLACEMENTS = f"""(
    SELECT period_month, {month_number()} AS n, parentname AS customer, price_branch_region AS region,
           sum(sales_amt) AS tfa_revenue, sum(cogs_amt) AS tfa_cogs, sum({GP}) AS tfa_gp
    FROM margin_fact WHERE {PLACEMENT} AND {VALID_MONTH} GROUP BY ALL
)"""

PLACEMENT_DAYS = f"""(
    SELECT parentname, txn_date AS placed_on, sum(sales_qty) AS tools, -coalesce(sum({GP}), 0) AS placement_cost
    FROM margin_fact WHERE {PLACEMENT} AND sales_qty > 0 AND parentname IS NOT NULL AND txn_date IS NOT NULL
    GROUP BY ALL
)"""

TFA_PLACEMENT_REGISTER = f"""
SELECT * EXCLUDE (n),
       CASE WHEN tfa_gp < -2000 THEN 'MAJOR' WHEN tfa_gp < -500 THEN 'LARGE' ELSE 'SMALL' END AS placement_segment,
       NOT EXISTS (FROM {_MONTHLY_PLACEMENTS} b WHERE b.customer = a.customer AND a.n - b.n BETWEEN 1 AND 12)
           AS is_new_customer
FROM {_MONTHLY_PLACEMENTS} a
"""

TFA_CONVERSION_HISTORY = f"""
WITH trade AS (
    SELECT parentname, {month_number()} AS n, coalesce(sum(sales_amt), 0) AS revenue
    FROM margin_fact WHERE {CORE} AND {VALID_MONTH} GROUP BY ALL
)
SELECT period_month, customer, region, round(-tfa_gp) AS placement_cost,
       coalesce(now.revenue, 0) AS current_revenue, coalesce(earlier.revenue, 0) AS prior_revenue,
       CASE WHEN earlier.n IS NULL THEN 'New Account' WHEN current_revenue = 0 THEN 'No Revenue Yet'
            WHEN current_revenue > prior_revenue THEN 'Growing' ELSE 'Flat / Declining' END AS revenue_status
FROM {_MONTHLY_PLACEMENTS} p
LEFT JOIN trade now ON now.parentname = customer AND now.n = p.n
LEFT JOIN trade earlier ON earlier.parentname = customer AND earlier.n = p.n - 1
WHERE tfa_gp < -500
"""

TFA_PAYBACK = f"""
WITH months AS (
    SELECT parentname, period_month, first_month, -coalesce(sum({GP}) FILTER (is_tfa), 0) AS cost,
           coalesce(sum({GP}) FILTER ({CORE}), 0) AS profit
    FROM margin_fact JOIN (
        SELECT parentname, min(period_month) AS first_month FROM margin_fact
        WHERE {PLACEMENT} AND {VALID_MONTH} GROUP BY ALL
    ) USING (parentname)
    WHERE {VALID_MONTH} AND period_month >= first_month GROUP BY ALL
)
SELECT *, {month_number("payback_month")} - {month_number("first_month")} AS months_to_payback
FROM (
    SELECT parentname, first_month, sum(cost) AS tfa_cost, sum(profit) AS core_gp,
           if(sum(cost) > 0, sum(profit)::DOUBLE / sum(cost), NULL) AS return_ratio,
           min(period_month) FILTER (balance >= 0) AS payback_month
    FROM (SELECT *, sum(profit - cost) OVER (PARTITION BY parentname ORDER BY period_month) AS balance FROM months)
    GROUP BY ALL
)
"""

TFA_DAYS_TO_FIRST_ORDER = f"""
SELECT parentname, placed_on, tools, max(txn_date) FILTER (txn_date <= placed_on) AS last_order_on,
       min(txn_date) FILTER (txn_date > placed_on) AS next_order_on,
       min(txn_date - placed_on) FILTER (txn_date > placed_on) AS days_to_order,
       arg_min(revenue, txn_date) FILTER (txn_date > placed_on) AS next_order_revenue
FROM {PLACEMENT_DAYS} LEFT JOIN (
    SELECT parentname, txn_date, sum(sales_amt) AS revenue FROM margin_fact WHERE {ORDER} GROUP BY ALL
) USING (parentname)
GROUP BY ALL
"""

TFA_REVENUE_LIFT = f"""
SELECT parentname, placed_on, placement_cost,
       coalesce(sum(revenue) FILTER (placed_on - txn_date BETWEEN 1 AND 90), 0) AS revenue_before,
       coalesce(sum(revenue) FILTER (txn_date - placed_on BETWEEN 1 AND 90), 0) AS revenue_after,
       coalesce(sum(gp) FILTER (placed_on - txn_date BETWEEN 1 AND 90), 0) AS gp_before,
       coalesce(sum(gp) FILTER (txn_date - placed_on BETWEEN 1 AND 90), 0) AS gp_after,
       placed_on + 90 < '2026-03-10' AS is_complete
FROM {PLACEMENT_DAYS} LEFT JOIN (
    SELECT parentname, txn_date, sum(sales_amt) AS revenue, sum({GP}) AS gp FROM margin_fact WHERE {CORE} GROUP BY ALL
) USING (parentname)
GROUP BY ALL
"""

AGREEMENT_ATTAINMENT = f"""
WITH terms AS (
    SELECT *, least(coalesce(end_date, DATE '2026-03-10'), DATE '2026-03-10') AS term_end,
           date_diff('month', start_date, term_end) + 1 AS term_months
    FROM tool_agreements WHERE parentname IS NOT NULL AND start_date <= term_end
)
SELECT *, {raw_pct("core_revenue", "committed_amt")} AS attainment_pct
FROM (
    SELECT agreement_id, t.parentname, term_months, monthly_commitment * term_months AS committed_amt,
           coalesce(sum(sales_amt) FILTER ({CORE}), 0) AS core_revenue,
           -coalesce(sum({GP}) FILTER (is_tfa), 0) AS tfa_cost
    FROM terms t LEFT JOIN margin_fact f ON f.parentname = t.parentname AND txn_date BETWEEN start_date AND term_end
    GROUP BY ALL
)
"""

TFA_COST_WITHOUT_AGREEMENT = f"""
SELECT parentname, gl_code, count(*) AS row_count, -coalesce(sum({GP}), 0) AS uncovered_cost,
       min(txn_date) AS first_date, max(txn_date) AS last_date,
       EXISTS (FROM tool_agreements a WHERE a.parentname = f.parentname) AS has_agreement
FROM margin_fact f
WHERE is_tfa AND NOT EXISTS (
    FROM tool_agreements a
    WHERE a.parentname = f.parentname AND start_date <= txn_date AND (end_date IS NULL OR end_date >= txn_date)
)
GROUP BY parentname, gl_code
"""

TFA_COST_ALLOCATION = f"""
WITH costs AS (
    SELECT parentname, (-100 * coalesce(sum({GP}), 0))::HUGEINT AS cents FROM margin_fact WHERE is_tfa GROUP BY ALL
), bought AS (
    SELECT parentname, item_sn2, sum(sales_amt) AS revenue, coalesce(sum({GP}), 0) AS gp
    FROM margin_fact WHERE {ORDER} AND parentname IS NOT NULL GROUP BY ALL
), claims AS (
    SELECT bought.*, coalesce(costs.cents, 0) AS cost, abs(cost) * (100 * revenue)::HUGEINT AS claim,
           (100 * sum(revenue) OVER (PARTITION BY parentname))::HUGEINT AS whole
    FROM bought LEFT JOIN costs USING (parentname)
), allocated AS (
    SELECT parentname, item_sn2, 'PRODUCT' AS kind, revenue, gp, sign(cost) * (claim // whole + (
               row_number() OVER (PARTITION BY parentname ORDER BY claim % whole DESC, item_sn2)
               <= abs(cost) - sum(claim // whole) OVER (PARTITION BY parentname))::INT) AS cents
    FROM claims
    UNION ALL SELECT parentname, NULL, 'UNALLOCATED', 0, 0, cents FROM costs ANTI JOIN bought USING (parentname)
)
SELECT * EXCLUDE cents, cents::DECIMAL(30, 0) * 0.01 AS allocated_cost, gp - allocated_cost AS net_gp FROM allocated
"""

TFA_COST_AMORTIZATION = f"""
WITH lines AS (
    SELECT price_branch_region AS region, {month_number()} AS n, -coalesce({GP}, 0) AS cost, coalesce((
        SELECT max(greatest(12 * year(end_date) + month(end_date) - {month_number()}, 1)) FROM tool_agreements
        WHERE parentname = line.parentname AND line.txn_date BETWEEN start_date AND end_date
    ), 12) AS shares
    FROM margin_fact line WHERE {PLACEMENT} AND {VALID_MONTH}
), charges AS (
    SELECT printf('%04d-%02d', (n + age) // 12, (n + age) % 12 + 1) AS period_month, region,
           sum(if(age = 0, cost, 0)) AS booked_cost, sum(cost / shares) AS amortized_cost,
           sum(cost * (shares - age - 1) / shares) AS carried_cost
    FROM (SELECT *, unnest(range(shares)) AS age FROM lines) GROUP BY ALL
)
SELECT *, -100 * amortized_cost / (
    SELECT nullif(sum(sales_amt), 0) FROM margin_fact
    WHERE period_month = charges.period_month AND price_branch_region IS NOT DISTINCT FROM charges.region
) AS amortized_drag_pp
FROM charges
"""
