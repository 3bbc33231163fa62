"""DuckDB SQL for the audit queries."""

from marginscope.analytics.sql.firms import ACCOUNT_TOP_PARENT
from marginscope.functions.sql import GP, LATEST_CHANGES, VALID_MONTH, raw_pct

_NULL_FLAG = "is_tfa IS NULL OR is_service IS NULL OR is_period_crossover IS NULL"

BLENDED_TO_CORE_RECONCILIATION = f"""
SELECT *, {raw_pct("gp", "revenue")} AS margin_pct,
       {raw_pct("gp", "sum(revenue) OVER (PARTITION BY period_month)")} AS contribution_pp
FROM (
    SELECT period_month,
           CASE WHEN is_tfa THEN 'TFA' WHEN is_service THEN 'SERVICE' WHEN is_period_crossover THEN 'CROSSOVER'
                WHEN {_NULL_FLAG} THEN 'UNFLAGGED' ELSE 'CORE' END AS scope,
           count(*) AS row_count, sum(sales_amt) AS revenue, sum({GP}) AS gp
    FROM margin_fact GROUP BY ALL
)
"""

FACT_QUALITY_AUDIT = f"""
SELECT period_month, coalesce({VALID_MONTH}, false) AS valid_month, count(*) AS row_count,
       count(*) - count(DISTINCT line_id) AS repeated_rows,
       count(*) FILTER ({_NULL_FLAG}) AS null_flag_rows,
       count(*) FILTER (coalesce(replace(parentname, ' ', ''), '') = '') AS no_account_rows,
       count(sales_amt) FILTER (cogs_amt IS NULL) AS no_cost_rows,
       coalesce(sum(sales_amt) FILTER (cogs_amt IS NULL), 0) AS uncosted_revenue,
       count(*) FILTER (NOT is_period_crossover AND strftime(txn_date, '%Y-%m') <> period_month) AS misdated_rows,
       count(*) FILTER (coalesce(customer_type, '') NOT IN ('CONSTRUCTION', 'INDUSTRIAL', 'DEALER', 'OTHER'))
           AS odd_channel_rows
FROM margin_fact GROUP BY period_month
"""

CROSSOVER_RESTATEMENT = f"""
WITH lines AS (
    SELECT period_month AS booked, sales_amt, {GP} AS gp,
           if(is_period_crossover AND txn_date IS NOT NULL, strftime(txn_date, '%Y-%m'), period_month) AS restated,
           booked IS DISTINCT FROM restated AS moved
    FROM margin_fact
)
SELECT period_month,
       coalesce(sum(sales_amt) FILTER (is_booked), 0) AS booked_revenue,
       coalesce(sum(sales_amt) FILTER (NOT is_booked), 0) AS restated_revenue,
       coalesce(sum(gp) FILTER (is_booked), 0) AS booked_gp,
       coalesce(sum(gp) FILTER (NOT is_booked), 0) AS restated_gp,
       count(*) FILTER (moved AND is_booked) AS rows_out, count(*) FILTER (moved AND NOT is_booked) AS rows_in
FROM (SELECT booked AS period_month, true AS is_booked, * FROM lines UNION ALL SELECT restated, false, * FROM lines)
GROUP BY ALL
"""

LATE_ROW_RESTATEMENT = f"""
SELECT period_month, price_branch_region AS region, count(*) FILTER (late) AS late_rows,
       sum(sales_amt) FILTER (NOT late) AS revenue_at_close, sum(sales_amt) AS final_revenue,
       {raw_pct(f"sum({GP}) FILTER (NOT late)", "sum(sales_amt) FILTER (NOT late)")} AS margin_at_close_pct,
       {raw_pct(f"sum({GP})", "sum(sales_amt)")} AS final_margin_pct
FROM (
    SELECT *, loaded_at >= try_cast(period_month || '-04' AS DATE) + INTERVAL 1 MONTH AS late
    FROM margin_fact WHERE {VALID_MONTH}
)
GROUP BY ALL
"""

LEDGER_FAULT_AUDIT = f"""
SELECT period_month, fault, count(*) AS row_count, sum(sales_amt) AS revenue, sum(cogs_amt) AS cogs
FROM (
    SELECT period_month, sales_amt, cogs_amt, unnest([
        if(a.account_id IS NULL, 'UNKNOWN_ACCOUNT', NULL),
        if(status = 'LOOP', 'ACCOUNT_IN_LOOP', NULL),
        if(p.product_id IS NULL, 'UNKNOWN_PRODUCT', NULL),
        if(b.branch_id IS NULL, 'UNKNOWN_BRANCH', NULL),
        if(l.agreement_id IS DISTINCT FROM t.agreement_id, 'UNKNOWN_AGREEMENT', NULL),
        if(t.agreement_id NOTNULL AND coalesce(a.parentname <> t.parentname, true), 'AGREEMENT_OF_OTHER_ACCOUNT', NULL),
        if(t.agreement_id NOTNULL AND start_date IS NULL, 'AGREEMENT_WITHOUT_START', NULL),
        if(t.agreement_id NOTNULL AND (txn_date IS NULL OR txn_date NOT BETWEEN start_date AND end_date),
           'OUTSIDE_AGREEMENT_TERM', NULL)
    ]) AS fault
    FROM {LATEST_CHANGES} l
    LEFT JOIN ({ACCOUNT_TOP_PARENT}) a ON a.account_id = l.account_id
    LEFT JOIN product_catalog p ON p.product_id = l.product_id
    LEFT JOIN branches b ON b.branch_id = l.branch_id
    LEFT JOIN tool_agreements t ON t.agreement_id = l.agreement_id
    WHERE change_type <> 'D'
)
WHERE fault IS NOT NULL GROUP BY ALL
"""
