"""DuckDB SQL reference implementations of the saved report queries."""

from marginscope.functions.sql import (
    CORE,
    CURRENT,
    GOODS,
    GP,
    LIST_PRICED,
    ORDER,
    PERIOD_ROWS,
    PLACEMENT,
    VALID_MONTH,
    month_number,
    pct,
    ratio,
)

_MONEY_SUMS = f"sum(sales_amt) AS revenue, sum(cogs_amt) AS cogs, sum({GP}) AS gp"
_MARGIN = f"{pct(f'sum({GP})', 'sum(sales_amt)')} AS margin_pct"
_SCOPED_SUMS = f"""
    sum(if({CORE}, sales_amt, 0)) AS core_revenue, sum(if({CORE}, {GP}, 0)) AS core_gp,
    sum(if(is_tfa, {GP}, 0)) AS tfa_gp"""
_CUSTOMER_COLUMNS = "parentname, customer_type, customer_subtype, customer_tier"
_CUSTOMER_TOTALS = (
    f"{_CUSTOMER_COLUMNS}, price_branch_region AS region, {_MONEY_SUMS}, {_MARGIN}"
)
_PRODUCT = "item_sn2, item_name, master2, gl_code"
_PRODUCT_TOTALS = f"""
    {_PRODUCT}, {_MONEY_SUMS}, {_MARGIN}, sum(sales_qty) AS total_qty, count(DISTINCT parentname) AS customer_count"""
_ACCOUNT_MONTH_TOTALS = f"""
    f.period_month, {_CUSTOMER_TOTALS}, 0.00 AS tfa_gp, count(DISTINCT item_sn2) AS distinct_products,
    sum(sales_qty) AS total_qty"""

REPORT_CONFIG = "SELECT * FROM report_control"

PERIOD_FRAME = f"SELECT DISTINCT period_label, period_month, days AS period_days_calc FROM {PERIOD_ROWS}"

MARGIN_SUMMARY_VIEW = f"""
SELECT period_label, period_month, days AS period_days_calc,
       revenue AS blended_revenue, gp AS blended_gp, {pct("gp", "revenue")} AS blended_margin_pct,
       core_revenue, core_gp, {pct("core_gp", "core_revenue")} AS core_margin_pct,
       tfa_gp, {pct("tfa_gp", "revenue")} AS tfa_drag_pp,
       {ratio("revenue", "days")} AS revenue_per_day, {ratio("gp", "days")} AS gp_per_day,
       {ratio("core_gp", "days")} AS core_gp_per_day
FROM (SELECT period_label, period_month, days, {_MONEY_SUMS}, {_SCOPED_SUMS} FROM {PERIOD_ROWS} GROUP BY ALL)
"""

MARGIN_SUMMARY = f"{MARGIN_SUMMARY_VIEW} ORDER BY period_month, period_label"

MONTHLY_MARGIN = f"""
SELECT period_month, row_count, revenue, cogs, gp, {pct("gp", "revenue")} AS blended_margin_pct,
       {pct("core_gp", "core_revenue")} AS core_margin_pct, {pct("tfa_gp", "revenue")} AS tfa_drag_pp
FROM (SELECT period_month, count(*) AS row_count, {_MONEY_SUMS}, {_SCOPED_SUMS} FROM margin_fact GROUP BY ALL)
"""

MARGIN_HISTORY = f"FROM ({MONTHLY_MARGIN}) WHERE period_month >= '2025-09' ORDER BY period_month DESC"


def _segment_view_sql(keys: str) -> str:
    return f"""
    SELECT period_label, {keys}, revenue, gp AS gross_profit, {pct("revenue", "whole", 6)} AS revenue_share_pct,
           {ratio("revenue", "days", 6)} AS revenue_per_day, {ratio("gp", "days", 6)} AS gp_per_day
    FROM (SELECT period_label, days, {keys}, {_MONEY_SUMS} FROM {PERIOD_ROWS} WHERE {CORE} GROUP BY ALL)
    JOIN (SELECT period_label, sum(sales_amt) AS whole FROM {PERIOD_ROWS} WHERE {CORE} GROUP BY ALL)
    USING (period_label)"""


_ROUNDED_MONEY = f"""
    round(v.revenue) AS revenue, round(gross_profit) AS gp, {pct("gross_profit", "v.revenue")} AS margin_pct"""

CHANNEL_MARGIN_VIEW = _segment_view_sql("customer_type, customer_subtype")

PUBLISHED_VIEW = CHANNEL_MARGIN_VIEW

REGIONAL_MARGIN_VIEW = (
    f"SELECT * EXCLUDE (gp_per_day) FROM ({_segment_view_sql('price_branch_region')})"
)

CHANNEL_PERFORMANCE = f"""
SELECT period_label, customer_type AS channel, {_ROUNDED_MONEY}, round(revenue_share_pct, 2) AS revenue_share_pct,
       round(revenue_per_day) AS revenue_per_day, round(gp_per_day) AS gp_per_day
FROM (
    SELECT period_label, customer_type, sum(COLUMNS(* EXCLUDE (period_label, customer_type, customer_subtype)))
    FROM ({CHANNEL_MARGIN_VIEW}) GROUP BY period_label, customer_type
) v
ORDER BY period_label, v.revenue DESC, channel
"""

_SUBGROUPS = f"""
SELECT period_label, customer_type AS channel, customer_subtype AS subgroup, {_ROUNDED_MONEY},
       round(gp_per_day) AS gp_per_day
FROM ({CHANNEL_MARGIN_VIEW}) v
"""

SUBGROUP_PERFORMANCE = (
    f"{_SUBGROUPS} ORDER BY period_label, channel, v.revenue DESC, subgroup"
)

SUBGROUP_PERFORMANCE_CHANNEL = f"""
{_SUBGROUPS} WHERE upper(customer_type) = 'CONSTRUCTION' ORDER BY period_label, v.revenue DESC, channel, subgroup
"""

REGIONAL_PERFORMANCE = f"""
SELECT period_label, price_branch_region AS region, {_ROUNDED_MONEY},
       round(revenue_share_pct, 2) AS revenue_share_pct, round(revenue_per_day) AS revenue_per_day
FROM ({REGIONAL_MARGIN_VIEW}) v
WHERE region <> 'Corporate'
ORDER BY period_label, v.revenue DESC, region
"""

_TFA_SUMS = (
    f"sum(sales_amt) AS tfa_revenue, sum(cogs_amt) AS tfa_cogs, sum({GP}) AS tfa_gp"
)
_PERIOD_PLACEMENTS = f"""(
    SELECT period_label, period_month, days, parentname, price_branch_region, min(customer_type) AS customer_type,
           {_TFA_SUMS}
    FROM {PERIOD_ROWS} WHERE {PLACEMENT} GROUP BY ALL
)"""

TFA_GL_COSTS = f"""
SELECT period_label, period_month, gl_code, count(DISTINCT parentname) AS customer_count, {_TFA_SUMS},
       {ratio(f"sum({GP})", "max(days)")} AS tfa_gp_per_day
FROM {PERIOD_ROWS} WHERE is_tfa GROUP BY ALL
"""

TFA_PLACEMENT_SEGMENTS = f"""
SELECT period_label, period_month,
       CASE WHEN p.tfa_gp < -2000 THEN 'MAJOR' WHEN p.tfa_gp < -500 THEN 'LARGE' ELSE 'SMALL' END AS placement_segment,
       count(DISTINCT parentname) AS customer_count, sum(tfa_revenue) AS tfa_revenue, sum(tfa_cogs) AS tfa_cogs,
       sum(p.tfa_gp) AS tfa_gp, {ratio("sum(p.tfa_gp)", "max(days)")} AS tfa_gp_per_day
FROM {_PERIOD_PLACEMENTS} p GROUP BY ALL
"""

TFA_LARGE_PLACEMENTS = f"""
SELECT period_label, period_month, parentname, customer_type, price_branch_region,
       (parentname IS NOT NULL)::BIGINT AS customer_count, tfa_revenue, tfa_cogs, tfa_gp,
       {ratio("tfa_gp", "days")} AS tfa_gp_per_day,
       NOT EXISTS (
           FROM (FROM margin_fact WHERE {PLACEMENT} AND {VALID_MONTH}) e
           WHERE e.parentname = p.parentname
             AND {month_number("p.period_month")} - {month_number("e.period_month")} BETWEEN 1 AND 12
       ) AS is_new_customer
FROM {_PERIOD_PLACEMENTS} p
WHERE tfa_gp < -500
QUALIFY row_number() OVER (PARTITION BY period_label ORDER BY tfa_gp, parentname, price_branch_region) <= 20
"""

TFA_ANALYSIS = f"""
SELECT record_type, period_label, period_month, gl_code, placement_segment, parentname AS customer, customer_type,
       price_branch_region AS region, customer_count, tfa_revenue, tfa_cogs, tfa_gp, tfa_gp_per_day, is_new_customer
FROM (
    SELECT 'GL_CATEGORY' AS record_type, * FROM ({TFA_GL_COSTS})
    UNION ALL BY NAME SELECT 'PLACEMENT_SEGMENT' AS record_type, * FROM ({TFA_PLACEMENT_SEGMENTS})
    UNION ALL BY NAME SELECT 'LARGE_PLACEMENT' AS record_type, * FROM ({TFA_LARGE_PLACEMENTS})
)
ORDER BY record_type, period_label, tfa_gp, gl_code, placement_segment, customer, customer_type, region
"""


def _realization_sql(record_type: str, *keys: str) -> str:
    rank = f"row_number() OVER (PARTITION BY period_label ORDER BY {', '.join(['gp_opportunity DESC', *keys])})"
    return f"""
    SELECT '{record_type}' AS record_type, * EXCLUDE (cost),
           {pct("actual_revenue", "suggested_revenue")} AS realization_pct,
           {pct("actual_gp", "actual_revenue")} AS actual_margin_pct,
           {pct("suggested_revenue - cost", "suggested_revenue")} AS suggested_margin_pct,
           {pct("gp_opportunity", "suggested_revenue")} AS pct_revenue_left_on_table,
           {rank if keys else "NULL::BIGINT"} AS rank_by_opportunity
    FROM (
        SELECT {", ".join(["period_label", "period_month", *keys])},
               sum(sales_amt) AS actual_revenue, sum(suggested_amt) AS suggested_revenue, sum({GP}) AS actual_gp,
               sum(greatest(suggested_amt - sales_amt, 0)) AS gp_opportunity, sum(cogs_amt) AS cost
        FROM {PERIOD_ROWS} WHERE {LIST_PRICED} GROUP BY ALL
    )
    QUALIFY {rank} <= 20"""


REALIZATION_SUMMARY = _realization_sql("SUMMARY")
REALIZATION_PRODUCTS = _realization_sql("PRODUCT", "item_sn2", "master2")
REALIZATION_CUSTOMERS = _realization_sql(
    "CUSTOMER", "parentname", "customer_type", "customer_tier", "price_branch_region"
)

PRICE_REALIZATION = f"""
SELECT record_type, period_label, period_month, item_sn2, master2, parentname AS customer, customer_type, customer_tier,
       price_branch_region AS region, COLUMNS('revenue|gp|pct|rank')
FROM (({REALIZATION_SUMMARY}) UNION ALL BY NAME ({REALIZATION_PRODUCTS}) UNION ALL BY NAME ({REALIZATION_CUSTOMERS}))
ORDER BY record_type, period_label, rank_by_opportunity
"""

BRIDGE_CHANNEL_EFFECTS = f"""
WITH monthly AS (
    SELECT period_label, customer_type, {ratio("revenue", "whole", 9)} AS w, {pct("gp", "revenue", 9)} AS m
    FROM (
        SELECT *, sum(revenue) OVER (PARTITION BY period_label) AS whole
        FROM (SELECT period_label, customer_type, {_MONEY_SUMS} FROM {PERIOD_ROWS} WHERE {CORE} GROUP BY ALL)
    )
), channels AS (
    SELECT coalesce(a.customer_type, b.customer_type) AS channel, coalesce(a.w, 0) AS w0, coalesce(b.w, 0) AS w1,
           coalesce(a.m, b.m) AS m0, coalesce(b.m, a.m) AS m1
    FROM (FROM monthly WHERE period_label = 'COMPARISON') a
    FULL JOIN (FROM monthly WHERE period_label = 'CURRENT') b ON a.customer_type IS NOT DISTINCT FROM b.customer_type
)
SELECT *, coalesce((w1 - w0) * m0, 0) AS mix_pp, coalesce(w0 * (m1 - m0), 0) AS rate_pp FROM channels
"""

MARGIN_BRIDGE = f"""
WITH months AS (
    SELECT period_label, {pct("gp", "revenue")} AS margin, {pct("tfa_gp", "revenue", 9)} AS drag
    FROM (SELECT period_label, {_MONEY_SUMS}, {_SCOPED_SUMS} FROM {PERIOD_ROWS} GROUP BY ALL)
), parts AS (
    SELECT (SELECT margin FROM months WHERE period_label = 'COMPARISON') AS opening,
           (SELECT margin FROM months WHERE period_label = 'CURRENT') AS closing,
           (SELECT round(sum(if(period_label = 'CURRENT', drag, -drag)), 2) FROM months) AS tfa,
           round(coalesce(sum(mix_pp), 0), 2) AS mix, round(coalesce(sum(rate_pp), 0), 2) AS rate
    FROM ({BRIDGE_CHANNEL_EFFECTS})
)
SELECT step::BIGINT AS step, bridge_component,
       if(step IN (1, 6) OR is_whole, amount, NULL) AS bridge_value_pp,
       if(step IN (1, 6), 'TOTAL', 'DRIVER') AS bridge_category
FROM (
    SELECT unnest([1, 2, 3, 4, 5, 6]) AS step,
           unnest(['Comparison margin', 'Channel mix', 'Within-channel rate', 'TFA impact change',
                   'Interaction / other', 'Current margin']) AS bridge_component,
           unnest([opening, mix, rate, tfa, closing - opening - mix - rate - tfa, closing]) AS amount,
           opening + closing IS NOT NULL AS is_whole
    FROM parts
)
ORDER BY step
"""

PUBLISHED_BRIDGE_VIEW = MARGIN_BRIDGE

TFA_CONVERSION_STATUS = f"""
SELECT customer, region, round(-tfa_gp) AS placement_cost, now AS current_revenue,
       coalesce({pct("profit", "now")}, 0) AS current_margin_pct, earlier AS prior_revenue,
       CASE WHEN earlier_rows = 0 THEN 'New Account' WHEN now = 0 THEN 'No Revenue Yet'
            WHEN now > earlier THEN 'Growing' ELSE 'Flat / Declining' END AS revenue_status
FROM (
    SELECT p.parentname AS customer, p.price_branch_region AS region, p.tfa_gp,
           coalesce(sum(sales_amt) FILTER (f.period_label = 'CURRENT'), 0) AS now,
           sum({GP}) FILTER (f.period_label = 'CURRENT') AS profit,
           coalesce(sum(sales_amt) FILTER (f.period_label = 'COMPARISON'), 0) AS earlier,
           count(*) FILTER (f.period_label = 'COMPARISON') AS earlier_rows
    FROM {_PERIOD_PLACEMENTS} p LEFT JOIN (FROM {PERIOD_ROWS} WHERE {CORE}) f USING (parentname)
    WHERE p.period_label = 'CURRENT' AND p.tfa_gp < -500
    GROUP BY ALL
)
ORDER BY tfa_gp, customer, region
"""

ACCOUNT_HISTORY = f"""
SELECT {_ACCOUNT_MONTH_TOTALS}
FROM margin_fact f WHERE {GOODS} AND period_month >= '2025-09' AND contains(upper(parentname), 'LUMBER')
GROUP BY ALL ORDER BY period_month DESC, revenue DESC, {_CUSTOMER_COLUMNS}, region
"""


def _top_customers_sql(rows: str, limit: int) -> str:
    return f"""
    SELECT {_CUSTOMER_TOTALS}, count(DISTINCT item_sn2) AS distinct_products
    FROM margin_fact WHERE {CORE} AND {rows} GROUP BY ALL ORDER BY revenue DESC, {_CUSTOMER_COLUMNS}, region LIMIT {limit}"""


TOP_CUSTOMERS = _top_customers_sql(f"period_month = {CURRENT}", 20)
TOP_CUSTOMERS_FILTERED = _top_customers_sql(
    "period_month = '2026-01' AND upper(price_branch_region) = 'LAKES' AND upper(customer_type) = 'INDUSTRIAL'",
    100,
)


def _top_products_sql(rows: str, limit: int) -> str:
    return f"""
    SELECT {_PRODUCT_TOTALS} FROM margin_fact WHERE {ORDER} AND {rows}
    GROUP BY ALL ORDER BY revenue DESC, {_PRODUCT} LIMIT {limit}"""


def product_search_predicate(search: str) -> str:
    predicates = (
        f"upper({name}) LIKE '%' || upper({search}) || '%'"
        for name in ("item_sn2", "item_name", "master2")
    )
    return f"({' OR '.join(predicates)})"


PRODUCT_PERFORMANCE = _top_products_sql(f"period_month = {CURRENT}", 20)
PRODUCT_PERFORMANCE_SEARCH = _top_products_sql(
    "period_month = '2025-10' AND " + product_search_predicate("'coil'"), 50
)


def _top_n_per_request_sql(
    report: str, totals: str, rows: str, keys: str, max_limit: int
) -> str:
    return f"""
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY revenue DESC, {keys}) AS place,
           * EXCLUDE (request_id, row_limit)
    FROM (
        SELECT request_id, row_limit, {totals}
        FROM (SELECT * REPLACE (coalesce(nullif(period_month, ''), {CURRENT}) AS period_month) FROM report_requests)
        JOIN margin_fact USING (period_month)
        WHERE report_name = '{report}' AND {rows}
        GROUP BY ALL
    )
    QUALIFY place <= least(greatest(coalesce(row_limit, 20), 1), {max_limit})"""


TOP_CUSTOMERS_REQUESTS = _top_n_per_request_sql(
    "top_customers",
    f"{_CUSTOMER_TOTALS}, count(DISTINCT item_sn2) AS distinct_products",
    f"""{CORE} AND (coalesce(region_name, '') = '' OR upper(region_name) = upper(price_branch_region))
        AND (coalesce(channel_name, '') = '' OR upper(channel_name) = upper(customer_type))""",
    f"{_CUSTOMER_COLUMNS}, region",
    100,
)

PRODUCT_PERFORMANCE_REQUESTS = _top_n_per_request_sql(
    "product_performance",
    _PRODUCT_TOTALS,
    f"{ORDER} AND (coalesce(product_search, '') = '' OR {product_search_predicate('product_search')})",
    _PRODUCT,
    50,
)

_REQUESTED_CUTOFF = "strftime(DATE '2026-03-01' - to_months(least(greatest(coalesce(month_count, 6), 1), 24)), '%Y-%m')"

ACCOUNT_HISTORY_REQUESTS = f"""
SELECT request_id, {_ACCOUNT_MONTH_TOTALS}
FROM report_requests JOIN margin_fact f
  ON f.period_month >= {_REQUESTED_CUTOFF} AND upper(parentname) LIKE '%' || upper(account_name) || '%'
WHERE report_name = 'account_history' AND {GOODS}
GROUP BY ALL
"""

MARGIN_HISTORY_REQUESTS = f"""
SELECT request_id, m.* FROM report_requests JOIN ({MONTHLY_MARGIN}) m ON m.period_month >= {_REQUESTED_CUTOFF}
WHERE report_name = 'margin_history'
"""

SUBGROUP_PERFORMANCE_REQUESTS = f"""
SELECT request_id, s.*
FROM report_requests JOIN ({_SUBGROUPS}) s ON coalesce(channel_name, '') = '' OR upper(channel_name) = upper(channel)
WHERE report_name = 'subgroup_performance'
"""

PUBLISH_REPORT_VIEWS = f"""
SELECT view_name, coalesce(control_total, 0) AS control_total
FROM (
    SELECT sum(sales_amt) AS v_margin_summary, sum(sales_amt) FILTER ({CORE}) AS v_channel_margin,
           sum({GP}) FILTER ({CORE}) AS v_regional_margin, sum({GP}) FILTER (is_tfa) AS v_tfa_detail,
           sum(sales_amt) FILTER ({LIST_PRICED}) AS v_price_realization,
           {pct(f"sum({GP})", "sum(sales_amt)")} AS v_margin_bridge
    FROM margin_fact WHERE period_month = {CURRENT}
) UNPIVOT INCLUDE NULLS (control_total FOR view_name IN (COLUMNS(*)))
"""

SQL_WITH_BOUND_VALUES = f"""
SELECT parentname, gl_code, count(*) AS row_count, sum(sales_amt) AS revenue, sum({GP}) AS gp
FROM margin_fact
WHERE strpos(parentname, 'Builders'' Co-op') > 0 AND txn_date BETWEEN '2024-02-01' AND '2026-02-28' AND sales_amt >= 100
GROUP BY ALL
"""
