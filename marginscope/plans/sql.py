"""DuckDB reference SQL for the results of the saved batch jobs."""

from marginscope.analytics.sql.firms import ACCOUNT_TOP_PARENT
from marginscope.functions.sql import (
    COMPARISON,
    CURRENT,
    GOODS,
    GP,
    LATEST_CHANGES,
    EFFECTIVE_PRICE,
    normalize_text,
)
from marginscope.reports import sql as reports

MATERIALIZE_FACT = f"""
SELECT line_id, txn_id, period_month, txn_date, parentname, customer_type, customer_subtype, customer_tier,
       price_branch_region, item_sn2, item_name, master2, gl_code, sales_amt, cogs_amt, sales_qty,
       round(sales_qty::DECIMAL(20, 2) * unit_price, 2) AS suggested_amt, agreement_id IS NOT NULL AS is_tfa,
       is_service, strftime(txn_date, '%Y-%m') <> period_month AS is_period_crossover
FROM (SELECT *, {EFFECTIVE_PRICE} AS unit_price FROM {LATEST_CHANGES} line WHERE change_type <> 'D')
LEFT JOIN customer_accounts USING (account_id)
LEFT JOIN ({ACCOUNT_TOP_PARENT}) USING (account_id)
LEFT JOIN product_catalog USING (product_id)
LEFT JOIN branches USING (branch_id)
"""

MERGE_FACT_CHANGES = f"""
SELECT period_month,
       count(*) FILTER (fate <> 'added') AS rows_before, count(*) FILTER (fate = 'removed') AS rows_removed,
       count(*) FILTER (fate = 'added') AS rows_added, count(*) FILTER (fate <> 'removed') AS rows_after,
       sum(sales_amt) FILTER (fate <> 'removed') AS revenue, sum({GP}) FILTER (fate <> 'removed') AS gp
FROM (
    SELECT period_month, sales_amt, cogs_amt,
           if(line_id IN (SELECT line_id FROM ledger_changes), 'removed', 'kept') AS fate
    FROM margin_fact
    UNION ALL SELECT period_month, sales_amt, cogs_amt, 'added' FROM {LATEST_CHANGES} WHERE change_type <> 'D'
)
GROUP BY ALL
"""

REMOVE_REPEATED_LINES = """
SELECT period_month, count(*) FILTER (kept) AS kept_rows, count(*) FILTER (NOT kept) AS removed_rows,
       coalesce(sum(sales_amt) FILTER (kept), 0) AS kept_revenue,
       coalesce(sum(sales_amt) FILTER (NOT kept), 0) AS removed_revenue
FROM (
    SELECT *, row_number() OVER newest_first = 1 AS kept FROM margin_fact
    WINDOW newest_first AS (PARTITION BY line_id ORDER BY loaded_at DESC, period_month DESC, sales_amt DESC)
)
GROUP BY ALL
"""


def _any_mismatch_sql(pattern: str, *keys: str) -> str:
    return " OR ".join(
        f"NOT regexp_full_match(record ->> '{key}', '{pattern}')" for key in keys
    )


def _cast_columns_sql(**column_types: str) -> str:
    return ", ".join(
        f"try_cast(if(status = 'LOADED', record ->> '{name.upper()}', NULL) AS {sql_type}) AS {name}"
        for name, sql_type in column_types.items()
    )


LOAD_FACT_EXTRACT = f"""
SELECT record_id, status, {_cast_columns_sql(period_month="TEXT", txn_date="DATE", parentname="TEXT", item_sn2="TEXT")},
       {_cast_columns_sql(sales_amt="DECIMAL(18, 2)", cogs_amt="DECIMAL(18, 2)", sales_qty="DECIMAL(18, 2)")},
       {_cast_columns_sql(is_tfa="BOOLEAN", is_service="BOOLEAN", is_period_crossover="BOOLEAN")}
FROM (
    SELECT *, CASE
        WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'BAD_JSON'
        WHEN {_any_mismatch_sql("[0-9]{4}-(0[1-9]|1[0-2])", "PERIOD_MONTH")} THEN 'BAD_PERIOD'
        WHEN try_cast(record ->> 'TXN_DATE' AS DATE)::TEXT IS DISTINCT FROM (record ->> 'TXN_DATE') THEN 'BAD_DATE'
        WHEN {_any_mismatch_sql("-?[0-9]{1,16}([.][0-9]{1,2})?", "SALES_AMT", "COGS_AMT", "SALES_QTY", "SUGGESTED_AMT")}
            THEN 'BAD_AMOUNT'
        WHEN {_any_mismatch_sql("true|false", "IS_TFA", "IS_SERVICE", "IS_PERIOD_CROSSOVER")} THEN 'BAD_FLAG'
        ELSE 'LOADED' END AS status
    FROM (SELECT record_id, try_cast(nullif(payload, '') AS JSON) AS record FROM fact_extract)
)
"""

_PERIOD_REPORTS = {
    "margin_summary": reports.MARGIN_SUMMARY,
    "channel_performance": reports.CHANNEL_PERFORMANCE,
    "subgroup_performance": reports.SUBGROUP_PERFORMANCE,
    "regional_performance": reports.REGIONAL_PERFORMANCE,
    "tfa_analysis": reports.TFA_ANALYSIS,
    "price_realization": reports.PRICE_REALIZATION,
    "margin_bridge": reports.MARGIN_BRIDGE,
    "tfa_conversion_status": reports.TFA_CONVERSION_STATUS,
}
_REPORT_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS report_name, count(*) AS row_count FROM ({statement})"
    for name, statement in _PERIOD_REPORTS.items()
)

NIGHTLY_REPORT_RUN = f"""
SELECT report_name, DATE '2026-03-10' AS run_date, {CURRENT} AS current_period, {COMPARISON} AS comparison_period,
       (SELECT report_recipients FROM report_control) AS report_recipients,
       (SELECT count(*) FROM margin_fact WHERE period_month IN ({CURRENT}, {COMPARISON})) AS source_rows, row_count
FROM ({_REPORT_ROW_COUNTS})
WHERE (SELECT is_active FROM report_control)
"""

ANSWER_REPORT_REQUESTS = f"""
WITH answers AS (
    SELECT request_id FROM ({reports.TOP_CUSTOMERS_REQUESTS})
    UNION ALL SELECT request_id FROM ({reports.PRODUCT_PERFORMANCE_REQUESTS})
    UNION ALL SELECT request_id FROM ({reports.ACCOUNT_HISTORY_REQUESTS})
    UNION ALL SELECT request_id FROM ({reports.MARGIN_HISTORY_REQUESTS})
    UNION ALL SELECT request_id FROM ({reports.SUBGROUP_PERFORMANCE_REQUESTS})
), sizes AS (
    FROM ({_REPORT_ROW_COUNTS}) WHERE report_name <> 'subgroup_performance'
    UNION ALL SELECT 'report_config', count(*) FROM report_control
)
SELECT request_id, report_name,
       row_count IS NOT NULL OR (report_name = 'account_history' AND account_name IS NOT NULL)
           OR report_name IN ('margin_history', 'subgroup_performance', 'top_customers', 'product_performance')
           AS accepted,
       if(accepted AND report_name IN ('margin_history', 'account_history'),
          least(greatest(coalesce(month_count, 6), 1), 24), NULL)::BIGINT AS months_used,
       CASE report_name WHEN 'top_customers' THEN least(greatest(coalesce(row_limit, 20), 1), 100)
                        WHEN 'product_performance' THEN least(greatest(coalesce(row_limit, 20), 1), 50)
       END::BIGINT AS limit_used,
       if(limit_used IS NULL, NULL, coalesce(nullif(period_month, ''), {CURRENT})) AS period_used,
       coalesce(row_count, (SELECT count(*) FROM answers WHERE answers.request_id = r.request_id)) AS answer_rows
FROM report_requests r LEFT JOIN sizes USING (report_name)
"""

REPORT_JSON_EXPORT = f"""
SELECT period_month, parentname, count(*) AS row_count, sum(sales_amt)::TEXT AS revenue, sum({GP})::TEXT AS gp,
       max(txn_date)::TEXT AS last_sale, 6::BIGINT AS key_count
FROM margin_fact WHERE {GOODS} GROUP BY period_month, parentname
"""

COMMAND_LINE_SQL = f"""
SELECT period_month, item_sn2, count(*) AS row_count, sum(sales_amt) AS revenue, sum({GP}) AS gp
FROM margin_fact WHERE period_month >= '2025-09' AND sales_amt >= 99.50 AND NOT is_tfa AND contains(item_sn2, '04')
GROUP BY ALL ORDER BY revenue DESC, period_month, item_sn2 LIMIT 50
"""

LEDGER_LINE_HISTORY = f"""
SELECT change_id, line_id, row_number() OVER line AS version, changed_at AS valid_from,
       lead(changed_at) OVER line AS valid_to,
       if(coalesce(lag(lives) OVER line, loaded_rows > 0, false),
          if(lives, 'CORRECTED', 'DELETED'), if(lives, 'CREATED', 'IGNORED')) AS action,
       revenue - coalesce(lag(revenue) OVER line, loaded_revenue, 0) AS revenue_change,
       gp - coalesce(lag(gp) OVER line, loaded_gp, 0) AS gp_change
FROM (
    SELECT DISTINCT change_id, line_id, changed_at, change_type <> 'D' AS lives,
           if(lives, coalesce(sales_amt, 0), 0) AS revenue, if(lives, coalesce({GP}, 0), 0) AS gp
    FROM ledger_changes
) LEFT JOIN (
    SELECT line_id, count(*) AS loaded_rows, sum(sales_amt) AS loaded_revenue, sum({GP}) AS loaded_gp
    FROM margin_fact GROUP BY ALL
) USING (line_id)
WINDOW line AS (PARTITION BY line_id ORDER BY change_id)
"""

_SUMMARY_INPUT_COLUMNS = "period_month, txn_date, sales_amt, cogs_amt, is_tfa, is_service, is_period_crossover"
_STAGES = [
    ("opening", "old_months"),
    ("merged", "old_months"),
    ("closed", "old_months"),
    ("closed", "new_months"),
]
_STAGE_SUMMARIES = " UNION ALL ".join(
    f"""SELECT {stage}::BIGINT AS stage, * EXCLUDE (revenue_per_day, gp_per_day, core_gp_per_day)
    FROM (WITH margin_fact AS (FROM {fact_cte}), report_control AS (FROM {control_cte}) {reports.MARGIN_SUMMARY_VIEW})"""
    for stage, (fact_cte, control_cte) in enumerate(_STAGES)
)

MONTH_CLOSE_RUN = f"""
WITH opening AS MATERIALIZED (FROM margin_fact), old_months AS MATERIALIZED (FROM report_control),
merged AS MATERIALIZED (
    SELECT {_SUMMARY_INPUT_COLUMNS} FROM opening ANTI JOIN ledger_changes USING (line_id)
    UNION ALL SELECT {_SUMMARY_INPUT_COLUMNS} FROM ({MATERIALIZE_FACT})
),
closed AS MATERIALIZED (FROM merged UNION ALL SELECT {_SUMMARY_INPUT_COLUMNS} FROM ({LOAD_FACT_EXTRACT}) WHERE status = 'LOADED'),
new_months AS (SELECT '2026-03' AS current_period, '2026-02' AS comparison_period)
{_STAGE_SUMMARIES}
"""

STANDARDIZE_FACT_SPELLINGS = rf"""
WITH spellings AS (
    SELECT column_name, stored_value, count(*) AS row_count, coalesce(sum(sales_amt), 0) AS revenue,
           regexp_replace(trim(stored_value, ' '), '-([0-9])$', '-0\1') AS month,
           {normalize_text("stored_value")} AS form
    FROM margin_fact
    UNPIVOT (stored_value FOR column_name IN (period_month, parentname, customer_type, price_branch_region, gl_code))
    GROUP BY column_name, stored_value
), standardized AS (
    SELECT column_name, stored_value, CASE
        WHEN column_name = 'period_month'
            THEN if(regexp_full_match(month, '[0-9]{{4}}-(0[1-9]|1[0-2])'), month, stored_value)
        WHEN column_name = 'customer_type' AND form IN ('construction', 'industrial', 'dealer', 'other')
            THEN upper(form)
        WHEN column_name = 'price_branch_region' AND form = 'corporate' THEN 'Corporate'
        WHEN column_name = 'gl_code' AND form = 'fastener tools' THEN 'FASTENER TOOLS'
        ELSE first(stored_value) OVER (PARTITION BY column_name, form ORDER BY row_count DESC, stored_value)
    END AS standard_value, row_count, revenue
    FROM spellings
)
SELECT *, (sum(row_count) OVER (PARTITION BY column_name, standard_value))::BIGINT AS rows_after
FROM standardized QUALIFY stored_value <> standard_value
"""

STORED_REGIONAL_PERFORMANCE = reports.REGIONAL_PERFORMANCE

STORED_TOP_CUSTOMERS = reports.TOP_CUSTOMERS_FILTERED

CHANGED_LINE_LOOKUP = (
    "FROM margin_fact WHERE line_id IN (SELECT line_id FROM ledger_changes)"
)
