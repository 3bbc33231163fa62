"""Shared fragments for the DuckDB queries in the ``sql`` modules, which tests use to cross-check the Spark queries."""

from __future__ import annotations

CORE = "(NOT is_tfa AND NOT is_service AND NOT is_period_crossover)"
GOODS = "(NOT is_tfa AND NOT is_service)"
ORDER = f"({CORE} AND sales_amt > 0)"
UNIT_PRICED = f"({ORDER} AND item_sn2 IS NOT NULL AND sales_qty > 0)"
LIST_PRICED = f"({ORDER} AND suggested_amt > 0)"
PLACEMENT = "(is_tfa AND gl_code = 'FASTENER TOOLS')"
VALID_MONTH = "regexp_full_match(period_month, '[0-9]{4}-(0[1-9]|1[0-2])')"
GP = "(sales_amt - cogs_amt)"
CURRENT = "(SELECT current_period FROM report_control)"
COMPARISON = "(SELECT comparison_period FROM report_control)"

# Rows for the current and comparison months, with each period's label and number of selling days.
PERIOD_ROWS = """(
    SELECT *, count(DISTINCT txn_date) OVER (PARTITION BY period_label) AS days
    FROM margin_fact JOIN (
        SELECT 'CURRENT' AS period_label, current_period AS period_month FROM report_control
        UNION ALL SELECT 'COMPARISON', comparison_period FROM report_control
    ) USING (period_month)
)"""

LATEST_CHANGES = """(
    SELECT * FROM ledger_changes QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY change_id DESC) = 1
)"""

# Correlated subquery for the suggested price as of the transaction date. The ledger row must be aliased as "line".
EFFECTIVE_PRICE = """(
    SELECT unit_price FROM price_list WHERE product_id = line.product_id AND effective_from <= line.txn_date
    ORDER BY effective_from DESC, price_id DESC LIMIT 1
)"""


def ratio(numerator: str, denominator: str, places: int = 2, factor: int = 1) -> str:
    """Build SQL for an exact ratio using integer division on cents, because DuckDB divides decimals as doubles."""
    dividend, divisor = (
        f"(({amount})::DECIMAL(34, 2) * 100)::HUGEINT"
        for amount in (numerator, denominator)
    )
    quotient = f"(2 * abs({dividend}) * {factor * 10**places} + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    return f"((sign({dividend}) * sign({divisor}) * ({quotient}))::DECIMAL(26, 0) * {10**-places:.{places}f})"


def pct(numerator: str, denominator: str, places: int = 2) -> str:
    return ratio(numerator, denominator, places, factor=100)


def raw_pct(numerator: str, denominator: str) -> str:
    return f"(100 * ({numerator})::DOUBLE / nullif({denominator}, 0))"


def month_number(month: str = "period_month") -> str:
    number = f"try_cast({month}[1:4] AS INT) * 12 + try_cast({month}[6:7] AS INT) - 1"
    return f"if({VALID_MONTH.replace('period_month', month)}, {number}, NULL)"


def normalize_text(text: str) -> str:
    lowered = (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    return f"trim(regexp_replace({lowered}, ' +', ' ', 'g'), ' ')"


def normalize_name(name: str) -> str:
    return f"nullif({normalize_text(name)}, '')"
