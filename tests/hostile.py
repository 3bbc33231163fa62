"""Small synthetic input tables with a high rate of edge cases and invalid data.

Values are drawn from low-cardinality pools so that ties, zero sums and duplicate keys are common. The data is also
skewed: one account, one item and one parent account each cover about a third of their table's rows.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from typing import Any

from marginscope.reports import REPORT_NAMES
from marginscope.sources.schemas import BUSINESS_COLUMNS

NAMES = [
    "Big Lumber",
    "big  lumber ",
    "Big Lumbar",
    "Big Lumbers",
    "Builders' Co-op",
    "100% Pallet, LLC",
    "c\\o Straße",
    "C\\O Strase",
    "木工 😀",
    "木工 😁",
    "木工 ￠",
    'Say "when"\nand\ttab',
    "Ébène",
    "ébène",
    "x" * 700 + "a" + "y" * 700,
    "x" * 700 + "y" * 700,
    "a",
    "b",
    "",
    "  ",
]
ITEMS = [
    "COIL-1",
    "coil-1",
    "S_REW",
    "SCREW",
    "Ø-5",
    "",
    *(f"N{number}" for number in range(22)),
]
INVALID_MONTHS = [
    "",
    " ",
    "2025-13",
    "2026-2",
    "2026-01 ",
    "2026-01\n",
    "2026-00",
    "../up",
    "a=b/c",
    "é" * 300,
]
AMOUNTS = [
    "0",
    "0.01",
    "0.50",
    "-0.50",
    "2.01",
    "100",
    "-100",
    "200",
    "500",
    "500.01",
    "1000",
    "2000",
    "2500.55",
]


def make_adversarial_tables(
    seed: int, n_lines: int = 2500
) -> dict[str, list[dict[str, Any]]]:
    rng = random.Random(seed)

    def skewed_choice(pool):
        return pool[0] if rng.random() < 0.33 else rng.choice(pool)

    def inject_nulls(row: dict[str, Any], *required: str) -> dict[str, Any]:
        return {
            name: None if name not in required and rng.random() < 0.05 else value
            for name, value in row.items()
        }

    def random_date() -> date:
        return date(2026, 3, 12) - timedelta(
            days=rng.randrange(75 if rng.random() < 0.5 else 830)
        )

    def random_period_month(txn_date: date) -> str:
        posting_date = txn_date + timedelta(days=rng.choice([0] * 9 + [25]))
        return (
            rng.choice(INVALID_MONTHS)
            if rng.random() < 0.03
            else f"{posting_date:%Y-%m}"
        )

    def random_amount() -> Decimal:
        return (
            Decimal(rng.choice(AMOUNTS))
            if rng.random() < 0.7
            else Decimal(rng.randrange(1, 300_000)).scaleb(-2)
        )

    def make_customer_fields() -> dict[str, Any]:
        return {
            "customer_type": skewed_choice(
                [
                    "INDUSTRIAL",
                    "industrial",
                    "CONSTRUCTION",
                    "Construction",
                    "DEALER ",
                    "",
                ]
            ),
            "customer_subtype": rng.choice(["Framers", "Pallets"]),
            "customer_tier": rng.choice("AB"),
        }

    def make_product_fields() -> dict[str, Any]:
        return {
            "item_sn2": skewed_choice(ITEMS),
            "item_name": rng.choice(["coil nail", '5/8" blade \\ 100%']),
            "master2": rng.choice(
                [
                    "NAILS",
                    "nails",
                    "SCREWS",
                    "BLADES",
                    "ANCHORS",
                    "STAPLES",
                    "DISCS",
                    "",
                ]
            ),
            "gl_code": skewed_choice(
                ["FASTENER TOOLS", "Fastener Tools", "TOOL PARTS", "NAILS"]
            ),
            "is_service": rng.random() < 0.05,
        }

    def random_region() -> str:
        return skewed_choice(["Lakes", "LAKES", "Delta", "Corporate", "corporate", ""])

    def make_fact_row() -> dict[str, Any]:
        txn_date = random_date()
        row = {
            "line_id": rng.randrange(n_lines * 3),
            "txn_id": skewed_choice(range(n_lines // 4 + 1)),
            "period_month": random_period_month(txn_date),
            "txn_date": txn_date,
            "parentname": skewed_choice(NAMES),
            "price_branch_region": random_region(),
            **make_customer_fields(),
            **make_product_fields(),
            **{
                name: random_amount()
                for name in ("sales_amt", "cogs_amt", "suggested_amt")
            },
            "sales_qty": rng.choice([1, 1, 2, 3, 8, "0.5", 0, -1]),
            "is_tfa": rng.random() < 0.2,
            "is_period_crossover": rng.random() < 0.08,
            "loaded_at": datetime.combine(
                txn_date + timedelta(days=rng.randrange(12)), datetime.min.time()
            ),
        }
        return inject_nulls(row, "line_id", "txn_id", "loaded_at")

    def make_ledger_row(change_id: int) -> dict[str, Any]:
        txn_date = random_date()
        row = {
            "change_id": change_id,
            "change_type": rng.choice("IIUUD"),
            "line_id": rng.choice([rng.randrange(150), rng.randrange(150) << 24]),
            "txn_id": change_id,
            "period_month": random_period_month(txn_date),
            "txn_date": txn_date,
            "account_id": skewed_choice(range(70)),
            "product_id": skewed_choice(range(14)),
            "branch_id": rng.randrange(8),
            "agreement_id": rng.choice([None, None, None, 1]),
            "sales_amt": random_amount(),
            "cogs_amt": random_amount(),
            "sales_qty": rng.choice([1, 2, "0.5", "-0.5", 0]),
            "changed_at": datetime(2026, 3, rng.randrange(10, 17)),
        }
        return inject_nulls(row, "change_id", "change_type", "line_id", "changed_at")

    def make_account_row(account_id: int) -> dict[str, Any]:
        parent_id = (
            rng.choice([None, 0, 0, account_id - 1, account_id, rng.randrange(70)])
            if account_id
            else None
        )
        name = rng.choice(
            [rng.choice(NAMES), f"Site {account_id}", f"Site {account_id}"]
        )
        payer_ref = rng.choice(["", f"P{rng.randrange(90)}"])
        row = {
            "account_id": account_id,
            "parent_account_id": parent_id,
            "account_name": name,
            "payer_ref": payer_ref,
        }
        return inject_nulls(row | make_customer_fields(), "account_id")

    def make_request_row(request_id: int) -> dict[str, Any]:
        search_terms = [
            None,
            "",
            "lumber",
            "C\\O",
            "%",
            "_",
            "b_g%r",
            "' OR '1'='1",
            "COIL",
            "s_rew",
            "ø",
            "\\",
            "[a-z]+",
        ]
        return {
            "request_id": request_id,
            "report_name": rng.choice(
                [*REPORT_NAMES, *REPORT_NAMES[8:12] * 3, "Top_Customers", "../escape"]
            ),
            "month_count": rng.choice([None, -1, 0, 3, 24, 99]),
            "row_limit": rng.choice([None, -3, 0, 5, 2**31 - 1]),
            "period_month": rng.choice(
                [None, "", "2026-01", "2026-01 ", "2025-13", "never"]
            ),
            "region_name": rng.choice([None, "", "lakes", " Lakes", "CORPORATE"]),
            "channel_name": rng.choice([None, "", "Industrial", "dealer", "dealer "]),
            "account_name": rng.choice(search_terms),
            "product_search": rng.choice(search_terms),
        }

    def make_payload() -> str | None:
        record = {
            name.upper(): value
            for name, value in make_fact_row().items()
            if name in BUSINESS_COLUMNS
        }
        invalid_fields = rng.choice(
            [{}] * 6
            + [{"TXN_DATE": "2026-02-30"}, {"COGS_AMT": "1,5"}, {"IS_TFA": "Y"}]
        )
        text = json.dumps(
            record | invalid_fields, default=str, ensure_ascii=rng.random() < 0.5
        )
        return rng.choice([text] * 12 + [text[:-9], "", None, "[]"])

    fact_rows = [make_fact_row() for _ in range(n_lines)]
    duplicate_rows = rng.sample(fact_rows, n_lines // 20)
    reloaded_rows = [
        row | {"loaded_at": datetime(2026, 3, 9)}
        for row in rng.sample(fact_rows, n_lines // 20)
    ]
    changes = [
        make_ledger_row(change_id) for change_id in rng.sample(range(1 << 23), 300)
    ]
    prices = [
        {
            "product_id": rng.randrange(12),
            "effective_from": random_date().replace(day=1),
            "unit_price": random_amount(),
        }
        for _ in range(120)
    ]
    agreements = [
        {
            "parentname": skewed_choice(NAMES[:12]),
            "start_date": random_date(),
            "end_date": random_date(),
            "monthly_commitment": random_amount(),
        }
        for _ in range(40)
    ]
    return {
        "margin_fact": fact_rows + duplicate_rows + reloaded_rows,
        "report_control": [
            {
                "current_period": "2026-02",
                "comparison_period": "2025-11",
                "is_active": True,
            }
        ],
        "report_requests": [make_request_row(i) for i in range(90)],
        "ledger_changes": changes + rng.sample(changes, 30),
        "fact_extract": [
            {"record_id": i, "file_name": "day.jsonl", "payload": make_payload()}
            for i in range(150)
        ],
        "customer_accounts": [make_account_row(i) for i in range(60)],
        "product_catalog": [
            inject_nulls(make_product_fields()) | {"product_id": i} for i in range(12)
        ],
        "price_list": [
            inject_nulls(row) | {"price_id": i} for i, row in enumerate(prices)
        ],
        "tool_agreements": [
            inject_nulls(row) | {"agreement_id": i} for i, row in enumerate(agreements)
        ],
        "branches": [
            inject_nulls({"price_branch_region": random_region()}) | {"branch_id": i}
            for i in range(6)
        ],
    }
