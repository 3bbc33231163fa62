"""Declared schemas for all input tables. All columns are nullable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
DAY = DateType()
FLAG = BooleanType()
AMOUNT = DecimalType(18, 2)
TIMESTAMP_NTZ = TimestampNTZType()


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Business attributes of a sales line, excluding lineage columns.
BUSINESS_COLUMNS = {
    "period_month": TEXT,
    "txn_date": DAY,
    "parentname": TEXT,
    "customer_type": TEXT,
    "customer_subtype": TEXT,
    "customer_tier": TEXT,
    "price_branch_region": TEXT,
    "item_sn2": TEXT,
    "item_name": TEXT,
    "master2": TEXT,
    "gl_code": TEXT,
    "sales_amt": AMOUNT,
    "cogs_amt": AMOUNT,
    "sales_qty": AMOUNT,
    "suggested_amt": AMOUNT,
    "is_tfa": FLAG,
    "is_service": FLAG,
    "is_period_crossover": FLAG,
}

MARGIN_FACT = build_schema(
    line_id=ID, txn_id=ID, **BUSINESS_COLUMNS, loaded_at=TIMESTAMP_NTZ
)

REPORT_CONTROL = build_schema(
    current_period=TEXT,
    comparison_period=TEXT,
    report_recipients=TEXT,
    is_active=FLAG,
    send_on_weekends=FLAG,
    last_updated_at=TIMESTAMP_NTZ,
)

REPORT_REQUESTS = build_schema(
    request_id=ID,
    report_name=TEXT,
    month_count=IntegerType(),
    row_limit=IntegerType(),
    period_month=TEXT,
    region_name=TEXT,
    channel_name=TEXT,
    account_name=TEXT,
    product_search=TEXT,
)

LEDGER_CHANGES = build_schema(
    change_id=ID,
    change_type=TEXT,
    line_id=ID,
    txn_id=ID,
    period_month=TEXT,
    txn_date=DAY,
    account_id=ID,
    product_id=ID,
    branch_id=ID,
    agreement_id=ID,
    sales_amt=AMOUNT,
    cogs_amt=AMOUNT,
    sales_qty=AMOUNT,
    changed_at=TIMESTAMP_NTZ,
)

FACT_EXTRACT = build_schema(record_id=ID, file_name=TEXT, payload=TEXT)

CUSTOMER_ACCOUNTS = build_schema(
    account_id=ID,
    parent_account_id=ID,
    account_name=TEXT,
    customer_type=TEXT,
    customer_subtype=TEXT,
    customer_tier=TEXT,
    payer_ref=TEXT,
)

PRODUCT_CATALOG = build_schema(
    product_id=ID,
    item_sn2=TEXT,
    item_name=TEXT,
    master2=TEXT,
    gl_code=TEXT,
    is_service=FLAG,
)

PRICE_LIST = build_schema(
    price_id=ID, product_id=ID, effective_from=DAY, unit_price=AMOUNT
)

TOOL_AGREEMENTS = build_schema(
    agreement_id=ID,
    parentname=TEXT,
    start_date=DAY,
    end_date=DAY,
    monthly_commitment=AMOUNT,
)

BRANCHES = build_schema(branch_id=ID, branch_name=TEXT, price_branch_region=TEXT)

SCHEMAS = {
    "margin_fact": MARGIN_FACT,
    "report_control": REPORT_CONTROL,
    "report_requests": REPORT_REQUESTS,
    "ledger_changes": LEDGER_CHANGES,
    "fact_extract": FACT_EXTRACT,
    "customer_accounts": CUSTOMER_ACCOUNTS,
    "product_catalog": PRODUCT_CATALOG,
    "price_list": PRICE_LIST,
    "tool_agreements": TOOL_AGREEMENTS,
    "branches": BRANCHES,
}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as empty and prunes from joins and unions."""
    return spark.range(1).limit(0).select().to(schema)


def find_schema_mismatches(schema: StructType, declared: StructType) -> list[str]:
    """Return a message for each declared column that is missing from ``schema`` or has the wrong type."""
    actual_types = {field.name.lower(): field.dataType for field in schema}
    mismatches = []
    for field in declared:
        if field.name not in actual_types:
            mismatches.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            mismatches.append(
                f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    return mismatches


def enforce_schema(df: DataFrame, declared: StructType, table: str) -> DataFrame:
    """Project ``df`` onto the declared schema, dropping extra columns and raising on missing columns or wrong types.

    Columns are never cast, because monetary values that arrive as doubles have already lost precision.
    """
    if mismatches := find_schema_mismatches(df.schema, declared):
        raise SchemaMismatch(
            f"{table} does not match its declared schema: {'; '.join(mismatches)}"
        )
    return df if df.columns == declared.names else df.to(declared)
