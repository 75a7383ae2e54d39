"""A ready configuration for the retail deliveries the loader was first written for.

Three tables: articles, sales receipts and receipt lines.  Column names are the columns to
load; the types are the target types of each column.
"""

from __future__ import annotations

from landfall.config import INSERT, TableSpec

# Target column types of the retail tables, in their standard file order.
RETAIL_COLUMN_TYPES = {
    "ARTICLE": {
        "ARTICLE_ID": "decimal(18,0)",
        "DESCRIPTION": "string",
        "EAN": "decimal(13,0)",
        "PRODUCT_GROUP": "decimal(9,0)",
        "PRODUCT_GROUP_DESC": "string",
        "SUBPRODUCT_GROUP": "decimal(9,0)",
        "QUANTITY_UNIT": "string",
        "BASE_SALES_PRICE": "decimal(12,2)",
        "PURCHASE_PRICE": "decimal(12,2)",
        "DISTRIBUTION_COST": "decimal(12,2)",
        "TMP_OLD_NR": "decimal(18,0)",
    },
    "SALES": {
        "SALES_ID": "decimal(18,0)",
        "SALES_DATE": "date",
        "SALES_TIMESTAMP": "timestamp_ntz",
        "PRICE": "decimal(12,2)",
        "MONEY_GIVEN": "decimal(12,2)",
        "RETURNED_CHANGE": "decimal(12,2)",
        "LOYALTY_ID": "decimal(18,0)",
        "MARKET_ID": "decimal(9,0)",
        "TERMINAL_ID": "decimal(9,0)",
        "EMPLOYEE_ID": "decimal(9,0)",
        "TERMINAL_DAILY_SALES_NR": "decimal(9,0)",
    },
    "SALES_POSITIONS": {
        "SALES_ID": "decimal(18,0)",
        "POSITION_ID": "decimal(9,0)",
        "ARTICLE_ID": "decimal(18,0)",
        "AMOUNT": "decimal(12,2)",
        "PRICE": "decimal(12,2)",
        "VOUCHER_ID": "decimal(18,0)",
        "CANCELED": "string",
    },
}

# Default merge keys: the standard first column of each table.
RETAIL_KEYS = {"ARTICLE": ("ARTICLE_ID",), "SALES": ("SALES_ID",), "SALES_POSITIONS": ("SALES_ID",)}


def retail_tables(mode: str = INSERT, keys: dict[str, tuple[str, ...]] | None = None,
                  native_types: bool = False) -> dict[str, TableSpec]:
    keys = {**RETAIL_KEYS, **(keys or {})}
    out = {}
    for table, types in RETAIL_COLUMN_TYPES.items():
        if native_types and table == "SALES_POSITIONS":
            types = {**types, "CANCELED": "boolean"}
        out[table] = TableSpec(key=keys[table], mode=mode, column_types=dict(types))
    return out


def retail_columns(table: str) -> list[str]:
    return list(RETAIL_COLUMN_TYPES[table])
