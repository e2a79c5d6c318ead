"""Clean raw order lines: standardize column names and types, derive the sales amount and drop invalid rows.

Every step is a projection or a filter, so it runs in the same stage as the scan and supports streaming.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, when

from ebbline.errors import InvalidInputError
from ebbline.functions.numeric import filled
from ebbline.functions.parsing import parse_id, parse_number, parse_time
from ebbline.functions.temporal import to_utc_ntz
from ebbline.operators.validation import require_columns

# Maps column names in shop exports to their standard names.
STANDARD_NAMES = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}
TRANSACTION_COLUMNS = ("customer_id", "invoice_date", "sales_amount")
VALID_OUTCOME = "kept"
OUTCOMES = ("negative_amount", "no_customer", "no_date", VALID_OUTCOME)

NegativeAmounts = Literal["drop", "keep", "clip"]


def standardize_columns(orders: DataFrame) -> DataFrame:
    """Rename known export columns to their standard names, leaving other columns unchanged."""
    return orders.withColumnsRenamed(
        {old: new for old, new in STANDARD_NAMES.items() if old in orders.columns}
    )


def coerce_types(orders: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Cast customer ids to ``bigint``, invoice dates to ``timestamp_ntz`` and numeric strings to ``double``.

    Unparseable values become null. Timezone-aware timestamps are converted to UTC. ``time_formats`` lists
    Spark datetime patterns to accept in addition to the two defaults.
    """
    dtypes = dict(orders.dtypes)
    columns_to_parse = [
        name
        for name in ("quantity", "unit_price", "sales_amount")
        if dtypes.get(name) == "string"
    ]
    casts = {name: parse_number(col(name)) for name in columns_to_parse}
    if dtypes.get("customer_id", "bigint") != "bigint":
        casts["customer_id"] = parse_id(col("customer_id").cast("string"))
    invoice_date = col("invoice_date")
    invoice_date_type = dtypes.get("invoice_date")
    if invoice_date_type == "string":
        casts["invoice_date"] = parse_time(invoice_date, time_formats)
    elif invoice_date_type == "timestamp":
        casts["invoice_date"] = to_utc_ntz(invoice_date)
    elif invoice_date_type == "date":
        casts["invoice_date"] = invoice_date.cast("timestamp_ntz")
    return orders.withColumns(casts) if casts else orders


def derive_sales_amount(orders: DataFrame) -> DataFrame:
    """Derive ``sales_amount`` as quantity times unit price if the column is absent. Fill missing amounts with 0."""
    if "sales_amount" not in orders.columns:
        has_quantity_and_price = {"quantity", "unit_price"} <= set(orders.columns)
        amount = (
            col("quantity").cast("double") * col("unit_price")
            if has_quantity_and_price
            else lit(0.0)
        )
        orders = orders.withColumn("sales_amount", amount)
    # Adding 0.0 normalizes the -0.0 produced by a returned zero-price item.
    return orders.withColumn("sales_amount", filled("sales_amount") + 0.0)


def normalize_orders(orders: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Standardize column names and types and derive the sales amount, without filtering any rows."""
    renamed_df = standardize_columns(orders)
    require_columns(renamed_df, ["customer_id", "invoice_date"], "the orders")
    return derive_sales_amount(coerce_types(renamed_df, time_formats))


def validation_outcome() -> Column:
    """Return the first rejection reason for a normalized order line, or ``kept`` if it is valid."""
    return (
        when(col("sales_amount") < 0, "negative_amount")
        .when(col("customer_id").isNull(), "no_customer")
        .when(col("invoice_date").isNull(), "no_date")
        .otherwise(VALID_OUTCOME)
    )


def is_valid_transaction(negatives: NegativeAmounts = "drop") -> Column:
    """Return a predicate for normalized order lines that pass validation."""
    if negatives not in get_args(NegativeAmounts):
        raise InvalidInputError(
            f"negatives must be one of {get_args(NegativeAmounts)}, not {negatives!r}"
        )
    has_required_fields = (
        col("customer_id").isNotNull() & col("invoice_date").isNotNull()
    )
    return (
        has_required_fields & (col("sales_amount") >= 0)
        if negatives == "drop"
        else has_required_fields
    )


def clean_orders(
    orders: DataFrame,
    negatives: NegativeAmounts = "drop",
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Return normalized order lines that have a customer id and a date. Duplicates are preserved.

    ``negatives`` controls refund handling: ``drop`` the line, ``keep`` it, or ``clip`` its amount to 0.
    """
    transactions = normalize_orders(orders, time_formats).filter(
        is_valid_transaction(negatives)
    )
    if negatives == "clip":
        return transactions.withColumn(
            "sales_amount", greatest("sales_amount", lit(0.0))
        )
    return transactions
