"""Header aliases and type casting shared by the CSV and workbook readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from ebbline.functions.columns import evaluate_once, reused
from ebbline.functions.parsing import parse_id, parse_number, parse_time
from ebbline.operators.cleaning import STANDARD_NAMES, derive_sales_amount

ORDER_FIELDS = (*STANDARD_NAMES.values(), "sales_amount")

# A header may use either a column's export name or its standard name.
HEADER_ALIASES = {**STANDARD_NAMES, **{name: name for name in ORDER_FIELDS}}


def cast_order_fields(
    raw_df: DataFrame, native_timestamp: Column | None = None
) -> DataFrame:
    """Cast the string order fields of ``raw_df`` to their target types, keeping ``file_name``.

    The amount comes from the file when ``has_amount`` is true, and is otherwise quantity times unit price.
    ``native_timestamp`` supplies timestamps that the file did not store as text.
    """
    parsed_columns = dict(_parsed_fields())
    if native_timestamp is not None:
        parsed_columns["invoice_date"] = coalesce(
            native_timestamp, parsed_columns["invoice_date"]
        )
    typed_df = raw_df.select(
        *[name for name in raw_df.columns if name not in parsed_columns],
        evaluate_once(**parsed_columns),
    )
    amount = when(col("has_amount"), col("sales_amount")).otherwise(
        col("quantity") * col("unit_price")
    )
    return derive_sales_amount(typed_df.withColumn("sales_amount", amount)).select(
        "file_name", *ORDER_FIELDS
    )


@reused
def _parsed_fields() -> dict[str, Column]:
    parsers = {"invoice_date": parse_time, "customer_id": parse_id}
    parsers |= dict.fromkeys(["quantity", "unit_price", "sales_amount"], parse_number)
    return {name: parse(col(name)) for name, parse in parsers.items()}
