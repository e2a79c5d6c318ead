"""Read orders from the first sheet of each XLSX workbook, using the first row as the header."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rint, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from ebbline.functions.parsing import parse_number
from ebbline.functions.temporal import interval_literal, timestamp_ntz_literal
from ebbline.kernels.xlsx import decode_workbooks
from ebbline.session import spread
from ebbline.sources.order_fields import HEADER_ALIASES, ORDER_FIELDS, cast_order_fields
from ebbline.storage import stage

# Excel stores timestamps as serial dates: days since this epoch.
_EXCEL_EPOCH = datetime(1899, 12, 30)
_RAW_ROW_SCHEMA = StructType(
    [
        StructField(name, StringType())
        for name in ("file_name", "problem", "invoice_day", *ORDER_FIELDS)
    ]
    + [StructField("has_amount", BooleanType())]
)


class WorkbookOrders(NamedTuple):
    """Typed rows from the readable workbooks, and the ``file_name`` and ``problem`` of each unreadable one."""

    orders: DataFrame
    unreadable: DataFrame


def read_workbooks(files_df: DataFrame) -> WorkbookOrders:
    """Decode each workbook (``file_name``, ``file_bytes``) once, on the executors.

    Files are not split across tasks; the format limits a sheet to about a million rows.
    """
    decode = partial(
        decode_workbooks,
        headings=HEADER_ALIASES,
        schema=to_arrow_schema(_RAW_ROW_SCHEMA),
    )
    raw_df = stage(
        spread(files_df.select("file_name", "file_bytes"), "file_name").mapInArrow(
            decode, _RAW_ROW_SCHEMA
        )
    )

    serial_date = parse_number(col("invoice_day"))
    is_in_range = serial_date.between(
        (datetime.min - _EXCEL_EPOCH).days, (datetime.max - _EXCEL_EPOCH).days
    )
    seconds = when(
        is_in_range, rint(serial_date * timedelta(days=1).total_seconds())
    ).cast("long")
    native_timestamp = timestamp_ntz_literal(_EXCEL_EPOCH) + seconds * interval_literal(
        timedelta(seconds=1)
    )

    is_readable = col("problem").isNull()
    return WorkbookOrders(
        orders=cast_order_fields(raw_df.where(is_readable), native_timestamp),
        unreadable=raw_df.where(~is_readable).select("file_name", "problem"),
    )
