"""Stateless streaming jobs that clean incoming order lines and CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ebbline.operators.cleaning import (
    clean_orders,
    is_valid_transaction,
    validation_outcome,
    normalize_orders,
)
from ebbline.plans.ingest import REJECTS_TABLE, TRANSACTIONS_TABLE
from ebbline.sources.csv_files import read_order_files
from ebbline.streaming.job import StreamJob


class CleanOrderStream(StreamJob):
    """Appends valid order lines to the transactions table, and invalid ones to the rejects table with a reason."""

    def transactions(self) -> DataFrame:
        """Return the valid order lines ingested so far."""
        return self.spark.read.parquet(self._path(TRANSACTIONS_TABLE))

    def rejects(self) -> DataFrame:
        """Return the order lines rejected so far, with their ``outcome``."""
        return self.spark.read.parquet(self._path(REJECTS_TABLE))

    def _writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        rejected_df = (
            normalize_orders(stream_df)
            .filter(~is_valid_transaction())
            .withColumn("outcome", validation_outcome())
        )
        return [
            self._appending(clean_orders(stream_df), TRANSACTIONS_TABLE),
            self._appending(rejected_df, REJECTS_TABLE),
        ]


class CsvIngestStream(StreamJob):
    """Appends transactions from incoming CSV files to a table, processing each file exactly once."""

    def transactions(self) -> DataFrame:
        """Return the transactions ingested so far, with their ``file_name``."""
        return self.spark.read.parquet(self._path(TRANSACTIONS_TABLE))

    def _writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        return [
            self._appending(
                clean_orders(read_order_files(stream_df)), TRANSACTIONS_TABLE
            )
        ]
