"""Load orders from the first available source, in priority order: API, CSV files, workbooks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ebbline.errors import NoSourceError
from ebbline.operators.cleaning import TRANSACTION_COLUMNS, clean_orders
from ebbline.sinks.reports import (
    API_SNAPSHOT,
    PULL_AUDIT,
    UNREADABLE_WORKBOOKS,
    snapshot_orders,
    clear_stale_source_reports,
    write_report,
)
from ebbline.sources.api_client import ApiSettings, pull_responses
from ebbline.sources.api_pages import ParsedPulls
from ebbline.sources.csv_files import read_order_files
from ebbline.sources.csv_folder import read_csv_folder
from ebbline.sources.folders import read_folder
from ebbline.sources.workbooks import read_workbooks
from ebbline.storage import exists, stage

Source = DataFrame | Callable[[], DataFrame] | None


@dataclass(frozen=True)
class OrderSources:
    """Order inputs: logged API responses, and DataFrames of ``file_name`` and ``file_bytes``.

    A disabled source is None. A callable source is evaluated lazily, only when the loader tries that source.
    """

    api_responses: Source = None
    csv_files: Source = None
    workbooks: Source = None
    api: ApiSettings = ApiSettings()

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str | None = None,
        api: ApiSettings = ApiSettings(),
    ) -> OrderSources:
        """Create lazy sources for the files in a landing directory and, if enabled, a new API pull."""
        has_folder = folder is not None and exists(spark, folder)
        return cls(
            api_responses=partial(pull_responses, spark, api) if api.enabled else None,
            csv_files=partial(read_csv_folder, spark, folder) if has_folder else None,
            workbooks=(
                partial(read_folder, spark, folder, "*.xlsx") if has_folder else None
            ),
            api=api,
        )


class LoadedOrders(NamedTuple):
    """Typed but uncleaned order lines and their source: ``api``, ``csv`` or ``xlsx``."""

    source: str
    orders: DataFrame

    def stored(self) -> LoadedOrders:
        """Select customer, timestamp and amount, and stage them for reuse. API orders are already staged."""
        projected_df = self.orders.select(*TRANSACTION_COLUMNS)
        return LoadedOrders(
            self.source, projected_df if self.source == "api" else stage(projected_df)
        )


def load_orders(sources: OrderSources, output_dir: str) -> LoadedOrders:
    """Load all orders from the first usable source; sources are never combined.

    The API is usable if it returned at least one record, and a file source if it has at least one file. The API
    snapshot and audit, or the list of unreadable workbooks, are written to ``output_dir``. Reports from an earlier
    run are overwritten even if their source is not used in this run.
    """
    loaded, written_reports = None, []
    if (responses_df := _resolve_nonempty_source(sources.api_responses)) is not None:
        pulls = ParsedPulls.of(
            responses_df, sources.api.date_field, sources.api.max_pages
        )
        orders_df = stage(pulls.orders())
        snapshot_orders(clean_orders(orders_df), pulls.audit(), output_dir)
        loaded = None if orders_df.isEmpty() else LoadedOrders("api", orders_df)
        written_reports = [API_SNAPSHOT, PULL_AUDIT]
    if (
        loaded is None
        and (files_df := _resolve_nonempty_source(sources.csv_files)) is not None
    ):
        loaded = LoadedOrders("csv", read_order_files(files_df))
    if (
        loaded is None
        and (files_df := _resolve_nonempty_source(sources.workbooks)) is not None
    ):
        orders_df, unreadable_df = read_workbooks(files_df)
        write_report(unreadable_df, output_dir, UNREADABLE_WORKBOOKS)
        loaded = LoadedOrders("xlsx", orders_df)
        written_reports = [*written_reports, UNREADABLE_WORKBOOKS]
    if loaded is None:
        raise NoSourceError(
            "no orders found: the API is off or gave nothing, and there is no CSV file or workbook"
        )
    clear_stale_source_reports(loaded.orders.sparkSession, output_dir, written_reports)
    return loaded


def _resolve_nonempty_source(source: Source) -> DataFrame | None:
    df = source() if callable(source) else source
    return None if df is None or df.isEmpty() else df
