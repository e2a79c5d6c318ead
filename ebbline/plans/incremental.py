"""Update the customer activity table incrementally, without reprocessing earlier loads.

The cutoff only moves forward, so an order line older than the lookback never changes period again. The state
compacts such lines into one partial aggregate per customer and quarter of the year. Newer lines keep their exact
timestamp, with one partial aggregate per customer and timestamp, until they leave the lookback window. State size
therefore scales with the number of customers and two churn periods of invoices, not with the full history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ebbline.config import CHURN_DAYS
from ebbline.functions.temporal import timestamp_ntz_literal
from ebbline.operators.activity import (
    to_partial_aggregates,
    activity_from_partial_aggregates,
    merge_partial_aggregates,
)
from ebbline.operators.anchors import Anchors, compute_anchors
from ebbline.operators.cleaning import clean_orders
from ebbline.sinks.batch_tables import BatchTable
from ebbline.storage import join_path

_PARTIAL_AGGREGATE_SCHEMA = "customer_id long, first_date timestamp_ntz, invoice_date timestamp_ntz, lines long, sales_amount double"
_ACTIVITY_SCHEMA = """
    customer_id long, first_purchase timestamp_ntz, last_purchase timestamp_ntz,
    frequency_lifetime long, monetary_lifetime double, frequency_recent long, monetary_recent double,
    share_Q1 double, share_Q2 double, share_Q3 double, share_Q4 double,
    frequency_future long, monetary_future double, recency long, days_since_first_purchase long,
    avg_order_value_lifetime double, avg_order_value_recent double, is_weekly_buyer int, churned int
"""


class CustomerRefresh:
    """Maintains the state and customer tables in ``base_dir``, with separate tables per ``churn_days`` value."""

    def __init__(
        self, spark: SparkSession, base_dir: str, churn_days: int = CHURN_DAYS
    ) -> None:
        self.churn_days = churn_days
        self.state = BatchTable(
            spark,
            join_path(base_dir, f"bundles-{churn_days}d"),
            _PARTIAL_AGGREGATE_SCHEMA,
        )
        self.customers = BatchTable(
            spark,
            join_path(base_dir, f"customer_activity-{churn_days}d"),
            _ACTIVITY_SCHEMA,
        )

    def finished_loads(self) -> list[str]:
        """Return the names of the loads committed to the customer table."""
        return [commit.label for commit in self.customers.commits()]

    def merge(self, load_name: str, orders: DataFrame) -> bool:
        """Merge a load of raw order lines and refresh the table. Return False if the load was already merged."""
        state_commits = self.state.commits()
        if state_commits and not self.customers.has(state_commits[-1].number):
            self._refresh(
                state_commits[-1].number,
                state_commits[-1].label,
                self._anchors(self.state.read()),
            )
        if any(commit.label == load_name for commit in state_commits):
            return False
        partial_aggregates = self.state.read().unionByName(
            to_partial_aggregates(clean_orders(orders))
        )
        anchors = self._anchors(partial_aggregates)
        self.state.replace(
            _compact_partial_aggregates(partial_aggregates, anchors),
            len(state_commits),
            load_name,
        )
        self._refresh(len(state_commits), load_name, anchors)
        self.state.clear_own_expired()
        self.customers.clear_own_expired()
        return True

    def _anchors(self, partial_aggregates: DataFrame) -> Anchors:
        return compute_anchors(partial_aggregates, self.churn_days, allow_empty=True)

    def _refresh(self, batch_id: int, load_name: str, anchors: Anchors) -> None:
        self.customers.replace(
            activity_from_partial_aggregates(self.state.read(), anchors),
            batch_id,
            load_name,
        )


def _compact_partial_aggregates(
    partial_aggregates: DataFrame, anchors: Anchors
) -> DataFrame:
    invoice_date = col("invoice_date")
    return merge_partial_aggregates(
        partial_aggregates,
        stretch=when(
            invoice_date >= timestamp_ntz_literal(anchors.lookback), invoice_date
        ),
    )
