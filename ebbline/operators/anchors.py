"""Anchor timestamps that separate the feature window from the label window."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from ebbline.config import CHURN_DAYS
from ebbline.errors import EmptyInputError, InvalidInputError
from ebbline.functions.columns import alias_columns, quoted
from ebbline.functions.temporal import timestamp_ntz_literal


@dataclass(frozen=True)
class Anchors:
    """A reference time, with a cutoff one churn period before it and a lookback one period before that.

    Features use the history up to the cutoff. The label uses the future window, from the cutoff to the reference
    time. Anchors are added to query plans as literals, which avoids a join.
    """

    reference: datetime
    churn_days: int = CHURN_DAYS

    @classmethod
    def after(cls, latest_time: datetime, churn_days: int = CHURN_DAYS) -> Anchors:
        """Create anchors with a reference time one day after the latest transaction."""
        return cls(latest_time + timedelta(days=1), churn_days)

    @property
    def cutoff(self) -> datetime:
        """The inclusive end of the history window."""
        return self.reference - timedelta(days=self.churn_days)

    @property
    def lookback(self) -> datetime:
        """The inclusive start of the recent history window."""
        return self.cutoff - timedelta(days=self.churn_days)

    def shifted(self, periods: int) -> Anchors:
        """Return the anchors shifted forward by ``periods`` churn periods, or backward if negative."""
        return replace(
            self, reference=self.reference + timedelta(days=periods * self.churn_days)
        )

    def period_ends(self) -> list[datetime]:
        """Return the inclusive end timestamps of the earlier, recent and future periods."""
        return [self.lookback - timedelta(microseconds=1), self.cutoff, self.reference]

    def columns(self) -> dict[str, Column]:
        """Return the anchors as literal columns, keyed by the names that the period predicates below expect."""
        return {
            "reference_time": timestamp_ntz_literal(self.reference),
            "cutoff_time": timestamp_ntz_literal(self.cutoff),
            "lookback_time": timestamp_ntz_literal(self.lookback),
            "churn_days": lit(self.churn_days),
        }


def is_history() -> Column:
    """Return whether a transaction is at or before the cutoff."""
    return expr("invoice_date <= cutoff_time")


def is_recent() -> Column:
    """Return whether a transaction is between the lookback and the cutoff, inclusive."""
    return expr("invoice_date >= lookback_time AND invoice_date <= cutoff_time")


def is_future() -> Column:
    """Return whether a transaction is in the churn period that follows the cutoff."""
    return expr("invoice_date > cutoff_time AND invoice_date <= reference_time")


def compute_anchors(
    transactions: DataFrame,
    churn_days: int = CHURN_DAYS,
    time_column: str = "invoice_date",
    allow_empty: bool = False,
) -> Anchors:
    """Compute anchors from the latest transaction timestamp.

    Empty input raises ``EmptyInputError`` unless ``allow_empty`` is set. In that case arbitrary anchors are returned
    for reports that support empty input, since the choice of anchors does not matter when there are no rows.
    """
    if dict(transactions.dtypes).get(time_column) != "timestamp_ntz":
        raise InvalidInputError(
            f"{time_column} must be a zone-less timestamp; run clean_orders first"
        )
    latest_time = transactions.agg(F.max(time_column)).first()[0]
    if latest_time is None and not allow_empty:
        raise EmptyInputError("there are no transactions")
    return Anchors.after(latest_time or datetime(2000, 1, 1), churn_days)


def split_by_cutoff(transactions: DataFrame, anchors: Anchors) -> DataFrame:
    """Add the three anchor timestamps and each transaction's ``period``: earlier, recent or future."""
    period = (
        when(~is_history(), "future").when(is_recent(), "recent").otherwise("earlier")
    )
    anchor_cols = alias_columns(anchors.columns())
    with_period_df = transactions.select("*", *anchor_cols).withColumn("period", period)
    return with_period_df.select(
        *map(quoted, transactions.columns), "period", *anchor_cols
    ).drop("churn_days")


def filter_history(transactions: DataFrame, anchors: Anchors) -> DataFrame:
    """Return the transactions up to and including the cutoff."""
    return transactions.filter(
        col("invoice_date") <= timestamp_ntz_literal(anchors.cutoff)
    )
