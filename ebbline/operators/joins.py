"""Join per-group statistics, such as a model's cut points, to the rows of each group."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod

from ebbline.functions.columns import explode_range
from ebbline.storage import materialize

MAX_BROADCAST_ROWS = 10_000
_SALT_BUCKETS = 32


@dataclass(frozen=True)
class GroupStats:
    """A materialized table with one narrow row per group, checked against the broadcast row limit."""

    table: DataFrame
    keys: tuple[str, ...]
    is_small: bool

    @classmethod
    def compute(cls, stats_df: DataFrame, keys: Sequence[str]) -> GroupStats:
        """Eagerly evaluate ``stats_df``, keeping small results in memory and large ones in shared storage."""
        head = stats_df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
        if head.num_rows <= MAX_BROADCAST_ROWS:
            return cls(
                stats_df.sparkSession.createDataFrame(head, stats_df.schema),
                tuple(keys),
                True,
            )
        return cls(materialize(stats_df), tuple(keys), False)

    def attach_to(self, df: DataFrame) -> DataFrame:
        """Inner-join the statistics to ``df``, broadcasting them if small and otherwise salting to reduce skew."""
        if not self.keys:
            return df.select(
                "*",
                *[
                    self.table.select(name).scalar().alias(name)
                    for name in self.table.columns
                ],
            )
        if self.is_small:
            return df.join(broadcast(self.table), list(self.keys))
        salted_df = df.withColumn("_salt", pmod(F.hash("*"), lit(_SALT_BUCKETS)))
        replicated_stats = self.table.withColumn(
            "_salt", explode_range(0, _SALT_BUCKETS - 1)
        )
        return salted_df.join(replicated_stats, [*self.keys, "_salt"]).drop("_salt")


def join_group_stats(
    df: DataFrame, stats_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join ``stats_df`` to ``df`` on ``keys``, dropping rows with no matching group."""
    return GroupStats.compute(stats_df, keys).attach_to(df)
