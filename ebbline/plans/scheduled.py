"""Upsert scheduled scoring runs into a table of current scores and flag risk band escalations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from ebbline.errors import InvalidInputError
from ebbline.functions.columns import alias_columns
from ebbline.operators.bands import band_order
from ebbline.sinks.batch_tables import BatchTable
from ebbline.storage import join_path

_SCHEMA = """
    customer_id long, risk_score double, risk_band string, previous_band string, runs int, escalated boolean,
    last_run long
"""


class ScoreStore:
    """Maintains the table of current scores in ``base_dir``. Each run is identified by its cutoff."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.table = BatchTable(spark, join_path(base_dir, "score_ledger"), _SCHEMA)

    def has_run(self, cutoff: datetime) -> bool:
        """Return whether the run for ``cutoff`` has been committed."""
        return any(
            commit.label == _format_run_id(cutoff) for commit in self.table.commits()
        )

    def read(self) -> DataFrame:
        """Return the latest record for every customer scored so far."""
        return self.table.read().drop("last_run")

    def merge(self, cutoff: datetime, scores: DataFrame) -> bool:
        """Upsert ``scores`` by ``customer_id``. Return False if the run was already committed."""
        committed_runs = [commit.label for commit in self.table.commits()]
        if _format_run_id(cutoff) in committed_runs:
            return False
        if committed_runs and _format_run_id(cutoff) < committed_runs[-1]:
            raise InvalidInputError(
                f"the run for {cutoff} is older than the last finished one"
            )

        run_number = len(committed_runs)
        new = col("new")
        old = col("old")
        existing = self.table.read()
        joined = scores.select(
            "customer_id", struct("risk_score", "risk_band").alias("new")
        ).join(
            existing.select("customer_id", struct(*existing.columns[1:]).alias("old")),
            "customer_id",
            "full",
        )
        previous_band = when(old["last_run"] == run_number - 1, old["risk_band"])
        updates = {
            "risk_score": new["risk_score"],
            "risk_band": new["risk_band"],
            "previous_band": previous_band,
            "runs": coalesce(old["runs"], lit(0)) + 1,
            "escalated": coalesce(
                band_order(new["risk_band"]) > band_order(previous_band), lit(False)
            ),
            "last_run": lit(run_number).cast("long"),
        }
        columns = {
            name: when(new.isNull(), old[name]).otherwise(value)
            for name, value in updates.items()
        }
        self.table.replace(
            joined.select("customer_id", *alias_columns(columns)),
            run_number,
            _format_run_id(cutoff),
        )
        self.table.clear_own_expired()
        return True


def _format_run_id(cutoff: datetime) -> str:
    return cutoff.isoformat(timespec="microseconds").replace(":", "")
