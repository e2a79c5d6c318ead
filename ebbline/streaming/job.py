"""Base class for streaming jobs: table and checkpoint locations, triggers and sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ebbline.sinks.batch_tables import KeyedTable
from ebbline.storage import join_path


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints in ``folder``. Reuse the same path to resume it."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, str(folder)

    def start(
        self, stream_df: DataFrame, every: str = "1 minute"
    ) -> list[StreamingQuery]:
        """Process the stream on a processing-time trigger until the returned queries are stopped."""
        return [
            writer.trigger(processingTime=every).start()
            for writer in self._writers(stream_df)
        ]

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = [
            writer.trigger(availableNow=True).start()
            for writer in self._writers(stream_df)
        ]
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    @abstractmethod
    def _writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        """Return the job's stream writers, configured but not started."""

    def _path(self, table_name: str) -> str:
        return join_path(self.folder, "tables", table_name)

    def _appending(self, df: DataFrame, table_name: str) -> DataStreamWriter:
        """Build a writer that appends to a Parquet table exactly once, using the file sink's metadata log."""
        return (
            self._resumable(df, table_name)
            .format("parquet")
            .option("path", self._path(table_name))
        )

    def _per_batch(
        self, df: DataFrame, name: str, write_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Build a ``foreachBatch`` writer. ``write_batch`` must be idempotent, since batches can be replayed."""
        return self._resumable(df, name).foreachBatch(write_batch)

    def _upserting(
        self, aggregated_df: DataFrame, name: str, table: KeyedTable
    ) -> DataStreamWriter:
        """Build a writer that upserts the updated rows of a streaming aggregation."""

        def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
            if table.has(batch_id):
                # A replayed batch still has to be computed, or the aggregation's state would not advance.
                updates_df.write.format("noop").mode("append").save()
            else:
                table.upsert(updates_df, batch_id)

        return self._per_batch(aggregated_df, name, upsert_batch).outputMode("update")

    def _resumable(self, df: DataFrame, name: str) -> DataStreamWriter:
        return df.writeStream.option(
            "checkpointLocation", join_path(self.folder, "checkpoints", name)
        )
