"""Parquet tables updated in numbered batches with atomic, idempotent commits.

Each batch is written to its own folder and then committed with an empty marker file named after that
folder. A failure before the marker is written leaves the table unchanged, and an already committed batch is
skipped on replay. Files are immutable. Each table must have a single writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank, regexp_extract
from pyspark.sql.types import StructType

from ebbline.errors import InvalidInputError
from ebbline.session import create_local_dataframe
from ebbline.storage import OwnedFolder, join_path, iter_names_descending, touch

_WHOLE, _CHANGE = "whole", "change"


class Commit(NamedTuple):
    """A committed batch: its ID, kind (full snapshot or delta), label and folder name."""

    number: int
    kind: str
    label: str
    name: str


class BatchTable:
    """A table in which each batch either appends rows or overwrites all of them."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str
    ) -> None:
        self.spark, self.folder = spark, str(folder)
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self._written: dict[str, OwnedFolder] = {}

    def commits(self) -> list[Commit]:
        """Return the committed batches, oldest first."""
        return list(self._newest_first())[::-1]

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return any(self._newest_first(f"{batch_id:012d}_*"))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before`` so that a replay reproduces its result."""
        return self._scan(self._live(before))

    def append(self, df: DataFrame, batch_id: int, label: str = "") -> None:
        """Append ``df`` to the table as one batch."""
        self._commit(df, batch_id, _CHANGE, label)

    def replace(self, df: DataFrame, batch_id: int, label: str = "") -> None:
        """Overwrite the table with ``df`` as one batch."""
        self._commit(df, batch_id, _WHOLE, label)

    def expired_folders(self) -> list[str]:
        """Return the folders no longer needed for reads or replays, which a retention job can delete."""
        latest_batch_id = max((commit.number for commit in self.commits()), default=0)
        retained = {
            commit.name for commit in self._live() + self._live(before=latest_batch_id)
        }
        folder_names = sorted(
            iter_names_descending(self.spark, join_path(self.folder, "data"))
        )
        candidates = [
            name
            for name in folder_names
            if int(name.partition("_")[0]) <= latest_batch_id
        ]
        return [
            join_path(self.folder, "data", name)
            for name in candidates
            if name not in retained
        ]

    def clear_own_expired(self) -> None:
        """Delete the expired folders written by this instance. Folders from earlier runs are left to a retention job."""
        for folder in self._written.keys() & self.expired_folders():
            self._written.pop(folder).remove()

    def _newest_first(self, pattern: str = "*") -> Iterator[Commit]:
        for name in iter_names_descending(
            self.spark, join_path(self.folder, "commits"), pattern
        ):
            batch_id, kind, _, label = name.split("_", 3)
            yield Commit(int(batch_id), kind, label, name)

    def _live(self, before: int | None = None) -> list[Commit]:
        """Return the active commits, newest first, back to and including the latest full snapshot."""
        active_commits = []
        for commit in self._newest_first():
            if before is None or commit.number < before:
                active_commits.append(commit)
                if commit.kind == _WHOLE:
                    break
        return active_commits

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            return create_local_dataframe(self.spark, [], self.schema)
        folders = [join_path(self.folder, "data", commit.name) for commit in commits]
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _commit(self, df: DataFrame, batch_id: int, kind: str, label: str) -> None:
        if not re.fullmatch(r"[\w.-]*", label):
            raise InvalidInputError(
                f"the label {label!r} may hold only letters, digits, '_', '.' and '-'"
            )
        if not self.has(batch_id):
            name = f"{batch_id:012d}_{kind}_{uuid.uuid4().hex}_{label}"
            folder = join_path(self.folder, "data", name)
            self._written[folder] = OwnedFolder(df.select(*self.schema.names), folder)
            touch(self.spark, join_path(self.folder, "commits", name))


class KeyedTable(BatchTable):
    """A merge-on-read table in which a batch replaces all rows for the keys it contains.

    An upsert writes only the changed keys, and reads select the latest batch for each key. After ``compact_after``
    batches the table is compacted into a full snapshot, which bounds the number of batches a read has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_after: int = 16,
    ) -> None:
        super().__init__(spark, folder, schema)
        self.keys = list(keys)
        self.compact_after = compact_after

    def read(self, before: int | None = None) -> DataFrame:
        active_commits = self._live(before)
        return (
            self._newest(self._with_batch(active_commits))
            if len(active_commits) > 1
            else self._scan(active_commits)
        )

    def upsert(self, df: DataFrame, batch_id: int, label: str = "") -> None:
        """Replace the rows for existing keys and insert rows for new keys, as one batch."""
        active_commits = self._live(before=batch_id)
        if len(active_commits) < self.compact_after:
            self.append(df, batch_id, label)
        else:
            changes = df.select(*self.schema.names, lit(batch_id).alias("_batch"))
            self.replace(
                self._newest(changes.unionByName(self._with_batch(active_commits))),
                batch_id,
                label,
            )

    def _with_batch(self, commits: Sequence[Commit]) -> DataFrame:
        batch_id = regexp_extract(
            "_metadata.file_path", r"/(\d+)_[^/]*/[^/]*$", 1
        ).cast("long")
        return self._scan(commits).withColumn("_batch", batch_id)

    def _newest(self, df: DataFrame) -> DataFrame:
        batch_rank = rank().over(Window.partitionBy(*self.keys).orderBy(desc("_batch")))
        return (
            df.withColumn("_age", batch_rank)
            .filter(col("_age") == 1)
            .select(*self.schema.names)
        )
