"""Parquet tables with atomic writes.

Each write is staged in a new numbered folder and becomes visible once a commit in ``_log`` references it. An
interrupted job therefore changes nothing, readers see a consistent snapshot, and stored rows are never deleted.
The latest commit describes the whole table, so neither reads nor writes replay the log. Tables are designed for
one writer at a time. A write that conflicts with a concurrent commit is rejected and can be retried.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tallylake.sources import files

logger = logging.getLogger(__name__)


class ConcurrentWriteError(OSError):
    """Raised when committing a write would lose rows that another job committed concurrently."""


class Batch(NamedTuple):
    """A streaming micro-batch identifier that is stable across replays."""

    stream: str
    number: int


@dataclass(frozen=True)
class Commit:
    """A commit log entry recording a write's ``kind``, its output ``folder`` and the resulting table state.

    Live data is in the folders from ``base`` onward, excluding those ``abandoned`` by failed writes. For a
    state table, ``buckets`` instead maps each bucket to its current folder, with 0 meaning the bucket is empty.
    ``batches`` maps each stream to its last committed batch number.
    """

    version: int = 0
    kind: str = "append"
    folder: int = 0
    base: int = 1
    abandoned: Sequence[int] = ()
    buckets: Sequence[int] = ()
    batches: dict[str, int] = field(default_factory=dict)
    was_replaced: bool = False

    @classmethod
    def from_json(cls, text: str) -> Commit:
        return cls(**json.loads(text))

    @property
    def live_folders(self) -> list[int]:
        return sorted(
            set(self.buckets or range(self.base, self.folder + 1))
            - {0, *self.abandoned}
        )

    def has(self, batch: Batch | None) -> bool:
        return batch is not None and self.batches.get(batch.stream, -1) >= batch.number


@dataclass(frozen=True)
class Table:
    """A table at ``path``, which is empty until its first write.

    Appending an already committed ``batch`` is a no-op, so replays are idempotent.
    ``rebalance`` adds a shuffle to avoid small files and to split skewed partitions across tasks.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    rebalance: bool = False

    @classmethod
    def as_stored(cls, spark: SparkSession, path: str) -> Table:
        """Open an unpartitioned table using the merged schema of its live files."""
        table = cls(spark, path, StructType())
        paths = [table.folder_path(folder) for folder in table.head().live_folders]
        return (
            replace(
                table,
                schema=spark.read.option("mergeSchema", True).parquet(*paths).schema,
            )
            if paths
            else table
        )

    @property
    def log_path(self) -> str:
        return f"{self.path}/_log"

    def folder_path(self, folder: int) -> str:
        return f"{self.path}/commit={folder:09d}"

    def exists(self) -> bool:
        return files.exists(self.spark, self.log_path)

    def head(self) -> Commit:
        """Return the latest commit. Versions are contiguous, so exponential search avoids listing the log."""
        version, step = 0, 1
        while files.exists(self.spark, self._entry_path(version + step)):
            version, step = version + step, step * 2
        while step := step // 2:
            version += step * files.exists(self.spark, self._entry_path(version + step))
        return (
            Commit.from_json(files.read_text(self.spark, self._entry_path(version)))
            if version
            else Commit()
        )

    def read(self, folders: Iterable[int] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given folders. Later writes do not change the result."""
        paths = [
            self.folder_path(folder)
            for folder in (self.head().live_folders if folders is None else folders)
        ]
        reader = self.spark.read.schema(self.schema)
        return (
            reader.option("basePath", self.path).parquet(*paths).drop("commit")
            if paths
            else reader.parquet()
        )

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        if not self.head().has(batch):
            self.publish(self.stage(rows), "append", batch)

    def replace(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        made_from: Commit | None = None,
    ) -> None:
        self.publish(self.stage(rows), "replace", batch, made_from)

    def compact(self) -> None:
        """Compact the small folders left by streaming writes into a single folder."""
        head = self.head()
        if len(folders := head.live_folders) > 1:
            self.publish(
                replace(self, rebalance=True).stage(self.read(folders)),
                "compact",
                None,
                head,
            )

    def superseded_folders(self) -> list[str]:
        """List the folders that new readers no longer need. They can be deleted once every stream has caught up."""
        head = self.head()
        paths = {
            int(path.rpartition("=")[2]): path
            for path in files.glob(self.spark, self.path, "commit=*")
        }
        return [
            paths[folder]
            for folder in sorted(set(paths) - set(head.live_folders))
            if folder < head.folder
        ]

    def stage(self, rows: DataFrame) -> int:
        """Write the rows to the next unused folder without committing, and return the folder number."""
        if not self.exists():
            if files.is_file(self.spark, self.path):
                raise ValueError(
                    f"{self.path} is a single file; nothing can be added to it."
                )
            if unexpected_paths := files.glob(self.spark, self.path, "[!_.]*"):
                raise ValueError(
                    f"{unexpected_paths[0]} was not written as part of this table."
                )
            files.create_folder(self.spark, self.log_path)
        folder = self.head().folder + 1
        while files.exists(self.spark, self.folder_path(folder)):
            folder += 1
        output_df = (
            rows.hint("rebalance", *self.partition_by) if self.rebalance else rows
        )
        output_df.write.partitionBy(*self.partition_by).parquet(
            self.folder_path(folder)
        )
        return folder

    def publish(
        self,
        folder: int,
        kind: str,
        batch: Batch | None = None,
        made_from: Commit | None = None,
        buckets: Sequence[int] = (),
    ) -> None:
        """Commit a staged folder, adding to the existing rows if ``kind`` is append and replacing them otherwise.

        If the rows were derived from the commit ``made_from``, the write succeeds only if it is still the latest.
        """
        head, is_append = self.head(), kind == "append"
        if (
            head.folder >= folder
            or head.has(batch)
            or (made_from or head).version != head.version
        ):
            raise ConcurrentWriteError(
                f"Another job has written to {self.path} meanwhile. Run this one again."
            )
        commit = Commit(
            version=head.version + 1,
            kind=kind,
            folder=folder,
            base=head.base if is_append else folder,
            abandoned=(
                [*head.abandoned, *range(head.folder + 1, folder)] if is_append else ()
            ),
            buckets=buckets,
            batches=head.batches | dict([batch] if batch else []),
            was_replaced=head.was_replaced or kind == "replace",
        )
        files.create_text(
            self.spark, self._entry_path(commit.version), json.dumps(asdict(commit))
        )

    def _entry_path(self, version: int) -> str:
        return f"{self.log_path}/{version:09d}.json"


class Quarantine(Table):
    """A table that retains invalid input without failing the job. Each write logs a warning with its row count."""

    def append(
        self, rows: DataFrame, batch: Batch | None = None, is_empty: bool | None = None
    ) -> None:
        """Append the rows, if any. Pass ``is_empty`` when it is already known to avoid a scan."""
        if not (rows.isEmpty() if is_empty is None else is_empty):
            super().append(rows, batch)

    def stage(self, rows: DataFrame) -> int:
        folder = super().stage(rows)
        if count := self.read([folder]).count():
            logger.warning("%d rows set aside in %s", count, self.folder_path(folder))
        return folder


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a ``Table`` or externally written plain Parquet. Fail if the path does not exist."""
    table = Table(spark, path, schema)
    return table.read() if table.exists() else spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class StateTable:
    """A table that stores one row per key, using ``combine`` to merge rows that share a key.

    Keys are hashed into buckets, and an upsert rewrites only the affected buckets. The first upsert
    fixes the number of ``buckets``.
    """

    table: Table
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    buckets: int

    def is_built(self) -> bool:
        return bool(self.table.head().buckets)

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        bucket_folders = self.table.head().buckets
        populated_buckets = [
            bucket
            for bucket in (range(len(bucket_folders)) if buckets is None else buckets)
            if bucket_folders[bucket]
        ]
        paths = [
            f"{self.table.folder_path(bucket_folders[bucket])}/bucket={bucket}"
            for bucket in populated_buckets
        ]
        return self.table.spark.read.schema(self.table.schema).parquet(*paths)

    def upsert(self, rows: DataFrame, batch: Batch | None = None) -> None:
        if (head := self.table.head()).has(batch):
            return
        bucket_folders = head.buckets or [0] * self.buckets
        bucket_col = pmod(xxhash64(*self.keys), lit(len(bucket_folders))).alias(
            "bucket"
        )
        affected_buckets = {
            row.bucket for row in rows.select(bucket_col).distinct().collect()
        }
        merged_df = self.combine(
            rows.unionByName(self.read(affected_buckets)) if head.buckets else rows
        )
        folder = replace(self.table, partition_by=("bucket",), rebalance=True).stage(
            merged_df.select("*", bucket_col)
        )
        bucket_folders = [
            folder if bucket in affected_buckets else old_folder
            for bucket, old_folder in enumerate(bucket_folders)
        ]
        self.table.publish(folder, "upsert", batch, head, bucket_folders)
