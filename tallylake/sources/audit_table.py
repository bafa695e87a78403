"""The audit table: append-only Snappy Parquet, partitioned by UTC date."""

import secrets
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType, TimestampType

from tallylake.functions.times import utc_day
from tallylake.operators.latest import deduplicate_keep_first
from tallylake.periods import Period
from tallylake.schemas.api import AUDIT_COLUMNS, AUDIT_ROW
from tallylake.sources import files
from tallylake.sources.table import Batch

# delivered_at is only populated for rows written by a stream.
_STORED_ROW_SCHEMA = (
    StructType([*AUDIT_ROW])
    .add("delivered_at", TimestampType())
    .add("event_date", DateType())
)


class AuditTable:
    """A writable audit table at ``path``. Supports one writer at a time.

    A directory containing anything other than date-partitioned Parquet is rejected. Methods that take ``days``
    list only those partitions, so their cost does not grow with the table's history. None means all partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        if files.is_file(spark, path):
            raise ValueError(f"{path} is a single file; nothing can be added to it.")
        if files.glob(spark, path, "[!_.]*.parquet"):
            raise ValueError(
                f"{path} is not kept by day, so nothing can be added: compact it to a new target first."
            )
        if unexpected_paths := [
            entry
            for entry in files.glob(spark, path, "[!_.]*")
            if "/event_date=" not in entry
        ]:
            raise ValueError(
                f"{path} may hold only .parquet files in day folders, but holds {unexpected_paths[0]}."
            )
        self.spark = spark
        self.path = path

    def read(
        self,
        run: str | None = None,
        period: Period | None = None,
        days: Sequence[date] | None = None,
    ) -> DataFrame:
        """Read the stored rows, including duplicates, optionally filtered by ``run`` or ``period``."""
        stored_df = self._stored(run, days)
        if period:
            stored_df = stored_df.where(
                stored_df["event_date"].between(period.first, period.last)
            )
        return stored_df.select(*AUDIT_COLUMNS)

    def first_deliveries(self) -> DataFrame:
        """Return the calls deduplicated by ``event_id``, keeping the earliest delivery."""
        return deduplicate_keep_first(
            self._stored(), "event_id", by="delivered_at"
        ).select(*AUDIT_COLUMNS)

    def append(self, calls_df: DataFrame, days: Sequence[date] | None = None) -> str:
        """Append calls that fall on the given ``days``. Return the run ID, which prefixes the output file names."""
        run = f"run-{uuid.uuid4().hex}"
        self._write(calls_df.select(*AUDIT_COLUMNS), run, days)
        return run

    def append_batch(self, calls_df: DataFrame, batch: Batch) -> None:
        """Append a micro-batch of already deduplicated calls. A replay adds only the rows not yet written."""
        run = f"batch-{batch.stream}-{batch.number:09d}"
        if days := [
            day
            for (day,) in calls_df.select(utc_day("event_time")).distinct().collect()
        ]:
            if (written_df := self._stored(run, days)).inputFiles():
                calls_df = calls_df.join(
                    written_df.select("event_id"), "event_id", "left_anti"
                )
            self._write(calls_df.select(*AUDIT_COLUMNS, "delivered_at"), run, days)

    def insert_missing(
        self, calls_df: DataFrame, stored_df: DataFrame | None = None
    ) -> str:
        """Append the calls whose ``event_id`` is not in the table yet and return the run ID.

        The input must already be deduplicated. This is idempotent: a rerun after an interruption adds only the
        missing rows. A caller that has already selected the candidate matches can pass them as ``stored_df``.
        """
        existing_ids_df = (self.read() if stored_df is None else stored_df).select(
            "event_id"
        )
        if files.exists(self.spark, self.path):
            calls_df = calls_df.join(
                existing_ids_df.distinct(), "event_id", "left_anti"
            )
        return self.append(calls_df)

    def _folders(self, days: Sequence[date] | None) -> list[str]:
        if not files.exists(self.spark, self.path):
            return []
        candidate_folders = (
            [self.path]
            if days is None
            else [f"{self.path}/event_date={day}" for day in days]
        )
        return [
            folder for folder in candidate_folders if files.exists(self.spark, folder)
        ]

    def _stored(
        self, run: str | None = None, days: Sequence[date] | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(_STORED_ROW_SCHEMA).option(
            "pathGlobFilter", f"{run or ''}*"
        )
        folders = self._folders(days)
        return (
            reader.option("basePath", self.path).parquet(*folders)
            if folders
            else reader.parquet()
        )

    def _write(
        self, calls_df: DataFrame, run: str, days: Sequence[date] | None
    ) -> None:
        """Write the calls by date, rebalancing to avoid small files and to split skewed partitions across tasks."""
        files.require_format(self.spark, self._folders(days), ".parquet")
        (
            calls_df.withColumn("event_date", utc_day("event_time"))
            .hint("rebalance", "event_date")
            .write.partitionBy("event_date")
            .option("mapreduce.output.basename", run)
            # Without its own staging directory, this write would also commit files left by a killed job.
            .option("mapreduce.job.application.attempt.id", secrets.randbits(31))
            .parquet(self.path, mode="append", compression="snappy")
        )
