"""Access to a lake: the root directory containing a deployment's settings and tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallylake import scratch
from tallylake.functions.times import (
    event_time_for_table,
    is_in_period,
    logged_in_period,
)
from tallylake.operators.frames import union_all
from tallylake.periods import Period
from tallylake.schemas.logs import LOG_SCHEMAS, LogSchema, get_log_schemas
from tallylake.schemas.tables import TABLE_SCHEMAS
from tallylake.settings import Settings
from tallylake.sources import files
from tallylake.sources.audit_table import AuditTable
from tallylake.sources.table import Batch, Quarantine, StateTable, Table, read_parquet


class Lake:
    """A lake with tables at ``<root>/<name>.parquet`` (file or folder) and settings in ``<root>/settings.json``."""

    def __init__(
        self, spark: SparkSession, root: str, settings: Settings | None = None
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._settings = settings

    @property
    def settings(self) -> Settings:
        """The settings passed to the constructor, falling back to the stored settings and then the defaults."""
        if self._settings is None:
            if files.exists(self.spark, self._settings_path):
                self._settings = Settings.from_json(
                    files.read_text(self.spark, self._settings_path)
                )
            else:
                self._settings = Settings()
        return self._settings

    @property
    def _settings_path(self) -> str:
        return f"{self.root}/settings.json"

    def save_settings(self) -> None:
        """Write the lake's settings file, which must not exist yet."""
        files.create_text(self.spark, self._settings_path, self.settings.to_json())

    def override(self, **changes: object) -> Lake:
        """Return this lake with settings overridden for one job. None values are ignored."""
        return Lake(self.spark, self.root, self.settings.override(**changes))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def offers(self, name: str) -> bool:
        """Return whether the table is configured and exists."""
        return name in self.settings.tables and files.exists(
            self.spark, self.path(name)
        )

    def table(self, name: str, period: Period | None = None) -> DataFrame:
        """Read a table with its declared schema.

        ``period`` filters a usage log or audit source by event date, with partition pruning
        if the table is partitioned by date.
        """
        schema = TABLE_SCHEMAS[name]
        df = read_parquet(self.spark, self.path(name), schema)
        if period:
            df = df.where(
                logged_in_period(period)
                if name in LOG_SCHEMAS
                else is_in_period(event_time_for_table(name), period)
            )
            if "event_date" in df.columns:
                df = df.where(col("event_date").between(period.first, period.last))
        return df if df.columns == schema.names else df.selectExpr(*schema.names)

    def event_times(self, name: str) -> DataFrame:
        """Select only the ``event_time`` of each row in a usage log or audit source."""
        return self.table(name).select(event_time_for_table(name).alias("event_time"))

    def logs(self) -> list[LogSchema]:
        """Return the schemas of the configured usage logs. Raise ValueError if there are none."""
        if not self.settings.log_types:
            raise ValueError("This lake collects no usage log.")
        return get_log_schemas(self.settings.log_types)

    def all_logs(self, *columns: str, period: Period | None = None) -> DataFrame:
        """Union the given shared columns across all configured usage logs, adding a ``table_name`` column."""
        return union_all(
            self.table(log.name, period).selectExpr(
                f"'{log.name}' as table_name", *columns
            )
            for log in self.logs()
        )

    def publish(self, name: str, period: Period | None = None) -> DataFrame:
        """Register a table as a temp view. Sensitive columns are dropped unless ``include_sensitive`` is set."""
        df = self.table(name, period)
        if name in LOG_SCHEMAS and not self.settings.include_sensitive:
            df = df.drop(*LOG_SCHEMAS[name].sensitive_columns)
        df.createOrReplaceTempView(name)
        return df

    def output(self, target: str | None) -> Lake:
        """Return a job's output lake, rooted at ``target`` or, if unset, at a new scratch directory."""
        return Lake(
            self.spark, target or scratch.new_scratch_path(self.spark), self.settings
        )

    def store(
        self, name: str, schema: StructType, *partition_by: str, rebalance: bool = False
    ) -> Table:
        """Return a writable table in this lake."""
        return Table(self.spark, self.path(name), schema, partition_by, rebalance)

    def state(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> StateTable:
        """Return a state table in this lake, which holds one row per key and supports upserts."""
        return StateTable(
            self.store(name, schema), keys, combine, self.settings.state_buckets
        )

    def quarantine(self, name: str, schema: StructType) -> Quarantine:
        """Return a quarantine table for rejected input. It is never registered as a view."""
        # Bad rows are rare, so without rebalancing every task would write a tiny file.
        return Quarantine(
            self.spark, self.path(f"quarantine/{name}"), schema, rebalance=True
        )

    def set_aside(self, name: str, df: DataFrame, batch: Batch | None = None) -> None:
        self.quarantine(name, df.schema).append(df, batch)

    def audit_table(self) -> AuditTable:
        return AuditTable(self.spark, self.path("api_events"))
