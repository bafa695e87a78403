"""Load delivered JSON-lines files into typed tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when
from pyspark.sql.types import DateType, LongType, StructType, TimestampType

from tallylake.datasets.chat import with_disliked_flag
from tallylake.functions.times import event_day, event_time
from tallylake.functions.usage import has_entries, turn_failed
from tallylake.operators.frames import count_by, persisted, run_concurrently, union_all
from tallylake.operators.sizing import repartition_for_parsing
from tallylake.schemas.api import struct
from tallylake.schemas.logs import CHAT, FEEDBACK, LogSchema
from tallylake.schemas.tables import TABLE_SCHEMAS
from tallylake.sources import deliveries, files
from tallylake.sources.bus_files import BUS_FOLDER, parse_envelopes, split_envelopes
from tallylake.sources.deliveries import read_delivered_lines, in_folders
from tallylake.sources.lake import Lake
from tallylake.sources.log_files import classify_lines, read_log
from tallylake.sources.table import Batch, Table

_LINE_ID_FIELD = ("line_id", LongType())
_PROVENANCE_SCHEMA = struct(_LINE_ID_FIELD, "object_key", ("event_date", DateType()))
_QUARANTINE_SCHEMA = struct(
    _LINE_ID_FIELD,
    "object_key",
    "log_table",
    "outcome",
    "line",
    ("delivered_at", TimestampType()),
)
# The partition directory that Spark uses for rows with a null event date.
_NULL_DATE_PARTITION = "event_date=__HIVE_DEFAULT_PARTITION__"


class LogLoader:
    """Loads lines into one typed, date-partitioned table per configured log, and quarantines invalid lines.

    Every loaded row records its source file and line.
    """

    def __init__(self, output: Lake):
        self.output = output
        self.logs = output.logs()
        self.quarantine = output.quarantine("log_lines", _QUARANTINE_SCHEMA)

    def table(self, log: LogSchema) -> Table:
        schema = StructType(
            [
                *log.table_schema(self.output.settings.include_sensitive),
                *_PROVENANCE_SCHEMA,
            ]
        )
        return self.output.store(log.name, schema, "event_date", rebalance=True)

    def replace(self, lines_of: Callable[[LogSchema], DataFrame]) -> None:
        """Overwrite each log's table with its lines, so that reloading is idempotent."""
        head = self.quarantine.head()
        other_log_lines = self.quarantine.read(head.live_folders).where(
            ~self._of_own_logs()
        )
        staged = self._stage(self.logs, lines_of)
        self.quarantine.replace(
            union_all([self._bad_lines(staged), other_log_lines]), made_from=head
        )
        self._publish(staged, "replace")

    def append(self, lines: DataFrame, batch: Batch) -> None:
        """Append a micro-batch to each table that has not committed it yet. The quarantine commits first."""
        if pending_logs := [
            log for log in self.logs if not self.table(log).head().has(batch)
        ]:
            # A batch is bounded in size and spans several logs, so cache it to read its files only once.
            with persisted(repartition_for_parsing(lines, "line_id")) as cached_lines:
                stage_logs = partial(
                    self._stage,
                    lines_of=lambda log: cached_lines.where(in_folders([log.name])),
                )
                # Run one write first to warm the cache. On a cold cache, concurrent writes each read the files.
                staged = stage_logs(pending_logs[:1]) + stage_logs(pending_logs[1:])
            bad_lines = self._bad_lines(staged)
            self.quarantine.append(
                bad_lines, batch, is_empty=not bad_lines.inputFiles()
            )
            self._publish(staged, "append", batch)

    def outcomes(self) -> DataFrame:
        """Return the load outcome of every line, read from the log tables and the quarantine."""
        loaded = [
            self.table(log)
            .read()
            .selectExpr(
                "line_id",
                f"'{log.name}' as log_table",
                "'loaded' as outcome",
                "event_timestamp",
                "event_date",
                f"{log.column_of('log_type')} as log_type",
                f"{log.column_of('account_id')} as account_id",
            )
            for log in self.logs
        ]
        quarantined = (
            self.quarantine.read()
            .where(self._of_own_logs())
            .select("line_id", "log_table", "outcome")
        )
        return union_all([*loaded, quarantined])

    def _of_own_logs(self) -> Column:
        return col("log_table").isin(*self.output.settings.log_types)

    def _stage(
        self, logs: list[LogSchema], lines_of: Callable[[LogSchema], DataFrame]
    ) -> list[tuple[LogSchema, int]]:
        """Parse and stage each log's lines in one pass. Invalid lines go to the null-date partition."""

        def stage_log(log: LogSchema) -> tuple[LogSchema, int]:
            classified = classify_lines(
                lines_of(log), log, self.output.settings.include_sensitive
            )
            event_date = when(col("outcome").isNull(), event_day())
            return log, self.table(log).stage(
                classified.withColumn("event_date", event_date)
            )

        return run_concurrently(
            self.output.spark, [partial(stage_log, log) for log in logs]
        )

    def _dayless(self, log: LogSchema, folder: int) -> list[str]:
        return files.glob(
            self.output.spark, self.table(log).folder_path(folder), _NULL_DATE_PARTITION
        )

    def _bad_lines(self, staged: list[tuple[LogSchema, int]]) -> DataFrame:
        """Read the invalid lines of all staged logs in one scan. A log without any has no null-date partition."""
        paths = [path for log, folder in staged for path in self._dayless(log, folder)]
        return (
            self.output.spark.read.schema(_QUARANTINE_SCHEMA)
            .parquet(*paths)
            .withColumn("log_table", deliveries.folder())
        )

    def _publish(
        self, staged: list[tuple[LogSchema, int]], mode: str, batch: Batch | None = None
    ) -> None:
        """Delete the staged invalid lines, which must already be quarantined, and publish the staged folders."""
        for log, folder in staged:
            for partition_path in self._dayless(log, folder):
                files.remove_own_folder(self.output.spark, partition_path)
            self.table(log).publish(folder, mode, batch)


def _load_deliveries(lake: Lake, target: str | None) -> LogLoader:
    loader = LogLoader(lake.output(target))
    loader.replace(lambda log: read_delivered_lines(lake, [log.name]))
    return loader


def log_delivery_load(
    spark: SparkSession,
    lake_dir: str,
    target: str | None = None,
    log_types: Sequence[str] | None = None,
    include_sensitive: bool | None = None,
) -> DataFrame:
    """Load all delivered usage log files, and return the load outcome of each line.

    ``log_types`` and ``include_sensitive`` default to the lake's settings.
    """
    lake = Lake(spark, lake_dir).override(
        log_types=log_types, include_sensitive=include_sensitive
    )
    outcomes = (
        _load_deliveries(lake, target).outcomes().withColumn("event_time", event_time())
    )
    return outcomes.select(
        "line_id", "log_table", "outcome", "event_time", "log_type", "account_id"
    )


def sensitive_opt_in_load(
    spark: SparkSession, lake_dir: str, target: str | None = None
) -> DataFrame:
    """Load the usage logs with ``include_sensitive`` enabled, and return all stored user-written content.

    This includes content from incomplete lines, which are quarantined unmasked under this setting.
    """
    loader = _load_deliveries(
        Lake(spark, lake_dir).override(include_sensitive=True), target
    )
    incomplete_lines = loader.quarantine.read().where("outcome = 'incomplete'")

    def extract_content(log: LogSchema) -> DataFrame:
        quarantined = read_log(
            incomplete_lines.where(col("log_table") == log.name),
            log,
            include_sensitive=True,
        )
        stored_rows = union_all([loader.table(log).read(), quarantined.rows])
        id_columns = ["line_id", lit(log.name).alias("log_table")]
        return stored_rows.unpivot(
            id_columns, log.sensitive_columns, "field", "content"
        ).where("content is not null")

    if not (sensitive_logs := [log for log in loader.logs if log.sensitive_columns]):
        raise ValueError("None of this lake's logs has user-written content.")
    return union_all(extract_content(log) for log in sensitive_logs)


def chat_lines_to_report(
    spark: SparkSession, lake_dir: str, target: str | None = None
) -> DataFrame:
    """Load delivered chat and feedback files, and return a daily report of usage and answer quality.

    The loaded tables remain queryable as ``chat_logs`` and ``feedback_logs``.
    """
    lake = Lake(spark, lake_dir).override(
        log_types=(CHAT.name, FEEDBACK.name), include_sensitive=False
    )
    output = _load_deliveries(lake, target).output
    turns = output.publish(CHAT.name).withColumns(
        {"failed": turn_failed(), "cited": has_entries("cited_resource")}
    )
    turns_by_day = with_disliked_flag(turns, output.publish(FEEDBACK.name)).groupBy(
        event_day().alias("day")
    )
    return turns_by_day.agg(
        count("*").alias("turns"),
        count_distinct("user_arn").alias("users"),
        count_if("failed").alias("failures"),
        count_if("cited").alias("cited"),
        count("disliked").alias("disliked"),
    )


def bus_delivery_load(
    spark: SparkSession, lake_dir: str, target: str | None = None
) -> DataFrame:
    """Load all delivered event-bus files into ``bus_events``; return envelope counts per source and type."""
    lake = Lake(spark, lake_dir)
    output = lake.output(target)
    table = output.store("bus_events", TABLE_SCHEMAS["bus_events"])
    with persisted(parse_envelopes(read_delivered_lines(lake, [BUS_FOLDER]))) as parsed:
        envelopes, skipped = split_envelopes(parsed)
        output.quarantine("bus_lines", skipped.schema).replace(skipped)
        table.replace(envelopes.select(*table.schema.names))
    return count_by(table.read(), "source", "detail_type", name="envelopes")


def compact_logs(lake: Lake) -> list[str]:
    """Compact the small files left by streaming writes in each log table; return the superseded folders."""
    loader = LogLoader(lake)
    tables = [loader.table(log) for log in loader.logs]
    run_concurrently(lake.spark, [table.compact for table in tables])
    return [folder for table in tables for folder in table.superseded_folders()]
