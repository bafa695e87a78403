"""Read a lake's tables and delivered files as streams, and run checkpointed streaming queries."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from tallylake.operators.frames import configured, union_all
from tallylake.schemas.tables import TABLE_SCHEMAS
from tallylake.sources import files
from tallylake.sources.bus_files import BUS_FOLDER, read_envelopes
from tallylake.sources.deliveries import in_folders, read_file_lines
from tallylake.sources.lake import Lake
from tallylake.sources.table import Batch, Commit, Table
from tallylake.sources.trail import open_files, region_folder

Transform = Callable[[DataFrame], DataFrame]
BatchHandler = Callable[[DataFrame, Batch], object]

# By default Spark ignores files over a week older than the newest one; this effectively disables that limit.
_UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size limits. These never affect results.

    Attributes:
        every: poll for new files at this interval, such as "5 minutes", until stopped. If None, process
            the available files and return.
        max_bytes: maximum input size per batch, so that a large backlog is split across batches.
        max_commits: maximum commits per batch for tables written by this library, which are read in whole commits.
    """

    every: str | None = None
    max_bytes: int = 64 << 30
    max_commits: int = 256


AVAILABLE_NOW = Pace()


def stream_tables(
    lake: Lake,
    transforms: Mapping[str, Transform],
    handler: BatchHandler,
    output: Lake,
    job_name: str,
    trigger_config: Pace = AVAILABLE_NOW,
) -> None:
    """Stream the named tables, apply each table's transform, and pass each batch's combined rows to ``handler``.

    Plain Parquet is read as a file stream. A ``Table`` is streamed from its commit log, so only committed writes
    are visible. A new stream starts from that table's current snapshot, whether or not it has been compacted.
    """
    tables = {
        name: table
        for name in transforms
        if (table := lake.store(name, TABLE_SCHEMAS[name])).exists()
    }
    start_folders = {
        name: _get_start_folder(
            table, f"{_checkpoint_path(output, job_name)}/{name}.base"
        )
        for name, table in tables.items()
    }
    parquet_streams = [
        transform(table_stream(lake, name, trigger_config))
        for name, transform in transforms.items()
        if name not in tables
    ]
    log_streams = [
        _log_stream(table, trigger_config).withColumn("_table", lit(name))
        for name, table in tables.items()
    ]

    def handle_with_committed_rows(batch_df: DataFrame, batch: Batch) -> None:
        dfs = (
            [batch_df.where("_entry is null").drop("_table", "_entry")]
            if parquet_streams
            else []
        )
        entries = batch_df.select("_table", "_entry").dropna().collect()
        for name, table in tables.items():
            commits = [
                Commit.from_json(entry) for source, entry in entries if source == name
            ]
            dfs.append(
                transforms[name](
                    table.read(
                        _folders_with_new_rows(name, commits, start_folders[name])
                    )
                )
            )
        handler(union_all(dfs), batch)

    run(
        foreach_batch_writer(
            union_all([*parquet_streams, *log_streams]),
            handle_with_committed_rows if log_streams else handler,
        ),
        output,
        job_name,
        trigger_config,
    )


def get_batch_schema(lake: Lake, transforms: Mapping[str, Transform]) -> StructType:
    """Return the schema of the batches that ``stream_tables`` passes to its handler."""
    empty_dfs = {
        name: lake.spark.read.schema(TABLE_SCHEMAS[name]).parquet()
        for name in transforms
    }
    return union_all(
        transform(empty_dfs[name]) for name, transform in transforms.items()
    ).schema


def table_stream(lake: Lake, name: str, trigger_config: Pace) -> DataFrame:
    """Stream an append-only plain Parquet table, or a table written by a single load, in file arrival order."""
    schema = TABLE_SCHEMAS[name]
    path = lake.path(name)
    if files.is_file(lake.spark, path):
        # The file source requires a directory or a glob, so use a glob for a single-file table.
        path = f"{lake.root}/{{{name}}}.parquet"
    elif (table := lake.store(name, schema)).exists():
        if (head := table.head()).version != 1:
            raise ValueError(
                f"{name} is not the result of a single load, so a stream could see its rows twice."
            )
        path = table.folder_path(head.folder)
    # Only the trail may have partition columns in its schema; other tables skip partition discovery.
    reader = (
        _stream_reader(lake, trigger_config)
        .schema(schema)
        .option("recursiveFileLookup", name != "trail_records")
    )
    return reader.parquet(path).selectExpr(*schema.names)


def line_stream(
    lake: Lake, folders: tuple[str, ...], trigger_config: Pace
) -> DataFrame:
    """Stream the folders' lines from ``delivery_dir`` if set, otherwise from the ``log_lines`` table."""
    root = lake.settings.delivery_dir
    if root is None:
        return table_stream(lake, "log_lines", trigger_config).where(
            in_folders(folders)
        )
    return read_file_lines(
        lake.spark,
        _stream_reader(lake, trigger_config),
        root,
        f"{root}/{{{','.join(folders)}}}",
    )


def envelope_stream(lake: Lake, trigger_config: Pace) -> DataFrame:
    """Stream event bus envelopes from ``delivery_dir`` if set, otherwise from the ``bus_events`` table."""
    if lake.settings.delivery_dir is None:
        return table_stream(lake, "bus_events", trigger_config)
    return read_envelopes(line_stream(lake, (BUS_FOLDER,), trigger_config)).rows


def trail_file_stream(lake: Lake, trigger_config: Pace) -> DataFrame:
    """Stream the files of the configured account and region from the lake's ``trail_dir``."""
    return open_files(
        lake,
        _stream_reader(lake, trigger_config),
        f"{lake.settings.trail_dir}/{region_folder(lake.settings)}",
    ).bodies


def run(
    writer: DataStreamWriter,
    output: Lake,
    job_name: str,
    trigger_config: Pace,
    spark_conf: dict | None = None,
) -> None:
    """Run a streaming query until it has caught up or is stopped, checkpointing to the output lake.

    A query copies the session config at startup, so ``spark_conf`` is set on the session only while it starts.
    """
    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    with configured(output.spark, spark_conf or {}):
        query = (
            writer.option("checkpointLocation", _checkpoint_path(output, job_name))
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def foreach_batch_writer(df: DataFrame, handler: BatchHandler) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each batch's rows and a ``Batch`` of its query and batch IDs."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint; the query ID distinguishes such a run from a replay.
        handler(
            batch_df,
            Batch(
                batch_df.sparkSession.sparkContext.getLocalProperty(
                    "sql.streaming.queryId"
                ),
                batch_id,
            ),
        )

    return df.writeStream.foreachBatch(process_batch)


def _checkpoint_path(output: Lake, job_name: str) -> str:
    return f"{output.root}/progress/{job_name}"


def _get_start_folder(table: Table, marker_path: str) -> int:
    """Return the table's base folder as of the stream's first run, persisting it at ``marker_path``."""
    if not files.exists(table.spark, marker_path):
        files.create_text(table.spark, marker_path, str(table.head().base))
    return int(files.read_text(table.spark, marker_path))


def _folders_with_new_rows(
    name: str, commits: list[Commit], start_folder: int
) -> list[int]:
    """Return the folders to read, skipping later compactions, which only rewrite rows the stream reads anyway."""
    if any(
        commit.kind == "replace" and commit.folder > start_folder and commit.version > 1
        for commit in commits
    ):
        raise ValueError(
            f"{name} was replaced by a later load, so this stream would see its rows twice."
        )
    later_folders = [
        commit.folder
        for commit in commits
        if commit.folder > start_folder and commit.kind != "compact"
    ]
    return [
        commit.folder for commit in commits if commit.folder == start_folder
    ] + later_folders


def _log_stream(table: Table, trigger_config: Pace) -> DataFrame:
    reader = table.spark.readStream.options(
        maxFilesPerTrigger=trigger_config.max_commits, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.text(table.log_path).toDF("_entry")


def _stream_reader(lake: Lake, trigger_config: Pace) -> DataStreamReader:
    return lake.spark.readStream.options(
        maxBytesPerTrigger=trigger_config.max_bytes, maxFileAge=_UNLIMITED_FILE_AGE
    )
