"""Streaming jobs for the two audit sources: the trail and the event bus."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    expr,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tallylake.operators import audit_rows
from tallylake.operators.frames import persisted
from tallylake.schemas.api import AUDIT_COLUMNS
from tallylake.sources import files
from tallylake.sources.bus_files import (
    BUS_FOLDER,
    to_source_field_names,
    read_envelopes,
)
from tallylake.sources.lake import Lake
from tallylake.sources.table import Batch
from tallylake.sources.trail import parse_bodies, report_broken_files, explode_records
from tallylake.streaming import runner
from tallylake.streaming.runner import AVAILABLE_NOW, Pace

MAX_DELAY = timedelta(hours=3)

# State has one entry per call, so keep it on executor disk and checkpoint only each batch's changes.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_audit_filter(
    spark: SparkSession,
    lake_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    max_delay: timedelta = MAX_DELAY,
) -> DataFrame:
    """Stream the workspace's deduplicated API calls from the trail to the audit table and return the stored calls.

    Spark's keyed state holds the earliest delivery of each event ID, so no batch scans the table's history.
    Duplicates are dropped, except for an earlier delivery with different values, which is appended and supersedes
    the stored record. The result is therefore independent of file order and batch size.

    For the same reason, lateness is based on each record's delivery time rather than a watermark. Late and invalid
    records are quarantined in ``invalid_calls``, and corrupt file names are recorded in ``broken_trail_files``.
    """
    lake = Lake(spark, lake_dir)
    lake.settings.require_trail()
    output = lake.output(target)
    audit_table = output.audit_table()

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with persisted(batch_df):
            audit_table.append_batch(batch_df.where("reason is null"), batch)
            rejected_df = batch_df.where("reason is not null and is_whole").drop(
                "is_whole"
            )
            output.set_aside("invalid_calls", rejected_df, batch)
            if lake.settings.trail_dir:
                report_broken_files(batch_df, output, batch)

    deduplicated_df = _deduplicate_deliveries(
        _stream_validated_records(lake, pace, max_delay)
    )
    runner.run(
        runner.foreach_batch_writer(deduplicated_df, write_batch).outputMode("update"),
        output,
        "audit_filter",
        pace,
        _ROCKSDB_STATE_STORE_CONF,
    )
    return audit_table.first_deliveries().select(*audit_rows.CALL_SUMMARY_COLUMNS)


def stream_bus_delivery(
    spark: SparkSession,
    lake_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Write the workspace's full envelopes to ``<target>/bus_events`` as gzip JSON lines and read them back."""
    lake = Lake(spark, lake_dir)
    output = lake.output(target)
    output_dir = f"{output.root}/{BUS_FOLDER}"
    if files.is_within(spark, output_dir, lake.path("api_events")):
        raise ValueError(
            f"JSON files in {output_dir} would make the Parquet audit table unreadable."
        )
    if lake.settings.delivery_dir and files.is_within(
        spark, output_dir, f"{lake.settings.delivery_dir}/{BUS_FOLDER}"
    ):
        raise ValueError(
            f"The stream would read the files that it writes to {output_dir}: give another target."
        )
    files.require_format(spark, [output_dir], ".json.gz")

    envelopes_df = audit_rows.filter_workspace_envelopes(
        runner.envelope_stream(lake, pace), lake.settings
    )
    writer = (
        to_source_field_names(envelopes_df)
        .writeStream.format("json")
        .options(path=output_dir, compression="gzip")
    )
    runner.run(writer, output, "bus_delivery", pace)
    written_df, _ = read_envelopes(spark.read.text(output_dir).toDF("line"))
    return written_df.selectExpr(
        "id",
        "time",
        "region",
        "detail.eventname as event_name",
        "detail.errorcode as error_code",
        "detail.readonly as read_only",
    )


def _stream_validated_records(
    lake: Lake, pace: Pace, max_delay: timedelta
) -> DataFrame:
    """Stream the workspace's calls and corrupt-file records with a rejection ``reason`` (null if valid)."""
    if lake.settings.trail_dir:
        records_df = explode_records(
            parse_bodies(runner.trail_file_stream(lake, pace), lake.settings.service)
        )
    else:
        default_file_columns = {
            "object_key": lit(None).cast("string"),
            "is_whole": lit(True),
        }
        records_df = runner.table_stream(lake, "trail_records", pace).withColumns(
            default_file_columns
        )
    filtered_df = records_df.where(
        audit_rows.is_workspace_record(lake.settings) | ~col("is_whole")
    )
    calls_df = filtered_df.select(
        *audit_rows.trail_call_columns(),
        "eventtime",
        "delivered_at",
        "object_key",
        "is_whole",
    )
    delay_micros = unix_micros("delivered_at") - unix_micros("event_time")
    late_reason = when(delay_micros > max_delay // timedelta(microseconds=1), "late")
    return calls_df.withColumn(
        "reason", coalesce(audit_rows.rejection_reason(), late_reason)
    )


def _deduplicate_deliveries(calls_df: DataFrame) -> DataFrame:
    """Emit each batch's new calls and rejected records, plus earlier deliveries that may correct a stored call.

    In a stream, ``current_timestamp`` is the batch timestamp, which stays the same when the batch is replayed.
    """
    rejection_hash = expr(
        "if(reason is null, null, xxhash64(reason, delivered_at, eventtime, object_key))"
    )
    annotated_df = calls_df.withColumns(
        {
            "call": struct("*"),
            "content": xxhash64(*AUDIT_COLUMNS),
            "seen_at": current_timestamp(),
        }
    )
    state_df = annotated_df.groupBy("event_id", rejection_hash.alias("rejection")).agg(
        F.min(struct("delivered_at", "seen_at", "call")).alias("first"),
        F.max("seen_at").alias("now"),
        expr("min(seen_at) = max(seen_at) or min(content) != max(content) as is_news"),
    )
    return state_df.where("first.seen_at = now and is_news").select("first.call.*")
