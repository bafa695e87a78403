"""Index storage dataset: the current size of every knowledge base and space.

A source logs a snapshot of its total size on every change, so summing the log would overcount.
"""

from pyspark.sql import DataFrame, SparkSession

from tallylake.datasets.spec import Dataset, dimension, measure, time_dimension
from tallylake.functions.times import is_in_period, event_millis, millis_to_timestamp
from tallylake.functions.usage import megabytes
from tallylake.operators.latest import max_row_per_key
from tallylake.periods import Period
from tallylake.sources.lake import Lake

# Ties on reported_at are broken by the remaining columns, in this order.
_LATEST_REPORT_ORDER = (
    "reported_at",
    "bytes_consumed",
    "document_count",
    "total_index_bytes",
    "source_name",
    "source_type",
)


def to_size_reports(usage_logs: DataFrame) -> DataFrame:
    """Map index usage logs to the dataset's column names and add ``reported_at`` in epoch milliseconds."""
    return usage_logs.withColumn("reported_at", event_millis()).selectExpr(
        "source_arn",
        "reported_at",
        "consumed_source_size as bytes_consumed",
        "consumed_source_doc_count as document_count",
        "consumed_index_size as total_index_bytes",
        "source_name",
        "source_type",
    )


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each source from the output of ``to_size_reports``."""
    return max_row_per_key(reports, ["source_arn"], _LATEST_REPORT_ORDER)


def _build_index_storage(lake: Lake, period: Period | None) -> DataFrame:
    """Return current source sizes. ``period`` filters on the last update time and never selects an older snapshot."""
    sources = get_latest_reports(
        to_size_reports(lake.table("index_usage_logs"))
    ).withColumns(
        {
            "megabytes_consumed": megabytes("bytes_consumed", 3),
            "event_time": millis_to_timestamp("reported_at"),
        }
    )
    return (
        sources.where(is_in_period(sources["event_time"], period))
        if period
        else sources
    )


INDEX_STORAGE = Dataset(
    name="index_storage",
    description="The current size of every knowledge base and space, from its newest report.",
    tables=("index_usage_logs",),
    build=_build_index_storage,
    # Column definitions, with display names and synonyms for dashboards and natural-language queries.
    fields=(
        dimension(
            "source_name",
            "Source",
            "Its current name; not unique.",
            "knowledge base, space, name",
        ),
        dimension("source_type", "Source Type", "KB or SPACE.", "type, kind"),
        dimension("source_arn", "Source ARN", "Identifies the source through renames."),
        measure(
            "bytes_consumed",
            "Bytes Consumed",
            "Its size now.",
            "bytes, size, storage",
            type="bigint",
        ),
        measure(
            "megabytes_consumed",
            "MB Consumed",
            "The same in units of 2^20 bytes.",
            "mb, megabytes, storage used",
            type="double",
        ),
        measure(
            "document_count",
            "Documents Indexed",
            "How many documents it holds now.",
            "documents, docs, files, doc count",
            type="bigint",
        ),
        measure(
            "total_index_bytes",
            "Total Index Bytes",
            "The whole index as this report saw it, so never to be summed.",
            "index size, total storage",
            type="bigint",
            aggregation="maximum",
        ),
        time_dimension("The time of the newest report.", "when, last updated"),
    ),
)


def index_storage_dataset(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the current size of every knowledge base and space, and register the ``index_storage`` view."""
    return INDEX_STORAGE.publish(Lake(spark, lake_dir))
