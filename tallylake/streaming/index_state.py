"""Current index storage, kept up to date as size reports arrive."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.datasets.index_storage import to_size_reports
from tallylake.functions.times import millis_to_timestamp
from tallylake.operators.latest import max_row_per_key
from tallylake.sources.lake import Lake
from tallylake.streaming import runner
from tallylake.streaming.runner import AVAILABLE_NOW, Pace

# Report columns stored in the state table. Columns after the timestamp break ties, in this order.
_STATE_COLUMNS = ("reported_at", "bytes_consumed", "document_count", "source_name")


def stream_index_state(
    spark: SparkSession,
    lake_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert size reports into the ``index_sources`` table. A late report never overwrites a newer one."""
    lake = Lake(spark, lake_dir)
    output = lake.output(target)
    transforms = {
        "index_usage_logs": lambda df: to_size_reports(df).select(
            "source_arn", *_STATE_COLUMNS
        )
    }
    state_table = output.state(
        "index_sources",
        runner.get_batch_schema(lake, transforms),
        ["source_arn"],
        _latest_per_source,
    )
    runner.stream_tables(
        lake, transforms, state_table.upsert, output, "index_state", pace
    )
    current_df = state_table.read().withColumn(
        "event_time", millis_to_timestamp("reported_at")
    )
    return current_df.select(
        "source_arn", "source_name", "bytes_consumed", "document_count", "event_time"
    )


def _latest_per_source(reports: DataFrame) -> DataFrame:
    return max_row_per_key(reports, ["source_arn"], _STATE_COLUMNS)
