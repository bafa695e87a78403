"""Streaming ingestion of the usage logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallylake.jobs.log_load import LogLoader
from tallylake.operators.frames import count_by
from tallylake.sources.lake import Lake
from tallylake.streaming import runner
from tallylake.streaming.runner import AVAILABLE_NOW, Pace


def stream_log_ingest(
    spark: SparkSession,
    lake_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest each line exactly once, however late its file arrives, and return stored line counts per log and day.

    Quarantined lines are counted under a null day.
    """
    lake = Lake(spark, lake_dir)
    loader = LogLoader(lake.output(target))
    for log in loader.logs:
        if loader.table(log).head().was_replaced:
            raise ValueError(
                f"{log.name} was filled by a batch load, whose files this stream would load again."
            )
    lines_df = runner.line_stream(lake, lake.settings.log_types, pace)
    runner.run(
        runner.foreach_batch_writer(lines_df, loader.append),
        loader.output,
        "log_ingest",
        pace,
    )
    return count_by(
        loader.outcomes(), "log_table", col("event_date").alias("day"), name="lines"
    )
