"""Index storage and citation reports for knowledge sources."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    explode,
    lag,
    lit,
)

from tallylake import defaults
from tallylake.datasets.index_storage import get_latest_reports, to_size_reports
from tallylake.functions import json_text
from tallylake.functions.labels import last_arn_segment
from tallylake.functions.times import utc_day
from tallylake.functions.usage import has_entries, megabytes
from tallylake.operators.daily import running_totals
from tallylake.operators.joins import salted_lookup_join
from tallylake.operators.latest import max_row_per_key
from tallylake.periods import Period
from tallylake.sources.lake import Lake


def index_usage_current(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return current index storage per source, largest first."""
    sources = _current_sources(Lake(spark, lake_dir))
    return sources.orderBy(desc_nulls_last("bytes_consumed"), "source_arn").select(
        "source_type",
        "source_name",
        megabytes("bytes_consumed", 2).alias("mb"),
        col("document_count").alias("docs"),
    )


def sheet_index_storage(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Aggregate storage and document counts by source type, using the latest report per source."""
    sources = _current_sources(Lake(spark, lake_dir))
    return sources.groupBy("source_type").agg(
        count("*").alias("sources"),
        F.sum("bytes_consumed").alias("bytes_consumed"),
        F.sum(megabytes("bytes_consumed", 3)).alias("megabytes_consumed"),
        F.sum("document_count").alias("document_count"),
        F.max("total_index_bytes").alias("total_index_bytes"),
    )


def index_storage_history(
    spark: SparkSession, lake_dir: str, period: Period = defaults.REPORTING_PERIOD
) -> DataFrame:
    """Return total end-of-day index storage for every day in the period.

    Sources report only when they change. To avoid forward-filling every source across every day, totals are
    running sums of the deltas between each source's consecutive end-of-day reports.
    """
    reports = to_size_reports(Lake(spark, lake_dir).table("index_usage_logs"))
    with_day = reports.withColumn("day", utc_day("timestamp_millis(reported_at)"))
    daily_latest = max_row_per_key(
        with_day,
        ["source_arn", "day"],
        ["reported_at", "bytes_consumed", "document_count"],
    )

    metrics = ["sources", "bytes_consumed", "document_count"]
    snapshots = daily_latest.withColumn("sources", lit(1)).fillna(0, metrics)
    # Each window partition has at most one row per day, regardless of how often the source reports.
    source_window = Window.partitionBy("source_arn").orderBy("day")
    deltas = snapshots.withColumns(
        {name: col(name) - lag(name, 1, 0).over(source_window) for name in metrics}
    )
    return running_totals(deltas, period, metrics)


def source_citations(
    spark: SparkSession, lake_dir: str, period: Period | None = None
) -> DataFrame:
    """Return each source's current size and citation counts, to identify unused sources.

    The join key is the last segment of the source ARN. A turn is counted once per distinct source it cites.
    """
    lake = Lake(spark, lake_dir)
    cited_ids = json_text.parse_json_array("cited_resource", "struct<id string>")["id"]
    citation_counts = (
        lake.table("chat_logs", period)
        .where(has_entries("cited_resource"))
        .select("user_arn", explode(array_distinct(cited_ids)).alias("source_id"))
        .groupBy("source_id")
        .agg(
            count("*").alias("citing_turns"),
            count_distinct("user_arn").alias("citing_users"),
        )
    )
    sources = (
        _current_sources(lake)
        .dropna(subset="source_arn")
        .withColumn("source_id", last_arn_segment("source_arn"))
    )
    count_columns = ["citing_turns", "citing_users"]
    joined = salted_lookup_join(
        sources, citation_counts, "source_id", salt="source_arn"
    )
    return joined.select("source_arn", "bytes_consumed", *count_columns).fillna(
        0, count_columns
    )


def _current_sources(lake: Lake) -> DataFrame:
    return get_latest_reports(to_size_reports(lake.table("index_usage_logs")))
