"""Checks that the audit table contains all workspace API calls and none from other services."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    try_divide,
)

from tallylake.functions.times import is_in_period, utc_day
from tallylake.health.verdict import CheckResult
from tallylake.operators.audit_rows import extract_bus_calls, is_valid_call
from tallylake.operators.frames import count_by, union_all
from tallylake.periods import Period
from tallylake.sources.lake import Lake
from tallylake.sources.trail import read_trail_calls


def audit_single_source_check(spark: SparkSession, lake_dir: str) -> DataFrame:
    """List the services in the audit table, and log an error if any is not the workspace service."""
    return check_single_source(Lake(spark, lake_dir)).reported()


def check_single_source(lake: Lake) -> CheckResult:
    """Fail if the audit table exposes another service's calls to the lake's readers."""
    audit_df = lake.table("api_events")
    is_allowed = col("event_source").eqNullSafe(lake.settings.service)
    sources_df = audit_df.groupBy("event_source").agg(
        count("*").alias("stored_rows"), count_distinct("event_id").alias("events")
    )
    message = f"api_events holds calls of services other than {lake.settings.service}."
    return CheckResult(
        sources_df.withColumn("allowed", is_allowed),
        [] if audit_df.where(~is_allowed).isEmpty() else [message],
    )


def audit_write_amplification(
    spark: SparkSession, lake_dir: str, period: Period | None = None
) -> DataFrame:
    """Report daily write amplification from overlapping runs. Calls stored only once may indicate missed runs."""
    audit_df = Lake(spark, lake_dir).table("api_events", period)
    events_df = count_by(
        audit_df, utc_day("event_time").alias("day"), "event_id", name="copies"
    )
    return events_df.groupBy("day").agg(
        F.sum("copies").alias("stored_rows"),
        count("*").alias("events"),
        avg("copies").alias("amplification"),
        F.max("copies").alias("max_copies"),
        count_if(col("copies") == 1).alias("single_copy_events"),
    )


def audit_gap_check(
    spark: SparkSession, lake_dir: str, period: Period | None = None
) -> DataFrame:
    """Count the workspace calls per day that are in the trail but missing from the audit table.

    A day with missing calls needs a backfill that covers its ``first_missing_time``.
    ``period`` filters the trail by delivery date.
    """
    lake = Lake(spark, lake_dir)
    combined_df = union_all(
        [
            read_trail_calls(lake, period=period).select("event_id", "event_time"),
            lake.table("api_events").selectExpr("event_id", "true as stored"),
        ]
    )
    events_df = combined_df.groupBy("event_id").agg(
        F.min("event_time").alias("event_time"), (count("stored") == 0).alias("missing")
    )
    grouped_by_day = events_df.dropna(subset="event_time").groupBy(
        utc_day("event_time").alias("day")
    )
    return grouped_by_day.agg(
        count("*").alias("trail_events"),
        count_if(~col("missing")).alias("stored_events"),
        count_if("missing").alias("missing_events"),
        expr("min(event_time) filter (where missing) as first_missing_time"),
    )


def bus_coverage(
    spark: SparkSession, lake_dir: str, period: Period | None = None
) -> DataFrame:
    """Report the daily share of workspace calls captured by the event bus, which never receives read calls.

    The trail and the bus assign unrelated event IDs, so there is no join key and only daily counts are compared.
    ``period`` filters both sources by delivery date.
    """
    lake = Lake(spark, lake_dir)
    trail_df = read_trail_calls(lake, period=period)
    raw_bus_df = lake.table("bus_events")
    if period:
        raw_bus_df = raw_bus_df.where(is_in_period(col("delivered_at"), period))
    bus_df = extract_bus_calls(raw_bus_df, lake.settings).where(
        is_valid_call() & (col("aws_region") == lake.settings.region)
    )
    combined_df = union_all(
        [
            trail_df.withColumn("on_bus", lit(False)),
            bus_df.withColumn("on_bus", lit(True)),
        ]
    )
    calls_df = combined_df.groupBy(
        utc_day("event_time").alias("day"), "on_bus", "event_id"
    ).agg(expr("bool_or(is_read_only = 'Yes') as is_read"))
    daily_df = calls_df.groupBy("day").agg(
        count_if(~col("on_bus")).alias("trail_calls"),
        count_if("is_read").alias("trail_reads"),
        count_if("on_bus").alias("bus_calls"),
    )
    return daily_df.withColumn("coverage", try_divide("bus_calls", "trail_calls"))
