"""API audit reports on read and write activity. Calls stored more than once are deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
)

from tallylake.datasets.api_audit import read_audit_calls
from tallylake.functions.calls import NO_ERROR, call_failed, is_read_operation
from tallylake.functions.labels import first_non_empty
from tallylake.functions.times import utc_day
from tallylake.operators.frames import count_by, rank_by_frequency, with_share
from tallylake.operators.latest import deduplicate_keep_first
from tallylake.periods import Period
from tallylake.sources.lake import Lake
from tallylake.sources.trail import read_trail_calls


def api_changes(
    spark: SparkSession, lake_dir: str, period: Period | None = None, top: int = 50
) -> DataFrame:
    """Return the most frequent write calls by operation, actor and error code.

    A call is a write if its operation name does not denote a read, regardless of its read-only flag.
    """
    calls = read_audit_calls(
        Lake(spark, lake_dir), period, where=~is_read_operation("event_name")
    )
    operation = col("event_name").alias("operation")
    error_code = first_non_empty("error_code", otherwise=NO_ERROR).alias("error_code")
    return rank_by_frequency(calls, operation, "actor", error_code, name="calls").limit(
        top
    )


def api_denied(
    spark: SparkSession, lake_dir: str, period: Period | None = None, top: int = 50
) -> DataFrame:
    """Return the most frequent denied or failed calls."""
    calls = read_audit_calls(
        Lake(spark, lake_dir), period, where=call_failed() & (col("error_code") != "")
    )
    operation = col("event_name").alias("operation")
    return rank_by_frequency(
        calls, operation, "error_code", "error_message", name="calls"
    ).limit(top)


def api_reads(
    spark: SparkSession, lake_dir: str, period: Period | None = None, top: int = 50
) -> DataFrame:
    """Return the most frequent read-only calls by operation and actor. The bus source does not capture reads."""
    calls = read_audit_calls(
        Lake(spark, lake_dir), period, where=col("is_read_only") == "Yes"
    )
    return rank_by_frequency(
        calls, col("event_name").alias("operation"), "actor", name="calls"
    ).limit(top)


def sheet_api_audit(
    spark: SparkSession, lake_dir: str, period: Period | None = None
) -> DataFrame:
    """Count calls, successes, failures and distinct actors per day and operation kind."""
    calls = read_audit_calls(Lake(spark, lake_dir), period)
    return calls.groupBy(utc_day("event_time").alias("day"), "operation_kind").agg(
        count("*").alias("api_calls"),
        count_if(~call_failed()).alias("successful_calls"),
        count_if(call_failed()).alias("failed_calls"),
        count_distinct("actor").alias("actors"),
    )


def read_change_mix(
    spark: SparkSession, lake_dir: str, period: Period | None = None
) -> DataFrame:
    """Return call counts and shares by read-only flag and name-derived operation kind, which can disagree."""
    calls = read_audit_calls(Lake(spark, lake_dir), period)
    return with_share(
        count_by(calls, "is_read_only", "operation_kind", name="calls"), "calls"
    )


def asset_access(
    spark: SparkSession, lake_dir: str, period: Period | None = None
) -> DataFrame:
    """Summarise access per asset and actor from the raw trail, the only source that lists resources.

    Calls are deduplicated by event ID, keeping the earliest delivery, and counted once per distinct asset.
    ``period`` selects the trail's daily partitions.
    """
    raw_calls = read_trail_calls(
        Lake(spark, lake_dir), "errorcode", "resources", "delivered_at", period=period
    )
    flagged_calls = raw_calls.selectExpr(
        "*",
        "resources.arn as assets",
        "is_read_only = 'Yes' as is_read",
        "errorcode != '' as failed",
    )
    calls = deduplicate_keep_first(flagged_calls, "event_id", by="delivered_at")
    accesses = calls.withColumn("asset_arn", explode(array_distinct("assets"))).dropna(
        subset="asset_arn"
    )
    return accesses.groupBy("asset_arn", "actor").agg(
        count_if("is_read").alias("read_calls"),
        count_if(~col("is_read")).alias("change_calls"),
        count_if("failed").alias("failed_calls"),
        F.max("event_time").alias("last_access"),
    )
