"""Data loss prevention (DLP) reports on policy decisions and setting changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit, nullif

from tallylake.functions import json_text
from tallylake.functions.times import event_millis, event_time, millis_to_timestamp
from tallylake.operators.as_of import as_of_join
from tallylake.periods import Period
from tallylake.sources.lake import Lake


def dlp_decisions(
    spark: SparkSession, lake_dir: str, period: Period | None = None
) -> DataFrame:
    """Aggregate DLP event counts, bytes and distinct users by event type and policy action.

    The service's own 'system' user is excluded from the user count. File names are never read.
    """
    events = Lake(spark, lake_dir).table("dlp_logs", period)
    return events.groupBy("event_type", "policy_action").agg(
        count("*").alias("events"),
        F.sum("file_size").alias("bytes"),
        count_distinct(nullif("user_arn", lit("system"))).alias("users"),
    )


def dlp_setting_changes(
    spark: SparkSession, lake_dir: str, period: Period | None = None
) -> DataFrame:
    """Return the DLP setting history: one row per changed field, with its old and new values."""
    updates = (
        Lake(spark, lake_dir)
        .table("dlp_logs", period)
        .where("event_type = 'DLP_SETTING_UPDATED'")
    )
    field_changes = updates.select(
        "dlp_setting_id",
        "request_id",
        event_time().alias("event_time"),
        "last_updated_by",
        explode(
            json_text.parse_json_map("changes", "struct<old string, new string>")
        ).alias("field", "change"),
    )
    return field_changes.selectExpr(
        "*", "change.old as old_value", "change.new as new_value"
    ).drop("change")


def dlp_uninspected_files(
    spark: SparkSession, lake_dir: str, period: Period | None = None
) -> DataFrame:
    """Join each failed inspection to the DLP setting in effect at the time, to find files allowed unchecked.

    The as-of join takes the latest change at or before the failure, even if it predates ``period``. Deletions
    win timestamp ties. Setting columns are null if there is no match. File names are never read.
    """
    lake = Lake(spark, lake_dir)
    failure_columns = [
        "user_arn",
        "dlp_setting_id",
        "failure_type",
        "policy_action",
        "file_size",
    ]
    failures = lake.table("dlp_logs", period).where(
        "event_type = 'DLP_INSPECTION_FAILED'"
    )
    setting_changes = (
        lake.table("dlp_logs")
        .where(
            "event_type in ('DLP_SETTING_CREATED', 'DLP_SETTING_UPDATED', 'DLP_SETTING_DELETED')"
        )
        .withColumns(
            {
                "millis": event_millis(),
                "deleted": col("event_type") == "DLP_SETTING_DELETED",
            }
        )
        .select(
            "dlp_setting_id",
            "millis",
            "deleted",
            "event_type",
            "status",
            "provider_outage_mode",
        )
    )
    timestamped_failures = failures.select(
        "request_id", event_millis().alias("millis"), *failure_columns
    )
    return as_of_join(
        timestamped_failures, setting_changes, "dlp_setting_id", "millis"
    ).select(
        "request_id",
        millis_to_timestamp("millis").alias("event_time"),
        *failure_columns,
        col("in_force.event_type").alias("setting_event"),
        col("in_force.status").alias("setting_status"),
        "in_force.provider_outage_mode",
        millis_to_timestamp("in_force.millis").alias("setting_time"),
    )
