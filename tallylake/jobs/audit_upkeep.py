"""Build a deduplicated copy of the append-only audit table.

Both jobs write to a separate lake and insert only missing calls. The source is never modified, so they are
idempotent and can be interrupted and rerun without losing or duplicating calls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tallylake.datasets.api_audit import deduplicate_calls
from tallylake.functions.times import utc_day
from tallylake.operators.frames import union_all
from tallylake.operators.latest import deduplicate_keep_first
from tallylake.periods import Period
from tallylake.sources import files
from tallylake.sources.audit_table import AuditTable
from tallylake.sources.lake import Lake
from tallylake.sources.trail import read_trail_calls


def audit_merge(
    spark: SparkSession,
    lake_dir: str,
    target: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Merge a stale audit table with new calls from the trail, and return it with each call's ``origin``.

    Existing calls are unchanged, and new calls use the values of their earliest delivery. ``period`` selects the
    trail's date partitions.
    """
    lake = Lake(spark, lake_dir)
    target_table = _get_target_audit_table(lake, target)
    target_table.insert_missing(deduplicate_calls(lake.table("api_events")))
    existing_calls = target_table.read()

    trail_calls = read_trail_calls(lake, "delivered_at", period=period, target=target)
    run = target_table.insert_missing(
        deduplicate_keep_first(trail_calls, "event_id", by="delivered_at"),
        existing_calls,
    )
    return union_all(
        calls.selectExpr(
            "event_id",
            "event_time",
            "event_name",
            "actor",
            "error_code",
            f"'{origin}' as origin",
        )
        for origin, calls in (
            ("stored", existing_calls),
            ("inserted", target_table.read(run)),
        )
    )


def audit_compaction(
    spark: SparkSession,
    lake_dir: str,
    target: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Deduplicate the audit table, or a period of it, into ``target``; return daily row counts before and after."""
    lake = Lake(spark, lake_dir)
    target_table = _get_target_audit_table(lake, target)
    source_calls = lake.table("api_events", period)
    target_table.insert_missing(
        deduplicate_calls(source_calls), target_table.read(period=period)
    )

    before_and_after = union_all(
        [
            source_calls.selectExpr("event_time", "false as compacted"),
            target_table.read(period=period).selectExpr(
                "event_time", "true as compacted"
            ),
        ]
    )
    return before_and_after.groupBy(utc_day("event_time").alias("event_date")).agg(
        count_if(~col("compacted")).alias("rows_before"),
        count_if("compacted").alias("rows_after"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def _get_target_audit_table(lake: Lake, target: str | None) -> AuditTable:
    output = lake.output(target)
    if files.is_within(lake.spark, output.path("api_events"), lake.path("api_events")):
        raise ValueError(
            "The audit table cannot be rewritten into itself: give another target."
        )
    return output.audit_table()
