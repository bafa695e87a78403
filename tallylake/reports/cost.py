"""Cost reports on agent-hour usage and billable overage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc, desc_nulls_last

from tallylake.datasets.agent_hours import agent_hours
from tallylake.functions.times import event_day
from tallylake.functions.usage import total
from tallylake.periods import Period
from tallylake.sources.lake import Lake


def agent_hours_by_surface(
    spark: SparkSession, lake_dir: str, period: Period | None = None
) -> DataFrame:
    """Sum agent hours by product surface, split into included hours and billable overage."""
    records = Lake(spark, lake_dir).table("agent_hours_logs", period)
    totals = records.groupBy("reporting_service", "usage_group").agg(
        F.round(F.sum("usage_hours"), 4).alias("hours"), count("*").alias("records")
    )
    return totals.orderBy(desc_nulls_last("hours"))


def sheet_agent_hour_cost(
    spark: SparkSession, lake_dir: str, period: Period | None = None
) -> DataFrame:
    """Aggregate included hours, billable hours and distinct users per day, surface and subscription type.

    Hours with an unknown usage group count only towards ``usage_hours``, so it can exceed included plus overage.
    """
    records = agent_hours(Lake(spark, lake_dir).table("agent_hours_logs", period))
    grouped = records.groupBy(
        event_day().alias("day"), "reporting_service", "subscription_type"
    )
    return grouped.agg(*_hour_totals(), count_distinct("user_name").alias("users"))


def overage_by_user(
    spark: SparkSession, lake_dir: str, period: Period | None = None
) -> DataFrame:
    """Return total, included and billable agent hours per user, sorted by total hours descending."""
    records = agent_hours(Lake(spark, lake_dir).table("agent_hours_logs", period))
    user_totals = records.groupBy("user_name").agg(
        *_hour_totals(), count("*").alias("records")
    )
    return user_totals.orderBy(desc("usage_hours"), "user_name")


def _hour_totals() -> list[Column]:
    return [
        total(column).alias(column)
        for column in ("usage_hours", "included_hours", "overage_hours")
    ]
