"""Approximate distinct counts for any date range, without rescanning the chat log.

Daily distinct counts are not additive, but daily HyperLogLog sketches can be merged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc

from tallylake.functions.labels import user_name
from tallylake.functions.sketches import distinct_sketch, merged_estimate
from tallylake.functions.times import event_day
from tallylake.sources.lake import Lake


def build_daily_summaries(turns: DataFrame) -> DataFrame:
    """Return the turn count and the user and conversation sketches for each day and agent."""
    return turns.groupBy(event_day().alias("day"), "agent_id").agg(
        count("*").alias("turns"),
        distinct_sketch(user_name()).alias("users"),
        distinct_sketch(col("conversation_id")).alias("conversations"),
    )


def roll_up(summaries: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate daily summaries to a coarser grain. Turn counts remain exact."""
    return summaries.groupBy(*keys).agg(
        F.sum("turns").alias("turns"),
        merged_estimate("users").alias("active_users"),
        merged_estimate("conversations").alias("conversations"),
    )


def approx_active_users(
    spark: SparkSession, lake_dir: str, target: str | None = None
) -> DataFrame:
    """Write the ``agent_days`` summaries, and estimate users and conversations per agent and month."""
    lake = Lake(spark, lake_dir)
    summaries = build_daily_summaries(lake.table("chat_logs"))
    table = lake.output(target).store("agent_days", summaries.schema)
    table.replace(summaries)
    return roll_up(table.read(), trunc("day", "month").alias("month"), "agent_id")
