"""Chat adoption and user activity reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    lag,
    lead,
    lit,
)

from tallylake import defaults
from tallylake.functions.labels import last_arn_segment, user_name
from tallylake.functions.times import event_day
from tallylake.functions.usage import (
    OVERAGE,
    has_entries,
    hours_in,
    total,
    turn_failed,
    turn_in_flow,
)
from tallylake.operators.daily import running_totals
from tallylake.operators.frames import rank_by_frequency, union_all
from tallylake.periods import Period
from tallylake.sources.lake import Lake

ACTIVITY_WINDOWS = {"active_1d": 1, "active_7d": 7, "active_30d": 30}


def daily_adoption(
    spark: SparkSession, lake_dir: str, period: Period | None = None
) -> DataFrame:
    """Count chat turns, distinct user ARNs and failures per day, latest day first."""
    turns_df = Lake(spark, lake_dir).table("chat_logs", period)
    daily_df = turns_df.groupBy(event_day().alias("day")).agg(
        count("*").alias("turns"),
        count_distinct("user_arn").alias("users"),
        count_if(turn_failed()).alias("failures"),
    )
    return daily_df.orderBy(desc("day"))


def top_users(
    spark: SparkSession, lake_dir: str, period: Period | None = None, top: int = 25
) -> DataFrame:
    """The busiest chat users, with their role.

    The name is the ARN's last piece as it is, so null and empty ones show up here instead of as 'unknown'.
    """
    turns_df = Lake(spark, lake_dir).table("chat_logs", period)
    raw_user_name = last_arn_segment("user_arn").alias("user_name")
    return rank_by_frequency(turns_df, raw_user_name, "user_type", name="turns").limit(
        top
    )


def sheet_adoption(
    spark: SparkSession, lake_dir: str, period: Period | None = None
) -> DataFrame:
    """Count turns, active users, conversations, and turns with flows or attachments per day and role.

    Users are identified by name. A conversation that spans midnight counts on both days.
    """
    turns_df = Lake(spark, lake_dir).table("chat_logs", period)
    return turns_df.groupBy(event_day().alias("day"), "user_type").agg(
        count("*").alias("turns"),
        count_distinct(user_name()).alias("active_users"),
        count_distinct("conversation_id").alias("conversations"),
        count_if(turn_in_flow()).alias("flow_turns"),
        count_if(has_entries("file_attachment")).alias("attachment_turns"),
    )


def rolling_active_users(
    spark: SparkSession, lake_dir: str, period: Period = defaults.REPORTING_PERIOD
) -> DataFrame:
    """Compute exact counts of daily, 7-day and 30-day active users, and new users, for each day in the period.

    Counts are running sums of deltas, which avoids replicating each user across windows. A user adds +1 when
    first active or back from a gap longer than the window, and -1 one window length after such a gap begins.
    """
    turns_df = Lake(spark, lake_dir).table("chat_logs")
    user_days_df = turns_df.select(
        user_name().alias("user_name"), event_day().alias("day")
    ).distinct()
    # After deduplication, each user's partition has at most one row per day, regardless of turn count.
    user_window = Window.partitionBy("user_name").orderBy("day")
    gaps_df = user_days_df.select(
        "day",
        datediff("day", lag("day").over(user_window)).alias("pause_before"),
        datediff(lead("day").over(user_window), "day").alias("pause_after"),
    )
    # Per metric: (increment condition, decrement condition, days until the decrement applies).
    delta_rules = {
        metric: (
            f"coalesce(pause_before > {days}, true)",
            f"coalesce(pause_after > {days}, true)",
            days,
        )
        for metric, days in ACTIVITY_WINDOWS.items()
    }
    delta_rules["new_users"] = ("pause_before is null", "pause_before is null", 1)
    stack_args = ", ".join(
        f"'{metric}', day, int({increment_when}), '{metric}', date_add(day, {days}), -int({decrement_when})"
        for metric, (increment_when, decrement_when, days) in delta_rules.items()
    )
    deltas_df = gaps_df.selectExpr(
        f"stack({2 * len(delta_rules)}, {stack_args}) as (figure, day, step)"
    ).selectExpr(
        "day",
        *[f"if(figure = '{metric}', step, 0) as {metric}" for metric in delta_rules],
    )
    return running_totals(deltas_df, period, list(delta_rules))


def user_usage_profile(
    spark: SparkSession, lake_dir: str, period: Period | None = None
) -> DataFrame:
    """Summarise chat turns, ratings, billed hours and blocked files per user across the logs.

    The logs are unioned rather than joined to avoid join fan-out.
    """
    lake = Lake(spark, lake_dir)
    columns_by_table = {
        "chat_logs": [event_day().alias("turn_day")],
        "feedback_logs": [lit(True).alias("rating")],
        "agent_hours_logs": ["usage_hours", hours_in(OVERAGE).alias("overage_hours")],
        "dlp_logs": [expr("event_type = 'DLP_FILE_BLOCKED' as blocked")],
    }
    activity_df = union_all(
        lake.table(table, period).select(user_name().alias("user_name"), *columns)
        for table, columns in columns_by_table.items()
    )
    return activity_df.groupBy("user_name").agg(
        count("turn_day").alias("turns"),
        count_distinct("turn_day").alias("active_days"),
        count("rating").alias("ratings"),
        total("usage_hours").alias("agent_hours"),
        total("overage_hours").alias("overage_hours"),
        count_if("blocked").alias("blocked_files"),
    )
