"""Answer quality reports based on chat outcomes and user feedback."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    isnull,
    unix_seconds,
    when,
)

from tallylake.datasets.chat import with_disliked_flag, with_latest_rating
from tallylake.functions import usage
from tallylake.functions.labels import first_non_empty
from tallylake.functions.times import event_day, event_millis, event_time
from tallylake.operators.frames import rank_by_frequency
from tallylake.operators.latest import max_row_per_key
from tallylake.periods import Period
from tallylake.sources.lake import Lake


def chat_errors(
    spark: SparkSession, lake_dir: str, period: Period | None = None
) -> DataFrame:
    """Count blocked or unanswered turns by status code, grounding scope and agent."""
    failed_turns = (
        Lake(spark, lake_dir).table("chat_logs", period).where(usage.turn_failed())
    )
    return rank_by_frequency(
        failed_turns, "status_code", "message_scope", "agent_id", name="turns"
    )


def feedback_breakdown(
    spark: SparkSession, lake_dir: str, period: Period | None = None
) -> DataFrame:
    """Count ratings by feedback type and user-selected reason.

    Includes repeat ratings of the same answer and ratings with no matching answer in the chat logs.
    """
    ratings = Lake(spark, lake_dir).table("feedback_logs", period)
    reason = first_non_empty("feedback_reason", otherwise="(none given)").alias(
        "feedback_reason"
    )
    return rank_by_frequency(ratings, "feedback_type", reason, name="ratings")


def sheet_answer_quality(
    spark: SparkSession, lake_dir: str, period: Period | None = None
) -> DataFrame:
    """Aggregate turn outcomes, citations and latest ratings per day and grounding scope.

    Ratings are attributed to the turn's date. ``satisfaction`` excludes ``unrated`` turns, reported separately.
    """
    lake = Lake(spark, lake_dir)
    turns = lake.table("chat_logs", period).withColumn(
        "cited", usage.has_entries("cited_resource")
    )
    turns_with_rating = with_latest_rating(turns, lake.table("feedback_logs"))
    daily_metrics = turns_with_rating.groupBy(
        event_day().alias("day"), "message_scope"
    ).agg(
        count("*").alias("turns"),
        count_if(usage.turn_succeeded()).alias("succeeded"),
        count_if(usage.turn_failed()).alias("failed"),
        count_if("cited").alias("cited"),
        *_rating_counts(),
        count_if(isnull("feedback_type")).alias("unrated"),
    )
    return daily_metrics.withColumn("satisfaction", usage.satisfaction())


def agent_scorecard(
    spark: SparkSession, lake_dir: str, period: Period | None = None
) -> DataFrame:
    """Return usage, failure rate and satisfaction for each chat agent, with its current name.

    Uses the latest rating per answer. ``agent_name`` is null for agents unchanged since logging began.
    """
    lake = Lake(spark, lake_dir)
    turns = lake.table("chat_logs", period).dropna(subset="agent_id")
    agent_metrics = (
        with_latest_rating(turns, lake.table("feedback_logs"))
        .groupBy("agent_id")
        .agg(
            count("*").alias("turns"),
            count_distinct("user_arn").alias("users"),
            (count_if(usage.turn_failed()) / count("*")).alias("failure_rate"),
            *_rating_counts(),
        )
        .withColumn("satisfaction", usage.satisfaction())
    )
    name_history = (
        lake.table("agent_metadata_logs")
        .dropna(subset="agent_name")
        .withColumn("at", event_millis())
    )
    latest_names = max_row_per_key(
        name_history, ["agent_id"], ["at", "agent_name"]
    ).drop("at")
    return latest_names.join(agent_metrics, "agent_id", "right")


def conversation_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Summarise each conversation's turn count, duration, failures, dislikes and whether it ended in failure.

    A turn is disliked if it was ever rated not useful. If turns tie on the latest timestamp, a failure in any
    of them sets ``ended_in_failure``.
    """
    lake = Lake(spark, lake_dir)
    turns = with_disliked_flag(
        lake.table("chat_logs").dropna(subset="conversation_id"),
        lake.table("feedback_logs"),
    )
    started_at = F.min(event_time())
    ended_at = F.max(event_time())
    last_failure_millis = F.max(when(usage.turn_failed(), event_millis()))
    return turns.groupBy("conversation_id").agg(
        count("*").alias("turns"),
        count_if(usage.turn_failed()).alias("failed_turns"),
        started_at.alias("started_at"),
        ended_at.alias("ended_at"),
        (unix_seconds(ended_at) - unix_seconds(started_at)).alias("duration_seconds"),
        last_failure_millis.eqNullSafe(F.max(event_millis())).alias("ended_in_failure"),
        count("disliked").alias("disliked_turns"),
    )


def _rating_counts() -> list[Column]:
    return [
        count_if(usage.rated_useful()).alias("rated_useful"),
        count_if(usage.rated_not_useful()).alias("rated_not_useful"),
    ]
