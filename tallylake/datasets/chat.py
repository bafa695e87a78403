"""Chat activity datasets: turns joined to the ratings of their answers.

Unrated turns are always kept: they make up most of the traffic, and their share is itself a metric.
The joins in this module expect chat and feedback log rows as read from the lake.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from tallylake.datasets.spec import Dataset, dimension, measure, time_dimension
from tallylake.functions import usage
from tallylake.functions.labels import flag, user_name, yes_no
from tallylake.functions.times import event_millis, event_time
from tallylake.operators.frames import union_all
from tallylake.operators.joins import salted_lookup_join, match
from tallylake.operators.latest import max_row_per_key
from tallylake.periods import Period
from tallylake.sources.lake import Lake

ANSWER_KEY = "system_message_id"


def with_every_rating(turns: DataFrame, ratings: DataFrame) -> DataFrame:
    """Left join turns to all ratings of their answers. An answer rated twice produces two rows."""
    return match(
        turns,
        ratings.select(ANSWER_KEY, "feedback_type", "feedback_reason"),
        ANSWER_KEY,
        "left",
    )


def with_latest_rating(turns: DataFrame, ratings: DataFrame) -> DataFrame:
    """Left join each turn to the latest rating of its answer, keeping one row per turn.

    Timestamp ties are broken by the greatest feedback type, then reason, so the result is deterministic.
    """
    timestamped_ratings = ratings.withColumn("rated_at", event_millis())
    latest = max_row_per_key(
        timestamped_ratings,
        [ANSWER_KEY],
        ["rated_at", "feedback_type", "feedback_reason"],
    )
    return salted_lookup_join(turns, latest.drop("rated_at"), ANSWER_KEY)


def with_disliked_flag(turns: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add a ``disliked`` flag to each turn: true if its answer was ever rated not useful, otherwise null."""
    disliked_answers = (
        ratings.where(usage.rated_not_useful()).select(ANSWER_KEY).distinct()
    )
    return salted_lookup_join(
        turns, disliked_answers.withColumn("disliked", lit(True)), ANSWER_KEY
    )


def aggregate_answer_counts(turns: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count turns, ratings and verdicts (total, useful and not useful) per answer.

    Multiplying these counts gives the number of turn-rating pairs without materialising the join. Null answer IDs
    never match, so turns with a null ID are grouped into one row and ratings with a null ID into another.
    """
    turns_and_ratings = union_all(
        [
            turns.selectExpr(ANSWER_KEY, "true as is_turn"),
            ratings.selectExpr(ANSWER_KEY, "false as is_turn", "feedback_type"),
        ]
    )
    return turns_and_ratings.groupBy(
        ANSWER_KEY, expr(f"{ANSWER_KEY} is null and is_turn as unidentified_turns")
    ).agg(
        count_if("is_turn").alias("turns"),
        count_if(~col("is_turn")).alias("ratings"),
        count("feedback_type").alias("verdicts"),
        count_if(usage.rated_useful()).alias("useful"),
        count_if(usage.rated_not_useful()).alias("not_useful"),
    )


def with_turn_labels(turns: DataFrame) -> DataFrame:
    """Add the label and counter columns that do not depend on ratings."""
    return turns.withColumns(
        {
            "user_name": user_name(),
            "flow_id": when(usage.turn_in_flow(), col("flow_id")).otherwise(
                "Not a flow"
            ),
            "answer_cited_sources": yes_no(usage.has_entries("cited_resource")),
            "had_attachment": yes_no(usage.has_entries("file_attachment")),
            "succeeded": flag(usage.turn_succeeded()),
            "failed": flag(usage.turn_failed()),
            "turns": lit(1),
            "event_time": event_time(),
        }
    )


def with_rating_labels(rated_turns: DataFrame) -> DataFrame:
    """Add the rating label and counter columns to turns already joined to their ratings."""
    return rated_turns.withColumns(
        {
            "feedback_type": expr("coalesce(feedback_type, 'Not rated')"),
            "feedback_reason": expr("coalesce(feedback_reason, 'None')"),
            "was_rated": expr("int(feedback_type is not null)"),
            "rated_useful": flag(usage.rated_useful()),
            "rated_not_useful": flag(usage.rated_not_useful()),
        }
    )


def _read_turns(lake: Lake, period: Period | None) -> DataFrame:
    return with_turn_labels(lake.table("chat_logs", period))


def _build_rated_turns(
    rate: Callable[[DataFrame, DataFrame], DataFrame], lake: Lake, period: Period | None
) -> DataFrame:
    """Join turns to ratings using ``rate``. ``period`` filters only the turns, so late ratings are always included."""
    return with_rating_labels(
        rate(_read_turns(lake, period), lake.table("feedback_logs"))
    )


_RATING_COLUMNS = (
    "feedback_type",
    "feedback_reason",
    "was_rated",
    "rated_useful",
    "rated_not_useful",
)

# Column definitions, with display names and synonyms for dashboards and natural-language queries.
_FIELDS = (
    dimension(
        "conversation_id",
        "Conversation ID",
        "The chat that the turn is in.",
        "conversation, thread",
    ),
    dimension("user_message_id", "Question ID", "Identifies what was asked."),
    dimension(
        "system_message_id", "Answer ID", "Identifies the reply; ratings point to it."
    ),
    dimension(
        "user_name",
        "User",
        "The name at the end of the user's ARN.",
        "who, person, requester, asker",
    ),
    dimension(
        "user_type",
        "User Role",
        "The role that the user held.",
        "role, licence, license, tier",
    ),
    dimension(
        "status_code", "Outcome", "How the turn ended.", "status, result, outcome"
    ),
    dimension(
        "message_scope",
        "Grounding Scope",
        "Which sources the reply could use.",
        "scope, grounding",
    ),
    dimension(
        "agent_id",
        "Agent",
        "Who replied; SYSTEM is built in.",
        "chat agent, assistant, bot",
    ),
    dimension("flow_id", "Flow", "The flow behind the turn, if any."),
    dimension(
        "answer_cited_sources",
        "Cited Sources",
        "Yes if it names any.",
        "citation, cited, grounded",
    ),
    dimension(
        "had_attachment",
        "Had Attachment",
        "Yes if a file was sent along.",
        "attachment, file upload",
    ),
    dimension(
        "feedback_type",
        "Feedback",
        "The verdict; 'Not rated' is neutral.",
        "rating, thumbs, vote",
    ),
    dimension(
        "feedback_reason",
        "Feedback Reason",
        "The grounds for the verdict.",
        "reason, complaint, why",
    ),
    measure(
        "was_rated",
        "Rated Answers",
        "1 if there is a verdict.",
        "rated, feedback count",
    ),
    measure(
        "rated_useful", "Rated Useful", "1 if liked.", "thumbs up, positive, helpful"
    ),
    measure(
        "rated_not_useful",
        "Rated Not Useful",
        "1 if disliked.",
        "thumbs down, negative, unhelpful",
    ),
    measure(
        "succeeded",
        "Successful Answers",
        "1 if the turn ended well.",
        "success, answered",
    ),
    measure(
        "failed",
        "Failed Answers",
        "1 for any other known end.",
        "failures, errors, blocked, no answer",
    ),
    measure(
        "turns",
        "Chat Turns",
        "1 in every row.",
        "questions, messages, volume, interactions, chats",
    ),
    time_dimension(
        "The time of the turn, not of its rating.", "when, date, time, timestamp"
    ),
)
_DISTINCT_COUNTS = (("Active Users", "user_name"), ("Conversations", "conversation_id"))

CHAT_ACTIVITY = Dataset(
    name="chat_activity",
    description="Every chat turn with every rating of its answer.",
    tables=("chat_logs", "feedback_logs"),
    build=partial(_build_rated_turns, with_every_rating),
    fields=_FIELDS,
    distinct_counts=_DISTINCT_COUNTS,
)

CHAT_ACTIVITY_LATEST_RATING = Dataset(
    name="chat_activity_latest_rating",
    description="Every chat turn exactly once, with the newest rating of its answer.",
    tables=("chat_logs", "feedback_logs"),
    build=partial(_build_rated_turns, with_latest_rating),
    fields=_FIELDS,
    distinct_counts=_DISTINCT_COUNTS,
    shortcut=Dataset(
        name="chat_turns",
        description="Every chat turn, without its rating.",
        tables=("chat_logs",),
        build=_read_turns,
        fields=tuple(field for field in _FIELDS if field.name not in _RATING_COLUMNS),
    ),
)


def chat_activity_dataset(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return every chat turn joined to all ratings of its answer, and register the ``chat_activity`` view."""
    return CHAT_ACTIVITY.publish(Lake(spark, lake_dir))


def chat_activity_latest_rating(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return one row per turn with its latest rating, so re-rated answers are not double-counted.

    Also registers the ``chat_activity_latest_rating`` view, which has the same rows and all chat dataset columns.
    """
    return CHAT_ACTIVITY_LATEST_RATING.publish(Lake(spark, lake_dir)).select(
        "user_message_id",
        "system_message_id",
        "user_name",
        "agent_id",
        "status_code",
        "event_time",
        "feedback_type",
        "feedback_reason",
        "was_rated",
        "rated_useful",
        "rated_not_useful",
    )
