"""Version history (SCD Type 2) of each chat agent, with answer quality metrics per version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallylake.datasets.chat import with_disliked_flag
from tallylake.functions.times import event_millis
from tallylake.functions.usage import total, turn_failed
from tallylake.operators.as_of import as_of_join
from tallylake.operators.frames import union_all
from tallylake.sources.lake import Lake

_COUNT_COLUMNS = ("turns", "failed_turns", "disliked_turns")


def agent_version_history(
    spark: SparkSession, lake_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return ``agent_versions``, with one row per agent and validity period.

    A create or update event opens a period, and the next create, update or delete closes it. Timestamp ties
    resolve to a delete, then to the greatest version and name. Late-arriving changes split past periods and late
    dislikes alter their counts, so each run fully rebuilds the table from the few columns it needs.
    """
    lake = Lake(spark, lake_dir)
    changes = (
        lake.table("agent_metadata_logs")
        .where("event_name in ('CreateAgent', 'UpdateAgent', 'DeleteAgent')")
        .withColumns(
            {"millis": event_millis(), "deleted": col("event_name") == "DeleteAgent"}
        )
        .select("agent_id", "millis", "deleted", "version", "agent_name")
        .distinct()
    )
    turn_counts = (
        with_disliked_flag(lake.table("chat_logs"), lake.table("feedback_logs"))
        .groupBy("agent_id", event_millis().alias("millis"))
        .agg(
            count("*").alias("turns"),
            count_if(turn_failed()).alias("failed_turns"),
            count("disliked").alias("disliked_turns"),
        )
    )
    # Emit two rows per change: one keeps its period even if it has no turns, the other closes the previous period.
    boundaries = changes.selectExpr(
        "agent_id", "stack(2, millis, null, millis - 1, millis) as (millis, ended_at)"
    )
    joined = as_of_join(
        union_all([turn_counts, boundaries]).dropna(subset="agent_id"),
        changes,
        "agent_id",
        "millis",
    )
    periods = (
        joined.where("not in_force.deleted")
        .groupBy("agent_id", "in_force")
        .agg(
            F.min("ended_at").alias("ended_at"),
            *[total(column).alias(column) for column in _COUNT_COLUMNS],
        )
        .selectExpr(
            "agent_id",
            "timestamp_millis(in_force.millis) as valid_from",
            "timestamp_millis(ended_at) as valid_to",
            "in_force.version",
            "in_force.agent_name",
            *_COUNT_COLUMNS,
        )
    )
    table = lake.output(target).store("agent_versions", periods.schema)
    table.replace(periods)
    return table.read()
