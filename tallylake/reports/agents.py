"""Reports on chat agent lifecycle, permissions and shared spaces, derived from the agent change log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    explode_outer,
    expr,
    struct,
    when,
)

from tallylake.functions import json_text
from tallylake.functions.labels import user_name
from tallylake.functions.times import (
    event_day,
    event_millis,
    event_time,
    millis_to_timestamp,
)
from tallylake.operators.components import connected_components
from tallylake.operators.frames import union_all
from tallylake.operators.joins import salted_lookup_join
from tallylake.operators.latest import max_row_per_key
from tallylake.periods import Period
from tallylake.scratch import materialise
from tallylake.sources.lake import Lake


def agent_lifecycle_daily(
    spark: SparkSession, lake_dir: str, period: Period | None = None
) -> DataFrame:
    """Count chat agent creations, updates, deletions and permission changes per day."""
    changes_df = Lake(spark, lake_dir).table("agent_metadata_logs", period)
    return changes_df.groupBy(event_day().alias("day"), "event_name").agg(
        count("*").alias("operations"),
        count_distinct("agent_id").alias("agents"),
        count_distinct("user_arn").alias("users"),
    )


def agent_current_state(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the latest state of each chat agent. Deletions take precedence on timestamp ties."""
    latest_df = max_row_per_key(
        _read_agent_changes(Lake(spark, lake_dir)),
        ["agent_id"],
        [
            "changed_at",
            "deleted",
            "event_name",
            "version",
            "agent_name",
            "agent_status",
        ],
        F.min(when(col("event_name") == "CreateAgent", event_time())).alias(
            "created_at"
        ),
    )
    return latest_df.select(
        "agent_id",
        "agent_name",
        "agent_status",
        "version",
        col("event_name").alias("last_event"),
        "deleted",
        "created_at",
        millis_to_timestamp("changed_at").alias("changed_at"),
    )


def agent_permission_changes(
    spark: SparkSession, lake_dir: str, period: Period | None = None
) -> DataFrame:
    """Return the audit trail of permission grants and revocations on chat agents.

    One row per change, principal and action. A truncated JSON list yields no rows rather than a partial result.
    """
    changes_df = Lake(spark, lake_dir).table("agent_metadata_logs", period)
    unpivoted_df = changes_df.select(
        "agent_id",
        "request_id",
        event_time().alias("event_time"),
        user_name().alias("changed_by"),
        expr(
            "stack(2, 'granted', permissions_granted, 'revoked', permissions_revoked) as (direction, list)"
        ),
    )
    return _explode_permissions(unpivoted_df, "list")


def agent_access_rights(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the current permissions on each existing chat agent and when each was last recorded.

    Starts from the latest parseable permissions snapshot and applies all later grants and revocations
    in order. Revocations take precedence over grants on timestamp ties.
    """
    changes_df = _read_agent_changes(Lake(spark, lake_dir))
    is_parseable = _parse_permissions("permissions_state").isNotNull()
    snapshot = F.max(
        when(is_parseable, struct("changed_at", col("permissions_state").alias("list")))
    ).alias("state")
    agents_df = max_row_per_key(
        changes_df, ["agent_id"], ["changed_at", "deleted"], snapshot
    )
    existing_df = agents_df.where("not deleted").select("agent_id", "state")
    deltas_df = salted_lookup_join(changes_df, existing_df, "agent_id", "inner").where(
        "state is null or changed_at > state.changed_at"
    )
    unpivot_sql = "stack(2, false, permissions_granted, true, permissions_revoked) as (revoked, list)"
    permission_lists_df = union_all(
        [
            existing_df.selectExpr("agent_id", "state.*", "false as revoked"),
            deltas_df.selectExpr("agent_id", "changed_at", unpivot_sql),
        ]
    )
    permission_events_df = _explode_permissions(permission_lists_df, "list")
    latest_df = max_row_per_key(
        permission_events_df,
        ["agent_id", "principal", "action"],
        ["changed_at", "revoked"],
    )
    stated_at = millis_to_timestamp("changed_at").alias("stated_at")
    return latest_df.where("not revoked").select(
        "agent_id", stated_at, "principal", "action"
    )


def agent_space_groups(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Group existing chat agents that are connected, directly or transitively, by shared spaces.

    Each agent gets an edge to the anchor (minimum agent ID) of each of its spaces. This yields the same
    connected components as linking all pairs, with only one edge per agent-space attachment.
    """
    latest_df = _latest_changes_for_existing_agents(Lake(spark, lake_dir))
    agent_spaces_df = materialise(
        latest_df.select(
            "agent_id", explode_outer(json_text.strings("spaces")).alias("space")
        )
    )

    anchors_df = (
        agent_spaces_df.dropna(subset="space")
        .groupBy("space")
        .agg(F.min("agent_id").alias("anchor"))
    )
    edges_df = salted_lookup_join(agent_spaces_df, anchors_df, "space", "inner").select(
        "agent_id", "anchor"
    )
    components_df = connected_components(edges_df)

    # Attribute each space only to its anchor so that it is counted once per group.
    combined_df = union_all(
        [
            agent_spaces_df.selectExpr("agent_id", "agent_id as group_id"),
            components_df.selectExpr("node as agent_id", "component as group_id"),
            anchors_df.selectExpr("anchor as agent_id", "space"),
        ]
    )
    agents_df = materialise(
        combined_df.groupBy("agent_id").agg(
            F.min("group_id").alias("group_id"), count("space").alias("spaces")
        )
    )
    groups_df = agents_df.groupBy("group_id").agg(
        count("*").alias("group_agents"), F.sum("spaces").alias("group_spaces")
    )
    return salted_lookup_join(agents_df, groups_df, "group_id").select(
        "agent_id", "group_id", "group_agents", "group_spaces"
    )


def _read_agent_changes(lake: Lake) -> DataFrame:
    changes_df = lake.table("agent_metadata_logs").dropna(subset="agent_id")
    return changes_df.withColumns(
        {"changed_at": event_millis(), "deleted": expr("event_name <=> 'DeleteAgent'")}
    )


def _latest_changes_for_existing_agents(lake: Lake) -> DataFrame:
    """Return all changes at each agent's latest timestamp, excluding agents deleted at that timestamp."""
    changes_df = _read_agent_changes(lake)
    existing_df = max_row_per_key(
        changes_df, ["agent_id"], ["changed_at", "deleted"]
    ).where("not deleted")
    latest_times_df = existing_df.selectExpr("agent_id", "changed_at as newest")
    return salted_lookup_join(changes_df, latest_times_df, "agent_id", "inner").where(
        "changed_at = newest"
    )


def _explode_permissions(df: DataFrame, permissions_column: str) -> DataFrame:
    """Explode a JSON permissions array into one row per ``principal`` and ``action``, dropping the JSON column."""
    other_columns = [column for column in df.columns if column != permissions_column]
    entries_df = df.withColumn("entry", explode(_parse_permissions(permissions_column)))
    return entries_df.selectExpr(
        *other_columns, "entry.principal", "explode(entry.actions) as action"
    )


def _parse_permissions(permissions_column: str) -> Column:
    return json_text.parse_json_array(
        permissions_column, "struct<principal string, actions array<string>>"
    )
