"""CLI commands for initialising a lake and writing its tables."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tallylake.cli.options import (
    AS_OF,
    PERIOD,
    command,
    hours,
    instant,
    names,
    option,
    period_from_args,
)
from tallylake.jobs import (
    adoption_sketches,
    agent_versions,
    audit_filter,
    audit_upkeep,
    extracts,
    feed_upkeep,
    log_load,
    purge,
    state_tables,
)
from tallylake.operators.frames import count_by
from tallylake.settings import AUDIT_TABLES, Settings
from tallylake.sources.lake import Lake
from tallylake.streaming import api_calls, chat, index_state, logs
from tallylake.streaming.runner import AVAILABLE_NOW, Pace

STREAMS = {
    "logs": logs.stream_log_ingest,
    "audit": api_calls.stream_audit_filter,
    "bus": api_calls.stream_bus_delivery,
    "adoption": chat.stream_daily_adoption,
    "rated-turns": chat.stream_rated_turns,
    "index": index_state.stream_index_state,
}
REFRESHES = {
    "extracts": extracts.dataset_extract_refresh,
    "sketches": adoption_sketches.approx_active_users,
    "versions": agent_versions.agent_version_history,
}
UPSERTS = {
    "answers": (state_tables.chat_activity_upsert, "merge_action"),
    "documents": (state_tables.kb_document_state, "searchable"),
}

_TARGET = option(
    "--target",
    metavar="DIR",
    help="the lake to write to (default: the one that is read)",
)
_OTHER_TARGET = option(
    "--target", metavar="DIR", required=True, help="another lake to write to"
)
_LOG_TYPES = option(
    "--log-types", type=names, metavar="A,B", help="the usage logs to collect"
)
_SERVICE = option("--service", help="the service whose calls are kept")
_REGION = option("--region", help="the region whose trail folders are read")


@command(
    _LOG_TYPES,
    option(
        "--include-sensitive",
        action="store_true",
        help="opt in to storing content that users wrote",
    ),
    option("--audit-source", choices=AUDIT_TABLES),
    _SERVICE,
    option("--account", help="the account whose trail folders are read"),
    _REGION,
    option("--bus-source", help="the source of the workspace's envelopes"),
    option(
        "--bus-detail-type",
        help="the detail type of the envelopes that carry API calls",
    ),
    option("--delivery-dir", metavar="DIR", help="the folder in which log files land"),
    option("--trail-dir", metavar="DIR", help="the folder in which trail files land"),
    option("--trail-prefix", help="the key prefix before the trail's standard layout"),
    option(
        "--state-buckets", type=int, help="into how many parts a state table is hashed"
    ),
)
def init(spark: SparkSession, args: Namespace) -> str:
    """Save the settings for a new lake."""
    settings = Settings().override(
        **{name: getattr(args, name) for name in Settings.names()}
    )
    Lake(spark, args.lake, settings).save_settings()
    return settings.to_json()


@command(_TARGET, _LOG_TYPES)
def load_logs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load all delivered log files, overwriting the log tables."""
    return _count_rows_by(
        log_load.log_delivery_load(
            spark, args.lake, _resolve_target(args), args.log_types
        ),
        "log_table",
        "outcome",
    )


@command(_TARGET)
def load_bus(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load all delivered event-bus files, overwriting the envelope table."""
    return log_load.bus_delivery_load(spark, args.lake, _resolve_target(args))


@command()
def compact_logs(spark: SparkSession, args: Namespace) -> str:
    """Compact small files from streaming writes to the log tables, and list directories that can then be deleted."""
    return "\n".join(log_load.compact_logs(Lake(spark, args.lake)))


@command()
def compact_feeds(spark: SparkSession, args: Namespace) -> str:
    """Compact small files in the quarantine and rated_turns tables, and list directories that can then be deleted."""
    return "\n".join(feed_upkeep.compact_feeds(Lake(spark, args.lake)))


@command(
    _TARGET,
    AS_OF,
    option(
        "--lookback-hours",
        type=hours,
        default=audit_filter.HOURLY.lookback,
        help="how far back a run looks",
    ),
    option(
        "--interval-hours",
        type=hours,
        default=audit_filter.HOURLY.interval,
        help="how often runs are made",
    ),
    _SERVICE,
    _REGION,
)
def audit_run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one scheduled incremental load of recent API calls from the trail into the audit table."""
    schedule = audit_filter.Schedule(args.interval_hours, args.lookback_hours)
    calls = audit_filter.audit_hourly_run(
        spark,
        args.lake,
        _resolve_target(args),
        args.as_of,
        schedule,
        args.service,
        args.region,
    )
    return _count_rows_by(calls, "operation_kind")


@command(
    _TARGET,
    AS_OF,
    option(
        "--days",
        type=int,
        default=audit_filter.BACKFILL_DAYS,
        help="how many days of folders to read",
    ),
    option("--dry-run", action="store_true", help="count the calls, but write nothing"),
)
def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill the audit table with historical API calls from the trail. Safe to rerun."""
    calls = audit_filter.audit_backfill(
        spark, args.lake, _resolve_target(args), args.days, args.as_of, args.dry_run
    )
    return _count_rows_by(calls, "operation_kind")


@command(_OTHER_TARGET)
def purge_content(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the logs with user-generated content removed, preserving every row and all other values."""
    return purge.sensitive_content_purge(spark, args.lake, args.target).orderBy(
        "table_name", "day"
    )


@command(_OTHER_TARGET, *PERIOD)
def merge_audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge stored API calls with those from the trail into a deduplicated audit table."""
    return _count_rows_by(
        audit_upkeep.audit_merge(spark, args.lake, args.target, period_from_args(args)),
        "origin",
    )


@command(_OTHER_TARGET, *PERIOD)
def compact_audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the audit table, removing duplicates created by overlapping runs."""
    return audit_upkeep.audit_compaction(
        spark, args.lake, args.target, period_from_args(args)
    ).orderBy("event_date")


@command(option("table", choices=REFRESHES), _TARGET)
def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the dataset extracts, daily active-user sketches or agent version history."""
    return REFRESHES[args.table](spark, args.lake, _resolve_target(args))


@command(
    option("table", choices=UPSERTS),
    option(
        "--since",
        type=instant,
        required=True,
        metavar="TIME",
        help="the first delivery to merge; may overlap",
    ),
    _TARGET,
)
def upsert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert recently delivered records into the answer or document state table."""
    job, summary_column = UPSERTS[args.table]
    return _count_rows_by(
        job(spark, args.lake, _resolve_target(args), args.since), summary_column
    )


@command(
    option("job", choices=STREAMS),
    option(
        "--every",
        metavar="INTERVAL",
        help='keep running, such as "5 minutes" (default: catch up and stop)',
    ),
    option(
        "--max-bytes",
        type=int,
        default=AVAILABLE_NOW.max_bytes,
        help="the input of one batch",
    ),
    _TARGET,
)
def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job, resuming from its last checkpoint."""
    return STREAMS[args.job](
        spark, args.lake, _resolve_target(args), Pace(args.every, args.max_bytes)
    )


def _resolve_target(args: Namespace) -> str:
    return args.target or args.lake


def _count_rows_by(df: DataFrame, *group_columns: str) -> DataFrame:
    return count_by(df, *group_columns, name="rows").orderBy(*group_columns)


COMMANDS = (
    init,
    load_logs,
    load_bus,
    compact_logs,
    compact_feeds,
    audit_run,
    backfill,
    purge_content,
    merge_audit,
    compact_audit,
    refresh,
    upsert,
    stream,
)
