"""API audit dataset: caller, operation, origin and outcome per call. Both audit sources yield the same schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tallylake.datasets.spec import (
    AUDIT_SOURCE,
    Dataset,
    dimension,
    measure,
    time_dimension,
)
from tallylake.functions.calls import call_failed
from tallylake.functions.labels import flag
from tallylake.operators.audit_rows import extract_bus_calls
from tallylake.operators.latest import deduplicate_keep_first
from tallylake.periods import Period
from tallylake.sources.lake import Lake


def deduplicate_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate audit rows by ``event_id``. Overlapping runs write duplicates by design."""
    return deduplicate_keep_first(calls, "event_id", by="event_time")


def read_audit_calls(
    lake: Lake, period: Period | None = None, where: Column | None = None
) -> DataFrame:
    """Read API calls from the configured audit source as audit rows with a ``failed`` flag.

    The ``period`` and ``where`` filters are applied before any shuffle.
    """
    predicate = lit(True) if where is None else where
    if lake.settings.audit_source == "trail":
        return deduplicate_calls(
            lake.table("api_events", period).where(predicate)
        ).withColumn("failed", call_failed())
    if lake.settings.audit_source == "bus":
        failed = expr("coalesce(detail.errorcode, '') != '' as failed")
        return extract_bus_calls(
            lake.table("bus_events", period), lake.settings, failed
        ).where(predicate)
    raise ValueError("This lake has no audit source, so it knows no API calls.")


def api_audit(calls: DataFrame) -> DataFrame:
    """Add success, failure and total call counters to the output of ``read_audit_calls``."""
    failed = flag(col("failed"))
    return calls.withColumns(
        {"successful_calls": 1 - failed, "failed_calls": failed, "api_calls": lit(1)}
    )


API_AUDIT = Dataset(
    name="api_audit",
    description="The workspace's API calls, with their callers and errors.",
    tables=(AUDIT_SOURCE,),
    build=lambda lake, period: api_audit(read_audit_calls(lake, period)),
    # Column definitions, with display names and synonyms for dashboards and natural-language queries.
    fields=(
        dimension(
            "event_id", "Event ID", "What the copies of one call share.", hidden=True
        ),
        time_dimension("The time of the call, with fractions.", "when, date, time"),
        dimension(
            "event_name",
            "API Operation",
            "What was called.",
            "operation, api, action, call",
        ),
        dimension("event_source", "Event Source", "The service that was called."),
        dimension(
            "actor",
            "Actor",
            "The role, else the user, else the type.",
            "who, user, caller, principal",
        ),
        dimension(
            "actor_type", "Actor Type", "What sort of identity called.", "identity type"
        ),
        dimension(
            "source_ip",
            "Source IP",
            "Where the call came from.",
            "ip, address, from where",
        ),
        dimension(
            "user_agent",
            "User Agent",
            "The program that called.",
            "client, agent, tool",
        ),
        dimension(
            "error_code",
            "Error Code",
            "None for a call that worked.",
            "error, failure, denied",
        ),
        dimension(
            "error_message",
            "Error Message",
            "The error in words, or None.",
            "message, reason",
        ),
        dimension(
            "is_read_only",
            "Read Only",
            "As the trail says; No on the bus.",
            "readonly, read only, view",
        ),
        dimension(
            "operation_kind",
            "Operation Kind",
            "Told from the verb in the operation's name.",
            "kind, category, mutation, change type",
        ),
        dimension("aws_region", "Region", "Where the call was served.", "region"),
        measure(
            "successful_calls", "Successful Calls", "1 without an error.", "successes"
        ),
        measure(
            "failed_calls",
            "Failed Calls",
            "1 with any error.",
            "failures, errors, denied, access denied",
        ),
        measure(
            "api_calls",
            "API Calls",
            "1 in every row.",
            "calls, requests, volume, activity",
        ),
    ),
)


def api_audit_dataset(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return deduplicated API calls with success and failure counters, and register the ``api_audit`` view."""
    return API_AUDIT.publish(Lake(spark, lake_dir))


def api_audit_from_bus(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Build the API audit dataset from event-bus envelopes (no read-only calls), for accounts without a trail."""
    return API_AUDIT.publish(Lake(spark, lake_dir).override(audit_source="bus"))
