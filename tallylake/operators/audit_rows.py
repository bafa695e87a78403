"""Normalise API calls from both audit sources to a common schema. All functions also support streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tallylake.functions.calls import NO_ERROR, caller_name, operation_kind
from tallylake.functions.labels import first_non_empty, yes_no
from tallylake.functions.times import parse_iso_timestamp
from tallylake.schemas.api import AUDIT_COLUMNS
from tallylake.settings import Settings

# The audit columns that summarise a call: actor, operation, time and outcome.
CALL_SUMMARY_COLUMNS = (
    "event_id",
    "event_time",
    "event_name",
    "actor",
    "error_code",
    "is_read_only",
    "operation_kind",
)

# The trail record fields used to build an audit row.
CALL_FIELDS = tuple(
    "eventid eventtime eventsource eventname useridentity sourceipaddress useragent errorcode errormessage readonly "
    "awsregion region".split()
)


def is_valid_call() -> Column:
    """Check that a call has a time and an id. The audit table is organised by time and read by id."""
    return expr("event_time is not null and event_id is not null")


def rejection_reason() -> Column:
    """Return the reason a call fails validation, or null if it is valid."""
    return expr(
        "case when event_time is null then 'invalid time' when event_id is null then 'no id' end"
    )


def is_workspace_record(settings: Settings) -> Column:
    """Match the workspace's service and region. Every load from the trail into the audit table uses this filter."""
    return (col("eventsource") == settings.service) & (col("region") == settings.region)


def trail_call_columns() -> list[Column]:
    """Map a trail record to the audit columns. ``event_time`` is null if the record's timestamp is invalid."""
    return _audit_columns(
        call="",
        event_id=col("eventid"),
        event_time=parse_iso_timestamp("eventtime"),
        is_read_only=yes_no(expr("lower(readonly) = 'true'")),
        aws_region=col("awsregion"),
    )


def extract_trail_calls(
    records: DataFrame, settings: Settings, *passthrough_cols: str
) -> DataFrame:
    """Extract the workspace's calls from trail records as audit rows, appending ``passthrough_cols``."""
    return records.where(is_workspace_record(settings)).select(
        *trail_call_columns(), *passthrough_cols
    )


def extract_valid_trail_calls(
    records: DataFrame, settings: Settings, *passthrough_cols: str
) -> DataFrame:
    """Return the rows of ``extract_trail_calls`` that are valid for the audit table."""
    return extract_trail_calls(records, settings, *passthrough_cols).where(
        is_valid_call()
    )


def filter_workspace_envelopes(envelopes: DataFrame, settings: Settings) -> DataFrame:
    """Keep the envelopes that contain one of the workspace's API calls."""
    return envelopes.where(
        (col("source") == settings.bus_source)
        & (col("detail_type") == settings.bus_detail_type)
    )


def extract_bus_calls(
    envelopes: DataFrame, settings: Settings, *passthrough_cols: Column
) -> DataFrame:
    """Extract the workspace's calls from bus envelopes as audit rows. The bus never delivers read-only calls."""
    columns = _audit_columns(
        call="detail.",
        event_id=col("id"),
        event_time=parse_iso_timestamp("time"),
        is_read_only=lit("No"),
        aws_region=col("region"),
    )
    return filter_workspace_envelopes(envelopes, settings).select(
        *columns, *passthrough_cols
    )


def _audit_columns(call: str, **source_specific_cols: Column) -> list[Column]:
    """Build the audit columns in table order. ``call`` is the path prefix of the call's fields."""
    columns = {
        "event_name": col(f"{call}eventname"),
        "event_source": col(f"{call}eventsource"),
        "actor": caller_name(f"{call}useridentity"),
        "actor_type": first_non_empty(f"{call}useridentity.type", otherwise="unknown"),
        "source_ip": first_non_empty(f"{call}sourceipaddress", otherwise="unknown"),
        "user_agent": first_non_empty(f"{call}useragent", otherwise="unknown"),
        "error_code": first_non_empty(f"{call}errorcode", otherwise=NO_ERROR),
        "error_message": first_non_empty(f"{call}errormessage", otherwise=NO_ERROR),
        "operation_kind": operation_kind(f"{call}eventname"),
        **source_specific_cols,
    }
    return [columns[name].alias(name) for name in AUDIT_COLUMNS]
