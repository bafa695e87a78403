"""Event time expressions for epoch seconds and milliseconds, ISO-8601 strings and UTC dates."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from tallylake.periods import Period

# Logs mix epoch seconds and milliseconds. This value is the year 5138 in seconds and 1973 in
# milliseconds, so the unit of any realistic timestamp can be inferred from its magnitude.
EPOCH_MILLIS_THRESHOLD = 10**11

_IN_MILLISECONDS = f"event_timestamp > {EPOCH_MILLIS_THRESHOLD}"
_EVENT_SECONDS = f"if({_IN_MILLISECONDS}, event_timestamp div 1000, event_timestamp)"
_ISO_8601 = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"


def is_epoch_millis() -> Column:
    return expr(_IN_MILLISECONDS)


def event_millis() -> Column:
    """Return a log row's event time in epoch milliseconds, used as the sort key."""
    return expr(f"if({_IN_MILLISECONDS}, event_timestamp, event_timestamp * 1000)")


def event_time() -> Column:
    """Return a log row's event time, truncated to seconds for reporting."""
    return expr(f"timestamp_seconds({_EVENT_SECONDS})")


def event_day() -> Column:
    """Return a log row's event date in UTC."""
    return expr(f"date_from_unix_date(int({_EVENT_SECONDS} div 86400))")


def millis_to_timestamp(millis_col: str) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to seconds."""
    return expr(f"timestamp_seconds({millis_col} div 1000)")


def utc_day(timestamp_col: str) -> Column:
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    )


def parse_iso_timestamp(column: str) -> Column:
    """Parse an ISO-8601 timestamp. Return null if the date is invalid or the time or offset is missing."""
    return expr(
        f"if({column} rlike r'{_ISO_8601}', try_cast({column} as timestamp), null)"
    )


def logged_in_period(period: Period) -> Column:
    """Return whether a log row is in the period, using ranges on the raw column for Parquet predicate pushdown."""
    start = int(period.start.timestamp())
    end = int(period.end.timestamp())
    return expr(
        f"event_timestamp between {start} and {min(end - 1, EPOCH_MILLIS_THRESHOLD)}"
        f" or event_timestamp between {max(start * 1000, EPOCH_MILLIS_THRESHOLD + 1)} and {end * 1000 - 1}"
    )


def is_in_period(timestamp_col: Column, period: Period) -> Column:
    return (timestamp_col >= period.start) & (timestamp_col < period.end)


def event_time_for_table(table: str) -> Column:
    """Return the event time expression for a usage log or either audit table."""
    if table == "api_events":
        return col("event_time")
    return parse_iso_timestamp("time") if table == "bus_events" else event_time()
