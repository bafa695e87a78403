"""Schemas for all supported lake input tables."""

from pyspark.sql.types import LongType, StructType, TimestampType

from tallylake.schemas.api import AUDIT_ROW, BUS_ENVELOPE, TRAIL_RECORD, struct
from tallylake.schemas.logs import LOG_SCHEMAS

_DELIVERED_AT = ("delivered_at", TimestampType())

TABLE_SCHEMAS: dict[str, StructType] = {
    **{name: log.table_schema() for name, log in LOG_SCHEMAS.items()},
    "api_events": AUDIT_ROW,
    "bus_events": StructType([*BUS_ENVELOPE, *struct(_DELIVERED_AT)]),
    "trail_records": StructType(
        [*TRAIL_RECORD, *struct("region", "year", "month", "day", _DELIVERED_AT)]
    ),
    # Raw files compacted into tables, to avoid archiving millions of small files.
    "log_lines": struct(("line_id", LongType()), "object_key", "line", _DELIVERED_AT),
    "trail_files": struct("object_key", "body", _DELIVERED_AT),
}
