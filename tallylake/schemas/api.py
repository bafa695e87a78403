"""Schemas for the three API call formats: trail record, event-bus envelope and audit row."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def struct(*fields: str | tuple[str, DataType]) -> StructType:
    """Build a StructType from (name, type) pairs. A name without a type defaults to StringType."""
    pairs = [
        (field, StringType()) if isinstance(field, str) else field for field in fields
    ]
    return StructType([StructField(name, data_type) for name, data_type in pairs])


def sql_type(data_type: DataType) -> str:
    """Render a data type as a SQL DDL string with backtick-quoted field names."""
    if isinstance(data_type, ArrayType):
        return f"array<{sql_type(data_type.elementType)}>"
    if isinstance(data_type, StructType):
        fields = ", ".join(
            f"`{field.name}` {sql_type(field.dataType)}" for field in data_type
        )
        return f"struct<{fields}>"
    return data_type.simpleString()


def _normalise_field_names(data_type: DataType) -> DataType:
    """Recursively lowercase field names and replace hyphens with underscores."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_normalise_field_names(data_type.elementType))
    if isinstance(data_type, StructType):
        return struct(
            *[
                (f.name.lower().replace("-", "_"), _normalise_field_names(f.dataType))
                for f in data_type
            ]
        )
    return data_type


# Source schema of a trail record. JSON keys are case-sensitive, and a case mismatch silently reads as
# null. Request and response bodies are omitted because their schema varies by call.
TRAIL_RECORD_JSON = struct(
    "eventID",
    "eventVersion",
    (
        "userIdentity",
        struct(
            "type",
            "principalId",
            "arn",
            "accountId",
            "invokedBy",
            "accessKeyId",
            "userName",
            (
                "sessionContext",
                struct(
                    ("attributes", struct("mfaAuthenticated", "creationDate")),
                    (
                        "sessionIssuer",
                        struct("type", "principalId", "arn", "accountId", "userName"),
                    ),
                ),
            ),
        ),
    ),
    "eventTime",
    "eventSource",
    "eventName",
    "awsRegion",
    "sourceIPAddress",
    "userAgent",
    "errorCode",
    "errorMessage",
    "requestID",
    ("resources", ArrayType(struct("ARN", "accountId", "type"))),
    "eventType",
    "apiVersion",
    "readOnly",
    "recipientAccountId",
    "sharedEventID",
    "vpcEndpointId",
)
TRAIL_RECORD = _normalise_field_names(TRAIL_RECORD_JSON)

# Source schema of an event-bus envelope. The API call is nested under "detail".
BUS_ENVELOPE_JSON = struct(
    "id",
    "version",
    "detail-type",
    "source",
    "account",
    "time",
    "region",
    (
        "detail",
        struct(
            "eventName",
            "eventSource",
            "eventTime",
            "awsRegion",
            "sourceIPAddress",
            "userAgent",
            "errorCode",
            "errorMessage",
            ("readOnly", BooleanType()),
            (
                "userIdentity",
                struct(
                    "type",
                    "userName",
                    "arn",
                    "principalId",
                    "accountId",
                    (
                        "sessionContext",
                        struct(("sessionIssuer", struct("userName", "arn", "type"))),
                    ),
                ),
            ),
        ),
    ),
)
BUS_ENVELOPE = _normalise_field_names(BUS_ENVELOPE_JSON)

# Schema of the audit table.
AUDIT_ROW = struct(
    "event_id",
    ("event_time", TimestampType()),
    "event_name",
    "event_source",
    "actor",
    "actor_type",
    "source_ip",
    "user_agent",
    "error_code",
    "error_message",
    "is_read_only",
    "operation_kind",
    "aws_region",
)
AUDIT_COLUMNS = tuple(AUDIT_ROW.names)
