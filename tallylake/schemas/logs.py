"""The seven usage logs. One declaration drives parsing, the typed tables and the health checks."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


class Kind(Enum):
    TEXT = auto()
    JSON = auto()
    INTEGER = auto()
    DECIMAL = auto()
    EPOCH = auto()


# Arrays and objects are stored as JSON text, so that a new nested key never breaks a table.
_STORED_AS = {
    Kind.TEXT: StringType(),
    Kind.JSON: StringType(),
    Kind.INTEGER: LongType(),
    Kind.DECIMAL: DoubleType(),
    Kind.EPOCH: LongType(),
}

# Each log uses one spelling of these envelope keys, but lines with the other one do occur.
TYPE_KEYS = ("log_type", "logType")
ACCOUNT_KEYS = ("account_id", "accountId")


@dataclass(frozen=True)
class LogField:
    """A key as the source spells it. ``values`` are the documented ones; others can occur."""

    key: str
    kind: Kind = Kind.TEXT
    sensitive: bool = False
    values: tuple[str, ...] = ()

    @property
    def column(self) -> str:
        return self.key.lower()

    @property
    def spellings(self) -> tuple[str, ...]:
        """Every key under which the field can arrive."""
        return next(
            (keys for keys in (TYPE_KEYS, ACCOUNT_KEYS) if self.key in keys),
            (self.key,),
        )


@dataclass(frozen=True)
class LogSchema:
    """A log's fields in delivery order. ``name`` is that of its folder and of its table."""

    name: str
    fields: tuple[LogField, ...]

    def __post_init__(self) -> None:
        counts = Counter(field.column for field in self.fields)
        if repeated := [column for column, count in counts.items() if count > 1]:
            raise ValueError(
                f"{self.name} declares a field twice: {', '.join(repeated)}."
            )
        keys = {key for field in self.fields for key in field.spellings}
        if absent := [
            field.key for field in _SNAKE_CASE_ENVELOPE if field.key not in keys
        ]:
            raise ValueError(f"{self.name} lacks envelope fields: {', '.join(absent)}.")

    def visible_fields(self, include_sensitive: bool) -> list[LogField]:
        return [
            field for field in self.fields if include_sensitive or not field.sensitive
        ]

    def column_of(self, key: str) -> str:
        """The column that holds a key, in whichever spelling the key is given."""
        return next(field.column for field in self.fields if key in field.spellings)

    @property
    def sensitive_columns(self) -> list[str]:
        return [field.column for field in self.fields if field.sensitive]

    def table_schema(self, include_sensitive: bool = True) -> StructType:
        fields = self.visible_fields(include_sensitive)
        columns = [
            StructField(field.column, _STORED_AS[field.kind]) for field in fields
        ]
        return StructType([*columns, StructField("delivered_at", TimestampType())])


_ORIGIN = (LogField("resource_arn"), LogField("event_timestamp", Kind.EPOCH))
_CAMEL_CASE_ENVELOPE = (*_ORIGIN, LogField("logType"), LogField("accountId"))
_SNAKE_CASE_ENVELOPE = (*_ORIGIN, LogField("log_type"), LogField("account_id"))

# The keys and documented values of each log, as the workspace delivers them.
CHAT = LogSchema(
    "chat_logs",
    (
        LogField("user_arn"),
        LogField("user_type"),
        LogField(
            "status_code", values=("success", "request_blocked", "no_answer_found")
        ),
        LogField("conversation_id"),
        LogField("system_message_id"),
        LogField(
            "message_scope",
            values=("all_resources", "specific_resources", "no_resources"),
        ),
        LogField("user_message_id"),
        LogField("user_message", sensitive=True),
        LogField("agent_id"),
        LogField("flow_id"),
        LogField("system_text_message", sensitive=True),
        LogField("user_selected_resources", Kind.JSON),
        LogField("action_connectors", Kind.JSON),
        LogField("cited_resource", Kind.JSON),
        LogField("file_attachment", Kind.JSON),
        *_CAMEL_CASE_ENVELOPE,
    ),
)

FEEDBACK = LogSchema(
    "feedback_logs",
    (
        LogField("user_arn"),
        LogField("user_type"),
        LogField("status_code"),
        LogField("conversation_id"),
        LogField("system_message_id"),
        LogField("user_message_id"),
        LogField("feedback_type", values=("Useful", "Not Useful")),
        LogField("feedback_reason"),
        LogField("feedback_details", sensitive=True),
        *_CAMEL_CASE_ENVELOPE,
    ),
)

AGENT_HOURS = LogSchema(
    "agent_hours_logs",
    (
        LogField("user_arn"),
        LogField("subscription_type", values=("ENTERPRISE", "PROFESSIONAL")),
        LogField("reporting_service", values=("FLOW", "AUTOMATION", "RESEARCH")),
        LogField("usage_group", values=("Included", "Extra")),
        LogField("usage_hours", Kind.DECIMAL),
        LogField("service_resource_arn"),
        *_CAMEL_CASE_ENVELOPE,
    ),
)

AGENT_METADATA = LogSchema(
    "agent_metadata_logs",
    (
        LogField("user_arn"),
        LogField(
            "event_name",
            values=(
                "CreateAgent",
                "UpdateAgent",
                "UpdateAgentPermissions",
                "DeleteAgent",
            ),
        ),
        LogField("event_version"),
        LogField("agent_id"),
        LogField("agent_arn"),
        LogField("agent_name"),
        LogField("agent_status"),
        LogField("request_id"),
        LogField("description"),
        LogField("spaces", Kind.JSON),
        LogField("permissions_granted", Kind.JSON),
        LogField("permissions_revoked", Kind.JSON),
        LogField("permissions_state", Kind.JSON),
        LogField("update_action"),
        LogField("version"),
        LogField("icon_id"),
        LogField("failed_to_add_spaces", Kind.JSON),
        LogField("failed_to_remove_spaces", Kind.JSON),
        LogField("draft_discarded"),
        LogField("magic_builder_query", sensitive=True),
        LogField("instructions", sensitive=True),
        LogField("custom_prompt_input", sensitive=True),
        LogField("welcome_message", sensitive=True),
        LogField("starter_prompts", Kind.JSON, sensitive=True),
        *_SNAKE_CASE_ENVELOPE,
    ),
)

INDEX_USAGE = LogSchema(
    "index_usage_logs",
    (
        LogField("user_arn"),
        LogField("consumed_index_size", Kind.INTEGER),
        LogField("source_type", values=("SPACE", "KB")),
        LogField("source_name"),
        LogField("source_arn"),
        LogField("consumed_source_size", Kind.INTEGER),
        LogField("consumed_source_doc_count", Kind.INTEGER),
        *_SNAKE_CASE_ENVELOPE,
    ),
)

KB_FILE_SYNC = LogSchema(
    "kb_file_sync_logs",
    (
        LogField("document_id"),
        LogField("document_title"),
        LogField(
            "document_status",
            values=("ADDED", "MODIFIED", "UNMODIFIED", "DELETED", "SKIPPED", "FAILED"),
        ),
        LogField("sync_result", values=("AVAILABLE", "UNAVAILABLE")),
        LogField("sync_id"),
        LogField("data_source_id"),
        LogField("source_uri"),
        LogField("error_message"),
        LogField("error_mitigation"),
        LogField("error_type"),
        LogField("knowledge_base_id"),
        *_SNAKE_CASE_ENVELOPE,
    ),
)

DLP = LogSchema(
    "dlp_logs",
    (
        LogField(
            "event_type",
            values=(
                "DLP_FILE_BLOCKED",
                "DLP_FILE_WARNED",
                "DLP_INSPECTION_FAILED",
                "DLP_SETTING_CREATED",
                "DLP_SETTING_UPDATED",
                "DLP_SETTING_DELETED",
            ),
        ),
        LogField("request_id"),
        LogField("user_arn"),
        LogField("dlp_job_id"),
        LogField("dlp_setting_id"),
        LogField("policy_action", values=("BLOCK", "WARN")),
        LogField("file_name", sensitive=True),
        LogField("file_size", Kind.INTEGER),
        LogField("failure_type"),
        LogField("policy_message"),
        LogField("dlp_setting_name"),
        LogField("status", values=("ACTIVE", "INACTIVE")),
        LogField("provider_type"),
        LogField("auth_type"),
        LogField("provider_outage_mode"),
        LogField("unmapped_action"),
        LogField("last_updated_by"),
        LogField("changes", Kind.JSON),
        *_SNAKE_CASE_ENVELOPE,
    ),
)

LOG_SCHEMAS = {
    log.name: log
    for log in (
        CHAT,
        FEEDBACK,
        AGENT_HOURS,
        AGENT_METADATA,
        INDEX_USAGE,
        KB_FILE_SYNC,
        DLP,
    )
}
LOG_TYPES = tuple(LOG_SCHEMAS)


def log_schemas(log_types: Iterable[str]) -> list[LogSchema]:
    """The schemas of the named logs, each once. Case is ignored and an unknown name is refused."""
    names = list(dict.fromkeys(name.strip().lower() for name in log_types))
    if unknown := [name for name in names if name not in LOG_SCHEMAS]:
        raise ValueError(
            f"Unknown log types: {', '.join(unknown)}. Available: {', '.join(LOG_TYPES)}."
        )
    return [LOG_SCHEMAS[name] for name in names]
