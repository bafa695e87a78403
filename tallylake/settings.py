"""Deployment settings: which data to collect, and for which service, account and region."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, fields, replace

from tallylake.schemas.logs import LOG_TYPES, get_log_schemas

# Target table for each audit source.
AUDIT_TABLES = {"trail": "api_events", "bus": "bus_events", "none": None}


@dataclass(frozen=True)
class Settings:
    """Configuration for a lake, stored in its ``settings.json``.

    Attributes:
        log_types: the usage logs to collect.
        include_sensitive: whether to store and expose user-generated content (opt-in).
        audit_source: ``trail`` captures reads and writes, ``bus`` only writes, and ``none`` disables auditing.
        service, account, region: filters that select this deployment's API calls from a shared trail.
        bus_source, bus_detail_type: the values that identify those calls on the event bus.
        delivery_dir: the landing directory for log files; if unset, the ``log_lines`` table is read.
        trail_dir: the landing directory for trail files; if unset, the ``trail_files`` and
            ``trail_records`` tables are read.
        trail_prefix: the object key prefix preceding the trail's standard path layout.
        state_buckets: the number of hash buckets in a new state table. An upsert rewrites every affected
            bucket, so use about one per GB of expected table size.
    """

    log_types: tuple[str, ...] = LOG_TYPES
    include_sensitive: bool = False
    audit_source: str = "trail"
    service: str = "workspace.cloud.example"
    account: str = "000011112222"
    region: str = "us-east-1"
    bus_source: str = "cloud.workspace"
    bus_detail_type: str = "API Call via Trail"
    delivery_dir: str | None = None
    trail_dir: str | None = None
    trail_prefix: str = ""
    state_buckets: int = 8

    def __post_init__(self) -> None:
        object.__setattr__(
            self,
            "log_types",
            tuple(log.name for log in get_log_schemas(self.log_types)),
        )
        if self.audit_source not in AUDIT_TABLES:
            raise ValueError(
                f"Unknown audit source {self.audit_source!r}. Available: {', '.join(AUDIT_TABLES)}."
            )
        if not isinstance(self.include_sensitive, bool):
            raise ValueError(
                f"include_sensitive must be true or false, not {self.include_sensitive!r}."
            )
        if self.state_buckets < 1:
            raise ValueError(
                f"state_buckets must be positive, not {self.state_buckets}."
            )
        if not self.tables:
            raise ValueError(
                "These settings collect nothing: choose a log type or an audit source."
            )

    @property
    def audit_table(self) -> str | None:
        return AUDIT_TABLES[self.audit_source]

    @property
    def tables(self) -> tuple[str, ...]:
        """The enabled tables available to lake consumers, always excluding the raw trail."""
        return self.log_types + ((self.audit_table,) if self.audit_table else ())

    def require_trail(self) -> None:
        if self.audit_source != "trail":
            raise ValueError(
                f"There is no trail to copy: the audit source is {self.audit_source!r}."
            )

    def override(self, **changes: object) -> Settings:
        """Return a copy with the given overrides applied, ignoring None values."""
        return replace(
            self,
            **{name: value for name, value in changes.items() if value is not None},
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def names(cls) -> list[str]:
        return [field.name for field in fields(cls)]

    @classmethod
    def from_json(cls, text: str) -> Settings:
        values = json.loads(text)
        if unknown := sorted(set(values) - set(cls.names())):
            raise ValueError(
                f"Unknown settings: {', '.join(unknown)}. Available: {', '.join(cls.names())}."
            )
        return cls(**values)
