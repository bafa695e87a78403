"""Generate a small lake of edge cases: nulls, ties, duplicates, mixed epoch units and malformed JSON.

All names, messages and corrupted strings are synthetic test data.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from functools import cache

from tallylake.schemas.logs import LOG_SCHEMAS, FieldType, LogField, LogSchema
from tests.support import (
    OWN_TRAIL_PREFIX,
    SERVICE,
    parse_timestamp,
    to_epoch_millis,
    make_api_event,
)

# Use few distinct timestamps so ties are common. Most fall on the boundary of a day or a default period.
_LOG_TIMES = [
    to_epoch_millis(text)
    for text in (
        "2025-10-20 08:00",
        "2025-11-09 23:59:59.999",
        "2025-11-10 00:00",
        "2025-11-30 23:59:59.999",
        "2025-12-01 00:00",
        "2025-12-07 23:59:59.500",
        "2025-12-08 00:00",
        "2025-12-08 00:00:00.400",
        "2025-12-18 15:00",
        "2025-12-31 23:59:59.999",
        "2026-01-11 23:59:59",
        "2026-01-12 00:00:01",
    )
]
_EXTREME_EPOCHS = [1, 10**11, 10**11 + 1, 10**13 - 1]
_IDS = ["a", "A", "b", "", "é", "😀", "￮", None]
_ARNS = [
    "arn/role/ann",
    "arn/other/ann",
    "arn/role/Ann",
    "arn/role/",
    "plain",
    "",
    "system",
    "x/unknown",
    "x/Ñ",
    None,
]
_BROKEN_JSON = [None, "", "[]", "[ ]", "null", "[", '"text"', "7"]
_PERMISSIONS_JSON = [
    '[{"principal":"p","actions":["view","view"]},{"principal":"q","actions":[]}]',
    '[{"actions":["edit"]},{"principal":"r"},7,null]',
    '[{"principal":"p","actions":["view"]},{"principal":"q","act',
    '[{"principal":"p","actions":["view"]}] trailing',
    '{"principal":"p","actions":["view"]}',
    *_BROKEN_JSON,
]
_COLUMN_POOLS = {
    "user_arn": _ARNS,
    "system_message_id": [
        *[f"answer-{i}" for i in range(60)],
        *["hot"] * 15,
        "",
        None,
        None,
    ],
    "agent_id": [*[f"agent-{i}" for i in range(40)], *_IDS],
    "flow_id": ["-", "", "flow", "Not a flow", None],
    "feedback_reason": ["Too wordy", "None", "(none given)", "", " ", None],
    "source_arn": [
        "kb/a",
        "space/a",
        "kb/b",
        "kb/",
        "c",
        *[f"kb/{i}" for i in range(20)],
        None,
    ],
    "error_type": ["TIMEOUT", "timeout", "DENIED", "None", "(none)", "", " ", None],
    "cited_resource": [
        '[{"id":"a"},{"id":"a"},{"id":"b"}]',
        '[{"type":"KB"},"a",null,{"id":"c"}]',
        '["{\\"id\\":\\"b\\"}"]',
        '[{"id":""},{"id":"nowhere"}]',
        '[{"id":"a"},{"id":"b',
        '[{"id":"a"}]]',
        '{"id":"a"}',
        *_BROKEN_JSON,
    ],
    "spaces": [
        *[f'["s{n}","s{n + 1}"]' for n in range(25)],
        '["S1",1,null]',
        '["1"]',
        '["s1","s9',
        *_BROKEN_JSON,
    ],
    "permissions_granted": _PERMISSIONS_JSON,
    "permissions_revoked": _PERMISSIONS_JSON,
    "permissions_state": _PERMISSIONS_JSON,
    "changes": [
        '{"status":{"old":"A","new":"B"},"a.b c":{"new":""}}',
        '{"x":{"old":null,"new":"é😀"},"X":{},"y":null}',
        '{"x":{"old":"A","new":"B"},"y":{"ol',
        '[{"x":{"old":"A"}}]',
        "{}",
        *_BROKEN_JSON,
    ],
}
_KIND_POOLS = {
    FieldType.TEXT: _IDS,
    FieldType.JSON: ['["x"]', *_BROKEN_JSON],
    FieldType.INTEGER: [0, 1, 65_536, 131_072, 5_000_000_000, None],
    FieldType.DECIMAL: [0.0, 0.25, 1.5, 0.1234, None],
}

_CALL_TIMES = [
    "2025-12-01T00:00:00Z",
    "2025-12-12T23:59:59.999999Z",
    "2025-12-13T01:00:00+02:00",
    "2026-01-11T15:00:00Z",
    "2026-01-11T18:59:59.5Z",
    "2026-01-11T15:30:00.250-05:30",
    "2026-01-11T21:00:00Z",
    "2026-01-11T23:58:00Z",
]
_INVALID_TIMES = [
    None,
    "",
    "soon",
    "2026-02-30T10:00:00Z",
    "2026-01-11 22:00:00Z",
    "2026-01-11T22:00:00",
    "2026-01-11",
]
_DELAYS = [
    timedelta(seconds=seconds)
    for seconds in (-30, 0, 120, 180, 3_600, 10_800, 10_801, 200_000)
]
_OPERATIONS = [
    "CreateX",
    "UpdateX",
    "DeleteX",
    "GetX",
    "ListX",
    "Search",
    "describeX",
    "BatchGetX",
    "",
    None,
]
_IDENTITIES = [
    None,
    {},
    {"type": "", "userName": ""},
    {"type": "Service"},
    {
        "type": "User",
        "userName": "ann",
        "sessionContext": {"sessionIssuer": {"userName": ""}},
    },
    {
        "type": "Role",
        "userName": "ann",
        "sessionContext": {"sessionIssuer": {"userName": "deploy"}},
    },
]


@cache
def odd_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        **{name: _make_log_rows(rng, schema) for name, schema in LOG_SCHEMAS.items()},
        "trail_records": _make_trail_records(rng),
        "api_events": _make_api_events(rng),
        "bus_events": _make_bus_events(rng),
        "log_lines": _make_log_lines(rng),
        "trail_files": _make_trail_files(rng),
    }


def make_tied_tables() -> dict[str, list[dict]]:
    """Return the edge-case tables with many log rows per key and timestamp, to exercise every tie-breaker."""
    rng = random.Random(9)
    key_columns = (
        "system_message_id",
        "conversation_id",
        "agent_id",
        "source_arn",
        "document_id",
        "sync_id",
    )
    epoch_seconds = _LOG_TIMES[4] // 1000

    def make_value(field: LogField) -> object:
        if field.column in key_columns:
            return f"key-{rng.randrange(60)}"
        if field.kind is FieldType.EPOCH:
            return rng.choice(
                [epoch_seconds, epoch_seconds * 1000] * 20 + [epoch_seconds * 1000 + 1]
            )
        if field.kind is FieldType.INTEGER:
            return rng.choice([0, 0, 0, None])
        return (
            _random_field_value(rng, field)
            if field.values or field.kind is not FieldType.TEXT
            else rng.choice(["a", "", None])
        )

    def make_row(schema: LogSchema) -> dict:
        delivered_at = parse_timestamp(rng.choice(["2025-12-01", "2026-01-01"]))
        return {
            **{field.column: make_value(field) for field in schema.fields},
            "delivered_at": delivered_at,
        }

    return odd_tables() | {
        name: [make_row(schema) for _ in range(1_200)]
        for name, schema in LOG_SCHEMAS.items()
    }


def _random_field_value(rng: random.Random, field: LogField) -> object:
    if field.values:
        near_misses = [field.values[0].swapcase(), f"{field.values[1]} "]
        return rng.choice([*field.values * 3, *near_misses, "Not rated", "", None])
    return rng.choice(_COLUMN_POOLS.get(field.column) or _KIND_POOLS[field.kind])


def _make_log_row(rng: random.Random, schema: LogSchema) -> dict:
    epoch_millis = rng.choice(_LOG_TIMES)
    return {
        **{
            field.column: _random_field_value(rng, field)
            for field in schema.fields
            if field.kind is not FieldType.EPOCH
        },
        "resource_arn": "account/1",
        "event_timestamp": rng.choice(
            [epoch_millis] * 40 + [epoch_millis // 1000] * 20 + _EXTREME_EPOCHS
        ),
        "delivered_at": datetime.fromtimestamp(epoch_millis // 1000, UTC)
        + timedelta(days=rng.choice([0, 0, 30])),
    }


def _make_log_rows(rng: random.Random, schema: LogSchema) -> list[dict]:
    rows = [_make_log_row(rng, schema) for _ in range(160)]
    redelivered_rows = [
        {**row, "delivered_at": row["delivered_at"] + timedelta(hours=1)}
        for row in rows[:10]
    ]
    return rows + rows[5:25] + redelivered_rows


def _make_api_call(rng: random.Random) -> dict:
    """Build a random API call record with the source's original field names."""
    return {
        "eventID": f"call-{rng.randrange(150)}",
        "eventTime": rng.choice(_CALL_TIMES * 3 + _INVALID_TIMES),
        "eventSource": rng.choice(
            [*[SERVICE] * 9, SERVICE.upper(), f"{SERVICE}.other", None]
        ),
        "eventName": rng.choice(_OPERATIONS),
        "userIdentity": rng.choice(_IDENTITIES),
        **{
            key: rng.choice(["x", "", None])
            for key in ("awsRegion", "sourceIPAddress", "userAgent")
        },
        **{
            key: rng.choice(["Denied", "None", "", None])
            for key in ("errorCode", "errorMessage")
        },
        "readOnly": rng.choice(["true", "TRUE", "false", "", None]),
        "resources": rng.choice(
            [None, [], [{"ARN": "a"}, {"ARN": "a"}, {"ARN": "b"}], [{}, {"ARN": ""}]]
        ),
    }


def _normalize_keys(value: object) -> object:
    if isinstance(value, dict):
        return {
            key.lower().replace("-", "_"): _normalize_keys(item)
            for key, item in value.items()
        }
    return (
        [_normalize_keys(item) for item in value] if isinstance(value, list) else value
    )


def _make_trail_records(rng: random.Random) -> list[dict]:
    """Build trail records in which rows sharing an event ID differ only across deliveries."""
    deliveries = {}
    for call in (_make_api_call(rng) for _ in range(300)):
        event_time = datetime.fromisoformat(
            call["eventTime"] if call["eventTime"] in _CALL_TIMES else _CALL_TIMES[-1]
        )
        delivered_at = event_time.astimezone(UTC) + rng.choice(_DELAYS)
        deliveries[call["eventID"], delivered_at] = {
            **_normalize_keys(call),
            **dict(
                zip(
                    ("year", "month", "day"),
                    f"{delivered_at:%Y %m %d}".split(),
                    strict=True,
                )
            ),
            "region": rng.choice([*["us-east-1"] * 9, "eu-west-1"]),
            "delivered_at": delivered_at,
        }
    rows = list(deliveries.values())
    return rows + rows[:30]


def _make_api_events(rng: random.Random) -> list[dict]:
    times = [
        "2025-11-30 23:59:59.999999",
        "2025-12-01",
        "2025-12-07 23:59:59.5",
        "2025-12-08 00:00:00.7",
    ]
    events = [
        make_api_event(
            f"call-{i}",
            rng.choice(times),
            event_name=rng.choice(_OPERATIONS),
            event_source=rng.choice([*[SERVICE] * 9, SERVICE.upper()]),
            actor=rng.choice(["ann", "Ann", "unknown", "😀", "￮", *"uvwxyz"]),
            error_code=rng.choice(["None", "None", "Denied", "none", ""]),
            is_read_only=rng.choice(["Yes", "No"]),
            operation_kind=rng.choice(["Read", "Create", "Other"]),
        )
        for i in range(100, 300)
    ]
    return [event for event in events for _ in range(rng.randint(1, 4))]


def _make_envelope(rng: random.Random, index: int) -> dict:
    call = {**_make_api_call(rng), "readOnly": rng.choice([False, True, None])}
    return {
        "id": f"envelope-{index}",
        "detail-type": rng.choice([*["API Call via Trail"] * 6, "Sign In", None]),
        "source": rng.choice([*["cloud.workspace"] * 6, "Cloud.Workspace", None]),
        "time": call["eventTime"],
        "region": rng.choice([*["us-east-1"] * 4, "eu-west-1", None]),
        "detail": rng.choice([call, call, call, None]),
    }


def _make_bus_events(rng: random.Random) -> list[dict]:
    rows = [
        {
            **_normalize_keys(_make_envelope(rng, i)),
            "delivered_at": parse_timestamp("2026-01-12"),
        }
        for i in range(80)
    ]
    return rows + rows[:10]


def _make_raw_log_record(rng: random.Random, schema: LogSchema) -> dict:
    row = _make_log_row(rng, schema)
    record = {
        field.key: row[field.column] for field in schema.fields if rng.random() < 0.9
    }
    nested = [
        [],
        [{"z": "é😀", "a": [1, True, None]}],
        {"k": 'quote " and \\ and\nbreak'},
        '["\\uD83D\\uDE00"]',
    ]
    edge_cases = [
        {
            field.key: rng.choice(nested)
            for field in schema.fields
            if field.kind is FieldType.JSON
        },
        {
            field.key: rng.choice([7, True, *nested])
            for field in schema.fields
            if field.sensitive
        },
        {
            "event_timestamp": rng.choice(
                [
                    str(row["event_timestamp"]),
                    10**11,
                    10**13,
                    -5,
                    1.5,
                    " 5",
                    "",
                    {"s": 5},
                ]
            )
        },
        {
            rng.choice(["resource_arn", "user_arn", "file_size"]): rng.choice(
                [12, False, {"a": 1}, ["x"], ""]
            )
        },
        {
            "log_type": rng.choice(["snake", 5, None]),
            "logType": "camel",
            "account_id": 12,
            "accountId": "0012",
        },
        {"User_Arn": "miscased", "extra": None, "nested": {"inner": 1}},
    ]
    return record | rng.choice(edge_cases) | rng.choice(edge_cases)


def _maybe_corrupt(rng: random.Random, text: str) -> str:
    truncated = text[: rng.randrange(len(text))]
    corrupted = [
        truncated,
        text[:-1],
        f"[{text}]",
        f"{text} x",
        text + text,
        f"{text},{text}",
        json.dumps(text),
    ]
    corrupted += [text.replace("true", "tre"), text.replace("null", "nul")]
    return rng.choice([*[text] * 25, f"  {text}\t", "{}", "", " ", "null", *corrupted])


def _make_log_lines(rng: random.Random) -> list[dict]:
    records = [
        (name, _make_raw_log_record(rng, schema))
        for name, schema in LOG_SCHEMAS.items()
        for _ in range(70)
    ]
    type_mismatches = [
        {},
        {},
        {"detail": {"readOnly": "true", "eventName": "X", "userIdentity": "ann"}},
        {"detail": [1]},
    ]
    records += [
        ("bus_events", _make_envelope(rng, i) | rng.choice(type_mismatches))
        for i in range(60)
    ]
    records += [
        (folder, records[0][1]) for folder in ("other", "chat_logs_old", "CHAT_LOGS")
    ]
    lines = [
        {
            "object_key": f"{folder}/{rng.choice(['2026/01', 'year=2026'])}/{rng.randrange(15)}.log",
            "line": _maybe_corrupt(
                rng, json.dumps(record, ensure_ascii=rng.random() < 0.5)
            ),
            "delivered_at": parse_timestamp(
                rng.choice(["2026-01-05 23:59:59.999", "2026-01-06"])
            ),
        }
        for folder, record in records
    ]
    return [{"line_id": i, **line} for i, line in enumerate(lines + lines[::9])]


def _make_trail_files(rng: random.Random) -> list[dict]:
    def make_record(index: int) -> object:
        call = {
            **_make_api_call(rng),
            "eventID": f"call-{index}",
            "requestParameters": rng.choice([[1], {"a": {}}, "x"]),
        }
        type_mismatches = [
            {"readOnly": True},
            {"eventID": None},
            {"resources": "none"},
            {"userIdentity": "ann"},
        ]
        return rng.choice(
            [*[call] * 8, *[call | override for override in type_mismatches], 7, None]
        )

    records = [make_record(i) for i in range(120)]
    other_prefixes = [
        "AWSLogs/9/CloudTrail/us-east-1",
        "AWSLogs/000011112222/CloudTrail-Digest/us-east-1",
        f"{OWN_TRAIL_PREFIX}0",
    ]
    days = ["2025/12/12", "2025/12/13", "2026/01/02", "2026/01/12", "2026/01/13"]
    payloads = [{"Records": rng.sample(records, rng.randrange(6))} for _ in range(110)]
    payloads += [{"Records": records[0]}, {"Records": None}, {"records": records[:2]}]
    return [
        {
            "object_key": f"{rng.choice([*[OWN_TRAIL_PREFIX] * 7, *other_prefixes])}/{rng.choice(days)}/{i}.json.gz",
            "body": _maybe_corrupt(rng, json.dumps(payload)),
            "delivered_at": parse_timestamp("2026-01-13"),
        }
        for i, payload in enumerate(payloads)
    ]
