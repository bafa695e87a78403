"""Tests for report metrics on small synthetic inputs, with expected values derived by hand from metric definitions."""

from collections import Counter
from datetime import date

import pytest

from tallylake import Settings
from tallylake.health import audit, columns, deliveries, tables, trail
from tallylake.jobs.agent_versions import agent_version_history
from tallylake.reports import adoption, agents, api, cost, dlp, quality, storage, sync
from tests.support import (
    parse_timestamp,
    collect_row_counts,
    make_log_row,
    to_epoch_millis,
    collect_rows,
    make_api_event,
    make_trail_record,
)

DAY = date(2025, 12, 1)
NEXT_DAY = date(2025, 12, 2)
NOON = parse_timestamp("2025-12-01 12:00")
# The user, setting, failure type, action and file size of the failed inspections below.
FAILURE_ROW = ("x/ann", "s", None, "WARN", 10)
CHAT_ONLY_SETTINGS = Settings(log_types=("chat_logs",), audit_source="none")


@pytest.fixture
def expect(spark, make_lake):
    """Return a helper that runs a query on the given tables and asserts its exact rows, ignoring order."""

    def assert_query_rows(
        query,
        expected: list[tuple],
        settings: Settings | None = None,
        **lake_tables: list[dict],
    ) -> None:
        assert collect_row_counts(
            query(spark, make_lake(settings, **lake_tables).root)
        ) == Counter(expected)

    return assert_query_rows


def make_permissions_json(*permissions: str) -> str:
    """Build a JSON array of permissions from "principal:action" strings such as "ann:view"."""
    return (
        "["
        + ",".join(
            '{"principal":"%s","actions":["%s"]}' % tuple(permission.split(":"))
            for permission in permissions
        )
        + "]"
    )


def test_lookback_loss(expect):
    records = [
        # Ingested by each run from 11:00 through 12:00, 13:00 or 16:00, depending on the lookback.
        make_trail_record("prompt", "2025-12-01T10:30:00Z", "2025-12-01 10:33"),
        # Both bounds are inclusive: ingested by each run from 10:00 through 12:00, 13:00 or 16:00.
        make_trail_record("on the hour", "2025-12-01T10:00:00Z", "2025-12-01 10:00"),
        # First visible to the 14:00 run, so only the longest lookback ingests it: three runs for each of its two rows.
        *[make_trail_record("late", "2025-12-01T10:30:00Z", "2025-12-01 13:00:01")] * 2,
        make_trail_record("undated", "never", "2025-12-01 10:33"),
        make_trail_record(
            "foreign",
            "2025-12-01T10:30:00Z",
            "2025-12-01 10:33",
            eventsource="keys.cloud.example",
        ),
    ]
    expect(
        trail.lookback_loss,
        [(2, 3, 5, 1), (3, 3, 7, 1), (6, 3, 19, 0)],
        trail_records=records,
    )


def test_trail_delivery_lag(expect):
    delivery_times = ["09:59:50", "10:00:10", "10:00:30", "11:00:00", "11:00:20"]
    records = [
        make_trail_record("a", "2025-12-01T11:00:00+01:00", f"2025-12-01 {time}")
        for time in delivery_times
    ]
    expect(
        trail.trail_delivery_lag,
        [("us-east-1", 5, 30.0, 3616.0, 3620.0, 1)],
        trail_records=records,
    )


def test_rolling_active_users(spark, make_lake):
    turns = [
        make_log_row("2025-11-01", user_arn="x/ann"),
        *[
            make_log_row("2025-12-01", user_arn=arn)
            for arn in ("x/ann", "y/ann", "x/Ann")
        ],
        make_log_row("2025-12-07", user_arn=None),
    ]
    active_users_df = adoption.rolling_active_users(
        spark, make_lake(chat_logs=turns).root
    )
    metrics_by_day = {str(row[0]): row[1:] for row in collect_rows(active_users_df)}
    assert len(metrics_by_day) == 63
    assert [
        metrics_by_day[day]
        for day in (
            "2025-11-10",
            "2025-11-30",
            "2025-12-01",
            "2025-12-07",
            "2025-12-08",
        )
    ] == [
        (0, 0, 1, 0),
        (0, 0, 1, 0),
        (2, 2, 2, 1),
        (1, 3, 3, 1),
        (0, 1, 3, 0),
    ]
    assert [
        metrics_by_day[day][2]
        for day in ("2025-12-30", "2025-12-31", "2026-01-05", "2026-01-06")
    ] == [3, 1, 1, 0]


def test_index_storage_history(spark, make_lake):
    usage_records = [
        make_log_row(
            "2025-10-01",
            source_arn="old",
            consumed_source_size=100,
            consumed_source_doc_count=1,
        ),
        make_log_row(
            "2025-12-01 23:59:59.999",
            source_arn=None,
            consumed_source_size=5,
            consumed_source_doc_count=9,
        ),
        make_log_row(
            "2025-12-01 23:59:59.999",
            source_arn=None,
            consumed_source_size=7,
            consumed_source_doc_count=2,
        ),
        make_log_row("2025-12-02 00:00", source_arn="old", consumed_source_doc_count=4),
    ]
    history_df = storage.index_storage_history(
        spark, make_lake(index_usage_logs=usage_records).root
    )
    metrics_by_day = {str(row[0]): row[1:] for row in collect_rows(history_df)}
    assert metrics_by_day["2025-11-10"] == metrics_by_day["2025-11-30"] == (1, 100, 1)
    assert metrics_by_day["2025-12-01"] == (2, 107, 3)
    assert metrics_by_day["2025-12-02"] == metrics_by_day["2026-01-11"] == (2, 7, 6)


def test_audit_gap_check(expect):
    expect(
        audit.audit_gap_check,
        [
            (DAY, 2, 1, 1, parse_timestamp("2025-12-01 23:59:59.500")),
            (NEXT_DAY, 1, 1, 0, None),
        ],
        trail_records=[
            *[make_trail_record("stored", "2025-12-01T10:00:00Z", "2025-12-01 10:03")]
            * 2,
            make_trail_record("missing", "2025-12-01T23:59:59.5Z", "2025-12-02 00:03"),
            make_trail_record("missing", "2025-12-02T00:00:01Z", "2025-12-02 00:04"),
            make_trail_record(
                "stored on another day", "2025-12-02T10:00:00Z", "2025-12-02 10:03"
            ),
            make_trail_record(
                "elsewhere",
                "2025-12-02T10:00:00Z",
                "2025-12-02 10:03",
                region="eu-west-1",
            ),
        ],
        api_events=[
            make_api_event(event_id)
            for event_id in ("stored", "stored", "stored on another day", "only stored")
        ],
    )


def test_bus_coverage(expect):
    envelope = {
        "source": "cloud.workspace",
        "detail_type": "API Call via Trail",
        "region": "us-east-1",
    }
    event_times = {
        "1": "2025-12-01T10:00:00Z",
        "2": "2025-12-02T10:00:00Z",
        "3": "soon",
    }
    expect(
        audit.bus_coverage,
        [(DAY, 4, 2, 1, 0.25), (NEXT_DAY, 0, 0, 1, None)],
        trail_records=[
            make_trail_record(
                event_id, "2025-12-01T10:00:00Z", "2025-12-01 10:03", readonly=flag
            )
            for event_id, flag in zip("aabcd", ["true", "true", "TRUE", "false", None])
        ],
        bus_events=[
            {"id": event_id, "time": time, "delivered_at": NOON, **envelope}
            for event_id, time in event_times.items()
        ]
        * 2,
    )


def test_asset_access(expect):
    identity = {"username": "ann", "type": "IAMUser"}
    resource = {"arn": "board"}
    calls = [
        (
            "read",
            "10:00:00",
            "10:03",
            {
                "readonly": "True",
                "resources": [resource, resource, {}],
                "errorcode": "",
            },
        ),
        (
            "read",
            "10:00:00",
            "18:00",
            {
                "readonly": "false",
                "resources": [{"arn": "only in the second delivery"}],
            },
        ),
        (
            "change",
            "11:00:00.25",
            "11:03",
            {"resources": [resource, {"arn": "data"}], "errorcode": "Denied"},
        ),
        ("bare", "12:00:00", "12:03", {}),
    ]
    last_access_time = parse_timestamp("2025-12-01 11:00:00.250")
    expect(
        api.asset_access,
        [
            ("board", "ann", 1, 1, 1, last_access_time),
            ("data", "ann", 0, 1, 1, last_access_time),
        ],
        trail_records=[
            make_trail_record(
                event_id,
                f"2025-12-01T{event_time}Z",
                f"2025-12-01 {delivery_time}",
                useridentity=identity,
                **fields,
            )
            for event_id, event_time, delivery_time, fields in calls
        ],
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (api.api_denied, [("GetX", "Denied", "no", 2), (None, "Throttled", "None", 1)]),
        (api.api_changes, [("getX", "ann", "None", 1)]),
        (api.api_reads, [("GetX", "unknown", 3), (None, "unknown", 1)]),
        (api.sheet_api_audit, [(DAY, "Read", 4, 1, 3, 1), (DAY, "Other", 1, 0, 1, 1)]),
        (api.read_change_mix, [("Yes", "Read", 4, 0.8), ("No", "Other", 1, 0.2)]),
        (audit.audit_write_amplification, [(DAY, 8, 5, 1.6, 3, 3)]),
    ],
)
def test_audit_table_reports(expect, query, expected):
    calls = [
        *[make_api_event("fine")] * 2,
        *[
            make_api_event(event_id, error_code="Denied", error_message="no")
            for event_id in "aaab"
        ],
        make_api_event("nameless", event_name=None, error_code="Throttled"),
        make_api_event(
            "odd",
            event_name="getX",
            actor="ann",
            error_code="",
            is_read_only="No",
            operation_kind="Other",
        ),
    ]
    expect(query, expected, api_events=calls)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (adoption.daily_adoption, [(DAY, 4, 2, 1), (NEXT_DAY, 1, 1, 1)]),
        (adoption.top_users, [("ann", "Reader", 4), (None, "Reader", 1)]),
        (
            adoption.sheet_adoption,
            [(DAY, "Reader", 4, 2, 1, 1, 1), (NEXT_DAY, "Reader", 1, 1, 1, 0, 0)],
        ),
        (
            quality.chat_errors,
            [("Success", None, "bot", 1), ("request_blocked", None, "bot", 1)],
        ),
        (
            quality.feedback_breakdown,
            [("Not Useful", "(none given)", 2), ("Useful", " ", 2)],
        ),
        (
            quality.sheet_answer_quality,
            [
                (DAY, None, 4, 2, 1, 2, 2, 1, 1, 2 / 3),
                (NEXT_DAY, None, 1, 0, 1, 0, 0, 0, 1, None),
            ],
        ),
        (
            quality.conversation_summary,
            [("chat", 4, 2, NOON, parse_timestamp("2025-12-02"), 43_200, True, 3)],
        ),
        (quality.agent_scorecard, [("bot", "Helper", 5, 2, 0.4, 2, 1, 2 / 3)]),
    ],
)
def test_chat_and_feedback_reports(expect, query, expected):
    chat_fields = {"conversation_id": "chat", "user_arn": "x/ann"}
    turns = [
        *[
            make_log_row(
                system_message_id="a",
                status_code="success",
                cited_resource="[ ]",
                flow_id="-",
                **chat_fields,
            )
        ]
        * 2,
        make_log_row(
            system_message_id="b", status_code="Success", flow_id="f", **chat_fields
        )
        | {"user_arn": "y/ann"},
        make_log_row(file_attachment='[{"type":"pdf"}]', cited_resource="[]"),
        make_log_row(
            "2025-12-02 00:00:00.900",
            system_message_id="c",
            status_code="request_blocked",
            **chat_fields,
        ),
    ]
    expect(
        query,
        expected,
        chat_logs=[turn | {"user_type": "Reader", "agent_id": "bot"} for turn in turns],
        feedback_logs=[
            make_log_row(system_message_id="a", feedback_type="Not Useful"),
            make_log_row(
                "2025-12-05",
                system_message_id="a",
                feedback_type="Useful",
                feedback_reason=" ",
            ),
            make_log_row(
                system_message_id="b", feedback_type="Not Useful", feedback_reason=""
            ),
            make_log_row(feedback_type="Useful", feedback_reason=" "),
        ],
        agent_metadata_logs=[
            make_log_row(agent_id="bot", agent_name="Helper"),
            make_log_row("2025-12-09", agent_id="bot"),
        ],
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (
            cost.sheet_agent_hour_cost,
            [
                (DAY, "FLOW", None, 7.5, 1.5, 4.0, 2),
                (DAY, None, None, 0.0, 0.0, 0.0, 1),
            ],
        ),
        (
            cost.overage_by_user,
            [("ann", 5.5, 1.5, 4.0, 3), ("unknown", 2.0, 0.0, 0.0, 2)],
        ),
        (
            cost.agent_hours_by_surface,
            [
                ("FLOW", "Extra", 4.0, 2),
                ("FLOW", "Included", 1.5, 1),
                ("FLOW", "extra", 2.0, 1),
                (None, None, None, 1),
            ],
        ),
    ],
)
def test_agent_hours_reports(expect, query, expected):
    usage_rows = [
        ("x/ann", "Extra", 2.0),
        ("x/ann", "Extra", 2.0),
        ("y/ann", "Included", 1.5),
        (None, "extra", 2.0),
    ]
    epoch_seconds_fields = {
        "event_timestamp": to_epoch_millis("2025-12-01") // 1000,
        "reporting_service": "FLOW",
    }
    records = [
        make_log_row(user_arn=arn, usage_group=group, usage_hours=hours)
        | epoch_seconds_fields
        for arn, group, hours in usage_rows
    ]
    expect(query, expected, agent_hours_logs=[*records, make_log_row()])


def test_user_usage_profile(expect):
    expect(
        adoption.user_usage_profile,
        [("ann", 3, 2, 2, 3.0, 1.0, 0), ("system", 0, 0, 0, 0.0, 0.0, 1)],
        chat_logs=[
            make_log_row(time, user_arn="x/ann")
            for time in ("2025-12-01", "2025-12-01", "2025-12-02")
        ],
        feedback_logs=[make_log_row(user_arn="y/ann")] * 2,
        agent_hours_logs=[
            make_log_row(user_arn="x/ann", usage_hours=1.0, usage_group="Extra"),
            make_log_row(user_arn="x/ann", usage_hours=2.0),
        ],
        dlp_logs=[
            make_log_row(user_arn="system", event_type=event_type)
            for event_type in ("DLP_FILE_BLOCKED", "DLP_FILE_WARNED")
        ],
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (
            storage.sheet_index_storage,
            [("KB", 2, 3 << 19, 1.5, 3, 70), (None, 1, None, None, None, None)],
        ),
        (storage.source_citations, [("kb/a", 1 << 20, 3, 1), ("kb/b", 1 << 19, 0, 0)]),
    ],
)
def test_index_source_reports(expect, query, expected):
    sizes = [
        ("2025-12-01", "kb/a", 999, 90),
        ("2025-12-02", "kb/a", 1 << 20, 50),
        ("2025-12-01", "kb/b", 1 << 19, 70),
    ]
    usage_records = [
        make_log_row(
            time,
            source_arn=arn,
            source_type="KB",
            consumed_source_size=source_size,
            consumed_index_size=index_size,
        )
        for time, arn, source_size, index_size in sizes
    ]
    expect(
        query,
        expected,
        index_usage_logs=[
            usage_records[0],
            usage_records[1] | {"consumed_source_doc_count": 3},
            usage_records[2],
            make_log_row(),
        ],
        chat_logs=[
            *[
                make_log_row(
                    user_arn="x/ann",
                    cited_resource='[{"id":"a"},{"id":"a"},{"id":"gone"}]',
                )
            ]
            * 2,
            make_log_row(cited_resource='[{"id":"a"}]'),
            make_log_row(user_arn="x/bob", cited_resource='[{"id":"b"},{"id":'),
        ],
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (sync.sheet_kb_sync, [(DAY, "kb", 5, 1, 3, 2)]),
        (
            sync.kb_failures,
            [
                ("kb", None, error, "(none)", 1)
                for error in ("DENIED", "TIMEOUT", "(none)")
            ],
        ),
        (
            sync.kb_sync_runs,
            [
                ("kb", "good", NOON, NOON, 2, 1, 0, False, "None"),
                ("kb", "bad", NOON, NOON, 3, 0, 3, True, "DENIED"),
            ],
        ),
    ],
)
def test_kb_sync_reports(expect, query, expected):
    outcomes = [("good", "AVAILABLE", ""), ("good", None, None)]
    outcomes += [("bad", "UNAVAILABLE", error) for error in ("TIMEOUT", "DENIED", "")]
    rows = [
        make_log_row(
            knowledge_base_id="kb",
            sync_id=sync_id,
            sync_result=result,
            error_type=error,
        )
        for sync_id, result, error in outcomes
    ]
    expect(query, expected, kb_file_sync_logs=rows)


def test_agent_permission_changes(expect):
    change_fields = {"agent_id": "bot", "request_id": "1", "user_arn": "x/ann"}
    granted_json = '[{"principal":"p","actions":["view","view"]},{"actions":["edit"]},{"principal":"q"}]'
    row_prefix = ("bot", "1", NOON, "ann")
    expect(
        agents.agent_permission_changes,
        [
            *[(*row_prefix, "granted", "p", "view")] * 2,
            (*row_prefix, "granted", None, "edit"),
            (*row_prefix, "revoked", "r", "own"),
        ],
        agent_metadata_logs=[
            make_log_row(
                permissions_granted=granted_json,
                permissions_revoked=make_permissions_json("p:view")[:-1],
                **change_fields,
            ),
            make_log_row(
                permissions_revoked=make_permissions_json("r:own"), **change_fields
            ),
        ],
    )


def test_access_rights_apply_changes_after_latest_valid_snapshot(expect):
    truncated_json = make_permissions_json("ann:view", "eve:view")[:-5]
    expect(
        agents.agent_access_rights,
        [
            ("bot", NOON, "ann", "view"),
            ("bot", parse_timestamp("2025-12-02"), "eve", "view"),
            ("stateless", NOON, "ann", "own"),
        ],
        agent_metadata_logs=[
            make_log_row(
                "2025-11-01",
                agent_id="bot",
                permissions_granted=make_permissions_json("old:view"),
            ),
            make_log_row(
                agent_id="bot",
                permissions_state=make_permissions_json("ann:view", "bob:view"),
            ),
            make_log_row(
                "2025-12-02",
                agent_id="bot",
                permissions_granted=make_permissions_json("eve:view", "eve:edit"),
            ),
            make_log_row(
                "2025-12-03",
                agent_id="bot",
                permissions_state=truncated_json,
                permissions_revoked=make_permissions_json("bob:view"),
            ),
            make_log_row(
                "2025-12-04",
                agent_id="bot",
                permissions_revoked=make_permissions_json("eve:edit"),
            ),
            make_log_row(
                agent_id="stateless",
                permissions_granted=make_permissions_json("ann:own"),
            ),
            make_log_row(
                agent_id="gone",
                permissions_state=make_permissions_json("ann:view"),
                event_name="DeleteAgent",
            ),
        ],
    )


def test_agent_version_history_handles_late_arriving_changes(spark, make_lake, target):
    def make_change_event(time: str, operation: str, version: str | None) -> dict:
        return make_log_row(
            time, agent_id="bot", event_name=f"{operation}Agent", version=version
        )

    changes = [
        make_change_event("2025-12-01", "Create", "1"),
        make_change_event("2025-12-05", "Update", "9"),
    ]
    changes += [make_change_event("2025-12-05", "Delete", None)] * 2
    turn_times = [
        "2025-11-30",
        "2025-12-01",
        "2025-12-03",
        "2025-12-04 23:59:59.999",
        "2025-12-05",
    ]
    logs = {
        "chat_logs": [
            make_log_row(time, agent_id="bot", system_message_id=time, status_code="no")
            for time in turn_times
        ],
        "feedback_logs": [
            make_log_row(
                "2026-01-01", system_message_id="2025-12-03", feedback_type="Not Useful"
            )
        ]
        * 2,
    }
    history_df = agent_version_history(
        spark, make_lake(agent_metadata_logs=changes, **logs).root, target
    )
    assert collect_rows(history_df) == [
        (
            "bot",
            parse_timestamp("2025-12-01"),
            parse_timestamp("2025-12-05"),
            "1",
            None,
            3,
            3,
            1,
        )
    ]

    changes += [
        make_change_event("2025-12-03", "Update", "2"),
        make_change_event("2025-12-03", "Update", "10"),
    ]
    changes += [make_change_event("2025-12-09", "Create", None)]
    history_df = agent_version_history(
        spark, make_lake(agent_metadata_logs=changes, **logs).root, target
    )
    assert sorted(collect_rows(history_df)) == [
        (
            "bot",
            parse_timestamp("2025-12-01"),
            parse_timestamp("2025-12-03"),
            "1",
            None,
            1,
            1,
            0,
        ),
        (
            "bot",
            parse_timestamp("2025-12-03"),
            parse_timestamp("2025-12-05"),
            "2",
            None,
            2,
            2,
            1,
        ),
        ("bot", parse_timestamp("2025-12-09"), None, None, None, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (
            dlp.dlp_decisions,
            [
                ("DLP_INSPECTION_FAILED", "WARN", 4, 40, 1),
                ("DLP_SETTING_UPDATED", None, 2, None, 0),
                ("DLP_SETTING_DELETED", None, 1, None, 0),
            ],
        ),
        (
            dlp.dlp_setting_changes,
            [
                ("s", None, NOON, None, "status", None, "ON"),
                ("s", None, NOON, None, "a", "1", ""),
            ],
        ),
        (
            dlp.dlp_uninspected_files,
            [
                (
                    None,
                    parse_timestamp("2025-12-01 11:59:59"),
                    *FAILURE_ROW,
                    None,
                    None,
                    None,
                    None,
                ),
                *[(None, NOON, *FAILURE_ROW, "DLP_SETTING_UPDATED", "ON", None, NOON)]
                * 2,
                (
                    None,
                    parse_timestamp("2026-01-01"),
                    *FAILURE_ROW,
                    "DLP_SETTING_DELETED",
                    None,
                    None,
                    parse_timestamp("2025-12-02"),
                ),
            ],
        ),
    ],
)
def test_dlp_reports(expect, query, expected):
    failure_fields = {
        "event_type": "DLP_INSPECTION_FAILED",
        "policy_action": "WARN",
        "file_size": 10,
        "user_arn": "x/ann",
    }
    update_fields = {
        "event_type": "DLP_SETTING_UPDATED",
        "user_arn": "system",
        "status": "ON",
    }
    events = [
        *[
            make_log_row(time, **failure_fields)
            for time in ("2025-12-01 11:59:59.999", str(NOON), str(NOON), "2026-01-01")
        ],
        make_log_row(
            changes='{"status":{"new":"ON"},"a":{"old":"1","new":""}}', **update_fields
        ),
        make_log_row(
            "2025-12-02",
            changes='{"status":{"new":"OFF"}',
            provider_outage_mode="ALLOW",
            **update_fields,
        ),
        make_log_row("2025-12-02", event_type="DLP_SETTING_DELETED"),
    ]
    expect(
        query, expected, dlp_logs=[event | {"dlp_setting_id": "s"} for event in events]
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (tables.log_coverage, [("chat_logs", DAY, date(2025, 12, 7), 3, 4, 3)]),
        (deliveries.log_repeat_check, [("chat_logs", 5, 3, 2, 0.4, 1, 3)]),
        (
            columns.undocumented_value_check,
            [("chat_logs", "status_code", "Success ", "success", 3, NOON, NOON)],
        ),
    ],
)
def test_log_health_checks(expect, query, expected):
    duplicate_row = make_log_row(status_code="Success ")
    turns = [
        duplicate_row,
        duplicate_row,
        duplicate_row | {"delivered_at": parse_timestamp("2025-12-09")},
    ]
    turns += [
        make_log_row("2025-12-03", status_code="success"),
        make_log_row("2025-12-07"),
    ]
    expect(query, expected, CHAT_ONLY_SETTINGS, chat_logs=turns)
