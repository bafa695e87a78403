"""Tests for health checks on lakes with invalid data or only a subset of tables configured."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallylake import Settings
from tallylake.health.audit import check_single_source
from tallylake.health.tables import table_freshness, table_health, verify
from tallylake.reports.overview import health_overview, metric_catalogue
from tests.support import (
    SERVICE,
    write_source_file,
    make_log_row,
    collect_rows,
    make_api_event,
    write_rows,
)


def test_verify_allows_empty_table(make_lake):
    result = verify(
        make_lake(
            Settings(log_types=("dlp_logs",)),
            dlp_logs=[],
            api_events=[make_api_event("a")] * 3,
        )
    )
    assert result.problems == []
    assert collect_rows(result.rows) == [
        ("dlp_logs", 0, 0, "empty"),
        ("api_events", 3, 1, "ok"),
    ]


def test_verify_reports_missing_corrupt_and_mistyped_tables_independently(make_lake):
    log_types = ("chat_logs", "feedback_logs", "dlp_logs", "agent_hours_logs")
    lake = make_lake(
        Settings(log_types=log_types, audit_source="none"), chat_logs=[make_log_row()]
    )
    write_rows(
        Path(lake.path("dlp_logs"), "good.parquet"), "dlp_logs", [make_log_row()]
    )
    # Synthetic, deliberately corrupt file.
    write_source_file(Path(lake.path("dlp_logs"), "stray.json.gz"), "{}")
    pq.write_table(pa.table({"usage_hours": ["many"]}), lake.path("agent_hours_logs"))

    result = verify(lake)
    assert [problem.split()[0] for problem in result.problems] == list(log_types[1:])
    assert collect_rows(result.rows) == [
        ("chat_logs", 1, 1, "ok"),
        *[(log_type, None, None, "missing") for log_type in log_types[1:]],
    ]


def test_single_source_check_is_case_sensitive(make_lake, caplog):
    assert (
        check_single_source(make_lake(api_events=[make_api_event("a")])).problems == []
    )
    result = check_single_source(
        make_lake(api_events=[make_api_event("b", event_source=SERVICE.title())])
    )
    assert collect_rows(result.reported(), "allowed") == [(False,)]
    assert "Check failed" in caplog.text


def test_metrics_include_only_configured_tables(spark, make_lake):
    lake = make_lake(
        Settings(log_types=("agent_hours_logs",), audit_source="bus"),
        agent_hours_logs=[make_log_row(usage_group="Extra", usage_hours=2.0)],
        bus_events=[{"time": "2026-01-11T23:59:00.9Z"}],
    )
    assert collect_rows(table_health(spark, lake.root)) == [
        ("agent_hours_logs", 1),
        ("bus_events", 1),
    ]
    assert (
        dict(
            collect_rows(
                table_freshness(spark, lake.root), "table_name", "seconds_behind"
            )
        )["bus_events"]
        == 60
    )
    assert collect_rows(
        health_overview(spark, lake.root), "turns", "overage_hours", "failed_calls"
    ) == [(None, 2.0, 0)]
    assert dict(collect_rows(metric_catalogue(spark, lake.root))) == {
        "billable_overage_hours": 2.0,
        "api_changes": 0.0,
        "failed_calls": 0.0,
    }
