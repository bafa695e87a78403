"""Test the CLI end to end, from lake initialization to queries. All source data is synthetic."""

import json
from pathlib import Path

import pytest

from tallylake import Lake
from tallylake.cli import main
from tallylake.sources.table import Batch, Table
from tests.support import (
    OWN_TRAIL_PREFIX,
    collect_row_counts,
    list_data_files,
    write_source_file,
    make_log_line,
    make_trail_body,
)

AS_OF_ARGS = ("--as-of", "2026-01-12")


@pytest.fixture
def run(spark, configure, capsys):
    """Provide a function that runs a command, checks its exit code and returns its output without table padding."""
    configure("spark.sql.session.timeZone", "UTC")

    def run_command(*arguments: object, status: int = 0) -> str:
        exit_code = main([str(argument) for argument in arguments])
        captured = capsys.readouterr()
        assert exit_code == status, captured.err
        return "|".join(
            cell.strip() for cell in (captured.out + captured.err).split("|")
        )

    return run_command


def test_end_to_end_from_init_to_queries(run, tmp_path):
    lake = tmp_path / "lake"
    delivery_dir = tmp_path / "deliveries"
    trail_dir = tmp_path / "trail"
    record = make_log_line(
        user_arn="arn/ann",
        usage_group="Extra",
        usage_hours=2.5,
        reporting_service="FLOW",
    )
    write_source_file(
        delivery_dir / "agent_hours_logs/2026/01/05/1.log.gz", record, record, "{"
    )
    trail_body = make_trail_body(("a", "2026-01-11T23:00:00Z"))
    write_source_file(
        trail_dir / OWN_TRAIL_PREFIX / "2026/01/11/1.json.gz",
        trail_body,
        delivered="2026-01-11 23:03",
    )

    run(
        "init",
        lake,
        "--log-types",
        "agent_hours_logs",
        "--delivery-dir",
        delivery_dir,
        "--trail-dir",
        trail_dir,
    )
    assert "exists already" in run("init", lake, status=2)
    assert "|api_events|NULL|NULL|missing|" in run("verify", lake, status=1)

    assert "|agent_hours_logs|loaded|2|" in run("load-logs", lake)
    assert "2026/01/11/|1|" in run("preview-trail", lake, *AS_OF_ARGS)
    run("backfill", lake, "--dry-run", *AS_OF_ARGS)
    assert not (lake / "api_events.parquet").exists()
    run("backfill", lake, *AS_OF_ARGS)
    run("audit-run", lake, *AS_OF_ARGS)
    assert "|api_events|2|1|ok|" in run("verify", lake)
    run("check-sources", lake)
    assert "|2026-01-11|2|1|" in run(
        "compact-audit", lake, "--target", tmp_path / "compact"
    )
    assert "|stored|1|" in run("merge-audit", lake, "--target", tmp_path / "compact")
    assert "|us-east-1|2026-01-11|a|" in run("read-trail", lake)
    assert "|agent_hours|2|9|" in run("refresh", lake, "extracts")

    assert "|ann|5.0|" in run("query", lake, "overage-by-user")
    assert "|api_events|2026-01-11 23:00:00|3600|" in run(
        "query", lake, "table_freshness", *AS_OF_ARGS
    )
    assert "|2026-01-05 00:00:00|2026-01-12 00:00:00|" in run(
        "query", lake, "health_overview", *AS_OF_ARGS
    )
    assert "|0|" in run(
        "sql", lake, "SELECT count(*) FROM agent_hours", "--from", "2026-01-06"
    )
    assert "|ann|5.0|2.5|" in run(
        "metric", lake, "agent_hours", "cost", "hours:average", "--by", "who"
    )
    assert "Billable Overage Hours: 5 (range" in run(
        "ask", lake, "What did flows cost this week?", *AS_OF_ARGS
    )
    assert "Surface (reporting_service, dimension)" in run("datasets", lake)


def test_incremental_jobs_write_to_their_target(run, odd_lake, target):
    run("stream", odd_lake, "index", "--target", target)
    run("upsert", odd_lake, "documents", "--since", "2026-01-01", "--target", target)
    run("load-bus", odd_lake, "--target", target)
    assert {path.stem for path in Path(target).glob("*.parquet")} == {
        "index_sources",
        "kb_documents",
        "bus_events",
    }


def test_queries_are_listed_without_a_lake(run):
    assert "The busiest chat users" in run("queries")


def test_query_exports_all_rows_and_rejects_existing_output_path(run, odd_lake, target):
    run(
        "query",
        odd_lake,
        "top_users",
        "--rows",
        1,
        "--output",
        target,
        "--format",
        "json",
    )
    assert "already exists" in run(
        "query", odd_lake, "table_health", "--output", target, status=2
    )
    assert (
        len(
            [
                json.loads(line)
                for path in list_data_files(target)
                for line in path.read_text().splitlines()
            ]
        )
        == 25
    )


@pytest.mark.parametrize(
    ("command", "arguments", "message"),
    [
        ("query", ["nothing"], "Available: health_overview"),
        ("query", ["table_health", "--from", "2026-01-01"], "takes no --from"),
        ("sql", [""], "The SQL text is empty"),
        ("backfill", ["--days", "-3"], "positive number of days"),
        ("audit-run", ["--lookback-hours", "1"], "needs a lookback"),
        ("load-logs", ["--log-types", "chat"], "Unknown log types"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    run, odd_lake, command, arguments, message
):
    assert message in run(command, odd_lake, *arguments, status=2)


def test_feed_compaction_preserves_all_columns_and_committed_batch_ids(
    spark, run, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    assert not run("compact-feeds", tmp_path).strip()
    lake.set_aside("calls", spark.range(1), Batch("query", 0))
    lake.set_aside("calls", spark.range(1, 2).selectExpr("id", "'late' as reason"))
    feed = lake.store("rated_turns", spark.range(0).schema)
    for batch_id in range(3):
        feed.append(spark.range(1), Batch("query", batch_id))

    assert run("compact-feeds", tmp_path).count("commit=") == 5
    lake.set_aside("calls", spark.range(1), Batch("query", 0))
    quarantine_table = Table.as_stored(spark, lake.path("quarantine/calls"))
    assert collect_row_counts(quarantine_table.read(), "id", "reason") == {
        (0, None): 1,
        (1, "late"): 1,
    }
    assert collect_row_counts(feed.read(), "id") == {(0,): 3}
    assert (
        len(quarantine_table.head().live_folders) == len(feed.head().live_folders) == 1
    )
