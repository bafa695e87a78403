"""Tests for dataset specs, dataset availability in a lake, and ad hoc SQL."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from tallylake import Lake, Period, Settings
from tallylake.datasets.agent_hours import AGENT_HOURS
from tallylake.datasets.api_audit import api_audit_dataset, api_audit_from_bus
from tallylake.datasets.chat import chat_activity_dataset, chat_activity_latest_rating
from tallylake.datasets.registry import DATASETS
from tallylake.datasets.spec import dimension, measure
from tallylake.plans.adhoc import adhoc_sql, describe_queries, register_views
from tallylake.reports.api import api_changes, api_reads
from tests.support import collect_row_counts, make_log_row, collect_rows


@pytest.mark.parametrize(
    ("extra_field", "message"),
    [
        (dimension("user_name", "Person", "Again."), "not unique"),
        (dimension("userName", "Person", "Camel case."), "not lower case"),
        (
            measure("hours", "Hours", "Unclear.", "", aggregation="most"),
            "needs an aggregation",
        ),
    ],
)
def test_rejects_invalid_field_spec(extra_field, message):
    with pytest.raises(ValueError, match=message):
        replace(AGENT_HOURS, fields=(*AGENT_HOURS.fields, extra_field))


def test_rejects_non_timestamp_date_column():
    with pytest.raises(ValueError, match="not a timestamp"):
        replace(AGENT_HOURS, date_column="user_name")


def test_conform_rejects_schema_mismatch(spark, odd_lake):
    df = AGENT_HOURS.open(Lake(spark, odd_lake))
    with pytest.raises(
        ValueError, match="user_name is declared as string but is not produced"
    ):
        AGENT_HOURS.conform(df.drop("user_name"))
    with pytest.raises(
        ValueError, match="usage_hours is declared as double but is float"
    ):
        AGENT_HOURS.conform(
            df.withColumn("usage_hours", df["usage_hours"].cast("float"))
        )


def test_audit_sources_have_same_schema(spark, odd_lake):
    assert (
        api_audit_from_bus(spark, odd_lake).dtypes
        == api_audit_dataset(spark, odd_lake).dtypes
    )


def test_reports_use_configured_audit_source(spark, make_lake):
    envelope = {
        "source": "cloud.workspace",
        "detail_type": "API Call via Trail",
        "detail": {"eventname": "DeleteX"},
    }
    lake = make_lake(Settings(audit_source="bus"), bus_events=[envelope])
    assert collect_rows(api_changes(spark, lake.root)) == [
        ("DeleteX", "unknown", "None", 1)
    ]
    assert collect_rows(api_reads(spark, lake.root)) == []


def test_dataset_requires_source_tables(spark, make_lake):
    lake = make_lake(Settings(audit_source="none"), chat_logs=[], api_events=[])
    with pytest.raises(ValueError, match="without feedback_logs"):
        chat_activity_dataset(spark, lake.root)
    with pytest.raises(ValueError, match="without an audit source"):
        api_audit_dataset(spark, lake.root)


def test_multiple_ratings_fan_out_chat_activity_but_not_latest_rating(spark, make_lake):
    lake = make_lake(
        chat_logs=[make_log_row(system_message_id="a")],
        feedback_logs=[
            make_log_row("2025-12-02", system_message_id="a", feedback_type="Useful"),
            make_log_row(
                "2025-12-03", system_message_id="a", feedback_type="Not Useful"
            ),
        ],
    )
    assert collect_row_counts(chat_activity_dataset(spark, lake.root), "turns") == {
        (1,): 2
    }
    assert collect_rows(
        chat_activity_latest_rating(spark, lake.root), "feedback_type"
    ) == [("Not Useful",)]
    assert (
        spark.table("chat_activity_latest_rating").dtypes
        == spark.table("chat_activity").dtypes
    )


def test_views_expose_all_datasets_and_exclude_raw_trail_and_user_content(
    spark, odd_lake
):
    assert register_views(Lake(spark, odd_lake)) == [
        *Settings().tables,
        *[dataset.name for dataset in DATASETS],
    ]
    for query in (
        "SELECT * FROM trail_records",
        "SELECT * FROM log_lines",
        "SELECT user_message FROM chat_logs",
    ):
        with pytest.raises(AnalysisException):
            spark.sql(query)


def test_view_has_column_comments(spark, odd_lake):
    comments = dict(
        collect_rows(
            adhoc_sql(spark, odd_lake, "DESCRIBE agent_hours"), "col_name", "comment"
        )
    )
    assert comments["overage_hours"] == "The only hours that cost money."


def test_register_views_drops_views_from_previous_lake(spark, odd_lake, make_lake):
    register_views(Lake(spark, odd_lake))
    assert register_views(make_lake(agent_hours_logs=[])) == [
        "agent_hours_logs",
        "agent_hours",
    ]
    assert not spark.catalog.tableExists("chat_activity")


def test_period_filters_turns_but_not_ratings(spark, make_lake):
    lake = make_lake(
        chat_logs=[
            make_log_row("2025-12-01", system_message_id="a"),
            make_log_row("2025-12-02"),
        ],
        feedback_logs=[
            make_log_row("2025-12-20", system_message_id="a", feedback_type="Useful")
        ],
    )
    one_day = Period.ending(date(2025, 12, 1), 1)
    assert collect_rows(
        adhoc_sql(
            spark, lake.root, "SELECT was_rated FROM chat_activity", period=one_day
        )
    ) == [(1,)]


def test_lists_runs_and_validates_named_queries(spark, odd_lake):
    assert describe_queries()["top_users"] == "The busiest chat users, with their role."
    assert adhoc_sql(spark, odd_lake, name="top-users").count() == 25
    with pytest.raises(ValueError, match="Unknown query 'top'. Available: .*top_users"):
        adhoc_sql(spark, odd_lake, name="top")
    with pytest.raises(ValueError, match="empty. Views: chat_logs"):
        adhoc_sql(spark, odd_lake, " \n")
