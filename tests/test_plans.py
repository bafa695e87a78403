"""Test the physical plans produced when no table is small enough to broadcast."""

import re

import pytest

from tallylake.datasets.chat import chat_activity_dataset, chat_activity_latest_rating
from tallylake.jobs.audit_filter import audit_backfill
from tallylake.plans.adhoc import NAMED_QUERIES
from tallylake.plans.metrics import MetricRequest, metric_by_synonym
from tallylake.reports.adoption import daily_adoption, top_users
from tallylake.reports.api import api_reads
from tallylake.sources.bus_files import bus_envelope_read
from tallylake.sources.lake import Lake
from tests.support import get_executed_plan, collect_sorted_values


@pytest.fixture(autouse=True)
def large_tables(no_broadcasts, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)


def get_scan_details(df, field_name: str) -> str:
    return " ".join(
        re.findall(
            rf"{field_name}: (.*?)(?:, [A-Z]\w+: |$)",
            get_executed_plan(df),
            re.MULTILINE,
        )
    )


@pytest.mark.parametrize("name", NAMED_QUERIES)
def test_queries_avoid_cross_joins_python_udfs_and_global_windows(
    spark, odd_lake, name
):
    plan = get_executed_plan(NAMED_QUERIES[name](spark, odd_lake))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|collect_list|collect_set",
        plan,
    )
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))", plan
    )


def test_report_prunes_unused_columns(spark, odd_lake):
    read_schema = get_scan_details(daily_adoption(spark, odd_lake), "ReadSchema")
    assert (
        read_schema
        == "struct<user_arn:string,status_code:string,event_timestamp:bigint>"
    )


def test_top_n_avoids_full_sort(spark, odd_lake):
    assert "TakeOrderedAndProject" in get_executed_plan(top_users(spark, odd_lake))


def test_audit_filters_are_pushed_down(spark, odd_lake):
    assert "EqualTo(is_read_only,Yes)" in get_scan_details(
        api_reads(spark, odd_lake), "PushedFilters"
    )


def test_metric_pushes_down_period_and_filter(spark, odd_lake):
    pushed_filters = get_scan_details(
        metric_by_synonym(spark, odd_lake), "PushedFilters"
    )
    assert (
        "GreaterThanOrEqual(event_timestamp" in pushed_filters
        and "EqualTo(reporting_service,RESEARCH)" in pushed_filters
    )


@pytest.mark.parametrize(
    ("by", "reads_ratings"), [("outcome", False), ("rating", True)]
)
def test_metric_joins_ratings_only_when_needed(spark, odd_lake, by, reads_ratings):
    metrics_df = metric_by_synonym(
        spark,
        odd_lake,
        MetricRequest("chat_activity_latest_rating", ["questions"], [by]),
    )
    assert (
        any("feedback_logs" in path for path in metrics_df.inputFiles())
        == reads_ratings
    )
    assert (
        sum(collect_sorted_values(metrics_df, "turns"))
        == Lake(spark, odd_lake).table("chat_logs").count()
    )


@pytest.mark.parametrize(
    "dataset", [chat_activity_dataset, chat_activity_latest_rating]
)
def test_filters_are_pushed_down_through_sliced_join(spark, odd_lake, dataset):
    filtered_df = dataset(spark, odd_lake).where("agent_id = 'SYSTEM'")
    assert "EqualTo(agent_id,SYSTEM)" in get_scan_details(filtered_df, "PushedFilters")


def test_json_is_parsed_in_one_plan_node_regardless_of_fields_and_filters(
    spark, odd_lake
):
    unfiltered_df = bus_envelope_read(spark, odd_lake)
    filtered_df = unfiltered_df.where("event_name is not null and issuer is not null")
    [parse_node] = [
        node
        for node in get_executed_plan(filtered_df).splitlines()
        if "from_json" in node
    ]
    assert parse_node.count("from_json") == get_executed_plan(
        unfiltered_df.select("id")
    ).count("from_json")
    assert "StringStartsWith(object_key,bus_events/)" in get_scan_details(
        filtered_df, "PushedFilters"
    )


def test_backfill_prunes_trail_partitions(spark, odd_lake, target):
    records_df = Lake(spark, odd_lake).table("trail_records")
    records_df.write.partitionBy("region", "year", "month", "day").parquet(
        f"{target}/trail_records.parquet"
    )
    calls_df = audit_backfill(spark, target, dry_run=True)
    assert all(
        column in get_scan_details(calls_df, "PartitionFilters")
        for column in ("region", "year", "month", "day")
    )
    assert "accesskeyid" not in get_scan_details(calls_df, "ReadSchema")
    assert calls_df.count() == audit_backfill(spark, odd_lake, dry_run=True).count()
