"""Summary metrics across all subject areas. Each table is aggregated to one row, then the rows are unioned."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lit

from tallylake import defaults
from tallylake.datasets.api_audit import read_audit_calls
from tallylake.datasets.chat import aggregate_answer_counts
from tallylake.datasets.index_storage import get_latest_reports, to_size_reports
from tallylake.functions import usage
from tallylake.functions.calls import call_failed
from tallylake.functions.labels import user_name
from tallylake.functions.usage import OVERAGE, hours_in, total
from tallylake.operators.frames import union_all
from tallylake.periods import Period
from tallylake.sources.lake import Lake

_OVERVIEW_METRIC_TYPES = {
    "turns": "bigint",
    "active_users": "bigint",
    "failed_turns": "bigint",
    "agent_hours": "double",
    "overage_hours": "double",
    "documents_unavailable": "bigint",
    "failed_calls": "bigint",
}


def health_overview(
    spark: SparkSession, lake_dir: str, period: Period = defaults.OVERVIEW_WEEK
) -> DataFrame:
    """Summarise a period's chat usage, failures, cost, sync status and failed API calls in a single row.

    A metric is null if its table is not enabled in the lake settings, and 0 if there are no matching events.
    """
    lake = Lake(spark, lake_dir)
    log_aggs = {
        "chat_logs": [
            count("*").alias("turns"),
            count_distinct(user_name()).alias("active_users"),
            count_if(usage.turn_failed()).alias("failed_turns"),
        ],
        "agent_hours_logs": [
            total("usage_hours").alias("agent_hours"),
            total(hours_in(OVERAGE)).alias("overage_hours"),
        ],
        "kb_file_sync_logs": [
            count_if(usage.document_unavailable()).alias("documents_unavailable")
        ],
    }
    summaries = [
        lake.table(log, period).agg(*log_aggs[log])
        for log in log_aggs
        if log in lake.settings.tables
    ]
    if lake.settings.audit_table:
        summaries.append(
            read_audit_calls(lake, period, where=call_failed()).selectExpr(
                "count(*) as failed_calls"
            )
        )

    combined = _union_parts(summaries)
    metric_columns = [
        expr(
            f"cast(max({name if name in combined.columns else 'null'}) as {sql_type}) as {name}"
        )
        for name, sql_type in _OVERVIEW_METRIC_TYPES.items()
    ]
    return combined.agg(
        lit(period.start).alias("period_start"),
        lit(period.end).alias("period_end"),
        *metric_columns,
    )


def metric_catalogue(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute the standard business metrics over all data, skipping those whose tables are not enabled.

    Returns one row per ``metric``. Rating metrics match the ``chat_activity`` dataset, which counts every rating
    of an answer. Storage uses the latest report per source, and API calls are deduplicated.
    """
    lake = Lake(spark, lake_dir)
    required_tables = {
        _chat_metrics: {"chat_logs"},
        _rating_metrics: {"chat_logs", "feedback_logs"},
        _cost_metrics: {"agent_hours_logs"},
        _storage_metrics: {"index_usage_logs"},
        _sync_metrics: {"kb_file_sync_logs"},
        _audit_metrics: {lake.settings.audit_table},
    }
    summaries = [
        metric_fn(lake)
        for metric_fn, tables in required_tables.items()
        if tables <= set(lake.settings.tables)
    ]
    unpivoted = _union_parts(
        [summary.unpivot([], None, "metric", "value") for summary in summaries]
    )
    return unpivoted.selectExpr("metric", "double(value) as value")


def _union_parts(dfs: list[DataFrame]) -> DataFrame:
    if not dfs:
        raise ValueError(
            "This lake collects none of the tables that these figures are taken from."
        )
    return union_all(dfs)


def _chat_metrics(lake: Lake) -> DataFrame:
    return lake.table("chat_logs").agg(
        count_distinct(user_name()).alias("active_users"),
        count_distinct("conversation_id").alias("conversations"),
        count_if(usage.turn_succeeded()).alias("successful_answers"),
        count_if(usage.turn_failed()).alias("failed_answers"),
    )


def _rating_metrics(lake: Lake) -> DataFrame:
    return aggregate_answer_counts(
        lake.table("chat_logs"), lake.table("feedback_logs")
    ).agg(
        total(expr("turns * useful")).alias("rated_useful"),
        total(expr("turns * not_useful")).alias("rated_not_useful"),
        total(expr("if(verdicts = 0, turns, 0)")).alias("unrated_answers"),
    )


def _cost_metrics(lake: Lake) -> DataFrame:
    return lake.table("agent_hours_logs").agg(
        total(hours_in(OVERAGE)).alias("billable_overage_hours")
    )


def _storage_metrics(lake: Lake) -> DataFrame:
    sources = get_latest_reports(to_size_reports(lake.table("index_usage_logs")))
    return sources.agg(total("bytes_consumed").alias("current_storage_bytes"))


def _sync_metrics(lake: Lake) -> DataFrame:
    searchable_count = count_if(usage.document_available())
    return lake.table("kb_file_sync_logs").agg(
        searchable_count.alias("searchable_documents")
    )


def _audit_metrics(lake: Lake) -> DataFrame:
    is_write = col("operation_kind") != "Read"
    return read_audit_calls(lake, where=is_write | call_failed()).agg(
        count_if(is_write).alias("api_changes"),
        count_if(call_failed()).alias("failed_calls"),
    )
