"""Run a named query or ad hoc SQL against a lake's tables and curated datasets."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallylake.datasets.registry import DATASETS, get_available_datasets
from tallylake.health import audit, columns, deliveries, tables, trail
from tallylake.models import answer_quality, api_anomalies, forecast
from tallylake.periods import Period
from tallylake.reports import (
    adoption,
    agents,
    api,
    cost,
    dlp,
    overview,
    quality,
    storage,
    sync,
)
from tallylake.schemas.logs import LOG_TYPES
from tallylake.settings import AUDIT_TABLES
from tallylake.sources.lake import Lake

OVERAGE_BY_RESOURCE = """
    SELECT service_resource_arn, count(*) AS records, sum(overage_hours) AS overage_hours
    FROM agent_hours
    WHERE usage_group = 'Extra'
    GROUP BY service_resource_arn
"""

# All read-only queries, keyed by function name.
NAMED_QUERIES: dict[str, Callable[..., DataFrame]] = {
    query.__name__: query
    for query in (
        overview.health_overview,
        overview.metric_catalogue,
        adoption.daily_adoption,
        adoption.top_users,
        adoption.sheet_adoption,
        adoption.rolling_active_users,
        adoption.user_usage_profile,
        quality.chat_errors,
        quality.feedback_breakdown,
        quality.sheet_answer_quality,
        quality.agent_scorecard,
        quality.conversation_summary,
        cost.agent_hours_by_surface,
        cost.sheet_agent_hour_cost,
        cost.overage_by_user,
        storage.index_usage_current,
        storage.sheet_index_storage,
        storage.index_storage_history,
        storage.source_citations,
        sync.kb_failures,
        sync.kb_failed_documents,
        sync.sheet_kb_sync,
        sync.kb_sync_runs,
        api.api_changes,
        api.api_denied,
        api.api_reads,
        api.sheet_api_audit,
        api.read_change_mix,
        api.asset_access,
        agents.agent_lifecycle_daily,
        agents.agent_current_state,
        agents.agent_permission_changes,
        agents.agent_access_rights,
        agents.agent_space_groups,
        dlp.dlp_decisions,
        dlp.dlp_setting_changes,
        dlp.dlp_uninspected_files,
        answer_quality.unhelpful_answer_model,
        forecast.agent_hours_forecast,
        api_anomalies.unusual_api_activity,
        tables.table_health,
        tables.table_freshness,
        tables.log_coverage,
        columns.column_null_profile,
        columns.epoch_unit_check,
        columns.undocumented_value_check,
        columns.sensitive_field_check,
        columns.feedback_join_check,
        deliveries.delivery_volume,
        deliveries.log_schema_drift,
        deliveries.log_repeat_check,
        deliveries.approx_delivery_lag,
        audit.audit_write_amplification,
        audit.audit_gap_check,
        audit.bus_coverage,
        trail.trail_file_check,
        trail.trail_service_mix,
        trail.trail_delivery_lag,
        trail.lookback_loss,
    )
}


def adhoc_sql(
    spark: SparkSession,
    lake_dir: str,
    sql: str = OVERAGE_BY_RESOURCE,
    name: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Run the named query if ``name`` is given, otherwise ``sql``, which defaults to overage by resource.

    If ``period`` is given, the SQL sees only events in that date range, and other dates are not scanned.
    """
    if name is not None:
        return get_named_query(name)(
            spark, lake_dir, **({"period": period} if period else {})
        )
    views = register_views(Lake(spark, lake_dir), period)
    if not sql.strip():
        raise ValueError(
            f"The SQL text is empty. Views: {', '.join(views)}. Named queries: {', '.join(NAMED_QUERIES)}."
        )
    return spark.sql(sql)


def get_named_query(name: str) -> Callable[..., DataFrame]:
    if query := NAMED_QUERIES.get(name.replace("-", "_")):
        return query
    raise ValueError(f"Unknown query {name!r}. Available: {', '.join(NAMED_QUERIES)}.")


def describe_queries() -> dict[str, str]:
    """Map each query name to the first line of its docstring."""
    return {
        name: inspect.getdoc(query).partition("\n")[0]
        for name, query in NAMED_QUERIES.items()
    }


def register_views(lake: Lake, period: Period | None = None) -> list[str]:
    """Register the lake's tables and datasets as temp views and return their names. The raw trail is excluded."""
    table_names = [name for name in lake.settings.tables if lake.offers(name)]
    datasets = get_available_datasets(lake)
    for name in table_names:
        lake.publish(name, period)
    for dataset in datasets:
        dataset.publish(lake, period)

    views = [*table_names, *[dataset.name for dataset in datasets]]
    # Drop stale views registered for another lake, so that queries cannot read its data by mistake.
    for name in {
        *LOG_TYPES,
        *filter(None, AUDIT_TABLES.values()),
        *[d.name for d in DATASETS],
    } - set(views):
        lake.spark.catalog.dropTempView(name)
    return views
