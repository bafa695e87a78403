"""Knowledge base sync reports on indexing failures and their causes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, count_if, expr, lit

from tallylake.datasets.kb_sync import build_kb_sync
from tallylake.functions.labels import first_non_empty
from tallylake.functions.times import event_day, event_time
from tallylake.functions.usage import document_available, document_unavailable
from tallylake.operators.frames import rank_by_frequency
from tallylake.periods import Period
from tallylake.sources.lake import Lake


def kb_failures(
    spark: SparkSession, lake_dir: str, period: Period | None = None
) -> DataFrame:
    """Count unindexed documents by knowledge base, status, error type and suggested fix.

    Counts are per sync event, so a document that fails in three runs is counted three times.
    """
    sync_events = Lake(spark, lake_dir).table("kb_file_sync_logs", period)
    return rank_by_frequency(
        sync_events.where("sync_result != 'AVAILABLE'"),
        "knowledge_base_id",
        "document_status",
        first_non_empty("error_type", otherwise="(none)").alias("error_type"),
        first_non_empty("error_mitigation", otherwise="(none)").alias("suggested_fix"),
        name="documents",
    )


def kb_failed_documents(
    spark: SparkSession, lake_dir: str, period: Period | None = None
) -> DataFrame:
    """List failed or skipped documents with their failure count, last failure time and suggested fix."""
    sync_events = build_kb_sync(
        Lake(spark, lake_dir).table("kb_file_sync_logs", period)
    )
    return (
        sync_events.where("document_status in ('FAILED', 'SKIPPED')")
        .withColumnRenamed("error_mitigation", "suggested_fix")
        .groupBy("knowledge_base_id", "document_id", "error_type", "suggested_fix")
        .agg(count("*").alias("failures"), F.max("event_time").alias("last_failed_at"))
    )


def sheet_kb_sync(
    spark: SparkSession, lake_dir: str, period: Period | None = None
) -> DataFrame:
    """Count indexed documents, unindexed documents and sync runs per day and knowledge base."""
    sync_events = Lake(spark, lake_dir).table("kb_file_sync_logs", period)
    grouped = sync_events.groupBy(event_day().alias("day"), "knowledge_base_id")
    return grouped.agg(
        *_document_counts(), count_distinct("sync_id").alias("sync_runs")
    )


def kb_sync_runs(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Summarise each sync run with its most frequent error, to help diagnose runs that indexed nothing."""
    sync_events = Lake(spark, lake_dir).table("kb_file_sync_logs")
    run_keys = ["knowledge_base_id", "sync_id"]
    stats_by_error = sync_events.groupBy(*run_keys, "error_type").agg(
        F.min(event_time()).alias("started_at"),
        F.max(event_time()).alias("ended_at"),
        *_document_counts(),
    )
    top_error = expr(
        "min(struct(-documents, error_type)) filter (where error_type != '')"
    )["error_type"]
    return stats_by_error.groupBy(*run_keys).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *[
            F.sum(name).alias(name)
            for name in ("documents", "documents_available", "documents_unavailable")
        ],
        (F.sum("documents_available") == 0).alias("nothing_indexed"),
        coalesce(top_error, lit("None")).alias("top_error_type"),
    )


def _document_counts() -> list[Column]:
    return [
        count("*").alias("documents"),
        count_if(document_available()).alias("documents_available"),
        count_if(document_unavailable()).alias("documents_unavailable"),
    ]
