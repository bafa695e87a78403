"""Knowledge base sync dataset: the outcome for each document in each sync run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallylake.datasets.spec import Dataset, dimension, measure, time_dimension
from tallylake.functions.labels import first_non_empty, flag
from tallylake.functions.times import event_time
from tallylake.functions.usage import document_available, document_unavailable
from tallylake.sources.lake import Lake


def build_kb_sync(sync_logs: DataFrame) -> DataFrame:
    """Add document counters to the sync logs and normalise null or empty error fields to the string 'None'."""
    error_columns = ("error_type", "error_message", "error_mitigation")
    return sync_logs.withColumns(
        {
            **{
                column: first_non_empty(column, otherwise="None")
                for column in error_columns
            },
            "documents_available": flag(document_available()),
            "documents_unavailable": flag(document_unavailable()),
            "documents": lit(1),
            "event_time": event_time(),
        }
    )


KB_SYNC = Dataset(
    name="kb_sync",
    description="Each document's outcome per sync run, with the error and its suggested fix.",
    tables=("kb_file_sync_logs",),
    build=lambda lake, period: build_kb_sync(lake.table("kb_file_sync_logs", period)),
    # Column definitions, with display names and synonyms for dashboards and natural-language queries.
    fields=(
        dimension(
            "knowledge_base_id",
            "Knowledge Base",
            "What was being filled.",
            "kb, knowledge base id",
        ),
        dimension(
            "sync_id",
            "Sync Run",
            "Shared by all outcomes of one run.",
            "sync, run, job, crawl",
        ),
        dimension("data_source_id", "Data Source", "Where the documents came from."),
        dimension(
            "document_title",
            "Document",
            "What the document is called.",
            "title, file, page",
        ),
        dimension(
            "document_id",
            "Document ID",
            "Its address; unique per knowledge base only.",
            "url, path",
        ),
        dimension(
            "document_status",
            "Document Status",
            "What the run did with it.",
            "status, outcome",
        ),
        dimension(
            "sync_result",
            "Sync Result",
            "Only AVAILABLE can be searched.",
            "result, available",
        ),
        dimension(
            "error_type",
            "Error Type",
            "The class of fault, or None.",
            "error, error code, failure",
        ),
        dimension(
            "error_message",
            "Error Message",
            "The fault in words, or None.",
            "message, reason",
        ),
        dimension(
            "error_mitigation",
            "Suggested Fix",
            "What to do, or None.",
            "fix, mitigation, remediation",
        ),
        measure(
            "documents_available",
            "Documents Indexed",
            "1 if searchable.",
            "indexed, succeeded, available",
        ),
        measure(
            "documents_unavailable",
            "Documents Not Indexed",
            "1 if known not to be searchable.",
            "failed, unavailable, skipped, missing",
        ),
        measure("documents", "Documents", "1 in every row.", "docs, count, files"),
        time_dimension("The time of the outcome.", "when, date"),
    ),
)


def kb_sync_dataset(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each document's outcome, error and suggested fix per sync run, and register the ``kb_sync`` view."""
    return KB_SYNC.publish(Lake(spark, lake_dir))
