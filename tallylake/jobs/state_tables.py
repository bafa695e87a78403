"""Current-state tables, updated incrementally from new deliveries without rescanning history.

Rows are merged using only min and max, so upserts are idempotent and order-independent. The result always
matches a full rebuild.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tallylake import defaults
from tallylake.datasets.chat import ANSWER_KEY
from tallylake.functions.labels import first_non_empty
from tallylake.functions.times import event_millis, event_time, millis_to_timestamp
from tallylake.functions.usage import document_available
from tallylake.operators.frames import union_all
from tallylake.operators.latest import max_row_per_key
from tallylake.periods import as_utc
from tallylake.sources.lake import Lake

_DOCUMENT_KEY = ("knowledge_base_id", "document_id")
_LATEST_OUTCOME_ORDER = ("synced_at", "sync_result", "document_status", "error_type")


def chat_activity_upsert(
    spark: SparkSession,
    lake_dir: str,
    target: str | None = None,
    delivered_since: datetime = defaults.FIRST_BUILD_BEFORE,
) -> DataFrame:
    """Upsert newly delivered turns and ratings into ``answers``; return each answer with its merge action.

    A rating that arrives before its turn is stored, but excluded from the result until the turn arrives.
    """
    lake = Lake(spark, lake_dir)
    turns = lake.table("chat_logs").select(
        ANSWER_KEY, event_time().alias("event_time"), "delivered_at"
    )
    ratings = lake.table("feedback_logs").select(
        ANSWER_KEY, event_millis().alias("rated_at"), "feedback_type", "delivered_at"
    )
    facts = union_all([turns, ratings]).dropna(subset=ANSWER_KEY)
    before, after = _upsert_state_table(
        lake.output(target),
        "answers",
        facts,
        [ANSWER_KEY],
        _combine_answers,
        delivered_since,
    )

    def select_logged_answers(answers: DataFrame) -> DataFrame:
        logged = answers.where("event_time is not null")
        return logged.selectExpr(
            ANSWER_KEY,
            "event_time",
            "coalesce(feedback_type, 'Not rated') as feedback_type",
        )

    previous = select_logged_answers(before).selectExpr(
        ANSWER_KEY, "struct(event_time, feedback_type) as earlier"
    )
    action = expr(
        "case when earlier is null then 'inserted'"
        " when earlier = struct(event_time, feedback_type) then 'unchanged' else 'updated' end"
    )
    return (
        select_logged_answers(after)
        .join(previous, ANSWER_KEY, "left")
        .withColumn("merge_action", action)
        .drop("earlier")
    )


def kb_document_state(
    spark: SparkSession,
    lake_dir: str,
    target: str | None = None,
    delivered_since: datetime = defaults.FIRST_BUILD_BEFORE,
) -> DataFrame:
    """Upsert newly delivered sync outcomes into ``kb_documents``; return each document's status and searchability."""
    lake = Lake(spark, lake_dir)
    outcomes = (
        lake.table("kb_file_sync_logs")
        .dropna(subset=_DOCUMENT_KEY)
        .withColumn("synced_at", event_millis())
        .withColumn("last_available_at", when(document_available(), event_time()))
        .select(
            *_DOCUMENT_KEY, *_LATEST_OUTCOME_ORDER, "last_available_at", "delivered_at"
        )
    )
    _, documents = _upsert_state_table(
        lake.output(target),
        "kb_documents",
        outcomes,
        _DOCUMENT_KEY,
        _combine_documents,
        delivered_since,
    )
    return documents.select(
        *_DOCUMENT_KEY,
        "document_status",
        "sync_result",
        first_non_empty("error_type", otherwise="None").alias("error_type"),
        document_available().alias("searchable"),
        millis_to_timestamp("synced_at").alias("event_time"),
        "last_available_at",
    )


def _combine_answers(facts: DataFrame) -> DataFrame:
    first_turn_time = F.min("event_time").alias("event_time")
    return max_row_per_key(
        facts, [ANSWER_KEY], ["rated_at", "feedback_type"], first_turn_time
    )


def _combine_documents(outcomes: DataFrame) -> DataFrame:
    last_available_at = F.max("last_available_at").alias("last_available_at")
    return max_row_per_key(
        outcomes, _DOCUMENT_KEY, _LATEST_OUTCOME_ORDER, last_available_at
    )


def _upsert_state_table(
    output: Lake,
    table_name: str,
    facts: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    delivered_since: datetime,
) -> tuple[DataFrame, DataFrame]:
    """Upsert the facts delivered at or after ``delivered_since``, and return the table before and after.

    If the table does not exist yet, it is first initialised from all earlier deliveries.
    """
    is_new = col("delivered_at") >= as_utc(delivered_since)
    new_facts = facts.where(is_new).drop("delivered_at")
    state = output.state(table_name, new_facts.schema, keys, combine)
    if not state.is_built():
        state.upsert(facts.where(~is_new).drop("delivered_at"))
    before = state.read()
    state.upsert(new_facts)
    return before, state.read()
