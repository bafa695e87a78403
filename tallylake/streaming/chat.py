"""Streaming adoption metrics and rated turns from the chat and feedback logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)
from pyspark.sql.types import StructType

from tallylake.datasets.chat import ANSWER_KEY
from tallylake.functions.sketches import distinct_sketch
from tallylake.functions.times import event_day, event_time
from tallylake.functions.usage import turn_failed
from tallylake.operators.frames import persisted, union_all
from tallylake.operators.joins import FILE_POSITION, match, prefilter_by_batch_keys
from tallylake.sources.lake import Lake
from tallylake.sources.table import Batch, Table
from tallylake.streaming import runner
from tallylake.streaming.runner import AVAILABLE_NOW, Pace

# Maximum time between a turn and a rating for the two to be joined.
JOIN_WINDOW_SECONDS = 7 * 86_400
# Every batch reads the arrivals table, so compact it once it has this many folders.
MAX_ARRIVAL_FOLDERS = 288

_DAILY_METRICS_SCHEMA = (
    "day date, turns long, failures long, user_sketch binary, users long"
)
_ARRIVAL_TRANSFORMS = {
    "chat_logs": lambda df: _to_arrivals(df, True, "agent_id", "status_code"),
    "feedback_logs": lambda df: _to_arrivals(
        df, False, "feedback_type", "feedback_reason"
    ),
}


def stream_daily_adoption(
    spark: SparkSession,
    lake_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily counts of turns, failures and approximate distinct users in the ``adoption_by_day`` table.

    There is no watermark, so late rows are always counted. The table is the only state: it holds two
    counts and one small HLL sketch per day, and each batch's aggregates are merged into it.
    """
    lake = Lake(spark, lake_dir)
    output = lake.output(target)
    table = output.store("adoption_by_day", StructType.fromDDL(_DAILY_METRICS_SCHEMA))

    def merge_daily_metrics(turns_df: DataFrame, batch: Batch) -> None:
        if (head := table.head()).has(batch):
            return
        batch_metrics_df = turns_df.groupBy("day").agg(
            count("*").alias("turns"),
            count_if("failed").alias("failures"),
            distinct_sketch(col("user_arn")).alias("user_sketch"),
        )
        grouped_by_day = union_all([batch_metrics_df, table.read()]).groupBy("day")
        totals_df = grouped_by_day.agg(
            F.sum("turns").alias("turns"),
            F.sum("failures").alias("failures"),
            hll_union_agg("user_sketch").alias("user_sketch"),
        )
        table.replace(
            totals_df.withColumn("users", hll_sketch_estimate("user_sketch")),
            batch,
            made_from=head,
        )

    transforms = {
        "chat_logs": lambda df: df.select(
            event_day().alias("day"), turn_failed().alias("failed"), "user_arn"
        )
    }
    runner.stream_tables(
        lake, transforms, merge_daily_metrics, output, "daily_adoption", pace
    )
    return table.read().drop("user_sketch")


def stream_rated_turns(
    spark: SparkSession,
    lake_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Join each rating to its turn and append the result to ``rated_turns`` as soon as both have arrived.

    Late rows must not be dropped, so a stream-stream join could never evict its state. Instead, arrivals are
    stored in a narrow table partitioned by week, and each batch reads only the weeks in its join window.
    """
    lake = Lake(spark, lake_dir)
    output = lake.output(target)
    arrivals_table = output.store(
        "rated_turns_seen", runner.get_batch_schema(lake, _ARRIVAL_TRANSFORMS), "week"
    )
    rated_turns_table = output.store(
        "rated_turns",
        _join_turns_to_ratings(arrivals_table.read([]), arrivals_table.read([])).schema,
    )

    def join_batch(batch_df: DataFrame, batch: Batch) -> None:
        if not arrivals_table.head().has(batch):
            with persisted(batch_df):
                # This write populates the cache. Otherwise the join's concurrent scans would each read the logs.
                staged_arrivals = arrivals_table.stage(batch_df)
                rated_turns_table.append(
                    _join_new_arrivals(batch_df, arrivals_table), batch
                )
            # Commit the output first, so a replayed batch that still needs joining is not yet in the arrivals table.
            arrivals_table.publish(staged_arrivals, "append", batch)
        if len(arrivals_table.head().live_folders) >= MAX_ARRIVAL_FOLDERS:
            arrivals_table.compact()

    runner.stream_tables(
        lake, _ARRIVAL_TRANSFORMS, join_batch, output, "rated_turns", pace
    )
    return rated_turns_table.read()


def _to_arrivals(df: DataFrame, is_turn: bool, *output_columns: str) -> DataFrame:
    """Project either log to the columns needed for ``rated_turns``, plus a ``position`` to salt the join."""
    projected_df = df.select(
        ANSWER_KEY,
        event_time().alias("event_time"),
        lit(is_turn).alias("is_turn"),
        expr(f"xxhash64({FILE_POSITION}) as position"),
        *output_columns,
    )
    return projected_df.dropna(subset=ANSWER_KEY).withColumn(
        "week", expr(f"int(unix_seconds(event_time) div {JOIN_WINDOW_SECONDS})")
    )


def _join_new_arrivals(batch_df: DataFrame, arrivals_table: Table) -> DataFrame:
    """Return the turn-rating pairs with at least one side in the current batch."""
    if not arrivals_table.head().version:
        return _join_turns_to_ratings(batch_df, batch_df)
    history_df = prefilter_by_batch_keys(
        _filter_to_join_window(batch_df, arrivals_table.read()), batch_df, ANSWER_KEY
    )
    return union_all(
        [
            _join_turns_to_ratings(batch_df, union_all([history_df, batch_df])),
            _join_turns_to_ratings(history_df, batch_df),
        ]
    )


def _filter_to_join_window(batch_df: DataFrame, arrivals_df: DataFrame) -> DataFrame:
    """Filter arrivals to the batch's weeks and adjacent weeks. Only week numbers are collected to the driver."""
    weeks = {
        row.week + offset
        for row in batch_df.select("week").distinct().collect()
        for offset in (-1, 0, 1)
    }
    return arrivals_df.where(col("week").isin(weeks))


def _join_turns_to_ratings(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join the turns in ``left_df`` to their ratings in ``right_df`` within the join window."""
    turns_df = left_df.where("is_turn").selectExpr(
        ANSWER_KEY, "agent_id", "status_code", "event_time as turn_time", "position"
    )
    ratings_df = right_df.where("not is_turn").selectExpr(
        ANSWER_KEY,
        "feedback_type",
        "feedback_reason",
        "event_time as rating_time",
        "position",
    )
    within_window = f"abs(unix_seconds(rating_time) - unix_seconds(turn_time)) <= {JOIN_WINDOW_SECONDS}"
    return (
        match(turns_df, ratings_df, ANSWER_KEY, salt="position", eager=True)
        .where(within_window)
        .drop("position")
    )
