"""Column-level data quality checks: nulls, epoch units, accepted values, sensitive content and join fan-out."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

from tallylake.datasets.chat import aggregate_answer_counts
from tallylake.functions.times import event_time, is_epoch_millis
from tallylake.functions.usage import total
from tallylake.operators.frames import union_all
from tallylake.periods import Period
from tallylake.schemas.logs import LogSchema
from tallylake.sources.lake import Lake


def column_null_profile(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count nulls per column in each table. An all-null column suggests an incorrectly mapped source key."""
    lake = Lake(spark, lake_dir)

    def count_non_nulls(name: str) -> DataFrame:
        df = lake.table(name)
        counts_sql = ", ".join(f"'{column}', count({column})" for column in df.columns)
        return df.selectExpr(
            f"'{name}' as table_name",
            "count(*) as row_count",
            f"map({counts_sql}) as counts",
        )

    counts_df = union_all(count_non_nulls(name) for name in lake.settings.tables)
    return counts_df.selectExpr(
        "*", "explode(counts) as (column_name, filled)"
    ).selectExpr(
        "table_name",
        "column_name",
        "row_count",
        "row_count - filled as null_count",
        "try_divide(row_count - filled, row_count) as null_share",
        "row_count > 0 and filled = 0 as all_null",
    )


def epoch_unit_check(
    spark: SparkSession, lake_dir: str, period: Period | None = None
) -> DataFrame:
    """Report the epoch units each log uses. Reading seconds as milliseconds yields dates in 1970."""
    logs_df = Lake(spark, lake_dir).all_logs("event_timestamp", period=period)
    unit = when(is_epoch_millis(), "milliseconds").otherwise("seconds")
    return logs_df.groupBy("table_name", unit.alias("unit")).agg(
        *_count_and_time_range_aggs()
    )


def undocumented_value_check(
    spark: SparkSession, lake_dir: str, period: Period | None = None
) -> DataFrame:
    """Find values outside each field's documented set. Reports match exactly, so 'Success' counts as a failure.

    ``resembles`` is the documented value, if any, that matches when case and surrounding spaces are ignored.
    """
    lake = Lake(spark, lake_dir)

    def unpivot_invalid_rows(log: LogSchema) -> DataFrame:
        accepted_values = {
            field.column: ", ".join(map(repr, field.values))
            for field in log.fields
            if field.values
        }
        is_invalid = " or ".join(
            f"{column} not in ({values})" for column, values in accepted_values.items()
        )
        stack_args = ", ".join(
            f"'{column}', {column}, array({values})"
            for column, values in accepted_values.items()
        )
        invalid_df = lake.table(log.name, period).where(is_invalid)
        return invalid_df.selectExpr(
            f"'{log.name}' as table_name",
            "event_timestamp",
            f"stack({len(accepted_values)}, {stack_args}) as (field, value, documented)",
        )

    normalised_match = F.expr(
        "get(filter(documented, known -> lower(known) = lower(trim(value))), 0)"
    )
    return (
        union_all(unpivot_invalid_rows(log) for log in lake.logs())
        .where("not array_contains(documented, value)")
        .withColumn("resembles", normalised_match)
        .groupBy("table_name", "field", "value", "resembles")
        .agg(*_count_and_time_range_aggs())
    )


def sensitive_field_check(
    spark: SparkSession, lake_dir: str, period: Period | None = None
) -> DataFrame:
    """Report the row count and time range of user-written content per field, without exposing the content."""
    lake = Lake(spark, lake_dir)
    sensitive_logs = [log for log in lake.logs() if log.sensitive_columns]
    if not sensitive_logs:
        raise ValueError("None of this lake's logs has user-written content.")

    def profile_sensitive_fields(log: LogSchema) -> DataFrame:
        stats_sql = ", ".join(
            f"struct('{field}' as field, count_if({field} != '') as rows_with_content,"
            f" min(time) filter (where {field} != '') as first_time,"
            f" max(time) filter (where {field} != '') as last_time)"
            for field in log.sensitive_columns
        )
        df = lake.table(log.name, period).withColumn("time", event_time())
        return df.selectExpr(
            f"'{log.name}' as table_name", f"array({stats_sql}) as fields"
        )

    return union_all(
        profile_sensitive_fields(log) for log in sensitive_logs
    ).selectExpr("table_name", "inline(fields)")


def feedback_join_check(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Measure join fan-out in the chat dataset from repeated ratings, and count ratings with no matching turn."""
    lake = Lake(spark, lake_dir)
    metrics = {
        "turns": "turns",
        "ratings": "ratings",
        "dataset_rows": "turns * greatest(ratings, 1)",
        "rated_turns": "if(ratings >= 1, turns, 0)",
        "multiply_rated_turns": "if(ratings >= 2, turns, 0)",
        "orphan_ratings": "if(turns = 0, ratings, 0)",
    }
    answer_counts_df = aggregate_answer_counts(
        lake.table("chat_logs"), lake.table("feedback_logs")
    )
    return answer_counts_df.agg(
        *[total(F.expr(expr)).alias(name) for name, expr in metrics.items()]
    )


def _count_and_time_range_aggs() -> list[Column]:
    return [
        count("*").alias("row_count"),
        F.min(event_time()).alias("first_time"),
        F.max(event_time()).alias("last_time"),
    ]
