"""Log delivery checks: volume, malformed lines, schema drift, duplicates and lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    octet_length,
    percentile_approx,
    unix_micros,
)

from tallylake.functions import json_text
from tallylake.functions.times import event_millis, utc_day
from tallylake.operators.frames import union_all
from tallylake.periods import Period
from tallylake.schemas.logs import LogSchema
from tallylake.sources.deliveries import read_delivered_lines, folder
from tallylake.sources.lake import Lake

# Approximate quantiles have a relative rank error of at most 1 / _LAG_ACCURACY.
_LAG_ACCURACY = 1_000


def delivery_volume(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count delivered files, lines and bytes per folder and day, along with files that have no parseable rows.

    Such files mean that delivery works but the content is unreadable, which needs a different fix
    from missing files.
    """
    lines_df = read_delivered_lines(Lake(spark, lake_dir))
    files_df = lines_df.groupBy(
        folder().alias("folder"), utc_day("delivered_at").alias("day"), "object_key"
    ).agg(
        count("*").alias("lines"),
        F.sum(octet_length("line")).alias("bytes"),
        count_if(json_text.is_json_object("line")).alias("readable_lines"),
    )
    return files_df.groupBy("folder", "day").agg(
        count("*").alias("files"),
        *[F.sum(name).alias(name) for name in ("lines", "bytes", "readable_lines")],
        count_if(col("readable_lines") == 0).alias("files_without_rows"),
    )


def log_schema_drift(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find keys in delivered lines that are not in the log's schema and would be silently dropped on load."""
    lake = Lake(spark, lake_dir)
    schema_key_cases = " ".join(
        f"when '{log.name}' then array({', '.join(repr(field.key) for field in log.fields)})"
        for log in lake.logs()
    )
    undeclared_keys = expr(
        f"array_except(json_object_keys(line), case log_table {schema_key_cases} end)"
    )
    drift_df = (
        read_delivered_lines(lake, lake.settings.log_types)
        .withColumn("log_table", folder())
        .withColumn("field", explode(undeclared_keys))
        # json_object_keys is lenient, so strictly validate the few lines that show drift.
        .withColumn(
            "is_object", json_text.evaluate_once(json_text.is_json_object("line"))
        )
        .where("is_object")
    )
    return drift_df.groupBy("log_table", "field").agg(
        count("*").alias("lines"),
        F.min("delivered_at").alias("first_seen"),
        F.max("delivered_at").alias("last_seen"),
    )


def log_repeat_check(
    spark: SparkSession, lake_dir: str, period: Period | None = None
) -> DataFrame:
    """Count exact duplicate rows in each log, which inflate its counts and sums.

    ``redelivered_events`` counts events delivered again in a later file. Rows are compared by timestamp and
    a 64-bit hash of their fields to avoid shuffling text columns.
    """
    lake = Lake(spark, lake_dir)

    def hash_rows(log: LogSchema) -> DataFrame:
        # xxhash64 skips nulls, so include a null indicator for each field.
        hash_args = ", ".join(
            f"{field.column}, {field.column} is null" for field in log.fields
        )
        return lake.table(log.name, period).selectExpr(
            f"'{log.name}' as table_name",
            "event_timestamp",
            f"xxhash64({hash_args}) as fingerprint",
            "delivered_at",
        )

    hashed_df = union_all(hash_rows(log) for log in lake.logs())
    events_df = hashed_df.groupBy("table_name", "event_timestamp", "fingerprint").agg(
        count("*").alias("copies"),
        (F.max("delivered_at") > F.min("delivered_at")).alias("redelivered"),
    )
    duplicate_count = F.sum(col("copies") - 1)
    return events_df.groupBy("table_name").agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("events"),
        duplicate_count.alias("repeated_rows"),
        (duplicate_count / F.sum("copies")).alias("repeated_share"),
        count_if("redelivered").alias("redelivered_events"),
        F.max("copies").alias("max_copies"),
    )


def approx_delivery_lag(
    spark: SparkSession, lake_dir: str, period: Period | None = None
) -> DataFrame:
    """Report delivery lag per usage log: approximate median and 95th percentile, and exact maximum."""
    logs_df = Lake(spark, lake_dir).all_logs(
        "event_timestamp", "delivered_at", period=period
    )
    lag_seconds = (unix_micros("delivered_at") - event_millis() * 1000) / 1e6
    quantiles = percentile_approx(lag_seconds, [0.5, 0.95], _LAG_ACCURACY)
    return logs_df.groupBy("table_name").agg(
        count("*").alias("records"),
        quantiles[0].alias("median_seconds"),
        quantiles[1].alias("p95_seconds"),
        F.max(lag_seconds).alias("max_seconds"),
    )
