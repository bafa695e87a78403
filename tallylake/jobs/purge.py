"""Purge user-written content from stored logs after the sensitive content opt-in has been disabled."""

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import StructType

from tallylake.functions.times import event_day
from tallylake.functions.usage import total
from tallylake.operators.frames import run_concurrently, union_all
from tallylake.schemas.logs import LogSchema
from tallylake.scratch import materialise
from tallylake.sources import files
from tallylake.sources.lake import Lake
from tallylake.sources.table import read_parquet


def sensitive_content_purge(
    spark: SparkSession, lake_dir: str, target: str | None = None
) -> DataFrame:
    """Copy each log that has sensitive columns to another lake without them; return daily purge statistics.

    All rows and other columns are preserved. A table is published only once its daily row counts match the
    source, so a run can be interrupted and repeated. The source is not modified: switch readers to ``target``,
    then delete the old lake's logs and its quarantine, which may also contain sensitive content.
    """
    lake = Lake(spark, lake_dir)
    output = lake.output(target)
    if not (logs := [log for log in lake.logs() if log.sensitive_columns]):
        raise ValueError("None of this lake's logs has user-written content.")
    if any(
        files.is_within(spark, output.path(log.name), lake.path(log.name))
        for log in logs
    ):
        raise ValueError(
            "The old files would stay beside the purged ones: give another target."
        )
    return union_all(
        run_concurrently(
            spark, [partial(_purge_log, lake, output, log) for log in logs]
        )
    )


def _purge_log(lake: Lake, output: Lake, log: LogSchema) -> DataFrame:
    source_df = _read_with_merged_schema(lake, log).withColumn(
        "event_date", event_day()
    )
    purged_df = source_df.drop(*log.sensitive_columns)
    table = output.store(log.name, purged_df.schema, "event_date", rebalance=True)
    folder = table.stage(purged_df)

    content_bytes = " + ".join(
        f"bigint(coalesce(octet_length({column}), 0))"
        for column in log.sensitive_columns
    )
    before_and_after = union_all(
        [
            source_df.selectExpr("event_date as day", f"{content_bytes} as bytes"),
            table.read([folder]).selectExpr("event_date as day", "true as kept"),
        ]
    )
    daily_stats = materialise(
        before_and_after.groupBy(lit(log.name).alias("table_name"), "day").agg(
            count("bytes").alias("rows_read"),
            count("kept").alias("rows_kept"),
            count_if(col("bytes") > 0).alias("rows_with_content"),
            total("bytes").alias("bytes_removed"),
        )
    )
    if mismatch := daily_stats.where("rows_kept != rows_read").first():
        raise RuntimeError(
            f"{log.name} had {mismatch.rows_read} rows on {mismatch.day}, but {mismatch.rows_kept} were written."
        )
    table.publish(folder, "replace")
    return daily_stats.drop("rows_read")


def _read_with_merged_schema(lake: Lake, log: LogSchema) -> DataFrame:
    """Read a log with its declared columns (null where missing) plus any extra columns found in its files."""
    path = lake.path(log.name)
    declared_schema = log.table_schema()
    try:
        file_schema = (
            lake.spark.read.option("mergeSchema", True)
            .option("recursiveFileLookup", True)
            .parquet(path)
            .schema
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        file_schema = declared_schema
    extra_fields = [
        field
        for field in file_schema
        if field.name.lower() not in declared_schema.names
    ]
    return read_parquet(lake.spark, path, StructType([*declared_schema, *extra_fields]))
