"""Parse delivered log lines with their declared schemas.

Fields are read as strings and then cast, so quoted numbers still parse as numbers and a field with
the wrong type becomes null without invalidating the whole row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tallylake.functions import json_text
from tallylake.schemas.logs import (
    ACCOUNT_KEYS,
    CHAT,
    LOG_SCHEMAS,
    TYPE_KEYS,
    FieldType,
    LogField,
    LogSchema,
)
from tallylake.sources.deliveries import ParseResult, read_delivered_lines
from tallylake.sources.lake import Lake

# These keys are used to attribute loaded rows, so only JSON string values are accepted.
_ATTRIBUTION_KEYS = ("resource_arn", *TYPE_KEYS, *ACCOUNT_KEYS)

# Validation regex and SQL type for each numeric field type.
_NUMBER_FORMATS = {
    FieldType.EPOCH: (r"^\d{1,13}\z", "bigint"),
    FieldType.INTEGER: (r"^-?\d+\z", "bigint"),
    FieldType.DECIMAL: (r"^-?\d+(\.\d+)?([eE][-+]?\d{1,2})?\z", "double"),
}


def read_log(
    lines_df: DataFrame, log: LogSchema, include_sensitive: bool = False
) -> ParseResult:
    """Parse each log line that is a JSON object into a typed row, even if required fields are missing."""
    parsed_df = lines_df.withColumn(
        "record",
        json_text.evaluate_once(_parse_record(log.visible_fields(include_sensitive))),
    )
    return ParseResult(
        rows=parsed_df.where("record is not null").select("line_id", "record.*"),
        skipped=parsed_df.where("record is null").select(
            "line_id", "object_key", _redact_line(include_sensitive).alias("line")
        ),
    )


def chat_log_read(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Read delivered chat log lines as typed rows, without loading them into a table.

    Skipped lines are exposed as the temp view ``chat_logs_skipped``.
    """
    parsed_df, skipped_df = read_log(
        read_delivered_lines(Lake(spark, lake_dir), [CHAT.name]), CHAT
    )
    skipped_df.createOrReplaceTempView("chat_logs_skipped")
    return parsed_df


def classify_lines(
    lines_df: DataFrame, log: LogSchema, include_sensitive: bool
) -> DataFrame:
    """Parse and validate each log line, returning its typed fields and source metadata.

    A line is ``malformed`` if it is not a single JSON object, and ``incomplete`` if ``resource_arn`` or
    ``event_timestamp`` is null. ``outcome`` and ``line`` are populated only for these invalid lines.
    """
    record = json_text.evaluate_once(
        _parse_record(log.visible_fields(include_sensitive), _ATTRIBUTION_KEYS)
    )
    outcome = expr(
        "case when record is null then 'malformed'"
        " when record.resource_arn is null or record.event_timestamp is null then 'incomplete' end"
    )
    return lines_df.withColumn("record", record).select(
        "record.*",
        "delivered_at",
        "line_id",
        "object_key",
        outcome.alias("outcome"),
        when(outcome.isNotNull(), _redact_line(include_sensitive)).alias("line"),
    )


def _parse_record(
    fields: Sequence[LogField], string_only_keys: Sequence[str] = ()
) -> Column:
    """Parse ``line`` into a struct of typed fields, or null if it is not a single JSON object."""
    keys = [key for field in fields for key in field.spellings]
    raw_fields_ddl = ", ".join(
        f"{key} {'variant' if key in string_only_keys else 'string'}" for key in keys
    )
    typed_fields_sql = ", ".join(
        f"{_first_string_sql(field) if field.key in string_only_keys else _typed_field_sql(field)} as {field.column}"
        for field in fields
    )
    return json_text.parse(
        "line", f"struct<{raw_fields_ddl}>", result=f"struct({typed_fields_sql})"
    )


def _typed_field_sql(field: LogField) -> str:
    raw_column = f"parsed.{field.key}"
    if field.kind is FieldType.JSON or field.sensitive:
        return json_text.unescape_surrogates_sql(raw_column, "line", field.key)
    if field.kind in _NUMBER_FORMATS:
        pattern, sql_type = _NUMBER_FORMATS[field.kind]
        return f"if({raw_column} rlike r'{pattern}', try_cast({raw_column} as {sql_type}), null)"
    alias_columns = [f"parsed.{key}" for key in field.spellings if key != field.key]
    return f"coalesce({', '.join([raw_column, *alias_columns])})"


def _first_string_sql(field: LogField) -> str:
    string_exprs = [
        json_text.variant_string_sql(f"parsed.{key}") for key in field.spellings
    ]
    return f"coalesce({', '.join(string_exprs)})"


def _redact_line(include_sensitive: bool) -> Column:
    """Mask the values of all logs' sensitive keys in an invalid line, unless ``include_sensitive`` is set."""
    sensitive_columns = [
        column for log in LOG_SCHEMAS.values() for column in log.sensitive_columns
    ]
    return (
        col("line")
        if include_sensitive
        else json_text.mask_values("line", sensitive_columns)
    )
