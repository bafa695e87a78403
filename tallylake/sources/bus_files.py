"""Event-bus files: one JSON envelope per line, with the API call nested inside."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tallylake.functions import json_text
from tallylake.functions.times import parse_iso_timestamp
from tallylake.schemas.api import BUS_ENVELOPE, BUS_ENVELOPE_JSON, sql_type
from tallylake.sources.deliveries import ParseResult, read_delivered_lines
from tallylake.sources.lake import Lake

BUS_FOLDER = "bus_events"


def read_envelopes(lines_df: DataFrame) -> ParseResult:
    """Parse each ``line`` that is a JSON object into a typed envelope, preserving the other input columns."""
    return split_envelopes(parse_envelopes(lines_df))


def parse_envelopes(lines_df: DataFrame) -> DataFrame:
    """Add a parsed ``envelope`` column, which is null unless the line is a single JSON object."""
    envelope = json_text.parse_json_object("line", sql_type(BUS_ENVELOPE_JSON)).cast(
        BUS_ENVELOPE
    )
    return lines_df.withColumn("envelope", json_text.evaluate_once(envelope))


def split_envelopes(parsed_df: DataFrame) -> ParseResult:
    return ParseResult(
        rows=parsed_df.where("envelope is not null")
        .select("envelope.*", "*")
        .drop("envelope", "line"),
        skipped=parsed_df.where("envelope is null").drop("envelope"),
    )


def to_source_field_names(envelopes_df: DataFrame) -> DataFrame:
    """Rename envelope fields to the bus's JSON keys, so that written files match the delivered format."""
    envelope = struct(*BUS_ENVELOPE.names).cast(BUS_ENVELOPE_JSON)
    return envelopes_df.select(envelope.alias("envelope")).select("envelope.*")


def bus_envelope_read(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Read delivered bus envelopes from all sources and flatten the API call's main fields into columns.

    Skipped lines are exposed as the temp view ``bus_events_skipped``.
    """
    envelopes_df, skipped_df = read_envelopes(
        read_delivered_lines(Lake(spark, lake_dir), [BUS_FOLDER])
    )
    skipped_df.createOrReplaceTempView("bus_events_skipped")
    return envelopes_df.withColumn(
        "event_time", parse_iso_timestamp("time")
    ).selectExpr(
        "line_id",
        "id",
        "source",
        "account",
        "region",
        "detail_type",
        "event_time",
        "detail.eventname as event_name",
        "detail.sourceipaddress as source_ip",
        "detail.errorcode as error_code",
        "detail.readonly as read_only",
        "detail.useridentity.type as identity_type",
        "detail.useridentity.username as identity_name",
        "detail.useridentity.sessioncontext.sessionissuer.username as issuer",
    )
