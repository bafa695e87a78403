"""Read delivered JSON Lines files as rows of (line_id, object_key, line, delivered_at).

Files are read from the lake's ``delivery_dir`` if one is configured, and otherwise from the ``log_lines``
archive table. The output schema is the same either way.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, expr, posexplode, regexp_replace, split
from pyspark.sql.streaming import DataStreamReader

from tallylake.operators.sizing import repartition_for_parsing
from tallylake.sources import files
from tallylake.sources.lake import Lake

_LINE_BREAK = r"\r\n?|\n"


class ParseResult(NamedTuple):
    """The parsed rows and the lines that could not be parsed."""

    rows: DataFrame
    skipped: DataFrame


def folder() -> Column:
    """Return the top-level folder of a line's source file, which identifies its destination table."""
    return expr("substring_index(object_key, '/', 1)")


def in_folders(names: Sequence[str]) -> Column:
    """Build a predicate matching lines in the given folders, using prefix filters that push down to Parquet."""
    return expr(
        " or ".join(f"startswith(object_key, '{name}/')" for name in names) or "false"
    )


def read_delivered_lines(lake: Lake, folders: Sequence[str] | None = None) -> DataFrame:
    """Read the lines of every file in the given top-level folders (all folders by default)."""
    root = lake.settings.delivery_dir
    if root is None:
        lines_df = lake.table("log_lines")
        return repartition_for_parsing(
            lines_df if folders is None else lines_df.where(in_folders(folders)),
            "line_id",
        )
    if not files.exists(lake.spark, root):
        raise FileNotFoundError(f"The delivery folder {root} does not exist.")
    paths = [root] if folders is None else [f"{root}/{name}" for name in folders]
    # A missing folder is not an error: a feature has no folder until it is first used.
    existing_paths = [path for path in paths if files.exists(lake.spark, path)]
    return read_file_lines(lake.spark, lake.spark.read, root, existing_paths)


def read_file_lines(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    root: str,
    paths: str | list[str],
) -> DataFrame:
    """Recursively read plain or compressed files into one row per line, regardless of directory layout.

    ``line_id`` hashes the object key and line number, so it distinguishes identical lines and is stable across task
    retries. Numbering the lines requires reading each file whole; delivery services limit files to a few MB.
    """
    files_df = reader.text(paths, wholetext=True, recursiveFileLookup=True).select(
        files.object_key(spark, root).alias("object_key"),
        col("_metadata.file_modification_time").alias("delivered_at"),
        regexp_replace("value", rf"\A\uFEFF|({_LINE_BREAK})\z", "").alias("content"),
    )
    lines_df = files_df.select(
        "*", posexplode(split("content", _LINE_BREAK)).alias("number", "line")
    )
    return lines_df.selectExpr(
        "xxhash64(object_key, number) as line_id", "object_key", "line", "delivered_at"
    )
