"""Command-line interface: ``tallylake COMMAND LAKE [options]``.

The exit code is 0 on success, 1 if a check fails and 2 if the request is rejected.
"""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallylake.cli import reading, writing
from tallylake.health.verdict import CheckResult
from tallylake.sources.table import ConcurrentWriteError


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = _create_spark_session(args.command) if "lake" in args else None
    try:
        return _print_result(args.run(spark, args), args)
    except (
        ValueError,
        FileNotFoundError,
        FileExistsError,
        ConcurrentWriteError,
        AnalysisException,
    ) as exc:
        print(f"tallylake: {exc}", file=sys.stderr)
        return 2


def _create_spark_session(command: str) -> SparkSession:
    builder = SparkSession.builder.appName(f"tallylake {command}").config(
        "spark.ui.enabled", "false"
    )
    return builder.config("spark.sql.session.timeZone", "UTC").getOrCreate()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallylake", description="Usage, cost and audit analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in (*writing.COMMANDS, *reading.COMMANDS):
        command.add_to(subparsers)
    return parser


def _print_result(
    result: DataFrame | CheckResult | str, args: argparse.Namespace
) -> int:
    if isinstance(result, str):
        print(result)
    elif isinstance(result, CheckResult):
        _print_result(result.reported(), args)
        return 1 if result.problems else 0
    elif args.output:
        result.write.format(args.format).option("header", True).save(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0
