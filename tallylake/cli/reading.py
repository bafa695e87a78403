"""Read-only CLI commands for querying and validating a lake."""

import inspect
from argparse import Namespace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallylake.cli.options import (
    AS_OF,
    PERIOD,
    Command,
    command,
    option,
    period_from_args,
)
from tallylake.datasets.registry import get_available_datasets
from tallylake.health import audit, tables, trail
from tallylake.health.verdict import CheckResult
from tallylake.jobs.audit_filter import BACKFILL_DAYS
from tallylake.periods import Period
from tallylake.plans import adhoc, metrics, questions
from tallylake.sources.lake import Lake
from tallylake.sources.trail import trail_file_read


def queries(spark: None, args: Namespace) -> str:
    """List the named queries."""
    return "\n".join(
        f"{name:28}{summary}" for name, summary in adhoc.describe_queries().items()
    )


@command(option("name"), *PERIOD)
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query."""
    query_fn = adhoc.get_named_query(args.name)
    query_params = inspect.signature(query_fn).parameters
    period = period_from_args(args)
    if period and "period" not in query_params:
        raise ValueError(f"{args.name} always covers all data, so it takes no --from.")
    if (
        not period
        and "period" in query_params
        and (default_period := query_params["period"].default)
    ):
        # The query requires a period, so use its default length, ending on the last complete day.
        period = Period.ending(
            args.as_of.date() - timedelta(days=1), default_period.days
        )
    time_args = {"period": period, "as_of": args.as_of}
    return query_fn(
        spark,
        args.lake,
        **{name: value for name, value in time_args.items() if name in query_params},
    )


@command(option("text", help="a Spark SQL statement"), *PERIOD)
def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL over the lake's tables and curated datasets."""
    return adhoc.adhoc_sql(spark, args.lake, args.text, period=period_from_args(args))


@command(
    option("dataset"),
    option(
        "measures", nargs="+", metavar="MEASURE", help="a term, or TERM:AGGREGATION"
    ),
    option("--by", action="append", default=[], metavar="TERM"),
    option("--where", action="append", default=[], nargs=2, metavar=("TERM", "VALUE")),
    option("--grain", choices=(*metrics.GRAINS, "none"), default="day"),
    option(
        "--top", type=int, help="keep only the groups that lead in the first measure"
    ),
    *PERIOD,
)
def metric(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute dataset measures specified in business terms."""
    request = metrics.MetricRequest(
        dataset=args.dataset,
        measures=[metrics.Measure(*spec.split(":", 1)) for spec in args.measures],
        by=args.by,
        where={
            term: [value for key, value in args.where if key == term]
            for term, _ in args.where
        },
        period=period_from_args(args),
        grain=None if args.grain == "none" else args.grain,
        top=args.top,
    )
    return metrics.metric_by_synonym(spark, args.lake, request)


@command(option("question"), AS_OF)
def ask(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer a natural-language question."""
    return questions.natural_language_answer(
        spark, args.lake, [args.question], args.as_of
    ).select("answer", "reading")


@command()
def datasets(spark: SparkSession, args: Namespace) -> str:
    """List the available datasets and the business terms for each column."""
    return "\n\n".join(
        dataset.describe() for dataset in get_available_datasets(Lake(spark, args.lake))
    )


@command()
def verify(spark: SparkSession, args: Namespace) -> CheckResult:
    """Verify that every expected table is readable and every dataset can be built."""
    return tables.verify(Lake(spark, args.lake))


@command()
def check_sources(spark: SparkSession, args: Namespace) -> CheckResult:
    """Fail if the audit table contains another service's API calls."""
    return audit.check_single_source(Lake(spark, args.lake))


@command(
    option("--days", type=int, default=BACKFILL_DAYS),
    AS_OF,
    option("--prefix", help="instead of the lake's trail prefix"),
    option("--account", help="instead of the lake's account"),
    option("--region", help="instead of the lake's region"),
)
def preview_trail(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check that the trail exists and show the daily partitions a backfill would scan."""
    preview = trail.trail_scan_preview(
        spark, args.lake, args.days, args.as_of, args.prefix, args.account, args.region
    )
    return preview.orderBy("folder_date")


@command()
def read_trail(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show trail records for all accounts and services, and warn about corrupt files."""
    return trail_file_read(spark, args.lake)


COMMANDS = (
    Command(queries, ()),
    query,
    sql,
    metric,
    ask,
    datasets,
    verify,
    check_sources,
    preview_trail,
    read_trail,
)
