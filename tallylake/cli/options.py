"""Helpers for declaring CLI commands and their shared options."""

import argparse
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from tallylake.periods import Period, as_utc

Option = Callable[[argparse.ArgumentParser], object]


def option(*name_or_flags: str, **kwargs: object) -> Option:
    return lambda parser: parser.add_argument(*name_or_flags, **kwargs)


def instant(text: str) -> datetime:
    """Parse "now" or an ISO-8601 timestamp, assuming UTC if no offset is given."""
    return datetime.now(UTC) if text == "now" else as_utc(datetime.fromisoformat(text))


def hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def names(text: str) -> list[str]:
    return text.split(",")


AS_OF = option(
    "--as-of",
    type=instant,
    default="now",
    metavar="TIME",
    help="act as if it were this time",
)
PERIOD = (
    option(
        "--from",
        dest="first",
        type=date.fromisoformat,
        metavar="DAY",
        help="the first UTC day to cover",
    ),
    option(
        "--to",
        dest="last",
        type=date.fromisoformat,
        metavar="DAY",
        help="the last one (default: today)",
    ),
    AS_OF,
)
_COMMON_OPTIONS = (
    option("lake", help="the lake's folder"),
    option(
        "--rows", type=int, default=100, help="how many rows of the result to print"
    ),
    option(
        "--output",
        metavar="DIR",
        help="write the whole result to this new folder instead of printing",
    ),
    option(
        "--format",
        choices=("parquet", "csv", "json"),
        default="parquet",
        help="the format for --output",
    ),
)


def period_from_args(args: argparse.Namespace) -> Period | None:
    if args.last and not args.first:
        raise ValueError("--to needs --from.")
    return Period(args.first, args.last or args.as_of.date()) if args.first else None


@dataclass(frozen=True)
class Command:
    """A CLI subcommand that takes its name and help text from the name and docstring of its (spark, args) handler."""

    run: Callable
    options: tuple[Option, ...]

    def add_to(self, subparsers: argparse._SubParsersAction) -> None:
        name = self.run.__name__.replace("_", "-")
        help_text = self.run.__doc__
        parser = subparsers.add_parser(name, help=help_text, description=help_text)
        parser.set_defaults(run=self.run)
        for add_option in self.options:
            add_option(parser)


def command(*options: Option) -> Callable[[Callable], Command]:
    """Return a decorator that wraps a handler in a ``Command`` with the common lake options plus ``options``."""
    return lambda handler: Command(handler, (*_COMMON_OPTIONS, *options))
