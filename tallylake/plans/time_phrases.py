"""Parse UTC date ranges and time grains from free-text questions."""

import re
from datetime import date, timedelta

from tallylake.periods import Period

_MONTHS = "january february march april may june july august september october november december".split()
_DAYS_PER_UNIT = {"day": 1, "week": 7, "month": 30}
_GRAIN_ADVERBS = {"day": "daily", "week": "weekly", "month": "monthly"}
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_MONTH_PATTERN = "|".join([*_MONTHS, *[month[:3] for month in _MONTHS]])
_PERIOD_PATTERN = rf"({_DATE_PATTERN}|\d{{4}}|(?:{_MONTH_PATTERN})(?: \d{{4}})?)"
_ONE_DAY = timedelta(days=1)
# Lower bound for open-ended ranges; no log record can be older.
_EPOCH = date(1970, 1, 1)


def extract_grain(question: str) -> tuple[str | None, str]:
    """Return the time grain from a phrase such as "per day" or "monthly", if any, and the remaining text."""
    for grain, adverb in _GRAIN_ADVERBS.items():
        remainder, match_count = re.subn(
            rf"\b(?:(per|by|each|and) {grain}|{adverb})\b",
            r"\1",
            question,
            count=1,
            flags=re.I,
        )
        if match_count:
            return grain, remainder
    return None, question


def extract_period(question: str, today: date) -> tuple[Period | None, str]:
    """Return the period specified in the question, if any, and the remaining text."""
    week_start = today - timedelta(days=today.weekday())
    prev_month_end = today.replace(day=1) - _ONE_DAY

    def parse_period(text: str) -> Period:
        """Parse a date, month or year. A month without a year resolves to its most recent occurrence."""
        if re.fullmatch(_DATE_PATTERN, text):
            return Period.ending(date.fromisoformat(text), 1)
        if text.isdigit():
            return Period(date(int(text), 1, 1), date(int(text), 12, 31))
        month_name, _, year = text.partition(" ")
        month_number = [month[:3] for month in _MONTHS].index(month_name[:3]) + 1
        return Period.month(
            int(year) if year else today.year - (month_number > today.month),
            month_number,
        )

    period_builders = {
        rf"(?:from|between) {_PERIOD_PATTERN} (?:to|and) {_PERIOD_PATTERN}": lambda start, end: Period(
            parse_period(start).first, parse_period(end).last
        ),
        rf"since {_PERIOD_PATTERN}": lambda start: Period(
            parse_period(start).first, today
        ),
        rf"after {_PERIOD_PATTERN}": lambda bound: Period(
            parse_period(bound).last + _ONE_DAY, today
        ),
        rf"before {_PERIOD_PATTERN}": lambda bound: Period(
            _EPOCH, parse_period(bound).first - _ONE_DAY
        ),
        rf"(?:on|in|for|during) {_PERIOD_PATTERN}": parse_period,
        r"(?:last|past) (\d+) (day|week|month)s?": lambda n, unit: Period.ending(
            today, int(n) * _DAYS_PER_UNIT[unit]
        ),
        r"(?:the last|past) (day|week|month)": lambda unit: Period.ending(
            today, _DAYS_PER_UNIT[unit]
        ),
        r"last week": lambda: Period.ending(week_start - _ONE_DAY, 7),
        r"this week": lambda: Period(week_start, today),
        r"last month": lambda: Period.month(prev_month_end.year, prev_month_end.month),
        r"this month": lambda: Period(today.replace(day=1), today),
        r"last year": lambda: parse_period(str(today.year - 1)),
        r"this year": lambda: Period(date(today.year, 1, 1), today),
        r"yesterday": lambda: Period.ending(today - _ONE_DAY, 1),
        r"today": lambda: Period(today, today),
    }
    for pattern, build_period in period_builders.items():
        if match := re.search(rf"\b{pattern}(?![\w-])", question, re.IGNORECASE):
            remainder = question[: match.start()] + question[match.end() :]
            return build_period(*[group.lower() for group in match.groups()]), remainder
    return None, question
