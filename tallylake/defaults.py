"""Default dates and periods for jobs and reports.

Library functions never read the system clock, so their results are reproducible. The CLI passes
the current time instead of these defaults.
"""

from datetime import UTC, date, datetime

from tallylake.periods import Period

REPORTING_PERIOD = Period(date(2025, 11, 10), date(2026, 1, 11))
AS_OF = REPORTING_PERIOD.end

OVERVIEW_WEEK = Period(date(2025, 12, 1), date(2025, 12, 7))
BILLING_MONTH = Period.month(2025, 12)
TRAIL_CHECK_PERIOD = Period(date(2025, 12, 20), date(2026, 1, 9))
FORECAST_HISTORY = Period(date(2025, 11, 10), date(2026, 1, 4))

# Delivery-time cutoff (exclusive) for the initial load of an incremental table.
FIRST_BUILD_BEFORE = datetime(2025, 12, 18, 15, tzinfo=UTC)

# Outage recovery drill for the hourly audit job: two runs are skipped, and the next one runs twice.
OUTAGE_DRILL_RUNS = tuple(
    datetime(2026, 1, 11, hour, tzinfo=UTC) for hour in (18, 19, 22, 22, 23)
)
