"""Business rules for usage metrics: failures, citations, ratings, billable hours and document availability."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

BYTES_PER_MEGABYTE = 1_048_576

# Usage groups for metered hours: included in the subscription, or billed as overage.
INCLUDED = "Included"
OVERAGE = "Extra"


def turn_succeeded() -> Column:
    return expr("status_code = 'success'")


def turn_failed() -> Column:
    """Return whether a turn has a non-success status. A null status counts as neither success nor failure."""
    return expr("status_code is not null and status_code != 'success'")


def turn_in_flow() -> Column:
    return expr("flow_id is not null and flow_id != '-'")


def has_entries(json_array_col: str) -> Column:
    return expr(f"{json_array_col} is not null and {json_array_col} not in ('', '[]')")


def rated_useful() -> Column:
    return expr("feedback_type = 'Useful'")


def rated_not_useful() -> Column:
    return expr("feedback_type = 'Not Useful'")


def satisfaction() -> Column:
    """Return the fraction of ratings that are 'Useful'. Unrated answers are excluded from the denominator."""
    return expr("try_divide(rated_useful, rated_useful + rated_not_useful)")


def hours_in(usage_group: str) -> Column:
    """Return a record's hours if it belongs to the usage group, and 0 otherwise."""
    return expr(f"if(usage_group = {usage_group!r}, usage_hours, 0d)")


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def megabytes(bytes_col: str, decimals: int) -> Column:
    return expr(f"round({bytes_col} / {BYTES_PER_MEGABYTE}, {decimals})")


def document_available() -> Column:
    return expr("sync_result <=> 'AVAILABLE'")


def document_unavailable() -> Column:
    return expr("sync_result <=> 'UNAVAILABLE'")
