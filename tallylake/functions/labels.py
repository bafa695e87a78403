"""Column expressions for display labels and indicator flags."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when


def last_arn_segment(arn_col: str) -> Column:
    """Return the substring after the last slash, or the whole string if it has no slash."""
    return expr(f"substring_index({arn_col}, '/', -1)")


def user_name(arn_col: str = "user_arn") -> Column:
    """Extract the user name from an ARN. Return the full ARN if it ends in a slash, or 'unknown' if it is null."""
    return expr(
        f"case when {arn_col} is null then 'unknown' when endswith({arn_col}, '/') then {arn_col}"
        f" else substring_index({arn_col}, '/', -1) end"
    )


def first_non_empty(*columns: str, otherwise: str) -> Column:
    """Return the first column value that is neither null nor empty, defaulting to ``otherwise``."""
    cases = " ".join(f"when {column} != '' then {column}" for column in columns)
    return expr(f"case {cases} else {otherwise!r} end")


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def yes_no(condition: Column) -> Column:
    return when(condition, "Yes").otherwise("No")
