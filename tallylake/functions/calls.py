"""Column expressions for an API call's caller, operation kind and error status."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tallylake.functions.labels import first_non_empty

NO_ERROR = "None"

# Operation name prefixes for each operation kind.
OPERATION_VERBS = {
    "Create": ("Create",),
    "Update": ("Update",),
    "Delete": ("Delete",),
    "Read": ("Describe", "List", "Search", "Get"),
}


def _operation_prefix_sql(kind: str, operation_col: str) -> str:
    return " or ".join(
        f"startswith({operation_col}, '{verb}')" for verb in OPERATION_VERBS[kind]
    )


def operation_kind(operation_col: str) -> Column:
    """Classify an operation as Create, Update, Delete, Read or Other by its name prefix."""
    cases = " ".join(
        f"when {_operation_prefix_sql(kind, operation_col)} then '{kind}'"
        for kind in OPERATION_VERBS
    )
    return expr(f"case {cases} else 'Other' end")


def is_read_operation(operation_col: str) -> Column:
    return expr(_operation_prefix_sql("Read", operation_col))


def caller_name(identity_col: str) -> Column:
    """Return the assumed role from an identity struct, falling back to the user name, then the caller type."""
    return first_non_empty(
        f"{identity_col}.sessioncontext.sessionissuer.username",
        f"{identity_col}.username",
        f"{identity_col}.type",
        otherwise="unknown",
    )


def call_failed() -> Column:
    """Return whether an audit row records an error. Success is stored as a sentinel string, never as null."""
    return expr(f"error_code != '{NO_ERROR}'")
