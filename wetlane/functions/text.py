"""Helpers for missing-value markers and delimited lists in string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "NA"


def null_if_marker(col_name: str, marker: str = NOT_AVAILABLE) -> Column:
    """Replace values that exactly match `marker` with null."""
    return F.nullif(col_name, F.lit(marker))


def all_populated(*col_names: str) -> Column:
    """Check that none of the columns is null, empty or NA. The result is never null."""
    return F.expr(
        " AND ".join(
            f"`{name}` IS NOT NULL AND `{name}` NOT IN ('', '{NOT_AVAILABLE}')"
            for name in col_names
        )
    )


def all_not_null(*col_names: str) -> Column:
    """Check that none of the columns is null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in col_names))


def split_semicolon_list(col_name: str) -> Column:
    """Split a semicolon-delimited list such as `Aclive; Reta;` into trimmed, non-empty items."""
    return F.array_remove(
        F.transform(F.split(col_name, ";"), lambda item: F.trim(item)), ""
    )
