"""Count, sum and percentage expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_count(alias: str = "accidents") -> Column:
    return F.expr(f"count(*) AS `{alias}`")


def sums(*columns: str) -> list[Column]:
    """Sum each column, keeping its name. Nulls are ignored, and the sum is null if there are no non-null values."""
    return [F.expr(f"sum(`{name}`) AS `{name}`") for name in columns]


def sums_or_zero(*columns: str) -> list[Column]:
    """Sum each column, keeping its name. The sum is 0 if there are no non-null values."""
    return [F.expr(f"coalesce(sum(`{name}`), 0) AS `{name}`") for name in columns]


def percent(numerator: str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if the denominator is 0."""
    return F.try_divide(F.expr(f"100D * `{numerator}`"), denominator)
