"""Date filters that prune a stored table to the dates affected by an incoming batch."""

from collections.abc import Collection
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Dates = Collection[date | None]


def distinct_dates(df: DataFrame, column: str) -> set[date | None]:
    """Collect the distinct dates in `column`. The result size is bounded by the date range, not the row count."""
    return {day for (day,) in df.select(column).distinct().collect()}


def date_filter(column: str, dates: Dates) -> Column:
    """Build a predicate on date literals so Spark can prune partitions and row groups. `None` matches null."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(filter(None, dates)))
    condition = (
        F.expr(f"`{column}` IN ({date_literals})") if date_literals else F.lit(False)
    )
    return condition | F.isnull(column) if None in dates else condition


def raw_date_prefix_filter(column: str, dates: Dates) -> Column:
    """Build a `date_filter` equivalent for date-prefixed strings, so raw files can be skipped before parsing.

    Consecutive dates are merged into one string range. Values with a leading space always pass.
    """
    conditions = [f"startswith(`{column}`, ' ')"]
    for _, run in groupby(
        enumerate(sorted(filter(None, dates))),
        lambda entry: entry[1].toordinal() - entry[0],
    ):
        days = [day for _, day in run]
        conditions.append(f"`{column}` BETWEEN '{days[0]}' AND '{days[-1]}~'")
    return F.expr(" OR ".join(conditions))
