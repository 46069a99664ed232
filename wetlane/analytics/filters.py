"""Dashboard filters for state, date range and relative period. A null value leaves that filter unset."""

from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAYS_PER_UNIT = {"day": 1, "week": 7}
_MONTHS_PER_UNIT = {"month": 1, "year": 12}
PERIOD_UNITS = (*_DAYS_PER_UNIT, *_MONTHS_PER_UNIT)

# Large enough to span the whole calendar in days, but small enough not to overflow date arithmetic in years.
_MAX_PERIOD_LENGTH = 4_000_000


def resolve_date_bounds(
    date_from: Column, date_to: Column, last_n: Column, last_unit: Column, as_of: Column
) -> tuple[Column, Column]:
    """Return the first and last day of the intersection of the date range and the relative period.

    The period is the `last_n` complete calendar units before the one containing `as_of`. Weeks start on Monday.
    """
    n_units = F.least(F.greatest(last_n, F.lit(0)), F.lit(_MAX_PERIOD_LENGTH))
    period_starts, current_unit_starts = [], []
    for unit in PERIOD_UNITS:
        unit_start = F.when(
            (last_unit == unit) & last_n.isNotNull(),
            as_of if unit == "day" else F.trunc(as_of, unit),
        )
        current_unit_starts.append(unit_start)
        if unit in _DAYS_PER_UNIT:
            period_starts.append(F.date_sub(unit_start, n_units * _DAYS_PER_UNIT[unit]))
        else:
            period_starts.append(
                F.add_months(unit_start, -n_units * _MONTHS_PER_UNIT[unit])
            )
    return F.greatest(date_from, F.coalesce(*period_starts)), F.least(
        date_to, F.date_sub(F.coalesce(*current_unit_starts), 1)
    )


def in_date_range(first_day: Column, last_day: Column) -> Column:
    """Check that the accident date is within the inclusive bounds. A null date matches only if neither is set."""
    accident_date = F.col("data_inversa")
    return (first_day.isNull() | (accident_date >= first_day)) & (
        last_day.isNull() | (accident_date <= last_day)
    )


@dataclass(frozen=True)
class DashboardFilter:
    """A set of dashboard filter values. A relative period requires `as_of`; the current date is never used."""

    uf: str | None = None
    date_from: date | None = None
    date_to: date | None = None
    last_n: int | None = None
    last_unit: str | None = None
    as_of: date | None = None

    def condition(self) -> Column:
        """Build the filter predicate. It constant-folds to literal comparisons, so the mart scan is pruned by date."""
        dtypes = ("string", "date", "date", "int", "string", "date")
        state, *date_args = (
            F.lit(value).cast(dtype)
            for value, dtype in zip(astuple(self), dtypes, strict=True)
        )
        return (state.isNull() | (F.col("uf") == state)) & in_date_range(
            *resolve_date_bounds(*date_args)
        )
