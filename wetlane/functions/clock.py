"""Wall-clock date and time expressions, independent of the session and system time zones."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "America/Sao_Paulo"
STANDARD_HOURS_BEHIND_UTC = 3
HOUR = 3600
DAY = 24 * HOUR

# Weekday labels used in the accident reports, starting with Monday.
WEEKDAYS = (
    "segunda-feira",
    "terça-feira",
    "quarta-feira",
    "quinta-feira",
    "sexta-feira",
    "sábado",
    "domingo",
)

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def hour_of_day(time_col: str = "horario") -> Column:
    """Extract the hour from a parsed HH:MM:SS time, e.g. 4 for 04:59:59."""
    return F.expr(f"CAST(substr(`{time_col}`, 1, 2) AS INT)")


def to_timestamp_ntz(
    date_col: str = "data_inversa", time_col: str = "horario"
) -> Column:
    """Combine parsed date and time columns into a TIMESTAMP_NTZ."""
    return F.expr(f"CAST(concat(`{date_col}`, ' ', `{time_col}`) AS TIMESTAMP_NTZ)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds between two TIMESTAMP_NTZ values, rounded down."""
    return F.floor((end - start).cast("decimal(24,6)")).cast("bigint")


def wall_clock_seconds(timestamp: Column) -> Column:
    """Return the wall-clock seconds since 1970-01-01."""
    return seconds_between(F.expr(_EPOCH_SQL), timestamp)


def epoch_hour(date_col: str = "fecha", hour_col: str = "hora") -> Column:
    """Return the wall-clock hours since 1970-01-01, so consecutive hours differ by one even across midnight."""
    return F.expr(f"unix_date(`{date_col}`) * 24L + `{hour_col}`")


def epoch_hour_to_timestamp(hours_since_epoch: Column) -> Column:
    """Convert an `epoch_hour` value to the TIMESTAMP_NTZ at the start of that hour."""
    return F.expr(_EPOCH_SQL) + F.expr("INTERVAL 1 HOUR") * hours_since_epoch


def hour_bitmask(hour_col: str = "hora") -> Column:
    """Encode the hour as a single bit, so `bit_or` aggregates a day's hours into one integer regardless of row count."""
    return F.expr(f"shiftleft(1, `{hour_col}`)")


def bitmask_to_hours(bitmask: Column) -> Column:
    """Return the hours whose `hour_bitmask` bit is set, in ascending order."""
    return F.filter(
        F.expr("sequence(0, 23)"), lambda hour: F.getbit(bitmask, hour) == 1
    )


def local_to_epoch_seconds(local_ts: Column) -> Column:
    """Convert a local wall-clock timestamp to Unix epoch seconds.

    Times in a DST gap or overlap are interpreted as standard time. Spark only does this for
    gaps, so the standard-time offset is tried first.
    """
    utc, local_zone = F.lit("UTC"), F.lit(LOCAL_ZONE)
    utc_if_standard = local_ts + F.expr(f"INTERVAL {STANDARD_HOURS_BEHIND_UTC} HOURS")
    is_standard = F.convert_timezone(utc, local_zone, utc_if_standard) == local_ts
    return wall_clock_seconds(
        F.when(is_standard, utc_if_standard).otherwise(
            F.convert_timezone(local_zone, utc, local_ts)
        )
    )


def weekday_number(label_col: str = "dia_semana") -> Column:
    """Map a weekday label to 1 (Monday) through 7 (Sunday), or null if it is unrecognized."""
    return F.nullif(
        F.array_position(F.lit(list(WEEKDAYS)), F.col(label_col)), F.lit(0)
    ).cast("int")
