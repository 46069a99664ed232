"""Parsers for raw string columns that return null for malformed values.

Spark's casts alone are too permissive (`1.5d`, `NaN`, the date `2026`), so each parser validates the
format first. Leading and trailing spaces are ignored. The results do not depend on ANSI mode.

The parsers for weather columns are also available as SQL strings, which are used to define a persistent view.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"\d{4}-\d\d-\d\d"
TIME_PATTERN = r"\d\d:\d\d:\d\d"
TIMESTAMP_PATTERN = DATE_PATTERN + r"T\d\d:\d\d"
_NUMBER_PATTERN = r"[+-]?(?:\d++[.,]?\d*+|[.,]\d++)(?:[eE][+-]?\d++)?"
_VALID_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_NOT_YEAR_ZERO = "(?!0000)"


def _matches_pattern_sql(name: str, pattern: str) -> str:
    return rf"`{name}` RLIKE r'^ *{pattern} *\z'"


def matches_pattern(name: str, pattern: str) -> Column:
    """Check whether the entire value matches the regex `pattern`, ignoring leading and trailing spaces."""
    return F.expr(_matches_pattern_sql(name, pattern))


def _normalize_decimal_sql(name: str, comma: bool) -> str:
    return f"replace(`{name}`, ',', '.')" if comma else f"`{name}`"


def _parse_unbounded_double_sql(name: str, comma: bool) -> str:
    # Fast path: with `e0` appended, the cast only accepts plain decimals. This covers nearly every
    # value and avoids the much slower regex.
    normalized = _normalize_decimal_sql(name, comma)
    fast_path = f"IF(`{name}` >= '+' AND `{name}` < ':', try_cast({normalized} || 'e0' AS DOUBLE), NULL)"
    return f"coalesce({fast_path}, IF({_matches_pattern_sql(name, _NUMBER_PATTERN)}, try_cast({normalized} AS DOUBLE), NULL))"


def double_sql(name: str, comma: bool = False) -> str:
    # Zero times infinity is NaN, so an overflow becomes null. Spark evaluates the common subexpression
    # once, in a separate generated method, which keeps wide projections small enough for the JIT compiler.
    value = _parse_unbounded_double_sql(name, comma)
    return f"nanvl({value} + 0 * {value}, NULL)"


def parse_double(name: str, comma: bool = False) -> Column:
    """Parse a finite double in plain or scientific notation. With `comma`, also accept a decimal comma."""
    return F.expr(double_sql(name, comma))


def parse_decimal(name: str, precision: int, scale: int, comma: bool = False) -> Column:
    """Parse an exact decimal, rounding half away from zero to `scale` places."""
    normalized = _normalize_decimal_sql(name, comma)
    decimal_type = f"DECIMAL({precision},{scale})"
    # Check for zero as a double first, so exponents like 1e-999999999 never reach exact decimal arithmetic.
    return F.expr(
        f"CASE WHEN NOT {_matches_pattern_sql(name, _NUMBER_PATTERN)} THEN NULL"
        f" WHEN try_cast({normalized} AS DOUBLE) = 0 THEN CAST(0 AS {decimal_type}) ELSE try_cast({normalized} AS {decimal_type}) END"
    )


def whole_sql(name: str) -> str:
    return f"try_cast(round({double_sql(name)}) AS INT)"


def flag_sql(name: str) -> str:
    return f"{whole_sql(name)} = 1"


def parse_int(name: str) -> Column:
    """Parse a number as an int, rounding half away from zero, so `3.0` and `2.5` both give 3."""
    return F.expr(whole_sql(name))


def parse_flag(name: str) -> Column:
    """Parse a numeric flag: true if the value rounds to 1, false if it rounds to any other int."""
    return F.expr(flag_sql(name))


def parse_date(name: str) -> Column:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    return F.expr(
        f"IF({_matches_pattern_sql(name, _NOT_YEAR_ZERO + DATE_PATTERN)}, try_cast(`{name}` AS DATE), NULL)"
    )


def parse_time(name: str) -> Column:
    """Parse a time from 00:00:00 to 23:59:59. Returns a string, as Spark's TIME type is disabled by default."""
    return F.expr(
        f"IF({_matches_pattern_sql(name, _VALID_TIME_PATTERN)}, trim(`{name}`), NULL)"
    )


def parse_timestamp(name: str) -> Column:
    """Parse a valid local timestamp in YYYY-MM-DDTHH:MM format. No time zone is applied."""
    return F.expr(parse_timestamp_sql(name))


def parse_timestamp_sql(name: str) -> str:
    # Fast path: an on-the-hour value with the expected separators is well formed if it casts, so skip the regex.
    has_separators = f"substr(`{name}`, 5, 1) = '-' AND substr(`{name}`, 11, 1) = 'T'"
    fast_path = f"`{name}` >= '1' AND {has_separators} AND substr(`{name}`, 14) = ':00'"
    is_well_formed = f"{fast_path} OR {_matches_pattern_sql(name, _NOT_YEAR_ZERO + TIMESTAMP_PATTERN)}"
    return f"IF({is_well_formed}, try_cast(`{name}` AS TIMESTAMP_NTZ), NULL)"
