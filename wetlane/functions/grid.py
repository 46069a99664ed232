"""Grid of 0.01 degree cells (about 1 km wide) used as the spatial join key between accidents and weather."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wetlane.functions.parsing import parse_decimal

STEPS_PER_DEGREE = 100

# Brazil's bounding box in degrees.
LATITUDE_RANGE = (-34, 6)
LONGITUDE_RANGE = (-74, -34)


def grid_steps(degrees: Column | str) -> Column:
    """Convert a coordinate to whole hundredths of a degree, kept as a double so outliers cannot overflow."""
    degrees = F.col(degrees) if isinstance(degrees, str) else degrees
    return F.round(degrees * STEPS_PER_DEGREE)


def grid_cell(degrees: Column | str) -> Column:
    """Snap a coordinate to the grid cell used as its join key.

    The coordinate is multiplied by 100 before rounding: -8.075 falls in cell -8.07, whereas
    `round(x, 2)` would return -8.08 and join to the weather of a different cell.
    """
    return grid_steps(degrees) / STEPS_PER_DEGREE


def grid_cell_sql(degrees: str) -> str:
    """Return the SQL equivalent of `grid_cell` for a SQL expression."""
    return f"round({degrees} * {STEPS_PER_DEGREE}) / {STEPS_PER_DEGREE}"


def request_coordinate(col_name: str) -> Column:
    """Parse a coordinate for weather requests, using exact decimal rounding to six places and then to two."""
    return F.round(parse_decimal(col_name, 10, 6, comma=True), 2).cast("decimal(7,2)")


def format_coordinate(degrees: Column) -> Column:
    """Format a rounded coordinate in its shortest form with at least one decimal place: -7.25, -7.3, -7.0."""
    return degrees.cast("double").cast("string")


def format_plain_decimal(col_name: str) -> Column:
    """Format any double like `format_coordinate`, but with no exponent or negative zero: 0.0005, not 5.0E-4."""
    abs_text = f"string(abs(`{col_name}`))"
    digits = f"trim(TRAILING '0' FROM replace(split_part({abs_text}, 'E', 1), '.'))"
    point_pos = f"(try_cast(split_part({abs_text}, 'E', 2) AS INT) + 1)"
    return F.expr(
        f"""IF(`{col_name}` < 0, '-', '') || CASE
        WHEN NOT contains({abs_text}, 'E') THEN {abs_text}
        WHEN {point_pos} <= 0 THEN '0.' || repeat('0', -{point_pos}) || {digits}
        ELSE rpad({digits}, {point_pos}, '0') || '.' || coalesce(nullif(substr({digits}, {point_pos} + 1), ''), '0') END"""
    )


def in_country(latitude_col: str, longitude_col: str) -> Column:
    """Check whether a point is within the country's bounding box. False if either coordinate is null."""
    in_bounds = F.col(latitude_col).between(*LATITUDE_RANGE) & F.col(
        longitude_col
    ).between(*LONGITUDE_RANGE)
    return F.coalesce(in_bounds, F.lit(False))
