"""Staging: raw text becomes typed accidents and typed weather. No row is dropped for a bad value."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wetlane.functions import parsing
from wetlane.functions.grid import grid_cell, grid_cell_sql
from wetlane.functions.text import null_if_marker
from wetlane.functions.weather_codes import standard_label, standard_label_sql
from wetlane.operators.columns import with_columns_evaluated_once
from wetlane.operators.joins import prefilter_by_keys, prefilter_sql
from wetlane.operators.numbering import add_global_row_number
from wetlane.operators.ranking import ascending
from wetlane.operators.spread import ShufflePlan, plan_shuffle
from wetlane.schemas import (
    ACCIDENT_COLUMNS,
    CELL_KEY,
    CELL_DAY_KEY,
    CELL_HOUR_KEY,
    COUNT_COLUMNS,
    MEASURE_TYPES,
    MEASURES,
    RAW_WEATHER_KEY,
    STAGED_ACCIDENT_COLUMNS,
    STAGED_WEATHER_COLUMNS,
)

ColumnParser = Callable[[str], Column]

TYPED_ACCIDENT_COLUMNS = STAGED_ACCIDENT_COLUMNS[1:]

# The raw columns in which a strict build tolerates nothing unreadable.
STRICT_ACCIDENT_PARSERS = {
    "data_inversa": parsing.parse_date,
    "horario": parsing.parse_time,
}
STRICT_WEATHER_PARSERS = {
    "latitude": parsing.parse_double,
    "longitude": parsing.parse_double,
    "timestamp": parsing.parse_timestamp,
}

# The aggregate for the raw measures of a group's first row, by text with nulls last.
MIN_MEASURES_SQL = (
    f"min(struct({', '.join(f'{name} IS NULL, {name}' for name in MEASURES)}))"
)

_MEASURE_PARSERS = {
    "double": parsing.double_sql,
    "int": parsing.whole_sql,
    "boolean": parsing.flag_sql,
}
_WEATHER_KEY_EXPRS = {
    "lat_r": grid_cell_sql(parsing.double_sql("latitude")),
    "lon_r": grid_cell_sql(parsing.double_sql("longitude")),
    "timestamp_utc": parsing.parse_timestamp_sql("timestamp"),
}
_WEATHER_HOUR_EXPRS = ("date(timestamp_utc) AS fecha", "hour(timestamp_utc) AS hora")


class UnparseableValueError(ValueError):
    """Strict staging met a value that it cannot read."""


def accident_column(name: str) -> Column:
    """The staged accident column `name` as an expression over the raw columns. Other names pass through."""
    match name:
        case "id_origen":
            value = F.col("id")
        case "data_inversa":
            value = parsing.parse_date(name)
        case "horario":
            value = parsing.parse_time(name)
        case "km":
            value = parsing.parse_decimal(name, 10, 3, comma=True)
        case "latitude" | "longitude":
            value = parsing.parse_double(name, comma=True)
        case "lat_r":
            value = grid_cell(parsing.parse_double("latitude", comma=True))
        case "lon_r":
            value = grid_cell(parsing.parse_double("longitude", comma=True))
        case "classificacao_acidente":
            value = null_if_marker(name)
        case _ if name in COUNT_COLUMNS:
            value = parsing.parse_int(name)
        case _:
            return F.expr(f"`{name}`")
    return value.alias(name)


def parse_accidents(
    raw: DataFrame, columns: Sequence[str] = TYPED_ACCIDENT_COLUMNS
) -> DataFrame:
    """Typed accidents without the surrogate key. A plain projection, so it works on streams too."""
    return raw.select(*map(accident_column, columns))


def stage_accidents(
    raw: DataFrame,
    columns: Sequence[str] = TYPED_ACCIDENT_COLUMNS,
    first_key: int = 1,
    strict: bool = False,
) -> DataFrame:
    """Typed accidents with the gap-free key `id_accidente`, since the source's own id is not unique.

    Keys follow the raw id, date and time, then the other raw columns, all as text. With `strict`, an
    unreadable date or time raises `UnreadableValue` instead of becoming null.
    """
    if strict:
        require_parseable(raw, STRICT_ACCIDENT_PARSERS)
    key_order = list(
        dict.fromkeys(("id", "data_inversa", "horario", *ACCIDENT_COLUMNS))
    )
    return add_global_row_number(
        raw,
        key_order,
        "id_accidente",
        [accident_column(name) for name in columns],
        first_key,
    )


def next_surrogate_key(accidents: DataFrame) -> int:
    """The first `id_accidente` after those in use."""
    return (accidents.agg(F.max("id_accidente")).first()[0] or 0) + 1


def with_weather_keys(raw: DataFrame) -> DataFrame:
    """Raw weather plus its cell, date and hour. Despite its name, `timestamp_utc` is local wall-clock time."""
    keys = {name: F.expr(value) for name, value in _WEATHER_KEY_EXPRS.items()}
    return with_columns_evaluated_once(raw, keys).selectExpr("*", *_WEATHER_HOUR_EXPRS)


def plan_weather_shuffle(raw: DataFrame) -> ShufflePlan:
    """How to deal raw weather to tasks, with each cell's day in one of them."""
    return plan_shuffle(raw, with_weather_keys, CELL_DAY_KEY)


def _parse_measure_sql(name: str) -> str:
    return f"{_MEASURE_PARSERS[MEASURE_TYPES[name]](name)} AS {name}"


def parse_measures(measures: Sequence[str] = MEASURES) -> list[Column]:
    return [F.expr(_parse_measure_sql(name)) for name in measures]


def stage_weather(
    raw: DataFrame,
    wanted: DataFrame | None = None,
    strict: bool = False,
    spread: ShufflePlan | None = None,
) -> DataFrame:
    """One typed, labelled row per raw latitude, longitude and timestamp text.

    Repeats are removed by text, so a place spelled `-7.3` and `-7.30` keeps two rows. Hours that are
    not among the cell hours in `wanted` may be left out. With `strict`, an unreadable coordinate or
    timestamp raises `UnreadableValue`. `spread` is the `weather_spread` of `raw`, if the caller has it.
    """
    if strict:
        require_parseable(raw, STRICT_WEATHER_PARSERS)
    keyed = with_weather_keys(raw)
    if wanted is not None:
        keyed = prefilter_by_keys(keyed, wanted, CELL_HOUR_KEY)
    # The typed keys follow from the text. Naming them lets filters on them run before the shuffle.
    keys = ["timestamp_utc", *CELL_KEY, *RAW_WEATHER_KEY]
    kept = (spread or plan_weather_shuffle(raw)).first(
        keyed, keys, ascending(*MEASURES)
    )
    typed = kept.select(*CELL_HOUR_KEY, "timestamp_utc", *parse_measures())
    return typed.withColumn("weather_desc", standard_label()).select(
        *STAGED_WEATHER_COLUMNS
    )


def staged_weather_sql(
    raw_table: str, spread: ShufflePlan, wanted: str | None = None
) -> str:
    """`stage_weather` of a stored table with that `weather_spread`, as the text of a view.

    `wanted` names a table of cell hours. The view is an aggregate, so that a reader who asks for
    no measure shuffles none.
    """
    values = ", ".join(
        f"{value} AS _{name}" for name, value in _WEATHER_KEY_EXPRS.items()
    )
    # As in `with_costly_columns`, the generator keeps filters and joins from parsing the text again.
    fields = ", ".join(f"_{name} AS {name}" for name in _WEATHER_KEY_EXPRS)
    typed_keys = ["timestamp_utc", *CELL_KEY]
    needed = (
        "keyed"
        if wanted is None
        else f"({prefilter_sql('keyed', wanted, CELL_HOUR_KEY)})"
    )
    return f"""
        WITH keyed AS (
            SELECT *, {", ".join(_WEATHER_HOUR_EXPRS)}
            FROM (SELECT *, inline(array(struct({fields}))) FROM (SELECT *, {values} FROM {raw_table}))
        ), firsts AS (
            {spread.aggregate_sql(needed, [*typed_keys, *RAW_WEATHER_KEY], f"{MIN_MEASURES_SQL} AS kept")}
        ), typed AS (
            SELECT {", ".join([*typed_keys, *map(_parse_measure_sql, MEASURES)])} FROM (SELECT *, kept.* FROM firsts)
        )
        SELECT {", ".join(STAGED_WEATHER_COLUMNS)}
        FROM (SELECT *, {", ".join(_WEATHER_HOUR_EXPRS)}, {standard_label_sql()} AS weather_desc FROM typed)
    """


def find_unparseable_values(
    raw: DataFrame, readers: Mapping[str, ColumnParser]
) -> DataFrame:
    """`column_name` and `raw_value` of every non-null value that its column's reader rejects."""
    rejected = raw.select(
        *(
            F.when(read(name).isNull(), F.col(name)).alias(name)
            for name, read in readers.items()
        )
    )
    return rejected.unpivot([], list(readers), "column_name", "raw_value").where(
        "raw_value IS NOT NULL"
    )


def require_parseable(raw: DataFrame, readers: Mapping[str, ColumnParser]) -> None:
    example = find_unparseable_values(raw, readers).first()
    if example:
        raise UnparseableValueError(
            f"cannot read {example.raw_value!r} in column {example.column_name}"
        )
