"""Column names and explicit schemas. Schemas are never inferred from the data."""

from collections.abc import Iterable

# Accident report fields, in source file order.
ACCIDENT_COLUMNS = (
    "id",
    "data_inversa",
    "dia_semana",
    "horario",
    "uf",
    "br",
    "km",
    "municipio",
    "causa_acidente",
    "tipo_acidente",
    "classificacao_acidente",
    "fase_dia",
    "sentido_via",
    "condicao_metereologica",
    "tipo_pista",
    "tracado_via",
    "uso_solo",
    "pessoas",
    "mortos",
    "feridos_leves",
    "feridos_graves",
    "ilesos",
    "ignorados",
    "feridos",
    "veiculos",
    "latitude",
    "longitude",
    "regional",
    "delegacia",
    "uop",
)
COUNT_COLUMNS = (
    "pessoas",
    "mortos",
    "feridos_leves",
    "feridos_graves",
    "ilesos",
    "ignorados",
    "feridos",
    "veiculos",
)
CASUALTY_COLUMNS = ("mortos", "feridos_leves", "feridos_graves")
POLICE_COLUMNS = ("regional", "delegacia", "uop")

# Hourly variables requested from the weather API, in weather file order.
MEASURES = (
    "precipitation",
    "weather_code",
    "temperature_2m",
    "relative_humidity_2m",
    "dew_point_2m",
    "cloud_cover_low",
    "wind_speed_10m",
    "wind_gusts_10m",
    "shortwave_radiation",
    "is_day",
)
NUMERIC_MEASURES = tuple(
    name for name in MEASURES if name not in ("weather_code", "is_day")
)
RAW_WEATHER_KEY = ("latitude", "longitude", "timestamp")
WEATHER_COLUMNS = (*RAW_WEATHER_KEY, *MEASURES)

CELL_KEY = ("lat_r", "lon_r")
CELL_DAY_KEY = (*CELL_KEY, "fecha")
CELL_HOUR_KEY = (*CELL_DAY_KEY, "hora")
HIGHWAY_KEY = ("uf", "br")

STAGED_ACCIDENT_COLUMNS = (
    "id_accidente",
    "id_origen",
    "data_inversa",
    "dia_semana",
    "horario",
    "fase_dia",
    "uf",
    "municipio",
    "br",
    "km",
    "latitude",
    "longitude",
    *CELL_KEY,
    "causa_acidente",
    "tipo_acidente",
    "classificacao_acidente",
    "sentido_via",
    "tipo_pista",
    "tracado_via",
    "uso_solo",
    *COUNT_COLUMNS,
    "condicao_metereologica",
    *POLICE_COLUMNS,
)
LABELLED_MEASURES = (*MEASURES[:2], "weather_desc", *MEASURES[2:])
STAGED_WEATHER_COLUMNS = (
    *CELL_KEY,
    "timestamp_utc",
    "fecha",
    "hora",
    "weather_code",
    "weather_desc",
    "precipitation",
    *MEASURES[2:],
)

MART_ACCIDENT_COLUMNS = tuple(
    name for name in STAGED_ACCIDENT_COLUMNS if name not in (*CELL_KEY, *POLICE_COLUMNS)
)
MART_WEATHER_COLUMNS = tuple(f"clima_{name}" for name in LABELLED_MEASURES)
MATCH_FLAG = "clima_join_match"
ENRICHED_COLUMNS = (
    *MART_ACCIDENT_COLUMNS,
    *POLICE_COLUMNS,
    *MART_WEATHER_COLUMNS,
    MATCH_FLAG,
)
MART_COLUMNS = (*MART_ACCIDENT_COLUMNS, *MART_WEATHER_COLUMNS, MATCH_FLAG)

MEASURE_TYPES = {
    **dict.fromkeys(MEASURES, "double"),
    "weather_code": "int",
    "cloud_cover_low": "int",
    "is_day": "boolean",
}
_STAGED_TYPES = {
    "id_accidente": "bigint",
    "data_inversa": "date",
    "km": "decimal(10,3)",
    "timestamp_utc": "timestamp_ntz",
    "fecha": "date",
    "hora": "int",
    MATCH_FLAG: "boolean",
    **dict.fromkeys(("latitude", "longitude", *CELL_KEY), "double"),
    **dict.fromkeys(COUNT_COLUMNS, "int"),
    **MEASURE_TYPES,
    **{f"clima_{name}": data_type for name, data_type in MEASURE_TYPES.items()},
}


def string_schema(columns: Iterable[str]) -> str:
    """Return the DDL schema for a raw table. All columns are strings, so malformed values cannot fail a load."""
    return ", ".join(f"`{name}` string" for name in columns)


def typed_schema(columns: Iterable[str]) -> str:
    """Return the DDL schema for the given staging or mart columns."""
    return ", ".join(
        f"`{name}` {_STAGED_TYPES.get(name, 'string')}" for name in columns
    )


# Schema of a late or corrected report, and the ordering columns that determine its latest version.
UPDATE_SCHEMA = (
    f"update_id bigint, received_at timestamp_ntz, {string_schema(ACCIDENT_COLUMNS)}"
)
UPDATE_VERSION_COLUMNS = ("received_at", "update_id")
