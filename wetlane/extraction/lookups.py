"""Per-accident weather lookups against two providers: `point` is queried by timestamp, `archive` by date."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wetlane.extraction.calls import NO_PAUSES, CallPolicy, send_requests
from wetlane.extraction.requests import archive_query
from wetlane.extraction.services import Reply, Request, Service
from wetlane.functions.clock import (
    hour_of_day,
    local_to_epoch_seconds,
    to_timestamp_ntz,
)
from wetlane.functions.grid import format_plain_decimal
from wetlane.functions.json import parse_object
from wetlane.functions.parsing import parse_date, parse_time
from wetlane.functions.text import all_not_null
from wetlane.functions.weather_codes import DAYTIME, NIGHTTIME, day_phase, verbose_label
from wetlane.operators.columns import with_columns_evaluated_once
from wetlane.operators.joins import salted_join
from wetlane.operators.ranking import first_per_key

POINT, ARCHIVE = "point", "archive"
LOOKUP_INPUT_COLUMNS = ("data_inversa", "horario", "latitude", "longitude")
LIVE_POLICIES = {
    POINT: CallPolicy(timeout=15, pause=0.3),
    ARCHIVE: CallPolicy(timeout=20, pause=0.5),
}
COMMON_RESPONSE_COLUMNS = (
    "status",
    "precip_mm",
    "temp_c",
    "dew_point_c",
    "humedad_pct",
    "nubes_pct",
    "viento_ms",
    "rafaga_ms",
    "cond_desc",
    "fase",
)

# Maps output columns to numeric fields in the point provider's response.
POINT_FIELDS = {
    "precip_mm": "rain.`1h`",
    "nieve_mm": "snow.`1h`",
    "visibility_m": "visibility",
    "temp_c": "temp",
    "sensacion_c": "feels_like",
    "dew_point_c": "dew_point",
    "humedad_pct": "humidity",
    "presion_hpa": "pressure",
    "nubes_pct": "clouds",
    "viento_ms": "wind_speed",
    "rafaga_ms": "wind_gust",
    "viento_dir": "wind_deg",
    "uvi": "uvi",
    "sunrise_unix": "sunrise",
    "sunset_unix": "sunset",
}

# Maps output columns to hourly series in the archive provider's response.
ARCHIVE_FIELDS = {
    "precip_mm": "precipitation",
    "lluvia_mm": "rain",
    "nieve_mm": "snowfall",
    "visibility_m": "visibility",
    "temp_c": "temperature_2m",
    "sensacion_c": "apparent_temperature",
    "dew_point_c": "dew_point_2m",
    "humedad_pct": "relative_humidity_2m",
    "presion_hpa": "surface_pressure",
    "nubes_pct": "cloud_cover",
    "nubes_bajas_pct": "cloud_cover_low",
    "viento_ms": "wind_speed_10m",
    "rafaga_ms": "wind_gusts_10m",
    "viento_dir": "wind_direction_10m",
    "radiacion_wm2": "shortwave_radiation",
    "sol_segundos": "sunshine_duration",
    "es_dia": "is_day",
    "weather_code": "weather_code",
}

_INTEGER_FIELD_TYPES = {
    "sunrise_unix": "BIGINT",
    "sunset_unix": "BIGINT",
    "es_dia": "INT",
    "weather_code": "INT",
}
_ZERO_DEFAULT_FIELDS = ("precip_mm", "nieve_mm")
_POINT_READING_SCHEMA = ", ".join(
    [
        "rain: struct<`1h`: string>",
        "snow: struct<`1h`: string>",
        "weather: array<struct<main: string, description: string>>",
        *(
            f"{field}: string"
            for name, field in POINT_FIELDS.items()
            if name not in _ZERO_DEFAULT_FIELDS
        ),
    ]
)
_ARCHIVE_SERIES_SCHEMA = ", ".join(
    f"{field}: array<string>" for field in ARCHIVE_FIELDS.values()
)


def plan_lookups(accidents: DataFrame) -> DataFrame:
    """Return the request parameters for each staged accident with a date, time and coordinates."""
    return accidents.where(all_not_null(*LOOKUP_INPUT_COLUMNS)).select(
        "id_accidente",
        "latitude",
        "longitude",
        F.col("data_inversa").alias("fecha"),
        hour_of_day().alias("hora"),
        local_to_epoch_seconds(to_timestamp_ntz()).alias("epoch"),
    )


@dataclass(frozen=True)
class RecordedLookups(Service):
    """Offline service that returns the latest response in `replies` matching on `keys`, or 404 if none matches."""

    replies: DataFrame
    keys: Sequence[str]

    @classmethod
    def by_place(cls, responses: DataFrame, provider: str) -> "RecordedLookups":
        """Create a service keyed on the provider's request parameters: coordinates and date, plus time for `point`."""
        provider_responses = responses.where(F.col("provider") == provider).withColumns(
            _parsed_datetime_columns()
        )
        keys = [
            "latitude",
            "longitude",
            "fecha",
            *(["horario"] if provider == POINT else []),
        ]
        return cls(
            provider_responses.withColumn("fecha", F.col("fecha").cast("string")), keys
        )

    def prepare(self, requests: DataFrame) -> DataFrame:
        latest = first_per_key(self.replies, self.keys, [F.desc("lookup_id")])
        responses = latest.select(
            *self.keys, F.struct("http_status", "body", "lookup_id").alias("answer")
        )
        return salted_join(requests, responses, self.keys)

    @staticmethod
    def call(request: Request, attempt: int, timeout: float) -> Reply:
        return (
            Reply(*request["answer"].values())
            if request["answer"]
            else Reply(HTTPStatus.NOT_FOUND.value)
        )


def send_lookups(
    lookups: DataFrame, provider: str, service: Service, policy: CallPolicy
) -> DataFrame:
    """Send one request per row to a provider, built from `latitude`, `longitude`, `fecha` and `horario`.

    Failures are logged, not retried. Returns a call log for `decode_point` or `decode_archive`.
    """
    latitude = format_plain_decimal("latitude")
    longitude = format_plain_decimal("longitude")
    datetime_cols = _parsed_datetime_columns()
    if provider == POINT:
        local_ts = F.concat(
            datetime_cols["fecha"].cast("string"), F.lit(" "), datetime_cols["horario"]
        ).cast("timestamp_ntz")
        query = F.format_string(
            "lat=%s&lon=%s&dt=%d&units=metric",
            latitude,
            longitude,
            local_to_epoch_seconds(local_ts),
        )
    else:
        base_query = archive_query(
            latitude,
            longitude,
            datetime_cols["fecha"].cast("string"),
            tuple(ARCHIVE_FIELDS.values()),
        )
        query = F.concat(base_query, F.lit("&wind_speed_unit=ms"))
    requests = lookups.withColumns({"provider": F.lit(provider), "query": query})
    return send_requests(requests, service, replace(policy, max_retries=0))


def look_up_accidents(
    accidents: DataFrame, provider: str, service: Service, policy: CallPolicy
) -> DataFrame:
    """Send a lookup for each staged accident with a date, time and coordinates, using its key as `case_id`."""
    lookups = accidents.where(all_not_null(*LOOKUP_INPUT_COLUMNS)).selectExpr(
        f"2 * id_accidente + {(POINT, ARCHIVE).index(provider)} AS lookup_id",
        "id_accidente AS case_id",
        "id_origen AS id",
        "string(data_inversa) AS fecha",
        "horario",
        "latitude",
        "longitude",
    )
    return send_lookups(lookups, provider, service, policy)


def replay_lookups(responses: DataFrame, provider: str) -> DataFrame:
    """Replay a provider's recorded lookups, matching each to its recorded response by `lookup_id`."""
    recorded = responses.where(F.col("provider") == provider)
    return send_lookups(
        recorded.drop("http_status", "body"),
        provider,
        RecordedLookups(recorded, ["lookup_id"]),
        NO_PAUSES,
    )


def look_up_both_providers(
    accidents: DataFrame, live_services: Mapping[str, Service], responses: DataFrame
) -> DataFrame:
    """Return the query string and the response fields common to both providers, per staged accident and provider.

    A provider missing from `live_services` falls back to the recorded `responses`; `lookup_id` identifies the one used.
    """
    results = []
    for provider, decode in {POINT: decode_point, ARCHIVE: decode_archive}.items():
        if provider in live_services:
            call_log = look_up_accidents(
                accidents, provider, live_services[provider], LIVE_POLICIES[provider]
            )
        else:
            call_log = look_up_accidents(
                accidents,
                provider,
                RecordedLookups.by_place(responses, provider),
                NO_PAUSES,
            )
        results.append(
            decode(
                call_log, keep=["case_id", "provider", "query", "recording"]
            ).selectExpr(
                "case_id AS id_accidente",
                "provider",
                "regexp_replace(query, '&hourly=[^&]*', '') AS query",
                "recording AS lookup_id",
                *COMMON_RESPONSE_COLUMNS,
            )
        )
    return reduce(DataFrame.union, results)


def decode_point(
    lookups: DataFrame, keep: Sequence[str] = ("lookup_id", "id")
) -> DataFrame:
    """Parse the point provider's responses into `status`, 17 typed fields and the day phase.

    The weather columns are null unless the status is OK.
    """
    point_lookups = lookups.where(F.col("provider") == POINT)
    with_datetime = point_lookups.withColumns(_parsed_datetime_columns())
    parsed = with_columns_evaluated_once(
        with_datetime,
        {"reply": _parse_reply(f"data: array<struct<{_POINT_READING_SCHEMA}>>")},
    )
    is_ok = F.col("reply").isNotNull()
    decoded = parsed.withColumn("reading", F.get("reply.data", 0)).select(
        *keep,
        local_to_epoch_seconds(to_timestamp_ntz("fecha")).alias("epoch"),
        _status_column(is_ok),
        *(
            _parse_numeric_field(f"reading.{field}", name)
            for name, field in POINT_FIELDS.items()
        ),
        F.expr("get(reading.weather, 0).main AS cond_main"),
        F.expr("get(reading.weather, 0).description AS cond_desc"),
    )
    zero_filled = {name: F.coalesce(name, F.lit(0.0)) for name in _ZERO_DEFAULT_FIELDS}
    return _with_columns_if_ok(
        decoded, **zero_filled, fase=day_phase("epoch", "sunrise_unix", "sunset_unix")
    )


def decode_archive(
    lookups: DataFrame, keep: Sequence[str] = ("lookup_id", "id")
) -> DataFrame:
    """Parse the archive provider's responses into `status` and the values of 18 series at the accident's hour.

    The weather columns are null unless the status is OK. A response is an error if any series ends before that hour.
    """
    archive_lookups = lookups.where(F.col("provider") == ARCHIVE).withColumn(
        "horario", parse_time("horario")
    )
    parsed = with_columns_evaluated_once(
        archive_lookups,
        {
            "reply": _parse_reply(f"hourly: struct<{_ARCHIVE_SERIES_SCHEMA}>"),
            "hora": hour_of_day(),
        },
    )
    covers_hour = F.expr(
        " AND ".join(
            f"size(reply.hourly.{field}) > hora" for field in ARCHIVE_FIELDS.values()
        )
    )
    decoded = parsed.withColumn(
        "series", F.when(covers_hour, F.col("reply.hourly"))
    ).select(
        *keep,
        _status_column(F.col("series").isNotNull()),
        *(
            _parse_numeric_field(f"get(series.{field}, hora)", name)
            for name, field in ARCHIVE_FIELDS.items()
        ),
    )
    phase = F.when(F.col("es_dia") == 1, DAYTIME).otherwise(NIGHTTIME)
    return _with_columns_if_ok(decoded, cond_desc=verbose_label(), fase=phase)


def _parsed_datetime_columns() -> dict[str, Column]:
    return {"fecha": parse_date("fecha"), "horario": parse_time("horario")}


def _parse_reply(schema: str) -> Column:
    return F.when(F.col("http_status") == 200, parse_object(F.col("body"), schema))


def _status_column(is_ok: Column) -> Column:
    error_status = F.expr("IF(http_status != 200, 'HTTP ' || http_status, 'ERROR')")
    return F.when(is_ok, "OK").otherwise(error_status).alias("status")


def _parse_numeric_field(source_expr: str, name: str) -> Column:
    cast_expr = f"try_cast({source_expr} AS DOUBLE)"
    if name in _INTEGER_FIELD_TYPES:
        cast_expr = f"try_cast(round({cast_expr}) AS {_INTEGER_FIELD_TYPES[name]})"
    return F.expr(f"{cast_expr} AS {name}")


def _with_columns_if_ok(decoded: DataFrame, **columns: Column) -> DataFrame:
    return decoded.withColumns(
        {
            name: F.when(F.col("status") == "OK", value)
            for name, value in columns.items()
        }
    )
