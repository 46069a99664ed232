import json
from collections import Counter
from datetime import datetime
from statistics import fmean
from zoneinfo import ZoneInfo

import pytest

from tests.builders import accidents, read_table_rows
from tests.comparison import to_tuples, assert_same_rows, run_sql
from wetlane.extraction import lookups, providers, queries
from wetlane.functions.grid import format_plain_decimal
from wetlane.functions.weather_codes import VERBOSE_LABELS
from wetlane.operators.columns import create_literal_df
from wetlane.plain_sql import load_sql
from wetlane.plans.staging import stage_accidents
from wetlane.sources.dataset import TABLE_SCHEMAS

# Synthetic response bodies with unexpected structure.
EDGE_CASE_BODIES = [
    "{}",
    "[]",
    '{"data":[]}',
    '{"data":[null]}',
    '{"data":"none","hourly":[1]}',
    '{"data":[{"temp":1}]} tail',
    '{"data":[{"rain":null,"snow":{"1h":null},"weather":[],"sunrise":0,"sunset":9,"temp":3}]}',
    '{"data":[{"rain":0.5,"weather":"none","temp":4}]}',
    '{"data":[{"sunrise":1,"sunset":1767598200}]}',
]


# Map output columns to each provider's field names, as `column=field` pairs.
POINT_FIELD_MAPPING = """precip_mm=rain.1h nieve_mm=snow.1h visibility_m=visibility temp_c=temp sensacion_c=feels_like
    dew_point_c=dew_point humedad_pct=humidity presion_hpa=pressure nubes_pct=clouds viento_ms=wind_speed
    rafaga_ms=wind_gust viento_dir=wind_deg uvi=uvi sunrise_unix=sunrise sunset_unix=sunset"""
ARCHIVE_FIELD_MAPPING = """precip_mm=precipitation lluvia_mm=rain nieve_mm=snowfall visibility_m=visibility
    temp_c=temperature_2m sensacion_c=apparent_temperature dew_point_c=dew_point_2m humedad_pct=relative_humidity_2m
    presion_hpa=surface_pressure nubes_pct=cloud_cover nubes_bajas_pct=cloud_cover_low viento_ms=wind_speed_10m
    rafaga_ms=wind_gusts_10m viento_dir=wind_direction_10m radiacion_wm2=shortwave_radiation
    sol_segundos=sunshine_duration es_dia=is_day weather_code=weather_code"""


def parse_field_mapping(mapping):
    return [pair.split("=") for pair in mapping.split()]


def try_parse_datetime(text, fmt):
    try:
        return datetime.strptime(text, fmt)
    except (TypeError, ValueError):
        return None


def to_epoch_seconds(local_dt):
    tz = ZoneInfo("America/Sao_Paulo")
    return local_dt and int(
        max(local_dt.replace(tzinfo=tz, fold=fold).timestamp() for fold in (0, 1))
    )


def get_nested(value, *path):
    for key in path:
        try:
            value = None if isinstance(value, str) else value[key]
        except (LookupError, TypeError):
            return None
    return value


def parse_reply(row):
    """Return the response body as a dict, or an error status string on failure."""
    if row["http_status"] not in (200, None):
        return f"HTTP {row['http_status']}"
    try:
        response = json.loads(row["body"])
    except (TypeError, ValueError):
        return "ERROR"
    return response if isinstance(response, dict) and row["http_status"] else "ERROR"


def point_by_hand(row):
    response = parse_reply(row)
    epoch = to_epoch_seconds(
        try_parse_datetime(f"{row['fecha']} {row['horario']}", "%Y-%m-%d %H:%M:%S")
    )
    if isinstance(response, str):
        return {"epoch": epoch, "status": response}
    reading = get_nested(response, "data", 0)
    values = {
        name: get_nested(reading, *path.split("."))
        for name, path in parse_field_mapping(POINT_FIELD_MAPPING)
    }
    times = [values["sunrise_unix"], epoch, values["sunset_unix"]]
    return values | {
        "epoch": epoch,
        "status": "OK",
        "precip_mm": values["precip_mm"] or 0,
        "nieve_mm": values["nieve_mm"] or 0,
        "cond_main": get_nested(reading, "weather", 0, "main"),
        "cond_desc": get_nested(reading, "weather", 0, "description"),
        "fase": ("Día" if times == sorted(times) else "Noche") if all(times) else "?",
    }


def archive_by_hand(row):
    response = parse_reply(row)
    if isinstance(response, str):
        return {"status": response}
    try:
        hour = try_parse_datetime(row["horario"], "%H:%M:%S").hour
        values = {
            name: response["hourly"][field][hour]
            for name, field in parse_field_mapping(ARCHIVE_FIELD_MAPPING)
        }
    except (AttributeError, LookupError, TypeError):
        return {"status": "ERROR"}
    label = VERBOSE_LABELS.get(values["weather_code"], f"WMO {values['weather_code']}")
    return values | {
        "status": "OK",
        "cond_desc": label,
        "fase": "Día" if values["es_dia"] == 1 else "Noche",
    }


REFERENCE_DECODERS = {"point": point_by_hand, "archive": archive_by_hand}


@pytest.fixture(scope="module")
def log_rows(data_dir):
    rows = read_table_rows(data_dir, "lookup_replies")
    base_row = rows[0] | {
        "fecha": "2026-01-05",
        "horario": "04:30:00",
        "http_status": 200,
    }
    edge_case_rows = [
        base_row | {"provider": provider, "body": body}
        for provider in (*REFERENCE_DECODERS, "other")
        for body in EDGE_CASE_BODIES
    ]
    return rows + [row | {"lookup_id": -i} for i, row in enumerate(edge_case_rows, 1)]


@pytest.fixture(scope="module")
def log(spark, log_rows):
    return create_literal_df(
        spark, [list(row.values()) for row in log_rows], TABLE_SCHEMAS["lookup_replies"]
    )


def decode_with_reference(log_rows, provider):
    return [
        row | REFERENCE_DECODERS[provider](row)
        for row in log_rows
        if row["provider"] == provider
    ]


@pytest.mark.parametrize(
    ("provider", "decode"),
    [("point", lookups.decode_point), ("archive", lookups.decode_archive)],
)
def test_replayed_lookups_match_reference_decoder(log, log_rows, provider, decode):
    result_df = decode(lookups.replay_lookups(log, provider))
    expected = [
        tuple(map(row.get, result_df.columns))
        for row in decode_with_reference(log_rows, provider)
    ]
    assert sorted(to_tuples(result_df)) == sorted(expected)


def test_coverage(log, log_rows):
    expected = []
    for provider in REFERENCE_DECODERS:
        rows = decode_with_reference(log_rows, provider)
        n_ok = sum(row["status"] == "OK" for row in rows)
        for variable in providers.COVERAGE_VARIABLES:
            n_filled = sum(row.get(variable) is not None for row in rows)
            expected.append(
                (provider, variable, len(rows), n_ok, n_filled, 100 * n_filled / n_ok)
            )
    assert_same_rows(providers.compute_coverage(log), expected)


def test_agreement(log, log_rows):
    sorted_rows = sorted(log_rows, key=lambda row: row["lookup_id"])
    point, archive = (
        {
            row["case_id"]: row
            for row in decode_with_reference(sorted_rows, provider)
            if row["status"] == "OK"
        }
        for provider in REFERENCE_DECODERS
    )
    expected = []
    for variable in providers.COMPARED_VARIABLES:
        pairs = [
            (point[case_id][variable], archive[case_id][variable])
            for case_id in point.keys() & archive.keys()
        ]
        diffs = [float(a - b) for a, b in pairs if None not in (a, b)]
        expected.append(
            (
                variable,
                len(diffs),
                fmean(diffs),
                fmean(map(abs, diffs)),
                max(map(abs, diffs)),
            )
        )
    assert_same_rows(providers.compute_agreement(log), expected)


def test_coverage_and_agreement_list_all_variables_for_empty_log(log):
    assert (
        providers.compute_coverage(log.where("false"))
        .where("n_ok = 0 AND filled_pct IS NULL")
        .count()
        == 32
    )
    assert (
        providers.compute_agreement(log.where("false"))
        .where("n_pairs = 0 AND mean_difference IS NULL")
        .count()
        == 7
    )


def test_coordinates_are_formatted_as_plain_decimals(spark):
    texts = [
        "0.0005",
        "-0.000012345",
        "-7.0",
        "-22471234.0",
        "10000000.0",
        "123456789.25",
        "-48.29",
        "0.0",
    ]
    degrees_df = create_literal_df(
        spark, [[float(text)] for text in (*texts, "-0.0")], "degrees double"
    )
    assert_same_rows(
        degrees_df.select(format_plain_decimal("degrees")),
        [[text] for text in (*texts, "0.0")],
    )


def test_each_accident_gets_latest_matching_response_per_provider(spark):
    def make_response(lookup_id, provider, time, status, body=None):
        return (
            lookup_id,
            0,
            provider,
            "any",
            " 2026-01-05",
            time,
            -7.3,
            -48.29,
            status,
            body,
        )

    responses = [
        make_response(1, "point", "04:30:00", 500),
        make_response(2, "point", "04:30:00", 200, '{"data":[{"temp":21.5}]}'),
        make_response(3, "point", "04:30:01", 500),
        make_response(4, "archive", "unreadable", 429),
    ]
    staged_df = stage_accidents(
        accidents(
            spark,
            {},
            {},
            {"id": "2", "latitude": "0,0005"},
            {"id": "3", "horario": "NA"},
        )
    )
    result_df = lookups.look_up_both_providers(
        staged_df,
        {},
        create_literal_df(spark, responses, TABLE_SCHEMAS["lookup_replies"]),
    )
    expected_matches = [("point", 2, "OK", 21.5), ("archive", 4, "HTTP 429", None)]
    assert_same_rows(
        result_df.select("id_accidente", "provider", "lookup_id", "status", "temp_c"),
        [(key, *row) for key in (1, 2) for row in expected_matches]
        + [(3, provider, None, "HTTP 404", None) for provider in REFERENCE_DECODERS],
    )
    archive_params = "start_date=2026-01-05&end_date=2026-01-05&timezone=America%2FSao_Paulo&wind_speed_unit=ms"
    expected_queries = [
        ["lat=0.0005&lon=-48.29&dt=1767598200&units=metric"],
        [f"latitude=0.0005&longitude=-48.29&{archive_params}"],
    ]
    assert_same_rows(
        result_df.where("id_accidente = 3").select("query"), expected_queries
    )


def test_planned_lookups(spark, data_dir):
    sql = f"SELECT id_accidente, latitude, longitude, fecha, hora, happened_at FROM ({load_sql('timed_accidents')})"
    expected = [
        (*row[:-1], to_epoch_seconds(row[-1]))
        for row in to_tuples(run_sql(data_dir, sql))
        if None not in row
    ]
    assert_same_rows(queries.plan_point_lookups(spark, data_dir), expected)


def test_sample_is_stratified_deterministic_and_unbiased(spark):
    raw_df = accidents(
        spark, *[{}] * 20, {"uf": None}, {"uf": None}, {"uf": None, "latitude": "NA"}
    )
    staged_df = stage_accidents(raw_df)
    sample_df = providers.draw_stratified_sample(staged_df)
    expected = [("RJ", draw, 20, 4.0) for draw in range(1, 6)] + [
        (None, draw, 2, 1.0) for draw in (1, 2)
    ]
    assert_same_rows(
        sample_df.select("uf", "draw_no", "stratum_size", "weight"), expected
    )
    assert_same_rows(
        providers.draw_stratified_sample(staged_df.repartition(5)), sample_df
    )

    seeded_dfs = (
        providers.draw_stratified_sample(staged_df.where("uf = 'RJ'"), 10, seed)
        for seed in range(12)
    )
    draw_counts = Counter(row.id_accidente for df in seeded_dfs for row in df.collect())
    assert len(draw_counts) == 20 and max(draw_counts.values()) < 12
