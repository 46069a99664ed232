"""Report tests on small inputs with hand-computed expected results."""

from datetime import date, datetime

import pytest

from tests.builders import accidents, updates, weather
from tests.comparison import assert_same_rows
from wetlane.analytics import (
    breakdowns,
    dashboard,
    factors,
    nearby_weather,
    weather_effects,
    weather_history,
)
from wetlane.analytics.queries import RIO_LAST_12_MONTHS
from wetlane.maintenance.reports import build_report_history
from wetlane.operators.columns import create_literal_df
from wetlane.plans.staging import stage_accidents, parse_accidents
from wetlane.plans.weather_hours import weather_hours, with_weather
from wetlane.sources.dataset import TABLE_SCHEMAS

MONDAY, SUNDAY = "segunda-feira", "domingo"

# Expected dashboard panels for the first two rows of `four_reports`.
EARLY_RIO_PANELS = [
    (1, "Sono", 2, 100.0, None, None, None),
    (2, MONDAY, 2, None, None, None, None),
    (3, MONDAY, 2, None, 2, None, None),
    (4, "Chuva", 2, 100.0, None, None, None),
    (5, "Chuva", 2, None, 2, 2, 0),
]


@pytest.fixture(scope="module")
def four_reports(spark):
    """Return four accidents with one injury each, by default caused by sleep, in Rio on a rainy Monday."""
    april_overrides = {
        "data_inversa": "2026-04-05",
        "dia_semana": SUNDAY,
        "causa_acidente": "Óleo",
        "municipio": "CAMPO",
    }
    sp_overrides = {"uf": "SP", "condicao_metereologica": None, "mortos": "NA"}
    return parse_accidents(
        accidents(
            spark, {}, {"mortos": "2"}, april_overrides | {"mortos": "1"}, sp_overrides
        )
    )


def rain(spark, precipitation_by_hour):
    """Build raw weather for the default grid cell from a mapping of (January day, hour) to precipitation."""
    overrides = (
        {"timestamp": f"2026-01-{day:02d}T{hour:02d}:00", "precipitation": mm}
        for (day, hour), mm in precipitation_by_hour.items()
    )
    return weather(spark, *overrides)


def test_dashboard_panels(four_reports):
    assert_same_rows(
        dashboard.build_panels(four_reports),
        [
            (1, "Sono", 3, 75.0, None, None, None),
            (1, "Óleo", 1, 25.0, None, None, None),
            (2, MONDAY, 3, None, None, None, None),
            (2, SUNDAY, 1, None, None, None, None),
            (3, MONDAY, 3, None, 2, None, None),
            (3, SUNDAY, 1, None, 1, None, None),
            (4, "Chuva", 3, 75.0, None, None, None),
            (4, None, 1, 25.0, None, None, None),
            (5, "Chuva", 3, None, 3, 3, 0),
            (5, None, 1, None, None, 1, 0),
        ],
    )


def test_state_dashboard_excludes_current_month(four_reports):
    assert_same_rows(
        dashboard.build_panels(four_reports, RIO_LAST_12_MONTHS), EARLY_RIO_PANELS
    )


def test_dashboard_per_saved_filter(spark, four_reports):
    saved_filters = [
        (1, "RJ", None, date(2026, 4, 4), None, None, None),
        (2, None, date(2026, 5, 1), date(2026, 1, 1), None, None, None),
    ]
    actual_df = dashboard.build_panels_per_filter(
        four_reports,
        create_literal_df(spark, saved_filters, TABLE_SCHEMAS["dashboard_filters"]),
    )
    assert_same_rows(actual_df, [(1, *row) for row in EARLY_RIO_PANELS])


def test_dashboard_cube(four_reports):
    assert_same_rows(
        dashboard.cube(four_reports).where(
            "grouped_by IN ('', 'uf,month', 'condicao_metereologica')"
        ),
        [
            ("", None, None, None, None, 4, 3, 4, 0, 2),
            ("uf,month", "RJ", date(2026, 1, 1), None, None, 2, 2, 2, 0, 1),
            ("uf,month", "RJ", date(2026, 4, 1), None, None, 1, 1, 1, 0, 1),
            ("uf,month", "SP", date(2026, 1, 1), None, None, 1, None, 1, 0, 1),
            ("condicao_metereologica", None, None, None, "Chuva", 3, 3, 3, 0, 2),
            ("condicao_metereologica", None, None, None, None, 1, None, 1, 0, 1),
        ],
    )


def test_top_causes_breaks_ties_by_label_with_nulls_last(spark):
    accidents_df = parse_accidents(
        accidents(
            spark,
            *({"causa_acidente": cause} for cause in (*"fffdcbe", "a", None, "g")),
        )
    )
    ranked_causes = [
        (1, "f", 3, 300 / 7, 30.0),
        *((rank, cause, 1, 100 / 7, 10.0) for rank, cause in enumerate("abcd", 2)),
    ]
    expected = [
        (*scope, *row)
        for scope in (("national", None), ("state", "RJ"))
        for row in ranked_causes
    ]
    assert_same_rows(breakdowns.top_causes(accidents_df), expected)


def test_severity_rates(four_reports):
    assert_same_rows(
        breakdowns.severity_rates(four_reports),
        [
            ("dia_semana", MONDAY, 3, 2, 5, 2 / 3, 5 / 3),
            ("dia_semana", SUNDAY, 1, 1, 2, 1.0, 2.0),
            ("condicao_metereologica", "Chuva", 3, 3, 6, 1.0, 2.0),
            ("condicao_metereologica", None, 1, 0, 1, 0.0, 1.0),
        ],
    )


def test_state_vs_national_shares(four_reports):
    assert_same_rows(
        breakdowns.state_vs_national(four_reports),
        [
            ("RJ", "causa_acidente", "Sono", 2, 200 / 3, 75.0, 8 / 9),
            ("RJ", "causa_acidente", "Óleo", 1, 100 / 3, 25.0, 4 / 3),
            ("SP", "causa_acidente", "Sono", 1, 100.0, 75.0, 4 / 3),
            ("RJ", "condicao_metereologica", "Chuva", 3, 100.0, 75.0, 4 / 3),
            ("SP", "condicao_metereologica", None, 1, 100.0, 25.0, 4.0),
        ],
    )


def test_casualties_are_counted_once_per_raw_weather_key_variant(spark, four_reports):
    actual_df = breakdowns.casualties_by_condition(
        four_reports, weather(spark, {}, {"latitude": "-7.30", "precipitation": "4"})
    )
    assert_same_rows(
        actual_df, [("Chuva", 5, 5, 5, 0, 4, 4.0), (None, 2, None, 2, 0, 2, 4.0)]
    )


def test_daily_trend_uses_calendar_day_windows_and_resets_each_year(spark):
    days = ["2025-12-30", "2025-12-30", "2026-01-05", "2026-01-06", "2026-01-13", None]
    assert_same_rows(
        breakdowns.daily_trend(
            parse_accidents(
                accidents(
                    spark, *({"data_inversa": day, "mortos": "1"} for day in days)
                )
            )
        ),
        [
            ("RJ", date(2025, 12, 30), 2, 2, 2, 0, None, 2),
            ("RJ", date(2026, 1, 5), 1, 1, 3, 0, None, 1),
            ("RJ", date(2026, 1, 6), 1, 1, 2, 2, 0.0, 2),
            ("RJ", date(2026, 1, 13), 1, 1, 1, 2, -50.0, 3),
        ],
    )


def test_rain_relative_risk(spark):
    weather_df = rain(
        spark,
        {(5, 4): "2", (5, 5): "0", (5, 6): "0", (5, 7): "0", (5, 8): "", (6, 4): "0"},
    )
    accidents_df = accidents(
        spark,
        {},
        {},
        {"horario": "05:10:00"},
        {"horario": "08:00:00"},
        {"data_inversa": "2026-01-06"},
    )
    # Only January 5 has both wet and dry hours, so the relative risk is (2 * 3 / 4) / (1 * 1 / 4).
    assert_same_rows(
        weather_effects.rain_relative_risk(parse_accidents(accidents_df), weather_df),
        [("Batida", 2, 2, 1, 6.0)],
    )


def test_rain_spells_cross_midnight_and_end_at_dry_or_missing_hour(spark):
    hourly_df = weather_hours(
        rain(spark, {(4, 23): "1", (5, 0): "3", (5, 1): "0", (5, 2): "5", (5, 4): "2"}),
        ["precipitation"],
    )
    assert_same_rows(
        weather_history.find_rain_spells(
            hourly_df,
            parse_accidents(accidents(spark, {}, {}, {"horario": "00:59:59"})),
        ),
        [
            (-7.3, -48.29, datetime(2026, 1, 4, 23), 2, 4.0, 3.0, 1, 0),
            (-7.3, -48.29, datetime(2026, 1, 5, 2), 1, 5.0, 5.0, 0, 0),
            (-7.3, -48.29, datetime(2026, 1, 5, 4), 1, 2.0, 2.0, 2, 2),
        ],
    )


def test_prior_rainfall_uses_23_hour_lookback(spark):
    weather_df = rain(
        spark,
        {
            (4, 4): "64",
            (4, 5): "1",
            (5, 1): "2",
            (5, 2): "4",
            (5, 3): "",
            (5, 4): "0",
            (5, 5): "32",
        },
    )
    staged_df = stage_accidents(
        accidents(spark, {}, {"id": "2", "latitude": "1"}, {"id": "3", "horario": None})
    )
    assert_same_rows(
        nearby_weather.with_prior_rainfall(staged_df, weather_df),
        [(1, 4, 4.0, 7.0, 2), (2, 0, None, None, None)],
    )


def test_nearest_cell_is_within_three_grid_steps_and_ties_prefer_south(spark):
    weather_df = weather(
        spark,
        {"latitude": "-7.28"},
        {"latitude": "-7.32", "precipitation": "9"},
        {"longitude": "-48.32"},
    )
    staged_df = stage_accidents(accidents(spark, {}, {"id": "2", "latitude": "-7,36"}))
    expected = [(1, -7.32, -48.29, 4, 9.0, 61, 22.0), (2, *[None] * 6)]
    assert_same_rows(
        nearby_weather.nearest_cell_weather(staged_df, weather_df), expected
    )


def test_frequent_itemsets(spark):
    null_fields = dict.fromkeys(
        ("tipo_acidente", "fase_dia", "tipo_pista", "uso_solo", "latitude")
    )
    overrides = [
        {"mortos": "1", "tracado_via": "Reta; Reta;Ponte"},
        {},
        {"tracado_via": ""},
        {"causa_acidente": "Óleo"},
    ]
    enriched_df = with_weather(
        parse_accidents(
            accidents(spark, *(null_fields | override for override in overrides))
        ),
        weather(spark),
    )
    assert_same_rows(
        factors.find_frequent_itemsets(enriched_df, min_percent=50),
        [
            ("causa_acidente=Sono", 1, 3, 1, 4 / 3),
            ("layout=Reta", 1, 3, 1, 4 / 3),
            ("causa_acidente=Sono|layout=Reta", 2, 2, 1, 2.0),
        ],
    )


def test_report_history_skips_unchanged_updates_but_keeps_reverts(spark):
    day1, day2, day3 = (datetime(2026, 2, day) for day in (1, 2, 3))
    updates_df = updates(
        spark,
        {"update_id": 9},
        {"update_id": 2, "received_at": day2},
        {"update_id": 3, "received_at": day2, "mortos": "1", "uf": None},
        {"update_id": 4, "received_at": day3},
        {"update_id": 5, "id": "NA"},
    )
    changed_cols = ["uf", "mortos"]
    expected = [
        ("1", 1, 9, day1, day2, []),
        ("1", 2, 3, day2, day3, changed_cols),
        ("1", 3, 4, day3, None, changed_cols),
    ]
    assert_same_rows(
        [row[:6] for row in build_report_history(updates_df).collect()], expected
    )
