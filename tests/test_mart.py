from datetime import date
from decimal import Decimal

import pytest

from tests.builders import accidents, weather
from tests.comparison import assert_same_rows
from wetlane.plans.staging import UnparseableValueError, stage_accidents, stage_weather
from wetlane.plans.weather_hours import weather_hours


def test_na_is_null_only_in_typed_columns_and_severity(spark):
    na_values = dict.fromkeys(
        ("km", "mortos", "classificacao_acidente", "uf", "data_inversa"), "NA"
    )
    staged_df = stage_accidents(accidents(spark, {}, na_values)).select(*na_values)
    assert_same_rows(
        staged_df,
        [
            (Decimal("10.500"), 0, "Com Vítimas", "RJ", date(2026, 1, 5)),
            (None, None, None, "NA", None),
        ],
    )


def test_strict_staging_raises_on_unparseable_values_but_allows_nulls(spark):
    assert (
        stage_accidents(
            accidents(spark, {"horario": None, "km": "x"}), strict=True
        ).count()
        == 1
    )
    assert (
        stage_weather(
            weather(spark, {"timestamp": None, "is_day": "x"}), strict=True
        ).count()
        == 1
    )
    with pytest.raises(UnparseableValueError, match="2026-02-30"):
        stage_accidents(accidents(spark, {"data_inversa": "2026-02-30"}), strict=True)
    with pytest.raises(UnparseableValueError, match="latitude"):
        stage_weather(weather(spark, {"latitude": "-7,3"}), strict=True)


def test_weather_deduplication_keeps_lexicographically_first_row_with_nulls_last(spark):
    duplicates = [(None, "1"), ("9.0", "2"), ("10.0", "4"), ("10.0", "3")]
    raw_df = weather(
        spark,
        *(
            {"precipitation": precipitation, "weather_code": code}
            for precipitation, code in duplicates
        )
    )
    assert_same_rows(
        stage_weather(raw_df).select("precipitation", "weather_code"), [(10.0, 3)]
    )
    assert_same_rows(
        weather_hours(raw_df, ["weather_code"]).select("weather_code"), [(3,)]
    )
