import random
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from tests.builders import accidents, weather
from tests.comparison import to_tuples, assert_same_rows, run_sql
from wetlane.analytics import (
    estimates,
    highways,
    nearby_weather,
    places,
    queries,
    weather_effects,
)
from wetlane.analytics.filters import DashboardFilter
from wetlane.plain_sql import load_sql
from wetlane.plans.staging import stage_accidents, parse_accidents
from wetlane.plans.weather_hours import with_weather

DAYS = [
    "2025-03-31",
    "2025-04-01",
    "2026-03-29",
    "2026-03-31",
    "2026-04-05",
    "2026-04-06",
    None,
]
SUNDAY = date(2026, 4, 12)


@pytest.mark.parametrize(
    ("setting", "passing"),
    [
        (DashboardFilter(), DAYS),
        (DashboardFilter(uf="rj"), []),
        (DashboardFilter(last_n=12, last_unit="month"), DAYS),
        (DashboardFilter("RJ", last_n=12, last_unit="month", as_of=SUNDAY), DAYS[1:4]),
        (DashboardFilter(last_n=1, last_unit="week", as_of=SUNDAY), DAYS[3:5]),
        (
            DashboardFilter(
                date_from=date(2025, 4, 1), last_n=1, last_unit="year", as_of=SUNDAY
            ),
            DAYS[1:2],
        ),
        (DashboardFilter(date_to=date(2025, 4, 1)), DAYS[:2]),
    ],
)
def test_dashboard_filters(spark, setting, passing):
    parsed_df = parse_accidents(
        accidents(spark, *({"data_inversa": day} for day in DAYS))
    )
    assert_same_rows(
        parsed_df.where(setting.condition()).selectExpr("string(data_inversa)"),
        [[day] for day in passing],
    )


@pytest.mark.parametrize(
    ("metre_step", "second_step"), [(1, 1), (500, 600), (2000, 3600)]
)
def test_secondary_accidents_match_brute_force_pairwise_search(
    spark, metre_step, second_step
):
    rng = random.Random(metre_step)
    points = [
        (
            rng.randrange(-8000, 40_000, metre_step),
            rng.randrange(0, 86_400, second_step),
        )
        for _ in range(400)
    ]
    raw_df = accidents(
        spark,
        *(
            {
                "id": f"{i:03d}",
                "km": str(position_m / 1000),
                "horario": f"{time_s // 3600:02d}:{time_s // 60 % 60:02d}:{time_s % 60:02d}",
            }
            for i, (position_m, time_s) in enumerate(points)
        ),
    )
    expected = []
    for key, (position_m, time_s) in enumerate(points, 1):
        gaps = [
            (time_s - other_time_s, other_key, abs(position_m - other_position_m))
            for other_key, (other_position_m, other_time_s) in enumerate(points, 1)
        ]
        if candidates := [gap for gap in gaps if 0 < gap[0] <= 7200 and gap[2] <= 2000]:
            gap_s, previous_key, distance_m = min(candidates)
            expected.append((key, previous_key, gap_s, Decimal(distance_m).scaleb(-3)))
    assert_same_rows(
        highways.find_secondary_accidents(stage_accidents(raw_df)), expected
    )


def test_interpolation_crosses_midnight_and_uses_readings_within_three_hours(spark):
    readings = [("04T23", "10"), ("05T00", ""), ("05T01", "20"), ("05T09", "50")]
    raw_weather_df = weather(
        spark,
        *(
            {"timestamp": f"2026-01-{day_hour}:00", "temperature_2m": value}
            for day_hour, value in readings
        ),
    )
    expected = {
        "00:30:00": 17.5,
        "01:00:00": 20.0,
        "04:00:00": 20.0,
        "04:00:01": None,
        "06:00:00": 50.0,
        "NA": None,
    }
    staged_df = stage_accidents(
        accidents(spark, *({"horario": time} for time in expected))
    )
    result_df = nearby_weather.interpolate_weather(staged_df, raw_weather_df).select(
        "id_accidente", "temperature_2m"
    )
    assert_same_rows(result_df, list(enumerate(expected.values(), 1)))


def test_correlation_is_null_for_constant_or_missing_values(spark):
    parsed_df = parse_accidents(accidents(spark, {"mortos": "1"}, {"mortos": "2"}))
    result_df = weather_effects.casualty_correlations(
        with_weather(parsed_df, weather(spark, {"precipitation": ""}))
    )
    assert_same_rows(
        result_df.groupBy("n_pairs", "correlation").count(),
        [(0, None, 3), (2, None, 21)],
    )


def test_centroids_match_reference_kmeans(spark, awkward_dir):
    bbox_filter = "lat_r BETWEEN -34 AND 6 AND lon_r BETWEEN -74 AND -34"
    sql = f"SELECT round(lat_r * 100), round(lon_r * 100) FROM ({load_sql('stage_accidents')}) WHERE {bbox_filter}"
    points = np.array(to_tuples(run_sql(awkward_dir, sql)))
    cells, counts = np.unique(points, axis=0, return_counts=True)
    centroids = cells[np.argsort(-counts, kind="stable")[:20]]
    for _ in range(10):
        assignments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for cluster in set(assignments):
            centroids[cluster] = points[assignments == cluster].mean(axis=0)
    expected = [
        (
            cluster + 1,
            *(centroids[cluster] / 100).tolist(),
            int(sum(assignments == cluster)),
        )
        for cluster in range(20)
    ]
    assert_same_rows(queries.accident_location_centres(spark, awkward_dir), expected)


def test_cluster_count_is_limited_by_distinct_cells(spark):
    parsed_df = parse_accidents(
        accidents(spark, {}, {}, {"latitude": "50"}, {"latitude": None})
    )
    assert_same_rows(places.fit_kmeans_centroids(parsed_df), [(1, -7.3, -48.29, 2)])
    assert places.fit_kmeans_centroids(parsed_df.where("false")).isEmpty()


def test_distinct_location_estimates_are_accurate_and_ignore_duplicates(spark):
    df = spark.range(200_000).selectExpr(
        "'RJ' AS uf",
        "DATE '2026-01-31' + int(id % 2) AS data_inversa",
        "string(id) AS municipio",
        "id / 100 AS lat_r",
        "0D AS lon_r",
    )
    baseline_df, doubled_df = (
        estimates.estimate_distinct_locations(
            estimates.build_location_sketches(input_df)
        )
        for input_df in (df, df.union(df).repartition(3))
    )
    assert_same_rows(
        baseline_df,
        doubled_df.withColumn(
            "accidents", (doubled_df["accidents"] / 2).cast("bigint")
        ),
    )
    assert baseline_df.where("level = 'national'").first()[-3:] == pytest.approx(
        [200_000] * 3, rel=0.05
    )


def test_finds_heavy_hitter_among_low_frequency_cells(spark):
    df = spark.range(100_000).selectExpr(
        "IF(id % 1000 = 0, -1D, id / 100) AS lat_r", "0D AS lon_r"
    )
    assert_same_rows(estimates.busiest_cells(df), [(-1.0, 0.0, 100, 100_000)])


def test_bootstrap_intervals_match_row_resampling(spark):
    deaths = [0] * 150 + [1] * 40 + [2] * 9 + [30]
    null_condition_rows = [
        {"mortos": value, "condicao_metereologica": None}
        for value in ("3", "101", "-1", "NA")
    ]
    parsed_df = parse_accidents(
        accidents(
            spark, *({"mortos": str(count)} for count in deaths), *null_condition_rows
        )
    )
    intervals = {
        label: stats
        for label, *stats in estimates.death_rate_intervals(parsed_df).collect()
    }
    means = np.random.default_rng(5).choice(deaths, (20_000, len(deaths))).mean(axis=1)
    size, rate, low, high = intervals["Chuva"]
    assert (size, rate) == (200, pytest.approx(np.mean(deaths)))
    assert np.percentile(means, 1) <= low <= np.percentile(means, 5)
    assert np.percentile(means, 95) <= high <= np.percentile(means, 99)
    assert intervals[None] == [1, 3, 3, 3]
    assert_same_rows(
        estimates.death_rate_intervals(parsed_df.repartition(7)),
        estimates.death_rate_intervals(parsed_df),
    )
