"""Entry points that run each report against a dataset directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wetlane.analytics import (
    breakdowns,
    dashboard,
    estimates,
    factors,
    highways,
    nearby_weather,
    places,
    weather_effects,
    weather_history,
)
from wetlane.analytics.filters import DashboardFilter
from wetlane.operators.spread import estimate_num_partitions
from wetlane.plans.staging import stage_accidents, stage_weather, parse_accidents
from wetlane.plans.weather_hours import weather_hours, with_weather
from wetlane.schemas import HIGHWAY_KEY, NUMERIC_MEASURES
from wetlane.sources.dataset import read_raw_accidents, read_raw_weather, read_table

RIO_LAST_12_MONTHS = DashboardFilter(
    uf="RJ", last_n=12, last_unit="month", as_of=date(2026, 4, 12)
)


def _load_typed_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_accidents(read_raw_accidents(spark, data_dir))


def _load_accidents_with_weather(
    spark: SparkSession, data_dir: str, measures: Sequence[str]
) -> DataFrame:
    return with_weather(
        _load_typed_accidents(spark, data_dir),
        read_raw_weather(spark, data_dir),
        measures,
    )


def _load_staged_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_accidents(
        read_raw_accidents(spark, data_dir), nearby_weather.TIME_AND_CELL_COLUMNS
    )


def top_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five causes nationally and per state, with their shares of the top five and of all accidents."""
    return breakdowns.top_causes(_load_typed_accidents(spark, data_dir))


def weekday_accidents_and_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accidents and deaths by weekday label, Monday first, with each day's share of the total."""
    return breakdowns.totals_by_weekday(_load_typed_accidents(spark, data_dir))


def casualties_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deaths, injuries and maximum measured precipitation by officer-reported weather condition."""
    return breakdowns.casualties_by_condition(
        _load_typed_accidents(spark, data_dir), read_raw_weather(spark, data_dir)
    )


def severity_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure severity as deaths and casualties (deaths plus injuries) per accident, by weekday and by condition."""
    return breakdowns.severity_rates(_load_typed_accidents(spark, data_dir))


def state_vs_national_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the share of each cause and condition in each state with its national share."""
    return breakdowns.state_vs_national(_load_typed_accidents(spark, data_dir))


def daily_state_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accident counts, week-over-week change and year-to-date deaths per state and day."""
    return breakdowns.daily_trend(_load_typed_accidents(spark, data_dir))


def split_road_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each accident's road layouts into rows with their original position, for counting and joining."""
    return highways.explode_road_layouts(
        stage_accidents(read_raw_accidents(spark, data_dir), ["tracado_via"])
    )


def highway_black_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three 1 km segments with the most deaths per highway and state, with their accident counts in rain.

    These are the segments where road works would save the most lives.
    """
    return highways.find_black_spots(
        _load_accidents_with_weather(spark, data_dir, ["precipitation"])
    )


def secondary_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accidents within 2 km and two hours of an earlier accident that may have caused them."""
    accidents = stage_accidents(
        read_raw_accidents(spark, data_dir),
        [*HIGHWAY_KEY, "km", "data_inversa", "horario"],
    )
    return highways.find_secondary_accidents(accidents)


def officer_vs_measured_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents by reported condition and measured weather, to assess the reliability of officer reports."""
    return weather_effects.reported_vs_measured(
        _load_accidents_with_weather(spark, data_dir, ["precipitation", "weather_code"])
    )


def severity_by_weather_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deaths and injuries per accident in bins of five weather measures, to find where severity rises."""
    return weather_effects.severity_by_band(
        _load_accidents_with_weather(spark, data_dir, list(weather_effects.BAND_WIDTHS))
    )


def weather_casualty_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each of eight weather measures with the deaths, injuries and vehicles per accident."""
    return weather_effects.casualty_correlations(
        _load_accidents_with_weather(spark, data_dir, NUMERIC_MEASURES)
    )


def accident_rate_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accidents per 1000 hours of each weather type, split by day and night.

    Rates are normalized by exposure because raw counts would only show that clear weather is common.
    """
    return weather_effects.rate_by_weather(
        _load_typed_accidents(spark, data_dir), read_raw_weather(spark, data_dir)
    )


def rain_relative_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative risk of each accident type in wet versus dry hours of the same cell and day."""
    return weather_effects.rain_relative_risk(
        _load_typed_accidents(spark, data_dir), read_raw_weather(spark, data_dir)
    )


def nearest_cell_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each accident's weather, falling back to cells up to three steps away if its own lacks that hour."""
    return nearby_weather.nearest_cell_weather(
        _load_staged_locations(spark, data_dir), read_raw_weather(spark, data_dir)
    )


def interpolated_accident_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate temperature, humidity and wind speed for each accident from the readings before and after it."""
    return nearby_weather.interpolate_weather(
        _load_staged_locations(spark, data_dir), read_raw_weather(spark, data_dir)
    )


def rain_before_accident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 3- and 24-hour rainfall for accidents with a location and time, as roads stay wet after rain."""
    return nearby_weather.with_prior_rainfall(
        _load_staged_locations(spark, data_dir), read_raw_weather(spark, data_dir)
    )


def decode_weather_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged weather rows per WMO code, with both of its labels. Unmapped codes are included."""
    return weather_history.count_by_weather_code(
        stage_weather(read_raw_weather(spark, data_dir))
    )


def daily_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each cell and day: rainfall, temperature range, maximum gust, dominant code and missing hours."""
    return weather_history.summarize_by_day(
        weather_hours(read_raw_weather(spark, data_dir), weather_history.DAILY_MEASURES)
    )


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run of consecutive wet hours in a cell, with its total and first-hour accident counts."""
    hourly_weather = weather_hours(read_raw_weather(spark, data_dir), ["precipitation"])
    return weather_history.find_rain_spells(
        hourly_weather, _load_typed_accidents(spark, data_dir)
    )


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell with at least five accidents, with the identifier and size of its connected component."""
    return places.find_hotspots(_load_typed_accidents(spark, data_dir))


def accident_location_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 20 k-means centroids to accident locations, for example to choose sites for rescue bases."""
    return places.fit_kmeans_centroids(_load_typed_accidents(spark, data_dir))


def frequent_accident_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the factor itemsets present in at least 1% of accidents, with their fatality lift."""
    return factors.find_frequent_itemsets(
        _load_accidents_with_weather(spark, data_dir, ["weather_code"])
    )


def approx_weather_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the monthly percentiles of each weather measure, as seasonal thresholds for extreme weather."""
    raw_weather = read_raw_weather(spark, data_dir)
    return estimates.monthly_quantiles(
        weather_hours(raw_weather, NUMERIC_MEASURES),
        tasks=estimate_num_partitions(raw_weather),
    )


def approx_busiest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cells with at least 0.1% of all accidents, using bounded memory."""
    return estimates.busiest_cells(_load_typed_accidents(spark, data_dir))


def bootstrap_death_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deaths per accident by reported condition, with confidence intervals to expose small-sample noise."""
    return estimates.death_rate_intervals(_load_typed_accidents(spark, data_dir))
