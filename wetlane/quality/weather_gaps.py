"""Diagnostics for accidents with no weather match, and ways to backfill the gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wetlane.extraction.ledger import FAILED, settled_dates
from wetlane.functions.aggregates import row_count, sums
from wetlane.functions.clock import hour_bitmask, bitmask_to_hours
from wetlane.functions.grid import (
    STEPS_PER_DEGREE,
    grid_steps,
    in_country,
    request_coordinate,
)
from wetlane.functions.text import all_not_null, all_populated
from wetlane.operators.columns import with_columns_evaluated_once
from wetlane.operators.joins import lookup_join, prefilter_by_keys, salted_join
from wetlane.operators.numbering import exact_median
from wetlane.operators.ranking import percent_of_total
from wetlane.plans.staging import accident_column, with_weather_keys
from wetlane.plans.weather_hours import with_accident_hour
from wetlane.schemas import CELL_KEY, CELL_DAY_KEY, CELL_HOUR_KEY, HIGHWAY_KEY


def classify_match_outcomes(
    accidents: DataFrame, raw_weather: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Count parsed accidents by state, grid cell and hour, and classify the `outcome` of their weather join.

    `held` is a bitmask of the hours with weather data for that cell and date. `status` is the
    date's ledger status, or null while the date is pending.
    """
    valid_weather = with_weather_keys(raw_weather).where(all_not_null(*CELL_HOUR_KEY))
    hour_masks = valid_weather.groupBy(*CELL_DAY_KEY).agg(
        F.bit_or(hour_bitmask()).alias("held")
    )
    accident_counts = (
        with_accident_hour(accidents).groupBy("uf", *CELL_HOUR_KEY).agg(row_count())
    )
    with_masks = lookup_join(accident_counts, hour_masks, CELL_DAY_KEY).withColumn(
        "ledger_date", F.col("fecha").cast("string")
    )
    date_statuses = settled_dates(ledger).withColumnRenamed("fecha", "ledger_date")
    with_status = lookup_join(with_masks, date_statuses, ["ledger_date"])
    outcome = (
        F.when(F.col("held").bitwiseAND(hour_bitmask()) != 0, "matched")
        .when(~all_not_null(*CELL_KEY), "no_place")
        .when(~all_not_null("fecha", "hora"), "no_time")
        .when(F.isnull("status"), "date_pending")
        .when(F.col("status") == FAILED, "date_failed")
        .when(F.isnotnull("held"), "hour_missing")
        .otherwise("cell_missing")
    )
    return with_status.withColumn("outcome", outcome)


def summarize_match_coverage(outcomes: DataFrame) -> DataFrame:
    """Return the count and percentage of each state's accidents by weather match outcome."""
    outcome_counts = outcomes.groupBy("uf", "outcome").agg(*sums("accidents"))
    return outcome_counts.withColumn("state_pct", percent_of_total("accidents", "uf"))


def build_refetch_list(outcomes: DataFrame) -> DataFrame:
    """List the cells and dates with missing weather that regular runs skip because their ledger status is final."""
    missing_weather = outcomes.where(
        F.col("outcome").isin("date_failed", "hour_missing", "cell_missing")
    )
    return missing_weather.groupBy("fecha", *CELL_KEY, "status").agg(
        *sums("accidents"),
        bitmask_to_hours(F.bit_or(hour_bitmask())).alias("hours_needed"),
        F.expr("coalesce(bit_count(max(held)), 0) AS n_hours_held"),
    )


def find_rounding_mismatches(raw_accidents: DataFrame) -> DataFrame:
    """Find locations whose request cell and join cell differ because decimals and doubles round ties differently."""
    cell_columns = {
        "request_lat": request_coordinate("latitude"),
        "request_lon": request_coordinate("longitude"),
        **{name: accident_column(name) for name in CELL_KEY},
    }
    lat_differs, lon_differs = (
        F.col(f"request_{axis}") * STEPS_PER_DEGREE != grid_steps(f"{axis}_r")
        for axis in ("lat", "lon")
    )
    mismatches = with_columns_evaluated_once(raw_accidents, cell_columns).where(
        all_not_null(*cell_columns) & (lat_differs | lon_differs)
    )
    return mismatches.groupBy(*cell_columns).agg(row_count())


def estimate_coordinates(accidents: DataFrame) -> DataFrame:
    """Impute missing or invalid coordinates of staged accidents from the median at the same highway kilometre."""
    segment_key = [*HIGHWAY_KEY, "km_from"]
    with_segment = accidents.withColumn("km_from", F.floor("km"))
    is_located = in_country("latitude", "longitude")
    unlocated = with_segment.where(~is_located).select("id_accidente", *segment_key)
    donors = prefilter_by_keys(
        with_segment.where(
            is_located & all_populated(*HIGHWAY_KEY) & F.isnotnull("km")
        ),
        unlocated,
        segment_key,
    )
    coordinates = donors.unpivot(
        segment_key, ["latitude", "longitude"], "axis", "degrees"
    )
    segment_medians = (
        exact_median(coordinates, [*segment_key, "axis"], "degrees")
        .groupBy(*segment_key, "group_size")
        .agg(
            F.expr("max(IF(axis = 'latitude', median, NULL)) AS latitude"),
            F.expr("max(IF(axis = 'longitude', median, NULL)) AS longitude"),
        )
    )
    return salted_join(unlocated, segment_medians, segment_key).selectExpr(
        "id_accidente", "coalesce(group_size, 0) AS n_donors", "latitude", "longitude"
    )
